"""Compare OCR text bounding boxes with a pure Python reference implementation."""

from collections import defaultdict

from lexmill.jobs import screenshots
from tests.support import ascii_only, assert_same_rows, read, rows


def overlap_ratio(box, other) -> float:
    width, height = (
        max(0, min(box[axis + 2], other[axis + 2]) - max(box[axis], other[axis]) + 1)
        for axis in (0, 1)
    )
    return width * height / ((box[2] - box[0] + 1) * (box[3] - box[1] + 1))


def reference_regions(image: dict, boxes: list[tuple]) -> list[tuple]:
    selected_boxes = []
    for score, box in boxes:
        if all(overlap_ratio(box, other) <= 0.3 for _, other in selected_boxes):
            selected_boxes.append((score, box))
    scaled_boxes = []
    for score, box in selected_boxes:
        x0, y0, x1, y1 = (
            int(coord * (image[dim] / 320))
            for coord, dim in zip(box, ["width", "height"] * 2)
        )
        scaled_boxes.append(
            (
                max(y0, 0),
                max(x0, 0),
                min(y1, image["height"]),
                min(x1, image["width"]),
                score,
            )
        )
    regions = []
    for position, (y0, x0, y1, x1, score) in enumerate(sorted(scaled_boxes), start=1):
        words = [
            w["word"]
            for w in image["words"] or []
            if w["word"] is not None and x0 <= w["x"] < x1 and y0 <= w["y"] < y1
        ]
        regions.append(
            (
                image["image_id"],
                position,
                x0,
                y0,
                x1,
                y1,
                score,
                ascii_only(" ".join(words)).strip(),
            )
        )
    return regions


def test_text_regions_match_reference(spark, data_dir):
    boxes_by_image = defaultdict(list)
    for image_id, _, _, score, box, _ in sorted(
        rows(screenshots.decode_crop_boxes(spark, data_dir)),
        key=lambda r: (-r[3], r[1], r[2]),
    ):
        boxes_by_image[image_id].append((score, box))
    expected = [
        region
        for image in read(data_dir, "screenshots")
        for region in reference_regions(image, boxes_by_image[image["image_id"]])
    ]
    assert_same_rows(screenshots.screenshot_text_regions(spark, data_dir), expected)


def test_decodes_known_box_and_crop(spark, edge_dir):
    decoded_df = screenshots.decode_crop_boxes(spark, edge_dir).where(
        "image_id = 1 AND x = 10"
    )
    assert rows(decoded_df.select("box", "crop")) == [
        ([36, 18, 46, 23], [70, 35, 96, 48])
    ]
