"""Convert a text detector's grid output into bounding boxes with recognized text, for many images at once.

Each image is resized to a square canvas for detection. For every grid cell, the detector outputs a score,
the distances ``d0`` to ``d3`` to a box's top, right, bottom and left edges, and an angle. A box is
represented as an array of ``x0``, ``y0``, ``x1`` and ``y1``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lexmill.functions import cleaning
from lexmill.functions.expressions import or_empty

# Side lengths of the detector's input canvas and of one grid cell.
CANVAS_PIXELS = 320
CELL_PIXELS = 4


def decode_boxes(cells: DataFrame, min_score: float = 0.5) -> DataFrame:
    """Return the distinct cells that score at least ``min_score``, with their ``box`` in canvas coordinates."""
    top, right, bottom, left, angle = (
        F.col(name).cast("double") for name in ("d0", "d1", "d2", "d3", "angle")
    )
    x1 = (CELL_PIXELS * F.col("x") + F.cos(angle) * right + F.sin(angle) * bottom).cast(
        "int"
    )
    y1 = (CELL_PIXELS * F.col("y") - F.sin(angle) * right + F.cos(angle) * bottom).cast(
        "int"
    )
    box = F.array(
        (x1 - (right + left)).cast("int"), (y1 - (top + bottom)).cast("int"), x1, y1
    )
    return (
        cells.where(F.col("score") >= min_score)
        .select("image_id", "y", "x", "score", box.alias("box"))
        .distinct()
    )


def crop(box: Column, padding: float = 0.0) -> Column:
    """Scale a canvas box to the image's ``width`` and ``height``, pad it, and clip it to the image bounds.

    Text tends to overflow the end of a box, so the right and bottom edges get twice the padding of the others.
    """
    top_left, bottom_right = [], []
    for axis, extent in enumerate((F.col("width"), F.col("height"))):
        start, end = (
            (box[index] * (extent / CANVAS_PIXELS)).cast("int")
            for index in (axis, axis + 2)
        )
        margin = ((end - start) * padding).cast("int")
        top_left.append(F.greatest(start - margin, F.lit(0)))
        bottom_right.append(F.least(end + 2 * margin, extent))
    return F.when(F.isnotnull("width"), F.array(*top_left, *bottom_right))


def non_max_suppression(boxes: DataFrame, max_overlap: float = 0.3) -> DataFrame:
    """Apply greedy non-maximum suppression, returning one row per image with ``kept`` structs of ``score`` and ``box``.

    In descending score order, a box is suppressed if more than ``max_overlap`` of its area lies within a single
    kept box. The grid size bounds the number of boxes per image, so they fit in one row.
    """

    def area(x0: Column, y0: Column, x1: Column, y1: Column) -> Column:
        return F.greatest(x1 - x0 + 1, F.lit(0)).cast("long") * F.greatest(
            y1 - y0 + 1, F.lit(0)
        )

    def exceeds_max_overlap(kept_box: Column, box: Column) -> Column:
        intersection = [
            F.greatest(kept_box[0], box[0]),
            F.greatest(kept_box[1], box[1]),
            F.least(kept_box[2], box[2]),
            F.least(kept_box[3], box[3]),
        ]
        return (
            F.try_divide(area(*intersection), area(*(box[index] for index in range(4))))
            > max_overlap
        )

    def append_unless_suppressed(acc: Column, candidate: Column) -> Column:
        is_suppressed = F.exists(
            acc,
            lambda detection: exceeds_max_overlap(detection["box"], candidate["box"]),
        )
        return F.when(is_suppressed, acc).otherwise(F.array_append(acc, candidate))

    sorted_detections = F.sort_array(
        F.collect_list(F.struct(-F.col("score"), "y", "x", "score", "box"))
    )
    images = boxes.groupBy("image_id").agg(sorted_detections.alias("found"))
    return images.select(
        "image_id",
        F.aggregate("found", F.slice("found", 1, 0), append_unless_suppressed).alias(
            "kept"
        ),
    )


def extract_region_text(
    kept_boxes: DataFrame, screenshots: DataFrame, padding: float = 0.0
) -> DataFrame:
    """Return one row per kept box in reading order, with its image coordinates and the ASCII text of its words."""

    def to_region(detection: Column) -> Column:
        image_box = crop(detection["box"], padding)
        x0, y0, x1, y1 = (
            image_box[index].alias(name)
            for index, name in enumerate(("x0", "y0", "x1", "y1"))
        )
        return F.struct(y0, x0, y1, x1, detection["score"].alias("score"))

    def with_text(box: Column) -> Column:
        def is_inside(word: Column) -> Column:
            in_x_range = (box["x0"] <= word["x"]) & (word["x"] < box["x1"])
            return in_x_range & (box["y0"] <= word["y"]) & (word["y"] < box["y1"])

        return box.withField(
            "text", F.array_join(F.filter("words", is_inside)["word"], " ")
        )

    regions = F.transform(F.sort_array(F.transform("kept", to_region)), with_text)
    exploded = kept_boxes.join(screenshots, "image_id").select(
        "image_id", F.posexplode(regions)
    )
    text = cleaning.strip(cleaning.drop_non_ascii(or_empty("col.text")))
    return exploded.select(
        "image_id",
        (F.col("pos") + 1).alias("position"),
        "col.x0",
        "col.y0",
        "col.x1",
        "col.y1",
        "col.score",
        text.alias("text"),
    )
