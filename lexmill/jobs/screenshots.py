"""OCR post-processing jobs that convert text detector and character recognizer output into text regions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lexmill.operators.text_regions import (
    crop,
    decode_boxes,
    extract_region_text,
    non_max_suppression,
)
from lexmill.sources.tables import read_table, repartition_if_small


def decode_crop_boxes(
    spark: SparkSession, data_dir: str, *, min_score: float = 0.5, padding: float = 0.1
) -> DataFrame:
    """Decode each detector cell scoring at least ``min_score`` into a bounding box and a padded recognizer crop."""
    boxes = decode_boxes(read_table(spark, data_dir, "detector_cells"), min_score)
    boxes_with_image_size = boxes.join(
        read_table(spark, data_dir, "screenshots"), "image_id", "left"
    )
    return boxes_with_image_size.select(
        *boxes.columns, crop(F.col("box"), padding).alias("crop")
    )


def screenshot_text_regions(
    spark: SparkSession, data_dir: str, *, min_score: float = 0.5, padding: float = 0.0
) -> DataFrame:
    """Apply non-maximum suppression per screenshot and return the remaining boxes with their text, in reading order."""
    boxes = decode_boxes(read_table(spark, data_dir, "detector_cells"), min_score)
    selected_boxes = non_max_suppression(
        repartition_if_small(boxes, data_dir, "detector_cells", ["image_id"])
    )
    return extract_region_text(
        selected_boxes, read_table(spark, data_dir, "screenshots"), padding
    )
