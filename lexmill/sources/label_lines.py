"""Read and write labelled text with one example per line: ``__label__<label> <text>``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lexmill.functions.expressions import ColumnOrName, as_column, or_empty

LABEL_PREFIX = "__label__"


def format_label_line(label: ColumnOrName, text: ColumnOrName) -> Column:
    """Format one example, replacing each CR and LF with a space and treating null text as empty."""
    single_line = F.regexp_replace(or_empty(text), r"[\r\n]", " ")
    return F.concat(
        F.lit(LABEL_PREFIX), as_column(label).cast("string"), F.lit(" "), single_line
    )


def write_label_lines(lines: DataFrame, output_dir: str) -> None:
    """Write the ``line`` column as UTF-8 text, partitioned by ``split`` into ``split=<name>`` directories."""
    lines.select("split", "line").write.partitionBy("split").text(output_dir)


def read_label_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read examples as ``label`` (including the prefix) and ``text``. Lines without a label are skipped."""
    parts = F.split("value", " ", 2)
    labelled_df = spark.read.text(path).where(F.col("value").startswith(LABEL_PREFIX))
    return labelled_df.select(
        F.get(parts, 0).alias("label"), or_empty(F.get(parts, 1)).alias("text")
    )
