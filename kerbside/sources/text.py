"""Read plain text files into DataFrames of lines for the claim and log operators.

A path may be a file, a directory or a glob pattern. Large files are split across tasks.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, monotonically_increasing_id

from kerbside.operators.sequences import with_total_before


def _read_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read each line with its file path, input `split` and a monotonically increasing `line_id`."""
    return spark.read.text(list(paths), recursiveFileLookup=True).select(
        col("_metadata.file_path").alias("file_name"),
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("line_id"),
        col("value").alias("line_text"),
    )


def read_numbered_lines(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Return `file_name`, one-based `line_no` and `line_text` for `expenses.parse_lines`."""
    lines = _read_lines(spark, paths).withColumn("one", lit(1))
    numbered = with_total_before(lines, ["file_name"], ["line_id"], col("split"), "one")
    return numbered.select(
        "file_name", (col("total_before") + 1).alias("line_no"), "line_text"
    )


def log_lines(spark: SparkSession, paths: Sequence[str], site: str) -> DataFrame:
    """Read one site's log files into the schema that `operators.logs` expects."""
    return _read_lines(spark, paths).select(
        "line_id",
        lit(site).alias("site"),
        col("file_name").alias("log_source"),
        "line_text",
    )
