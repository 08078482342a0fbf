"""Raw gate log files as (run_id, line_no, line) rows.

A gate writes one log file per run, and line order matters because log times tie.  Spark
cuts large files into splits that are read by different tasks.  Within a split lines come in
file order, so a line's number is its place there plus the lines of the file's earlier
splits.  The run id is taken from the file name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# The run id is the last group of digits in a log file's name, e.g. gate-900001.log.
RUN_ID_IN_NAME = r"([0-9]+)[^0-9/]*$"


def read_log_files(spark: SparkSession, path: str, run_id_pattern: str = RUN_ID_IN_NAME) -> DataFrame:
    """One row per line of every log file under ``path`` (a folder or glob).

    ``line_no`` counts from 1 in file order.  Lines end with a newline, with or without a
    carriage return before it.  Empty lines are kept; an empty file has none.
    """
    split = ["_file", "_start"]
    lines = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("_file"), F.col("_metadata.file_block_start").alias("_start"),
        F.col("_metadata.file_name").alias("_name"), F.monotonically_increasing_id().alias("_place"), "value",
    )
    earlier = Window.partitionBy("_file").orderBy("_start").rowsBetween(Window.unboundedPreceding, -1)
    # Both reads of the files deal out the same splits, so places agree between them.
    offsets = lines.groupBy(*split).agg(F.min("_place").alias("_first"), F.count("*").alias("_lines")).select(
        *split, (F.coalesce(F.sum("_lines").over(earlier), F.lit(0)) - F.col("_first") + 1).alias("_offset")
    )
    return lines.join(offsets, split).select(
        F.regexp_extract("_name", run_id_pattern, 1).cast("bigint").alias("run_id"),
        (F.col("_place") + F.col("_offset")).alias("line_no"),
        F.regexp_replace("value", r"\r\z", "").alias("line"),
    )
