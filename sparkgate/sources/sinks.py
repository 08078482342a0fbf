"""Writes: check results by run, appends with column defaults, lookup layouts.

Every write goes to a path or table the caller names.  Results are only ever
added; the newest write of a run is the one that counts, so re-running one gate
run replaces exactly that run's rows and nothing else.
"""

from __future__ import annotations

import time

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkgate.operators.joins import missing_children
from sparkgate.sources.tables import TableContract

CHECK_RESULTS_SCHEMA = T.StructType(
    [
        T.StructField("run_id", T.LongType()),
        T.StructField("stage", T.StringType()),
        T.StructField("check_name", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("observed", T.DoubleType()),
        T.StructField("detail", T.StringType()),
    ]
)


def read_or_empty(spark: SparkSession, path: str, schema) -> DataFrame:
    """The table at ``path``, or an empty one when nothing was written there yet."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def read_complete(spark: SparkSession, path: str, partition: str, schema, fmt: str = "parquet") -> DataFrame:
    """All finished writes ``<path>/<partition>=<n>``; empty if there are none.

    A write is finished once Spark has marked it so.  Files that a lost job had begun to
    move into place are never read.
    """
    context = spark.sparkContext
    marks = context._jvm.org.apache.hadoop.fs.Path(f"{path}/{partition}=*/_SUCCESS")
    found = marks.getFileSystem(context._jsc.hadoopConfiguration()).globStatus(marks) or []
    folders = [status.getPath().getParent().toString() for status in found]
    if not folders:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("basePath", path).format(fmt).load(folders)


def write_results(results: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Store check results by run: the runs in ``results`` replace their stored rows.

    A write adds a folder, numbered by its time, and touches no other; readers take
    each run from its newest write.  So writers don't disturb each other, a failed
    write changes nothing, and no history is read or written again.
    """
    results.select(*CHECK_RESULTS_SCHEMA.names).write.format(fmt).save(f"{path}/write={time.time_ns()}")


def read_results(
    spark: SparkSession, path: str, fmt: str = "parquet", run_id: int | None = None
) -> DataFrame:
    """Stored results with their declared types; with ``run_id``, only that run.

    Only finished writes count; a store without any is empty.
    """
    schema = T.StructType([*CHECK_RESULTS_SCHEMA.fields, T.StructField("write", T.LongType())])
    stored = read_complete(spark, path, "write", schema, fmt)
    if run_id is not None:
        stored = stored.where(F.col("run_id") == run_id)
    newest = stored.groupBy(F.col("run_id").alias("_run")).agg(F.max("write").alias("_newest"))
    current = stored["run_id"].eqNullSafe(newest["_run"]) & (stored["write"] == newest["_newest"])
    return stored.join(newest, current, "left_semi").select(*CHECK_RESULTS_SCHEMA.names)


def append_rows(
    rows: DataFrame, path: str, schema: T.StructType, defaults: dict | None = None
) -> None:
    """Append rows under a declared schema.

    Columns absent from ``rows`` take their default (a ``Column``) or null;
    an explicit null in a present column stays null.
    """
    defaults = defaults or {}
    cols = []
    for f in schema.fields:
        if f.name in rows.columns:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            cols.append(defaults.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name))
    rows.select(*cols).write.mode("append").parquet(path)


def append_missing(
    spark: SparkSession, rows: DataFrame, path: str, contract: TableContract, defaults: dict[str, Column] | None = None
) -> None:
    """Append those rows whose id the table at ``path`` doesn't hold yet.

    So an append that was cut short can be repeated until all rows are there.
    """
    stored = read_or_empty(spark, path, contract.schema)
    append_rows(missing_children(rows, "id", stored, "id"), path, contract.schema, defaults)
