"""Streaming reads of the gate's tables and exactly-once per-epoch sinks."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from sparkgate.sources.tables import table_path


def stream_table(
    spark: SparkSession, data_dir: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` as a stream of appended files.

    A table stored as a folder of part files is watched directly.  A table
    stored as a single file is watched through its folder with a file-name
    filter, because the file source needs a folder to list.
    """
    path = table_path(data_dir, name)
    # The schema comes from the Parquet footers; no file list reaches the driver.
    reader = spark.readStream.schema(spark.read.parquet(path).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # Tables on shared storage are folders; only a local table may be one file.
    local = path[len("file:"):] if path.startswith("file:") else path
    single_file = "://" not in local and os.path.isfile(local)
    if single_file:
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir.rstrip("/"))
    return reader.parquet(path)


def epoch_writer(
    outputs: dict[str, Callable[[DataFrame, int], DataFrame]], base: str
) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function writing each output to ``<base>/<name>/epoch=<id>``.

    Each epoch's folder is overwritten, so a micro-batch replayed after a
    failure replaces its own earlier attempt instead of adding to it: with
    the query's checkpoint this gives exactly-once output.
    """

    def write(batch: DataFrame, epoch_id: int) -> None:
        for name, fn in outputs.items():
            fn(batch, epoch_id).write.mode("overwrite").parquet(f"{base}/{name}/epoch={epoch_id}")

    return write


def run_available(query_builder, checkpoint: str):
    """Start a query that processes everything available, then wait for it."""
    query = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    return query
