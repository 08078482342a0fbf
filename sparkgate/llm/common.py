"""Helpers shared by the corpus operators: table reads, stored intermediate
tables and Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from sparkgate.session import new_location


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared working folder and read it back.

    This cuts the lineage: a lost executor costs only the tasks it was running,
    and later passes read the compact table instead of the texts.
    """
    spark = df.sparkSession
    path = new_location(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def map_batches(
    df: DataFrame,
    rows: Callable[[Iterator[dict[str, list]]], Iterator[dict[str, list]]],
    schema: str,
) -> DataFrame:
    """Run ``rows`` over each partition, as an iterator of column dictionaries.

    Batches are bounded in rows and in bytes by Spark's Arrow settings.
    """
    from pyspark.sql.pandas.types import to_arrow_schema
    from pyspark.sql.types import _parse_datatype_string

    arrow = to_arrow_schema(_parse_datatype_string(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for out in rows(batch.to_pydict() for batch in batches):
            yield pa.RecordBatch.from_arrays(
                [pa.array(out[f.name], type=f.type) for f in arrow], schema=arrow
            )

    return df.mapInArrow(run, schema)
