"""Typed table reads and the shop tables' declared contracts.

A table lives at ``<data_dir>/<name>.parquet`` (a file or a folder of part
files).  ``read_table`` is a plain scan: Catalyst prunes columns and pushes
filters into the Parquet reader, so callers select only what they use.
``read_declared`` additionally enforces a declared schema: a missing table or
column is an error that names it, extra columns are dropped and every column
is cast to its declared type.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException


@dataclass(frozen=True)
class TableContract:
    """Declared shape and rules of one table.

    ``max_bytes`` holds UTF-8 length limits of string columns, ``primary_key``
    and ``unique`` the key rules, ``required`` the columns that may not be
    null (an empty string counts as null), ``allowed`` the closed value sets and
    ``references`` the table and column whose values a column may hold.
    """

    name: str
    schema: T.StructType
    primary_key: tuple[str, ...] = ()
    unique: tuple[tuple[str, ...], ...] = ()
    required: tuple[str, ...] = ()
    max_bytes: dict[str, int] = field(default_factory=dict)
    allowed: dict[str, tuple[str, ...]] = field(default_factory=dict)
    non_negative: tuple[str, ...] = ()
    references: dict[str, tuple[str, str]] = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


# The order states the shop accepts; anything else is an invalid status.
ORDER_STATUSES = ("PENDING", "PROCESSING", "COMPLETED", "CANCELLED")

MONEY = T.DecimalType(10, 2)

ORDERS = TableContract(
    name="shop_orders",
    schema=T.StructType(
        [
            T.StructField("id", T.LongType()),
            T.StructField("customer_id", T.LongType()),
            T.StructField("order_status", T.StringType()),
            T.StructField("total", MONEY),
            T.StructField("created_date", T.TimestampNTZType()),
            T.StructField("updated_date", T.TimestampNTZType()),
        ]
    ),
    primary_key=("id",),
    max_bytes={"order_status": 20},
    allowed={"order_status": ORDER_STATUSES},
    non_negative=("total",),
)

INVOICES = TableContract(
    name="shop_invoices",
    schema=T.StructType(
        [
            T.StructField("id", T.LongType()),
            T.StructField("order_id", T.LongType()),
            T.StructField("invoice_number", T.StringType()),
            T.StructField("amount", MONEY),
            T.StructField("created_date", T.TimestampNTZType()),
        ]
    ),
    primary_key=("id",),
    unique=(("invoice_number",),),
    max_bytes={"invoice_number": 50},
    references={"order_id": ("shop_orders", "id")},
)

CUSTOMERS = TableContract(
    name="shop_customers",
    schema=T.StructType(
        [
            T.StructField("id", T.LongType()),
            T.StructField("name", T.StringType()),
            T.StructField("email", T.StringType()),
        ]
    ),
    primary_key=("id",),
    unique=(("email",),),
    required=("name",),
    max_bytes={"name": 100, "email": 100},
)

SHOP_CONTRACTS = {c.name: c for c in (ORDERS, INVOICES, CUSTOMERS)}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one table of ``data_dir`` as stored."""
    return spark.read.parquet(table_path(data_dir, name))


class ContractError(ValueError):
    """A table or a declared column is missing."""


def conform(df: DataFrame, contract: TableContract) -> DataFrame:
    """Select the declared columns of ``df`` in order, cast to their types."""
    present = set(df.columns)
    missing = [c for c in contract.columns if c not in present]
    if missing:
        raise ContractError(
            f"table {contract.name} lacks declared column(s): {', '.join(missing)}"
        )
    return df.select(
        [F.col(f.name).cast(f.dataType).alias(f.name) for f in contract.schema.fields]
    )


def read_declared(
    spark: SparkSession, data_dir: str, contract: TableContract
) -> DataFrame:
    """Scan a table under its declared contract, failing on a missing table or column."""
    try:
        df = read_table(spark, data_dir, contract.name)
    except AnalysisException as exc:
        raise ContractError(f"table {contract.name} not found under {data_dir}") from exc
    return conform(df, contract)


def typed_table_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every shop_orders row under the declared orders contract."""
    return read_declared(spark, data_dir, ORDERS)


TYPED_TABLE_LOAD_SQL = (
    "SELECT id, customer_id, order_status, total, created_date, updated_date FROM shop_orders"
)
