"""Sharding by a k-d tree over document metadata.

The corpus is split in two at a weighted median of its widest metadata dimension,
and each half again, until there are as many leaves as shards, all of nearly the
target bytes.  Medians come from histograms: the first narrows the median down to a
4096th of the dimension, the next ones refine only that bin.  So the driver sees a
few thousand sums per split, whatever the size of the corpus, and no data are sorted.

Texts whose copies fill a good part of a shard would make such halves uneven.  They are
placed first, the largest ones first, each in the emptiest shard; the tree then fills what
room is left.  Only copies that no shard has room for are split.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkgate.llm.common import read_table, stored

SHARDS = 16
BINS = 4096
#: A median's last bin isn't refined further if it holds less than this share of a shard.
FINE = 0.001
#: Equal texts that hold more than this share of a shard are placed before the others.
LARGE = 0.02


def text_dimensions() -> dict[str, Column]:
    """Metadata in 0 .. BINS - 1 that depend on the text only, so copies share them."""
    chars = F.coalesce(F.length("text"), F.lit(0))
    size = F.coalesce(F.octet_length("text"), F.lit(0))
    lines = F.coalesce(F.regexp_count("text", F.lit("\n")), F.lit(0))
    shares = {
        "length": F.log2(1 + chars) / 32,
        "script": (size / F.greatest(chars, F.lit(1)) - 1) / 3,
        "lines": F.sqrt(lines / F.greatest(chars, F.lit(1))),
    }
    return {k: F.greatest(F.lit(0), F.least(F.lit(BINS - 1), F.floor(v * BINS))).cast("int") for k, v in shares.items()}


@dataclass
class Leaf:
    """A part of the corpus that becomes ``shards`` shards from ``first`` on."""

    first: int
    shards: int
    room: tuple[float, ...] = ()  # bytes that each of its shards still takes
    dimension: str = ""
    prefix: tuple[int, ...] = ()
    wanted: float = 0.0  # bytes still to go to the left of the cut, within the prefix
    done: bool = False


def _digits(dimension: str) -> list[Column]:
    """What orders rows along a dimension, coarse to fine: the value, then the length,
    then hashes of the text and last of the row."""
    text, row = F.col("text_hash"), F.col("row_hash")
    parts = [F.pmod(F.shiftright(h, by), F.lit(BINS)) for h, by in ((text, 0), (text, 12), (text, 24), (row, 0), (row, 12))]
    return [F.col(dimension), F.col("length"), *parts]


TEXT_DIGITS = 5


def _held(leaf: Leaf) -> Column:
    return F.col("leaf") == leaf.first


def _below(leaf: Leaf) -> Column:
    """Whether a row lies at or before the leaf's cut."""
    digits = _digits(leaf.dimension)
    result = digits[len(leaf.prefix) - 1] <= leaf.prefix[-1]
    for digit, at in reversed(list(zip(digits, leaf.prefix[:-1]))):
        result = (digit < at) | ((digit == at) & result)
    return result


def _find_cuts(rows: DataFrame, leaves: list[Leaf], target: float) -> None:
    """Set each leaf's prefix to the last digits that belong to its left half."""
    for depth in range(len(_digits("length"))):
        active = [leaf for leaf in leaves if not leaf.done]
        if not active:
            return
        inside = [
            reduce(and_, (d == p for d, p in zip(_digits(leaf.dimension), leaf.prefix)), _held(leaf)) for leaf in active
        ]
        which = F.coalesce(*(F.when(test, i) for i, test in enumerate(inside)))
        digit = F.coalesce(*(F.when(test, _digits(leaf.dimension)[depth]) for leaf, test in zip(active, inside)))
        sums = (
            rows.where(reduce(or_, inside)).groupBy(which.alias("leaf"), digit.alias("digit"))
            .agg(F.sum("size").alias("bytes"), F.count("*").alias("n")).orderBy("leaf", "digit").collect()
        )
        for i, leaf in enumerate(active):
            bins, before = [r for r in sums if r["leaf"] == i], 0
            for r in bins:
                if before + r["bytes"] >= leaf.wanted or r is bins[-1]:
                    break
                before += r["bytes"]
            leaf.wanted -= before
            leaf.prefix = (*leaf.prefix, r["digit"])
            together = depth == TEXT_DIGITS - 1 and r["bytes"] <= LARGE * target
            if r["n"] == 1 or r["bytes"] <= FINE * target or together or depth == TEXT_DIGITS + 1:
                leaf.done = True
                if leaf.wanted < r["bytes"] / 2:  # the bin goes to the nearer side
                    leaf.prefix = (*leaf.prefix[:-1], r["digit"] - 1)


def _large_groups(rows: DataFrame, shards: int, target: float) -> tuple[list[tuple[int, int]], list[float]]:
    """The shard of every large group of equal texts that fits, and the room left in each shard.

    There are at most ``shards / LARGE`` such groups.
    """
    groups = (
        rows.groupBy("text_hash").agg(F.sum("size").alias("bytes"))
        .where(F.col("bytes") > LARGE * target).orderBy(F.desc("bytes"), "text_hash").collect()
    )
    placed, room = [], [target] * shards
    for r in groups:
        emptiest = max(range(shards), key=lambda i: room[i])
        if r["bytes"] <= room[emptiest]:
            room[emptiest] -= r["bytes"]
            placed.append((r["text_hash"], emptiest))
    return placed, room


def shard_documents(
    docs: DataFrame, shards: int = SHARDS, dimensions: dict[str, Column] | None = None
) -> DataFrame:
    """(doc_id, size, text_crc32, shard, slot): a shard of near equal bytes for every row.

    A row's size is its text's UTF-8 bytes plus one; a null text has none.  Rows with
    equal texts share a shard as long as one has room for them.  Slots number a
    shard's rows from 0.  ``dimensions`` must include "length"; further ones may use
    other columns, at the price of separating copies.  An empty table gives no rows.
    """
    dimensions = dimensions or text_dimensions()
    text = F.coalesce("text", F.lit(""))
    rows = stored(
        docs.select(
            "doc_id",
            (F.octet_length(text) + 1).cast("long").alias("size"),
            F.crc32(text).alias("text_crc32"),
            F.xxhash64(text).alias("text_hash"),
            F.xxhash64("doc_id", text).alias("row_hash"),
            F.lit(0).alias("leaf"),
            *(column.alias(name) for name, column in dimensions.items()),
        ),
        "shard-sizes",
    )
    total, n_rows = rows.agg(F.coalesce(F.sum("size"), F.lit(0)), F.count("*")).first()
    target = total / shards
    large, room = _large_groups(rows, shards, target)
    placed = docs.sparkSession.createDataFrame(large, "text_hash long, large int")
    rows = rows.join(F.broadcast(placed), "text_hash", "left")
    fixed = rows.where("large is not null").withColumn("leaf", F.col("large")).drop("large")
    rows = rows.where("large is null").drop("large")
    leaves = [Leaf(0, shards, tuple(room))]
    while total and any(leaf.shards > 1 for leaf in leaves):
        split = [leaf for leaf in leaves if leaf.shards > 1]
        widths = {
            r["leaf"]: r for r in rows.groupBy("leaf").agg(
                F.sum("size").alias("bytes"), *((F.max(d) - F.min(d)).alias(d) for d in dimensions)
            ).collect()
        }
        leaves = [leaf for leaf in leaves if leaf.shards == 1]
        split = [leaf for leaf in split if leaf.first in widths]
        for leaf in split:
            width = widths[leaf.first]
            leaf.dimension = max(dimensions, key=lambda d: width[d])
            leaf.wanted = width["bytes"] * sum(leaf.room[: leaf.shards // 2]) / max(1, sum(leaf.room))
        _find_cuts(rows, split, target)
        moved = [F.when(_held(leaf) & ~_below(leaf), leaf.first + leaf.shards // 2) for leaf in split]
        rows = stored(rows.withColumn("leaf", F.coalesce(*moved, "leaf")), "shard-leaves")
        for leaf in split:
            left = leaf.shards // 2
            leaves += [
                Leaf(leaf.first, left, leaf.room[:left]), Leaf(leaf.first + left, leaf.shards - left, leaf.room[left:])
            ]
    # Rows are numbered within cells of bounded size; a cell starts where the ones before it end.
    cell = F.pmod("row_hash", F.lit(16 + n_rows // 100_000))
    placed = rows.unionByName(fixed).withColumnRenamed("leaf", "shard").withColumn("cell", cell)
    earlier = Window.partitionBy("shard").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("shard", "cell").count().select(
        "shard", "cell", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("start")
    )
    within = Window.partitionBy("shard", "cell").orderBy("doc_id", "row_hash")
    return (
        placed.withColumn("place", F.row_number().over(within) - 1)
        .join(starts, ["shard", "cell"])
        .select("doc_id", "size", "text_crc32", "shard", (F.col("start") + F.col("place")).alias("slot"))
    )


def sharding_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Put all documents into 16 shards of near equal bytes."""
    return shard_documents(read_table(spark, data_dir, "documents")).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
