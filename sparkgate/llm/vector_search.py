"""Exact top-k search by inner product over integer vectors.

A segment's mean and deviation bound its share of an inner product: by
Cauchy-Schwarz, the products of the means plus those of the deviations, times the
segment's length, are never exceeded.  In terms of distances, for fixed lengths
of both vectors, this is the lower bound from segment statistics.  Bounds over few
long segments discard most candidates, bounds over shorter ones some more, and
only survivors are scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkgate.llm.common import map_batches, read_table, stored
from sparkgate.llm.vectors import unpack, vector_blocks

SCALE = 1024
#: Segments per vector, coarse to fine.
LEVELS = (4, 16)
CANDIDATES, QUERIES = 4096, 512
MATCHES = "query_id long, vec_id long, score long"


def segment_statistics(x: np.ndarray, segments: int) -> np.ndarray:
    """Means and deviations of each segment, scaled so that the inner product of
    two rows bounds that of the vectors."""
    length = -(-x.shape[1] // segments) or 1
    padded = np.zeros((len(x), length * segments))
    padded[:, : x.shape[1]] = x
    parts = padded.reshape(len(x), segments, length)
    return np.concatenate((parts.mean(2), parts.std(2)), axis=1) * length**0.5


def without_copies(ids: np.ndarray, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A block without the repeats of rows that are equal in id and vector."""
    if len(np.unique(ids)) == len(ids):
        return ids, x
    rows = np.column_stack((ids, np.ascontiguousarray(x + 0.0).view("<i8")))  # adding 0 turns -0 into 0
    first = np.unique(rows, axis=0, return_index=True)[1]
    return ids[first], x[first]


def exact_scores(x: np.ndarray, query: np.ndarray) -> np.ndarray:
    """Integer inner products; those beyond 64 bits are held at the limit."""
    if np.abs(x).max(initial=0) * np.abs(query).max(initial=0) * max(1, len(query)) < 2**53:
        return (x @ query).astype(np.int64)
    whole = [sum(int(a) * int(b) for a, b in zip(row, query)) for row in x]
    return np.array([min(max(s, -(2**63)), 2**63 - 1) for s in whole], np.int64)


def best_in_block(
    ids: np.ndarray, x: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query the ids and scores of its ``k`` best candidates in a block."""
    levels = [(segment_statistics(x, n), segment_statistics(queries, n)) for n in LEVELS]
    coarse = levels[0][1] @ levels[0][0].T
    for q, (query_id, query) in enumerate(zip(query_ids, queries)):
        bound = coarse[q]
        others = np.flatnonzero(ids != query_id)
        if len(others) > k:
            promising = others[np.argpartition(-bound[others], k - 1)[:k]]
            least = float(exact_scores(x[promising], query).min())
            slack = 1e-9 * (abs(least) + np.abs(bound).max()) + 1e-6  # rounding of the bounds
            others = others[bound[others] >= least - slack]
            for own, asked in levels[1:]:
                others = others[own[others] @ asked[q] >= least - slack]
        scores = exact_scores(x[others], query)
        best = np.lexsort((ids[others], -scores.astype(object) if (scores == -(2**63)).any() else -scores))[:k]
        yield int(query_id), ids[others][best], scores[best]


def top_matches(vectors: DataFrame, queries: DataFrame, k: int, scale: int = SCALE) -> DataFrame:
    """The ``k`` highest scores of every query among ``vectors``, with their rank.

    Both frames hold vec_id and embedding; components become floor(scale * x).  A
    query isn't its own candidate, ties go to the smaller id.  Vectors that are null
    or hold null or non-finite components take no part, nor do rows without an id;
    a shorter vector counts as filled up with zeros.  A repeated row counts once;
    different vectors under one id are candidates, and queries, of their own.

    The queries are packed and written once.  Their blocks meet blocks of candidates,
    so each task holds two blocks and returns at most ``k`` rows per query and block.
    """

    def search(batches: Iterator[dict[str, list]]) -> Iterator[dict[str, list]]:
        for batch in batches:
            for row in zip(*(batch[c] for c in ("ids", "width", "data", "q_ids", "q_width", "q_data"))):
                (ids, x), (query_ids, asked) = unpack(*row[:3]), unpack(*row[3:])
                width = max(x.shape[1], asked.shape[1])
                x, asked = (
                    np.floor(scale * np.pad(m, ((0, 0), (0, width - m.shape[1])))) for m in (x, asked)
                )
                found = list(best_in_block(*without_copies(ids, x), *without_copies(query_ids, asked), k))
                yield {
                    "query_id": np.repeat([f[0] for f in found], [len(f[1]) for f in found]),
                    "vec_id": np.concatenate([f[1] for f in found]),
                    "score": np.concatenate([f[2] for f in found]),
                }

    asked = stored(vector_blocks(queries, QUERIES), "query-blocks").select(
        F.col("ids").alias("q_ids"), F.col("width").alias("q_width"), F.col("data").alias("q_data")
    )
    pairs = vector_blocks(vectors, CANDIDATES).drop("block").crossJoin(asked)
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        map_batches(pairs, search, MATCHES)
        .withColumn("rank", F.dense_rank().over(ranked))  # repeats from other blocks share a rank
        .where(F.col("rank") <= k)
        .dropDuplicates(["query_id", "rank"])
        .select("query_id", "rank", "vec_id", "score")
    )


def vector_search_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten best matches of every hundredth vector among all vectors."""
    vectors = read_table(spark, data_dir, "embeddings")
    return top_matches(vectors, vectors.where(F.col("vec_id") % 100 == 0), k=10)
