"""Near-duplicate embeddings by product quantisation, without losing a link.

Vectors are scaled to length one and filed in the inverted list of the nearest
coarse centroid; what the centroid leaves over is stored as one short code per
subspace.  A vector probes every list that can hold a partner: the distance to the
plane between two centroids tells.  Distances to coded vectors come from lookup
tables.  A code's own error is known, so a candidate is dropped only if its distance
less that error is too large.  The survivors' cosines are computed exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkgate.llm.common import map_batches, read_table, stored
from sparkgate.llm.components import connected_components, linked_groups
from sparkgate.llm.vectors import matrix

COSINE = 0.98
#: Distinct vectors that the centroids are fitted on: this many, or PER_CENTROID for each list if that is more.
SAMPLE, PER_CENTROID = 10_000, 32
#: Subspaces, and codes in each.
SUBSPACES, CODES = 8, 64
#: Vectors per list at which another list pays off; vectors in a block.
PER_LIST, BLOCK = 4096, 1024
#: Distances between rows and centroids that a task holds at once.
CELLS = 1 << 22


class Codebook(NamedTuple):
    centroids: np.ndarray  # lists x width
    words: np.ndarray  # subspaces x codes x width of a subspace


def list_count(n: int) -> int:
    """Inverted lists for ``n`` vectors: one per PER_LIST up to 64 lists, then growing
    with the square root, so that neither the lists nor the centroids, which every task
    holds, outgrow the table."""
    return min(1 + n // PER_LIST, max(64, int(n**0.5) // 8))


def nearest(x: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((centroids**2).sum(1) - 2 * x @ centroids.T).argmin(1)


def fit_centroids(x: np.ndarray, n: int, rounds: int = 8) -> np.ndarray:
    """Lloyd's algorithm from evenly spaced rows."""
    centroids = x[np.linspace(0, len(x) - 1, min(n, len(x))).astype(int)].copy()
    for _ in range(rounds):
        member = nearest(x, centroids)
        for i in np.unique(member):
            centroids[i] = x[member == i].mean(0)
    return centroids


def unit_rows(vectors: list[list[float]], width: int) -> np.ndarray:
    x = matrix(vectors, width)
    x /= np.abs(x).max(1, keepdims=True)  # lengths of very large or small vectors stay finite
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def fit_codebook(vectors: list[list[float]], width: int, lists: int) -> Codebook:
    x = unit_rows(vectors, width)
    centroids = fit_centroids(x, lists)
    rest = subspaces(x - centroids[nearest(x, centroids)])
    return Codebook(centroids, np.stack([
        np.resize(fit_centroids(part, CODES), (CODES, part.shape[1])) for part in rest
    ]))


def subspaces(x: np.ndarray) -> np.ndarray:
    """Rows cut into SUBSPACES equal parts, filled up with zeros: subspace x row x part."""
    part = -(-x.shape[1] // SUBSPACES)
    padded = np.pad(x, ((0, 0), (0, part * SUBSPACES - x.shape[1])))
    return padded.reshape(len(x), SUBSPACES, part).swapaxes(0, 1)


def probes(x: np.ndarray, own: np.ndarray, centroids: np.ndarray, radius: float) -> np.ndarray:
    """Which lists may hold a vector within ``radius`` of each row."""
    squares = (centroids**2).sum(1) - 2 * x @ centroids.T
    near, which = np.unique(own, return_inverse=True)
    lengths = (centroids**2).sum(1)
    apart = np.sqrt(np.maximum(lengths[near][:, None] + lengths - 2 * centroids[near] @ centroids.T, 0) + 1e-12)[which]
    return squares - squares[np.arange(len(x)), own][:, None] <= 2 * apart * radius + 1e-9


FILED, OWN, OTHER = 0, 1, 2
BLOCKS = "label int, list int, kind int, ids binary, copies binary, data binary"
LINKS = "id long, links long, other long"


def _blocks(distinct: DataFrame, book: Codebook, width: int, radius: float, n: int) -> DataFrame:
    """Blocks of the vectors filed in each list (FILED) and of those probing it, from
    the list itself (OWN) or from another one (OTHER)."""

    def file(batches: Iterator[dict[str, list]]) -> Iterator[dict[str, list]]:
        step = max(1, CELLS // len(book.centroids))
        for batch in ({c: v[at : at + step] for c, v in b.items()} for b in batches for at in range(0, len(b["vec_id"]), step)):
            x = unit_rows(batch["embedding"], width)
            own = nearest(x, book.centroids)
            may = probes(x, own, book.centroids, radius)
            may &= np.arange(len(book.centroids)) >= own[:, None]  # each pair of lists meets once
            row, probed = np.nonzero(may)
            which = np.concatenate((np.arange(len(x)), row))
            yield {
                "label": [batch["label"][i] for i in which],
                "list": np.concatenate((own, probed)),
                "kind": np.concatenate((np.full(len(x), FILED), np.where(probed == own[row], OWN, OTHER))),
                "vec_id": [batch["vec_id"][i] for i in which],
                "copies": [batch["copies"][i] for i in which],
                "unit": [x[i].tobytes() for i in which],
            }

    def pack(batches: Iterator[dict[str, list]]) -> Iterator[dict[str, list]]:
        def block() -> dict[str, list]:
            return dict(zip(("label", "list", "kind"), ([k] for k in current))) | {
                "ids": [np.array(ids, "<i8").tobytes()], "copies": [np.array(copies, "<i8").tobytes()],
                "data": [b"".join(data)],
            }

        current, ids, copies, data = None, [], [], []
        for batch in batches:
            for label, list_, kind, i, n_copies, unit in zip(*batch.values()):
                if (label, list_, kind) != current or len(ids) == BLOCK:
                    if ids:
                        yield block()
                    current, ids, copies, data = (label, list_, kind), [], [], []
                ids.append(i)
                copies.append(n_copies)
                data.append(unit)
        if ids:
            yield block()

    cell = ("label", "list", "kind")
    spread = F.pmod(F.xxhash64("vec_id"), F.lit(1 + n // (64 * BLOCK)))  # a list may hold most vectors
    filed = map_batches(distinct, file, "label int, list int, kind int, vec_id long, copies long, unit binary")
    return map_batches(filed.repartition(*cell, spread).sortWithinPartitions(*cell), pack, BLOCKS)


def link_vectors(vectors: DataFrame, cosine: float = COSINE, sample: int = SAMPLE) -> DataFrame:
    """(vec_id, n_links, component_id) for every row of ``vectors``.

    Vectors link if their labels are equal and their cosine is at least ``cosine``.
    Those that are null or zero or hold null or non-finite components, and those
    without a label, link with nothing.  Shorter vectors count as filled up with
    zeros.  Equal vectors are compared once and counted once for every id.  An id with
    several vectors keeps a row for each and may link through any of them.
    """
    rows = vectors.select("vec_id", "embedding", "label")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.coalesce(
        F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite & F.exists("embedding", lambda x: x != 0),
        F.lit(False),
    )
    distinct = stored(
        rows.where(usable).groupBy("label", "embedding").agg(F.min("vec_id").alias("vec_id"), F.count_distinct("vec_id").alias("copies")),
        "distinct-vectors",
    )
    n, width = distinct.agg(F.count("*"), F.max(F.size("embedding"))).first()
    ids = distinct.select("vec_id").distinct()
    found = ids.select("vec_id", F.lit(0).cast("long").alias("links"), F.col("vec_id").alias("component"))
    if n > 1:
        lists = list_count(n)
        picked = distinct.orderBy(F.xxhash64("vec_id")).limit(max(sample, PER_CENTROID * lists)).select("embedding").collect()
        book = fit_codebook([r[0] for r in picked], width, lists)
        links = stored(_links(distinct, book, width, cosine, n), "vector-links")
        degrees = links.groupBy("id").agg(F.sum("links").alias("links"))
        groups = connected_components(links.select(F.col("id").alias("a"), F.col("other").alias("b")))
        found = (
            ids.withColumnRenamed("vec_id", "id").join(degrees, "id", "left").join(groups, "id", "left")
            .select(F.col("id").alias("vec_id"), F.coalesce("links", F.lit(0)).alias("links"), F.coalesce("component", "id").alias("component"))
        )
    classes = distinct.join(found, "vec_id").select(
        "label", "embedding", (F.col("links") + F.col("copies") - 1).alias("links"), "component"
    )
    good = rows.where(usable).join(classes, ["label", "embedding"]).select("vec_id", "links", "component")
    rest = rows.where(~usable).select("vec_id", F.lit(0).cast("long"), "vec_id")
    return good.union(rest).toDF("vec_id", "n_links", "component_id")


def _links(distinct: DataFrame, book: Codebook, width: int, cosine: float, n: int) -> DataFrame:
    """Per block pair and linked vector: how many vectors it links with there, and one
    vector of its group."""
    radius = (2 - 2 * cosine) ** 0.5
    blocks = stored(_blocks(distinct, book, width, radius, n), "vector-blocks")
    names = ("ids", "copies", "data")
    filed = blocks.where(F.col("kind") == FILED).drop("kind")
    asking = blocks.where(F.col("kind") != FILED).select("label", "list", "kind", *(F.col(c).alias(f"q_{c}") for c in names))

    def compare(batches: Iterator[dict[str, list]]) -> Iterator[dict[str, list]]:
        for batch in batches:
            for list_, kind, *row in zip(*(batch[c] for c in ("list", "kind", *names, *(f"q_{c}" for c in names)))):
                ids, copies, q_ids, q_copies = (np.frombuffer(row[i], "<i8") for i in (0, 1, 3, 4))
                x, q = (np.frombuffer(row[i]).reshape(-1, width) for i in (2, 5))
                rest, asked = subspaces(x - book.centroids[list_]), subspaces(q - book.centroids[list_])
                codes = np.stack([nearest(r, w) for r, w in zip(rest, book.words)])
                error = np.sqrt(sum(((r - w[c]) ** 2).sum(1) for r, w, c in zip(rest, book.words, codes)))
                distance = np.zeros((len(q), len(x)))
                for part, w, c in zip(asked, book.words, codes):
                    table = (part**2).sum(1)[:, None] + (w**2).sum(1) - 2 * part @ w.T
                    distance += table[:, c]
                a, b = np.nonzero(np.sqrt(np.maximum(distance, 0)) <= radius + error + 1e-6)
                linked = np.zeros(distance.shape, bool)
                for at in range(0, len(a), 1 << 16):
                    i, j = a[at : at + (1 << 16)], b[at : at + (1 << 16)]
                    linked[i, j] = (np.einsum("ij,ij->i", q[i], x[j]) >= cosine) & (q_ids[i] != ids[j])
                if not linked.any():
                    continue
                both = np.concatenate((q_ids, ids))
                reach = both[:, None] == both
                reach[: len(q), len(q) :] |= linked
                reach[len(q) :, : len(q)] |= linked.T
                group = both[linked_groups(reach)]
                # Within a list, both vectors of a pair ask for the other.
                answers = np.zeros(len(x), int) if kind == OWN else linked.T @ q_copies
                degree = np.concatenate((linked @ copies, answers))
                keep = np.concatenate((linked.any(1), linked.any(0)))
                yield {"id": both[keep], "links": degree[keep], "other": group[keep]}

    return map_batches(filed.join(asking, ["label", "list"]), compare, LINKS)


def vector_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many near-duplicates each vector has, and which one of their group is kept."""
    linked = link_vectors(read_table(spark, data_dir, "embeddings"))
    return linked.withColumn("kept", F.col("vec_id") == F.col("component_id"))
