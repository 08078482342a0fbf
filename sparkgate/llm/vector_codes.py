"""Short codes for vectors: product quantisation with integer arithmetic.

A vector is cut into equal parts, and each part is replaced by the number of the
nearest entry in that part's codebook.  The codebooks are learnt from all vectors by
k-means, whose rounds skip most distances thanks to two bounds:

* the exact distance to the entry that a part has now, and
* the distance to its second-nearest entry when all distances were last computed.
  That number keeps the round it is from.  Since then no entry can have come nearer
  than it has moved in total, that is, from its place in that round to its place now.
  This net way is shorter than the sum of its steps, so all codebooks are kept.

A part whose own entry is nearer than the bound keeps it; all others are compared
with every entry again.  The codes are those of a full search, ties included.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkgate.llm.common import map_batches, read_table, stored

PARTS, ENTRIES, ROUNDS = 16, 64, 2
#: Components count in steps of 1/256, and those beyond +-4096 as that number.
SCALE, LARGEST = 256, 1 << 20
#: Leaves room for rounding: bounds are kept as 32-bit numbers.
SAFE = 1 - 1e-6


def integer_vectors(vectors: DataFrame) -> DataFrame:
    """(vec_id, label, vector) of the usable rows, with components as 32-bit integers.

    All vectors get the length of the longest one, rounded up to whole parts and filled
    with zeros.  Rows whose vector is null or holds null or non-finite components are left out.
    """
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    usable = vectors.select("vec_id", "label", "embedding").where(finite)
    longest = usable.agg(F.max(F.size("embedding"))).first()[0] or 0
    width = max(1, -(-longest // PARTS)) * PARTS

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column("embedding")
            values = np.zeros((len(column), width))
            inside = np.arange(width) < column.value_lengths().to_numpy(zero_copy_only=False)[:, None]
            values[inside] = column.flatten().to_numpy(zero_copy_only=False)
            whole = np.floor(np.clip(values * SCALE, -LARGEST, LARGEST)).astype("<i4")
            rows = pa.array([row.tobytes() for row in whole], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("label"), rows], schema=arrow)

    from pyspark.sql.pandas.types import to_arrow_schema

    schema = usable.select("vec_id", "label", F.lit(b"").alias("vector")).schema
    arrow = to_arrow_schema(schema)
    return stored(usable.mapInArrow(convert, schema), "integer-vectors")


def first_codebooks(vectors: DataFrame) -> np.ndarray:
    """Codebooks (part, entry, position) made of the vectors with the smallest ids."""
    rows = vectors.orderBy(F.asc_nulls_last("vec_id"), "vector").limit(ENTRIES).collect()
    data = [np.frombuffer(r.vector, "<i4").astype(np.int64).reshape(PARTS, -1) for r in rows]
    return np.stack(data, axis=1) if data else np.empty((PARTS, 0, 0), np.int64)


def net_ways(history: np.ndarray) -> np.ndarray:
    """For each earlier round and entry, the longest way that any other entry has moved since."""
    moved = np.sqrt(((history[-1] - history) ** 2).sum(axis=2).astype(float))
    others = np.where(np.eye(moved.shape[1], dtype=bool), 0, moved[:, None, :])
    return others.max(axis=2)


def nearest_entries(
    points: np.ndarray, history: np.ndarray, code: np.ndarray, bound: np.ndarray, since: np.ndarray
) -> np.ndarray:
    """Bring one part's codes up to date with the newest codebook in ``history``.

    ``history`` is (round, entry, position).  ``code``, ``bound`` and ``since`` (the
    entry of each point, its bound and the bound's round) are changed in place.
    Returns the squared distances to the entries.
    """
    entries = history[-1]
    own = ((points - entries[code]) ** 2).sum(axis=1)
    unsure = np.flatnonzero(np.sqrt(own) + net_ways(history)[since, code] >= bound * SAFE)
    some, centres = points[unsure].astype(float), entries.astype(float)
    # Every number here is an integer below 2**53, so these distances are exact.
    distances = (some**2).sum(axis=1)[:, None] - 2 * (some @ centres.T) + (centres**2).sum(axis=1)
    best, row = distances.argmin(axis=1), np.arange(len(unsure))
    own[unsure] = distances[row, best]
    distances[row, best] = np.inf
    code[unsure], bound[unsure], since[unsure] = best, np.sqrt(distances.min(axis=1)), len(history) - 1
    return own


STATE = "code binary, bound binary, since binary, error long, sums array<long>"


def assigned(vectors: DataFrame, history: np.ndarray) -> DataFrame:
    """One pass over all vectors: their codes under the newest of the codebooks.

    ``history`` is (round, part, entry, position).  Besides the vectors' rows, each task
    adds one with ``sums``: per part and entry the number and the sum of its points.
    """
    parts, entries, size = history.shape[1:]

    def assign(batches: Iterator[dict[str, list]]) -> Iterator[dict[str, list]]:
        sums = np.zeros((parts, entries, size + 1), np.int64)
        for batch in batches:
            n = len(batch["vector"])
            points = np.frombuffer(b"".join(batch["vector"]), "<i4").reshape(n, parts, size).astype(np.int64)
            code, since = np.zeros((2, parts, n), np.uint8)
            bound = np.zeros((parts, n), "<f4")
            if len(history) > 1:
                code, bound, since = (
                    np.frombuffer(b"".join(batch[c]), t).reshape(n, parts).T.copy()
                    for c, t in (("code", np.uint8), ("bound", "<f4"), ("since", np.uint8))
                )
            error = np.zeros(n, np.int64)
            for p in range(parts):
                error += nearest_entries(points[:, p], history[:, p], code[p], bound[p], since[p])
                sums[p, :, 0] += np.bincount(code[p], minlength=entries)
                for i in range(size):
                    sums[p, :, i + 1] += np.bincount(code[p], points[:, p, i], entries).astype(np.int64)
            state = {c: [row.tobytes() for row in a.T] for c, a in (("code", code), ("bound", bound), ("since", since))}
            yield {c: batch[c] for c in ("vec_id", "label", "vector")} | state | {"error": error, "sums": [None] * n}
        nothing = dict.fromkeys(("vec_id", "label", "vector", "code", "bound", "since", "error"), [None])
        yield nothing | {"sums": [sums.ravel()]}

    kept = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in vectors.schema if f.name in ("vec_id", "label", "vector"))
    return stored(map_batches(vectors, assign, f"{kept}, {STATE}"), "vector-codes")


def next_codebooks(state: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Each entry becomes the mean of its points, rounded down; unused ones stay."""
    sums = state.where("sums is not null").select(F.posexplode("sums")).groupBy("pos").agg(F.sum("col")).collect()
    flat = np.array([total for _, total in sorted(sums)], np.int64)
    total = flat.reshape(*codebooks.shape[:2], -1)
    count = total[:, :, :1]
    return np.where(count > 0, total[:, :, 1:] // np.maximum(count, 1), codebooks)


def vector_codes(vectors: DataFrame, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """(vec_id, label, code, error) of every usable vector, and the final codebooks.

    ``code`` has one byte for each part; ``error`` is the squared distance between the
    vector and its code.  Repeated rows are coded alike, each on its own; rows without an
    id come last when the first codebooks are chosen.  An empty table has no codes and
    empty codebooks.  Other columns are ignored.
    """
    state = integer_vectors(vectors)
    history = first_codebooks(state)[None]
    if not history.size:
        return state.select("vec_id", "label", F.col("vector").alias("code"), F.lit(0).cast("long").alias("error")), history[0]
    for _ in range(rounds):
        state = assigned(state, history)
        history = np.concatenate((history, next_codebooks(state, history[-1])[None]))
        state = state.where("sums is null")
    coded = assigned(state, history).where("sums is null")
    return coded.select("vec_id", "label", "code", "error"), history[-1]


def vector_codes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The code of every embedding, its error, and that of all embeddings with its label."""
    coded, codebooks = vector_codes(read_table(spark, data_dir, "embeddings"))
    digest = hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()
    errors = coded.groupBy(F.col("label").alias("of")).agg(F.try_sum("error").alias("label_error"))
    return coded.join(errors, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256")
    )
