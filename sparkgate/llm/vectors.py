"""Blocks of vectors: many rows packed into one, for matrix work inside tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame

from sparkgate.llm.common import map_batches

BLOCKS = "block string, ids binary, width int, data binary"


def matrix(vectors: list[list[float]], width: int | None = None) -> np.ndarray:
    """Rows as float64, shorter ones filled with zeros."""
    width = max(map(len, vectors), default=0) if width is None else width
    if all(len(v) == width for v in vectors):
        return np.array(vectors, dtype=float).reshape(len(vectors), width)
    out = np.zeros((len(vectors), width))
    for row, v in zip(out, vectors):
        row[: len(v)] = v
    return out


def is_usable(vector: list[float | None] | None) -> bool:
    """Neither null nor holding null or non-finite components."""
    return vector is not None and None not in vector and bool(np.isfinite(np.array(vector, dtype=float)).all())


def vector_blocks(rows: DataFrame, size: int) -> DataFrame:
    """Pack (vec_id, embedding) rows into blocks of at most ``size`` vectors.

    Rows without an id or a usable vector are left out.  Nothing is shuffled.
    """

    def pack(batches: Iterator[dict[str, list]]) -> Iterator[dict[str, list]]:
        for batch in batches:
            good = [(i, v) for i, v in zip(batch["vec_id"], batch["embedding"]) if i is not None and is_usable(v)]
            for at in range(0, len(good), size):
                ids, vectors = zip(*good[at : at + size])
                data = matrix(list(vectors))
                yield {
                    "block": [f"{ids[0]}:{len(ids)}"],
                    "ids": [np.array(ids, "<i8").tobytes()],
                    "width": [data.shape[1]],
                    "data": [data.tobytes()],
                }

    return map_batches(rows.select("vec_id", "embedding"), pack, BLOCKS)


def unpack(ids: bytes, width: int, data: bytes) -> tuple[np.ndarray, np.ndarray]:
    numbers = np.frombuffer(ids, "<i8")
    return numbers, np.frombuffer(data).reshape(len(numbers), width)
