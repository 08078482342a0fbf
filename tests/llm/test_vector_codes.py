"""Vector codes against a full search, on vectors made up for the tests."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest

from sparkgate.llm import vector_codes
from sparkgate.llm.common import read_table

SCHEMA = "vec_id long, embedding array<float>, label int, code string, error string"
ODD = [None, [1.0, None], [math.nan] * 48, [math.inf] * 48, [], [1.0, 2.0], [1e30] * 48, [-0.001] * 48]


def coded_by_search(rows, rounds=2):
    """Codes and errors with every distance computed in every round."""
    good = [(i, v) for i, v in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    good.sort(key=lambda r: r[0])
    data = np.array([
        [math.floor(max(-(2**20), min(2**20, 256 * float(np.float32(x))))) for x in [*v, *[0.0] * (48 - len(v))]]
        for _, v in good
    ]).reshape(len(good), 16, 3)
    books, codes = data[:64].transpose(1, 0, 2).copy(), None
    for step in range(rounds + 1):
        distances = ((data[:, :, None] - books[None]) ** 2).sum(axis=3)
        codes = distances.argmin(axis=2)
        if step < rounds:
            for part in range(16):
                for entry in set(codes[:, part].tolist()):
                    own = data[codes[:, part] == entry, part]
                    books[part, entry] = own.sum(axis=0) // len(own)
    errors = distances.min(axis=2).sum(axis=1)
    return {i: (bytes(c.astype(np.uint8)), e) for (i, _), c, e in zip(good, codes, errors.tolist())}, books


@pytest.mark.parametrize("n", [900, 20])
def test_codes_equal_a_full_search(spark, n):
    rng = np.random.default_rng(n)
    rows = [(i, (rng.integers(-9, 9, 48) / 64 + (i % 5)).tolist()) for i in range(n)]
    rows += [(n + i, rows[i % 10][1]) for i in range(30)]  # equal vectors
    rows += [(n + 30 + i, v) for i, v in enumerate(ODD)]
    frame = spark.createDataFrame([(i, v, i % 3 or None, "mine", "mine") for i, v in rows], SCHEMA).repartition(5)
    coded, books = vector_codes.vector_codes(frame)
    expected, expected_books = coded_by_search(rows)
    assert {r.vec_id: (bytes(r.code), r.error) for r in coded.collect()} == expected
    assert (books == expected_books).all()


def test_most_distances_are_skipped_once_entries_rest():
    rng = np.random.default_rng(5)
    points = rng.integers(-100, 100, (500, 4))
    history = np.stack([points[:8]] * 2)
    code, since = np.zeros((2, 500), np.uint8)
    bound = np.zeros(500, np.float32)
    vector_codes.nearest_entries(points, history[:1], code, bound, since)
    vector_codes.nearest_entries(points, history, code, bound, since)
    assert (since == 0).mean() > 0.9


def test_repeated_rows_missing_ids_and_empty_tables(spark):
    rows = [(1, [0.5] * 16, 1, "", ""), (1, [0.5] * 16, 1, "", ""), (None, [0.25] * 16, None, "", "")]
    frame = spark.createDataFrame(rows, SCHEMA)
    found = sorted((str(r.vec_id), bytes(r.code).hex(), r.error) for r in vector_codes.vector_codes(frame)[0].collect())
    assert found == [("1", "00" * 16, 0), ("1", "00" * 16, 0), ("None", "02" * 16, 0)]
    assert vector_codes.vector_codes(frame.limit(0))[0].count() == 0


def test_job_reports_label_errors_and_the_digest(spark, sf0001):
    rows = vector_codes.vector_codes_job(spark, sf0001).collect()
    labels = {r.vec_id: r.label for r in read_table(spark, sf0001, "embeddings").collect()}
    totals = Counter()
    for r in rows:
        totals[labels[r.vec_id]] += r.error
    assert {r.vec_id: r.label_error for r in rows} == {r.vec_id: totals[labels[r.vec_id]] for r in rows}
    assert len({r.codebooks_sha256 for r in rows}) == 1 and all(len(r.code) == 32 for r in rows)
