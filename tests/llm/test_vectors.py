"""Vector operators against brute force, on vectors made up for the tests."""

from __future__ import annotations

import math

import numpy as np

from sparkgate.llm import vector_duplicates, vector_search

SCHEMA = "vec_id long, embedding array<float>, label int, links string"


def vectors(spark):
    """Clusters of near copies, exact copies, and unusable, short and zero vectors."""
    rng = np.random.default_rng(1)
    rows, base = [], rng.normal(size=(30, 12))
    for i in range(400):
        v = base[i % 30] + rng.normal(size=12) * (0, 0.05, 0.12, 0.2)[i % 4]
        rows.append((i, v.astype(np.float32).tolist(), (0, 1, None)[min(2, i % 9 // 4)], "mine"))
    odd = [None, [], [0.0] * 12, [1.0, None], [math.nan] * 12, [math.inf] * 12, [1.0, 2.0], [2.0, 4.0, 0.0], [1e30] * 12]
    rows += [(400 + i, v, 1, "mine") for i, v in enumerate(odd)]
    return spark.createDataFrame(rows, SCHEMA), rows


def usable(v):
    return v is not None and all(x is not None and math.isfinite(x) for x in v)


def padded(v):
    return np.array([*v, *[0.0] * (12 - len(v))], np.float32).astype(float)


def test_links_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(vector_duplicates, "PER_LIST", 60)
    frame, rows = vectors(spark)
    good = [(i, padded(v), label) for i, v, label, _ in rows if label is not None and usable(v) and any(v)]
    links, group = {r[0]: set() for r in rows}, {r[0]: r[0] for r in rows}
    for i, a, la in good:
        for j, b, lb in good:
            if i != j and la == lb and a @ b / np.linalg.norm(a) / np.linalg.norm(b) >= 0.98:
                links[i].add(j)
    for _ in rows:
        for i in links:
            group[i] = min([group[i], *(group[j] for j in links[i])])
    got = {r.vec_id: (r.n_links, r.component_id) for r in vector_duplicates.link_vectors(frame).collect()}
    assert got == {i: (len(links[i]), group[i]) for i in links}
    assert vector_duplicates.link_vectors(frame.limit(0)).count() == 0


def test_matches_equal_brute_force(spark):
    frame, rows = vectors(spark)
    good = {i: [math.floor(1024 * float(x)) for x in padded(v)] for i, v, _, _ in rows if usable(v)}
    got = {}
    for r in vector_search.top_matches(frame, frame.where("vec_id % 50 = 0 or vec_id > 400"), k=7).collect():
        got.setdefault(r.query_id, []).append((r["rank"], r.vec_id, r.score))
    assert set(got) == {i for i in good if i % 50 == 0 or i > 400}
    for query, found in got.items():
        scores = []
        for i, v in good.items():
            exact = sum(a * b for a, b in zip(good[query], v))
            scores.append((-min(max(exact, -(2**63)), 2**63 - 1), i))
        best = sorted(s for s in scores if s[1] != query)[:7]
        assert sorted(found) == [(n + 1, i, -s) for n, (s, i) in enumerate(best)]


def test_repeated_rows_neither_add_matches_nor_rows(spark):
    rows = [(i, [float(i % 7), 1.0, i / 8], 0, "") for i in range(40)]
    frame = spark.createDataFrame(rows, SCHEMA)
    repeated = frame.union(frame.where("vec_id < 12")).union(frame.where("vec_id < 12"))

    def found(df, partitions):
        matches = vector_search.top_matches(df.repartition(partitions), df.where("vec_id % 10 = 0"), k=5)
        return sorted(map(tuple, matches.collect()))

    assert found(repeated, 1) == found(repeated, 5) == found(frame, 1)
    once = {tuple(r) for r in vector_duplicates.link_vectors(frame).collect()}
    linked = vector_duplicates.link_vectors(repeated).collect()
    assert len(linked) == 64 and {tuple(r) for r in linked} == once


def test_an_id_with_two_vectors_keeps_two_rows(spark):
    rows = [(i, [1.0, i * 10.0], 0, "") for i in range(8)] + [(3, [-1.0, 0.5], 0, ""), (4, [-1.0, 0.5], 0, "")]
    linked = vector_duplicates.link_vectors(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(r.vec_id for r in linked) == sorted(r[0] for r in rows)


def test_lists_grow_with_the_table():
    counts = [vector_duplicates.list_count(n) for n in (10, 50_000, 262_144, 10**7, 10**9)]
    assert counts == [1, 13, 64, 395, 3952]
