"""Vocabulary comparison of sources against a plain count, on documents made up for the tests."""

from __future__ import annotations

import re
from collections import Counter
from itertools import product

import numpy as np
import pytest

from sparkgate.llm import source_divergence
from sparkgate.llm.common import read_table

SCHEMA = "text string, lang string, source string, term string, n string, value string"
TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def expected(docs, min_documents=10, top=10):
    """The same report from the definition, every term of every pair priced one by one."""
    counts, documents, groups = {}, {}, set()
    for text, lang, source in docs:
        text, lang, source = text or "", lang or "", source or ""
        lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
        found = TERM.findall(lowered)
        groups.add((lang, source))
        for group in ((lang, source), lang):
            counts.setdefault(group, Counter()).update(found)
        documents.setdefault(lang, Counter()).update(set(found))
    kept = {lang: [t for t, n in found.items() if n >= min_documents] for lang, found in documents.items()}

    def shares(group, lang):
        total = sum(counts[group][t] for t in kept[lang])
        return {t: 1 + 10**9 * (counts[group][t] + 2) // (total + 2 * len(kept[lang])) for t in kept[lang]}

    rows = set()
    p = {g: shares(g, g[0]) for g in groups} | {lang: shares(lang, lang) for lang in kept}
    for lang, source in groups:
        own = p[lang, source]
        other = [s for g, s in groups if g == lang and s != source]
        parts = {
            "pair": [(s, sum((own[t] - q) ** 2 // (own[t] + q) for t, q in p[lang, s].items())) for s in other],
            "term": [(t, (own[t] - q) ** 2 // (own[t] + q)) for t, q in p[lang].items() if counts[lang, source][t] and own[t] > q],
        }
        for part, items in parts.items():
            items.sort(key=lambda i: (-i[1], i[0].encode()))
            ranked = enumerate(items[: top if part == "term" else None], 1)
            rows |= {(lang, source, part, item, value, rank) for rank, (item, value) in ranked}
    return rows


def documents():
    rng = np.random.default_rng(4)
    words = [a + b for a, b in product("amber Birch cedar élan 漢字 don't İx".split(), ("", "s", "Æ", "9z"))]
    rows = []
    for i in range(400):
        use = words[: 8 + i % 4 * 7]
        rows.append((" ".join(rng.choice(use, 1 + i % 40)), ("en", "de", None)[i % 3], (f"s{i % 7}", None)[i % 11 == 0]))
    return rows + [(None, "en", "s1"), ("", "xx", "only"), ("rare words", "xx", "other"), (" 12 ", None, None), ("amber " * 5000, "en", "hot")]


@pytest.mark.parametrize("block,held", [(1 << 16, 1 << 20), (5, 3)])
def test_report_equals_the_definition(spark, monkeypatch, block, held):
    monkeypatch.setattr(source_divergence, "BLOCK", block)
    docs = documents()
    frame = spark.createDataFrame([(*row, "mine", "mine", "mine") for row in docs], SCHEMA).repartition(3)
    found = source_divergence.source_divergence(frame).collect()
    assert len(found) == len(set(found)) and {tuple(r) for r in found} == expected(docs)


def test_long_texts_are_split_between_terms(monkeypatch):
    monkeypatch.setattr(source_divergence, "WINDOW", 7)
    text = "One two,THREE four-fünf  İstanbul\x85x " * 9
    assert [t.decode() for terms in source_divergence.term_lists(text) for t in terms] == [
        "one", "two", "three", "four", "fünf", "İstanbul\x85x",
    ] * 9


def test_empty_table(spark):
    assert source_divergence.source_divergence(spark.createDataFrame([], SCHEMA)).count() == 0


def test_job_equals_the_definition(spark, data_root):
    docs = [(r.text, r.lang, r.source) for r in read_table(spark, f"{data_root}/odd", "documents").collect()]
    found = source_divergence.source_divergence_job(spark, f"{data_root}/odd").collect()
    assert {tuple(r) for r in found} == expected(docs)
