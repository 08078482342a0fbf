"""Corpus operators over texts, on small rows made up for the tests."""

from __future__ import annotations

import re
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from sparkgate.llm import licenses, mixing, near_duplicates, packing, quality, secrets, sharding, token_records
from sparkgate.llm.tokens import TextEncoder, default_tokenizer, text_encoder
from sparkgate.session import new_location

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, size string"
BPE = "word_bpe_49k.json"


def documents(spark, texts, ids=None, sources=None):
    """Rows with the usual columns and two whose names operators use themselves."""
    ids = list(range(len(texts))) if ids is None else ids
    sources = sources or ["a"] * len(texts)
    rows = [(i, t, "en", s, len(t or ""), "mine", "mine") for i, t, s in zip(ids, texts, sources)]
    return spark.createDataFrame(rows, SCHEMA)


WORDS = "amber birch cedar delta ember flint grove heron iris jade kelp lemon maple north olive pearl".split()


def prose(seed: int, n: int) -> str:
    rng = np.random.default_rng(seed)
    return " ".join(str(w) + ("." if i % 9 == 8 else "") for i, w in enumerate(rng.choice(WORDS, n)))


ODD = [None, "", " \n\t", "one", "The same text.", "The same text.", "Ünïcode 漢字 İstanbul ’s it's", prose(1, 30_000)]


def reference_ids(text):
    return text_encoder(default_tokenizer(BPE)).tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("text", [*ODD[1:], "a<|endoftext|>b  c\x85d e", "DON'T don't 12ab34!?"])
def test_word_by_word_encoding_equals_the_tokenizer(text):
    got = np.frombuffer(text_encoder(default_tokenizer(BPE)).encode(text), "<u4")
    assert got.tolist() == reference_ids(text)


def test_accented_latin_words_are_split_by_the_expression(monkeypatch):
    letters = [c for c in map(chr, range(0xC0, 0x180)) if c.isalpha() and c != "İ"]
    text = "Straße, ŁÓDŹ's naïve 7é! " + " ".join(f"{c}a.{c}{c}7'{c} x{c}" for c in letters)
    expected = reference_ids(text)
    encoder = TextEncoder(default_tokenizer(BPE))
    monkeypatch.setattr(encoder, "_split", lambda word: pytest.fail(f"the tokenizer split {word}"))
    assert np.frombuffer(encoder.encode(text), "<u4").tolist() == expected


def test_token_records_round_trip(spark):
    docs = documents(spark, ODD, ids=[7, 3, None, 3, 10, 11, 12, 13])
    folder = new_location(spark, "records-test")
    index = token_records.write_token_records(docs, folder, default_tokenizer(BPE))
    rows = token_records.with_corpus_start(token_records.read_token_records(index, folder), index).collect()
    rows.sort(key=lambda r: r.start)
    lengths = [len(r.ids) // 4 for r in rows]
    assert [r.start for r in rows] == [sum(lengths[:i]) for i in range(len(rows))]
    assert [r.doc_id for r in rows] == [None, 3, 3, 7, 10, 11, 12, 13]
    assert np.frombuffer(rows[-1].ids, "<u4").tolist() == [*reference_ids(ODD[-1]), 2]


def test_damaged_record_is_noticed():
    record = bytearray(token_records.frame(b"payload"))
    assert token_records.unframe(bytes(record)) == b"payload"
    record[13] ^= 1
    with pytest.raises(ValueError):
        token_records.unframe(bytes(record))


def test_best_cuts_equal_exhaustive_search():
    rng = np.random.default_rng(3)
    for _ in range(30):
        at = np.cumsum(rng.integers(1, 6, 10)).tolist()
        penalty = rng.integers(0, 5, 10).tolist()

        def cheapest(i, start):
            if start == at[-1]:
                return 0
            ends = [j for j in range(i, 10) if 0 < at[j] - start <= 8]
            return min(8 - (at[j] - start) + penalty[j] + cheapest(j + 1, at[j]) for j in ends)

        cuts, cost, start = packing.best_cuts(at, penalty, 8), 0, 0
        for end in cuts:
            cost += 8 - (end - start) + penalty[at.index(end)]
            start = end
        assert start == at[-1] and cost == cheapest(0, 0)


def test_every_sentence_end_is_a_possible_cut():
    at, kind = packing.possible_cuts(np.array([50, 200]), np.array([10, 14, 20, 45, 60, 190]), 64)
    assert at.tolist() == [10, 14, 20, 45, 50, 60, 124, 188, 190, 200]
    assert kind.tolist() == [1, 1, 1, 1, 0, 1, 2, 2, 1, 0]
    # The short sentence end at 14 fills the window; the later ones don't fit.
    at, kind = packing.possible_cuts(np.array([30]), np.array([10, 14, 20]), 16)
    assert packing.best_cuts(at.tolist(), np.take(packing.PENALTIES, kind).tolist(), 16) == [14, 30]


def test_every_token_is_packed_once(spark):
    docs = documents(spark, [*ODD, *(prose(i, 200) for i in range(20))])
    rows = packing.pack_documents(docs.coalesce(1), default_tokenizer(BPE), window=256).collect()
    texts = {r.doc_id: r.text for r in docs.collect()}
    found, used = {}, {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert used.get(r.sequence_id, 0) == r.offset
        used[r.sequence_id] = r.offset + r.length
        ids = np.array([*reference_ids(texts[r.doc_id]), 1], "<u4")
        assert r.ids_crc32 == zlib.crc32(ids[r.start : r.start + r.length].tobytes()) and r.doc_tokens == len(ids)
        found.setdefault(r.doc_id, []).append((r.start, r.length))
    assert max(used.values()) <= 256 and sum(used.values()) > 0.95 * 256 * len(used)
    for doc_id, pieces in found.items():
        assert sorted(pieces)[0][0] == 0
        assert sum(n for _, n in pieces) == len(reference_ids(texts[doc_id])) + 1
    assert len(found) == len(texts)


def test_secret_spans():
    path = default_tokenizer("byte_bpe_50k.tiktoken")

    def spans(text):
        return secrets.secret_spans(text, path, secrets.CHARACTERS_PER_TOKEN)

    # None of these credentials is real.
    assert spans("é Password = 'hunter22' token: ab") == [("assign", 2, 22)]
    assert spans("AKIA" + "Q7" * 8) == [("access", 0, 20), ("random", 0, 20)]
    assert spans("x " + "0123456789abcdef" * 2) == [("hex", 2, 34)]
    assert spans("key Zx9Kq2LmV7pRt4WbY8nHs3Jd here") == [("random", 4, 28)]
    assert spans("key qXzKvBnMwPlRtYhJkLdFgSc here") == [("random", 4, 27)]
    assert spans("key qXzKvBnMwPlRtYhJkLdFgS7 here") == [("random", 4, 27)]
    folder = "/documentation/introduction/installation/administration/international/communication/"
    assert spans(folder + "Zx9Kq2LmV7pRt4WbY8nHs3Jd") == [("random", len(folder), len(folder) + 24)]
    assert spans("123e4567-e89b-12d3-a456-426614174000 customer_reference_number_17") == []
    assert spans("JUMP_IF_NOT_NONE_OR_POP= internationalization abcdefghijklmnopqrstuvwxyz") == []
    assert spans("zzzzzzzzzzzzzzzzzzzzzzzzz KolmogorovSmirnovTest") == []
    assert spans("ACGTACGGTACCATTGACCATGA /usr/lib/tcl/tk/xml/gtk Bundesverfassungsgericht") == []
    assert spans(None) == spans("") == []


def test_redaction_keeps_rows_and_columns(spark):
    docs = documents(spark, [None, "", "say token=abcdefgh now", "say token=abcdefgh now"])
    clean = secrets.redacted_documents(spark, docs, "")
    assert clean.columns == docs.columns
    assert [r.text for r in clean.orderBy("doc_id").collect()] == [None, "", "say [secret] now", "say [secret] now"]


def test_redaction_holds_one_python_worker_per_task(spark, capsys):
    docs = documents(spark, ["say token=abcdefgh now"])  # made up for the test
    secrets.redacted_documents(spark, docs, "").explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1


def test_licenses(spark):
    scan = licenses.scan("Released under the GNU Lesser General Public License, version 3.\nMIT-LICENSE")
    assert scan["n_words"] == 12
    assert scan["phrases"] == [("mit", 10), ("gpl", 5)]
    assert [found[0] for found in scan["licenses"]] == ["lgpl", "mit"]
    assert licenses.scan(None) == {"n_words": 0, "phrases": [], "licenses": []}
    assert len(licenses.signatures()) > 200


@pytest.mark.parametrize("text, label", [
    ("Licensed under the Creative Commons Attribution-Share Alike 3.0 License", "cc-by-sa"),
    ("Licensed under the Creative Commons Attribution-ShareAlike 3.0 License", "cc-by-sa"),
    ("Licensed under Creative Commons Attribution-Non-Commercial", "cc-by-nc"),
    ("Licensed under Creative Commons Attribution-NonCommercial-ShareAlike 4.0", "cc-by-nc-sa"),
    ("Licensed under Creative Commons Attribution-Non-Commercial-No Derivative Works 3.0", "cc-by-nc-nd"),
    ("Licensed under Creative Commons Attribution-NoDerivs", "cc-by-nd"),
    ("Expat License", "mit"),
    ("Berkeley License", "bsd"),
    ("SPDX-License-Identifier: MIT-0", "mit-0"),
])
def test_keywords_skip_no_license(monkeypatch, text, label):
    found = licenses.scan(text)
    assert [one[0] for one in found["licenses"]] == [label]
    every = tuple(s._replace(keyword="") for s in licenses.signatures())
    monkeypatch.setattr(licenses, "signatures", lambda: every)
    assert licenses.scan(text) == found


BSD = """ * Redistribution and use in source and binary forms, with or without
 * modification, are permitted"""
SOURCE = " provided that the following conditions are met: 1. Redistributions of source code must retain this notice."
NAMES = " Neither the name of the author may be used to endorse or promote products derived from this software."
MIT = "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"
ISC = """Permission to use, copy, modify, and/or distribute this software for any
# purpose with or without fee is hereby granted"""


@pytest.mark.parametrize("text, label", [
    (BSD, "bsd"),
    (BSD + SOURCE + " 2. ... provided with the distribution.\n\nTHIS SOFTWARE IS PROVIDED 'AS IS'", "bsd-2-clause"),
    (BSD + SOURCE + NAMES, "bsd-3-clause"),
    (BSD + SOURCE + " All advertising materials mentioning features of it must say so." + NAMES, "bsd-4-clause"),
    (MIT, "mit"),
    (MIT + ", and to permit persons to whom it is furnished to do so.\nThe software is provided 'as is'", "mit-0"),
    (MIT + " and associated documentation files (the 'Software'), to deal with the Software", "ncsa"),
    (ISC + ", provided that this notice appears in all copies.", "isc"),
    (ISC + ".\nThe software is provided 'as is'", "0bsd"),
    ("This is free and unencumbered software released into the public domain.", "unlicense"),
    ("The author has waived all copyright and related or neighboring rights to this work.", "cc0"),
])
def test_licenses_are_known_by_their_wording(monkeypatch, text, label):
    found = licenses.scan(text)
    assert [one[0] for one in found["licenses"]] == [label]
    every = tuple(s._replace(keyword="") for s in licenses.signatures())
    monkeypatch.setattr(licenses, "signatures", lambda: every)
    monkeypatch.setattr(licenses, "HINTS", ("",))
    assert licenses.scan(text) == found


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


@pytest.mark.parametrize("block", [512, 2])
def test_near_duplicates_equal_brute_force(spark, monkeypatch, block):
    monkeypatch.setattr(near_duplicates, "GROUP", block)  # small blocks split even these groups
    texts = [*ODD, "ONE", "a b c d e", "A B  c\nd e", "a b c d e f"]
    for seed, n in ((5, 12), (6, 40), (7, 300), (8, 900)):
        base = prose(seed, n).split()
        rng = np.random.default_rng(seed)
        for edits in (0, 1, 1, 2, n // 60 + 1, n // 40 + 1, n // 20 + 1):
            copy = list(base)
            for i in rng.integers(0, n, edits):
                copy[i] = f"new{i}"
            texts.append(" ".join(copy))
    sets = []
    for text in texts:
        words = [w.lower() for w in words_of(text)]
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    group = list(range(len(texts)))
    for _ in texts:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= 80 * len(a | b):
                    group[i] = min(group[i], group[j])
    got = near_duplicates.near_duplicates(documents(spark, texts)).orderBy("doc_id").collect()
    assert [r.n_shingles for r in got] == [len(s) for s in sets]
    assert [r.component_id for r in got] == group


def test_mix_meets_its_targets(spark):
    texts = [prose(i, 20 + i % 50) for i in range(300)] + [None, "", "same words", "same words"]
    sources = [("a", "b", "c", None)[min(3, i % 7)] for i in range(len(texts))]
    docs = documents(spark, texts, ids=[*range(303), 302], sources=sources)
    rows = mixing.mix_sources(mixing.drawn_documents(docs)).collect()
    taken, target, own = {}, {}, {}
    for r in rows:
        assert 0 <= r.copies <= 3 and r["size"] == len(words_of(r.document.text))
        taken[r.source] = taken.get(r.source, 0) + r.copies * r["size"]
        target[r.source], own[r.source] = r.target, r.source_size
    assert len(rows) == len(texts)
    # The longest text has 69 words, and one is taken whole or not at all.
    assert all(abs(taken[s] - target[s]) <= 35 and target[s] <= 3 * own[s] for s in target)
    assert sum(target.values()) == pytest.approx(sum(own.values()))


def test_better_documents_are_drawn_more_often(spark):
    rules = quality.RuleEnsemble(-2.0, (quality.Rule(4.0, (("stat_marks", True, 0.01),)),))
    texts = [prose(i, 50) + " #" * (i % 2 * 20) for i in range(400)]
    docs = documents(spark, texts, sources=["ab"[i // 2 % 2] for i in range(400)])
    rows = mixing.mix_sources(mixing.drawn_documents(docs, rules)).where("source = 'a'").collect()
    chosen = [r.document.doc_id % 2 for r in rows if r.copies]
    assert 0 < sum(chosen) < 0.4 * len(chosen)


@pytest.fixture
def labelled_folder(spark, tmp_path):
    """A folder with labels for made-up documents, of which every third is bad."""
    rows = [(i, int(i % 3 > 0), 0) for i in range(300)]
    spark.createDataFrame(rows, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    return str(tmp_path)


STAGES = [quality.good_documents, near_duplicates.distinct_documents, secrets.redacted_documents, mixing.mixed_documents]


@pytest.mark.parametrize("stage", STAGES)
def test_stages_keep_columns_of_any_name(spark, labelled_folder, stage):
    texts = [prose(i, 60) if i % 3 else " ".join(f"{w}***" for w in prose(i, 60).split()) for i in range(300)]
    names = "size draw tie score secrets document target copies stat_words component_id".split()
    docs = documents(spark, texts).drop("size", "score").withColumns({n: F.concat(F.lit(n), "doc_id") for n in names})
    kept = stage(spark, docs, labelled_folder)
    assert kept.columns == docs.columns
    rows = kept.collect()
    assert rows and all(r[n] == f"{n}{r.doc_id}" for r in rows for n in names)
    assert {r.text for r in rows} <= set(texts)
    if stage is quality.good_documents:
        assert {r.doc_id for r in rows} == {i for i in range(300) if i % 3}
    elif stage is not mixing.mixed_documents:
        assert len(rows) == len(texts)


def test_excess_of_full_sources_goes_to_the_others(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 1000), ("c", 1), (None, 0)], "source string, source_size long")
    got = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    assert got == {"a": 30.0, "b": 978.0, "c": 3.0, None: 0.0}


def test_shards_are_even_and_keep_copies_together(spark):
    texts = [prose(i % 400, 10 + i % 90) for i in range(800)] + [None, ""]
    rows = sharding.shard_documents(documents(spark, texts), shards=5).collect()
    sizes, slots, places = {}, {}, {}
    for r in rows:
        sizes[r.shard] = sizes.get(r.shard, 0) + r["size"]
        slots.setdefault(r.shard, []).append(r.slot)
        places.setdefault((r.text_crc32, r["size"]), set()).add(r.shard)
    assert set(sizes) == set(range(5)) and max(sizes.values()) < 1.05 * min(sizes.values())
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert all(len(p) == 1 for p in places.values())


def test_large_groups_of_copies_share_a_shard(spark):
    texts = [prose(i, 20) for i in range(300)] + ["first copy " * 30] * 20 + ["second copy " * 9] * 50 + ["too many " * 20] * 150
    rows = sharding.shard_documents(documents(spark, texts), shards=4).collect()
    sizes, places = {}, {}
    for r in rows:
        sizes[r.shard] = sizes.get(r.shard, 0) + r["size"]
        places.setdefault(texts[r.doc_id], set()).add(r.shard)
    assert len(rows) == len(texts) and max(sizes.values()) < 1.05 * min(sizes.values())
    split = {text for text, shards in places.items() if len(shards) > 1}
    assert split == {"too many " * 20}


def test_quality_rules_separate_unseen_texts(spark):
    good = [prose(i, 40 + i % 60) for i in range(150)]
    bad = [" ".join(f"{w}***" for w in t.split()) for t in good[:75]]
    texts = [*good, *bad, None, ""]
    docs = documents(spark, texts)
    labels = spark.createDataFrame([(i, int(i < 150)) for i in range(225) if i % 3], "doc_id long, quality int")
    rules = quality.train_quality(docs, labels)
    assert rules.rules
    rows = quality.score_quality(docs, rules).orderBy("doc_id").collect()
    assert all(0 <= r.score <= 1 for r in rows) and len(rows) == len(texts)
    unseen = [i for i in range(225) if i % 3 == 0]
    assert np.mean([(rows[i].score >= quality.KEEP) == (i < 150) for i in unseen]) > 0.95
    assert quality.train_quality(docs, labels.limit(0)).rules == ()


def test_quality_weights_are_fitted_to_the_end(spark):
    names = list(quality.text_statistics())
    rng = np.random.default_rng(4)
    rows = rng.random((400, len(names)))
    labels = (rows[:, 0] + rows[:, 1] * rows[:, 2] + rng.normal(0, 0.3, 400) > 0.8).astype(float)
    table = spark.createDataFrame(np.column_stack([labels, rows]).tolist(), ["label", *names]).coalesce(1)
    learned = quality.learn_rules(table)
    held = np.array([
        np.all([(rows[:, names.index(n)] <= x) == at_most for n, at_most, x in r.conditions], axis=0)
        for r in learned.rules
    ], float)
    weights = np.array([r.weight for r in learned.rules])
    wrong = 1 / (1 + np.exp(-learned.intercept - weights @ held)) - labels
    # At the optimum, every kept rule's slope is balanced by the penalty.
    assert np.abs(held @ wrong / len(rows) + quality.PENALTY * np.sign(weights)).max() < 1.5e-4


def test_empty_tables(spark):
    none = documents(spark, ["x"]).where(F.lit(False))
    path = default_tokenizer(BPE)
    assert packing.pack_documents(none, path).count() == 0
    assert near_duplicates.near_duplicates(none).count() == 0
    assert mixing.mix_sources(mixing.drawn_documents(none)).count() == 0
    assert sharding.shard_documents(none).count() == 0
    folder = new_location(spark, "no-records")
    assert token_records.read_token_records(token_records.write_token_records(none, folder, path), folder).count() == 0
