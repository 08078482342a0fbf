"""Which sources of a language differ in their vocabulary, and by which terms.

A term is a run of ASCII letters and non-ASCII characters; only A-Z are lower-cased.
A language keeps the terms that occur in enough of its documents.  A group (the
documents of one language and source, or of a whole language) gives every kept term
a smoothed share in parts per billion.  Two shares p and q differ by
floor((p - q)**2 / (p + q)), all in whole numbers.

Sources are compared in one task per pair and block of terms.  It merges two sorted
arrays of (term id, share): terms that both have are found by binary search of the
shorter array in the longer one; terms that only one has meet the share of an unused
term; terms that neither has all count the same, so they are only counted.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkgate.llm.common import map_batches, read_table, stored

MIN_DOCUMENTS = 10
#: Terms of one language that a task holds at most, about.
BLOCK = 1 << 16
#: Bytes of a text that are split at once, and counted terms that a task holds before passing them on.
WINDOW, HELD = 1 << 23, 1 << 20

LETTERS = bytes(range(0x41, 0x5B)) + bytes(range(0x61, 0x7B))
#: For each byte, its lower-case form if it belongs to a term, else a space.
TERM_BYTES = bytes(b if b > 0x7F or b in LETTERS else 0x20 for b in range(256)).lower()


def term_lists(text: str | None) -> Iterator[list[bytes]]:
    """The terms of a text in order, in lists of bounded size."""
    data = (text or "").encode().translate(TERM_BYTES)
    at = 0
    while at < len(data):
        end = data.find(b" ", at + WINDOW)
        end = len(data) if end < 0 else end
        yield data[at:end].split()
        at = end


def term_counts(docs: DataFrame) -> DataFrame:
    """(lang, source, term, n, documents): how often a group has a term, and in how many documents."""

    def count(batches: Iterator[dict[str, list]]) -> Iterator[dict[str, list]]:
        n, documents = defaultdict(Counter), defaultdict(Counter)

        def counted() -> Iterator[dict[str, list]]:
            for group, terms in n.items():
                names = [term.decode() for term in terms]
                where = {c: [value] * len(terms) for c, value in zip(("lang", "source"), group)}
                yield where | {"term": names, "n": list(terms.values()), "documents": [documents[group][t] for t in terms]}

        for batch in batches:
            for *group, text in zip(batch["lang"], batch["source"], batch["text"]):
                group, present = tuple(group), set()
                for terms in term_lists(text):
                    n[group].update(terms)
                    present.update(terms)
                documents[group].update(present)
            if sum(map(len, n.values())) > HELD:
                yield from counted()
                n.clear()
                documents.clear()
        yield from counted()

    found = map_batches(docs, count, "lang string, source string, term string, n long, documents long")
    totals = found.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))
    return stored(totals, "term-counts")


def share(n: Column, total: Column, terms: Column) -> Column:
    """1 + floor(10**9 * (n + 2) / (total + 2 * terms)), exact for totals up to 10**15.

    This is long division in steps of three digits, so nothing overflows.
    """
    whole, size = F.lit(0).cast("long"), F.greatest(total + 2 * terms, F.lit(1))
    rest = n + 2
    for _ in range(3):
        whole, rest = whole * 1000 + F.call_function("div", rest * 1000, size), rest * 1000 % size
    return 1 + whole


def difference(p, q):
    """floor((p - q)**2 / (p + q)) of two integer arrays, or of numbers."""
    return (p - q) ** 2 // (p + q)


def difference_column(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), p + q)


def kept_terms(counts: DataFrame, min_documents: int) -> DataFrame:
    """(lang, term, in_lang, block, id) of each language's vocabulary.

    Terms are dealt to blocks by their hash and numbered within each one, so that no
    task numbers a whole language.
    """
    kept = stored(
        counts.groupBy("lang", "term").agg(F.sum("n").alias("in_lang"), F.sum("documents").alias("documents"))
        .where(F.col("documents") >= min_documents).drop("documents"),
        "kept-terms",
    )
    blocks = kept.count() // BLOCK + 1
    in_block = Window.partitionBy("lang", "block").orderBy("term")
    dealt = kept.withColumn("block", F.pmod(F.xxhash64("term"), F.lit(blocks)).cast("int"))
    return dealt.withColumn("id", F.row_number().over(in_block) - 1)


def group_shares(docs: DataFrame, min_documents: int) -> tuple[DataFrame, DataFrame]:
    """Every group with its size, and every kept term that it has with its share there and in the language."""
    counts = term_counts(docs)
    terms = kept_terms(counts, min_documents)
    held = stored(counts.select("lang", "source", "term", "n").join(terms, ["lang", "term"]), "held-terms")
    sizes = held.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    languages = (
        held.dropDuplicates(["lang", "term"]).groupBy("lang").agg(F.count("*").alias("terms"), F.sum("in_lang").alias("lang_total"))
    )
    groups = stored(
        docs.select("lang", "source").distinct().join(sizes, ["lang", "source"], "left").join(languages, "lang", "left")
        .na.fill(0, ["total", "terms", "lang_total"])
        .withColumn("unused", share(F.lit(0).cast("long"), F.col("total"), F.col("terms"))),
        "vocabulary-groups",
    )
    shares = held.join(groups, ["lang", "source"]).select(
        "lang", "source", "term", "block", "id",
        share(F.col("n"), F.col("total"), F.col("terms")).alias("p"),
        share(F.col("in_lang"), F.col("lang_total"), F.col("terms")).alias("q"),
    )
    return groups, stored(shares, "term-shares")


def packed_blocks(shares: DataFrame) -> DataFrame:
    """(lang, source, block, packed): a group's terms of a block by ascending id, as pairs of 32-bit numbers."""

    def pack(batches: Iterator[dict[str, list]]) -> Iterator[dict[str, list]]:
        for batch in batches:
            for lang, source, block, held in zip(*(batch[c] for c in ("lang", "source", "block", "held"))):
                numbers = np.array([(r["id"], r["p"]) for r in held], "<u4")
                yield {"lang": [lang], "source": [source], "block": [block], "packed": [numbers.tobytes()]}

    held = shares.groupBy("lang", "source", "block").agg(F.array_sort(F.collect_list(F.struct("id", "p"))).alias("held"))
    return stored(map_batches(held, pack, "lang string, source string, block int, packed binary"), "vocabulary-blocks")


def merged(ours: bytes | None, theirs: bytes | None, our_unused: int, their_unused: int) -> tuple[int, int]:
    """The summed differences of the terms that at least one of two groups has, and their number."""
    a, b = (np.frombuffer(packed or b"", "<u4").reshape(-1, 2).T.astype(np.int64) for packed in (ours, theirs))
    if a.shape[1] > b.shape[1]:
        a, b, our_unused, their_unused = b, a, their_unused, our_unused
    place = np.searchsorted(b[0], a[0])
    both = place < b.shape[1]
    both[both] = b[0][place[both]] == a[0][both]
    alone = np.ones(b.shape[1], bool)
    alone[place[both]] = False
    value = (
        difference(a[1][both], b[1][place[both]]).sum()
        + difference(a[1][~both], their_unused).sum()
        + difference(b[1][alone], our_unused).sum()
    )
    return int(value), int(a.shape[1] + alone.sum())


def source_pairs(groups: DataFrame, shares: DataFrame) -> DataFrame:
    """(lang, source, item, value): how much each source of a language differs from each other one."""
    named = groups.select("lang", "source", "unused", "terms")
    pairs = named.toDF("lang", "a", "unused_a", "terms").join(named.toDF("lang", "b", "unused_b", "_").drop("_"), "lang").where("a < b")
    pairs = stored(pairs, "source-pairs")
    blocks = packed_blocks(shares)
    key = ["lang", "a", "b", "unused_a", "unused_b"]
    sides = [
        blocks.join(pairs.select(*key, F.col(side).alias("source")), ["lang", "source"])
        .select(*key, "block", F.lit(side).alias("side"), "packed")
        for side in ("a", "b")
    ]
    met = sides[0].union(sides[1]).groupBy(*key, "block").agg(
        *(F.max(F.when(F.col("side") == side, F.col("packed"))).alias(f"packed_{side}") for side in ("a", "b"))
    )

    def merge(batches: Iterator[dict[str, list]]) -> Iterator[dict[str, list]]:
        for batch in batches:
            found = [merged(*row) for row in zip(*(batch[c] for c in ("packed_a", "packed_b", "unused_a", "unused_b")))]
            value, used = zip(*found) if found else ((), ())
            yield {"lang": batch["lang"], "a": batch["a"], "b": batch["b"], "value": value, "used": used}

    parts = map_batches(met, merge, "lang string, a string, b string, value long, used long")
    sums = parts.groupBy("lang", "a", "b").agg(F.sum("value").alias("value"), F.sum("used").alias("used"))
    absent = (F.col("terms") - F.col("used")) * difference_column(F.col("unused_a"), F.col("unused_b"))
    ways = F.array(*(F.struct(F.col(x).alias("source"), F.col(y).alias("item")) for x, y in ("ab", "ba")))
    return (
        pairs.join(sums, ["lang", "a", "b"], "left").na.fill(0, ["value", "used"])
        .select("lang", (F.col("value") + absent).alias("value"), F.inline(ways))
        .select("lang", "source", "item", "value")
    )


def source_divergence(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, top: int = 10) -> DataFrame:
    """(lang, source, part, item, value, rank) for every group of ``docs`` (lang, source, text).

    Part ``pair`` compares a source with each other source of its language; part ``term``
    names the ``top`` terms that it uses most above the language's share.  Ranks go by
    descending value, then by item.  Null texts, languages and sources count as empty.
    A language without kept terms has pairs of value 0; repeated rows count each time.
    """
    docs = docs.select(*(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source", "text")))
    groups, shares = group_shares(docs, min_documents)
    by_value = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    terms = (
        shares.where("p > q")
        .select("lang", "source", F.col("term").alias("item"), difference_column(F.col("p"), F.col("q")).alias("value"))
        .withColumn("rank", F.row_number().over(by_value)).where(F.col("rank") <= top)
    )
    pairs = source_pairs(groups, shares).withColumn("rank", F.row_number().over(by_value))
    return pairs.withColumn("part", F.lit("pair")).unionByName(terms.withColumn("part", F.lit("term"))).select(
        "lang", "source", "part", "item", "value", "rank"
    )


def source_divergence_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the sources of each language differ, over all documents."""
    return source_divergence(read_table(spark, data_dir, "documents"))
