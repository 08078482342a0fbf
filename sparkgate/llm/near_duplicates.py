"""Near-duplicate documents: an exact similarity join on word shingles.

Two shingle sets that are similar enough differ in few shingles.  Hash the
shingles into somewhat more segments than that: some segments must then be equal in
both sets.  So documents only meet under the hashes of their segments.

* The number of segments depends on the size band (a power of two) in which two
  documents meet; a set that may have partners in the next band meets there too.
* With ``d`` possible differences, any ``d + 1`` segments suffice as an index, if all
  documents prefer them in the same order.  They take the ones that cost least: those that
  are rare in the corpus or hold several shingles, so common passages bring nobody together.
* A set with too few segments adds its one-deletion neighbourhood: the hashes of each
  segment without one of its shingles.  Such a segment tolerates one difference.

Documents that meet form small candidate groups, whose members are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkgate.llm.common import map_batches, read_table, stored
from sparkgate.llm.components import connected_components, linked_groups

WORDS = 5
#: Two sets link if 100 * intersection >= 80 * union, that is, if at most a ninth of
#: their summed sizes differs.
SIMILAR = 80
#: Counters for how common a segment's hash is, and parts in which they travel.
COUNTERS, PARTS = 1 << 22, 64
#: Candidates that are compared at once, about, and the shingles that they may hold together.
GROUP, HELD = 512, 1 << 22
#: Shingles whose holders are compared at a time.
COLUMNS = 4096


def mixed(x: np.ndarray, salt: int = 0) -> np.ndarray:
    """Spread 64-bit numbers evenly (a multiply-and-shift finaliser)."""
    x = np.asarray(x, np.uint64) + np.uint64((salt * 0x9E3779B97F4A7C15 + 0x9E3779B97F4A7C15) % 2**64)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def distinct(x: np.ndarray) -> np.ndarray:
    """The sorted distinct values; sorting is much faster than ``numpy.unique`` here."""
    x = np.sort(x)
    return x[np.concatenate((np.ones(min(1, len(x)), bool), x[1:] != x[:-1]))]


@cache
def _byte_values() -> np.ndarray:
    """A number for each byte: equal for both cases of A-Z, zero for white space."""
    values = mixed(np.arange(256), 1)
    values[ord("A") : ord("Z") + 1] = values[ord("a") : ord("z") + 1]
    values[[0x20, *range(0x09, 0x0E)]] = 0
    return values


@cache
def _powers(bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd number and of its inverse, modulo 2**64."""
    base = 0x2545F4914F6CDD1D
    steps = np.full((2, 1 << bits), base, np.uint64)
    steps[1] = pow(base, -1, 2**64)
    steps[:, 0] = 1
    return tuple(np.multiply.accumulate(steps, axis=1))


def shingles(text: str | None) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's five-word shingles.

    A text with fewer words has one shingle, one without words none.
    """
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)
    values = _byte_values()[data]
    inside = values != 0
    starts = np.flatnonzero(inside & ~np.concatenate(([False], inside[:-1])))
    if not len(starts):
        return np.empty(0, np.uint64)
    up, down = _powers(max(16, len(data).bit_length()))
    words = mixed(np.add.reduceat(values * up[: len(data)], starts) * down[starts], 2)
    n = min(WORDS, len(words))
    total = np.zeros(len(words) - n + 1, np.uint64)
    for i in range(n):
        total += words[i : i + len(total)] * up[2 * i + 1]
    return distinct(mixed(total, 9 + n))


def meeting_bands(size: int) -> list[tuple[int, int]]:
    """Bands where a set of this size meets others, with the most shingles in which
    it may differ from a partner there."""
    band, largest = size.bit_length(), size * 100 // SIMILAR
    bands = [(band, (size + min(largest, (1 << band) - 1)) // 9)]
    return bands + [(band + 1, (size + largest) // 9)] if largest >> band else bands


def _dealt(items: np.ndarray, band: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per shingle, by segment, its summand; the first shingle and the label of each segment."""
    count = int(1.15 * 2 * ((1 << band) - 1) / 9) + 2
    segment = mixed(items, 20 + band) % np.uint64(count)
    order = np.argsort(segment, kind="stable")
    segment = segment[order]
    starts = np.flatnonzero(np.concatenate(([True], segment[1:] != segment[:-1])))
    return mixed(items, 21)[order], starts, mixed(segment[starts], 60 + band)


def segments(items: np.ndarray, band: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and sizes of a set's non-empty segments."""
    parts, starts, label = _dealt(items, band)
    return mixed(np.add.reduceat(parts, starts) ^ label, 22), np.diff(starts, append=len(items))


def deletions(items: np.ndarray, band: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the segments without one of their shingles, unless that leaves none;
    and the sizes of the segments."""
    parts, starts, label = _dealt(items, band)
    sizes = np.diff(starts, append=len(items))
    which = np.repeat(np.arange(len(starts)), sizes)
    without_one = mixed((np.add.reduceat(parts, starts)[which] - parts) ^ label[which], 22)
    return without_one[sizes[which] > 1], sizes


def _cost(whole: np.ndarray, sizes: np.ndarray, common: np.ndarray) -> np.ndarray:
    """Numbers that put segments in order of the false partners they would bring.

    Counters tell how many sets hold a segment, but in a large corpus each of them also
    counts many others.  Sets that share only a passage seldom agree on all shingles of a
    larger segment, so each further shingle quarters the cost.  Equal segments cost the same everywhere.
    """
    held = common[whole % np.uint64(COUNTERS)].astype(np.uint64) << np.uint64(16)
    return held >> (2 * np.minimum(sizes - 1, 8)).astype(np.uint64) << np.uint64(32) | whole >> np.uint64(32)


def index_keys(items: np.ndarray, common: np.ndarray) -> np.ndarray:
    """The hashes under which a set meets every set that is similar enough."""
    keys = []
    for band, differences in meeting_bands(len(items)) if len(items) else ():
        whole, sizes = segments(items, band)
        if len(whole) > differences:
            keys.append(whole[np.argpartition(_cost(whole, sizes, common), differences)[: differences + 1]])
            continue
        without_one, sizes = deletions(items, band)
        keys += [whole, without_one]
        if np.minimum(sizes, 2).sum() <= differences:  # all shingles fell into very few segments
            keys.append(mixed(np.array([band]), 23))
    return distinct(np.concatenate(keys)) if keys else np.empty(0, np.uint64)


PROFILES = "doc_id long, n_shingles long, signature binary, part int, counters binary"


def _profiles(docs: DataFrame) -> DataFrame:
    """Per document the size and a 128-bit signature of its set; per partition, in
    rows with ``part``, how often each segment hash occurs."""

    def profile(batches: Iterator[dict[str, list]]) -> Iterator[dict[str, list]]:
        counters = np.zeros(COUNTERS, np.uint8)
        for batch in batches:
            n, signatures = [], []
            for text in batch["text"]:
                items = shingles(text)
                n.append(len(items))
                signatures.append(np.array([mixed(items, 30).sum(), mixed(items, 31).sum()], np.uint64).tobytes())
                for band, _ in meeting_bands(len(items)) if len(items) else ():
                    at = segments(items, band)[0] % np.uint64(COUNTERS)
                    counters[at] += counters[at] < 255
            none = [None] * len(n)
            yield {"doc_id": batch["doc_id"], "n_shingles": n, "signature": signatures, "part": none, "counters": none}
        none = [None] * PARTS
        yield {
            "doc_id": none, "n_shingles": none, "signature": none, "part": list(range(PARTS)),
            "counters": [c.tobytes() for c in np.split(counters, PARTS)],
        }

    return stored(map_batches(docs.select("doc_id", "text"), profile, PROFILES), "shingle-profiles")


def _common(profiles: DataFrame) -> np.ndarray:
    """Corpus-wide counts of the segment hashes, in a table of fixed size."""

    def add(_, batches):
        import pandas as pd

        total = np.zeros(COUNTERS // PARTS, np.uint32)
        part = None
        for batch in batches:
            for part, counters in zip(batch["part"], batch["counters"]):
                total += np.frombuffer(counters, np.uint8)
        yield pd.DataFrame({"part": [part], "counters": [np.minimum(total, 65535).astype("<u2").tobytes()]})

    from collections.abc import Iterator as Batches

    import pandas as pd

    add.__annotations__ = {"_": tuple[int, ...], "batches": Batches[pd.DataFrame], "return": Batches[pd.DataFrame]}
    rows = (
        profiles.where("part is not null").select("part", "counters")
        .groupBy("part").applyInPandas(add, "part int, counters binary").collect()
    )
    return np.concatenate([np.frombuffer(r["counters"], "<u2") for r in sorted(rows)] or [np.zeros(COUNTERS, "<u2")])


def similar_pairs(sets: list[np.ndarray]) -> np.ndarray:
    """Boolean matrix of the sets that link."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    items, column, n = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = np.flatnonzero(n > 1)
    place = np.full(len(items), -1)
    place[shared] = np.arange(len(shared))
    column = place[column]
    both = np.zeros((len(sets), len(sets)), np.float32)
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    for first in range(0, len(shared), COLUMNS):
        a, b = np.searchsorted(column, (first, first + COLUMNS))
        held = np.zeros((len(sets), min(COLUMNS, len(shared) - first)), np.float32)
        held[owner[a:b], column[a:b] - first] = 1
        both += held @ held.T
    return 100 * both >= SIMILAR * (sizes[:, None] + sizes - both)


def _compared(grouped: DataFrame) -> DataFrame:
    """For every document of a group (component, i, j): the first one, by id, that it
    reaches over links inside that group."""

    def compare(batches: Iterator[dict[str, list]]) -> Iterator[dict[str, list]]:
        def reached() -> dict[str, list]:
            group = linked_groups(similar_pairs(sets))
            return {"component": [current[0]] * len(ids), "a": ids, "b": [ids[g] for g in group]}

        current, ids, sets = None, [], []
        for batch in batches:
            for component, i, j, doc_id, text in zip(*(batch[c] for c in ("component", "i", "j", "doc_id", "text"))):
                if (component, i, j) != current:
                    if len(ids) > 1:
                        yield reached()
                    current, ids, sets = (component, i, j), [], []
                ids.append(doc_id)
                sets.append(shingles(text))
        if len(ids) > 1:
            yield reached()

    cell = ("component", "i", "j")
    dealt = grouped.select(*cell, "doc_id", "text").repartition(*cell).sortWithinPartitions(*cell, "doc_id")
    return map_batches(dealt, compare, "component long, a long, b long")


def _verified_links(texts: DataFrame, groups: DataFrame) -> DataFrame:
    """Links (a, b) that connect all similar documents within each candidate group.

    ``groups`` holds id, component (the smallest id of the group) and n_shingles.  A group
    of many or very long texts is split into blocks, and the document that names it joins
    every block.  Whatever reaches that one is connected already, so only the others still
    have to meet the other blocks; a family of copies of any size takes one comparison per block.

    The texts of all groups are picked out once.  Their number grows with the corpus, so
    that join never broadcasts them, whatever their size looks like.
    """
    full = F.greatest(F.count("*") / GROUP, F.sum("n_shingles") / HELD)
    sizes = groups.groupBy("component").agg(F.ceil(full).cast("int").alias("blocks"), F.count("*").alias("n")).where("n > 1")
    block = F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")
    members = stored(groups.join(sizes.drop("n"), "component").withColumn("block", block), "candidates")
    texts = stored(texts.join(members.select(F.col("id").alias("doc_id")).hint("merge"), "doc_id"), "candidate-texts")
    blocks = F.sequence(F.lit(0), F.col("blocks") - 1)
    once = members.select(
        F.col("id").alias("doc_id"), "component", F.lit(-1).alias("i"),
        F.explode(F.when(F.col("id") == F.col("component"), blocks).otherwise(F.array("block"))).alias("j"),
    )
    near = stored(_compared(texts.join(once, "doc_id")), "block-links")
    links = near.where("a != b").select("a", "b")

    apart = near.where("b != component").select(F.col("a").alias("id")).distinct()
    asking = members.where("blocks > 1").join(apart, "id", "left_semi")
    if not asking.limit(1).count():
        return links
    rounds = asking.groupBy("component").agg(F.ceil(full).cast("int").alias("rounds"))
    own_round = F.pmod(F.xxhash64("id", F.lit(1)), F.col("rounds")).cast("int")
    asks = F.transform(blocks, lambda j: F.struct(own_round.alias("i"), j.alias("j")))
    answers = F.transform(
        F.sequence(F.lit(0), F.col("rounds") - 1), lambda i: F.struct(i.alias("i"), F.col("block").alias("j"))
    )
    again = (
        members.join(rounds, "component")
        .join(asking.select("id", F.lit(True).alias("asks")), "id", "left")
        .select(
            F.col("id").alias("doc_id"), "component",
            F.inline(F.when(F.col("asks"), F.array_union(asks, answers)).otherwise(answers)),
        )
    )
    return links.union(_compared(texts.join(again, "doc_id")).where("a != b").select("a", "b"))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id) for every row of ``docs``.

    Null and empty texts have no shingles and link with nothing.  Documents with
    equal sets are one class, of which only the one with the smallest id is compared.
    Rows that repeat an id are texts of one document.  Rows without an id link with
    nothing and keep a null component.  Other columns are ignored.
    """
    spark = docs.sparkSession
    profiles = _profiles(docs)
    common = spark.sparkContext.broadcast(_common(profiles))
    rows = profiles.where("part is null").select("doc_id", "n_shingles", "signature")
    classes = stored(
        rows.where("n_shingles > 0").groupBy("n_shingles", "signature").agg(F.min("doc_id").alias("id"))
        .where("id is not null"),
        "shingle-classes",
    )
    texts = docs.select("doc_id", "text").where("doc_id is not null")

    def keys(batches: Iterator[dict[str, list]]) -> Iterator[dict[str, list]]:
        """Under each key, a batch's first document, which the others of the batch link with."""
        for batch in batches:
            found = [index_keys(shingles(text), common.value) for text in batch["text"]]
            ids = np.repeat(np.array(batch["doc_id"], np.int64), [len(f) for f in found])
            key, at, which = np.unique(np.concatenate(found), return_index=True, return_inverse=True)
            links = np.stack((ids, ids[at][which]), axis=1)
            links = np.unique(links[links[:, 0] != links[:, 1]], axis=0)
            yield {
                "linked": np.repeat([False, True], (len(key), len(links))),
                "key": np.concatenate((key.view(np.int64), np.zeros(len(links), np.int64))),
                "id": np.concatenate((ids[at], links[:, 0])),
                "first": np.concatenate((ids[at], links[:, 1])),
            }

    met = stored(map_batches(texts, keys, "linked boolean, key long, id long, first long"), "segment-keys")
    held = met.where("not linked").select("key", "id")
    across = held.select("id", F.min("id").over(Window.partitionBy("key")).alias("first")).where("id != first")
    links = met.where("linked").select("id", "first").union(across).toDF("a", "b")
    # Copies meet wherever their class does; only the class is compared.
    compared = classes.groupBy("id").agg(F.sum("n_shingles").alias("n_shingles"))
    groups = connected_components(links).join(compared, "id")
    # Texts of one document are one class of links, whichever of them is similar.
    same_text = rows.join(classes, ["n_shingles", "signature"]).where("doc_id != id").select("doc_id", "id").toDF("a", "b")
    repeated = same_text.join(rows.groupBy("doc_id").count().where("count > 1").select(F.col("doc_id").alias("a")), "a", "left_semi")
    linked = connected_components(_verified_links(texts, groups).union(repeated))
    named = classes.join(linked, "id", "left").select(
        "n_shingles", "signature", F.coalesce("component", "id").alias("component")
    )
    return rows.join(named, ["n_shingles", "signature"], "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id")).alias("component_id"),
    )


def near_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates(read_table(spark, data_dir, "documents"))


def distinct_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each near-duplicate group: the one with the smallest id."""
    groups = near_duplicates(docs)
    copies = groups.where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)
