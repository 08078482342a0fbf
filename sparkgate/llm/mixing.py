"""Mixing sources to target weights by weighted sampling without replacement.

Each source gets a target in words.  Whole epochs of the source come first; what
is left of the target is drawn from its documents in the order of exponential
keys, which are the shorter the better the quality classifier scores a document.  The
keys are summed up in bins, so a source of any size is cut without ever sorting it: only
the documents of the one bin that holds the cut are put in order.  The document at the
cut is taken whole or not at all, whichever ends nearer the target.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sparkgate.llm.common import read_table, stored
from sparkgate.llm.quality import RuleEnsemble, learned_quality, score_quality

WORD = r"[^\x20\x09-\x0D]+"
#: Weights of the sources in code point order, repeating.
WEIGHTS = (1, 2, 3)
#: No source, and so no document, is taken more often than this.
EPOCHS = 3
#: Draws lie in 0 .. 2**40; a bin is a range of them.
DRAWS, BINS = 1 << 40, 1 << 12
#: Even the worst document may be drawn.
LEAST_QUALITY = 0.05
#: Rules that score every document alike.
ALL_EQUAL = RuleEnsemble(0.0, ())


def source_targets(sizes: DataFrame, weights: tuple[float, ...] = WEIGHTS, epochs: int = EPOCHS) -> DataFrame:
    """Add ``target`` to (source, source_size): shares by weight of the total size.

    A target stops at ``epochs`` times its source's size; the excess goes to the
    others by weight, until none is above.  There is one row per source, so the
    ordered sums here are small.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(
        F.array(*map(F.lit, weights)), ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int")
    )
    full = sizes.withColumn("weight", weight.cast("double")).withColumn("most", F.col("source_size") * epochs)
    # In order of the share per weight at which a source is full, those below the
    # common level are full and the others take the level.
    order = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_last())
    before, everything = order.rowsBetween(Window.unboundedPreceding, -1), Window.partitionBy()
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0))
    open_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0))
    levels = full.withColumn("level", left / open_weight).withColumn(
        "is_full", F.col("level") * F.col("weight") >= F.col("most")
    )
    level = F.first(F.when(~F.col("is_full"), F.col("level")), ignorenulls=True).over(
        order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return levels.select(
        "source",
        "source_size",
        F.when(F.col("is_full"), F.col("most")).otherwise(level * F.col("weight")).cast("double").alias("target"),
    )


def drawn_documents(docs: DataFrame, rules: RuleEnsemble = ALL_EQUAL, seed: int = 1) -> DataFrame:
    """(document, source, size, draw, tie) for each row of ``docs``.

    ``document`` is the whole row, so columns of any name are safe.  ``size`` is its number
    of words and ``draw`` its exponential key, mapped to 0 .. DRAWS in its order.
    """
    rows = docs.select(F.struct("*").alias("document"), "doc_id", "text", "source")
    quality = F.greatest("score", F.lit(LEAST_QUALITY))
    tie = F.xxhash64(F.lit(seed), "doc_id", "text")
    uniform = (F.shiftrightunsigned(tie, 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    # -ln(u) / quality grows with 1 - u ** (1 / quality)
    draw = F.floor((1 - F.pow(uniform, 1 / quality)) * F.lit(float(DRAWS)))
    words = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0))
    return score_quality(rows, rules).select(
        "document", "source", words.cast("long").alias("size"), draw.cast("long").alias("draw"), tie.alias("tie")
    )


def mix_sources(
    drawn: DataFrame, weights: tuple[float, ...] = WEIGHTS, epochs: int = EPOCHS
) -> DataFrame:
    """Add what the mix takes of each of the ``drawn_documents``: source_size, target and copies.

    Rows that are equal share a cut that falls on them.  A null source is a source of its
    own, last in order; null and empty texts have no words.  The result depends on the
    rows, the rules and the seed alone.
    """
    keys = stored(drawn.select("source", "size", "draw", "tie"), "mix-keys")
    bin_of = F.floor(F.col("draw") / (DRAWS // BINS))

    targets = source_targets(keys.groupBy("source").agg(F.sum("size").alias("source_size")), weights, epochs)
    whole = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    budgets = targets.withColumn("epochs", whole).withColumn(
        "budget", F.round(F.col("target") - F.col("epochs") * F.col("source_size")).cast("long")
    )

    def cut(sums: DataFrame, *order: str) -> DataFrame:
        """Of each source's summed rows, the one in which the budget ends."""
        earlier = Window.partitionBy("source").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
        return sums.withColumn("earlier", F.coalesce(F.sum("words").over(earlier), F.lit(0))).where(
            (F.col("earlier") <= F.col("budget")) & (F.col("budget") < F.col("earlier") + F.col("words"))
        )

    def joined(left: DataFrame, right: DataFrame, *also: str) -> DataFrame:
        """Inner or left join by source, null included, and by the other columns."""
        right = right.withColumnRenamed("source", "of_source")
        same = left["source"].eqNullSafe(right["of_source"])
        for name in also:
            same &= left[name] == right[name]
        return left.join(right, same, "inner" if also else "left").drop(right["of_source"], *(right[n] for n in also))

    bins = keys.groupBy("source", bin_of.alias("bin")).agg(F.sum("size").alias("words"))
    cut_bins = cut(joined(bins, budgets.select("source", "budget")), "bin").select(
        "source", "bin", (F.col("budget") - F.col("earlier")).alias("budget")
    )
    near = joined(keys.withColumn("bin", bin_of), cut_bins, "bin")
    cuts = cut(near.groupBy("source", "budget", "draw", "tie").agg(F.sum("size").alias("words")), "draw", "tie")
    plan = stored(
        joined(budgets, cuts.select(
            "source",
            F.col("draw").alias("cut_draw"),
            F.col("tie").alias("cut_tie"),
            (2 * (F.col("budget") - F.col("earlier")) >= F.col("words")).alias("takes_cut"),
        )).drop("budget"),
        "mix-plan",
    )

    draw, cut_draw, tie, cut_tie = map(F.col, ("draw", "cut_draw", "tie", "cut_tie"))
    at_cut = (draw == cut_draw) & (tie == cut_tie)
    chosen = (draw < cut_draw) | ((draw == cut_draw) & (tie < cut_tie)) | (at_cut & F.col("takes_cut"))
    return (
        joined(drawn, plan)
        .withColumn("copies", (F.col("epochs") + F.when(chosen, 1).otherwise(0)).cast("int"))
        .drop("draw", "tie", "epochs", "cut_draw", "cut_tie", "takes_cut")
    )


def source_mix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words the mix takes of every document."""
    docs = read_table(spark, data_dir, "documents")
    drawn = drawn_documents(docs, learned_quality(spark, docs, data_dir))
    measured = drawn.withColumn("document", F.struct("document.doc_id"))
    mixed = mix_sources(stored(measured, "mix-sizes"))
    return mixed.select(
        "document.doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken")
    )


def mixed_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The mix itself: each document as often as it is taken."""
    mixed = mix_sources(drawn_documents(docs, learned_quality(spark, docs, data_dir)))
    return mixed.select("document", F.explode(F.array_repeat(F.lit(0), F.col("copies")))).select("document.*")
