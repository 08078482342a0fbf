"""Quality classifier: a sparse ensemble of rules over text statistics.

Small decision trees over a labelled sample propose rules: every path from a root
is a conjunction of thresholds.  A logistic regression with an absolute penalty
keeps the few rules that matter and weighs them.  The kept rules become one Spark
column expression, so scoring a corpus runs no model code at all.
"""

from __future__ import annotations

from functools import reduce
from operator import and_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sparkgate.llm.common import read_table, stored

#: Labelled documents that the rules are learned from, at most.
SAMPLE = 20_000
TREES, DEPTH = 12, 3
PENALTY = 0.002
#: A document is kept from this score on.
KEEP = 0.3


class Rule(NamedTuple):
    """A weight that counts if every statistic lies on its side of the threshold."""

    weight: float
    conditions: tuple[tuple[str, bool, float], ...]  # statistic, at most?, threshold


class RuleEnsemble(NamedTuple):
    intercept: float
    rules: tuple[Rule, ...]

    def score(self) -> Column:
        """Probability of good quality, over the columns of ``text_statistics``."""
        total = reduce(
            lambda a, b: a + b,
            (F.when(_holds(r.conditions), r.weight).otherwise(0.0) for r in self.rules),
            F.lit(self.intercept),
        )
        return 1 / (1 + F.exp(-total))


def _holds(conditions: tuple[tuple[str, bool, float], ...]) -> Column:
    tests = (F.col(name) <= limit if at_most else F.col(name) > limit for name, at_most, limit in conditions)
    return reduce(and_, tests)


def text_statistics() -> dict[str, Column]:
    """Named statistics of ``text``; null counts as empty, and an empty text has zeros."""
    text = F.coalesce("text", F.lit(""))
    words = F.split(text, r"\s+")
    n_words = F.greatest(F.size(words), F.lit(1))
    n_chars = F.greatest(F.length(text), F.lit(1))

    def count(pattern: str) -> Column:
        return F.regexp_count(text, F.lit(pattern))

    return {
        "stat_words": F.log1p(F.size(words)),
        "stat_word_length": F.length(text) / n_words,
        "stat_distinct": F.size(F.array_distinct(words)) / n_words,
        "stat_upper": count(r"\p{Lu}") / n_chars,
        "stat_digits": count("[0-9]") / n_chars,
        "stat_marks": count(r"[|*#$%&!~^<>{}=]") / n_chars,
        "stat_stops": count("[.,;:?]") / n_words,
    }


def _paths(node, names: list[str], so_far: tuple = ()) -> list[tuple[tuple[str, bool, float], ...]]:
    """The conjunction at every node below the root."""
    found = [so_far] if so_far else []
    if node.subtreeDepth() > 0:
        name, limit = names[node.split().featureIndex()], float(node.split().threshold())
        found += _paths(node.leftChild(), names, (*so_far, (name, True, limit)))
        found += _paths(node.rightChild(), names, (*so_far, (name, False, limit)))
    return found


def learn_rules(examples: DataFrame, penalty: float = PENALTY) -> RuleEnsemble:
    """Learn from rows holding the statistics and ``label`` (0 or 1).

    Without examples of both labels there is nothing to learn: every text then
    gets the share of good ones, or 0.5 if there are no examples.
    """
    from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
    from pyspark.ml.feature import VectorAssembler

    names = list(text_statistics())
    n, good = examples.agg(F.count("label"), F.sum("label")).first()
    if not n or good in (0, n):
        return RuleEnsemble(0.0 if not n else 8.0 if good else -8.0, ())
    rows = VectorAssembler(inputCols=names, outputCol="statistics").transform(examples)
    forest = RandomForestClassifier(
        featuresCol="statistics", labelCol="label", numTrees=TREES, maxDepth=DEPTH, seed=1
    ).fit(rows)
    paths = sorted({p for tree in forest.trees for p in _paths(tree._call_java("rootNode"), names)})
    if not paths:
        return RuleEnsemble(0.0, ())
    held = [F.when(_holds(p), 1.0).otherwise(0.0).alias(f"rule_{i}") for i, p in enumerate(paths)]
    table = VectorAssembler(inputCols=[f"rule_{i}" for i in range(len(paths))], outputCol="rules").transform(
        examples.select("label", *held)
    )
    model = LogisticRegression(
        featuresCol="rules", labelCol="label", regParam=penalty, elasticNetParam=1.0, standardization=False, maxIter=500
    ).fit(table)
    weights = model.coefficients.toArray()
    return RuleEnsemble(
        float(model.intercept), tuple(Rule(float(w), p) for w, p in zip(weights, paths) if w)
    )


def train_quality(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> RuleEnsemble:
    """Learn from at most ``sample`` labelled documents, picked by a hash of their ids.

    ``labels`` holds doc_id and quality; null labels and ids are left out, and of
    repeated ids the lowest label counts.
    """
    picked = (
        labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull())
        .groupBy("doc_id")
        .agg(F.min("quality").cast("double").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(sample)
    )
    examples = docs.select("doc_id", "text").join(stored(picked, "quality-labels"), "doc_id")
    return learn_rules(stored(examples.select("label", *_named(text_statistics())), "quality-examples").coalesce(1))


def _named(columns: dict[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]


def score_quality(docs: DataFrame, rules: RuleEnsemble) -> DataFrame:
    """Add ``score``, from 0 to 1, for each whole text, empty and null ones included.

    A column of that name is replaced; all rows and other columns stay.
    """
    statistics = text_statistics()
    scored = docs.drop("score", *statistics).withColumns(statistics)
    return scored.withColumn("score", rules.score()).drop(*statistics)


def is_held_out() -> Column:
    """A fifth of the documents, by id, that no model learns from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def learned_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> RuleEnsemble:
    """Rules learned from the labelled documents that aren't held out."""
    return train_quality(docs, read_table(spark, data_dir, "labels").where(~is_held_out()))


def quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document; learn only from those that aren't held out."""
    docs = read_table(spark, data_dir, "documents")
    rules = learned_quality(spark, docs, data_dir)
    return score_quality(docs, rules).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        F.when(F.col("score") >= KEEP, 1).otherwise(0).alias("predicted"),
    )


def good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that the classifier keeps."""
    rules = learned_quality(spark, docs, data_dir)
    rows = docs.select(F.struct("*").alias("document"), "text")
    return score_quality(rows, rules).where(F.col("score") >= KEEP).select("document.*")
