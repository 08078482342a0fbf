"""Connected components of links that stay distributed."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sparkgate.llm.common import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) for every id in the (a, b) links; a component's number is its smallest id.

    Each pass gives an id the smallest number among its neighbours, then the number
    which that one has got itself, so long chains shrink fast.  Every pass is written
    to the shared folder, and nothing but whether anything changed reaches the driver.
    """
    directions = F.array(*(F.struct(F.col(x).alias("id"), F.col(y).alias("next")) for x, y in ("ab", "ba")))
    both = stored(links.where(F.col("a") != F.col("b")).select(F.inline(directions)).distinct(), "links")
    found = stored(
        both.groupBy("id").agg(F.min("next").alias("component"))
        .select("id", F.least("id", "component").alias("component"), F.lit(True).alias("changed")),
        "components",
    )
    while found.where("changed").limit(1).count():
        labels = found.select("id", "component")
        near = (
            both.join(labels.toDF("next", "component"), "next").groupBy("id").agg(F.min("component").alias("near"))
        )
        lower = labels.join(near, "id").select("id", "component", F.least("component", "near").alias("lower"))
        further = labels.toDF("lower", "further")
        found = stored(
            lower.join(further, "lower").select(
                "id",
                F.least("lower", "further").alias("component"),
                (F.least("lower", "further") < F.col("component")).alias("changed"),
            ),
            "components",
        )
    return found.select("id", "component")


def linked_groups(links: np.ndarray) -> np.ndarray:
    """For a symmetric boolean matrix, the smallest row that each row can reach."""
    group = np.arange(len(links))
    while True:
        reach = np.where(links, group, len(group)).min(axis=1, initial=len(group))
        lower = np.minimum(group, reach)
        lower = lower[lower]
        if (lower == group).all():
            return group
        group = lower
