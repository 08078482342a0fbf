"""Running counts over time, and totals of events within many, perhaps overlapping, time windows.

Joining events to windows by time repeats every event for each window around it.
Here events are added up per hour first, then hours in pairs, pairs in fours and so on.
A window is covered by at most two such blocks of each size, plus the events of its
first and last hour.  So a month-long window reads some twenty rows per group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOUR = 3600
MERGE = {"sum": F.sum, "max": F.max}


def hour_of(ts) -> Column:
    return F.floor(F.unix_timestamp(ts) / F.lit(HOUR)).cast("long")


def running_count(rows: DataFrame, keys: list[str], order: list[str], counted: Column, out: str) -> DataFrame:
    """Add ``out``: how many rows of the same keys up to this one, itself included, are ``counted``.

    ``order`` begins with a time.  Rows are numbered within each hour, and the hours' totals
    are summed up before them, so no key is sorted in one task.  Equal rows in that order
    all get the count after the last of them.
    """
    slotted = rows.withColumn("_hour", hour_of(order[0]))
    earlier = Window.partitionBy(*keys).orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    before = (
        slotted.groupBy(*keys, "_hour").agg(F.count_if(counted).alias("_held"))
        .select(*keys, "_hour", F.coalesce(F.sum("_held").over(earlier), F.lit(0)).alias("_before"))
    )
    within = F.count_if(counted).over(Window.partitionBy(*keys, "_hour").orderBy(*order))
    return slotted.join(before, [*keys, "_hour"]).withColumn(out, F.col("_before") + within).drop("_hour", "_before")


def _blocks(first: Column, end: Column, levels: int) -> Column:
    """The fewest aligned blocks of 2**level hours that cover the hours from ``first`` to before ``end``."""
    found = []
    for level in range(levels):
        left, right = F.shiftright(first + ((1 << level) - 1), level), F.shiftright(end, level)
        for odd, block in ((left, left), (right, right - 1)):
            taken = (left < right) & (odd % 2 == 1)
            found.append(F.when(taken, F.struct(F.lit(level).alias("_level"), block.alias("_block"))))
    return F.array_compact(F.array(*found))


def totals_within(
    events: DataFrame, ts: str, groups: list[str], measures: dict[str, tuple[str, Column]],
    windows: DataFrame, window_id: str, start: str, end: str,
) -> DataFrame:
    """Measures of the events inside each window ``[start, end]``, per group.

    ``measures`` maps a name to how it is merged (``sum`` or ``max``) and its value for one
    event.  Returns (window_id, *groups, *measures), with rows only where a window holds
    events of a group.  No window costs more than the span of the events, however long it is.
    """
    bounds = events.agg(F.min(ts).cast("string"), F.max(ts).cast("string")).first()
    first, last = (F.lit(b).cast(events.schema[ts].dataType) for b in bounds)
    span = events.agg((hour_of(F.max(ts)) - hour_of(F.min(ts)) + 1).alias("hours")).first().hours or 0
    merged = [MERGE[how](name).alias(name) for name, (how, _) in measures.items()]

    held = events.where(F.col(ts).isNotNull()).select(
        *groups, F.col(ts).alias("_ts"), (hour_of(ts) - hour_of(first)).alias("_hour"),
        *(value.alias(name) for name, (_, value) in measures.items()),
    )
    near = windows.where((F.col(start) <= last) & (F.col(end) >= first)).select(
        F.col(window_id), F.col(start).alias("_start"), F.col(end).alias("_end"),
        (hour_of(start) - hour_of(first)).alias("_from"), (hour_of(end) - hour_of(first)).alias("_to"),
    )
    edges = near.select("*", F.explode(F.array_distinct(F.array("_from", "_to"))).alias("_hour"))
    at_edges = held.join(edges, "_hour").where(F.col("_ts").between(F.col("_start"), F.col("_end")))

    levels = max(1, span.bit_length())
    sizes = F.explode(F.transform(
        F.sequence(F.lit(0), F.lit(levels - 1)),
        lambda k: F.struct(k.alias("_level"), F.call_function("div", F.col("_hour"), F.pow(F.lit(2), k).cast("long")).alias("_block")),
    ))
    hourly = held.groupBy(*groups, "_hour").agg(*merged)
    blocks = (
        hourly.select(*groups, *measures, sizes.alias("_at")).groupBy(*groups, "_at._level", "_at._block").agg(*merged)
    )
    inner = _blocks(F.greatest(F.col("_from") + 1, F.lit(0)), F.least(F.col("_to"), F.lit(span)), levels)
    inside = blocks.join(near.select(window_id, F.inline(inner)), ["_level", "_block"])
    columns = [window_id, *groups, *measures]
    return at_edges.select(*columns).unionByName(inside.select(*columns)).groupBy(window_id, *groups).agg(*merged)
