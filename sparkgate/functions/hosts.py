"""Host readings: disk and memory use as the monitoring tools print them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def disk_pct(disk_use: Column) -> Column:
    """Disk use as an integer: surrounding spaces and one trailing '%' removed.

    Accepts '91%', '91' and ' 91% '; anything else ('', 'n/a', null) is null.
    """
    text = F.regexp_replace(F.trim(disk_use), "%$", "")
    return F.when(text.rlike(r"^\s*[+-]?[0-9]+\s*$"), F.trim(text).try_cast("int"))


def mem_pct(mem_used: Column, mem_total: Column) -> Column:
    """Used / total * 100 rounded half to even; null without a reading or a total."""
    ratio = F.when(mem_total != 0, mem_used / mem_total * F.lit(100.0))
    return F.bround(ratio, 0).cast("int")
