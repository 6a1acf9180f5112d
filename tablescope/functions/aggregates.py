"""Native aggregate expressions used by the jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def string_count(col: Column | str | None = None) -> Column:
    """Rows in the group, NULL inputs included (the input is never read)."""
    return F.count(F.lit(1))


def average(col: Column | str) -> Column:
    """Mean of non-NULL values; NaN propagates; NULL when there are none."""
    return F.avg(col)


def sum_or_zero(col: Column | str) -> Column:
    """Sum that gives 0 instead of NULL for an empty group."""
    return F.coalesce(F.sum(col), F.lit(0))
