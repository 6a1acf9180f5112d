"""String functions with explicit NULL rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_upper(col: Column | str) -> Column:
    """Upper-case with full Unicode case mapping; NULL becomes ``''``.

    ``'straße'`` becomes ``'STRASSE'``; characters without case are unchanged
    and white space is kept. SQL name: ``toup``.
    """
    return F.upper(F.coalesce(_col(col), F.lit("")))


def append_suffix(col: Column | str, suffix: str) -> Column:
    """``col`` followed by ``suffix``; NULL stays NULL, ``''`` gives the suffix.

    SQL name: ``sparkudf``.
    """
    return F.concat(_col(col), F.lit(suffix))


def fold_case(col: Column | str) -> Column:
    """Case-insensitive comparison key (full Unicode upper case)."""
    return F.upper(_col(col))
