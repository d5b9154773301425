"""Text formatting of report numbers; applied as the last step of a report."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fixed(c: Column | str, digits: int = 1) -> Column:
    """Number as text with a fixed number of decimals and no grouping commas."""
    return F.format_string(f"%.{digits}f", _col(c).cast("double"))


def signed(c: Column | str, digits: int = 1) -> Column:
    """``+1.5`` above zero, ``0.0`` and ``-2.0`` otherwise; null stays null (``%+`` would sign zero)."""
    c = _col(c).cast("double")
    text = fixed(c, digits)
    return F.when(c.isNull(), F.lit(None).cast("string")).when(c > 0, F.concat(F.lit("+"), text)).otherwise(text)


def as_percent(c: Column | str, digits: int = 2) -> Column:
    """``12.5%``; null stays null."""
    c = _col(c)
    return F.when(c.isNotNull(), F.concat(c.cast("double").cast("string"), F.lit("%")))


def as_dollars(c: Column | str) -> Column:
    """``$499``; null stays null."""
    c = _col(c)
    return F.when(c.isNotNull(), F.concat(F.lit("$"), c.cast("bigint").cast("string")))


def period_label(year: Column | str, week: Column | str) -> Column:
    """``23W27`` style label from a year and week number."""
    return F.format_string("%02dW%02d", _col(year) % 100, _col(week))
