"""Parsing and arithmetic helpers for money, counts, ratios and rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accounting money: "$1,234.50", negatives in parentheses "($1,234.50)"; exactly two decimals.
MONEY_PATTERN = r"^(\$([0-9]{1,3}(,[0-9]{3})+|[0-9]+)\.[0-9]{2}|\(\$([0-9]{1,3}(,[0-9]{3})+|[0-9]+)\.[0-9]{2}\))$"
# Integer counts, optionally negative.
INTEGER_PATTERN = r"^-?[0-9]+$"

MONEY_TYPE = "decimal(18,2)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_accounting_money(c: Column | str) -> Column:
    return _col(c).rlike(MONEY_PATTERN)


def parse_accounting(c: Column | str) -> Column:
    """``($1,234.50)`` -> -1234.50 as decimal(18,2); text that is not accounting money gives null."""
    c = _col(c)
    digits = F.translate(c, "()$,", "")
    parsed = digits.try_cast(MONEY_TYPE)
    return F.when(c.rlike(MONEY_PATTERN), F.when(c.startswith("("), -parsed).otherwise(parsed))


def is_integer_text(c: Column | str) -> Column:
    c = _col(c)
    return c.rlike(INTEGER_PATTERN) & c.try_cast("bigint").isNotNull()


def parse_integer(c: Column | str) -> Column:
    """Integer text to bigint; anything else gives null."""
    c = _col(c)
    return F.when(c.rlike(INTEGER_PATTERN), c.try_cast("bigint"))


def parse_number(c: Column | str, dtype: str = MONEY_TYPE) -> Column:
    """Strips ``$`` and thousands commas, then casts; bad text gives null."""
    return F.translate(_col(c), "$,", "").try_cast(dtype)


def round_even(c: Column | str, digits: int = 0) -> Column:
    """Round half to even on the scaled double, as NumPy does: 1.015 -> 1.01, 0.545 -> 0.55 at 2 digits.

    ``bround`` rounds the decimal representation instead and disagrees on such values. Adding 0.0 turns -0.0 into 0.0.
    """
    c = _col(c).cast("double")
    if digits == 0:
        return F.rint(c) + F.lit(0.0)
    scale = float(10**digits)
    return F.rint(c * F.lit(scale)) / F.lit(scale) + F.lit(0.0)


def clamp_min(c: Column | str, floor: float = 0.0) -> Column:
    """Values below ``floor`` become ``floor``; null stays null (unlike ``greatest``)."""
    c = _col(c)
    return F.when(c < F.lit(floor), F.lit(floor)).otherwise(c)


def safe_ratio(num: Column | str, den: Column | str) -> Column:
    """``num / den`` as double; null when the denominator is 0 or null."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))


def pct(num: Column | str, den: Column | str) -> Column:
    """``100 * num / den`` as double; null when the denominator is 0."""
    return F.lit(100.0) * safe_ratio(num, den)


def pct_change(cur: Column | str, prev: Column | str, digits: int = 1) -> Column:
    """``(cur - prev) / prev * 100`` rounded half to even; null when prev is 0."""
    cur, prev = _col(cur).cast("double"), _col(prev).cast("double")
    return round_even(F.try_divide(cur - prev, prev) * F.lit(100.0), digits)


def point_change(cur: Column | str, prev: Column | str, digits: int = 1) -> Column:
    """``cur - prev`` rounded half to even."""
    return round_even(_col(cur).cast("double") - _col(prev).cast("double"), digits)


def round_to_long(c: Column | str) -> Column:
    """Round half to even to a whole number as bigint."""
    return F.rint(_col(c).cast("double")).cast("bigint")
