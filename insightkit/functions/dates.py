"""Calendar helpers for week labels and report weeks."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Week label of the sales export: "1 Week Ending MM-DD-YY".
WEEK_LABEL_DATE = r"Ending ([0-9]{2}-[0-9]{2}-[0-9]{2})$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def week_end_from_label(c: Column | str) -> Column:
    """The MM-DD-YY date after ``Ending `` at the end of the label; null when missing or not a real date."""
    text = F.regexp_extract(_col(c), WEEK_LABEL_DATE, 1)
    return F.when(text != "", F.try_to_date(text, "MM-dd-yy"))


def report_week(d: Column | str) -> Column:
    """Brief week number: floor(day of year / 7). Not the ISO week; can be 0 in the first days of January."""
    return F.floor(F.dayofyear(_col(d)) / F.lit(7)).cast("int")


def report_week_from_range(label: Column | str, ytd_label: Column | str | None = None) -> Column:
    """Week number of a ``Jul 02 2023 - Jul 08 2023`` range, from its end date; plus one when the
    year-to-date label's first 13 characters hold ``(Dec``."""
    end = F.try_to_date(F.trim(F.substring_index(_col(label), " - ", -1)), "MMM dd yyyy")
    week = report_week(end)
    if ytd_label is None:
        return week
    bump = F.substring(_col(ytd_label), 1, 13).contains("(Dec")
    return week + F.when(bump, 1).otherwise(0)


def iso_week(d: Column | str) -> Column:
    return F.weekofyear(_col(d)).cast("int")


def month_start(ts: Column | str) -> Column:
    """First day of the calendar month of a timestamp or date."""
    return F.trunc(F.to_date(_col(ts)), "month")


def run_stamp(run_date: Column | str) -> tuple[Column, Column]:
    """ISO week number and ``yyyy-MM-dd`` text of a report's run date (a parameter, never the clock)."""
    d = F.to_date(_col(run_date))
    return iso_week(d), F.date_format(d, "yyyy-MM-dd")
