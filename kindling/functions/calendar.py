"""Calendar attributes of a date, as used by the date dimension."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_key(d: Column | str) -> Column:
    """The date as the integer ``yyyyMMdd`` (2024-12-30 gives 20241230)."""
    d = _col(d)
    return F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)


def day_of_week_from_sunday(d: Column | str) -> Column:
    """Day of week numbered Sunday 0 through Saturday 6."""
    return F.dayofweek(_col(d)) - 1


def iso_week(d: Column | str) -> Column:
    """ISO-8601 week number; 2024-12-30 is week 1 and 2021-01-02 is week 53."""
    return F.weekofyear(_col(d))


def day_name_padded(d: Column | str, width: int = 9) -> Column:
    """English day name right-padded with spaces to a fixed width ('Sunday   ')."""
    return F.rpad(F.date_format(_col(d), "EEEE"), width, " ")
