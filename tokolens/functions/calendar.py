"""Calendar fields of a scrape instant, as Spark column expressions.

All fields are taken in the session time zone, which ``tokolens.session.prepare`` pins to UTC.
Lengths are returned as bigint so that day arithmetic stays in 64-bit integers.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def month_key(ts: Column | str) -> Column:
    """``yyyyMM`` text of the instant's month, e.g. ``202009``."""
    return F.date_format(_col(ts), "yyyyMM")


def day_of_month(ts: Column | str) -> Column:
    return F.dayofmonth(_col(ts)).cast("bigint")


def days_elapsed(ts: Column | str) -> Column:
    """Whole days of the month before the instant's day: day of month minus one."""
    return day_of_month(ts) - F.lit(1)


def days_in_month(ts: Column | str) -> Column:
    """Length of the instant's month (29 for February 2020)."""
    return F.dayofmonth(F.last_day(_col(ts))).cast("bigint")


def days_in_prev_month(ts: Column | str) -> Column:
    """Length of the month before the instant's month."""
    return F.dayofmonth(F.date_sub(F.trunc(F.to_date(_col(ts)), "month"), 1)).cast("bigint")


def month_label(month: Column | str) -> Column:
    """English label of a ``yyyyMM`` key, e.g. ``Sep 2020``."""
    return F.date_format(F.to_date(_col(month), "yyyyMM"), "MMM yyyy")


def months_between_keys(month: Column | str, first: str, last: str) -> Column:
    """True when a ``yyyyMM`` key lies in ``[first, last]``; keys compare as text."""
    return _col(month).between(F.lit(first), F.lit(last))


def mean_epoch_second(ts: Column | str) -> Column:
    """Aggregate: mean of whole epoch seconds, rounded half away from zero, as a timestamp."""
    return F.timestamp_seconds(F.round(F.avg(F.unix_seconds(_col(ts))), 0).cast("bigint"))
