"""Calendar lookbacks and UTC dates that do not depend on the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Interval labels offered to users and the days before as_of each one reaches back.
# Labels compare exactly; any other label, null included, means seven days.
LAST_DAY = "Last 24h"
LAST_3_DAYS = "Last 3 days"
LAST_WEEK = "Last week"
INTERVAL_LABELS = (LAST_DAY, LAST_3_DAYS, LAST_WEEK)

_MICROS_PER_DAY = 86_400_000_000


def lookback_days(label: str | None) -> int:
    """Number of calendar days, as_of included, that a label covers."""
    if label == LAST_DAY:
        return 1
    if label == LAST_3_DAYS:
        return 3
    return 7


def lookback_range(label: str | None, as_of: dt.date | str | None) -> tuple[dt.date, dt.date]:
    """First and last day, both included, of the lookback ending at ``as_of``."""
    last = resolve_as_of(as_of)
    return last - dt.timedelta(days=lookback_days(label) - 1), last


def resolve_as_of(as_of: dt.date | str | None) -> dt.date:
    """``as_of`` as a date; today in UTC when not given."""
    if as_of is None:
        return dt.datetime.now(dt.timezone.utc).date()
    if isinstance(as_of, dt.datetime):
        return as_of.date()
    if isinstance(as_of, dt.date):
        return as_of
    return dt.date.fromisoformat(str(as_of))


def lookback_offset(label: Column) -> Column:
    """Days between the first and last day of a label's lookback, as a column."""
    return (
        F.when(label == F.lit(LAST_DAY), F.lit(0))
        .when(label == F.lit(LAST_3_DAYS), F.lit(2))
        .otherwise(F.lit(6))
    )


def utc_date(instant: Column) -> Column:
    """UTC calendar date of a TIMESTAMP, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(instant) / F.lit(_MICROS_PER_DAY)).cast("int"))


def key_day(object_key: Column) -> Column:
    """Date named by the leading ``YYYY/MM/DD/`` segments of an object key, else null."""
    head = F.regexp_extract(object_key, "^([0-9]{4}/[0-9]{2}/[0-9]{2})/", 1)
    return F.when(head != F.lit(""), F.try_to_date(head, "yyyy/MM/dd"))


def day_prefix(day: dt.date) -> str:
    """Object-key prefix ``YYYY/MM/DD/`` of a day."""
    return f"{day:%Y/%m/%d}/"
