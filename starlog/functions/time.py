"""Time features over UTC epoch seconds.

Calendar parts are taken from a UTC date derived arithmetically from the
epoch seconds, so results do not depend on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starlog.functions._util import as_col

SECONDS_PER_DAY = 86400
SECONDS_PER_WEEK = 604800
# 1970-01-04, the first Sunday after the epoch, at 00:00 UTC.
FIRST_SUNDAY = 259200


def rated_at(ts) -> Column:
    """Epoch seconds as a timestamp."""
    return F.timestamp_seconds(as_col(ts))


def rating_date(ts) -> Column:
    """The UTC calendar date of an epoch-seconds value."""
    return F.date_from_unix_date(F.floor(as_col(ts) / SECONDS_PER_DAY).cast("int"))


def nearest_week(ts) -> Column:
    """The Sunday 00:00 UTC nearest to ``ts``; Wednesday 12:00 rounds up."""
    k = F.floor((as_col(ts) + (SECONDS_PER_WEEK // 2 - FIRST_SUNDAY)) / SECONDS_PER_WEEK)
    return F.timestamp_seconds(k * SECONDS_PER_WEEK + FIRST_SUNDAY)


def item_age(ts, release_year) -> Column:
    """Calendar year of the rating minus the release year; may be negative."""
    return (F.year(rating_date(ts)) - as_col(release_year)).cast("int")


def calendar_months(end_ts, start_ts) -> Column:
    """Month boundaries crossed between two times, ignoring the day."""
    end, start = rating_date(end_ts), rating_date(start_ts)
    return 12 * (F.year(end) - F.year(start)) + F.month(end) - F.month(start)


def tenure_years(ts, first_ts) -> Column:
    """Calendar months since the first rating over 12, rounded up.

    0 within the first calendar month, 1 for 1 to 12 months, 2 for 13 to 24.
    """
    return F.ceil(calendar_months(ts, first_ts) / 12).cast("int")
