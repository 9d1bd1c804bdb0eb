"""Date and time expressions that do not depend on the session time zone.

Order dates land as free text.  Accepted forms, after trimming, are
``YYYY-MM-DD`` (midnight), ``YYYY-MM-DD HH:MM:SS`` and ``YYYY-MM-DDTHH:MM:SS``,
all read as UTC; anything else, including impossible dates such as
``2023-02-30``, parses to NULL instead of failing the job.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The three accepted order-date layouts, as one anchored pattern.
ORDER_TIME_PATTERN = r"^(\d{4})-(\d{2})-(\d{2})(?:[ T](\d{2}):(\d{2}):([0-5]\d))?\z"

_MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_order_time(text: Column | str) -> Column:
    """Parse order-date text to a UTC timestamp, NULL when it does not parse."""
    t = F.trim(_col(text))
    full = F.concat(F.when(F.length(t) == 10, F.concat(t, F.lit(" 00:00:00"))).otherwise(t), F.lit("Z"))
    return F.when(t.rlike(ORDER_TIME_PATTERN), full.try_cast("timestamp"))


def order_year(text: Column | str) -> Column:
    """Calendar year (UTC) of order-date text; NULL when the text does not parse."""
    return F.when(parse_order_time(text).isNotNull(), F.substring(F.trim(_col(text)), 1, 4).cast("int"))


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    micros = F.unix_micros(_col(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_year(ts: Column | str) -> Column:
    """The UTC calendar year of a timestamp."""
    return F.year(utc_date(ts))


def month_start(ts: Column | str) -> Column:
    """First day of the UTC calendar month of a timestamp, as a date."""
    return F.trunc(utc_date(ts), "month")


def lateness_days(earlier: Column | str, later: Column | str) -> Column:
    """Whole days (floored) from ``earlier`` to ``later``."""
    gap = F.unix_micros(_col(later)) - F.unix_micros(_col(earlier))
    return F.floor(gap / F.lit(_MICROS_PER_DAY)).cast("bigint")
