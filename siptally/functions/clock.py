"""Times of posts, whose ``created_at`` reads like ``Wed Oct 01 08:15:00 +0000 2014``.

Timestamps are UTC and carry no zone, so no result depends on the session's time zone.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from siptally.functions.columns import ColumnOrName, as_column, null_if_empty
from siptally.functions.numbers import strict_int

HOURS_PER_DAY = 24

_MONTHS = "Jan,Feb,Mar,Apr,May,Jun,Jul,Aug,Sep,Oct,Nov,Dec"
_CREATED_AT_PATTERN = r"\A(?:Mon|Tue|Wed|Thu|Fri|Sat|Sun) [A-Z][a-z]{2} \d\d \d\d:\d\d:\d\d \+0000 (?!0000)\d{4}\z"


def utc_hour(created_at: ColumnOrName) -> Column:
    """Extract the hour string (fourth field, up to its first colon); null if missing or empty."""
    # Padding turns a missing field into an empty one. substring_index is much cheaper than split.
    padded = F.concat(created_at, F.lit("   "))
    time_field = F.substring_index(F.substring_index(padded, " ", 4), " ", -1)
    return null_if_empty(F.substring_index(time_field, ":", 1))


def offset_hours(utc_offset: ColumnOrName) -> Column:
    """Convert an offset in seconds to whole hours, rounding down: -12600 becomes -4."""
    return F.floor(as_column(utc_offset) / 3600).cast("int")


def shift_hour(hour: ColumnOrName, utc_offset: ColumnOrName) -> Column:
    """Shift a numeric UTC hour by the whole hours of an offset, wrapping to 0-23."""
    shifted = as_column(hour).cast("bigint") + offset_hours(utc_offset)
    return F.pmod(shifted, HOURS_PER_DAY).cast("int")


def local_hour(hour: ColumnOrName, utc_offset: ColumnOrName) -> Column:
    """Convert a UTC hour string such as ``"08"`` to the local hour; null if it is malformed.

    Cubes have hourly granularity, so 12:45 UTC at +05:30 maps to hour 17 despite being 18:15 local.
    """
    return shift_hour(strict_int(hour), utc_offset)


def parse_created_at(created_at: ColumnOrName) -> Column:
    """Parse ``created_at`` as a UTC timestamp; null unless valid and in the exact expected format.

    The weekday must be an English name but is not validated against the date.
    """
    iso = F.concat_ws(
        "-",
        F.substring(created_at, 27, 4),
        F.find_in_set(F.substring(created_at, 5, 3), F.lit(_MONTHS)),
        F.substring(created_at, 9, 11),
    )
    return F.when(
        F.rlike(created_at, F.lit(_CREATED_AT_PATTERN)), iso.try_cast("timestamp_ntz")
    )


def seconds_interval(seconds: ColumnOrName | int) -> Column:
    """Build an interval of ``seconds`` for timestamp arithmetic."""
    return F.make_dt_interval(
        secs=F.lit(seconds) if isinstance(seconds, int) else seconds
    )


def epoch_seconds(timestamp: ColumnOrName) -> Column:
    """Return whole seconds since the Unix epoch."""
    return (as_column(timestamp) - F.expr("TIMESTAMP_NTZ '1970-01-01'")).cast("bigint")


def month_of(timestamp: ColumnOrName) -> Column:
    """Return the calendar month as ``YYYY-MM``."""
    return F.date_format(F.to_date(timestamp), "yyyy-MM")
