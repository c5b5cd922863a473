"""Date and time arithmetic in the feed's local time.

Snapshot timestamps have no time zone. Spark's `date_trunc`, `to_timestamp` and `unix_timestamp` use
the session time zone, which shifts timestamps that fall in a DST gap. These functions avoid that.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    col,
    convert_timezone,
    dayofmonth,
    expr,
    hour,
    lit,
    make_dt_interval,
    month,
    pmod,
    quarter,
    regexp_replace,
    trunc,
    unix_date,
    unix_micros,
    when,
    year,
)

from smogmill.schema import DATE, TIME

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3600 * MICROS_PER_SECOND

# Day-month-year hour:minute:second, zero padding optional.
_FEED_TIME_PATTERN = (
    r"\A([0-9]{1,2})-([0-9]{1,2})-(?!0000)([0-9]{4}) ([0-9]{1,2}(?::[0-9]{1,2}){2})\z"
)


def _epoch() -> Column:
    return lit("1970-01-01").cast("timestamp_ntz")


def parse_feed_time(text: Column) -> Column:
    """Parse a day-first `last_update` string as a timestamp, returning null if it is invalid."""
    year_first = regexp_replace(text, _FEED_TIME_PATTERN, "$3-$2-$1 $4")
    return when(text.rlike(_FEED_TIME_PATTERN), year_first.try_cast("timestamp_ntz"))


def epoch_micros(time_col: str = TIME) -> Column:
    """Return microseconds since 1970-01-01 in the feed's local time."""
    seconds = (col(time_col) - _epoch()).cast("decimal(18,6)")
    return (seconds * MICROS_PER_SECOND).cast("bigint")


def to_local_time(time_col: str, time_zone: str) -> Column:
    """Convert an instant to wall-clock time in the given time zone."""
    utc_time = _epoch() + unix_micros(time_col) * expr("INTERVAL '0.000001' SECOND")
    return convert_timezone(lit("UTC"), lit(time_zone), utc_time)


def micros_to_seconds(micros: Column) -> Column:
    """Convert microseconds to whole seconds, rounding towards negative infinity."""
    micros_per_second = lit(MICROS_PER_SECOND)
    return call_function(
        "div", micros - pmod(micros, micros_per_second), micros_per_second
    )


def hour_number(time_col: str = TIME) -> Column:
    """Return whole hours since 1970-01-01, so that consecutive hours differ by one."""
    return (unix_date(col(time_col).cast("date")) * 24 + hour(time_col)).alias(
        "hour_number"
    )


def hour_start(epoch_hours: Column) -> Column:
    """Return the start timestamp of an epoch hour; the inverse of `hour_number`."""
    return _epoch() + make_dt_interval(lit(0), epoch_hours.cast("int"))


def measurement_date(time_col: str = TIME) -> Column:
    """Return the calendar date of a timestamp."""
    return col(time_col).cast("date").alias(DATE)


def measurement_hour(time_col: str = TIME) -> Column:
    """Return the hour of the day, 0 to 23."""
    return hour(time_col).alias("measurement_hour")


def month_start(time_col: str = TIME) -> Column:
    """Truncate a timestamp or date to the first day of its month."""
    return trunc(col(time_col).cast("date"), "month").alias("month_start")


def calendar_parts(time_col: str, *, first_hour: int) -> list[Column]:
    """Return year, month, quarter, day and hour columns, numbering hours from `first_hour`."""
    return [
        year(time_col).alias("aqi_year"),
        month(time_col).alias("aqi_month"),
        quarter(time_col).alias("aqi_quarter"),
        dayofmonth(time_col).alias("aqi_day"),
        (hour(time_col) + first_hour).alias("aqi_hour"),
    ]
