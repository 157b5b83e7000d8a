"""UTC calendar arithmetic on epoch seconds, independent of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

HOUR = 3600
DAY = 24 * HOUR


def floor_to_interval(ts: Column, interval_seconds: Column | int) -> Column:
    """Round ``ts`` down to a multiple of ``interval_seconds``."""
    return ts - F.pmod(ts, F.lit(interval_seconds))


def utc_date(ts: Column) -> Column:
    """Return the UTC date of ``ts``."""
    return F.date_from_unix_date(F.floor(ts / DAY).cast("int"))


def hour_of_day(ts: Column) -> Column:
    """Return the UTC hour of ``ts``, from 0 to 23."""
    return (F.pmod(ts, F.lit(DAY)) / HOUR).cast("int")


def truncate_to_month(ts: Column) -> Column:
    """Truncate ``ts`` to the first day of its month, which is a cheaper grouping key than the month label."""
    return F.trunc(utc_date(ts), "month")


def month_label(date: Column) -> Column:
    """Format a date as ``yyyy-mm``."""
    date_str = date.cast("string")
    return F.left(date_str, F.length(date_str) - 3)


def explode_periods(year_month: Column) -> Column:
    """Explode a month into its rollup periods: the month, its year and ``all``. Null yields only ``all``."""
    year = F.left(year_month, F.length(year_month) - 3)
    return F.explode(F.array_compact(F.array(year_month, year, F.lit("all"))))


def utc_time(ts: Column) -> Column:
    """Convert ``ts`` to a ``timestamp_ntz`` in UTC."""
    return F.expr("timestamp_ntz '1970-01-01'") + F.expr("interval 1 second") * ts


def datetime_text(ts: Column) -> Column:
    """Format ``ts`` as ``yyyy-MM-dd HH:mm:ss``."""
    return utc_time(ts).cast("string")


def epoch_seconds(timestamp: Column) -> Column:
    """Convert a ``timestamp_ntz`` in UTC to epoch seconds, rounding down."""
    midnight_ts = F.unix_date(timestamp.cast("date")).cast("bigint") * DAY
    return (
        midnight_ts
        + F.hour(timestamp) * HOUR
        + F.minute(timestamp) * 60
        + F.second(timestamp)
    )


def month_start_ts(year: Column, month: Column) -> Column:
    """Return the epoch seconds of 00:00 UTC on the first day of the month."""
    return F.unix_date(F.make_date(year, month, F.lit(1))).cast("bigint") * DAY


def rows_in_month(
    year: Column, month: Column, freq_hours: Column, leap_days: bool = False
) -> Column:
    """Count the full ``freq_hours`` intervals in a month. February always has 28 days unless ``leap_days`` is set."""
    days = F.dayofmonth(F.last_day(F.make_date(year, month, F.lit(1))))
    if not leap_days:
        days = F.when(month == 2, 28).otherwise(days)
    return F.floor(24 * days / freq_hours).cast("int")
