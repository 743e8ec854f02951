"""Time expressions. All times are UTC instants; jobs pin the session zone to UTC."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exact text form of an observation time.
TS_TEXT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z$"


def parse_utc_ts(text: Column) -> Column:
    """Parse ``YYYY-MM-DDTHH:MM:SSZ``; any other text (fractions, offsets, a space) gives null.

    The ``X`` pattern letter reads ``Z`` as UTC whatever the session zone is.
    """
    return F.when(
        text.rlike(TS_TEXT_PATTERN),
        F.try_to_timestamp(text, F.lit("yyyy-MM-dd'T'HH:mm:ssX")),
    )


def parse_utc_ts_sql(text: str) -> str:
    """Expression-text form of ``parse_utc_ts``."""
    return (
        f"CASE WHEN {text} RLIKE '{TS_TEXT_PATTERN}' "
        f"THEN try_to_timestamp({text}, 'yyyy-MM-dd\\'T\\'HH:mm:ssX') END"
    )


def epoch_ns(ts: Column) -> Column:
    """Nanoseconds since 1970-01-01 UTC."""
    return F.unix_micros(ts) * F.lit(1000)


def run_window_start(as_of: Column) -> Column:
    """First reading time of an hourly run: the start of the hour before ``as_of``'s hour."""
    return F.date_trunc("hour", as_of) - F.expr("INTERVAL 1 HOUR")


def run_window_end(as_of: Column) -> Column:
    """Last reading time of an hourly run: 50 minutes after the window start (inclusive)."""
    return run_window_start(as_of) + F.expr("INTERVAL 50 MINUTES")


def in_run_window(ts: Column, as_of: Column) -> Column:
    return ts.between(run_window_start(as_of), run_window_end(as_of))


def own_run(ts: Column) -> Column:
    """The run (minute 30 of the next hour) that loads a reading; null for minutes 51 to 59."""
    hour = F.date_trunc("hour", ts)
    return F.when(ts <= hour + F.expr("INTERVAL 50 MINUTES"), hour + F.expr("INTERVAL 90 MINUTES"))


def month_key(ts: Column) -> Column:
    """``YYYYMM`` of a timestamp."""
    return F.date_format(ts, "yyyyMM")


def month_start(month: Column) -> Column:
    """First instant of a ``YYYYMM`` month."""
    return F.to_timestamp(F.concat(month, F.lit("01")), "yyyyMMdd")


def days_in_month(month: Column) -> Column:
    start = F.to_date(F.concat(month, F.lit("01")), "yyyyMMdd")
    return F.datediff(F.add_months(start, 1), start)


def in_month(ts: Column, month: str) -> Column:
    """``ts`` lies in the month, from its first to its last second."""
    start = F.to_timestamp(F.lit(month + "01"), "yyyyMMdd")
    return (ts >= start) & (ts < F.add_months(start, 1).cast("timestamp"))


def previous_month(as_of: Column) -> Column:
    """``YYYYMM`` of the month before ``as_of`` (works across a year end)."""
    return F.date_format(F.add_months(F.to_date(as_of), -1), "yyyyMM")


def file_date(as_of: Column) -> Column:
    """Date in the name of the day file an hourly run reads (yesterday in hour 0)."""
    return F.date_format(run_window_start(as_of), "yyyyMMdd")


def refresh_due(as_of: Column) -> Column:
    """The monthly metadata refresh runs on day 15, hour 2."""
    return (F.dayofmonth(as_of) == 15) & (F.hour(as_of) == 2)
