"""UTC calendar arithmetic that gives the same answer in any session time zone."""

from datetime import date, datetime, time, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_MINUTE = 60
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400


def _truncate_timestamp(ts: str, seconds: int) -> Column:
    return F.expr(
        f"timestamp_seconds(unix_seconds({ts}) - pmod(unix_seconds({ts}), {seconds}))"
    )


def truncate_to_minute(ts: str) -> Column:
    """The start of a timestamp column's minute."""
    return _truncate_timestamp(ts, SECONDS_PER_MINUTE)


def truncate_to_hour(ts: str) -> Column:
    """The start of a timestamp column's UTC hour."""
    return _truncate_timestamp(ts, SECONDS_PER_HOUR)


def to_utc_date(ts: str) -> Column:
    """A timestamp column's UTC date."""
    return F.expr(
        f"date_from_unix_date(int(floor(unix_seconds({ts}) / {SECONDS_PER_DAY})))"
    )


def truncate_to_week(ts: str) -> Column:
    """The Monday of a timestamp column's UTC week."""
    return F.trunc(to_utc_date(ts), "week")


def truncate_to_month(ts: str) -> Column:
    """The first day of a timestamp column's UTC month."""
    return F.trunc(to_utc_date(ts), "month")


def date_to_utc_timestamp(day: str) -> Column:
    """The UTC midnight that starts a date column's day."""
    return F.expr(f"timestamp_seconds(bigint(unix_date({day})) * {SECONDS_PER_DAY})")


def to_utc_datetime(moment: date) -> datetime:
    """A date or time as a UTC instant. A date means its midnight, and a time without a zone is in UTC."""
    if not isinstance(moment, datetime):
        return datetime.combine(moment, time.min, timezone.utc)
    return (
        moment.astimezone(timezone.utc)
        if moment.tzinfo
        else moment.replace(tzinfo=timezone.utc)
    )


def utc_midnight(moment: date, days_back: int = 0) -> datetime:
    """The start of the moment's UTC day, or of an earlier day."""
    return to_utc_datetime(to_utc_datetime(moment).date() - timedelta(days=days_back))


def in_time_range(
    ts: str, start: date | None = None, end: date | None = None
) -> Column:
    """Whether a timestamp column lies from `start` up to but excluding `end`. Either may be left open."""
    inside = F.lit(True)
    if start is not None:
        inside &= F.col(ts) >= F.lit(to_utc_datetime(start))
    if end is not None:
        inside &= F.col(ts) < F.lit(to_utc_datetime(end))
    return inside
