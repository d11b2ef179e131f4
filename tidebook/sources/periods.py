"""Reading a time range from a table that is partitioned by day."""

from datetime import date, datetime

from pyspark.sql import DataFrame

from tidebook.functions.times import to_utc_datetime, utc_midnight
from tidebook.sources.tables import Table


def read_day_partitions(
    table: Table, start: datetime | None, end: datetime | None
) -> DataFrame:
    """Read the UTC day partitions that overlap [`start`, `end`). All other partitions are pruned."""
    days = (to_utc_datetime(date.fromisoformat(day)) for (day,) in table.partitions())
    days_in_range = (
        day
        for day in days
        if (start is None or utc_midnight(start) <= day)
        and (end is None or day < to_utc_datetime(end))
    )
    return table.read((day.date(),) for day in days_in_range)
