"""Read the latest rows per market from a table partitioned by market and month, without a full table scan."""

from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidebook.plans.ranking import top_n_per_group
from tidebook.sources.layouts import HIVE_DEFAULT_PARTITION
from tidebook.sources.publications import TableVersion

MonthPartition = tuple[str, str]


def read_recent_rows(
    table_version: TableVersion,
    time_col: str,
    num_rows: int,
    markets: Sequence[str] | None = None,
) -> DataFrame:
    """Return a superset of each market's latest `num_rows` rows by `time_col`, including ties.

    Only the month partitions containing those rows are read, starting from their earliest timestamp. Files are sorted
    by time, so this filter skips most of a large partition.
    """
    by_oldest_month = defaultdict(list)
    for partitions, cutoff_micros in _find_recent_partitions(
        table_version, time_col, num_rows, markets
    ):
        by_oldest_month[partitions[-1][1]].append((cutoff_micros, partitions))
    result_df = table_version.read([])
    for market_ranges in by_oldest_month.values():
        group_df = table_version.read(
            partition for _, partitions in market_ranges for partition in partitions
        )
        result_df = result_df.union(
            group_df.filter(
                F.col(time_col) >= F.timestamp_micros(F.lit(min(market_ranges)[0]))
            )
        )
    return result_df


def _find_recent_partitions(
    table_version: TableVersion,
    time_col: str,
    num_rows: int,
    markets: Sequence[str] | None,
) -> list[tuple[list[MonthPartition], int]]:
    """Return each market's required partitions, newest first, and its cutoff timestamp in microseconds.

    Each iteration reads the timestamps of all markets that still have too few rows. The lookback starts at the latest
    month and doubles every iteration, so even a low-volume market needs few iterations.
    """
    pending = defaultdict(list)
    for market, month in sorted(table_version.partitions, reverse=True):
        if markets is None or market in markets:
            pending[market].append((market, month))

    resolved, lookback_months = [], 1
    while pending and num_rows > 0:
        candidates_df = table_version.read(
            partition
            for partitions in pending.values()
            for partition in partitions[:lookback_months]
        )
        latest_df = top_n_per_group(
            candidates_df.select("market", "month", time_col),
            ["market"],
            [F.desc(time_col)],
            num_rows,
        )
        stats_df = latest_df.groupBy("market").agg(
            F.count("*"), F.min("month"), F.unix_micros(F.min(time_col))
        )
        for market_name, row_count, oldest_month, cutoff_micros in stats_df.collect():
            market = market_name or HIVE_DEFAULT_PARTITION
            if row_count == num_rows or lookback_months >= len(pending[market]):
                resolved.append(
                    (
                        [
                            partition
                            for partition in pending.pop(market)
                            if partition[1] >= str(oldest_month)
                        ],
                        cutoff_micros,
                    )
                )
        pending, lookback_months = {
            market: partitions
            for market, partitions in pending.items()
            if len(partitions) > lookback_months
        }, 2 * lookback_months
    return resolved
