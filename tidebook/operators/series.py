"""Time series formatted for charts.

Each series is collected into a single row. The input must be downsampled to at most one point per minute, so
that row size scales with the charted period rather than with event volume.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def to_series(points: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Collect each key's points into `data`: [epoch_ms, value] pairs, oldest first, with `ts` truncated to seconds.

    The elements are variants, so that JSON serializes the time as an integer and a missing value as null.
    """
    sorted_points = F.sort_array(
        F.collect_list(
            F.struct((F.unix_seconds("ts") * 1000).alias("epoch_ms"), value_col)
        )
    )
    pairs = F.transform(
        sorted_points,
        lambda point: F.array(
            point["epoch_ms"].cast("variant"), point[value_col].cast("variant")
        ),
    )
    return points.groupBy(*keys).agg(pairs.alias("data"))


def parse_series_points(value_col: str) -> Column:
    """Parse a series' `data` into `points`, an array of structs with epoch_ms and a field named by `value_col`."""

    def parse_point(pair: Column) -> Column:
        return F.struct(
            pair[0].cast("long").alias("epoch_ms"),
            pair[1].cast("double").alias(value_col),
        )

    return F.transform("data", parse_point).alias("points")
