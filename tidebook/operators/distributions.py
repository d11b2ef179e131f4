"""Approximate percentiles of a metric, computed from mergeable sketches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PERCENTILES = (50, 90, 99)

# The relative rank error of an estimate is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 10_000


def compute_percentiles(
    df: DataFrame, keys: Sequence[str], column: str, count: str
) -> DataFrame:
    """Return approximate p50, p90 and p99 per key, and the exact non-null count in the column named by `count`."""
    estimates = F.percentile_approx(
        column, [percentile / 100 for percentile in PERCENTILES], PERCENTILE_ACCURACY
    )
    percentile_columns = [
        estimates[i].alias(f"p{percentile}") for i, percentile in enumerate(PERCENTILES)
    ]
    return df.groupBy(*keys).agg(F.count(column).alias(count), *percentile_columns)
