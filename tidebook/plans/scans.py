"""Helpers to parallelize expensive per-row work, such as JSON parsing, and evaluate it only once."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The typical size of a Parquet row group, which cannot be split across tasks, and the minimum input size per task.
SPLIT_BYTES = 128 * 2**20
MIN_TASK_BYTES = 8 * 2**20


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for `df`. For a scan, this is based on file sizes."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def is_plain_scan(df: DataFrame) -> bool:
    """Return whether `df` is only a scan with optional projections, so that its size estimate is reliable."""
    plan = df._jdf.queryExecution().optimizedPlan()
    while plan.nodeName() == "Project":
        plan = plan.child()
    return plan.children().isEmpty()


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's number of shuffle partitions, before AQE coalesces small ones."""
    return df.sparkSession._jsparkSession.sessionState().conf().numShufflePartitions()


def choose_num_tasks(df: DataFrame) -> int:
    """Return a task count based on input size: at least one per core, but capped at the shuffle partition count."""
    num_tasks = max(
        df.sparkSession.sparkContext.defaultParallelism,
        estimate_size_bytes(df) // MIN_TASK_BYTES,
    )
    return min(num_tasks, get_shuffle_partitions(df))


def saturates_cluster(df: DataFrame) -> bool:
    """Return whether a scan is large enough to give every core a full split."""
    return (
        estimate_size_bytes(df)
        >= df.sparkSession.sparkContext.defaultParallelism * SPLIT_BYTES
    )


def spread(df: DataFrame, key: str, sized_like: DataFrame | None = None) -> DataFrame:
    """Repartition a small input across all cores by a high-cardinality key.

    A large input is already parallel and is not shuffled. A streaming DataFrame has no size estimate, so pass a
    batch scan of the same files as `sized_like`.
    """
    if saturates_cluster(df if sized_like is None else sized_like):
        return df
    return df.repartition(df.sparkSession.sparkContext.defaultParallelism, key)


def expand_struct_once(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of an expensive struct as columns that downstream filters can use without re-evaluating it.

    Predicate pushdown through a projection copies the projected expressions into the filter, which evaluates them
    again. Filters on a generator's output are not pushed down, so the columns come from a single-row generator.
    """
    return df.select("*", F.inline(F.array(struct_col)))


def with_columns_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add named columns that are evaluated only once. See `expand_struct_once`."""
    return expand_struct_once(
        df, F.struct(*(column.alias(name) for name, column in columns.items()))
    )
