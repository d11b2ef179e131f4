"""Skew-resistant window computations over groups that are too large for a single task.

Each group is range-partitioned into consecutive blocks along its sort order. Blocks are processed
independently, and only a small summary of each is combined across the group.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tidebook.functions.decimals import coalesce_zero
from tidebook.plans.joins import broadcast_if_small
from tidebook.plans.scans import is_plain_scan, choose_num_tasks
from tidebook.plans.staging import materialize


def earlier(window: WindowSpec) -> WindowSpec:
    """Set the window frame to all preceding rows, excluding the current row."""
    return window.rowsBetween(Window.unboundedPreceding, -1)


def so_far(window: WindowSpec) -> WindowSpec:
    """Set the window frame to all rows up to and including the current row."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def compute_block_bounds(df: DataFrame, column: str) -> list[float]:
    """Return approximate quantiles of a numeric column that split the rows into one block per task."""
    num_blocks = choose_num_tasks(df)
    probabilities = [i / num_blocks for i in range(1, num_blocks)]
    return (
        sorted(set(df.approxQuantile(column, probabilities, 0.25 / num_blocks)))
        if probabilities
        else []
    )


def with_block(df: DataFrame, column: str, bounds: Sequence[float]) -> DataFrame:
    """Add the bucket index `block`: the number of bounds less than or equal to the column's value."""
    if not bounds:
        return df.withColumn("block", F.lit(0))
    bucketizer = Bucketizer(
        splits=[float("-inf"), *bounds, float("inf")],
        inputCol=column,
        outputCol="block",
    )
    return bucketizer.transform(df).withColumn("block", F.col("block").cast("int"))


def with_next_value(
    df: DataFrame, keys: Sequence[str], block_col: str, column: str, output_col: str
) -> DataFrame:
    """Add the next greater value of `column` per key, like `lead` but without a window over the whole group.

    `lead` is first computed within each block. Only the first and last row of each block then share a
    cross-block window, in which each last row is followed by the first row of the next block.
    """
    block_window = Window.partitionBy(*keys, block_col).orderBy(column)
    with_local_lead = df.withColumns(
        {
            output_col: F.lead(column).over(block_window),
            "_first": F.row_number().over(block_window) == 1,
        }
    )
    interior_row_block = F.when(
        ~F.col("_first") & F.col(output_col).isNotNull(), F.col(block_col)
    )
    cross_block_window = Window.partitionBy(*keys, interior_row_block).orderBy(column)
    return with_local_lead.withColumn(
        output_col, F.coalesce(output_col, F.lead(column).over(cross_block_window))
    ).drop("_first")


def with_running_sums(
    df: DataFrame,
    keys: Sequence[str],
    block_col: str,
    order_col: str,
    sums: Mapping[str, str],
) -> DataFrame:
    """Add running sums per key, including the current row. `sums` maps output columns to source columns."""
    return _with_running_aggregate(
        df,
        keys,
        block_col,
        order_col,
        sums,
        so_far,
        F.sum,
        lambda a, b: coalesce_zero(a) + coalesce_zero(b),
    )


def with_previous_value(
    df: DataFrame,
    keys: Sequence[str],
    block_col: str,
    order_col: str,
    column: str,
    output_col: str,
) -> DataFrame:
    """Add the last non-null value of `column` from any preceding row with the same keys."""
    return _with_running_aggregate(
        df,
        keys,
        block_col,
        order_col,
        {output_col: column},
        earlier,
        _last_non_null_by(order_col),
        F.coalesce,
    )


def _last_non_null_by(order_col: str) -> Callable[[str], Column]:
    return lambda column: F.max_by(
        column, F.when(F.col(column).isNotNull(), F.col(order_col))
    )


def _with_running_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    block_col: str,
    order_col: str,
    columns: Mapping[str, str],
    frame: Callable[[WindowSpec], WindowSpec],
    aggregate: Callable[[str], Column],
    combine: Callable[[Column, Column], Column],
) -> DataFrame:
    """Compute a running aggregate within each block and combine it with the aggregate of all preceding blocks."""
    input_df = df if is_plain_scan(df) else materialize(df)
    block_summaries = input_df.groupBy(*keys, block_col).agg(
        F.max(order_col).alias(order_col),
        *(aggregate(source).alias(source) for source in columns.values())
    )
    preceding_blocks_window = earlier(Window.partitionBy(*keys).orderBy(block_col))
    prefix_aggregates = block_summaries.select(
        *keys,
        block_col,
        *(
            aggregate(source).over(preceding_blocks_window).alias(name)
            for name, source in columns.items()
        )
    )
    block_window = frame(Window.partitionBy(block_col, *keys).orderBy(order_col))
    return input_df.join(
        broadcast_if_small(prefix_aggregates), [block_col, *keys]
    ).withColumns(
        {
            name: combine(aggregate(source).over(block_window), F.col(name))
            for name, source in columns.items()
        }
    )
