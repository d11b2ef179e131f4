"""Ranking within groups without shuffling a whole group into one partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidebook.functions.decimals import coalesce_zero
from tidebook.plans.blocks import earlier
from tidebook.plans.joins import broadcast_if_small
from tidebook.plans.staging import materialize


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top `n` rows of each group, with their 1-based rank as `place`.

    For `n` below `spark.sql.optimizer.windowGroupLimitThreshold`, Spark keeps only `n` rows per group in each
    partition before the shuffle. For larger `n`, all rows are ranked.
    """
    if n < int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        ranked = df.withColumn(
            "place", F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
        )
    else:
        ranked = rank_within_group(df, keys, order_by).drop("group_rows")
    return ranked.filter(F.col("place") <= n).withColumn(
        "place", F.col("place").cast("int")
    )


def rank_within_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Add each row's 1-based rank within its group as `place`, and the group's size as `group_rows`.

    Rows are range-partitioned and sorted, so a large group spans many partitions. A row's rank is its position among
    the group's rows in its partition plus the group's row count in earlier partitions.
    """
    sorted_df = df.repartitionByRange(*keys, *order_by).sortWithinPartitions(
        *keys, *order_by
    )
    indexed = materialize(
        sorted_df.withColumns(
            {"_range": F.spark_partition_id(), "_row": F.monotonically_increasing_id()}
        )
    )
    indexed = indexed.withColumn("_group", F.struct(*keys))

    group_window = Window.partitionBy("_group")
    rows_before = coalesce_zero(
        F.sum("_rows").over(earlier(group_window.orderBy("_range")))
    )
    offsets = (
        indexed.groupBy("_group", "_range")
        .agg(F.count("*").alias("_rows"), F.min("_row").alias("_first"))
        .select(
            "_group",
            "_range",
            (rows_before + 1 - F.col("_first")).alias("_offset"),
            F.sum("_rows").over(group_window).alias("group_rows"),
        )
    )
    joined = indexed.join(broadcast_if_small(offsets), ["_group", "_range"])
    return joined.select(
        *df.columns, (F.col("_row") + F.col("_offset")).alias("place"), "group_rows"
    )
