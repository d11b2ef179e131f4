"""Joins that broadcast only after a size check and otherwise salt hot keys to handle skew."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidebook.plans.scans import (
    estimate_size_bytes,
    is_plain_scan,
    get_shuffle_partitions,
)
from tidebook.plans.staging import materialize


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Mark a side for broadcast if it is within `spark.sql.autoBroadcastJoinThreshold`; else leave it to a shuffle."""
    df, can_broadcast = _check_broadcast_size(df)
    return F.broadcast(df) if can_broadcast else df


def lookup_join(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    key_source: DataFrame | None = None,
) -> DataFrame:
    """Inner or left join to a dimension of unbounded size, broadcasting it if it fits and salting hot keys otherwise.

    Salting counts the join keys in a second pass over `facts`. Pass `key_source` if it is cheaper to read.
    """
    dimension, can_broadcast = _check_broadcast_size(dimension)
    if can_broadcast:
        return facts.join(F.broadcast(dimension), list(keys), how)
    hot_keys = materialize(
        _find_hot_keys(facts if key_source is None else key_source, keys)
    )
    if hot_keys.isEmpty():
        return facts.join(dimension, list(keys), how)
    return _salted_join(facts, dimension, list(keys), how, hot_keys)


def _check_broadcast_size(df: DataFrame) -> tuple[DataFrame, bool]:
    """Return the DataFrame, possibly materialized, and whether it is small enough to broadcast.

    The optimizer estimates a filter or an aggregate to be as large as its input, so a DataFrame that looks too
    large is materialized to get its actual size before the join shuffles the other side. A plain scan is never
    materialized.
    """
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    if estimate_size_bytes(df) <= threshold:
        return df, True
    if threshold < 0 or is_plain_scan(df):
        return df, False
    df = materialize(df)
    return df, estimate_size_bytes(df) <= threshold


def _find_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys with more rows than an average shuffle partition, and the number of salt buckets for each.

    There are always fewer hot keys than shuffle partitions. Keys are wrapped in structs, which compare equal even
    when they contain nulls, so a hot null key is detected too.
    """
    counts = df.groupBy(F.struct(*keys).alias("_key")).count()
    rows_per_partition = counts.agg(F.sum("count")).scalar() / get_shuffle_partitions(
        df
    )
    return counts.select(
        "_key", F.ceil(F.col("count") / rows_per_partition).alias("_slices")
    ).filter(F.col("_slices") > 1)


def _salted_join(
    facts: DataFrame,
    dimension: DataFrame,
    keys: list[str],
    how: str,
    hot_keys: DataFrame,
) -> DataFrame:
    """Join by spreading each hot key's facts over salt buckets and replicating its dimension rows to every bucket.

    The salt is a hash of the row's ID and timestamp columns and its partition ID. It is therefore deterministic
    across task retries, and duplicate rows are spread out too.
    """

    def with_bucket_count(df: DataFrame) -> DataFrame:
        joined = df.withColumn("_key", F.struct(*keys)).join(
            F.broadcast(hot_keys), "_key", "left"
        )
        return joined.fillna({"_slices": 1}).drop("_key")

    hash_columns = [
        name
        for name, dtype in facts.dtypes
        if dtype in ("string", "bigint", "timestamp")
    ]
    salt = F.pmod(F.xxhash64(F.spark_partition_id(), *hash_columns), F.col("_slices"))
    salted = with_bucket_count(facts).withColumn("_salt", salt)
    replicated = with_bucket_count(dimension).withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.col("_slices") - 1))
    )
    return (
        salted.drop("_slices")
        .join(replicated.drop("_slices"), [*keys, "_salt"], how)
        .drop("_salt")
    )
