"""Mix data sources to target weights using Poisson resampling.

A source's sampling rate is its target size divided by its actual size. Each of its documents is emitted a
Poisson-distributed number of times with that mean. Samples are derived from a hash, so reruns and task retries are
deterministic.
"""

import math
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidebook.llm.frames import (
    alias_passthrough_columns,
    ship_library_to_workers,
    restore_passthrough_columns,
    text_bytes,
)
from tidebook.plans.joins import lookup_join
from tidebook.plans.scans import with_columns_once, get_shuffle_partitions
from tidebook.plans.staging import materialize

# Above this sampling rate, replication of a single document is split across multiple tasks.
COPIES_PER_TASK = 256


def compute_source_rates(
    documents: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = 2.0,
    epochs: float = 1.0,
    boosts: Mapping[str | None, float] | None = None,
) -> DataFrame:
    """Return one row (source, size, weight, rate) per source with its size, mixture weight and sampling rate.

    A document's size is its text length in bytes plus 1, and the target size is `epochs` times the corpus size.
    If `weights` is omitted, weights are proportional to `size ** (1 / temperature)`, which upsamples small sources.
    Explicit weights are normalized to sum to 1 over the sources present, and unlisted sources get weight 0. `boosts`
    are per-source multipliers applied before normalization. A null source is treated as a regular source.
    """
    factors = (epochs, *(weights or {}).values(), *(boosts or {}).values())
    if temperature <= 0 or not all(0 <= value < math.inf for value in factors):
        raise ValueError(
            "The temperature must be positive, and epochs and weights finite and not negative"
        )
    sizes_df = materialize(
        documents.groupBy("source").agg(F.sum(F.length(text_bytes()) + 1).alias("size"))
    )
    raw_weight = (
        F.pow("size", 1 / temperature)
        if weights is None
        else _lookup_source_weight(F.col("source"), weights)
    )
    raw_weight *= _lookup_source_weight(F.col("source"), boosts or {}, default=1.0)
    total_weight, total_size = sizes_df.select(F.sum(raw_weight), F.sum("size")).first()
    weight = raw_weight / (total_weight or 1.0)
    return sizes_df.withColumns(
        {"weight": weight, "rate": weight * epochs * (total_size or 0) / F.col("size")}
    )


def mix_sources(documents: DataFrame, rates: DataFrame, seed: int = 0) -> DataFrame:
    """Upsample or downsample rows according to their source's `rate`, then shuffle the result.

    Adds the source's `weight` and `rate`, the row's number of `copies`, the zero-based `copy` index, and the
    `shuffle_key` that the output is sorted by. Sampling depends on the seed, id and text, so identical rows get the
    same number of copies. The id and text may be null, and text is not modified. Existing columns with the output
    names are overwritten, and all others pass through. Empty input produces empty output.
    """
    ship_library_to_workers(documents.sparkSession)
    cdf_table = F.arrow_udf(_build_poisson_tables, "least long, cdf array<double>")(
        "rate"
    ).alias("table")
    cdf_df = materialize(
        rates.filter("rate > 0").select(
            F.struct("source").alias("key"), "weight", "rate", cdf_table
        )
    )

    keyed_df = alias_passthrough_columns(
        documents, "doc_id", "text", "source"
    ).withColumns(
        {
            "key": F.struct(F.col("source").alias("source")),
            "hash": F.xxhash64(F.lit(seed), "doc_id", "text"),
        }
    )
    uniform_sample = (F.shiftrightunsigned("hash", 12) + 0.5) / 2**52
    copies = F.col("table.least") + F.size(
        F.filter("table.cdf", lambda cdf_value: cdf_value < uniform_sample)
    )
    sampled_df = with_columns_once(
        lookup_join(keyed_df, cdf_df, ["key"], "inner"), copies=copies
    ).filter("copies > 0")

    last_copy = F.col("copies") - 1
    chunks_df = sampled_df.drop("table").withColumn(
        "lot", F.explode(F.sequence(F.lit(0), last_copy, F.lit(COPIES_PER_TASK)))
    )
    if not cdf_df.filter(F.col("rate") > COPIES_PER_TASK).isEmpty():
        chunks_df = chunks_df.repartition(
            get_shuffle_partitions(chunks_df), "hash", "lot"
        )
    mixed_df = chunks_df.withColumn(
        "copy",
        F.explode(
            F.sequence("lot", F.least(F.col("lot") + COPIES_PER_TASK - 1, last_copy))
        ),
    )
    shuffled_df = mixed_df.withColumn(
        "shuffle_key", F.xxhash64("hash", "copy")
    ).orderBy("shuffle_key")
    added_columns = ("weight", "rate", "copies", "copy", "shuffle_key")
    return restore_passthrough_columns(
        shuffled_df, documents.columns, **{name: F.col(name) for name in added_columns}
    )


def poisson_cdf(rate: float) -> tuple[int, np.ndarray]:
    """Return the minimum count of a truncated Poisson distribution and the CDF starting at that count.

    The CDF covers ten standard deviations on each side of the mean, which includes every possible 52-bit sample.
    Probabilities are computed in log space to avoid underflow at large rates.
    """
    half_width = 10 * math.sqrt(rate) + 20
    min_count = max(0, math.floor(rate - half_width))
    log_pmf = np.cumsum(
        np.append(
            0,
            math.log(rate)
            - np.log(np.arange(min_count + 1, math.ceil(rate + half_width))),
        )
    )
    cdf = np.cumsum(np.exp(log_pmf - log_pmf.max()))
    return min_count, cdf / cdf[-1]


def _build_poisson_tables(rates: pa.Array) -> pa.Array:
    tables = [poisson_cdf(rate) for rate in rates.to_pylist()]
    return pa.array(
        tables, pa.struct({"least": pa.int64(), "cdf": pa.list_(pa.float64())})
    )


def _lookup_source_weight(
    source: Column, weights: Mapping[str | None, float], default: float = 0.0
) -> Column:
    cases = (
        F.when(source.eqNullSafe(name), float(weight))
        for name, weight in weights.items()
    )
    return F.coalesce(*cases, F.lit(default))
