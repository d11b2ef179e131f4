"""Tests for arbitrage detection on sampled books: rows scanned and handling of edge-case levels."""

from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.builders import START_TIME, exact
from tests.support import (
    LARGE_INPUT_CONF,
    arrow_table,
    assert_rows_equal,
    count_scanned,
    scanned_rows,
    settings,
)
from tidebook.functions.decimals import PRICE, SIZE
from tidebook.operators.arbitrage import arbitrage

SAMPLE_SCHEMA = f"venue string, symbol string, minute timestamp, side string, price {PRICE}, size {SIZE}"


def level(venue: str | None, side: str | None, price, size=1, **columns) -> dict:
    level_fields = {"side": side, "price": exact(price), "size": exact(size)}
    return {
        "venue": venue,
        "symbol": "A/Q",
        "minute": START_TIME,
        **level_fields,
        **columns,
    }


def write_and_read_samples(
    spark: SparkSession, path: Path, levels: list[dict]
) -> DataFrame:
    pq.write_table(arrow_table(SAMPLE_SCHEMA, levels), path)
    return spark.read.parquet(str(path))


def test_deep_book_samples_are_scanned_once(spark, tmp_path):
    bids = [level("x", "bids", price) for price in range(1, 1003)]
    asks = [level("y", "asks", price) for price in range(1000, 2000)]
    new_df = write_and_read_samples(spark, tmp_path / "new", bids)
    earlier_df = write_and_read_samples(spark, tmp_path / "earlier", asks)
    with scanned_rows(spark) as scan_counts:
        pairs_df = arbitrage(new_df, earlier_df)
        scan_counts.append(count_scanned(pairs_df))
    assert sum(scan_counts) <= len(bids) + len(asks) + 20
    assert_rows_equal(
        pairs_df, [(START_TIME, "y", "A/Q", "x", "A/Q", 1000, 1002, 1, 2.0)]
    )


def test_edge_case_levels_do_not_add_or_drop_pairs(spark, tmp_path):
    self_crossed = [
        level("x", "asks", 10, 2),
        level("x", "asks", 12, 5),
        level("x", "bids", 50),
    ]
    duplicates = [level("y", "bids", 12)] * 2
    zero_spread = [level("z", "bids", 10), level("z", "asks", 50)]
    null_fields = [
        level(None, "bids", 99),
        level("y", None, 99),
        level("y", "bids", None),
        level("y", "bids", 11, None),
    ]
    null_join_keys = [
        level(venue, side, price, **{key: None})
        for venue, side, price in (("x", "asks", 1), ("y", "bids", 99))
        for key in ("symbol", "minute")
    ]
    samples_df = write_and_read_samples(
        spark,
        tmp_path / "samples",
        self_crossed + duplicates + zero_spread + null_fields + null_join_keys,
    )
    with settings(spark, LARGE_INPUT_CONF):
        assert_rows_equal(
            arbitrage(samples_df),
            [(START_TIME, "x", "A/Q", "y", "A/Q", 10, 12, 2, 4.0)],
        )
        assert_rows_equal(
            arbitrage(write_and_read_samples(spark, tmp_path / "none", []), samples_df),
            [],
        )
