"""Tests that filtered reports and reports built from stored tables match the full result from the raw tables."""

import pyarrow.compute as pc
import pytest

from tests.support import (
    assert_matches_sql_definition,
    assert_rows_equal,
    run_duckdb_query,
    collect_sorted_rows,
    utc,
    written_rows,
)
from tidebook.cli import find_jobs
from tidebook.definitions import load_definition_sql

JOBS = find_jobs()


def get_rows_with_most_frequent_value(
    name: str, column: str, data_dir: str
) -> tuple[str, list[tuple]]:
    """Return the most frequent value of a column in the reference SQL result, and the rows with that value."""
    full_result = run_duckdb_query(data_dir, load_definition_sql(name))
    key = max(
        full_result[column].drop_null().value_counts().to_pylist(),
        key=lambda entry: entry["counts"],
    )["values"]
    return key, collect_sorted_rows(full_result.filter(pc.field(column) == key))


@pytest.mark.parametrize(
    ("name", "column"),
    [
        ("slippage_matrix", "symbol"),
        ("cost_of_trade", "symbol"),
        ("position_ranking", "instrument"),
        ("balance_totals", "asset"),
        ("volume_by_account", "instrument"),
        ("weekly_referral_activity", "referrer"),
        ("cohort_retention", "referrer"),
    ],
)
def test_filter_returns_matching_subset_of_full_result(spark, data_dir, name, column):
    key, expected = get_rows_with_most_frequent_value(name, column, data_dir)
    assert_rows_equal(JOBS[name](spark, data_dir, **{f"{column}s": [key]}), expected)


def test_depth_history_stages_only_requested_symbol(spark, data_dir):
    symbol, expected = get_rows_with_most_frequent_value(
        "depth_history", "symbol", data_dir
    )
    with written_rows() as writes:
        assert_rows_equal(
            JOBS["depth_history"](spark, data_dir, symbols=[symbol]), expected
        )
    assert {value for table in writes for value in table["symbol"].to_pylist()} == {
        symbol
    }


def test_archive_to_maker_depth_pipeline_reads_upstream_outputs(
    spark, data_dir, tmp_path
):
    archive = str(tmp_path / "archive")
    delta_log = str(tmp_path / "log")
    for _ in range(2):
        JOBS["stream_archive_book_messages"](spark, data_dir, archive)
    deltas = JOBS["order_deltas_from_archive"](
        spark, "/no/raw/tables", delta_log, archive
    )
    assert_matches_sql_definition(deltas, "order_deltas_from_archive", data_dir)
    maker, expected = get_rows_with_most_frequent_value(
        "maker_depth_from_archive", "account", data_dir
    )
    assert_rows_equal(
        JOBS["maker_depth_by_minute"](
            spark, "/no/raw/tables", accounts=[maker], delta_log=delta_log
        ),
        expected,
    )


def test_trade_tape_can_be_built_from_archive(spark, data_dir, tmp_path):
    JOBS["stream_archive_trade_messages"](spark, data_dir, str(tmp_path))
    tape = JOBS["trade_tape_from_archive"](
        spark, "/no/raw/tables", archive=str(tmp_path)
    )
    assert_matches_sql_definition(tape, "trade_tape_from_archive", data_dir)
