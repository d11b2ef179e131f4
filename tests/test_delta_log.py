"""Tests that updating the delta log incrementally from the archive matches a full rebuild.

The malformed payloads are synthetic.
"""

import shutil
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.builders import at, feed, to_iso_string, order
from tests.support import (
    assert_matches_sql_definition,
    crash_after_commit,
    split_table,
    collect_sorted_rows,
)
from tidebook.jobs.archive import order_deltas_from_archive
from tidebook.jobs.makers import maker_depth_from_archive
from tidebook.sources.raw import read_feed
from tidebook.streaming import deltas
from tidebook.streaming.archives import stream_archive_book_messages
from tidebook.streaming.deltas import DeltaLog


@pytest.fixture
def decoded(monkeypatch) -> list[int]:
    """Capture the seq of every message that the delta log passes to its decoder."""
    seqs, original_decode = [], deltas.order_messages

    def record_and_decode(raw_df):
        seqs.extend(seq for (seq,) in raw_df.select("seq").collect())
        return original_decode(raw_df)

    monkeypatch.setattr(deltas, "order_messages", record_and_decode)
    return seqs


def test_incremental_run_decodes_only_new_messages_and_matches_full_rebuild(
    spark, data_dir, lake, tmp_path, decoded
):
    for batch in split_table(
        pq.read_table(
            f"{data_dir}/feed_messages.parquet", filters=[("channel", "=", "level3")]
        ),
        2,
    ):
        decoded.clear()
        lake.land("feed_messages", batch)
        depth_df = maker_depth_from_archive(
            spark, lake.folder, f"{tmp_path}/archive", f"{tmp_path}/log"
        )
        assert sorted(decoded) == batch["seq"].to_pylist()
    assert_matches_sql_definition(depth_df, "maker_depth_from_archive", data_dir)

    decoded.clear()
    incremental_log = DeltaLog(spark, f"{tmp_path}/log")
    rebuilt_log = DeltaLog(spark)
    incremental_log.follow(f"{tmp_path}/archive")
    assert decoded == []
    rebuilt_log.rebuild(read_feed(spark, data_dir))
    assert collect_sorted_rows(incremental_log.deltas()) == collect_sorted_rows(
        rebuilt_log.deltas()
    )
    assert (
        collect_sorted_rows(incremental_log.malformed())
        == collect_sorted_rows(rebuilt_log.malformed())
        != []
    )


def test_crash_recovery_adds_no_duplicates_and_reads_prune_partitions(
    spark, lake, tmp_path
):
    archive_dir = f"{tmp_path}/archive"
    log = DeltaLog(spark, f"{tmp_path}/log")
    for commit_number, edge_case_order in (
        (1, order(market="")),
        (2, order(timestamp=to_iso_string(at(-86_400)))),
    ):
        lake.land(
            "feed_messages",
            feed(
                [order(), edge_case_order, order(price="broken")],
                10 * commit_number,
                channel="level3",
            ),
        )
        stream_archive_book_messages(spark, lake.folder, archive_dir)
        archived_file = next(
            tmp_path.glob("archive/*/status=archived/*/part-*.parquet")
        )
        shutil.copy(
            archived_file,
            archived_file.with_name(f"left-by-failed-task-{commit_number}.parquet"),
        )
        with crash_after_commit(commit_number):
            log.follow(archive_dir)
        log.follow(archive_dir)
    assert collect_sorted_rows(log.deltas().select("seq")) == [
        (10,),
        (11,),
        (20,),
        (21,),
    ]
    assert collect_sorted_rows(log.malformed().select("seq")) == [(12,), (22,)]
    for filtered_df, seq in (
        (log.deltas(date(2022, 9, 6)), 21),
        (log.deltas(symbols=["", "absent"]), 11),
    ):
        assert len(filtered_df.inputFiles()) == 1 and collect_sorted_rows(
            filtered_df.select("seq")
        ) == [(seq,)]


def test_allows_empty_archive_but_rejects_missing_archive_and_resuming_rebuilt_log(
    spark, lake, tmp_path
):
    archive_dir = f"{tmp_path}/archive"
    with pytest.raises(FileNotFoundError, match="No stream has archived"):
        order_deltas_from_archive(spark, lake.folder, archive=archive_dir)
    lake.land("feed_messages", [])
    stream_archive_book_messages(spark, lake.folder, archive_dir)
    assert (
        order_deltas_from_archive(
            spark, lake.folder, f"{tmp_path}/log", archive_dir
        ).count()
        == 0
    )

    lake.land("feed_messages", feed([order()], channel="level3"))
    stream_archive_book_messages(spark, lake.folder, archive_dir)
    assert order_deltas_from_archive(spark, lake.folder, f"{tmp_path}/log").count() == 1
    with pytest.raises(StreamingQueryException, match="a full rebuild"):
        order_deltas_from_archive(spark, lake.folder, f"{tmp_path}/log", archive_dir)
