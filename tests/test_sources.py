"""Tests for published tables, exports and raw data dumps."""

import csv
import json
from datetime import date
from decimal import Decimal
from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.builders import feed, flat
from tests.support import arrow_table, collect_sorted_rows, utc, written_rows
from tidebook.jobs import charts
from tidebook.sources import tables
from tidebook.sources.layouts import DuplicateKeyError, Layout, make_sum_reducer
from tidebook.sources.publications import Publication
from tidebook.sources.tables import Batch, Table

NUMBERS_LAYOUT = Layout(
    "numbers", "id bigint, part string", partition_by=("part",), key=("id",)
)

FILL_HEADER = (
    "id,address,price,quantity,maker,maker_order_id,maker_client_order_id,"
    "taker,taker_order_id,taker_client_order_id,maker_fee,taker_fee,taker_side,ts"
)
FILL_LINE = "1,at-A,1.5,2,m,,,t,,,,,buy,2022-09-01T10:00:00.5Z"
FILL_RECORD = {"id": 1, "address": "at-A", "price": 1.5, "ts": "2022-09-01 10:00:00.5"}


def numbers(spark, start: int, end: int, partition_value: str = "x/y"):
    return spark.range(start, end, numPartitions=1).withColumn(
        "part", F.lit(partition_value)
    )


def list_part_files(directory: str, suffix: str) -> list[Path]:
    return sorted(Path(urlparse(directory).path).rglob(f"part-*.{suffix}"))


def write_dump(directory: Path, day: int, text: str) -> None:
    (directory / f"day=2022-09-{day:02d}").mkdir(parents=True)
    (directory / f"day=2022-09-{day:02d}" / "fills").write_text(text)


def test_failed_write_preserves_table_and_unrelated_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("not ours")
    table = Table(spark, str(tmp_path), NUMBERS_LAYOUT)
    assert collect_sorted_rows(table.read()) == []
    table.replace(numbers(spark, 0, 2))
    with pytest.raises(Exception, match="lost"):
        table.replace(
            numbers(spark, 5, 9).withColumn(
                "id", F.expr("if(id < 8, id, raise_error('lost'))")
            )
        )
    assert collect_sorted_rows(table.read()) == [(0, "x/y"), (1, "x/y")]
    assert (tmp_path / "notes.txt").exists()


def test_uncommitted_files_from_killed_job_are_ignored(spark, tmp_path):
    table = Table(spark, str(tmp_path), NUMBERS_LAYOUT)
    table.replace(numbers(spark, 0, 1))
    NUMBERS_LAYOUT.write(
        numbers(spark, 5, 9), str(tmp_path / "_data" / "version=00000002-killed")
    )
    assert collect_sorted_rows(table.read()) == [(0, "x/y")]
    table.replace(numbers(spark, 1, 2))
    assert collect_sorted_rows(table.read()) == [(1, "x/y")]
    assert len(table.superseded_folders()) == 2


def test_reader_keeps_snapshot_when_table_is_overwritten(spark, tmp_path):
    table = Table(spark, str(tmp_path), NUMBERS_LAYOUT)
    snapshot_df = table.replace(numbers(spark, 0, 1))
    assert (
        collect_sorted_rows(table.replace(numbers(spark, 0, 0)))
        == collect_sorted_rows(table.read())
        == []
    )
    assert collect_sorted_rows(snapshot_df) == [(0, "x/y")]


def test_direct_read_of_table_root_fails_instead_of_mixing_versions(spark, tmp_path):
    for _ in range(2):
        Table(spark, str(tmp_path), NUMBERS_LAYOUT).replace(numbers(spark, 0, 1))
    with pytest.raises(Exception, match="read-this-folder-through"):
        spark.read.schema(NUMBERS_LAYOUT.schema).parquet(str(tmp_path)).collect()
    assert (
        spark.read.parquet(
            *Table(spark, str(tmp_path), NUMBERS_LAYOUT).folders()
        ).count()
        == 1
    )


def test_append_enforces_unique_key_and_is_idempotent_per_batch(spark, tmp_path):
    table = Table(spark, str(tmp_path), NUMBERS_LAYOUT)
    for batch_id in (0, 1, 1):
        table.append(numbers(spark, batch_id, batch_id + 1), Batch("stream", batch_id))
    for partition_value in ("x/y", "elsewhere"):
        with pytest.raises(DuplicateKeyError):
            table.append(numbers(spark, 1, 3, partition_value))
    for invalid_batch in (Batch("stream", 0), Batch("another stream", 2)):
        with pytest.raises(ValueError, match="cannot be continued"):
            table.append(numbers(spark, 7, 8), invalid_batch)
    assert collect_sorted_rows(table.read()) == [(0, "x/y"), (1, "x/y")]


def test_appends_are_compacted_without_rewriting_large_base_directory(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_FOLDERS", 3)
    table = Table(
        spark,
        str(tmp_path),
        Layout("counts", "id bigint, count bigint", fold=make_sum_reducer("count")),
    )
    table.append(spark.range(5000, numPartitions=1).withColumn("count", F.lit(1)))
    with written_rows() as writes:
        for key, delta in [(0, -1), (1, 1), (1, 1), (-1, 5), (-1, -5), (2, 1)]:
            table.append(
                spark.range(key, key + 1, numPartitions=1).withColumn(
                    "count", F.lit(delta)
                )
            )
    assert len(table.folders()) <= 3 and sum(map(len, writes)) < 20
    assert collect_sorted_rows(table.read().filter("id < 4")) == [
        (1, 3),
        (2, 2),
        (3, 1),
    ]


def test_direct_read_of_publication_returns_only_current_version(spark, tmp_path):
    layout = Layout("numbers", "id bigint, part string", "csv")
    for start in range(3):
        Publication(spark, str(tmp_path), layout).replace(
            numbers(spark, start, start + 1)
        )
    for directory in (tmp_path, tmp_path / "version=current"):
        assert collect_sorted_rows(
            spark.read.csv(str(directory), layout.schema, header=True).select(
                "id", "part"
            )
        ) == [(2, "x/y")]


def test_publication_recovers_from_crash_between_renames(spark, tmp_path):
    publication = Publication(spark, str(tmp_path), NUMBERS_LAYOUT)
    for start in range(2):
        publication.replace(numbers(spark, start, start + 1))
    (tmp_path / "version=current").rename(tmp_path / "_drafts/of-the-stopped-job")
    assert collect_sorted_rows(publication.read()) == [(0, "x/y")]
    assert (
        collect_sorted_rows(publication.replace(numbers(spark, 5, 6)))
        == collect_sorted_rows(publication.read())
        == [(5, "x/y")]
    )


def test_merge_can_empty_one_partition_without_affecting_others(spark, tmp_path):
    table = Table(spark, str(tmp_path), NUMBERS_LAYOUT)
    partition_values = ["a b%20", "*{c}", "é=1"]
    table.replace(
        spark.range(3).withColumn(
            "part", F.lit(partition_values)[F.col("id").cast("int")]
        )
    )
    table.merge(
        numbers(spark, 0, 1, partition_values[0]),
        lambda existing_df, deletes_df: existing_df.exceptAll(deletes_df),
    )
    assert collect_sorted_rows(table.read()) == [
        (1, partition_values[1]),
        (2, partition_values[2]),
    ]


def test_writer_expires_only_its_own_old_versions(spark, tmp_path):
    Table(spark, str(tmp_path), NUMBERS_LAYOUT).replace(numbers(spark, 0, 1))
    writer = Table(spark, str(tmp_path), NUMBERS_LAYOUT, retention=0)
    for _ in range(4):
        writer.replace(numbers(spark, 0, 1))
    assert sorted(
        int(path.name[8:16]) for path in tmp_path.glob("_data/version=*")
    ) == [1, 4, 5]


@pytest.mark.parametrize("file_format", ["parquet", "csv", "json"])
def test_file_formats_round_trip_losslessly(spark, file_format):
    layout = Layout(
        "values",
        "text string, amount decimal(28,9), share double, ts timestamp, day date",
        file_format,
    )
    rows = [
        {
            "text": "",
            "amount": Decimal("-9999999999999999999.999999999"),
            "ts": utc("2022-09-07 23:59:59.000001"),
        },
        {
            "text": "340282366920938463463374607431768211455",
            "amount": Decimal("1e-9"),
            "share": 1e-300,
        },
        {
            "text": ' "a",\r\n\\',
            "amount": Decimal(0),
            "share": 0.1 + 0.2,
            "day": date(2022, 9, 7),
        },
        {},
    ]
    input_table = arrow_table(layout.schema, rows)
    assert collect_sorted_rows(
        Publication(spark, None, layout).replace(spark.createDataFrame(input_table))
    ) == collect_sorted_rows(input_table)


def test_chart_json_contains_timestamp_value_pairs_and_preserves_nulls(
    spark, lake, tmp_path
):
    lake.land(
        "feed_messages", feed([flat(61.9, [(50, 100)]), flat(0, asks=[(100, 100)])])
    )
    charts.spread_chart_series(spark, lake.folder, str(tmp_path / "charts"))
    lines = [
        line
        for file in list_part_files(str(tmp_path / "charts"), "json")
        for line in file.read_text().splitlines()
    ]
    series = {document["name"]: document["data"] for document in map(json.loads, lines)}
    assert sorted(series) == ["$100K", "$10K", "$1K", "$25K", "$50K"]
    assert json.dumps(series["$1K"]) == "[[1662544800000, 50.0], [1662544861000, null]]"


# Intentionally malformed records.
MALFORMED_INPUTS = [
    ("csv", f"{FILL_HEADER}\n{FILL_LINE.replace('1.5', 'n/a')}"),
    ("csv", f"{FILL_HEADER}\n{FILL_LINE},extra"),
    ("csv", f"{FILL_HEADER.replace('price,quantity', 'quantity,price')}\n{FILL_LINE}"),
    ("json", json.dumps({**FILL_RECORD, "id": "one"})),
    ("json", json.dumps({**FILL_RECORD, "price": 1e12})),
    ("json", json.dumps({**FILL_RECORD, "address": None})),
    ("json", json.dumps(FILL_RECORD)[:-1]),
    ("csv", f"{FILL_HEADER}\n{FILL_LINE.replace('1.5', '1.123456789')}"),
    ("json", json.dumps({**FILL_RECORD, "price": 1.123456789})),
    ("json", json.dumps({**FILL_RECORD, "quantity": 0.0000004})),
    ("json", json.dumps({**FILL_RECORD, "id": 1.5})),
    ("json", json.dumps({**FILL_RECORD, "ts": "now"})),
    ("json", json.dumps(FILL_RECORD).replace("price", "prise")),
]
