"""Test helpers for building small inputs and comparing results."""

import math
import os
import random
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime, timezone
from itertools import count
from pathlib import Path
from urllib.parse import urlparse

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tidebook.definitions import load_definition_sql
from tidebook.files import HadoopDirectory
from tidebook.sources.schemas import RAW_SCHEMAS

# The output schema of each job, which downstream consumers rely on.
RESULT_SCHEMAS = dict(
    line.split(": ", 1)
    for line in Path(__file__).with_name("result_schemas.txt").read_text().splitlines()
)


def utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def arrow_table(schema: str, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table from a DDL schema and row dictionaries, filling missing columns with null."""
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(schema).toNullable())
    )


class Lake:
    """A directory of raw tables that tests write input files to."""

    def __init__(self, spark: SparkSession, root_dir: Path):
        self.spark = spark
        self.folder = str(root_dir)
        self._files = 0

    def land(
        self,
        table_name: str,
        rows: Iterable[dict] | pa.Table,
        row_group_size: int | None = None,
    ) -> None:
        """Append one Parquet file to a table, with a later modification time than all previous files."""
        self._files += 1
        path = (
            Path(self.folder)
            / f"{table_name}.parquet"
            / f"part-{self._files:05d}.parquet"
        )
        path.parent.mkdir(parents=True, exist_ok=True)
        temp_path = path.with_name(f".{path.name}.draft")
        table = (
            rows
            if isinstance(rows, pa.Table)
            else arrow_table(RAW_SCHEMAS[table_name], rows)
        )
        pq.write_table(table, temp_path, row_group_size)
        os.utime(temp_path, (0, temp_path.stat().st_mtime + self._files))
        temp_path.rename(path)

    def run(self, job, *columns: str, **options) -> list[tuple]:
        """Run a job and return its sorted rows, optionally selecting only the given columns."""
        result = job(self.spark, self.folder, **options)
        return collect_sorted_rows(result.select(*columns) if columns else result)


def run_duckdb_query(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query against the raw tables in `data_dir`."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in sql:
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(path.stem)
        return connection.sql(sql).to_arrow_table()


def collect_sorted_rows(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as sorted tuples, converting structs to tuples and timestamps to UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return sorted(map(_normalize_value, table.to_pylist()), key=_sort_key)


def assert_rows_equal(
    actual: DataFrame | list[tuple], expected: Iterable[tuple]
) -> None:
    """Assert that rows match, ignoring order. Doubles are compared with a tolerance, all other values exactly."""
    actual = collect_sorted_rows(actual) if isinstance(actual, DataFrame) else actual
    expected = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert _values_match(
            actual_row, expected_row
        ), f"found {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, expected {len(expected)}"


def assert_has_declared_schema(result: DataFrame, job_name: str) -> None:
    if job_name in RESULT_SCHEMAS:
        assert (
            result.schema.simpleString()
            == StructType.fromDDL(RESULT_SCHEMAS[job_name]).simpleString()
        ), result.dtypes


def assert_matches_sql_definition(
    result: DataFrame, job_name: str, data_dir: str
) -> None:
    assert_has_declared_schema(result, job_name)
    expected = run_duckdb_query(data_dir, load_definition_sql(job_name))
    assert (
        result.columns == expected.column_names
    ), f"found {result.columns}, expected {expected.column_names}"
    assert_rows_equal(result, collect_sorted_rows(expected))


@contextmanager
def settings(spark: SparkSession, overrides: dict[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in overrides}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


@contextmanager
def written_rows() -> Iterator[list[pa.Table]]:
    """Capture the Parquet data staged or published inside the block, as one Arrow table per write."""
    writes = []

    def wrap_write(original_write):
        def write_and_record(writer: DataFrameWriter, path: str, **options) -> None:
            original_write(writer, path, **options)
            if tables := [
                pq.ParquetFile(file).read()
                for file in Path(urlparse(path).path).rglob("part-*.parquet")
            ]:
                writes.append(pa.concat_tables(tables))

        return write_and_record

    with pytest.MonkeyPatch.context() as patch:
        for method in ("save", "parquet"):
            patch.setattr(
                DataFrameWriter, method, wrap_write(getattr(DataFrameWriter, method))
            )
        yield writes


def count_scanned(df: DataFrame) -> int:
    """Execute the plan and count the rows its Parquet scans read after data skipping. AQE must be disabled."""
    execution = df.select("*")._jdf.queryExecution()
    execution.toRdd().count()
    leaves = execution.executedPlan().collectLeaves()
    scans = (
        leaves.apply(i)
        for i in range(leaves.size())
        if leaves.apply(i).nodeName().startswith("Scan parquet")
    )
    return sum(scan.metrics().apply("numOutputRows").value() for scan in scans)


@contextmanager
def scanned_rows(spark: SparkSession) -> Iterator[list[int]]:
    """Record `count_scanned` for every DataFrame staged or published inside the block."""
    scan_counts = []
    original_init = DataFrameWriter.__init__

    def recording_init(writer: DataFrameWriter, df: DataFrame) -> None:
        scan_counts.append(count_scanned(df))
        original_init(writer, df)

    with pytest.MonkeyPatch.context() as patch, settings(spark, DISABLE_AQE_CONF):
        patch.setattr(DataFrameWriter, "__init__", recording_init)
        yield scan_counts


def collect_shuffle_stats(df: DataFrame) -> list[tuple[set[str], int]]:
    """Execute the plan and return the column names and row count of each shuffle. AQE must be disabled."""
    execution = df.select("*")._jdf.queryExecution()
    execution.toRdd().count()
    shuffle_stats = []
    nodes = [execution.executedPlan()]
    for node in nodes:
        nodes += [node.children().apply(i) for i in range(node.children().size())]
        if node.nodeName() == "Exchange":
            shuffle_stats.append(
                (
                    set(node.schema().fieldNames()),
                    node.metrics().apply("shuffleRecordsWritten").value(),
                )
            )
    return shuffle_stats


@contextmanager
def shuffled_rows(spark: SparkSession) -> Iterator[list[tuple[set[str], int]]]:
    """Record `collect_shuffle_stats` for every DataFrame staged or published inside the block."""
    shuffle_stats = []
    original_init = DataFrameWriter.__init__

    def recording_init(writer: DataFrameWriter, df: DataFrame) -> None:
        shuffle_stats.extend(collect_shuffle_stats(df))
        original_init(writer, df)

    with pytest.MonkeyPatch.context() as patch, settings(spark, DISABLE_AQE_CONF):
        patch.setattr(DataFrameWriter, "__init__", recording_init)
        yield shuffle_stats


def split_table(table: pa.Table, num_parts: int) -> list[pa.Table]:
    """Split a table into chunks, in arrival order if it has a `seq` column and in random order otherwise."""
    if "seq" in table.column_names:
        table = table.sort_by("seq")
    else:
        table = table.take(
            random.Random(1).sample(range(table.num_rows), table.num_rows)
        )
    part_size = table.num_rows // num_parts + 1
    return [table.slice(part * part_size, part_size) for part in range(num_parts)]


@contextmanager
def crash_after_commit(number: int) -> Iterator[None]:
    """Inject and expect a stream failure right after the given table commit, before Spark checkpoints the batch."""
    original_create = HadoopDirectory.create
    commit_counter = count(1)

    def create_and_crash(directory: HadoopDirectory, name: str, text: str) -> None:
        original_create(directory, name, text)
        if name.startswith("_commits") and next(commit_counter) == number:
            raise OSError("simulated crash")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="simulated crash"
    ):
        patch.setattr(HadoopDirectory, "create", create_and_crash)
        yield


DISABLE_AQE_CONF = {"spark.sql.adaptive.enabled": "false"}

# Disable broadcast joins and partition coalescing so that small inputs execute like large ones.
LARGE_INPUT_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def _normalize_value(value):
    if isinstance(value, dict):
        return tuple(map(_normalize_value, value.values()))
    if isinstance(value, list):
        return list(map(_normalize_value, value))
    return value.astimezone(timezone.utc) if isinstance(value, datetime) else value


def _sort_key(row: tuple) -> tuple:
    """Sort by exact values first and use floats only as tiebreakers, so rounding error does not reorder rows."""
    exact_key = tuple(
        (0,) if value is None or isinstance(value, (float, list)) else (1, value)
        for value in row
    )
    return exact_key, tuple(
        (1, value) if isinstance(value, float) else (0,) for value in row
    )


def _values_match(found, wanted) -> bool:
    if isinstance(found, (list, tuple)) and isinstance(wanted, (list, tuple)):
        return len(found) == len(wanted) and all(map(_values_match, found, wanted))
    if isinstance(found, float) and wanted is not None:
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-11)
    return found == wanted
