"""Full-table tests for jobs with exact results, covering parity with their SQL definitions and their physical plans."""

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql.types import StructType

from tests.support import Lake, settings, written_rows
from tidebook.cli import find_jobs
from tidebook.sources.schemas import RAW_SCHEMAS

JOBS = find_jobs()

# Cartesian and nested loop joins, and Python UDF operators that move data out of the JVM.
UNSCALABLE_OPERATOR_PATTERN = re.compile(
    r"CartesianProduct|NestedLoopJoin|EvalPython|InPandas|InArrow"
)

# A sort of the entire input in a single task, as required by an unpartitioned window.
SINGLE_PARTITION_SORT_PATTERN = re.compile(r"Sort \[.*\n.*Exchange SinglePartition")


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture
def written_plans(monkeypatch) -> list[str]:
    """Capture the physical plan of every DataFrame that a job stages or publishes."""
    plans = []
    original_init = DataFrameWriter.__init__

    def recording_init(writer: DataFrameWriter, df: DataFrame) -> None:
        plans.append(get_physical_plan(df))
        original_init(writer, df)

    monkeypatch.setattr(DataFrameWriter, "__init__", recording_init)
    return plans


@pytest.mark.parametrize(
    ("name", "document"),
    [
        ("slippage_matrix", "payload"),
        ("trade_tape_from_archive", "payload"),
        ("swap_quotes", "response"),
    ],
)
def test_filters_do_not_duplicate_payload_parsing(spark, data_dir, name, document):
    parsed_columns = re.findall(
        r'\{"values":\[, (?:regexp_replace\()?(\w+)',
        get_physical_plan(JOBS[name](spark, data_dir).dropna()),
    )
    assert parsed_columns.count(document) == 1


def test_report_prunes_columns_and_pushes_down_time_filters(spark, data_dir):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = get_physical_plan(JOBS["volume_by_owner"](spark, data_dir))
    assert re.search(
        r"PushedFilters: \[[^]]*GreaterThanOrEqual\(ts,[^]]*LessThan\(ts,", plan
    )
    assert "maker_order_id" not in plan and "open_orders" not in plan


def test_account_valuation_jobs_do_not_shuffle(spark, data_dir):
    for job_name in ("account_valuation", "account_health", "liquidation_distance"):
        assert "hashpartitioning" not in get_physical_plan(
            JOBS[job_name](spark, data_dir)
        )


@pytest.mark.parametrize(
    "name", ["maker_depth_by_minute", "top_maker_depth", "maker_league"]
)
def test_maker_jobs_stage_messages_once_with_low_broadcast_threshold(
    spark, data_dir, name
):
    with settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "1000"}
    ), written_rows() as writes:
        JOBS[name](spark, data_dir)
    assert (
        sum(
            "ts" in table.column_names and "account" not in table.column_names
            for table in writes
        )
        == 1
    )


@pytest.fixture(scope="module")
def rough_dir(spark, data_dir, tmp_path_factory) -> str:
    """Copy the raw tables, skewing about 1/3 of rows onto one key and nulling about 1/7 of nullable values."""
    lake = Lake(spark, tmp_path_factory.mktemp("rough"))
    rng = np.random.default_rng(0)
    for table_name, schema in RAW_SCHEMAS.items():
        table = pq.read_table(f"{data_dir}/{table_name}.parquet")
        for field in StructType.fromDDL(schema) if table_name != "markets" else ():
            column = table[field.name]
            if field.name in ("maker", "referrer", "owner", "symbol", "liquidator"):
                column = pc.if_else(
                    rng.random(len(table)) < 1 / 3, column.drop_null()[0], column
                )
            if field.nullable:
                column = pc.if_else(
                    rng.random(len(table)) < 1 / 7, pa.scalar(None, column.type), column
                )
            table = table.set_column(
                table.column_names.index(field.name), field.name, column
            )
        lake.land(table_name, table)
    return lake.folder
