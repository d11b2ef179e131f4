"""Readers for the raw tables. Each table is a Parquet file or directory at `<data_dir>/<table_name>.parquet`."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from tidebook.files import HadoopDirectory
from tidebook.functions.labels import optional_isin
from tidebook.sources.schemas import RAW_SCHEMAS

_ARCHIVE_SCHEMA = (
    f"{RAW_SCHEMAS['feed_messages']}, market string, status string, day date"
)


def get_raw_path(data_dir: str, table_name: str) -> str:
    """Return the path of a raw table."""
    return f"{data_dir}/{table_name}.parquet"


def read_parquet(spark: SparkSession, location: str, schema: str) -> DataFrame:
    """Read a Parquet file or directory with an explicit schema."""
    return spark.read.schema(schema).parquet(location)


def read_raw(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a raw table with its declared schema."""
    return read_parquet(
        spark, get_raw_path(data_dir, table_name), RAW_SCHEMAS[table_name]
    )


def read_feed(
    spark: SparkSession, data_dir: str, venues: Sequence[str] | None = None
) -> DataFrame:
    """Read the landed socket messages, optionally filtered to `venues`."""
    return read_raw(spark, data_dir, "feed_messages").filter(
        optional_isin("venue", venues)
    )


def read_archive(spark: SparkSession, location: str) -> DataFrame:
    """Read the messages archived by an archiving stream. They have all the raw feed columns, plus `market`."""
    return (
        read_parquet(spark, location, _ARCHIVE_SCHEMA)
        .filter("status = 'archived'")
        .drop("status")
    )


def read_exchange_group(
    spark: SparkSession, data_dir: str, table_name: str, group_id: str
) -> DataFrame:
    """Read the gauges or transfers of one exchange group."""
    return read_raw(spark, data_dir, table_name).filter(
        optional_isin("group_id", [group_id])
    )


def stream_parquet(
    spark: SparkSession, location: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream Parquet files as they arrive, oldest first, with an explicit schema."""
    parent, slash, name = location.rpartition("/")
    # A plain path must be a directory, whereas a glob pattern can also match a single file.
    return _build_stream_reader(spark, schema, files_per_batch).parquet(
        f"{parent}{slash}{{{name}}}"
    )


def stream_raw(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a raw table as a stream."""
    return stream_parquet(
        spark,
        get_raw_path(data_dir, table_name),
        RAW_SCHEMAS[table_name],
        files_per_batch,
    )


def stream_archive(
    spark: SparkSession, location: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream every message written by an archiving stream, with its `status`. That stream may still be running.

    Spark lists files from the file sink's metadata log of committed batches, so it never reads the output of a failed
    batch. It only checks for the log at startup, so the log must already exist.
    """
    if not HadoopDirectory(spark, location).exists("_spark_metadata"):
        raise FileNotFoundError(f"No stream has archived messages at {location}")
    return _build_stream_reader(spark, _ARCHIVE_SCHEMA, files_per_batch).parquet(
        location
    )


def _build_stream_reader(
    spark: SparkSession, schema: str, files_per_batch: int | None
) -> DataStreamReader:
    reader = spark.readStream.schema(schema)
    return (
        reader
        if files_per_batch is None
        else reader.option("maxFilesPerTrigger", files_per_batch)
    )
