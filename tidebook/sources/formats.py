"""Read and write options for each file format, chosen so that text formats round-trip losslessly."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_TIMEZONE_OPTIONS = {"timeZone": "UTC"}
_TIMESTAMP_WRITE_OPTIONS = {
    **_TIMEZONE_OPTIONS,
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}

# RFC 4180 quoting, with whitespace preserved. A null is an empty field and an empty string is a pair of quotes.
_CSV_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

WRITE_OPTIONS = {
    "parquet": {},
    "csv": {**_CSV_OPTIONS, **_TIMESTAMP_WRITE_OPTIONS},
    "json": {**_TIMESTAMP_WRITE_OPTIONS, "ignoreNullFields": "false"},
}

READ_OPTIONS = {
    "parquet": {},
    "text": {},
    "csv": {
        **_CSV_OPTIONS,
        **_TIMEZONE_OPTIONS,
        "mode": "FAILFAST",
        "multiLine": "true",
        "enforceSchema": "false",
        # An empty field is null for any `nullValue`. With the default, a quoted empty string would be null too.
        "nullValue": "\uffff",
    },
    "json": {**_TIMEZONE_OPTIONS, "mode": "FAILFAST"},
}


def read_folders(
    spark: SparkSession,
    base_path: str,
    paths: Sequence[str],
    schema: StructType,
    file_format: str,
    **options: bool,
) -> DataFrame:
    """Read directories under `base_path` with an explicit schema, which may include partition columns."""
    if not paths:
        null_exprs = [
            f"cast(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
            for field in schema
        ]
        return spark.range(0).selectExpr(*null_exprs).limit(0)
    reader = spark.read.format(file_format).options(
        basePath=base_path, **(READ_OPTIONS[file_format] | options)
    )
    return reader.schema(schema).load(list(paths)).select(*schema.names)
