"""Spark catalog names that switch atomically from one table version to the next.

Each version is an external table, and the name is a view over one of them. Altering a view is a single metastore
write regardless of the partition count, whereas Spark replaces a view or a table by dropping it first.
"""

import re

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from tidebook.sources.formats import READ_OPTIONS
from tidebook.sources.layouts import Layout


class CatalogName:
    """A catalog name such as `trades` or `exchange.trades`. Its version IDs are increasing numeric strings."""

    def __init__(self, spark: SparkSession, name: str):
        if not re.fullmatch(r"\w+(\.\w+){0,2}", name, re.ASCII):
            raise ValueError(f"{name!r} is not a table's name")
        self._spark = spark
        self._name = name
        if self._exists() and spark.catalog.getTable(name).tableType != "VIEW":
            raise ValueError(
                f"The name {name} is taken by something that was not published this way"
            )

    def switch_to(self, version_id: str, location: str, layout: Layout) -> None:
        """Register `location` as an external table with all its partitions, and only then point the view at it."""
        table = f"{self._name}__{version_id}"
        schema = StructType.fromDDL(layout.schema).toNullable()
        options = {**READ_OPTIONS[layout.format], "path": location}
        options_sql = ", ".join(
            f"{_quote_sql_string(key)} {_quote_sql_string(value)}"
            for key, value in options.items()
        )
        using_clause = f"USING {layout.format} OPTIONS ({options_sql})"
        partition_clause = (
            f"PARTITIONED BY ({', '.join(layout.partition_by)})"
            if layout.partition_by
            else ""
        )
        self._spark.sql(
            f"CREATE TABLE {table} ({schema.toDDL()}) {using_clause} {partition_clause}"
        )
        if partition_clause:
            self._spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")
        columns = ", ".join(f"`{column}`" for column in schema.names)
        self._spark.sql(
            f"{'ALTER' if self._exists() else 'CREATE'} VIEW {self._name} AS SELECT {columns} FROM {table}"
        )

    def forget_before(self, version_id: str) -> None:
        """Drop versions older than `version_id` from the catalog. They are external tables, so their files remain."""
        database, dot, view_name = self._name.lower().rpartition(".")
        for table in self._spark.catalog.listTables(
            database or self._spark.catalog.currentDatabase(), f"{view_name}__*"
        ):
            suffix = table.name.removeprefix(f"{view_name}__")
            if (
                table.tableType == "EXTERNAL"
                and suffix.isdigit()
                and len(suffix) == len(version_id)
                and suffix < version_id
            ):
                self._spark.sql(f"DROP TABLE {database}{dot}{table.name}")

    def _exists(self) -> bool:
        return self._spark.catalog.tableExists(self._name)


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
