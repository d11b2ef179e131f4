"""CSV exports for download."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

from tidebook.sources.layouts import Layout
from tidebook.sources.publications import Publication


def export_layout(
    name: str, schema: str, sort_by: Sequence[str], descending: Sequence[str] = ()
) -> Layout:
    """Return the layout for a set of CSV exports, each stored in a partition `export=<export name>`.

    Every file has a header row, and reading the files in name order gives the rows in sort order. A large export is
    written by many tasks and so has many files; a small one has a single file.
    """
    return Layout(
        name,
        f"{schema}, export string",
        format="csv",
        partition_by=("export",),
        sort_by=tuple(sort_by),
        descending=tuple(descending),
        total_order=True,
    )


def export_csv(
    df: DataFrame, location: str | None, layout: Layout, export_name: Column
) -> DataFrame:
    """Overwrite the exports at `location` with one per value of `export_name`, and return the rows read back."""
    return (
        Publication(df.sparkSession, location, layout)
        .replace(df.withColumn("export", export_name))
        .drop("export")
    )
