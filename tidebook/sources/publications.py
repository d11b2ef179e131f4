"""Tables and exports that are fully replaced on each run.

Spark's overwrite mode clears the directory before writing, so a failed job would leave no table. Instead, each run
writes and validates a new *version* in a hidden directory, and then makes it current in one of two ways.

By path, readable by any tool. Two renames swap the version in, and the path does not exist between them:

    <location>/version=current/   the current data, and the only data visible to a reader of the location
    <location>/_superseded/       previous versions, to be expired by a storage lifecycle rule

By name in the Spark catalog. No files move, the name always resolves to one complete version, and a running query
keeps reading the version that it started with:

    <location>/_editions/<time>/  the data written by each run
    <location>/_published/<time>  an empty marker file for each version that became current
"""

import time
import uuid
from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from tidebook.files import HadoopDirectory
from tidebook.plans.staging import new_staging_path
from tidebook.sources.layouts import Layout
from tidebook.sources.names import CatalogName

CURRENT_VERSION_DIR = "version=current"


@dataclass(frozen=True)
class TableVersion:
    """The snapshot of a table written by one run."""

    spark: SparkSession
    location: str
    layout: Layout

    @cached_property
    def partitions(self) -> dict[tuple[str, ...], str]:
        """Map each partition's values, as strings parsed from its path, to its location. Does not list data files."""
        directory = HadoopDirectory(self.spark, self.location)
        paths = directory.glob(
            "/".join(f"{name}=*" for name in self.layout.partition_by)
        )
        return {
            tuple(
                unquote(part.partition("=")[2]) for part in p.split("/")
            ): directory.path_of(p)
            for p in paths
        }

    def read(self, partitions: Iterable[tuple[str, ...]] | None = None) -> DataFrame:
        """Read all rows, or only the given `partitions` without accessing the others."""
        paths = (
            [self.location]
            if partitions is None
            else [self.partitions[values] for values in partitions]
        )
        return self.layout.read(self.spark, self.location, paths)


class Publication:
    """A versioned table at `location`, or at a new staging path if none is given. Supports one writer at a time.

    If `table` is given, versions are published under that catalog name, and every later writer must also pass one.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str | None,
        layout: Layout,
        table: str | None = None,
    ):
        self._spark = spark
        self._layout = layout
        self._folder = HadoopDirectory(
            spark, location or new_staging_path(spark, layout.name)
        )
        self._name = None if table is None else CatalogName(spark, table)

    @classmethod
    def within(
        cls,
        spark: SparkSession,
        base_dir: str,
        layout: Layout,
        table: str | None = None,
    ) -> "Publication":
        """Return the publication at `<base_dir>/<layout.name>`."""
        return cls(spark, f"{base_dir}/{layout.name}", layout, table)

    def current(self) -> TableVersion:
        """Return the current version, or the previous one if a job failed partway through a swap."""
        if version_id := self._last_named():
            return self._edition(f"_editions/{version_id}")
        version_dir = (
            CURRENT_VERSION_DIR
            if self._folder.exists(CURRENT_VERSION_DIR)
            else self._folder.last("_superseded/*")
        )
        if version_dir is None:
            raise FileNotFoundError(
                f"{self._layout.name} has not been published at {self._folder.location}"
            )
        return self._edition(version_dir)

    def read(self) -> DataFrame:
        """Read the current version."""
        return self.current().read()

    def superseded_folders(self) -> list[str]:
        """Return the locations of versions older than the current one. The operator must expire them."""
        older_dirs = [
            path
            for path in self._folder.glob("_editions/*")
            if path < f"_editions/{self._last_named()}"
        ]
        locations = map(
            self._folder.path_of, [*self._folder.glob("_superseded/*"), *older_dirs]
        )
        current = self.current()
        return [location for location in locations if location != current.location]

    def replace(self, df: DataFrame) -> DataFrame:
        """Publish `df` as the new current version, and return the rows read back from storage."""
        version_id = f"{time.time_ns():020d}"
        previous_id = self._last_named()
        if self._name:
            version_id = max(version_id, f"{int(previous_id or 0) + 1:020d}")
            version = self._write(df, f"_editions/{version_id}")
            self._name.switch_to(version_id, version.location, self._layout)
            self._folder.create(f"_published/{version_id}", b"")
            self._name.forget_before(previous_id)
            self._retire_path(version_id)
            return version.read()
        if previous_id:
            raise ValueError(
                f"{self._folder.location} is published under a name in the catalog, so give that table"
            )
        draft_dir = f"_drafts/{uuid.uuid4().hex}"
        self._write(df, draft_dir)
        self._retire_path(version_id)
        self._folder.rename(draft_dir, CURRENT_VERSION_DIR)
        return self._edition(CURRENT_VERSION_DIR).read()

    def _write(self, df: DataFrame, version_dir: str) -> TableVersion:
        version = self._edition(version_dir)
        if self._folder.exists(version_dir):
            raise FileExistsError(version.location)
        try:
            self._layout.write(df, version.location)
            if self._layout.key:
                self._layout.check_key(version.read())
        except Exception:
            self._folder.remove(version_dir)
            raise
        return version

    def _retire_path(self, version_id: str) -> None:
        if self._folder.exists(CURRENT_VERSION_DIR):
            self._folder.rename(CURRENT_VERSION_DIR, f"_superseded/{version_id}")

    def _last_named(self) -> str:
        """Return the ID of the latest version published to the catalog, or an empty string if there is none."""
        return (self._folder.last("_published/*[0-9]") or "").rpartition("/")[2]

    def _edition(self, version_dir: str) -> TableVersion:
        return TableVersion(
            self._spark, self._folder.path_of(version_dir), self._layout
        )
