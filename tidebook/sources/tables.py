"""Tables that change a part at a time, which readers only ever see whole.

Spark writes each change to a new folder `_data/version=...`, and a small numbered file in `_commits` then names the
folders that hold each partition. A stopped job leaves the previous commit in force. A table has one writer at a time.

Only `Table` knows which folders are current. A note at the location says so, and makes a plain Parquet read fail.
"""

import json
import time
import uuid
from collections.abc import Callable, Iterable, Sequence
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from tidebook.files import HadoopDirectory
from tidebook.plans.staging import new_staging_path, materialize, staging_scope
from tidebook.sources.layouts import HIVE_DEFAULT_PARTITION, Layout

# Minimum time, in seconds, that a superseded version stays readable.
RETENTION_SECONDS = 3_600.0

# An append triggers compaction of any partition that spans more than this many folders.
MAX_FOLDERS = 16

_NOTICE_FILE = "read-this-folder-through-tidebook-Table.txt"

# Partition column values, as strings.
Partition = tuple[str, ...]


class Batch(NamedTuple):
    """A batch identifier: a streaming query id and micro-batch number, or a daily job name and day number."""

    stream: str
    number: int


class _Commit(NamedTuple):
    """A table snapshot: the folders of each partition, oldest first, and the last applied batch."""

    number: int
    folders: dict[Partition, list[str]]
    batch: Batch | None

    def versions(self) -> set[str]:
        return {
            folder.partition("/")[0]
            for folders in self.folders.values()
            for folder in folders
        }


class Table:
    """A versioned table at `location`, or a new one in the shared staging directory if no location is given."""

    def __init__(
        self,
        spark: SparkSession,
        location: str | None,
        layout: Layout,
        retention: float = RETENTION_SECONDS,
    ):
        self._spark = spark
        self._layout = layout
        self._root = HadoopDirectory(
            spark, location or new_staging_path(spark, layout.name)
        )
        self._data = HadoopDirectory(spark, self._root.path_of("_data"))
        self._retention = retention
        self._own_versions: dict[tuple[str, int], float] = {}
        self._last_seen = _Commit(0, {}, None)
        self._listed_at = 0.0

    @classmethod
    def within(cls, spark: SparkSession, folder: str, layout: Layout) -> "Table":
        """Return the table at `<folder>/<layout.name>`, for jobs that publish multiple tables."""
        return cls(spark, f"{folder}/{layout.name}", layout)

    def required(self) -> "Table":
        """Return this table, or raise `FileNotFoundError` if it has never been written."""
        if not self._head().number:
            raise FileNotFoundError(
                f"{self._layout.name} has not been published at {self._root.location}"
            )
        return self

    def read(self, partitions: Iterable[Sequence] | None = None) -> DataFrame:
        """Read the current rows of the table or the given partitions. A table that was never written reads as empty."""
        return self._read(self.folders(partitions))

    def folders(self, partitions: Iterable[Sequence] | None = None) -> list[str]:
        """Return the current data folders. If the layout has a `fold`, it must still be applied to their rows."""
        folders_by_partition = self._head().folders
        selected = (
            folders_by_partition
            if partitions is None
            else {_format_partition_values(values) for values in partitions}
        )
        return [
            self._data.path_of(folder)
            for values in sorted(selected)
            for folder in folders_by_partition.get(values, [])
        ]

    def partitions(self) -> list[Partition]:
        """Return all written partitions, including empty ones."""
        return sorted(self._head().folders)

    def superseded_folders(self) -> list[str]:
        """Return the paths of unreferenced versions. Those from earlier runs must be expired by the operator."""
        current_versions = self._head().versions()
        return [
            self._data.path_of(version)
            for version in self._data.glob("version=*")
            if version not in current_versions
        ]

    def last_batch(self) -> Batch | None:
        """Return the last batch committed to the table, if any."""
        return self._head().batch

    def has_applied(self, batch: Batch | None) -> bool:
        """Return whether the micro-batch is already committed, which can happen when a stream resumes."""
        if batch is None or (last_batch := self.last_batch()) is None:
            return False
        if last_batch.stream != batch.stream or last_batch.number > batch.number:
            raise ValueError(
                f"{self._root.location} holds {last_batch}, so it cannot be continued with {batch}"
            )
        return last_batch.number == batch.number

    def replace(self, df: DataFrame, batch: Batch | None = None) -> DataFrame:
        """Overwrite the table with `df` and return the stored rows."""
        return self._read([self._publish(df, {}, batch)])

    def replace_partitions(
        self, df: DataFrame, partitions: Iterable[Sequence], batch: Batch | None = None
    ) -> None:
        """Atomically truncate the given partitions and append `df`."""
        self._publish(
            df,
            self._head().folders
            | {_format_partition_values(values): [] for values in partitions},
            batch,
        )

    def merge(
        self,
        changes_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        batch: Batch | None = None,
    ) -> None:
        """Overwrite only the partitions present in `changes_df` with `merge_fn(existing_df, changes_df)`."""
        if self.has_applied(batch):
            return
        with staging_scope():
            affected_partitions = []
            if self.partitions():
                changes_df = materialize(changes_df)
                affected_partitions = (
                    changes_df.select(*self._layout.partition_by).distinct().collect()
                )
            self.replace_partitions(
                merge_fn(self.read(affected_partitions), changes_df),
                affected_partitions,
                batch,
            )

    def append(
        self,
        df: DataFrame,
        batch: Batch | None = None,
        replacing: Iterable[Sequence] = (),
    ) -> None:
        """Append `df` after truncating any partitions in `replacing`. Fails on a duplicate key.

        A partition that exceeds `MAX_FOLDERS` has its newest folders compacted into one. Compaction starts at the
        oldest folder no larger than all newer ones combined, so a row is rewritten a logarithmic number of times.
        """
        if self.has_applied(batch):
            return
        self.replace_partitions(df, replacing, batch)
        retained_folders, folders_to_compact = dict(self._head().folders), []
        for values, folders in retained_folders.items():
            if len(folders) > MAX_FOLDERS:
                sizes = [self._data.size(folder) for folder in folders]
                split_index = next(
                    (i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])),
                    len(sizes) - 2,
                )
                retained_folders[values], folders_to_compact = (
                    folders[:split_index],
                    folders_to_compact + folders[split_index:],
                )
        if folders_to_compact:
            self._publish(
                self._read(
                    [self._data.path_of(folder) for folder in folders_to_compact]
                ),
                retained_folders,
                None,
            )

    def _read(self, paths: Sequence[str]) -> DataFrame:
        return self._layout.read(self._spark, self._data.location, paths)

    def _head(self) -> _Commit:
        """Return the latest commit. Between periodic full listings, only check whether the next commit file exists."""
        needs_listing = (
            not self._last_seen.number
            or time.monotonic() - self._listed_at >= self._retention / 10
        )
        if needs_listing or self._root.exists(
            _get_commit_path(self._last_seen.number + 1)
        ):
            self._listed_at = time.monotonic()
            if commit_path := self._root.last("_commits/*.json"):
                commit = json.loads(self._root.read_text(commit_path))
                folders = {
                    tuple(values): folders for values, folders in commit["folders"]
                }
                self._last_seen = _Commit(
                    commit["number"],
                    folders,
                    commit["batch"] and Batch(*commit["batch"]),
                )
        return self._last_seen

    def _publish(
        self,
        df: DataFrame,
        retained_folders: dict[Partition, list[str]],
        batch: Batch | None,
    ) -> str:
        """Write a new version, commit it on top of `retained_folders`, and return its location."""
        previous_commit = self._head()
        version = f"version={previous_commit.number + 1:08d}-{uuid.uuid4().hex[:12]}"
        location = self._data.path_of(version)
        try:
            self._layout.write(df, location)
            written_paths = self._data.glob(
                "/".join(
                    [
                        version,
                        *(f"{col_name}=*" for col_name in self._layout.partition_by),
                    ]
                )
            )
            if self._layout.key:
                retained_paths = [
                    self._data.path_of(folder)
                    for folders in retained_folders.values()
                    for folder in folders
                ]
                self._layout.check_key(self._read([location, *retained_paths]))
        except Exception:
            self._data.remove(version)
            raise
        folders = retained_folders | {
            _parse_partition_path(path): [
                *retained_folders.get(_parse_partition_path(path), []),
                path,
            ]
            for path in written_paths
        }
        commit = _Commit(
            previous_commit.number + 1, folders, batch or previous_commit.batch
        )
        commit_json = json.dumps(
            {
                "number": commit.number,
                "batch": commit.batch,
                "folders": list(folders.items()),
            }
        )
        self._root.create(_get_commit_path(commit.number), commit_json.encode())
        self._last_seen = commit
        if not self._root.exists(_NOTICE_FILE):
            self._root.create(_NOTICE_FILE, __doc__.encode())
        self._expire_own_versions(in_use=previous_commit.versions() | commit.versions())
        self._own_versions[version, commit.number] = time.monotonic()
        return location

    def _expire_own_versions(self, in_use: set[str]) -> None:
        """Delete unused versions written by this instance after the retention period, which lets readers finish."""
        now = time.monotonic()
        for (version, number), last_used in list(self._own_versions.items()):
            if version in in_use:
                self._own_versions[version, number] = now
            elif now - last_used >= self._retention:
                self._root.remove(_get_commit_path(number))
                self._data.remove(version)
                del self._own_versions[version, number]


def _get_commit_path(number: int) -> str:
    return f"_commits/{number:012d}.json"


def _format_partition_values(values: Sequence) -> Partition:
    return tuple(
        HIVE_DEFAULT_PARTITION if value in (None, "") else str(value)
        for value in values
    )


def _parse_partition_path(path: str) -> Partition:
    return tuple(unquote(folder.partition("=")[2]) for folder in path.split("/")[1:])
