"""Shared sources, trigger configuration and sinks (`foreachBatch` and file) for the streaming jobs."""

import json
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tidebook.files import HadoopDirectory
from tidebook.functions.times import to_utc_date
from tidebook.plans.scans import spread
from tidebook.plans.staging import new_staging_path, staging_scope
from tidebook.sources.landings import resolve_sources, read_sources, stream_sources
from tidebook.sources.layouts import Layout
from tidebook.sources.raw import stream_raw
from tidebook.sources.tables import Batch, Table


@dataclass(frozen=True)
class Pace:
    """Trigger and rate limit settings for a stream.

    With an `interval` such as "1 minute", the stream runs until it is stopped. Without one, it processes all
    available files and returns. `files_per_batch` limits the number of files per micro-batch.
    """

    interval: str | None = None
    files_per_batch: int | None = None


AVAILABLE_NOW = Pace()


class StreamRun:
    """A single run of a streaming job. Checkpoints are stored in `progress`, which defaults to `<output>/_progress`.

    With `sources`, socket messages are read from those directories (`tidebook.sources.landings`), not the raw table.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        output: str | None,
        progress: str | None,
        pace: Pace,
        sources: Sequence[str] | None = None,
    ):
        self._spark = spark
        self._data_dir = data_dir
        self._output = output or new_staging_path(spark, "stream")
        self._progress = HadoopDirectory(spark, progress or f"{self._output}/_progress")
        self._pace = pace
        self._landings = resolve_sources(data_dir, sources)
        self._source_list = json.dumps(sources and self._landings)

    def source(self, table_name: str) -> DataFrame:
        """Read a raw table as a stream."""
        return stream_raw(
            self._spark, self._data_dir, table_name, self._pace.files_per_batch
        )

    def feed(self) -> DataFrame:
        """Read the messages from all sources as a single stream."""
        return stream_sources(self._spark, self._landings, self._pace.files_per_batch)

    def spread_feed(self) -> DataFrame:
        """Return the feed, repartitioned if there are too few input files to use all cores."""
        return spread(
            self.feed(), "seq", sized_like=read_sources(self._spark, self._landings)
        )

    def table(self, layout: Layout) -> Table:
        """Return the table at `<output>/<layout.name>`."""
        return Table.within(self._spark, self._output, layout)

    def for_each_batch(
        self,
        query_name: str,
        stream_df: DataFrame,
        batch_fn: Callable[[DataFrame, Batch], None],
    ) -> None:
        """Run the stream, calling `batch_fn` with each micro-batch's new or updated rows.

        Spark replays a batch after a failure, so `batch_fn` must pass the `Batch` to its table writes for idempotency.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            query_id = json.loads(self._progress.read_text(f"{query_name}/metadata"))[
                "id"
            ]
            with staging_scope():
                batch_fn(batch_df, Batch(query_id, batch_id))

        self._run(
            query_name,
            stream_df.writeStream.outputMode("update").foreachBatch(process_batch),
        )

    def append_log(
        self, log_name: str, stream_df: DataFrame, *partition_by: str
    ) -> str:
        """Append to `<output>/<log_name>`, partitioned by `partition_by` and arrival date, and return that location.

        Spark's file sink records the files of each micro-batch, which makes the appends exactly-once.
        """
        location = f"{self._output}/{log_name}"
        with_day_df = stream_df.withColumn("day", to_utc_date("received_at"))
        self._run(
            log_name,
            with_day_df.writeStream.format("parquet")
            .partitionBy(*partition_by, "day")
            .option("path", location),
        )
        return location

    def _run(self, query_name: str, writer: DataStreamWriter) -> None:
        self._check_sources(query_name)
        trigger = (
            {"processingTime": self._pace.interval}
            if self._pace.interval
            else {"availableNow": True}
        )
        query = writer.trigger(**trigger).start(
            checkpointLocation=self._progress.path_of(query_name)
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def _check_sources(self, query_name: str) -> None:
        """Raise if the source list has changed, since Spark matches sources to checkpointed offsets by position."""
        sources_file = f"{query_name}.sources"
        if not self._progress.exists(sources_file):
            self._progress.create(sources_file, self._source_list.encode())
        elif (
            saved_sources := self._progress.read_text(sources_file)
        ) != self._source_list:
            raise ValueError(
                f"{self._progress.path_of(query_name)} follows the sources {saved_sources}, not {self._source_list}"
            )
