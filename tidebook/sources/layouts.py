"""Physical layout of published tables: schema, file format, partitioning and sort order."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from tidebook.functions.decimals import total
from tidebook.sources.formats import WRITE_OPTIONS, read_folders

# Spark's directory name for a null or empty partition value.
HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class DuplicateKeyError(ValueError):
    """Raised when a load contains multiple rows with the same key."""


def make_sum_reducer(*amount_columns: str) -> Callable[[DataFrame], DataFrame]:
    """Return a reducer that sums `amount_columns` by all other columns and drops keys whose sums are all zero."""

    def sum_by_key(df: DataFrame) -> DataFrame:
        sums = df.groupBy(*df.drop(*amount_columns).columns).agg(
            *(total(c).alias(c) for c in amount_columns)
        )
        return sums.filter(" OR ".join(f"{c} != 0" for c in amount_columns))

    return sum_by_key


@dataclass(frozen=True)
class Layout:
    """A table's schema, file format, partitioning and sort order.

    Each file is sorted by `sort_by`, in descending order for the columns in `descending`. With `total_order`, the
    order also holds across the files of a partition. A load with duplicate `key` values fails.

    If `fold` is set, the stored rows are change records and `fold` is the reducer that merges them by key on read.
    Its output must be a valid substitute for its input, so that it can be applied to just the latest changes.
    """

    name: str
    schema: str
    format: str = "parquet"
    partition_by: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()
    descending: tuple[str, ...] = ()
    total_order: bool = False
    key: tuple[str, ...] = ()
    fold: Callable[[DataFrame], DataFrame] | None = None

    def read(
        self, spark: SparkSession, base_path: str, paths: Sequence[str]
    ) -> DataFrame:
        """Read directories under `base_path` with the declared schema."""
        declared_schema = StructType.fromDDL(self.schema)
        df = read_folders(
            spark, base_path, paths, declared_schema.toNullable(), self.format
        )
        # Partition paths do not distinguish an empty string from null, so use the schema's nullability to decide.
        for field in map(declared_schema.__getitem__, self.partition_by):
            if field.dataType == StringType() and not field.nullable:
                df = df.withColumn(field.name, F.coalesce(field.name, F.lit("")))
        return self.fold(df) if self.fold else df

    def write(self, df: DataFrame, location: str) -> None:
        """Write the declared columns to a new directory."""
        writer = (
            self._arrange(self.conform(df))
            .write.format(self.format)
            .options(**WRITE_OPTIONS[self.format])
        )
        with _use_prunable_timestamps(df.sparkSession):
            writer.partitionBy(*self.partition_by).save(location)

    def check_key(self, df: DataFrame) -> None:
        """Raise `DuplicateKeyError` if `key` is not unique in `df`."""
        duplicates = df.groupBy(*self.key).count().filter("count > 1")
        num_duplicates, example = duplicates.agg(
            F.count("*"), F.min(F.to_json(F.struct(*self.key)))
        ).first()
        if num_duplicates:
            raise DuplicateKeyError(
                f"The load of {self.name} repeats {num_duplicates} of its keys, such as {example}"
            )

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the declared columns by name and cast them to their declared types."""
        casts = (
            f"cast(`{field.name}` AS {field.dataType.simpleString()}) `{field.name}`"
            for field in self._fields()
        )
        return df.selectExpr(*casts)

    def _fields(self) -> StructType:
        return StructType.fromDDL(self.schema).toNullable()

    def _arrange(self, df: DataFrame) -> DataFrame:
        """Repartition so that large table partitions span several tasks and small ones share a task, then sort."""
        sort_order = [
            F.desc(c) if c in self.descending else F.asc(c)
            for c in (*self.partition_by, *self.sort_by)
        ]
        if self.total_order:
            # Use the input partition ID as a tiebreaker so that a long run of equal sort keys can be split too.
            df = df.repartitionByRange(*sort_order, F.spark_partition_id())
        elif self.partition_by:
            df = df.hint("rebalance", *self.partition_by)
        return df.sortWithinPartitions(*sort_order) if sort_order else df


@contextmanager
def _use_prunable_timestamps(spark: SparkSession) -> Iterator[None]:
    """Temporarily write TIMESTAMP_MICROS. Spark's default encoding has no Parquet statistics for row group pruning."""
    conf_key = "spark.sql.parquet.outputTimestampType"
    previous_value = spark.conf.get(conf_key)
    spark.conf.set(conf_key, "TIMESTAMP_MICROS")
    try:
        yield
    finally:
        spark.conf.set(conf_key, previous_value)
