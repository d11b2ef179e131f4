"""DataFrame utilities shared by the corpus operators."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

import tidebook
from tidebook.files import HadoopDirectory
from tidebook.llm.texts import iter_chunk_slices
from tidebook.plans.ranking import rank_within_group
from tidebook.plans.scans import estimate_size_bytes
from tidebook.plans.staging import new_staging_path

Batches = Iterator[pa.RecordBatch]
Columns = tuple[np.ndarray, ...]

ROWS_PER_BATCH = 2**16

# Spark creates at most one scan task per this many bytes.
MIN_SPLIT_BYTES = 4 * 2**20

# Number of partial sums that each task merges in a tree aggregation.
FAN_IN = 8

_prepared_contexts: WeakSet[SparkContext] = WeakSet()


def ship_library_to_workers(spark: SparkSession) -> None:
    """Make the library importable in the executors' Python workers."""
    context = spark.sparkContext
    if context in _prepared_contexts:
        return
    package_dir = Path(tidebook.__file__).parent
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for module in package_dir.rglob("*.py"):
            archive.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )
    parent, _, filename = f"{new_staging_path(spark, 'modules')}.zip".rpartition("/")
    staging_dir = HadoopDirectory(spark, parent)
    staging_dir.create(filename, buffer.getvalue())
    context.addPyFile(staging_dir.path_of(filename))
    _prepared_contexts.add(context)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Apply `func` with `mapInArrow`, after making this library importable on the workers."""
    ship_library_to_workers(df.sparkSession)
    return df.mapInArrow(func, schema)


def map_columns(
    df: DataFrame, func: Callable[[Batches], Iterator[Columns]], schema: str
) -> DataFrame:
    """Apply a function that yields column arrays a few rows at a time, and buffer its output into record batches."""
    names = [field.split()[0] for field in schema.split(",")]

    def rebatch(batches: Batches) -> Batches:
        buffer, size = [], 0
        for columns in func(batches):
            buffer.append(columns)
            size += len(columns[0]) + 1
            if size >= ROWS_PER_BATCH:
                yield pa.record_batch(list(map(np.concatenate, zip(*buffer))), names)
                buffer, size = [], 0
        if buffer:
            yield pa.record_batch(list(map(np.concatenate, zip(*buffer))), names)

    return map_batches(df, rebatch, schema)


def apply_text_udf(
    spark: SparkSession,
    func: Callable[..., pa.Array],
    return_type: str,
    text: Column,
    *extra_cols: Column | str,
) -> Column:
    """Apply `func` to size-bounded chunks of texts as an Arrow UDF. The rest of each row stays in the JVM.

    The UDF is marked nondeterministic only to stop the optimizer from evaluating it again inside a filter.
    """

    @F.arrow_udf(return_type)
    def apply_in_chunks(*columns: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                func(*(column[chunk] for column in columns))
                for chunk in iter_chunk_slices(columns[0])
            ]
        )

    ship_library_to_workers(spark)
    return apply_in_chunks.asNondeterministic()(text, *extra_cols)


def text_bytes() -> Column:
    """Return the `text` column as UTF-8 bytes, treating null as empty."""
    return (
        F.coalesce(F.col("text").cast("string"), F.lit("")).cast("binary").alias("text")
    )


def sanitized_text() -> Column:
    """Return the `text` column with a replacement character for each invalid UTF-8 byte, treating null as empty."""
    return F.make_valid_utf8(text_bytes().cast("string")).alias("text")


def ensure_min_parallelism(df: DataFrame) -> DataFrame:
    """Repartition an input that is too small for its scan to give every core a task. Larger inputs are not shuffled."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(cores)
        if estimate_size_bytes(df) < cores * MIN_SPLIT_BYTES
        else df
    )


def alias_passthrough_columns(df: DataFrame, *exclude: str) -> DataFrame:
    """Alias all columns except `exclude` by position, so they cannot collide with an operator's intermediate columns."""
    return df.toDF(
        *(
            name if name.lower() in exclude else f"_{i}"
            for i, name in enumerate(df.columns)
        )
    )


def restore_passthrough_columns(
    df: DataFrame, columns: Sequence[str], **results: Column
) -> DataFrame:
    """Undo `alias_passthrough_columns`, given the original `columns`.

    Each result replaces the column of the same name, or is appended if there is none.
    """
    lowercase_names = [name.lower() for name in columns]
    input_cols = (
        F.col(f"_{i}" if f"_{i}" in df.columns else name)
        for i, name in enumerate(columns)
    )
    return df.select(
        *(
            results.get(name.lower(), column).alias(name)
            for name, column in zip(columns, input_cols)
        ),
        *(
            column.alias(name)
            for name, column in results.items()
            if name not in lowercase_names
        ),
    )


def is_finite(vector: Column) -> Column:
    """Return whether a vector is non-null and contains only finite numbers. Spark orders NaN above infinity."""
    return F.coalesce(
        F.forall(vector, lambda x: F.abs(x.cast("double")) < float("inf")), F.lit(False)
    )


def bounded_sample(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Return up to `max_rows` rows with the smallest key hashes. Only a small pre-filtered subset is sorted."""
    hash_fraction = F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(2**53)) / 2**53
    return (
        df.filter(hash_fraction < (2 * max_rows + 20) / max(df.count(), 1))
        .orderBy(hash_fraction, key)
        .limit(max_rows)
    )


def top_n_by_count(counts: DataFrame, count_col: str, n: int) -> DataFrame:
    """Return the `n` rows with the highest positive counts, breaking ties by the other columns.

    A log-scale histogram locates the bucket that contains the cutoff, so only that bucket needs sorting.
    """
    bucket = F.floor(F.log2(count_col) * 16)
    num_selected = 0
    for bucket_id, bucket_size in sorted(
        counts.groupBy(bucket).count().collect(), reverse=True
    ):
        if num_selected + bucket_size > n:
            cutoff_rows = counts.filter(bucket == bucket_id).withColumn("band", bucket)
            ranked = rank_within_group(
                cutoff_rows,
                ["band"],
                [F.desc(count_col), *counts.drop(count_col).columns],
            )
            selected = ranked.filter(F.col("place") <= n - num_selected).select(
                *counts.columns
            )
            return counts.filter(bucket > bucket_id).union(selected)
        num_selected += bucket_size
    return counts


def tree_sum_vectors(
    df: DataFrame,
    num_partitions: int,
    func: Callable[[Batches], Iterable[np.ndarray]],
    size: int,
) -> np.ndarray:
    """Sum the vectors of length `size` that `func` yields across `num_partitions` partitions.

    Tree aggregation limits how many partial sums any one task receives.
    """

    def sum_vectors(vectors: Iterable[np.ndarray]) -> Batches:
        if np.ndim(total := sum(vectors)):
            yield pa.record_batch({"vector": [total.astype(np.float32).tobytes()]})

    def deserialize(batches: Batches) -> Iterator[np.ndarray]:
        return (
            np.frombuffer(value.as_buffer(), np.float32)
            for batch in batches
            for value in batch["vector"]
        )

    partial_sums = map_batches(
        df, lambda batches: sum_vectors(func(batches)), "vector binary"
    )
    while num_partitions > 1:
        num_partitions = -(-num_partitions // FAN_IN)
        repartitioned = partial_sums.withColumn(
            "task", F.spark_partition_id() % num_partitions
        ).repartitionById(num_partitions, "task")
        partial_sums = map_batches(
            repartitioned.sortWithinPartitions("vector"),
            lambda b: sum_vectors(deserialize(b)),
            "vector binary",
        )
    return sum(
        (np.frombuffer(row.vector, np.float32) for row in partial_sums.collect()),
        np.zeros(size, np.float32),
    )
