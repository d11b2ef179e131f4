"""Read and write a corpus as compressed token ids on shared storage.

    <path>/tokens/blocks/part=<n>/   blocks of whole documents, sorted by `doc_id` across partitions and blocks
    <path>/tokens/frequencies/       the frequency table shared by all blocks

Both are written to a hidden staging directory and published with a single rename, so a failed job is safe to rerun.

Each block (see `tidebook.llm.rans`) is stored as one Parquet row with its corpus offset and the ids and lengths
of its documents. Any task can therefore decode any block, on any file system that Spark can access.
"""

import uuid
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidebook.files import HadoopDirectory
from tidebook.llm.arrays import lengths_to_offsets
from tidebook.llm.frames import Batches, map_batches, text_bytes
from tidebook.llm.rans import TOKEN_ID_DTYPE, FrequencyTable, decode_block, encode_block
from tidebook.llm.texts import to_binary_array, iter_text_chunks
from tidebook.llm.tokens import broadcast_tokenizer
from tidebook.plans.staging import materialize, staging_scope

PUBLISHED_DIR = "tokens"

BLOCK_SCHEMA = (
    "start long, n_tokens long, first_doc_id long, last_doc_id long, doc_ids array<long>, lengths array<long>,"
    " data binary, part int"
)
FREQUENCY_SCHEMA = "token_id long, frequency long"


def write_token_files(
    documents: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    block_text_bytes: int = 2**21,
) -> None:
    """Write each text's token ids followed by `end_id`, sorted by `doc_id`. `path` must not already hold a corpus.

    An empty or null text is encoded as `end_id` alone. Null document ids sort last, and ties are broken by text
    hash. Each block holds about `block_text_bytes` of text; longer documents are not split. Other columns are not
    stored, and empty input produces files with no blocks.
    """
    output_dir = HadoopDirectory(documents.sparkSession, path)
    staging_dir = f"_drafts/{uuid.uuid4().hex}"
    if output_dir.exists(PUBLISHED_DIR):
        raise FileExistsError(f"{output_dir.path_of(PUBLISHED_DIR)} already exists")
    try:
        _write_staging_files(
            documents,
            output_dir.path_of(staging_dir),
            tokenizer_path,
            end_id,
            block_text_bytes,
        )
    except Exception:
        output_dir.remove(staging_dir)
        raise
    output_dir.rename(staging_dir, PUBLISHED_DIR)


def _write_staging_files(
    documents: DataFrame,
    path: str,
    tokenizer_path: str,
    end_id: int,
    block_text_bytes: int,
) -> None:
    spark = documents.sparkSession
    with staging_scope():
        staged_blocks = materialize(
            _tokenize_to_blocks(documents, tokenizer_path, end_id, block_text_bytes)
        )
        frequency_table = _build_frequency_table(staged_blocks)
        partition_sizes = (
            staged_blocks.groupBy("part")
            .agg(F.sum("n_tokens").alias("n_tokens"))
            .toArrow()
        )
        metadata_bc = spark.sparkContext.broadcast(
            (
                frequency_table,
                lengths_to_offsets(
                    _to_dense(partition_sizes["part"], partition_sizes["n_tokens"])
                ),
            )
        )

        def encode_blocks(batches: Batches) -> Batches:
            frequencies, partition_offsets = metadata_bc.value
            for block in _iter_single_rows(batches):
                start = (
                    block["start"].to_numpy()
                    + partition_offsets[block["part"].to_numpy()]
                )
                updated_columns = {
                    "start": start,
                    "data": [encode_block(_decompress_ids(block), frequencies)],
                }
                yield pa.record_batch(
                    dict(zip(block.schema.names, block.columns)) | updated_columns
                )

        blocks = map_batches(
            staged_blocks, encode_blocks, BLOCK_SCHEMA
        ).sortWithinPartitions("part", "start")
        blocks.write.partitionBy("part").parquet(f"{path}/blocks", compression="none")
    used_token_ids = np.flatnonzero(frequency_table.frequencies)
    frequencies = pa.table(
        {
            "token_id": used_token_ids,
            "frequency": frequency_table.frequencies[used_token_ids].astype(np.int64),
        }
    )
    spark.createDataFrame(frequencies, FREQUENCY_SCHEMA).coalesce(1).write.parquet(
        f"{path}/frequencies"
    )


def read_token_files(
    spark: SparkSession, path: str, doc_id_range: Sequence[int] | None = None
) -> DataFrame:
    """Read (doc_id, start, n_tokens, ids) rows for all documents, or for an inclusive (first, last) `doc_id_range`.

    `ids` holds little-endian unsigned 32-bit integers, and `start` is the document's token offset in the corpus.
    With a range, only the segments that overlap it are decoded. A corrupt block fails the read.
    """
    frequency_rows = (
        spark.read.schema(FREQUENCY_SCHEMA)
        .parquet(f"{path}/{PUBLISHED_DIR}/frequencies")
        .toArrow()
    )
    frequencies = _to_dense(
        frequency_rows["token_id"], frequency_rows["frequency"]
    ).astype(np.uint64)
    frequency_table_bc = spark.sparkContext.broadcast(FrequencyTable(frequencies))
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(f"{path}/{PUBLISHED_DIR}/blocks")
    if doc_id_range is not None:
        blocks = blocks.filter(
            (F.col("last_doc_id") >= doc_id_range[0])
            & (F.col("first_doc_id") <= doc_id_range[1])
        )

    def decode_blocks(batches: Batches) -> Batches:
        for block in _iter_single_rows(batches):
            doc_ids = block["doc_ids"].flatten()
            offsets = lengths_to_offsets(block["lengths"].flatten().to_numpy())
            if doc_id_range is not None:
                non_null_doc_ids = doc_ids.drop_null().to_numpy()
                start, end = sorted(
                    (
                        non_null_doc_ids.searchsorted(doc_id_range[0]),
                        non_null_doc_ids.searchsorted(doc_id_range[1], "right"),
                    )
                )
                doc_ids = doc_ids[start:end]
                offsets = offsets[start : end + 1]
            token_ids = decode_block(
                block["data"][0].as_py(),
                frequency_table_bc.value,
                offsets[0],
                offsets[-1],
            )
            yield pa.record_batch(
                {
                    "doc_id": doc_ids,
                    "start": block["start"][0].as_py() + offsets[:-1],
                    "n_tokens": np.diff(offsets),
                    "ids": to_binary_array(token_ids, offsets - offsets[0]),
                }
            )

    return map_batches(
        blocks, decode_blocks, "doc_id long, start long, n_tokens long, ids binary"
    )


def _tokenize_to_blocks(
    documents: DataFrame, tokenizer_path: str, end_id: int, block_text_bytes: int
) -> DataFrame:
    """Tokenize each text once into staging blocks, before frequencies are known. `start` is partition-relative."""
    tokenizer_bc = broadcast_tokenizer(documents.sparkSession, tokenizer_path)

    def tokenize(batches: Batches) -> Batches:
        start = 0
        for batch in iter_text_chunks(batches, block_text_bytes):
            token_ids, offsets = tokenizer_bc.value.encoder.encode(
                batch["text"], end_id
            )
            non_null_doc_ids = batch["doc_id"].drop_null().to_pylist() or [None]
            yield pa.record_batch(
                {
                    "start": [start],
                    "n_tokens": [len(token_ids)],
                    "first_doc_id": pa.array(non_null_doc_ids[:1], pa.int64()),
                    "last_doc_id": pa.array(non_null_doc_ids[-1:], pa.int64()),
                    "doc_ids": pa.ListArray.from_arrays(
                        [0, len(batch)], batch["doc_id"]
                    ),
                    "lengths": [np.diff(offsets)],
                    "data": [_compress_ids(token_ids)],
                    "part": batch["part"][:1],
                }
            )
            start += len(token_ids)

    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), text_bytes())
    sort_keys = [F.asc_nulls_last("doc_id"), F.xxhash64("text")]
    sorted_texts = (
        texts.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumn("part", F.spark_partition_id())
    )
    return map_batches(sorted_texts, tokenize, BLOCK_SCHEMA)


def _build_frequency_table(staged_blocks: DataFrame) -> FrequencyTable:
    """Count token ids across the corpus. At most one row per vocabulary entry is collected to the driver."""

    def count_tokens(batches: Batches) -> Batches:
        for block in _iter_single_rows(batches):
            counts = np.bincount(_decompress_ids(block))
            yield pa.record_batch(
                {"token_id": np.flatnonzero(counts), "count": counts[counts > 0]}
            )

    counts = map_batches(
        staged_blocks.select("n_tokens", "data"),
        count_tokens,
        "token_id long, count long",
    )
    totals = counts.groupBy("token_id").agg(F.sum("count").alias("count")).toArrow()
    return FrequencyTable.from_counts(_to_dense(totals["token_id"], totals["count"]))


def _compress_ids(token_ids: np.ndarray) -> bytes:
    """Apply fast, lightweight compression for staging: split the token ids into byte planes, then compress with zstd."""
    return pa.compress(
        token_ids.view(np.uint8).reshape(-1, TOKEN_ID_DTYPE.itemsize).T.tobytes(),
        "zstd",
        asbytes=True,
    )


def _decompress_ids(block: pa.RecordBatch) -> np.ndarray:
    byte_planes = pa.decompress(
        block["data"][0].as_buffer(),
        block["n_tokens"][0].as_py() * TOKEN_ID_DTYPE.itemsize,
        "zstd",
    )
    return (
        np.column_stack(
            np.frombuffer(byte_planes, np.uint8).reshape(TOKEN_ID_DTYPE.itemsize, -1)
        )
        .view(TOKEN_ID_DTYPE)
        .ravel()
    )


def _iter_single_rows(batches: Batches) -> Batches:
    return (batch[row : row + 1] for batch in batches for row in range(len(batch)))


def _to_dense(indices: pa.ChunkedArray, values: pa.ChunkedArray) -> np.ndarray:
    dense = np.zeros(indices.to_numpy().max(initial=-1) + 1, np.int64)
    dense[indices.to_numpy()] = values.to_numpy()
    return dense
