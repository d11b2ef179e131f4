"""Pack documents into training sequences using best-fit vector bin packing.

Each sequence has three capacity limits: tokens, documents and attention cost (the sum of squared piece lengths).
Pieces are placed longest first. Among the sequences where a piece fits all three limits, it is assigned to the one
that minimizes the weighted norm of the residual capacity (Panigrahy et al., "Heuristics for Vector Bin Packing", 2011).
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidebook.llm.arrays import concat_ranges
from tidebook.llm.frames import (
    Batches,
    alias_passthrough_columns,
    map_batches,
    ensure_min_parallelism,
    ship_library_to_workers,
    restore_passthrough_columns,
    text_bytes,
)
from tidebook.llm.texts import to_binary_array, iter_text_chunks
from tidebook.llm.tokens import broadcast_tokenizer
from tidebook.plans.staging import materialize


@dataclass(frozen=True)
class SequenceCapacity:
    """Per-sequence capacity limits and the weight of each residual in the best-fit score.

    The attention limit defaults to the cost of one full-length piece. Tokens have the highest weight because unused
    token capacity becomes padding.
    """

    tokens: int = 4096
    documents: int = 1024
    attention: int | None = None
    weights: tuple[float, float, float] = (1.0, 1e-3, 1e-5)

    @property
    def limits(self) -> np.ndarray:
        return np.array(
            [
                self.tokens,
                self.documents,
                self.tokens**2 if self.attention is None else self.attention,
            ]
        )


def tokenize_into_pieces(
    documents: DataFrame, tokenizer_path: str, end_id: int, max_tokens: int = 4096
) -> DataFrame:
    """Tokenize each document, append `end_id`, and split the result only if it exceeds `max_tokens`.

    Returns rows (doc_id, piece, start, length, ids). `ids` holds little-endian unsigned 32-bit token ids, and `start`
    is the piece's token offset in the document. Empty or null text produces only `end_id`. Each input row is processed
    independently, even if its id is null or duplicated. Only `doc_id` and `text` are read.
    """
    if max_tokens < 1:
        raise ValueError("A piece must be able to hold a token")
    tokenizer = broadcast_tokenizer(documents.sparkSession, tokenizer_path)

    def tokenize_and_split(batches: Batches) -> Batches:
        for batch in iter_text_chunks(batches):
            token_ids, offsets = tokenizer.value.encoder.encode(batch["text"], end_id)
            piece_counts = -(-np.diff(offsets) // max_tokens)
            doc_indices = np.repeat(np.arange(len(batch)), piece_counts)
            piece_indices = concat_ranges(0, piece_counts)
            piece_offsets = np.append(
                offsets[doc_indices] + piece_indices * max_tokens, len(token_ids)
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": piece_indices * max_tokens,
                    "length": np.diff(piece_offsets),
                    "ids": to_binary_array(token_ids, piece_offsets),
                }
            )

    texts_df = ensure_min_parallelism(
        documents.select(F.col("doc_id").cast("long").alias("doc_id"), text_bytes())
    )
    return map_batches(
        texts_df,
        tokenize_and_split,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: SequenceCapacity = SequenceCapacity(),
    pool_size: int = 16_384,
) -> DataFrame:
    """Assign each piece a `sequence_id` and a contiguous, zero-based `offset` within it. Only `length` is read.

    Pieces are hash-partitioned into pools of about `pool_size` and each pool is packed independently. Every pool thus
    reflects the corpus's length distribution and leaves at most one sequence unfinished. Only row ids and lengths are
    sent to the pools. The job fails if a piece has a null length or does not fit an empty sequence;
    `tokenize_into_pieces` produces no such pieces. Ties in length are broken by hash, and sequence ids are assigned
    randomly, so sorting by id gives a shuffled order. Existing columns with the output names are overwritten, and all
    others pass through. Empty input produces empty output.
    """
    ship_library_to_workers(pieces.sparkSession)
    indexed_df = materialize(
        alias_passthrough_columns(pieces, "length").withColumn(
            "row", F.monotonically_increasing_id()
        )
    )
    num_pools = max(1, -(-indexed_df.count() // pool_size))

    def pack_pool(pool: pa.Table) -> pa.Table:
        pool = pool.sort_by([("length", "descending"), ("hash", "ascending")])
        sequence_indices, offsets = pack_best_fit(pool["length"].to_numpy(), capacity)
        pool_id = pool["pool"][0].as_py()
        sequence_ids = (
            np.random.default_rng(pool_id).permutation(sequence_indices.max() + 1)[
                sequence_indices
            ]
            * num_pools
            + pool_id
        )
        return pa.table(
            {"row": pool["row"], "sequence_id": sequence_ids, "offset": offsets}
        )

    pooled_df = indexed_df.select(
        "row",
        F.col("length").cast("long").alias("length"),
        F.xxhash64("row").alias("hash"),
    )
    pooled_df = pooled_df.withColumn("pool", F.pmod("hash", F.lit(num_pools)))
    assignments_df = pooled_df.groupBy("pool").applyInArrow(
        pack_pool, "row long, sequence_id long, offset long"
    )
    return restore_passthrough_columns(
        indexed_df.join(assignments_df, "row"),
        pieces.columns,
        sequence_id=F.col("sequence_id"),
        offset=F.col("offset"),
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Concatenate packed pieces in offset order into one row (sequence_id, doc_ids, lengths, ids) per sequence."""
    sorted_pieces = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    ).alias("pieces")
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.length").alias("lengths"),
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
        )
    )


def pack_best_fit(
    lengths: np.ndarray, capacity: SequenceCapacity
) -> tuple[np.ndarray, np.ndarray]:
    """Pack pieces in input order using best fit, and return each piece's sequence index and offset."""
    limits = capacity.limits.astype(float)
    demands = np.column_stack([lengths, np.ones(len(lengths)), lengths**2])
    if not ((demands >= 0) & (demands <= limits)).all():
        raise ValueError(f"Every piece must fit an empty sequence of {capacity}")
    weights = np.array(capacity.weights) / limits**2

    residuals = np.tile(limits[:, None], len(lengths))
    sequence_indices, offsets = np.zeros((2, len(lengths)), np.int64)
    num_sequences = 0
    for piece, demand in enumerate(demands):
        candidates = np.flatnonzero(residuals[0, :num_sequences] >= demand[0])
        remaining = residuals[:, candidates] - demand[:, None]
        fits = (remaining >= 0).all(axis=0)
        best_sequence = (
            candidates[np.where(fits, weights @ remaining**2, np.inf).argmin()]
            if fits.any()
            else num_sequences
        )
        num_sequences = max(num_sequences, best_sequence + 1)
        sequence_indices[piece], offsets[piece] = (
            best_sequence,
            limits[0] - residuals[0, best_sequence],
        )
        residuals[:, best_sequence] -= demand
    return sequence_indices, offsets
