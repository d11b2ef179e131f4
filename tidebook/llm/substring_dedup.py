"""Substring deduplication: remove passages seen earlier in the corpus, using relative Lempel-Ziv (RLZ) factorization.

Each document is factorized against every reference block that could yield a long factor. Blocks are
content-addressed, so all other blocks can be skipped:

1. A window's anchor (its minimizer) is the smallest hash of its word n-grams, so equal windows have equal anchors.
   The consecutive windows around one occurrence of an anchor form a passage. A passage whose anchor appears in no
   other passage is unique.
2. Each task factorizes its documents against each other, which resolves most copies of frequent text without a shuffle.
3. The remaining passages with a shared anchor are shuffled to that anchor's block, as both reference and input.
4. Factors at least one window long are the duplicate spans.

To handle skew, a hot anchor (one with too many passages for a block) is split: its windows are partitioned by their
own hashes and first factorized in salted partitions. Only the earliest copy in each goes on to the next pass.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidebook.llm.arrays import (
    mix64,
    lengths_to_offsets,
    concat_ranges,
    find_run_offsets,
    align_batches_by_key,
)
from tidebook.llm.frames import (
    Batches,
    alias_passthrough_columns,
    map_batches,
    apply_text_udf,
    top_n_by_count,
    ensure_min_parallelism,
    restore_passthrough_columns,
    text_bytes,
)
from tidebook.llm.rlz import (
    build_coverage_mask,
    hash_ngrams,
    find_long_factors,
    sliding_reduce,
    find_window_starts,
)
from tidebook.llm.texts import Words, to_binary_array, flatten, iter_text_chunks
from tidebook.plans.scans import get_shuffle_partitions
from tidebook.plans.staging import materialize, materialize_with_cleanup

WINDOW_WORDS = 20
ANCHOR_WORDS = 8

# Anchors with more passages than this are split. Only the most frequent qualify, which caps the broadcast at 8 MB.
MAX_BLOCK_PASSAGES = 4096
MAX_HOT_ANCHORS = 2**20

# Columns that identify and order documents.
DOCUMENT_KEY = ["id", "crc"]

# Each row is either a passage awaiting factorization or, if its text is empty, a detected duplicate span.
PASSAGE_SCHEMA = (
    "id long, crc int, start int, length int, route long, salt int, text binary"
)


def remove_repeated_passages(
    documents: DataFrame,
    window: int = WINDOW_WORDS,
    anchor_words: int = ANCHOR_WORDS,
    max_block_passages: int = MAX_BLOCK_PASSAGES,
) -> DataFrame:
    """Remove from `text` every word covered by a window that also occurs earlier in the corpus.

    Earlier means in a document with a smaller id, or at an earlier position in the same document. Windows are matched
    against the original input, not the deduplicated text. Words are compared exactly, ignoring the whitespace between
    them. Each removed word's trailing whitespace is also removed, and the rest of the text is unchanged. Adds
    `n_words`, `n_removed`, and `spans`: the `start` and `length`, in words, of each removed run.

    Null texts stay null and have no words. Null ids sort last. Different texts with the same id are ordered by
    CRC-32, and rows with the same id and CRC-32 count as one document. Long texts are not truncated. Existing columns
    named like the outputs are overwritten, all others pass through, and empty input returns no rows. `anchor_words`
    and `max_block_passages` affect only performance.
    """
    result = _deduplicate_passages(
        documents, _WindowConfig(window, min(anchor_words, window)), max_block_passages
    )
    output_columns = ("text", "n_words", "n_removed", "spans")
    return restore_passthrough_columns(
        result, documents.columns, **{name: F.col(name) for name in output_columns}
    )


@dataclass(frozen=True)
class _WindowConfig:
    """Window and anchor lengths, in words."""

    window: int
    anchor_words: int

    def __post_init__(self):
        if self.anchor_words < 1:
            raise ValueError("Windows and anchors need at least one word")

    def passages(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each window's start and anchor, and the offsets that group the windows into passages.

        A passage also ends when another occurrence of its anchor enters the window, so equal windows never share one.
        """
        window_starts = find_window_starts(words, self.window)
        ngrams_per_window = self.window - self.anchor_words + 1
        ngram_hashes = hash_ngrams(words.hashes(), self.anchor_words).view(np.int64)
        anchors = sliding_reduce(ngram_hashes, ngrams_per_window, np.minimum)[
            window_starts
        ]
        occurrence_ids = np.cumsum(
            ngram_hashes[window_starts + ngrams_per_window - 1] == anchors
        )
        return (
            window_starts,
            anchors,
            find_run_offsets(anchors, occurrence_ids, words.owners[window_starts]),
        )


def _deduplicate_passages(
    documents: DataFrame, config: _WindowConfig, max_block_passages: int
) -> DataFrame:
    spark = documents.sparkSession
    keyed_docs = alias_passthrough_columns(documents, "doc_id", "text").withColumns(
        {
            "id": F.coalesce(F.col("doc_id").cast("long"), F.lit(2**63 - 1)),
            "crc": (F.crc32(text_bytes()) - 2**31).cast("int"),
        }
    )
    shared_passages, hot_anchors = _find_shared_passages(
        keyed_docs.select(*DOCUMENT_KEY, text_bytes()), config, max_block_passages
    )

    # Reference the other columns only to prevent column pruning, so this join and the final one reuse one corpus shuffle.
    pruning_guard = F.length(F.struct(*keyed_docs.drop("text").columns).cast("string"))
    candidates = keyed_docs.join(shared_passages, DOCUMENT_KEY).select(
        *DOCUMENT_KEY, text_bytes(), "starts", pruning_guard
    )
    hot_anchors_bc = spark.sparkContext.broadcast(hot_anchors)
    n_salts = get_shuffle_partitions(keyed_docs)
    factorized = map_batches(
        candidates,
        lambda batches: _factorize_documents(batches, config, hot_anchors_bc, n_salts),
        PASSAGE_SCHEMA,
    )
    for _ in range(2 if len(hot_anchors) else 1):
        blocks = factorized.repartition("route", "salt").sortWithinPartitions("route")
        factorized = map_batches(
            blocks,
            lambda batches: _factorize_blocks(batches, config.window),
            PASSAGE_SCHEMA,
        )

    factors = factorized.groupBy(*DOCUMENT_KEY).agg(
        F.collect_set(F.struct("start", "length")).alias("factors")
    )
    result_schema = "text binary, n_words long, n_removed long, spans array<struct<start: int, length: int>>"
    deduplicated = keyed_docs.join(factors, DOCUMENT_KEY, "left").withColumn(
        "cut",
        apply_text_udf(spark, _remove_factors, result_schema, text_bytes(), "factors"),
    )
    deduplicated_text = F.when(
        F.col("text").isNotNull(), F.col("cut.text").cast("string")
    )
    return deduplicated.withColumn("text", deduplicated_text).select(
        "*", "cut.n_words", "cut.n_removed", "cut.spans"
    )


def _find_shared_passages(
    texts: DataFrame, config: _WindowConfig, max_block_passages: int
) -> tuple[DataFrame, np.ndarray]:
    """Return the `starts` of each document's passages with a repeated anchor, and the sorted hot anchors."""
    hot_anchors = []

    def extract_passages(batches: Batches) -> Batches:
        for batch in iter_text_chunks(batches):
            words = Words.of(batch["text"])
            window_starts, anchors, bounds = config.passages(words)
            yield pa.record_batch(
                {
                    **_locate_words(batch, words, window_starts[bounds[:-1]]),
                    "anchor": anchors[bounds[:-1]],
                }
            )

    def find_shared_starts() -> DataFrame:
        passages = materialize(
            map_batches(
                ensure_min_parallelism(texts),
                extract_passages,
                "id long, crc int, start int, anchor long",
            )
        )
        repeated_anchors = materialize(
            passages.groupBy("anchor").count().filter("count > 1")
        )
        hot_anchors_df = top_n_by_count(
            repeated_anchors.filter(F.col("count") > max_block_passages),
            "count",
            MAX_HOT_ANCHORS,
        )
        hot_anchors.extend(hot_anchors_df.toArrow()["anchor"].to_pylist())
        hot_passages = passages.join(F.broadcast(hot_anchors_df), "anchor", "left_semi")
        other_passages = passages.join(
            F.broadcast(hot_anchors_df), "anchor", "left_anti"
        ).join(repeated_anchors, "anchor", "left_semi")
        return (
            hot_passages.unionByName(other_passages)
            .groupBy(*DOCUMENT_KEY)
            .agg(F.collect_set("start").alias("starts"))
        )

    return materialize_with_cleanup(texts.sparkSession, find_shared_starts), np.sort(
        np.array(hot_anchors, np.int64)
    )


def _factorize_documents(
    batches: Batches, config: _WindowConfig, hot_anchors_bc: Broadcast, n_salts: int
) -> Batches:
    """Factorize each chunk of documents against itself, yielding duplicate spans and unresolved shared passages."""
    for batch in iter_text_chunks(batches):
        words = Words.of(batch["text"])
        starts, lengths = find_long_factors(
            words, _compute_corpus_positions(batch), config.window
        )
        yield _build_span_batch(batch, words, starts, lengths)

        window_starts, partition_keys, bounds = config.passages(words)
        passage_ids = np.arange(len(bounds) - 1).repeat(np.diff(bounds))
        shared_starts = batch["starts"].flatten().to_numpy() + words.offsets[
            :-1
        ].repeat(batch["starts"].value_lengths())
        is_shared = np.isin(window_starts[bounds[:-1]], shared_starts)[passage_ids]
        is_unresolved = (
            is_shared
            & ~build_coverage_mask(
                len(words.starts), starts, lengths - config.window + 1
            )[window_starts]
        )
        window_starts = window_starts[is_unresolved]
        partition_keys = partition_keys[is_unresolved]
        passage_ids = passage_ids[is_unresolved]

        is_hot = hot_anchors_bc.value.searchsorted(
            partition_keys
        ) < hot_anchors_bc.value.searchsorted(partition_keys, "right")
        if is_hot.any():
            partition_keys[is_hot] = hash_ngrams(words.hashes(), config.window).view(
                np.int64
            )[window_starts[is_hot]]
        bounds = find_run_offsets(
            passage_ids, partition_keys, window_starts - np.arange(len(window_starts))
        )
        passage_starts = window_starts[bounds[:-1]]
        lengths = np.diff(bounds) + config.window - 1
        byte_lengths = (
            words.ends[passage_starts + lengths - 1] - words.starts[passage_starts]
        )
        locations = _locate_words(batch, words, passage_starts)
        yield pa.record_batch(
            {
                **locations,
                "length": lengths.astype(np.int32),
                "route": partition_keys[bounds[:-1]],
                "salt": np.where(
                    is_hot[bounds[:-1]], 1 + _hash_document_keys(locations) % n_salts, 0
                ).astype(np.int32),
                "text": to_binary_array(
                    words.data[
                        concat_ranges(words.starts[passage_starts], byte_lengths)
                    ],
                    lengths_to_offsets(byte_lengths),
                ),
            }
        )


def _factorize_blocks(batches: Batches, window: int) -> Batches:
    """Factorize each block against itself, forwarding previously detected spans and unmatched salted windows."""
    for block in align_batches_by_key(iter_text_chunks(batches), "route"):
        words = Words.of(block["text"])
        starts, lengths = find_long_factors(
            words, _compute_corpus_positions(block), window
        )
        yield _build_span_batch(block, words, starts, lengths)

        should_forward = (words.counts == 0) | (block["salt"].to_numpy() > 0)
        should_forward[words.owners[starts]] = False
        unsalted = block.set_column(
            block.schema.get_field_index("salt"), "salt", np.zeros(len(block), np.int32)
        )
        yield unsalted.filter(should_forward)


def _compute_corpus_positions(batch: pa.RecordBatch) -> np.ndarray:
    """Return a corpus-order sort key for each text's first word, leaving gaps for its remaining words."""
    ids = batch["id"].to_numpy()
    crcs = batch["crc"].to_numpy()
    order = np.lexsort((crcs, ids))
    rows_per_doc = np.diff(find_run_offsets(ids[order], crcs[order]))
    ranks = np.empty(len(batch), np.int64)
    ranks[order] = np.arange(len(rows_per_doc)).repeat(rows_per_doc)
    return (ranks << 32) + _get_start_offsets(batch)


def _get_start_offsets(batch: pa.RecordBatch) -> np.ndarray:
    """Return each text's word offset within its document: `start` for a passage, 0 for a whole document."""
    return (
        batch["start"].to_numpy()
        if "start" in batch.schema.names
        else np.zeros(len(batch), np.int32)
    )


def _locate_words(
    batch: pa.RecordBatch, words: Words, word_indices: np.ndarray
) -> dict[str, np.ndarray]:
    """Map batch-level word indices to their document key and word offset within that document."""
    row_indices = words.offsets.searchsorted(word_indices, "right") - 1
    starts = (
        _get_start_offsets(batch)[row_indices]
        + word_indices
        - words.offsets[row_indices]
    )
    return {
        **{name: batch[name].to_numpy()[row_indices] for name in DOCUMENT_KEY},
        "start": starts.astype(np.int32),
    }


def _hash_document_keys(locations: dict[str, np.ndarray]) -> np.ndarray:
    return mix64((locations["id"] ^ locations["crc"]).view(np.uint64)).view(np.int64)


def _build_span_batch(
    batch: pa.RecordBatch, words: Words, starts: np.ndarray, lengths: np.ndarray
) -> pa.RecordBatch:
    locations = _locate_words(batch, words, starts)
    return pa.record_batch(
        {
            **locations,
            "length": lengths.astype(np.int32),
            "route": _hash_document_keys(locations),
            "salt": np.zeros(len(starts), np.int32),
            "text": pa.repeat(b"", len(starts)),
        }
    )


def _remove_factors(texts: pa.Array, factors: pa.Array) -> pa.Array:
    """Remove the words covered by each text's factors, which may overlap."""
    words = Words.of(texts)
    flat_factors = factors.flatten()
    factor_starts = (
        words.offsets[:-1].repeat(factors.value_lengths().fill_null(0))
        + flat_factors.field("start").to_numpy()
    )
    is_removed = build_coverage_mask(
        len(words.starts), factor_starts, flat_factors.field("length").to_numpy()
    )

    row_indices = words.owners
    text_offsets = flatten(texts)[1]
    bounds = find_run_offsets(is_removed, row_indices)
    starts = bounds[:-1][is_removed[bounds[:-1]]]
    ends = bounds[1:][is_removed[bounds[:-1]]]
    next_word_starts = np.append(words.starts, len(words.data))[ends]
    byte_lengths = (
        np.minimum(next_word_starts, text_offsets[row_indices[starts] + 1])
        - words.starts[starts]
    )
    span_offsets = starts.searchsorted(words.offsets)

    remaining_bytes = np.delete(
        words.data, concat_ranges(words.starts[starts], byte_lengths)
    )
    spans = [
        (starts - words.offsets[row_indices[starts]]).astype(np.int32),
        (ends - starts).astype(np.int32),
    ]
    fields = {
        "text": to_binary_array(
            remaining_bytes,
            text_offsets - lengths_to_offsets(byte_lengths)[span_offsets],
        ),
        "n_words": words.counts,
        "n_removed": np.diff(lengths_to_offsets(ends - starts)[span_offsets]),
        "spans": pa.ListArray.from_arrays(
            span_offsets, pa.StructArray.from_arrays(spans, ["start", "length"])
        ),
    }
    return pa.record_batch(fields).to_struct_array()
