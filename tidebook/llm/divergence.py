"""Pairwise chi-square divergence between the term distributions of sources in the same language.

A *group* is a (language, source) pair, and its *peers* are the groups of the same language. Each group assigns every
term in the language's vocabulary a smoothed probability `p`, stored in fixed point with a scale of 10^9. Its divergence
from a peer with probabilities `q` is the chi-square sum of `(p - q)^2 // q`. All of this is integer arithmetic, so
results do not depend on summation order.

Most terms are absent from most groups, where they take the group's *baseline*, the smoothed probability of a zero
count. The sum is therefore computed in two parts:

1. The divergence assuming that no two groups share a term. This needs only each group's histogram of probabilities
   and its peers' baselines.
2. A correction for shared terms. This is the product of a sparse matrix and its transpose, computed row by row
   (Gustavson, 1978): each group looks up its terms in an inverted index and scatter-adds into a dense per-peer
   accumulator. The index is sharded by term, and tasks emit only accumulators, never pairs of postings.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidebook.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    find_run_offsets,
    iter_slices,
)
from tidebook.llm.frames import Batches, map_batches, ensure_min_parallelism, text_bytes
from tidebook.llm.texts import Words, to_binary_array, flatten, iter_text_chunks
from tidebook.plans.joins import lookup_join
from tidebook.plans.ranking import top_n_per_group
from tidebook.plans.scans import get_shuffle_partitions
from tidebook.plans.staging import materialize

# Fixed-point representation of probability 1. Its square fits in 64 bits, as does any group's divergence.
FIXED_POINT_SCALE = 10**9

# A term is a run of ASCII letters and non-ASCII characters.
SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalpha())

# Bytes of text that a task processes before emitting partial counts.
COUNT_CHUNK_BYTES = 2**23

_GROUP_KEYS = ["language", "peer"]
_SUM_SCHEMA = "language long, peer int, other int, value long"


@dataclass(frozen=True)
class TermDistributions:
    """The term distributions of a corpus.

    `groups` has one row per `lang` and `source`, with a numeric `language` id, the source's index `peer` among the
    language's `peers` sources, the group's `baseline`, and the language's `vocabulary` size and `postings` count.

    `shares` has one row per group and vocabulary `term` that occurs in it, with the group's columns, the term's `count`
    and probability `p` in the group, and its probability `q` in the whole language.
    """

    groups: DataFrame
    shares: DataFrame


def compute_term_distributions(
    documents: DataFrame, min_documents: int = 3, smoothing: int = 1
) -> TermDistributions:
    """Compute smoothed term distributions by `lang` and `source` over the full texts, with A-Z lowercased.

    A language's vocabulary is the V terms that occur in at least `min_documents` of its rows. Given N total occurrences
    of these terms, a term that occurs `count` times has the fixed-point probability
    `1 + FIXED_POINT_SCALE * (count + smoothing) // (N + smoothing * V)`.

    A null text, lang or source is treated as empty, and groups without terms are retained. Duplicate rows are each
    counted. Ids and other columns are not read, and an empty input yields no groups.
    """
    if smoothing < 1:
        raise ValueError("The smoothing must be a positive whole number")
    key_cols = (
        F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
        for name in ("lang", "source")
    )
    rows = documents.select(*key_cols, text_bytes())
    groups = materialize(_assign_group_ids(rows))
    texts = lookup_join(rows, groups.drop("peers"), ["lang", "source"], "inner").select(
        *_GROUP_KEYS, "text"
    )
    postings = materialize(_build_postings(texts, min_documents))

    def smoothed_probability(count: Column, total_col: str) -> Column:
        scaled = (count + smoothing).cast("decimal(20,0)") * FIXED_POINT_SCALE
        return 1 + F.call_function(
            "div",
            scaled,
            F.greatest(F.col(total_col) + smoothing * F.col("vocabulary"), F.lit(1)),
        )

    group_totals = postings.groupBy(*_GROUP_KEYS).agg(
        F.sum("count"), F.count_if("is_first"), F.count("*")
    )
    group_stats = groups.join(
        group_totals.toDF(*_GROUP_KEYS, "total", "first_terms", "terms"),
        _GROUP_KEYS,
        "left",
    ).fillna(0)
    language_sum_cols = {
        "language_total": "total",
        "vocabulary": "first_terms",
        "postings": "terms",
    }
    language_window = Window.partitionBy("language")
    group_stats = group_stats.withColumns(
        {
            name: F.sum(col).over(language_window)
            for name, col in language_sum_cols.items()
        }
    )
    groups = materialize(
        group_stats.withColumn(
            "baseline", smoothed_probability(F.lit(0), "total")
        ).drop("first_terms", "terms")
    )

    prob_cols = {
        "p": smoothed_probability(F.col("count"), "total"),
        "q": smoothed_probability(F.col("language_count"), "language_total"),
    }
    return TermDistributions(
        groups,
        lookup_join(postings, groups, _GROUP_KEYS, "inner").withColumns(prob_cols),
    )


def compute_source_divergences(
    distributions: TermDistributions, shard_postings: int = 2**19
) -> DataFrame:
    """Return each group's divergence from every other source in its language as (lang, source, other, value, rank).

    The divergence is 0 if the language's vocabulary is empty, and a language with a single source yields no rows.
    Sources are ranked by descending divergence, with ties broken by name. `shard_postings` bounds the size of the
    index shards and does not affect the result.
    """
    partial_sums = (
        _compute_disjoint_sums(distributions)
        .unionByName(_compute_overlap_corrections(distributions, shard_postings))
        .filter("peer != other")
    )
    divergences = partial_sums.groupBy(*_GROUP_KEYS, "other").agg(
        F.sum("value").alias("value")
    )
    other_sources = distributions.groups.selectExpr(
        "language", "peer AS other", "source AS name"
    )
    with_names = divergences.join(distributions.groups, _GROUP_KEYS).join(
        other_sources, ["language", "other"]
    )
    rank = F.row_number().over(
        Window.partitionBy(*_GROUP_KEYS).orderBy(F.desc("value"), "name")
    )
    return with_names.select(
        "lang", "source", F.col("name").alias("other"), "value", rank.alias("rank")
    )


def find_distinctive_terms(
    distributions: TermDistributions, top_n: int = 200
) -> DataFrame:
    """Return each group's `top_n` terms that are overrepresented relative to its language.

    The output columns are (lang, source, term, value, rank), where `value` is the term's contribution to the group's
    divergence from the language. Ties are broken by ascending byte order of the term.
    """
    overrepresented = distributions.shares.filter("p > q").withColumn(
        "value", F.expr("(p - q) * (p - q) div q")
    )
    top_terms = top_n_per_group(
        overrepresented, _GROUP_KEYS, [F.desc("value"), "term"], top_n
    )
    return top_terms.selectExpr(
        "lang", "source", "string(term) AS term", "value", "place AS rank"
    )


def _assign_group_ids(df: DataFrame) -> DataFrame:
    language_window = Window.partitionBy("lang")
    groups = (
        df.select("lang", "source")
        .distinct()
        .withColumn("row", F.monotonically_increasing_id())
    )
    return groups.select(
        "lang",
        "source",
        F.min("row").over(language_window).alias("language"),
        (F.row_number().over(language_window.orderBy("source")) - 1).alias("peer"),
        F.count("*").over(language_window).alias("peers"),
    )


def _build_postings(texts: DataFrame, min_documents: int) -> DataFrame:
    """Return one row per group and vocabulary term, with `is_first` set on one row per term and language.

    Counts are pre-aggregated map-side, so even the most frequent term shuffles only one row per group and text chunk.
    A single shuffle by term then serves both the group-level and the language-level aggregation.
    """
    schema = "language long, peer int, term binary, count long, documents long"
    partial_counts = map_batches(
        ensure_min_parallelism(texts), _count_terms, schema
    ).repartition("term", "language")
    group_counts = partial_counts.groupBy("term", *_GROUP_KEYS).agg(
        *(F.sum(name).alias(name) for name in ("count", "documents"))
    )
    term_window = Window.partitionBy("term", "language")
    term_stats = {
        "documents": F.sum("documents").over(term_window),
        "language_count": F.sum("count").over(term_window),
        "is_first": F.col("peer") == F.min("peer").over(term_window),
    }
    return (
        group_counts.withColumns(term_stats)
        .filter(F.col("documents") >= min_documents)
        .drop("documents")
    )


def _count_terms(batches: Batches) -> Batches:
    for batch in iter_text_chunks(batches, COUNT_CHUNK_BYTES):
        batch = batch.sort_by([(name, "ascending") for name in _GROUP_KEYS])
        data, offsets = flatten(batch["text"])
        words = Words.of(
            to_binary_array(np.frombuffer(data.tobytes().lower(), np.uint8), offsets),
            SEPARATORS,
        )
        encoded = words.values().dictionary_encode()
        occurrences = np.sort(
            encoded.indices.to_numpy().astype(np.int64) << 32 | words.owners
        )
        term_doc_offsets = find_run_offsets(occurrences)
        codes, doc_indices = np.divmod(occurrences[term_doc_offsets[:-1]], 2**32)
        term_group_offsets = find_run_offsets(
            codes, *(batch[name].to_numpy()[doc_indices] for name in _GROUP_KEYS)
        )
        yield pa.record_batch(
            {
                **{
                    name: batch[name].take(doc_indices[term_group_offsets[:-1]])
                    for name in _GROUP_KEYS
                },
                "term": encoded.dictionary.take(codes[term_group_offsets[:-1]]),
                "count": np.diff(term_doc_offsets[term_group_offsets]),
                "documents": np.diff(term_group_offsets),
            }
        )


def _chi_square(p: np.ndarray | int, q: np.ndarray | int) -> np.ndarray:
    return (p - q) ** 2 // q


def _build_sum_batch(
    language: int, peers: np.ndarray | int, others: np.ndarray | int, values: np.ndarray
) -> pa.RecordBatch:
    id_columns = (np.full(len(values), ids, np.int32) for ids in (peers, others))
    return pa.record_batch(
        [np.full(len(values), language), *id_columns, values],
        [*_GROUP_KEYS, "other", "value"],
    )


def _compute_disjoint_sums(distributions: TermDistributions) -> DataFrame:
    """Return partial sums of the divergences, assuming that no two groups share a term.

    Probabilities sum to about `FIXED_POINT_SCALE`, so a group of any size has fewer than 45,000 distinct values.
    """

    def compare_to_baselines(batches: Batches) -> Batches:
        for group in (row for batch in batches for row in batch.to_struct_array()):
            language, peer, vocab_size = (
                group[name].as_py() for name in (*_GROUP_KEYS, "vocabulary")
            )
            probs, term_counts, baselines = (
                group[name].values.to_numpy()
                for name in ("shares", "repeats", "baselines")
            )
            group_baseline, (unique_baselines, inverse) = baselines[peer], np.unique(
                baselines, return_inverse=True
            )
            forward_sums = np.array(
                [
                    term_counts @ _chi_square(probs, baseline)
                    for baseline in unique_baselines
                ]
            )
            forward_sums += (vocab_size - term_counts.sum()) * _chi_square(
                group_baseline, unique_baselines
            )
            reverse_sums = np.array(
                [
                    term_counts @ _chi_square(baseline, probs)
                    for baseline in unique_baselines
                ]
            )
            reverse_sums -= term_counts.sum() * _chi_square(
                unique_baselines, group_baseline
            )
            yield _build_sum_batch(
                language, peer, np.arange(len(inverse)), forward_sums[inverse]
            )
            yield _build_sum_batch(
                language, np.arange(len(inverse)), peer, reverse_sums[inverse]
            )

    prob_counts = distributions.shares.groupBy(*_GROUP_KEYS, "p").count()
    placeholders = distributions.groups.selectExpr(
        *_GROUP_KEYS, "baseline AS p", "0L AS count"
    )
    histograms = (
        prob_counts.union(placeholders)
        .groupBy(*_GROUP_KEYS)
        .agg(F.collect_list(F.struct("p", "count")).alias("levels"))
    )
    sorted_peers = F.array_sort(F.collect_list(F.struct("peer", "baseline")))
    languages = distributions.groups.groupBy("language", "vocabulary").agg(
        sorted_peers["baseline"].alias("baselines")
    )
    profiles = lookup_join(
        histograms, languages, ["language"], "inner", key_source=distributions.groups
    ).selectExpr(
        *_GROUP_KEYS,
        "vocabulary",
        "levels.p AS shares",
        "levels.count AS repeats",
        "baselines"
    )
    return map_batches(profiles, compare_to_baselines, _SUM_SCHEMA)


def _compute_overlap_corrections(
    distributions: TermDistributions, shard_postings: int
) -> DataFrame:
    """Return corrections to the disjoint sums for terms that groups share.

    Each language is sharded across all partitions, unless that would make its shards barely larger than their
    accumulators.
    """
    num_partitions = get_shuffle_partitions(distributions.shares)
    postings = F.col("postings")
    shard_size = F.least(
        F.lit(shard_postings),
        F.greatest(postings / num_partitions, 16 * F.col("peers") * F.col("peers")),
    )
    shard = F.pmod(F.xxhash64("term"), F.ceil(postings / shard_size)).alias("shard")
    inverted_index = distributions.shares.select(
        shard, *_GROUP_KEYS, "peers", "term", "p", "baseline"
    )
    shards = inverted_index.repartition(num_partitions, "language", "shard").groupBy(
        "language", "shard"
    )
    return shards.applyInArrow(_accumulate_rows, _SUM_SCHEMA)


def _accumulate_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Run Gustavson's algorithm on one shard and yield the nonzero entries of each group's accumulator."""
    shard = pa.concat_batches(list(batches))
    language = shard["language"][0].as_py()
    num_peers = shard["peers"][0].as_py()
    codes = shard["term"].dictionary_encode().indices.to_numpy()
    term_order = np.argsort(codes, kind="stable")
    peers, probs, baselines = (
        shard[name].to_numpy()[term_order] for name in ("peer", "p", "baseline")
    )
    codes, lengths = codes[term_order], np.bincount(codes)
    starts = lengths_to_offsets(lengths)
    group_order = np.argsort(peers, kind="stable")

    for group_rows in (
        group_order[run] for run in iter_slices(find_run_offsets(peers[group_order]))
    ):
        matched_rows = concat_ranges(
            starts[codes[group_rows]], lengths[codes[group_rows]]
        )
        p = np.repeat(probs[group_rows], lengths[codes[group_rows]])
        p_baseline = baselines[group_rows[0]]
        q = probs[matched_rows]
        q_baseline = baselines[matched_rows]
        disjoint_value = (
            _chi_square(p, q_baseline)
            + _chi_square(p_baseline, q)
            - _chi_square(p_baseline, q_baseline)
        )
        accumulator = np.zeros(num_peers, np.int64)
        np.add.at(accumulator, peers[matched_rows], _chi_square(p, q) - disjoint_value)
        (nonzero_peers,) = accumulator.nonzero()
        yield _build_sum_batch(
            language, peers[group_rows[0]], nonzero_peers, accumulator[nonzero_peers]
        )
