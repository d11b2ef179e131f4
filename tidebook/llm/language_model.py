"""Text scoring with a log-bilinear language model trained on the corpus itself.

A text is tokenized into its words, with A-Z lowercased, followed by an end token. Spark computes exact counts of all
tokens. The network (`tidebook.llm.log_bilinear`) predicts the most frequent tokens plus a single out-of-vocabulary
(OOV) token, whose probability is split among the rare tokens in proportion to their add-one smoothed counts. All
tokens unseen in training are treated as one additional rare token.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidebook.llm.arrays import (
    concat_ranges,
    find_run_offsets,
    iter_slices,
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
    tree_sum_vectors,
    text_bytes,
)
from tidebook.llm.log_bilinear import LogBilinear
from tidebook.llm.texts import (
    Lexicon,
    Words,
    to_binary_array,
    flatten,
    iter_text_chunks,
)
from tidebook.plans.joins import lookup_join
from tidebook.plans.staging import materialize

# End-of-text token. Words are never empty, so it cannot collide with one.
END_TOKEN = b""

# Longer tokens are never broadcast, regardless of frequency. Their counts are looked up with a join.
MAX_HEAD_TOKEN_BYTES = 64

# Documents are hashed into 16 buckets and trained on in rounds that end at these boundaries. A short warm-up round lets
# all replicas continue from the same embeddings, which is what makes averaging their parameters meaningful.
ROUND_BOUNDARIES = (1, 4, 16)

# Approximate number of tokens per training step of a replica, and the size of each batch of duplicate texts.
TOKENS_PER_STEP = 2**17
TEXT_BATCH_BYTES = 2**16


@dataclass(frozen=True)
class LanguageModel:
    """A trained network and the exact `counts` (token, count) of its training tokens.

    `head` lists the most frequent tokens and `head_counts` their counts. The network's vocabulary is a prefix of
    `head`, followed by an OOV token that represents all other tokens.
    """

    network: LogBilinear
    counts: DataFrame
    head: Lexicon
    head_counts: np.ndarray
    total: int
    distinct: int


def fit_language_model(
    documents: DataFrame,
    vocabulary: int = 2**15,
    context_size: int = 3,
    dimensions: int = 16,
    epochs: int = 1,
    head_size: int = 2**20,
    copy_tokens: int = 2**22,
) -> LanguageModel:
    """Count the tokens of all texts and train the network on every token in each epoch.

    The network learns embeddings for at most `vocabulary` tokens and conditions on the previous `context_size` tokens.
    The counts of at most `head_size` tokens are broadcast and the rest are joined; this does not affect any score.
    Texts are hash-partitioned across replicas of the network, about `copy_tokens` tokens each, so the model is
    independent of row order and file layout. With no documents, every token is unseen and has
    probability 1.
    """
    texts = documents.select(text_bytes())
    partial_counts = map_batches(
        ensure_min_parallelism(texts), _count_tokens, "token binary, count long"
    )
    counts = materialize(
        partial_counts.groupBy("token").agg(F.sum("count").alias("count"))
    )
    num_tokens, num_distinct = counts.select(
        F.coalesce(F.sum("count"), F.lit(0)), F.count("*")
    ).first()
    # A token that occurs once costs one row in a join, but one row per worker if broadcast.
    head_candidates = counts.filter(
        (F.length("token") <= MAX_HEAD_TOKEN_BYTES) & (F.col("count") > 1)
    )
    head = top_n_by_count(
        head_candidates, "count", max(head_size, vocabulary)
    ).toArrow()
    head = head.sort_by([("count", "descending"), ("token", "ascending")])
    tokens = head["token"].combine_chunks()
    head_counts = head["count"].to_numpy()

    vocab_size = min(vocabulary, len(head_counts))
    weights = np.append(
        head_counts[:vocab_size] + 1,
        num_tokens + num_distinct + 1 - (head_counts[:vocab_size] + 1).sum(),
    )
    network = LogBilinear.untrained(weights / weights.sum(), context_size, dimensions)
    lexicon = Lexicon(tokens.take(np.arange(vocab_size)))
    for epoch in range(epochs):
        bucket = F.pmod(F.xxhash64(F.lit(epoch), "text"), F.lit(ROUND_BOUNDARIES[-1]))
        for start, end in zip((0, *ROUND_BOUNDARIES), ROUND_BOUNDARIES):
            round_tokens = num_tokens * (end - start) // ROUND_BOUNDARIES[-1]
            num_replicas = round_tokens // copy_tokens + 1
            train_df = _distribute_training_batches(
                texts.filter(bucket.between(start, end - 1)),
                num_replicas,
                round_tokens // num_replicas // TOKENS_PER_STEP + 1,
                epoch,
            )
            network = _train_round(
                train_df, num_replicas, network, lexicon, (epoch, end)
            )
    return LanguageModel(
        network, counts, Lexicon(tokens), head_counts, num_tokens, num_distinct
    )


def score_texts(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Score each document, replacing `text` with `n_tokens`, `n_known`, `base_score` and `score`.

    `n_known` counts the tokens seen in training. `score` is the log10 probability of the whole text under the model,
    and `base_score` is the same under an add-one smoothed unigram model. An empty or null text consists of just the
    end token. Ids are not read, so every row is scored independently. Existing columns with the same names as the
    outputs are overwritten, all others pass through, and an empty input yields no rows.
    """
    spark = documents.sparkSession
    broadcast_model = spark.sparkContext.broadcast(
        (model.network, model.head, model.head_counts)
    )
    return_type = "n_tokens long, n_known long, log_counts double, gain double, tail array<binary>"
    sums = apply_text_udf(
        spark,
        lambda texts: _score_chunk(texts, *broadcast_model.value),
        return_type,
        text_bytes(),
    )
    rows = (
        ensure_min_parallelism(alias_passthrough_columns(documents, "text"))
        .withColumn("sums", sums)
        .drop("text")
    )
    rows = materialize(
        rows.select("*", "sums.*", F.monotonically_increasing_id().alias("row")).drop(
            "sums"
        )
    )

    tail = lookup_join(
        rows.select("row", F.explode("tail").alias("token")),
        model.counts,
        ["token"],
        "inner",
    )
    tail = tail.groupBy("row").agg(
        F.count("*").alias("more_known"),
        F.sum(F.log1p("count")).alias("more_log_counts"),
    )
    joined = rows.drop("tail").join(tail, "row", "left")
    log_counts = F.col("log_counts") + F.coalesce("more_log_counts", F.lit(0.0))
    unigram_log_prob = log_counts - F.col("n_tokens") * float(
        np.log(model.total + model.distinct + 1)
    )
    return restore_passthrough_columns(
        joined.withColumn("text", F.lit(None)),
        documents.columns,
        n_tokens=F.col("n_tokens"),
        n_known=F.col("n_known") + F.coalesce("more_known", F.lit(0)),
        base_score=unigram_log_prob / float(np.log(10)),
        score=(unigram_log_prob + F.col("gain")) / float(np.log(10)),
    ).drop("text")


def _tokenize(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Return the dictionary-encoded tokens and per-text offsets. The end token is the last dictionary entry."""
    data, text_offsets = flatten(texts)
    words = Words.of(
        to_binary_array(np.frombuffer(data.tobytes().lower(), np.uint8), text_offsets)
    )
    encoded = words.values().dictionary_encode()
    codes = np.insert(
        encoded.indices.to_numpy(), words.offsets[1:], len(encoded.dictionary)
    )
    dictionary = pa.concat_arrays([encoded.dictionary, pa.array([END_TOKEN])])
    return pa.DictionaryArray.from_arrays(codes, dictionary), words.offsets + np.arange(
        len(words.offsets)
    )


def _count_tokens(batches: Batches) -> Batches:
    for batch in iter_text_chunks(batches, 2**23):
        tokens, _ = _tokenize(batch["text"])
        yield pa.record_batch(
            {"token": tokens.dictionary, "count": np.bincount(tokens.indices)}
        )


def _build_examples(
    head_indices: np.ndarray,
    codes: np.ndarray,
    offsets: np.ndarray,
    network: LogBilinear,
) -> tuple[np.ndarray, np.ndarray]:
    """Return contexts and target tokens as network token ids. Each text is left-padded with end tokens.

    `head_indices` gives each dictionary entry's index in the head, or -1 if it is absent.
    """
    oov_id = len(network.unigrams) - 1
    code_to_id = np.where(
        head_indices < 0, oov_id, np.minimum(head_indices, oov_id)
    ).astype(np.int32)
    token_ids = code_to_id[codes]
    contexts = np.column_stack(
        [np.roll(token_ids, lag) for lag in range(1, network.context + 1)]
    )
    for lag in range(1, network.context + 1):
        contexts[
            concat_ranges(offsets[:-1], np.minimum(np.diff(offsets), lag)), lag - 1
        ] = code_to_id[-1]
    return contexts, token_ids


def _distribute_training_batches(
    texts: DataFrame, num_partitions: int, num_steps: int, seed: int
) -> DataFrame:
    """Partition texts into batches (text, repeats, step), sorted by step within each partition.

    A heavily duplicated text is split into multiple batches so that it is spread across all partitions.
    """
    max_repeats = F.expr(f"greatest(1, {TEXT_BATCH_BYTES} div (length(text) + 1))")
    batch_starts = F.explode(F.sequence(F.lit(0), F.col("count") - 1, max_repeats))
    batches_df = texts.groupBy("text").count().withColumn("first", batch_starts)
    shuffle_key = F.xxhash64("first", "text", F.lit(seed))
    repeats = F.least(max_repeats, F.col("count") - F.col("first")).alias("repeats")
    batches_df = batches_df.select(
        "text",
        repeats,
        shuffle_key.alias("draw"),
        F.pmod(shuffle_key, F.lit(num_partitions * num_steps)).alias("step"),
    )
    return batches_df.repartitionById(
        num_partitions, (F.col("step") % num_partitions).cast("int")
    ).sortWithinPartitions("step", "draw")


def _train_round(
    train_df: DataFrame,
    num_partitions: int,
    network: LogBilinear,
    lexicon: Lexicon,
    seed: tuple,
) -> LogBilinear:
    """Train one replica per partition and average the updates.

    For each parameter row, a replica is weighted by its share of that row's squared gradients in this round.
    """
    broadcast_model = train_df.sparkSession.sparkContext.broadcast((network, lexicon))

    def train_replica(batches: Batches) -> Iterator[np.ndarray]:
        initial, vocab = broadcast_model.value
        replica = initial.copy()
        for batch in align_batches_by_key(batches, "step"):
            for step_batch in (
                batch[rows]
                for rows in iter_slices(find_run_offsets(batch["step"].to_numpy()))
            ):
                tokens, offsets = _tokenize(
                    step_batch["text"].take(
                        np.repeat(np.arange(len(step_batch)), step_batch["repeats"])
                    )
                )
                rng = np.random.default_rng([*seed, step_batch["step"][0].as_py()])
                replica.train(
                    *_build_examples(
                        vocab.find(tokens.dictionary),
                        tokens.indices.to_numpy(),
                        offsets,
                        replica,
                    ),
                    rng,
                )
        if (squared_grads := replica.squares - initial.squares).any():
            updates = np.column_stack(
                [
                    np.ones_like(squared_grads),
                    squared_grads,
                    replica.parameters - initial.parameters,
                ]
            )
            yield (squared_grads[:, None] * updates).ravel()

    num_rows, dimensions = network.parameters.shape
    weighted_sums = tree_sum_vectors(
        train_df, num_partitions, train_replica, num_rows * (dimensions + 2)
    ).reshape(num_rows, -1)
    broadcast_model.destroy()
    means = weighted_sums / np.maximum(weighted_sums[:, :1], 1e-30)
    return replace(
        network,
        parameters=network.parameters + means[:, 2:],
        squares=network.squares + means[:, 1],
    )


def _score_chunk(
    texts: pa.Array, network: LogBilinear, head: Lexicon, head_counts: np.ndarray
) -> pa.Array:
    """Return each text's sums over head tokens, its `tail` of other tokens, and its log-probability gain over unigrams.

    The network and the unigram model split the OOV probability the same way, so the gain needs no tail counts.
    """
    tokens, offsets = _tokenize(texts)
    head_indices = head.find(tokens.dictionary)
    codes = tokens.indices.to_numpy()
    contexts, token_ids = _build_examples(head_indices, codes, offsets, network)
    gains = (
        network.log_probabilities(contexts, token_ids)
        - np.log(network.unigrams)[token_ids]
    )
    counts = np.zeros(len(head_indices))
    counts[head_indices >= 0] = head_counts[head_indices[head_indices >= 0]]
    tail_positions = np.flatnonzero(head_indices[codes] < 0)
    tail_offsets = tail_positions.searchsorted(offsets)
    fields = {
        "n_tokens": np.diff(offsets),
        "n_known": np.diff(offsets - tail_offsets),
        "log_counts": np.add.reduceat(np.log1p(counts)[codes], offsets[:-1]),
        "gain": np.add.reduceat(gains, offsets[:-1]),
        "tail": pa.ListArray.from_arrays(
            tail_offsets, tokens.dictionary.take(codes[tail_positions])
        ),
    }
    return pa.record_batch(fields).to_struct_array()
