"""Toxicity classifier: logistic regression over hashed word n-grams and skip-grams, trained with FTRL-Proximal.

Each feature has its own learning rate, and L1 regularization keeps most weights at exactly zero, so the model that
is broadcast for scoring is small (McMahan et al., "Ad Click Prediction: a View from the Trenches", 2013).

A text's score is the maximum over its overlapping windows, with a small penalty for the number of windows. This keeps
a toxic passage from being diluted in a long text, and isolated words that are far apart from accumulating.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidebook.llm.arrays import (
    GOLDEN_GAMMA,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    find_run_offsets,
    iter_slices,
)
from tidebook.llm.frames import (
    Batches,
    Columns,
    bounded_sample,
    alias_passthrough_columns,
    apply_text_udf,
    ensure_min_parallelism,
    restore_passthrough_columns,
    sanitized_text,
)
from tidebook.llm.shared_state import SharedState
from tidebook.llm.texts import Words, iter_text_chunks
from tidebook.plans.staging import materialize, staging_scope

THRESHOLD = 0.3

# Word offsets for each feature type: unigrams, bigrams, trigrams, and skip-grams that skip one or two words.
NGRAM_OFFSETS = ((0,), (0, 1), (0, 1, 2), (0, 2), (0, 3))

# Word prefixes of these byte lengths are also features, so that inflected forms share weights.
STEM_BYTES = (4, 5, 6)

# ASCII whitespace and punctuation.
SEPARATORS = bytes(byte for byte in range(128) if not chr(byte).isalnum())

# Size of the hashed feature space. Half of it is reserved for single-word features, which are the most informative.
FEATURE_HASH_BITS = 21
NUM_FEATURES = 2**FEATURE_HASH_BITS
_BIAS_INDEX = NUM_FEATURES

# Windows hold at most WINDOW_WORDS words and overlap by half. Log odds are reduced by LENGTH_PENALTY * log(windows).
WINDOW_WORDS = 256
LENGTH_PENALTY = 0.25

# Pseudo-count for additive smoothing of each feature's per-class counts.
SMOOTHING = 8

EXAMPLES_PER_TASK = 4096
TRAINING_CHUNK_BYTES = 2**18

_WORD_BITS = 20


@dataclass(frozen=True)
class Windows:
    """Hashed features for a batch of texts, sorted by window. Text t has the windows `offsets[t]:offsets[t + 1]`.

    Within a window, features are deduplicated by feature index and first word. Repeating a word or a line has no
    effect, but distinct words that share a stem are each counted.
    """

    windows: np.ndarray
    coordinates: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, feature_mask: np.ndarray | None = None) -> "Windows":
        words = Words.of(pc.utf8_lower(texts), SEPARATORS)
        text_indices = words.owners
        hashes = words.hashes()
        num_half_windows = np.maximum(2, -(-2 * words.counts // WINDOW_WORDS))
        offsets = lengths_to_offsets(num_half_windows - 1)
        half_window_ids = (
            offsets[text_indices]
            + concat_ranges(0, words.counts)
            * num_half_windows[text_indices]
            // words.counts[text_indices]
        )
        in_first_half = half_window_ids < offsets[text_indices + 1]
        in_second_half = half_window_ids > offsets[text_indices]
        # Each key packs the window id, the feature index and a truncated hash of the first word.
        window_stride = NUM_FEATURES << _WORD_BITS
        keys = []
        word_keys = half_window_ids * window_stride + (
            hashes >> (64 - _WORD_BITS)
        ).view(np.int64)
        for in_bounds, feature_indices in _hash_features(words, text_indices, hashes):
            is_included = (
                in_bounds
                if feature_mask is None
                else in_bounds & feature_mask[feature_indices]
            )
            starts = slice(len(in_bounds))
            feature_keys = word_keys[starts] + (feature_indices << _WORD_BITS)
            keys += [
                feature_keys[is_included & in_first_half[starts]],
                feature_keys[is_included & in_second_half[starts]] - window_stride,
            ]
        keys = np.sort(np.concatenate(keys))
        deduplicated = keys[find_run_offsets(keys)[:-1]] >> _WORD_BITS
        return cls(
            deduplicated >> FEATURE_HASH_BITS,
            deduplicated & (NUM_FEATURES - 1),
            offsets,
        )

    def by_text(self) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
        """Yield (zero-based window id of each feature, feature indices, number of windows) for each text."""
        text_slices = iter_slices(self.windows.searchsorted(self.offsets))
        for text_slice, first_window, num_windows in zip(
            text_slices, self.offsets, np.diff(self.offsets)
        ):
            yield self.windows[text_slice] - first_window, self.coordinates[
                text_slice
            ], num_windows


@dataclass(frozen=True)
class ToxicityModel:
    """Sparse model: the indices and values of the nonzero weights, and the bias.

    The bias is the log odds of a short text that contains no weighted features.
    """

    coordinates: np.ndarray
    weights: np.ndarray
    bias: float

    @cached_property
    def _has_weight(self) -> np.ndarray:
        return np.bincount(self.coordinates, minlength=NUM_FEATURES) > 0

    def scores(self, texts: pa.Array) -> pa.Array:
        features = Windows.of(texts, self._has_weight)
        weights = self.weights[self.coordinates.searchsorted(features.coordinates)]
        max_window_scores = np.maximum.reduceat(
            np.bincount(features.windows, weights, features.offsets[-1]),
            features.offsets[:-1],
        )
        return pa.array(
            _sigmoid(
                self.bias
                + max_window_scores
                - LENGTH_PENALTY * np.log(np.diff(features.offsets))
            )
        )


@dataclass(frozen=True)
class Ftrl:
    """FTRL-Proximal optimizer. Keeps two accumulators per feature: adjusted gradients `z` and squared gradients `n`."""

    alpha: float = 1.0
    beta: float = 1.0
    l1: float = 1.0
    l2: float = 0.01

    def inverse_rates(self, n: np.ndarray) -> np.ndarray:
        return (self.beta + np.sqrt(n)) / self.alpha + self.l2

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return (z.clip(-self.l1, self.l1) - z) / self.inverse_rates(n)

    def update(
        self,
        z: np.ndarray,
        n: np.ndarray,
        indices: np.ndarray,
        weights: np.ndarray,
        gradient: np.ndarray,
    ):
        """Update `z` and `n` in place at `indices`, given one example's gradient and the current weights there."""
        old_n = n[indices]
        n[indices] = new_n = old_n + gradient**2
        z[indices] += (
            gradient - (np.sqrt(new_n) - np.sqrt(old_n)) / self.alpha * weights
        )


@dataclass(frozen=True)
class _Trainer:
    """Per-epoch training logic. The state's rows are the clean example counts, toxic example counts, `z` and `n`."""

    ftrl: Ftrl
    prior: float

    @property
    def log_odds(self) -> float:
        return float(np.log(self.prior / (1 - self.prior)))

    def values(self, clean: np.ndarray, toxic: np.ndarray) -> np.ndarray:
        """Return each feature's value when present: half the absolute value of its smoothed log-count ratio.

        This scales common words to almost zero (Wang and Manning, "Baselines and Bigrams", 2012).
        """
        return (
            np.abs(
                np.log(
                    (toxic / self.prior + SMOOTHING)
                    / (clean / (1 - self.prior) + SMOOTHING)
                )
            )
            / 2
        )

    def learn(self, state: np.ndarray, batches: Batches) -> np.ndarray:
        """Train on one task's examples and return its summed squared gradients and its weighted estimates for `merge`.

        Feature counts are leave-one-out, so an example cannot be fitted through features that are unique to it. Its
        error is distributed over its windows by a softmax of their scores.
        """
        (clean, toxic), (z, n) = state[:2], state[2:].copy()
        for label, (
            window_ids,
            feature_indices,
            num_windows,
        ) in _iter_labelled_examples(batches):
            unique_indices, inverse = np.unique(
                np.append(feature_indices, _BIAS_INDEX), return_inverse=True
            )
            values = self.values(
                clean.take(unique_indices[:-1]) - (1 - label),
                toxic.take(unique_indices[:-1]) - label,
            )
            values = np.append(values, np.float32(1))
            weights = self.ftrl.weights(z[unique_indices], n[unique_indices])
            scores = np.bincount(
                window_ids, (weights * values)[inverse[:-1]], num_windows
            )
            exp_scores = np.exp(scores - scores.max())
            error = (
                _sigmoid(
                    self.log_odds
                    + weights[-1]
                    + scores.max()
                    - LENGTH_PENALTY * np.log(num_windows)
                )
                - label
            )
            error_shares = np.bincount(
                inverse, np.append(exp_scores[window_ids] / exp_scores.sum(), 1)
            )
            self.ftrl.update(
                z,
                n,
                unique_indices,
                weights,
                (error * error_shares).astype(np.float32) * values,
            )
        delta_n = n - state[3]
        return np.stack([delta_n, delta_n * z / self.ftrl.inverse_rates(n)])

    def merge(self, state: np.ndarray, updates: np.ndarray) -> np.ndarray:
        """Sum the tasks' squared gradients and average their estimates, weighted by each task's share of that sum.

        A feature seen by only one task therefore keeps the weight that task learned.
        """
        (clean, toxic, z, n), (delta_n, weighted_sum) = state, updates
        weighted_mean = np.divide(
            weighted_sum,
            delta_n,
            out=z / self.ftrl.inverse_rates(n),
            where=delta_n > 1e-30,
        )
        return np.stack(
            [
                clean,
                toxic,
                weighted_mean * self.ftrl.inverse_rates(n + delta_n),
                n + delta_n,
            ]
        )

    def nonzero_weights(
        self, feature_indices: np.ndarray, state: np.ndarray
    ) -> Columns:
        weights = self.ftrl.weights(*state[2:]) * np.where(
            feature_indices == _BIAS_INDEX, 1, self.values(*state[:2])
        )
        return feature_indices[weights != 0], weights[weights != 0].astype(float)


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 40_000,
    epochs: int = 3,
    ftrl: Ftrl = Ftrl(),
) -> ToxicityModel:
    """Train on the documents that `labels` (doc_id, toxic) marks as 1 or 0. Features come from the text only.

    At most `max_examples` labelled documents are sampled by id hash, and all their features are used. Null labels and
    ids are ignored. Identical texts are deduplicated into one example, which is toxic if any of their labels is. With
    no toxic examples, the model scores every text as 0.
    """
    with staging_scope():
        examples = materialize(
            _select_training_examples(documents, labels, max_examples)
        )
        num_toxic, num_examples = examples.select(
            F.count_if(F.col("label") == 1), F.count("*")
        ).first()
        if not num_toxic:
            return ToxicityModel(np.zeros(0, np.int64), np.zeros(0), -np.inf)
        num_tasks = -(-num_examples // EXAMPLES_PER_TASK)
        trainer = _Trainer(ftrl, (num_toxic + 0.5) / (num_examples + 1))
        state = SharedState.zeros(documents.sparkSession, 4, _BIAS_INDEX + 1)
        for seed, pass_fns in enumerate(
            [
                (_count_document_frequencies, np.add),
                *[(trainer.learn, trainer.merge)] * epochs,
            ]
        ):
            state = state.after_pass(
                examples.withColumn("draw", F.xxhash64(F.lit(seed), "text")),
                num_tasks,
                *pass_fns,
            )
        weight_table = state.fetch(
            trainer.nonzero_weights, "coordinate long, weight double"
        ).sort_by("coordinate")
    feature_indices, weights = (column.to_numpy() for column in weight_table.columns)
    is_feature = feature_indices != _BIAS_INDEX
    return ToxicityModel(
        feature_indices[is_feature],
        weights[is_feature],
        trainer.log_odds + weights[~is_feature].sum(),
    )


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Add a toxicity `score` from 0 to 1, and `predicted`: 1 if the score is at least `threshold`, else 0.

    Empty and null texts are scored from the model's bias alone. Long texts are windowed in full, not truncated.
    Ids are not read. Existing `score` and `predicted` columns are overwritten, all others pass through, and empty
    input returns no rows.
    """
    scored = ensure_min_parallelism(
        alias_passthrough_columns(documents, "text")
    ).withColumn("score", _score_column(documents, model))
    return restore_passthrough_columns(
        scored,
        documents.columns,
        score=F.col("score"),
        predicted=(F.col("score") >= threshold).cast("int"),
    )


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows that score below `threshold`, unchanged."""
    return ensure_min_parallelism(documents).filter(
        _score_column(documents, model) < threshold
    )


def _score_column(documents: DataFrame, model: ToxicityModel) -> Column:
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)
    return apply_text_udf(
        documents.sparkSession,
        lambda texts: broadcast_model.value.scores(texts),
        "double",
        sanitized_text(),
    )


def _sigmoid(log_odds: np.ndarray | float) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _hash_features(
    words: Words, text_indices: np.ndarray, hashes: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (in-bounds mask, feature indices) for each feature type, with one entry per possible starting word.

    A feature is in bounds if it starts and ends in the same text.
    """

    def to_feature_indices(
        feature_hashes: np.ndarray, hash_space_half: int
    ) -> np.ndarray:
        return (mix64(feature_hashes) >> (65 - FEATURE_HASH_BITS)).view(
            np.int64
        ) + hash_space_half * NUM_FEATURES // 2

    for length in STEM_BYTES:
        yield np.ones(len(hashes), bool), to_feature_indices(
            words.hashes(length) - np.uint64(length), 0
        )
    for ngram_type, offsets in enumerate(NGRAM_OFFSETS):
        num_ngrams = max(len(hashes) - offsets[-1], 0)
        ngram_hashes = np.full(num_ngrams, ngram_type, np.uint64)
        for offset in offsets:
            ngram_hashes = (
                ngram_hashes * GOLDEN_GAMMA + hashes[offset : offset + num_ngrams]
            )
        yield text_indices[:num_ngrams] == text_indices[
            offsets[-1] :
        ], to_feature_indices(ngram_hashes, len(offsets) > 1)


def _select_training_examples(
    documents: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample labelled documents and return (text, label) rows, deduplicated by text."""
    valid_labels = labels.select(
        "doc_id", F.col("toxic").cast("int").alias("label")
    ).filter(F.col("label").isin(0, 1))
    valid_labels = valid_labels.groupBy("doc_id").agg(F.max("label").alias("label"))
    matched_labels = materialize(
        valid_labels.join(documents.select("doc_id"), "doc_id", "left_semi")
    )
    sample = F.broadcast(bounded_sample(matched_labels, "doc_id", max_examples))
    labelled_texts = (
        documents.select("doc_id", "text")
        .join(sample, "doc_id")
        .select(sanitized_text(), "label")
    )
    return labelled_texts.groupBy("text").agg(F.max("label").alias("label"))


def _iter_labelled_examples(batches: Batches) -> Iterator[tuple[int, tuple]]:
    """Yield each example's label and its features from `Windows.by_text`."""
    for batch in iter_text_chunks(batches, TRAINING_CHUNK_BYTES):
        yield from zip(batch["label"].to_pylist(), Windows.of(batch["text"]).by_text())


def _count_document_frequencies(state: np.ndarray, batches: Batches) -> np.ndarray:
    counts = np.zeros(state.shape, state.dtype)
    for label, (_, feature_indices, _) in _iter_labelled_examples(batches):
        counts[label][feature_indices] += 1
    return counts
