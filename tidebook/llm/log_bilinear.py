"""A log-bilinear language model (Mnih and Hinton, 2007), trained by noise-contrastive estimation (NCE).

The embeddings of the preceding tokens are multiplied by position-specific matrices and summed into a predicted vector.
A token's score is the dot product of that vector and the token's output embedding. Tokens are grouped into classes by
frequency, and the model predicts the class and then the token within it, so exact probabilities need two small
softmaxes instead of one over the whole vocabulary (Baltescu and Blunsom, 2015). Scores are added to the unigram
log-probabilities, so an untrained model equals the unigram model, which is also the noise distribution.
"""

from dataclasses import dataclass, replace
from functools import cached_property

import numpy as np

from tidebook.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    find_run_offsets,
    iter_slices,
)
from tidebook.llm.softmax import log_softmax

# Same-class tokens are trained in groups that share noise samples. Each gradient step processes several groups.
TOKENS_PER_GROUP = 32
NOISE_SAMPLES = 8
GROUPS_PER_STEP = 32

LEARNING_RATE = 0.3
SCORING_BATCH_SIZE = 2048


@dataclass(frozen=True)
class LogBilinear:
    """A model over token ids 0 to V - 1, which should be assigned in descending order of frequency.

    `parameters` stacks the V context embeddings, the V output embeddings, the class embeddings and the position
    matrices. The first component of every predicted vector is fixed at 1, so the first component of a token or class
    output embedding acts as its bias. `squares` holds AdaGrad's sum of squared gradients for each row.
    """

    unigrams: np.ndarray
    class_offsets: np.ndarray
    context: int
    parameters: np.ndarray
    squares: np.ndarray

    @classmethod
    def untrained(
        cls, unigrams: np.ndarray, context: int, dimensions: int
    ) -> "LogBilinear":
        vocab_size = len(unigrams)
        weights = np.sqrt(unigrams)
        class_offsets = find_run_offsets(
            (
                (np.cumsum(weights) - weights) / weights.sum() * np.sqrt(vocab_size) / 2
            ).astype(int)
        )
        parameters = np.concatenate(
            [
                np.random.default_rng(0).normal(0, 0.1, (vocab_size, dimensions)),
                np.zeros((vocab_size + len(class_offsets) - 1, dimensions)),
                np.tile(np.eye(dimensions), (context, 1)) / np.sqrt(context),
            ],
            dtype=np.float32,
        )
        return cls(
            unigrams,
            class_offsets,
            context,
            parameters,
            np.ones(len(parameters), np.float32),
        )

    def copy(self) -> "LogBilinear":
        """Return a copy that can be trained independently.

        The view resets the dtype, because `np.add.at` is about 20 times slower on arrays whose dtype was unpickled.
        """
        parameters, squares = (
            values.copy().view(np.float32) for values in (self.parameters, self.squares)
        )
        return replace(self, parameters=parameters, squares=squares)

    @cached_property
    def _classes(self) -> np.ndarray:
        return np.repeat(
            np.arange(len(self.class_offsets) - 1, dtype=np.int16),
            np.diff(self.class_offsets),
        )

    @cached_property
    def _cumulative(self) -> np.ndarray:
        return np.append(0, np.cumsum(self.unigrams))

    @property
    def _positions(self) -> slice:
        return slice(-self.context * self.parameters.shape[1], None)

    def log_probabilities(self, contexts: np.ndarray, tokens: np.ndarray) -> np.ndarray:
        """Return the natural log-probability of each token given its context, normalized over the vocabulary."""
        vocab_size = len(self.unigrams)
        num_classes = len(self.class_offsets) - 1
        outputs = self.parameters[vocab_size : 2 * vocab_size + num_classes].copy()
        outputs[:, 0] += np.log(
            np.append(
                self.unigrams, np.add.reduceat(self.unigrams, self.class_offsets[:-1])
            )
        )

        log_probs = np.empty(len(tokens))
        order = np.argsort(self._classes[tokens], kind="stable")
        for batch_slice in iter_slices(
            find_run_offsets(
                self._classes[tokens[order]],
                np.arange(len(order)) // SCORING_BATCH_SIZE,
            )
        ):
            rows = order[batch_slice]
            predicted = self._predict(contexts.take(rows, axis=0))[1]
            class_id = self._classes[tokens[rows[0]]]
            start, end = self.class_offsets[class_id : class_id + 2]
            class_log_probs = log_softmax(
                outputs[vocab_size:], predicted, np.full(len(rows), class_id, np.int64)
            )
            log_probs[rows] = class_log_probs + log_softmax(
                outputs[start:end], predicted, tokens[rows] - start
            )
        return log_probs

    def train(
        self, contexts: np.ndarray, tokens: np.ndarray, rng: np.random.Generator
    ) -> None:
        """Make one pass over the examples in random order, updating the parameters in place."""
        order = rng.permutation(len(tokens))
        order = order[np.argsort(self._classes[tokens[order]], kind="stable")]
        class_counts = np.bincount(self._classes[tokens])
        padded_offsets = (
            lengths_to_offsets(-(-class_counts // TOKENS_PER_GROUP)) * TOKENS_PER_GROUP
        )
        padded_indices = np.full(padded_offsets[-1], -1)
        padded_indices[concat_ranges(padded_offsets[:-1], class_counts)] = order
        groups = rng.permutation(padded_indices.reshape(-1, TOKENS_PER_GROUP))
        examples = (
            contexts.take(groups, axis=0),
            tokens[groups],
            self._rivals(tokens[groups[:, 0]], rng),
            groups < 0,
        )
        for start in range(0, len(groups), GROUPS_PER_STEP):
            self._step(*(array[start : start + GROUPS_PER_STEP] for array in examples))

    def _predict(self, contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        inputs = self.parameters.take(contexts, axis=0).reshape(len(contexts), -1)
        predicted = inputs @ self.parameters[self._positions]
        predicted[:, 0] = 1
        return inputs, predicted

    def _noise(
        self, starts: np.ndarray, ends: np.ndarray, rng: np.random.Generator
    ) -> np.ndarray:
        """Sample noise tokens from each token id range according to their unigram probabilities."""
        low = self._cumulative[starts, None]
        high = self._cumulative[ends, None]
        samples = self._cumulative.searchsorted(
            low + (high - low) * rng.random((len(starts), NOISE_SAMPLES)), "right"
        )
        return np.minimum(samples, ends[:, None]) - 1

    def _rivals(self, tokens: np.ndarray, rng: np.random.Generator) -> np.ndarray:
        """Return the parameter rows that each token's group is scored against: true class, noise classes, noise tokens."""
        vocab_size = len(self.unigrams)
        class_ids = self._classes[tokens].astype(np.int64)
        class_starts = self._cumulative[self.class_offsets[:-1]]
        noise_classes = (
            class_starts.searchsorted(
                rng.random((len(class_ids), NOISE_SAMPLES)), "right"
            )
            - 1
        )
        noise_tokens = self._noise(
            self.class_offsets[class_ids], self.class_offsets[class_ids + 1], rng
        )
        return np.column_stack(
            [
                2 * vocab_size + class_ids,
                2 * vocab_size + noise_classes,
                vocab_size + noise_tokens,
            ]
        )

    def _step(
        self,
        contexts: np.ndarray,
        tokens: np.ndarray,
        shared_rows: np.ndarray,
        is_padding: np.ndarray,
    ) -> None:
        """Run one NCE gradient step on groups of same-class tokens, discriminating the true class and token from noise."""
        vocab_size = len(self.unigrams)
        inputs, predicted = self._predict(contexts.reshape(tokens.size, -1))
        predicted = predicted.reshape(*tokens.shape, -1)
        shared_vectors = self.parameters.take(shared_rows, axis=0)
        target_vectors = self.parameters.take(vocab_size + tokens, axis=0)
        shared_errors = _nce_probability_inplace(
            predicted @ shared_vectors.transpose(0, 2, 1)
        )
        shared_errors[:, :, 0] -= 1
        target_errors = (
            _nce_probability_inplace(
                np.einsum("gtd,gtd->gt", predicted, target_vectors)
            )
            - 1
        )[:, :, None]
        shared_errors[is_padding] = target_errors[is_padding] = 0

        predicted_grads = (
            shared_errors @ shared_vectors + target_errors * target_vectors
        ).reshape(len(inputs), -1)
        predicted_grads[:, 0] = 0
        self._descend(shared_rows, shared_errors.transpose(0, 2, 1) @ predicted)
        self._descend(vocab_size + tokens, target_errors * predicted)
        self._descend(contexts, predicted_grads @ self.parameters[self._positions].T)
        position_grads = inputs.T @ predicted_grads
        self.squares[self._positions] += np.einsum(
            "rd,rd->r", position_grads, position_grads
        )
        self.parameters[self._positions] -= position_grads * (
            LEARNING_RATE / np.sqrt(self.squares[self._positions, None])
        )

    def _descend(self, rows: np.ndarray, gradients: np.ndarray) -> None:
        """Apply a sparse AdaGrad update to the given parameter rows, which may contain duplicates."""
        rows = rows.ravel().astype(np.int64)
        dimensions = self.parameters.shape[1]
        gradients = gradients.reshape(-1, dimensions)
        np.add.at(self.squares, rows, np.einsum("rd,rd->r", gradients, gradients))
        gradients *= (-LEARNING_RATE / np.sqrt(self.squares.take(rows)))[:, None]
        # A scatter-add costs the same for complex64 as for float32, so update two components at a time when possible.
        view_dtype = np.float32 if dimensions % 2 else np.complex64
        for column, updates in zip(
            self.parameters.view(view_dtype).T, gradients.view(view_dtype).T
        ):
            np.add.at(column, rows, updates)


def _nce_probability_inplace(scores: np.ndarray) -> np.ndarray:
    """Overwrite each score with the probability that its sample comes from the data rather than the noise distribution."""
    odds = np.exp(np.minimum(scores, 30, out=scores), out=scores)
    odds /= odds + NOISE_SAMPLES
    return odds
