"""Batched single-precision softmax, computed in blocks that fit in the CPU cache."""

import math

import numpy as np

SCORES_PER_BLOCK = 2**15

# Logits up to this magnitude can be exponentiated and summed without overflow or underflow.
MAX_SCORE = 70


def log_softmax(
    output_vectors: np.ndarray, predictions: np.ndarray, targets: np.ndarray
) -> np.ndarray:
    """Return each prediction's log-probability for its target, using inner products with `output_vectors` as logits.

    Each prediction vector must start with a 1 (the bias term). The maximum logit is subtracted for numerical
    stability only when the vector norms allow extreme values.
    """
    logit_bound = np.abs(output_vectors[:, 0]).max() + _max_norm(
        output_vectors[:, 1:]
    ) * _max_norm(predictions)
    (target_logits, exp_sums), ones = np.empty((2, len(predictions))), np.ones(
        len(output_vectors), output_vectors.dtype
    )
    block_size = max(SCORES_PER_BLOCK // len(output_vectors), 1)
    for block in (
        slice(start, start + block_size)
        for start in range(0, len(predictions), block_size)
    ):
        logits = output_vectors @ predictions[block].T
        if logit_bound > MAX_SCORE:
            logits -= logits.max(axis=0)
        target_logits[block] = logits[targets[block], np.arange(logits.shape[1])]
        exp_sums[block] = ones @ np.exp(logits, out=logits)
    return target_logits - np.log(exp_sums)


def _max_norm(vectors: np.ndarray) -> float:
    return math.sqrt(np.einsum("rd,rd->r", vectors, vectors).max(initial=0))
