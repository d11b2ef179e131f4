"""Tests for the FTRL toxicity classifier: held-out accuracy, sparsity and edge cases."""

import math
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    assert_preserves_conflicting_columns,
    documents,
    create_df,
    random_text,
    with_conflicting_columns,
)
from tidebook.llm import toxicity
from tidebook.llm.queries import is_held_out, read_table, toxicity_scores
from tidebook.llm.toxicity import (
    Ftrl,
    ToxicityModel,
    Windows,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)

LABEL_SCHEMA = "doc_id long, toxic int"


def make_synthetic_text(rng: random.Random, is_toxic: bool) -> str:
    """Generate text with the made-up words "zork" and "blat". It is toxic only if exactly one word separates them."""
    gap = random_text(rng, 1 if is_toxic else 9, 300)
    return f"{random_text(rng, 30, 300)} Zork {gap}, blat! {random_text(rng, 30, 300)}"


@pytest.mark.parametrize("examples_per_task", [10_000, 150])
def test_learns_skip_gram_with_sparse_weights_on_one_or_many_tasks(
    spark, monkeypatch, examples_per_task
):
    monkeypatch.setattr(toxicity, "EXAMPLES_PER_TASK", examples_per_task)
    rng = random.Random(8)
    texts = [make_synthetic_text(rng, i % 8 == 0) for i in range(1000)]
    labels = [(i, int(i % 8 == 0)) for i in range(800)] + [
        (None, 1),
        (801, None),
        (5000, 1),
        (0, 1),
    ]
    model = fit_toxicity(
        documents(spark, texts), create_df(spark, LABEL_SCHEMA, labels)
    )
    assert len(model.weights) < 300

    test_df = documents(
        spark, [*texts[800:], *EDGE_CASE_TEXTS, "calm " * 300_000 + texts[0]]
    )
    scores_df = score_toxicity(with_conflicting_columns(test_df), model)
    assert sorted(
        row.doc_id for row in scores_df.filter("predicted = 1").collect()
    ) == [*range(0, 200, 8), 210]
    assert (
        scores_df.filter("score BETWEEN 0 AND 1").count() == 211
        and drop_toxic(test_df, model).count() == 185
    )
    assert_preserves_conflicting_columns(scores_df, "score")


@pytest.mark.parametrize(
    ("labels", "rejected"), [([], 0), ([(1, 0)], 0), ([(1, 1)], 3)]
)
def test_single_class_or_empty_labels_give_constant_prediction(spark, labels, rejected):
    docs_df = create_df(spark, DOCUMENT_SCHEMA, [(1, "a"), (1, "a"), (None, None)])
    model = fit_toxicity(docs_df, create_df(spark, LABEL_SCHEMA, labels))
    assert score_toxicity(docs_df, model).select(
        F.sum("predicted"), F.count("score")
    ).first() == (rejected, 3)
    assert score_toxicity(documents(spark, []), model).count() == 0


def test_held_out_precision_and_recall_meet_thresholds(spark, large_data_dir):
    scores_df = toxicity_scores(spark, large_data_dir).filter("held_out")
    labeled_df = scores_df.join(read_table(spark, large_data_dir, "labels"), "doc_id")
    true_positives, num_flagged, num_toxic = labeled_df.selectExpr(
        "sum(predicted * toxic)", "sum(predicted)", "sum(toxic)"
    ).first()
    assert true_positives / num_flagged > 0.9 and true_positives / num_toxic > 0.88


def test_detects_toxic_passages_in_long_texts_with_few_false_positives(
    spark, large_data_dir
):
    docs_df, labels_df = (
        read_table(spark, large_data_dir, name) for name in ("documents", "labels")
    )
    model = fit_toxicity(docs_df, labels_df.filter(~is_held_out(4)))
    rng = random.Random(6)
    held_out = sorted(
        docs_df.join(labels_df, "doc_id")
        .filter(is_held_out(4))
        .select("toxic", "text")
        .collect()
    )
    clean, toxic = (
        [text.split() for row_label, text in held_out if row_label == label]
        for label in (0, 1)
    )

    def compute_rejection_rate(passages: list[list[str]], length: int) -> float:
        texts = []
        for passage in passages:
            words = [word for text in rng.sample(clean, 200) for word in text][:length]
            position = rng.randrange(length)
            texts.append(" ".join(words[:position] + passage + words[position:]))
        return np.mean(
            [
                model.scores(pa.array([text]))[0].as_py() >= toxicity.THRESHOLD
                for text in texts
            ]
        )

    for length in (4000, 30_000):
        assert (
            compute_rejection_rate(toxic, length) >= 0.9
            and compute_rejection_rate([[]] * 60, length) <= 0.05
        )


def test_ftrl_updates_match_reference_implementation():
    rng = random.Random(1)
    ftrl = Ftrl(alpha=0.5, beta=1, l1=0.7, l2=0.1)
    (z, n), reference_z, reference_n = (
        np.zeros((2, 30)),
        defaultdict(float),
        defaultdict(float),
    )

    def reference_weight(i: int) -> float:
        if abs(reference_z[i]) <= ftrl.l1:
            return 0
        inverse_rate = (ftrl.beta + reference_n[i] ** 0.5) / ftrl.alpha + ftrl.l2
        return -(reference_z[i] - math.copysign(ftrl.l1, reference_z[i])) / inverse_rate

    for _ in range(200):
        indices = rng.sample(range(30), 4)
        label = int(0 in indices)
        weights = ftrl.weights(z[indices], n[indices])
        ftrl.update(
            z,
            n,
            np.array(indices),
            weights,
            np.full(4, 1 / (1 + math.exp(-weights.sum())) - label),
        )
        gradient = 1 / (1 + math.exp(-sum(map(reference_weight, indices)))) - label
        for i in indices:
            sigma = (
                (reference_n[i] + gradient**2) ** 0.5 - reference_n[i] ** 0.5
            ) / ftrl.alpha
            reference_z[i] += gradient - sigma * reference_weight(i)
            reference_n[i] += gradient**2
    assert ftrl.weights(z, n) == pytest.approx([reference_weight(i) for i in range(30)])
    assert ftrl.weights(z, n).argmax() == 0


def test_scores_match_brute_force_max_over_windows():
    rng = random.Random(2)
    weights = {f"w{n}": (n - 12) / 10 for n in range(25)}
    features = sorted(
        (Windows.of(pa.array([word])).coordinates[0], weight)
        for word, weight in weights.items()
    )
    model = ToxicityModel(*map(np.array, zip(*features)), bias=-2.0)
    texts = [
        random_text(rng, length, 400) for length in (0, 1, 255, 256, 257, 1000, 5000)
    ]
    expected = []
    for words in map(str.split, texts):
        num_segments = max(2, math.ceil(len(words) / 128))
        segmented_words = [
            (position * num_segments // len(words), word)
            for position, word in enumerate(words)
        ]
        windows = [
            {word for segment, word in segmented_words if segment in (start, start + 1)}
            for start in range(num_segments - 1)
        ]
        max_score = max(
            sum(weights.get(word, 0) for word in window) for window in windows
        )
        expected.append(
            1 / (1 + math.exp(2 - max_score) * len(windows) ** toxicity.LENGTH_PENALTY)
        )
    assert model.scores(pa.array(texts)).to_pylist() == pytest.approx(expected)
