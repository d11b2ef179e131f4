"""Tests for the log-bilinear language model: exact counts, normalised probabilities and training quality."""

import math
import random
import zlib

import numpy as np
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
from tests.support import (
    LARGE_INPUT_CONF,
    arrow_table,
    assert_rows_equal,
    run_duckdb_query,
    collect_sorted_rows,
    settings,
)
from tidebook.definitions import load_definition_sql
from tidebook.llm.frames import top_n_by_count
from tidebook.llm.language_model import fit_language_model, score_texts
from tidebook.llm.log_bilinear import LogBilinear
from tidebook.llm.queries import language_model_scores
from tidebook.llm.softmax import log_softmax


@pytest.mark.parametrize("scale", [0, 0.3, 1, 30])
@pytest.mark.parametrize("size", [1, 90, 700])
def test_log_softmax_matches_float64_for_moderate_and_extreme_logits(scale, size):
    rng = np.random.default_rng(size)
    output_embeddings, predicted = (
        rng.normal(0, scale, (num_rows, 16)).astype(np.float32)
        for num_rows in (size, 500)
    )
    predicted[:, 0], targets = 1, rng.integers(size, size=500)
    logits = predicted.astype(float) @ output_embeddings.T
    expected = logits[np.arange(500), targets] - np.logaddexp.reduce(logits, axis=1)
    # Allow for float32 rounding in each of a logit's 16 products and in each term of the sum.
    tolerance = 2**-24 * (16 * max(np.abs(logits).max(), 1) + size)
    assert log_softmax(output_embeddings, predicted, targets) == pytest.approx(
        expected, abs=tolerance
    )


def test_network_learns_with_odd_embedding_dimension():
    rng = np.random.default_rng(2)
    network = LogBilinear.untrained(np.full(20, 1 / 20), context=1, dimensions=9)
    contexts = rng.integers(20, size=(60_001, 1))
    network.train(contexts, 19 - contexts[:, 0], rng)
    assert network.log_probabilities(
        contexts[:200], 19 - contexts[:200, 0]
    ).mean() > math.log(0.5)


def test_network_learns_token_order_and_stays_normalised():
    rng, vocab_size = np.random.default_rng(1), 100
    network = LogBilinear.untrained(
        np.full(vocab_size, 1 / vocab_size), context=2, dimensions=16
    )
    contexts = rng.integers(vocab_size, size=(200_000, 2))
    tokens = (contexts[:, 0] * 7 + 3) % vocab_size
    assert network.log_probabilities(contexts[:9], tokens[:9]) == pytest.approx(
        math.log(1 / vocab_size), abs=1e-5
    )

    network.train(contexts[1000:], tokens[1000:], rng)
    assert network.log_probabilities(contexts[:1000], tokens[:1000]).mean() > math.log(
        0.3
    )
    for context in contexts[:5]:
        assert np.exp(
            network.log_probabilities(
                np.tile(context, (vocab_size, 1)), np.arange(vocab_size)
            )
        ).sum() == pytest.approx(1)


def test_scores_match_per_token_reference_softmax(spark):
    rng = random.Random(4)
    train_texts = [
        random_text(rng, 20, 12) + " " + random_text(rng, 3, 90) for _ in range(200)
    ]
    model = fit_language_model(documents(spark, train_texts), vocabulary=20)
    texts = [*train_texts[:5], "W1 unseen w2", ""]
    network = model.network
    counts = {bytes(token).decode(): count for token, count in model.counts.collect()}
    token_to_id = {
        token.decode(): token_id
        for token_id, token in enumerate(model.head.values[:20].to_pylist())
    }
    input_embeddings, output_embeddings, class_vectors, position_weights = np.split(
        network.parameters.astype(float), [21, 42, -3 * 16]
    )
    classes = np.repeat(np.arange(len(class_vectors)), np.diff(network.class_offsets))
    oov_total = 1 + sum(
        count + 1 for token, count in counts.items() if token not in token_to_id
    )

    def compute_probability(context: list[str], token: str) -> float:
        predicted = (
            np.concatenate(
                [
                    input_embeddings[token_to_id.get(word, 20)]
                    for word in context[:-4:-1]
                ]
            )
            @ position_weights
        )
        predicted[0], token_id = 1, token_to_id.get(token, 20)
        class_weights = np.bincount(classes, network.unigrams) * np.exp(
            class_vectors @ predicted
        )
        token_weights = (
            network.unigrams
            * np.exp(output_embeddings @ predicted)
            * (classes == classes[token_id])
        )
        oov_share = (
            1 if token in token_to_id else (counts.get(token, 0) + 1) / oov_total
        )
        return (
            class_weights[classes[token_id]]
            / class_weights.sum()
            * token_weights[token_id]
            / token_weights.sum()
            * oov_share
        )

    padded_texts = (["", "", "", *text.lower().split(), ""] for text in texts)
    expected = [
        sum(
            math.log10(compute_probability(tokens[:i], tokens[i]))
            for i in range(3, len(tokens))
        )
        for tokens in padded_texts
    ]
    scores = collect_sorted_rows(score_texts(documents(spark, texts), model))
    assert [row[-1] for row in scores] == pytest.approx(expected, rel=1e-4)


def test_averaged_model_beats_unigrams_and_is_independent_of_row_order_and_partitioning(
    spark,
):
    rng = random.Random(5)
    texts = [
        " ".join(f"a{word} b{word}" for word in rng.choices(range(40), k=30))
        for _ in range(3000)
    ]
    train_texts = texts[100:] + texts[-1:] * 1000
    held_out_df = documents(spark, texts[:100])
    model = fit_language_model(documents(spark, train_texts), copy_tokens=15_000)
    with settings(
        spark,
        {
            "spark.sql.execution.arrow.maxRecordsPerBatch": "37",
            "spark.sql.shuffle.partitions": "3",
        },
    ):
        refit_model = fit_language_model(
            documents(spark, train_texts[::-1]).repartition(5), copy_tokens=15_000
        )
    assert model.total * 0.75 > 10 * 15_000 and np.array_equal(
        model.network.parameters, refit_model.network.parameters
    )
    score, base_score = (
        score_texts(held_out_df, model)
        .select(F.sum("score"), F.sum("base_score"))
        .first()
    )
    assert score > 0.8 * base_score


def test_vocabulary_cutoff_breaks_ties_by_smallest_token(spark):
    counts_df = spark.range(103).selectExpr(
        "id", "CASE id WHEN 101 THEN 9 WHEN 102 THEN 1 ELSE 5 END AS count"
    )
    assert collect_sorted_rows(
        top_n_by_count(counts_df, "count", 101).select("id")
    ) == [(i,) for i in (*range(100), 101)]


def test_counts_and_unigram_scores_match_sql_definition(spark, lake):
    rng = random.Random(2)
    texts = [
        *EDGE_CASE_TEXTS * 4,
        *(random_text(rng, 60, 900) for _ in range(80)),
        random_text(rng, 300_000),
    ]
    lake.land(
        "documents",
        arrow_table(
            DOCUMENT_SCHEMA,
            [{"doc_id": i, "text": text} for i, text in enumerate(texts)],
        ),
    )
    folds = [
        {"doc_id": i, "held_out": zlib.crc32(str(i).encode()) % 7 == 2}
        for i in range(len(texts))
    ]
    lake.land("folds", arrow_table("doc_id long, held_out boolean", folds))

    scores_df = language_model_scores(spark, lake.folder)
    assert_rows_equal(
        scores_df.drop("score"),
        collect_sorted_rows(
            run_duckdb_query(lake.folder, load_definition_sql("unigram_scores"))
        ),
    )
    assert all(-math.inf < row.score < 0 for row in scores_df.collect())


def test_held_out_likelihood_beats_unigram_baseline(spark, data_dir):
    held_out_df = language_model_scores(spark, data_dir).filter("held_out")
    score, base_score = held_out_df.select(F.sum("score"), F.sum("base_score")).first()
    assert score > 0.97 * base_score


def test_scores_are_independent_of_broadcast_size(spark):
    rng = random.Random(3)
    texts = [
        random_text(rng, 30, 10) + " " + random_text(rng, 30, 2000) for _ in range(60)
    ]
    docs_df = with_conflicting_columns(
        create_df(
            spark, DOCUMENT_SCHEMA, [*enumerate(texts), (None, "w1 new"), (0, texts[0])]
        )
    )
    train_df = documents(spark, texts[:40])
    broadcast_scores_df = score_texts(
        docs_df, fit_language_model(train_df, vocabulary=12)
    )
    with settings(spark, LARGE_INPUT_CONF):
        joined_scores_df = score_texts(
            docs_df, fit_language_model(train_df, vocabulary=12, head_size=12)
        )
        columns = ("doc_id", "n_tokens", "n_known", "base_score", F.round("score", 2))
        assert_rows_equal(
            joined_scores_df.select(*columns),
            collect_sorted_rows(broadcast_scores_df.select(*columns)),
        )
    assert broadcast_scores_df.count() == 62
    assert_preserves_conflicting_columns(broadcast_scores_df, "score")


def test_empty_training_set_yields_no_known_tokens_and_zero_scores(spark):
    model = fit_language_model(documents(spark, []))
    assert_rows_equal(
        score_texts(documents(spark, ["a b"]), model), [(0, 3, 0, 0.0, 0.0)]
    )
    assert score_texts(documents(spark, []), model).count() == 0
