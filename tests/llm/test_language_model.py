"""Language model tests: counts against reference SQL, finite-difference gradient checks and probability normalisation."""

import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, lit

from coppice.llm import language_model
from coppice.llm.language_model import LanguageModelConfig, score_documents
from coppice.llm.log_bilinear import LogBilinear, trigrams
from coppice.llm.queries import language_model_scores
from tests.llm.corpus import (
    assert_same_rows,
    documents,
    generate_text,
    add_conflicting_columns,
)


@pytest.fixture
def network():
    rng = np.random.default_rng(0)
    model = LogBilinear(rng.dirichlet(np.ones(7)), 3)
    model.state[0] = rng.normal(0, 0.7, model.state.shape[1])
    return model


def reference_scores(weights: np.ndarray) -> np.ndarray:
    """Return the score of each token for every two-token context, given 7 tokens and 3 embedding dimensions."""
    context, target, far, near = (
        part.reshape(-1, 3) for part in np.split(weights[:-7], [21, 42, 51])
    )
    return ((context @ far)[:, None] + context @ near) @ target.T + weights[-7:]


def test_counts_and_base_scores_match_reference_sql(result, restated, table):
    docs_table = table("documents")
    held_out = [
        i is None or zlib.crc32(str(i).encode()) % 10 == 0
        for i in docs_table["doc_id"].to_pylist()
    ]
    expected = restated(
        "word_frequency_scores",
        documents=docs_table.append_column("held_out", pa.array(held_out)),
    )
    assert_same_rows(result(language_model_scores), expected)


def test_model_outperforms_unigram_baseline_on_held_out_documents(result):
    scores_df = result(language_model_scores).to_pandas()
    assert np.isfinite(scores_df.score).all() and (scores_df.score < 0).all()
    assert (
        scores_df.query("held_out and 0 <= doc_id < 200")
        .eval("score > base_score")
        .mean()
        > 0.8
    )


def test_trigram_context_resets_at_document_boundaries():
    actual = trigrams(np.array([5, 6, 7, 1, 1, 8, 1]), np.array([0, 4, 5, 7]))
    assert actual.tolist() == [
        [0, 0, 5, 6, 0, 0, 0],
        [0, 5, 6, 7, 0, 0, 8],
        [5, 6, 7, 1, 1, 8, 1],
    ]


def test_probabilities_match_full_softmax(network):
    exp_logits = np.exp(reference_scores(network.state[0])) * network.frequencies
    log_probs = network.normalised().log_probabilities(
        np.indices((7, 7, 7)).reshape(3, -1)
    )
    np.testing.assert_allclose(
        np.exp(log_probs).reshape(7, 7, 7),
        exp_logits / exp_logits.sum(axis=2, keepdims=True),
        rtol=1e-4,
    )


def test_nce_gradient_matches_finite_differences(network):
    rng = np.random.default_rng(1)
    batch = rng.integers(7, size=(3, 8))
    noise = rng.integers(7, size=(2, 5))

    def log_likelihood(weights):
        logits = reference_scores(weights)[batch[0], batch[1]] - np.log(5)
        noise_logits = np.take_along_axis(logits, np.repeat(noise, 4, axis=0), axis=1)
        return (
            -np.logaddexp(0, -logits[range(8), batch[2]]).sum()
            - np.logaddexp(0, noise_logits).sum()
        )

    weights = network.state[0].astype(float)
    numerical_gradient = [
        (log_likelihood(weights + step) - log_likelihood(weights - step)) / 2e-5
        for step in 1e-5 * np.eye(len(weights))
    ]
    np.testing.assert_allclose(
        network.gradient(batch, noise), numerical_gradient, atol=1e-4
    )


def test_learns_word_order_and_splits_class_probability_among_rare_words(spark):
    train_texts = ["red fox runs home"] * 3000 + ["xa"] * 3 + ["ya"]
    texts = ["Red fox runs home", "home runs fox red", "xa", "ya", "za", *train_texts]
    docs = add_conflicting_columns(documents(spark, texts)).coalesce(1)
    configs = (
        LanguageModelConfig(4, 1, 4, epochs=2, resident_words=n_resident)
        for n_resident in (4, 100)
    )
    joined_rows, resident_rows = (
        score_documents(docs, col("doc_id") < 5, config).where("held_out").collect()
        for config in configs
    )
    scores = [row.score for row in sorted(joined_rows)]
    assert scores == pytest.approx([row.score for row in sorted(resident_rows)])
    assert scores[0] > -1 and scores[1] < -5 and sum(10**score for score in scores) < 1
    assert np.diff(scores[2:]) == pytest.approx(np.diff(np.log10([3.1, 1.1, 0.1])))


def test_scores_are_independent_of_partitioning_and_batch_size(spark, monkeypatch):
    monkeypatch.setattr(language_model, "STEP_TOKENS", 1500)
    texts = [generate_text(seed, 20 + seed, vocabulary=60) for seed in range(240)]
    config = LanguageModelConfig(40, 5, 4, shard_tokens=4000)

    def compute_scores(n_partitions: int) -> list[float]:
        session = spark.newSession()
        session.conf.set(
            "spark.sql.execution.arrow.maxRecordsPerBatch", 100 // n_partitions
        )
        docs = documents(session, texts).repartition(n_partitions)
        return [
            row.score
            for row in sorted(
                score_documents(docs, col("doc_id") % 10 == 0, config).collect()
            )
        ]

    expected = compute_scores(1)
    assert compute_scores(4) == pytest.approx(expected, rel=1e-6) and compute_scores(
        8
    ) == pytest.approx(expected, rel=1e-6)


def test_scores_match_per_token_softmax_reference(spark, monkeypatch):
    models, original_train = [], language_model._train
    monkeypatch.setattr(
        language_model,
        "_train",
        lambda *args: models.append(original_train(*args)) or models[0],
    )
    texts = [generate_text(seed, 60, vocabulary=30) for seed in range(40)] + [
        "unseen words",
        "",
    ]
    scored_rows = sorted(
        score_documents(
            documents(spark, texts), col("doc_id") >= 36, LanguageModelConfig(9, 1, 4)
        ).collect()
    )

    (model,), counts = models, Counter(
        word for text in texts[:36] for word in text.split()
    )
    vocab = {
        word: 3 + rank
        for rank, word in enumerate(
            sorted(counts, key=lambda word: (-counts[word], word))[:9]
        )
    }
    rare_mass = 0.1 + sum(
        count + 0.1 for word, count in counts.items() if word not in vocab
    )
    for text, row in zip(texts, scored_rows):
        far_id, near_id, expected_score = 0, 0, 0.0
        for word in [*text.split(), None]:
            token_id = 1 if word is None else vocab.get(word, 2)
            exp_logits = np.exp(
                model.target @ (model.far[far_id] + model.near[near_id]) + model.bias
            )
            expected_score += np.log10(
                exp_logits[token_id]
                / exp_logits.sum()
                * ((counts[word] + 0.1) / rare_mass if token_id == 2 else 1)
            )
            far_id, near_id = near_id, token_id
        assert row.score == pytest.approx(expected_score, rel=1e-5)


def test_all_tokens_are_out_of_vocabulary_without_training_data(spark):
    scored_rows = (
        score_documents(documents(spark, ["a b", None]), lit(None).cast("boolean"))
        .orderBy("doc_id")
        .collect()
    )
    assert [row[1:6] for row in scored_rows] == [(True, 3, 0, 0, 0), (True, 1, 0, 0, 0)]
    assert all(-20 < row.score < 0 for row in scored_rows)
