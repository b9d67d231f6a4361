"""Tests for the subsequence kernel against brute-force enumeration, and for the classifier on held-out texts.

The insults and their obfuscated variants are synthetic test data.
"""

import os
import re
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from coppice.llm import queries, toxicity
from coppice.llm.queries import toxicity_scores
from coppice.llm.subsequences import SubsequenceKernel, LandmarkIndex
from coppice.session import create_literal_table
from tests.llm.corpus import documents, generate_text, records, add_conflicting_columns

INSULTS = ["idiot", "stupid", "worthless", "pathetic"]
SMALL_TRAINING_CONFIG = toxicity.TrainingConfig(landmarks=64)


def reference_subsequences(
    text: str, kernel: SubsequenceKernel = SubsequenceKernel()
) -> Counter:
    padded, weights = f" {text} ", Counter()
    for first in range(len(padded)):
        window = range(
            first + 1, min(first + kernel.length + kernel.most_skipped, len(padded))
        )
        for rest in combinations(window, kernel.length - 1):
            skipped = rest[-1] - first + 1 - kernel.length
            weights["".join(padded[i] for i in (first, *rest))] += kernel.decay**skipped
    return weights


def reference_kernel(
    text: str,
    landmark: str,
    background: Counter,
    kernel: SubsequenceKernel = SubsequenceKernel(),
) -> float:
    def dot(left: Counter, right: Counter) -> float:
        return sum(
            weight * right[subseq] / (1 + background[subseq]) ** 2
            for subseq, weight in left.items()
        )

    landmark_vec = reference_subsequences(landmark, kernel)
    return dot(landmark_vec, reference_subsequences(text, kernel)) / np.sqrt(
        dot(landmark_vec, landmark_vec) or 1
    )


def generate_text_with_words(seed: int, *words: str) -> str:
    return " ".join(
        f"{generate_text(seed + 1000 * i, 20)} {word}" for i, word in enumerate(words)
    )


@pytest.fixture(scope="module")
def model():
    """Train a model on 100 toxic and 300 clean texts. Ten clean texts contain benign words resembling the insults."""
    texts = [
        generate_text_with_words(n, INSULTS[n % 4], INSULTS[n % 3]) for n in range(100)
    ]
    texts += [generate_text(n, 42) for n in range(100, 390)] + [
        generate_text_with_words(n, "study", "idiom") for n in range(390, 400)
    ]
    return toxicity.train(
        pa.array(texts), np.arange(400) < 100, np.ones(400), SMALL_TRAINING_CONFIG
    )


@pytest.mark.parametrize(
    "kernel",
    [SubsequenceKernel(), SubsequenceKernel(length=3, decay=0.5, faintest=1e-6)],
)
def test_kernel_matches_reference_and_nystroem_approximation(kernel):
    texts = ["idiot", "idxiot", "banana", "bandana", "é🌳é", "you id iot you", "a", ""]
    background = "an idiom"
    landmarks = LandmarkIndex(
        kernel, pa.array(texts[:5]), kernel.rarities(pa.array([background]))
    )
    actual = landmarks.kernel(pa.array(texts))
    background_counts = reference_subsequences(background, kernel)
    expected = [
        [
            reference_kernel(text, landmark, background_counts, kernel)
            for landmark in texts[:5]
        ]
        for text in texts
    ]
    np.testing.assert_allclose(actual, expected, atol=1e-6)
    vectors = actual @ landmarks.nystroem_map()
    weights = np.arange(5.0)
    np.testing.assert_allclose(
        vectors @ vectors[:5].T, actual * actual.diagonal(), atol=1e-4
    )
    np.testing.assert_allclose(
        landmarks.combined(weights)(pa.array(texts)), actual @ weights, atol=1e-5
    )


def test_scores_match_per_sentence_reference():
    kernel = SubsequenceKernel()
    weights = {"idiot": 1.0, "stupid": 0.8, "idiom": -0.4}
    landmarks = LandmarkIndex(
        kernel, pa.array(list(weights)), kernel.rarities(pa.array([""]))
    )
    decision_function = landmarks.combined(np.array(list(weights.values())))
    texts = [
        "a stu pid idea. an idiom. quite fine",
        "idiot. you idxiot",
        "nothing here",
    ]
    expected = []
    for text in texts:
        kernel_matrix = [
            [reference_kernel(sentence, word, Counter()) for word in weights]
            for sentence in text.split(". ")
        ]
        margins = np.dot(kernel_matrix, list(weights.values())) - 1.2
        weight = sum(min(max(margin + 0.5, 0), 3) for margin in margins)
        n_words = len(text.split())
        logit = (
            min(max(-1, *margins), 2)
            + 0.5 * np.log1p(weight)
            + np.log1p(100 * weight / (n_words + 50))
            - 2
        )
        expected.append(1 / (1 + np.exp(-logit)))
    model = toxicity.ToxicityModel(
        decision_function, -1.2, 32, (np.array([1, 0.5, 1]), -2.0)
    )
    np.testing.assert_allclose(
        model.probabilities(pa.array(texts)), expected, rtol=1e-5
    )


def test_texts_are_split_into_sentences_and_overlapping_windows():
    long_sentence = ["y", *(f"go{i}" for i in range(40))]
    sentences = toxicity.split_sentences(
        pa.array(["You, you i d i o t! O.K.\nfine x", "", " ".join(long_sentence)]), 32
    )
    windows = [" ".join(long_sentence[:32]), " ".join(long_sentence[24:])]
    assert sentences.strings().to_pylist() == [
        "you you idiot",
        "ok",
        "fine x",
        *windows,
    ]
    assert list(sentences.text) == [0, 0, 0, 2, 2]


@pytest.mark.parametrize(
    "words",
    [
        ("IDIOT,", "Stupid"),
        ("i.d.i.o.t", "s-t-u*p_i-d"),
        ("i d i o t", "s t u p i d"),
        ("idxiot", "stupzid"),
        ("worthhless", "patheetic"),
        ("id iot", "stu pid"),
        ("woxrthlezss", "pa thextic"),
    ],
)
def test_obfuscated_insults_are_detected(model, words):
    assert (
        model.probabilities(
            pa.array(
                [generate_text_with_words(seed, *words) for seed in range(900, 910)]
            )
        )
        .to_numpy()
        .min()
        > 0.5
    )


def test_toxic_near_duplicates_do_not_cause_false_positives_on_benign_words():
    benign = generate_text(0, 400, prefix="k")
    toxic = [
        generate_text_with_words(n, INSULTS[n % 4], INSULTS[n % 3]) for n in range(100)
    ]
    toxic += [f"{benign}. {generate_text(n, 5)} stupid idiot" for n in range(300)]
    texts = pa.array(toxic + [generate_text(n, 42) for n in range(100, 400)])
    fitted = toxicity.train(
        texts, np.arange(700) < 400, np.ones(700), SMALL_TRAINING_CONFIG
    )
    scores = fitted.probabilities(
        pa.array([benign, generate_text_with_words(900, "worthless", "pathetic")])
    )
    assert [score > 0.5 for score in scores.to_pylist()] == [False, True]


def test_scoring_covers_full_text_and_preserves_other_columns(spark, model):
    long_text = generate_text(7, 300_000)
    texts = [
        long_text,
        long_text + " you stupid idiot, worthless and pathetic",
        "",
        None,
        "study idiom",
    ]
    scored = records(model.score(add_conflicting_columns(documents(spark, texts))))
    assert [row["score"] > 0.5 for row in scored] == [False, True, False, False, False]
    assert scored[2]["score"] == scored[3]["score"] and scored[0]["hash"] == "mine"


@pytest.mark.parametrize(
    ("labels", "toxic"),
    [([], False), ([(0, 0), (1, None)], False), ([(0, 1), (1, 1)], True)],
)
@pytest.mark.parametrize("tied", [False, True])
def test_single_class_or_empty_labels_produce_constant_score(
    spark, labels, toxic, tied
):
    labels = labels + [(doc_id, 0) for doc_id, label in labels if tied and label]
    docs = documents(spark, ["some words", "other words", None])
    fitted = toxicity.fit_toxicity(
        docs, create_literal_table(spark, labels, "doc_id long, toxic int")
    )
    (score,) = {row["score"] for row in records(fitted.score(docs))}
    assert 0 < score < 1 and (score > 0.5) == toxic


def test_every_document_is_scored(result, table):
    scores = result(toxicity_scores).to_pylist()
    assert Counter(row["doc_id"] for row in scores) == Counter(
        table("documents")["doc_id"].to_pylist()
    )
    for doc_id, held_out, score, predicted in (row.values() for row in scores):
        assert held_out == (doc_id is None or zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert 0 <= score <= 1 and predicted == (score >= 0.5)


def test_held_out_accuracy_has_no_label_leakage_and_is_robust_to_insertions(
    spark, tmp_path, monkeypatch
):
    models, fit = [], toxicity.fit_toxicity
    monkeypatch.setattr(
        queries, "fit_toxicity", lambda *args: models.append(fit(*args)) or models[0]
    )
    data_dir = f"{os.environ['TEST_DATA_DIR']}/sf0.1"
    labels = pd.read_parquet(f"{data_dir}/labels.parquet")
    held_out = np.array(
        [zlib.crc32(str(doc_id).encode()) % 5 == 0 for doc_id in labels.doc_id]
    )
    labels.assign(toxic=np.where(held_out, 1 - labels.toxic, labels.toxic)).to_parquet(
        tmp_path / "labels.parquet"
    )
    (tmp_path / "documents.parquet").symlink_to(f"{data_dir}/documents.parquet")
    scored = (
        toxicity_scores(spark, str(tmp_path))
        .toArrow()
        .to_pandas()
        .merge(labels[held_out])
    )
    positive_rates = scored.groupby("toxic").predicted.mean()
    assert positive_rates[1] > 0.9 and positive_rates[0] < 0.02

    texts = (
        scored[scored.toxic == 1]
        .merge(pd.read_parquet(f"{data_dir}/documents.parquet"))
        .text
    )
    insult_pattern = re.compile(
        rf"(?i)\b(?:{'|'.join(INSULTS)}|clown|disgusting|loser|moron|scum|trash)\b"
    )
    rng = np.random.default_rng(0)

    def measure_recall(inserted_chars: str) -> float:
        def obfuscate(insult: re.Match) -> str:
            positions = rng.integers(1, len(insult[0]), len(inserted_chars))
            return "".join(np.insert(list(insult[0]), positions, list(inserted_chars)))

        scores = models[0].probabilities(
            pa.array([insult_pattern.sub(obfuscate, text) for text in texts])
        )
        return np.mean(scores.to_numpy() >= 0.5)

    assert min(measure_recall(" "), measure_recall("kx")) > positive_rates[1] - 0.1
