"""Toxicity scoring with a sentence-level string-kernel support vector machine (SVM).

The subsequence kernel covers all characters of a sentence, and a Nyström approximation maps each sentence to a
low-dimensional feature vector. Labels apply to texts, which may be single sentences or whole documents. Every sentence
of a clean text is a negative example. For toxic texts, training alternates between inferring sentence labels and
fitting the SVM (Andrews et al., "Support Vector Machines for Multiple-Instance Learning", 2002).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, coalesce, col, lit, octet_length, xxhash64

from coppice.llm.frames import BroadcastModel, skew_join
from coppice.llm.linear import fit_logistic, fit_svm, sigmoid
from coppice.llm.subsequences import WeightedKernelSum, SubsequenceKernel, LandmarkIndex
from coppice.llm.text import (
    CHUNK_BYTES,
    map_texts,
    lengths_to_offsets,
    spans,
    split_words,
)
from coppice.session import materialise

SENTENCE_FALSE_POSITIVE_RATE = 0.001


@dataclass(frozen=True)
class TrainingConfig:
    """Sampling limits and hyperparameters for training.

    Distinct labelled texts are sampled by hash, up to ``texts_per_class`` and ``bytes_per_class`` for each class.
    Each of the ``rounds`` uses at most ``sentences_per_class`` of their sentences. The SVM penalty is selected from
    ``penalties`` by cross-validation within the sample. Sentences longer than ``sentence_words`` are split into
    windows of that length with 25% overlap.
    """

    texts_per_class: int = 2000
    bytes_per_class: int = 6 << 20
    sentences_per_class: int = 8000
    landmarks: int = 256
    rounds: int = 3
    penalties: tuple[float, ...] = (0.5, 5, 50)
    sentence_words: int = 32
    kernel: SubsequenceKernel = SubsequenceKernel()


class Sentences(NamedTuple):
    """Dictionary-encoded sentences for a batch of texts.

    ``words`` holds indices into the ``distinct`` vocabulary. For each sentence, ``starts`` holds its offset in
    ``words`` and ``text`` holds the index of its source text.
    """

    distinct: pa.Array
    words: np.ndarray
    starts: np.ndarray
    text: np.ndarray
    n_texts: int

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.starts, append=len(self.words))

    def select(self, indices: np.ndarray) -> Sentences:
        lengths = self.lengths[indices]
        words = self.words[spans(self.starts[indices], lengths)]
        return self._replace(
            words=words,
            starts=lengths_to_offsets(lengths)[:-1],
            text=self.text[indices],
        )

    def sums(self, word_values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(word_values[self.words], self.starts, dtype=np.float64)

    def strings(self) -> pa.Array:
        offsets = np.append(self.starts, len(self.words))
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, self.distinct.take(self.words)), " "
        )

    def greatest(self, sentence_values: np.ndarray, lower_bound: float) -> np.ndarray:
        """Return the maximum sentence value for each text, clipped below at ``lower_bound``."""
        result = np.full(self.n_texts, lower_bound)
        np.maximum.at(result, self.text, sentence_values)
        return result


def split_sentences(texts: pa.Array, max_words: int) -> Sentences:
    """Split texts into sentences at line breaks and after words ending in ``.``, ``!`` or ``?``.

    Sentences longer than ``max_words`` are split into overlapping windows. Words are lowercased and stripped of
    non-alphanumeric characters, and consecutive single-character tokens are merged into one word.
    """
    tokens = split_words(pc.replace_substring(texts, "\n", ". "))
    encoded = tokens.items.dictionary_encode()
    word_ids = encoded.indices.to_numpy().copy()
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(encoded.dictionary), r"[^\pL\pN]+", ""
    )
    is_sentence_end = pc.match_substring_regex(encoded.dictionary, "[.!?]$").to_numpy(
        zero_copy_only=False
    )[word_ids]
    is_text_start = np.diff(tokens.owner, prepend=-1) > 0

    is_single_char = (pc.utf8_length(normalized).to_numpy() == 1)[word_ids]
    continues_run = is_single_char & np.roll(is_single_char, 1) & ~is_text_start
    char_indices = np.flatnonzero(continues_run | np.roll(continues_run, -1))
    run_starts = np.flatnonzero(~continues_run[char_indices])
    joined_runs = pc.binary_join(
        pa.ListArray.from_arrays(
            np.append(run_starts, len(char_indices)),
            normalized.take(word_ids[char_indices]),
        ),
        "",
    )
    word_ids[char_indices[run_starts]] = len(normalized) + np.arange(len(run_starts))
    merged = pa.concat_arrays([normalized, joined_runs]).dictionary_encode()

    word_ids = merged.indices.to_numpy()[word_ids[~continues_run]]
    text_ids = tokens.owner[~continues_run]
    sentence_starts = np.flatnonzero(
        (is_text_start | np.roll(is_sentence_end, 1))[~continues_run]
    )
    sentence_lengths = np.diff(sentence_starts, append=len(word_ids))
    stride = max_words - max_words // 4
    n_windows = 1 - np.minimum(max_words - sentence_lengths, 0) // stride
    window_starts = np.repeat(sentence_starts, n_windows) + stride * spans(
        0 * sentence_starts, n_windows
    )
    window_lengths = np.minimum(
        np.repeat(sentence_starts + sentence_lengths, n_windows) - window_starts,
        max_words,
    )
    windows = (
        word_ids[spans(window_starts, window_lengths)],
        lengths_to_offsets(window_lengths)[:-1],
    )
    return Sentences(merged.dictionary, *windows, text_ids[window_starts], len(texts))


def _compute_text_features(sentences: Sentences, margins: np.ndarray) -> np.ndarray:
    """Return per-text features: the maximum margin, and log-scaled total and length-normalized sentence scores."""
    total_score = np.bincount(
        sentences.text, np.clip(margins + 0.5, 0, 3), sentences.n_texts
    )
    n_words = np.bincount(sentences.text, sentences.lengths, sentences.n_texts)
    max_margin = np.minimum(sentences.greatest(margins, -1.0), 2)
    return np.stack(
        [
            max_margin,
            np.log1p(total_score),
            np.log1p(100 * total_score / (n_words + 50)),
        ],
        axis=1,
    )


@dataclass
class ToxicityModel:
    """A sentence-level SVM with text-level logistic calibration.

    A sentence's margin is ``intercept`` plus a weighted sum of its kernel values against the landmarks.
    """

    machine: WeightedKernelSum
    intercept: float
    sentence_words: int
    calibration: tuple[np.ndarray, float]

    def probabilities(self, texts: pa.Array) -> pa.Array:
        sentences, (coefficients, bias) = (
            split_sentences(texts, self.sentence_words),
            self.calibration,
        )
        features = _compute_text_features(
            sentences, self.machine(sentences.strings()) + self.intercept
        )
        return pa.array(sigmoid(features @ coefficients + bias))

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a ``score`` column with the probability that ``text`` as a whole is toxic.

        Null and blank texts get the same score as a text with no suspected toxic sentences. Duplicate rows get
        identical scores. An existing ``score`` column is overwritten; other columns pass through and do not affect
        the score. Empty input returns an empty DataFrame.
        """
        broadcast_model = BroadcastModel(docs.sparkSession, self)
        score = map_texts(
            lambda texts: broadcast_model.value.probabilities(texts),
            "double",
            chunk_bytes=4 * CHUNK_BYTES,
        )
        return docs.withColumn("score", score)


def _flag_non_duplicates(sentences: Sentences, is_toxic: np.ndarray) -> np.ndarray:
    """Return a mask of the texts that are not near-duplicates.

    A text is a near-duplicate if more than half its words are in sentences seen in earlier texts of the same class.
    """
    fingerprints = sentences.sums(
        np.random.default_rng(0).random(len(sentences.distinct))
    )
    _, first_indices, inverse = np.unique(
        np.where(is_toxic[sentences.text], -fingerprints, fingerprints),
        return_index=True,
        return_inverse=True,
    )
    is_duplicate = sentences.text[first_indices[inverse]] < sentences.text
    return (
        np.bincount(
            sentences.text,
            np.where(is_duplicate, 1, -1) * sentences.lengths,
            sentences.n_texts,
        )
        <= 0
    )


def _select_toxic_sentences(
    sentences: Sentences, margins: np.ndarray, in_toxic_text: np.ndarray
) -> np.ndarray:
    """Return the indices of each toxic text's top-scoring sentence and of its other sentences above a threshold.

    The threshold is an upper quantile of the clean sentences' margins, floored at zero. This keeps the false
    positive rate near ``SENTENCE_FALSE_POSITIVE_RATE`` even while the SVM is inaccurate, so errors cannot
    compound across rounds.
    """
    is_selected = margins > max(
        np.quantile(margins[~in_toxic_text], 1 - SENTENCE_FALSE_POSITIVE_RATE), 0
    )
    is_selected[
        np.lexsort((-margins, sentences.text))[np.diff(sentences.text, prepend=-1) > 0]
    ] = True
    return np.flatnonzero(is_selected & in_toxic_text)


def _compute_log_likelihood_ratio(
    toxic_counts: np.ndarray, clean_counts: np.ndarray, base_rate: float
) -> np.ndarray:
    """Return the one-sided log-likelihood ratio of each word's association with toxicity, from document counts."""
    toxic_rate = np.clip(
        toxic_counts / np.maximum(toxic_counts + clean_counts, 1e-9),
        base_rate,
        1 - 1e-9,
    )
    return toxic_counts * np.log(toxic_rate / base_rate) + clean_counts * np.log(
        (1 - toxic_rate) / (1 - base_rate)
    )


def _score_toxic_words(
    sentences: Sentences, is_toxic: np.ndarray, limit: int
) -> np.ndarray:
    """Return toxicity association scores for up to ``limit`` greedily selected words, and zero for all others.

    Each selection downweights the texts containing that word, so near-duplicates of one text cannot dominate.
    """
    vocab_size = len(sentences.distinct)
    pairs = np.unique(
        np.repeat(sentences.text, sentences.lengths) * vocab_size + sentences.words
    )
    text_ids, word_ids = np.divmod(pairs, vocab_size)
    in_toxic_text = is_toxic[text_ids]
    base_rate = (in_toxic_text.sum() + 1) / (len(in_toxic_text) + 2)
    clean_counts = np.bincount(word_ids[~in_toxic_text], minlength=vocab_size)
    scores = _compute_log_likelihood_ratio(
        np.bincount(word_ids[in_toxic_text], minlength=vocab_size),
        clean_counts,
        base_rate,
    )
    candidates = np.sort(np.argsort(-scores, kind="stable")[: 8 * limit])
    is_candidate = in_toxic_text & np.isin(word_ids, candidates)
    text_ids = text_ids[is_candidate]
    word_ids = np.searchsorted(candidates, word_ids[is_candidate])
    n_texts = np.bincount(word_ids, minlength=len(candidates)).clip(1)
    text_weights = np.ones(sentences.n_texts)
    selected_scores = np.zeros(vocab_size)
    for _ in range(min(limit, len(candidates))):
        novelty = (
            np.bincount(word_ids, text_weights[text_ids], len(candidates)) / n_texts
        )
        best = np.argmax(
            np.where(selected_scores[candidates] > 0, -1, scores[candidates] * novelty)
        )
        selected_scores[candidates[best]] = scores[candidates[best]]
        text_weights[text_ids[word_ids == best]] *= 0.7
    return selected_scores


def _cross_validate_penalty(
    features: np.ndarray,
    labels: np.ndarray,
    fold_mask: np.ndarray,
    penalties: Sequence[float],
) -> float:
    """Return the penalty with the lowest hinge loss under two-fold cross-validation."""

    def compute_hinge_loss(penalty: float, test_mask: np.ndarray) -> float:
        coefficients, intercept = fit_svm(
            features[~test_mask], labels[~test_mask], penalty
        )
        return np.maximum(
            1
            - np.where(labels[test_mask], 1, -1)
            * (features[test_mask] @ coefficients + intercept),
            0,
        ).sum()

    return min(
        penalties,
        key=lambda penalty: compute_hinge_loss(penalty, fold_mask)
        + compute_hinge_loss(penalty, ~fold_mask),
    )


def _fit_sentence_svm(
    sentences: Sentences, is_toxic: np.ndarray, settings: TrainingConfig
) -> tuple[WeightedKernelSum, float]:
    """Fit the SVM and return it with its intercept. Each round reselects positives and mines hard negatives.

    Half of the negatives are sampled at random, so that every language and style is represented from the start.
    Each positive is augmented with a copy scaled by the kernel decay, which simulates one skipped character and
    widens the margin.
    """
    in_toxic_text = is_toxic[sentences.text]
    rng = np.random.default_rng(0)
    strings = sentences.strings()
    word_scores = _score_toxic_words(sentences, is_toxic, settings.landmarks * 3 // 4)
    significance_threshold = np.log(len(sentences.distinct))
    margins = (
        np.maximum.reduceat(word_scores[sentences.words], sentences.starts)
        - significance_threshold
    )
    clean_indices = rng.permutation(np.flatnonzero(~in_toxic_text))
    rarity_weights = settings.kernel.rarities(
        strings.take(clean_indices[: 2 * settings.sentences_per_class])
    )
    negatives, negative_pool = np.split(
        clean_indices, [settings.sentences_per_class // 2]
    )
    clean_word_counts = np.bincount(
        sentences.select(clean_indices).words, minlength=len(word_scores)
    )
    false_positive_scores = np.zeros(len(word_scores))
    for _ in range(settings.rounds):
        # Use the toxic words and the top false-positive words as landmarks, so that the SVM can separate them.
        landmark_ids = np.lexsort(
            (-clean_word_counts, -false_positive_scores, -word_scores)
        )[: settings.landmarks]
        landmarks = LandmarkIndex(
            settings.kernel, sentences.distinct.take(landmark_ids), rarity_weights
        )
        positives = rng.permutation(
            _select_toxic_sentences(sentences, margins, in_toxic_text)
        )[: settings.sentences_per_class]
        ranked_pool = negative_pool[np.argsort(-margins[negative_pool], kind="stable")]
        hard_negatives, negative_pool = np.split(
            ranked_pool, [settings.sentences_per_class // (2 * settings.rounds)]
        )
        negatives = np.append(negatives, hard_negatives)

        train_indices = np.append(positives, negatives)
        basis = landmarks.nystroem_map()
        features = landmarks.kernel(strings.take(train_indices)) @ basis
        features = np.vstack(
            [features, settings.kernel.decay * features[: len(positives)]]
        )
        text_ids = sentences.text[np.append(train_indices, positives)]
        penalty = _cross_validate_penalty(
            features, is_toxic[text_ids], text_ids % 2 == 0, settings.penalties
        )
        coefficients, intercept = fit_svm(features, is_toxic[text_ids], penalty)
        svm = landmarks.combined(basis @ coefficients)
        margins = svm(strings) + intercept
        false_positive_scores = np.maximum(
            false_positive_scores,
            svm(sentences.distinct).clip(0) ** 2 * np.log1p(clean_word_counts),
        )
    return svm, intercept


def train(
    texts: pa.Array,
    is_toxic: np.ndarray,
    sample_weights: np.ndarray,
    settings: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Train on a sample, where ``sample_weights`` is the number of labelled texts each sampled text represents.

    Near-duplicates are removed before fitting the SVM, which would otherwise learn their harmless words as toxic.
    If either class has no words, every text gets the same score: approximately the fraction of toxic labels.
    """
    sentences = split_sentences(texts, settings.sentence_words)
    if len(np.unique(is_toxic[sentences.text])) < 2:
        odds = (sample_weights[is_toxic].sum() + 0.5) / (
            sample_weights[~is_toxic].sum() + 1
        )
        empty_svm = WeightedKernelSum(settings.kernel, np.zeros(0, int), np.zeros(0))
        return ToxicityModel(
            empty_svm, -1.0, settings.sentence_words, (np.zeros(3), np.log(odds))
        )
    deduplicated = sentences.select(
        np.flatnonzero(_flag_non_duplicates(sentences, is_toxic)[sentences.text])
    )
    svm, intercept = _fit_sentence_svm(deduplicated, is_toxic, settings)
    features = _compute_text_features(sentences, svm(sentences.strings()) + intercept)
    calibration = fit_logistic(
        features, is_toxic, sample_weights / sample_weights.mean(), penalty=1.0
    )
    return ToxicityModel(svm, intercept, settings.sentence_words, calibration)


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, settings: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Fit a model on the texts whose ``doc_id`` has a ``toxic`` label of 0 or 1; other labels are ignored.

    Texts are deduplicated and labelled by majority vote, with ties resolved as toxic. Sampling uses only hashes
    and lengths, so text outside the sample is never shuffled or collected.
    """
    texts_df = docs.select(
        "doc_id", coalesce(col("text").cast("string"), lit("")).alias("text")
    )
    hashed_df = texts_df.withColumns(
        {"hash": xxhash64("text"), "size": octet_length("text")}
    )
    valid_labels_df = labels.select("doc_id", col("toxic").cast("int")).filter(
        "toxic IN (0, 1)"
    )
    mean_labels_df = valid_labels_df.groupBy("doc_id").agg(avg("toxic").alias("toxic"))
    labelled_df = skew_join(hashed_df.drop("text"), mean_labels_df, ["doc_id"])
    distinct_df = materialise(
        labelled_df.groupBy("hash", "size").agg((avg("toxic") >= 0.5).alias("toxic"))
    )

    sample_metadata: dict[int, tuple[bool, float]] = {}
    for label, class_count in distinct_df.groupBy("toxic").count().collect():
        eligible_df = distinct_df.filter(
            (col("toxic") == label) & (col("size") <= settings.bytes_per_class)
        )
        candidates = (
            eligible_df.orderBy("hash").limit(settings.texts_per_class).toArrow()
        )
        hashes = (
            candidates["hash"]
            .filter(
                np.cumsum(candidates["size"].to_numpy()) <= settings.bytes_per_class
            )
            .to_pylist()
        )
        sample_metadata |= {
            text_hash: (label, class_count / len(hashes)) for text_hash in hashes
        }
    sample_filter = f"hash IN ({', '.join(f'{text_hash}L' for text_hash in sample_metadata) or 'NULL'})"
    sample = (
        hashed_df.select("hash", "text")
        .filter(sample_filter)
        .distinct()
        .toArrow()
        .sort_by("hash")
    )
    labels_and_weights = np.array(
        [sample_metadata[text_hash] for text_hash in sample["hash"].to_pylist()], float
    ).reshape(-1, 2)
    return train(
        sample["text"].combine_chunks().cast(pa.string()),
        labels_and_weights[:, 0] > 0,
        labels_and_weights[:, 1],
        settings,
    )
