"""Detect and redact PII using weak supervision, without labelled examples or Python UDFs.

Broad patterns generate candidate spans, and regex, gazetteer and context labelers vote on each. Spark counts
the candidates by votes and shape, producing a table whose size is bounded by the labelers.
Expectation-maximisation on that table estimates each labeler's reliability, and the resulting probabilistic
labels train a logistic span classifier, which is applied as a Spark column expression.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    concat,
    inline_outer,
    lit,
    sort_array,
    struct,
    transform,
    upper,
    when,
    zip_with,
)

from coppice.llm.frames import unpack_row_struct
from coppice.llm.linear import fit_logistic, sigmoid
from coppice.llm.matches import let, replace_spans, with_running_max_end
from coppice.llm.pii_labelers import DETECTORS, LABELER_PRIORS, find_candidates
from coppice.session import materialise

PII_KINDS = tuple(dict.fromkeys(detector.kind for detector in DETECTORS))
BASE_PII_KINDS = tuple(detector.kind for detector in DETECTORS if detector.base)

PRIOR_VOTES = 20
N_SHAPE_FEATURES = 2


def estimate_reliabilities(votes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Estimate each labeler's accuracy when it votes, given the candidate ``counts`` for each row of ``votes``.

    Assumes independent labeler errors and a uniform class prior (Ratner et al., "Data Programming", 2016).
    A single vote is then uninformative about its labeler, so only rows with multiple votes are used.
    """
    has_multiple_votes = np.count_nonzero(votes, axis=1) > 1
    votes = votes[has_multiple_votes]
    counts = counts[has_multiple_votes]
    reliabilities = priors = np.array(list(LABELER_PRIORS.values()))[: votes.shape[1]]
    while True:
        pii_probs = posterior(votes, reliabilities)[:, None]
        expected_correct = counts @ (
            (votes > 0) * pii_probs + (votes < 0) * (1 - pii_probs)
        )
        updated = (expected_correct + PRIOR_VOTES * priors) / (
            counts @ (votes != 0) + PRIOR_VOTES
        )
        if np.abs(updated - reliabilities).max() < 1e-6:
            return updated
        reliabilities = updated


def posterior(votes: np.ndarray, reliabilities: np.ndarray) -> np.ndarray:
    """Return the probability that each candidate is PII, given its row of ``votes``."""
    return sigmoid(votes @ np.log(reliabilities / (1 - reliabilities)))


@dataclass(frozen=True)
class SpanModel:
    """Per-detector labeler reliabilities and classifier weights (votes, shape features and intercept)."""

    reliabilities: list[list[float]]
    weights: list[list[float]]

    @classmethod
    def fit(cls, candidates: DataFrame) -> SpanModel:
        """Fit on all spans in the ``candidates`` column. If there are none, labelers keep their prior reliability."""
        exploded = candidates.select(inline_outer("candidates"))
        vote_counts = exploded.groupBy("detector", "votes", "shape").count().collect()
        n_features = len(LABELER_PRIORS) + N_SHAPE_FEATURES
        # Add one pseudo-observation per single vote so the classifier is defined for votes unseen in the corpus.
        pseudo_rows = [
            [*(sign * row), 1]
            for row in np.eye(len(LABELER_PRIORS), n_features)
            for sign in (1, -1)
        ]
        reliabilities, weights = [], []
        for detector_id in range(len(DETECTORS)):
            observed_rows = sorted(
                [*votes, *shape, count]
                for detector, votes, shape, count in vote_counts
                if detector == detector_id
            )
            table = np.array(observed_rows + pseudo_rows)
            votes, features, counts = (
                table[:, : len(LABELER_PRIORS)],
                table[:, :n_features],
                table[:, n_features],
            )
            reliability = estimate_reliabilities(votes, counts)
            coefficients, intercept = fit_logistic(
                features, posterior(votes, reliability), np.log1p(counts), penalty=0.01
            )
            reliabilities.append(reliability.tolist())
            weights.append([*coefficients.tolist(), intercept])
        return cls(reliabilities, weights)

    def spans(self, candidates: Column, threshold: float) -> Column:
        """Return base spans and non-nested spans above ``threshold``, sorted by ``start``, then longest first."""

        def lookup_by_detector(candidate: Column, values: list) -> Column:
            return lit(values)[candidate["detector"]]

        def classify(candidate: Column) -> Column:
            features = concat(candidate["votes"], candidate["shape"], array(lit(1)))
            terms = zip_with(
                features,
                lookup_by_detector(candidate, self.weights),
                lambda value, weight: value * weight,
            )
            above_threshold = aggregate(
                terms, lit(0.0), lambda acc, x: acc + x
            ) > math.log(threshold / (1 - threshold))
            is_base = lookup_by_detector(
                candidate, [detector.base for detector in DETECTORS]
            ) & (candidate["votes"][0] > 0)
            span = struct(
                array(
                    candidate["start"], -candidate["end"], (~is_base).cast("int")
                ).alias("order"),
                lookup_by_detector(
                    candidate, [detector.kind for detector in DETECTORS]
                ).alias("kind"),
                candidate["start"].alias("start"),
                candidate["end"].alias("end"),
                is_base.alias("base"),
            )
            return when(is_base | above_threshold, span)

        accepted = with_running_max_end(
            sort_array(
                F.filter(transform(candidates, classify), lambda span: span.isNotNull())
            )
        )
        filtered = F.filter(
            accepted, lambda span: span["base"] | (span["end"] > span["reach"])
        )
        return transform(filtered, lambda span: span.dropFields("order", "reach"))


def _find_text_candidates() -> Column:
    return find_candidates(col("text").cast("string"))


def find_personal_data(docs: DataFrame, threshold: float = 0.7) -> DataFrame:
    """Add each document's PII ``spans`` (``kind``, ``start``, ``end`` and ``base``) and drop ``text``.

    Offsets are in code points, and ends are exclusive. Base spans are well-formed e-mail addresses, IPv4
    addresses, card numbers and international phone numbers; they are always reported and may overlap. The
    classifier adds other spans whose probability exceeds ``threshold``. Null and empty texts have no spans,
    duplicate rows are preserved, and empty input gives empty output. Each text is read once, regardless of length.
    An existing ``spans`` column is overwritten.
    """
    without_text = struct("*").withField("text", lit(0)).alias("row")
    candidates = materialise(
        docs.select(without_text, _find_text_candidates().alias("candidates"))
    )
    spans = SpanModel.fit(candidates).spans(col("candidates"), threshold)
    return unpack_row_struct(candidates.withColumn("spans", spans), "spans").drop(
        "text"
    )


def redact_personal_data(docs: DataFrame, threshold: float = 0.7) -> DataFrame:
    """Replace each span detected by :func:`find_personal_data` with a placeholder such as ``[EMAIL]``.

    Nested spans get no separate placeholder. Texts without spans (including nulls) and all other columns are
    unchanged. Texts are read twice to avoid storing or shuffling them.
    """
    candidates = _find_text_candidates()
    text = col("text").cast("string")
    spans = SpanModel.fit(docs.select(candidates.alias("candidates"))).spans(
        candidates, threshold
    )

    def make_placeholder(span: Column) -> Column:
        return concat(lit("["), upper(span["kind"]), lit("]"))

    return docs.withColumn(
        "text",
        let(
            spans,
            lambda bound_spans: replace_spans(text, bound_spans, make_placeholder),
        ),
    )
