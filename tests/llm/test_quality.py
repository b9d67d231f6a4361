"""Tests for text counts against SQL, sketches against exact quantiles, and per-group quality thresholds."""

import numpy as np
import pyarrow as pa
import pytest

from coppice.llm import quality, sketches
from coppice.llm.queries import quality_verdicts
from tests.llm.corpus import (
    assert_same_rows,
    documents,
    generate_text,
    records,
    add_conflicting_columns,
)


def test_text_counts_match_sql_reference(result, restated, table):
    assert_same_rows(
        result(quality_verdicts), restated("text_counts", documents=table("documents"))
    )


def test_text_counts_match_hand_computed_values(spark):
    texts = ["a b c d e a b c d e f", "x #é\n \n \nx #é\nx  #é", None]
    counts = (
        quality.with_text_counts(documents(spark, texts))
        .orderBy("doc_id")
        .select(*quality.COUNT_COLUMNS[:5])
    )
    assert counts.collect() == [(11, 11, 0, 0, 10), (6, 9, 3, 1, 0), (0, 0, 0, 0, 0)]


def test_verdicts_match_quality_labels(result, table):
    verdicts = result(quality_verdicts).to_pandas()
    assert not (verdicts.kept & verdicts.base_failed).any()
    labelled = verdicts.merge(table("labels").to_pandas().dropna()).query(
        "not base_failed"
    )
    assert (
        list(labelled.kept) == list(labelled.quality == 1)
        and labelled.quality.nunique() == 2
    )


def test_merged_sketches_estimate_quantiles_of_union(spark):
    values = np.append(np.random.default_rng(0).lognormal(0, 3, 4000), np.zeros(1000))
    df = spark.createDataFrame(
        pa.table({"all": [1] * 5000, "part": np.arange(5000) % 7, "value": values})
    )
    merged = sketches.merge(
        sketches.build_quantile_sketch(df, ["all", "part"], "value"), ["all"]
    )
    assert sorted(merged.collect()) == sorted(
        sketches.build_quantile_sketch(df, ["all"], "value").collect()
    )
    probs = {"a": 0.1, "b": 0.25, "c": 0.5, "d": 0.99}
    _, count, *estimates = sketches.quantiles(merged, ["all"], probs).first()
    exact = np.quantile(values, list(probs.values()), method="inverted_cdf")
    assert count == 5000 and estimates == pytest.approx(
        exact, rel=sketches.RELATIVE_ERROR
    )


def test_quality_thresholds_are_applied_per_source(spark):
    def generate_code(seed):
        return generate_text(seed, 100).replace(" ", " && ", 30)

    texts = (
        [generate_text(seed, 100) for seed in range(250)]
        + [generate_code(seed) for seed in range(60)]
        + [generate_code(0)] * 3
    )
    sources = ["news"] * 250 + ["code"] * 60 + ["news", "tiny", None]
    rejected = quality.assess_quality(documents(spark, texts, source=sources)).where(
        "NOT kept"
    )
    reasons = sorted(rejected.selectExpr("doc_id", "failed_rules[0]").collect())
    assert reasons == [(n, "symbols") for n in (310, 311, 312)]


def test_verdicts_match_iqr_thresholds_from_exact_quartiles(spark):
    rng = np.random.default_rng(1)
    texts = [
        generate_text(n, rng.integers(30, 200)).replace(
            " ", " # ", int(rng.pareto(1) * 2)
        )
        for n in range(300)
    ]
    verdicts = quality.assess_quality(documents(spark, texts, source=["a", "b"] * 150))
    df = (
        verdicts.withColumns({rule.name: rule.ratio for rule in quality.QUALITY_RULES})
        .toArrow()
        .to_pandas()
    )
    n_checked = 0
    for _, group in df[~df.base_failed].groupby("source"):
        for row in group.itertuples():
            noise_scale = max(group.n_words.median() / row.n_words, 1) ** 0.5
            outlier_score = 0.0
            for rule in quality.QUALITY_RULES:
                q1, q3 = np.quantile(
                    group[rule.name], [0.25, 0.75], method="inverted_cdf"
                )
                deviation = max(
                    getattr(row, rule.name) - q3,
                    rule.two_sided * (q1 - getattr(row, rule.name)),
                )
                outlier_score = max(
                    outlier_score,
                    deviation / (4 * noise_scale * max(q3 - q1, rule.least_spread)),
                )
            if (
                abs(outlier_score - 1) > 0.15
            ):  # Skip borderline rows, where sketch error could flip the verdict
                assert row.kept == (outlier_score <= 1)
                n_checked += 1
    assert n_checked > 270 and 5 < (~df.kept).sum() < 100


def test_filtering_leaves_rows_and_conflicting_columns_unchanged(spark):
    docs = add_conflicting_columns(
        documents(
            spark,
            [generate_text(0, 50), generate_text(0, 50), None, "too short"],
            doc_id=[1, 1, 2, None],
        )
    )
    assert records(quality.drop_low_quality(docs)) == records(docs)[:2]
    assert [
        row["group"] for row in records(quality.assess_quality(docs).where("kept"))
    ] == ["mine"] * 2
