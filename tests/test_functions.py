"""Tests for column expressions on hand-picked values."""

from datetime import date
from decimal import Decimal
from statistics import NormalDist

import pytest
from pyspark.sql.functions import col

from coppice.functions import dates, distributions, values
from coppice.session import create_literal_table

NAN, INF = float("nan"), float("inf")


@pytest.fixture
def evaluate(spark):
    def apply(function, cases: dict, data_type: str = "double") -> list:
        df = create_literal_table(
            spark, [(value,) for value in cases], f"x {data_type}"
        )
        return [row[0] for row in df.select(function("x")).collect()]

    return apply


def test_dates_are_parsed_day_first_in_all_formats(evaluate):
    cases = {
        "5-Jul-21": date(2021, 7, 5),
        " 08/09/71 ": date(1971, 9, 8),
        "24 JUNE 2021": date(2021, 6, 24),
        "1.1-68": date(2068, 1, 1),
        "1.1.69": date(1969, 1, 1),
        "29 feb 00": date(2000, 2, 29),
        "3 May 0071": date(71, 5, 3),
    }
    # Synthetic invalid dates that should parse to null.
    invalid = [
        "31-Jun-20",
        "1-13-20",
        "0-1-20",
        "5 Sept 21",
        "5  Jul 21",
        "5-7-021",
        "5-7-21\n",
        "2021-07-05",
        "",
    ]
    cases |= dict.fromkeys([*invalid, "٥-٧-٢١", None])
    assert evaluate(dates.parse_day_first, cases, "string") == list(cases.values())


def test_day_labels_use_a_non_leap_year(evaluate):
    cases = {(121 - 200) / 30: "01-May", 0.01: "19-Jul", (60 - 200) / 30: "01-Mar"}
    assert evaluate(dates.day_label, cases) == list(cases.values())


def test_taxon_codes_round_half_even_to_one_decimal(evaluate):
    cases = {
        0.25: "0.2",
        0.35: "0.4",
        412995.05: "412995.0",
        555421070.20001: "555421070.2",
        7.99999: "8.0",
    }
    assert evaluate(values.taxon_code, cases) == [
        Decimal(code) for code in cases.values()
    ]
    assert (
        evaluate(values.taxon_code, dict.fromkeys([NAN, INF, -INF, 1e11, 1e300, None]))
        == [None] * 6
    )


def test_diameter_classes_include_lower_bound(evaluate):
    cases = {
        0.0: 1,
        4.9: 1,
        5.0: 2,
        194.9: 39,
        195.0: None,
        -1.0: None,
        NAN: None,
        INF: None,
    }
    assert evaluate(values.diameter_class, cases) == list(cases.values())


def test_small_and_invalid_covers_are_set_to_one(evaluate):
    traces = {-9.0: 1.0, 0.0: 1.0, 4.9: 1.0, 5.0: 5.0, None: None}
    assert evaluate(values.trace_cover, traces) == list(traces.values())
    totals = {0.4: 1.0, INF: 1.0, NAN: 1.0, 15.0: 15.0}
    assert evaluate(lambda name: values.clean_total_cover(col(name)), totals) == list(
        totals.values()
    )


def test_normal_quantile_is_accurate_in_extreme_tails(evaluate):
    cases = {
        p: NormalDist().inv_cdf(p)
        for p in (1e-300, 1e-13, 1e-6, 0.02, 0.075, 0.3, 0.5, 0.93, 1 - 1e-12)
    }
    assert evaluate(distributions.normal_quantile, cases) == pytest.approx(
        list(cases.values()), rel=1e-14
    )


def test_logistic_is_stable_for_extreme_log_odds(evaluate):
    cases = {0.0: 0.5, -1000.0: 0.0, 1000.0: 1.0}
    assert evaluate(distributions.logistic, cases) == list(cases.values())
