"""Response variables: definitions, row validation rules and descriptive statistics before fitting."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    count,
    count_if,
    explode,
    expr,
    lead,
    lit,
    map_from_arrays,
    percentile_approx,
    stddev_samp,
    struct,
)

from coppice.functions.aggregates import standard_error
from coppice.operators.keys import union_all
from coppice.operators.ranks import cumulative_value_counts, quantiles
from coppice.protocol import PLOT, SITE_WAVE, VISIT


class Response(NamedTuple):
    """A response variable with its family, source column in the summary and, if binomial, trials column."""

    name: str
    family: str
    column: str
    trials: str | None = None


PLOT_RESPONSES = (
    Response("species_rich", "negbinomial", "species_rich"),
    Response("stem_count", "negbinomial", "stem_count"),
    Response("tree_richness", "poisson", "tree_richness"),
    Response("species_shannon", "gaussian", "species_shannon"),
    Response("mean_basal_area", "gamma", "mean_basal_area"),
    Response("forb_cover", "hurdle_gamma", "forb_cover"),
    Response("fern_cover", "hurdle_gamma", "fern_cover"),
    Response("grass_cover", "hurdle_gamma", "grass_cover"),
    Response("wood_cover", "hurdle_gamma", "wood_cover"),
    Response("bramble", "hurdle_gamma", "bramble"),
    Response("awi_share", "binomial", "awi_rich", trials="species_rich"),
    Response("regen", "bernoulli", "regen"),
    Response("ash_regen", "bernoulli", "ash_regen"),
)
SITE_RESPONSES = (
    Response("site_richness", "negbinomial", "species_rich"),
    Response("site_awi_share", "binomial", "awi_rich", trials="species_rich"),
)
RESPONSES = {response.name: response for response in PLOT_RESPONSES + SITE_RESPONSES}

# A summary table at visit or site-wave grain, paired with the responses derived from it.
Grain = tuple[DataFrame, Sequence[Response]]

PERCENTS = (1, 5, 25, 50, 75, 95, 99)
ZERO_TOLERANCE = 1e-9


def _drop_reason(response: Response) -> str:
    """Build SQL that returns the first reason to exclude a summary row from a fit, or null if the row is valid."""
    y = response.column
    rules = {"no value": f"{y} IS NULL"}
    if response.family != "bernoulli":
        rules["no survey day"] = "yday IS NULL"
    if response.family in ("poisson", "negbinomial", "binomial"):
        rules["negative count"] = f"{y} < 0"
    if response.family == "gamma":
        rules["not positive"] = f"{y} <= 0"
    if response.family == "binomial":
        rules["more successes than trials"] = f"{y} > {response.trials}"
        rules["no indicator region"] = "awi_region IS NULL"
    cases = " ".join(
        f"WHEN {condition} THEN '{reason}'" for reason, condition in rules.items()
    )
    return f"CASE {cases} END"


def response_rows(grains: Iterable[Grain], extra_cols: Sequence[str] = ()) -> DataFrame:
    """Unpivot to one row per summary row and response, with an exclusion ``reason`` for invalid rows."""

    def build_struct_sql(response: Response) -> str:
        return f"""struct('{response.name}' AS response, '{response.family}' AS family,
                          double({response.column}) AS y, bigint({response.trials or "NULL"}) AS trials,
                          {_drop_reason(response)} AS reason)"""

    unpivoted = (
        summary.selectExpr(
            *VISIT,
            f"inline(array({', '.join(map(build_struct_sql, responses))}))",
            *extra_cols,
        )
        for summary, responses in grains
    )
    return union_all(unpivoted)


def usable_rows(grains: Iterable[Grain], extra_cols: Sequence[str] = ()) -> DataFrame:
    return response_rows(grains, extra_cols).filter("reason IS NULL").drop("reason")


def response_columns(grains: Iterable[Grain]) -> DataFrame:
    """Build the wide-format model input: one column per response, null where the row is invalid for it.

    Keeping a visit's responses in one row lets a single scan update all their fits.
    """
    source_cols = {response.column for response in RESPONSES.values()}
    return union_all(
        summary.selectExpr(
            *(name for name in summary.columns if name not in source_cols),
            *(
                f"if({_drop_reason(r)} IS NULL, double({r.column}), NULL) AS {r.name}"
                for r in responses
            ),
            *(f"{r.trials} AS {r.name}_trials" for r in responses if r.trials),
        )
        for summary, responses in grains
    )


def dropped_rows(grains: Iterable[Grain]) -> DataFrame:
    """Count excluded rows by response and reason."""
    dropped = response_rows(grains).filter("reason IS NOT NULL")
    return dropped.groupBy("response", "reason").agg(count("*").alias("n_rows"))


def _observations(
    df: DataFrame, names: Sequence[str], extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Select the named columns from :func:`response_columns` output, converting binomial responses to proportions."""
    values = (
        (
            f"try_divide({name}, {name}_trials) AS {name}"
            if RESPONSES[name].trials
            else name
        )
        for name in names
    )
    return df.selectExpr(*VISIT, *extra_cols, *values)


def wave_means(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Compute sample sizes, mean, standard deviation, exact median and zero count per response and wave.

    ``df`` is read three times, and each pass pre-aggregates before shuffling by response.
    """
    keys, names = ["response", "wave"], list(names)
    unpivoted = (
        _observations(df, names)
        .unpivot("wave", names, "response", "y")
        .filter("y IS NOT NULL")
    )
    moments = unpivoted.groupBy(keys).agg(
        count("*").alias("n_rows"),
        avg("y").alias("mean_y"),
        stddev_samp("y").alias("sd_y"),
        count_if(F.abs("y") < ZERO_TOLERANCE).alias("n_zero"),
    )
    medians = quantiles(
        cumulative_value_counts(unpivoted, keys, "y"), keys, "y", {"median_y": 0.5}
    )
    per_site = df.groupBy(SITE_WAVE).agg(*(count(name).alias(name) for name in names))
    site_counts = (
        per_site.unpivot("wave", names, "response", "n")
        .groupBy(keys)
        .agg(expr("count_if(n > 0) AS n_sites"))
    )
    joined = moments.join(site_counts, keys).join(medians, keys)
    return joined.select(
        *keys, "n_rows", "n_sites", "mean_y", "sd_y", "median_y", "n_zero"
    )


def paired_change(
    df: DataFrame, names: Sequence[str], group_cols: Sequence[str]
) -> DataFrame:
    """Compute the mean within-plot change in each response between consecutive waves.

    Pairing removes time-invariant differences between plots. Visits are paired once for all responses.
    """
    next_visit = lead(struct("wave", *names)).over(
        Window.partitionBy(PLOT).orderBy("wave")
    )
    return (
        _observations(df, names, group_cols)
        .withColumn("later", next_visit)
        .filter("later.wave = wave + 1")
        .selectExpr(
            "wave AS from_wave",
            *group_cols,
            *(f"later.{name} - {name} AS {name}" for name in names),
        )
        .unpivot(["from_wave", *group_cols], None, "response", "change")
        .filter("change IS NOT NULL")
        .groupBy("response", "from_wave", *group_cols)
        .agg(
            count("*").alias("n_plots"),
            avg("change").alias("mean_change"),
            standard_error("change").alias("std_error"),
        )
    )


def sketch_quantiles(
    df: DataFrame, percents: Sequence[int] = PERCENTS, accuracy: int = 2000
) -> DataFrame:
    """Estimate percentiles per response and wave using a mergeable sketch with rank error ``1 / accuracy``."""
    percentiles = df.groupBy("response", "wave").agg(
        count("*").alias("n_rows"),
        percentile_approx("y", [percent / 100 for percent in percents], accuracy).alias(
            "values"
        ),
    )
    entries = explode(map_from_arrays(lit(list(percents)), "values")).alias(
        "percent", "value"
    )
    return percentiles.select("*", entries).select(
        "response", "wave", "percent", "n_rows", "value"
    )
