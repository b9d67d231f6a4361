"""Shared infrastructure for model fitting jobs: input data, storage and resumable cross-validation."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from coppice.models import validation
from coppice.models.fitting import Fit
from coppice.models.levels import level_dictionary, with_levels
from coppice.models.panel import Panel
from coppice.models.spec import Model
from coppice.models.store import ModelStore, digest
from coppice.operators.keys import join_group_aggregates
from coppice.session import create_literal_table, materialise_as_parquet, run_once
from coppice.sources.files import Folder
from coppice.sources.tables import TableStore

ESTIMATES_SCHEMA = """response string, parameter string, estimate double, std_error double,
                      n_rows bigint, n_sites bigint, converged boolean"""
_SCORED = "_SCORED"


class FitJob:
    """Fit models to one dataset and persist them in ``fits``, alongside the job's result tables.

    ``load_rows`` builds the model frame and is called only if there is unfinished work. ``cohort``
    identifies that frame, so fits of the same model to different subsets of one input do not collide.
    ``stored_rows`` indicates that the frame is already backed by checkpoints.
    """

    def __init__(
        self,
        tables: TableStore,
        cohort: str,
        load_rows: Callable[[], DataFrame],
        models: Sequence[Model],
        stored_rows: bool = False,
    ):
        self.spark = tables.spark
        self.tables = tables
        self.models = list(models)
        self.store = ModelStore(
            self.spark, tables.folder / "fits", f"{tables.input_version} {cohort}"
        )
        self._panel = run_once(
            lambda: Panel(load_rows(), self.models, stored=stored_rows)
        )
        self._fits = run_once(lambda: self.fit(self.models))

    @property
    def panel(self) -> Panel:
        return self._panel()

    @property
    def fits(self) -> list[Fit]:
        return self._fits()

    def fit(
        self, models: Sequence[Model], warm_starts: Mapping[Model, Fit] | None = None
    ) -> list[Fit]:
        return self.store.fit(models, lambda: self.panel, warm_starts)

    def results(self, *settings: object) -> TableStore:
        """Return the job's result store, whose tables are invalidated when the models or ``settings`` change."""
        return self.tables.depending_on(
            digest(repr([*map(self.store.fit_id, self.models), *settings]))
        )

    def estimates(self) -> DataFrame:
        """Return the estimates, with one row per response and parameter."""
        rows = []
        for fit in self.fits:
            response, std_errors, fit_stats = (
                fit.model.response,
                fit.std_errors,
                (fit.n_rows, fit.n_sites, fit.converged),
            )
            rows += [
                (response, name, value, std_errors.get(name), *fit_stats)
                for name, value in fit.estimates.items()
            ]
        return create_literal_table(self.spark, rows, ESTIMATES_SCHEMA)


def job_with_levels(
    tables: TableStore,
    cohort: str,
    load_rows: Callable[[], DataFrame],
    models: Sequence[Model],
) -> tuple[FitJob, DataFrame]:
    """Resolve any missing factor levels and return the job and its persisted ``factor_levels`` table."""
    get_model_frame = run_once(lambda: materialise_as_parquet(load_rows()))
    model_tables = tables.depending_on(
        digest(repr([cohort, *(model.description for model in models)]))
    )
    factor_levels = model_tables.ensure(
        "factor_levels", lambda: level_dictionary(get_model_frame(), models)
    )
    return (
        FitJob(
            tables,
            cohort,
            get_model_frame,
            with_levels(models, factor_levels),
            stored_rows=True,
        ),
        factor_levels,
    )


def cross_validate(
    tables: TableStore,
    cohort: str,
    load_rows: Callable[[], DataFrame],
    variants: Mapping[str, Sequence[Model]],
    seed: int | None = None,
    draws: int = validation.FORECAST_DRAWS,
) -> DataFrame:
    """Compute out-of-fold scores for every visit and variant, with folds grouped by site.

    Fold assignments are persisted, and scores are partitioned by variant and fold. Partitions already
    written for the same input and models are skipped. All refits run as one batch, warm-started from the
    full-data fits. The result of ``load_rows`` is read several times and should be backed by checkpoints.
    """

    def load_rows_with_folds() -> DataFrame:
        df = load_rows()
        folds = tables.write("folds", validation.deal_folds(df, seed=seed))
        return join_group_aggregates(df, folds.select("site_no", "fold"), ["site_no"])

    unique_models = list(
        dict.fromkeys(model for models in variants.values() for model in models)
    )
    job = FitJob(
        tables,
        f"{cohort}, folds from seed {seed}",
        load_rows_with_folds,
        unique_models,
        stored_rows=True,
    )
    markers = {
        (variant, fold): " ".join(
            [variant, str(fold), str(draws), *map(job.store.fit_id, models)]
        )
        for variant, models in variants.items()
        for fold in range(1, validation.FOLDS + 1)
    }
    folder = Folder(
        tables.spark,
        tables.folder / f"scores-{digest(job.store.input_version)}.parquet",
    )
    completed = set(folder.read_text(_SCORED).splitlines()) & set(markers.values())
    if pending := [key for key, marker in markers.items() if marker not in completed]:
        scores = validation.held_out_scores(
            job.panel, _refit(job, variants, pending), draws
        )
        folder.write_text(_SCORED, "\n".join(completed))
        writer = scores.hint("rebalance", "variant", "fold").write.partitionBy(
            "variant", "fold"
        )
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            folder.path, mode="overwrite"
        )
        folder.write_text(_SCORED, "\n".join(markers.values()))
    stored_scores = tables.spark.read.schema(validation.SCORES_SCHEMA).parquet(
        folder.path
    )
    return stored_scores.filter(col("variant").isin(*variants))


def _refit(
    job: FitJob,
    variants: Mapping[str, Sequence[Model]],
    pending: Sequence[tuple[str, int]],
) -> dict[tuple[str, int], list[Fit]]:
    """Refit the equations of each pending (variant, fold) pair with that fold held out."""
    model_folds = {
        (model, fold) for variant, fold in pending for model in variants[variant]
    }
    warm_starts = {
        replace(fit.model, holdout=fold): fit
        for fit in job.fits
        for fold in range(1, validation.FOLDS + 1)
        if (fit.model, fold) in model_folds
    }
    refits = {
        (warm_starts[fit.model].model, fit.model.holdout): fit
        for fit in job.fit(list(warm_starts), warm_starts)
    }
    return {
        (variant, fold): [refits[model, fold] for model in variants[variant]]
        for variant, fold in pending
    }
