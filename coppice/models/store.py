"""Persist fits so that an interrupted run can resume where it left off."""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Callable, Mapping, Sequence

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession

from coppice.models.fitting import Fit, PartFit, fit_models
from coppice.models.mixture import Mixture
from coppice.models.panel import Panel
from coppice.models.spec import Model, Part
from coppice.session import create_literal_table
from coppice.sources.files import Folder

RECORD_SCHEMA = """
    fit_id string, specification string, input_version string, response string, family string,
    n_rows bigint, n_sites bigint, converged boolean, estimates map<string, double>,
    std_errors map<string, double>, levels map<string, array<string>>,
    parts array<struct<theta: array<double>, precision: array<array<double>>, regions: map<string, array<double>>,
                       sites: map<string, array<array<double>>>,
                       n_rows: bigint, n_sites: bigint, passes: int, converged: boolean,
                       mixture: struct<weights: array<double>, centres: array<array<double>>,
                                       axes: array<array<double>>, scales: array<array<double>>,
                                       blur: array<array<double>>>>>"""


class UnusableFitError(ValueError):
    """Raised when saved fits are missing, partially written, or use a design that has no cells."""


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()[:24]


class ModelStore:
    """A directory of JSON Lines files, with one record per fit, that Spark can read as a table.

    A saved fit is reused only if both its specification and its input version are unchanged.
    Files are published atomically, so readers never see a partially written fit.
    """

    def __init__(self, spark: SparkSession, path: str, input_version: str):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.input_version = input_version
        self.reused: set[Model] = set()

    def fit_id(self, model: Model) -> str:
        return digest(f"{self.input_version} {model.description}")

    def fit(
        self,
        models: Sequence[Model],
        get_panel: Callable[[], Panel],
        warm_starts: Mapping[Model, Fit] | None = None,
    ) -> list[Fit]:
        """Return the fits of ``models``, fitting any that are not yet saved and saving each as soon as it finishes.

        ``get_panel`` is called only if at least one model needs fitting.
        """
        fits = self._load(models)
        self.reused.update(fits)
        missing = [model for model in models if model not in fits]
        if missing:
            fits |= fit_models(get_panel(), missing, warm_starts, self._save)
        return [fits[model] for model in models]

    def records(self, models: Sequence[Model]) -> DataFrame:
        """Return the saved records of ``models``, with a ``reused`` flag marking this instance's cache hits."""
        reuse_flags = [
            (self.fit_id(model), model in self.reused)
            for model in dict.fromkeys(models)
        ]
        requested_df = create_literal_table(
            self.spark, reuse_flags, "fit_id string, reused boolean"
        )
        return (
            self.spark.read.schema(RECORD_SCHEMA)
            .json(self.folder.path)
            .join(requested_df, "fit_id")
        )

    def _load(self, models: Sequence[Model]) -> dict[Model, Fit]:
        if not any(name.startswith("fits-") for name in self.folder.names()):
            return {}
        models_by_id = {self.fit_id(model): model for model in models}
        fits = {}
        for fit_id, saved_parts in (
            self.records(models).select("fit_id", "parts").collect()
        ):
            model = models_by_id[fit_id]
            fits[model] = Fit(
                model, tuple(map(_deserialise_part_fit, model.parts, saved_parts))
            )
        return fits

    def _save(self, fits: Sequence[Fit]) -> None:
        lines = [
            json.dumps(self._record(fit), default=np.ndarray.tolist) for fit in fits
        ]
        self.folder.publish_text(f"fits-{uuid.uuid4().hex}.json", "\n".join(lines))

    def _record(self, fit: Fit) -> dict:
        return {
            "fit_id": self.fit_id(fit.model),
            "specification": fit.model.description,
            "input_version": self.input_version,
            "response": fit.model.response,
            "family": fit.model.family,
            "n_rows": fit.n_rows,
            "n_sites": fit.n_sites,
            "converged": fit.converged,
            "estimates": fit.estimates,
            "std_errors": fit.std_errors,
            "levels": {factor.name: factor.levels for factor in fit.model.factors},
            "parts": list(map(_serialise_part_fit, fit.parts)),
        }


def _serialise_part_fit(fitted: PartFit) -> dict:
    fields = fitted._asdict() | {"mixture": fitted.mixture and fitted.mixture._asdict()}
    del fields["part"]
    return fields


def _deserialise_part_fit(part: Part, saved: Row) -> PartFit:
    arrays = {
        "theta": np.array(saved.theta),
        "precision": np.array(saved.precision),
        "sites": {
            int(site_no): np.array(centre) for site_no, centre in saved.sites.items()
        },
        "mixture": saved.mixture and Mixture(*map(np.array, saved.mixture)),
    }
    return PartFit(part, **saved.asDict() | arrays)
