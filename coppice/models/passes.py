"""Compute the log-likelihood, gradient and information of many parts in one pass (one Spark job) over a panel.

Tasks emit *partial sums*: arrays keyed by part, region and site, which are then summed by key.

========================  ==========================================================================
(part, region, site)      one piece of a split site, integrated once all pieces are summed
(part, region, no site)   complete sites of a region, integrated once all its sites are summed
(part, neither)           fully integrated totals
(~part, no region, site)  expansion point for all pieces of a split site in the next pass
========================  ==========================================================================

Each level is aggregated and finalised after its own shuffle. If the panel has only a few groups that
span partitions, their sums are collected to the driver instead, which avoids those stages.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from coppice.models import integrals
from coppice.models.integrals import PlotLikelihoods, SiteLikelihoods
from coppice.models.panel import Block, Panel, read_blocks
from coppice.models.priors import Quadratic
from coppice.models.spec import Part

# Maximum number of tasks, and of split sites plus regions, whose sums are collected directly to the driver.
MAX_COLLECTED_TASKS = 16
MAX_COLLECTED_GROUPS = 128
# Tree aggregation fan-in: with more tasks than this, sums are first merged in groups of this many tasks.
TASKS_PER_MERGE = 1024
# Integrating this many sites costs about the same as one, so sites are buffered across a task's blocks.
MAX_BUFFERED_SITES = 512

KEY = ("part", "region", "site_no")
SUMS_SCHEMA = "part int, region string, site_no bigint, numbers binary"

RegionEffects = Mapping[str, tuple[float, float]]
# Per split site, stacked column-wise: the mode of its effects at theta = 0, their skew covariance, and the
# negative Jacobian of the mode with respect to theta.
SplitSites = Mapping[int, np.ndarray]


class Trial(NamedTuple):
    """A part, the parameters to evaluate it at, and the previous pass's estimates for groups that span partitions."""

    part: Part
    theta: np.ndarray
    regions: RegionEffects = {}
    sites: SplitSites = {}

    def site_priors(
        self, regions: Sequence[str | None]
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the prior mean and covariance of the combined site and region effects for sites in these regions."""
        factor = self.part.site_factor(self.theta)
        mean = np.zeros((len(regions), len(factor)))
        covariance = np.tile(factor @ factor.T, (len(regions), 1, 1))
        if "region" in self.part.spreads:
            default_prior = (0.0, self.part.spread(self.theta, "region") ** 2)
            mean[:, 0], variance = np.transpose(
                [self.regions.get(region, default_prior) for region in regions]
            )
            covariance[:, 0, 0] += variance
        return mean, covariance


class Evaluation(NamedTuple):
    """The result of evaluating a trial. ``settled`` is true if the modes of all site and plot effects converged."""

    likelihood: Quadratic
    n_rows: int
    n_sites: int
    settled: bool
    regions: RegionEffects
    sites: SplitSites


class PartialSums(dict):
    """Arrays keyed by (part, region, site), convertible to and from rows of :data:`SUMS_SCHEMA`."""

    def add(self, key: tuple, values: np.ndarray) -> None:
        self[key] = self.get(key, 0.0) + np.ravel(values)

    def to_batch(self) -> pa.RecordBatch:
        key_types = (pa.int32(), pa.string(), pa.int64())
        keys = [
            pa.array([key[i] for key in self], dtype)
            for i, dtype in enumerate(key_types)
        ]
        payloads = pa.array([array.tobytes() for array in self.values()], pa.binary())
        return pa.record_batch([*keys, payloads], [*KEY, "numbers"])

    @classmethod
    def of(cls, batches: Iterable[pa.RecordBatch]) -> PartialSums:
        sums = cls()
        for batch in batches:
            for *key, payload in zip(*batch.to_pydict().values()):
                sums.add(tuple(key), np.frombuffer(payload))
        return sums


class _TaskSums(PartialSums):
    """Partial sums for one task. They are incomplete until the buffered sites have been flushed."""

    def __init__(self):
        super().__init__()
        self._waiting: dict[tuple, tuple[Trial, list[np.ndarray]]] = {}

    def add_sites(
        self, index: int, trial: Trial, region: str | None, packed: np.ndarray
    ) -> None:
        _, buffered = self._waiting.setdefault((index, region), (trial, []))
        buffered.append(packed)
        if sum(map(len, buffered)) >= MAX_BUFFERED_SITES:
            self._integrate(index, region)

    def flush(self) -> None:
        for key in list(self._waiting):
            self._integrate(*key)

    @contextmanager
    def guarded(self, index: int, trial: Trial) -> Iterator[None]:
        try:
            yield
        except np.linalg.LinAlgError:
            # Score a trial that overflows as -inf, so the search backtracks as it would from any worse trial.
            self.add(
                (index, None, None), _pack(_constant_quadratic(-np.inf), trial.part)
            )

    def _integrate(self, index: int, region: str | None) -> None:
        trial, buffered = self._waiting.pop((index, region))
        with self.guarded(index, trial):
            _add_whole_sites(index, trial, region, np.concatenate(buffered), self)


def evaluate(panel: Panel, trials: Sequence[Trial]) -> list[Evaluation]:
    """Evaluate all trials in one scan of the panel."""
    sums_df = merge_task_sums(
        panel, panel.scan(partial(_scan_partition, trials, panel.grouped), SUMS_SCHEMA)
    )
    has_many_groups = panel.split_sites + panel.regions > MAX_COLLECTED_GROUPS
    if has_many_groups:
        sums_df = reduce_sums(sums_df, *KEY, close=partial(_finalise_sites, trials))
    if panel.regions > MAX_COLLECTED_GROUPS:
        sums_df = reduce_sums(sums_df, *KEY, close=partial(_finalise_regions, trials))
    if has_many_groups or panel.tasks > MAX_COLLECTED_TASKS:
        sums_df = reduce_sums(sums_df, *KEY)

    sums = PartialSums.of(sums_df.toArrow().to_batches())
    with np.errstate(all="ignore"):
        _finalise_sites(trials, sums)
        regions = _finalise_regions(trials, sums)
    results, sites = [], [{} for _ in trials]
    for (index, _, site_no), values in sums.items():
        if index < 0:
            sites[~index][site_no] = values.reshape(
                len(trials[~index].part.site_effects), -1
            )
    for index, (part, *_) in enumerate(trials):
        values = sums.get((index, None, None), _pack(_constant_quadratic(0.0), part))
        n_rows, n_sites, unsettled = map(int, values[:3])
        results.append(
            Evaluation(
                _unpack(values, part),
                n_rows,
                n_sites,
                not unsettled,
                regions[index],
                sites[index],
            )
        )
    return results


def merge_task_sums(panel: Panel, sums_df: DataFrame) -> DataFrame:
    if panel.tasks <= TASKS_PER_MERGE:
        return sums_df
    return reduce_sums(
        sums_df, expr(f"spark_partition_id() div {TASKS_PER_MERGE}"), "part"
    )


def reduce_sums(
    sums_df: DataFrame,
    *partition_keys: Column | str,
    close: Callable[[PartialSums], object] | None = None,
) -> DataFrame:
    def combine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = PartialSums.of(batches)
        if close:
            with np.errstate(all="ignore"):
                close(sums)
        yield sums.to_batch()

    return sums_df.repartition(*partition_keys).mapInArrow(combine, SUMS_SCHEMA)


def _scan_partition(
    trials: Sequence[Trial], grouped: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    sums = _TaskSums()
    sums_by_fold = defaultdict(_TaskSums)
    trial_groups = _group_fold_trials(trials) if grouped else []
    shared_indices = {index for _, members in trial_groups for index in members}
    with np.errstate(all="ignore"):
        for block in read_blocks(batches, grouped):
            fold_blocks = block.by_fold() if trial_groups else {}
            for fold, fold_block in fold_blocks.items():
                for group_index, (trial, _) in enumerate(trial_groups):
                    _scan_block(
                        fold_block, grouped, group_index, trial, sums_by_fold[fold]
                    )
            for index, trial in enumerate(trials):
                if not (fold_blocks and index in shared_indices):
                    _scan_block(block, grouped, index, trial, sums)
        sums.flush()
        for fold, fold_sums in sums_by_fold.items():
            fold_sums.flush()
            for (group_index, *region_site_key), values in fold_sums.items():
                for index in trial_groups[group_index][1]:
                    if trials[index].part.model.holdout != fold:
                        sums.add((index, *region_site_key), values)
    yield sums.to_batch()


def _group_fold_trials(trials: Sequence[Trial]) -> list[tuple[Trial, list[int]]]:
    """Group trials that differ only in their holdout fold, as (trial without a holdout, trial indices) pairs.

    Cross-validation refits start this way, so each fold is evaluated once and reused by every refit that trains on it.
    """
    groups = {}
    for index, trial in enumerate(trials):
        model = trial.part.model
        if model.holdout:
            full_data_part = replace(model, holdout=None).parts[
                model.parts.index(trial.part)
            ]
            key = (
                full_data_part,
                trial.theta.tobytes(),
                id(trial.regions),
                id(trial.sites),
            )
            groups.setdefault(key, (trial._replace(part=full_data_part), []))[1].append(
                index
            )
    return [(trial, members) for trial, members in groups.values() if len(members) > 1]


def _scan_block(
    block: Block, grouped: bool, index: int, trial: Trial, sums: _TaskSums
) -> None:
    with sums.guarded(index, trial):
        (_scan_sites if grouped else _scan_rows)(block, index, trial, sums)


def _scan_rows(block: Block, index: int, trial: Trial, sums: PartialSums) -> None:
    data = block.observations(trial.part)
    total = integrals.sum_log_likelihood(trial.part, trial.theta, data)
    sums.add((index, None, None), _pack(total, trial.part, n_rows=data.seen.sum()))


class BlockSites(NamedTuple):
    """A block's sites, or pieces of split sites, for one part, with plot effects integrated out."""

    site_no: list[int]
    region: list[str | None]
    pieces: np.ndarray
    n_rows: np.ndarray
    likelihoods: SiteLikelihoods
    total: Quadratic
    settled: bool
    mode_terms: np.ndarray

    def add_pieces(
        self, index: int, terms: np.ndarray, sums: PartialSums
    ) -> dict[str | None, list[int]]:
        """Add the ``terms`` of split sites to ``sums`` and return the indices of unsplit sites, grouped by region."""
        unsplit_by_region = {}
        for i, (site_no, region, n_pieces) in enumerate(
            zip(self.site_no, self.region, self.pieces.tolist())
        ):
            if n_pieces > 1:
                sums.add((index, region, site_no), terms[i])
            else:
                unsplit_by_region.setdefault(region, []).append(i)
        return unsplit_by_region


def integrate_block_plots(block: Block, trial: Trial) -> BlockSites | None:
    """Integrate out a block's plot effects. Return None if the block has no rows for the part."""
    part, theta, *_ = trial
    data = block.observations(part)
    if not len(data.units):
        return None
    plots = PlotLikelihoods(part, theta, data, block.piece_of_unit)
    first_plots = data.units[plots.site_starts]
    site_no = block.labels("site_no", first_plots).to_pylist()
    pieces = block.labels("pieces", first_plots).to_numpy()
    regions = (
        block.labels("awi_region", first_plots).to_pylist()
        if "region" in part.spreads
        else [None] * len(pieces)
    )

    mean, prior = trial.site_priors(regions)
    fixed_covariance = np.zeros_like(prior)
    for i in np.flatnonzero(pieces > 1):
        if site_no[i] in trial.sites:
            mode_at_zero, fixed_covariance[i], neg_jacobian = np.hsplit(
                trial.sites[site_no[i]], [1, 1 + mean.shape[1]]
            )
            mean[i], prior[i] = (
                mode_at_zero[:, 0] - neg_jacobian @ theta[: neg_jacobian.shape[1]],
                0.0,
            )

    total, likelihoods = integrals.integrate_plots(
        plots, mean, prior, pieces, fixed_covariance
    )
    n_rows = plots.per_site(data.seen.sum(axis=0))
    return BlockSites(
        site_no,
        regions,
        pieces,
        n_rows,
        likelihoods,
        total,
        plots.settled,
        plots.mode_terms,
    )


def _scan_sites(block: Block, index: int, trial: Trial, sums: _TaskSums) -> None:
    if sites := integrate_block_plots(block, trial):
        sums.add(
            (index, None, None),
            _pack(
                sites.total, trial.part, sites.n_rows.sum(), unsettled=not sites.settled
            ),
        )
        packed = sites.likelihoods.packed()
        terms = np.concatenate([sites.mode_terms, packed], axis=2)
        for region, site_indices in sites.add_pieces(index, terms, sums).items():
            sums.add_sites(index, trial, region, packed[site_indices])


def _add_whole_sites(
    index: int, trial: Trial, region: str | None, packed: np.ndarray, sums: PartialSums
) -> None:
    sites = SiteLikelihoods.unpack(packed, trial.part)
    eval_points = (0.0,) if region is None else integrals.REGION_EVAL_POINTS
    totals = [
        integrals.integrate_sites(sites, trial.part, trial.theta, effect)
        for effect in eval_points
    ]
    sums.add(
        (index, region, None),
        [_pack(total, trial.part, n_sites=len(packed)) for total in totals],
    )


def _finalise_sites(trials: Sequence[Trial], sums: PartialSums) -> None:
    for index, region, site_no in [
        key for key in sums if key[0] >= 0 and key[2] is not None
    ]:
        trial = trials[index]
        n_effects = len(trials[index].part.site_effects)
        terms = sums.pop((index, region, site_no)).reshape(1, n_effects, -1)
        mode_h, mode_A, packed = np.split(terms, [1, 1 + n_effects], axis=2)
        _add_whole_sites(index, trial, region, packed, sums)
        (_, A, B, *_), (mean, prior) = SiteLikelihoods.unpack(
            packed, trial.part
        ), trial.site_priors([region])
        neg_jacobian = integrals.posterior_covariance(prior, A) @ B
        mode_at_zero = (
            integrals.posterior_mean(mean, prior, mode_h[:, :, 0], mode_A)
            + neg_jacobian @ trial.theta[: B.shape[2]]
        )
        expansion = (
            mode_at_zero[:, :, None],
            integrals.skew_covariance(trial.part, prior, A),
            neg_jacobian,
        )
        sums.add((~index, None, site_no), np.concatenate(expansion, axis=2))


def _finalise_regions(
    trials: Sequence[Trial], sums: PartialSums
) -> list[RegionEffects]:
    effects = [{} for _ in trials]
    for index, region, _ in [key for key in sums if key[1] is not None]:
        part, theta, *_ = trials[index]
        point_sums = np.split(
            sums.pop((index, region, None)), len(integrals.REGION_EVAL_POINTS)
        )
        sd = part.spread(theta, "region")
        total, mean, variance = integrals.integrate_region(
            [_unpack(packed, part) for packed in point_sums], sd
        )
        sums.add((index, None, None), _pack(total, part, n_sites=point_sums[0][1]))
        effects[index][region] = (mean, variance)
    return effects


def _constant_quadratic(value: float) -> Quadratic:
    return Quadratic(value, np.zeros(0), np.zeros((0, 0)))


def _pack(
    total: Quadratic,
    part: Part,
    n_rows: float = 0,
    n_sites: float = 0,
    unsettled: bool = False,
) -> np.ndarray:
    """Flatten the counts, value and derivatives into one array, zero-padded for higher-level parameters."""
    n_params = len(total.gradient)
    derivatives = np.zeros((part.size + 1, part.size))
    derivatives[0, :n_params], derivatives[1 : n_params + 1, :n_params] = (
        total.gradient,
        total.information,
    )
    return np.concatenate(
        [[n_rows, n_sites, unsettled, total.value], derivatives.ravel()]
    )


def _unpack(packed: np.ndarray, part: Part) -> Quadratic:
    derivatives = packed[4:].reshape(part.size + 1, part.size)
    return Quadratic(packed[3], derivatives[0], derivatives[1:])
