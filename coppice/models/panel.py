"""Input data for a set of models, partitioned once so that every later pass can scan it without a shuffle."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    count,
    count_if,
    expr,
    pmod,
    xxhash64,
)

from coppice.models.design import LEVEL_SPAN_PATTERN, term_sql
from coppice.models.matrix import DesignMatrix
from coppice.models.spec import Model, Part
from coppice.operators.keys import broadcast_if_small
from coppice.protocol import PLOT, VISIT
from coppice.session import materialise

# Large sites are salted by plot into pieces for different tasks, which does not change the fit. The piece size grows
# with the panel from PIECE_ROWS to MAX_TASK_ROWS, so at most SPLIT_SITES sites, or one per task, are split.
PIECE_ROWS, SPLIT_SITES = 2048, 1024
# Minimum work (rows times fits) that justifies another task, and maximum rows per task.
MIN_TASK_WORK = 2_500
MAX_TASK_ROWS = 1_000_000
# Aggregate by combination of factor levels if a block has at most this many; their pairs must fit in a table.
MAX_CELLS = 512
# Just under the upper limit of glibc's dynamic mmap threshold.
HEAP_BYTES = 31 << 20

Batches = Iterator[pa.RecordBatch]


class Panel:
    """The numeric columns that ``models`` need, checkpointed in evenly sized partitions.

    ``df`` has any number of rows per plot and wave, with one column per response that is null where the
    response should be ignored. A binomial response also needs ``<response>_trials``, a region effect needs
    ``awi_region`` and a holdout needs ``fold``. Site-level rows have a null ``plot_no``.

    For models with group effects, the rows of a plot, and the plots of a site or of one piece of a
    large site, are contiguous within one partition. Callers should therefore aggregate a plot's duplicate rows
    and use the count as the model's ``weights``. Set ``stored`` if ``df`` is cheap to re-read, to skip the
    checkpoint before repartitioning.

    The checkpoint holds serialised Arrow batches to avoid decoding and converting each row on every pass.
    """

    def __init__(
        self,
        df: DataFrame,
        models: Sequence[Model],
        piece_rows: int = PIECE_ROWS,
        stored: bool = False,
    ):
        self.spark = df.sparkSession
        self.grouped = any(model.groups for model in models)
        fold_columns = ["fold"] if "fold" in df.columns else []
        panel_df = df.select(*_required_columns(models), *fold_columns)
        panel_df = panel_df if stored else materialise(panel_df)
        self.moments = _response_moments(panel_df, models)
        self.n_rows = self.moments["n_rows"]
        piece_rows = max(piece_rows, min(self.n_rows // SPLIT_SITES, MAX_TASK_ROWS))
        group_stats = (
            _group_sizes(panel_df, piece_rows) if self.grouped else (None, 0, 0)
        )
        self.largest_site, self.split_sites, self.regions = group_stats

        parts = sum(len(model.parts) for model in models)
        self.tasks = task_count(
            self.n_rows, parts, self.spark.sparkContext.defaultParallelism
        )
        if self.grouped:
            salted_df = _with_site_salt(panel_df, piece_rows, self.split_sites)
            partitioned_df = salted_df.repartition(self.tasks, "site_no", "piece")
            panel_df = partitioned_df.sortWithinPartitions(
                "site_no", "piece", "plot_no", "wave"
            )
        else:
            panel_df = panel_df.repartition(self.tasks, *PLOT)
        self._packed = materialise(
            panel_df.mapInArrow(_serialise_batches, "batch binary")
        )
        self.rows = self.scan(iter, panel_df.schema.toDDL())

    def scan(self, func: Callable[[Batches], Batches], schema: str) -> DataFrame:
        """Apply ``func`` to the Arrow batches of each partition."""
        return self._packed.mapInArrow(
            lambda serialised: func(_deserialise_batches(serialised)), schema
        )


def task_count(n_rows: int, parts: int, cores: int) -> int:
    """Return the number of tasks per pass, balanced across cores because a pass waits for its slowest task."""
    busy_cores = min(ceil(n_rows * parts / MIN_TASK_WORK), cores)
    min_tasks = ceil(n_rows / MAX_TASK_ROWS)
    return max(
        2,
        busy_cores,
        cores * ceil(min_tasks / cores) if min_tasks > cores else min_tasks,
    )


def _serialise_batches(batches: Batches) -> Batches:
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    for batch in batches:
        with pa.ipc.new_stream(
            sink := pa.BufferOutputStream(), batch.schema, options=options
        ) as writer:
            writer.write_batch(batch)
        yield pa.record_batch({"batch": [sink.getvalue().to_pybytes()]})


def _deserialise_batches(serialised: Batches) -> Batches:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    for batch in serialised:
        for payload in batch["batch"]:
            yield from pa.ipc.open_stream(payload.as_py(), options=options)


def predictor_columns(models: Sequence[Model]) -> dict[str, Column]:
    """Return the input columns for the models' design matrices. Each factor is encoded as a single level index."""
    factors = [
        factor
        for model in models
        for factor in model.factors
        if factor.name in model.predictors
    ]
    if unknown := {factor.name for factor in factors if factor.levels is None}:
        raise ValueError(
            f"the levels of {', '.join(sorted(unknown))} have not been found yet"
        )
    covariates = dict.fromkeys(name for model in models for name in model.covariates)
    level_indices = {factor.key: factor.position() for factor in dict.fromkeys(factors)}
    return {name: expr(term_sql(name)) for name in covariates} | level_indices


def _required_columns(models: Sequence[Model]) -> list[Column | str]:
    measures = dict.fromkeys(
        name
        for model in models
        for name in (model.response, model.trials, model.weights)
        if name
    )
    numeric_columns = predictor_columns(models) | {
        name: expr(term_sql(name)) for name in measures
    }
    has_region_effect = any(model.groups and model.groups.region for model in models)
    region = expr("awi_region" if has_region_effect else "string(NULL) AS awi_region")
    return [
        *VISIT,
        region,
        *(
            column.alias(name)
            for name, column in numeric_columns.items()
            if name not in VISIT
        ),
    ]


def _response_moments(df: DataFrame, models: Sequence[Model]) -> Row:
    """Compute the row count and the per-response summary statistics used to choose starting values."""
    moments = {}
    for model in models:
        response = f"`{model.response}`"
        sql_by_family = {
            "hurdle_gamma": f"nullif({response}, 0)",
            "binomial": f"try_divide({response}, `{model.trials}`)",
        }
        value = sql_by_family.get(model.family, response)
        moments[
            model.response
        ] = f"""struct(avg({value}) AS mean, var_pop({value}) AS variance,
                                             avg(double({response} = 0)) AS zeros) AS {response}"""
    return df.selectExpr("count(*) AS n_rows", *moments.values()).first()


def _group_sizes(df: DataFrame, piece_rows: int) -> Row:
    """Return the largest site's row count and the counts of groups that span partitions: split sites and regions."""
    sites_df = df.groupBy("site_no").agg(
        count("*").alias("n"), F.max("awi_region").alias("region")
    )
    return sites_df.agg(
        F.max("n"), count_if(col("n") > piece_rows), approx_count_distinct("region")
    ).first()


def _with_site_salt(df: DataFrame, piece_rows: int, n_split_sites: int) -> DataFrame:
    if not n_split_sites:
        return df.selectExpr("*", "1L AS pieces", "0L AS piece")
    piece_counts_df = df.groupBy("site_no").agg(
        F.ceil(count("*") / piece_rows).alias("pieces")
    )
    large_sites_df = broadcast_if_small(
        piece_counts_df.filter("pieces > 1"), n_split_sites
    )
    joined_df = df.join(large_sites_df, "site_no", "left").fillna({"pieces": 1})
    return joined_df.withColumn("piece", pmod(xxhash64("plot_no"), "pieces"))


class Observations(NamedTuple):
    """The subset of a block used by one model part.

    ``units`` indexes the block's columns, and ``plot_starts`` holds the offset of each plot within ``units``.
    ``usable`` masks the rows valid for the model, and ``seen`` is each row's frequency weight in this part's
    likelihood: for example, zero responses have no weight in the positive part of a hurdle model.
    """

    units: np.ndarray
    plot_starts: np.ndarray
    waves: np.ndarray
    usable: np.ndarray
    seen: np.ndarray
    y: np.ndarray
    trials: np.ndarray | float
    design: DesignMatrix

    @property
    def ragged(self) -> bool:
        """Whether any plot has more than one unit."""
        return len(self.plot_starts) < len(self.units)

    def per_plot(self, values: np.ndarray) -> np.ndarray:
        """Sum the last axis over each plot's units."""
        return np.add.reduceat(values, self.plot_starts, -1) if self.ragged else values

    def plot_totals(self, values: np.ndarray) -> np.ndarray:
        """Return the :meth:`per_plot` sums, repeated for every unit of each plot."""
        totals = self.per_plot(values)
        return (
            totals
            if totals is values
            else np.repeat(
                totals, np.diff(self.plot_starts, append=len(self.units)), -1
            )
        )


class Block:
    """One Arrow batch of a panel, pivoted into arrays with one row per wave and a variable number of columns per plot.

    A plot occupies as many adjacent columns, or *units*, as its maximum row count in any wave; ``repeat`` indexes
    them. Without group effects, plots are ignored: the arrays have one row and one unit per observation.
    """

    def __init__(self, table: pa.Table, grouped: bool):
        self.table = table
        row_indices = np.arange(len(table))
        self._columns: dict[str, np.ndarray] = {}
        self._design: dict[tuple, tuple] = {}
        if grouped:
            new_piece = _key_boundaries(table, "site_no") | _key_boundaries(
                table, "piece"
            )
            new_plot = new_piece | _key_boundaries(table, "plot_no")
            index_in_wave = row_indices - np.maximum.accumulate(
                row_indices * (new_plot | _key_boundaries(table, "wave"))
            )
            widths = np.maximum.reduceat(index_in_wave, row_indices[new_plot]) + 1
            offsets = np.cumsum(widths) - widths
            self.first_rows = np.repeat(row_indices[new_plot], widths)
            self.repeat = np.arange(len(self.first_rows)) - np.repeat(offsets, widths)
            self.piece_of_unit = np.cumsum(new_piece)[self.first_rows]
            self.waves, wave_indices = np.unique(
                table["wave"].fill_null(0).to_numpy(), return_inverse=True
            )
            self._cells = wave_indices, offsets[np.cumsum(new_plot) - 1] + index_in_wave
        else:
            self.first_rows = row_indices
            self.waves = np.zeros(1, int)
            self._cells = (0, row_indices)

    def __getitem__(self, column: str) -> np.ndarray:
        """Return a data or design column, with NaN where it is null or a unit has no row in the wave."""
        if column not in self._columns:
            head, _, last = column.rpartition(":")
            if head:
                values = self[head] * self[last]
            elif span := LEVEL_SPAN_PATTERN.fullmatch(column):
                level_index = self[span[1]]
                values = 0 * level_index + (
                    (level_index >= int(span[2])) & (level_index <= int(span[3]))
                )
            else:
                values = np.full((len(self.waves), len(self.first_rows)), np.nan)
                values[self._cells] = self.table[column].to_numpy()
            self._columns[column] = values
        return self._columns[column]

    def labels(self, column: str, units: np.ndarray) -> pa.Array:
        """Return the values of a plot-level column, such as a key, for the given units."""
        return self.table[column].take(self.first_rows[units]).combine_chunks()

    def by_fold(self) -> dict[int, Block]:
        """Split into one block per fold. Return an empty dict if any fold is null or a piece spans several folds."""
        folds, new_piece = self.table["fold"], _key_boundaries(
            self.table, "site_no"
        ) | _key_boundaries(self.table, "piece")
        if folds.null_count or (_key_boundaries(self.table, "fold") & ~new_piece).any():
            return {}
        folds = folds.to_numpy()
        return {
            fold: Block(self.table.filter(folds == fold), True)
            for fold in np.unique(folds).tolist()
        }

    def observations(self, part: Part, held_out: bool = False) -> Observations:
        """Return the complete cases in the part's training set or, with ``held_out``, in its holdout set."""
        model = part.model
        if part.columns not in self._design:
            self._design = {
                part.columns: DesignMatrix.of(part.columns, self.__getitem__, MAX_CELLS)
            }
        design, has_predictors = self._design[part.columns]

        y = self[model.response]
        usable = has_predictors & np.isfinite(y)
        if model.holdout:
            usable &= (self["fold"] == model.holdout) == held_out
        if model.groups and model.groups.region:
            usable &= self.table["awi_region"].is_valid().to_numpy()[self.first_rows]
        if model.trials:
            usable &= y <= self[model.trials]
        if model.weights:
            usable &= self[model.weights] > 0
        included = usable & (y > 0) if part.family == "gamma" else usable
        if part.prefix == "hu":
            y = y == 0

        units = np.flatnonzero(
            (usable if model.groups or held_out else included).any(axis=0)
        )
        usable, included = usable.take(units, axis=1), included.take(units, axis=1)

        def take_and_fill(values: np.ndarray) -> np.ndarray:
            return np.where(included, values.take(units, axis=1), 1.0)

        trials = take_and_fill(self[model.trials]) if model.trials else 1.0
        weights = included * (
            take_and_fill(self[model.weights]) if model.weights else 1.0
        )
        plot_starts = np.flatnonzero(np.diff(self.first_rows[units], prepend=-1))
        return Observations(
            units,
            plot_starts,
            self.waves,
            usable,
            weights,
            take_and_fill(y),
            trials,
            design.take(units),
        )


def read_blocks(batches: Batches, grouped: bool) -> Iterator[Block]:
    """Read a partition as blocks. A batch's last piece may continue in the next batch, so it is carried over."""
    # Freeing a large array raises glibc's mmap threshold, so a block's temporaries reuse pages instead of remapping.
    np.empty(HEAP_BYTES, np.uint8)
    pending = None
    for batch in batches:
        table = pa.Table.from_batches([batch])
        if pending and grouped:
            last_piece = np.flatnonzero(
                _key_boundaries(pending, "site_no") | _key_boundaries(pending, "piece")
            )[-1]
            pending, table = pending.slice(0, last_piece), pa.concat_tables(
                [pending.slice(last_piece), table]
            )
        if pending:
            yield Block(pending, grouped)
        pending = table.combine_chunks()
    if pending:
        yield Block(pending, grouped)


def _key_boundaries(table: pa.Table, key: str) -> np.ndarray:
    """Return a mask of rows whose integer key differs from the previous row's, using null-safe comparison."""
    values = table[key].fill_null(0).to_numpy()
    valid = table[key].is_valid().to_numpy()
    return np.r_[True, (values[1:] != values[:-1]) | (valid[1:] != valid[:-1])]
