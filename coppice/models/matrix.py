"""Compressed design matrix for a block, with a per-row cost independent of factor levels and interactions."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import cache
from math import prod
from typing import NamedTuple

import numpy as np

from coppice.models.design import LEVEL_SPAN_PATTERN

Predictor = tuple[str, tuple[int, int] | None]


class DesignMatrix(NamedTuple):
    """Design columns by wave and unit. All columns are 0 for rows with a missing predictor.

    Columns flagged in ``tabled`` are low-cardinality products of factors and indicators, and are dictionary-encoded:
    ``table`` holds the distinct combinations and ``cells`` indexes into it. Sums are pre-aggregated by cell, so these
    columns need not be expanded per row. ``measured`` stores the remaining columns in dense form.
    """

    tabled: np.ndarray
    table: np.ndarray
    cells: np.ndarray
    measured: np.ndarray

    @classmethod
    def of(
        cls,
        columns: Sequence[str],
        read_predictor: Callable[[str], np.ndarray],
        max_cells: int,
    ) -> tuple[DesignMatrix, np.ndarray]:
        """Build the design matrix and return it with a mask of the rows that have no missing predictors.

        Falls back to dense storage for all columns if there are more than ``max_cells`` distinct combinations.
        """
        terms = list(map(_parse_predictors, columns))
        spans = {name: span for term in terms for name, span in term}
        is_valid = np.isfinite([read_predictor(name) for name in spans]).all(axis=0)
        values = {name: np.where(is_valid, read_predictor(name), 0.0) for name in spans}
        categoricals = {
            name: arr
            for name, arr in values.items()
            if spans[name] or ((arr == 0) | (arr == 1)).all()
        }

        codes = is_valid.astype(np.int64)
        for arr in categoricals.values():
            if codes.max() > np.iinfo(np.int32).max:
                codes = np.unique_inverse(codes).inverse_indices
            codes = codes * (int(arr.max()) + 1) + arr.astype(np.int64)
        _, first_indices, cells = np.unique(
            codes, return_index=True, return_inverse=True
        )
        if len(first_indices) > max_cells:
            categoricals, first_indices, cells = (
                {},
                first_indices[:1],
                np.zeros_like(cells),
            )

        is_encoded = np.array(
            [all(name in categoricals for name, _ in term) for term in terms]
        )
        cell_values = {
            name: arr.take(first_indices) for name, arr in categoricals.items()
        }
        table = [
            _build_column(terms[index], cell_values)
            for index in np.flatnonzero(is_encoded)
        ]
        dense = [
            _build_column(terms[index], values) for index in np.flatnonzero(~is_encoded)
        ]
        table = np.reshape(table, (-1, len(first_indices))).T
        dense = np.reshape(dense, (-1, *is_valid.shape))
        is_valid &= np.isfinite(dense).all(axis=0)
        return cls(is_encoded, table, cells, np.where(is_valid, dense, 0.0)), is_valid

    def take(self, units: np.ndarray) -> DesignMatrix:
        return self._replace(
            cells=self.cells.take(units, 1), measured=self.measured.take(units, 2)
        )

    def rows(self, waves: np.ndarray | int, units: np.ndarray | slice) -> np.ndarray:
        """Return the selected rows as a dense array of shape (columns, rows)."""
        cells = self.cells[waves, units]
        dense = np.empty((len(self.tabled), len(cells)))
        dense[self.tabled], dense[~self.tabled] = (
            self.table.T.take(cells, 1),
            self.measured[:, waves, units],
        )
        return dense

    def times(self, coefficients: np.ndarray) -> np.ndarray:
        """Compute the linear predictor by wave and unit for each vector along the last axis of ``coefficients``."""
        cell_eta = coefficients[..., self.tabled] @ self.table.T
        return cell_eta.take(self.cells, -1) + np.tensordot(
            coefficients[..., ~self.tabled], self.measured, 1
        )

    def totals(self, values: np.ndarray) -> np.ndarray:
        """Compute X'v for each array v in ``values``, indexed by wave and unit."""
        cell_sums = _sum_by_label(self.cells, values, len(self.table))
        return self._joined(
            cell_sums @ self.table,
            np.tensordot(values, self.measured, ([1, 2], [1, 2])),
        )

    def group_totals(self, values: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """Compute :meth:`totals` per group, along the middle axis. ``starts`` gives each group's first unit."""
        group_ids = np.repeat(
            np.arange(len(starts)), np.diff(starts, append=self.cells.shape[1])
        )
        cell_sums = _sum_by_label(
            group_ids * len(self.table) + self.cells,
            values,
            len(starts) * len(self.table),
        )
        dense_sums = np.add.reduceat(
            np.einsum("iwp,kwp->ikp", values, self.measured), starts, -1
        )
        return self._joined(
            cell_sums.reshape(len(values), len(starts), -1) @ self.table, dense_sums.mT
        )

    def squares(self, weights: np.ndarray) -> np.ndarray:
        """Compute X'WX for a diagonal W, indexed by wave and unit."""
        cell_sums = _sum_by_label(self.cells, weights[None], len(self.table))
        return self._symmetric(
            self.table.T * cell_sums @ self.table, weights * self.measured
        )

    def unit_squares(self, weights: np.ndarray) -> np.ndarray:
        """Compute X'WX for a block-diagonal W with one block per unit, indexed by (wave, wave, unit)."""
        size = len(self.table)
        pair_sums = _sum_by_label(
            self.cells[:, None] * size + self.cells, weights[None], size**2
        ).reshape(size, size)
        return self._symmetric(
            self.table.T @ pair_sums @ self.table,
            np.einsum("wvp,kvp->kwp", weights, self.measured),
        )

    def _joined(self, encoded: np.ndarray, dense: np.ndarray) -> np.ndarray:
        combined = np.empty((*encoded.shape[:-1], len(self.tabled)))
        combined[..., self.tabled], combined[..., ~self.tabled] = encoded, dense
        return combined

    def _symmetric(
        self, encoded_block: np.ndarray, weighted_dense: np.ndarray
    ) -> np.ndarray:
        dense_products = self.totals(weighted_dense)
        return self._joined(
            self._joined(encoded_block, dense_products[:, self.tabled].T).T,
            dense_products.T,
        )


@cache
def _parse_predictors(column: str) -> tuple[Predictor, ...]:
    """Parse a design column into (predictor name, inclusive level range) pairs. The range is None for non-factors."""
    matches = ((name, LEVEL_SPAN_PATTERN.fullmatch(name)) for name in column.split(":"))
    return tuple(
        (match[1], (int(match[2]), int(match[3]))) if match else (name, None)
        for name, match in matches
    )


def _build_column(
    term: Sequence[Predictor], values: Mapping[str, np.ndarray]
) -> np.ndarray:
    operands = (
        (values[name] >= span[0]) & (values[name] <= span[1]) if span else values[name]
        for name, span in term
    )
    return prod(operands, start=1.0)


def _sum_by_label(labels: np.ndarray, values: np.ndarray, n_labels: int) -> np.ndarray:
    """Sum each array in ``values`` by ``labels``, which must match its shape and be less than ``n_labels``."""
    return np.reshape(
        [np.bincount(labels.ravel(), arr.ravel(), n_labels) for arr in values],
        (-1, n_labels),
    )
