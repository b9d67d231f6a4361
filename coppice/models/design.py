"""Regression terms and their design matrix columns.

A term is a product of predictors joined by ``:``. A predictor is one of the model's :class:`Factor` objects, one of
:data:`INDICATORS`, or the name of a numeric or boolean column.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_position, col, lit, nullifzero

from coppice import protocol
from coppice.models.priors import Dirichlet

INDICATORS = {
    "intercept": "1",
    **{f"wave{wave}": f"wave = {wave}" for wave in protocol.WAVES},
    **{level: f"exposure = '{level}'" for level in protocol.EXPOSURES[1:]},
    "deer": "deer_rank - 1",
    "deer2": "deer_rank >= 2",
    "deer3": "deer_rank >= 3",
}

# Matches the name of an indicator column that is 1 when a factor's level index is within an inclusive range.
LEVEL_SPAN_PATTERN = re.compile(r"(\w+)\[(\d+)-(\d+)\]")


@dataclass(frozen=True)
class Factor:
    """A categorical predictor read from ``column``, which defaults to ``name``. Its first level is the baseline.

    levels
        The labels as strings, in order. Rows with any other label are excluded. If omitted,
        :mod:`coppice.models.levels` infers the levels from the data.
    shares
        A Dirichlet prior that makes the factor ordered, with a monotonic effect. A term with the factor has one
        slope b and contributes, at level k of K, (K - 1) b times the sum of the first k - 1 simplex weights
        (Bürkner and Charpentier 2020). If omitted, each non-baseline level has its own coefficient.
    """

    name: str
    levels: tuple[str, ...] | None = None
    shares: Dirichlet | None = None
    column: str | None = None

    def __post_init__(self) -> None:
        if self.levels and len(set(self.levels)) < len(self.levels):
            raise ValueError(f"the factor {self.name} lists a level twice")
        if self.shares:
            if len(self.levels or ()) < 2:
                raise ValueError(
                    f"the ordered factor {self.name} needs at least two declared levels"
                )
            self.shares.powers(len(self.levels) - 1)

    @property
    def labels(self) -> Column:
        return col(f"`{self.column or self.name}`")

    @property
    def key(self) -> str:
        """The column name for :meth:`position`, shared only by factors with the same source column and levels."""
        return (
            "level_"
            + hashlib.sha256(
                repr((self.column or self.name, self.levels)).encode()
            ).hexdigest()[:16]
        )

    def position(self) -> Column:
        """Return the 1-based index of each row's level, or null if its label matches no level."""
        level_index = array_position(
            lit(list(self.levels)).cast("array<string>"), self.labels.cast("string")
        )
        return nullifzero(level_index).cast("int")

    def coefficients(self) -> dict[str, list[str]]:
        """Map coefficient names to design columns: one per non-baseline level, or one per increment if ordered."""
        non_baseline_levels = list(enumerate(self.levels or (), 1))[1:]
        n_levels = len(self.levels or ())
        if self.shares:
            return {
                self.name: [
                    f"{self.key}[{position}-{n_levels}]"
                    for position, _ in non_baseline_levels
                ]
            }
        return {
            f"{self.name}_{level}": [f"{self.key}[{position}-{position}]"]
            for position, level in non_baseline_levels
        }


def expand_term(term: str, factors: Sequence[Factor]) -> dict[str, list[str]]:
    """Expand a term into a mapping from coefficient names to their design columns."""
    factor_coefficients = {factor.name: factor.coefficients() for factor in factors}
    interactions = product(
        *(
            factor_coefficients.get(name, {name: [name]}).items()
            for name in term.split(":")
        )
    )
    names_and_columns = (zip(*interaction) for interaction in interactions)
    return {
        ":".join(names): list(map(":".join, product(*columns)))
        for names, columns in names_and_columns
    }


def cross_factors(*factor_sets: Sequence[str]) -> tuple[str, ...]:
    """Return the main effects of each set of factors and all interactions between different sets."""
    orders = range(1, len(factor_sets) + 1)
    set_combinations = (
        sets for order in orders for sets in combinations(factor_sets, order)
    )
    return tuple(
        ":".join(factors) for sets in set_combinations for factors in product(*sets)
    )


def term_sql(term: str) -> str:
    """Return the SQL expression for a design column, or for a term without declared factors."""

    def predictor_to_sql(name: str) -> str:
        span_match = LEVEL_SPAN_PATTERN.fullmatch(name)
        return (
            "{} BETWEEN {} AND {}".format(*span_match.groups())
            if span_match
            else INDICATORS.get(name, f"`{name}`")
        )

    return " * ".join(f"double({predictor_to_sql(name)})" for name in term.split(":"))


def build_sparse_design_matrix(
    df: DataFrame, key_cols: Sequence[str], terms: Sequence[str]
) -> DataFrame:
    """Build the design matrix in sparse form, with one row per key and nonzero term."""
    wide_df = df.selectExpr(
        *key_cols, *(f"{term_sql(term)} AS `{term}`" for term in terms)
    )
    return wide_df.unpivot(list(key_cols), None, "term", "value").filter("value != 0")
