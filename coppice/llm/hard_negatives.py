"""Exact hard negative mining for contrastive training, using top-k selection over disjoint score intervals.

Each positive of an anchor defines a score window just below its own score, and these windows overlap. Their upper
bounds split the score range into disjoint *slots*, so each row falls in at most one. Each task computes a local
top k per slot, and Spark merges the results. A window starts at a slot's upper bound, so its top rows are the first
rows of that slot and all lower ones, down to the window's lower bound.

Anchors are broadcast in blocks of bounded size, and each block scans the vectors twice: once for positives and
once for negatives. The vectors are never shuffled or copied, and labels are never used as a grouping key, so skew
has no effect, even if one label or one vector accounts for a third of all rows.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, row_number, size

from coppice.llm.frames import BROADCAST_BYTES, Batches, BroadcastModel
from coppice.llm.text import lengths_to_offsets, slice_by_weight
from coppice.operators.ranks import number_rows
from coppice.session import create_literal_table, materialise, output_folder

TRIPLET_SCHEMA = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"

# Scores are computed in tiles of this many anchors and rows so that they fit in the CPU cache.
TILE_ANCHORS, TILE_ROWS = 128, 2048
# Integers up to EXACT_DOUBLES are exact as doubles. Scores cannot overflow if squared norms are below LONGEST_SQUARED.
EXACT_DOUBLES, LONGEST_SQUARED = 2.0**52, 2.0**62
NO_SCORE = np.iinfo(np.int64).min + 1
ANY_SCORE = np.iinfo(np.int64).max


@dataclass(frozen=True)
class MiningConfig:
    """Positives per anchor, negatives per positive, and the score window as fractions of the positive's score.

    Each component x is quantised to the integer ``floor(scale * x)``, so scores and ties are exact.
    """

    positives: int = 5
    negatives: int = 3
    lowest: Fraction = Fraction(50, 100)
    highest: Fraction = Fraction(95, 100)
    scale: float = 256

    def __post_init__(self) -> None:
        if (
            min(self.positives, self.negatives) < 1
            or not 0 <= self.lowest < self.highest <= 1
        ):
            raise ValueError(
                "mining needs a positive, a negative, and shares with 0 <= lowest < highest <= 1"
            )


def mine_hard_negatives(
    vectors: DataFrame,
    anchors: DataFrame,
    config: MiningConfig = MiningConfig(),
    block_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """For each anchor-positive pair, return the top rows with a different label in the positive's score window.

    Both inputs need ``vec_id``, ``embedding`` and ``label``, and ``vectors`` should be cheap to rescan. A row's
    score is its inner product with the anchor. Rows are ranked by descending score, then ascending id. The
    positives are the top rows with the anchor's label; a positive scoring below 0 has an empty window.

    A row is skipped if its id, label or vector is null, if a component is null or non-finite, or if its squared
    norm is at least 2 ** 62, where scores would overflow. Shorter vectors, including empty ones, are zero-padded.
    Rows are not deduplicated, but an anchor never matches a row with its own id. Empty input produces no rows.
    All other columns are dropped, regardless of their names.
    """
    spark = vectors.sparkSession
    columns = (col("vec_id").cast("long"), "embedding", col("label").cast("string"))
    vectors, anchors = (df.select(*columns).dropna() for df in (vectors, anchors))
    numbered_anchors = number_rows(anchors, [], ["vec_id"])
    n_anchors, dim = numbered_anchors.agg(count("*"), F.max(size("embedding"))).first()
    if not n_anchors:
        return create_literal_table(spark, [], TRIPLET_SCHEMA)

    # Each anchor needs memory for its components, plus two bounds and the top-k scores and ids per slot.
    anchors_per_block = max(
        1, block_bytes // (8 * (dim + 2 * config.positives * (1 + config.negatives)))
    )
    folder = output_folder(spark)
    anchor_blocks = numbered_anchors.select(
        *anchors.columns, expr(f"(position - 1) div {anchors_per_block} AS block")
    )
    anchor_blocks.write.partitionBy("block").parquet(f"{folder}/anchors")
    for block in range(ceil(n_anchors / anchors_per_block)):
        anchor_vectors = _Vectors.of(
            spark.read.parquet(f"{folder}/anchors/block={block}").toArrow(),
            config.scale,
            dim,
        )
        _mine_block(vectors, anchor_vectors, config, f"{folder}/triples/block={block}")
    return spark.read.schema(TRIPLET_SCHEMA).parquet(f"{folder}/triples").drop("block")


class _Vectors(NamedTuple):
    """Valid vectors sorted by id, quantised and padded or truncated to a fixed dimension, with their maximum norm."""

    ids: np.ndarray
    labels: pa.Array
    components: np.ndarray
    longest: float

    @classmethod
    def of(cls, rows: pa.Table | pa.RecordBatch, scale: float, dim: int) -> _Vectors:
        rows = rows.sort_by("vec_id")
        lengths = pc.list_value_length(rows["embedding"]).to_numpy()
        row_idx = np.repeat(np.arange(len(rows)), lengths)
        col_idx = np.arange(len(row_idx)) - lengths_to_offsets(lengths)[row_idx]
        with np.errstate(over="ignore"):
            values = np.floor(
                scale
                * pc.list_flatten(rows["embedding"])
                .cast("double")
                .fill_null(np.nan)
                .to_numpy()
            )
            squared_norms = np.bincount(row_idx, values**2, len(rows))
        is_valid = squared_norms < LONGEST_SQUARED
        in_bounds = col_idx < dim
        components = np.zeros((len(rows), dim))
        components[row_idx[in_bounds], col_idx[in_bounds]] = values[in_bounds]
        max_norm = np.sqrt(squared_norms[is_valid].max(initial=0))
        return cls(
            rows["vec_id"].to_numpy()[is_valid],
            rows["label"].filter(is_valid),
            components[is_valid],
            max_norm,
        )

    def scores(self, anchor_slice: slice, other: _Vectors) -> np.ndarray:
        dtype = np.float64 if self.longest * other.longest < EXACT_DOUBLES else np.int64
        return (
            self.components[anchor_slice].astype(dtype)
            @ other.components.astype(dtype, copy=False).T
        ).astype(np.int64)


class SlotCombiner:
    """Track the running top ``k`` rows per anchor and slot. Slots span ``lower`` to ``upper``, inclusive."""

    def __init__(self, lower: np.ndarray, upper: np.ndarray, k: int):
        self.lower, self.upper, self.k = lower, upper, k
        self.scores = np.full((*lower.shape, k), NO_SCORE)
        self.ids = np.zeros((*lower.shape, k), np.int64)

    def add(self, anchor_slice: slice, scores: np.ndarray, ids: np.ndarray) -> None:
        """Update the top k for a slice of anchors. ``ids`` must be ascending; :data:`NO_SCORE` excludes a row."""
        thresholds = np.maximum(
            self.lower[anchor_slice], self.scores[anchor_slice, :, -1]
        )
        for slot in range(thresholds.shape[1]):
            in_range = (scores >= thresholds[:, slot, None]) & (
                scores <= self.upper[anchor_slice, slot, None]
            )
            matched_idx = np.flatnonzero(in_range.any(axis=1))
            remaining = np.where(in_range[matched_idx], scores[matched_idx], NO_SCORE)
            state_idx = (anchor_slice.start + matched_idx, slot)
            top_scores = [self.scores[state_idx]]
            top_ids = [self.ids[state_idx]]
            for _ in range(self.k):
                max_idx = remaining.argmax(axis=1, keepdims=True)
                top_scores.append(np.take_along_axis(remaining, max_idx, 1))
                top_ids.append(ids[max_idx])
                np.put_along_axis(remaining, max_idx, NO_SCORE, 1)
            merged = np.hstack(top_scores), np.hstack(top_ids)
            order = np.lexsort((merged[1], -merged[0]))[:, : self.k]
            self.scores[state_idx], self.ids[state_idx] = (
                np.take_along_axis(values, order, 1) for values in merged
            )

    def rows(self) -> pa.RecordBatch:
        indices = anchor, slot, _ = np.nonzero(self.scores > NO_SCORE)
        return pa.record_batch(
            {
                "anchor": anchor,
                "slot": slot,
                "score": self.scores[indices],
                "vec_id": self.ids[indices],
            }
        )


class _ScanSpec(NamedTuple):
    """Parameters of a scan for the top ``k`` rows per slot, among rows with or without the anchor's label."""

    anchors: _Vectors
    scale: float
    same_label: bool
    lower: np.ndarray
    upper: np.ndarray
    k: int


def _scan_partition(shared: BroadcastModel[_ScanSpec], batches: Batches) -> Batches:
    anchors, scale, same_label, *combiner_args = shared.value
    combiner = SlotCombiner(*combiner_args)
    labels = pc.unique(anchors.labels)
    anchor_labels = pc.index_in(anchors.labels, labels).to_numpy()
    for tile in (
        batch[start : start + TILE_ROWS]
        for batch in batches
        for start in range(0, len(batch), TILE_ROWS)
    ):
        rows = _Vectors.of(tile, scale, anchors.components.shape[1])
        row_labels = pc.index_in(rows.labels, labels).fill_null(-1).to_numpy()
        for anchor_slice in (
            slice_by_weight(np.ones(len(anchors.ids)), TILE_ANCHORS)
            if len(rows.ids)
            else ()
        ):
            is_candidate = (
                (anchor_labels[anchor_slice, None] == row_labels) == same_label
            ) & (anchors.ids[anchor_slice, None] != rows.ids)
            combiner.add(
                anchor_slice,
                np.where(is_candidate, anchors.scores(anchor_slice, rows), NO_SCORE),
                rows.ids,
            )
    top_k = combiner.rows()
    yield top_k.append_column(
        "anchor_id", pa.array(anchors.ids[top_k["anchor"].to_numpy()])
    )


def _top_k_per_slot(
    vectors: DataFrame, scan: BroadcastModel[_ScanSpec], k: int
) -> DataFrame:
    """Merge the per-partition top k. ``anchor`` is the index within the block; ``place`` is the rank in the slot."""
    schema = "anchor long, slot long, score long, vec_id long, anchor_id long"
    local_top_k = vectors.mapInArrow(partial(_scan_partition, scan), schema)
    rank_window = Window.partitionBy("anchor", "slot").orderBy(desc("score"), "vec_id")
    return local_top_k.withColumn("place", row_number().over(rank_window)).filter(
        f"place <= {k}"
    )


def _compute_score_windows(positives: DataFrame, config: MiningConfig) -> DataFrame:
    """Compute the integer bounds of each positive's score window and the slot that starts at its upper bound."""
    (low_num, low_den), (high_num, high_den) = (
        config.lowest.as_integer_ratio(),
        config.highest.as_integer_ratio(),
    )
    return positives.filter("score >= 0").selectExpr(
        "anchor",
        "anchor_id",
        "vec_id AS positive_id",
        "score AS positive_score",
        "place - 1 AS slot",
        f"(CAST(score AS decimal(19, 0)) * {low_num} + {low_den - 1}) div {low_den} AS lower",
        f"CAST(score AS decimal(19, 0)) * {high_num} div {high_den} AS upper",
    )


def _compute_slot_bounds(
    windows: pa.Table, shape: tuple[int, int]
) -> tuple[np.ndarray, np.ndarray]:
    """Extend each slot down to the next, clipped to its own score window (the lowest window that covers it)."""
    lower = np.zeros(shape, np.int64)
    upper = np.full(shape, -1)
    indices = windows["anchor"].to_numpy(), windows["slot"].to_numpy()
    lower[indices], upper[indices] = (
        windows["lower"].to_numpy(),
        windows["upper"].to_numpy(),
    )
    lower[:, :-1] = np.maximum(lower[:, :-1], upper[:, 1:] + 1)
    return lower, upper


def _merge_slot_suffixes(top_k: DataFrame, config: MiningConfig) -> DataFrame:
    """For each anchor and slot, collect the top rows of that slot and all lower ones, by descending score."""
    sorted_rows = expr(
        "sort_array(collect_list(struct(slot, place, score, vec_id))) AS kept"
    )
    merge_sql = f"slice(concat(filter(kept, row -> row.slot = slot), below[0]), 1, {config.negatives})"
    suffixes_sql = f"""aggregate(sequence({config.positives - 1}, 0), array(filter(kept, row -> false)),
                             (below, slot) -> array_prepend(below, {merge_sql})) AS suffixes"""
    return top_k.groupBy("anchor").agg(sorted_rows).selectExpr("anchor", suffixes_sql)


def _mine_block(
    vectors: DataFrame, anchors: _Vectors, config: MiningConfig, path: str
) -> None:
    spark = vectors.sparkSession
    n_anchors = len(anchors.ids)
    full_range = np.full((n_anchors, 1), NO_SCORE + 1), np.full(
        (n_anchors, 1), ANY_SCORE
    )
    with BroadcastModel(
        spark, _ScanSpec(anchors, config.scale, True, *full_range, config.positives)
    ) as scan:
        windows = materialise(
            _compute_score_windows(
                _top_k_per_slot(vectors, scan, config.positives), config
            )
        )

    bounds = _compute_slot_bounds(
        windows.select("anchor", "slot", "lower", "upper").toArrow(),
        (n_anchors, config.positives),
    )
    with BroadcastModel(
        spark, _ScanSpec(anchors, config.scale, False, *bounds, config.negatives)
    ) as scan:
        suffixes = _merge_slot_suffixes(
            _top_k_per_slot(vectors, scan, config.negatives), config
        )
        negatives_sql = "posexplode(filter(suffixes[slot], row -> row.score >= lower)) AS (place, negative)"
        triplets = windows.join(suffixes, "anchor").selectExpr("*", negatives_sql)
        triplets.selectExpr(
            "anchor_id",
            "positive_id",
            "place + 1 AS rank",
            "negative.vec_id AS negative_id",
            "positive_score",
            "negative.score AS negative_score",
        ).write.parquet(path)
