"""Approximate nearest neighbour search by inner product, using an inverted multi-index.

Entries are ordered by cell and split into equal-sized shards, so a large cell spans several shards. Each query
traverses its nearest cells until they cover a budget of entries, and is stored once with the resulting probe radius.
Blocks of queries are then broadcast to the shards, which use the radius to select the cells each query probes and
rerank their entries exactly. The budget is calibrated on a sample of queries to reach the target recall.
"""

from __future__ import annotations

import logging
import math
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    desc,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    xxhash64,
)

from coppice.llm.frames import (
    BROADCAST_BYTES,
    Batches,
    BroadcastModel,
    materialize,
    sum_over_partitions,
)
from coppice.llm.multi_index import Codebooks
from coppice.llm.text import lengths_to_offsets
from coppice.operators.ranks import number_rows
from coppice.session import create_literal_table, materialise, output_folder

logger = logging.getLogger(__name__)

MATCH_SCHEMA = "query long, query_id long, vec_id long, cell long, score double"
RESULT_SCHEMA = "query_id long, rank int, vec_id long, score double"
BLOCK_SCORES = 1 << 21
MIN_SHARDS_PER_CORE = 2


@dataclass(frozen=True)
class IndexConfig:
    """Codebook training, sharding and query batching settings for a vector index.

    Codebooks are fitted on at most ``sample_rows`` vectors and sized for ``cell_rows`` entries per cell, with at
    most ``max_centroids`` each. A shard has ``shard_rows`` entries, or fewer if that would leave cores idle. A query
    block is limited to ``lane_queries`` queries and ``BROADCAST_BYTES``. Shard and block sizes do not affect results.
    """

    sample_rows: int = 32_768
    cell_rows: int = 16
    max_centroids: int = 1024
    shard_rows: int = 1 << 18
    lane_queries: int = 32_768


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    rows = vectors.select(
        col("vec_id").cast("long"), col("embedding").cast("array<double>")
    )
    is_finite = "forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    return rows.filter(
        f"vec_id IS NOT NULL AND {is_finite} AND exists(embedding, x -> x != 0)"
    )


def _to_matrix(embeddings: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert embeddings to a matrix with one vector per row, zero-padded or truncated to ``width``."""
    lengths = pc.list_value_length(embeddings).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=width)))
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = pc.list_flatten(
        embeddings
    ).to_numpy()
    return matrix[:, :width]


def _sample_vectors(vectors: DataFrame, count: int, limit: int) -> pa.Table:
    """Sample up to ``limit`` of ``count`` rows, independent of partitioning. A hash prefilter keeps the sort small."""
    sample_key = pmod(xxhash64("vec_id", "embedding"), lit(2**40)) / 2**40
    candidates = vectors.filter(sample_key <= 2 * limit / count)
    return (
        (vectors if candidates.isEmpty() else candidates)
        .orderBy(sample_key, "vec_id")
        .limit(limit)
        .toArrow()
    )


def _find_top_k(
    queries: pa.Table,
    entries: pa.Table,
    width: int,
    k: int,
    probe_mask: np.ndarray | None = None,
) -> pa.Table:
    """Return each query's top ``k`` entries, optionally restricted by ``probe_mask`` (one row per cell, in order).

    A matrix product selects the candidates. Its rounding error varies with the block, so scores are then
    recomputed in component order, which ensures that identical vectors get identical scores.
    """
    query_matrix = _to_matrix(queries["embedding"], width)
    entry_matrix = _to_matrix(entries["embedding"], width)
    query_ids, entry_ids, cells = (
        c.to_numpy() for c in (queries["vec_id"], entries["vec_id"], entries["cell"])
    )
    if probe_mask is None:
        approx_scores = query_matrix @ entry_matrix.T
    else:
        approx_scores = np.full((len(query_matrix), len(entry_matrix)), -np.inf)
        bounds = np.flatnonzero(np.diff(cells, prepend=-1, append=-1))
        for query_mask, start, end in zip(
            probe_mask, bounds[:-1], bounds[1:], strict=True
        ):
            approx_scores[query_mask, start:end] = (
                query_matrix[query_mask] @ entry_matrix[start:end].T
            )
    approx_scores[query_ids[:, None] == entry_ids] = -np.inf
    kth = max(len(entry_matrix) - k, 0)
    tolerance = (
        1e-12
        * np.linalg.norm(query_matrix, axis=1)
        * np.linalg.norm(entry_matrix, axis=1).max()
    )
    thresholds = np.maximum(
        np.partition(approx_scores, kth, axis=1)[:, kth] - tolerance,
        np.finfo(float).min,
    )
    query_idx, entry_idx = np.nonzero(approx_scores >= thresholds[:, None])
    scores = sum(
        left[query_idx] * right[entry_idx]
        for left, right in zip(query_matrix.T.copy(), entry_matrix.T.copy())
    )
    order = np.lexsort((entry_ids[entry_idx], -scores, query_idx))
    order = order[np.arange(len(order)) - np.searchsorted(query_idx, query_idx) < k]
    query_idx, entry_idx = query_idx[order], entry_idx[order]
    match_cols = {
        "vec_id": entry_ids[entry_idx],
        "cell": cells[entry_idx],
        "score": scores[order],
    }
    return pa.table(
        {
            "query": queries["query"].to_numpy()[query_idx],
            "query_id": query_ids[query_idx],
            **match_cols,
        }
    )


def _split_query_blocks(queries: pa.Table, n_entries: int) -> list[pa.Table]:
    block_size = max(1, BLOCK_SCORES // max(n_entries, 1))
    return [
        queries.slice(start, block_size)
        for start in range(0, len(queries) if n_entries else 0, block_size)
    ]


def _rerank(
    block: BroadcastModel[tuple[Codebooks, pa.Table]], k: int, batches: Batches
) -> Batches:
    """Yield a partition's top ``k`` entries for each query in a block, from cells within its radius (``reach``)."""
    (codebooks, queries), top_k = block.value, []
    for batch in batches:
        entries = pa.table(batch).sort_by("cell")
        cells = pc.unique(entries["cell"]).to_numpy()
        for chunk in _split_query_blocks(queries, len(entries)):
            probe_mask = (
                codebooks.distances(
                    _to_matrix(chunk["embedding"], codebooks.width), cells
                )
                <= chunk["reach"].to_numpy()
            )
            if (has_probes := probe_mask.any(axis=0)).any():
                top_k.append(
                    _find_top_k(
                        chunk.filter(has_probes),
                        entries,
                        codebooks.width,
                        k,
                        probe_mask[:, has_probes],
                    )
                )
        if top_k:
            sort_keys = [
                ("query", "ascending"),
                ("score", "descending"),
                ("vec_id", "ascending"),
            ]
            merged = pa.concat_tables(top_k).sort_by(sort_keys)
            query_keys = merged["query"].to_numpy()
            top_k = [
                merged.filter(
                    np.arange(len(merged)) - np.searchsorted(query_keys, query_keys) < k
                )
            ]
    for table in top_k:
        yield from table.to_batches()


def _rank_matches(matches: DataFrame, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy("query").orderBy(desc("score"), "vec_id")
    )
    return matches.withColumn("rank", rank).filter(col("rank") <= k)


class _ProbeBudget(NamedTuple):
    """The number of ``entries`` a query must cover before probing stops, counting at most ``per_cell`` per cell.

    Oversized cells are still searched in full, but the queries that probe them do not inflate the budget for others.
    """

    entries: int
    per_cell: int


def _compute_probe_radius(
    layout: BroadcastModel[tuple[Codebooks, np.ndarray]], budget: _ProbeBudget
) -> Column:
    """Return the distance to the last cell each query probes, plus a small tolerance for rounding error."""

    def compute_radii(embeddings: pa.Array) -> pa.Array:
        codebooks, sizes = layout.value
        capped_sizes = sizes.clip(max=budget.per_cell).tolist()

        def compute_radius(query: np.ndarray) -> float:
            n_entries, (front, back) = 0, codebooks.half_distances(query)
            for cell in codebooks.traverse(query):
                if (n_entries := n_entries + capped_sizes[cell]) >= budget.entries:
                    row, column = divmod(cell, len(back))
                    return (
                        front[row]
                        + back[column]
                        + 1e-12 * (np.abs(front).max() + np.abs(back).max())
                    )
            return np.inf

        return pa.array(
            map(compute_radius, _to_matrix(embeddings, codebooks.width)), pa.float64()
        )

    return arrow_udf(compute_radii, "double")("embedding")


class VectorIndex:
    """A nearest neighbour index over all valid ``vec_id`` and ``embedding`` rows; other columns are ignored.

    Rows with a null id, or a vector that is null, all zeros, or has a null or non-finite component, are excluded
    from both the index and the queries. Short vectors are zero-padded. Duplicate rows are separate entries.
    """

    def __init__(self, vectors: DataFrame, settings: IndexConfig = IndexConfig()):
        self.spark = vectors.sparkSession
        self.settings = settings
        valid_df = _filter_valid_vectors(vectors)
        self.count, max_dim = valid_df.agg(
            F.count("*"), F.max(F.size("embedding"))
        ).first()
        if not self.count:
            return
        min_shards = MIN_SHARDS_PER_CORE * self.spark.sparkContext.defaultParallelism
        self.shard_rows = min(settings.shard_rows, math.ceil(self.count / min_shards))
        sample = _to_matrix(
            _sample_vectors(valid_df, self.count, settings.sample_rows)["embedding"],
            max_dim + max_dim % 2,
        )
        n_centroids = min(
            math.ceil(math.sqrt(self.count / settings.cell_rows)),
            settings.max_centroids,
        )
        self.codebooks = codebooks = Codebooks.fit(sample, n_centroids)

        def assign_cells(embeddings: pa.Array) -> pa.Array:
            return pa.array(codebooks.cells(_to_matrix(embeddings, codebooks.width)))

        def count_cells(batches: Batches) -> np.ndarray:
            return sum(
                np.bincount(batch["cell"].to_numpy(), minlength=codebooks.n_cells)
                for batch in batches
            )

        index_cols = {
            "cell": arrow_udf(assign_cells, "long")("embedding"),
            "row": monotonically_increasing_id(),
        }
        self.entries = materialize(valid_df.withColumns(index_cols))
        self.sizes = sum_over_partitions(
            self.entries.select("cell"), count_cells, codebooks.n_cells
        ).astype(np.int64)

    def search(
        self,
        queries: DataFrame,
        k: int = 20,
        recall: float = 0.95,
        trial_queries: int = 256,
    ) -> DataFrame:
        """Return up to ``k`` nearest neighbours per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

        Scores are exact double-precision inner products, with ties broken by ascending id. Entries with the
        query's own id are skipped, and duplicate queries each get their own results. The probe budget is calibrated
        on up to ``trial_queries`` queries to reach ``recall`` against brute force. A ``recall`` of 1 probes every
        cell and is exact. The result is empty if there are no valid entries or queries.
        """
        query_df = self._numbered(queries)
        if not self.count or not (n_queries := query_df.count()):
            return create_literal_table(self.spark, [], RESULT_SCHEMA)
        radius = lit(math.inf)
        if recall < 1:
            budget = self._budget(
                _sample_vectors(query_df, n_queries, trial_queries), k, recall
            )
            radius = _compute_probe_radius(
                BroadcastModel(self.spark, (self.codebooks, self.sizes)), budget
            )

        block_size = max(
            1,
            min(
                self.settings.lane_queries,
                BROADCAST_BYTES // (8 * self.codebooks.width + 24),
            ),
        )
        folder = output_folder(self.spark)
        shards = self._sharded()
        numbered = number_rows(query_df.withColumn("reach", radius), [], ["query"])
        batched = numbered.withColumn(
            "block", expr(f"(position - 1) div {block_size}")
        ).drop("position", "group_size")
        batched.write.partitionBy("block").parquet(f"{folder}/queries")
        for block_id in range(math.ceil(n_queries / block_size)):
            block_queries = self.spark.read.parquet(
                f"{folder}/queries/block={block_id}"
            ).toArrow()
            with BroadcastModel(self.spark, (self.codebooks, block_queries)) as block:
                matches = _rank_matches(
                    shards.mapInArrow(partial(_rerank, block, k), MATCH_SCHEMA), k
                )
                matches.select("query_id", "rank", "vec_id", "score").write.parquet(
                    f"{folder}/found/block={block_id}"
                )
        return (
            self.spark.read.schema(RESULT_SCHEMA)
            .parquet(f"{folder}/found")
            .drop("block")
        )

    def measure_recall(
        self,
        queries: DataFrame,
        results: DataFrame,
        k: int = 20,
        trial_queries: int = 1024,
    ) -> float:
        """Measure the recall of ``results`` against brute force on a sample of up to ``trial_queries`` queries."""
        query_df = self._numbered(queries)
        if not self.count or not (n_queries := query_df.count()):
            return 1.0
        ground_truth = materialise(
            self._brute_force(_sample_vectors(query_df, n_queries, trial_queries), k)
        )
        return 1 - ground_truth.join(
            results, ["query_id", "vec_id"], "left_anti"
        ).count() / max(ground_truth.count(), 1)

    def _budget(self, trials: pa.Table, k: int, recall: float) -> _ProbeBudget:
        """Calibrate the probe budget needed to reach ``recall`` on the trial queries."""
        min_entries = (
            k + self.entries.groupBy("vec_id").count().agg(F.max("count")).first()[0]
        )
        per_cell = max(
            min_entries, math.ceil(self.count / np.count_nonzero(self.sizes))
        )
        capped_sizes = self.sizes.clip(max=per_cell)
        ground_truth = self._brute_force(trials, k).select("query", "cell").toArrow()
        depths = [0]
        for key, query in zip(
            trials["query"].to_pylist(),
            _to_matrix(trials["embedding"], self.codebooks.width),
        ):
            distances = np.add.outer(*self.codebooks.half_distances(query)).ravel()
            target_distances = distances[
                ground_truth["cell"].to_numpy()[ground_truth["query"].to_numpy() == key]
            ]
            closer_cells = np.flatnonzero(
                distances < target_distances.max(initial=-np.inf)
            )
            closer_cells = closer_cells[np.argsort(distances[closer_cells])]
            depths.extend(
                lengths_to_offsets(capped_sizes[closer_cells])[
                    np.searchsorted(distances[closer_cells], target_distances)
                ]
                + 1
            )
        budget = _ProbeBudget(
            int(max(np.quantile(depths, recall, method="higher"), min_entries)),
            per_cell,
        )
        logger.info(
            "a recall of %.2f takes %d of %d counted entries per query",
            recall,
            budget.entries,
            capped_sizes.sum(),
        )
        return budget

    def _numbered(self, queries: DataFrame) -> DataFrame:
        return materialise(
            _filter_valid_vectors(queries).withColumn(
                "query", monotonically_increasing_id()
            )
        )

    def _brute_force(self, trials: pa.Table, k: int) -> DataFrame:
        width = self.codebooks.width
        broadcast_trials = BroadcastModel(self.spark, trials)

        def scan_partition(batches: Batches) -> Batches:
            for entries in batches:
                for block in _split_query_blocks(broadcast_trials.value, len(entries)):
                    yield from _find_top_k(
                        block, pa.table(entries), width, k
                    ).to_batches()

        return _rank_matches(self.entries.mapInArrow(scan_partition, MATCH_SCHEMA), k)

    def _sharded(self) -> DataFrame:
        """Partition entries into shards sorted by cell, hashing each entry to an offset within its cell's range."""
        cell_ranges = BroadcastModel(
            self.spark, (lengths_to_offsets(self.sizes), self.sizes)
        )
        shard_rows = self.shard_rows

        def assign_shards(cells: pa.Array, hashes: pa.Array) -> pa.Array:
            start, size = (values[cells.to_numpy()] for values in cell_ranges.value)
            return pa.array((start + hashes.to_numpy() % size) // shard_rows)

        shard = arrow_udf(assign_shards, "long").asNondeterministic()(
            "cell", xxhash64("row")
        )
        with_shard = self.entries.select(
            "vec_id", "embedding", "cell", shard.cast("int").alias("shard")
        )
        partitioned = with_shard.repartitionById(
            math.ceil(self.count / shard_rows), "shard"
        )
        return materialise(partitioned.sortWithinPartitions("cell").drop("shard"))
