"""Tests for multi-index nearest-neighbour search against a brute-force reference."""

import numpy as np
import pytest

from coppice.llm import neighbours
from coppice.llm.multi_index import Codebooks
from coppice.llm.neighbours import IndexConfig, VectorIndex
from coppice.llm.queries import nearest_vectors
from coppice.session import create_literal_table
from tests.llm.corpus import add_conflicting_columns

VECTORS_SCHEMA = "vec_id long, embedding array<float>"


def brute_force_neighbours(
    ids: np.ndarray, vectors: np.ndarray, query_id: int, k: int
) -> list[int]:
    scores = (vectors * vectors[ids == query_id]).sum(axis=1)
    return [
        int(vec_id) for vec_id in ids[np.lexsort((ids, -scores))] if vec_id != query_id
    ][:k]


def test_cells_are_traversed_by_ascending_summed_distance():
    rng = np.random.default_rng(0)
    codebooks = Codebooks(rng.normal(size=(5, 2)), rng.normal(size=(7, 2)))
    query = rng.normal(size=4)
    assert list(codebooks.traverse(query)) == list(
        np.argsort(np.add.outer(*codebooks.half_distances(query)).ravel())
    )


def test_recall_scores_and_tie_breaking(result, table):
    rows_with_id = [
        row for row in table("embeddings").to_pylist() if row["vec_id"] is not None
    ]
    rows = [row for row in rows_with_id if not 1000 <= row["vec_id"] < 2000]
    ids, vectors = (
        np.array([row[name] for row in rows]) for name in ("vec_id", "embedding")
    )
    matches = result(nearest_vectors).to_pandas().sort_values("rank")
    recalls = []
    assert set(matches.query_id) == set(ids[ids % 20 == 0])
    for query_id, top_k in matches.groupby("query_id"):
        assert (
            list(top_k["rank"]) == list(range(1, 21))
            and top_k.score.is_monotonic_decreasing
        )
        exact_scores = (
            vectors[np.searchsorted(ids, top_k.vec_id)] @ vectors[ids == query_id][0]
        )
        np.testing.assert_allclose(top_k.score, exact_scores, rtol=1e-13)
        recalls.append(
            len(
                set(top_k.vec_id)
                & set(brute_force_neighbours(ids, vectors, query_id, 20))
            )
            / 20
        )
    assert np.mean(recalls) >= 0.9
    assert list(matches[matches.query_id == 2000].vec_id) == list(range(2001, 2021))


def test_clustered_vectors_need_few_candidates_when_a_cell_spans_shards(spark, caplog):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(30, 15))
    vectors = (centres / np.linalg.norm(centres, axis=1)[:, None])[
        rng.integers(30, size=3000)
    ]
    vectors = (
        (vectors + rng.normal(0, 0.05, vectors.shape)).astype(np.float32).astype(float)
    )
    vectors[::3], ids = vectors[0], np.arange(3000)
    df = add_conflicting_columns(
        create_literal_table(spark, enumerate(vectors.tolist()), VECTORS_SCHEMA)
    )
    index = VectorIndex(
        df, IndexConfig(sample_rows=1500, cell_rows=2, shard_rows=256, lane_queries=50)
    )
    queries = df.where("vec_id % 5 = 0")
    with caplog.at_level("INFO", "coppice.llm.neighbours"):
        matches = index.search(queries, k=10, trial_queries=150).cache()
    assert caplog.records[0].args[1] < 300
    ids_by_query = (
        matches.toArrow()
        .to_pandas()
        .sort_values("rank")
        .groupby("query_id")
        .vec_id.agg(list)
    )
    recall = np.mean(
        [
            len(set(top_k) & set(brute_force_neighbours(ids, vectors, query_id, 10)))
            / 10
            for query_id, top_k in ids_by_query.items()
        ]
    )
    assert (
        len(ids_by_query) == 600
        and recall >= 0.9
        and index.measure_recall(queries, matches, k=10) == pytest.approx(recall)
    )


def test_shards_use_all_cores_and_shard_size_does_not_affect_results(spark):
    vectors = np.random.default_rng(2).normal(size=(800, 8))
    vectors[::3] = vectors[0]
    df = create_literal_table(spark, enumerate(vectors.tolist()), VECTORS_SCHEMA)
    cores = spark.sparkContext.defaultParallelism
    default_index = VectorIndex(df)
    small_shard_index = VectorIndex(df, IndexConfig(shard_rows=7, lane_queries=16))
    assert default_index.shard_rows * cores <= len(vectors)
    first, second = (
        sorted(index.search(df.where("vec_id % 20 = 0")).collect())
        for index in (default_index, small_shard_index)
    )
    assert len(first) == 40 * 20 and first == second


def test_full_recall_search_matches_brute_force(spark):
    ids = np.arange(600)
    vectors = (
        np.random.default_rng(3).normal(size=(600, 12)).astype(np.float32).astype(float)
    )
    df = create_literal_table(spark, enumerate(vectors.tolist()), VECTORS_SCHEMA)
    matches = (
        VectorIndex(df)
        .search(df, k=5, recall=1, trial_queries=1)
        .toArrow()
        .to_pandas()
        .sort_values("rank")
    )
    assert list(matches.groupby("query_id").vec_id.agg(list)) == [
        brute_force_neighbours(ids, vectors, query_id, 5) for query_id in ids
    ]


def test_search_storage_scales_linearly_with_table_size(spark, tmp_path, monkeypatch):
    def measure_bytes_per_row(n_rows: int) -> float:
        output_dir = tmp_path / str(n_rows)
        monkeypatch.setattr(neighbours, "output_folder", lambda _: str(output_dir))
        df = create_literal_table(
            spark,
            enumerate(np.random.default_rng(4).normal(size=(n_rows, 32)).tolist()),
            VECTORS_SCHEMA,
        )
        index = VectorIndex(df, IndexConfig(shard_rows=125))
        queries = df.where("vec_id % 4 = 0")
        assert index.measure_recall(queries, index.search(queries, k=5), k=5) >= 0.9
        return (
            sum(file.stat().st_size for file in output_dir.rglob("*.parquet")) / n_rows
        )

    small, medium, large = map(measure_bytes_per_row, (2000, 4000, 8000))
    assert large < 1.1 * medium and medium < 1.1 * small


def test_search_handles_small_tables_with_ragged_and_duplicate_vectors(spark):
    df = create_literal_table(
        spark,
        [(0, [2.0]), (0, [2.0]), (1, [-1.0, 5.0, 1.0]), (2, [3.0, 0.0]), (2, [3.0])],
        VECTORS_SCHEMA,
    )
    matches = VectorIndex(df).search(df.where("vec_id = 0"))
    assert sorted(matches.collect()) == sorted(
        [(0, 1, 2, 6.0), (0, 2, 2, 6.0), (0, 3, 1, -2.0)] * 2
    )
    single_row_df = df.where("vec_id = 1")
    assert VectorIndex(single_row_df).search(single_row_df).collect() == []
