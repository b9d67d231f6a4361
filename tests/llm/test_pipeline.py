"""End-to-end tests for the pipeline stages, and empty-input tests for every query."""

from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from coppice.llm import frames, queries
from coppice.llm.mixing import MixTarget, solve_exponent
from coppice.llm.simhash import find_near_duplicates
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    documents,
    generate_text,
    records,
    add_conflicting_columns,
)

QUERIES = [
    queries.toxicity_scores,
    queries.packed_pieces,
    queries.personal_data_spans,
    queries.archived_captures,
    queries.nearest_vectors,
    queries.quality_verdicts,
    queries.language_model_scores,
    queries.visible_page_text,
    queries.near_duplicate_groups,
    queries.source_mixture,
    queries.sentence_piece_digests,
]


@pytest.fixture(scope="module")
def output(spark, corpus, tmp_path_factory):
    """Run the pipeline with lookup broadcasts disabled, as on a large corpus, and return the output directory."""
    output_dir = tmp_path_factory.mktemp("pipeline")
    with pytest.MonkeyPatch.context() as monkeypatch:
        monkeypatch.setattr(frames, "BROADCAST_BYTES", -1)
        corpus_pipeline.run(spark, corpus, str(output_dir))
    return output_dir


def test_each_stage_consumes_previous_stage_output(spark, output, result, table):
    filtered, deduped, redacted, mixed, packed = (
        pd.read_parquet(output / f"{name}.parquet").fillna({"doc_id": -99})
        for name, _ in corpus_pipeline.STAGES
    )
    assert all(
        list(df) == table("documents").column_names
        for df in (filtered, deduped, redacted, mixed)
    )
    verdicts = result(queries.quality_verdicts).to_pandas().fillna({"doc_id": -99})
    assert sorted(filtered.doc_id) == sorted(verdicts[verdicts.kept].doc_id)

    groups = (
        find_near_duplicates(spark.read.parquet(str(output / "quality_rules.parquet")))
        .toArrow()
        .to_pandas()
    )
    assert len(filtered) > len(deduped) == round((1 / groups.group_size).sum())
    assert set(deduped.doc_id) == set(groups.component_id.fillna(-99))

    assert sorted(redacted.doc_id) == sorted(deduped.doc_id)
    assert list(redacted.n_chars) == list(redacted.text.str.len())
    assert (
        deduped.text.str.contains("@").any()
        and not redacted.text.str.contains("@").any()
    )
    assert set(deduped.text[~deduped.text.str.contains("[0-9@]")]) <= set(redacted.text)

    assert set(mixed.text) <= set(redacted.text) and mixed.duplicated().any()
    assert sorted(packed[packed.start == 0].doc_id) == sorted(mixed.doc_id)
    assert list(packed.ids.map(len)) == list(4 * packed.length)


def test_rerun_recomputes_only_incomplete_stage(spark, corpus, output):
    def list_part_files():
        return [
            sorted((output / f"{name}.parquet").glob("part-*"))
            for name, _ in corpus_pipeline.STAGES
        ]

    files_before = list_part_files()
    pieces = pd.read_parquet(output / "packing.parquet")
    (output / "packing.parquet" / "._RECEIPT.crc").unlink()
    (output / "packing.parquet" / "_RECEIPT").write_text("")
    rerun_pieces = corpus_pipeline.run(spark, corpus, str(output)).toArrow().to_pandas()
    assert (
        list_part_files()[:-1] == files_before[:-1]
        and list_part_files()[-1] != files_before[-1]
    )
    sort_keys = ["sequence_id", "offset"]
    pd.testing.assert_frame_equal(
        *(df.sort_values(sort_keys, ignore_index=True) for df in (rerun_pieces, pieces))
    )


def test_input_version_changes_with_tokenizer(spark, corpus, tmp_path, monkeypatch):
    original_version = corpus_pipeline.input_version(spark, corpus)
    (tmp_path / "byte_bpe_50k.json").write_text("{}")
    monkeypatch.setenv("TOKENIZER_DIR", str(tmp_path))
    assert corpus_pipeline.input_version(spark, corpus) != original_version


def test_packed_token_counts_match_weights_when_sources_tokenise_differently(
    spark, corpus
):
    def count_packed_tokens(df) -> np.ndarray:
        pieces = corpus_pipeline.pack(spark, df, corpus).toArrow()
        return np.bincount(pieces["doc_id"].to_numpy() % 2, pieces["length"].to_numpy())

    docs = documents(
        spark,
        ["the cat sat", "ξύλο δάσος κλαδί"] * 600,
        source=["plain", "dense"] * 600,
    )
    sizes = count_packed_tokens(docs)
    sampled_sizes = count_packed_tokens(corpus_pipeline.mix(spark, docs, corpus))
    exponent, factor = solve_exponent(sizes, np.ones(2), MixTarget())
    assert sizes[1] > 4 * sizes[0] and sampled_sizes == pytest.approx(
        factor * sizes**exponent, rel=0.01
    )


def test_each_stage_handles_edge_case_rows_and_conflicting_columns(spark, corpus):
    texts = [None, "", generate_text(0, 40), generate_text(0, 40), generate_text(1, 40)]
    ids = [1, 2, 3, 3, None]
    docs = add_conflicting_columns(
        documents(spark, texts, doc_id=ids, lang=[None] * 5, source=[None] * 5)
    )
    with ThreadPoolExecutor(5) as pool:
        outputs = list(
            pool.map(
                lambda stage: records(stage[1](spark, docs, corpus)),
                corpus_pipeline.STAGES,
            )
        )
    all_ids = [0, 1, 2, 3, 3]
    ids_by_stage = [sorted(row["doc_id"] or 0 for row in rows) for rows in outputs]
    assert ids_by_stage == [[0, 3, 3], [0, 1, 3], all_ids, all_ids, all_ids]
    for row in (row for rows in outputs[:-1] for row in rows):
        assert list(row) == docs.columns and {
            row[name] for name in CONFLICTING_COLUMNS
        } == {"mine"}


def test_empty_tables_return_empty_results_with_same_column_types(
    spark, table, result, tmp_path
):
    for name in ("documents", "labels", "pages", "embeddings"):
        pq.write_table(table(name).slice(0, 0), tmp_path / f"{name}.parquet")
    with ThreadPoolExecutor(6) as pool:
        packed, *query_results = pool.map(
            lambda query: query(spark, str(tmp_path)).toArrow(),
            [corpus_pipeline.run, *QUERIES],
        )
    assert len(packed) == 0
    for query, actual in zip(QUERIES, query_results):
        assert (
            len(actual) == 0 and actual.schema.types == result(query).schema.types
        ), query.__name__
