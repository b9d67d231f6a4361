"""Tests for CSV I/O, result stores and failure recovery."""

import shutil
from pathlib import Path

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.types import StructType

from coppice.operators.keys import GrainError
from coppice.plans import summaries, updates
from coppice.session import create_literal_table
from coppice.sources.csv import read_csv, write_csv
from coppice.sources.keyed import KeyedTable
from coppice.sources.schemas import SchemaError
from coppice.sources.tables import Inputs, TableStore

NOTES_SCHEMA = "id bigint, note string, size double"


def inject_write_failure(df):
    """Return a DataFrame with the same schema that raises an error when written."""
    return df.repartition(2).where("assert_true(rand() < 0, 'stopped') IS NULL")


def test_csv_round_trip_preserves_values(spark, tmp_path):
    # Synthetic strings that cover CSV parsing edge cases.
    notes = [" a ", "\t", '"', '""', 'a"b,', "\\", '\\"', "\r", "a\r\nb\n", "\n"]
    notes += ["#x", "id", " NA", "tŷ 🌳", "a\0b", "\ufeff"]
    sizes = [float("inf"), float("-inf"), 1e-310, 0.1 + 0.2] * 4
    rows = [(2**62 + n, note, size) for n, (note, size) in enumerate(zip(notes, sizes))]
    null_like_rows = [(1, "", float("nan")), (2, "NA", None), (None, None, None)]
    write_csv(
        create_literal_table(spark, rows + null_like_rows, NOTES_SCHEMA), str(tmp_path)
    )
    actual = (
        read_csv(spark, str(tmp_path), StructType.fromDDL(NOTES_SCHEMA))
        .orderBy("id")
        .collect()
    )
    assert actual == [(None, None, None), (1, None, None), (2, None, None), *rows]


@pytest.mark.parametrize(
    "header",
    [
        b"SIZE,extra,Note,ID",
        b'"SIZE","extra","Note","ID"',
        b"\xef\xbb\xbfsize,,note,id",
    ],
)
def test_csv_columns_are_resolved_by_name(spark, tmp_path, header):
    file = tmp_path / "notes.csv"
    file.write_bytes(header + b'\r\nInf,x,"a, b",7\r\n')
    assert read_csv(spark, str(file), StructType.fromDDL(NOTES_SCHEMA)).collect() == [
        (7, "a, b", float("inf"))
    ]
    with pytest.raises(SchemaError, match="lacks the columns site_no"):
        read_csv(spark, str(file), StructType.fromDDL("id bigint, site_no bigint"))


def test_single_line_csv_is_splittable_and_rejects_multiline_records(spark, tmp_path):
    session = spark.newSession()
    file = tmp_path / "notes.csv"
    schema = StructType.fromDDL(NOTES_SCHEMA)
    session.conf.set("spark.sql.files.maxPartitionBytes", "4k")
    file.write_text(
        "id,note,size\n" + "".join(f'{n},"a ""b"", c",NA\n' for n in range(1000))
    )
    rows = (
        read_csv(session, str(file), schema, single_lines=True)
        .selectExpr("*", "spark_partition_id()")
        .collect()
    )
    assert sorted(row[:3] for row in rows) == [
        (n, 'a "b", c', None) for n in range(1000)
    ]
    assert len({row[3] for row in rows}) > 3
    file.write_text('id,size,note\n1,2.0,"broken\n3,4.0,line"\n')
    with pytest.raises(SchemaError, match="spans lines"):
        read_csv(session, str(file), schema, single_lines=True)


def test_finished_requires_successful_publish_and_matching_input_version(
    spark, tmp_path
):
    store = TableStore(spark, str(tmp_path), "first")
    df = create_literal_table(spark, [(1, "a", 1.0)], NOTES_SCHEMA)
    store.publish("notes", df, ["id"])
    assert store.finished("notes") and not TableStore(
        spark, str(tmp_path), "second"
    ).finished("notes")
    with pytest.raises(GrainError):
        store.publish("notes", df.union(df), ["id"])
    assert not store.finished("notes")
    with pytest.raises(FileNotFoundError):
        store.read("notes")


def test_restart_recomputes_only_incomplete_table(spark, source, results, tmp_path):
    output_dir = shutil.copytree(
        results.output("summary_tables_run"), tmp_path / "output"
    )
    TableStore(spark, str(output_dir)).folder.write_text(
        "host_plots.parquet/_RECEIPT", '{"input_ver'
    )
    files_before = set(output_dir.glob("*/part-*"))
    store = summaries.publish_summaries(
        spark, source, list(summaries.SUMMARIES), str(output_dir)
    )
    assert {
        file.parent.stem for file in set(output_dir.glob("*/part-*")) ^ files_before
    } == {"host_plots"}
    row_counts = results["summary_tables_run"].set_index("table_name").n_rows
    assert store.read_published("host_plots").count() == row_counts["host_plots"]


def test_modified_input_changes_version_and_type_mismatch_is_rejected(
    spark, source, tmp_path
):
    shutil.copy(Path(source) / "site_register.parquet", tmp_path)
    inputs = Inputs(spark, str(tmp_path))
    version = inputs.version()
    pq.write_table(
        pa.table({"site_no": ["1"], "deer": ["Low"]}),
        tmp_path / "site_register.parquet",
    )
    assert inputs.version() != version
    with pytest.raises(
        SchemaError, match="site_no is string, expected bigint; awi_region is missing"
    ):
        inputs.check("site_register")


def test_upsert_handles_write_failure_batch_replay_and_snapshot(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), NOTES_SCHEMA, ["id"], snapshot_every=2)
    assert table.read().collect() == []
    table.upsert(
        create_literal_table(spark, [(1, "a", 1.0), (2, "b", 2.0)], NOTES_SCHEMA), 0
    )
    changes_df = create_literal_table(spark, [(2, None, 3.0)], NOTES_SCHEMA)
    with pytest.raises((PySparkException, Py4JJavaError), match="stopped"):
        table.upsert(inject_write_failure(changes_df), 1)
    assert sorted(table.read().collect()) == [(1, "a", 1.0), (2, "b", 2.0)]

    assert table.upsert(changes_df, 1) and not table.upsert(
        inject_write_failure(changes_df), 1
    )
    for batch_id in (2, 3):
        table.upsert(
            create_literal_table(spark, [(3, "c", float(batch_id))], NOTES_SCHEMA),
            batch_id,
        )
    assert sorted(table.read().collect()) == [
        (1, "a", 1.0),
        (2, None, 3.0),
        (3, "c", 3.0),
    ]
    scanned_dirs = {
        Path(file).parent.name.lstrip("0").rpartition("-")[0]
        for file in table.read().inputFiles()
    }
    assert scanned_dirs == {"2-snapshot", "3-changes"}


def test_key_lookup_pushes_down_bucket_filter(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), NOTES_SCHEMA, ["id"], bucket_by=["id"])
    for batch_id, note in enumerate("ab"):
        table.upsert(
            create_literal_table(
                spark, [(n, note, 1.0) for n in range(batch_id, 100)], NOTES_SCHEMA
            ),
            batch_id,
        )
    matched_df = table.read(matching=spark.range(2))
    assert sorted(matched_df.collect()) == [(0, "a", 1.0), (1, "b", 1.0)]
    assert (
        "PushedFilters: [In(_bucket"
        in matched_df._jdf.queryExecution().executedPlan().toString()
    )


def test_wave_merge_is_idempotent(spark, source, results, tmp_path):
    output_dir = shutil.copytree(
        results.output("plot_summary_wave_merge"), tmp_path / "output"
    )
    sort_keys = ["site_no", "plot_no", "wave"]
    rerun = (
        updates.plot_summary_wave_merge(spark, source, str(output_dir))
        .toArrow()
        .to_pandas()
    )
    first, second = (
        pdf.sort_values(sort_keys, ignore_index=True)
        for pdf in (results["plot_summary_wave_merge"], rerun)
    )
    pd.testing.assert_frame_equal(first, second, rtol=1e-12)
