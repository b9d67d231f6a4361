"""Tests for reading a multiline CSV file in parallel. All note values are synthetic parser edge cases."""

import csv

import numpy as np
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.types import StructType

from coppice.sources.csv import read_csv
from coppice.sources.records import CsvFiles
from coppice.sources.schemas import DOUBLE, LONG, TEXT, SchemaError

NOTES_SCHEMA = StructType().add("id", LONG).add("note", TEXT).add("size", DOUBLE)
FRAGMENTS = [
    *'\n\n\r",\\ \ufffe\uffff1',
    "\r\n",
    '""',
    "tŷ 🌳",
    "\n7,looks like a record,1.0\n",
    "id,note,size",
]


@pytest.fixture
def session(spark):
    """Return a session with 2 kB input splits and small Arrow batches, so records cross the boundaries of both."""
    small_split_session = spark.newSession()
    small_split_session.conf.set("spark.sql.files.maxPartitionBytes", "2k")
    small_split_session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    return small_split_session


def write(file, rows, line_end="\n", header=("id", "note", "size")) -> str:
    with open(file, "w", newline="", encoding="utf-8") as stream:
        csv.writer(stream, lineterminator=line_end).writerows([header, *rows])
    return str(file)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_multiline_file_round_trips_across_partitions(session, tmp_path, line_end):
    rng = np.random.default_rng(0)
    rows = [
        (n, "".join(rng.choice(FRAGMENTS, rng.integers(1, 9))), n / 4)
        for n in range(900)
    ]
    rows[300] = (300, "a note longer than several splits\n" * 200, 1.0)
    rows[600] = (600, "one line longer than a split " * 200 + '"\n', 1.0)
    path = write(tmp_path / "notes.csv", rows, line_end)
    actual = (
        read_csv(session, path, NOTES_SCHEMA)
        .selectExpr("*", "spark_partition_id()")
        .collect()
    )
    assert sorted(row[:3] for row in actual) == rows
    assert (
        len({row[3] for row in actual}) > 15
        and np.bincount([row[3] for row in actual]).max() < 80
    )


def test_quotes_in_unquoted_fields_are_literal_across_splits(session, tmp_path):
    rng = np.random.default_rng(1)
    file = tmp_path / "notes.csv"
    unquoted_notes = ['a 5" pot', 'girth 30"', 'the "old" ash', 'ditto ""', 'x"""']
    notes = ["".join(rng.choice(FRAGMENTS, rng.integers(1, 9))) for _ in range(900)]
    notes[200], notes[500] = 'a "long", quoted note\n' * 400, '","' * 50_000
    csv_fields = ['"' + note.replace('"', '""') + '"' for note in notes]
    for n in range(0, len(notes), 3):
        notes[n] = csv_fields[n] = str(rng.choice(unquoted_notes))
    file.write_bytes(
        "".join(
            [
                "id,note,size\n",
                *(f"{n},{note},1.0\n" for n, note in enumerate(csv_fields)),
            ]
        ).encode()
    )
    actual = (
        read_csv(session, str(file), NOTES_SCHEMA)
        .selectExpr("id", "note", "spark_partition_id()")
        .collect()
    )
    assert sorted(row[:2] for row in actual) == list(enumerate(notes))
    assert len({row[2] for row in actual}) > 10


@pytest.mark.parametrize("alphabet", ['"""",,,\n\na', '"\n'])
def test_record_boundaries_match_sequential_reader(session, tmp_path, alphabet):
    file = tmp_path / "noise.csv"
    random_text = "".join(np.random.default_rng(2).choice(list(alphabet), 40_000))
    file.write_text(f'header\n{random_text}\nclosed"\n')
    with open(file, newline="") as stream:
        _, *expected = csv.reader(stream)
    actual = CsvFiles(session, str(file)).records().collect()
    assert sorted(next(csv.reader([record])) for (record,) in actual) == sorted(
        expected
    )


def test_inch_mark_does_not_start_multiline_record(session, tmp_path):
    file = tmp_path / "notes.csv"
    file.write_text('id,note,size\n1,a 5" pot,1.0\n2,plain,2.0\n')
    actual = read_csv(session, str(file), NOTES_SCHEMA, single_lines=True).collect()
    assert sorted(actual) == [(1, 'a 5" pot', 1.0), (2, "plain", 2.0)]


def test_directory_read_requires_matching_headers_and_skips_blank_lines(
    session, tmp_path
):
    write(tmp_path / "a.csv", [(1, "x\n\ny", 1.0), (), (2, "NA", "NA")])
    write(tmp_path / "b.csv", [(3, "plain", 3.0)], header=("ID", "Note", "Size"))
    write(tmp_path / "c.csv", [])
    actual = read_csv(session, str(tmp_path), NOTES_SCHEMA).collect()
    assert sorted(actual) == [(1, "x\n\ny", 1.0), (2, None, None), (3, "plain", 3.0)]
    write(tmp_path / "d.csv", [("swapped", 4, 4.0)], header=("note", "id", "size"))
    with pytest.raises(SchemaError, match="different headers"):
        read_csv(session, str(tmp_path), NOTES_SCHEMA)


def test_malformed_files_raise(session, tmp_path):
    file = tmp_path / "notes.csv"
    file.write_text('id,note,size\n1,"never closed,1.0\n2,b,2.0\n')
    with pytest.raises(SchemaError, match="ends inside a quoted value"):
        read_csv(session, str(file), NOTES_SCHEMA)
    for records in ('1,a 5",7" pot,2.0\n', '1,"a\nb",large\n'):
        file.write_text("id,note,size\n" + records)
        with pytest.raises((PySparkException, Py4JJavaError), match="MALFORMED"):
            read_csv(session, str(file), NOTES_SCHEMA).collect()


def test_raises_when_split_boundaries_change_between_scans(session, tmp_path):
    files = CsvFiles(
        session, write(tmp_path / "notes.csv", [(n, "a\nb", 1.0) for n in range(600)])
    )
    session.conf.set("spark.sql.files.maxPartitionBytes", "3k")
    with pytest.raises(PySparkException, match="changed while they were being read"):
        files.records().collect()
