"""Small test corpora. All texts, addresses, numbers and keys in this module are synthetic."""

from __future__ import annotations

import os
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from coppice.session import create_literal_table

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Names that the operators use for their output and intermediate columns.
CONFLICTING_COLUMNS = (
    "row group tokens block origin epoch Position score spans candidates counts kept n_words fingerprint id document "
    "quartiles range copy ids digest page original held_out cell query size hash a.b"
).split()


def generate_text(
    seed: int, n_words: int, vocabulary: int = 5000, prefix: str = "w"
) -> str:
    """Generate random alphabetic words, grouped into sentences and lines."""
    word_ids = np.random.default_rng(seed).integers(vocabulary, size=n_words)
    words = (
        prefix + str(word_id).translate(str.maketrans("0123456789", "aeioulmnrs"))
        for word_id in word_ids
    )
    return "".join(
        word + (" " if n % 9 else ". " if n % 36 else ".\n")
        for n, word in enumerate(words, 1)
    ).rstrip()


DUPLICATE_TEXT = generate_text(1, 60) + " mail jo@example.org"
EDGE_CASE_DOCUMENTS = [
    (-1, None, None, None),
    (-2, "", "en", "src0"),
    (-3, " \t\r\n\v\f", "", ""),
    (None, generate_text(2, 80), "en", None),
    (None, generate_text(3, 80), None, "src1"),
    (2**40, DUPLICATE_TEXT, "en", "src2"),
    (2**40, DUPLICATE_TEXT, "en", "src2"),
    (2**40, generate_text(4, 70), "de", "src2"),
    (
        -4,
        "🌳 É\N{NO-BREAK SPACE}é \N{EM SPACE}x\x1cy\x00 İ <|endoftext|>  it's\n\n 1.2.3.4 ",
        "fr",
        "src3",
    ),
    (-5, generate_text(5, 250_000) + " ann@example.net", "en", "src4"),
    (-6, "x" * 60_000, "en", "src5"),
    (-7, "one two", "es", "src6"),
    (-8, "a b c d e a b c d e f\n \n \nline\nline\r\nline", "es", "src6"),
]


def write_corpus(output_dir: Path) -> None:
    """Write a copy of the smallest corpus with edge-case rows appended to each table."""
    large_html = "<p>" + "é" * 49
    edge_case_rows = {
        "documents": [
            (*row, None if row[1] is None else len(row[1]))
            for row in EDGE_CASE_DOCUMENTS
        ],
        "labels": [
            (None, 1, 1),
            (-1, None, None),
            (-2, 0, 1),
            (2**40, 1, 0),
            (2**40, 1, 0),
            (-7, 0, 7),
        ],
        "pages": [
            (-1, None, None),
            (-2, "", ""),
            (None, "http://a.example/\r\nX: y", large_html),
            *[(900, "http://a.example/", large_html)] * 2,
            (901, "https://WWW.a.example:443", large_html),
            *[(page_id, "b", "x" * 99) for page_id in (902, 903)],
            *[(page_id, "c", "x" * 100) for page_id in (904, 905)],
        ],
        "embeddings": [
            (1000, None, 0),
            (1020, [0.0] * 64, 0),
            (1040, [1.0, None] * 32, 0),
            (1060, [float("nan")] * 64, 0),
            (1061, [float("inf")] * 64, 0),
            (None, [1.0] * 64, 0),
            (1080, [], 0),
            *[(vec_id, [0.125] * 64, None) for vec_id in range(2000, 2030)],
        ],
    }
    for name, rows in edge_case_rows.items():
        table = pq.read_table(
            Path(os.environ["TEST_DATA_DIR"], "sf0.001", f"{name}.parquet")
        )
        edge_case_table = pa.Table.from_pylist(
            [dict(zip(table.column_names, row)) for row in rows], table.schema
        )
        pq.write_table(
            pa.concat_tables([table, edge_case_table]), output_dir / f"{name}.parquet"
        )


def documents(spark, texts, **overrides) -> DataFrame:
    """Create a documents DataFrame with ids from 0 and a single language and source, unless set in ``overrides``."""
    columns = {
        "doc_id": range(len(texts)),
        "lang": ["en"] * len(texts),
        "source": ["web"] * len(texts),
    } | overrides
    rows = zip(
        columns["doc_id"],
        texts,
        columns["lang"],
        columns["source"],
        [len(text or "") for text in texts],
    )
    return create_literal_table(spark, rows, DOCUMENTS_SCHEMA)


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit("mine").alias(name) for name in CONFLICTING_COLUMNS))


def records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that both tables have the same rows, ignoring order and comparing only the columns of ``expected``."""
    dfs = [
        table.select(expected.column_names).to_pandas() for table in (actual, expected)
    ]
    sorted_dfs = [
        df.loc[df.round(6).sort_values(list(df)).index].reset_index(drop=True)
        for df in dfs
    ]
    pd.testing.assert_frame_equal(*sorted_dfs, check_dtype=False, rtol=1e-10)
