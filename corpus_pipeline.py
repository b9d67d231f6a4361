"""Pipeline that turns raw documents into packed training sequences: filter, deduplicate, redact, mix and pack.

Each stage takes a Spark session, the previous stage's output and the input directory. Every stage except the last
preserves the document schema.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length, struct

from coppice import __version__
from coppice.llm.frames import BroadcastModel, repartition_if_small, read_table
from coppice.llm.mixing import mix_sources
from coppice.llm.packing import pack_along_curve, packed_length
from coppice.llm.pii import redact_personal_data
from coppice.llm.quality import drop_low_quality
from coppice.llm.simhash import drop_near_duplicates
from coppice.llm.tokens import Encoder, read_tokenizer_definition
from coppice.sources.files import fingerprint_files
from coppice.sources.tables import TableStore


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules for their language and source.

    Null, empty and very short texts are dropped, and long texts are evaluated without truncation. A null language or
    source forms its own group, and values equal to an outlier threshold pass. Duplicate rows are kept or dropped
    together. Retained rows are unchanged, including null ids and extra columns of any name. Empty input returns no rows.
    """
    return drop_low_quality(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each group of near-duplicates.

    Null and empty texts form one group, and long texts are fingerprinted without truncation. Null ids sort last, ties
    on id are broken by text hash, and exact duplicate rows are reduced to one. Retained rows are unchanged, including
    other nulls and extra columns of any name. Empty input returns no rows.
    """
    return drop_near_duplicates(docs, shingle_words=3, distance=3)


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and recompute ``n_chars``.

    All rows are retained, including duplicates. Null and empty texts are unchanged, and long texts are scanned without
    truncation. When spans start at the same offset, the longest is replaced. Other columns pass through regardless of
    their names or nulls. Empty input returns no rows.
    """
    return redact_personal_data(docs).withColumn("n_chars", length("text").cast("long"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample to balance each source's share of packed tokens, emitting one row each time a document is sampled.

    A null or empty text counts as one token, and long texts are sampled in full or not at all. A null source forms its
    own group. Duplicate rows and rows sharing an id are sampled together, and rows with a null id are sampled by text.
    Rows are unchanged, including extra columns of any name. Empty input returns no rows.
    """
    nested_df = docs.select(struct("*").alias("document"), "doc_id", "text", "source")
    with BroadcastModel(spark, Encoder(read_tokenizer_definition())) as encoder:
        return mix_sources(nested_df, tokens=packed_length(encoder)).select(
            "document.*"
        )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2048-token sequences, returning one row per chunk with its token ids and their checksum.

    A null or empty text yields only the end-of-text token, and long texts span multiple sequences. Ties in curve order
    are broken by id, and ``copy`` distinguishes rows sharing an id, including null. Other columns are dropped
    regardless of name. Empty input returns no rows.
    """
    chunks_df = pack_along_curve(docs).withColumn("ids_crc32", crc32("ids"))
    return chunks_df.select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "copy",
        "ids",
    )


STAGES = [
    ("quality_rules", filter_quality),
    ("near_dedup", deduplicate),
    ("pii", redact),
    ("mixing", mix),
    ("packing", pack),
]


def input_version(spark: SparkSession, sf_dir: str) -> str:
    """Return a version key that changes with the library version, the document files or the tokenizer."""
    tokenizer_hash = hashlib.sha256(read_tokenizer_definition().encode()).hexdigest()
    return f"{__version__}-{fingerprint_files(spark, [f'{sf_dir}/documents.parquet'])}-{tokenizer_hash}"


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each stage's output to Parquet for the next to read.

    A rerun with the same ``output`` directory and unchanged inputs resumes after the last completed stage.
    """
    store = TableStore(spark, output, input_version(spark, sf_dir))
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = (
            store.read(name)
            if store.finished(name)
            else store.write(name, stage(spark, repartition_if_small(docs), sf_dir))
        )
    return docs
