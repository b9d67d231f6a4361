"""Queries that run each corpus operator with production settings on a full table in the ``source`` directory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    coalesce,
    col,
    concat_ws,
    crc32,
    expr,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from coppice.llm import pii, quality
from coppice.llm.capture_index import with_capture_history, build_capture_index
from coppice.llm.frames import repartition_if_small, read_table
from coppice.llm.html_text import extract_text
from coppice.llm.language_model import score_documents
from coppice.llm.mixing import mix_sources
from coppice.llm.neighbours import VectorIndex
from coppice.llm.packing import pack_along_curve
from coppice.llm.sentence_pieces import Segmenter, encode_documents
from coppice.llm.simhash import find_near_duplicates
from coppice.llm.toxicity import fit_toxicity
from coppice.llm.warc import write_archives


def _load_table(spark: SparkSession, source: str, name: str) -> DataFrame:
    return repartition_if_small(read_table(spark, source, name))


def held_out(n_folds: int) -> Column:
    """Flag documents in the holdout fold, one of ``n_folds``. Documents with a null id are always held out."""
    return coalesce(crc32(col("doc_id").cast("string")) % n_folds == 0, lit(True))


def toxicity_scores(spark: SparkSession, source: str) -> DataFrame:
    """Predict each document's toxicity probability with a model trained on an 80% split of the labels."""
    labels = read_table(spark, source, "labels").filter(~held_out(5))
    model = fit_toxicity(read_table(spark, source, "documents"), labels)
    scored = model.score(_load_table(spark, source, "documents"))
    return scored.select(
        "doc_id",
        held_out(5).alias("held_out"),
        "score",
        expr("int(score >= 0.5) AS predicted"),
    )


def packed_pieces(spark: SparkSession, source: str) -> DataFrame:
    """Pack documents into 2048-token sequences and return each piece's position and token id checksum."""
    pieces = pack_along_curve(_load_table(spark, source, "documents")).withColumn(
        "ids_crc32", crc32("ids")
    )
    return pieces.select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "copy",
    )


def personal_data_spans(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's PII spans, with counts and a digest of the well-formed base spans."""

    def serialise_spans(spans: Column) -> Column:
        def to_sortable_label(span: Column) -> Column:
            label = concat_ws(":", span["kind"], span["start"], span["end"]).alias(
                "label"
            )
            return struct(
                array_position(lit(list(pii.PII_KINDS)), span["kind"]),
                span["start"],
                label,
            )

        return array_join(sort_array(transform(spans, to_sortable_label))["label"], ",")

    doc_spans = pii.find_personal_data(
        _load_table(spark, source, "documents").select("doc_id", "text")
    )
    return doc_spans.withColumn(
        "base", F.filter("spans", lambda span: span["base"])
    ).select(
        "doc_id",
        *(
            expr(
                f"bigint(size(filter(base, span -> span.kind = '{kind}'))) AS n_{kind}"
            )
            for kind in pii.BASE_PII_KINDS
        ),
        sha2(serialise_spans(col("base")), 256).alias("base_sha256"),
        serialise_spans(col("spans")).alias("spans"),
    )


def archived_captures(spark: SparkSession, source: str) -> DataFrame:
    """Round-trip pages through WARC archives and return each capture with its position in its URL's history."""
    histories = with_capture_history(
        build_capture_index(write_archives(_load_table(spark, source, "pages")))
    )
    record_columns = (
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    )
    return histories.select(
        *record_columns,
        "url_key",
        "timestamp",
        "position",
        "capture_no",
        "n_captures",
        "changed",
    )


def nearest_vectors(spark: SparkSession, source: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product for each embedding whose id is divisible by 20."""
    vectors = read_table(spark, source, "embeddings")
    return VectorIndex(vectors).search(vectors.filter("vec_id % 20 = 0"), k=20)


def quality_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's text counts and whether it passes the thresholds for its language and source."""
    flagged = quality.assess_quality(
        _load_table(spark, source, "documents").select(
            "doc_id", "text", "lang", "source"
        )
    )
    count_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    failed_rules = array_join("failed_rules", ",").alias("failed_rules")
    return flagged.select("doc_id", *count_columns, "base_failed", "kept", failed_rules)


def language_model_scores(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's log10 probability under a language model trained on a 90% split."""
    return score_documents(_load_table(spark, source, "documents"), held_out(10))


def visible_page_text(spark: SparkSession, source: str) -> DataFrame:
    """Extract each page's visible text, preserving block, list and column layout."""
    extracted = extract_text(
        _load_table(spark, source, "pages").select("page_id", "url", "html")
    )
    return extracted.withColumn("n_chars", length("text").cast("long"))


def near_duplicate_groups(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's SimHash over 3-word shingles and its near-duplicate group (Hamming distance <= 3)."""
    grouped = find_near_duplicates(
        _load_table(spark, source, "documents"), shingle_words=3, distance=3
    )
    return grouped.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def source_mixture(spark: SparkSession, source: str) -> DataFrame:
    """Sample a corpus-sized mixture with flattened source weights and return each sample's training position."""
    return mix_sources(_load_table(spark, source, "documents")).select(
        "doc_id", "source", "epoch", "position"
    )


def sentence_piece_digests(spark: SparkSession, source: str) -> DataFrame:
    """Return each document's SentencePiece token count, with digests of the token ids and the decoded text."""
    return encode_documents(
        _load_table(spark, source, "documents"), Segmenter.load(), decode=True
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(",", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )
