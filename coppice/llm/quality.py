"""Quality rules whose thresholds adapt to each language and source.

Signal distributions vary by group: German words are long, and source code contains many symbols.
Each signal therefore gets a quantile sketch per language and source, and a document is rejected when it lies far
outside its group's interquartile range (IQR). Unlike a fixed percentile cutoff, this rejects nothing in a clean group.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    collect_list,
    create_map,
    explode,
    expr,
    greatest,
    lit,
    map_from_entries,
    max_by,
    size,
    sqrt,
    struct,
    try_divide,
    when,
)

from coppice.llm import sketches
from coppice.llm.frames import join_lookup, skew_join, unpack_row_struct
from coppice.llm.text import (
    Words,
    map_texts,
    get_bytes_and_offsets,
    struct_array,
    split_words,
)
from coppice.session import materialise

COUNT_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_capitals",
    "n_letters",
)
SYMBOLS = b"#*$%&|<>"
WINDOW_WORDS = 5
BASE_FAILURE_CONDITION = "n_words < 10 OR 100 * n_repeat_words > 20 * n_words"


class QualityRule(NamedTuple):
    """An outlier rule on a ratio of two counts. ``least_spread`` is the minimum IQR, for near-constant signals."""

    name: str
    part: str
    whole: str
    least_spread: float
    two_sided: bool = False

    @property
    def ratio(self) -> Column:
        return try_divide(self.part, self.whole)


QUALITY_RULES = (
    QualityRule("word_length", "word_chars", "n_words", 0.4, two_sided=True),
    QualityRule("symbols", "n_symbols", "word_chars", 0.004),
    QualityRule("capitals", "n_capitals", "word_chars", 0.03),
    QualityRule("letters", "n_letters", "word_chars", 0.03, two_sided=True),
    QualityRule("repeated_lines", "n_dup_lines", "n_lines", 0.125),
)


def _count_duplicate_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Count each text's non-blank lines, and how many of them duplicate an earlier line."""
    line_lists = pc.split_pattern(texts, "\n")
    lines = line_lists.flatten()
    is_non_blank = pc.greater(pc.binary_length(pc.ascii_ltrim_whitespace(lines)), 0)
    text_indices = pc.list_parent_indices(line_lists).filter(is_non_blank).to_numpy()
    distinct_keys = np.unique(
        text_indices << 32
        | lines.dictionary_encode().indices.filter(is_non_blank).to_numpy()
    )
    n_lines = np.bincount(text_indices, minlength=len(texts))
    return n_lines, n_lines - np.bincount(distinct_keys >> 32, minlength=len(texts))


def _count_repeated_words(words: Words) -> np.ndarray:
    """Count the words in each text covered by an n-gram that occurs more than once in that text.

    A hash prefilter eliminates most n-grams; the rest are compared exactly.
    """
    word_ids = words.items.dictionary_encode().indices.to_numpy()
    n_windows = max(len(word_ids) - WINDOW_WORDS + 1, 0)
    columns = [
        words.owner[:n_windows],
        *(word_ids[shift : shift + n_windows] for shift in range(WINDOW_WORDS)),
    ]
    hashes = np.zeros(n_windows, np.uint32)
    for column in columns:
        hashes = (hashes + column.astype(np.uint32)) * np.uint32(0x9E3779B1)
    buckets = (hashes >> 11).astype(np.intp)
    within_text = words.owner[:n_windows] == words.owner[WINDOW_WORDS - 1 :]
    starts = np.flatnonzero(within_text & (np.bincount(buckets)[buckets] > 1))
    windows = np.stack([column[starts] for column in columns], axis=1).astype(np.int32)
    window_keys = pa.Array.from_buffers(
        pa.binary(4 * len(columns)), len(starts), [None, pa.py_buffer(windows.ravel())]
    )
    window_ids = window_keys.dictionary_encode().indices.to_numpy()
    covered = np.zeros(len(word_ids), bool)
    covered[
        starts[np.bincount(window_ids)[window_ids] > 1, None] + np.arange(WINDOW_WORDS)
    ] = True
    return np.bincount(words.owner[covered], minlength=len(words.counts))


def _compute_text_counts(texts: pa.Array) -> pa.Array:
    data, offsets = get_bytes_and_offsets(texts)
    bin_indices = np.repeat(np.arange(len(texts)) * 256, np.diff(offsets)) + data
    byte_counts = np.bincount(bin_indices, minlength=256 * len(texts)).reshape(-1, 256)
    n_ascii = byte_counts[:, :0x80].sum(axis=1)
    n_non_ascii = byte_counts[:, 0xC0:].sum(axis=1)
    n_uppercase, n_lowercase = (
        byte_counts[:, start : start + 26].sum(axis=1) for start in b"Aa"
    )
    words = split_words(texts)
    n_lines, n_dup_lines = _count_duplicate_lines(texts)
    return struct_array(
        n_words=words.counts,
        word_chars=n_ascii
        + n_non_ascii
        - byte_counts[:, list(b" \t\n\v\f\r")].sum(axis=1),
        n_symbols=byte_counts[:, list(SYMBOLS)].sum(axis=1),
        n_dup_lines=n_dup_lines,
        n_repeat_words=_count_repeated_words(words),
        n_lines=n_lines,
        n_capitals=n_uppercase,
        n_letters=n_uppercase + n_lowercase + n_non_ascii,
    )


def with_text_counts(docs: DataFrame) -> DataFrame:
    """Add the ``COUNT_COLUMNS`` computed from ``text``. All counts are zero for null or blank texts.

    Capitals are A-Z; letters are A-Z, a-z and all non-ASCII characters.
    """
    counts = map_texts(
        _compute_text_counts, ", ".join(f"{name} long" for name in COUNT_COLUMNS)
    )
    return unpack_row_struct(
        docs.select(struct("*").alias("row"), counts.alias("counts")).select(
            "row", "counts.*"
        ),
        *COUNT_COLUMNS,
    )


def _group(level: int = 2) -> Column:
    """Build a null-safe grouping key: language and source (level 2), language only (1) or the whole corpus (0)."""
    return F.slice(
        array(col("lang").cast("string"), col("source").cast("string")), 1, level
    )


def build_signal_sketches(doc_counts: DataFrame) -> DataFrame:
    """Build a quantile sketch per language, source and signal from the documents that pass the base rule."""
    signals = create_map(
        lit("n_words"),
        "n_words",
        *(column for r in QUALITY_RULES for column in (lit(r.name), r.ratio)),
    )
    values = doc_counts.filter(f"NOT ({BASE_FAILURE_CONDITION})").select(
        "lang", "source", explode(signals).alias("signal", "value")
    )
    return sketches.build_quantile_sketch(values, ["lang", "source", "signal"], "value")


def compute_adaptive_thresholds(
    signal_sketches: DataFrame, min_documents: int = 50
) -> DataFrame:
    """Compute the ``quartiles`` of every signal for each ``lang`` and ``source``.

    A pair with fewer than ``min_documents`` falls back to the merged sketches of its language, or of the
    whole corpus if the language also has too few documents.
    """
    signal_sketches = materialise(signal_sketches)
    group_keys = explode(array(*map(_group, range(3)))).alias("group")
    merged = sketches.merge(
        signal_sketches.select(group_keys, "signal", "bucket", "count"),
        ["group", "signal"],
    )
    quartiles = sketches.quantiles(
        merged, ["group", "signal"], {"low": 0.25, "median": 0.5, "high": 0.75}
    )
    entries = collect_list(struct("signal", struct("low", "median", "high")))
    eligible = quartiles.filter((col("count") >= min_documents) | (size("group") == 0))
    per_group = eligible.groupBy("group").agg(
        map_from_entries(entries).alias("quartiles")
    )
    pairs = signal_sketches.select("lang", "source").distinct().select("*", group_keys)
    candidates = skew_join(pairs, per_group, ["group"])
    return candidates.groupBy("lang", "source").agg(
        max_by("quartiles", size("group")).alias("quartiles")
    )


def with_quality_flags(
    doc_counts: DataFrame, thresholds: DataFrame, iqr_multiplier: float = 4.0
) -> DataFrame:
    """Add the ``base_failed`` and ``kept`` flags and the ``failed_rules`` array of rule names.

    A rule fails when its ratio is more than ``iqr_multiplier`` IQRs beyond a quartile; boundary values pass.
    Texts shorter than their group's median have noisier ratios, so their margin is scaled by
    ``sqrt(median / n_words)``. Only the base rule applies to documents whose group has no thresholds.
    """
    packed = doc_counts.select(
        struct("*").alias("row"), _group().alias("group"), *COUNT_COLUMNS
    )
    joined = join_lookup(
        packed,
        thresholds.select(_group().alias("group"), "quartiles"),
        ["group"],
        "left",
    )
    noise_scale = sqrt(
        greatest(lit(1.0), try_divide(col("quartiles")["n_words"]["median"], "n_words"))
    )

    def check_rule(rule: QualityRule) -> Column:
        q1, q3 = (col("quartiles")[rule.name][side] for side in ("low", "high"))
        excess = (
            greatest(rule.ratio - q3, q1 - rule.ratio)
            if rule.two_sided
            else rule.ratio - q3
        )
        return when(
            excess
            > iqr_multiplier * noise_scale * greatest(q3 - q1, lit(rule.least_spread)),
            rule.name,
        )

    failures = {
        "base_failed": expr(BASE_FAILURE_CONDITION),
        "failed_rules": array_compact(array(*map(check_rule, QUALITY_RULES))),
    }
    flagged = joined.withColumns(failures).withColumn(
        "kept", expr("NOT base_failed AND size(failed_rules) = 0")
    )
    return unpack_row_struct(flagged, "base_failed", "failed_rules", "kept")


def assess_quality(
    docs: DataFrame, iqr_multiplier: float = 4.0, min_documents: int = 50
) -> DataFrame:
    """Add text counts and quality flags to each document and drop ``text``. Texts are read once.

    Null, blank and very short texts fail the base rule. A null language or source forms its own group.
    Duplicate rows each count towards the quartiles and get the same flags. Empty input gives empty output.
    Texts are never truncated, and boundary values pass. Existing columns with the same names as the counts or
    flags are overwritten.
    """
    doc_counts = materialise(with_text_counts(docs).drop("text"))
    return with_quality_flags(
        doc_counts,
        compute_adaptive_thresholds(build_signal_sketches(doc_counts), min_documents),
        iqr_multiplier,
    )


def drop_low_quality(
    docs: DataFrame, iqr_multiplier: float = 4.0, min_documents: int = 50
) -> DataFrame:
    """Return rows that pass :func:`assess_quality`, unchanged. Texts are read twice rather than stored or shuffled."""
    doc_counts = with_text_counts(
        docs.select(struct("*").alias("document"), "text", "lang", "source")
    ).drop("text")
    flagged = with_quality_flags(
        doc_counts,
        compute_adaptive_thresholds(build_signal_sketches(doc_counts), min_documents),
        iqr_multiplier,
    )
    return flagged.filter("kept").select("document.*")
