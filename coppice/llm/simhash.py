"""Near-duplicate detection using connected components of SimHash fingerprints within a small Hamming distance."""

from __future__ import annotations

from functools import partial
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, isnull, struct, xxhash64
from xxhash import xxh64_intdigest

from coppice.llm.components import connected_components
from coppice.llm.frames import join_lookup, skew_join
from coppice.llm.pigeonhole import find_hamming_edges
from coppice.llm.text import map_texts, lengths_to_offsets, spans, split_words
from coppice.session import materialise

HASH_SEED = 42


def _compute_fingerprints(shingle_words: int, texts: pa.Array) -> pa.Array:
    words = split_words(pc.ascii_lower(texts))
    joined_words = pc.binary_join(
        pa.ListArray.from_arrays([0, len(words.items)], words.items), " "
    )[0].as_buffer()
    word_starts = lengths_to_offsets(pc.binary_length(words.items).to_numpy() + 1)
    shingle_sizes = np.minimum(words.counts, shingle_words)
    n_shingles = np.where(words.counts > 0, words.counts - shingle_sizes + 1, 0)
    shingle_starts = spans(lengths_to_offsets(words.counts)[:-1], n_shingles)
    text_indices = words.owner[shingle_starts]
    byte_slices = map(
        slice,
        word_starts[shingle_starts].tolist(),
        (word_starts[shingle_starts + shingle_sizes[text_indices]] - 1).tolist(),
    )
    shingles = map(joined_words.to_pybytes().__getitem__, byte_slices)
    hashes = np.fromiter(
        map(xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8", len(shingle_starts)
    )

    byte_to_bits = np.unpackbits(
        np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
    ).astype(float)
    bit_counts = [
        np.bincount(text_indices * 256 + byte, minlength=256 * len(texts)).reshape(
            -1, 256
        )
        @ byte_to_bits
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    majority_bits = 2 * np.hstack(bit_counts) > n_shingles[:, None]
    return pa.array(
        np.packbits(majority_bits, axis=1, bitorder="little").view("<i8").ravel()
    )


def simhash(text_col: str = "text", shingle_words: int = 3) -> Column:
    """Return a text's 64-bit SimHash as a long, with the bits set in over half of its word shingles' XXH64 hashes.

    ASCII letters are lowercased. A text shorter than ``shingle_words`` is one shingle; null or blank text gives zero.
    """
    if shingle_words < 1:
        raise ValueError("shingle_words must be positive")
    return map_texts(partial(_compute_fingerprints, shingle_words), "long", text_col)


def _with_group_leader(
    fingerprints: DataFrame, sort_key: Column, distance: int
) -> DataFrame:
    """Add ``group_size`` and ``leader`` (the group's minimum ``sort_key``), searching only distinct fingerprints."""
    aggregations = F.min(sort_key).alias("leader"), count("*").alias("group_size")
    distinct_fingerprints = materialise(
        fingerprints.groupBy("fingerprint").agg(*aggregations)
    )
    components = connected_components(
        find_hamming_edges(distinct_fingerprints.select("fingerprint"), distance)
    )
    with_components = distinct_fingerprints.join(
        components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    members = with_components.withColumn("root", coalesce("root", "fingerprint"))
    groups = members.groupBy("root").agg(
        F.min("leader").alias("leader"), F.sum("group_size").alias("group_size")
    )
    group_lookup = skew_join(
        members.select("fingerprint", "root"), groups, ["root"]
    ).drop("root")
    return skew_join(fingerprints, group_lookup, ["fingerprint"])


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, distance: int = 3
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint``, ``component_id`` (the group's minimum id) and ``group_size`` per document.

    Null and blank texts have fingerprint zero and are matched like any other text. Duplicate rows are preserved.
    Null ids are ignored when choosing ``component_id``, so it is null only if every id in the group is null. Other
    columns are dropped, and empty input gives empty output. Long texts are never truncated, and a bit set in
    exactly half of the shingle hashes is 0.
    """
    fingerprints = materialise(
        docs.select("doc_id", simhash("text", shingle_words).alias("fingerprint"))
    )
    with_groups = _with_group_leader(fingerprints, col("doc_id"), distance)
    return with_groups.select(
        "doc_id", "fingerprint", col("leader").alias("component_id"), "group_size"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, distance: int = 3
) -> DataFrame:
    """Keep exactly one unmodified row per :func:`find_near_duplicates` group: the one with the lowest ``doc_id``.

    Null ids sort last, and ties are broken by text hash. Among rows with the same id and text, the choice is arbitrary.
    """
    row_key = struct(
        isnull("doc_id").alias("unnamed"), "doc_id", xxhash64("text").alias("hash")
    ).alias("id")
    fingerprints = materialise(
        docs.select(row_key, simhash("text", shingle_words).alias("fingerprint"))
    )
    duplicates = _with_group_leader(fingerprints, col("id"), distance).filter(
        "group_size > 1"
    )
    key_stats = duplicates.groupBy("id").agg(
        expr("any(id = leader) AS leads"), count("*").alias("copies")
    )
    duplicate_keys = materialise(key_stats.filter("NOT leads OR copies > 1"))

    keyed_docs = docs.select(struct("*").alias("row"), row_key)
    deduplicated = join_lookup(
        keyed_docs, duplicate_keys.select("id"), ["id"], "left_anti"
    )
    duplicate_leaders = duplicate_keys.filter("leads").select("id")
    if not duplicate_leaders.isEmpty():
        deduplicated = deduplicated.unionByName(
            join_lookup(
                keyed_docs, duplicate_leaders, ["id"], "left_semi"
            ).dropDuplicates(["id"])
        )
    return deduplicated.select("row.*")
