"""Tests for sequence packing against the reference tokenizer, and for Hilbert curve ordering."""

import os
import zlib
from collections import Counter
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from coppice.llm.hilbert import hilbert_keys
from coppice.llm.packing import assemble_sequences, pack_along_curve
from coppice.llm.queries import packed_pieces
from coppice.llm.text import WordCache
from coppice.llm.tokens import Encoder
from tests.llm.corpus import documents, generate_text, add_conflicting_columns

FRAGMENTS = [
    *" \n\t\r\x1c\x85\xa0   　﻿'s1.é€漢🌳",
    "  ",
    "the",
    "'ll",
    "<|endoftext|>",
]


def read_tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


@pytest.fixture(scope="module")
def plain_ids():
    tokenizer = Tokenizer.from_str(read_tokenizer_file())
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder():
    return Encoder(read_tokenizer_file())


@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), max_size=4)
)
def test_per_word_encoding_matches_reference_tokenizer(encoder, plain_ids, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    assert [
        ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
    ] == list(map(plain_ids, texts))


def test_special_token_literal_encodes_to_its_id(encoder):
    assert encoder.encode(pa.array(["a <|endoftext|> b"]))[0].tolist() == [
        64,
        220,
        50256,
        275,
    ]


def test_encoder_rejects_non_byte_level_tokenizers():
    with pytest.raises(ValueError, match="byte-level"):
        Encoder(read_tokenizer_file("word_bpe_49k.json"))


def test_word_cache_computes_only_misses_and_respects_size_limit():
    cache = WordCache(limit_bytes=50)
    cache_misses = []

    def compute_lengths(words):
        cache_misses.append(words.to_pylist())
        return pa.array([len(word) for word in cache_misses[-1]])

    for words in (["a", "bb"], ["ccc", "a"], ["bb", "dddd"], ["a"]):
        assert cache.values(pa.array(words), compute_lengths).to_pylist() == list(
            map(len, words)
        )
    assert cache_misses == [["a", "bb"], ["ccc"], ["dddd"], ["a"]]


@pytest.mark.parametrize(("dimensions", "bits"), [(1, 4), (2, 4), (3, 3), (6, 2)])
def test_hilbert_curve_visits_every_point_in_unit_steps(dimensions, bits):
    points = np.array(list(product(range(2**bits), repeat=dimensions)))
    keys = hilbert_keys(points, bits)
    assert sorted(keys) == list(range(len(points)))
    assert (np.abs(np.diff(points[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_pieces_cover_every_token_once_and_fill_their_sequences(
    result, table, plain_ids
):
    pieces = (
        result(packed_pieces)
        .to_pandas()
        .fillna({"doc_id": -99})
        .sort_values(["sequence_id", "offset"])
    )
    assert list(2048 * pieces.sequence_id + pieces.offset) == [
        0,
        *pieces.length.cumsum()[:-1],
    ]
    assert (pieces.offset + pieces.length).max() == 2048 and pieces.length.min() > 0
    docs = table("documents").to_pandas().fillna({"doc_id": -99})
    encoded = [
        (doc_id, np.array([*plain_ids(text), 1], "<u4"))
        for doc_id, text in zip(docs.doc_id, docs.text)
    ]
    ids_by_doc = {(doc_id, len(ids)): ids for doc_id, ids in encoded}
    seen = Counter()
    for (doc_id, _, size), doc_pieces in pieces.groupby(
        ["doc_id", "copy", "doc_tokens"]
    ):
        assert [*doc_pieces.start, size] == [0, *doc_pieces.length.cumsum()]
        assert list(doc_pieces.ids_crc32) == list(
            map(zlib.crc32, np.split(ids_by_doc[doc_id, size], doc_pieces.start[1:]))
        )
        seen[doc_id, size] += 1
    assert seen == Counter((doc_id, len(ids)) for doc_id, ids in encoded)


def test_packing_groups_topics_and_separates_duplicates_regardless_of_partitioning(
    spark,
):
    topics = ["river", "orbit", "cheese", "violin"]
    texts = [
        generate_text(seed, 200, 30, f" {topics[seed % 4]} ") for seed in range(80)
    ]
    docs = add_conflicting_columns(documents(spark, texts * 2, doc_id=[*range(80)] * 2))
    pieces, repartitioned_pieces = (
        sorted(pack_along_curve(df).collect()) for df in (docs, docs.repartition(3))
    )
    assert pieces == repartitioned_pieces
    order = np.array(
        [
            p.doc_id
            for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset))
            if p.start == 0
        ]
    )
    assert np.mean(np.diff(order % 4) == 0) > 0.85 and np.diff(order).all()


@pytest.mark.parametrize(("n_words", "padding"), [(18, 13), (19, 0)])
def test_short_sequence_is_padded_unless_length_is_power_of_two(
    spark, plain_ids, n_words, padding
):
    text = " the" * n_words
    sequences = assemble_sequences(
        pack_along_curve(documents(spark, [text]), sequence_tokens=16), 16, pad_id=300
    )
    ids = np.frombuffer(b"".join(row.ids for row in sorted(sequences.collect())), "<u4")
    assert ids.tolist() == plain_ids(text) + [1] + [300] * padding
