"""Tests that token IDs from the chunk table match SentencePiece encoding of whole texts."""

import hashlib
import os
from collections import Counter

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from coppice.llm import queries, sentence_pieces
from coppice.llm.sentence_pieces import (
    MODEL_FILE,
    Segmenter,
    decode_token_ids,
    encode_documents,
    split_chunks,
)
from coppice.session import create_literal_table
from tests.llm.corpus import documents, generate_text, records, add_conflicting_columns

REFERENCE_PROCESSOR = SentencePieceProcessor(
    model_file=os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)
)
SEGMENTER = Segmenter.load()
FRAGMENTS = [
    " ",
    "  ",
    " " * 17,
    "▁",
    "a",
    "the",
    "ing",
    "\n",
    "\t",
    "\x00",
    "é",
    "🌳",
    "�",
    "<s>",
    "<0x41>",
    "7",
    "ā",
]


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_token_ids_and_decoded_text_match_sentencepiece(result, table):
    expected = Counter()
    for row in table("documents").to_pylist():
        ids = REFERENCE_PROCESSOR.encode(row["text"] or "")
        expected[
            row["doc_id"],
            len(ids),
            sha256(",".join(map(str, ids))),
            sha256(REFERENCE_PROCESSOR.decode(ids) or ""),
        ] += 1
    assert (
        Counter(
            tuple(row.values())
            for row in result(queries.sentence_piece_digests).to_pylist()
        )
        == expected
    )


@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS) | st.text(max_size=3), max_size=12).map(
            "".join
        ),
        max_size=4,
    )
)
def test_concatenated_chunk_encodings_match_whole_text_encoding(texts):
    chunks, counts = split_chunks(pa.array(texts, pa.string()))
    chunk_iter = iter(chunks.to_pylist())
    for text, count in zip(texts, counts, strict=True):
        assert [
            token_id
            for _ in range(count)
            for token_id in REFERENCE_PROCESSOR.encode(next(chunk_iter))
        ] == REFERENCE_PROCESSOR.encode(text)


def test_each_distinct_chunk_is_segmented_once_across_blocks_and_tasks(
    spark, monkeypatch
):
    n_segmented = spark.sparkContext.accumulator(0)

    class CountingSegmenter(Segmenter):
        def segment(self, chunks):
            n_segmented.add(len(chunks))
            return super().segment(chunks)

    monkeypatch.setattr(sentence_pieces, "BUCKET_BYTES", 500)
    texts = [generate_text(seed, 200, 300) + " the" * 100 for seed in range(40)]
    actual = records(
        encode_documents(
            documents(spark, texts).repartition(5),
            CountingSegmenter.load(),
            block_bytes=4000,
        )
    )
    assert {row["doc_id"]: row["ids"] for row in actual} == dict(
        enumerate(REFERENCE_PROCESSOR.encode(texts))
    )
    assert n_segmented.value == len(
        {word for text in texts for word in text.split(" ")}
    )


def test_texts_are_not_chunked_when_model_pieces_cross_word_boundaries(spark):
    # Patch one piece of the reference model so that it spans two words.
    model = REFERENCE_PROCESSOR.serialized_model_proto().replace(
        "\x0a▁because".encode(), "\x0a▁of▁it".encode()
    )
    patched_processor = SentencePieceProcessor(model_proto=model)
    texts = ["one of it all", "of it", "", "of it"]
    assert len(patched_processor.encode("of it")) == 1 and SEGMENTER.keeps_words_apart()
    actual = records(
        encode_documents(documents(spark, texts), Segmenter(model)).orderBy("doc_id")
    )
    assert [row["ids"] for row in actual] == patched_processor.encode(texts)


def test_decoding_matches_sentencepiece_and_returns_null_for_invalid_ids(spark):
    id_lists = [
        REFERENCE_PROCESSOR.encode("  two  spaces 🌳\n"),
        [1, 0, 2],
        [200, 201, 28705],
        [],
        None,
        [5, None],
        [32000],
        [-1],
    ]
    df = create_literal_table(spark, enumerate(id_lists), "place int, ids array<int>")
    actual = records(
        df.select(
            "place", decode_token_ids(spark, "ids", SEGMENTER).alias("text")
        ).orderBy("place")
    )
    assert [row["text"] for row in actual] == [
        *REFERENCE_PROCESSOR.decode(id_lists[:3]),
        "",
        None,
        None,
        None,
        None,
    ]
    assert actual[0]["text"] == "  two  spaces 🌳\n"


def test_encoding_handles_empty_tables_empty_texts_and_conflicting_columns(spark):
    assert encode_documents(documents(spark, []), SEGMENTER).toArrow().shape == (0, 2)
    assert [
        row["ids"]
        for row in records(encode_documents(documents(spark, [None, ""]), SEGMENTER))
    ] == [[], []]
    docs = add_conflicting_columns(documents(spark, ["a b"]))
    assert records(encode_documents(docs, SEGMENTER)) == [
        {"doc_id": 0, "ids": REFERENCE_PROCESSOR.encode("a b")}
    ]
