"""Distributed SentencePiece encoding that tokenizes each distinct chunk once, and decoding of token ids to text.

SentencePiece replaces each space with a word boundary marker. If no piece crosses a word boundary, a text's token ids
are the concatenated ids of its *chunks* (marker-prefixed words), so each distinct chunk is encoded only once:

1. Documents are grouped into dictionary-encoded blocks: the distinct chunks, plus a dictionary index per position.
2. The dictionaries are shuffled into buckets by chunk hash. Each bucket deduplicates and encodes its chunks, then
   returns the token ids for every requesting block.
3. The responses are joined back to their blocks, and each document's token ids are reassembled in order.

Even a very frequent word is requested only once per block, which avoids bucket skew. The bucket count scales with
the measured dictionary size. Per-position indices are stored as compressed integers and stay out of these shuffles.
"""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence
from functools import cached_property, partial
from itertools import pairwise
from math import ceil
from pathlib import Path
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, expr, monotonically_increasing_id
from sentencepiece import SentencePieceProcessor

from coppice.llm.frames import Batches, BroadcastModel, materialize_bucketed
from coppice.llm.text import (
    CHUNK_BYTES,
    binary_array,
    lengths_to_offsets,
    get_bytes_and_offsets,
    slice_by_weight,
)

MODEL_FILE = "piece_bpe_32k.model"
WORD_BOUNDARY_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"

# Target sizes: text bytes per block, requested chunk bytes per bucket, and token ids per processing step.
BLOCK_BYTES = 32 << 20
BUCKET_BYTES = 4 << 20
STEP_IDS = 1 << 18

# Characters that a normalizer may remove or replace with a word boundary marker.
_BLANK_CHARS = (
    "\t\n\r\x00\x7f\N{NO-BREAK SPACE}\N{ZERO WIDTH SPACE}\N{IDEOGRAPHIC SPACE}"
)


class Segmenter:
    """A SentencePiece BPE model, deserialized lazily on first use."""

    def __init__(self, model_proto: bytes):
        self._model = model_proto

    @classmethod
    def load(cls, path: str | None = None) -> Segmenter:
        """Load a model from ``path``, defaulting to :data:`MODEL_FILE` in ``$TOKENIZER_DIR``."""
        return cls(
            Path(
                path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)
            ).read_bytes()
        )

    def __getstate__(self) -> dict:
        return {
            name: value for name, value in vars(self).items() if name != "_processor"
        }

    @cached_property
    def _processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._model)

    def keeps_words_apart(self) -> bool:
        """Return True if no piece crosses a word boundary and words encode the same alone as in context."""
        encode = self._processor.encode
        pieces = map(self._processor.id_to_piece, range(len(self._processor)))
        if any(
            WORD_BOUNDARY_MARKER in piece.lstrip(WORD_BOUNDARY_MARKER)
            for piece in pieces
        ):
            return False
        probe_words = [
            "a",
            *(
                f"a{separator}{blank}"
                for blank in _BLANK_CHARS
                for separator in ("", " ")
            ),
        ]
        return all(
            encode(f"{word} b") == encode(word) + encode("b") for word in probe_words
        )

    def segment(self, chunks: pa.Array) -> pa.ListArray:
        """Encode each chunk to token ids. The model restores the leading marker that was removed by splitting."""
        batch_slices = slice_by_weight(
            pc.binary_length(chunks).to_numpy() + 8, STEP_IDS
        )
        encoded = (
            self._processor.encode(chunks[rows].to_pylist(), num_threads=1)
            for rows in batch_slices
        )
        return pa.concat_arrays(
            [pa.array(ids, pa.list_(pa.int32())) for ids in encoded]
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids, returning null if the list is null or contains a null or unknown id."""
        flat_ids = pc.list_flatten(ids).fill_null(-1).to_numpy()
        offsets = lengths_to_offsets(pc.list_value_length(ids).fill_null(0).to_numpy())
        invalid_counts = np.diff(
            lengths_to_offsets((flat_ids < 0) | (flat_ids >= len(self._processor)))[
                offsets
            ]
        )
        is_valid = ids.is_valid().to_numpy(zero_copy_only=False) & (invalid_counts == 0)
        id_lists = (
            flat_ids[start:end].tolist() if valid else []
            for valid, (start, end) in zip(is_valid, pairwise(offsets))
        )
        return pa.array(
            [self._processor.decode(row) if row else "" for row in id_lists],
            pa.string(),
            mask=~is_valid,
        )


def encode_documents(
    docs: DataFrame,
    segmenter: Segmenter,
    decode: bool = False,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``doc_id`` and ``ids`` per document, matching SentencePiece on the full text without BOS or EOS ids.

    If ``decode`` is set, the same tasks also add a ``decoded`` column, equivalent to :func:`decode_token_ids`.

    Null and empty texts produce no ids. There is one output row per input row, even for null or duplicate document
    ids, so empty input gives empty output. A text longer than ``block_bytes`` is never split across blocks. Ties
    between merge scores are broken leftmost first, as in SentencePiece. All other columns are dropped, regardless
    of name. If the model's pieces can cross word boundaries, each text is encoded as a single chunk.
    """
    spark = docs.sparkSession
    broadcast_model = BroadcastModel(docs.sparkSession, segmenter)
    n_partitions = max(
        4 * spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions")),
    )
    texts = docs.select(col("doc_id").cast("long"), col("text").cast("string"))
    schema = "doc_ids array<long>, layout array<binary>, chunks array<binary>, chunk_bytes long"
    raw_blocks = texts.mapInArrow(
        partial(_iter_blocks, segmenter.keeps_words_apart(), block_bytes), schema
    )
    # Materialize so that block contents and ids stay stable if executors are lost.
    blocks = materialize_bucketed(
        raw_blocks.withColumn("block", monotonically_increasing_id()),
        "block",
        n_partitions,
    )

    buckets = max(
        n_partitions,
        ceil((blocks.agg(F.sum("chunk_bytes")).first()[0] or 0) / BUCKET_BYTES),
    )
    requests = blocks.select("block", "chunks").mapInArrow(
        partial(_build_encode_requests, buckets),
        "block long, bucket long, slots binary, chunks array<binary>",
    )

    def encode_bucket(bucket_requests: pa.Table) -> pa.Table:
        return _encode_requested_chunks(broadcast_model.value, bucket_requests)

    responses = requests.groupBy("bucket").applyInArrow(
        encode_bucket, "block long, slots binary, ids array<binary>"
    )
    # The responses collected for a block are bounded by the size of its chunk dictionary.
    responses_by_block = responses.repartition(n_partitions, "block").groupBy("block")
    block_responses = responses_by_block.agg(
        expr("collect_list(array_prepend(ids, slots)) AS answers")
    )
    encoded_blocks = blocks.select("block", "doc_ids", "layout").join(
        block_responses.hint("merge"), "block", "left"
    )

    def assemble_documents(batches: Batches) -> Batches:
        for doc_batch in (
            batch
            for block in _rows(batches)
            for batch in _assemble_document_tokens(block)
        ):
            yield (
                doc_batch.append_column(
                    "decoded", broadcast_model.value.decode(doc_batch["ids"])
                )
                if decode
                else doc_batch
            )

    return encoded_blocks.mapInArrow(
        assemble_documents, "doc_id long, ids array<int>" + ", decoded string" * decode
    )


def decode_token_ids(
    spark: SparkSession, ids: Column | str, segmenter: Segmenter
) -> Column:
    """Decode token ids to text. An empty array gives an empty string; a null array or a null or unknown id gives null."""
    broadcast_model = BroadcastModel(spark, segmenter)

    def decode(id_lists: pa.Array) -> pa.Array:
        batch_slices = slice_by_weight(
            pc.list_value_length(id_lists).fill_null(0).to_numpy(), STEP_IDS
        )
        return pa.concat_arrays(
            [broadcast_model.value.decode(id_lists[rows]) for rows in batch_slices]
        )

    return arrow_udf(decode, "string")(ids)


def split_chunks(texts: pa.Array, at_words: bool = True) -> tuple[pa.Array, np.ndarray]:
    """Split texts into chunks, returning the flattened chunks in order and the chunk count per text.

    Each split removes the space that starts a run of markers. A space at the very end of a text is kept, since
    there is no following chunk to carry its marker.
    """
    data, offsets = get_bytes_and_offsets(texts)
    is_start = np.zeros(len(data) + 1, bool)
    is_start[offsets] = True
    splits = np.flatnonzero((data == 0x20) & ~is_start[:-1] & ~is_start[1:] & at_words)
    marker_matches = [
        data.take(splits - lag, mode="clip") == byte
        for lag, byte in enumerate(WORD_BOUNDARY_MARKER.encode()[::-1], 1)
    ]
    splits = splits[(data[splits - 1] != 0x20) & ~np.all(marker_matches, axis=0)]
    is_start[splits] = True
    starts = np.flatnonzero(is_start)
    chunks = binary_array(
        np.delete(data, splits), starts - np.searchsorted(splits, starts)
    )
    return chunks, np.diff(np.searchsorted(starts, offsets))


def _iter_blocks(at_words: bool, block_bytes: int, batches: Batches) -> Batches:
    buffer, buffered_bytes = [], 0
    for batch in batches:
        row_sizes = pc.binary_length(batch["text"]).fill_null(0).to_numpy() + 16
        for rows in slice_by_weight(row_sizes, min(CHUNK_BYTES, block_bytes)):
            doc_ids = pa.concat_arrays([batch["doc_id"][rows]])
            buffer.append(
                (doc_ids, *split_chunks(batch["text"][rows].fill_null(""), at_words))
            )
            buffered_bytes += int(row_sizes[rows].sum())
            if buffered_bytes >= block_bytes:
                yield _build_block(*zip(*buffer))
                buffer, buffered_bytes = [], 0
    if buffer:
        yield _build_block(*zip(*buffer))


def _build_block(
    doc_ids: Sequence[pa.Array],
    chunks: Sequence[pa.Array],
    chunk_counts: Sequence[np.ndarray],
) -> pa.RecordBatch:
    """Build a dictionary-encoded block, with frequent chunks first so that most indices are small and compress well."""
    dictionary, indices = _dictionary_encode(chunks)
    order = np.argsort(-np.bincount(indices), kind="stable")
    sorted_dictionary = dictionary.take(order)
    return pa.record_batch(
        {
            "doc_ids": pa.ListArray.from_arrays(
                [0, sum(map(len, doc_ids))], pa.concat_arrays(doc_ids)
            ),
            "layout": [
                [
                    _compress_ints(np.concatenate(chunk_counts)),
                    _compress_ints(np.argsort(order).astype(np.int32)[indices]),
                ]
            ],
            "chunks": [_compress_chunks(sorted_dictionary)],
            "chunk_bytes": [sorted_dictionary.nbytes],
        }
    )


def _build_encode_requests(buckets: int, batches: Batches) -> Batches:
    """Build one request per block and bucket, with its chunks and their delta-encoded dictionary indices (``slots``)."""
    for block in _rows(batches):
        chunks = _decompress_chunks(block["chunks"])
        chunk_buckets = (
            np.fromiter(
                map(crc32, chunks.to_numpy(zero_copy_only=False)), np.int64, len(chunks)
            )
            % buckets
        )
        order = np.argsort(chunk_buckets, kind="stable")
        bucket_ids, starts = np.unique(chunk_buckets[order], return_index=True)
        if slots_by_bucket := np.split(order, starts)[1:]:
            yield pa.record_batch(
                {
                    "block": np.full(len(bucket_ids), block["block"]),
                    "bucket": bucket_ids,
                    "slots": [
                        _compress_ints(np.diff(slots, prepend=0))
                        for slots in slots_by_bucket
                    ],
                    "chunks": [
                        _compress_chunks(chunks.take(slots))
                        for slots in slots_by_bucket
                    ],
                }
            )


def _encode_requested_chunks(segmenter: Segmenter, requests: pa.Table) -> pa.Table:
    requested_chunks = [
        _decompress_chunks(packed) for packed in requests["chunks"].to_pylist()
    ]
    dictionary, indices = _dictionary_encode(requested_chunks)
    ids_by_chunk = segmenter.segment(dictionary)
    ids_by_request = (
        ids_by_chunk.take(indices[start:end])
        for start, end in pairwise(lengths_to_offsets(list(map(len, requested_chunks))))
    )
    packed = [
        [
            _compress_ints(ids.value_lengths().to_numpy()),
            _compress_ints(ids.flatten().to_numpy()),
        ]
        for ids in ids_by_request
    ]
    return requests.select(["block", "slots"]).append_column("ids", pa.array(packed))


def _assemble_document_tokens(block: dict) -> Batches:
    """Reassemble the token ids of a block's documents by looking up each chunk's dictionary index."""
    chunk_counts, slots = map(_decompress_ints, block["layout"])
    responses = [
        (np.cumsum(_decompress_ints(deltas)), *map(_decompress_ints, ids))
        for deltas, *ids in block["answers"] or ()
    ]
    response_slots, lengths, ids = map(
        np.concatenate, zip(*responses, [np.zeros(0, np.int32)] * 3)
    )
    ids_by_slot = pa.ListArray.from_arrays(lengths_to_offsets(lengths), ids).take(
        np.argsort(response_slots)
    )
    doc_offsets = lengths_to_offsets(chunk_counts)
    for rows in slice_by_weight(chunk_counts + 1, STEP_IDS):
        offsets = doc_offsets[rows.start : rows.stop + 1]
        chunk_tokens = ids_by_slot.take(slots[offsets[0] : offsets[-1]])
        doc_tokens = pa.ListArray.from_arrays(
            chunk_tokens.offsets.take(offsets - offsets[0]), chunk_tokens.values
        )
        yield pa.record_batch(
            {"doc_id": pa.array(block["doc_ids"][rows], pa.int64()), "ids": doc_tokens}
        )


def _rows(batches: Batches) -> Iterator[dict]:
    return (
        batch.slice(i, 1).to_pylist()[0] for batch in batches for i in range(len(batch))
    )


def _dictionary_encode(arrays: Sequence[pa.Array]) -> tuple[pa.Array, np.ndarray]:
    encoded = pa.concat_arrays(arrays).dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy()


def _compress_ints(values: np.ndarray) -> bytes:
    """Compress integers with zstd, byte-shuffling them first to improve the compression of small values."""
    return zstandard.compress(
        values.astype("<i4").view(np.uint8).reshape(-1, 4).T.tobytes(), 1
    )


def _decompress_ints(packed: bytes) -> np.ndarray:
    return np.frombuffer(
        np.frombuffer(zstandard.decompress(packed), np.uint8)
        .reshape(4, -1)
        .T.tobytes(),
        "<i4",
    )


def _compress_chunks(chunks: pa.Array) -> list[bytes]:
    data, offsets = get_bytes_and_offsets(chunks)
    return [_compress_ints(np.diff(offsets)), zstandard.compress(data.tobytes(), 1)]


def _decompress_chunks(packed: Sequence[bytes]) -> pa.Array:
    lengths, data = packed
    return binary_array(
        np.frombuffer(zstandard.decompress(data), np.uint8),
        lengths_to_offsets(_decompress_ints(lengths)),
    )
