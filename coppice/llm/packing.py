"""Pack documents into training sequences, grouping similar documents in the same sequence.

Each document's tokens are hashed into a vector, projected to a few dimensions and mapped to a Hilbert curve
key. Documents are concatenated in key order, and the resulting token stream is split into sequences. Only
keys and lengths are range-sorted; token ids are materialised once and matched to their offsets in one join.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    expr,
    lit,
    monotonically_increasing_id,
    repeat,
    sort_array,
    spark_partition_id,
    struct,
    unhex,
    xxhash64,
)

from coppice.llm.frames import Batches, BroadcastModel, materialize, with_range_offsets
from coppice.llm.hilbert import hilbert_keys
from coppice.llm.text import (
    CHUNK_BYTES,
    binary_array,
    map_texts,
    lengths_to_offsets,
    get_bytes_and_offsets,
    struct_array,
    slice_by_weight,
    spans,
)
from coppice.llm.tokens import Encoder, read_tokenizer_definition
from coppice.operators.ranks import with_position
from coppice.session import apply_runtime_settings, materialise

PIECE_SCHEMA = (
    "doc_id long, copy long, doc_tokens long, curve_key long, "
    "start long, length long, sequence_id long, offset long, ids binary"
)


@dataclass(frozen=True)
class HilbertProjection:
    """Maps documents to Hilbert curve keys using a random projection of their hashed token counts."""

    dimensions: int = 6
    n_buckets: int = 1024
    seed: int = 0

    @cached_property
    def _projection(self) -> np.ndarray:
        return np.random.default_rng(self.seed).standard_normal(
            (self.n_buckets, self.dimensions)
        )

    def keys(self, ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the Hilbert key of each slice of ``ids`` delimited by ``offsets``. Slices must be non-empty."""
        lengths = np.diff(offsets)
        buckets = (ids * np.uint32(0x9E3779B1) >> 8) % self.n_buckets
        flat_indices = (
            np.repeat(np.arange(len(lengths)) * self.n_buckets, lengths) + buckets
        )
        counts = np.bincount(
            flat_indices, minlength=len(lengths) * self.n_buckets
        ).reshape(-1, self.n_buckets)
        # Square roots of the relative frequencies form a unit vector, so its projections are standard normal
        # and tanh makes them roughly uniform.
        coordinates = (
            1 + np.tanh(np.sqrt(counts / lengths[:, None]) @ self._projection)
        ) / 2
        bits = min(63 // self.dimensions, 16)
        return hilbert_keys(np.rint(coordinates * (2**bits - 1)), bits)


def _encode_texts(
    encoder: BroadcastModel[Encoder],
    curve: HilbertProjection,
    end_id: int,
    id_type: str,
    texts: pa.Array,
) -> pa.Array:
    ids, offsets = encoder.value.encode(texts)
    ids = np.insert(ids, offsets[1:], end_id)
    offsets = offsets + np.arange(len(offsets))
    packed = binary_array(ids.astype(id_type), offsets)
    return struct_array(
        doc_tokens=np.diff(offsets), curve_key=curve.keys(ids, offsets), ids=packed
    )


def packed_length(encoder: BroadcastModel[Encoder]) -> Column:
    """Return the packed token count of a document's ``text``, including the end token."""

    def count_tokens(texts: pa.Array) -> pa.Array:
        return pa.array(np.diff(encoder.value.encode(texts)[1]) + 1, pa.int64())

    return map_texts(count_tokens, "long", chunk_bytes=2 * CHUNK_BYTES)


def _compute_stream_offsets(documents: DataFrame) -> DataFrame:
    """Return each ``row``'s ``copy`` number and its start offset in the Hilbert-ordered token stream."""
    apply_runtime_settings(documents.sparkSession)
    numbered = with_position(documents, ["doc_id"], ["curve_key", "digest", "row"])
    with_copy = numbered.select(*documents.columns, (col("position") - 1).alias("copy"))
    sort_keys = ["copy", "curve_key", "doc_id"]
    partitioned = materialise(
        with_copy.repartitionByRange(*sort_keys).withColumn(
            "range", spark_partition_id()
        )
    )
    local_offset = F.sum("doc_tokens").over(
        Window.partitionBy("range").orderBy(*sort_keys)
    ) - col("doc_tokens")
    begin = (col("range_offset") + local_offset).alias("begin")
    return with_range_offsets(partitioned, F.sum("doc_tokens")).select(
        "row", "copy", begin
    )


def _split_into_pieces(sequence_tokens: int, id_type: str, batches: Batches) -> Batches:
    for batch in batches:
        for row_slice in slice_by_weight(batch["doc_tokens"].to_numpy(), CHUNK_BYTES):
            documents = batch[row_slice]
            begin = documents["begin"].to_numpy()
            end = begin + documents["doc_tokens"].to_numpy()
            n_pieces = (end - 1) // sequence_tokens - begin // sequence_tokens + 1
            doc_idx = np.repeat(np.arange(len(documents)), n_pieces)
            sequence_ids = spans(begin // sequence_tokens, n_pieces)
            piece_start = np.maximum(sequence_ids * sequence_tokens, begin[doc_idx])
            length = (
                np.minimum((sequence_ids + 1) * sequence_tokens, end[doc_idx])
                - piece_start
            )
            ids = binary_array(
                get_bytes_and_offsets(documents["ids"])[0].view(id_type).astype("<u4"),
                lengths_to_offsets(length),
            )
            doc_cols = {
                name: documents[name].take(doc_idx)
                for name in ("doc_id", "copy", "doc_tokens", "curve_key")
            }
            piece_cols = {
                "start": piece_start - begin[doc_idx],
                "length": length,
                "sequence_id": sequence_ids,
            }
            yield pa.record_batch(
                {
                    **doc_cols,
                    **piece_cols,
                    "offset": piece_start % sequence_tokens,
                    "ids": ids,
                }
            )


def pack_along_curve(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    sequence_tokens: int = 2048,
    end_id: int = 1,
    curve: HilbertProjection = HilbertProjection(),
) -> DataFrame:
    """Tokenize documents, append ``end_id`` to each, and split them into pieces that fill sequences numbered from 0.

    A piece holds ``length`` of its document's ``doc_tokens``, beginning at ``start``, as little-endian 32-bit
    ``ids``, and is placed at ``offset`` in its sequence. Only the last sequence can be short, and the result is
    independent of partitioning. The tokenizer defaults to ``byte_bpe_50k.json`` in ``$TOKENIZER_DIR``.

    A null or empty text produces only the end token, and a long text spans multiple sequences. Ties on the curve
    key are broken by ``doc_id``. Rows that share an id, including null, are distinguished by ``copy``. The stream
    is sorted by ``copy`` first to keep the repeats of an upsampled document apart. Other columns are dropped, and
    empty input returns no pieces.
    """
    if sequence_tokens < 1:
        raise ValueError("sequence_tokens must be positive")
    encoder = Encoder(read_tokenizer_definition(tokenizer_file))
    id_type = "<u2" if max(encoder.largest_id, end_id) < 2**16 else "<u4"
    with BroadcastModel(docs.sparkSession, encoder) as broadcast_encoder:
        encode = partial(_encode_texts, broadcast_encoder, curve, end_id, id_type)
        tokens = map_texts(
            encode,
            "doc_tokens long, curve_key long, ids binary",
            chunk_bytes=2 * CHUNK_BYTES,
        )
        encoded = docs.select(
            col("doc_id").cast("long"), tokens.alias("tokens")
        ).select("doc_id", "tokens.*")
        documents = materialize(
            encoded.withColumns(
                {"digest": xxhash64("ids"), "row": monotonically_increasing_id()}
            )
        )
    with_offsets = documents.join(
        _compute_stream_offsets(documents.drop("ids")), "row"
    ).drop("row", "digest")
    return with_offsets.mapInArrow(
        partial(_split_into_pieces, sequence_tokens, id_type), PIECE_SCHEMA
    )


def assemble_sequences(
    pieces: DataFrame, sequence_tokens: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Concatenate pieces into one row per sequence, with ``ids``, unpadded length ``n_tokens`` and piece ``offsets``.

    A short sequence is padded to ``sequence_tokens``, unless its length is a power of two.
    """
    grouped = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        sort_array(collect_list(struct("offset", "ids"))).alias("pieces"),
    )
    pad_length = expr(
        f"int(if(bit_count(n_tokens) = 1, 0, {sequence_tokens} - n_tokens))"
    )
    padding = unhex(repeat(lit(pad_id.to_bytes(4, "little").hex()), pad_length))
    ids = concat(
        aggregate("pieces.ids", lit(b""), lambda acc, piece: concat(acc, piece)),
        padding,
    )
    return grouped.select(
        "sequence_id",
        "n_tokens",
        col("pieces.offset").alias("offsets"),
        ids.alias("ids"),
    )
