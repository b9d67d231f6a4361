"""Vectorized text utilities built on Arrow and NumPy to avoid per-word Python loops."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, col

CHUNK_BYTES = 1 << 20


class Words(NamedTuple):
    """The flattened words of a batch of texts in order, each word's parent text index, and each text's word count."""

    items: pa.Array
    owner: np.ndarray
    counts: np.ndarray


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace (space, and tab through carriage return)."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    is_nonempty = pc.greater(pc.binary_length(words), 0)
    text_indices = pc.list_parent_indices(word_lists).filter(is_nonempty).to_numpy()
    return Words(
        words.filter(is_nonempty),
        text_indices,
        np.bincount(text_indices, minlength=len(texts)),
    )


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to Arrow-style offsets: the start of each segment, followed by the end of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the ranges ``[start, start + length)``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def slice_by_weight(weights: np.ndarray, limit: int) -> Iterator[slice]:
    """Split items into contiguous slices whose total weight, excluding the first item, is at most ``limit``."""
    splits = np.flatnonzero(np.diff(np.cumsum(weights, dtype=np.int64) // limit)) + 1
    return (
        slice(start, end)
        for start, end in pairwise([0, *splits.tolist(), len(weights)])
    )


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and value offsets of a string or binary array, which must not contain nulls."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array by splitting ``data`` at ``offsets``, given in elements rather than bytes."""
    offsets_buffer = pa.array(offsets * data.itemsize, pa.int32()).buffers()[1]
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, offsets_buffer, pa.py_buffer(data)]
    )


def struct_array(**fields: np.ndarray | pa.Array) -> pa.StructArray:
    return pa.record_batch(fields).to_struct_array()


def map_texts(
    func: Callable[[pa.Array], pa.Array],
    return_type: str,
    text_col: str = "text",
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply ``func`` to a text column in chunks of whole texts, treating nulls as empty strings.

    Working memory scales with ``chunk_bytes`` and the longest text, not with Spark's batch size. The UDF
    is marked non-deterministic only to prevent the optimizer from evaluating it twice per row.
    """

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        lengths = pc.binary_length(texts).fill_null(0).to_numpy()
        chunks = (
            texts[rows].fill_null("").cast(pa.string())
            for rows in slice_by_weight(lengths + 256, chunk_bytes)
        )
        return pa.concat_arrays([func(chunk) for chunk in chunks])

    return arrow_udf(apply_in_chunks, return_type).asNondeterministic()(
        col(text_col).cast("string")
    )


class WordCache:
    """A cache for an expensive per-word function, reset once its size exceeds ``limit_bytes``."""

    def __init__(self, limit_bytes: int = 48 << 20):
        self._limit_bytes = limit_bytes
        self._known: pa.RecordBatch | None = None

    def values(
        self, distinct_words: pa.Array, func: Callable[[pa.Array], pa.Array]
    ) -> pa.Array:
        """Return ``func(distinct_words)``, evaluating ``func`` only for cache misses."""
        if self._known is None or self._known.nbytes > self._limit_bytes:
            self._known = pa.record_batch(
                {"word": distinct_words, "value": func(distinct_words)}
            )
            return self._known["value"]
        input_indices = (
            pc.index_in(self._known["word"], distinct_words).fill_null(-1).to_numpy()
        )
        hits = np.flatnonzero(input_indices >= 0)
        cache_indices = np.full(len(distinct_words), -1)
        cache_indices[input_indices[hits]] = hits
        misses = distinct_words.filter(cache_indices < 0)
        if len(misses):
            cache_indices[cache_indices < 0] = len(self._known) + np.arange(len(misses))
            self._known = pa.concat_batches(
                [self._known, pa.record_batch({"word": misses, "value": func(misses)})]
            )
            # Release the old cache buffers: they are too small to reuse, but the memory pool would retain them.
            pa.default_memory_pool().release_unused()
        return self._known["value"].take(cache_indices)
