"""Byte-level BPE tokenization of whole texts that encodes each distinct word only once."""

from __future__ import annotations

import json
import os
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tiktoken import Encoding
from tokenizers import Tokenizer

from coppice.llm.text import (
    WordCache,
    binary_array,
    get_bytes_and_offsets,
    slice_by_weight,
)

# UTF-8 lead bytes of all non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
# The byte-level pre-tokenizer regex, and the bytes that map to themselves in a byte-level vocabulary.
_SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_VISIBLE_BYTES = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))

# Short words in scripts classified consistently across Unicode versions, and a separator that no word can contain.
_PLAIN_WORD_PATTERN = r"^[\x00-\x{4FF}]{1,100}$"
_WORD_SEPARATOR = " ! ?"


def read_tokenizer_definition(tokenizer_file: str | None = None) -> str:
    """The definition of a tokenizer, by default ``byte_bpe_50k.json`` in the folder that ``TOKENIZER_DIR`` names."""
    return Path(
        tokenizer_file or Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    ).read_text(encoding="utf-8")


class Encoder:
    """A caching encoder that produces the same ids as ``tokenizers``, including for special tokens in the text.

    A byte-level tokenizer always starts a new token at a space that precedes a visible character. Texts are
    split into words at those spaces, and most words are cache hits. Uncached words matching ``_PLAIN_WORD_PATTERN``
    are encoded in a single ``tiktoken`` call with the same vocabulary, which is several times faster. Other words
    fall back to ``tokenizers``, as do special tokens together with their preceding whitespace.
    """

    def __init__(self, definition: str):
        config = json.loads(definition)
        pre_tokenizer = config.get("pre_tokenizer") or {}
        model = config["model"]
        uses_byte_level_regex = pre_tokenizer.get(
            "type"
        ) == "ByteLevel" and pre_tokenizer.get("use_regex", True)
        added_tokens = config["added_tokens"]
        consumes_whitespace = any(
            token["lstrip"] or token["rstrip"] or " " in token["content"]
            for token in added_tokens
        )
        is_supported = (
            not config.get("normalizer")
            and not consumes_whitespace
            and all(token["special"] for token in added_tokens)
        )
        if (
            not (uses_byte_level_regex and is_supported)
            or pre_tokenizer["add_prefix_space"]
        ):
            raise ValueError(
                "expected a byte-level tokenizer without normaliser, prefix space or added words"
            )
        merge_ids = [
            model["vocab"]["".join(pair).replace(" ", "")] for pair in model["merges"]
        ]
        if merge_ids != sorted(merge_ids):
            raise ValueError(
                "expected a byte-level tokenizer whose ids follow the order of its merges"
            )
        self.largest_id = max(
            *model["vocab"].values(), *(token["id"] for token in added_tokens)
        )
        self._definition = definition
        self._special = [token["content"] for token in added_tokens]
        self._uncut_before = [
            *_UNICODE_SPACE_LEAD_BYTES,
            *(token.encode()[0] for token in self._special),
        ]
        self._cache = WordCache()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        data, offsets = get_bytes_and_offsets(texts)
        space_positions = np.flatnonzero((data[:-1] == 0x20) & (data[1:] > 0x20))
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[
            space_positions[~np.isin(data[space_positions + 1], self._uncut_before)]
        ] = is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = binary_array(data, word_offsets).dictionary_encode()
        ids = self._cache.values(
            words.dictionary.cast(pa.string()), self._encode_words
        ).take(words.indices)
        return (
            ids.flatten().to_numpy(),
            ids.offsets.to_numpy()[np.searchsorted(word_offsets, offsets)],
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        is_plain = pc.match_substring_regex(words, _PLAIN_WORD_PATTERN).to_numpy(
            zero_copy_only=False
        )
        for token in self._special:
            is_plain &= ~pc.match_substring(words, token).to_numpy(zero_copy_only=False)
        fallback_words = words.filter(~is_plain)
        batch_slices = slice_by_weight(
            pc.binary_length(fallback_words).to_numpy(), 1 << 14
        )
        ids = [
            self._encode_together(words.filter(is_plain)),
            *(self._encode_singly(fallback_words[rows]) for rows in batch_slices),
        ]
        return pa.concat_arrays(ids).take(
            np.where(is_plain, is_plain.cumsum(), is_plain.sum() + (~is_plain).cumsum())
            - 1
        )

    def _encode_together(self, words: pa.Array) -> pa.Array:
        joined_words, _ = get_bytes_and_offsets(
            pc.binary_join_element_wise(words, "", _WORD_SEPARATOR)
        )
        ids = self._ranks.encode_to_numpy(
            joined_words.tobytes().decode(), allowed_special="all"
        )
        separator_positions = np.flatnonzero(ids > self.largest_id)
        return pa.ListArray.from_arrays(
            np.append(0, separator_positions - np.arange(len(separator_positions))),
            np.delete(ids, separator_positions),
        )

    def _encode_singly(self, words: pa.Array) -> pa.Array:
        encodings = self._tokenizer.encode_batch_fast(
            words.to_pylist(), add_special_tokens=False
        )
        return pa.array([encoding.ids for encoding in encodings], pa.list_(pa.uint32()))

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _ranks(self) -> Encoding:
        remapped_bytes = sorted(set(range(256)) - set(_VISIBLE_BYTES))
        unicode_to_byte = dict(enumerate(remapped_bytes, 256))
        special_tokens = self._tokenizer.get_added_tokens_decoder()
        vocabulary = self._tokenizer.get_vocab().items()
        ranks = {
            token.translate(unicode_to_byte).encode("latin-1"): rank
            for token, rank in vocabulary
            if rank not in special_tokens
        }
        separator_tokens = {_WORD_SEPARATOR: self.largest_id + 1}
        return Encoding(
            "words",
            pat_str=_SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=separator_tokens,
        )
