"""A gap-weighted subsequence kernel between strings (Lodhi et al., "Text Classification using String Kernels", 2002).

Two strings are similar if they share short character subsequences, contiguous or not. Each skipped character reduces
an occurrence's weight, and spaces are treated as ordinary characters, so a word still matches when letters or spaces
are inserted. Subsequences that are frequent in a background corpus are down-weighted.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from coppice.llm.text import (
    lengths_to_offsets,
    get_bytes_and_offsets,
    slice_by_weight,
    spans,
)

# Number of feature hashing slots. An extra sentinel slot collects subsequences that run past the end of their string.
N_HASH_SLOTS = 1 << 22
CHARACTER_CODES = 8191
STEP_CHARS = 1 << 14


@dataclass(frozen=True)
class SubsequenceKernel:
    """A kernel over subsequences of ``length`` characters, weighted by a factor of ``decay`` per skipped character.

    Occurrences with a weight below ``faintest`` are pruned (Seewald and Kleedorfer, "Lambda Pruning", 2007).
    ``common`` is the background frequency, in occurrences per character, at which a subsequence's weight is halved.
    """

    length: int = 4
    decay: float = 0.7
    faintest: float = 0.2
    common: float = 2e-6

    def __post_init__(self) -> None:
        if self.length < 2 or not 0 < self.faintest <= 1 or not 0 < self.decay < 1:
            raise ValueError(
                "a kernel needs a length of at least 2, and a decay and a faintest weight between 0 and 1"
            )

    @property
    def most_skipped(self) -> int:
        return int(math.log(self.faintest) / math.log(self.decay))

    @cached_property
    def _codes(self) -> np.ndarray:
        """Random hash codes by subsequence position and character, summed to get a subsequence's hash slot."""
        codes = np.random.default_rng(0).integers(
            N_HASH_SLOTS // self.length, size=(self.length, CHARACTER_CODES)
        )
        return np.c_[np.full(self.length, N_HASH_SLOTS), codes]

    def scan(
        self, strings: pa.Array
    ) -> Iterator[tuple[slice, np.ndarray, Iterator[tuple[int, np.ndarray]]]]:
        """Yield the row slice, string offsets and subsequence occurrences for each batch of concatenated strings.

        Occurrences are one pair per gap pattern: the number of skipped characters and the hash slot at each start position.
        Each string is padded with a space on both sides so that its first and last word boundaries are included.
        """
        separator = "\0" * (self.most_skipped + 1)
        for rows in slice_by_weight(
            pc.binary_length(strings).to_numpy() + len(separator), STEP_CHARS
        ):
            padded = pc.binary_join_element_wise(
                " ", strings[rows], " " + separator, ""
            )
            text = (
                get_bytes_and_offsets(padded)[0].tobytes().decode()
                + separator
                + "\0" * self.length
            )
            code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
            codes = self._codes.take(
                (code_points % CHARACTER_CODES + 1) * (code_points > 0), axis=1
            )
            offsets = lengths_to_offsets(pc.utf8_length(padded).to_numpy())
            yield rows, offsets, self._extended(codes, codes[0, : offsets[-1]], 1, 0)

    def _extended(
        self,
        codes: np.ndarray,
        prefix_hashes: np.ndarray,
        position: int,
        n_skipped: int,
    ) -> Iterator[tuple]:
        for total_skipped in range(n_skipped, self.most_skipped + 1):
            slots = (
                prefix_hashes
                + codes[position, position + total_skipped :][: len(prefix_hashes)]
            )
            yield from (
                self._extended(codes, slots, position + 1, total_skipped)
                if position + 1 < self.length
                else [(total_skipped, slots)]
            )

    def rarities(self, background: pa.Array) -> np.ndarray:
        """Compute an inverse-frequency weight for each hash slot from the background corpus."""
        counts = np.zeros(N_HASH_SLOTS + 1, np.float32)
        n_chars = 1
        for _, offsets, occurrences in self.scan(background):
            n_chars += offsets[-1]
            for n_skipped, slots in occurrences:
                np.add.at(
                    counts,
                    np.minimum(slots, N_HASH_SLOTS),
                    np.float32(self.decay**n_skipped),
                )
        counts[N_HASH_SLOTS] = np.inf
        return 1 / (1 + counts / np.float32(max(self.common * n_chars, 1)))


class LandmarkIndex:
    """An inverted index of subsequences for evaluating the kernel against a fixed set of landmark strings.

    Each landmark's feature vector is normalized to unit length.
    """

    def __init__(
        self, kernel: SubsequenceKernel, landmarks: pa.Array, slot_weights: np.ndarray
    ):
        self.settings, self.strings = kernel, landmarks
        weighted_keys = [
            (
                np.minimum(slots, N_HASH_SLOTS) * len(landmarks) + landmark_indices,
                np.full(len(slots), kernel.decay**n_skipped),
            )
            for rows, offsets, occurrences in kernel.scan(landmarks)
            for landmark_indices in [
                np.repeat(np.arange(rows.start, rows.stop), np.diff(offsets))
            ]
            for n_skipped, slots in occurrences
        ]
        keys, decays = map(np.concatenate, zip(*weighted_keys))
        distinct_keys, key_indices = np.unique(keys, return_inverse=True)
        slots, self._landmark = np.divmod(distinct_keys, len(landmarks))
        features = np.bincount(key_indices, decays) * slot_weights[slots]
        self._norms = np.sqrt(
            np.bincount(self._landmark, features**2, len(landmarks))
        ).clip(1e-9)
        self._weight = features / self._norms[self._landmark] * slot_weights[slots]
        self._slots, self._counts = np.unique(
            slots[slots < N_HASH_SLOTS], return_counts=True
        )

    def kernel(self, strings: pa.Array) -> np.ndarray:
        """Compute the kernel matrix, with one row per string and one column per landmark."""
        slot_to_entry = np.full(N_HASH_SLOTS + 1, -1, np.int32)
        posting_offsets = lengths_to_offsets(self._counts)
        n_landmarks = len(self.strings)
        slot_to_entry[self._slots] = np.arange(len(self._slots))
        matrix = np.zeros((len(strings), n_landmarks), np.float32)
        for rows, offsets, occurrences in self.settings.scan(strings):
            row_starts = np.repeat(
                np.arange(len(offsets) - 1) * n_landmarks, np.diff(offsets)
            )
            flat_indices = []
            products = []
            for n_skipped, slots in occurrences:
                entries = slot_to_entry.take(slots, mode="clip")
                hits = np.flatnonzero(entries >= 0)
                counts = self._counts[entries[hits]]
                postings = spans(posting_offsets[entries[hits]], counts)
                flat_indices.append(
                    np.repeat(row_starts[hits], counts) + self._landmark[postings]
                )
                products.append(self.settings.decay**n_skipped * self._weight[postings])
            matrix[rows].flat = np.bincount(
                np.concatenate(flat_indices),
                np.concatenate(products),
                matrix[rows].size,
            )
        return matrix

    def nystroem_map(self) -> np.ndarray:
        """Return the Nystroem projection, which maps kernel rows to vectors whose dot products approximate the kernel."""
        eigenvalues, eigenvectors = np.linalg.eigh(
            self.kernel(self.strings) / self._norms[:, None]
        )
        above_tolerance = eigenvalues > 1e-5
        return (
            eigenvectors[:, above_tolerance] / np.sqrt(eigenvalues[above_tolerance])
        ).astype(np.float32)

    def combined(self, weights: np.ndarray) -> WeightedKernelSum:
        prefix_sums = np.append(0, np.cumsum(self._weight * weights[self._landmark]))
        return WeightedKernelSum(
            self.settings,
            self._slots,
            np.diff(prefix_sums[lengths_to_offsets(self._counts)]),
        )


@dataclass(frozen=True)
class WeightedKernelSum:
    """A weighted sum of landmark kernels, stored as one weight per slot so that cost is independent of landmark count."""

    kernel: SubsequenceKernel
    slots: np.ndarray
    weights: np.ndarray

    def __call__(self, strings: pa.Array) -> np.ndarray:
        slot_weights = np.zeros(N_HASH_SLOTS + 1, np.float32)
        scores = np.zeros(len(strings))
        slot_weights[self.slots] = self.weights
        decays = self.kernel.decay ** np.arange(self.kernel.most_skipped + 1)
        for rows, offsets, occurrences in self.kernel.scan(strings):
            weights_by_skip_count = np.zeros((len(decays), offsets[-1]), np.float32)
            for n_skipped, slots in occurrences:
                weights_by_skip_count[n_skipped] += slot_weights.take(
                    slots, mode="clip"
                )
            scores[rows] = decays @ np.add.reduceat(
                weights_by_skip_count, offsets[:-1], axis=1, dtype=np.float64
            )
        return scores
