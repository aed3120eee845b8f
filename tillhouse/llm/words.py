"""Vectorised word splitting and hashing for batches of texts."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

WHITE_SPACE = b" \t\n\v\f\r"
NON_WHITE_SPACE_MASK = bytes(byte not in WHITE_SPACE for byte in range(256))
# Non-ASCII bytes are treated as letters.
ALPHANUMERIC_MASK = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = 0x9E3779B97F4A7C15
_FIRST_FACTOR = 0xBF58476D1CE4E5B9
_SECOND_FACTOR = 0x94D049BB133111EB
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class WordBatch:
    """A batch of UTF-8 texts split into words, which are maximal runs of the bytes set in ``word_byte_mask``.

    ``data`` holds the texts, each followed by a line feed, and text ``i`` begins at ``text_starts[i]``.
    Word ``j`` is ``data[starts[j]:ends[j]]``. Text ``i`` has the words from ``bounds[i]`` to ``bounds[i + 1]``.
    """

    def __init__(
        self, texts: Sequence[bytes], word_byte_mask: bytes = NON_WHITE_SPACE_MASK
    ):
        # Pad the buffer so that an 8-byte read is in bounds at any offset.
        self._padded = b"\n".join([*texts, b"\n" * 8])
        self.data = np.frombuffer(self._padded, np.uint8)[:-8]
        self.text_starts = np.cumsum([0, *(len(text) + 1 for text in texts)])
        is_word_byte = np.frombuffer(self._padded.translate(word_byte_mask), bool)
        self.starts, self.ends = (
            np.flatnonzero(np.diff(is_word_byte, prepend=False)).reshape(-1, 2).T.copy()
        )
        self.bounds = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def sum_per_text(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word integer values for each text."""
        return np.diff(np.concatenate([[0], np.cumsum(values)])[self.bounds])

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        lengths = self.ends - self.starts
        hashes = mix64(self.read(self.starts, lengths)) + lengths.view(np.uint64)
        long_word_idx = np.flatnonzero(lengths > 8)
        extra_block_counts = (lengths[long_word_idx] - 1) // 8
        word_idx = np.repeat(long_word_idx, extra_block_counts)
        block_offsets = 8 + 8 * concat_ranges(extra_block_counts)
        block_hashes = mix64(
            self.read(
                self.starts[word_idx] + block_offsets, lengths[word_idx] - block_offsets
            )
        )
        np.add.at(hashes, word_idx, mix64(block_hashes + block_offsets.view(np.uint64)))
        return mix64(hashes)

    def read(self, starts: np.ndarray, lengths: np.ndarray | int) -> np.ndarray:
        """Read up to eight bytes at each start offset as a little-endian uint64."""
        uint64_view = np.ndarray(
            len(self._padded) - 7, "<u8", self._padded, strides=(1,)
        )
        return uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _FIRST_FACTOR
    values ^= values >> 27
    values *= _SECOND_FACTOR
    values ^= values >> 31
    return values


def compute_ngram_hashes(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash every window of ``ngram_size`` consecutive hashes, indexed by start position."""
    num_ngrams = max(len(hashes) - ngram_size + 1, 0)
    ngram_hashes = hashes[:num_ngrams].copy()
    for offset in range(1, ngram_size):
        ngram_hashes *= GOLDEN_GAMMA
        ngram_hashes += hashes[offset : offset + num_ngrams]
    return mix64(ngram_hashes)


def concat_ranges(counts: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(count)`` for each of the counts."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


def flag_run_starts(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order."""
    sorted_values = np.sort(values)
    return sorted_values[flag_run_starts(sorted_values)]
