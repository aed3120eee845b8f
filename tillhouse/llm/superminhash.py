"""Shingle sets and their SuperMinHash signatures (Ertl, 2017).

Each element generates its own permutation of the signature slots and a candidate value between ``j``
and ``j + 1`` for the slot at rank ``j``. An element can therefore be the minimum in only a few slots,
which correlates them and reduces the variance of the similarity estimate. Once all values in a
signature are below ``j``, higher ranks cannot change it, so a large set costs about one draw per element.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

import numpy as np

from tillhouse.llm.words import (
    GOLDEN_GAMMA,
    WordBatch,
    distinct,
    mix64,
    compute_ngram_hashes,
)

_LOW_32_BITS_MASK = (1 << 32) - 1


def compute_shingle_sets(
    texts: Sequence[bytes], shingle_words: int
) -> list[np.ndarray]:
    """Return the sorted 64-bit hashes of each text's distinct shingles, after ASCII lowercasing.

    A text with fewer than ``shingle_words`` words forms a single shingle. A text with no words has none.
    """
    words = WordBatch([text.lower() for text in texts])
    word_hashes = words.hashes()
    shingle_hashes = compute_ngram_hashes(word_hashes, shingle_words)
    return [
        (
            distinct(shingle_hashes[start : end - shingle_words + 1])
            if end - start >= shingle_words
            else compute_ngram_hashes(word_hashes[start:end], max(end - start, 1))
        )
        for start, end in pairwise(words.bounds.tolist())
    ]


def draw_swaps_and_values(
    elements: np.ndarray, rank: int, num_slots: int
) -> tuple[np.ndarray, np.ndarray]:
    """Draw each element's swap index and candidate value at ``rank``. The value's high 32 bits hold the rank."""
    random_bits = mix64(elements + (rank + 1) * GOLDEN_GAMMA % (1 << 64))
    return (
        rank + ((random_bits >> 32) * (num_slots - rank) >> 32).view(np.int64),
        random_bits & _LOW_32_BITS_MASK | rank << 32,
    )


def compute_signatures(sets: Sequence[np.ndarray], num_slots: int) -> np.ndarray:
    """Compute a signature of ``num_slots`` values per set, vectorized across sets one rank at a time."""
    signatures = np.full((len(sets), num_slots), num_slots << 32, np.uint64)
    set_sizes = np.array([len(elements) for elements in sets])
    active_sets = np.flatnonzero(set_sizes)
    elements, set_sizes = np.concatenate(sets), set_sizes[active_sets]

    for rank in range(num_slots):
        swap_indices, candidate_values = draw_swaps_and_values(
            elements, rank, num_slots
        )
        if rank:
            # Run one step of every element's Fisher-Yates shuffle.
            target_slots = permutations[row_offsets + swap_indices]
            permutations[row_offsets + swap_indices] = permutations[row_offsets + rank]
        else:
            target_slots = swap_indices
        np.minimum.at(
            signatures.reshape(-1),
            np.repeat(active_sets * num_slots, set_sizes) + target_slots,
            candidate_values,
        )

        is_set_active = signatures[active_sets].max(axis=1) >> 32 > rank
        if not is_set_active.any():
            break
        is_element_active = np.repeat(is_set_active, set_sizes)
        elements, active_sets, set_sizes = (
            elements[is_element_active],
            active_sets[is_set_active],
            set_sizes[is_set_active],
        )
        if rank:
            row_offsets = row_offsets[is_element_active]
        else:
            # Large sets finish at rank 0, so only elements of small sets need a permutation.
            row_offsets = np.arange(len(elements)) * num_slots
            permutations = np.tile(
                np.arange(num_slots, dtype=np.min_scalar_type(num_slots)), len(elements)
            )
            permutations[row_offsets + swap_indices[is_element_active]] = 0
    return signatures


def compute_band_keys(signatures: np.ndarray, num_bands: int) -> np.ndarray:
    """Hash each LSH band of each signature. Hashes are seeded by band index so that bands get different keys."""
    keys = np.tile(
        np.arange(1, num_bands + 1, dtype=np.uint64) * GOLDEN_GAMMA,
        (len(signatures), 1),
    )
    for row in signatures.reshape(len(signatures), num_bands, -1).transpose(2, 0, 1):
        keys = mix64(keys + row)
    return keys
