"""Batch tokenization with a cache, so that each distinct word is tokenized only once.

A byte-level BPE tokenizer never merges a word with the whitespace or punctuation after it. Texts
are split at these boundaries, the fragments are looked up in the cache, and only cache misses are
encoded. Texts are encoded unsplit for other tokenizers, or when they contain an added token.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from tillhouse.llm.words import concat_ranges

_OTHER, _SPACE, _LINE_FEED, _SIGN, _LETTER, _DIGIT = range(6)
_MAX_CACHED_FRAGMENTS = 1 << 20
_MAX_CACHED_FRAGMENT_BYTES = 1 << 24
_FRAGMENT_BATCH_SIZE = 2000


def _classify_character(character: str) -> int:
    if "!" <= character <= "~":
        return (
            _LETTER if character.isalpha() else _DIGIT if character.isdigit() else _SIGN
        )
    return {" ": _SPACE, "\n": _LINE_FEED}.get(character, _OTHER)


_BYTE_CLASSES = bytes(_classify_character(chr(byte)) for byte in range(256))


class CachingEncoder:
    """A tokenizer with a bounded fragment cache, built from a ``tokenizers`` JSON definition."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(definition)
        pre_tokenizer = config["pre_tokenizer"] or {}
        self._may_cut = (
            not config["normalizer"]
            and pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer.get("use_regex", True)
            and not pre_tokenizer["add_prefix_space"]
        )
        self._added = [token["content"].encode() for token in config["added_tokens"]]
        self._fragments = pa.array([], pa.large_binary())
        self._ids = np.zeros(0, "<u4")
        self._bounds = np.zeros(1, np.int64)

    def encode(self, texts: Sequence[bytes]) -> list[np.ndarray]:
        """Return the token ids of each text, without adding special tokens."""
        data = b"".join(texts)
        text_offsets = np.cumsum([0, *map(len, texts)])
        offsets = self._cuts(texts, data, text_offsets)
        fragments = pa.Array.from_buffers(
            pa.large_binary(),
            len(offsets) - 1,
            [None, *map(pa.py_buffer, (offsets, data))],
        )

        num_cached = len(self._fragments)
        dict_encoded = pa.concat_arrays(
            [self._fragments, fragments]
        ).dictionary_encode()
        self._learn(dict_encoded.dictionary)
        cache_indices = dict_encoded.indices.to_numpy()[num_cached:]
        token_ids = [
            self._ids_of(part)
            for part in np.split(
                cache_indices, np.searchsorted(offsets, text_offsets[1:-1])
            )
        ]
        self._forget_excess()
        return token_ids

    def _cuts(
        self, texts: Sequence[bytes], data: bytes, text_offsets: np.ndarray
    ) -> np.ndarray:
        """Return the offsets at which ``data`` can be split because no token spans them."""
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._may_cut:
            classes = np.frombuffer(data.translate(_BYTE_CLASSES), np.uint8)
            visible = classes >= _SIGN
            space = classes == _SPACE
            line_feed = classes == _LINE_FEED
            is_boundary[1:-1] = visible[:-1] & (space[1:] | line_feed[1:]) | (
                classes[:-1] == _LETTER
            ) & (classes[1:] == _SIGN)
            is_boundary[:-2] |= space[:-1] & visible[1:]
            is_boundary[2:-1] |= visible[:-2] & line_feed[1:-1] & visible[2:]
            for text, start in zip(texts, text_offsets):
                if any(token in text for token in self._added):
                    is_boundary[start : start + len(text)] = False
        is_boundary[text_offsets] = True
        return np.flatnonzero(is_boundary)

    def _learn(self, fragments: pa.Array) -> None:
        """Encode and cache the new entries of ``fragments``, which must start with the cached ones."""
        token_ids = [self._ids]
        token_counts = [self._bounds[-1:]]
        for start in range(len(self._fragments), len(fragments), _FRAGMENT_BATCH_SIZE):
            words = [
                word.decode(errors="replace")
                for word in fragments.slice(start, _FRAGMENT_BATCH_SIZE).to_pylist()
            ]
            encoding = self._tokenizer.encode(
                words, is_pretokenized=True, add_special_tokens=False
            )
            token_ids.append(np.array(encoding.ids, "<u4"))
            token_counts.append(
                np.bincount(np.array(encoding.word_ids, np.int64), minlength=len(words))
            )
        self._fragments, self._ids = fragments, np.concatenate(token_ids)
        self._bounds = np.concatenate(
            [self._bounds[:-1], np.cumsum(np.concatenate(token_counts))]
        )

    def _ids_of(self, cache_indices: np.ndarray) -> np.ndarray:
        starts = self._bounds[cache_indices]
        token_counts = self._bounds[cache_indices + 1] - starts
        return self._ids[np.repeat(starts, token_counts) + concat_ranges(token_counts)]

    def _forget_excess(self) -> None:
        """Evict the newer half of the cache while it is over its limits, as frequent fragments appear early."""
        while (
            len(self._fragments) > _MAX_CACHED_FRAGMENTS
            or self._fragments.total_values_length > _MAX_CACHED_FRAGMENT_BYTES
        ):
            self._fragments = self._fragments[: len(self._fragments) // 2]
            self._bounds = self._bounds[: len(self._fragments) + 1]
            self._ids = self._ids[: self._bounds[-1]]
