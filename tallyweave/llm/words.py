"""Vectorized tokenization of text batches, avoiding a per-word Python loop."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

_OTHER_SEPARATORS = r"[^\x00-\x7f\pL\pM\pN]"
_ASCII_SEPARATORS_TO_SPACE = bytes(
    b if b > 127 or chr(b).isalnum() else 32 for b in range(256)
)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class TokenizedTexts(NamedTuple):
    """The dictionary-encoded words of a batch of texts, flattened in text order."""

    vocabulary: pa.Array
    codes: np.ndarray
    owners: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        """Tokenize ``texts`` into lowercase runs of letters, marks and digits.

        For each word, ``codes`` holds its index in ``vocabulary`` and ``owners`` the index of its
        text. ``counts`` holds the number of words in each text.
        """
        normalized = pc.replace_substring_regex(
            pc.utf8_lower(texts), _OTHER_SEPARATORS, " "
        )
        _, offsets, data = normalized.buffers()
        data = pa.py_buffer(data.to_pybytes().translate(_ASCII_SEPARATORS_TO_SPACE))
        normalized = pa.Array.from_buffers(
            normalized.type, len(normalized), [None, offsets, data]
        )
        token_lists = pc.ascii_split_whitespace(normalized)
        is_word = pc.not_equal(token_lists.flatten(), "")
        words = token_lists.flatten().filter(is_word).dictionary_encode()
        text_indices = pc.list_parent_indices(token_lists).filter(is_word).to_numpy()
        counts = np.bincount(text_indices, minlength=len(texts))
        return cls(words.dictionary, words.indices.to_numpy(), text_indices, counts)

    def positions(self) -> np.ndarray:
        """Return the zero-based position of each word within its text."""
        return (
            np.arange(len(self.codes))
            - (np.cumsum(self.counts) - self.counts)[self.owners]
        )

    def hashes(self) -> np.ndarray:
        """Return an unsigned 64-bit hash of each word."""
        vocabulary_bytes = self.vocabulary.cast(pa.binary()).to_numpy(
            zero_copy_only=False
        )
        return np.fromiter(map(xxhash.xxh3_64_intdigest, vocabulary_bytes), np.uint64)[
            self.codes
        ]


def hash_word_patterns(
    hashes: np.ndarray, offsets: list[int], salt: int = 0
) -> np.ndarray:
    """Combine the word hashes at ``offsets`` from each position where all offsets are in bounds."""
    size = max(len(hashes) - offsets[-1], 0)
    combined = np.full(size, salt, np.uint64)
    for offset in offsets:
        combined += hashes[offset : offset + size]
        combined *= _HASH_MULTIPLIER
    return combined
