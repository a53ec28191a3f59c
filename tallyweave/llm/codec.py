"""A BPE tokenizer as tasks use it, and the repair of the join between two encoded pieces."""

from __future__ import annotations

import re
import struct

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

ID_TYPE = np.dtype("<i4")

_WHITESPACE_CHARS = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
# A piece is a word with the white space before it. No token reaches from one piece into the next.
_PIECE_PATTERN = re.compile(
    f"[{_WHITESPACE_CHARS}]*[^{_WHITESPACE_CHARS}]+|[{_WHITESPACE_CHARS}]+"
)
_PIECE_START_PATTERN = re.compile(f"(?<=[^{_WHITESPACE_CHARS}])[{_WHITESPACE_CHARS}]")
_PROBE_TEXT = (
    "It's  a test.\n\n 12 345 caf\u00e9 \u0301x \u03a3\u03a3\t<|endoftext|> end \n"
)
# Latin, Greek and Cyrillic, whose letters do not combine with each other.
_ALPHABET_CODE_POINTS = range(0x530)
_WORDLIKE_PATTERN = re.compile(r"[\w .,]+")
_MAX_CACHED_PIECES = 400_000
_MAX_CACHED_PIECE_LENGTH = 40
_INITIAL_WINDOW_SIZE = 12


class _PieceCache(dict):
    """The packed ids of recently seen pieces.

    Most new pieces are plain words. Those skip the tokenizer's normalizing and splitting, which
    take longer than its merging, by a table of what those steps make of each letter.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        self.tokenizer = tokenizer
        self.model = tokenizer.model
        self.symbols = _build_symbol_map(tokenizer)
        letters = re.escape("".join(map(chr, self.symbols)).replace(" ", ""))
        self.plain = re.compile(
            f" ?[{letters}]+([.,])?" if letters else "(?!)"
        ).fullmatch

    def __missing__(self, piece: str) -> bytes:
        if not (plain := self.plain(piece)):
            packed = _pack_ids(
                self.tokenizer.encode(piece, add_special_tokens=False).ids
            )
        elif plain[1]:
            packed = self[piece[:-1]] + self[piece[-1]]
        else:
            tokens = self.model.tokenize(piece.translate(self.symbols))
            packed = _pack_ids([token.id for token in tokens])
        if len(self) >= _MAX_CACHED_PIECES:
            self.clear()
        if len(piece) <= _MAX_CACHED_PIECE_LENGTH:
            self[piece] = packed
        return packed


class Codec:
    """The tokenizer that ``definition``, the text of its JSON file, describes.

    It adds no special tokens, and neither truncates nor pads. Ids are packed as ``ID_TYPE``. Raises
    for a tokenizer whose tokens depend on what stands beyond the next white space.
    """

    def __init__(self, definition: str) -> None:
        self._definition = definition
        self._tokenizer = tokenizer = Tokenizer.from_str(definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self._pieces = _PieceCache(tokenizer)
        self._tokens = pa.array(
            map(tokenizer.id_to_token, range(tokenizer.get_vocab_size()))
        )
        if self.encode(_PROBE_TEXT) != self._pieces[_PROBE_TEXT]:
            raise ValueError("This tokenizer's texts cannot be encoded in parts.")

    def __reduce__(self) -> tuple[type, tuple[str]]:
        return type(self), (self._definition,)

    def encode(self, text: str) -> bytes:
        """The packed ids of a text."""
        return b"".join(map(self._pieces.__getitem__, _PIECE_PATTERN.findall(text)))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The text of each list of ids, special tokens included. Unknown ids are skipped."""
        flat = ids.flatten().fill_null(-1).to_numpy()
        owners = pc.list_parent_indices(ids).to_numpy()
        known = (flat >= 0) & (flat < len(self._tokens))
        offsets = np.searchsorted(owners[known], np.arange(len(ids) + 1)).astype(
            np.int32
        )
        if self._tokenizer.decoder is None:
            tokens = pa.ListArray.from_arrays(offsets, self._tokens.take(flat[known]))
            return pc.binary_join(tokens, " ")
        lists = (part.tolist() for part in np.split(flat[known], offsets)[1:-1])
        return pa.array(
            [self._tokenizer.decode(each, False) for each in lists], pa.string()
        )

    def append(
        self, ids: bytearray, text: str, cut: int, end: int, following: bytes
    ) -> None:
        """Turn ``ids`` of ``text[:cut]`` into those of ``text[:end]``, given those ``following``.

        The two sides were encoded apart, so their tokens next to the cut may be wrong. A window of
        whole pieces around the cut is encoded again, and widened until it starts and ends with the
        tokens that the sides have there. Beyond such a window nothing can change.
        """
        reach = _INITIAL_WINDOW_SIZE
        size = ID_TYPE.itemsize
        while True:
            low = _find_piece_start(text, cut - reach, cut) if reach < cut else 0
            high = _find_piece_start(text, cut + reach, end)
            left = self.encode(text[low:cut])
            right = self.encode(text[cut:high])
            window = self.encode(text[low:high])
            agrees_left = low == 0 or (left and window.startswith(left[:size]))
            agrees_right = high == end or (right and window.endswith(right[-size:]))
            if (
                agrees_left
                and agrees_right
                and ids.endswith(left)
                and following.startswith(right)
            ):
                ids[len(ids) - len(left) :] = window + following[len(right) :]
                return
            if low == 0 and high == end:
                ids[:] = window
                return
            reach *= 2


def _find_piece_start(text: str, earliest: int, limit: int) -> int:
    found = _PIECE_START_PATTERN.search(text, earliest, limit)
    return found.start() if found else limit


def _pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}i", *ids)


def _build_symbol_map(tokenizer: Tokenizer) -> dict[int, str]:
    """What the model sees of each letter within a word, and of the space before one."""

    def seen(text: str) -> list[str]:
        normal = (
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        )
        return [word for word, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normal)]

    added = tokenizer.get_added_tokens_decoder().values()
    if not tokenizer.pre_tokenizer or any(
        _WORDLIKE_PATTERN.fullmatch(each.content) for each in added
    ):
        return {}
    within = {
        code: seen(f"a{chr(code)}a")
        for code in _ALPHABET_CODE_POINTS
        if chr(code).isalpha()
    }
    symbols = {
        code: words[0][1:-1] for code, words in within.items() if len(words) == 1
    }
    return {**symbols, ord(" "): "".join(seen(" a"))[:-1]}
