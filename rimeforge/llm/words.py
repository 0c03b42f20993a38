"""Vectorized tokenization and word hashing for batches of texts, using NumPy arrays.

A word is a run of letters, marks and digits. Chinese and Japanese do not separate words with
spaces, so each ideograph and kana is treated as one word. Words are compared by a case-insensitive
64-bit hash.
"""

import unicodedata
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import xxhash

from rimeforge.llm.arrays import ranges, find_runs, mix_hashes

# An odd multiplier for polynomial hashes: 2**64 divided by the golden ratio.
_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_BASE_INVERSE = pow(_HASH_BASE, -1, 2**64)
# Longer inputs are hashed in chunks, so the cached power tables do not grow with the input.
_N_POWERS = 2**19

# Unicode ranges for kana, unified and compatibility ideographs, and the ideographic planes.
_CJK_RANGES = ((0x3040, 0x30FF), (0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x3FFFF))


class CharacterTable:
    """Lookup table for a per-character function, grown lazily to the highest code point seen."""

    def __init__(self, function: Callable[[str], int], dtype: type) -> None:
        self._function = function
        self._values = np.empty(0, dtype)

    def __getitem__(self, codes: np.ndarray) -> np.ndarray:
        if new_codes := range(len(self._values), int(codes.max(initial=0)) + 1):
            new_values = np.fromiter(
                map(self._function, map(chr, new_codes)), self._values.dtype
            )
            self._values = np.concatenate([self._values, new_values])
        return self._values.take(codes)


@dataclass(frozen=True)
class Characters:
    """Concatenated code points of newline-terminated texts. Text ``i`` starts at ``offsets[i]``."""

    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[str]) -> "Characters":
        codes = np.frombuffer("\n".join([*texts, ""]).encode("utf-32-le"), np.uint32)
        return cls(codes, np.cumsum([0, *(len(text) + 1 for text in texts)]))


@dataclass(frozen=True)
class Words:
    """Flattened words of a batch of texts. Text ``i`` starts at word index ``offsets[i]``.

    ``starts`` and ``ends`` are positions in ``characters``.
    """

    characters: Characters
    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[str]) -> "Words":
        characters = Characters.of(texts)
        values = _CHARACTER_HASHES[characters.codes]
        starts, ends = find_runs(
            values != 0, _STANDALONE_CHARACTER_TABLE[characters.codes]
        )
        for offset in range(0, len(values), _N_POWERS):
            chunk = values[offset : offset + _N_POWERS]
            chunk *= _powers(_HASH_BASE)[: len(chunk)]
            chunk *= np.uint64(pow(_HASH_BASE, offset, 2**64))
        sums = np.diff(values.cumsum(out=values)[ends - 1], prepend=np.uint64(0))
        inverses = [
            pow(_HASH_BASE_INVERSE, offset, 2**64)
            for offset in range(0, len(values), _N_POWERS)
        ]
        chunk, position = np.divmod(starts, _N_POWERS)
        hashes = mix_hashes(
            sums
            * _powers(_HASH_BASE_INVERSE)[position]
            * np.array(inverses, np.uint64)[chunk]
        )
        return cls(
            characters, hashes, starts, ends, starts.searchsorted(characters.offsets)
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def stand_alone(self) -> np.ndarray:
        """Return a boolean mask of the words that are a single ideograph or kana."""
        return _STANDALONE_CHARACTER_TABLE[self.characters.codes[self.starts]]

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of all ``width``-word shingles and each text's offset into them.

        A text with fewer than ``width`` words, even an empty one, yields one shingle of all its
        words.
        """
        counts = self.counts
        padded = np.zeros(len(self.hashes) + width * len(counts), np.uint64)
        text_starts = self.offsets[:-1] + width * np.arange(len(counts))
        padded[ranges(text_starts, counts)] = self.hashes
        hashes = np.zeros(len(padded) - width + 1, np.uint64)
        for shift in range(width):
            hashes *= np.uint64(_HASH_BASE)
            hashes += padded[shift : shift + len(hashes)]
        n_shingles = np.maximum(counts - width + 1, 1)
        return mix_hashes(hashes[ranges(text_starts, n_shingles)]), np.append(
            0, n_shingles.cumsum()
        )


def is_word_character(character: str) -> bool:
    return unicodedata.category(character)[0] in "LMN"


def stands_alone(character: str) -> bool:
    """Return whether a character is an ideograph or kana, which is always tokenized on its own."""
    return any(low <= ord(character) <= high for low, high in _CJK_RANGES)


def _hash_character(character: str) -> int:
    if not is_word_character(character):
        return 0
    return xxhash.xxh3_64_intdigest(character.casefold().encode()) | 1


_CHARACTER_HASHES = CharacterTable(_hash_character, np.uint64)
_STANDALONE_CHARACTER_TABLE = CharacterTable(stands_alone, np.bool_)


@cache
def _powers(base: int) -> np.ndarray:
    """Return powers 1 through ``_N_POWERS`` of ``base``, modulo 2**64."""
    return np.full(_N_POWERS, base, np.uint64).cumprod()
