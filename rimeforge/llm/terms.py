"""Vectorized tokenization of texts into term strings, for operators that need exact matches.

A term is a run of ASCII letters, ASCII digits and non-ASCII characters. Only A to Z are lowercased,
so the result does not depend on Unicode tables. Texts are split as UTF-8 bytes, without creating a
Python object per term.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Maps each term byte to its normalized form and each delimiter to zero.
_TERM_BYTE_TABLE = bytes(
    byte if byte > 127 else ord(chr(byte).lower()) * chr(byte).isalnum()
    for byte in range(256)
)


@dataclass(frozen=True)
class Terms:
    """Term strings flattened into ``spellings``. Terms of text ``i`` start at ``offsets[i]``."""

    spellings: pa.Array
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Terms":
        encoded = texts.cast(pa.large_binary()).to_pylist()
        normalized = b" ".join([b"", *encoded, b""]).translate(_TERM_BYTE_TABLE)
        in_term = np.frombuffer(normalized, np.uint8) != 0
        starts, ends = np.flatnonzero(in_term[1:] != in_term[:-1]).reshape(-1, 2).T
        buffers = (
            np.append(0, (ends - starts).cumsum()),
            normalized.translate(None, b"\0"),
        )
        terms = pa.LargeStringArray.from_buffers(
            len(starts), *map(pa.py_buffer, buffers)
        )
        text_starts = np.cumsum([0, *(len(text) + 1 for text in encoded)])
        return cls(terms, starts.searchsorted(text_starts))

    @property
    def counts(self) -> np.ndarray:
        """The number of terms in each text, including duplicates."""
        return np.diff(self.offsets)

    def numbers_in(self, vocabulary: pa.Array) -> np.ndarray:
        """Return each term's index in a vocabulary of distinct terms, or -1 if it is missing."""
        return pc.index_in(self.spellings, vocabulary).fill_null(-1).to_numpy()


def extract_terms(phrase: str) -> list[str]:
    return Terms.of(pa.array([phrase])).spellings.to_pylist()
