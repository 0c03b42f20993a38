"""Character folding that normalizes obfuscated spellings used to evade word filters."""

import re
import unicodedata
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from rimeforge.llm.arrays import find_runs
from rimeforge.llm.words import (
    Characters,
    CharacterTable,
    is_word_character,
    stands_alone,
)

# Maps Latin letters to their homoglyphs: digits, symbols and Cyrillic or Greek letters. "1" and
# "I" can each represent either "i" or "l", so both letters fold to "i".
_HOMOGLYPHS = {
    "a": "4@аАαΑ",
    "b": "8вВΒ",
    "c": "сС¢",
    "d": "ԁ",
    "e": "3€еЕεΕ",
    "g": "9ɡ",
    "h": "нНһΗ",
    "i": "1!|lLıіІӏιΙ",
    "j": "јЈ",
    "k": "кКκΚ",
    "m": "мМΜ",
    "n": "ηΝ",
    "o": "0оОοΟ",
    "p": "рРρΡ",
    "s": "5$ѕЅ",
    "t": "7+тТτΤ",
    "u": "υ",
    "v": "ν",
    "w": "ԝω",
    "x": "хХχΧ",
    "y": "уУΥ",
    "z": "2Ζ",
}
_HOMOGLYPH_TO_LETTER = {
    glyph: letter for letter, glyphs in _HOMOGLYPHS.items() for glyph in glyphs
}

# Matches the Unicode names of small capitals and of letters with an accent, stroke or hook.
_LATIN_VARIANT_PATTERN = re.compile(
    r"LATIN (?:SMALL |CAPITAL )?LETTER (?:SMALL CAPITAL )?([A-Z])(?: WITH .*)?"
)

# Characters that end a sentence, clause or line.
_PHRASE_DELIMITERS = ".,;:?\n\r。、–—"

# A folded character packs four bit flags above its code point. Zero marks a dropped character.
_IN_WORD = 1 << 30
_LETTER = 1 << 29
_ALONE = 1 << 28
_STOP = 1 << 27
_CODE_POINT = (1 << 21) - 1


@dataclass(frozen=True)
class Folded:
    """Concatenated, newline-terminated folded texts. Text ``i`` starts at ``offsets[i]``.

    Folding applies NFKC, lowercases, strips invisible characters and diacritics, maps homoglyphs to
    letters, and collapses each run of other non-word characters into one space. ``accented`` is the
    same text with diacritics preserved. ``stops`` holds the indices of the spaces that end a
    sentence or clause.

    ``in_word`` and ``is_letter`` classify each character as it was before folding, so the "!" in
    "id!ot" matches an "i", while the word in "idiot!" still ends after the "t". ``alone`` marks
    characters that count as a word by themselves.
    """

    text: str
    accented: str
    in_word: np.ndarray
    is_letter: np.ndarray
    alone: np.ndarray
    offsets: np.ndarray
    stops: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[str]) -> "Folded":
        characters = Characters.of(
            [unicodedata.normalize("NFKC", text) for text in texts]
        )
        folded = _FOLDING_TABLE[characters.codes]
        folded[characters.offsets[1:] - 1] = ord("\n")
        if not folded.all():
            folded = folded[folded != 0]
        is_space = (folded & _CODE_POINT) == ord(" ")
        is_repeated_space = is_space & np.roll(is_space, 1)
        stops = np.flatnonzero(folded == (ord(" ") | _STOP))
        stops = np.unique(
            stops - np.flatnonzero(is_repeated_space).searchsorted(stops, "right")
        )
        folded = folded[~is_repeated_space]
        codes = folded & _CODE_POINT
        text, accented = (
            array.tobytes().decode("utf-32-le")
            for array in (_BASE_LETTER_TABLE[codes], codes)
        )
        offsets = np.append(0, np.flatnonzero(folded == ord("\n")) + 1)
        flags = ((folded & flag) != 0 for flag in (_IN_WORD, _LETTER, _ALONE))
        return cls(text, accented, *flags, offsets, stops)

    def runs_on(self, indices: np.ndarray, neighbors: np.ndarray) -> np.ndarray:
        """Return whether the word at each index extends to the adjacent index in ``neighbors``."""
        return self.in_word[neighbors] & ~self.alone[neighbors] & ~self.alone[indices]

    def word_counts(self) -> np.ndarray:
        return np.diff(
            find_runs(self.in_word, self.alone)[0].searchsorted(self.offsets)
        )

    def word_sets(self) -> list[set[str]]:
        """Return the distinct folded words of each text, with diacritics preserved."""
        codes = np.frombuffer(self.accented.encode("utf-32-le"), np.uint32)
        space = np.uint32(ord(" "))
        breaks = np.flatnonzero(self.alone | np.roll(self.alone, 1))
        delimited = np.insert(np.where(self.in_word, codes, space), breaks, space)
        text = delimited.tobytes().decode("utf-32-le")
        offsets = self.offsets + breaks.searchsorted(self.offsets)
        return [
            set(text[start:end].split()) for start, end in zip(offsets, offsets[1:])
        ]


def fold(phrase: str) -> str:
    """Return the folded form of a single word or phrase, with diacritics preserved."""
    return Folded.of([phrase]).accented.strip()


def _fold_character(character: str) -> int:
    if unicodedata.category(character) == "Cf" or 0x300 <= ord(character) <= 0x36F:
        return 0
    if not is_word_character(character):
        return ord(_HOMOGLYPH_TO_LETTER.get(character, " ")) | _STOP * (
            character in _PHRASE_DELIMITERS
        )
    lower = character.lower()[0]
    letter = _HOMOGLYPH_TO_LETTER.get(character) or _HOMOGLYPH_TO_LETTER.get(
        lower, lower
    )
    return (
        ord(letter)
        | _IN_WORD
        | _LETTER * character.isalpha()
        | _ALONE * stands_alone(character)
    )


def _strip_diacritics(folded: str) -> int:
    if not folded.islower():
        return ord(folded)
    match = _LATIN_VARIANT_PATTERN.fullmatch(unicodedata.name(folded, ""))
    return (
        _fold_character(match[1] if match else unicodedata.normalize("NFD", folded)[0])
        & _CODE_POINT
    )


_FOLDING_TABLE = CharacterTable(_fold_character, np.uint32)
_BASE_LETTER_TABLE = CharacterTable(_strip_diacritics, np.uint32)
