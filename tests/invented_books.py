"""A synthetic book collection with ground truth for every injected error and copying change."""

import random
from collections import defaultdict
from itertools import product

from rimeforge import phonology
from rimeforge.schemas import FEATURES
from tests.golden import build_file_content

_CHOICES = (
    phonology.INITIALS,
    [*phonology.ROUNDINGS, None],
    [1, 2, 3, 4],
    [*phonology.CHONGNIU_CLASSES, None],
    phonology.RHYMES,
    phonology.TONES,
)


class SyntheticBookCollection(random.Random):
    """Generated books that each cover most sounds of one language and most of their characters.

    As in real books, about 10% of characters have a second reading in another tone, and 5% of
    spellers are irregular. Neither counts as an error.
    """

    def __init__(self, seed, n_books):
        super().__init__(seed)
        rimes = [[self.choice(_CHOICES[i]) for i in (4, 2, 1)] for _ in range(20)]
        self.finals = [(*rime, tone) for rime in rimes for tone in phonology.TONES]
        self.onsets = list(product([*"幫端知精莊章見影", None], _CHOICES[2]))
        sounds = [
            (initial, rounding, division, None, rhyme, tone)
            for initial in phonology.INITIALS
            for rhyme, division, rounding in self.sample(rimes, 5)
            for tone in phonology.TONES
        ]
        glyphs = map(chr, range(0x4E00, 0x9FA5))
        characters = {
            sound: [next(glyphs) for _ in range(self.randint(1, 7))] for sound in sounds
        }
        upper_spellers = {
            sound[0]: homophones[0] for sound, homophones in characters.items()
        }
        lower_spellers = {
            sound[1:]: homophones[0] for sound, homophones in characters.items()
        }
        for sound, glyph in [
            (sound, glyph) for sound in sounds for glyph in characters[sound]
        ]:
            second_reading = (*sound[:5], self.choice(phonology.TONES))
            if self.random() < 0.13 and second_reading != sound:
                characters[second_reading].append(glyph)

        self.syllables = []
        self.entries = []
        self._listed = defaultdict(list)
        self.book_entries = []
        for book_id, sound in product(range(n_books), sounds):
            if self.random() >= 0.8:
                continue
            spellers = [
                (
                    regular
                    if self.random() < 0.95
                    else self.choice(characters[self.choice(sounds)])
                )
                for regular in (upper_spellers[sound[0]], lower_spellers[sound[1:]])
            ]
            key = len(self.syllables)
            self.syllables.append([key, *sound, *spellers])
            homophones = characters[sound]
            for glyph in self.sample(homophones, round(0.8 * len(homophones))):
                gloss = f"sense {self.randrange(20)} of {glyph}"
                self.book_entries.append((len(self.entries), book_id))
                self.entries.append((len(self.entries), key, glyph, gloss))
                self._listed[key].append(self.entries[-1])

    def plant_slips(self, share):
        """Corrupt one feature per sampled syllable. Return (key, feature, original value) tuples."""
        injected_errors = set()
        for row in self.sample(self.syllables, round(share * len(self.syllables))):
            feature_idx = self.randrange(len(FEATURES))
            original = row[feature_idx + 1]
            row[feature_idx + 1] = self.choice(
                [value for value in _CHOICES[feature_idx] if value != original]
            )
            injected_errors.add((row[0], FEATURES[feature_idx], str(original or "")))
        return injected_errors

    def careless_copy(self, edition_id):
        """Return a ``source_files`` row of 40 syllables with copying errors, and expected outcomes.

        Each outcome includes the edition id and a line number, or the entry id for an omission.
        The ids of all source entries in the copied range are stored in ``last_copied``.
        """
        start = self.randrange(len(self.syllables) - 40)
        source_syllables = self.syllables[start : start + 40]
        groups = [
            [("matched", entry) for entry in self._listed[key]]
            for key, *_ in source_syllables
        ]
        self.last_copied = [entry[0] for group in groups for _, entry in group]
        omitted, moved = [], []
        for group in groups[1:-1]:
            mutation = self.randrange(16)
            if mutation == 0:
                omitted += [group.pop()[1] for _ in list(group)]
            elif mutation == 1:
                group.append(
                    ("added", (None, None, self.choice(self.entries)[2], "a new sense"))
                )
            elif mutation == 2 and len(group) > 2:
                omitted.append(group.pop(self.randrange(len(group)))[1])
            elif mutation == 3 and len(group) > 2:
                moved.append((group, group.pop(self.randrange(len(group)))[1]))
            elif mutation == 4 and len(group) > 2:
                group.insert(
                    self.randrange(2, len(group)), ("reordered", group.pop(0)[1])
                )
        for origin, entry in moved:
            destinations = [
                group for group in groups if group is not origin and len(group) > 1
            ]
            self.choice(destinations).append(("moved", entry))

        syllable_lines = [
            f"{key},{initial},{rounding or ''},{'一二三四'[division - 1]},,{rhyme},{tone},"
            for key, (_, initial, rounding, division, _, rhyme, tone, *_) in enumerate(
                source_syllables
            )
        ]
        records = [
            (key, *record) for key, group in enumerate(groups) for record in group
        ]
        headword_lines = [f"{key},{entry[2]},{entry[3]}" for key, _, entry in records]
        outcomes = {
            (outcome, edition_id, line_no)
            for line_no, (_, outcome, _) in enumerate(records, 2)
        }
        outcomes |= {("omitted", edition_id, entry[0]) for entry in omitted}
        return (
            edition_id,
            build_file_content(syllable_lines),
            build_file_content(headword_lines),
        ), outcomes
