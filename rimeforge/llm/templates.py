"""Compile templates with optional and replaceable regions into word-level automata.

The markup follows the SPDX license list syntax:

- ``<<beginOptional>>...<<endOptional>>`` marks an optional region. These can be nested.
- ``<<var;name="holder";match=".{1,8}">>`` matches any one to eight words. Note that a dot matches a
  word here, not a character.
- ``<<var;match="the software|these materials?|the work of .+">>`` matches any expansion of its
  pattern, as described in ``template_patterns``.

All other text is required and must match word for word. Text is tokenized by ``terms``, so case,
ASCII punctuation, comment markers and line breaks are ignored.

Each automaton is an acyclic NFA. All of its threads (partial matches) over a batch of texts advance
together, state by state, as NumPy arrays. Threads that reach the same state at the same word are
merged, so there is no backtracking and a state never holds more threads than there are words.
"""

import re
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from typing import NamedTuple

import numpy as np

from rimeforge.llm.arrays import ranges
from rimeforge.llm.template_patterns import Gap, Expansion, expand_pattern
from rimeforge.llm.terms import extract_terms

# Maximum total size of the markup compiled and broadcast at once.
MAX_MARKUP_CHARACTERS = 2**25

# Matches a tag, capturing its name and attributes.
TAG_PATTERN = re.compile(r'<<(\w+)((?:"[^"]*"|[^">])*)>>')

# Row indices of a thread array: the next word position, the start position, and the number of
# words matched literally rather than skipped by a gap.
_AT, _START, _N_OWN = range(3)


class _Edge(NamedTuple):
    """A transition to state ``target`` that consumes ``words`` or skips ``n_skipped`` words."""

    target: int
    words: tuple[int, ...] = ()
    n_skipped: int = 0


class _Anchor(NamedTuple):
    """A required word with its minimum and maximum offset from the start of a match."""

    word: int
    fewest: int
    most: int


@dataclass
class Automaton:
    """An NFA with forward-only ``edges`` per state. State 0 is initial; the last is accepting."""

    edges: list[list[_Edge]] = field(default_factory=lambda: [[]])
    anchors: list[_Anchor] = field(default_factory=list)

    @classmethod
    def compile(cls, markup: str, vocabulary: dict[str, int]) -> "Automaton":
        """Compile markup, adding new words to ``vocabulary``. Raises ``ValueError`` if invalid."""

        def encode(text: str) -> tuple[int, ...]:
            return tuple(
                vocabulary.setdefault(word, len(vocabulary))
                for word in extract_terms(text)
            )

        automaton, open_regions = cls(), []
        for tag, content in _tokenize_markup(markup):
            if tag == "beginOptional":
                open_regions.append(len(automaton.edges) - 1)
            elif tag == "endOptional" and open_regions:
                automaton._add_choice([()])
                automaton.edges[open_regions.pop()].append(
                    _Edge(len(automaton.edges) - 1)
                )
            elif tag == "var":
                automaton._add_region(expand_pattern(content), encode)
            elif tag is None and "<<" not in content:
                automaton._add_choice([encode(content)])
            else:
                raise ValueError(
                    f"unsupported or misplaced markup: {tag or ''} {content!r}"
                )
        automaton.anchors = list(automaton._anchors())
        if open_regions or not automaton.anchors:
            raise ValueError(
                "a template must close its regions and have a mandatory word"
            )
        return automaton

    @property
    def size(self) -> int:
        """The number of edges plus the number of words on them."""
        return sum(1 + len(edge.words) for edges in self.edges for edge in edges)

    def _add_region(
        self, expansions: list[Expansion], encode: Callable[[str], tuple]
    ) -> None:
        """Add the expansions as parallel edges, or as separate branches if any contains a gap."""
        if not any(
            isinstance(part, Gap) for expansion in expansions for part in expansion
        ):
            self._add_choice([encode("".join(expansion)) for expansion in expansions])
        elif len(expansions) == 1:
            for part in expansions[0]:
                if isinstance(part, Gap):
                    self._add_gap(*part)
                else:
                    self._add_choice([encode(part)])
        else:
            fork_edges, branch_ends = self.edges[-1], []
            for expansion in expansions:
                fork_edges.append(_Edge(len(self.edges)))
                self.edges.append([])
                self._add_region([expansion], encode)
                branch_ends.append(self.edges[-1])
            for branch_end in branch_ends:
                branch_end.append(_Edge(len(self.edges)))
            self.edges.append([])

    def _add_choice(self, alternatives: list[tuple[int, ...]]) -> None:
        self.edges[-1] += [_Edge(len(self.edges), words) for words in alternatives]
        self.edges.append([])

    def _add_gap(self, min_words: int, max_words: int) -> None:
        """Add optional skips of 1, 2, 4, ... words to cover every gap width with few states."""
        if min_words > max_words:
            raise ValueError(f"no region has from {min_words} to {max_words} words")
        choices = [[min_words]]
        step = 1
        remaining = max_words - min_words
        while remaining:
            choices.append([0, min(step, remaining)])
            step, remaining = 2 * step, max(remaining - step, 0)
        for widths in choices:
            self.edges[-1] += [
                _Edge(len(self.edges), n_skipped=width) for width in widths
            ]
            self.edges.append([])

    def _anchors(self) -> Iterator[_Anchor]:
        lengths = defaultdict(list, {0: [0]})
        max_target = 0
        for state, edges in enumerate(self.edges):
            min_words = min(lengths[state])
            max_words = max(lengths[state])
            if len(edges) == 1 and max_target <= state:
                for offset, word_id in enumerate(edges[0].words):
                    yield _Anchor(word_id, min_words + offset, max_words + offset)
            for edge in edges:
                width = len(edge.words) + edge.n_skipped
                lengths[edge.target] += [min_words + width, max_words + width]
                max_target = max(max_target, edge.target)

    def matches(
        self, word_ids: np.ndarray, offsets: np.ndarray, counts: list[int]
    ) -> np.ndarray:
        """Return the end, start and literal word count of each match, as three rows.

        ``word_ids`` holds the concatenated word IDs of all texts, and ``counts`` the frequency of
        each ID. Matches are deduplicated by end and then by start, preferring the most literal
        words and then the shortest span. Matches contained in another match are dropped.
        """
        anchor = min(self.anchors, key=lambda anchor: counts[anchor.word])
        if not counts[anchor.word]:
            return np.empty((3, 0), int)
        ends = np.maximum(
            np.flatnonzero(word_ids == anchor.word) - anchor.fewest + 1, 0
        )
        widths = np.minimum(np.diff(ends, prepend=0), anchor.most - anchor.fewest + 1)
        accepted = self._run(ranges(ends - widths, widths), word_ids, offsets)
        accepted = _best_thread_per_key(accepted[_START], accepted)
        return accepted[:, accepted[_AT] == np.maximum.accumulate(accepted[_AT])]

    def _run(
        self, starts: np.ndarray, word_ids: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        pending = defaultdict(
            list, {0: [np.stack([starts, starts, np.zeros_like(starts)])]}
        )
        while pending:
            state = min(pending)
            threads = np.hstack(pending.pop(state))
            # Add the text index to distinguish the end of one text from the start of the next.
            position_keys = threads[_AT] + offsets.searchsorted(
                threads[_START], "right"
            )
            threads = _best_thread_per_key(position_keys, threads)
            if not self.edges[state]:
                return threads
            n_remaining = (
                offsets[offsets.searchsorted(threads[_START], "right")] - threads[_AT]
            )
            for edge in self.edges[state]:
                width = len(edge.words) + edge.n_skipped
                active = threads[:, n_remaining >= width]
                for i, word_id in enumerate(edge.words):
                    if not (
                        active := active[:, word_ids[active[_AT] + i] == word_id]
                    ).size:
                        break
                if active.size:
                    pending[edge.target].append(
                        active + [[width], [0], [len(edge.words)]]
                    )
        return np.empty((3, 0), int)


def get_attribute(attributes: str, name: str) -> str:
    """Return the value of a tag attribute, or the empty string if it is missing."""
    match = re.search(
        rf';\s*{name}="(.*?)"\s*(?=;\s*\w+="|;?\s*$)', attributes, re.DOTALL
    )
    return match[1] if match else ""


def _tokenize_markup(markup: str) -> Iterator[tuple[str | None, str]]:
    """Yield ``(name, pattern)`` for each tag and ``(None, text)`` for each literal segment."""
    first, *rest = TAG_PATTERN.split(markup)
    yield None, first
    for name, attributes, text in zip(rest[::3], rest[1::3], rest[2::3]):
        yield name, get_attribute(attributes, "match")
        yield None, text


def _best_thread_per_key(keys: np.ndarray, threads: np.ndarray) -> np.ndarray:
    """Keep one thread per key, in key order, preferring most literal words, then shortest span."""
    order = np.lexsort((threads[_AT] - threads[_START], -threads[_N_OWN], keys))
    return threads[:, order[np.diff(keys[order], prepend=-1) > 0]]
