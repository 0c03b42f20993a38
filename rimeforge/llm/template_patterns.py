r"""Expand the pattern of a replaceable region into the alternatives it matches.

Patterns support a finite subset of regular expression syntax, plus gaps:

- ``a|b``, groups, ``?`` and classes such as ``[sc]``, including within a word: ``licen[sc]es?``;
- ``\s``, ``\s+``, ``\s*`` and escaped punctuation. A dot without a quantifier is a literal period;
- ``.{1,8}`` for any one to eight words, and ``.+`` or ``.*`` for up to ``UNBOUNDED_GAP_WORDS``.

Patterns are expanded once, when a template is compiled, and are never run against input text.
"""

import math
import re
from itertools import chain, groupby, product
from typing import NamedTuple

from rimeforge.llm.terms import extract_terms

UNBOUNDED_GAP_WORDS = 50
MAX_EXPANSIONS = 4096

_TOKEN_PATTERN = re.compile(
    r"""(?P<gap>\.(?:\{(?P<fewest>\d+),(?P<most>\d+)\}|[*+]))\?? | (?P<space>\\s[*+]?)
    | \\(?P<escaped>\W) | \[(?P<letters>-?[^]\\^-]+-?)\] | (?P<sign>\((?:\?:)?|[)|?])
    | (?P<plain>[^]*+[{}\\^$])""",
    re.VERBOSE,
)


class Gap(NamedTuple):
    """A wildcard matching between ``fewest`` and ``most`` words, inclusive."""

    fewest: int
    most: int


# A sequence of literal text segments and gaps.
Expansion = tuple[str | Gap, ...]


def expand_pattern(pattern: str) -> list[Expansion]:
    """Return the distinct expansions, with each literal normalized to single-spaced words.

    Raises ``ValueError`` if the pattern is empty, uses unsupported syntax, or has more than
    ``MAX_EXPANSIONS`` expansions.
    """
    tokens = list(_TOKEN_PATTERN.finditer(pattern))
    if not tokens or sum(len(token[0]) for token in tokens) != len(pattern):
        raise ValueError(f"unsupported pattern: {pattern!r}")
    # Stack of open groups, each with its completed expansions and its current branch's choices.
    groups: list[tuple[list[Expansion], list[list[Expansion]]]] = [([], [])]
    for token in tokens:
        completed, choices = groups[-1]
        match token["sign"]:
            case None:
                choices.append(_token_alternatives(token))
            case "(" | "(?:":
                groups.append(([], []))
            case "|":
                groups[-1] = (_expand_alternatives(completed, choices), [])
            case ")" if len(groups) > 1:
                group_expansions = _expand_alternatives(*groups.pop())
                groups[-1][1].append(group_expansions)
            case "?" if choices:
                choices[-1].append(())
            case operator:
                raise ValueError(f"misplaced {operator} in the pattern {pattern!r}")
    if len(groups) > 1:
        raise ValueError(f"a group is not closed in the pattern {pattern!r}")
    return list(dict.fromkeys(map(_group_into_words, _expand_alternatives(*groups[0]))))


def _token_alternatives(token: re.Match) -> list[Expansion]:
    if token["fewest"]:
        return [(Gap(int(token["fewest"]), int(token["most"])),)]
    if token["gap"]:
        return [(Gap(int(token["gap"] == ".+"), UNBOUNDED_GAP_WORDS),)]
    if token["space"]:
        return [(" ",), ()] if token["space"].endswith("*") else [(" ",)]
    return [(char,) for char in token["letters"] or token["escaped"] or token["plain"]]


def _expand_alternatives(
    completed: list[Expansion], choices: list[list[Expansion]]
) -> list[Expansion]:
    if len(completed) + math.prod(map(len, choices)) > MAX_EXPANSIONS:
        raise ValueError(f"a pattern may spell out to {MAX_EXPANSIONS} readings")
    return [
        *completed,
        *(tuple(chain.from_iterable(parts)) for parts in product(*choices)),
    ]


def _group_into_words(letters: Expansion) -> Expansion:
    parts: list[str | Gap] = []
    for part_type, group in groupby(letters, type):
        parts += (
            group if part_type is Gap else [" ".join(extract_terms("".join(group)))]
        )
    return tuple(filter(None, parts))
