"""License detection by template matching, where required template text must match exactly.

Each template is compiled once into an automaton (see ``templates``), and the automata are
broadcast. Texts are scanned in a single pass with no shuffle. An automaton only runs near
occurrences of its rarest required word, so most texts cost no more than tokenization.
"""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    coalesce,
    col,
    lit,
    sort_array,
)

from rimeforge.llm.license_templates import COMMON_LICENSES
from rimeforge.llm.tasks import add_columns, sanitize_text
from rimeforge.llm.templates import MAX_MARKUP_CHARACTERS, Automaton
from rimeforge.llm.terms import Terms

MATCH_SCHEMA = "struct<template: int, label: string, first_word: bigint, n_words: bigint, share: double>"

# Literal phrases that identify a license anywhere in a text.
STOCK_PHRASES = (
    ("mit", "under the MIT license"),
    ("apache-2", "Apache License, Version 2"),
    ("cc-by-nc", "CC BY-NC"),
)
TEMPLATES = (*STOCK_PHRASES, *COMMON_LICENSES)

# Compiled patterns can be larger than their markup, so the broadcast size is limited separately.
_MAX_EDGES_AND_WORDS = 2**23


@dataclass(frozen=True)
class Scanner:
    """Compiled template automata with their ``labels`` and shared ``vocabulary``."""

    labels: pa.Array
    automata: list[Automaton]
    vocabulary: pa.Array

    @classmethod
    def compile(cls, templates: Iterable[tuple[str, str]]) -> "Scanner":
        templates, vocabulary = list(templates), {}
        if sum(len(markup) for _, markup in templates) > MAX_MARKUP_CHARACTERS:
            raise ValueError(
                f"templates may have {MAX_MARKUP_CHARACTERS} characters in all"
            )
        automata, total_size = [], 0
        for _, markup in templates:
            automata.append(Automaton.compile(markup, vocabulary))
            if (total_size := total_size + automata[-1].size) > _MAX_EDGES_AND_WORDS:
                raise ValueError(
                    f"automata may have {_MAX_EDGES_AND_WORDS} edges and words in all"
                )
        labels = pa.array([label for label, _ in templates], pa.string())
        return cls(labels, automata, pa.array(list(vocabulary), pa.large_string()))

    def scan(self, texts: pa.Array) -> dict:
        """Return the ``n_words`` and ``matches`` columns for a batch of texts."""
        terms = Terms.of(texts)
        word_ids = terms.numbers_in(self.vocabulary)
        counts = np.bincount(word_ids + 1, minlength=len(self.vocabulary) + 1)[
            1:
        ].tolist()
        hits = [
            automaton.matches(word_ids, terms.offsets, counts)
            for automaton in self.automata
        ]
        template_ids = np.repeat(
            np.arange(len(hits), dtype=np.int32), [h.shape[1] for h in hits]
        )
        end, start, n_literal_words = np.hstack([np.empty((3, 0), int), *hits])
        text_indices = terms.offsets.searchsorted(start, "right") - 1
        columns = {
            "template": template_ids,
            "label": self.labels.take(template_ids),
            "first_word": start - terms.offsets[text_indices],
            "n_words": end - start,
            "share": n_literal_words / (end - start),
        }
        order = start.argsort(kind="stable")
        matches = pa.record_batch(columns).take(order).to_struct_array()
        offsets = text_indices[order].searchsorted(np.arange(len(texts) + 1))
        return {
            "n_words": terms.counts,
            "matches": pa.ListArray.from_arrays(offsets, matches),
        }


def scan_licenses(
    docs: DataFrame,
    templates: Iterable[tuple[str, str]] = TEMPLATES,
    text: str = "text",
) -> DataFrame:
    """Scan each full text and add ``n_words``, ``matches``, ``labels`` and ``score`` columns.

    ``templates`` are (label, markup) pairs. Each match (see ``MATCH_SCHEMA``) holds the template
    index, the zero-based word offset, and the ``share`` of matched words that come from the
    template itself rather than a replaceable region. Matches are sorted by offset, then template
    index, and may overlap. ``labels`` are distinct and sorted. ``score`` is the maximum share, or 0
    if there are no matches.

    Null or empty texts have no words and no matches. Results depend only on the text, so duplicate
    rows get identical results. Empty input gives empty output. Memory per task is about 10x the
    byte size of its longest text, or 30x if that text consists entirely of license words.
    """
    scanner = docs.sparkSession.sparkContext.broadcast(Scanner.compile(templates))
    schema = f"n_words bigint, matches array<{MATCH_SCHEMA}>"
    scanned = add_columns(
        docs, sanitize_text(text), schema, lambda texts: scanner.value.scan(texts)
    )
    score = coalesce(array_max("matches.share"), lit(0.0))
    return scanned.withColumns(
        {"labels": distinct_labels(col("matches")), "score": score}
    )


def distinct_labels(matches: Column) -> Column:
    return sort_array(array_distinct(matches["label"]))
