"""Toxicity scoring with a weighted lexicon.

Texts are normalized so that "1d10t" and "іdіоt" match "idiot". An Aho-Corasick automaton then
finds all terms and exception phrases in a single pass. The score is ``sigmoid(evidence - 5)``, with

    evidence = sum over matched terms of weight * (1 + log(hits)) / sqrt(1 + words / 1000)

Square-root length normalization tolerates an incidental hit in a long text without masking abuse.

Scoring requires no shuffle. The lexicon can be handwritten, or extended and fitted on labeled data.
"""

from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import count
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count_if,
    explode,
    left,
    length,
    lit,
    struct,
    when,
)

from rimeforge.llm.arrays import sigmoid
from rimeforge.llm.folding import Folded, fold
from rimeforge.llm.samples import sample_labels, join_sample_texts
from rimeforge.llm.tasks import add_columns, map_batches, pieces, sanitize_text
from rimeforge.sources.scratch import materialize

THRESHOLD = 0.7

_EVIDENCE_MIDPOINT = 5
_REFERENCE_WORD_COUNT = 1000
_MAX_ENTRIES = 1_000_000
# Maximum length of the entry suffix stored in the automaton. Longer entries are compared directly.
_KEY_LENGTH = 256

# A candidate word or stem needs at least this count and ratio of occurrences in toxic texts.
_MIN_TOXIC_TEXTS = 3
_MIN_TOXIC_RATIO = 0.6
_STEM_LENGTHS = (4, 5, 6, 7, 8)

# Regularization: an L1 penalty on new term weights and an L2 penalty on all weight changes.
_NEW_TERM_PENALTY = 0.3
_WEIGHT_CHANGE_PENALTY = 0.02


class Hits(NamedTuple):
    """Matches with one entry per (text, term) pair. Entries for text ``i`` start at ``offsets[i]``.

    ``exposure`` is the term's contribution to the text's evidence per unit of weight.
    """

    offsets: np.ndarray
    text: np.ndarray
    term: np.ndarray
    n_hits: np.ndarray
    exposure: np.ndarray


@dataclass(frozen=True)
class Lexicon:
    """Weighted terms, plus exception phrases that suppress any term matched inside them.

    A term is a word or phrase matched on word boundaries. A trailing ``*`` makes it a prefix match.
    Unaccented terms match regardless of accents, while accented terms require them. If several
    terms normalize to the same string, the last takes precedence. An exception only matches across
    a sentence or clause boundary if it contains one itself.
    """

    weights: Mapping[str, float]
    exceptions: Sequence[str] = ()

    def __post_init__(self) -> None:
        if len(self.weights) + len(self.exceptions) > _MAX_ENTRIES:
            raise ValueError(
                f"a lexicon is broadcast, and may have {_MAX_ENTRIES} entries at most"
            )
        if not all(weight >= 0 for weight in self.weights.values()):
            raise ValueError("weights must not be negative; use exception phrases")

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        """Map each normalized entry to its length, clause boundary count, word ID and stem ID."""
        automaton = ahocorasick.Automaton()
        for entry_id, entry in enumerate([*self.weights, *self.exceptions]):
            folded = Folded.of([entry])
            if key := folded.text.strip()[-_KEY_LENGTH:]:
                variants = automaton.get(key, {})
                spelling = folded.accented.strip()
                metadata = variants.setdefault(
                    spelling, [len(spelling), len(folded.stops), -1, -1]
                )
                metadata[3 if entry.endswith("*") else 2] = entry_id
                automaton.add_word(key, variants)
        automaton.make_automaton()
        return automaton

    def find(self, texts: pa.Array) -> Hits:
        folded = Folded.of(texts.to_pylist())
        (text_ids, term_ids), n_hits = np.unique(
            np.stack(self._match(folded)), axis=1, return_counts=True
        )
        length_norm = np.sqrt(1 + folded.word_counts() / _REFERENCE_WORD_COUNT)
        offsets = text_ids.searchsorted(np.arange(len(texts) + 1))
        return Hits(
            offsets,
            text_ids,
            term_ids,
            n_hits,
            (1 + np.log(n_hits)) / length_norm[text_ids],
        )

    def _match(self, folded: Folded) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and term index of each hit, ignoring purely numeric matches."""
        matches = [
            (last + 1, *metadata)
            for last, variants in (
                self._automaton.iter(folded.text) if len(self._automaton) else ()
            )
            for spelling, metadata in variants.items()
            if any(
                text.endswith(spelling, 0, last + 1)
                for text in (folded.text, folded.accented)
            )
        ]
        match_array = np.array(matches, int).reshape(-1, 5)
        ends = match_array[:, 0]
        starts = match_array[:, 0] - match_array[:, 1]
        entry_ids = match_array[:, 3:]
        crosses_clause = (
            folded.stops.searchsorted(ends) - folded.stops.searchsorted(starts)
            > match_array[:, 2]
        )
        entry_ids[crosses_clause[:, None] & (entry_ids >= len(self.weights))] = -1
        entry_ids[folded.runs_on(ends - 1, ends), 0] = -1
        entry_ids[folded.runs_on(starts, starts - 1)] = -1
        spans = np.column_stack([starts, ends]).ravel()
        entry_ids[~np.logical_or.reduceat(folded.is_letter, spans)[::2]] = -1

        match_idx, match_type = np.nonzero(entry_ids >= 0)
        starts = starts[match_idx]
        ends = ends[match_idx]
        entry_ids = entry_ids[match_idx, match_type]
        # Matches are sorted by end offset. A hit is suppressed if an exception ending at or after
        # its end also starts at or before its start.
        exception_starts = np.where(
            entry_ids >= len(self.weights), starts, len(folded.text)
        )
        min_exception_start = np.minimum.accumulate(exception_starts[::-1])[::-1]
        is_hit = starts < min_exception_start[ends.searchsorted(ends)]
        return (
            folded.offsets.searchsorted(starts[is_hit], "right") - 1,
            entry_ids[is_hit],
        )


# Common English insults and benign phrases that contain them. A text of typical length is flagged
# as toxic by one hit of weight 9 or two hits of weight 5.
ENGLISH_LEXICON = Lexicon(
    weights={
        **dict.fromkeys(
            ["asshole*", "bastard", "dumbass*", "idiot", "idiots", "imbecile*"], 9.0
        ),
        **dict.fromkeys(["kill yourself", "moron", "morons", "scum", "scumbag*"], 9.0),
        **dict.fromkeys(
            ["clown", "disgusting", "dumb", "jerk", "loser", "losers"], 5.0
        ),
        **dict.fromkeys(["pathetic", "shut up", "stupid", "trash", "worthless"], 5.0),
    },
    exceptions=(
        "circus clown",
        "clown fish",
        "idiot proof",
        "knee jerk",
        "pathetic fallacy",
        "pond scum",
        "soap scum",
        "trash bag*",
        "trash can",
        "trash collection",
    ),
)


def score_toxicity(
    docs: DataFrame,
    lexicon: Lexicon = ENGLISH_LEXICON,
    text: str = "text",
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Score each full text, adding ``score`` (0 to 1), ``n_hits``, ``terms`` and ``toxic`` columns.

    ``terms`` lists the distinct matched terms in lexicon order. The threshold is inclusive. Texts
    without hits, including null and empty ones, score 0.007. Results depend only on the text, so
    duplicate rows get the same score. Empty input returns an empty DataFrame. Each task needs about
    30 bytes of memory per character of its longest text.
    """
    terms = pa.array(lexicon.weights.keys(), pa.string())
    weights = np.array(list(lexicon.weights.values()), float)
    broadcast_lexicon = docs.sparkSession.sparkContext.broadcast(
        (lexicon, terms, weights)
    )

    def score_batch(texts: pa.Array) -> dict:
        lexicon, terms, weights = broadcast_lexicon.value
        hits = lexicon.find(texts)
        evidence = np.bincount(
            hits.text, weights[hits.term] * hits.exposure, len(texts)
        )
        return {
            "score": sigmoid(evidence - _EVIDENCE_MIDPOINT),
            "n_hits": np.bincount(hits.text, hits.n_hits, len(texts)),
            "terms": pa.ListArray.from_arrays(hits.offsets, terms.take(hits.term)),
        }

    schema = "score double, n_hits bigint, terms array<string>"
    scored = add_columns(docs, sanitize_text(text), schema, score_batch)
    return scored.withColumn("toxic", col("score") >= threshold)


def drop_toxic(
    docs: DataFrame,
    lexicon: Lexicon = ENGLISH_LEXICON,
    text: str = "text",
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Drop the rows that ``score_toxicity`` flags as toxic, leaving other rows unchanged."""
    packed = docs.select(struct("*").alias("row"), col(text).alias("text"))
    return (
        score_toxicity(packed, lexicon, threshold=threshold)
        .filter("NOT toxic")
        .select("row.*")
    )


def fit_lexicon(
    docs: DataFrame,
    labels: DataFrame,
    seed_lexicon: Lexicon = ENGLISH_LEXICON,
    text: str = "text",
    max_labelled: int = 20_000,
) -> Lexicon:
    """Extend and fit ``seed_lexicon`` on up to ``max_labelled`` rows of ``doc_id`` and ``label``.

    Words and stems that occur mostly in toxic texts become candidates. Weights are fitted jointly
    to predict the labels, so a word that merely co-occurs with an insult gets zero weight. Returns
    the seed lexicon unchanged unless both classes have usable labels.
    """
    sample = materialize(
        join_sample_texts(docs, sample_labels(labels, max_labelled), text), "labelled"
    )
    seed_terms = {(fold(term), term.endswith("*")) for term in seed_lexicon.weights}
    mined_terms = _select_candidate_terms(sample)
    new_terms = [
        term
        for term in mined_terms
        if (term.removesuffix("*"), term.endswith("*")) not in seed_terms
    ]
    candidates = Lexicon(
        {**seed_lexicon.weights, **dict.fromkeys(new_terms, 0.0)},
        seed_lexicon.exceptions,
    )

    def extract_features(texts: pa.Array) -> dict:
        hits = candidates.find(texts)
        return {
            "terms": pa.ListArray.from_arrays(hits.offsets, hits.term),
            "exposures": pa.ListArray.from_arrays(hits.offsets, hits.exposure),
        }

    schema = "terms array<bigint>, exposures array<double>"
    features = add_columns(sample, col("text"), schema, extract_features)
    training_data = features.drop("text").toArrow().sort_by("doc_id")
    if len(training_data["label"].unique()) < 2:
        return seed_lexicon
    weights = _fit_nonnegative_weights(
        training_data, np.array(list(candidates.weights.values()), float)
    )
    fitted = zip(candidates.weights, weights.round(6).tolist())
    return Lexicon(
        {term: weight for term, weight in fitted if weight}, seed_lexicon.exceptions
    )


def _select_candidate_terms(sample: DataFrame) -> list[str]:
    """Return the normalized words and stems that occur mostly in the sample's toxic texts."""
    word_counts = map_batches(
        sample, _count_words, "word string, n_toxic bigint, n_clean bigint"
    )
    totals = [F.sum(name).alias(name) for name in ("n_toxic", "n_clean")]
    stems = [
        when(length("word") > n, concat(left("word", lit(n)), lit("*")))
        for n in _STEM_LENGTHS
    ]
    toxic_ratio = col("n_toxic") / (col("n_toxic") + col("n_clean"))
    terms = (
        word_counts.groupBy("word")
        .agg(*totals)
        .select(explode(array("word", *stems)).alias("term"), "n_toxic", "n_clean")
        .dropna()
        .groupBy("term")
        .agg(*totals, count_if(col("n_toxic") > 0).alias("n_words"))
        .filter(
            (col("n_toxic") >= _MIN_TOXIC_TEXTS) & (toxic_ratio >= _MIN_TOXIC_RATIO)
        )
        .filter(~col("term").endswith("*") | (col("n_words") >= _MIN_TOXIC_TEXTS))
    )
    # Take one more than the limit so an oversized lexicon raises instead of being truncated.
    return [
        row.term for row in terms.select("term").orderBy("term").take(_MAX_ENTRIES + 1)
    ]


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        clean_counts, toxic_counts = Counter(), Counter()
        word_sets = (
            word_set
            for chunk in pieces(batch["text"])
            for word_set in _word_sets(chunk)
        )
        for words, label in zip(word_sets, batch["label"].to_pylist()):
            (toxic_counts if label else clean_counts).update(words)
        words = list(clean_counts.keys() | toxic_counts.keys())
        yield pa.record_batch(
            {
                "word": pa.array(words, pa.string()),
                "n_toxic": pa.array(
                    [toxic_counts.get(word, 0) for word in words], pa.int64()
                ),
                "n_clean": pa.array(
                    [clean_counts.get(word, 0) for word in words], pa.int64()
                ),
            }
        )


def _word_sets(texts: pa.Array) -> list[set[str]]:
    return Folded.of(texts.to_pylist()).word_sets()


def _fit_nonnegative_weights(
    training_data: pa.Table, initial_weights: np.ndarray
) -> np.ndarray:
    """Fit a non-negative logistic regression using accelerated projected gradient descent."""
    terms = training_data["terms"].combine_chunks()
    text_ids = terms.value_parent_indices().to_numpy()
    term_ids = terms.flatten().to_numpy()
    feature_values = training_data["exposures"].combine_chunks().flatten().to_numpy()
    is_toxic = training_data["label"].to_numpy()

    def compute_evidence(weights: np.ndarray) -> np.ndarray:
        return np.bincount(text_ids, feature_values * weights[term_ids], len(is_toxic))

    def compute_gradient(errors: np.ndarray) -> np.ndarray:
        return np.bincount(
            term_ids, feature_values * errors[text_ids], len(initial_weights)
        )

    curvature_bound = (
        compute_gradient(compute_evidence(np.ones(len(initial_weights)))) / 4
        + _WEIGHT_CHANGE_PENALTY
    )
    l1_penalty = _NEW_TERM_PENALTY * (initial_weights == 0)
    weights = lookahead = initial_weights
    for step in count():
        errors = sigmoid(compute_evidence(lookahead) - _EVIDENCE_MIDPOINT) - is_toxic
        gradient = (
            compute_gradient(errors)
            + _WEIGHT_CHANGE_PENALTY * (lookahead - initial_weights)
            + l1_penalty
        )
        prev_weights, weights = weights, np.maximum(
            lookahead - gradient / curvature_bound, 0
        )
        # With many terms each weight changes slowly, so the per-text evidence must converge too.
        deltas = np.append(
            weights - prev_weights, compute_evidence(weights - prev_weights)
        )
        if np.abs(deltas).max(initial=0) <= 1e-4:
            return weights
        lookahead = weights + step / (step + 3) * (weights - prev_weights)
