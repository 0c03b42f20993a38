"""Quality scoring from pairwise preferences using a Bradley-Terry model.

A document's *strength* is a linear function of its text features, and document A is preferred to
document B with probability ``sigmoid(strength(A) - strength(B))``. The weights minimise the
logistic loss on the feature differences of a bounded sample of pairs. Documents below a quantile
of the strength distribution are then rejected.

Scoring does not shuffle any text: the quantile comes from a histogram with a fixed number of bins.
"""

import math
import unicodedata
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, exp, explode, floor, struct, xxhash64

from rimeforge.llm.arrays import (
    to_list_array,
    to_matrix,
    offsets_to_row_indices,
    sigmoid,
)
from rimeforge.llm.samples import sample_labels, join_sample_texts
from rimeforge.llm.tasks import add_columns, sanitize_text
from rimeforge.llm.words import CharacterTable, Words

# The score of a document whose strength equals the cutoff.
QUALITY_THRESHOLD = 0.7

_CHARACTER_CLASSES = (
    "lower",
    "upper",
    "digit",
    "space",
    "line_end",
    "punctuation",
    "symbol",
)
FEATURES = (
    *(f"{char_class}_share" for char_class in _CHARACTER_CLASSES),
    "short_word_share",
    "doubled_word_share",
    "repeated_word_share",
    "repeated_trigram_share",
    "log_word_length",
    "log_n_words",
)

# Punctuation typical of neutral prose. Any other mark, including "!", is classified as a symbol.
_PUNCTUATION = ".,;:?'\"()-–—‘’“”«»¿。，、"
_SHORT_WORD_LENGTH = 3

# Strengths are clipped to this magnitude, and their histogram has this many bins per unit.
_MAX_STRENGTH = 100.0
_BINS_PER_UNIT = 256


@dataclass(frozen=True)
class Ranker:
    """Linear model over ``FEATURES``, calibrated so that strength is the log odds of winning."""

    weights: np.ndarray
    bias: float


def preferences_from_labels(labels: DataFrame, max_labelled: int = 20_000) -> DataFrame:
    """Build preference pairs of a ``winner_id`` (label 1) and a ``loser_id`` (label 0).

    Samples at most ``max_labelled`` documents, each of which appears in at least two random pairs.
    Returns no pairs unless both labels are present.
    """
    sample = sample_labels(labels, max_labelled).toArrow()
    ids = sample["doc_id"].to_numpy()
    is_positive = sample["label"].to_numpy() == 1
    ids_by_side = {"winner_id": ids[is_positive], "loser_id": ids[~is_positive]}
    n_pairs = len(ids) if all(map(len, ids_by_side.values())) else 0
    rng = np.random.default_rng(0)
    pairs = {
        name: np.concatenate(
            [rng.permutation(np.resize(side_ids, n_pairs)) for _ in range(2)]
        )
        for name, side_ids in ids_by_side.items()
    }
    return labels.sparkSession.createDataFrame(pa.table(pairs))


def fit_ranker(
    docs: DataFrame,
    preferences: DataFrame,
    text: str = "text",
    max_pairs: int = 40_000,
    penalty: float = 1.0,
) -> Ranker:
    """Fit a ranker on at most ``max_pairs`` (``winner_id``, ``loser_id``) pairs, sampled by hash.

    ``penalty`` is the L2 regularisation coefficient on the standardised weights. Pairs with a null
    or unknown id are ignored, duplicates are counted each time, and contradictory pairs cancel out.
    If there are no valid pairs, every text that contains words gets the maximum strength.
    """
    keys = ("winner_id", "loser_id")
    pairs = (
        preferences.select(*keys)
        .dropna()
        .orderBy(xxhash64(*keys), *keys)
        .limit(max_pairs)
    )
    paired_docs = pairs.select(explode(array(*keys)).alias("doc_id")).distinct()
    with_features = add_columns(
        join_sample_texts(docs, paired_docs, text),
        col("text"),
        "features array<double>",
        lambda texts: {
            "features": to_list_array(_extract_features(Words.of(texts.to_pylist())))
        },
    )
    feature_table = (
        with_features.select("doc_id", "features").toArrow().sort_by("doc_id")
    )
    ids = feature_table["doc_id"].to_numpy()
    pair_ids = np.column_stack(pairs.toArrow().columns)
    winners, losers = ids.searchsorted(pair_ids[np.isin(pair_ids, ids).all(axis=1)]).T
    if not len(winners):
        return Ranker(np.zeros(len(FEATURES)), _MAX_STRENGTH)

    features = to_matrix(feature_table["features"].combine_chunks())
    scale = np.maximum(features.std(axis=0), 0.01)
    weights = _minimise_logistic_loss(
        (features[winners] - features[losers]) / scale, penalty
    )
    return _calibrate_ranker(
        weights / scale, features[np.unique(winners)], features[np.unique(losers)]
    )


def add_strength(docs: DataFrame, ranker: Ranker, text: str = "text") -> DataFrame:
    """Add a ``strength`` column in [-100, 100], computed from each full text.

    Strength depends only on the text. Texts that are null, empty or have no words get the minimum.
    Memory per task is about 30 bytes per character of its longest text.
    """

    def compute_strengths(texts: pa.Array) -> dict:
        words = Words.of(texts.to_pylist())
        strength = np.where(
            words.counts,
            _extract_features(words) @ ranker.weights + ranker.bias,
            -np.inf,
        )
        return {"strength": strength.clip(-_MAX_STRENGTH, _MAX_STRENGTH).round(9)}

    return add_columns(docs, sanitize_text(text), "strength double", compute_strengths)


def quantile_cutoff(ranked: DataFrame, reject_share: float | None = None) -> float:
    """Return the ``strength`` at the ``reject_share`` quantile, as closely as ties allow.

    ``reject_share`` defaults to the expected fraction of losers implied by the strengths, so a
    clean corpus loses no rows and a noisy one loses many. Strengths within 1/256 of each other may
    tie in one bin; the cutoff falls midway between non-empty bins. Duplicate rows are counted each
    time. Returns 0 for empty input.
    """
    if reject_share is not None and not 0 <= reject_share <= 1:
        raise ValueError(f"reject_share must be from 0 to 1, not {reject_share}")
    binned = ranked.groupBy(floor(col("strength") * _BINS_PER_UNIT)).count().dropna()
    histogram = np.array(sorted(binned.collect()), float)
    if not len(histogram):
        return 0.0
    strengths = (histogram[:, 0] + 0.5) / _BINS_PER_UNIT
    counts = histogram[:, 1]
    if reject_share is None:
        reject_share = np.average(sigmoid(-strengths), weights=counts)
    midpoints = (strengths[:-1] + strengths[1:]) / 2
    cutoffs = [min(strengths[0] - 1, 0), *midpoints, max(strengths[-1] + 1, 0)]
    cdf = np.append(0, counts.cumsum()) / counts.sum()
    return float(cutoffs[np.abs(cdf - reject_share).argmin()])


def add_quality_prediction(ranked: DataFrame, cutoff: float) -> DataFrame:
    """Add a ``score`` in [0, 1] that is 0.7 at the cutoff, and a ``good`` flag (score >= 0.7)."""
    log_odds = (
        col("strength") - cutoff + math.log(QUALITY_THRESHOLD / (1 - QUALITY_THRESHOLD))
    )
    score = 1 / (1 + exp(-log_odds))
    return ranked.withColumns({"score": score, "good": score >= QUALITY_THRESHOLD})


def filter_by_quality(
    docs: DataFrame,
    ranker: Ranker,
    reject_share: float | None = None,
    text: str = "text",
) -> DataFrame:
    """Return the rows of ``docs`` with a strength at or above ``quantile_cutoff``, unchanged.

    Texts are scanned twice, which is cheaper than persisting or shuffling them. Filtering depends
    only on the text, so rows with null or duplicate ids are treated like any other. Empty input
    gives empty output.
    """
    packed = docs.select(struct("*").alias("row"), col(text).alias("text"))
    ranked = add_strength(packed, ranker)
    return (
        add_quality_prediction(ranked, quantile_cutoff(ranked, reject_share))
        .filter("good")
        .select("row.*")
    )


def _extract_features(words: Words) -> np.ndarray:
    """Return one row of ``FEATURES`` per text. Ratios are square-rooted to amplify small values."""
    characters = words.characters
    n_classes = len(_CHARACTER_CLASSES)
    n_texts = len(words.counts)
    n_words = np.maximum(words.counts, 1)
    bin_ids = np.repeat(np.arange(n_texts) * n_classes, np.diff(characters.offsets))
    bin_ids += _CHARACTER_CLASS_TABLE[characters.codes]
    class_counts = np.bincount(bin_ids, minlength=n_texts * n_classes).reshape(
        n_texts, n_classes
    )

    text_indices = offsets_to_row_indices(words.offsets)
    lengths = words.ends - words.starts
    is_doubled = (words.hashes[1:] == words.hashes[:-1]) & (
        text_indices[1:] == text_indices[:-1]
    )
    ratios = [
        class_counts / class_counts.sum(axis=1, keepdims=True),
        np.bincount(text_indices[lengths <= _SHORT_WORD_LENGTH], minlength=n_texts)
        / n_words,
        np.bincount(text_indices[1:][is_doubled], minlength=n_texts) / n_words,
        _repetition_ratio(words.hashes, words.offsets),
        _repetition_ratio(*words.shingles(3)),
    ]
    sizes = [np.bincount(text_indices, lengths, n_texts) / n_words, words.counts]
    return np.column_stack([*map(np.sqrt, ratios), *map(np.log1p, sizes)])


def _repetition_ratio(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the fraction of each text's hashes that duplicate an earlier hash in that text."""
    text_indices = offsets_to_row_indices(offsets)
    keys = np.sort(text_indices.astype(np.uint64) << 44 | hashes >> 20)
    n_duplicates = np.bincount(
        text_indices[1:][keys[1:] == keys[:-1]], minlength=len(offsets) - 1
    )
    return n_duplicates / np.maximum(np.diff(offsets), 1)


def _classify_character(character: str) -> int:
    category = unicodedata.category(character)
    if category[0] in "LM":
        char_class = "upper" if category == "Lu" else "lower"
    elif category[0] == "N":
        char_class = "digit"
    elif character.isspace():
        char_class = "line_end" if character == "\n" else "space"
    else:
        char_class = "punctuation" if character in _PUNCTUATION else "symbol"
    return _CHARACTER_CLASSES.index(char_class)


_CHARACTER_CLASS_TABLE = CharacterTable(_classify_character, np.uint8)


def _calibrate_ranker(
    weights: np.ndarray, winners: np.ndarray, losers: np.ndarray
) -> Ranker:
    """Scale and shift the strengths, preserving rank order. Pairs alone do not determine a bias."""
    positives = winners @ weights
    negatives = losers @ weights
    midpoint = (positives.mean() + negatives.mean()) / 2
    x = np.column_stack(
        [
            np.append(positives, negatives) - midpoint,
            np.ones(len(positives) + len(negatives)),
        ]
    )
    x[len(positives) :] *= -1
    slope, intercept = _minimise_logistic_loss(x, penalty=0.1)
    slope = max(slope, 0.1)
    return Ranker(slope * weights, intercept - slope * midpoint)


def _minimise_logistic_loss(x: np.ndarray, penalty: float) -> np.ndarray:
    """Fit L2-regularised weights by damped Newton steps, treating all rows of ``x`` as positive."""

    def loss(weights: np.ndarray) -> float:
        return np.logaddexp(0, -x @ weights).sum() + penalty / 2 * weights @ weights

    weights = np.zeros(x.shape[1])
    while True:
        residuals = sigmoid(-x @ weights)
        hessian = (x.T * residuals * (1 - residuals)) @ x + penalty * np.eye(
            len(weights)
        )
        step = np.linalg.solve(hessian, residuals @ x - penalty * weights)
        new_weights = min(
            (weights + step / 2**halvings for halvings in range(8)), key=loss
        )
        if loss(weights) - loss(new_weights) < 1e-9:
            return weights
        weights = new_weights
