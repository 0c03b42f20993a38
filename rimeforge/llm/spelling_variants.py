"""Grouping rare spelling variants under more frequent words at edit distance 1.

Every prefix of a word is a node in the vocabulary's trie, and every suffix is a node in the trie
of reversed words. A *blocking key* is a (prefix, suffix) pair of node ids. A word has a *letter
key* around each of its letters (``fills`` is true), and a *gap key* at each position where a letter
could be inserted: (ca, t) is a letter key of "cart" and "cast", and a gap key of "cat". Two words
are one edit apart if and only if they share a letter key, or a letter key of one is a gap key of
the other.

All words in a block are therefore neighbours, so no candidate pairs need to be generated or
verified: neighbour counts are derived from block sizes. A block holds at most one word per letter
of the alphabet plus one, so there are no hot keys regardless of corpus size.
"""

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    length,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    reverse,
    translate,
    when,
    zeroifnull,
)

from rimeforge.llm.tasks import sanitize_text
from rimeforge.llm.trie_nodes import add_trie_paths
from rimeforge.operators.joins import join_dimension
from rimeforge.operators.ordering import assign_ids
from rimeforge.sources.scratch import discard, materialize, materialize_measured

# ASCII letters and the upper range of Latin-1.
LATIN_LETTER = r"[A-Za-zÀ-ÿ]"


def word_occurrences(
    docs: DataFrame, min_length: int = 1, letter: str = LATIN_LETTER, text: str = "text"
) -> DataFrame:
    """Return a (``doc_id``, ``word``) row for each maximal run of letters, lowercasing only A-Z.

    Null and empty texts produce no rows. Duplicate input rows are not deduplicated.
    """
    tokens = regexp_extract_all(
        sanitize_text(text), lit(f"{letter}{{{max(min_length, 1)},}}"), 0
    )
    token = col("run")
    # lower() is much faster than translate(), but would also change non-ASCII letters.
    word = when(octet_length(token) == length(token), lower(token)).otherwise(
        translate(token, string.ascii_uppercase, string.ascii_lowercase)
    )
    return docs.select("doc_id", explode(tokens).alias("run")).select(
        "doc_id", word.alias("word")
    )


def group_variants(
    occurrences: DataFrame,
    min_length: int = 5,
    min_count: int = 3,
    min_ratio: float = 2,
) -> DataFrame:
    """Return one row per ``word`` with at least ``min_length`` code points and ``min_count`` rows.

    - ``n``: the word's occurrence count;
    - ``n_near``: the number of neighbours, which are other qualifying words that differ by one
      code point insertion, deletion or substitution;
    - ``form`` and ``form_n``: the most frequent neighbour and its count, if it is at least
      ``min_ratio`` times as frequent, otherwise null. Ties are broken by code point order;
    - ``root``: the word at the end of the ``form`` chain, or the word itself if it has no form.

    Words are compared in full regardless of length. Null words and other columns are ignored.
    Empty input gives empty output.
    """
    if min_ratio <= 1:
        raise ValueError(
            "min_ratio must be above 1, or two words could be each other's form"
        )
    counts = occurrences.groupBy("word").agg(count("*").alias("n"))
    # Use one predicate on both columns: Spark would push a word-only filter below the aggregation
    # and evaluate it for every occurrence.
    counts = counts.filter(when(col("n") >= min_count, length("word")) >= min_length)
    counts = materialize(counts.withColumn("rarity", -col("n")), "vocabulary")
    words = materialize(
        assign_ids(counts, ["rarity", "word"], "id").drop("rarity"), "words"
    )

    neighbours = materialize(_find_neighbours(words.select("id", "word")), "neighbours")
    form_lookup = words.selectExpr("id AS form_id", "word AS form", "n AS form_n")
    forms = join_dimension(neighbours, form_lookup, "form_id").join(
        words.select("id", "n"), "id"
    )
    forms = materialize(forms.filter(col("form_n") >= min_ratio * col("n")), "forms")
    root_lookup = words.selectExpr("id AS root_id", "word AS root")
    roots = join_dimension(_resolve_roots(forms), root_lookup, "root_id")
    return (
        words.join(neighbours.drop("form_id"), "id", "left")
        .join(forms.select("id", "form", "form_n").join(roots, "id"), "id", "left")
        .select(
            "word",
            "form",
            coalesce("root", "word").alias("root"),
            "n",
            zeroifnull("n_near").alias("n_near"),
            "form_n",
        )
    )


def _find_neighbours(words: DataFrame) -> DataFrame:
    """For each ``id`` with neighbours, return their count and the minimum id, including its own."""
    paths = add_trie_paths(words, col("word"), "prefixes")
    paths = add_trie_paths(materialize(paths, "prefixes"), reverse("word"), "suffixes")
    block_window = Window.partitionBy("prefix", "suffix")

    def count_in_block(condition: Column) -> Column:
        return count_if(condition).over(block_window)

    is_letter = col("fills")
    is_deletion = col("shortens")
    n_near = when(
        is_letter,
        count_in_block(is_letter)
        - 1
        + is_deletion.cast("int") * count_in_block(~is_letter),
    )
    return (
        _build_blocking_keys(paths)
        .select(
            "id",
            n_near.otherwise(count_in_block(is_deletion)).alias("n_near"),
            F.min("id").over(block_window).alias("form_id"),
        )
        .filter("n_near > 0")
        .groupBy("id")
        .agg(F.sum("n_near").alias("n_near"), F.min("form_id").alias("form_id"))
    )


def _build_blocking_keys(paths: DataFrame) -> DataFrame:
    """Return each word's letter and gap keys where both trie nodes are shared with other words.

    ``fills`` marks letter keys and ``shortens`` marks distinct deletions. Deleting either "l" of
    "hello" gives the same word, so ``shortens`` is true only for the first.
    """
    first = "greatest(n_letters - size(suffixes), 0)"
    last = "size(prefixes) - 1"
    return (
        paths.selectExpr("*", "split(word, '') AS letters", "length(word) AS n_letters")
        .selectExpr(
            "*",
            f"explode(IF({first} <= {last}, sequence({first}, {last}), NULL)) AS at",
        )
        .selectExpr("*", "explode(array(true, false)) AS fills")
        .selectExpr(
            "id",
            "prefixes[at] AS prefix",
            "get(suffixes, n_letters - at - int(fills)) AS suffix",
            "fills",
            "fills AND NOT get(letters, at) <=> get(letters, at - 1) AS shortens",
        )
        .filter("suffix IS NOT NULL")
    )


def _resolve_roots(forms: DataFrame) -> DataFrame:
    """Resolve the ``root_id`` of each ``id`` that has a form, using pointer doubling."""
    roots = forms.selectExpr("id", "form_id AS root_id")
    while True:
        next_hops = roots.selectExpr("id AS root_id", "root_id AS onward_id")
        new_roots = join_dimension(roots, next_hops, "root_id", "left").selectExpr(
            "id",
            "coalesce(onward_id, root_id) AS root_id",
            "onward_id IS NOT NULL AS moved",
        )
        new_roots, n_updated = materialize_measured(
            new_roots, "roots", count_if("moved")
        )
        discard(roots)
        roots = new_roots
        if not n_updated:
            return roots.drop("moved")
