"""Tests for spelling variant grouping. All misspellings are synthetic."""

import random
from collections import Counter
from os.path import commonprefix

import pytest
from pyspark.sql.functions import col

from rimeforge.llm.spelling_variants import group_variants, word_occurrences
from rimeforge.llm.trie_nodes import add_trie_paths
from rimeforge.settings import configured
from tests.llm.support import make_documents_df, with_conflicting_columns
from tests.support import make_df, rows


def are_near(a, b):
    pos = len(commonprefix([a, b]))
    return a != b and (
        a[pos + 1 :] in (b[pos:], b[pos + 1 :]) or a[pos:] == b[pos + 1 :]
    )


def brute_force_variants(counts):
    neighbors = {
        word: [other for other in counts if are_near(word, other)] for word in counts
    }
    parents = {}
    for word, candidates in neighbors.items():
        best = min(candidates, key=lambda other: (-counts[other], other), default=None)
        parents[word] = (
            best if candidates and counts[best] >= 2 * counts[word] else None
        )

    def find_root(word):
        return word if parents[word] is None else find_root(parents[word])

    return [
        (
            word,
            parents[word],
            find_root(word),
            counts[word],
            len(neighbors[word]),
            counts.get(parents[word]),
        )
        for word in sorted(counts)
    ]


def random_words(rng, n):
    return sorted(
        {"".join(rng.choices("aabｚ𠀀", k=rng.randrange(9))) for _ in range(n)}
    )


def test_trie_node_ids_uniquely_identify_prefixes_across_partitions_and_batches(spark):
    words = random_words(random.Random(1), 4000)
    words += ["a" * 70 + word for word in words[::3]]
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "37"}):
        df = make_df(spark, zip(words), "word string")
        paths = rows(add_trie_paths(df, col("word"), "nodes"))
    prefix_nodes = {
        (word[:depth], node)
        for word, nodes in paths
        for depth, node in enumerate(nodes)
    }
    assert (
        len(prefix_nodes)
        == len(dict(prefix_nodes))
        == len({node for _, node in prefix_nodes})
    )
    prefix_counts = Counter(
        word[:depth] for word in words for depth in range(len(word) + 1)
    )
    assert len(paths) == len(words)
    assert all(
        len(nodes) > len(word) or prefix_counts[word[: len(nodes)]] == 1
        for word, nodes in paths
    )


def test_dense_vocabulary_grouping_matches_brute_force(spark, as_if_large):
    rng = random.Random(2)
    counts = {
        word: rng.choice([1, 1, 2, 3, 4, 9, 20]) for word in random_words(rng, 1500)
    }
    counts["aab"] = 3000
    occurrences = make_df(spark, zip(Counter(counts).elements()), "word string")
    assert rows(
        group_variants(occurrences, min_length=0, min_count=1)
    ) == brute_force_variants(counts)


def test_handles_chains_ties_thresholds_long_words_and_edge_case_rows(spark):
    long_word = "ab" * 100_000
    counts = {"colour" + "s" * n: 3 * 2**n for n in range(7)}
    counts |= {"hello": 6, "hallo": 6, "hullo": 3, "helllo": 4, "École": 3, "école": 5}
    counts |= {long_word: 6, long_word[:70_001] + long_word[70_002:]: 3}
    text = " ".join(Counter(counts).elements()).replace("hello", "HeLLo")
    texts = [
        (1, None),
        (2, ""),
        (None, text),
        (3, "hells hells"),
        *[(4, "helo 1helo_helo")] * 2,
    ]
    occurrences = word_occurrences(
        with_conflicting_columns(make_documents_df(spark, texts), "word", "run")
    )
    occurrences = occurrences.union(make_df(spark, [(5, None)] * 3, occurrences.schema))
    assert rows(
        group_variants(with_conflicting_columns(occurrences, "n", "form"))
    ) == brute_force_variants(counts)


def test_handles_empty_input_and_rejects_ratio_that_allows_cycles(spark):
    empty_df = word_occurrences(make_documents_df(spark, []))
    assert rows(group_variants(empty_df)) == []
    with pytest.raises(ValueError):
        group_variants(empty_df, min_ratio=1)
