"""Synthetic text generators and shared assertions for row-wise operators."""

import random
import re
from itertools import accumulate, product

from tests.support import make_df

_SYLLABLES = "ka lo mi nu pe ra si to ve zu an or".split()
VOCABULARY = [
    "".join(parts) for n in (1, 2, 3, 4) for parts in product(_SYLLABLES, repeat=n)
]
_ZIPF_CUM_WEIGHTS = list(accumulate(1 / rank for rank in range(1, len(VOCABULARY) + 1)))

# Column names that the operators use internally or that require quoting.
CONFLICTING_COLUMNS = [
    *"id row label bucket home count more weight _salt".split(),
    "a.b",
    "x y",
]


def random_text(rng: random.Random, n_words: int) -> str:
    """Generate text with Zipf-distributed word frequencies, as in natural language."""
    return " ".join(rng.choices(VOCABULARY, cum_weights=_ZIPF_CUM_WEIGHTS, k=n_words))


def mutate_text(rng: random.Random, text: str, n_changes: int) -> str:
    words = text.split()
    for i in rng.sample(range(len(words)), n_changes):
        words[i] = rng.choice(VOCABULARY)
    return " ".join(words)


def plain_terms(text: str | None) -> list[str]:
    tokens = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")
    return [token.encode().lower().decode() for token in tokens]


def make_documents_df(spark, texts):
    """Build a documents DataFrame from texts (numbered from 0) or from (id, text) pairs."""
    records = [
        text if isinstance(text, tuple) else (i, text) for i, text in enumerate(texts)
    ]
    return make_df(spark, records, "doc_id bigint, text string")


def with_conflicting_columns(df, *names):
    """Add ``CONFLICTING_COLUMNS`` and ``names`` as columns, each with its own name as its value."""
    return df.selectExpr(
        "*", *(f"'{name}' AS `{name}`" for name in [*CONFLICTING_COLUMNS, *names])
    )


def assert_conflicting_columns_preserved(df, *names):
    assert len(df.columns) == len(set(df.columns))
    records = [row.asDict() for row in df.collect()]
    assert records and all(
        row[name] == name for row in records for name in [*CONFLICTING_COLUMNS, *names]
    )


def column(df, name, key="doc_id"):
    """Collect the values of one column, sorted by ``key``."""
    return [
        row[1] for row in sorted(df.select(key, name).collect(), key=lambda row: row[0])
    ]


def reference_components(ids, edges):
    """Return each node's id, its degree and the minimum id in its connected component."""
    neighbors = {node: set() for node in ids}
    for a, b in edges:
        neighbors[a].add(b)
        neighbors[b].add(a)
    component_ids = {}
    for root in sorted(ids):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = root
                stack += neighbors[node]
    return [(node, len(neighbors[node]), component_ids[node]) for node in sorted(ids)]
