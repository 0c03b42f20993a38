"""Bounded sampling for fitting models and indexes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, xxhash64

from rimeforge.llm.tasks import sanitize_text


def sample_labels(labels: DataFrame, max_rows: int) -> DataFrame:
    """Sample at most ``max_rows`` (``doc_id``, ``label``) rows, independent of partitioning.

    Drops rows with a null id or label, labels other than 0 and 1, and documents with conflicting
    labels.
    """
    valid = labels.filter(col("doc_id").isNotNull() & col("label").isin(0, 1))
    consistent = (
        valid.groupBy("doc_id")
        .agg(F.min("label").alias("label"), F.max("label").alias("highest"))
        .filter(col("label") == col("highest"))
    )
    return (
        consistent.select("doc_id", "label")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )


def join_sample_texts(docs: DataFrame, sample: DataFrame, text: str) -> DataFrame:
    """Join each document's ``text`` onto a bounded sample that has one row per ``doc_id``.

    Unmatched ids are dropped. If an id has multiple texts, the lexicographically smallest is kept.
    """
    texts = docs.select("doc_id", sanitize_text(text).alias("text"))
    joined = texts.join(broadcast(sample), "doc_id")
    return joined.groupBy(*sample.columns).agg(F.min("text").alias("text"))


def sample_texts(docs: DataFrame, text: str, n_rows: int) -> DataFrame:
    """Return the ``text`` of approximately ``n_rows`` randomly sampled documents."""
    fraction = n_rows / max(docs.count(), n_rows, 1)
    return (
        docs.select(text)
        .sample(fraction, seed=0)
        .select(sanitize_text(text).alias("text"))
    )
