"""Shared helpers for near-duplicate detection: exact deduplication and cluster summaries.

Exact duplicates are identified by a 128-bit fingerprint. Only one representative per fingerprint is
indexed and compared, so the cost of a duplicate group is linear in its size.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, min_by, struct

from rimeforge.operators.graphs import label_components
from rimeforge.operators.joins import join_dimension
from rimeforge.sources.scratch import materialize


def deduplicate_by_id(df: DataFrame) -> DataFrame:
    """Keep the row with the smallest fingerprint per non-null ``id`` and materialize the result.

    ``n_rows`` is the number of input rows with that id.
    """
    other_cols = [name for name in df.columns if name not in ("id", "fingerprint")]
    deduplicated = (
        df.dropna(subset="id")
        .groupBy("id")
        .agg(
            F.min(struct("fingerprint", *other_cols)).alias("row"),
            count("*").alias("n_rows"),
        )
    )
    return materialize(deduplicated.select("id", "n_rows", "row.*"), "fingerprints")


def deduplicate_by_fingerprint(df: DataFrame) -> DataFrame:
    """Keep the row with the smallest id per non-null ``fingerprint``, adding a ``copies`` count."""
    other_cols = [name for name in df.columns if name != "fingerprint"]
    return (
        df.dropna(subset="fingerprint")
        .groupBy("fingerprint")
        .agg(min_by(struct(*other_cols), "id").alias("row"), count("*").alias("copies"))
        .select("fingerprint", "copies", "row.*")
    )


def summarize_duplicate_clusters(
    df: DataFrame, representatives: DataFrame, edges: DataFrame
) -> DataFrame:
    """Return each ``id`` with its ``n_rows``, ``n_links`` and cluster's smallest id (``least``).

    ``representatives`` is ``deduplicate_by_fingerprint(df)``, and ``edges`` holds the matches that
    the tiled comparison found among them. Rows with a null fingerprint have no links. ``n_links``
    is only as complete as ``edges``.
    """
    clusters = label_components(edges.select("id", "least")).toDF("id", "least")
    link_counts = edges.groupBy("id").agg(F.sum("n_links").alias("n_links"))
    duplicates = (
        representatives.select("id", "fingerprint", "copies")
        .join(link_counts.join(clusters, "id"), "id", "left")
        .select(
            "fingerprint",
            (coalesce("n_links", lit(0)) + col("copies") - 1).alias("n_links"),
            coalesce("least", "id").alias("least"),
        )
        .filter("n_links > 0")
    )
    fingerprints = df.select("id", "n_rows", "fingerprint")
    return join_dimension(
        fingerprints, materialize(duplicates, "classes"), "fingerprint", "left"
    ).select(
        "id",
        "n_rows",
        coalesce("n_links", lit(0)).alias("n_links"),
        coalesce("least", "id").alias("least"),
    )
