"""Readers for the text corpus tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

# (Number of folds, held-out fold) per label. Documents are assigned to folds by id checksum.
_HELD_OUT_FOLDS = {"quality": (4, 2), "toxic": (3, 1)}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the corpus tables:

    - ``documents``: doc_id, text, and any extra columns, such as lang and source.
    - ``labels``: doc_id, quality and toxic (each 0 or 1), for a subset of the documents.
    - ``benchmark``: item_id, text, and optionally answer.
    - ``pages``: page_id, url, html.
    - ``embeddings``: vec_id, embedding, label.
    """
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def is_held_out(label: str) -> Column:
    """Return whether a document's label is held out from training. False for a null ``doc_id``."""
    n_folds, fold = _HELD_OUT_FOLDS[label]
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def training_labels(spark: SparkSession, data_dir: str, label: str) -> DataFrame:
    """Return the ``doc_id`` and ``label`` of the documents in the training split."""
    labels = read_table(spark, data_dir, "labels").filter(~is_held_out(label))
    return labels.select("doc_id", col(label).alias("label"))
