"""Pipeline that filters raw documents and tokenizes them for training.

Each stage is a function of ``(spark, docs, sf_dir)``. It processes the full output of the previous
stage and reads any labels or benchmark from the data directory ``sf_dir``. The four filter stages
return input rows unchanged, including any extra columns. Empty input produces empty output at
every stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import sha2

from rimeforge.llm import bpe, decontamination, jaccard_join, quality, queries, toxicity
from rimeforge.llm.tables import read_table
from rimeforge.sources.scratch import discard, materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the weighted lexicon classifies as toxic.

    Null and empty texts are kept, and long texts are scanned in full. A score equal to the
    threshold counts as toxic. Duplicate rows and rows with a null id get no special handling.
    """
    return toxicity.drop_toxic(docs, queries.train_toxicity_lexicon(spark, sf_dir))


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that score below the pairwise ranker's quantile cutoff.

    Null, empty and wordless texts are dropped, and long texts are scored in full. Rows with tied
    scores, including duplicates, are kept or dropped together. Null ids get no special handling.
    """
    return quality.filter_by_quality(docs, queries.train_quality_ranker(spark, sf_dir))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each cluster of exact and near duplicates.

    Null and empty texts are duplicates of each other, and long texts are compared in full. The
    similarity threshold is inclusive. Identical rows are deduplicated, but all rows with a null id
    are kept.
    """
    return jaccard_join.drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item.

    Null and empty texts are kept, and long texts are scanned in full. A match exactly at a
    threshold counts as contamination. Duplicate rows and null ids get no special handling.
    """
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids and a checksum of the decoded text, dropping other columns.

    Null and empty texts have no tokens, and long texts are not truncated. Merges of equal rank are
    applied leftmost first. Every input row yields one row, including duplicates and null ids.
    """
    path = queries.tokenizer_path(queries.WORD_TOKENIZER)
    return bpe.encode_texts(docs, path, round_trip=True).select(
        "doc_id",
        "n_tokens",
        "token_ids",
        sha2("decoded_text", 256).alias("decoded_sha256"),
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("quality", drop_low_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table.

    Each stage's output is materialized in the cluster's shared directory and deleted once the next
    stage's output has been written.
    """
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        previous_docs = docs
        docs = materialize(stage(spark, docs, sf_dir), name)
        discard(previous_docs)
    return docs
