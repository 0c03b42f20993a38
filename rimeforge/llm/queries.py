"""Operators configured with production settings, each as a function of ``(spark, data_dir)``.

``data_dir`` contains the tables described in ``tables.read_table``. The ``TOKENIZER_DIR``
environment variable points to the directory containing the tokenizer files.
"""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_min,
    col,
    octet_length,
    sha2,
    size,
)

from rimeforge.errors import ConfigurationError
from rimeforge.llm import licenses, quality, sharding, toxicity
from rimeforge.llm.bpe import encode_texts
from rimeforge.llm.embedding_dedup import find_embedding_duplicates
from rimeforge.llm.jaccard_join import jaccard_join
from rimeforge.llm.lexical_search import rank_documents
from rimeforge.llm.tables import is_held_out, read_table, training_labels
from rimeforge.llm.token_counts import count_tokens
from rimeforge.llm.warc import read_warc, write_warc
from rimeforge.sources.scratch import materialize, scratch_path

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
N_SHARDS = 64


def tokenizer_path(name: str) -> str:
    if "TOKENIZER_DIR" not in os.environ:
        raise ConfigurationError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def train_quality_ranker(spark: SparkSession, data_dir: str) -> quality.Ranker:
    """Train the quality ranker, excluding held-out labels."""
    preferences = quality.preferences_from_labels(
        training_labels(spark, data_dir, "quality")
    )
    return quality.fit_ranker(read_table(spark, data_dir, "documents"), preferences)


def train_toxicity_lexicon(spark: SparkSession, data_dir: str) -> toxicity.Lexicon:
    """Extend the English lexicon and fit its weights, excluding held-out labels."""
    labels = training_labels(spark, data_dir, "toxic")
    return toxicity.fit_lexicon(read_table(spark, data_dir, "documents"), labels)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, predicted label and held-out flag."""
    docs = read_table(spark, data_dir, "documents")
    ranked = quality.add_strength(docs, train_quality_ranker(spark, data_dir))
    ranked = materialize(ranked.select("doc_id", "strength"), "strengths")
    return quality.add_quality_prediction(
        ranked, quality.quantile_cutoff(ranked)
    ).select(
        "doc_id",
        is_held_out("quality").alias("held_out"),
        "score",
        col("good").cast("int").alias("predicted"),
        "strength",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and held-out flag."""
    docs = read_table(spark, data_dir, "documents")
    return toxicity.score_toxicity(
        docs, train_toxicity_lexicon(spark, data_dir)
    ).select(
        "doc_id",
        is_held_out("toxic").alias("held_out"),
        "score",
        col("toxic").cast("int").alias("predicted"),
        "n_hits",
    )


def token_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning checksums of its token ids and decoded text."""
    docs = read_table(spark, data_dir, "documents")
    return encode_texts(
        docs, tokenizer_path(WORD_TOKENIZER), packed=True, round_trip=True
    ).select(
        "doc_id",
        "n_tokens",
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded_text", 256).alias("decoded_sha256"),
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bytes and tokens per document, flagging those that exceed a 1,024-token context."""
    counts = count_tokens(
        read_table(spark, data_dir, "documents"), tokenizer_path(BYTE_TOKENIZER)
    )
    return counts.select("doc_id", "n_bytes", "n_tokens", "over_limit")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write pages to WARC archives with payload deduplication and read the records back."""
    archive_dir = scratch_path(spark, "archives")
    write_warc(read_table(spark, data_dir, "pages"), archive_dir)
    records = read_warc(spark, archive_dir)
    return records.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload,
        max(page_id) OVER (PARTITION BY coalesce(html, '')) AS stored_id,
        unhex(sha1(coalesce(html, '')))::BIT::VARCHAR AS bits
    FROM pages
)
SELECT page_id, strlen(payload) AS payload_bytes,
    array_to_string(list_transform(range(32), lambda place:
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[('0b' || substr(bits, 5 * place + 1, 5))::INT + 1]
    ), '') AS payload_digest,
    if(page_id < stored_id, 'revisit', 'response') AS record_type,
    if(page_id < stored_id, stored_id, NULL) AS refers_to
FROM payloads
"""


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's links and connected component within its label, at cosine 0.98."""
    return find_embedding_duplicates(
        read_table(spark, data_dir, "embeddings"), within="label"
    )


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a slot and one of 64 shards."""
    docs = read_table(spark, data_dir, "documents")
    sharded = sharding.assign_shards(docs, sharding.shard_names(N_SHARDS))
    return sharded.select("doc_id", "slot", "shard")


def written_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write full documents to shards and read back their slot, shard and text size in bytes."""
    output_dir = scratch_path(spark, "shards")
    docs = read_table(spark, data_dir, "documents")
    written = sharding.write_shards(docs, output_dir, sharding.shard_names(N_SHARDS))
    return written.select(
        "doc_id", "slot", "shard", octet_length("text").alias("n_bytes")
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's links and cluster at Jaccard similarity 0.8 over 5-word shingles."""
    return jaccard_join(read_table(spark, data_dir, "documents")).drop("n_rows")


# Tokenizes the `text` column into terms, lowercasing only A-Z.
_TERMS_SQL = r"""regexp_extract_all(
    translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"""


def detected_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's stock license phrases, their offsets, and all detected licenses."""
    scanned = licenses.scan_licenses(read_table(spark, data_dir, "documents"))
    stock_hits = F.filter(
        "matches", lambda match: match["template"] < len(licenses.STOCK_PHRASES)
    )
    return scanned.withColumn("stock", stock_hits).select(
        "doc_id",
        "n_words",
        size("stock").cast("bigint").alias("n_base"),
        array_min("stock.first_word").alias("first_word"),
        array_max("stock.first_word").alias("last_word"),
        array_join(licenses.distinct_labels(col("stock")), ",").alias("base_labels"),
        array_join("labels", ",").alias("labels"),
        "score",
    )


# SQL equivalent of ``detected_licenses``, for the columns up to and including ``base_labels``.
STOCK_PHRASES_SQL = f"""
WITH texts AS (SELECT doc_id, {_TERMS_SQL} AS words FROM documents),
places AS (
    SELECT doc_id, label, unnest(list_filter(range(len(words)),
        lambda place: words[place + 1 : place + len(phrase)] = phrase)) AS place
    FROM texts JOIN (VALUES
        ('mit', ['under', 'the', 'mit', 'license']),
        ('apache-2', ['apache', 'license', 'version', '2']),
        ('cc-by-nc', ['cc', 'by', 'nc'])) AS phrases(label, phrase) ON list_has_all(words, phrase)
), found AS (
    SELECT doc_id, count(*) AS n_base, min(place) AS first_word, max(place) AS last_word,
        string_agg(DISTINCT label, ',' ORDER BY label) AS base_labels
    FROM places GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, coalesce(n_base, 0) AS n_base, first_word, last_word,
    coalesce(base_labels, '') AS base_labels
FROM texts LEFT JOIN found USING (doc_id)
"""


def top_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 documents by BM25 score for each benchmark item."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return rank_documents(docs, benchmark, k=50)


BEST_DOCUMENTS_SQL = f"""
WITH postings AS (
    SELECT doc_id, term, count(*) AS tf, count(*) OVER (PARTITION BY term) AS df,
        sum(count(*)) OVER (PARTITION BY doc_id) AS n
    FROM (SELECT doc_id, unnest({_TERMS_SQL}) AS term FROM documents) GROUP BY doc_id, term
), totals AS (SELECT count(DISTINCT doc_id) AS n_documents, sum(tf) AS n_terms FROM postings),
scores AS (
    SELECT item_id, doc_id, sum(
        floor(1000 * ln((2 * n_documents + 2) / (2 * df + 1)))::BIGINT
        * (1000000000 * tf // (1000 * tf + 20 * (50 + 50 * n * n_documents // n_terms)))
    )::BIGINT AS score
    FROM (SELECT DISTINCT item_id, unnest({_TERMS_SQL}) AS term FROM benchmark)
    JOIN postings USING (term), totals
    GROUP BY item_id, doc_id HAVING score > 0
)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INT AS rank,
    doc_id, score
FROM scores QUALIFY rank <= 50
"""
