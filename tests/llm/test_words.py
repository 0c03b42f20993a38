import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from rimeforge.llm.tasks import add_columns, pieces, sum_over_batches
from rimeforge.llm.words import Words


@settings(deadline=None)
@given(st.lists(st.text("abAB1é東𠀀 .\n", max_size=30), max_size=6))
def test_hashes_are_equal_iff_words_are_equal(texts):
    expected = [re.findall(r"[東𠀀]|[^\W東𠀀]+", text.lower()) for text in texts]
    words = Words.of(texts)
    assert words.counts.tolist() == list(map(len, expected))
    tokens = [token for text_tokens in expected for token in text_tokens]
    assert (
        len(set(zip(tokens, words.hashes)))
        == len(set(tokens))
        == len(set(words.hashes))
    )


def test_word_hash_is_independent_of_position_in_long_text():
    long_word = "ab" * 400_000
    words = Words.of(
        ["seven " * 200_000, f"{long_word} {long_word} {long_word}c seven"]
    )
    assert np.unique(words.hashes, return_counts=True)[1].tolist().count(2) == 1
    assert len(set(words.hashes)) == 3


def test_shingles_do_not_cross_text_boundaries():
    hashes, offsets = Words.of(["a b c d", "", "B, c d!", "a b", "a"]).shingles(3)
    assert offsets.tolist() == [0, 2, 3, 4, 5, 6]
    assert hashes[1] == hashes[3] and len(set(hashes)) == 5


def test_chunking_keeps_texts_intact_and_in_order():
    texts = ["a" * 200_000, None, "b" * 900_000, "", "c" * 200_000, "d"]
    chunks = [chunk.to_pylist() for chunk in pieces(pa.array(texts))]
    assert len(chunks) > 1 and sum(chunks, []) == texts


def test_limits_arrow_batch_size_unless_already_configured(spark):
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    default_session = spark.newSession()
    tuned_session = spark.newSession()
    tuned_session.conf.set(config_key, "1g")
    for session in (default_session, tuned_session):
        texts_df = session.sql("SELECT 'a' AS text")
        add_columns(
            texts_df, texts_df.text, "copy string", lambda chunk: {"copy": chunk}
        )
    assert (
        default_session.conf.get(config_key),
        tuned_session.conf.get(config_key),
    ) == (str(2**22), "1g")


def test_sum_over_batches_handles_many_partitions_and_empty_input(spark):
    def count_by_parity(acc, batch):
        np.add.at(acc, batch["id"].to_numpy() % 2, 1)

    assert sum_over_batches(
        spark.range(101, numPartitions=20), (2,), count_by_parity
    ).tolist() == [51, 50]
    assert sum_over_batches(spark.range(0), (2,), count_by_parity).tolist() == [0, 0]
