"""Test BPE encoding, decoding and token counting against the tokenizers library."""

import json
import random
import struct
from hashlib import sha256
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from rimeforge.llm import queries
from rimeforge.llm.bpe import Codec, codec_of, decode_tokens, encode_texts, merge_pairs
from rimeforge.llm.pretokens import _FAST_PATH_UNSUPPORTED, PreTokenCache
from rimeforge.llm.tables import read_table
from rimeforge.llm.token_counts import LengthTable, count_tokens
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    column,
    make_documents_df,
    random_text,
    with_conflicting_columns,
)
from tests.support import make_df, get_physical_plan, rows

EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t ",
    "It's they'RE  we'll ''s 12345 a_b __ !'t",
    "trailing spaces   \n\n  x \r\n",
    "a<|endoftext|>b <|startoftext|><|endoftext|> <|ENDOFTEXT|>",
    "ΟΔΟΣ İstanbul ẞ e\N{COMBINING ACUTE ACCENT} ½ x² 東京 😀👍🏽 \x00\x1c\x85\N{NO-BREAK SPACE}",
    "a" * 20_001 + "!" * 5000,
    random_text(random.Random(1), 100_000),
]


@pytest.fixture(scope="module", params=[queries.WORD_TOKENIZER, queries.BYTE_TOKENIZER])
def path(request):
    return queries.tokenizer_path(request.param)


@pytest.fixture(scope="module")
def library(path):
    return Tokenizer.from_file(path)


@pytest.fixture(scope="module")
def codec(path):
    return codec_of(Path(path).read_text())


def encode_with_reference(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def encode_with_codec(codec, text):
    return np.frombuffer(codec.encode(pa.array([text]))[0].as_py(), "<u4").tolist()


@given(st.lists(st.integers(0, 2), min_size=1, max_size=40), st.randoms())
def test_merge_pairs_matches_naive_leftmost_lowest_rank_scan(symbols, rng):
    pairs = rng.sample([(a, b) for a in range(6) for b in range(6)], 20)
    ranks = {pair: rank for rank, pair in enumerate(pairs)}
    merged_ids = rng.choices(range(6), k=20)
    expected = list(symbols)
    while candidates := [
        (ranks[p], i) for i, p in enumerate(zip(expected, expected[1:])) if p in ranks
    ]:
        rank, i = min(candidates)
        expected[i : i + 2] = [merged_ids[rank]]
    assert merge_pairs(symbols, ranks, merged_ids) == expected


@settings(deadline=None, max_examples=300)
@given(st.text() | st.text("'stlSre _1.\n\r\t\N{NO-BREAK SPACE}éİ"))
def test_encode_and_decode_match_reference(codec, library, text):
    ids = encode_with_reference(library, text)
    assert encode_with_codec(codec, text) == ids
    decoded = codec.decode(pa.array([ids, ids[1:]], pa.list_(pa.int32())))
    assert decoded == library.decode_batch([ids, ids[1:]], skip_special_tokens=False)


def test_fast_path_characters_match_reference(codec, library):
    fast_path_chars = _FAST_PATH_UNSUPPORTED.sub("", "".join(map(chr, range(0x10000))))
    text = "".join(f"a{c}1{c}.{c}{c} {c} " for c in fast_path_chars)
    assert encode_with_codec(codec, text) == encode_with_reference(library, text)


def test_fallback_characters_in_plain_text_match_reference(codec, library):
    rng = random.Random(2)
    plain_fragments = [
        "word",
        "It",
        "'s",
        "'",
        " ",
        " ",
        " ",
        "  ",
        "\n",
        "1",
        ".",
        "é",
    ]
    fallback_chars = [
        "😀",
        "\N{COMBINING ACUTE ACCENT}",
        "Σ",
        "½",
        "\x85",
        "\x1c",
        "\N{EM SPACE}",
    ]
    for _ in range(300):
        text = "".join(rng.choices(plain_fragments * 8 + fallback_chars, k=200))
        assert encode_with_codec(codec, text) == encode_with_reference(library, text)


def test_spark_operators_match_reference_on_edge_cases(spark, path, library):
    expected = [encode_with_reference(library, text) for text in EDGE_CASE_TEXTS]
    docs = make_documents_df(spark, EDGE_CASE_TEXTS)
    encoded = encode_texts(docs, path)
    assert rows(encoded, "doc_id", "token_ids", "n_tokens") == [
        (doc_id, ids, len(ids)) for doc_id, ids in enumerate(expected)
    ]
    decoded = decode_tokens(encode_texts(docs, path, packed=True), path)
    assert column(decoded, "decoded_text") == library.decode_batch(expected, False)
    counts = count_tokens(docs, path, limit=len(expected[3]))
    assert rows(counts, "doc_id", "n_bytes", "n_tokens", "over_limit") == [
        (doc_id, len((text or "").encode()), len(ids), len(ids) > len(expected[3]))
        for doc_id, (text, ids) in enumerate(zip(EDGE_CASE_TEXTS, expected))
    ]
    assert "Exchange" not in get_physical_plan(encoded) + get_physical_plan(counts)


def test_null_and_unknown_ids_are_skipped(spark, path, library):
    records = [(0, None), (1, []), (2, [400, None, -1, 10**6, 500]), (3, [600])]
    decoded = decode_tokens(
        make_df(spark, records, "doc_id int, token_ids array<int>"), path
    )
    assert column(decoded, "decoded_text") == library.decode_batch(
        [[], [], [400, 500], [600]]
    )


def test_handles_duplicate_rows_conflicting_columns_and_empty_input(spark):
    path = queries.tokenizer_path(queries.BYTE_TOKENIZER)
    docs = with_conflicting_columns(
        make_documents_df(spark, [(None, "Hello, wörld")] * 2),
        "n_tokens",
        "decoded_text",
    )
    round_tripped = encode_texts(docs, path, round_trip=True)
    assert rows(round_tripped, "decoded_text") == [("Hello, wörld",)] * 2
    for operator in (encode_texts, count_tokens):
        assert_conflicting_columns_preserved(operator(docs, path))
        assert rows(operator(make_documents_df(spark, []), path)) == []


def test_queries_match_reference(spark, sample_dir):
    texts = rows(read_table(spark, sample_dir, "documents"), "doc_id", "text")
    word_tokenizer, byte_tokenizer = (
        Tokenizer.from_file(queries.tokenizer_path(name))
        for name in (queries.WORD_TOKENIZER, queries.BYTE_TOKENIZER)
    )
    encoded = [
        (doc_id, encode_with_reference(word_tokenizer, text)) for doc_id, text in texts
    ]
    assert rows(queries.token_round_trips(spark, sample_dir)) == [
        (
            doc_id,
            len(ids),
            sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest(),
            sha256(word_tokenizer.decode(ids, False).encode()).hexdigest(),
        )
        for doc_id, ids in encoded
    ]
    counts = [len(encode_with_reference(byte_tokenizer, text)) for _, text in texts]
    assert rows(queries.token_counts(spark, sample_dir)) == [
        (doc_id, len(text.encode()), n, n > 1024)
        for (doc_id, text), n in zip(texts, counts)
    ]


@given(
    st.sets(st.text("ab\x00", min_size=1, max_size=15)),
    st.lists(st.text("ab\x00é", min_size=1)),
)
def test_length_table_matches_only_exact_keys(entries, extra_keys):
    lengths = {entry: i % 15 + 1 for i, entry in enumerate(entries)}
    table = LengthTable.of(
        pa.array(list(lengths), pa.string()), np.array(list(lengths.values()))
    )
    lookup_keys = [*lengths, *extra_keys, *(entry.ljust(20, "a") for entry in lengths)]
    actual = table.look_up(pa.array(lookup_keys, pa.string()))
    assert actual.tolist() == [lengths.get(pre_token, 0) for pre_token in lookup_keys]


def test_cache_is_bounded_and_retains_hot_keys():
    cache_misses = []
    cache = PreTokenCache(lambda key: cache_misses.append(key) or len(key), capacity=10)
    assert [cache[key] for n in range(100) for key in ("the", f"{n:02d}")] == [
        3,
        2,
    ] * 100
    assert cache_misses.count("the") == 1 and len(cache) <= 10


def test_codec_rejects_model_with_dropout(path):
    spec = json.loads(Path(path).read_text())
    spec["model"]["dropout"] = 0.1
    with pytest.raises(ValueError, match="dropout"):
        Codec(spec)
