from hypothesis import given, settings
from hypothesis import strategies as st

from rimeforge.operators.search import _find_candidate_substrings, find_phrases
from tests.support import make_df, get_physical_plan, rows, table

ALPHABET = "a𠀀.\n"


def collect_phrase_matches(spark, texts, phrases):
    texts_df = make_df(spark, enumerate(texts), "no int, text string")
    phrases_df = make_df(spark, [(phrase,) for phrase in phrases], "phrase string")
    return rows(find_phrases(texts_df, "no", "text", phrases_df), "no", "phrase")


@settings(max_examples=5, deadline=None, database=None)
@given(
    st.lists(st.text(ALPHABET, max_size=40), min_size=30),
    st.lists(st.text(ALPHABET, max_size=7), min_size=30),
)
def test_find_phrases_matches_brute_force_search(spark, texts, phrases):
    phrases = phrases + texts + [text[2:9] for text in texts]
    expected = [
        (text_id, phrase)
        for text_id, text in enumerate(texts)
        for phrase in sorted(set(phrases) - {""})
        if phrase in text
    ]
    assert collect_phrase_matches(spark, texts, phrases) == expected


def test_candidate_substrings_are_pruned_without_shuffle(spark, as_if_large):
    texts_df = spark.range(20_000).selectExpr(
        "id AS no", "sha2(string(id), 256) AS text"
    )
    phrases_df = texts_df.filter("no < 100").selectExpr(
        "substring(text, 9, 12) AS phrase"
    )
    candidates_df = _find_candidate_substrings(texts_df, "text", phrases_df)
    assert "Exchange" not in get_physical_plan(candidates_df)
    assert 100 <= candidates_df.count() < 120
