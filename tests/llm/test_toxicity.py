"""All insults and obfuscated spellings in this module are synthetic test data."""

import math
import random
import re
from collections import Counter
from itertools import batched

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rimeforge.llm import queries
from rimeforge.llm.folding import fold
from rimeforge.llm.tables import read_table
from rimeforge.llm.toxicity import (
    ENGLISH_LEXICON,
    Lexicon,
    _select_candidate_terms,
    drop_toxic,
    fit_lexicon,
    score_toxicity,
)
from tests.llm.support import (
    VOCABULARY,
    assert_conflicting_columns_preserved,
    column,
    make_documents_df,
    random_text,
    with_conflicting_columns,
)
from tests.support import make_df, get_physical_plan, rows

LABEL_SCHEMA = "doc_id bigint, label int"


def count_term_hits(lexicon, text):
    matches = lexicon.find(pa.array([text]))
    terms = list(lexicon.weights)
    return {
        terms[term_idx]: n_hits
        for term_idx, n_hits in zip(matches.term, matches.n_hits)
    }


@pytest.mark.parametrize(
    "text, term",
    [
        ("you IDIOT!!", "idiot"),
        ("1d10t", "idiot"),
        ("id!ot", "idiot"),
        ("@stupid$$$", "stupid"),
        ("\N{CYRILLIC SMALL LETTER DZE}cum", "scum"),
        ("m\N{GREEK SMALL LETTER OMICRON}r0n", "moron"),
        ("ｍｏｒｏｎ", "moron"),
        ("mo\N{ZERO WIDTH SPACE}ron", "moron"),
        ("worth1e$$", "worthless"),
        ("shut...\n  up", "shut up"),
        ("scumbags", "scumbag*"),
        ("pond scum, you scum", "scum"),
        ("You ídiot.", "idiot"),
        ("You mörøn.", "moron"),
        ("ɪᴅɪᴏᴛ", "idiot"),
        ("You idiot. Proof is below.", "idiot"),
        ("You are trash. Can you leave?", "trash"),
        ("You are trash , can you leave?", "trash"),
    ],
)
def test_matches_obfuscated_terms(text, term):
    assert count_term_hits(ENGLISH_LEXICON, text) == {term: 1}


@pytest.mark.parametrize(
    "text",
    ["oxymoron", "closer", "the Trash-Can", "trash bags", "knee jerk", "p0nd scum", ""]
    + ["So... idiot-proof."],
)
def test_ignores_substrings_and_exception_phrases(text):
    assert count_term_hits(ENGLISH_LEXICON, text) == {}


def test_accented_term_requires_matching_accents():
    assert count_term_hits(Lexicon({"grób": 1, "grob": 1}), "GRÓ8, grob, grôb") == {
        "grób": 1,
        "grob": 3,
    }


def test_exception_phrase_can_contain_punctuation():
    assert count_term_hits(
        Lexicon({"jerk": 1}, ["Dr. Jerk"]), "Dr. Jerk, you jerk"
    ) == {"jerk": 1}


def test_obfuscated_text_scores_match_plain_text_reference(spark):
    rng = random.Random(3)
    homoglyphs = {
        "i": "1íіɪI",
        "o": "0öοᴏO",
        "s": "5ѕš",
        "t": "7ｔ",
        "a": "4аà",
        "e": "3еé",
    }
    words = (
        "idiot proof trash can pond scum stupid shut up moron oxymoron fine day".split()
    )
    texts = [[rng.choices(words, k=4) for _ in range(i % 7)] for i in range(200)]

    def obfuscate(clauses):
        plain_text = rng.choice([". ", ",", "\n"]).join(map(" ".join, clauses))
        return "".join(
            rng.choice(char + homoglyphs.get(char, "")) for char in plain_text
        )

    def compute_expected_score(clauses):
        counts = Counter()
        for clause in map(" ".join, clauses):
            masked = re.sub("idiot proof|trash can|pond scum", "excused", clause)
            counts.update(
                re.findall(r"\b(idiot|trash|scum|stupid|shut up|moron)\b", masked)
            )
        weighted_sum = sum(
            ENGLISH_LEXICON.weights[term] * (1 + math.log(n))
            for term, n in counts.items()
        )
        return 1 / (
            1 + math.exp(5 - weighted_sum / math.sqrt(1 + 4 * len(clauses) / 1000))
        )

    scored_df = score_toxicity(make_documents_df(spark, map(obfuscate, texts)))
    assert column(scored_df, "score") == pytest.approx(
        list(map(compute_expected_score, texts))
    )


def test_fit_learns_all_predictive_terms_regardless_of_count_or_length(spark):
    toxic_terms = [f"{word}q" for word in VOCABULARY[:6000]]
    insults = [*map(" ".join, batched(toxic_terms, 20)), "grob" * 50_000]
    texts = insults * 3 + ["a calm text"] * 10
    labels_df = make_df(
        spark, [(i, int(text in insults)) for i, text in enumerate(texts)], LABEL_SCHEMA
    )
    lexicon = fit_lexicon(make_documents_df(spark, texts), labels_df)
    eval_df = make_documents_df(spark, [*insults, f"x{insults[-1][1:]}", "a calm text"])
    assert (
        column(score_toxicity(eval_df, lexicon), "toxic")
        == [True] * len(insults) + [False] * 2
    )
    candidates = _select_candidate_terms(
        make_documents_df(spark, texts).join(labels_df, "doc_id")
    )
    assert set(map(fold, toxic_terms)) <= set(candidates)


def test_ignores_purely_numeric_tokens():
    assert count_term_hits(Lexicon({"toss": 1}), "7055 and 70s5") == {"toss": 1}


@settings(deadline=None)
@given(st.text("ab ", max_size=30))
def test_overlapping_entries_match_regex_reference(text):
    lexicon = Lexicon(
        dict.fromkeys(["a", "ab", "ab*", "a b", "b a b"], 1.0), ("b a", "ab a*")
    )
    text = " ".join(text.split())

    def find_spans(entry):
        pattern = (
            rf"(?=\b({entry[:-1]}))" if entry.endswith("*") else rf"(?=\b({entry})\b)"
        )
        return [match.span(1) for match in re.finditer(pattern, text)]

    exception_spans = [
        span for phrase in lexicon.exceptions for span in find_spans(phrase)
    ]
    assert count_term_hits(lexicon, text) == Counter(
        term
        for term in lexicon.weights
        for start, end in find_spans(term)
        if not any(low <= start and end <= high for low, high in exception_spans)
    )


def test_scores_depend_on_weights_hits_and_length(spark):
    long_toxic_text = "fine " * 300_000 + "bad awful " * 3000
    docs_df = make_documents_df(
        spark, ["bad day", "bad " + "day " * 2999, "bad", "day", long_toxic_text]
    )
    scored_df = score_toxicity(
        docs_df, Lexicon({"bad": 8.0, "awful": 8.0, "bad day": 0.0})
    )
    expected = [1 / (1 + math.exp(5 - 8 / math.sqrt(1 + n / 1000))) for n in (2, 3000)]
    assert column(scored_df, "score")[:2] == pytest.approx(expected)
    assert column(scored_df, "toxic") == [True, False, True, False, True]
    assert column(scored_df, "terms")[1:4] == [["bad", "bad day"], ["bad"], []]
    assert get_physical_plan(scored_df).count(
        "in_pieces("
    ) == 1 and "Exchange" not in get_physical_plan(scored_df)


def test_fit_learns_new_terms_but_not_cooccurring_words(spark):
    rng = random.Random(1)
    texts = [
        random_text(rng, 60) + (" idiot bystander" if i % 10 == 1 else "")
        for i in range(200)
    ]
    texts = [f"grobnik {text}" if i % 10 == 0 else text for i, text in enumerate(texts)]
    labels = [(i, int(i % 10 < 2)) for i in range(200)]
    labels += [(None, 1), (5, None), (999, 1), (0, 1)]
    lexicon = fit_lexicon(
        with_conflicting_columns(make_documents_df(spark, texts)),
        make_df(spark, labels, LABEL_SCHEMA),
    )
    eval_df = make_documents_df(
        spark, ["a gr0bn1k", "a bystander", "an idiot", random_text(rng, 500)]
    )
    assert column(score_toxicity(eval_df, lexicon), "toxic") == [
        True,
        False,
        True,
        False,
    ]


def test_predicts_held_out_labels(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    scored_df = queries.toxicity_scores(spark, data_dir)
    assert scored_df.count() == read_table(spark, data_dir, "documents").count()
    held_out_df = scored_df.filter("held_out").join(
        read_table(spark, data_dir, "labels"), "doc_id"
    )
    flag_rate_by_label = dict(held_out_df.groupBy("toxic").avg("predicted").collect())
    assert flag_rate_by_label[1] > 0.9 and flag_rate_by_label[0] < 0.005


def test_handles_nulls_duplicates_and_extra_columns(spark):
    docs_df = make_documents_df(
        spark, [(1, None), (2, ""), (None, "ok"), *[(3, "ok"), (4, "moron")] * 2]
    )
    filtered_df = drop_toxic(with_conflicting_columns(docs_df, "score", "toxic"))
    assert rows(filtered_df, "doc_id") == [(None,), (1,), (2,), (3,), (3,)]
    assert_conflicting_columns_preserved(filtered_df, "score", "toxic")
    assert_conflicting_columns_preserved(
        score_toxicity(with_conflicting_columns(docs_df, "score", "toxic"))
    )


def test_handles_empty_tables_and_empty_lexicon(spark):
    empty_df = make_documents_df(spark, [])
    assert fit_lexicon(empty_df, make_df(spark, [], LABEL_SCHEMA)) == ENGLISH_LEXICON
    assert rows(score_toxicity(empty_df)) == []
    assert column(
        score_toxicity(make_documents_df(spark, ["idiot"]), Lexicon({})), "n_hits"
    ) == [0]
