"""License scanner tests. Copyright holders are fictional; some notices are deliberately altered."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rimeforge.llm import queries
from rimeforge.llm.licenses import TEMPLATES, Scanner, scan_licenses
from rimeforge.llm.terms import Terms
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    make_documents_df,
    plain_terms,
    with_conflicting_columns,
)
from tests.support import assert_matches_sql, get_physical_plan, rows

BSD_LICENSE_TEXT = """ * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions are met:
 * 1. Redistributions of source code must retain the above copyright notice, this list of
 *    conditions and the following disclaimer.
 * - Redistributions in binary form must reproduce the above copyright notice, this list of
 *    conditions and the following disclaimer in the documentation and/or other materials
 *    provided with the distribution. {}
 * THIS SOFTWARE IS PROVIDED BY THE EXAMPLE GUILD “AS IS” AND ANY"""
ENDORSEMENT_CLAUSE = """c) Neither the name of the Example Guild nor the names of its contributors may be
used to endorse or promote products derived from this software without specific prior written
permission."""
GNU_NOTICE_TEMPLATE = """under the terms of the GNU {}General Public License as published by the Free Software
Foundation; either version {} of the License"""

WORDS = st.text("ab", min_size=1, max_size=2).map(lambda letters: ("words", [letters]))
CHOICES = st.lists(st.text("abc", max_size=2), min_size=2, max_size=3).map(
    lambda c: ("choice", c)
)
GAPS = st.lists(st.integers(0, 6), min_size=2, max_size=2).map(
    lambda bounds: ("gap", sorted(bounds))
)
TEXTS = st.lists(st.text("abc", max_size=14), max_size=3)
REGIONS = st.recursive(
    WORDS | CHOICES | GAPS,
    lambda inner: st.lists(inner, max_size=3).map(
        lambda regions: ("optional", regions)
    ),
    max_leaves=4,
)


def matches(templates, *texts):
    results = (
        Scanner.compile(templates)
        .scan(pa.array(texts, pa.string()))["matches"]
        .to_pylist()
    )
    return [
        [tuple(match.values())[1:] for match in text_matches]
        for text_matches in results
    ]


def render_markup(regions):
    def render_region(kind, content):
        if kind == "optional":
            return f"<<beginOptional>>{render_markup(content)}<<endOptional>>"
        if kind == "gap":
            return f'<<var;name="x";original="<y>";match=".{{{content[0]},{content[1]}}}">>'
        pattern = "|".join(map(" ".join, content))
        return pattern if kind == "words" else f'<<var;match="{pattern}">>'

    return " ".join(render_region(*region) for region in regions)


def enumerate_matches(regions, text, start):
    """Return (end offset, literal word count) for every match of the regions at word `start`."""
    states = {(start, 0)}
    for kind, content in regions:
        if kind == "optional":
            states |= {
                (end, n + n_optional)
                for pos, n in states
                for end, n_optional in enumerate_matches(content, text, pos)
            }
        elif kind == "gap":
            widths = range(content[0], content[1] + 1)
            states = {
                (pos + gap, n)
                for pos, n in states
                for gap in widths
                if pos + gap <= len(text)
            }
        else:
            transitions = (
                (pos, n, literal)
                for pos, n in states
                for literal in content
                if text.startswith(literal, pos)
            )
            states = {
                (pos + len(literal), n + len(literal))
                for pos, n, literal in transitions
            }
    return states


def brute_force_matches(regions, text):
    ranked = sorted(
        (n_literal, start - end, start, end)
        for start in range(len(text))
        for end, n_literal in enumerate_matches(regions, text, start)
    )
    for key_index in (3, 2):
        ranked = sorted(
            {candidate[key_index]: candidate for candidate in ranked}.values()
        )
    return sorted(
        ("x", start, end - start, n_literal / (end - start))
        for n_literal, _, start, end in ranked
        if sum(
            other_start <= start and end <= other_end
            for *_, other_start, other_end in ranked
        )
        == 1
    )


@settings(deadline=None, max_examples=300)
@given(*[st.lists(REGIONS, max_size=3)] * 2, WORDS, TEXTS)
def test_automaton_matches_brute_force(before, after, mandatory, texts):
    regions = [*before, mandatory, *after]
    actual = matches([("x", render_markup(regions))], *map(" ".join, texts))
    assert actual == [brute_force_matches(regions, text) for text in texts]


def test_previous_text_does_not_mask_match_at_start_of_next():
    actual = matches(
        TEMPLATES, "Copyright 2001 Example Guild", "", "All rights reserved."
    )
    assert actual == [[], [], [("all-rights-reserved", 0, 3, 1.0)]]


@settings(deadline=None)
@given(
    st.lists(
        st.text(max_size=30) | st.text("aZ09_/:@[`{\x7f\x80É \0", max_size=30),
        max_size=5,
    )
)
def test_tokenization_matches_reference_regex(texts):
    terms = Terms.of(pa.array(texts, pa.string()))
    expected = list(map(plain_terms, texts))
    assert terms.spellings.to_pylist() == sum(expected, [])
    assert terms.counts.tolist() == list(map(len, expected))


@pytest.mark.parametrize(
    "text, labels",
    [
        (BSD_LICENSE_TEXT.format(""), {"bsd-2-clause"}),
        (BSD_LICENSE_TEXT.format(ENDORSEMENT_CLAUSE), {"bsd-3-clause"}),
        (
            BSD_LICENSE_TEXT.format("").replace("are permitted", "are not permitted"),
            set(),
        ),
        (BSD_LICENSE_TEXT.format("3. No use for profit."), set()),
        (GNU_NOTICE_TEMPLATE.format("", 2), {"gpl-2"}),
        (GNU_NOTICE_TEMPLATE.format("Lesser ", 2.1), {"lgpl-2.1"}),
        (GNU_NOTICE_TEMPLATE.format("Affero ", 3), {"agpl-3"}),
        ("Available under an MIT licence", {"mit"}),
        ("She studied under the MIT professor who wrote the license.", set()),
        ("# SPDX-License-Identifier: Apache-2.0", {"apache-2"}),
        ("Creative Commons Attribution-ShareAlike 4.0", {"cc-by-sa"}),
        ("CC BY-NC-ND 3.0", {"cc-by-nc", "cc-by-nc-nd"}),
        ("Please put me in CC by Monday.", set()),
    ],
)
def test_identifies_common_notices_and_rejects_altered_ones(text, labels):
    assert {label for label, *_ in matches(TEMPLATES, text)[0]} == labels


@pytest.mark.parametrize(
    "markup",
    [
        "",
        "<<beginOptional>>a<<endOptional>>",
        "a <<beginOptional>>b",
        "a <<endOptional>>",
        "a <<var>>",
        "a <<var b",
        "a <<other>>",
        'a <<var;match="[0-9]+">>',
        'a <<var;match=".{3,2}">>',
    ],
)
def test_rejects_invalid_markup(markup):
    with pytest.raises(ValueError):
        Scanner.compile([("x", markup)])


def test_query_matches_reference_sql_and_adds_labels(spark, sample_dir):
    licenses_df = queries.detected_licenses(spark, sample_dir)
    assert get_physical_plan(licenses_df).count(
        "in_pieces("
    ) == 1 and "Exchange" not in get_physical_plan(licenses_df)
    assert_matches_sql(
        licenses_df.drop("labels", "score"), queries.STOCK_PHRASES_SQL, sample_dir
    )
    assert set(rows(licenses_df, "base_labels", "labels", "score")) == {
        ("", "", 0.0),
        *(("", label, 1.0) for label in ("all-rights-reserved", "gpl-3")),
        *((label, label, 1.0) for label in ("apache-2", "cc-by-nc", "mit")),
    }


def test_handles_edge_case_rows_long_texts_and_conflicting_columns(spark):
    notice = "Copyright 2001 Example Guild Ltd. All rights reserved."
    texts = [(1, None), (2, ""), (None, "cc by nc " * 100_000), *[(3, notice)] * 2]
    scanned_df = scan_licenses(
        with_conflicting_columns(
            make_documents_df(spark, texts), "labels", "matches", "score"
        )
    )
    assert rows(
        scanned_df.selectExpr("doc_id", "n_words", "size(matches)", "labels", "score")
    ) == [
        (None, 300_000, 100_000, ["cc-by-nc"], 1.0),
        *[(doc_id, 0, 0, [], 0.0) for doc_id in (1, 2)],
        *[(3, 8, 1, ["all-rights-reserved"], 0.5)] * 2,
    ]
    assert_conflicting_columns_preserved(scanned_df.drop("matches"))
    assert rows(scan_licenses(make_documents_df(spark, []))) == []
    assert rows(scan_licenses(make_documents_df(spark, [notice]), []), "labels") == [
        ([],)
    ]
