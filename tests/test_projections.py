import pytest

from rimeforge import phonology
from rimeforge.operators import normalize, taxonomies
from tests.support import make_df, rows


def make_text_df(spark, values, column="value"):
    return make_df(spark, [(value,) for value in values], f"{column} string")


def test_encodes_numerals_only_for_divisions_one_to_four(spark):
    numbers_df = make_df(
        spark, [(n,) for n in (None, -(2**31), -1, 0, 1, 2, 3, 4, 5)], "n int"
    )
    encoded_df = normalize.encode_numeral(numbers_df, "n", "numeral")
    decoded_df = normalize.decode_numeral(encoded_df, "numeral", "again")
    assert rows(decoded_df.dropna()) == [
        (1, "一", 1),
        (2, "二", 2),
        (3, "三", 3),
        (4, "四", 4),
    ]
    assert encoded_df.filter("numeral IS NULL").count() == 5


def test_converts_empty_strings_to_null_and_fills_nulls(spark):
    normalized_df = normalize.blank_to_null(
        make_text_df(spark, ["", " ", None]), ["value"]
    )
    assert rows(normalized_df) == [(None,), (None,), (" ",)]
    assert rows(normalize.fill_nulls(normalized_df, ["value"], "-")) == [
        (" ",),
        ("-",),
        ("-",),
    ]


def test_description_is_null_when_required_column_is_null(spark):
    input_df = make_df(
        spark, [("a", None), (None, "b"), ("a", "b")], "needed string, extra string"
    )
    result_df = normalize.compose_description(
        input_df, ["needed", "extra"], ["extra"], "text"
    )
    assert rows(result_df, "text") == [(None,), ("a",), ("ab",)]


def test_encode_ordinal_returns_position_of_first_exact_match(spark):
    input_df = make_text_df(spark, ["a", "b", "c", "ab", "", "A", None])
    ordinals = dict(rows(taxonomies.encode_ordinal(input_df, "value", "abac", "no")))
    assert ordinals == {
        "a": 1,
        "b": 2,
        "c": 4,
        "ab": None,
        "": None,
        "A": None,
        None: None,
    }


def test_classify_uses_first_matching_class(spark):
    classes = {"it's": ["x", "a,b"], "second": ["x", 'y"\\']}
    input_df = make_text_df(spark, ["x", "a,b", 'y"\\', "a"])
    labelled_df = taxonomies.classify(input_df, "value", classes, "label")
    assert dict(rows(labelled_df)) == {
        "x": "it's",
        "a,b": "it's",
        'y"\\': "second",
        "a": None,
    }


@pytest.mark.parametrize(
    ("add", "column", "n_classes", "without"),
    [
        (taxonomies.add_initial_no, "initial", 38, ""),
        (taxonomies.add_voicing, "initial", 4, ""),
        (taxonomies.add_place, "initial", 5, ""),
        (taxonomies.add_initial_group, "initial", 8, "來日以"),
        (taxonomies.add_rhyme_no, "rhyme", 58, "諄桓戈"),
        (taxonomies.add_rhyme_group, "rhyme", 16, ""),
        (taxonomies.add_rhyme_group_no, "rhyme", 16, ""),
    ],
)
def test_built_in_taxonomies_cover_only_listed_symbols(
    spark, add, column, n_classes, without
):
    known_symbols = {
        "initial": phonology.INITIALS,
        "rhyme": phonology.RHYMES + phonology.UNNUMBERED_RHYMES,
    }
    variants = "群真娘"
    classes = dict(
        rows(add(make_text_df(spark, known_symbols[column] + variants, column)))
    )
    assert {symbol for symbol, label in classes.items() if label is None} == set(
        without + variants
    )
    assert len(set(classes.values()) - {None}) == n_classes
