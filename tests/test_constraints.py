import pytest

from rimeforge.errors import ConstraintError
from rimeforge.operators import constraints
from tests.support import make_df, rows


@pytest.fixture
def values(spark):
    data = [(1, "A", 1), (2, "a", 4), (2, "", 0), (3, None, None)]
    data += [(None, "𠀀", 5), (None, "AB", 2)]
    return make_df(spark, data, "key int, text string, number int")


def test_null_passes_all_checks_except_not_null(values):
    assert rows(constraints.check_not_null(values, ["text"]), "key", "bad_value") == [
        (3, None)
    ]
    assert rows(constraints.check_range(values, "number", 1, 4), "bad_value") == [
        ("0",),
        ("5",),
    ]
    assert rows(constraints.check_length(values, ["text"], 1), "bad_value") == [
        ("",),
        ("AB",),
    ]
    domain_violations = constraints.check_domain(values, "text", ["A", "𠀀"])
    assert rows(domain_violations, "bad_value") == [("",), ("AB",), ("a",)]


def test_reports_row_once_per_violated_rule(values):
    rules = [constraints.has_length("text", 1), constraints.in_range("number", 1, 9)]
    result = constraints.find_violations(values.filter("key = 2"), rules)
    assert rows(result) == [
        (2, "", 0, "number", "range", "0"),
        (2, "", 0, "text", "length", ""),
    ]


def test_reports_all_rows_with_duplicate_key(values):
    assert rows(constraints.check_primary_key(values, "key")) == [
        (2, "", 0, "primary_key"),
        (2, "a", 4, "primary_key"),
    ]


def test_duplicate_parent_keys_do_not_affect_foreign_key_check(spark, values):
    children = make_df(spark, [("x", 2), ("y", 9), ("y", 9)], "name string, key int")
    orphans = constraints.check_foreign_key(children, values, "key")
    assert rows(orphans) == [("y", 9, "foreign_key")] * 2


def test_constraint_error_includes_violating_rows(values):
    constraints.require_no_violations(values.filter("key > 9"), "too large")
    with pytest.raises(ConstraintError, match="(?s)too large.*'key': 3"):
        constraints.require_no_violations(values.filter("key > 2"), "too large")
