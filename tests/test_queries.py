"""Tests that compare each query's result with its reference SQL."""

import re
from concurrent.futures import ThreadPoolExecutor

import pytest

from rimeforge.queries.catalog import QUERIES
from rimeforge.settings import configured
from tests.support import (
    LARGE_DATA_CONFIG,
    assert_matches_sql,
    get_physical_plan,
    get_reference_sql,
)

QUERIES_WITH_SQL = [name for name, query in QUERIES.items() if get_reference_sql(query)]

# Matches joins without a join key, row-at-a-time Python UDFs and single-partition sorts.
UNSCALABLE_PLAN_PATTERN = (
    r"Cartesian|NestedLoopJoin|BatchEvalPython|Sort \[.*\n.*Exchange SinglePartition"
)


def compare(session, query, data_dir, options):
    with configured(session, options):
        result_df = query(session, data_dir)
        assert not re.search(UNSCALABLE_PLAN_PATTERN, get_physical_plan(result_df))
        assert_matches_sql(result_df, get_reference_sql(query), data_dir)


@pytest.fixture(scope="module")
def comparisons(request, spark, data_root, sample_dir, awkward_dir, empty_dir):
    """Yield futures for the selected comparisons, run concurrently since each uses few cores."""
    datasets = {
        "sample": (sample_dir, {}),
        "awkward": (
            awkward_dir,
            {**LARGE_DATA_CONFIG, "spark.sql.session.timeZone": "America/New_York"},
        ),
        "larger": (str(data_root / "sf0.1"), {}),
        "empty": (empty_dir, {}),
    }
    selected_cases = [
        (item.callspec.params["name"], item.callspec.params["data"])
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    with ThreadPoolExecutor(4) as pool:
        yield {
            (name, data): pool.submit(
                compare, spark.newSession(), QUERIES[name], *datasets[data]
            )
            for name, data in selected_cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
@pytest.mark.parametrize(
    "data",
    ["sample", "awkward", "empty", pytest.param("larger", marks=pytest.mark.thorough)],
)
def test_query_matches_reference_sql(comparisons, name, data):
    comparisons[name, data].result()


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in QUERIES_WITH_SQL]
)
def test_query_without_reference_sql_returns_no_rows_for_empty_input(
    spark, empty_dir, name
):
    assert QUERIES[name](spark, empty_dir).collect() == []
