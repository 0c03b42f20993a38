import pytest
from pyspark.sql.functions import explode, lit

from rimeforge.operators import joins
from rimeforge.operators.joins import join_characters, join_dimension, with_known_size
from rimeforge.settings import configured
from tests.support import (
    count_jobs,
    make_df,
    max_partition_fraction,
    get_physical_plan,
    rows,
)


@pytest.fixture
def fact(spark):
    """Return a skewed fact table: a third of the keys are 17, a third null and the rest unique."""
    key_expr = "CASE id % 3 WHEN 0 THEN 17 WHEN 1 THEN id END AS key"
    return spark.range(6000).selectExpr("id", key_expr)


@pytest.fixture
def dim(spark):
    return spark.range(3000).selectExpr("id AS key", "string(id) AS label")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(as_if_large, fact, dim, how):
    salted = join_dimension(fact, dim, "key", how)
    unsalted = fact.join(dim, "key", how)
    assert "_salt" in get_physical_plan(salted)
    assert salted.columns == unsalted.columns
    assert rows(salted) == rows(unsalted)


def test_hot_and_null_keys_are_distributed_across_partitions(as_if_large, fact, dim):
    assert max_partition_fraction(fact.join(dim, "key", "left")) > 1 / 3
    assert max_partition_fraction(join_dimension(fact, dim, "key", "left")) < 0.2


def test_stored_table_is_sampled_once_across_joins(
    spark, as_if_large, fact, dim, target
):
    fact.write.parquet(target)
    first, second = (spark.read.schema(fact.schema).parquet(target) for _ in range(2))
    assert 0 < count_jobs(spark, lambda: join_dimension(first, dim, "key")) <= 2
    assert (
        count_jobs(
            spark, lambda: join_dimension(second.select("key"), dim, "key", "left")
        )
        == 0
    )


def test_chained_joins_compute_input_once(spark, as_if_large, fact, dim):
    n_computed = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            n_computed.add(len(batch))
            yield batch

    doubled = fact.mapInArrow(count_rows, fact.schema).withColumn(
        "copy", explode(lit([1, 2]))
    )
    first_join = join_dimension(doubled, dim, "key", "left")
    second_join = join_dimension(first_join, dim.toDF("key", "other"), "key", "left")
    assert max_partition_fraction(second_join) < 0.2
    assert n_computed.value == 6000


def test_small_dimension_is_broadcast_without_salting(fact, dim):
    plan = get_physical_plan(join_dimension(fact, dim, "key"))
    assert "BroadcastHashJoin" in plan and "_salt" not in plan


def test_large_dimension_is_not_broadcast(as_if_large, fact, dim):
    assert "Broadcast" not in get_physical_plan(join_dimension(fact, dim, "key"))


def test_small_aggregate_of_large_table_is_broadcast_when_size_is_known(spark, fact):
    summary = spark.range(100_000).selectExpr("id % 20 AS key").distinct()
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "10000"}):
        assert "Broadcast" not in get_physical_plan(
            join_dimension(fact, summary, "key")
        )
        assert "Broadcast" in get_physical_plan(
            join_dimension(fact, with_known_size(summary, "s"), "key")
        )


def test_rejects_mismatched_join_key_types(fact, dim):
    with pytest.raises(TypeError, match="different types"):
        join_dimension(fact, dim.selectExpr("int(key) AS key"), "key")


def test_rejects_join_types_incompatible_with_salting(fact, dim):
    with pytest.raises(ValueError, match="full"):
        join_dimension(fact, dim, "key", "full")


def test_join_characters_matches_only_single_code_points(spark):
    characters = make_df(spark, [("𠀀", 1), ("東同", 2), ("", 3)], "text string, n int")
    joined = join_characters(characters.select("text"), characters, "text")
    assert dict(rows(joined)) == {"𠀀": 1, "東同": None, "": None}


def test_join_characters_skips_broadcast_above_size_limit(
    spark, as_if_large, monkeypatch
):
    characters = spark.range(65, 91).selectExpr(
        "char(id) AS text", "sha2(string(id), 512) AS tone"
    )
    assert "Broadcast" in get_physical_plan(
        join_characters(characters.select("text"), characters, "text")
    )
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 100)
    joined = join_characters(characters.select("text"), characters, "text")
    assert "Broadcast" not in get_physical_plan(joined) and rows(joined) == rows(
        characters
    )
