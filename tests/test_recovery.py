"""Tests that results are unchanged when lost shuffle output is recomputed."""

import pytest

from rimeforge.operators import graphs
from rimeforge.operators.joins import join_dimension
from rimeforge.operators.ordering import assign_ids, row_number, with_windows
from tests.support import rows

STEPS = {
    "salted join": lambda df: join_dimension(df, df.groupBy("key").count(), "key"),
    "numbering": lambda df: assign_ids(df, ["key", "id"], "no"),
    "windows": lambda df: with_windows(df, ["key"], ["id"], place=row_number()),
}


def simulate_shuffle_output_loss(spark):
    """Drop map outputs to mimic executor loss. Return a function that counts available outputs."""
    env = spark.sparkContext._jsc.sc().env()
    tracker = env.mapOutputTracker()
    shuffle_ids = sorted(
        map(int, tracker.shuffleStatuses().keys().mkString(",").split(","))
    )
    recent_statuses = [
        tracker.shuffleStatuses().get(shuffle_id) for shuffle_id in shuffle_ids[-10:]
    ]
    statuses = [status.get() for status in recent_statuses if status.isDefined()]
    for status in filter(lambda status: status.numAvailableMapOutputs(), statuses):
        status.removeMapOutput(0, env.blockManager().blockManagerId())
    tracker.incrementEpoch()
    return lambda: sum(status.numAvailableMapOutputs() for status in statuses)


@pytest.mark.parametrize("step", STEPS)
def test_recomputing_lost_shuffle_output_is_deterministic(spark, as_if_large, step):
    skewed_df = spark.range(9000).selectExpr(
        "id", "IF(id % 3 = 0, 17, id % 500) AS key"
    )
    result_df = STEPS[step](skewed_df.repartition(5, "id"))
    expected = rows(result_df)

    count_outputs = simulate_shuffle_output_loss(spark)
    n_outputs_after_loss = count_outputs()

    assert rows(result_df) == expected
    assert count_outputs() > n_outputs_after_loss


def with_shuffle_loss(spark, materialize_fn, recomputed_labels):
    """Wrap `materialize_fn` to first check that its input is unchanged by shuffle output loss."""

    def wrapper(df, label, *args):
        comparable_df = df.select(
            *(name for name, dtype in df.dtypes if not dtype.startswith("array"))
        )
        expected = rows(comparable_df)
        count_outputs = simulate_shuffle_output_loss(spark)
        n_outputs_after_loss = count_outputs()
        assert rows(comparable_df) == expected
        recomputed_labels.extend([label] * (count_outputs() > n_outputs_after_loss))
        return materialize_fn(df, label, *args)

    return wrapper


def test_connected_components_recovers_from_shuffle_loss_each_iteration(
    spark, as_if_large, monkeypatch
):
    recomputed_labels = []
    materialize_fn = with_shuffle_loss(
        spark, graphs.materialize_measured, recomputed_labels
    )
    monkeypatch.setattr(graphs, "materialize_measured", materialize_fn)
    edges_df = spark.range(12).selectExpr("id", "id + 1").repartition(3, "id")
    assert rows(graphs.label_components(edges_df)) == [(node, 0) for node in range(13)]
    assert len(recomputed_labels) > 1
