"""Maintain the current state of each edited syllable from a stream of edits.

Edits may arrive arbitrarily late, so there is no watermark. The streaming state is the set of edit
IDs seen so far, which avoids skew no matter how many edits a single syllable receives.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, pmod, struct, xxhash64
from pyspark.sql.streaming import StreamingQuery

from rimeforge.functions.sounds import description
from rimeforge.plans.edits import get_invalid_edits, get_valid_edits
from rimeforge.sources.releases import Draft, open_release
from rimeforge.streaming.runner import publish_batches

_N_BUCKETS_KEY = "state_buckets"


def track_latest_edits(
    edits: DataFrame,
    target: str,
    trigger_interval: str | None = None,
    n_buckets: int = 16,
) -> StreamingQuery:
    """Start a query that maintains ``states`` and ``rejected_edits`` in the release at ``target``.

    In every version, ``states`` has one row per syllable (see ``current_states``). It is
    hash-partitioned by key, and each micro-batch rewrites only the affected buckets. A restarted
    job keeps the ``n_buckets`` the target was created with.
    """

    def upsert_batch(draft: Draft, batch_df: DataFrame) -> None:
        n_partitions = draft.notes.setdefault(_N_BUCKETS_KEY, n_buckets)
        bucket = pmod(xxhash64("syllable_id"), lit(n_partitions))
        states = get_valid_edits(batch_df).select(
            "syllable_id",
            "edit_id",
            "edited_at",
            col("row").isNull().alias("deleted"),
            description(col("row")).alias("description"),
            lit(1).alias("n_edits"),
        )
        affected_buckets = set(states.agg(collect_set(bucket)).first()[0])
        if "states" in draft:
            states = states.unionByName(draft.table("states", affected_buckets))
        draft.write_parts(
            "states", _merge_states(states), bucket, replacing=affected_buckets
        )
        draft.append(rejected_edits=get_invalid_edits(batch_df).hint("rebalance"))

    return publish_batches(
        edits.dropDuplicates(["edit_id"]), target, upsert_batch, trigger_interval
    )


def _merge_states(states: DataFrame) -> DataFrame:
    """Return the latest state and total edit count for each syllable.

    The merge is order-independent, so late-arriving edits produce the same result.
    """
    latest = F.max(struct("edited_at", "edit_id", "deleted", "description"))
    return (
        states.groupBy("syllable_id")
        .agg(latest.alias("latest"), F.sum("n_edits").alias("n_edits"))
        .select("syllable_id", "latest.*", "n_edits")
        .select(*states.columns)
    )


def current_states(spark: SparkSession, target: str) -> DataFrame:
    """Return each edited syllable with its latest edit, resulting state and ``n_edits``."""
    return open_release(spark, target).table("states")
