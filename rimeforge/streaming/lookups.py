"""Hourly hit and miss counts for headword lookups.

Late events are never dropped, so there is no watermark. The streaming state is the set of lookup
ids seen so far, which stays evenly partitioned even when the search terms are skewed.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    lit,
    make_dt_interval,
    to_date,
    unix_date,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from rimeforge.sources.releases import Draft, open_release
from rimeforge.sources.scratch import materialize
from rimeforge.streaming.runner import publish_batches

_COUNT_COLUMNS = ("n_lookups", "n_hits", "n_missed_terms")
_HOUR_AND_TERM = ["hour_start", "term"]


def known_terms(headwords: DataFrame) -> DataFrame:
    """Materialize the distinct headwords as ``term`` so that batches do not rescan the entries."""
    return materialize(
        headwords.select(col("headword").alias("term")).distinct(), "known-terms"
    )


def track_lookup_hits(
    lookups: DataFrame,
    dictionary_terms: DataFrame,
    target: str,
    trigger_interval: str | None = None,
    merge_after: int = 32,
) -> StreamingQuery:
    """Incrementally update ``hourly_hits`` and ``missed_terms`` in the release at ``target``.

    ``missed_terms`` is partitioned by day and sorted by hour, and each batch reads only the hours
    it contains. A day partition is compacted into one folder once it has ``merge_after`` folders.
    """
    asked_at = col("asked_at")
    # Avoid date_trunc, which converts through the session time zone and is affected by DST.
    hour = to_date(asked_at).cast("timestamp_ntz") + make_dt_interval(
        hours=F.hour(asked_at)
    )
    headword_lookups = (
        lookups.filter((col("lookup_kind") == "headword") & asked_at.isNotNull())
        .select("lookup_id", hour.alias("hour_start"), "term")
        .dropDuplicates(["lookup_id"])
    )

    def update_draft(draft: Draft, batch: DataFrame) -> None:
        # Aggregate before joining so that a frequent term contributes only one row per hour.
        term_counts = batch.groupBy(*_HOUR_AND_TERM).agg(count("*").alias("n_lookups"))
        day = unix_date(to_date("hour_start"))
        with _cached(term_counts):
            hours, days = term_counts.agg(
                collect_set("hour_start"), collect_set(day)
            ).first()
            previous_misses = _read_previous_misses(draft, hours, days)
            with _cached(
                _flag_terms(term_counts, dictionary_terms, previous_misses)
            ) as terms:
                missed_terms = terms.filter("newly_missed").select(*_HOUR_AND_TERM)
                n_folders = draft.folders_by_part("missed_terms")
                if days_to_compact := [d for d in days if n_folders[d] >= merge_after]:
                    missed_terms = missed_terms.unionByName(
                        draft.table("missed_terms", days_to_compact)
                    )
                draft.write_parts(
                    "missed_terms", missed_terms, day, replacing=days_to_compact
                )
                draft.write(hourly_hits=_hourly_totals(draft, terms))

    return publish_batches(headword_lookups, target, update_draft, trigger_interval)


@contextmanager
def _cached(df: DataFrame) -> Iterator[DataFrame]:
    try:
        yield df.persist()
    finally:
        df.unpersist()


def _read_previous_misses(
    draft: Draft, hours: list[datetime], days: list[int]
) -> DataFrame | None:
    """Read the missed terms that previous batches recorded for the given hours."""
    if "missed_terms" not in draft or not hours:
        return None
    hour_literals = ", ".join(f"TIMESTAMP_NTZ '{hour.isoformat()}'" for hour in hours)
    return draft.table("missed_terms", set(days)).filter(
        f"hour_start IN ({hour_literals})"
    )


def _flag_terms(
    terms: DataFrame, dictionary_terms: DataFrame, previous_misses: DataFrame | None
) -> DataFrame:
    """Add ``hit`` and ``newly_missed`` flags to each (hour, term) row of a batch.

    The dictionary is first semi-joined to the batch's terms. Spark knows the size of the cached
    ``terms`` and broadcasts it when small, so ``dictionary_terms`` is scanned but not shuffled.
    """
    hits = dictionary_terms.join(terms.select("term"), "term", "left_semi")
    terms = terms.join(hits.withColumn("hit", lit(True)), "term", "left")
    newly_missed = col("term").isNotNull() & col("hit").isNull()
    if previous_misses is not None:
        terms = terms.join(
            previous_misses.withColumn("seen", lit(True)), _HOUR_AND_TERM, "left"
        )
        newly_missed &= col("seen").isNull()
    return terms.withColumn("newly_missed", newly_missed)


def _hourly_totals(draft: Draft, terms: DataFrame) -> DataFrame:
    counts = terms.select(
        "hour_start",
        "n_lookups",
        when(col("hit"), col("n_lookups")).otherwise(0).alias("n_hits"),
        col("newly_missed").cast("bigint").alias("n_missed_terms"),
    )
    if "hourly_hits" in draft:
        counts = counts.unionByName(draft.table("hourly_hits"))
    return counts.groupBy("hour_start").agg(
        *(F.sum(name).alias(name) for name in _COUNT_COLUMNS)
    )


def hourly_hits(spark: SparkSession, target: str) -> DataFrame:
    """Return the number of lookups, hits and distinct missed terms per clock hour."""
    return open_release(spark, target).table("hourly_hits")
