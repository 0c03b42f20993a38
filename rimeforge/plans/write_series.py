"""Apply a sequence of writes to a release, recording any that are rejected."""

from collections import defaultdict
from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_distinct, inline

from rimeforge.errors import WriteRejectedError
from rimeforge.functions.constants import collection_literal
from rimeforge.plans.views import get_release_relations
from rimeforge.sources.releases import Release, open_release

Write = Callable[[Release], Release]

_ATTEMPTS_SCHEMA = "array<struct<attempt_no: int, refusal: string, version_no: int>>"


def attempt_writes(release: Release, writes: Iterable[Write]) -> DataFrame:
    """Attempt each write on the latest accepted version and summarize the release after each.

    Attempt 0 is the input release. A rejected write records its reason in ``refusal`` and does not
    stop later writes. ``version_no`` counts accepted attempts, including no-ops. Each published
    version is summarized only once, even if it stays current across several attempts.
    """
    spark = release.spark
    root = release.root
    n_accepted = 1
    attempts_by_version = defaultdict(
        list, {release.version: [{"attempt_no": 0, "version_no": n_accepted}]}
    )
    for attempt_no, write in enumerate(writes, 1):
        attempt = {"attempt_no": attempt_no}
        try:
            write(release)
            n_accepted += 1
        except WriteRejectedError as error:
            attempt["refusal"] = error.ground
        release = open_release(spark, root)
        attempts_by_version[release.version].append(
            attempt | {"version_no": n_accepted}
        )
    reports = (
        _summarize_release(open_release(spark, root, version)).select(
            inline(collection_literal(attempts, _ATTEMPTS_SCHEMA)), "*"
        )
        for version, attempts in attempts_by_version.items()
    )
    return reduce(DataFrame.union, reports)


def _summarize_release(release: Release) -> DataFrame:
    """Count base table rows, entry view rows and the view's distinct descriptions, in one row."""
    relations = get_release_relations(release)
    return (
        relations["syllables"]
        .select("syllable_id")
        .unionByName(
            relations["headwords"].select("headword_id"), allowMissingColumns=True
        )
        .unionByName(
            relations["headwords_full"].select("description"), allowMissingColumns=True
        )
        .agg(
            count("syllable_id").alias("n_syllables"),
            count("headword_id").alias("n_entries"),
            count("description").alias("n_full"),
            count_distinct("description").alias("n_descriptions"),
        )
    )
