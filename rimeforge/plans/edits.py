"""Apply editors' corrections to syllables, handling late, duplicate and invalid edits.

An edit upserts or deletes a whole row. For each syllable, the valid edit with the latest
``edited_at`` wins, with ties broken by highest ``edit_id``, so arrival order never matters.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, struct, when

from rimeforge.functions.sounds import description
from rimeforge.operators.constraints import first_violation, in_domain, not_null
from rimeforge.operators.ordering import next_value, running_sum, with_windows
from rimeforge.plans.publishing import validate_and_publish
from rimeforge.plans.rules import SYLLABLE_RULES
from rimeforge.schemas import SPELLERS, SYLLABLE_VALUES, SYLLABLES
from rimeforge.sources.datasets import require_standard_columns
from rimeforge.sources.releases import Release
from rimeforge.sources.scratch import materialize
from rimeforge.sources.tables import range_partition_and_sort

_EDIT_RULES = (
    not_null("syllable_id"),
    not_null("edited_at"),
    not_null("edit_kind"),
    in_domain("edit_kind", ("upsert", "delete")),
)


def _with_rejection_reason(edits: DataFrame, screen_rows: bool) -> DataFrame:
    row_violation = when(
        (col("edit_kind") == "upsert") & screen_rows, first_violation(SYLLABLE_RULES)
    )
    return edits.withColumn(
        "reason", coalesce(first_violation(_EDIT_RULES), row_violation)
    )


def get_invalid_edits(edits: DataFrame, screen_rows: bool = True) -> DataFrame:
    """The edits that cannot be applied, with a ``reason`` such as ``rhyme:length``."""
    return _with_rejection_reason(edits, screen_rows).filter(col("reason").isNotNull())


def get_valid_edits(edits: DataFrame, screen_rows: bool = True) -> DataFrame:
    """Return valid edits, with the new values in the struct ``row`` (null for a delete)."""
    row = when(col("edit_kind") == "upsert", struct(*SYLLABLE_VALUES))
    return (
        _with_rejection_reason(edits, screen_rows)
        .filter(col("reason").isNull())
        .select("syllable_id", "edited_at", "edit_id", row.alias("row"))
    )


def apply_edits(
    release: Release, edits: DataFrame, screen_rows: bool = True
) -> Release:
    """Publish the next version of a release, with the edits applied to ``syllables``.

    The release stores each syllable's latest edit, including delete tombstones. Late-arriving older
    edits and replayed batches therefore have no effect.
    The table ``edited_syllables`` has the new rows with their ``last_edit_id``, and
    ``rejected_edits`` has all invalid edits so far, deduplicated, with the ``version_no`` that first
    rejected each. Multi-edition releases are rejected.

    If ``screen_rows`` is false, an upsert that violates a syllable rule is not quarantined. If it is
    the syllable's latest edit, the whole batch fails.
    """
    require_standard_columns(release, "syllables")
    candidates = get_valid_edits(edits, screen_rows).withColumn("applied", lit(False))
    if "deciding_edits" in release:
        applied_edits = release.table("deciding_edits").withColumn("applied", lit(True))
        candidates = candidates.unionByName(applied_edits)
    draft = release.revise()
    rejected = get_invalid_edits(edits, screen_rows).withColumn(
        "version_no", lit(draft.version)
    )
    if "rejected_edits" in release:
        rejected = rejected.unionByName(
            release.table("rejected_edits"), allowMissingColumns=True
        )
    rejected = rejected.groupBy(*edits.columns, "reason").agg(
        expr("min(version_no) version_no")
    )
    draft.write(deciding_edits=_get_latest_edits(candidates), rejected_edits=rejected)
    edited = _apply_latest_edits(
        draft.table("syllables"), draft.table("deciding_edits")
    )
    draft.write(edited_syllables=range_partition_and_sort(edited, "syllable_id"))
    draft.project("syllables", "edited_syllables", SYLLABLES)
    return validate_and_publish(draft, "syllables")


def get_syllables_as_of(
    syllables: DataFrame, edits: DataFrame, as_of: datetime
) -> DataFrame:
    """Return a snapshot with the edits made at or before ``as_of``, a naive UTC datetime."""
    edits_as_of = edits.filter(
        col("edited_at") <= lit(as_of.isoformat()).cast("timestamp_ntz")
    )
    return _apply_latest_edits(
        syllables,
        _get_latest_edits(
            get_valid_edits(edits_as_of).withColumn("applied", lit(False))
        ),
    )


def _get_latest_edits(candidates: DataFrame) -> DataFrame:
    """Return the latest edit per syllable, marked ``applied`` if any duplicate of it is."""
    return (
        candidates.groupBy("syllable_id")
        .agg(F.max(struct("edited_at", "edit_id", "applied", "row")).alias("edit"))
        .select("syllable_id", "edit.*")
    )


def _apply_latest_edits(syllables: DataFrame, latest_edits: DataFrame) -> DataFrame:
    return (
        syllables.select("syllable_id", struct(*SYLLABLE_VALUES).alias("stored"))
        .join(latest_edits, "syllable_id", "full")
        .withColumn("row", when(~col("applied"), col("row")).otherwise(col("stored")))
        .filter(col("row").isNotNull())
        .select("syllable_id", "row.*", col("edit_id").alias("last_edit_id"))
    )


def build_syllable_history(syllables: DataFrame, edits: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with every syllable version and its validity period.

    The stored row is version 0, with a null ``valid_from``. The last version has a null ``valid_to``.
    """
    base_rows = syllables.select("syllable_id", struct(*SYLLABLE_VALUES).alias("row"))
    valid_edits = materialize(get_valid_edits(edits).distinct(), "edits")
    versions = valid_edits.unionByName(base_rows, allowMissingColumns=True).select(
        "syllable_id",
        "edit_id",
        col("edited_at").alias("valid_from"),
        col("row").isNull().alias("deleted"),
        description(col("row")).alias("description"),
        *(f"row.{name}" for name in SPELLERS),
    )
    return with_windows(
        versions,
        partition_by=["syllable_id"],
        order_by=["valid_from", "edit_id"],
        version_no=running_sum(col("edit_id").isNotNull().cast("int")),
        valid_to=next_value(col("valid_from")),
    ).select(
        "syllable_id",
        "version_no",
        "edit_id",
        "valid_from",
        "valid_to",
        "deleted",
        "description",
        *SPELLERS,
    )
