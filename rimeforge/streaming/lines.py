"""Streaming validation and enrichment of incoming lines.

Each job routes every line to one of several tables, stored as ``route`` partitions of a single
file sink. The sink's metadata log commits all routes of a batch atomically and exactly once, and
the source is read only once. These jobs are stateless.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, make_valid_utf8, when
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from rimeforge.functions.sounds import description
from rimeforge.operators.joins import join_dimension
from rimeforge.plans.lines import screen_headword_delivery, parse_syllable_lines
from rimeforge.plans.views import with_derived_columns
from rimeforge.schemas import FILE_ORDER, HEADWORD_FIELDS, SYLLABLES_FULL_COLUMNS
from rimeforge.sources.delimited import drop_header_lines
from rimeforge.sources.folders import Folder
from rimeforge.streaming.runner import start

ACCEPTED = "accepted"
ORPHANS = "orphans"
QUARANTINE = "quarantine"

_SCHEMA_FILE = "_schema.json"


def route_syllable_lines(
    lines: DataFrame, target: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Route valid lines to ``accepted``, parsed and enriched, and invalid lines to ``quarantine``.

    Each line is validated independently, so duplicate keys are not detected.
    """
    enriched = with_derived_columns(parse_syllable_lines(drop_header_lines(lines)))
    return _route(
        enriched, lit(ACCEPTED), SYLLABLES_FULL_COLUMNS, target, trigger_interval
    )


def route_headword_lines(
    lines: DataFrame,
    syllables: DataFrame,
    target: str,
    trigger_interval: str | None = None,
    typical: DataFrame | None = None,
) -> StreamingQuery:
    """Route entries to ``accepted`` with their description, or to ``orphans`` or ``quarantine``.

    ``typical`` is a representative sample of the input, such as the lines received so far. Join
    keys that are skewed in the sample are salted; other skew is left to adaptive query execution.
    """
    enriched = join_dimension(
        screen_headword_delivery(lines),
        syllables.select("syllable_id", description().alias("description")),
        "syllable_id",
        "left",
        spread_by=FILE_ORDER,
        sample_from=None if typical is None else screen_headword_delivery(typical),
    )
    route = when(col("description").isNull(), ORPHANS).otherwise(ACCEPTED)
    return _route(
        enriched, route, (*HEADWORD_FIELDS, "description"), target, trigger_interval
    )


def _route(
    validated: DataFrame,
    route: Column,
    columns: tuple[str, ...],
    target: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Write ``columns`` of valid lines to ``route``; quarantine the rest with reason and text."""
    is_valid = col("reason").isNull()
    routed = validated.select(
        *FILE_ORDER,
        *(when(is_valid, col(name)).alias(name) for name in columns),
        "reason",
        when(~is_valid, make_valid_utf8("line_text")).alias("line_text"),
        when(is_valid, route).otherwise(QUARANTINE).alias("route"),
    )
    folder = Folder(routed.sparkSession, target)
    if not folder.exists(_SCHEMA_FILE):
        folder.create_json(_SCHEMA_FILE, routed.schema.jsonValue())
    writer = routed.writeStream.format("parquet").partitionBy("route")
    return start(writer.option("path", folder.path("lines")), target, trigger_interval)


def read_routed(spark: SparkSession, target: str, *routes: str) -> DataFrame:
    """Read the committed rows for the given routes, scanning only their partitions."""
    folder = Folder(spark, target)
    schema = StructType.fromJson(folder.read_json(_SCHEMA_FILE))
    routed = spark.read.schema(schema).parquet(folder.path("lines"))
    return routed.filter(col("route").isin(*routes))
