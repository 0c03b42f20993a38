"""Evaluate web captures against the blocklists and allowlists in effect at fetch time.

Each list is a change log with ``list_name``, ``pattern``, ``action`` and ``dated_at`` columns.

- A pattern is a domain with an optional path prefix: ``example.com`` or ``example.com/forum``.
  Domains also match their subdomains, and paths match on whole segments. A pattern with a query,
  such as ``example.com/watch?v=1``, requires that exact path and at least those parameters.
- The action is ``block``, ``allow`` or ``remove``. It applies from the entry's date until the next
  entry for the same list and pattern.

An as-of join avoids pairing each capture with a pattern's full history. Captures and intervals are
sorted into one timeline per list and pattern, and each capture takes the latest preceding interval.
Timelines are evenly range-partitioned, so even a host with a third of all captures causes no skew.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_position,
    array_remove,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    explode_outer,
    least,
    lit,
    max_by,
    min_by,
    regexp_extract,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from rimeforge.llm.urls import add_canonical
from rimeforge.operators.joins import join_dimension
from rimeforge.operators.ordering import previous_non_null, next_value, with_windows
from rimeforge.sources.scratch import materialize, materialize_measured

# In ascending precedence, to break ties between entries with the same list, pattern and date.
ACTIONS = ("remove", "allow", "block")

_ADDRESS_PATTERN = r"^([^/?]*)([^?]*)\??(.*)"
_URL_PART_COLUMNS = ("labels", "segments", "parameters")
_RULE_KEY = ["pattern", "list_name"]
_CAPTURE_KEY = ["url", "fetched_at"]
_DECISION_COLUMNS = ["list_name", "pattern", "action", "valid_from", "valid_until"]


def build_validity_intervals(entries: DataFrame) -> DataFrame:
    """Build the half-open interval ``[valid_from, valid_until)`` for each block and allow entry.

    Patterns are canonicalized, and ``valid_until`` is null for entries that are still active.
    Entries with a null field, an unknown action or no host are dropped. Entries are deduplicated;
    on equal dates, block takes precedence over allow, and both over remove.
    """
    precedence = array_position(lit(list(ACTIONS)), col("action"))
    changes = (
        entries.select(*_RULE_KEY, "action", "dated_at")
        .dropna()
        .filter(precedence > 0)
        .transform(add_canonical, "pattern", "pattern")
        .groupBy(*_RULE_KEY, col("dated_at").alias("valid_from"))
        .agg(max_by("action", precedence).alias("action"))
    )
    intervals = with_windows(
        materialize(changes, "list-changes").filter(col("pattern").rlike("^[^/?]")),
        _RULE_KEY,
        ["valid_from"],
        valid_until=next_value(col("valid_from")),
    )
    return intervals.filter(col("action") != "remove").select(*_DECISION_COLUMNS)


def flag_blocked_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Add ``blocked`` and ``decided_by`` columns based on each row's ``url`` and ``fetched_at``.

    The ``decided_by`` struct is a row from ``build_validity_intervals``, or null if no rule matched
    at fetch time. Multiple matches are ranked by longest domain, then longest path, then most
    parameters, then block over allow, then the list name that sorts last.

    Captures and patterns are compared in canonical form (see ``urls``). A capture with a null URL,
    a null timestamp or no host matches nothing and is not blocked. Duplicate rows get the same
    result, and empty input returns an empty DataFrame. The number of prefix lookups per URL is
    bounded by the deepest pattern, regardless of URL length.
    """
    depth_agg = struct(
        *(F.max(size(part)) for part in _split_address(col("pattern"))[:2])
    )
    intervals, max_depths = materialize_measured(
        build_validity_intervals(entries), "intervals", depth_agg
    )
    candidates = _match_candidate_rules(
        captures, intervals, *(depth or 0 for depth in max_depths)
    )

    sizes = map(size, _split_address(col("pattern")))
    priority = struct(*sizes, col("action") == "block", "list_name")
    decisions = (
        _join_as_of(candidates, intervals)
        .groupBy(*_CAPTURE_KEY)
        .agg(max_by(struct(*_DECISION_COLUMNS), priority).alias("decided_by"))
    )
    packed = captures.select(*_CAPTURE_KEY, struct("*").alias("row"))
    joined = join_dimension(
        packed, materialize(decisions, "decisions"), _CAPTURE_KEY, "left"
    )
    row = (
        col("row")
        .withField("blocked", col("decided_by.action").eqNullSafe("block"))
        .withField("decided_by", col("decided_by"))
    )
    return joined.select(row.alias("row")).select("row.*")


def _match_candidate_rules(
    captures: DataFrame, intervals: DataFrame, max_labels: int, max_segments: int
) -> DataFrame:
    """Pair each distinct capture with every matching list and pattern, ignoring validity dates."""
    labels, segments, parameters = map(col, _URL_PART_COLUMNS)
    domains = transform(
        sequence(lit(1), least(size(labels), lit(max(max_labels, 1)))),
        lambda n: F.slice(labels, -n, n),
    )
    path_keys = transform(
        sequence(lit(0), least(size(segments), lit(max_segments))),
        lambda n: _build_join_key(col("domain"), F.slice(segments, 1, n), lit(None)),
    )
    query_keys = transform(
        parameters,
        lambda parameter: _build_join_key(col("domain"), segments, parameter),
    )
    addresses = add_canonical(
        captures.select(*_CAPTURE_KEY).dropna().distinct(), "url", "address"
    )
    keyed_captures = (
        materialize(addresses, "addresses")
        .withColumns(dict(zip(_URL_PART_COLUMNS, _split_address(col("address")))))
        .withColumn("domain", explode(domains))
        .select(
            *_CAPTURE_KEY,
            "parameters",
            explode(concat(path_keys, query_keys)).alias("handle")
        )
    )
    missing_params = array_except(_split_address(col("pattern"))[2], parameters)
    candidates = join_dimension(
        keyed_captures, _index_rules(intervals), "handle"
    ).filter(size(missing_params) == 0)
    return materialize(candidates.select(*_CAPTURE_KEY, *_RULE_KEY), "probes")


def _index_rules(intervals: DataFrame) -> DataFrame:
    """Return each distinct list and pattern with its join key, ``handle``.

    A pattern with a query is keyed on the parameter shared by the fewest other patterns, so a
    million listed videos under one path do not create a hot key.
    """
    labels, segments, parameters = _split_address(col("pattern"))
    rules = (
        intervals.select(*_RULE_KEY)
        .distinct()
        .withColumn("parameter", explode_outer(parameters))
    )
    rules = rules.select(
        *_RULE_KEY, _build_join_key(labels, segments, col("parameter")).alias("handle")
    )
    rules = materialize(rules, "rules")
    has_multiple_params = size(parameters) > 1
    candidate_keys = rules.filter(has_multiple_params)
    rarest_keys = (
        join_dimension(
            candidate_keys, candidate_keys.groupBy("handle").count(), "handle"
        )
        .groupBy(*_RULE_KEY)
        .agg(min_by("handle", struct("count", "handle")).alias("handle"))
    )
    return materialize(rules.filter(~has_multiple_params).union(rarest_keys), "rules")


def _join_as_of(candidates: DataFrame, intervals: DataFrame) -> DataFrame:
    """Join each candidate to its rule's interval at fetch time, dropping unmatched candidates."""
    interval = struct("action", "valid_from", "valid_until").alias("interval")
    timeline = intervals.select(
        *_RULE_KEY, col("valid_from").alias("at"), interval
    ).unionByName(
        candidates.withColumn("at", col("fetched_at")), allowMissingColumns=True
    )
    # Interval rows have a null url, so they sort before captures with the same timestamp.
    timeline = timeline.withColumn(
        "turn", when(col("url").isNotNull(), xxhash64("url"))
    )
    forward_filled = with_windows(
        timeline, _RULE_KEY, ["at", "turn"], last=previous_non_null(col("interval"))
    )
    is_expired = coalesce(col("last.valid_until") <= col("at"), lit(False))
    matched = forward_filled.dropna(subset=["url", "last"]).filter(~is_expired)
    return matched.select(*_CAPTURE_KEY, *_RULE_KEY, "last.*")


def _split_address(address: Column) -> tuple[Column, Column, Column]:
    """Split a canonical URL into host labels, path segments and query parameters."""
    host, path, query = (
        regexp_extract(address, _ADDRESS_PATTERN, group) for group in (1, 2, 3)
    )
    segments = split(path, "/")
    parameters = split(query, "&")
    return split(host, r"\."), array_remove(segments, ""), array_remove(parameters, "")


def _build_join_key(labels: Column, segments: Column, parameter: Column) -> Column:
    return concat_ws("?", concat_ws("/", array_join(labels, "."), segments), parameter)
