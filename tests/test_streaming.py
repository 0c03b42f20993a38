"""Tests for how the streaming jobs handle restarts, crashes, late data and duplicates."""

from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from rimeforge.schemas import TABLES
from rimeforge.settings import configured
from rimeforge.sources.releases import Draft, begin_release, open_release
from rimeforge.streaming import edits, lines, lookups
from rimeforge.streaming.runner import read_stream
from tests import golden
from tests.support import make_arrow_table, delete, rows, make_upsert_row


class Inbox:
    """A source directory with one file per micro-batch, and the streaming job that reads it."""

    def __init__(self, spark, base_dir, table, start_query):
        self.folder = base_dir / "inbox"
        self.folder.mkdir()
        self.schema = TABLES[table]
        self.start = lambda: start_query(
            read_stream(spark, str(self.folder), self.schema, 1)
        )

    def deliver(self, *batches):
        """Write the batches, start the query from its checkpoint and wait for it to finish."""
        for batch in batches:
            file_name = f"{len(list(self.folder.iterdir()))}.parquet"
            pq.write_table(
                make_arrow_table(batch, self.schema), self.folder / file_name
            )
        query = self.start()
        query.awaitTermination()
        return query.lastProgress


def make_lookup_row(lookup_id, day, term):
    return (lookup_id, datetime(2024, 1, day, 9, lookup_id), "headword", term)


def delete_last_commit(target):
    """Simulate a crash between the sink write and checkpoint commit, so the batch is replayed."""
    commits_dir = Path(target, "_checkpoint", "commits")
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for file_name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / file_name).unlink(missing_ok=True)


@pytest.fixture(autouse=True)
def few_state_partitions(spark):
    with configured(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


def test_each_syllable_line_is_routed_exactly_once(spark, tmp_path, target):
    def start_query(stream):
        return lines.route_syllable_lines(stream, target)

    inbox = Inbox(spark, tmp_path, "syllable_lines", start_query)
    texts = ["header", *golden.SYLLABLE_LINES, "1,端,,五,,東,平,"]
    input_rows = [("f", line_no, text) for line_no, text in enumerate(texts, 1)]
    inbox.deliver(input_rows[8:], input_rows[:3])
    delete_last_commit(target)
    inbox.deliver(input_rows[3:8])

    accepted_df = lines.read_routed(spark, target, lines.ACCEPTED)
    assert rows(accepted_df, *golden.SYLLABLE_COLUMNS) == golden.SYLLABLES_FULL
    quarantined_df = lines.read_routed(spark, target, lines.QUARANTINE)
    assert rows(quarantined_df, "line_no", "reason", "line_text") == [
        (12, "field", texts[-1])
    ]


def test_routes_valid_orphan_and_malformed_headword_lines_separately(
    spark, release, tmp_path, target
):
    def start_query(stream):
        return lines.route_headword_lines(stream, release.table("syllables"), target)

    inbox = Inbox(spark, tmp_path, "headword_lines", start_query)
    inbox.deliver([("f", 1, "1,東,east"), ("f", 2, "1,東,east"), ("f", 3, "99,孤,")])
    delete_last_commit(target)
    inbox.deliver([("f", 4, "1,東,east"), ("f", 5, "1,東")])

    def collect_route(route):
        return rows(
            lines.read_routed(spark, target, route), "line_no", "description", "reason"
        )

    assert collect_route(lines.ACCEPTED) == [
        (2, "端一東平", None),
        (4, "端一東平", None),
    ]
    assert collect_route(lines.ORPHANS) == [(3, None, None)]
    assert collect_route(lines.QUARANTINE) == [(5, None, "field_count")]


@pytest.mark.parametrize("foreseen", [True, False])
def test_skewed_syllable_key_is_written_by_multiple_tasks(
    spark, as_if_large, release, tmp_path, target, foreseen
):
    input_dir = str(tmp_path / "inbox")
    text_expr = "concat(IF(id % 2 = 0, 1, id), ',東,', id) AS line_text"
    ids_df = spark.range(2, 8000, numPartitions=8)
    ids_df.selectExpr("'f' AS file_name", "id AS line_no", text_expr).write.parquet(
        input_dir
    )
    sample_df = spark.read.parquet(input_dir) if foreseen else None
    conf = {"spark.sql.shuffle.partitions": "8"}
    if not foreseen:
        conf["spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes"] = "1k"
        conf["spark.sql.adaptive.advisoryPartitionSizeInBytes"] = "1k"
    with configured(spark, conf):
        stream = read_stream(spark, input_dir, TABLES["headword_lines"])
        query = lines.route_headword_lines(
            stream, release.table("syllables"), target, None, sample_df
        )
        query.awaitTermination()

    assert (
        lines.read_routed(spark, target, lines.ACCEPTED, lines.ORPHANS).count() == 7998
    )
    files = Path(target).glob("lines/route=accepted/*.parquet")
    assert max(pq.read_metadata(file).num_rows for file in files) <= 2000


def test_edit_state_handles_late_data_duplicates_and_crashes(
    spark, tmp_path, target, monkeypatch
):
    def start_query(stream):
        return edits.track_latest_edits(stream, target)

    inbox = Inbox(spark, tmp_path, "syllable_edits", start_query)
    first_batch = [
        delete(1, day=30, key=1),
        make_upsert_row(2, 30, 2, "上"),
        make_upsert_row(3, 30, 2, None),
    ]
    inbox.deliver(first_batch)
    delete_last_commit(target)
    with monkeypatch.context() as patch:
        patch.setattr(Draft, "publish", lambda _: 1 / 0)
        with pytest.raises(StreamingQueryException):
            inbox.deliver([make_upsert_row(4, day=1, key=1, tone="去"), *first_batch])
    assert rows(edits.current_states(spark, target), "n_edits") == [(1,), (1,)]
    inbox.deliver([make_upsert_row(5, day=30, key=2, tone="入"), *first_batch])

    assert rows(edits.current_states(spark, target)) == [
        (1, 1, datetime(2024, 1, 30), True, None, 2),
        (2, 5, datetime(2024, 1, 30), False, "端一東入", 2),
    ]
    release = open_release(spark, target)
    assert release.table("states").count() == 2
    assert rows(release.table("rejected_edits"), "edit_id", "reason") == [
        (3, "tone:not_null")
    ]


def test_every_version_has_one_current_row_per_syllable(spark, tmp_path, target):
    inbox = Inbox(
        spark, tmp_path, "syllable_edits", lambda s: edits.track_latest_edits(s, target)
    )
    unchanged_row = (8, 2, datetime(2024, 1, 1), False, "端一東去", 1)
    for batch, state in (
        (
            [make_upsert_row(1, 1, 7, "上"), make_upsert_row(2, 1, 8, "去")],
            (1, datetime(2024, 1, 1), False, "端一東上", 1),
        ),
        ([delete(3, day=5, key=7)], (3, datetime(2024, 1, 5), True, None, 2)),
        ([delete(4, day=9, key=None)], (3, datetime(2024, 1, 5), True, None, 2)),
    ):
        inbox.deliver(batch)
        assert rows(open_release(spark, target).table("states")) == [
            (7, *state),
            unchanged_row,
        ]
    v1_paths, v2_paths = (
        set(open_release(spark, target, version).paths("states")) for version in (1, 2)
    )
    assert len(v1_paths & v2_paths) == 1


def test_uses_rocksdb_state_store_without_changing_session_conf(
    spark, tmp_path, target
):
    inbox = Inbox(
        spark, tmp_path, "syllable_edits", lambda s: edits.track_latest_edits(s, target)
    )
    (state_operator,) = inbox.deliver([delete(1, day=1, key=1)]).stateOperators
    assert "rocksdbPutCount" in state_operator.customMetrics
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_rejects_target_ahead_of_checkpoint(spark, tmp_path, target):
    draft = begin_release(spark, target)
    draft.notes["last_batch"] = 7
    draft.publish()
    inbox = Inbox(
        spark, tmp_path, "syllable_edits", lambda s: edits.track_latest_edits(s, target)
    )
    with pytest.raises(StreamingQueryException, match="ahead of its checkpoint"):
        inbox.deliver([delete(1, day=1, key=1)])


def test_hourly_counts_include_late_lookups_and_exclude_duplicates(
    spark, release, tmp_path, target
):
    known_terms = lookups.known_terms(release.table("headwords"))

    def start_query(stream):
        return lookups.track_lookup_hits(stream, known_terms, target, merge_after=2)

    inbox = Inbox(spark, tmp_path, "lookups", start_query)
    first_batch = [
        make_lookup_row(1, 31, "東"),
        make_lookup_row(2, 31, "無"),
        make_lookup_row(3, 31, None),
    ]
    inbox.deliver(first_batch)
    assert rows(lookups.hourly_hits(spark, target)) == [
        (datetime(2024, 1, 31, 9), 3, 1, 1)
    ]
    delete_last_commit(target)
    inbox.deliver(
        [*first_batch, make_lookup_row(4, 31, "無"), make_lookup_row(5, 31, "孤")],
        [make_lookup_row(6, 1, "無")],
    )
    inbox.deliver([make_lookup_row(7, 31, "無")])

    assert rows(lookups.hourly_hits(spark, target)) == [
        (datetime(2024, 1, 1, 9), 1, 0, 1),
        (datetime(2024, 1, 31, 9), 6, 2, 1),
    ]


def test_late_lookup_reads_only_affected_date_partitions(
    spark, release, tmp_path, target
):
    known_terms = lookups.known_terms(release.table("headwords"))
    inbox = Inbox(
        spark,
        tmp_path,
        "lookups",
        lambda s: lookups.track_lookup_hits(s, known_terms, target),
    )
    inbox.deliver(
        [
            make_lookup_row(1, 1, "無"),
            make_lookup_row(2, 15, "無"),
            make_lookup_row(3, 31, "無"),
        ]
    )
    _, unaffected_file, _ = sorted(
        Path(target).glob("tables/missed_terms-*/part=*/*.parquet")
    )
    unaffected_file.write_text("corrupted on purpose, so that reading it would fail")
    inbox.deliver([make_lookup_row(4, 1, "無"), make_lookup_row(5, 31, "有")])
    counts = rows(
        lookups.hourly_hits(spark, target), "hour_start", "n_lookups", "n_missed_terms"
    )
    assert [row[1:] for row in counts] == [(2, 1), (1, 1), (2, 2)]
