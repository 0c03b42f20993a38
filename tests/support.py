"""Helpers for building small inputs and comparing results."""

import sys
import uuid
from collections import Counter
from datetime import datetime
from pathlib import Path
from typing import NamedTuple

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql.functions import concat, lit, raise_error, spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rimeforge.schemas import LINES, TABLES

LARGE_DATA_CONFIG = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

_DUCKDB_TYPES = {
    "BIGINT": "bigint",
    "INTEGER": "int",
    "VARCHAR": "string",
    "BOOLEAN": "boolean",
    "DOUBLE": "double",
    "TIMESTAMP": "timestamp_ntz",
}


def make_arrow_table(data, schema):
    records = [dict(zip(schema.names, row, strict=True)) for row in data]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_df(spark, data, schema):
    """Build a small DataFrame via Arrow to avoid starting Python workers for each job."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(make_arrow_table(data, schema), schema)


def table(spark, name, data):
    """Build a small DataFrame with the declared schema of the named table."""
    return make_df(spark, data, TABLES[name])


def delivery(spark, files):
    """Build a DataFrame of raw input lines from a mapping of file names to data lines."""
    data = [
        (file_name, line_no, text)
        for file_name, lines in files.items()
        for line_no, text in enumerate(["header", *lines], 1)
    ]
    return make_df(spark, data[::-1], LINES)


def make_upsert_row(edit_id, day, key, tone, rhyme="東"):
    """Build a ``syllable_edits`` upsert row dated to the given day of January 2024."""
    row = ("端", None, 1, None, rhyme, tone, None, None)
    return (edit_id, datetime(2024, 1, day), "upsert", key, *row)


def delete(edit_id, day, key):
    return (edit_id, datetime(2024, 1, day), "delete", key, *[None] * 8)


def sort_rows(records):
    """Sort rows with nulls first."""
    return sorted(
        records, key=lambda row: [(value is not None, value) for value in row]
    )


def rows(df, *columns):
    return sort_rows(
        tuple(row) for row in (df.select(*columns) if columns else df).collect()
    )


def connect_duckdb(data_dir):
    """Open a DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).to_view(path.stem)
    return connection


def get_reference_sql(query):
    """Return the ``<QUERY_NAME>_SQL`` constant from the query's module, or None."""
    return getattr(sys.modules[query.__module__], f"{query.__name__.upper()}_SQL", None)


def assert_matches_sql(df, sql, data_dir):
    """Assert that column names, types and rows match DuckDB's, allowing for float rounding."""
    with connect_duckdb(data_dir) as connection:
        reference = connection.sql(sql)
        expected_types = [
            _DUCKDB_TYPES[str(data_type)] for data_type in reference.types
        ]
        assert df.dtypes == list(zip(reference.columns, expected_types))
        expected_rows = sort_rows(reference.fetchall())
    actual_rows = rows(df)
    assert len(actual_rows) == len(expected_rows)
    for actual, expected in zip(actual_rows, expected_rows):
        assert actual == expected or actual == tuple(map(_roughly, expected)), (
            actual,
            expected,
        )


def _roughly(value):
    return (
        pytest.approx(value, rel=1e-9, abs=1e-9) if isinstance(value, float) else value
    )


def get_physical_plan(df):
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def max_partition_fraction(df):
    """Return the fraction of rows in the largest partition."""
    partition_sizes = Counter(
        row[0] for row in df.select(spark_partition_id(), "*").collect()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def snapshot_files(directory):
    """Map every file under ``directory`` to its contents so tests can verify nothing changed."""
    return {
        path: path.read_bytes() for path in Path(directory).rglob("*") if path.is_file()
    }


def fail_on_read(df):
    """Wrap ``df`` so that any task that reads one of its rows fails."""
    return df.where(raise_error(concat(lit("failing on purpose at "), df[0])).isNull())


def count_jobs(spark, action):
    """Run ``action`` and return the number of Spark jobs it triggers."""
    return len(_collect_job_ids(spark, action))


class JobMetrics(NamedTuple):
    rows_read: int
    rows_shuffled: int
    bytes_shuffled: int
    bytes_written: int


def collect_job_metrics(spark, action):
    """Run ``action`` and return the total input, shuffle and output metrics of its jobs."""
    stages = _collect_stages(spark, action)
    stage_metrics = (
        (
            stage.inputRecords(),
            stage.shuffleWriteRecords(),
            stage.shuffleWriteBytes(),
            stage.outputBytes(),
        )
        for stage in stages
    )
    return JobMetrics(*map(sum, zip(*stage_metrics)))


def max_task_shuffle_rows(spark, action):
    """Run ``action`` and return the maximum number of shuffle records read by a single task."""
    status_store = spark.sparkContext._jsc.sc().statusStore()
    max_rows = 0
    for stage in _collect_stages(spark, action):
        if stage.shuffleReadRecords() > max_rows:
            tasks = status_store.taskList(
                stage.stageId(), stage.attemptId(), stage.numTasks()
            )
            for metrics in (tasks.apply(i).taskMetrics() for i in range(tasks.size())):
                if metrics.isDefined():
                    max_rows = max(
                        max_rows, metrics.get().shuffleReadMetrics().recordsRead()
                    )
    return max_rows


def _collect_stages(spark, action):
    sc = spark.sparkContext
    jobs = map(sc.statusTracker().getJobInfo, _collect_job_ids(spark, action))
    stage_ids = {stage_id for job in jobs for stage_id in job.stageIds}
    return map(sc._jsc.sc().statusStore().lastStageAttempt, stage_ids)


def _collect_job_ids(spark, action):
    group_id = uuid.uuid4().hex
    sc = spark.sparkContext
    sc.setJobGroup(group_id, "counted")
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    return sc.statusTracker().getJobIdsForGroup(group_id)
