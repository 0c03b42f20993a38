"""Command-line interface: ``python -m rimeforge --help``.

Each command runs one job. Publishing jobs print the row count of each table in the new version,
query jobs show or write their result, and streaming jobs block until the query terminates.
"""

import logging
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from rimeforge.errors import RimeforgeError
from rimeforge.plans import (
    bucketing,
    deliveries,
    editions,
    edits,
    exporting,
    extraction,
    fetching,
    loading,
    merging,
    moments,
    publishing,
    stored_view,
    views,
)
from rimeforge.queries.catalog import QUERIES
from rimeforge.schemas import TABLES
from rimeforge.session import build_session
from rimeforge.sources.datasets import read_table, read_tables
from rimeforge.sources.delimited import read_lines, scan_delimited
from rimeforge.sources.pieces import MIN_PART_FILES, concat_part_files
from rimeforge.sources.releases import Release, open_release
from rimeforge.sources.tables import compact_table, write_table
from rimeforge.streaming.edits import track_latest_edits
from rimeforge.streaming.lines import route_headword_lines, route_syllable_lines
from rimeforge.streaming.lookups import known_terms, track_lookup_hits
from rimeforge.streaming.runner import FILES_PER_BATCH, read_stream

_ARGUMENTS = {
    "syllables": dict(help="a text file of syllable lines, or a folder of them"),
    "headwords": dict(help="a text file of entry lines, or a folder of them"),
    "table": dict(help="a Parquet file or folder"),
    "data_dir": dict(help="a folder of <table>.parquet, or a release"),
    "release": dict(help="the folder of a published release"),
    "export": dict(help="the folder that the export command wrote"),
    "inbox": dict(help="the folder in which Parquet files arrive"),
    "target": dict(help="the folder to write to"),
    "path": dict(help="a text file, or a folder of them"),
    "file": dict(help="the file to write"),
    "text": dict(help="the SQL to answer"),
    "name": dict(
        help="a name that the list command shows", choices=QUERIES, metavar="name"
    ),
    "ids": dict(help="the keys to fetch", nargs="+", type=int),
    "--strict": dict(help="fail if any line is rejected", action="store_true"),
    "--one-file": dict(
        help="read a folder as the pieces of one file", action="store_true"
    ),
    "--pieces": dict(
        help="the least number of pieces of a file", type=int, default=MIN_PART_FILES
    ),
    "--buckets": dict(help="how many buckets to write (default: by size)", type=int),
    "--book": dict(help="only the book with this id", type=int),
    "--lookup-keys": dict(
        help="the columns to give Bloom filters", nargs="+", default=()
    ),
    "--columns": dict(help="the names of the fields", nargs="+", required=True),
    "--sep": dict(help="the field separator (default: comma)", default=","),
    "--key": dict(help="the columns to sort by", nargs="+", required=True),
    "--files": dict(help="how many files to write (default: by size)", type=int),
    "--every": dict(
        help='the time between batches, as in "1 minute" (default: catch up and stop)'
    ),
    "--batch-files": dict(
        help="the most files in a batch", type=int, default=FILES_PER_BATCH
    ),
    "--output": dict(
        help="write all rows to this new Parquet folder, instead of showing a few"
    ),
}
_STREAM_OPTIONS = ("--every", "--batch-files")

_COMMAND_REGISTRY: dict[str, tuple[Callable, Sequence[str]]] = {}


def _register_command(name: str, *arguments: str) -> Callable:
    def register(handler: Callable) -> Callable:
        _COMMAND_REGISTRY[name] = (handler, arguments)
        return handler

    return register


def _resolve_source(spark: SparkSession, args: Namespace, path: str) -> loading.Source:
    return read_lines(spark, path, as_one_file=True) if args.one_file else path


@_register_command(
    "build", "syllables", "headwords", "target", "--strict", "--one-file"
)
def _build(spark: SparkSession, args: Namespace) -> Release:
    """Build and publish a dictionary from text files, or resume an interrupted build."""
    sources = [
        _resolve_source(spark, args, path) for path in (args.syllables, args.headwords)
    ]
    return loading.build_release(spark, *sources, args.target, args.strict)


@_register_command("build-editions", "table", "target")
def _build_editions(spark: SparkSession, args: Namespace) -> Release:
    """Build every valid edition in a table of raw file pairs."""
    return editions.build_editions(spark, args.table, args.target)


@_register_command("load-syllables", "syllables", "target", "--strict", "--one-file")
def _load_syllables(spark: SparkSession, args: Namespace) -> Release:
    """Load syllable lines only."""
    source = _resolve_source(spark, args, args.syllables)
    return loading.load_syllables(spark, source, args.target, args.strict)


@_register_command("load-headwords", "headwords", "target", "--strict", "--one-file")
def _load_headwords(spark: SparkSession, args: Namespace) -> Release:
    """Load entry lines only."""
    source = _resolve_source(spark, args, args.headwords)
    return loading.load_headwords(spark, source, args.target, args.strict)


@_register_command("publish", "data_dir", "target")
def _publish(spark: SparkSession, args: Namespace) -> Release:
    """Validate the typed syllables and headwords tables and publish them together."""
    tables = read_tables(spark, args.data_dir, "syllables", "headwords")
    return publishing.publish_dataset(*tables, args.target)


@_register_command("merge-books", "data_dir", "target")
def _merge_books(spark: SparkSession, args: Namespace) -> Release:
    """Publish all books as one dictionary, with one entry per character and sound."""
    tables = read_tables(spark, args.data_dir, "syllables", "headwords", "book_entries")
    return merging.merge_books(*tables, args.target)


@_register_command("extract-books", "release", "data_dir", "target", "--book")
def _extract_books(spark: SparkSession, args: Namespace) -> Release:
    """Extract each book listed in a data directory from a release as a standalone dictionary."""
    release = open_release(spark, args.release)
    book_entries = read_table(spark, args.data_dir, "book_entries")
    if args.book is None:
        return extraction.extract_books(release, book_entries, args.target)
    return extraction.extract_book(release, book_entries, args.book, args.target)


@_register_command("extract-entries", "release", "target", "ids")
def _extract_entries(spark: SparkSession, args: Namespace) -> Release:
    """Build a dictionary from the selected entries and the syllables they reference."""
    return extraction.extract_entries(
        open_release(spark, args.release), args.ids, args.target
    )


@_register_command("export", "data_dir", "target", "--pieces", "--output")
def _export(spark: SparkSession, args: Namespace) -> DataFrame:
    """Export both tables as source files and report rows that the format cannot represent."""
    tables = read_tables(spark, args.data_dir, "syllables", "headwords")
    return exporting.export_source_files(*tables, args.target, args.pieces).dropna(
        subset="problem"
    )


@_register_command("build-export", "export", "target")
def _build_export(spark: SparkSession, args: Namespace) -> Release:
    """Build and publish a dictionary from an export's part files in strict mode."""
    return exporting.build_from_export(spark, args.export, args.target)


@_register_command("join-export", "export", "target")
def _concat_export(spark: SparkSession, args: Namespace) -> None:
    """Concatenate an export's part files into one source file per table."""
    print(
        *exporting.concatenate_export_parts(spark, args.export, args.target), sep="\n"
    )


@_register_command("join-pieces", "path", "file")
def _concat_part_files(spark: SparkSession, args: Namespace) -> None:
    """Concatenate any directory of ordered text part files into one file."""
    concat_part_files(spark, args.path, args.file)


@_register_command("at-moments", "data_dir", "table", "--output")
def _query_as_of(spark: SparkSession, args: Namespace) -> DataFrame:
    """Return the syllables as of each timestamp in the first column of a table."""
    tables = read_tables(spark, args.data_dir, "syllables", "syllable_edits")
    return moments.get_syllables_at_moments(*tables, spark.read.parquet(args.table))


@_register_command("fetch-syllables", "release", "ids", "--output")
def _fetch_syllables(spark: SparkSession, args: Namespace) -> DataFrame:
    """Fetch syllables by key, with their entries."""
    return fetching.fetch_syllables(open_release(spark, args.release), args.ids)


@_register_command("fetch-entries", "release", "ids", "--output")
def _fetch_entries(spark: SparkSession, args: Namespace) -> DataFrame:
    """Fetch entries by id, with their sounds."""
    return fetching.fetch_entries(open_release(spark, args.release), args.ids)


@_register_command("insert", "release", "syllables")
def _insert(spark: SparkSession, args: Namespace) -> Release:
    """Insert incoming syllables into a release, unless any of their keys already exists."""
    return deliveries.insert_syllables(
        open_release(spark, args.release), args.syllables
    )


@_register_command("upsert", "release", "syllables")
def _upsert(spark: SparkSession, args: Namespace) -> Release:
    """Upsert incoming syllables into a release."""
    return deliveries.upsert_syllables(
        open_release(spark, args.release), args.syllables
    )


@_register_command("append", "release", "headwords")
def _append(spark: SparkSession, args: Namespace) -> Release:
    """Append incoming entries to a release. Retries are idempotent."""
    return deliveries.append_headwords(
        open_release(spark, args.release), args.headwords
    )


@_register_command("apply-edits", "release", "table")
def _apply_edits(spark: SparkSession, args: Namespace) -> Release:
    """Apply a table of editors' corrections to a release."""
    corrections = spark.read.schema(TABLES["syllable_edits"]).parquet(args.table)
    return edits.apply_edits(open_release(spark, args.release), corrections)


@_register_command("bucket", "release", "--buckets")
def _bucket(spark: SparkSession, args: Namespace) -> Release:
    """Write co-bucketed copies of both tables so that reading the entry view needs no shuffle."""
    return bucketing.bucket_release(open_release(spark, args.release), args.buckets)


@_register_command("store-view", "release")
def _materialize_view(spark: SparkSession, args: Namespace) -> Release:
    """Materialize the full entry view as a table in the release."""
    return stored_view.materialize_headwords_full(open_release(spark, args.release))


@_register_command("refresh-view", "release")
def _refresh_view(spark: SparkSession, args: Namespace) -> Release:
    """Refresh the materialized view to reflect changed syllables."""
    return stored_view.refresh_headwords_full(open_release(spark, args.release))


@_register_command("compact", "release", "--files")
def _compact(spark: SparkSession, args: Namespace) -> Release:
    """Compact both tables of a release into a few files sorted by key."""
    return deliveries.compact_release(open_release(spark, args.release), args.files)


@_register_command(
    "compact-table", "table", "target", "--key", "--files", "--lookup-keys"
)
def _compact_table(spark: SparkSession, args: Namespace) -> None:
    """Write a compacted copy of any Parquet table, sorted by key."""
    compact_table(
        spark, args.table, args.target, args.key, args.files, args.lookup_keys
    )


@_register_command("scan", "path", "--columns", "--sep", "--one-file", "--output")
def _scan(spark: SparkSession, args: Namespace) -> DataFrame:
    """Split unquoted delimited files into fields, with file names and line numbers."""
    return scan_delimited(spark, args.path, args.columns, args.sep, args.one_file)


@_register_command("sql", "release", "text", "--book", "--output")
def _sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run SQL against the tables and views of a release, or of one extracted book."""
    release = open_release(spark, args.release)
    if args.book is None:
        views.register_release(release, native_names=True)
    else:
        extraction.register_book(release, args.book, native_names=True)
    return spark.sql(args.text)


@_register_command("query", "name", "data_dir", "--output")
def _query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a named query."""
    return QUERIES[args.name](spark, args.data_dir)


def _read_input_stream(
    spark: SparkSession, args: Namespace, table_name: str
) -> DataFrame:
    return read_stream(spark, args.inbox, TABLES[table_name], args.batch_files)


@_register_command("stream-syllables", "inbox", "target", *_STREAM_OPTIONS)
def _stream_syllables(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Validate and enrich a stream of syllable lines."""
    return route_syllable_lines(
        _read_input_stream(spark, args, "syllable_lines"), args.target, args.every
    )


@_register_command("stream-headwords", "inbox", "release", "target", *_STREAM_OPTIONS)
def _stream_headwords(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Enrich a stream of entry lines with their sounds from a release."""
    syllables = open_release(spark, args.release).table("syllables")
    lines = _read_input_stream(spark, args, "headword_lines")
    existing_lines = spark.read.schema(lines.schema).parquet(args.inbox)
    return route_headword_lines(
        lines, syllables, args.target, args.every, typical=existing_lines
    )


@_register_command("stream-edits", "inbox", "target", *_STREAM_OPTIONS)
def _stream_edits(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Track the latest state of each edited syllable."""
    return track_latest_edits(
        _read_input_stream(spark, args, "syllable_edits"), args.target, args.every
    )


@_register_command("stream-lookups", "inbox", "release", "target", *_STREAM_OPTIONS)
def _stream_lookups(spark: SparkSession, args: Namespace) -> StreamingQuery:
    """Compute hourly counts of the character lookups that have a match in a release."""
    terms = known_terms(open_release(spark, args.release).table("headwords"))
    return track_lookup_hits(
        _read_input_stream(spark, args, "lookups"), terms, args.target, args.every
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="rimeforge", description="Rhyme dictionaries on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    subparsers.add_parser("list", help="List the named queries.")
    for name, (handler, arguments) in _COMMAND_REGISTRY.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    return parser


def _output_result(
    result: Release | DataFrame | StreamingQuery | None, args: Namespace
) -> None:
    match result:
        case Release():
            print(f"{result.root} is at version {result.version}")
            for name in result.table_names():
                print(f"{result.table(name).count():>16,} {name}")
        case StreamingQuery():
            result.awaitTermination()
        case DataFrame() if args.output:
            write_table(result, result.schema, args.output)
        case DataFrame():
            result.show()


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code: 1 for library errors, missing paths or bad SQL."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in QUERIES.items():
            print(f"{name:32}{query.__doc__}")
        return 0
    logging.basicConfig(format="%(message)s")
    logging.getLogger("rimeforge").setLevel(logging.INFO)
    try:
        _output_result(
            args.run(SparkSession.getActiveSession() or build_session(), args), args
        )
    except (RimeforgeError, AnalysisException) as error:
        print(f"rimeforge: {error}", file=sys.stderr)
        return 1
    return 0
