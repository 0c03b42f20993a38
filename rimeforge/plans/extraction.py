"""Extract self-contained dictionaries from a published collection of books.

The extracted dictionaries are published together as one release. Its tables have ``book_id`` as
their first column and are sorted by it, so reading one book skips the data of the others:

- ``book_headwords``: the entries, numbered from 1 in each book, with their ``source_headword_id``;
- ``book_syllables``: the syllables referenced by each book. Shared syllables are repeated per book;
- ``books``: each book's ``n_syllables`` and ``n_entries``;
- ``unextracted_headwords``: the remaining entries, with reason ``orphan`` or else ``no_book``.

A single-book release also exposes the standard ``syllables`` and ``headwords`` tables.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, lit, when

from rimeforge.errors import NotPublishedError
from rimeforge.functions.sounds import description
from rimeforge.operators.constraints import find_duplicate_keys, require_no_violations
from rimeforge.operators.joins import join_dimension
from rimeforge.operators.key_sets import Keys
from rimeforge.operators.ordering import row_number, with_windows
from rimeforge.plans.fetching import fetch_entries_with_syllables
from rimeforge.plans.view_definitions import VIEWS, get_view_definitions
from rimeforge.plans.views import register_relations, get_release_relations
from rimeforge.schemas import HEADWORD_FIELDS, HEADWORDS, SYLLABLES, TABLES
from rimeforge.sources.datasets import require_standard_columns
from rimeforge.sources.releases import Draft, Release, begin_release
from rimeforge.sources.scratch import materialize
from rimeforge.sources.tables import range_partition_and_sort

_TABLE_NAMES = ("syllables", "headwords")
_BOOK_KEY = ["book_id", "syllable_id"]


def extract_books(release: Release, book_entries: DataFrame, target: str) -> Release:
    """Extract all books. Each stored entry is written exactly once, as extracted or unextracted.

    Rows of ``book_entries`` with no matching entry are ignored. A duplicate ``headword_id`` in
    ``book_entries`` raises an error.
    """
    draft = _create_draft(release, target)
    require_no_violations(
        find_duplicate_keys(book_entries, "headword_id"),
        "some entries are listed twice",
    )
    entries = release.table("headwords").join(book_entries, "headword_id", "left")
    return _write_books(draft, entries, release.table("syllables")).publish()


def extract_book(
    release: Release, book_entries: DataFrame, book_id: int, target: str
) -> Release:
    """Extract one book, producing the same rows for it as ``extract_books``."""
    headword_ids = book_entries.filter(col("book_id") == book_id).select("headword_id")
    return extract_entries(release, headword_ids, target, book_id)


def extract_entries(
    release: Release, headword_ids: Keys, target: str, book_id: int = 0
) -> Release:
    """Publish the given entries as one book, reading only the relevant parts of the source tables."""
    draft = _create_draft(release, target)
    tables = fetch_entries_with_syllables(release, headword_ids)
    entries = tables["headwords"].withColumn("book_id", lit(book_id).cast("bigint"))
    _write_books(draft, entries, tables["syllables"])
    for name in _TABLE_NAMES:
        draft.project(name, f"book_{name}", TABLES[name])
    return draft.publish()


def get_book_relations(books: Release, book_id: int) -> dict[str, DataFrame]:
    """Return the two tables and two views of an extracted book, keyed by name."""
    book_filter = col("book_id") == book_id
    if books.table("books").filter(book_filter).isEmpty():
        raise NotPublishedError(f"{books.root} has no book {book_id}")
    tables = {
        name: books.table(f"book_{name}").filter(book_filter).to(TABLES[name])
        for name in _TABLE_NAMES
    }
    return get_release_relations(books, **tables)


def register_book(
    books: Release, book_id: int, native_names: bool = False
) -> dict[str, DataFrame]:
    """Register an extracted book for SQL queries, under the same names as a full dictionary."""
    return register_relations(get_book_relations(books, book_id), native_names)


def get_extracted_entries(books: Release) -> DataFrame:
    """Return each entry with its new and source IDs, description and book's syllable count."""
    descriptions = books.table("book_syllables").select(
        *_BOOK_KEY, description().alias("description")
    )
    descriptions = join_dimension(
        descriptions, books.table("books").drop("n_entries"), "book_id"
    )
    entries = books.table("book_headwords")
    return join_dimension(
        entries, descriptions, _BOOK_KEY, spread_by=["headword_id"]
    ).selectExpr(
        "book_id",
        "headword_id AS new_headword_id",
        "source_headword_id AS headword_id",
        "syllable_id",
        "headword",
        "description",
        "gloss",
        "n_syllables",
    )


def _create_draft(release: Release, target: str) -> Draft:
    for name in _TABLE_NAMES:
        require_standard_columns(release, name)
    draft = begin_release(release.spark, target)
    draft.notes[VIEWS] = release.notes.get(VIEWS) or get_view_definitions()
    return draft


def _write_books(draft: Draft, entries: DataFrame, syllables: DataFrame) -> Draft:
    syllable_keys = syllables.select("syllable_id", lit(True).alias("is_known"))
    reason = when(isnull("is_known"), "orphan").when(isnull("book_id"), "no_book")
    flagged_entries = join_dimension(
        entries, syllable_keys, "syllable_id", "left", ["headword_id"]
    )
    flagged_entries = materialize(
        flagged_entries.withColumn("reason", reason), "book-entries"
    )
    valid_entries = flagged_entries.filter("reason IS NULL").withColumnRenamed(
        "headword_id", "source_headword_id"
    )
    numbered_entries = with_windows(
        valid_entries, ["book_id"], ["source_headword_id"], headword_id=row_number()
    )
    entry_counts = materialize(
        valid_entries.groupBy(*_BOOK_KEY).count(), "book-syllables"
    )
    book_syllables = join_dimension(entry_counts, syllables, "syllable_id").select(
        "book_id", *SYLLABLES.names
    )
    draft.write(
        book_headwords=numbered_entries.select(
            "book_id", "headword_id", *HEADWORD_FIELDS, "source_headword_id"
        ),
        book_syllables=range_partition_and_sort(book_syllables, _BOOK_KEY),
        books=entry_counts.groupBy("book_id").agg(
            count("*").alias("n_syllables"), F.sum("count").alias("n_entries")
        ),
        unextracted_headwords=flagged_entries.dropna(subset="reason").select(
            *HEADWORDS.names, "reason"
        ),
    )
    return draft
