"""The two enriched views, and SQL over them and their tables.

Tables that hold several editions have an ``edition_id`` column. It then leads the views' columns
and is part of the key that joins them.
"""

from pyspark.sql import DataFrame

from rimeforge.operators import taxonomies
from rimeforge.operators.joins import join_dimension
from rimeforge.operators.normalize import compose_description, encode_numeral
from rimeforge.plans.bucketing import read_bucketed_entries, read_bucketed_syllables
from rimeforge.plans.view_definitions import VIEWS, get_view_definitions, with_views
from rimeforge.schemas import (
    HEADWORDS_FULL_COLUMNS,
    NATIVE_COLUMNS,
    NATIVE_RELATIONS,
    SYLLABLES_FULL_COLUMNS,
)
from rimeforge.sources.releases import Release

DESCRIPTION_PARTS = ("initial", "rounding", "division", "chongniu", "rhyme", "tone")
OPTIONAL_PARTS = ("rounding", "chongniu")


def _get_scope_columns(table: DataFrame) -> list[str]:
    return ["edition_id"] if "edition_id" in table.columns else []


def with_derived_columns(syllables: DataFrame) -> DataFrame:
    """Add the division numeral, the description, the built-in classes and the sort numbers."""
    return (
        syllables.transform(encode_numeral, "division_no", "division")
        .transform(
            compose_description, DESCRIPTION_PARTS, OPTIONAL_PARTS, "description"
        )
        .transform(taxonomies.add_voicing)
        .transform(taxonomies.add_place)
        .transform(taxonomies.add_initial_group)
        .transform(taxonomies.add_initial_no)
        .transform(taxonomies.add_rhyme_group)
        .transform(taxonomies.add_rhyme_group_no)
        .transform(taxonomies.add_rhyme_no)
    )


def syllables_full(syllables: DataFrame) -> DataFrame:
    """Each syllable with its derived columns. A projection only: nothing is joined or shuffled."""
    return with_derived_columns(syllables).selectExpr(
        *_get_scope_columns(syllables), *SYLLABLES_FULL_COLUMNS
    )


def headwords_full(headwords: DataFrame, syllables: DataFrame) -> DataFrame:
    """Each entry with the columns of its syllable. Entries without a syllable are left out."""
    return _join_full_syllables(headwords, syllables_full(syllables))


def _join_full_syllables(headwords: DataFrame, full: DataFrame) -> DataFrame:
    scope = _get_scope_columns(headwords)
    joined = join_dimension(
        headwords, full, [*scope, "syllable_id"], spread_by=["headword_id"]
    )
    return joined.selectExpr(*scope, *HEADWORDS_FULL_COLUMNS)


def outer_join_tables(syllables: DataFrame, headwords: DataFrame) -> DataFrame:
    """The full outer join of the two tables, which keeps orphans and unused syllables too."""
    entries = join_dimension(
        headwords, syllables, "syllable_id", "left", ["headword_id"]
    )
    unused = syllables.join(
        headwords.select("syllable_id").distinct(), "syllable_id", "left_anti"
    )
    return unused.unionByName(entries, allowMissingColumns=True)


def build_relations(syllables: DataFrame, headwords: DataFrame) -> dict[str, DataFrame]:
    """The two tables and the two views, by name."""
    full = syllables_full(syllables)
    return {
        "syllables": syllables,
        "headwords": headwords,
        "syllables_full": full,
        "headwords_full": _join_full_syllables(headwords, full),
    }


def get_release_relations(release: Release, **parts: DataFrame) -> dict[str, DataFrame]:
    """The two tables of a release, or given ``parts`` of them, and the views stored with it.

    A release that stores no views gets the built-in ones. Whole tables are joined through their
    bucketed copies, if the release has usable ones.
    """
    whole = [name for name in ("syllables", "headwords") if name not in parts]
    tables = {name: release.table(name) for name in whole} | parts
    if not parts and (entries := read_bucketed_entries(release)):
        definitions = release.notes.get(VIEWS) or get_view_definitions()
        copies = tables | {"syllables": read_bucketed_syllables(release)}
        return with_views(copies, definitions, {"headwords": entries}) | tables
    if VIEWS in release.notes:
        return with_views(tables, release.notes[VIEWS])
    return build_relations(**tables)


def register_views(
    syllables: DataFrame, headwords: DataFrame, native_names: bool = False
) -> dict[str, DataFrame]:
    """Expose ``syllables``, ``headwords`` and their two views to SQL, and return all four.

    With ``native_names`` they are also exposed as 小韻, 字頭, 小韻全 and 字頭全, with Chinese
    column names. SQL has to put those in backquotes. If the tables are large, the entries' keys
    are sampled once here, so that no later query stalls on a hot syllable.
    """
    return register_relations(build_relations(syllables, headwords), native_names)


def register_relations(
    exposed: dict[str, DataFrame], native_names: bool
) -> dict[str, DataFrame]:
    """``register_views`` for four relations that are made already."""
    for name, relation in exposed.items():
        relation.createOrReplaceTempView(name)
        if native_names:
            columns = [
                NATIVE_COLUMNS.get(column, column) for column in relation.columns
            ]
            relation.toDF(*columns).createOrReplaceTempView(
                f"`{NATIVE_RELATIONS[name]}`"
            )
    return exposed


def register_release(
    release: Release, native_names: bool = False
) -> dict[str, DataFrame]:
    """Expose all tables of a release by name, and the two views if it holds a dictionary."""
    exposed = {name: release.table(name) for name in release.table_names()}
    for name, table in exposed.items():
        table.createOrReplaceTempView(name)
    if "syllables" in release and "headwords" in release:
        exposed |= register_relations(get_release_relations(release), native_names)
    return exposed


def run_sql(syllables: DataFrame, headwords: DataFrame, sql: str) -> DataFrame:
    """Answer SQL that uses the four relations, by their plain or their native names."""
    register_views(syllables, headwords, native_names=True)
    return syllables.sparkSession.sql(sql)
