"""Serializable definitions of the two enriched views, as stored in release metadata.

A definition specifies a source relation (``from``), an optional ``join`` relation with its join
key (``using``), and the Spark SQL expressions to ``select``. The expressions inline all class
mappings and sort orders, so a release is unaffected by changes to the library's lookup tables.
"""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame

from rimeforge import phonology
from rimeforge.operators.buckets import BucketedFact
from rimeforge.operators.joins import join_dimension
from rimeforge.schemas import HEADWORDS_FULL_COLUMNS, SYLLABLES_FULL_COLUMNS

# The key in ``Release.notes`` under which the view definitions are stored.
VIEWS = "views"


def get_view_definitions() -> dict[str, dict]:
    """Return both view definitions keyed by name, in dependency order."""
    division = _classify_sql(
        "division_no", {n: [i] for i, n in enumerate(phonology.DIVISIONS, 1)}
    )
    derived = {
        "division": division,
        "description": f"concat_ws('', initial, rounding, {division}, chongniu, rhyme, tone)",
        "voicing": _classify_sql("initial", phonology.VOICINGS),
        "place": _classify_sql("initial", phonology.PLACES),
        "initial_group": _classify_sql("initial", phonology.INITIAL_GROUPS),
        "rhyme_group": _classify_sql("rhyme", phonology.RHYME_GROUPS),
        "rhyme_group_no": _classify_sql(
            "rhyme", dict(enumerate(phonology.RHYME_GROUPS.values(), 1))
        ),
        "initial_no": _ordinal_sql("initial", phonology.INITIALS),
        "rhyme_no": _ordinal_sql("rhyme", phonology.RHYMES),
    }
    return {
        "syllables_full": {
            "from": "syllables",
            "select": [
                f"{derived.get(name, name)} AS {name}"
                for name in SYLLABLES_FULL_COLUMNS
            ],
        },
        "headwords_full": {
            "from": "headwords",
            "join": "syllables_full",
            "using": "syllable_id",
            "select": list(HEADWORDS_FULL_COLUMNS),
        },
    }


def with_views(
    tables: Mapping[str, DataFrame],
    definitions: Mapping[str, dict],
    bucketed: Mapping[str, BucketedFact] | None = None,
) -> dict[str, DataFrame]:
    """Return the input tables together with the views built from ``definitions``.

    Each table's first column must be its key. A join uses the table's ``bucketed`` copy if the
    bucket key matches the join key.
    """
    relations = dict(tables)
    for name, view in definitions.items():
        df = relations[view["from"]]
        if "join" in view:
            dimension = relations[view["join"]]
            fact = (bucketed or {}).get(view["from"])
            if fact and fact.key == view["using"]:
                df = fact.join(dimension)
            else:
                df = join_dimension(
                    df, dimension, view["using"], spread_by=df.columns[:1]
                )
        relations[name] = df.selectExpr(*view["select"])
    return relations


def _classify_sql(column: str, classes: Mapping[object, Iterable]) -> str:
    when_clauses = (
        f"WHEN {column} IN ({', '.join(map(repr, members))}) THEN {label!r}"
        for label, members in classes.items()
    )
    return f"CASE {' '.join(when_clauses)} END"


def _ordinal_sql(column: str, alphabet: str) -> str:
    return f"nullif(find_in_set({column}, '{','.join(alphabet)}'), 0)"
