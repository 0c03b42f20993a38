"""Declared schemas and column lists.

All fields are nullable because nullability is not enforced on Parquet tables. Constraints on
stored rows are defined in ``plans.rules``.
"""

from pyspark.sql.types import (
    BinaryType,
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_TEXT = StringType()
_INT = IntegerType()
_LONG = LongType()
_TIME = TimestampNTZType()
_BYTES = BinaryType()


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_FEATURE_TYPES = dict(
    initial=_TEXT,
    rounding=_TEXT,
    division_no=_INT,
    chongniu=_TEXT,
    rhyme=_TEXT,
    tone=_TEXT,
)
_SPELLER_TYPES = dict(upper_speller=_TEXT, lower_speller=_TEXT)

# These six features identify a sound; a syllable also has the two characters of its fanqie spelling.
FEATURES = tuple(_FEATURE_TYPES)
SPELLERS = tuple(_SPELLER_TYPES)
SYLLABLE_VALUES = FEATURES + SPELLERS

# Field names of a raw input line, in positional order.
SYLLABLE_FIELDS = tuple(
    "syllable_id initial rounding division chongniu rhyme tone fanqie".split()
)
HEADWORD_FIELDS = ("syllable_id", "headword", "gloss")

# Raw input lines are ordered by file name, then by line number.
FILE_ORDER = ("file_name", "line_no")

SYLLABLES = _schema(syllable_id=_LONG, **_FEATURE_TYPES, **_SPELLER_TYPES)
HEADWORDS = _schema(headword_id=_LONG, syllable_id=_LONG, headword=_TEXT, gloss=_TEXT)
LINES = _schema(file_name=_TEXT, line_no=_LONG, line_text=_TEXT)
EDITION_FILES = _schema(edition_id=_LONG, syllable_file=_BYTES, headword_file=_BYTES)

# Schemas of the tables in a data directory, keyed by table name.
TABLES = {
    "syllables": SYLLABLES,
    "headwords": HEADWORDS,
    "syllable_lines": LINES,
    "headword_lines": LINES,
    "source_files": EDITION_FILES,
    "copy_files": EDITION_FILES,
    "syllable_edits": _schema(
        edit_id=_LONG,
        edited_at=_TIME,
        edit_kind=_TEXT,
        syllable_id=_LONG,
        **_FEATURE_TYPES,
        **_SPELLER_TYPES
    ),
    "lookups": _schema(lookup_id=_LONG, asked_at=_TIME, lookup_kind=_TEXT, term=_TEXT),
    "book_entries": _schema(headword_id=_LONG, book_id=_LONG),
    "allowed_onsets": _schema(initial_group=_TEXT, division_no=_INT),
    "allowed_finals": _schema(
        rhyme=_TEXT, division_no=_INT, rounding=_TEXT, tone=_TEXT
    ),
    "taxonomies": _schema(
        taxonomy=_TEXT, member_no=_INT, feature=_TEXT, symbol=_TEXT, class_label=_TEXT
    ),
}

# Secondary lookup keys for published tables that are sorted by entry but also queried by syllable.
LOOKUP_KEYS = dict.fromkeys(
    ("headwords", "merged_headwords", "book_headwords", "stored_headwords_full"),
    ("syllable_id",),
)

# Column order of the two enriched views.
SYLLABLES_FULL_COLUMNS = tuple(
    """syllable_id description initial rounding division chongniu rhyme tone voicing place
    initial_group rhyme_group initial_no rhyme_group_no division_no rhyme_no upper_speller
    lower_speller""".split()
)
HEADWORDS_FULL_COLUMNS = tuple(
    """headword_id headword description initial rounding division chongniu rhyme tone voicing
    place initial_group rhyme_group syllable_id initial_no rhyme_group_no division_no rhyme_no
    upper_speller lower_speller gloss""".split()
)

# Chinese names for the tables, views and columns.
NATIVE_RELATIONS = {
    "syllables": "小韻",
    "headwords": "字頭",
    "syllables_full": "小韻全",
    "headwords_full": "字頭全",
}
NATIVE_COLUMNS = {
    "syllable_id": "小韻號",
    "initial": "母",
    "rounding": "呼",
    "division_no": "等數字",
    "chongniu": "重紐",
    "rhyme": "韻",
    "tone": "聲",
    "upper_speller": "上字",
    "lower_speller": "下字",
    "headword_id": "字頭號",
    "headword": "字頭",
    "gloss": "解釋",
    "description": "音韻描述",
    "division": "等",
    "voicing": "清濁",
    "place": "音",
    "initial_group": "組",
    "rhyme_group": "攝",
    "initial_no": "母號",
    "rhyme_group_no": "攝號",
    "rhyme_no": "韻號",
}
