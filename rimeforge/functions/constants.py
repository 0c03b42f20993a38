"""Lists and lookup tables embedded in a query plan as literals."""

import json
from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import array_position, from_json, get, lit
from pyspark.sql.types import DataType

_STRING_ARRAY_TYPE = "array<string>"


def collection_literal(value: Any, data_type: DataType | str) -> Column:
    """Build a single literal from a list or dict of any size.

    Spark constant-folds the expression during planning. Building it element by element would cost
    one JVM call per element.
    """
    return from_json(lit(json.dumps(value, ensure_ascii=False)), data_type)


def look_up(text: Column, mapping: Mapping[str, str] | Mapping[str, int]) -> Column:
    """Return the value in ``mapping`` whose key exactly matches ``text``, or null.

    The keys are sorted so that Spark can reuse one search for all mappings with the same keys.
    """
    keys = sorted(mapping)
    is_numeric = bool(mapping) and all(
        isinstance(value, int) for value in mapping.values()
    )
    values = [None, *(mapping[key] for key in keys)]
    position = array_position(collection_literal(keys, _STRING_ARRAY_TYPE), text).cast(
        "int"
    )
    return get(
        collection_literal(values, "array<int>" if is_numeric else _STRING_ARRAY_TYPE),
        position,
    )
