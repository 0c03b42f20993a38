"""Linear-time extraction of code points and regex matches from text.

``substring`` scans a UTF-8 string from the start, so calling it at every position of a long
definition would take quadratic time. These expressions make a single pass over the text.
"""

from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_extract_all, split, when


def code_points(text: Column) -> Column:
    """Split text into an array of code points, or return null for an empty string."""
    return when(text != "", split(text, ""))


def extract_captures(text: Column, pattern: str) -> Column:
    """Extract group 1 of each non-overlapping match, left to right, in DOTALL mode."""
    return regexp_extract_all(text, lit(f"(?s){pattern}"), 1)
