"""Load a folder of license templates in the SPDX license list format.

SPDX templates are character-based while ``templates`` is word-based, so two constructs are converted:

- A gap measured in characters becomes a gap of roughly the equivalent number of words. For example,
  ``.{0,20}``, the usual pattern for a bullet, matches up to four words.
- An optional word suffix, as in ``http<<beginOptional>>s<<endOptional>>``, becomes an alternation
  between the two words.
"""

import logging
import math
import re

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import substring_index

from rimeforge.llm.template_patterns import expand_pattern
from rimeforge.llm.templates import (
    MAX_MARKUP_CHARACTERS,
    TAG_PATTERN,
    Automaton,
    get_attribute,
)

SUFFIX = ".template.txt"

_CHARACTERS_PER_WORD = 5
_BOUNDED_GAP_PATTERN = re.compile(r"(?<!\\)\.\{(\d+),(\d+)\}")
_OPTIONAL_SUFFIX_PATTERN = re.compile(
    r"\b([^\W_]+)<<beginOptional>>([^\W_]+)<<endOptional>>([^\W_]*)"
)

_log = logging.getLogger(__name__)


def read_templates(spark: SparkSession, folder: str) -> list[tuple[str, str]]:
    """Return ``(label, markup)`` pairs for ``scan_licenses``, sorted by label.

    Each UTF-8 file ``<name>.template.txt`` yields one pair, labeled with its lowercased name.
    Other files are ignored. A region whose pattern ``template_patterns`` does not support matches
    only its ``original`` text and logs a warning. Raises ``ValueError`` if a template is still
    invalid or, before reading any content, if the files exceed the broadcast size limit.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", f"*{SUFFIX}")
        .load(folder)
    )
    if (files.agg(F.sum("length")).first()[0] or 0) > MAX_MARKUP_CHARACTERS:
        raise ValueError(
            f"the templates in {folder} may have {MAX_MARKUP_CHARACTERS} bytes in all"
        )
    rows = files.select(substring_index("path", "/", -1), "content").collect()
    return sorted(
        (
            name.removesuffix(SUFFIX).lower(),
            to_word_markup(name, content.decode("utf-8-sig")),
        )
        for name, content in rows
    )


def to_word_markup(name: str, markup: str) -> str:
    """Convert SPDX markup to word-based markup. ``name`` is used in warnings and errors."""

    def convert_tag(tag: re.Match) -> str:
        if tag[1] != "var":
            return tag[0]
        pattern = _BOUNDED_GAP_PATTERN.sub(_to_word_gap, get_attribute(tag[2], "match"))
        try:
            expand_pattern(pattern)
        except ValueError as error:
            _log.warning("%s: only the original wording will match (%s)", name, error)
            return f" {get_attribute(tag[2], 'original')} "
        return f'<<var;match="{pattern}">>'

    markup = _OPTIONAL_SUFFIX_PATTERN.sub(
        r'<<var;match="\1(\2)?\3">>', TAG_PATTERN.sub(convert_tag, markup)
    )
    try:
        Automaton.compile(markup, {})
    except ValueError as error:
        raise ValueError(f"{name}: {error}") from error
    return markup


def _to_word_gap(gap: re.Match) -> str:
    min_chars, max_chars = map(int, gap.groups())
    return f".{{{min(min_chars, 1)},{math.ceil(max_chars / _CHARACTERS_PER_WORD)}}}"
