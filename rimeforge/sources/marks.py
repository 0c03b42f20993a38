"""The marker file that identifies a folder of part files as one logical file.

A marker is either empty, or contains a line count optionally followed by a checksum::

    checksum = sum(line_no * crc32(line)) % (2**31 - 1)

Line numbers start at 1 and line endings are excluded. The checksum therefore changes when lines are
modified or reordered, but is independent of part boundaries, line endings and compression. Because
it is a sum, tasks can compute it in parallel without knowing their lines' offsets in the file.
It detects accidental corruption, not deliberate tampering.
"""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lit, pmod, zeroifnull

from rimeforge.errors import IncompleteInputError
from rimeforge.sources.folders import Folder

PARTS_MARKER_FILE = "_PIECES"

_MODULUS = 2**31 - 1


class Mark(NamedTuple):
    """A file's line count and checksum. Fields set to ``None`` are not validated."""

    n_lines: int | None = None
    checksum: int | None = None

    @classmethod
    def read(cls, folder: Folder) -> "Mark":
        """Read a folder's marker file, or return an empty ``Mark`` if there is none."""
        tokens = (
            folder.read(PARTS_MARKER_FILE).split()
            if folder.exists(PARTS_MARKER_FILE)
            else []
        )
        if len(tokens) > len(cls._fields) or not all(map(bytes.isdigit, tokens)):
            raise IncompleteInputError(
                f"{folder.path(PARTS_MARKER_FILE)} must be empty or hold one or two numbers"
            )
        return cls(*map(int, tokens))

    def write(self, folder: Folder) -> None:
        content = " ".join(str(value) for value in self if value is not None)
        folder.create(PARTS_MARKER_FILE, f"{content}\n".encode())

    def require(self, actual: "Mark", location: str) -> None:
        """Raise ``IncompleteInputError`` if ``actual`` has an unexpected line count or checksum."""
        if self.n_lines not in (None, actual.n_lines):
            raise IncompleteInputError(
                f"{location} has {actual.n_lines} lines, not {self.n_lines}"
            )
        if self.checksum not in (None, actual.checksum):
            raise IncompleteInputError(
                f"{location} has the checksum {actual.checksum}, not {self.checksum}: "
                "a piece is altered, repeated or out of order"
            )


def checksum(line_no: Column, text_col: str = "line_text") -> Column:
    """Aggregate lines into a checksum, weighting each line's CRC32 by ``line_no``."""
    return sum_checksums(
        pmod(line_no, lit(_MODULUS)) * crc32(col(text_col).cast("binary"))
    )


def shift_checksum(
    base_checksum: Column, unweighted_checksum: Column, offset: Column
) -> Column:
    """Return the checksum after adding ``offset`` to every line number.

    ``unweighted_checksum`` is the checksum of the same lines with every line number set to 1.
    """
    return (
        base_checksum + pmod(offset, lit(_MODULUS)) * unweighted_checksum
    ) % _MODULUS


def sum_checksums(partial_checksum: Column) -> Column:
    """Aggregate any number of partial checksums into a single checksum."""
    total = F.sum((partial_checksum % _MODULUS).cast("decimal(28)"))
    return zeroifnull((total % _MODULUS).cast("bigint"))
