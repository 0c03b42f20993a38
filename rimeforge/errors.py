"""Custom exceptions raised by the library."""


class RimeforgeError(Exception):
    """Base class for all rimeforge exceptions."""


class ConstraintError(RimeforgeError):
    """Rows violate a constraint, so nothing was published."""


class WriteRejectedError(ConstraintError):
    """A write would corrupt a table. ``ground`` is the reason: ``schema``, ``key`` or ``rule``."""

    def __init__(self, reason: str, message: str) -> None:
        super().__init__(message)
        self.ground = reason


class HiddenInputError(RimeforgeError):
    """A source contains files that Spark would skip as hidden because of their names."""


class IncompleteInputError(RimeforgeError):
    """The part files do not form a complete file."""


class TargetExistsError(RimeforgeError):
    """The target already contains the job's output or other data."""


class NotPublishedError(RimeforgeError):
    """The directory contains no fully published release."""


class ConfigurationError(RimeforgeError):
    """The Spark session is missing a setting that a job requires."""


class StaleViewError(RimeforgeError):
    """The materialized view cannot be refreshed and must be rebuilt."""
