"""Exceptions raised for invalid input or incorrect usage."""


class PlaymillError(Exception):
    """Base class for all Playmill errors. Messages are user-facing."""


class EmptyInputError(PlaymillError, ValueError):
    """The input exists but is empty (zero bytes)."""


class ColumnMismatchError(PlaymillError, ValueError):
    """A file header or DataFrame doesn't have the columns that the table requires."""


class RejectedRecordError(PlaymillError, ValueError):
    """A fail-fast load encountered an invalid record. The table is left unchanged.

    ``record_number`` is the 1-based position of the first invalid record in the input, excluding headers, if known.
    """

    def __init__(self, message: str, record_number: int | None = None) -> None:
        super().__init__(message)
        self.record_number = record_number


class InvalidNameError(PlaymillError, ValueError):
    """A warehouse, table or load name isn't safe to use in a path, or is already in use."""


class MissingTableError(PlaymillError, LookupError):
    """A table was read before any job built it."""


class MissingSettingError(PlaymillError, RuntimeError):
    """The session lacks a setting that has no safe default on a cluster."""


class LoadMismatchError(PlaymillError, RuntimeError):
    """A database table's row count doesn't match the number of rows written to it."""
