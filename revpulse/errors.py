"""Exceptions that callers can catch and handle."""

from pyspark.sql import DataFrame


class RevpulseError(Exception):
    """Base class for this library's exceptions."""


class MissingInputError(RevpulseError):
    """Raised when an input does not exist."""


class SchemaMismatchError(RevpulseError):
    """Raised when a declared input column is missing or has the wrong data type."""


class DataQualityError(RevpulseError):
    """Raised when a data quality check fails. ``result`` holds the DataFrame the job would have returned."""

    def __init__(self, message: str, result: DataFrame) -> None:
        super().__init__(message)
        self.result = result


class ConfigurationError(RevpulseError, ValueError):
    """Raised when a parameter or session setting is invalid."""
