"""Exceptions for data and configuration problems, as opposed to bugs."""

from collections.abc import Sequence


class TallyloomError(Exception):
    """Base class for all expected errors raised by the library."""


class UnreadableSourceError(TallyloomError):
    """A source is missing, ambiguous or cannot be parsed."""

    def __init__(self, source: str, problem: str):
        super().__init__(f"cannot read source '{source}': {problem}")
        self.source = source
        self.problem = problem


class MissingColumnsError(TallyloomError):
    """A source is missing columns required by its spec."""

    def __init__(self, source: str, columns: Sequence[str]):
        super().__init__(
            f"source '{source}' lacks required columns: {', '.join(columns)}"
        )
        self.source = source
        self.columns = tuple(columns)


class DuplicateKeyError(TallyloomError):
    """A unique key column contains duplicate values."""

    def __init__(self, source: str, key: str, repeated_keys: int):
        super().__init__(
            f"source '{source}' has {repeated_keys} repeated value(s) of {key}"
        )
        self.source = source
        self.key = key
        self.repeated_keys = repeated_keys


class QualityGateError(TallyloomError):
    """The exports exceed the failure threshold of a data quality check."""


class TooManyColumnsError(TallyloomError):
    """A crosstab would exceed the session's column limit."""


class StorageError(TallyloomError):
    """A required storage location is not configured or does not contain a table yet."""
