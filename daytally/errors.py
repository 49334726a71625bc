"""Exceptions raised for expected job failures."""

from collections.abc import Sequence


class DaytallyError(Exception):
    """Base class for all daytally exceptions."""


class QualityGateError(DaytallyError):
    """The data failed a quality gate. ``failures`` lists every failed check, not just the first."""

    def __init__(
        self, gate: str, failures: Sequence[str], rows_checked: int | None = None
    ):
        super().__init__(f"{gate} failed: {'; '.join(failures)}")
        self.failures = tuple(failures)
        self.rows_checked = rows_checked


class SchemaError(DaytallyError):
    """Rows or a stored table do not match the declared columns, types or required fields."""


class TableNotFoundError(DaytallyError):
    """The table or commit log does not exist at the given path."""


class UnknownVersionError(DaytallyError):
    """The requested version is not in the commit log or has expired."""


class ConcurrentRunError(DaytallyError):
    """Another run has locked the target or modified it concurrently."""


class RunStopped(DaytallyError):
    """The run was stopped on request. Restarting it resumes from the persisted state."""
