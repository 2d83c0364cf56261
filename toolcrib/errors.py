"""Exceptions raised by jobs."""

from collections.abc import Mapping, Sequence


class JobError(Exception):
    """Base class for job failures that the user can act on."""


class MissingInputError(JobError, FileNotFoundError):
    """Raised when a required table or file does not exist."""


class InvalidOptionError(JobError, ValueError):
    """Raised when an option has an unsupported value."""


class MissingColumnsError(JobError):
    """Raised when an input is missing required columns."""

    def __init__(self, table: str, columns: Sequence[str]):
        super().__init__(f"{table} lacks the columns: {', '.join(columns)}")
        self.columns = list(columns)


class TargetNotEmptyError(JobError):
    """Raised when an initial load targets a non-empty catalog."""

    def __init__(self, counts: Mapping[str, int]):
        summary = ", ".join(f"{table}={count}" for table, count in counts.items())
        super().__init__(f"the target already has rows: {summary}")
        self.counts = dict(counts)


class ConcurrentPublishError(JobError):
    """Raised when a concurrent writer has already published to the same location."""


class DataQualityError(JobError):
    """Raised when an enforced data quality check fails."""
