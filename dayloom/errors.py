"""Exceptions raised by jobs."""


class JobError(Exception):
    """Base class for errors that abort a job; the message gives the reason."""


class InvalidRunDate(JobError):
    """The run date is not a valid calendar date."""


class NoInputFiles(JobError):
    """The input doesn't exist, or the run date has no event files."""


class MalformedLines(JobError):
    """A strict load encountered lines that are not JSON objects."""


class SchemaMismatch(JobError):
    """The incoming schema doesn't match the target table's schema."""


class TableExists(JobError):
    """The target table of a create-only job already exists."""


class SummaryTooLarge(JobError):
    """A summary exceeds the spreadsheet row limit."""
