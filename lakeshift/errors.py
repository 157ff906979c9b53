"""Exceptions that abort a job. Problems with individual tables are reported as rows instead."""


class MigrationError(Exception):
    """Base class for all exceptions defined by this library."""


class InvalidSettingsError(MigrationError, ValueError):
    """The settings are incomplete or conflicting. Nothing was read or written."""


class UnsafeOperationError(MigrationError):
    """Continuing could lose or corrupt data. Nothing was changed."""


class RowCountMismatchError(MigrationError):
    """The row count of a copy doesn't match its source. The source has not been deleted."""
