"""Exceptions for errors that users can fix."""


class DaypanelError(Exception):
    """Base class for all exceptions raised explicitly by this library."""


class SettingsError(DaypanelError):
    """A setting is unknown, missing or out of range."""


class SchemaError(DaypanelError):
    """A required input column is missing or has the wrong data type."""


class SplitError(DaypanelError):
    """The data cannot be split into usable training and test sets."""


class StageError(DaypanelError):
    """Persisted output that a job depends on is missing, incomplete, stale or corrupt."""
