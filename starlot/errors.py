"""Exceptions that fail a job before it can publish incorrect data."""


class SchemaMismatchError(ValueError):
    """A declared column is missing from the stored data or has a different type."""


class ReconciliationError(RuntimeError):
    """A job's output does not reconcile with its input, or violates a key constraint."""


class LoadModeError(ValueError):
    """The requested load mode (full or incremental) does not match the warehouse state."""


class ConcurrentWriteError(RuntimeError):
    """Another writer published a table while this one was preparing the same version."""
