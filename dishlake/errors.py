"""Custom exceptions raised by the jobs."""


class MissingColumnsError(ValueError):
    """An input is missing required columns."""


class ReconciliationError(RuntimeError):
    """Rows were lost, duplicated or orphaned between two stages of a job."""
