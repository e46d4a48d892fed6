"""Custom exceptions raised by tarnhouse."""


class TarnhouseError(Exception):
    """Base class for all tarnhouse exceptions."""


class OperationRejectedError(TarnhouseError):
    """An operation was rejected before making any changes."""


class SchemaMismatchError(OperationRejectedError):
    """Rows or assignments do not match the table schema."""


class AmbiguousMergeError(OperationRejectedError):
    """Multiple source rows in a merge match the same target row."""


class UnknownVersionError(OperationRejectedError):
    """No table version exists for the given version number or timestamp."""


class ConcurrentModificationError(OperationRejectedError):
    """A concurrent writer committed first; the operation can be retried."""


class InputOverwriteError(OperationRejectedError):
    """A write would overwrite its own input files."""


class UnreadableFileError(OperationRejectedError):
    """Files use a compression codec that Spark's text reader does not support."""


class CatalogError(OperationRejectedError):
    """A database or table does not exist, already exists, or is not empty."""


class StepFailedError(TarnhouseError):
    """A SQL step failed; ``target`` is its target table or, for a command, its number."""

    def __init__(self, target: str, cause: Exception):
        super().__init__(f"step {target} failed: {cause}")
        self.target = target
