"""Exceptions raised when a job rejects its input."""


class TallyhouseError(Exception):
    """Base class for the exceptions that this library raises explicitly."""


class BadRowsError(TallyhouseError):
    """Raised when a load in strict mode encounters invalid rows."""


class ConstraintError(TallyhouseError):
    """Raised when rows would violate a primary key, unique label or foreign key constraint."""


class LoadStoppedError(TallyhouseError):
    """Raised when a load is stopped between steps. Rerun the load to complete it."""
