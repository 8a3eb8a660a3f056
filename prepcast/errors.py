"""User-facing exceptions, which the CLI prints without a stack trace."""


class PrepcastError(Exception):
    """Base class for all prepcast errors."""


class InputError(PrepcastError, ValueError):
    """Raised when input is missing, empty, unreadable or lacks required columns."""


class ModelError(PrepcastError, ValueError):
    """Raised when a model is of an unknown type, not fitted, missing, incomplete or incompatible with the request."""
