"""Exceptions that callers may want to handle."""


class ConstraintViolation(ValueError):
    """Raised in strict mode when rows violate the target table's constraints."""


class ConcurrentWrite(RuntimeError):
    """Raised when another writer changed a table after it was opened. Nothing was committed."""
