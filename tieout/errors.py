"""Exceptions raised by the library."""


class SchemaError(ValueError):
    """Two tables cannot be compared as requested. Raised before any row is read."""


class RepairError(RuntimeError):
    """A repaired table still differs from its source."""
