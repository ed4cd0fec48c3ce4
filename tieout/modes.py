"""Comparison strictness modes."""

from __future__ import annotations

from enum import Enum


class Mode(str, Enum):
    """The strictness level used to validate a migrated table.

    ``STRICT``
        Uses null-safe, type-aware equality. Duplicate keys are failures.

    ``LENIENT`` (alias ``"compat"``)
        Mirrors a hand-written SQL check. A scalar or array that is null on one side passes.
        Structs are compared as JSON strings, so their timestamps have millisecond precision and
        a null struct equals a struct of nulls. Duplicate keys are allowed as long as every source
        row matches every target row for that key.
    """

    STRICT = "strict"
    LENIENT = "lenient"

    @classmethod
    def _missing_(cls, value: object) -> Mode | None:
        return cls.LENIENT if value == "compat" else None
