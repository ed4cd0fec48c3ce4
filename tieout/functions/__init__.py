"""Column expressions: canonical forms, equality, array elements, tolerances and parsing."""
