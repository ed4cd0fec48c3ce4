"""Generic DataFrame operators with no table-specific column names."""
