"""Comparison plans, built from the source and target schemas before any data is read."""
