"""Input readers, result storage and shared scratch space."""
