"""Data quality: checks, constraints, keys and arrival times."""
