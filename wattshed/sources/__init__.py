"""Data sources and sinks: input tables, the store, topics, feed files and databases."""
