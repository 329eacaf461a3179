"""Setting up the store and loading it from tables, documents and feed files."""
