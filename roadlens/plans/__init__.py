"""End-to-end jobs: each reads tables, composes operators and returns a DataFrame."""
