"""Read-only reports on the feed. Each takes DataFrames and returns a DataFrame."""
