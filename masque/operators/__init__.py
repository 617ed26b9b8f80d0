"""DataFrame steps: each takes one or more DataFrames and returns a DataFrame."""
