"""The jobs: each function takes DataFrames (or a folder) and returns a DataFrame."""
