"""Read-only reports that each take one or more DataFrames and return a DataFrame."""
