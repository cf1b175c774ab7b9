"""Analyses and cleaning steps: each takes DataFrames and returns a DataFrame."""
