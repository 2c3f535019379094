"""Batch analytics. Each analysis is a function that takes DataFrames and returns a DataFrame."""
