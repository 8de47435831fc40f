"""Analyses of the four domains, as functions from DataFrames to a DataFrame."""
