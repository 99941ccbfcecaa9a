"""Operators: functions from DataFrames to a DataFrame, one per job of the pipeline."""
