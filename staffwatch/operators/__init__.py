"""Operators: functions from DataFrames to a DataFrame, with dates and thresholds as arguments."""
