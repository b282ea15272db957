"""Batch jobs that take DataFrames and write to an output folder. Each is safe to rerun."""
