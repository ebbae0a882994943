"""Batch jobs. Each takes a session and its inputs, and returns its result as a DataFrame."""
