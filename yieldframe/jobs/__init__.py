"""Batch jobs: entry points that validate inputs, run plans and write the results."""
