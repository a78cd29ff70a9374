"""Batch jobs that run operators and publish the results as tables. Every job is safe to interrupt and rerun."""
