"""Batch jobs that apply operators to the stored tables. Each job is safe to rerun."""
