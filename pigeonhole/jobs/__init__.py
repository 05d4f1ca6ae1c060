"""Batch jobs that extract, load, migrate and repair."""
