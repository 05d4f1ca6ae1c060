"""Denormalize relational tables into nested documents on Spark and update them incrementally."""

__version__ = "0.2.0"
