"""Sinks for append-only Parquet tables, keyed Parquet tables and external stores."""
