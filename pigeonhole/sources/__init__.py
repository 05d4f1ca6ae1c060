"""Data sources: tables with declared schemas, relational sources and JSON logs."""
