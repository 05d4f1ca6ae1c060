"""Data quality checks for inputs, logs and migrated documents. Each check returns its findings."""
