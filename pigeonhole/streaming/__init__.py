"""Structured Streaming jobs that incrementally update tables from the logs.

Each job is started within a `StreamRun`. The built-in queries run a job to the end of a data
directory's logs. Given the `state_dir` of a previous run, they process only new records.
"""
