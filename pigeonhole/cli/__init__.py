"""Command-line interface for running jobs against user-specified sources and targets."""
