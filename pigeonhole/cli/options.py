"""Shared CLI option groups and the decorator that attaches them to commands."""

from __future__ import annotations

import os
from argparse import ArgumentTypeError
from collections.abc import Callable
from datetime import datetime
from itertools import chain
from typing import Any

from pigeonhole.jobs.extract import LOG_PREFIX, POLL_INTERVAL
from pigeonhole.plans.mail import RETENTION, TABLES

# (name, kwargs) pairs to pass to `ArgumentParser.add_argument`.
Options = list[tuple[str, dict[str, Any]]]

_ENV_PREFIX = "env:"


def option(name: str, **kwargs: Any) -> Options:
    """Create a group with a single option. Combine groups with `+`."""
    return [(name, kwargs)]


def command(*groups: Options) -> Callable[[Callable], Callable]:
    """Mark a `(spark, args)` function as a CLI command. The function may return an exit code."""

    def decorator(handler: Callable) -> Callable:
        handler.options = list(chain(*groups))
        return handler

    return decorator


def key_value(text: str) -> tuple[str, str]:
    """Parse `KEY=VALUE`. An `env:NAME` value reads an env var to keep secrets out of argv."""
    key, value = text.split("=", 1)
    if not value.startswith(_ENV_PREFIX):
        return key, value
    env_var = value.removeprefix(_ENV_PREFIX)
    if env_var not in os.environ:
        raise ArgumentTypeError(f"the environment variable {env_var} is not set")
    return key, os.environ[env_var]


def key_value_option(name: str, description: str) -> Options:
    """Create a repeatable `KEY=VALUE` option."""
    help_text = f"{description}; a VALUE of env:NAME is read from the environment"
    return option(
        name,
        type=key_value,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help=help_text,
    )


TABLE_OPTIONS = option("--table", choices=TABLES, required=True)
AS_OF_OPTIONS = option(
    "--as-of", type=datetime.fromisoformat, help="a UTC time; by default, now"
)
RETENTION_OPTIONS = AS_OF_OPTIONS + option(
    "--retention-days", type=int, default=RETENTION.period.days
)
PAGINATION_OPTIONS = option(
    "--page-size", type=int, help="continue longer lists on further pages"
)
ROW_LIMIT_OPTIONS = option("--rows", type=int, default=20, help="how many rows to show")

SOURCE_KIND_OPTIONS = (
    option(
        "--source-kind", default="parquet", help="jdbc, folder, or a Spark file format"
    )
    + key_value_option("--source-option", "an option of Spark's reader")
    + option(
        "--connections", type=int, default=8, help="how many id ranges to fetch at once"
    )
    + option(
        "--ids-per-write",
        type=int,
        help="land a long extract in parts that survive a stop",
    )
)
SINGLE_SOURCE_OPTIONS = (
    TABLE_OPTIONS
    + option("--source", required=True, help="its path or JDBC URL")
    + SOURCE_KIND_OPTIONS
)
SOURCE_TABLES_OPTIONS = (
    option("--pieces", required=True, help="path or JDBC URL of the mailpieces")
    + option("--scans", required=True, help="path or JDBC URL of the delivery scans")
    + SOURCE_KIND_OPTIONS
)
LOG_PREFIX_OPTIONS = option(
    "--prefix", default=LOG_PREFIX, help="put before a table's name to name its log"
)
FEED_OPTIONS = (
    SOURCE_TABLES_OPTIONS
    + option("--logs", required=True, help="folder that holds one log per table")
    + LOG_PREFIX_OPTIONS
    + option(
        "--piece-log-base", help="existing Parquet that a new mailpiece log continues"
    )
    + option("--scan-log-base", help="existing Parquet that a new scan log continues")
)

SINGLE_LOG_OPTIONS = option(
    "--log", required=True, help="a log's folder, plain Parquet or a topic"
)
SOURCE_LOGS_OPTIONS = option("--piece-log", required=True) + option(
    "--scan-log", required=True
)
BROKER_OPTIONS = key_value_option(
    "--broker-option", "read logs as topics, with this option of Spark's connector"
)

TARGET_OPTIONS = option("--target", required=True, help="folder of the table") + option(
    "--target-base", help="existing Parquet that a new target starts from"
)
ANY_TARGET_OPTIONS = (
    TARGET_OPTIONS
    + option(
        "--target-kind", default="folder", help="folder, plain, catalog, or a connector"
    )
    + key_value_option("--target-option", "an option of the connector")
)

FOLLOW_OPTIONS = option(
    "--follow", action="store_true", help="keep running until interrupted"
) + option(
    "--interval",
    type=float,
    default=POLL_INTERVAL.total_seconds(),
    help="pause in seconds",
)
STREAM_OPTIONS = (
    option("--state", required=True, help="folder for checkpoints and the quarantine")
    + option(
        "--max-files-per-batch", type=int, help="work off a backlog in several batches"
    )
    + FOLLOW_OPTIONS
)
CHANGELOG_OPTIONS = option(
    "--changelog", help="where versions go; by default, into the state folder"
)
