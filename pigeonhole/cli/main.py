"""CLI entry point that registers all commands with a single argument parser."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser
from collections.abc import Callable, Iterator, Sequence

from pigeonhole.cli import checking, extracting, migrating, streaming
from pigeonhole.cli.options import Options, option, key_value_option
from pigeonhole.scratch import discarding_intermediates
from pigeonhole.session import build_session
from pigeonhole.sinks.writes import ConcurrentWriteError

logger = logging.getLogger("pigeonhole")

# Exit code for a command that failed to complete; 1 is reserved for validation mismatches.
EXIT_FAILURE = 2

SESSION_OPTIONS = (
    option("--master", help="for example local[8]; leave it out under spark-submit")
    + key_value_option("--conf", "a setting of the Spark session")
    + option(
        "--quiet", action="store_true", help="do not log each poll, batch and write"
    )
)


def _discover_commands() -> Iterator[Callable]:
    for module in (extracting, migrating, streaming, checking):
        yield from (
            member for member in vars(module).values() if hasattr(member, "options")
        )


def _add_options(parser: ArgumentParser, options: Options) -> ArgumentParser:
    for name, kwargs in options:
        parser.add_argument(name, **kwargs)
    return parser


def build_parser() -> ArgumentParser:
    """Build the argument parser, using each command's docstring as its help text."""
    parser = ArgumentParser(
        prog="pigeonhole", description="Migrate mail tracking data on Spark."
    )
    subparsers = _add_options(parser, SESSION_OPTIONS).add_subparsers(
        required=True, metavar="COMMAND"
    )
    for handler in _discover_commands():
        summary = inspect.getdoc(handler)
        subparser = subparsers.add_parser(
            handler.__name__.replace("_", "-"), help=summary, description=summary
        )
        _add_options(subparser, handler.options).set_defaults(run=handler)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a command and return its exit code."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logger.setLevel(logging.WARNING if args.quiet else logging.INFO)
    spark = build_session(args.master, dict(args.conf))
    try:
        with discarding_intermediates(spark):
            return args.run(spark, args) or 0
    except (FileNotFoundError, FileExistsError, ConcurrentWriteError) as error:
        logger.error("%s", error)
    except Exception:
        logger.exception("the command failed")
    return EXIT_FAILURE
