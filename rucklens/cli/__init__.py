"""Command-line interface with one subcommand per job."""

import logging
import sys
from argparse import ArgumentParser, RawDescriptionHelpFormatter
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from rucklens.cli import loading, monitoring, reading
from rucklens.session import build_session
from rucklens.sources.analyst import StatementRefused
from rucklens.sources.warehouse import TooManyBrokenMessages

# Errors caused by user input, where the message is more useful than a traceback.
_USER_ERRORS = (
    AnalysisException,
    FileNotFoundError,
    StatementRefused,
    TooManyBrokenMessages,
)


def build_parser() -> ArgumentParser:
    """Build the argument parser. Each subcommand sets its own ``handler``."""
    parser = ArgumentParser(
        prog="rucklens", description="Rugby match-event analytics on Spark."
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    parser.add_argument("--output", help="a new folder to store the result in")
    parser.add_argument(
        "--format", choices=["parquet", "csv", "json"], default="parquet"
    )
    parser.add_argument(
        "--rows", type=int, default=50, help="rows to show without --output"
    )
    parser.add_argument(
        "--verbose", action="store_true", help="log every load that is stored"
    )
    subcommands = parser.add_subparsers(required=True, metavar="command")
    for command in (*loading.COMMANDS, *reading.COMMANDS, *monitoring.COMMANDS):
        subparser = subcommands.add_parser(
            command.name,
            help=command.handler.__doc__,
            description=command.handler.__doc__,
            formatter_class=RawDescriptionHelpFormatter,
        )
        subparser.set_defaults(handler=command.handler)
        for add_option in command.options:
            add_option(subparser)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a subcommand and show or save its result, if any."""
    args = build_parser().parse_args(argv)
    if args.verbose:
        logging.basicConfig(format="%(asctime)s %(message)s")
        logging.getLogger("rucklens").setLevel(logging.INFO)
    try:
        result = args.handler(spark or build_session(args.master), args)
    except _USER_ERRORS as error:
        print(f"rucklens: {error}", file=sys.stderr)
        return 1
    if result is not None and args.output:
        result.write.save(args.output, args.format, header=True)
    elif result is not None:
        result.show(args.rows, truncate=False)
    return 0
