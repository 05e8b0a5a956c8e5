"""CLI for running jobs from a scheduler or spark-submit. Usage: python -m meterlake --help"""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Sequence

from meterlake.cli.commands import COMMANDS
from meterlake.cli.options import CONF
from meterlake.days import DayRange
from meterlake.plans.ingest import LandingError
from meterlake.scratch import scratch_removed_afterwards
from meterlake.session import build_session

# These errors have self-explanatory messages, so they are reported without a traceback.
_USER_ERRORS = (ValueError, FileNotFoundError, FileExistsError, LandingError)


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="meterlake", description="A taxi-trip lakehouse on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for handler, options in COMMANDS.items():
        name = handler.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in (*options, CONF):
            subparser.add_argument(option.name, **option.settings)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_parser()
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("meterlake").setLevel(logging.INFO)
    try:
        with scratch_removed_afterwards():
            _run(args)
    except _USER_ERRORS as error:
        parser.exit(1, f"{parser.prog}: {error}\n")


def _run(args: Namespace) -> None:
    if "start" in args:
        args.days = DayRange(args.start, args.end or args.start)
    result_df = args.run(
        build_session(f"meterlake {args.run.__name__}", dict(args.conf)), args
    )
    if result_df is None:
        return
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.printSchema()
        result_df.show(args.rows, truncate=False)
