"""Command-line interface with one subcommand per job. Rejected or failed jobs exit with status 1."""

import logging
from argparse import ArgumentParser
from collections.abc import Sequence

import starsift
from starsift.cli import batch, streams
from starsift.operators.constraints import ConstraintViolation
from starsift.reports.logbook import ReportError
from starsift.schemas import SchemaMismatchError
from starsift.session import create_session
from starsift.sources.folders import UnclosedQuoteError
from starsift.sources.saved_table import ConcurrentWriteError

log = logging.getLogger(__name__)

# These errors have self-explanatory messages; all others propagate with a traceback.
_EXPECTED_ERRORS = (
    ConcurrentWriteError,
    ConstraintViolation,
    FileNotFoundError,
    ReportError,
    SchemaMismatchError,
    UnclosedQuoteError,
)


def build_parser() -> ArgumentParser:
    """Build the argument parser with a subparser for each command."""
    parser = ArgumentParser(prog="starsift", description=starsift.__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    for command in (*batch.COMMANDS, *streams.COMMANDS):
        help_text = command.run.__doc__
        subparser = subparsers.add_parser(
            command.name, help=help_text, description=help_text
        )
        subparser.set_defaults(run=command.run)
        for name, options in command.arguments:
            subparser.add_argument(name, **options)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("starsift").setLevel(logging.INFO)
    try:
        args.run(create_session(f"starsift {args.command}"), args)
    except _EXPECTED_ERRORS as error:
        log.error("%s", error)
        return 1
    return 0
