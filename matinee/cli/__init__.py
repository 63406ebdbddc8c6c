"""Command-line interface with one subcommand per job. Inputs, outputs and settings are passed as options."""

from __future__ import annotations

import logging
from argparse import ArgumentDefaultsHelpFormatter, ArgumentParser
from collections.abc import Sequence

import matinee
from matinee.cli import batch, streams
from matinee.cli.options import COMMON_OPTIONS, Call
from matinee.session import start_session


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command, then show its result or write it to ``--output``."""
    parser = build_parser()
    args = parser.parse_args(argv)
    if "warehouse" in args and not (args.warehouse or args.database):
        parser.error("one of --warehouse and --database is required")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(matinee.__name__).setLevel(logging.INFO)
    result_df = args.run(Call(start_session(args.master, dict(args.conf)), args))
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(args.show, truncate=False)


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="matinee", description=matinee.__doc__)
    subparsers = parser.add_subparsers(dest="command", metavar="COMMAND", required=True)
    for handler, options in (*batch.command.all, *streams.command.all):
        subparser = subparsers.add_parser(
            handler.__name__.replace("_", "-"),
            help=handler.__doc__,
            description=handler.__doc__,
            formatter_class=ArgumentDefaultsHelpFormatter,
        )
        subparser.set_defaults(run=handler)
        for name, kwargs in (options | COMMON_OPTIONS).items():
            subparser.add_argument(name, **kwargs)
    return parser
