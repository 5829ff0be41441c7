"""Command-line interface: ``python -m chatterscope <command> --help``."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from chatterscope.cli import batch, live
from chatterscope.functions.windows import SlidingWindows
from chatterscope.session import build_session


def parse_arguments(argv: Sequence[str] | None = None) -> argparse.Namespace:
    """Parse and validate the arguments before a Spark session is started."""
    parser = argparse.ArgumentParser(
        prog="chatterscope", description="Trending security topics in short posts."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")
    live.commands.add_to(subparsers)
    batch.commands.add_to(subparsers)
    args = parser.parse_args(argv)
    if "window" in args:
        try:
            args.windows = SlidingWindows(args.window, args.slide)
        except ValueError as exc:
            parser.error(str(exc))
    return args


def main(argv: Sequence[str] | None = None) -> None:
    args = parse_arguments(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("chatterscope").setLevel(logging.INFO)
    args.run(
        SparkSession.getActiveSession()
        or build_session(f"chatterscope {args.command}"),
        args,
    )
