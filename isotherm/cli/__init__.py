"""Command-line interface for batch jobs, streaming jobs and store queries."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from isotherm.cli import jobs, questions, streams
from isotherm.session import build_session

log = logging.getLogger("isotherm")

EXIT_USAGE_ERROR = 2


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    parser = argparse.ArgumentParser(prog="isotherm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for module in (jobs, streams, questions):
        module.add_commands(subparsers)
    args = parser.parse_args(argv)

    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    try:
        return args.run(SparkSession.getActiveSession() or build_session(), args) or 0
    except (ValueError, FileNotFoundError, AnalysisException) as exc:
        log.error("%s", exc)
        return EXIT_USAGE_ERROR
