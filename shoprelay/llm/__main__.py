"""Command-line entry point: `python -m shoprelay.llm JOB CORPUS OUTPUT`."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from shoprelay.llm import queries
from shoprelay.session import build_session


def parse(argv: Sequence[str] | None = None) -> argparse.Namespace:
    """Parse the `job` to run and its `corpus` and `output` directories."""
    parser = argparse.ArgumentParser(prog="shoprelay.llm")
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in inspect.getmembers(queries, inspect.isfunction):
        if job.__module__ == queries.__name__:
            subparser = subparsers.add_parser(
                name, help=job.__doc__, description=job.__doc__
            )
            subparser.set_defaults(job=job)
            subparser.add_argument(
                "corpus", help="folder of the corpus's Parquet tables"
            )
            subparser.add_argument("output", help="new folder for the result")
    return parser.parse_args(argv)


def run(args: argparse.Namespace, spark: SparkSession) -> None:
    """Run the selected job and write its result as Parquet.

    `pii_surrogates` requires a configured secret, so that it never uses the public trial key.
    """
    if args.job is queries.pii_surrogates and not spark.conf.get(
        queries.SECRET_SETTING, ""
    ):
        raise SystemExit(f"set {queries.SECRET_SETTING} to a key of your own")
    args.job(spark, args.corpus).write.parquet(args.output)


if __name__ == "__main__":
    run(parse(), build_session())
