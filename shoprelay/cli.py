"""Command-line interface: `python -m shoprelay JOB SOURCE [options]`."""

from __future__ import annotations

import argparse
import datetime
import inspect
import json
import logging
import pkgutil
from collections.abc import Callable, Sequence
from dataclasses import replace
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from shoprelay.config import SITES
from shoprelay.functions.csv_text import LINE_ENDINGS
from shoprelay.schemas import CRM_OBJECTS, TABLE_SCHEMAS
from shoprelay.session import build_session
from shoprelay.sinks.delivery import Delivery
from shoprelay.sources.database import DatabaseShop
from shoprelay.sources.shop import Source
from shoprelay.streaming.pace import Pace

Job = Callable[..., DataFrame]

_JOB_PACKAGES = ("jobs", "streaming", "reports", "models", "previews")


def _delivery(name: str) -> Delivery:
    """Resolve an importable name to a `Delivery`, wrapping the object if it is a receiver."""
    resolved = pkgutil.resolve_name(name)
    return resolved if isinstance(resolved, Delivery) else Delivery(resolved)


# Maps each job parameter exposed on the command line to its flag and argparse options.
_CLI_FLAGS = {
    "state_dir": (
        "--state",
        {"help": "folder for targets and progress; without it, a trial run"},
    ),
    "objects": (
        "--object",
        {"action": "append", "choices": CRM_OBJECTS, "help": "sync only this"},
    ),
    "names": (
        "--member",
        {"action": "append", "help": "limit the job to this full name"},
    ),
    "commit": (
        "--commit",
        {"action": "store_true", "default": False, "help": "really write"},
    ),
    "member_ids": ("--member-ids", {"nargs": "+", "type": int}),
    "item_ids": ("--item-ids", {"nargs": "+", "type": int}),
    "manifest": ("--manifest", {"help": "path of a CSV manifest"}),
    "journal": (
        "--journal",
        {"help": "URI of the folder that a Journaled receiver writes to"},
    ),
    "previous": ("--previous", {"help": "folder of the earlier snapshot"}),
    "destination": ("--destination", {"help": "new folder for the shop's tables"}),
    "ids_per_block": ("--ids-per-block", {"type": int}),
    "table": ("--table", {"choices": TABLE_SCHEMAS}),
    "keep_days": ("--keep-days", {"type": int}),
    "chunk_size": ("--chunk-size", {"type": int}),
    "line_ending": ("--line-ending", {"choices": LINE_ENDINGS}),
    "cutoff": (
        "--cutoff",
        {"type": datetime.date.fromisoformat, "help": "end of training data"},
    ),
    "score_before": ("--score-before", {"type": datetime.date.fromisoformat}),
    "pace": (
        "--every",
        {"type": Pace, "help": "keep running at this interval, e.g. '1 minute'"},
    ),
}


def discover_jobs() -> dict[str, Job]:
    """Return the public functions whose first parameters are `spark` and `source`, keyed by name."""
    jobs = {}
    for package in (import_module(f"shoprelay.{name}") for name in _JOB_PACKAGES):
        for module in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            for name, job in inspect.getmembers(
                import_module(module.name), inspect.isfunction
            ):
                has_job_signature = list(inspect.signature(job).parameters)[:2] == [
                    "spark",
                    "source",
                ]
                if (
                    has_job_signature
                    and job.__module__ == module.name
                    and not name.startswith("_")
                ):
                    jobs[name] = job
    return jobs


def build_parser() -> argparse.ArgumentParser:
    """Build a parser with one subcommand per job and flags for that job's parameters."""
    parser = argparse.ArgumentParser(prog="shoprelay")
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for name, job in discover_jobs().items():
        description = inspect.getdoc(job)
        command = subparsers.add_parser(
            name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
        )
        command.set_defaults(job=job)
        command.add_argument(
            "source", help="folder of the shop's Parquet tables, or a jdbc: URL"
        )
        command.add_argument(
            "--database", type=Path, help="JSON file of DatabaseShop settings"
        )
        command.add_argument(
            "--output", help="new folder for the result; otherwise it is shown"
        )
        for parameter in inspect.signature(job).parameters.values():
            if parameter.name in _CLI_FLAGS:
                flag, flag_options = _CLI_FLAGS[parameter.name]
                required = parameter.default is parameter.empty
                command.add_argument(
                    flag, dest=parameter.name, required=required, **flag_options
                )
            elif parameter.name == "run":
                command.set_defaults(run=parameter.default)
                command.add_argument("--site", choices=SITES)
                command.add_argument("--label", default=parameter.default.label)
                command.add_argument(
                    "--date", type=datetime.date.fromisoformat, help="else today"
                )
                command.add_argument(
                    "--deliver", type=_delivery, help="module:name of a receiver"
                )
    return parser


def run_job(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run the selected job and write or show its result."""
    arg_values = vars(args)
    job_kwargs = {
        name: arg_values[name]
        for name in _CLI_FLAGS
        if arg_values.get(name) is not None
    }
    if arg_values.get("deliver") and not arg_values.get("state_dir"):
        raise SystemExit(
            "--deliver needs --state, because a trial run would forget what it sent"
        )
    if "run" in arg_values:
        job_kwargs["run"] = replace(
            args.run,
            site=SITES.get(args.site, args.run.site),
            label=args.label,
            date=args.date or datetime.date.today(),
            delivery=args.deliver,
        )
    result_df = args.job(spark, _create_source(spark, args), **job_kwargs)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show(truncate=40)


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("shoprelay").setLevel(logging.INFO)
    run_job(build_session(), args)


def _create_source(spark: SparkSession, args: argparse.Namespace) -> Source:
    if not args.source.startswith("jdbc:"):
        return args.source
    db_settings = json.loads(args.database.read_text()) if args.database else {}
    return DatabaseShop(spark, args.source, **db_settings)
