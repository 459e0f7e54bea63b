"""Command-line interface for the jobs and queries. Paths can be any location accessible from the cluster."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException

from metrogauge import commands
from metrogauge.catalog import get_all_queries
from metrogauge.defaults import MONTHS, QUARTERS, YEARS
from metrogauge.session import build_session


def number_list(text: str) -> list[int]:
    """Parse numbers and inclusive ranges, such as ``2014-2016,2020``, into a sorted list of distinct integers."""
    ranges = [[int(bound) for bound in part.split("-", 1)] for part in text.split(",")]
    numbers = sorted(
        {number for bounds in ranges for number in range(bounds[0], bounds[-1] + 1)}
    )
    if not numbers:
        raise ValueError(text)
    return numbers


def _flag(help_text: str) -> dict[str, str]:
    return {"action": "store_true", "help": help_text}


_ARGUMENTS = {
    "warehouse": {"help": "root folder of the stored tables"},
    "data": {"help": "folder of a dataset's Parquet tables"},
    "metro_list": {"help": "CSV file of code, area and title"},
    "corrections": {"help": "Parquet table of staged corrections"},
    "requests": {"help": "Parquet table of analyst requests"},
    "target": {"help": "new folder to write to"},
    "statement": {"help": "Spark SQL over the warehouse's tables"},
    "query": {
        "choices": sorted(get_all_queries()),
        "metavar": "query",
        "help": "a name from the list command",
    },
    "measure": {"choices": list(commands.CHARTS)},
    "job": {"choices": list(commands.STREAMS)},
    "--codes": {
        "type": number_list,
        "help": "metro codes such as 42660,38900 (default: all)",
    },
    "--state": {"help": "only metros with exactly this title"},
    "--years": {
        "type": number_list,
        "default": YEARS,
        "help": "years such as 2014-2020,2024",
    },
    "--quarters": {
        "type": number_list,
        "default": QUARTERS,
        "help": "quarters that make up each year's wages",
    },
    "--months": {
        "type": number_list,
        "default": MONTHS,
        "help": "months of each year, such as 1-3 (default: all)",
    },
    "--base-year": {
        "type": int,
        "help": "base of the structural gap (default: the second year)",
    },
    "--against-year": {
        "type": int,
        "help": "base year that all gaps should have (default: each one's own)",
    },
    "--price-index": {"help": "CSV file of year and cpi (default: the built-in CPI-U)"},
    "--wage-folder": {"help": "folder of wage CSVs"},
    "--report-folder": {"help": "folder of fixed-width permit reports"},
    "--sheet-folder": {"help": "folder of permit sheets exported as CSV"},
    "--dataset": {"help": "dataset whose wage and permit rows to take over"},
    "--permit-csvs": {"help": "folder of normalised monthly permit CSVs to take over"},
    "--feeds": {
        "help": "folder with the feed folders wage_rows, permit_rows and staged_permits"
    },
    "--interval": {
        "help": "keep running and look for input this often, such as '5 minutes'"
    },
    "--files-per-batch": {
        "type": int,
        "help": "most files that one micro-batch takes from a feed",
    },
    "--output": {
        "help": "new folder for the whole result as Parquet (default: print its first rows)"
    },
    "--force": _flag("replace what is already loaded"),
    "--rebuild": _flag("rebuild stored years too"),
    "--keep-stored": _flag(
        "rebuild only metros that lack a year, even where new files would change others"
    ),
    "--strict": _flag(
        "fail before publishing on a quarter without a wage total or a month without a permit file"
    ),
}

_METHOD_OPTIONS = ("--years", "--quarters", "--base-year", "--price-index", "--strict")
_STUDY_OPTIONS = ("--codes", "--state", *_METHOD_OPTIONS)
_PERMIT_FOLDER_OPTIONS = ("--report-folder", "--sheet-folder")
_FOLDER_OPTIONS = ("--wage-folder", *_PERMIT_FOLDER_OPTIONS)

_COMMANDS: dict[Callable, Sequence[str]] = {
    commands.build_warehouse: ("warehouse", "metro_list"),
    commands.take_over: ("warehouse", "--dataset", "--permit-csvs"),
    commands.backfill: ("warehouse", "data"),
    commands.plan_downloads: (
        "warehouse",
        *_STUDY_OPTIONS,
        *_FOLDER_OPTIONS,
        "--output",
    ),
    commands.load_wages: ("warehouse", "--wage-folder", "--force"),
    commands.load_permits: ("warehouse", *_PERMIT_FOLDER_OPTIONS, "--force"),
    commands.convert_permits: ("target", *_PERMIT_FOLDER_OPTIONS),
    commands.reload: (
        "warehouse",
        "--codes",
        "--state",
        "--years",
        "--months",
        *_FOLDER_OPTIONS,
    ),
    commands.analyze: (
        "warehouse",
        *_STUDY_OPTIONS,
        *_FOLDER_OPTIONS,
        "--force",
        "--rebuild",
        "--keep-stored",
    ),
    commands.outdated: ("warehouse", *_STUDY_OPTIONS, "--output"),
    commands.audit: ("warehouse", "--against-year", "--output"),
    commands.catalogue: ("warehouse", "--output"),
    commands.publish_checked: ("warehouse", *_STUDY_OPTIONS),
    commands.run_requests: ("warehouse", "requests", "--price-index", "--output"),
    commands.migrate: ("warehouse", "metro_list", *_METHOD_OPTIONS, "--output"),
    commands.correct: ("warehouse", "corrections"),
    commands.chart: ("warehouse", "measure", *_STUDY_OPTIONS, "--output"),
    commands.stream: (
        "warehouse",
        "job",
        *_STUDY_OPTIONS,
        "--wage-folder",
        "--feeds",
        "--interval",
        "--files-per-batch",
    ),
    commands.sql: ("warehouse", "statement", "--output"),
    commands.status: ("warehouse",),
    commands.query: ("query", "data", "--output"),
}


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="metrogauge", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    subparsers.add_parser("list", help="List the ready-made queries.").set_defaults(
        run=None
    )
    for command, arg_names in _COMMANDS.items():
        summary = inspect.getdoc(command)
        subparser = subparsers.add_parser(
            command.__name__.replace("_", "-"), help=summary, description=summary
        )
        subparser.set_defaults(run=command)
        for arg_name in arg_names:
            subparser.add_argument(arg_name, **_ARGUMENTS[arg_name])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    options = _parser().parse_args(argv)
    if options.run is None:
        for name, query in sorted(get_all_queries().items()):
            print(f"{name}: {inspect.getdoc(query).splitlines()[0]}")
        return 0

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("metrogauge").setLevel(logging.INFO)
    try:
        options.run(build_session(), options)
    except (ValueError, AnalysisException) as error:
        print(f"metrogauge: {error}", file=sys.stderr)
        return 1
    return 0
