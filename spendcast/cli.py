"""Command-line interface with one subcommand per job and the job's parameters exposed as options."""

from __future__ import annotations

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Mapping, Sequence
from datetime import date

from spendcast.catalog import JOBS
from spendcast.schema import InputError
from spendcast.session import get_cluster_session, local_session

# argparse settings by type annotation. Parameters of other types, such as models, can only be set from Python.
_OPTION_TYPES = {
    "str": {},
    "bool": {"action": argparse.BooleanOptionalAction},
    "int": {"type": int},
    "float": {"type": float},
    "date": {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
    "Sequence[str]": {"nargs": "*"},
    "Sequence[int]": {"nargs": "*", "type": int},
}
_MAX_DISPLAY_ROWS = 20


def build_parser(jobs: Mapping[str, Callable]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "spendcast", description="Run one job on the tables of a data folder."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        subparser.add_argument("data_dir", help="folder that holds the input tables")
        subparser.add_argument(
            "--result", help="store the returned table in this new Parquet folder"
        )
        subparser.add_argument(
            "--local", action="store_true", help="use a session tuned for one machine"
        )
        _add_job_options(subparser, job)
    return parser


def main(argv: Sequence[str] | None = None, jobs: Mapping[str, Callable] = JOBS) -> int:
    options = vars(build_parser(jobs).parse_args(argv))
    job_name = options.pop("job")
    result_path = options.pop("result")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("spendcast").setLevel(logging.INFO)
    spark = (
        local_session()
        if options.pop("local")
        else get_cluster_session(f"spendcast {job_name}")
    )
    try:
        result_df = jobs[job_name](spark, **options)
    except InputError as error:
        print(f"spendcast: {error}", file=sys.stderr)
        return 1
    if result_path:
        result_df.write.parquet(result_path)
    else:
        result_df.show(_MAX_DISPLAY_ROWS, truncate=40)
    return 0


def _add_job_options(subparser: argparse.ArgumentParser, job: Callable) -> None:
    for parameter in list(inspect.signature(job).parameters.values())[2:]:
        option_kwargs = _OPTION_TYPES.get(parameter.annotation.removesuffix(" | None"))
        if option_kwargs is not None:
            flag = "--" + parameter.name.replace("_", "-")
            subparser.add_argument(
                flag,
                default=parameter.default,
                help="default: %(default)s",
                **option_kwargs,
            )
