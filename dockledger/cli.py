"""Command-line interface. Each job is a subcommand with arguments derived from its signature."""

import argparse
import inspect
import logging
from collections.abc import Callable, Iterable, Sequence
from importlib import import_module
from types import ModuleType

from pyspark.sql import DataFrame

from dockledger.errors import DockledgerError
from dockledger.session import build_session
from dockledger.streaming.efficiency import refresh_efficiency
from dockledger.streaming.freshness import refresh_site_status
from dockledger.streaming.records import append_records
from dockledger.streaming.totals import refresh_totals, refresh_workbook_totals

log = logging.getLogger(__name__)

Job = Callable[..., DataFrame]

JOB_MODULES = (
    "ingest dashboard surgical published quality reports history estimates".split()
)
STREAMING_JOBS = (
    refresh_totals,
    refresh_workbook_totals,
    append_records,
    refresh_efficiency,
    refresh_site_status,
)


def get_module_jobs(module: ModuleType) -> dict[str, Job]:
    """Return the public functions defined in a module, keyed by name."""
    return {
        name: job
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }


def get_batch_jobs() -> dict[str, Job]:
    """Return the batch jobs from all ``JOB_MODULES``, keyed by name."""
    modules = [
        import_module(f"dockledger.plans.{package}.jobs") for package in JOB_MODULES
    ]
    return {
        name: job for module in modules for name, job in get_module_jobs(module).items()
    }


def build_parser(jobs: Iterable[Job] | None = None) -> argparse.ArgumentParser:
    """Build an argument parser for the given jobs, defaulting to the waste reporting jobs."""
    parser = argparse.ArgumentParser(prog="dockledger", description="Run one job.")
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for job in jobs or (*get_batch_jobs().values(), *STREAMING_JOBS):
        description = inspect.getdoc(job).replace("``", "")
        subparser = subparsers.add_parser(
            job.__name__, help=description.splitlines()[0], description=description
        )
        _, *parameters = inspect.signature(job).parameters.values()
        for parameter in parameters:
            _add_argument(subparser, parameter)
        subparser.add_argument(
            "--save", help="write the result to this new Parquet folder"
        )
        subparser.set_defaults(job=job)
    return parser


def main(argv: Sequence[str] | None = None, jobs: Iterable[Job] | None = None) -> int:
    arguments = vars(build_parser(jobs).parse_args(argv))
    job = arguments.pop("job")
    output_path = arguments.pop("save")
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("dockledger").setLevel(logging.INFO)
    try:
        result = job(build_session(job.__name__), **arguments)
    except DockledgerError as error:
        log.error("%s", error)
        return 1
    if output_path:
        result.write.parquet(output_path)
    else:
        result.show(truncate=60)
    return 0


def _add_argument(
    parser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    default = parameter.default
    option = f"--{parameter.name.replace('_', '-')}"
    if default is parameter.empty:
        parser.add_argument(parameter.name)
    elif default is None:
        parser.add_argument(option)
    elif isinstance(default, bool):
        parser.add_argument(
            option, default=default, action=argparse.BooleanOptionalAction
        )
    else:
        kwargs = (
            {"nargs": "+"} if isinstance(default, tuple) else {"type": type(default)}
        )
        parser.add_argument(
            option, default=default, help="default: %(default)s", **kwargs
        )
