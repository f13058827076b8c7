"""Command-line interface with one subcommand per job, exposing the job's parameters as options."""

import argparse
import inspect
import json
from collections.abc import Callable, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame

from isobarn.functions.times import utc_now
from isobarn.plans import (
    document_reports,
    flat_checks,
    flat_loads,
    flows,
    forecasts,
    history_checks,
    history_loads,
    ingest,
    models,
    scheduled,
    stage_reports,
    task_reports,
)
from isobarn.session import session_builder
from isobarn.sources.tables import Tables
from isobarn.streaming import loads, monitors
from isobarn.streaming.follow import Pace
from isobarn.warehouse import Outcome, Warehouse

_JOB_MODULES = (
    flows,
    scheduled,
    ingest,
    flat_loads,
    history_loads,
    loads,
    monitors,
    forecasts,
    stage_reports,
    document_reports,
    flat_checks,
    history_checks,
    task_reports,
    models,
)


def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the job modules, keyed by name."""
    return {
        name: job
        for module in _JOB_MODULES
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser for `isobarn JOB DATA [options]`."""
    parser = argparse.ArgumentParser(
        prog="isobarn", description="Run one job on Spark."
    )
    subparsers = parser.add_subparsers(dest="job", metavar="JOB", required=True)
    for name, job in jobs().items():
        description = inspect.getdoc(job)
        _add_arguments(
            subparsers.add_parser(
                name, help=description.splitlines()[0], description=description
            ),
            job,
        )
    return parser


def _add_arguments(
    parser: argparse.ArgumentParser, job: Callable[..., DataFrame]
) -> None:
    _, data, *parameters = inspect.signature(job).parameters.values()
    parser.add_argument(
        "data",
        help=(
            "the folder to work on" if data.name == "folder" else "the folder of tables"
        ),
    )
    parser.add_argument(
        "--output",
        help="write the result to this new Parquet folder instead of showing its start",
    )
    if data.annotation == Tables:
        parser.add_argument(
            "--from-warehouse",
            action="store_true",
            help="read the tables of the warehouse at DATA",
        )
    for parameter in parameters:
        if parameter.name == "warehouse":
            parser.add_argument(
                "--warehouse", help="the warehouse to write to (default: a new one)"
            )
        elif parameter.name == "stage":
            parser.add_argument(
                "--stage",
                required=True,
                help="the folder that holds the announced files",
            )
        elif parameter.name == "pace":
            parser.add_argument(
                "--files-per-batch",
                type=int,
                help="the most input files in one micro-batch",
            )
            parser.add_argument(
                "--every",
                help="keep running, with a batch at this interval, such as '1 minute'",
            )
        else:
            flag = "--" + parameter.name.replace("_", "-")
            arg_type = type(parameter.default)
            if arg_type in (date, datetime):
                # No date or timestamp is a safe default for production tables, especially as a rollback cutoff.
                parser.add_argument(
                    flag,
                    type=arg_type.fromisoformat,
                    required=True,
                    help=f"like '{parameter.default}'",
                )
            else:
                default_json = json.dumps(parameter.default)
                parser.add_argument(
                    flag,
                    type=json.loads,
                    default=parameter.default,
                    help=f"default: {default_json}",
                )


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job named in the command-line arguments.

    To report status to a scheduler, load jobs print 'Done' or 'Skipped', or exit with the name of the failed step.
    """
    options = vars(build_parser().parse_args(argv))
    job_name = options.pop("job")
    data = options.pop("data")
    output_path = options.pop("output")
    spark = session_builder(f"isobarn {job_name}").getOrCreate()
    if options.pop("from_warehouse", False):
        data = Warehouse.existing(spark, data).tables()
    if "every" in options:
        options["pace"] = Pace(options.pop("files_per_batch"), options.pop("every"))
    if "warehouse" in options:
        options["warehouse"] = Warehouse(spark, options["warehouse"]).folder
        print(f"warehouse: {options['warehouse']}")

    started_at = utc_now()
    result_df = jobs()[job_name](spark, data, **options)
    if output_path:
        result_df.write.parquet(output_path)
    else:
        result_df.show()
    if "warehouse" in options or job_name == "clear_backlog":
        print(
            _get_run_outcome(
                Warehouse(spark, options.get("warehouse", data)).run_log.since(
                    started_at
                )
            )
        )


def _get_run_outcome(runs: Sequence[dict]) -> Outcome:
    """Derive the job's outcome from the run log, since a job returns its table even if a run was blocked."""
    if failed_runs := [run for run in runs if run["run_state"] == "FAILED"]:
        raise SystemExit(
            f"Failed: {failed_runs[-1]['task_name']}: {failed_runs[-1]['error_message']}"
        )
    return (
        Outcome.SKIPPED
        if {run["run_state"] for run in runs} == {"SKIPPED"}
        else Outcome.DONE
    )
