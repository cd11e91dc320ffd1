"""Command-line interface: one subcommand per job, with options derived from its parameters."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Sequence
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from starloom.ingest.load import LoadError
from starloom.jobs import JOBS, JOBS_BY_CATEGORY, Job
from starloom.models.facts import UnreadableDateError
from starloom.plans.build import BuildError
from starloom.session import build_session
from starloom.sources.database import Database
from starloom.sources.raw import SourceError
from starloom.streaming.runner import Pace

log = logging.getLogger("starloom")

# argparse settings for each parameter type annotation. Mappings are passed as JSON.
_ARGUMENT_KWARGS_BY_TYPE = {
    "str": {},
    "int": {"type": int},
    "float": {"type": float},
    "bool": {"action": argparse.BooleanOptionalAction},
    "date": {"type": date.fromisoformat, "metavar": "YYYY-MM-DD"},
    "datetime": {"type": datetime.fromisoformat, "metavar": "TIME"},
    "Sequence[str]": {"nargs": "+"},
    "Sequence[date]": {
        "nargs": "+",
        "type": date.fromisoformat,
        "metavar": "YYYY-MM-DD",
    },
    "Sequence[int]": {"nargs": "+", "type": int},
}
_JSON_ARGUMENT_KWARGS = {"type": json.loads, "metavar": "JSON"}

_ALIASES = {"compact": "compact_warehouse"}

# Help text for a job's positional argument, keyed by parameter name.
_PATH_ARGUMENT_HELP = {
    "folder": "folder of CSV files",
    "source": "folder or database of raw tables",
    "database": "folder or name of a database",
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run a command and return its exit code: 1 if it fails or reports a failed check, else 0."""
    options = vars(build_parser().parse_args(argv))
    command = options.pop("command")
    if command == "jobs":
        print(describe_jobs())
        return 0
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    log.setLevel(logging.INFO)
    master, show_rows, output = (
        options.pop(name, None) for name in ("master", "show", "output")
    )
    spark = spark or build_session(master)
    try:
        result = (
            run_sql(spark, **options)
            if command == "sql"
            else run_job(spark, command, options)
        )
    except (BuildError, LoadError, SourceError, UnreadableDateError) as error:
        log.error("%s", error)
        return 1
    if output:
        result.write.parquet(output)
    if show_rows:
        result.show(show_rows, truncate=False)
    return int("passed" in result.columns and not result.where("NOT passed").isEmpty())


def run_job(spark: SparkSession, name: str, options: dict) -> DataFrame:
    job = JOBS[_ALIASES.get(name, name)]
    parameters = inspect.signature(job).parameters
    if "run_time" in parameters:
        options.setdefault("run_time", datetime.now(timezone.utc))
    if "require_written" in parameters:
        options.setdefault("require_written", True)
    if "pace" in parameters:
        options["pace"] = Pace(
            **{key: options.pop(key) for key in vars(Pace()) if key in options}
        )
    return job(spark, **options)


def run_sql(spark: SparkSession, database: str, statement: str) -> DataFrame:
    """Register the database's tables as temp views and run a Spark SQL statement."""
    db = Database(spark, database)
    for table in db.tables():
        db.read(table).createOrReplaceTempView(table)
    return spark.sql(statement)


def describe_jobs() -> str:
    lines = []
    for category, jobs in JOBS_BY_CATEGORY.items():
        lines += [
            "",
            category,
            *(f"  {job.__name__:<30}{_get_job_summary(job)}" for job in jobs),
        ]
    return "\n".join(lines[1:])


def build_parser() -> argparse.ArgumentParser:
    session_parser = argparse.ArgumentParser(add_help=False)
    session_parser.add_argument(
        "--master", help="Spark master, unless spark-submit sets it"
    )
    common = argparse.ArgumentParser(add_help=False, parents=[session_parser])
    common.add_argument(
        "--show", type=int, default=20, metavar="N", help="rows to print"
    )
    common.add_argument(
        "--output", metavar="PATH", help="a new folder for the result as Parquet"
    )

    parser = argparse.ArgumentParser(
        prog="starloom", epilog="`starloom jobs` lists all jobs."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")
    subparsers.add_parser("jobs", help="list the jobs, each of which is a command")
    sql = subparsers.add_parser(
        "sql", parents=[common], help="query a database with Spark SQL"
    )
    sql.add_argument("database")
    sql.add_argument("statement")
    for name, job in JOBS.items():
        job_parser = subparsers.add_parser(
            name,
            aliases=[alias for alias, job_name in _ALIASES.items() if job_name == name],
            parents=[common],
            description=inspect.getdoc(job),
            formatter_class=argparse.RawDescriptionHelpFormatter,
            argument_default=argparse.SUPPRESS,
        )
        _add_job_arguments(job_parser, job)
    return parser


def _add_job_arguments(parser: argparse.ArgumentParser, job: Job) -> None:
    _, path_param, *optional_params = inspect.signature(job).parameters.values()
    parser.add_argument(path_param.name, help=_PATH_ARGUMENT_HELP[path_param.name])
    for parameter in optional_params:
        if parameter.name == "pace":
            parser.add_argument(
                "--every", help="keep running at this interval, as '5 minutes'"
            )
            parser.add_argument("--max-files", type=int, help="most files in one batch")
            continue
        default = {"run_time": "now", "require_written": True}.get(
            parameter.name, parameter.default
        )
        kwargs = _ARGUMENT_KWARGS_BY_TYPE.get(
            parameter.annotation.removesuffix(" | None"), _JSON_ARGUMENT_KWARGS
        )
        flag = "--" + parameter.name.replace("_", "-")
        parser.add_argument(flag, help=f"default: {default}", **kwargs)


def _get_job_summary(job: Job) -> str:
    return inspect.getdoc(job).partition("\n")[0]
