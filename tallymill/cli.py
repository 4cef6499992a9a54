"""Command-line interface: one subcommand per job, with arguments derived from the job's signature."""

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Callable, Sequence
from types import ModuleType, NoneType
from typing import get_args

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tallymill import files
from tallymill.errors import JobError
from tallymill.jobs import (
    links,
    models,
    posts,
    streams,
    summaries,
    titles,
    upserts,
    visits,
)
from tallymill.jobs.result import JobResult
from tallymill.plans import graph as graph_queries
from tallymill.plans import links as link_queries
from tallymill.plans import models as model_queries
from tallymill.plans import posts as post_queries
from tallymill.plans import streams as stream_queries
from tallymill.plans import titles as title_queries
from tallymill.plans import visits as visit_queries
from tallymill.session import build_session
from tallymill.sinks.parquet import write_and_count


def _discover_functions(
    modules: Sequence[ModuleType], return_type: type
) -> dict[str, Callable]:
    """Return the public functions defined in ``modules`` that are annotated with ``return_type``, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__
        and not name.startswith("_")
        and function.__annotations__.get("return") is return_type
    }


QUERIES = _discover_functions(
    [
        title_queries,
        link_queries,
        graph_queries,
        visit_queries,
        post_queries,
        stream_queries,
        model_queries,
    ],
    DataFrame,
)


def query(spark: SparkSession, name: str, data_dir: str, output_path: str) -> JobResult:
    """Run a named query over a dataset folder and write its result as a Parquet table."""
    if name not in QUERIES:
        raise JobError(
            f"there is no query {name!r}; choose from {', '.join(sorted(QUERIES))}"
        )
    files.require_paths_absent(spark, output_path)
    result = QUERIES[name](spark, data_dir)
    return JobResult(result, {"rows": write_and_count(result, output_path)})


JOBS = {
    **_discover_functions(
        [titles, links, visits, posts, upserts, summaries, streams, models], JobResult
    ),
    "query": query,
}


def _add_argument(
    subparser: argparse.ArgumentParser, parameter: inspect.Parameter
) -> None:
    """Add a job parameter to ``subparser``: as an option if keyword-only, otherwise as a positional argument."""
    arg_type = next(
        hint
        for hint in get_args(parameter.annotation) or [parameter.annotation]
        if hint is not NoneType
    )
    option = "--" + parameter.name.replace("_", "-")
    if parameter.kind is not parameter.KEYWORD_ONLY:
        subparser.add_argument(parameter.name, type=arg_type)
    elif arg_type is bool:
        subparser.add_argument(option, action="store_true")
    elif parameter.default is parameter.empty:
        subparser.add_argument(option, type=arg_type, required=True)
    else:
        subparser.add_argument(
            option,
            type=arg_type,
            default=parameter.default,
            help="default: %(default)s",
        )


def _format_query_list() -> str:
    return "\n".join(
        [
            "queries:",
            *(
                f"  {name:30}{inspect.getdoc(QUERIES[name])}"
                for name in sorted(QUERIES)
            ),
        ]
    )


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with a subcommand for each job."""
    parser = argparse.ArgumentParser(
        "tallymill", description="Analytics for titles, links, visitor logs and posts."
    )
    subparsers = parser.add_subparsers(dest="job", required=True, metavar="JOB")
    for name, job in JOBS.items():
        description = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            name,
            help=description.splitlines()[0],
            description=description,
            epilog=_format_query_list() if job is query else None,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )
        for parameter in list(inspect.signature(job).parameters.values())[1:]:
            _add_argument(subparser, parameter)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job, print its metrics as a line of JSON and return the exit status."""
    arguments = vars(build_parser().parse_args(argv))
    job_name = arguments.pop("job")
    logging.basicConfig()
    logging.getLogger("tallymill").setLevel(logging.INFO)
    try:
        result = JOBS[job_name](build_session(f"tallymill {job_name}"), **arguments)
    except (JobError, ValueError, AnalysisException) as error:
        print(f"{job_name}: {error}", file=sys.stderr)
        return 1
    print(json.dumps(result.metrics))
    return 0
