"""Command-line interface. Run with ``python -m halfstar`` or ``spark-submit halfstar/__main__.py``."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from dataclasses import is_dataclass, replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from halfstar.plans import (
    audits,
    diagnostics,
    effects,
    exploration,
    features,
    holdouts,
    ingest,
    learners,
    maintenance,
    promotion,
    scoring,
    sketches,
    study,
    trends,
    tuning,
)
from halfstar.session import get_spark_session
from halfstar.sources.outputs import EXPORT_OPTIONS, export
from halfstar.sources.tables import MOVIE_COLUMNS, to_ddl_schema
from halfstar.streaming import jobs as streams

JOB_MODULES = (
    ingest,
    features,
    audits,
    holdouts,
    exploration,
    trends,
    sketches,
    effects,
    tuning,
    scoring,
    diagnostics,
    learners,
    study,
    maintenance,
    promotion,
    streams,
)


def get_available_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return jobs by name: public functions whose first parameters are ``spark`` and either ``data_dir`` or ``path``."""
    return {
        name: function
        for module in JOB_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2]
        in (["spark", "data_dir"], ["spark", "path"])
    }


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and show or export the resulting DataFrame."""
    parser = _build_parser()
    options = parser.parse_args(argv)
    if options.command == "list":
        for name, job in get_available_jobs().items():
            print(f"{name:26}{inspect.getdoc(job).splitlines()[0]}")
        return
    if options.command == "run":
        try:
            options.parameters = _parse_job_parameters(options)
        except (TypeError, ValueError) as error:
            parser.error(str(error))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("halfstar").setLevel(logging.INFO)
    result_df = options.action(
        SparkSession.getActiveSession() or get_spark_session(options.master), options
    )
    if options.export:
        export(result_df, options.export, options.format)
    else:
        result_df.orderBy(result_df.columns).show(options.rows, truncate=60)


def _build_parser() -> argparse.ArgumentParser:
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--export",
        metavar="PATH",
        help="write the result to this new folder instead of showing it",
    )
    common_parser.add_argument(
        "--format",
        choices=sorted(EXPORT_OPTIONS),
        default="parquet",
        help="format of the export",
    )
    common_parser.add_argument(
        "--rows", type=int, default=25, help="how many rows to show"
    )
    common_parser.add_argument(
        "--master", help="Spark master, if spark-submit doesn't supply one"
    )
    output_help = "folder for the tables that the job writes; reuse it to resume"

    parser = argparse.ArgumentParser(
        prog="halfstar", description="Rating analytics on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="list the jobs")

    run_parser = subparsers.add_parser(
        "run", parents=[common_parser], help="run one job"
    )
    run_parser.add_argument(
        "--output", help=f"{output_help}; required for a job that writes"
    )
    run_parser.add_argument("job", choices=list(get_available_jobs()), metavar="job")
    run_parser.add_argument(
        "input", help="the data folder, or for an ingest job the text file"
    )
    run_parser.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=JSON",
        help="a parameter of the job",
    )
    run_parser.set_defaults(action=_run_job)

    study_parser = subparsers.add_parser(
        "study",
        parents=[common_parser],
        help="run or resume the whole study on two text files",
    )
    study_parser.add_argument("--output", required=True, help=output_help)
    study_parser.add_argument("ratings_path")
    study_parser.add_argument("movies_path")
    study_parser.add_argument(
        "--explore",
        action="store_true",
        help="also write the report and the figures' data",
    )
    defaults = study.StudySettings()
    study_parser.add_argument(
        "--share",
        type=float,
        default=defaults.share,
        help="the share that each draw holds out",
    )
    study_parser.add_argument(
        "--grid",
        type=float,
        nargs="+",
        default=defaults.grid,
        help="the lambdas to try",
    )
    study_parser.add_argument(
        "--goal", type=float, default=defaults.goal, help="the validation error to beat"
    )
    study_parser.set_defaults(action=_run_study)

    score_parser = subparsers.add_parser(
        "score", parents=[common_parser], help="predict a batch with a published model"
    )
    score_parser.add_argument(
        "model_dir", help="the output folder of publish_tuned_model"
    )
    score_parser.add_argument(
        "batch_path", help="a Parquet table with user_id, movie_id and rated_at"
    )
    score_parser.add_argument("movies_path", help="the catalogue as a Parquet table")
    score_parser.set_defaults(action=_score)
    return parser


def _parse_job_parameters(options: argparse.Namespace) -> dict[str, Any]:
    """Parse and validate the selected job's keyword arguments before a Spark session is started."""
    job_params = inspect.signature(get_available_jobs()[options.job]).parameters
    job_kwargs: dict[str, Any] = (
        {"output_dir": options.output} if options.output else {}
    )
    if "output_dir" in job_params and not options.output:
        raise ValueError(f"{options.job} writes tables, so it needs --output")
    for setting in options.set:
        name, _, raw_value = setting.partition("=")
        job_kwargs[name] = json.loads(raw_value)
    for name, value in job_kwargs.items():
        if name not in list(job_params)[2:]:
            raise ValueError(f"{options.job} takes no {name}")
        if is_dataclass(job_params[name].default):
            job_kwargs[name] = replace(job_params[name].default, **value)
    return job_kwargs


def _run_job(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    return get_available_jobs()[options.job](spark, options.input, **options.parameters)


def _run_study(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    settings = study.StudySettings(options.share, options.grid, options.goal)
    return study.run_study(
        spark,
        options.ratings_path,
        options.movies_path,
        options.output,
        settings,
        options.explore,
    )


def _score(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    movies_df = spark.read.schema(to_ddl_schema(MOVIE_COLUMNS)).parquet(
        options.movies_path
    )
    return scoring.score_batch(
        spark.read.parquet(options.batch_path), movies_df, options.model_dir
    )
