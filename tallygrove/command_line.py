"""Command-line argument parsing and job dispatch."""

import argparse
import inspect
from collections.abc import Iterable, Sequence

from pyspark.sql import SparkSession

from tallygrove.plans.catalog import Job


def _build_parser(program: str, jobs: Iterable[Job]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog=program, description="Run a ready-made job.")
    subparsers = parser.add_subparsers(title="jobs", metavar="JOB", required=True)
    for name, job in sorted((job.__name__, job) for job in jobs):
        description = inspect.getdoc(job)
        summary = description.splitlines()[0].replace("%", "%%")
        subparser = subparsers.add_parser(name, help=summary, description=description)
        subparser.set_defaults(job=job, out_dir=None)
        _, source_param, *extra_params = inspect.signature(job).parameters
        subparser.add_argument(
            "source", metavar=source_param.upper(), help="the folder to read"
        )
        if extra_params:
            subparser.add_argument(
                "--out-dir", help="where the job keeps state, models and reports"
            )
        subparser.add_argument(
            "--result", help="write the result to this new Parquet folder"
        )
    return parser


def run_job(program: str, jobs: Iterable[Job], argv: Sequence[str] | None) -> None:
    """Run the selected job, then write its result as Parquet or show the first rows."""
    args = _build_parser(program, jobs).parse_args(argv)
    spark = SparkSession.builder.appName(
        f"tallygrove {args.job.__name__}"
    ).getOrCreate()
    job_kwargs = {"out_dir": args.out_dir} if args.out_dir else {}
    result_df = args.job(spark, args.source, **job_kwargs)
    if args.result:
        result_df.write.parquet(args.result)
    else:
        result_df.show()
