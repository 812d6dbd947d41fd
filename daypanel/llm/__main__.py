"""Run a corpus processing job on a data directory."""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Sequence

from pyspark.sql import SparkSession

from daypanel.errors import DaypanelError
from daypanel.llm import jobs
from daypanel.plans.catalog import get_job_summary, takes

JOBS = (
    jobs.quality_verdicts,
    jobs.predicted_languages,
    jobs.toxicity_scores,
    jobs.target_likeness,
    jobs.deduplicated_lines,
    jobs.near_duplicates,
    jobs.benchmark_leaks,
    jobs.token_files,
    jobs.packing_layout,
)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="python -m daypanel.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        job_parser = subparsers.add_parser(
            job.__name__, help=get_job_summary(job), description=inspect.getdoc(job)
        )
        job_parser.add_argument(
            "--data", required=True, help="the folder of input tables"
        )
        job_parser.add_argument(
            "--output", required=True, help="a new folder for the result"
        )
        job_parser.set_defaults(job=job)
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run a job and write its output to ``result``. Return 0, or 1 on a configuration or data error."""
    options = _build_parser().parse_args(argv)
    spark = SparkSession.builder.appName("daypanel").getOrCreate()
    job_kwargs = {"output": options.output} if takes(options.job, "output") else {}
    try:
        options.job(spark, options.data, **job_kwargs).write.parquet(
            f"{options.output}/result"
        )
    except DaypanelError as error:
        print(error, file=sys.stderr)
        return 1
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
