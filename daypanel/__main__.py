"""The command line: the staged forecast run, and any of the ready-made jobs."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from daypanel.errors import DaypanelError, SettingsError
from daypanel.plans import catalog, studies
from daypanel.plans.capitals import comparison
from daypanel.plans.staged import STAGES, run
from daypanel.settings import read_sections, read_settings
from daypanel.sources.storage import save_table

log = logging.getLogger("daypanel")


def _session() -> SparkSession:
    return SparkSession.builder.appName("daypanel").getOrCreate()


def _forecast(options: argparse.Namespace) -> None:
    settings = read_settings(options.config)
    forecast = run(
        _session(), settings, options.stage, options.with_earlier, options.force
    )
    if "evaluate" in forecast.outcomes:
        comparison(forecast).show(truncate=False)


def _list(_: argparse.Namespace) -> None:
    for name, job in catalog.jobs().items():
        print(f"{name:<28} {catalog.purpose(job)}")


def _describe(options: argparse.Namespace) -> None:
    print(inspect.getdoc(catalog.jobs()[options.job]))


def _run(options: argparse.Namespace) -> None:
    job = catalog.jobs()[options.job]
    given = {"output": options.output} if catalog.takes(job, "output") else {}
    if options.config:
        if not catalog.takes(job, "sections"):
            raise SettingsError(f"{options.job} takes no configuration")
        given["sections"] = read_sections(options.config)
    result = job(_session(), options.data, **given)
    if options.output:
        result = save_table(result, f"{options.output}/result")
    result.show(truncate=40)


def _compare(options: argparse.Namespace) -> None:
    folders = {folder: folder for folder in options.folders}
    for report in (studies.compare_runs, studies.leading_features):
        rows = report(_session(), folders)
        rows.orderBy(rows.columns).show(10 * len(folders), truncate=False)


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="daypanel", description=__doc__)
    commands = parser.add_subparsers(required=True)

    forecast = commands.add_parser("forecast", help="run the capital cohort's forecast")
    forecast.add_argument(
        "--config", required=True, help="a YAML or JSON configuration file"
    )
    forecast.add_argument("--stage", default="all", choices=["all", *STAGES])
    forecast.add_argument(
        "--with-earlier", action="store_true", help="also run what it needs"
    )
    forecast.add_argument(
        "--force", action="store_true", help="run finished stages again"
    )
    forecast.set_defaults(command=_forecast)

    commands.add_parser("list", help="say what each job does").set_defaults(
        command=_list
    )

    named = argparse.ArgumentParser(add_help=False)
    named.add_argument(
        "job", choices=catalog.jobs(), metavar="JOB", help="a name from 'list'"
    )
    describe = commands.add_parser(
        "describe", parents=[named], help="say more about one job"
    )
    describe.set_defaults(command=_describe)

    job = commands.add_parser(
        "run", parents=[named], help="run one job and show its first rows"
    )
    job.add_argument("--data", required=True, help="the folder of input tables")
    job.add_argument(
        "--output", help="a folder for the job's tables and its whole result"
    )
    job.add_argument(
        "--config", help="a configuration file, for the jobs of the capital cohort"
    )
    job.set_defaults(command=_run)

    compare = commands.add_parser("compare", help="compare finished forecast runs")
    compare.add_argument(
        "folders", nargs="+", metavar="FOLDER", help="the output folder of a run"
    )
    compare.set_defaults(command=_compare)
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    """Run a command. Returns 0 on success and 1 for a fault in settings or data."""
    options = _parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        options.command(options)
    except DaypanelError as error:
        log.error("%s", error)
        return 1
    return 0


if __name__ == "__main__":
    raise SystemExit(main())
