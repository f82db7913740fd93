"""Fire-incident response analytics. A source is headered CSV unless its name ends in .parquet."""

from __future__ import annotations

import inspect
import sys
from argparse import ArgumentError, ArgumentParser, Namespace
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from turnout.catalog import all_jobs
from turnout.plans.borough.reports import run_borough_analysis
from turnout.plans.maps.markers import run_map
from turnout.plans.settings import DEFAULT_SETTINGS, Settings
from turnout.plans.zips.reports import (
    compute_dispersion,
    run_nyc_zip_report,
    run_sf_zip_report,
)
from turnout.session import build_session
from turnout.sources.csv_files import OPTION_PREFIX, MultilineRecordError, write_csv
from turnout.sources.layouts import NYC, SF, MissingColumnsError
from turnout.sources.sf_stations import STATION_ZIPS
from turnout.sources.tables import write_table
from turnout.streaming.feeds import TriggerConfig
from turnout.streaming.landing import ingest_landing_folder


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    arguments = _parse_key_value().parse_args(argv)
    if arguments.command == "list":
        for name, job_fn in all_jobs().items():
            print(f"{name:33}{inspect.getdoc(job_fn).splitlines()[0]}")
        return 0
    try:
        spark = SparkSession.getActiveSession() or build_session(arguments.master)
        with _build_parser(spark, getattr(arguments, "csv_option", [])):
            for result_df in arguments.run(spark, arguments):
                result_df.show(arguments.rows, truncate=False)
    except (
        MissingColumnsError,
        MultilineRecordError,
        FileNotFoundError,
        ArgumentError,
    ) as error:
        print(f"turnout: {error}", file=sys.stderr)
        return 1
    return 0


@contextmanager
def _build_parser(
    spark: SparkSession, options: Sequence[tuple[str, str]]
) -> Iterator[None]:
    """Apply reader options to every CSV source opened within this context."""
    for name, value in options:
        spark.conf.set(OPTION_PREFIX + name, value)
    try:
        yield
    finally:
        for name, _ in options:
            spark.conf.unset(OPTION_PREFIX + name)


def _parse_key_value() -> ArgumentParser:
    csv_parser = ArgumentParser(add_help=False)
    csv_parser.add_argument(
        "--csv-option",
        action="append",
        default=[],
        type=_pace_from_args,
        metavar="NAME=VALUE",
        help="option of Spark's CSV reader, such as multiLine=true",
    )
    settings_parser = ArgumentParser(add_help=False, parents=[csv_parser])
    years = [DEFAULT_SETTINGS.first_year, DEFAULT_SETTINGS.last_year]
    settings_parser.add_argument(
        "--years", nargs=2, type=int, default=years, metavar=("FIRST", "LAST")
    )
    settings_parser.add_argument(
        "--fence-factor", type=float, default=DEFAULT_SETTINGS.fence_factor, metavar="K"
    )
    settings_parser.add_argument(
        "--time-zone", metavar="ZONE", help="measure true elapsed time in this zone"
    )
    trigger_parser = ArgumentParser(add_help=False)
    trigger_parser.add_argument(
        "--every", metavar="INTERVAL", help="keep a stream running, e.g. '1 minute'"
    )
    trigger_parser.add_argument(
        "--files-per-batch", type=int, metavar="N", help="size of a stream's batches"
    )

    parser = ArgumentParser(prog="turnout", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit"
    )
    parser.add_argument(
        "--rows", type=int, default=20, help="how many result rows to show"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="List the jobs that `run` accepts.")

    def add_command(
        name: str, handler: Callable, *paths: str, parents: Sequence = ()
    ) -> ArgumentParser:
        help_text = handler.__doc__
        subparser = subparsers.add_parser(
            name, help=help_text, description=help_text, parents=parents
        )
        subparser.set_defaults(run=handler)
        for path in paths:
            subparser.add_argument(path)
        return subparser

    job_parser = add_command("run", _run_job, parents=[trigger_parser, settings_parser])
    job_parser.add_argument("job", choices=all_jobs(), metavar="job")
    job_parser.add_argument("data_dir")
    add_command(
        "boroughs",
        _publish_borough_reports,
        "incidents",
        "firehouses",
        "traffic",
        "output",
        parents=[settings_parser],
    )
    nyc_parser = add_command(
        "nyc-zips",
        _run_nyc_zip_report,
        "incidents",
        "firehouses",
        parents=[settings_parser],
    )
    sf_parser = add_command(
        "sf-zips", _run_sf_zip_report, "incidents", parents=[settings_parser]
    )
    station_group = sf_parser.add_mutually_exclusive_group()
    station_group.add_argument(
        "--stations", metavar="PATH", help="table to use for the built-in list"
    )
    station_group.add_argument(
        "--station", action="append", type=_pace_from_args, metavar="NUMBER=ZIP"
    )
    add_command(
        "map",
        _build_map_markers,
        "nyc_summary",
        "sf_summary",
        "output",
        parents=[csv_parser],
    )
    add_command("ingest", _ingest, "landing_dir", "output", parents=[trigger_parser])
    for command_parser in (job_parser, nyc_parser, sf_parser):
        command_parser.add_argument(
            "--output", metavar="FOLDER", help="where to write the result"
        )
    return parser


def _pace_from_args(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def _settings_from_args(arguments: Namespace) -> TriggerConfig:
    return TriggerConfig(
        files_per_batch=arguments.files_per_batch, interval=arguments.every
    )


def _settings(arguments: Namespace) -> Settings:
    return Settings(*arguments.years, arguments.fence_factor, arguments.time_zone)


def _run_job(spark: SparkSession, arguments: Namespace) -> list[DataFrame]:
    """Run a listed job on the tables of a data folder."""
    job_fn = all_jobs()[arguments.job]
    job_params = inspect.signature(job_fn).parameters
    settings = _settings(arguments)
    if settings != DEFAULT_SETTINGS and "settings" not in job_params:
        raise ArgumentError(
            None, f"{arguments.job} takes no years, fence factor or time zone"
        )
    options = {
        "output_dir": arguments.output,
        "pace": _settings_from_args(arguments),
        "settings": settings,
    }
    options = {name: value for name, value in options.items() if name in job_params}
    result_df = job_fn(spark, arguments.data_dir, **options)
    if arguments.output and "output_dir" not in job_params:
        result_df = write_table(result_df, arguments.output, arguments.job)
    return [result_df]


def _publish_borough_reports(
    spark: SparkSession, arguments: Namespace
) -> list[DataFrame]:
    """Publish the borough, severity and traffic reports as CSV."""
    sources = arguments.incidents, arguments.firehouses, arguments.traffic
    return [
        run_borough_analysis(
            spark, *sources, arguments.output, settings=_settings(arguments)
        )
    ]


def _run_nyc_zip_report(spark: SparkSession, arguments: Namespace) -> list[DataFrame]:
    """Show New York's ZIP report."""
    sources = arguments.incidents, arguments.firehouses
    report_df = run_nyc_zip_report(spark, *sources, settings=_settings(arguments))
    if arguments.output:
        write_csv(report_df, arguments.output, "nyc_zip_report")
    return []  # The job already prints its first rows.


def _run_sf_zip_report(spark: SparkSession, arguments: Namespace) -> list[DataFrame]:
    """Show San Francisco's ZIP report and how much its ZIPs differ."""
    station_overrides = [
        (int(number), zipcode) for number, zipcode in arguments.station or ()
    ]
    stations = arguments.stations or station_overrides or STATION_ZIPS.items()
    report_df = run_sf_zip_report(
        spark, arguments.incidents, stations, settings=_settings(arguments)
    )
    if arguments.output:
        write_csv(report_df, arguments.output, "sf_zip_report")
    return [report_df.orderBy("zipcode"), compute_dispersion(report_df)]


def _build_map_markers(spark: SparkSession, arguments: Namespace) -> list[DataFrame]:
    """Build the map's markers from the two saved ZIP summaries."""
    summary_paths = {NYC: arguments.nyc_summary, SF: arguments.sf_summary}
    return [run_map(spark, summary_paths, arguments.output)]


def _ingest(spark: SparkSession, arguments: Namespace) -> list[DataFrame]:
    """Load the new CSV files of a landing folder, each exactly once."""
    return [
        ingest_landing_folder(
            spark,
            arguments.landing_dir,
            arguments.output,
            _settings_from_args(arguments),
        )
    ]
