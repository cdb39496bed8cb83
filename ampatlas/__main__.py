"""Command-line interface for batch and streaming ingestion, running jobs and SQL queries."""

import argparse
import inspect
import logging
from collections.abc import Sequence
from dataclasses import asdict
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ampatlas.operators.spatial.sql_functions import FUNCTIONS
from ampatlas.plans import ingest, streams, views
from ampatlas.plans.catalog import JOBS
from ampatlas.plans.study import Study
from ampatlas.plans.updating import update_study_from_deliveries
from ampatlas.session import start_session
from ampatlas.settings import DEFAULTS
from ampatlas.storage.store import StoredTable
from ampatlas.streaming.arrivals import watch_session_files, watch_table

INGEST_LOADERS = {
    "all": ingest.load_subfolders,
    "sessions": ingest.load_sessions,
    "registry": ingest.load_registry,
    "registry-update": ingest.update_registry,
    "census": ingest.load_census,
    "boundaries": ingest.load_boundaries,
    "land-cover": ingest.load_land_cover,
    "roads": ingest.load_roads,
}


def month(text: str) -> date:
    """Parse ``YYYY-MM`` into the first day of that month."""
    return date.fromisoformat(f"{text}-01")


def name_and_value(text: str) -> tuple[str, str]:
    """Parse ``NAME=VALUE`` into a (name, value) pair."""
    name, value = text.split("=", 1)
    return name, value


def _add_study_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument(
        "--data", dest="data_dir", required=True, help="the folder of the input tables"
    )
    parser.add_argument(
        "--output",
        dest="output_dir",
        help="the folder for stored layers, results and exports",
    )
    settings_group = parser.add_argument_group("settings")
    for name, default in asdict(DEFAULTS).items():
        is_multi_value = isinstance(default, tuple)
        values = default if is_multi_value else (default,)
        value_type = type(values[0]) if values else str
        settings_group.add_argument(
            f"--{name.replace('_', '-')}",
            type=date.fromisoformat if value_type is date else value_type,
            nargs=(
                ("*" if value_type is str else len(values)) if is_multi_value else None
            ),
            metavar=value_type.__name__.upper(),
            help=f"default: {' '.join(map(str, values)) or 'none'}",
        )


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="ampatlas", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(name: str, help_text: str) -> argparse.ArgumentParser:
        return subparsers.add_parser(
            name, help=help_text, argument_default=argparse.SUPPRESS
        )

    add_command("list", "show all jobs, views and SQL functions")

    load_parser = add_command("load", "load a folder of delivered files")
    load_parser.add_argument("kind", choices=INGEST_LOADERS)
    load_parser.add_argument("folder")
    load_parser.add_argument("target", help="the folder of the input tables")
    load_parser.add_argument(
        "--month",
        type=month,
        metavar="YYYY-MM",
        help="sessions: the month that the files deliver",
    )
    load_parser.add_argument(
        "--layer", help="boundaries, land-cover: the GeoPackage layer"
    )

    update_parser = add_command(
        "update", "carry new session files and workbooks through to the pressure table"
    )
    update_parser.add_argument("sessions_folder")
    update_parser.add_argument("registry_folder")
    _add_study_arguments(update_parser)

    stream_parser = add_command(
        "stream", "keep a table current with what arrives in a folder"
    )
    stream_parser.add_argument(
        "table", choices=("raw-sessions", "clean-sessions", "station-months")
    )
    stream_parser.add_argument(
        "inbox",
        help="CSV deliveries for raw-sessions, otherwise Parquet files of charge records",
    )
    stream_parser.add_argument(
        "target",
        help="the folder of the tables; station-months reads the registry from it",
    )
    stream_parser.add_argument(
        "--every",
        default=None,
        help='an interval such as "5 minutes"; by default stop when idle',
    )

    run_parser = add_command("run", "run a job")
    run_parser.add_argument("job", choices=JOBS, metavar="job")
    run_parser.add_argument(
        "--months",
        type=month,
        nargs="+",
        metavar="YYYY-MM",
        help="clean_session_months: only these",
    )
    run_parser.add_argument(
        "--strict",
        action="store_true",
        help="quality_checks: fail if a rule is violated",
    )
    run_parser.add_argument(
        "--refresh",
        action="store_true",
        help="station_land_cover: rebuild the stored table",
    )
    run_parser.add_argument(
        "--sessions-folder", help="refresh_demand_summaries: the delivered CSV files"
    )
    _add_study_arguments(run_parser)

    sql_parser = add_command("sql", "query the views")
    sql_parser.add_argument("statement")
    sql_parser.add_argument(
        "--param",
        type=name_and_value,
        action="append",
        metavar="NAME=VALUE",
        default=[],
    )
    _add_study_arguments(sql_parser)
    return parser


def _stream(
    spark: SparkSession, table: str, inbox: str, target: str, every: str | None
) -> DataFrame:
    if table == "raw-sessions":
        return streams.stream_session_files(
            watch_session_files(spark, inbox), target, every
        )
    records = watch_table(spark, inbox, "charge_sessions")
    if table == "clean-sessions":
        return streams.stream_session_upserts(records, target, every)
    return streams.stream_station_months(
        records, Study(spark, target).computed(Study.supply), target, every
    )


def _run_command(spark: SparkSession, command: str, **options) -> DataFrame:
    if command == "load":
        return INGEST_LOADERS[options.pop("kind")](spark, **options)
    if command == "update":
        return update_study_from_deliveries(spark, **options)
    if command == "stream":
        return _stream(spark, **options)
    if command == "sql":
        statement = options.pop("statement")
        parameters = dict(options.pop("param"))
        return views.run_sql(Study(spark, **options), statement, **parameters)
    job_name = options.pop("job")
    result = JOBS[job_name](spark, **options)
    if "output_dir" in options:
        return StoredTable(
            spark, f"{options['output_dir']}/results/{job_name}"
        ).replace(result)
    return result


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command; ``argv`` defaults to the process's arguments."""
    parser = _parser()
    options = vars(parser.parse_args(argv))
    if options["command"] == "list":
        for name, job in JOBS.items():
            print(f"{name:30}{inspect.getdoc(job).splitlines()[0].replace('``', '')}")
        print(f"\nviews: {', '.join(views.VIEWS)}\n")
        for name, function in FUNCTIONS.items():
            print(f"{name:30}{function.purpose}")
        return
    if handler := JOBS.get(options.get("job")) or INGEST_LOADERS.get(
        options.get("kind")
    ):
        handler_options = {
            "month",
            "layer",
            "months",
            "strict",
            "refresh",
            "sessions_folder",
        }.intersection(options)
        if unsupported := handler_options.difference(
            inspect.signature(handler).parameters
        ):
            parser.error(
                f"--{min(unsupported)} does not apply to {options.get('job') or options['kind']}"
            )
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("ampatlas").setLevel(logging.INFO)
    _run_command(start_session(), **options).show(truncate=30)


if __name__ == "__main__":
    main()
