"""Load, check and query a warehouse of flights and airport weather."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from skyledger import schemas
from skyledger.analytics.filters import FlightFilter
from skyledger.audits.quality import QualityError, enforce_quality
from skyledger.catalog import named_queries
from skyledger.documents import DOCUMENTS
from skyledger.models import flight_risk
from skyledger.operators.hourly_weather import current_hourly_weather
from skyledger.plans.backfill import backfill_weather_gaps
from skyledger.plans.corrections import apply_flight_corrections
from skyledger.plans.flights import load_and_account, reload_quarantined
from skyledger.plans.publish import export_json, monthly_totals, publish_flights
from skyledger.plans.refresh import refresh_warehouse, stage_feeds
from skyledger.session import build_session
from skyledger.sources.landing import Landing
from skyledger.sources.scratch import scratch_scope
from skyledger.sources.warehouse import TABLES, Warehouse
from skyledger.streaming import ingest, matching, monitors
from skyledger.streaming.runner import stream_folder

log = logging.getLogger(__name__)

_LANDING_STREAMS = {
    "flights": ingest.ingest_flight_files,
    "weather": ingest.ingest_weather_files,
}
# The streams that read Parquet drop folders, and the schema of each folder that they take.
_FOLDER_STREAMS = {
    "weather": (ingest.ingest_weather, [schemas.WEATHER_FEED]),
    "scoreboard": (monitors.keep_carrier_scoreboard, [schemas.FLIGHTS]),
    "storm-alerts": (monitors.raise_storm_alerts, [schemas.FLIGHTS]),
    "reject-rates": (monitors.watch_reject_rates, [schemas.FLIGHT_FEED]),
    "match": (
        matching.match_flights_to_weather,
        [schemas.FLIGHTS, schemas.WEATHER_OBSERVATIONS],
    ),
}
_MODELS = {
    "late-arrivals": flight_risk.predict_late_arrivals,
    "weather-cancellations": flight_risk.predict_weather_cancellations,
}


def _open_warehouse(args: argparse.Namespace) -> Warehouse:
    return Warehouse.open(args.spark, args.warehouse)


def _open_landing(args: argparse.Namespace) -> Landing:
    return Landing(args.spark, args.landing, args.row_number_field, args.multiline)


def _refresh(args: argparse.Namespace) -> None:
    """Load everything that has landed, then run the quality checks."""
    refresh_warehouse(
        _open_landing(args),
        Warehouse(args.spark, args.warehouse),
        rescan_loaded=not args.new_files_only,
    )


def _stage(args: argparse.Namespace) -> None:
    """Copy the landed files into the raw feed tables, for audits and trial loads."""
    stage_feeds(_open_landing(args), Warehouse(args.spark, args.warehouse))


def _ingest(args: argparse.Namespace) -> None:
    """Load flight or station files as a stream, as they land."""
    _LANDING_STREAMS[args.feed](
        _open_landing(args), _open_warehouse(args), args.interval
    ).awaitTermination()


def _correct(args: argparse.Namespace) -> None:
    """Update stored flights from re-sent rows in the landed files."""
    changes = apply_flight_corrections(
        _open_warehouse(args), _open_landing(args).flight_feed()
    )
    log.info("The outcome of %d flights changed", changes.count())


def _reload(args: argparse.Namespace) -> None:
    """Load the quarantined rows of the landed files whose airports and carrier are known by now."""
    recovered = reload_quarantined(
        _open_warehouse(args), _open_landing(args).flight_feed()
    )
    log.info("%d flights were recovered", recovered.count())


def _account(args: argparse.Namespace) -> None:
    """Load the landed flight files and show what became of every file in the folder."""
    _output_result(
        load_and_account(_open_warehouse(args), _open_landing(args)).orderBy(
            "file_name"
        ),
        args,
    )


def _backfill(args: argparse.Namespace) -> None:
    """Load the landed readings of the stations and days on which stored flights lack weather."""
    _output_result(
        backfill_weather_gaps(_open_warehouse(args), _open_landing(args)).orderBy(
            "airport_code"
        ),
        args,
    )


def _check(args: argparse.Namespace) -> None:
    """Run the quality checks."""
    enforce_quality(_open_warehouse(args))


def _publish(args: argparse.Namespace) -> None:
    """Publish the flights in monthly folders and print the control totals."""
    for month in (
        monthly_totals(publish_flights(_open_warehouse(args), args.month))
        .orderBy("flight_month")
        .collect()
    ):
        print(*(f"{name}={value}" for name, value in month.asDict().items()))


def _compact(args: argparse.Namespace) -> None:
    """Rewrite a table's many small writes as one, and print the folders that are no longer read."""
    table = _open_warehouse(args).table(args.table)
    table.compact(args.month)
    print(*table.superseded_folders(), sep="\n")


def _stream(args: argparse.Namespace) -> None:
    """Run a stream over folders into which Parquet files are dropped."""
    start, folder_schemas = _FOLDER_STREAMS[args.name]
    if len(args.input) != len(folder_schemas):
        raise SystemExit(
            f"The {args.name} stream takes {len(folder_schemas)} input folder(s)"
        )
    inputs = [
        stream_folder(args.spark, *source)
        for source in zip(args.input, folder_schemas, strict=True)
    ]
    start(*inputs, _open_warehouse(args), args.interval).awaitTermination()


def _train(args: argparse.Namespace) -> None:
    """Fit a model on the flights before a date, save it, and score the later flights."""
    warehouse = _open_warehouse(args)
    flights = warehouse.read("flights")
    hourly = current_hourly_weather(warehouse)
    print(_MODELS[args.model](flights, hourly, args.output, args.cutoff).quality)


def _report(args: argparse.Namespace) -> None:
    options = {
        option.name: getattr(args, option.name)
        for option in _get_document_options(args.document)
    }
    print(args.document(_open_warehouse(args), **options))


def _query(args: argparse.Namespace) -> None:
    """Run a named query."""
    _output_result(
        named_queries()[args.name](args.spark, args.warehouse, **dict(args.set)), args
    )


def _extract(args: argparse.Namespace) -> None:
    """Extract the flights that meet all the given filters."""
    flights = _open_warehouse(args).table("flights")
    wanted = FlightFilter(args.carrier, args.origin, args.dest)
    _output_result(
        (flights.read_dates([args.date]) if args.date else flights.read()).filter(
            wanted.matches()
        ),
        args,
    )


def _output_result(result: DataFrame, args: argparse.Namespace) -> None:
    if not args.output:
        result.show(args.rows, truncate=False)
    elif args.format == "json":
        export_json(result, args.output)
    else:
        result.write.parquet(args.output)


def _setting(text: str) -> tuple[str, str]:
    name, value = text.split("=", 1)
    return name, value


def _parameter(text: str) -> tuple[str, object]:
    name, value = _setting(text)
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0]


def _get_document_options(document: Callable) -> list[inspect.Parameter]:
    return list(inspect.signature(document).parameters.values())[1:]


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="skyledger", description=__doc__)
    commands = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    warehouse, landing, months, interval, output = (
        argparse.ArgumentParser(add_help=False) for _ in range(5)
    )
    warehouse.add_argument(
        "--warehouse", required=True, help="the folder that holds the tables"
    )
    warehouse.add_argument(
        "--conf",
        type=_setting,
        action="append",
        default=[],
        help="a Spark setting, NAME=VALUE",
    )
    landing.add_argument(
        "--landing", required=True, help="the folder in which the raw files arrive"
    )
    landing.add_argument(
        "--row-number-field",
        help="a column in which flight files number their own rows",
    )
    landing.add_argument(
        "--multiline", action="store_true", help="allow line breaks in quoted values"
    )
    months.add_argument(
        "--month",
        action="append",
        metavar="YYYY-MM",
        help="only this month; may be repeated",
    )
    interval.add_argument(
        "--interval",
        help="such as '5 minutes'; without it, stop when nothing new is left",
    )
    output.add_argument(
        "--output",
        help="a new folder for all rows of the result; without it, show the first",
    )
    output.add_argument("--format", choices=("parquet", "json"), default="parquet")
    output.add_argument("--rows", type=int, default=50, help="how many rows to show")

    def command(
        run: Callable, *shared: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        name = run.__name__.removeprefix("_")
        summary = _summary(run)
        subparser = commands.add_parser(
            name, parents=[warehouse, *shared], help=summary, description=summary
        )
        subparser.set_defaults(run=run)
        return subparser

    refresh = command(_refresh, landing)
    refresh.add_argument(
        "--new-files-only",
        action="store_true",
        help="do not reread completed flight files",
    )
    command(_stage, landing)
    command(_ingest, landing, interval).add_argument("feed", choices=_LANDING_STREAMS)
    command(_correct, landing)
    command(_reload, landing)
    command(_account, landing, output)
    command(_backfill, landing, output)
    command(_check)
    command(_publish, months)
    command(_compact, months).add_argument("table", choices=TABLES)

    stream = command(_stream, interval)
    stream.add_argument("name", choices=_FOLDER_STREAMS)
    stream.add_argument(
        "--input",
        nargs="+",
        required=True,
        help="the drop folder; for match, flights then readings",
    )

    train = command(_train)
    train.add_argument("model", choices=_MODELS)
    train.add_argument(
        "--cutoff", type=date.fromisoformat, required=True, metavar="YYYY-MM-DD"
    )
    train.add_argument(
        "--output", required=True, help="a new folder for the model and the scores"
    )

    report = commands.add_parser(
        "report", help="Answer a standard question as a JSON document."
    )
    documents = report.add_subparsers(dest="report", required=True, metavar="REPORT")
    for document in DOCUMENTS:
        one = documents.add_parser(
            document.__name__.replace("_", "-"),
            parents=[warehouse],
            help=_summary(document),
        )
        one.set_defaults(run=_report, document=document)
        for option in _get_document_options(document):
            flag = f"--{option.name.replace('_', '-')}"
            one.add_argument(
                flag, default=option.default, required=option.default is option.empty
            )

    extract = command(_extract, output)
    for code in ("--carrier", "--origin", "--dest"):
        extract.add_argument(code)
    extract.add_argument("--date", type=date.fromisoformat, metavar="YYYY-MM-DD")

    query = command(_query, output)
    query.add_argument(
        "name", choices=named_queries(), metavar="NAME", help="see the list command"
    )
    query.add_argument(
        "--set",
        type=_parameter,
        action="append",
        default=[],
        help="a parameter, such as offset=0",
    )
    commands.add_parser("list", help="List the named queries.")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The exit status is 1 if a quality check failed and 2 for a wrong call or path."""
    args = _parser().parse_args(argv)
    if args.command == "list":
        for name, query in named_queries().items():
            print(f"{name:32}{_summary(query)}")
        return 0

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("skyledger").setLevel(logging.INFO)
    args.spark = SparkSession.getActiveSession() or build_session(dict(args.conf))
    try:
        with scratch_scope(args.spark):
            args.run(args)
    except (QualityError, FileNotFoundError) as error:
        log.error("%s", error)
        return 1 if isinstance(error, QualityError) else 2
    return 0
