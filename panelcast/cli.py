"""Command-line interface. Run ``panelcast <command> --help`` for details on each command."""

from __future__ import annotations

import argparse
import functools
import inspect
import json
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession
from pyspark.sql.functions import col, count, desc, explode

from panelcast import streaming
from panelcast.jobs import JOBS
from panelcast.session import build_session
from panelcast.settings import DEFAULT_SETTINGS, Settings
from panelcast.sources import sheets
from panelcast.sources.drops import LoadedFeed
from panelcast.sources.inputs import InputError, Inputs
from panelcast.sources.intake import FAULTY, FeedIntake
from panelcast.sources.outputs import write_table
from panelcast.sources.schemas import SCHEMAS
from panelcast.sources.storage import join_path

log = logging.getLogger(__name__)

CONSUMERS = {
    "panel": streaming.LivePanel,
    "distinct_lines": streaming.DistinctLines,
    "city_prices": streaming.CityPrices,
    "site_readiness": streaming.SiteReadiness,
    "arrivals": streaming.ArrivalMonitor,
    "price_alerts": streaming.PriceAlerts,
}
STATIC_TABLES = {"panel": ["market_molecules"], "price_alerts": ["panel_feed"]}


def _build_settings(args: argparse.Namespace) -> Settings:
    remaps = (
        DEFAULT_SETTINGS.retired_prefixes if args.remaps is None else tuple(args.remaps)
    )
    try:
        return Settings(
            market=args.market,
            channel=args.channel,
            baseline_year=args.baseline_year,
            current_year=args.current_year,
            quarters=tuple(args.quarters),
            min_months=args.min_months,
            growth_bounds=tuple(args.growth_bounds),
            cap_quantile=args.cap_quantile,
            retired_prefixes=remaps,
        )
    except ValueError as error:
        raise SystemExit(f"panelcast: {error}") from error


def _run_job(spark: SparkSession, args: argparse.Namespace) -> None:
    job_params = inspect.signature(args.job).parameters
    options = {
        name: getattr(args, name)
        for name in ("markets", "scenarios")
        if getattr(args, name, None)
    }
    if "settings" in job_params:
        options["settings"] = _build_settings(args)
    if "output_dir" in job_params:
        options["output_dir"] = args.output
    result_df = args.job(spark, args.input, **options)
    if args.output and "output_dir" not in job_params:
        result_df = write_table(result_df, join_path(args.output, args.job.__name__))
    result_df.show(truncate=False)


def stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Consume the feed files that arrive in an inbox folder."""
    static_dfs = [
        Inputs(spark, args.input)[name] for name in STATIC_TABLES.get(args.consumer, ())
    ]
    consumer = CONSUMERS[args.consumer](
        spark, join_path(args.output, args.consumer), *static_dfs, _build_settings(args)
    )
    consumer.start(args.inbox, args.files_per_batch, args.interval).awaitTermination()
    consumer.result().show(truncate=False)


def load_drops(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load text drops of the feed into a table; with --input, also create the input table panel_feed from it."""
    loaded_feed = LoadedFeed(spark, args.table)
    loaded_feed.load(args.drops, args.only)
    if args.input:
        Inputs(spark, args.input).create("panel_feed", loaded_feed.rows())
    loaded_feed.control_totals().orderBy(desc("date")).show(truncate=False)
    loaded_feed.quarantine().groupBy("drop").agg(count("*").alias("quarantined")).show(
        truncate=False
    )


def admit_feed_files(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest new Parquet files from an inbox into the feed table; with --input, also create panel_feed from it.

    If any pending file has a missing column or a type mismatch, nothing is ingested and the command fails.
    """
    intake = FeedIntake(spark, args.table)
    report_df = intake.admit(args.inbox)
    intake.monthly_summary(report_df).orderBy(desc("arrival_month")).show(
        truncate=False
    )
    for (name,) in report_df.filter("resized").select("name").toLocalIterator():
        log.warning(
            "%s has changed since it was admitted, and was not read again", name
        )
    errors_df = (
        report_df.filter(col("status") == FAULTY)
        .select("name", explode("faults.problem"))
        .orderBy("name")
    )
    for name, problem in errors_df.toLocalIterator():
        log.error("%s: %s", name, problem)
    if not errors_df.isEmpty():
        raise InputError("no file was admitted")
    if args.input:
        Inputs(spark, args.input).create("panel_feed", intake.rows())


def import_sheet(spark: SparkSession, args: argparse.Namespace) -> None:
    """Create an input table from a sheet that was saved as CSV."""
    sheet_df = sheets.read_sheet(
        spark, args.table, args.file, args.header_row, dict(args.header)
    )
    Inputs(spark, args.input).create(args.table, sheet_df)


def import_doses(spark: SparkSession, args: argparse.Namespace) -> None:
    """Create the input table daily_doses from the dose chart and the sheets of manual matches."""
    manual_paths = {
        f"manual{number}": path for number, path in enumerate(args.manual, start=1)
    }
    doses_df = sheets.read_dose_sheets(spark, args.chart, manual_paths, args.header_row)
    Inputs(spark, args.input).create("daily_doses", doses_df)


def import_master(spark: SparkSession, args: argparse.Namespace) -> None:
    """Create the input table master_lines from the pipe-delimited pack and corporation files."""
    master_df = sheets.read_master_files(spark, args.pack_file, args.corp_file)
    Inputs(spark, args.input).create("master_lines", master_df)


def _remap(text: str) -> tuple[str, str]:
    old_prefix, _, new_prefix = text.partition("=")
    return old_prefix, new_prefix


def _add_settings_arguments(subparser: argparse.ArgumentParser) -> None:
    group = subparser.add_argument_group("what to deliver")
    for name in ("market", "channel", "baseline_year", "current_year"):
        group.add_argument(
            f"--{name.replace('_', '-')}",
            default=getattr(DEFAULT_SETTINGS, name),
            help="default: %(default)s",
        )
    group.add_argument(
        "--quarters",
        nargs="+",
        default=DEFAULT_SETTINGS.quarters,
        help="default: %(default)s",
    )

    add_option = functools.partial(
        subparser.add_argument_group("the method").add_argument,
        help="default: %(default)s",
    )
    add_option("--min-months", type=int, default=DEFAULT_SETTINGS.min_months)
    add_option(
        "--growth-bounds",
        type=float,
        nargs=2,
        metavar=("LOW", "HIGH"),
        default=DEFAULT_SETTINGS.growth_bounds,
    )
    add_option("--cap-quantile", type=float, default=DEFAULT_SETTINGS.cap_quantile)
    default_remaps = " ".join(map("=".join, DEFAULT_SETTINGS.retired_prefixes))
    add_option(
        "--remaps",
        type=_remap,
        nargs="*",
        metavar="OLD=NEW",
        help=f"all retired product prefixes; default: {default_remaps}",
    )


def build_parser() -> argparse.ArgumentParser:
    """Build the parser with one subcommand per batch job, plus the streaming and ingestion subcommands."""
    parser = argparse.ArgumentParser(
        prog="panelcast", description="Project a sales panel to the full market."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        func: Callable, handler: Callable | None = None
    ) -> argparse.ArgumentParser:
        doc = inspect.getdoc(func).replace("``", "")
        subparser = subparsers.add_parser(
            func.__name__, help=doc.splitlines()[0].replace("%", "%%"), description=doc
        )
        needs_input = func not in (load_drops, admit_feed_files)
        subparser.add_argument(
            "--input", required=needs_input, help="folder of the input tables"
        )
        subparser.set_defaults(run=handler or func, job=func)
        return subparser

    for job in JOBS:
        job_params = inspect.signature(job).parameters
        subparser = add_command(job, _run_job)
        subparser.add_argument(
            "--output",
            required="output_dir" in job_params,
            help="folder to write the result into",
        )
        if "settings" in job_params:
            _add_settings_arguments(subparser)
        if "markets" in job_params:
            subparser.add_argument(
                "--markets", nargs="+", help="replace only these markets"
            )
        if "scenarios" in job_params:
            subparser.add_argument(
                "--scenarios",
                type=json.loads,
                help='JSON such as {"strict": {"min_months": 3}}',
            )

    subparser = add_command(stream)
    subparser.add_argument("consumer", choices=CONSUMERS)
    subparser.add_argument(
        "--inbox", required=True, help="folder in which feed files arrive"
    )
    subparser.add_argument(
        "--output", required=True, help="folder for each consumer's table and progress"
    )
    subparser.add_argument(
        "--interval",
        help="keep running and look for files this often, such as '5 minutes'",
    )
    subparser.add_argument("--files-per-batch", type=int)
    _add_settings_arguments(subparser)

    subparser = add_command(load_drops)
    subparser.add_argument("drops", help="folder with one subfolder per drop")
    subparser.add_argument(
        "--table", required=True, help="folder of the loaded drops and their quarantine"
    )
    subparser.add_argument("--only", nargs="+", help="load only these drops")

    subparser = add_command(admit_feed_files)
    subparser.add_argument(
        "inbox", help="folder with one subfolder per month of arrival"
    )
    subparser.add_argument("--table", required=True, help="folder of the stored feed")

    subparser = add_command(import_sheet)
    subparser.add_argument(
        "table",
        choices=sorted(SCHEMAS.keys() - {"panel_feed", "master_lines", "daily_doses"}),
    )
    subparser.add_argument("file")
    subparser.add_argument("--header-row", type=int, default=1)
    subparser.add_argument(
        "--header", nargs=2, action="append", default=[], metavar=("TITLE", "COLUMN")
    )

    subparser = add_command(import_doses)
    subparser.add_argument("chart")
    subparser.add_argument("manual", nargs="*")
    subparser.add_argument("--header-row", type=int, default=1, help="of the chart")

    subparser = add_command(import_master)
    subparser.add_argument("pack_file")
    subparser.add_argument("corp_file")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("panelcast").setLevel(logging.INFO)
    try:
        args.run(build_session(f"panelcast {args.job.__name__}"), args)
    except InputError as error:
        raise SystemExit(f"panelcast: {error}") from error
