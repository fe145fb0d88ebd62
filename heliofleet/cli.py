"""The command line: one subcommand per job."""

import argparse
import inspect
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date

from pyspark.sql import SparkSession

from heliofleet.operators.audits import ConstraintError
from heliofleet.plans import analysis, append, load, merge, run_all, views
from heliofleet.plans.dashboard import Dashboard, refresh_dashboard
from heliofleet.plans.fleet import Fleet
from heliofleet.queries.catalog import discover_queries
from heliofleet.queries.feeds import read_feeds
from heliofleet.session import build_session
from heliofleet.settings import Settings
from heliofleet.sources.stamps import StaleOutputError
from heliofleet.sources.store import Reports, Store
from heliofleet.streaming import alerts, feeds, files, flags, last_seen
from heliofleet.streaming.runner import read_table_stream
from heliofleet.tables import GENERATION, GENERATION_FEED, WEATHER_FEED

Command = Callable[[SparkSession, argparse.Namespace], Reports]

# The folders that commands take. Those in STORES reach the command as a Store.
FOLDER_HELP = {
    "exports": "folder of the plants' CSV files",
    "feeds": "folder with generation_feed.parquet and weather_feed.parquet",
    "inbox": "folder to watch: for CSV files, or for Parquet files under <table>.parquet/",
    "store": "folder of the base tables",
    "output": "folder for the results",
}
STORES = ("inbox", "store", "output")
STREAMS = (
    "files",
    "clean-generation",
    "readings",
    "hourly-energy",
    "last-seen",
    "flags",
    "alerts",
)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job and print the first rows of its reports. Returns 1 if its input broke a constraint or was stale."""
    parser = build_parser()
    args = parser.parse_args(argv)
    if args.command is stream and args.job in ("flags", "alerts") and not args.store:
        parser.error(f"the {args.job} stream needs --store")
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("heliofleet").setLevel(logging.INFO)
    args.settings = Settings(
        **{
            field.name: getattr(args, field.name, field.default)
            for field in fields(Settings)
        }
    )
    spark = build_session()
    for name in STORES:
        if getattr(args, name, None):
            setattr(args, name, Store(spark, getattr(args, name)))
    try:
        reports = args.command(spark, args)
    except (ConstraintError, StaleOutputError) as error:
        print(f"Refused before any write: {error}", file=sys.stderr)
        return 1
    for name, rows in reports.items():
        print(f"\n{name}")
        if rows.isEmpty():
            print("(no rows)")
        else:
            rows.show(args.rows, truncate=False)
    return 0


def explore(spark: SparkSession, args: argparse.Namespace) -> Reports:
    """Profile and preview CSV exports."""
    return load.explore_exports(args.exports, args.output)


def load_files(spark: SparkSession, args: argparse.Namespace) -> Reports:
    """Replace the base tables with the content of CSV exports."""
    return load.load_exports(args.exports, args.store, args.settings, args.strict)


def load_feeds(spark: SparkSession, args: argparse.Namespace) -> Reports:
    """Replace the base tables with the content of the raw feeds."""
    reports = load.load_feeds(
        *read_feeds(spark, args.feeds), args.store, args.settings, args.strict
    )
    return reports | args.store.save_reports(
        {"control_totals": load.control_totals(args.store)}
    )


def append_plants(spark: SparkSession, args: argparse.Namespace) -> Reports:
    """Add the feeds' new plants to the base tables."""
    return append.append_new_plants(
        *read_feeds(spark, args.feeds), args.store, args.settings, args.strict
    )


def merge_feeds(spark: SparkSession, args: argparse.Namespace) -> Reports:
    """Merge new, late and re-sent readings into the base tables."""
    return merge.merge_late_readings(
        *read_feeds(spark, args.feeds), args.store, args.settings, args.strict
    )


def restate(spark: SparkSession, args: argparse.Namespace) -> Reports:
    """Merge the feeds and upsert the published daily performance."""
    restated = merge.restate_daily_performance(
        *read_feeds(spark, args.feeds), args.store, args.output, args.settings
    )
    return args.output.save_reports(
        {"restated_days": restated.filter("change != 'unchanged'")}
    )


def check_quality(spark: SparkSession, args: argparse.Namespace) -> Reports:
    """Run the six data-quality checks."""
    return analysis.check_quality(args.store, args.output, args.settings)


def model(spark: SparkSession, args: argparse.Namespace) -> Reports:
    """Fit capacities and store every daylight reading's expected power."""
    return analysis.model_performance(args.store, args.output, args.settings)


def flag(spark: SparkSession, args: argparse.Namespace) -> Reports:
    """Publish daily performance, flagged days and inverter summaries; run 'model' first."""
    return analysis.flag_issues(args.store, args.output, args.settings)


def dashboard(spark: SparkSession, args: argparse.Namespace) -> Reports:
    """Refresh the dashboard's tables; run 'flag' first."""
    return {
        "plants": refresh_dashboard(args.store, args.output, args.settings).plants()
    }


def show_plant(spark: SparkSession, args: argparse.Namespace) -> Reports:
    """Look up one plant in the dashboard's tables."""
    page = Dashboard.under(args.output)
    parts = (page.plants, page.daily_energy, page.inverters, page.flags)
    return {part.__name__: part(args.plant) for part in parts}


def show_inverter(spark: SparkSession, args: argparse.Namespace) -> Reports:
    """Look up one inverter's days, or its power curve on one day, in the dashboard's tables."""
    page = Dashboard.under(args.output)
    return (
        {"curve": page.curve(args.inverter, args.day)}
        if args.day
        else {"days": page.days(args.inverter)}
    )


def run(spark: SparkSession, args: argparse.Namespace) -> Reports:
    """Run everything from CSV exports to the dashboard, going on where a stopped run left off."""
    return {
        "fleet_findings": run_all.run_all(
            args.exports, args.output, args.settings, args.strict
        )
    }


def sql(spark: SparkSession, args: argparse.Namespace) -> Reports:
    """Answer a SQL statement over the named views."""
    views.register_views(args.store, args.settings, args.output)
    return {
        "result": views.run_query(
            spark, args.statement, dict(pair.split("=", 1) for pair in args.bind)
        )
    }


def query(spark: SparkSession, args: argparse.Namespace) -> Reports:
    """Run a ready-made query and store its result as a report."""
    function = discover_queries()[args.name]
    accepted = inspect.signature(function).parameters
    options = {
        name: getattr(args, name) for name in ("settings", "output") if name in accepted
    }
    return args.output.save_reports(
        {args.name: function(spark, args.store.root, **options)}
    )


def stream(spark: SparkSession, args: argparse.Namespace) -> Reports:
    """Run a streaming job on what lands in a folder."""
    inbox = args.inbox
    output = args.output
    settings = args.settings
    every = args.every
    match args.job:
        case "files":
            running = files.start_file_loader(inbox.root, output, settings, every)
        case "clean-generation":
            running = feeds.start_clean_generation(
                read_table_stream(inbox, GENERATION_FEED), output, every
            )
        case "readings":
            both = read_table_stream(inbox, GENERATION_FEED), read_table_stream(
                inbox, WEATHER_FEED
            )
            running = feeds.start_labelled_readings(*both, output, settings, every)
        case "hourly-energy":
            running = feeds.start_hourly_energy(
                read_table_stream(inbox, GENERATION_FEED), output, settings, every
            )
        case "last-seen":
            running = last_seen.start_last_seen(
                read_table_stream(inbox, GENERATION_FEED), output, every
            )
        case "flags":
            capacity = Fleet.of(args.store, settings).capacity
            running = flags.start_flagged_days(
                read_table_stream(inbox, GENERATION),
                args.store,
                capacity,
                output,
                settings,
                every,
            )
        case "alerts":
            running = alerts.start_outage_alerts(
                read_table_stream(inbox, GENERATION),
                args.store,
                output,
                settings,
                every,
            )
    running.awaitTermination()
    return {}


def build_parser() -> argparse.ArgumentParser:
    """The parser for all commands. A command is named after its function, and described by its docstring."""
    parser = argparse.ArgumentParser(
        prog="heliofleet", description="Performance analytics for solar fleets."
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(
        command: Command, *folders: str, tunable: bool = True, loads: bool = False
    ) -> argparse.ArgumentParser:
        sub = commands.add_parser(
            command.__name__.replace("_", "-"),
            help=command.__doc__,
            description=command.__doc__,
        )
        sub.set_defaults(command=command)
        for name in folders:
            sub.add_argument(name, help=FOLDER_HELP[name])
        sub.add_argument(
            "--rows", type=int, default=20, help="rows to print of each report"
        )
        if loads:
            sub.add_argument(
                "--strict",
                action="store_true",
                help="refuse the whole load over a single unusable row",
            )
        for field in fields(Settings) if tunable else ():
            option = f"--{field.name.replace('_', '-')}"
            sub.add_argument(
                option,
                type=field.type,
                default=field.default,
                metavar="X",
                help="default: %(default)s",
            )
        return sub

    add(run, "exports", "output", loads=True)
    add(explore, "exports", "output", tunable=False)
    add(load_files, "exports", "store", loads=True)
    for command in (load_feeds, append_plants, merge_feeds):
        add(command, "feeds", "store", loads=True)
    add(restate, "feeds", "store", "output")
    for command in (check_quality, model, flag, dashboard):
        add(command, "store", "output")
    add(show_plant, "output", tunable=False).add_argument("plant", type=int)

    sub = add(show_inverter, "output", tunable=False)
    sub.add_argument("inverter")
    sub.add_argument("day", nargs="?", type=date.fromisoformat)

    sub = add(sql, "store")
    sub.add_argument("statement")
    sub.add_argument(
        "--output",
        help="folder that 'model' and 'flag' wrote to, if that is not the store",
    )
    sub.add_argument(
        "--bind",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="value for a :NAME marker",
    )

    sub = add(query, "store", "output")
    sub.add_argument(
        "name",
        choices=discover_queries(),
        metavar="name",
        help="one of the queries below",
    )
    sub.epilog = "\n".join(
        f"{name}: {function.__doc__}" for name, function in discover_queries().items()
    )
    sub.formatter_class = argparse.RawDescriptionHelpFormatter

    sub = add(stream, "inbox", "output")
    sub.add_argument("job", choices=STREAMS)
    sub.add_argument("--store", help=f"{FOLDER_HELP['store']}, for flags and alerts")
    sub.add_argument(
        "--every",
        help="keep running at this interval, such as '5 minutes'; by default stop when done",
    )
    return parser
