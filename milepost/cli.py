"""Fleet telemetry jobs. Exits with 1 if a quality check fails, and 2 if a job cannot run."""

from __future__ import annotations

import argparse
import logging
import sys
from argparse import Namespace
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import SparkSession

from milepost.errors import MilepostError
from milepost.operators.audits import ingest_profile
from milepost.operators.faults import FAULTS
from milepost.plans import publishing, warehouse
from milepost.plans.audit import run_audit
from milepost.plans.compaction import compact_bronze
from milepost.plans.delivery import accept_delivery
from milepost.plans.erasure import erase_vehicles
from milepost.plans.incremental import apply_delivery
from milepost.plans.intake import recover_events
from milepost.plans.refresh import Refresh
from milepost.queries.catalog import all_queries
from milepost.session import get_session
from milepost.sources.bronze import write_bronze
from milepost.sources.report import QualityFailure, QualityReport
from milepost.sources.tables import read_table
from milepost.streaming import alerts, layers, sessions
from milepost.streaming.feed import run_available_now, read_arrivals

STREAMING_JOBS = {
    "bronze": layers.live_bronze,
    "silver": layers.live_silver,
    "vehicle-miles": layers.live_vehicle_miles,
    "hourly-trend": layers.live_hourly_trend,
    "trips": sessions.live_trips,
    "silences": sessions.live_silences,
    "scenario-alerts": alerts.live_scenario_alerts,
    "brake-takeovers": alerts.live_brake_takeovers,
    "quality": lambda arrivals, folder: alerts.live_quality_monitor(
        {"inbox": arrivals}, folder
    ),
}


def _print_report(report: QualityReport) -> None:
    for check in report.checks:
        print(f"{check.status:<5} {check.name:<28} {check.detail}")
    print(f"{report.overall_status:<5} run of {report.run_ts.isoformat()}")


def _refresh(spark: SparkSession, args: Namespace) -> None:
    """Run everything, from landing a delivery to the quality report."""
    feed = read_table(spark, args.input)
    if args.fault:
        feed = FAULTS[args.fault](feed, args.seed)
    options = {"record": args.record, "resume": args.resume, "by_date": args.by_date}
    _print_report(Refresh(feed, args.root, args.as_of, **options).run())


def _audit(spark: SparkSession, args: Namespace) -> None:
    """Run all checks on the stored layers."""
    _print_report(run_audit(spark, args.root, args.as_of, args.record))


def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Replace a bronze folder with a delivery."""
    stored = write_bronze(read_table(spark, args.input), args.bronze)
    ingest_profile(stored).filter("scope = 'all'").drop("scope", "date").show()


def _build(spark: SparkSession, args: Namespace) -> None:
    """Build silver and gold from bronze, without gates."""
    warehouse.build_warehouse(spark, args.bronze, args.root, args.by_date).show()


def _silver(spark: SparkSession, args: Namespace) -> None:
    """Build only the silver table."""
    print(
        f"{warehouse.build_silver(spark, args.bronze, args.silver, args.by_date)} events"
    )


def _gold(spark: SparkSession, args: Namespace) -> None:
    """Build only the star schema."""
    star = warehouse.build_gold(spark, args.silver, args.gold, args.by_date)
    warehouse.row_counts(warehouse.star_tables(star)).show()


def _metric(spark: SparkSession, args: Namespace) -> None:
    """Compute the safety metric into the gold folder."""
    publishing.build_metric(spark, args.gold).show(100)


def _mine(spark: SparkSession, args: Namespace) -> None:
    """Mine the three scenario lists."""
    lists = publishing.mine_scenarios(spark, args.gold, args.scenarios)
    warehouse.row_counts(lists).show(truncate=False)


def _dashboard(spark: SparkSession, args: Namespace) -> None:
    """Prepare the chart-ready tables."""
    tables = publishing.build_dashboard(spark, args.gold, args.scenarios, args.output)
    warehouse.row_counts(tables).show()


def _deliver(spark: SparkSession, args: Namespace) -> None:
    """Merge a named delivery into a warehouse that is new or laid out by date."""
    apply_delivery(read_table(spark, args.input), args.root, args.name, args.gated)


def _accept(spark: SparkSession, args: Namespace) -> None:
    """Gate a named delivery, merge it, and publish the metric and the scenario lists."""
    _print_report(accept_delivery(read_table(spark, args.input), args.root, args.name))


def _compact(spark: SparkSession, args: Namespace) -> None:
    """Merge the small files in bronze's date folders."""
    print(
        f"{len(compact_bronze(spark, args.bronze, args.target_mib << 20))} dates rewritten"
    )


def _erase(spark: SparkSession, args: Namespace) -> None:
    """Erase the vehicles listed in a table from every layer."""
    erase_vehicles(args.root, read_table(spark, args.vehicles))


def _clips(spark: SparkSession, args: Namespace) -> None:
    """Cut replayable clips around the mined events."""
    folders = args.silver, args.gold, args.output
    tables = publishing.build_clips(spark, *folders, args.before, args.after)
    warehouse.row_counts(tables).show()


def _recover(spark: SparkSession, args: Namespace) -> None:
    """Fill missing positions and weather from each event's trip."""
    recover_events(spark, args.silver, args.output).groupBy("recovered").count().show()


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Run a live job on the Parquet files that arrive in a folder."""
    job = STREAMING_JOBS[args.job](
        read_arrivals(spark, args.inbox, args.max_files), args.folder
    )
    if args.every:
        job.trigger(processingTime=args.every).start().awaitTermination()
    else:
        run_available_now(job)


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a ready-made query on a folder of input tables."""
    result = all_queries()[args.name](spark, args.data_dir)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=40)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="milepost", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        run: Callable[[SparkSession, Namespace], None], *arguments: str, parents=()
    ):
        name = run.__name__.lstrip("_")
        own = commands.add_parser(
            name, help=run.__doc__, description=run.__doc__, parents=parents
        )
        own.set_defaults(run=run)
        for argument in arguments:
            own.add_argument(argument)
        return own

    layout = argparse.ArgumentParser(add_help=False)
    layout.add_argument(
        "--by-date", action="store_true", help="allow merging deliveries later"
    )
    checked = argparse.ArgumentParser(add_help=False)
    checked.add_argument(
        "--as-of", type=datetime.fromisoformat, help="ISO 8601; default: now"
    )
    checked.add_argument(
        "--no-record",
        dest="record",
        action="store_false",
        help="keep the run out of the baseline",
    )

    refresh = command(_refresh, "input", "root", parents=[checked, layout])
    refresh.add_argument(
        "--resume", action="store_true", help="skip what this run has finished"
    )
    refresh.add_argument(
        "--fault", choices=FAULTS, help="plant a fault, to see it caught"
    )
    refresh.add_argument(
        "--seed", type=int, default=0, help="picks the rows of the fault"
    )
    command(_audit, "root", parents=[checked])
    command(_ingest, "input", "bronze")
    command(_build, "bronze", "root", parents=[layout])
    command(_silver, "bronze", "silver", parents=[layout])
    command(_gold, "silver", "gold", parents=[layout])
    command(_metric, "gold")
    command(_mine, "gold", "scenarios")
    command(_dashboard, "gold", "scenarios", "output")
    deliver = command(_deliver, "input", "root", "name")
    deliver.add_argument(
        "--no-gates", dest="gated", action="store_false", help="accept any values"
    )
    command(_accept, "input", "root", "name")
    compact = command(_compact, "bronze")
    compact.add_argument(
        "--target-mib", type=int, default=128, help="the size of file to aim at"
    )
    command(_erase, "root", "vehicles")
    command(_recover, "silver", "output")
    clips = command(_clips, "silver", "gold", "output")
    for side in ("before", "after"):
        clips.add_argument(
            f"--{side}", type=float, default=30, help=f"seconds {side} each event"
        )

    stream = command(_stream, "inbox", "folder")
    stream.add_argument("job", choices=STREAMING_JOBS)
    stream.add_argument(
        "--every", help="such as '10 minutes'; default: catch up and stop"
    )
    stream.add_argument("--max-files", type=int, help="the most files in one batch")
    query = command(_query, "data_dir")
    query.add_argument(
        "name", choices=sorted(all_queries()), metavar="name", help="%(choices)s"
    )
    query.add_argument(
        "--output", help="a new folder for the result; default: show the first rows"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("milepost").setLevel(logging.INFO)
    try:
        args.run(get_session(), args)
    except QualityFailure as failure:
        _print_report(failure.report)
        print(failure, file=sys.stderr)
        return 1
    except MilepostError as error:
        print(error, file=sys.stderr)
        return 2
    return 0
