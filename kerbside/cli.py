"""The command line: one subcommand per job."""

import argparse
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from kerbside.functions.transport import BUS
from kerbside.operators.supply import known_calls
from kerbside.plans import (
    compaction,
    downloads,
    export,
    ingest,
    publish,
    relay,
    revision,
)
from kerbside.plans.build import Build, BuildError, build_warehouse, refresh_live
from kerbside.queries.catalogue import QUERIES
from kerbside.session import create_session
from kerbside.settings import Mode, Settings
from kerbside.sources import fetched, streams
from kerbside.sources.boundaries import read_feature_collections
from kerbside.sources.storage import pin
from kerbside.sources.timetable import HeaderError
from kerbside.sources.warehouse import LayoutError, Warehouse
from kerbside.streaming import (
    consumer,
    delay_board,
    distinct,
    monitors,
    refresh,
    upsert,
)
from kerbside.streaming.jobs import StreamingJob, await_jobs

log = logging.getLogger(__name__)

_STREAMING_JOBS = (
    "delay-mart",
    "latest-updates",
    "distinct-messages",
    "route-delays",
    "feed-health",
    "vehicles",
)


class Run:
    """One invocation. Each public method is a subcommand, and its docstring is the help text."""

    def __init__(self, spark: SparkSession, args: argparse.Namespace) -> None:
        self.spark, self.args = spark, args
        self.raw = Warehouse(spark, args.raw)
        self.warehouse = Warehouse(spark, args.warehouse or f"{args.raw}/warehouse")
        given = {
            field.name: getattr(args, field.name, None) for field in fields(Settings)
        }
        self.settings = Settings(
            **{k: value for k, value in given.items() if value is not None}
        )

    def load_timetable(self) -> None:
        """Load a folder with the six timetable CSV files, unless it is unchanged."""
        ingest.load_timetable(self.args.folder, self.raw)

    def load_downloads(self) -> None:
        """Load the successive timetable downloads of many feeds."""
        if self.args.archives:
            files = pin(fetched.read_timetable_archives(self.spark, self.args.archives))
        else:
            files = self.raw.read("timetable_files")
        downloads.load_downloads(files, self.warehouse).groupBy(
            "outcome"
        ).count().show()

    def load_boundaries(self) -> None:
        """Load the council boundaries, unless they are unchanged."""
        ingest.load_boundaries(
            self._features("area_features"), self.warehouse, self.args.repair
        )

    def revise_boundaries(self) -> None:
        """Switch to a new edition of the boundaries, and show what each council gains and loses."""
        changes = revision.apply_boundary_revision(
            self._features("area_revisions"), self._build()
        )
        self.warehouse.replace("reports/council_changes", changes).show()

    def publish(self) -> None:
        """Send feed polls to the message log."""
        publish.publish(self._polls(), self._log(), self.args.wire)

    def relay(self) -> None:
        """Publish feed polls, consume them and refresh the live delay mart, all in one run."""
        relay.relay_polls(
            self._polls(), self._log(), self.raw, self.warehouse, self.settings
        )

    def compact(self) -> None:
        """Rewrite the update history by fetch date, without legacy columns and redelivered rows."""
        compaction.compact_updates(
            self.raw.read("rt_trip_updates"), self.warehouse
        ).show()

    def consume(self) -> None:
        """Stream the message log into the raw realtime tables."""
        topics = consumer.DEFAULT_TOPICS
        if self.args.wire:
            topics += (consumer.WIRE_TRIP_UPDATES,)
        policy, clock = self._policy(), self._clock()
        await_jobs(
            *consumer.start_consumer(self._log(), self.raw, topics, policy, clock)
        )

    def build(self) -> None:
        """Rebuild the staging tables, dimensions, facts and marts."""
        if self.args.only:
            self._build().write(*self.args.only)
        else:
            build_warehouse(self.raw, self.warehouse, self.settings).show(
                100, truncate=False
            )

    def refresh(self) -> None:
        """Rebuild the realtime tables from the updates fetched since local yesterday."""
        refresh_live(self.raw, self.warehouse, self.settings)

    def follow(self) -> None:
        """Run streaming jobs that keep tables current."""
        await_jobs(*map(self._start, self.args.jobs))

    def export(self) -> None:
        """Write the ten busiest stops as CSV."""
        explorer = self._build()["stop_explorer"]
        args = self.args
        print(
            export.write_busiest_stops(
                explorer, args.folder, args.route_type, args.area
            )
        )

    def query(self) -> None:
        """Run a ready-made query, and show its first rows or save it in the warehouse."""
        result = QUERIES[self.args.name](self.spark, self.args.raw)
        if self.args.save:
            self.warehouse.replace(f"reports/{self.args.name}", result)
        else:
            result.show(truncate=40)

    def _build(self) -> Build:
        return Build(self.raw, self.warehouse, self.settings)

    def _features(self, table: str) -> DataFrame:
        if self.args.geojson:
            return pin(read_feature_collections(self.spark, self.args.geojson))
        return self.raw.read(table)

    def _polls(self) -> DataFrame:
        if folder := self.args.snapshots:
            return pin(
                fetched.read_feed_snapshots(self.spark, folder, self.settings.zone)
            )
        return self.raw.read("feed_polls")

    def _log(self) -> streams.MessageLog:
        if self.args.kafka:
            options = dict(option.split("=", 1) for option in self.args.kafka_option)
            return streams.KafkaLog(self.spark, self.args.kafka, options)
        return streams.TableLog(self.raw)

    def _policy(self) -> streams.FlushPolicy:
        args = self.args
        return streams.FlushPolicy(
            args.flush_rows, args.flush_seconds, args.poll, args.drain
        )

    def _clock(self) -> consumer.Clock:
        return partial(consumer.local_now, self.settings.zone)

    def _table(self, name: str) -> streams.Stream:
        return streams.read_table_stream(self.raw, name, self._policy())

    def _known_calls(self) -> DataFrame:
        return known_calls(*self._build().frames("stg_stop_times", "stg_trips"))

    def _start(self, job: str) -> StreamingJob:
        target = self.warehouse
        zone = self.settings.zone
        lateness = self.args.lateness
        match job:
            case "delay-mart":
                messages = self._log().subscribe(
                    consumer.TRIP_UPDATES.name, self._policy()
                )
                history = self.raw.read("rt_trip_updates")
                events = partial(target.read, "fact_stop_events")
                return refresh.start_refresh(
                    messages, history, events, target, zone, self._clock()
                )
            case "latest-updates":
                return upsert.start_upsert(self._table("rt_trip_updates"), target)
            case "distinct-messages":
                return distinct.start_distinct_messages(
                    self._table("topic_messages"), target
                )
            case "route-delays":
                updates = self._table("rt_trip_updates")
                return delay_board.start_delay_board(
                    updates, self._known_calls, target, zone
                )
            case "feed-health":
                return monitors.start_feed_health(self._table("rt_feed_status"), target)
            case "vehicles":
                updates = self._table("rt_trip_updates")
                return monitors.start_vehicle_sessions(updates, target, lateness)
        raise ValueError(f"unknown streaming job {job!r}")


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument("--raw", required=True, help="folder of the raw tables")
    common.add_argument(
        "--warehouse", help="folder of the built tables (default: RAW/warehouse)"
    )
    common.add_argument("--zone", help="the network's time zone")

    checked = argparse.ArgumentParser(add_help=False)
    checked.add_argument(
        "--now", type=datetime.fromisoformat, help="ISO 8601 time with an offset"
    )
    checked.add_argument(
        "--strict", action="store_true", help="stop at bad rows and failed checks"
    )

    messaging = argparse.ArgumentParser(add_help=False)
    messaging.add_argument(
        "--kafka", metavar="SERVERS", help="default: a table in RAW is the log"
    )
    messaging.add_argument(
        "--kafka-option", action="append", default=[], metavar="NAME=VALUE"
    )

    polled = argparse.ArgumentParser(add_help=False)
    polled.add_argument(
        "--snapshots", help="folder of FEED/*.pb (default: the raw table)"
    )

    paced = argparse.ArgumentParser(add_help=False)
    paced.add_argument("--flush-rows", type=int, default=streams.CONTINUOUS.max_rows)
    paced.add_argument(
        "--flush-seconds", type=int, default=streams.CONTINUOUS.max_seconds
    )
    paced.add_argument(
        "--poll", type=int, default=streams.CONTINUOUS.poll_seconds, help="seconds"
    )
    paced.add_argument(
        "--drain", action="store_true", help="stop when the input is worked off"
    )

    parser = argparse.ArgumentParser(
        "kerbside", description="Public transport analytics on Spark"
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(job: Callable[[Run], None], *shared: argparse.ArgumentParser):
        name = job.__name__.replace("_", "-")
        sub = commands.add_parser(name, parents=[common, *shared], help=job.__doc__)
        sub.set_defaults(job=job)
        return sub.add_argument

    option = command(Run.load_timetable)
    option("folder")
    option = command(Run.load_downloads)
    option("--archives", help="folder of FEED/*.zip (default: the raw table)")
    option = command(Run.load_boundaries)
    option("--geojson", help="FeatureCollection files (default: the raw table)")
    option(
        "--repair", action="store_true", help="reproject and make the geometry valid"
    )
    option = command(Run.revise_boundaries)
    option(
        "--geojson",
        help="FeatureCollection files (default: the raw table of revisions)",
    )
    option = command(Run.publish, messaging, polled)
    option(
        "--wire", action="store_true", help="send the binary encoding in place of JSON"
    )
    command(Run.relay, messaging, polled, checked)
    command(Run.compact)
    option = command(Run.consume, messaging, paced)
    option("--wire", action="store_true", help="also consume the binary-encoded topic")
    option = command(Run.build, checked)
    option("--mode", type=Mode, choices=list(Mode))
    option("--demo-day", type=date.fromisoformat)
    option("--only", nargs="+", metavar="MODEL", help="rebuild just these tables")
    option = command(Run.refresh, checked)
    option(
        "--ingested-on-fetch",
        action="store_true",
        help="skip partitions before the window",
    )
    option = command(Run.follow, messaging, paced)
    option("jobs", nargs="+", choices=_STREAMING_JOBS)
    option("--lateness", help='bound the state of the vehicles job, such as "3 days"')
    option = command(Run.export)
    option("folder")
    option("--route-type", type=int, default=BUS)
    option("--area")
    option = command(Run.query)
    option("name", choices=list(QUERIES), metavar="NAME", help=", ".join(QUERIES))
    option("--save", action="store_true", help="write the result to WAREHOUSE/reports")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. The exit status is 1 if the data was refused."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("kerbside").setLevel(logging.INFO)
    try:
        args.job(Run(SparkSession.getActiveSession() or create_session(), args))
    except (BuildError, HeaderError, LayoutError) as error:
        log.error("%s", error)
        return 1
    return 0
