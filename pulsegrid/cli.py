"""Prepare and analyse wearable-sensor data of a research cohort on Apache Spark."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pulsegrid.models.imputation import MAX_GAP_DAYS
from pulsegrid.plans.audit import count_violations, find_violations, repair_summaries
from pulsegrid.plans.export_store import (
    maintain_export_store,
    seal_download,
    stragglers,
)
from pulsegrid.plans.pages import render_reports
from pulsegrid.plans.prepare import exports_to_daily, exports_to_sleep
from pulsegrid.plans.refresh import MAIN_SUMMARIES, SUMMARIES
from pulsegrid.plans.sleep import write_sleep_tables
from pulsegrid.plans.stages import StagedRun, build_daily_stages
from pulsegrid.plans.study import Study
from pulsegrid.plans.withdrawal import withdraw_participant, withdrawn_source_files
from pulsegrid.queries.catalog import QUERIES
from pulsegrid.sensors import DEFAULT_PREFIX, Sensors
from pulsegrid.session import build_session
from pulsegrid.sources.export_tree import ExportTree
from pulsegrid.sources.store import DEFAULT_BUCKETS
from pulsegrid.sources.tables import CLEAN_TABLE, read_table, write_table
from pulsegrid.streaming import monitors, observations
from pulsegrid.streaming.exports import LiveDailyFeatures, LiveExports
from pulsegrid.streaming.live_table import stream_readings

_PATH_OPTIONS = {
    "raw": "root of the export tree, with one folder per download",
    "processed": "folder of the stacked table and its quality tables",
    "per-sensor": "folder of the clean table, with one dataset per sensor",
    "daily": "folder of the daily tables",
    "store": "folder of the updatable tables",
    "data": "folder of the study's Parquet tables",
    "inbox": "folder in which Parquet files of readings arrive",
    "out": "folder for the results",
}

_STREAMING_TABLES = {
    "observations": observations.LiveObservations,
    "daily-simple": observations.LiveDailySimple,
    "daily-beats": observations.LiveDailyBeats,
    "sleep-summary": observations.LiveSleepSummary,
    "wear-sessions": monitors.LiveWearSessions,
    "hourly-intake": monitors.LiveHourlyIntake,
    "silent-sensors": monitors.LiveSilentSensors,
}
_WATCHED_TABLES = {"readings": LiveExports, "daily": LiveDailyFeatures}


def _get_sensors(options: argparse.Namespace) -> Sensors:
    return Sensors.with_prefix(options.prefix)


def _prepare(options: argparse.Namespace) -> None:
    """Load, clean and summarise all exports, and write the reports."""
    paths = (options.raw, options.processed, options.per_sensor, options.daily)
    exports_to_daily(build_session(), *paths, options.clock, options.prefix)


def _sleep(options: argparse.Namespace) -> None:
    """Score sleep, wake and non-wear in the prepared observations."""
    clean_df = read_table(build_session(), options.per_sensor, CLEAN_TABLE)
    write_sleep_tables(clean_df, options.out, clock=options.clock)


def _prepare_sleep(options: argparse.Namespace) -> None:
    """Load all exports, and score sleep, wake and non-wear on the participants' wall clocks."""
    exports_to_sleep(build_session(), options.raw, options.out, options.prefix)


def _report(options: argparse.Namespace) -> None:
    """Write the loading report and the daily-summaries report as HTML pages."""
    stacked_df = read_table(build_session(), options.processed, "stacked")
    render_reports(stacked_df, options.daily, options.out)


def _update(options: argparse.Namespace) -> None:
    """Load the export files that the store has not seen, and refresh what they affect."""
    settings = {
        name: getattr(options, name)
        for name in ("raw", "prefix", "summaries", "buckets")
    }
    maintain_export_store(build_session(), options.store, "load", **settings)


def _retract(options: argparse.Namespace) -> None:
    """Take a faulty download out of the store for good, and restore the copies it displaced."""
    maintain_export_store(
        build_session(), options.store, "retract", download=options.download
    )


def _compact(options: argparse.Namespace) -> None:
    """Merge the store's small files, and list the folders that it no longer uses."""
    study = maintain_export_store(build_session(), options.store, "compact")
    print("\n".join(study.superseded_folders()))


def _seal(options: argparse.Namespace) -> None:
    """Declare a loaded download complete, so that it is no longer searched for new files."""
    tree = ExportTree(build_session(), options.raw, options.prefix)
    seal_download(Study(tree.spark, options.store), tree, options.download)


def _unseal(options: argparse.Namespace) -> None:
    """Let loads search a sealed download again."""
    study = Study(build_session(), options.store)
    if options.download not in study.sealed_downloads:
        raise SystemExit(f"{options.download} is not sealed")
    study.set_sealed(options.download, False)


def _list_late_files(options: argparse.Namespace) -> None:
    """List the files that appeared in sealed downloads, and that are therefore not loaded."""
    tree = ExportTree(build_session(), options.raw, options.prefix)
    late_files = stragglers(Study(tree.spark, options.store), tree)
    for file in late_files.orderBy("source_path").toLocalIterator():
        print(file.source_path)


def _verify(options: argparse.Namespace) -> None:
    """Check the store's tables against each other, write the faults, and fail if there are any."""
    study = Study(build_session(), options.store)
    if options.repair:
        repair_summaries(study, find_violations(study))
    violations = write_table(find_violations(study), options.out, "store_faults")
    counts = count_violations(study, violations).orderBy("table_name").collect()
    for name, n_rows, n_violations in counts:
        print(f"{name:24}{n_rows:16,} rows{n_violations:16,} faults")
    if failed_tables := [row.table_name for row in counts if row.n_faults]:
        raise SystemExit(f"There are faults in {', '.join(failed_tables)}")


def _withdraw(options: argparse.Namespace) -> None:
    """Erase a participant and their renamed folders for good, and list their export files."""
    study = Study(build_session(), options.store)
    withdraw_participant(study, options.participant)
    for file in withdrawn_source_files(study).orderBy("source_path").toLocalIterator():
        print(file.source_path)


def _resume(options: argparse.Namespace) -> None:
    """Run the stages from readings to the daily tables, skipping those already finished."""
    spark = build_session()
    readings = read_table(spark, options.data, "readings")
    sensors = _get_sensors(options)
    StagedRun(spark, options.out).attempt(build_daily_stages(readings, sensors))


def _watch(options: argparse.Namespace) -> None:
    """Load each export file once, as it appears."""
    tree = ExportTree(build_session(), options.raw, options.prefix)
    table = _WATCHED_TABLES[options.table](tree, options.out, options.buckets)
    table.watch(options.every).awaitTermination()


def _stream(options: argparse.Namespace) -> None:
    """Keep a table current as readings arrive."""
    spark = build_session()
    table = _STREAMING_TABLES[options.table](
        spark, options.out, _get_sensors(options), options.buckets
    )
    table.start(stream_readings(spark, options.inbox), options.every).awaitTermination()


def _query(options: argparse.Namespace) -> None:
    """Run a ready-made query, and store its rows as <name>_result."""
    query = QUERIES[options.name]
    settings = {
        "out": options.out,
        "sensors": _get_sensors(options),
        "max_gap_days": options.max_gap,
    }
    param_names = settings.keys() & inspect.signature(query).parameters
    result = query(
        build_session(), options.data, **{name: settings[name] for name in param_names}
    )
    write_table(result, options.out, f"{options.name}_result")


def _list_queries(_: argparse.Namespace) -> None:
    """List the ready-made queries."""
    print("\n".join(f"{name:27}{query.__doc__}" for name, query in QUERIES.items()))


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="pulsegrid", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *path_options: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in path_options:
            subparser.add_argument(
                f"--{option}", required=True, help=_PATH_OPTIONS[option]
            )
        if {"raw", "data", "inbox"}.intersection(path_options):
            subparser.add_argument(
                "--prefix", default=DEFAULT_PREFIX, help="of the sensor folders"
            )
        return subparser

    prepare = add_command(
        "prepare", _prepare, "raw", "processed", "per-sensor", "daily"
    )
    sleep = add_command("sleep", _sleep, "per-sensor", "out")
    for clock_parser in (prepare, sleep):
        clock_parser.add_argument(
            "--clock", choices=["utc", "local"], default="utc", help="of the days"
        )
    add_command("prepare-sleep", _prepare_sleep, "raw", "out")
    add_command("report", _report, "processed", "daily", "out")
    update = add_command("update", _update, "raw", "store")
    update.add_argument(
        "--summaries",
        nargs="*",
        choices=SUMMARIES,
        default=MAIN_SUMMARIES,
        help="to begin keeping",
    )
    for download_parser in (
        add_command("retract", _retract, "store"),
        add_command("seal", _seal, "raw", "store"),
        add_command("unseal", _unseal, "store"),
    ):
        download_parser.add_argument("download", help="the name of its folder")
    add_command("stragglers", _list_late_files, "raw", "store")
    verify = add_command("verify", _verify, "store", "out")
    verify.add_argument(
        "--repair", action="store_true", help="derive faulty summaries anew first"
    )
    add_command("compact", _compact, "store")
    add_command("withdraw", _withdraw, "store").add_argument(
        "participant", help="any of their ids"
    )
    add_command("resume", _resume, "data", "out")
    watch = add_command("watch", _watch, "raw", "out")
    watch.add_argument("table", choices=_WATCHED_TABLES, nargs="?", default="readings")
    stream = add_command("stream", _stream, "inbox", "out")
    stream.add_argument("table", choices=_STREAMING_TABLES)
    for streaming_parser in (watch, stream):
        streaming_parser.add_argument(
            "--every", help="such as '1 hour'; without it, stop when caught up"
        )
    for store_parser in (update, watch, stream):
        store_parser.add_argument(
            "--buckets",
            type=int,
            default=DEFAULT_BUCKETS,
            help="of participants, in a new store",
        )
    query = add_command("query", _query, "data", "out")
    query.add_argument("name", choices=QUERIES, metavar="name")
    query.add_argument(
        "--max-gap",
        type=int,
        default=MAX_GAP_DAYS,
        help="the most days in a row to impute",
    )
    add_command("list", _list_queries)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("pulsegrid").setLevel(logging.INFO)
    options.run(options)
