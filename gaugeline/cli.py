"""Operate a sensor telemetry deployment: one catalog schema and the folder of its tables."""

import time
from argparse import ArgumentParser, BooleanOptionalAction
from argparse import Namespace as Options
from collections.abc import Callable, Sequence
from datetime import UTC, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from gaugeline.deployment import Deployment, Settings
from gaugeline.plans.directory import all_jobs
from gaugeline.session import build_session
from gaugeline.snapshot import REPORTS
from gaugeline.sources.files import INPUT_SCHEMAS, ParquetSource
from gaugeline.sources.tables import Namespace
from gaugeline.streaming.landing import RAW_TABLE
from gaugeline.streaming.sinks import await_queries, keep_running


def _namespace(spark: SparkSession, options: Options) -> Namespace:
    return Namespace.create(spark, options.schema, options.location)


def _open_deployment(spark: SparkSession, options: Options) -> Deployment:
    return Deployment(_namespace(spark, options), options.raw_table)


def _override_settings(settings: Settings, options: Options) -> Settings:
    guard = (
        settings.guard_clocks if options.guard_clocks is None else options.guard_clocks
    )
    return Settings({**settings.limits, **dict(options.limit)}, guard)


def setup(spark: SparkSession, options: Options) -> None:
    """Create the schema and its tables where they are absent, and store the settings."""
    namespace = _namespace(spark, options)
    stored = Deployment(
        namespace, options.raw_table, _override_settings(Settings(), options)
    ).settings
    if _override_settings(stored, options) != stored:
        raise SystemExit(
            "the deployment already has other settings; change them with rebuild"
        )


def ingest(spark: SparkSession, options: Options) -> None:
    """Land the new JSON-lines files of a folder in the raw table."""
    await_queries(
        _open_deployment(spark, options)
        .ingest(options.landing_dir)
        .start(options.every)
    )


def run(spark: SparkSession, options: Options) -> None:
    """Bring the clean, rollup and anomaly tables up to date."""
    layers = _open_deployment(spark, options).layers
    if options.every is None:
        layers.drain()
    else:
        layers.keep_running(options.every)


def watch(spark: SparkSession, options: Options) -> None:
    """Bring the monitoring and alert tables up to date."""
    feeds = _open_deployment(spark, options).feeds()
    if options.every is None:
        await_queries(*(feed.start() for feed in feeds))
    else:
        keep_running(*(partial(feed.start, options.every) for feed in feeds))


def rules(spark: SparkSession, options: Options) -> DataFrame:
    """Show how many rows have passed and failed each rule of the clean table."""
    return _open_deployment(spark, options).layers.rule_counts.read()


def status(spark: SparkSession, options: Options) -> DataFrame:
    """Count the rows of every layer per site and sensor type."""
    return (
        _open_deployment(spark, options)
        .layers.reconcile()
        .orderBy("site", "sensor_type")
    )


def report(spark: SparkSession, options: Options) -> DataFrame:
    """Show one of the standard reports."""
    return (
        _open_deployment(spark, options).snapshot().report(options.name, options.as_of)
    )


def dashboard(spark: SparkSession, options: Options) -> None:
    """Refresh the dashboard tables and show the headline counters."""
    deployment = _open_deployment(spark, options)
    deployment.refresh_dashboard(options.as_of).show()
    while options.every is not None:
        time.sleep(options.every.total_seconds())
        deployment.refresh_dashboard(options.as_of).show()


def rebuild(spark: SparkSession, options: Options) -> None:
    """Store changed settings and derive the layers afresh. Stop any running streams first."""
    deployment = _open_deployment(spark, options)
    deployment.rebuild(_override_settings(deployment.settings, options))


def reset(spark: SparkSession, options: Options) -> None:
    """Empty the tables and forget all progress. Stop any running streams first."""
    _open_deployment(spark, options).reset(options.keep_raw)


def compact(spark: SparkSession, options: Options) -> None:
    """Rewrite the newly streamed readings into few files per date, for the reports to read."""
    _open_deployment(spark, options).compact()


def superseded(spark: SparkSession, options: Options) -> None:
    """List the folders that no table needs any more, one per line. Nothing is removed."""
    for path in _namespace(spark, options).superseded_folders():
        print(path)


def backfill(spark: SparkSession, options: Options) -> None:
    """Merge readings uploaded from device logs into the tables that reports read."""
    uploads = ParquetSource(spark, options.uploads, INPUT_SCHEMAS["backfill_readings"])
    _open_deployment(spark, options).backfill(uploads.read())


def job(spark: SparkSession, options: Options) -> DataFrame:
    """Run a ready-made job over a data folder."""
    return options.job(spark, options.data_dir)


def _seconds(text: str) -> timedelta:
    return timedelta(seconds=float(text))


def _time(text: str) -> datetime:
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def _limit(text: str) -> tuple[str, float]:
    sensor_type, value = text.rsplit("=", 1)
    return sensor_type, float(value)


def _build_parser() -> ArgumentParser:
    tables, streaming, policy, clock, output = (
        ArgumentParser(add_help=False) for _ in range(5)
    )
    tables.add_argument("--schema", default="iot", help="catalog schema (default: iot)")
    tables.add_argument("--location", required=True, help="shared folder of the tables")
    tables.add_argument("--raw-table", default=RAW_TABLE, help="name of the raw table")
    streaming.add_argument(
        "--every",
        type=_seconds,
        metavar="SECONDS",
        help="keep running, polling this often",
    )
    policy.add_argument(
        "--limit",
        type=_limit,
        action="append",
        default=[],
        help="an upper limit, as TYPE=VALUE",
    )
    policy.add_argument(
        "--guard-clocks",
        action=BooleanOptionalAction,
        help="keep out implausibly timed readings",
    )
    clock.add_argument(
        "--as-of", type=_time, help="ISO time to report at (default: now)"
    )
    output.add_argument("--output", help="new folder for the whole result, as Parquet")
    output.add_argument("--show", type=int, default=100, help="rows to print otherwise")

    parser = ArgumentParser(prog="gaugeline", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(
        action: Callable[..., DataFrame | None], *groups: ArgumentParser
    ) -> ArgumentParser:
        added = commands.add_parser(
            action.__name__,
            parents=groups,
            help=action.__doc__,
            description=action.__doc__,
        )
        added.set_defaults(action=action)
        return added

    command(setup, tables, policy)
    command(ingest, tables, streaming).add_argument("landing_dir")
    command(run, tables, streaming)
    command(watch, tables, streaming)
    command(rules, tables, output)
    command(status, tables, output)
    command(report, tables, clock, output).add_argument("name", choices=REPORTS)
    command(dashboard, tables, clock, streaming)
    command(rebuild, tables, policy)
    command(reset, tables).add_argument("--keep-raw", action="store_true")
    command(compact, tables)
    command(superseded, tables)
    command(backfill, tables).add_argument("uploads", help="Parquet file or folder")
    jobs = command(job).add_subparsers(required=True, metavar="JOB")
    for name, function in all_jobs().items():
        purpose = function.__doc__
        one_job = jobs.add_parser(
            name, parents=[output], help=purpose, description=purpose
        )
        one_job.add_argument("data_dir")
        one_job.set_defaults(job=function)
    return parser


def main(
    arguments: Sequence[str] | None = None, spark: SparkSession | None = None
) -> None:
    """Run one command, and print or store its result."""
    options = _build_parser().parse_args(arguments)
    result = options.action(spark or build_session(), options)
    if result is not None and options.output:
        result.write.parquet(options.output)
    elif result is not None:
        result.show(options.show, truncate=False)
