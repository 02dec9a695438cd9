"""Weather data ingestion, monitoring and analytics on Apache Spark."""

import inspect
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from barograph import schemas
from barograph.maintenance.compaction import RETENTION, compact_and_report
from barograph.operators.history import TIME_RANGES, load_history
from barograph.operators.joins import Cities
from barograph.plans.catalogue import jobs
from barograph.session import build_session
from barograph.sources.addresses import (
    open_archive,
    open_history_store,
    open_store,
    topic_at,
)
from barograph.sources.archive import Archive
from barograph.sources.stores import ParquetStore
from barograph.sources.topics import START_POSITIONS, Subscription, WritableTopic
from barograph.streaming.cooldown import NOTIFICATION_SCHEMA, run_cooldown
from barograph.streaming.ingest import (
    IngestStores,
    MaintenancePolicy,
    publish_responses,
    run_ingest,
    run_publisher,
)
from barograph.streaming.live import REFRESH_INTERVAL, run_live_view
from barograph.streaming.silence import ALARM_SCHEMA, run_silence_alarms

_TOPIC_HELP = (
    "kafka://host:9092/name, a landed *.parquet topic, or a folder of JSON lines"
)
_STORE_HELP = "a Parquet path or mongodb://host/database.collection"
_EXIT_INTERRUPTED = 130


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    options = _build_parser().parse_args(argv)
    try:
        options.command(options)
    except KeyboardInterrupt:
        return _EXIT_INTERRUPTED
    return 0


def publish(options: Namespace) -> None:
    """Publish landed provider responses as JSON messages."""
    if not isinstance(options.topic, WritableTopic):
        raise SystemExit(
            "messages can be published to Kafka or to a folder of JSON lines"
        )
    responses = ParquetStore(options.responses, schemas.RESPONSE)
    if options.progress:
        run_publisher(
            build_session(), responses, options.topic, options.progress, options.every
        )
    elif options.every is None:
        publish_responses(build_session(), responses, options.topic)
    else:
        raise SystemExit("--every needs --progress")


def ingest(options: Namespace) -> None:
    """Stream a topic into the archive, window statistics and alert stores."""
    stores = IngestStores(
        options.archive and open_archive(options.archive),
        options.statistics
        and open_store(options.statistics, schemas.WINDOW_STATS, "window_start"),
        options.alerts and open_store(options.alerts, schemas.ALERT, "timestamp"),
        options.quarantine and open_store(options.quarantine, schemas.REJECTED_MESSAGE),
    )
    if stores == IngestStores():
        raise SystemExit("give at least one of --archive, --statistics and --alerts")
    maintenance = (
        MaintenancePolicy(options.compact_every, options.retention)
        if options.compact_every
        else None
    )
    run_ingest(
        build_session(),
        options.topic,
        stores,
        _build_subscription(options),
        upkeep=maintenance,
    )


def compact(options: Namespace) -> None:
    """Remove expired and duplicate readings from an archive and merge its small files."""
    spark = build_session()
    archive = Archive(options.archive.rstrip("/"))
    if not archive.exists(spark) or open_archive(options.archive) != archive:
        raise SystemExit(f"there is no typed archive at {options.archive}")
    _save_or_show(
        compact_and_report(spark, archive, options.now, options.retention), options
    )


def outdated(options: Namespace) -> None:
    """List archive directories that were superseded by compaction and can be deleted."""
    for directory in Archive(options.archive.rstrip("/")).outdated_parts(
        build_session()
    ):
        print(directory)


def live(options: Namespace) -> None:
    """Maintain the latest readings, advisories, banner, feed and charts for selected cities."""
    view = run_live_view(
        build_session(),
        options.topic,
        options.folder,
        _cities(options),
        refresh=None if options.once else options.every,
        start=options.start,
        max_per_refresh=options.max_per_batch,
    )
    for table in (view.latest(), view.advisories(), view.banner(), view.feed()):
        table.show(truncate=False)


def notify(options: Namespace) -> None:
    """Store at most one notification per half hour for each city and alert type."""
    store = open_store(options.notifications, NOTIFICATION_SCHEMA)
    run_cooldown(build_session(), options.topic, store, _build_subscription(options))


def silence(options: Namespace) -> None:
    """Store an alarm whenever a city stops reporting for two hours."""
    store = open_store(options.alarms, ALARM_SCHEMA)
    run_silence_alarms(
        build_session(), options.topic, store, _build_subscription(options)
    )


def history(options: Namespace) -> None:
    """List the stored readings in a time range, oldest first."""
    spark = build_session()
    store = open_history_store(spark, options.store)
    _save_or_show(
        load_history(spark, store, options.range, _cities(options), options.now),
        options,
    )


def run(options: Namespace) -> None:
    """Run a built-in job on a directory of tables."""
    job = jobs()[options.job]
    job_options = {"output_dir": options.output_dir, "now": options.now}
    job_kwargs = {
        name: value for name, value in job_options.items() if value is not None
    }
    if unsupported := job_kwargs.keys() - inspect.signature(job).parameters.keys():
        raise SystemExit(
            f"{options.job} has no use for {', '.join(sorted(unsupported))}"
        )
    _save_or_show(job(build_session(), options.data, **job_kwargs), options)


def list_jobs(_: Namespace) -> None:
    """List the built-in jobs."""
    for name, job in jobs().items():
        print(f"{name:31}{inspect.getdoc(job).splitlines()[0]}")


def seconds(text: str) -> timedelta:
    """Parse a command-line duration given in seconds."""
    return timedelta(seconds=float(text))


def days(text: str) -> timedelta:
    """Parse a command-line duration given in days."""
    return timedelta(days=float(text))


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="barograph", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler: Callable, *parents: ArgumentParser
    ) -> ArgumentParser:
        summary = inspect.getdoc(handler)
        subparser = subparsers.add_parser(
            name, help=summary, description=summary, parents=parents
        )
        subparser.set_defaults(command=handler)
        return subparser

    publish_parser = add_command("publish", publish)
    publish_parser.add_argument(
        "--responses", required=True, help="where responses land, as Parquet"
    )
    publish_parser.add_argument(
        "--topic", required=True, type=topic_at, help=_TOPIC_HELP
    )
    publish_parser.add_argument(
        "--progress", help="keep track here and publish only new responses"
    )
    publish_parser.add_argument(
        "--every", type=seconds, help="keep running, with this pause"
    )

    ingest_parser = add_command(
        "ingest", ingest, _stream_options(), _progress_options()
    )
    for flag in ("--archive", "--statistics", "--alerts", "--quarantine"):
        ingest_parser.add_argument(flag, help=_STORE_HELP)
    ingest_parser.add_argument(
        "--compact-every", type=int, help="batches between compactions"
    )

    compact_parser = add_command("compact", compact, _result_options())
    for command_parser in (compact_parser, add_command("outdated", outdated)):
        command_parser.add_argument(
            "--archive", required=True, help="the path that the ingest writes"
        )
    for command_parser in (ingest_parser, compact_parser):
        command_parser.add_argument(
            "--retention", type=days, default=RETENTION, help="days to keep (30)"
        )

    live_parser = add_command("live", live, _stream_options(), _city_options())
    live_parser.add_argument(
        "--folder", required=True, help="where tables and progress are kept"
    )

    notify_parser = add_command(
        "notify", notify, _stream_options(), _progress_options()
    )
    notify_parser.add_argument("--notifications", required=True, help=_STORE_HELP)

    silence_parser = add_command(
        "silence", silence, _stream_options(), _progress_options()
    )
    silence_parser.add_argument("--alarms", required=True, help=_STORE_HELP)

    history_parser = add_command("history", history, _city_options(), _result_options())
    history_parser.add_argument("--store", required=True, help=_STORE_HELP)
    history_parser.add_argument("--range", choices=TIME_RANGES, default="24h")

    run_parser = add_command("run", run, _result_options())
    run_parser.add_argument(
        "job", choices=jobs(), metavar="job", help="a name from the list command"
    )
    run_parser.add_argument("--data", required=True, help="the folder of input tables")
    run_parser.add_argument("--output-dir", help="where the job keeps its stores")

    add_command("list", list_jobs)
    return parser


def _stream_options() -> ArgumentParser:
    parser = ArgumentParser(add_help=False)
    parser.add_argument("--topic", required=True, type=topic_at, help=_TOPIC_HELP)
    parser.add_argument(
        "--start", choices=START_POSITIONS, default="latest", help="on first run"
    )
    parser.add_argument(
        "--every",
        type=seconds,
        default=REFRESH_INTERVAL,
        help="seconds between batches (10)",
    )
    parser.add_argument("--once", action="store_true", help="catch up and stop")
    parser.add_argument(
        "--max-per-batch", type=int, help="Kafka messages, or files of a folder"
    )
    return parser


def _progress_options() -> ArgumentParser:
    parser = ArgumentParser(add_help=False)
    parser.add_argument("--progress", required=True, help="the folder to resume from")
    return parser


def _city_options() -> ArgumentParser:
    parser = ArgumentParser(add_help=False)
    group = parser.add_mutually_exclusive_group()
    group.add_argument(
        "--city", action="append", help="may be repeated; all cities by default"
    )
    group.add_argument("--watchlist", help="a store with a location column")
    return parser


def _result_options() -> ArgumentParser:
    parser = ArgumentParser(add_help=False)
    parser.add_argument(
        "--now", type=datetime.fromisoformat, help="an ISO time, UTC by default"
    )
    parser.add_argument(
        "--save", help="a new Parquet folder for the result, instead of a preview"
    )
    return parser


def _build_subscription(options: Namespace) -> Subscription:
    trigger_interval = None if options.once else options.every
    return Subscription(
        options.progress, options.start, trigger_interval, options.max_per_batch
    )


def _cities(options: Namespace) -> Cities:
    if options.watchlist:
        return open_store(options.watchlist, schemas.WATCHLIST).read(build_session())
    return options.city


def _save_or_show(df: DataFrame, options: Namespace) -> None:
    if options.save:
        df.write.parquet(options.save)
    else:
        df.show()
