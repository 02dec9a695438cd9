"""Start, await and stop groups of streaming queries."""

import signal
import threading
from collections.abc import Callable, Iterator, Mapping
from contextlib import ExitStack, contextmanager
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from barograph.functions.times import to_interval_string
from barograph.sources import filesystem
from barograph.sources.topics import Subscription, Topic

Writers = Mapping[str, DataStreamWriter]

_POLL_SECONDS = 0.2


def run_queries(writers: Writers, subscription: Subscription) -> None:
    """Run one query per writer, each with its own checkpoint under ``subscription.progress_dir``.

    If a query fails, all are stopped and its error is raised. With a processing-time trigger, all
    are also stopped as soon as one terminates. SIGINT and SIGTERM stop all queries and then raise
    ``KeyboardInterrupt``.
    """
    if subscription.every is None:
        trigger, should_stop = {"availableNow": True}, all
    else:
        trigger = {"processingTime": to_interval_string(subscription.every)}
        should_stop = any

    with _deferred_interrupts() as interrupted, ExitStack() as cleanup:
        queries = []
        for name, writer in writers.items():
            checkpoint_dir = f"{subscription.progress_dir}/{name}"
            query = (
                writer.trigger(**trigger)
                .option("checkpointLocation", checkpoint_dir)
                .start()
            )
            cleanup.callback(query.stop)
            queries.append(query)
        while not interrupted.is_set():
            terminated = [query.awaitTermination(_POLL_SECONDS) for query in queries]
            if should_stop(terminated):
                break


def run_streaming_queries(
    spark: SparkSession,
    topic: Topic,
    subscription: Subscription,
    writers_of: Callable[[DataFrame], Writers],
) -> None:
    """Run the queries that ``writers_of`` builds from the topic's message stream.

    A file source has no latest offset to start from. To emulate one, a query first runs a single
    batch that marks the existing files as processed without reading them.
    """
    if (
        subscription.start == "latest"
        and (skip_stream := topic.skipping_stream(spark)) is not None
    ):
        skip_writers = {
            name: writer
            for name, writer in writers_of(skip_stream).items()
            if _is_skipping_backlog(spark, f"{subscription.progress_dir}/{name}")
        }
        run_queries(skip_writers, replace(subscription, every=None))
    run_queries(writers_of(topic.stream(spark, subscription)), subscription)


def run_batches(
    spark: SparkSession,
    topic: Topic,
    subscription: Subscription,
    name: str,
    step: Callable[[DataFrame, int], None],
) -> None:
    """Call ``step`` with each micro-batch of messages and its batch ID.

    After a failure Spark retries the last batch with the same ID, so ``step`` must be
    idempotent.
    """
    run_streaming_queries(
        spark,
        topic,
        subscription,
        lambda stream: {name: stream.writeStream.foreachBatch(step)},
    )


def _is_skipping_backlog(spark: SparkSession, progress: str) -> bool:
    """Return whether a query has yet to skip the backlog (never, if it began at ``earliest``)."""
    marker = f"{progress}/joined_at_latest"
    if not filesystem.children(spark, f"{progress}/offsets"):
        filesystem.mark(spark, marker)
    has_committed = filesystem.children(spark, f"{progress}/commits")
    return filesystem.exists(spark, marker) and not has_committed


@contextmanager
def _deferred_interrupts() -> Iterator[threading.Event]:
    """Defer SIGINT and SIGTERM until the block exits, then raise ``KeyboardInterrupt``.

    PySpark's own handler calls into the JVM, which fails while Python is waiting on a query.
    """
    interrupted = threading.Event()
    with ExitStack() as cleanup:
        if threading.current_thread() is threading.main_thread():
            for signum in (signal.SIGINT, signal.SIGTERM):
                previous_handler = signal.signal(signum, lambda *_: interrupted.set())
                cleanup.callback(signal.signal, signum, previous_handler)
        yield interrupted
    if interrupted.is_set():
        raise KeyboardInterrupt
