"""Replay a landed topic in arrival order, one delivery at a time."""

from collections.abc import Iterator, Sequence
from datetime import datetime
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from barograph.functions.times import timestamp_literal
from barograph.sources import filesystem
from barograph.sources.topics import LandedTopic


def split_into_deliveries(
    messages: DataFrame, cutoffs: Sequence[datetime]
) -> Iterator[DataFrame]:
    """Split all messages by broker time, using each cutoff as an exclusive upper bound."""
    for start, end in pairwise([None, *sorted(cutoffs), None]):
        delivery = messages
        if start is not None:
            delivery = delivery.filter(col("received_at") >= timestamp_literal(start))
        if end is not None:
            delivery = delivery.filter(col("received_at") < timestamp_literal(end))
        yield delivery


def replay(
    messages: DataFrame, cutoffs: Sequence[datetime], folder: str
) -> Iterator[tuple[int, LandedTopic]]:
    """Write deliveries to ``folder`` one at a time, yielding the delivery number and the topic.

    Each delivery is written only once and marked finished when the caller requests the next.
    Replaying into the same folder resumes from the first unfinished delivery.
    """
    spark = messages.sparkSession
    topic = LandedTopic(folder)
    for number, delivery in enumerate(
        split_into_deliveries(messages, cutoffs), start=1
    ):
        finished_marker = f"{folder}/_finished-{number}"
        if not filesystem.exists(spark, finished_marker):
            filesystem.write_once(
                spark, folder, f"delivery={number}", delivery.write.parquet
            )
            yield number, topic
            filesystem.mark(spark, finished_marker)
