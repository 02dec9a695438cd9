"""Helpers for reading shuffle metrics from a query's executed plan."""

from collections.abc import Iterator

from pyspark.sql import DataFrame


def shuffle_row_counts(df: DataFrame) -> list[int]:
    """Run a query and return the row count written by each shuffle. Reused shuffles count once."""
    df.collect()
    return [
        node.metrics().apply("shuffleRecordsWritten").value()
        for node in _nodes(df._jdf.queryExecution().executedPlan())
        if node.nodeName() == "Exchange"
    ]


def _nodes(node) -> Iterator:
    yield node
    if node.nodeName() == "AdaptiveSparkPlan":
        yield from _nodes(node.executedPlan())
    elif node.nodeName().endswith("QueryStage"):
        yield from _nodes(node.plan())
    for index in range(node.children().size()):
        yield from _nodes(node.children().apply(index))
