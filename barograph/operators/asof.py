"""Temporal joins: as-of lookups and trailing-window aggregates.

Joining on the key and then filtering on time would produce a cross product of each city's probe
and fact rows. Both joins instead union the two sides into one time series and compute running
aggregates over it, so the work is linear in the number of rows.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    pmod,
    struct,
    unix_micros,
    when,
    xxhash64,
)

from barograph.operators.folds import MAX
from barograph.operators.running import Aggregates, with_running_aggregates


def as_of_join(
    probes: DataFrame,
    facts: DataFrame,
    keys: Sequence[str],
    at: Column,
    tiebreak: Sequence[str] = (),
) -> DataFrame:
    """Add ``match``: the latest fact with the probe's keys and a ``timestamp`` at or before ``at``.

    ``match`` is a struct of the fact's non-key columns, or null if no fact matches. On equal
    timestamps, the fact with the greatest ``tiebreak`` is used. ``keys`` must not be null.
    """
    order_cols = ["timestamp", *tiebreak]
    fields = [
        *order_cols,
        *(name for name in facts.columns if name not in (*keys, *order_cols)),
    ]
    fact_rows = facts.select(
        *keys,
        col("timestamp").alias("_at"),
        lit(False).alias("_is_probe"),
        xxhash64(*order_cols).alias("_spread"),
        struct(*fields).alias("_fact"),
    )
    probe_rows = probes.withColumns(
        {"_at": at, "_is_probe": lit(True), "_spread": xxhash64(*probes.columns)}
    )
    combined = probe_rows.unionByName(fact_rows, allowMissingColumns=True)
    matched = with_running_aggregates(
        combined,
        keys,
        ["_at", "_is_probe", "_spread"],
        before={"match": (MAX, col("_fact"))},
    )
    return matched.filter("_is_probe").select(*probes.columns, "match")


def trailing_join(
    probes: DataFrame,
    facts: DataFrame,
    keys: Sequence[str],
    until: Column,
    span_micros: Column,
    aggregates: Aggregates,
) -> DataFrame:
    """Add ``aggregates`` over the facts in the window ``[until - span_micros, until)``.

    Time is split into blocks of the window's length, so each window is a prefix of the probe's
    block plus a suffix of the previous block. No subtraction is needed, which keeps minima exact
    and prevents an extreme value from corrupting later sums. The span may depend on ``keys``,
    which must not be null.
    """

    def assign_block(time: Column, blocks_ahead: Column | int = 0) -> dict[str, Column]:
        offset = pmod(unix_micros(time), span_micros)
        block_start = unix_micros(time) - offset + span_micros * blocks_ahead
        return {"_block": block_start, "_offset": offset}

    values = struct(*(value.alias(name) for name, (_, value) in aggregates.items()))
    fact_rows = (
        facts.select(
            *keys,
            "timestamp",
            lit(True).alias("_is_fact"),
            xxhash64(*facts.columns).alias("_spread"),
            values.alias("_values"),
            explode(lit([0, 1])).alias("_blocks_ahead"),
        )
        .withColumns(assign_block(col("timestamp"), col("_blocks_ahead")))
        .drop("timestamp")
    )
    probe_rows = probes.withColumns(
        {
            **assign_block(until),
            "_is_fact": lit(False),
            "_spread": xxhash64(*probes.columns),
        }
    )

    def build_partial_aggregates(prefix: str, blocks_ahead: int) -> Aggregates:
        in_block = col("_blocks_ahead") == blocks_ahead
        return {
            f"_{prefix}_{name}": (fold, when(in_block, col("_values")[name]))
            for name, (fold, _) in aggregates.items()
        }

    aggregated = with_running_aggregates(
        probe_rows.unionByName(fact_rows, allowMissingColumns=True),
        [*keys, "_block"],
        ["_offset", "_is_fact", "_spread"],
        before=build_partial_aggregates("own", 0),
        after=build_partial_aggregates("earlier", 1),
    )
    result_cols = [
        fold.merge(col(f"_earlier_{name}"), col(f"_own_{name}")).alias(name)
        for name, (fold, _) in aggregates.items()
    ]
    return aggregated.filter(~col("_is_fact")).select(*probes.columns, *result_cols)
