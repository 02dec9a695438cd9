"""Tests for shard assignment against a Python prefix-sum reference."""

from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from barograph.llm.sharding import assign_shards, write_shards
from tests.builders import settings, table
from tests.comparison import assert_same_rows
from tests.llm.builders import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    get_executed_plan,
    prose,
    with_conflicting_columns,
)

MULTI_PARTITION_SETTINGS = {
    "spark.sql.shuffle.partitions": "7",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def reference_shards(rows, num_shards):
    sizes = [len((text or "").encode()) + 16 for _, text in rows]
    rows_per_shard, offset = Counter(), 0
    for row, size in zip(rows, sizes):
        shard = (2 * offset + size) * num_shards // (2 * sum(sizes))
        yield *row, shard, rows_per_shard[shard]
        rows_per_shard[shard] += 1
        offset += size


@pytest.mark.parametrize("shards", [1, 6, 500])
def test_sharding_edge_cases_match_reference_across_partitions(spark, shards):
    texts = [
        *EDGE_CASE_TEXTS,
        *(prose(seed * 7 % 90, seed) for seed in range(150)),
        prose(9_000, 0),
    ]
    rows = [
        (None, "no id"),
        *[(-1, "twin")] * 3,
        (-1, "longer twin"),
        *enumerate(texts),
    ]
    with settings(spark, MULTI_PARTITION_SETTINGS):
        sharded_df = assign_shards(
            table(spark, DOCUMENT_SCHEMA, reversed(rows)), shards
        )
        assert_same_rows(sharded_df, list(reference_shards(rows, shards)))


def test_written_shards_are_balanced_and_in_order(spark, tmp_path):
    texts = [prose(1 + seed % 40, seed) for seed in range(400)]
    with settings(spark, MULTI_PARTITION_SETTINGS):
        write_shards(assign_shards(documents(spark, texts), 4), f"{tmp_path}/shards")
    shards = [
        [text for file in files for text in pq.read_table(file)["text"].to_pylist()]
        for files in (
            sorted(tmp_path.glob(f"shards/shard={n}/*.parquet")) for n in range(4)
        )
    ]
    assert sum(shards, []) == texts
    sizes = [sum(len(text) + 16 for text in shard) for shard in shards]
    assert all(
        abs(size - sum(sizes) / 4) <= max(map(len, texts)) + 16 for size in sizes
    )


def test_preserves_columns_that_collide_with_internal_names(spark):
    internal_names = "row key weight part rank offset total first"
    sharded_df = assign_shards(
        with_conflicting_columns(
            documents(spark, ["a"]), f"{internal_names} Shard slot"
        ),
        1,
    )
    assert_same_rows(sharded_df, [(0, "a", *["mine"] * 9, 0, 0)])
    assert "Python" not in get_executed_plan(sharded_df)


def test_petabytes_in_a_million_shards_do_not_overflow(spark):
    sharded_df = assign_shards(documents(spark, "ab"), 10**6, size=lit(10**15))
    assert_same_rows(sharded_df.select("shard"), [(250_000,), (750_000,)])


def test_accepts_empty_input_and_rejects_zero_shards(spark):
    assert assign_shards(documents(spark, []), 3).isEmpty()
    with pytest.raises(ValueError, match="shard"):
        assign_shards(documents(spark, []), 0)
