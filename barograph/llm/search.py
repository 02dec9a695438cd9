"""Exact top-k inner product search with term-at-a-time scoring.

Vectors are sparse: ``terms`` and their integer ``weights``. The corpus is split into shards and the
queries into blocks, and each task scores one block against one shard. It builds an inverted index
of the shard, accumulates each query term's weighted postings into dense score arrays, and selects
the top k. The per-shard results are then merged.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    col,
    concat,
    desc,
    explode,
    floor,
    forall,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    size,
    transform,
    when,
)

from barograph.sources.workspace import materialize

_MATCH_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.int64()}
)
_INT64_MAX = 2**63 - 1
# Number of scores accumulated per batch, sized to fit in the CPU cache.
_SCORE_BATCH_SIZE = 1 << 17


def quantize(embeddings: DataFrame, scale: float = 64) -> DataFrame:
    """Convert each ``embedding`` to a sparse vector with weights ``floor(scale * x)``.

    Vectors that are null or contain a null or non-finite component are dropped. Weights are
    clamped to the range of a long.
    """
    vector = col("embedding").cast("array<double>")
    valid_embeddings = embeddings.filter(forall(vector, lambda x: F.abs(x) < math.inf))
    dense = valid_embeddings.select(
        "vec_id", transform(vector, lambda x: floor(x * scale)).alias("all")
    )
    terms = transform("all", lambda weight, term: when(weight != 0, term.cast("long")))
    weights = F.filter("all", lambda weight: weight != 0)
    return dense.select(
        "vec_id", array_compact(terms).alias("terms"), weights.alias("weights")
    )


def top_k(
    queries: DataFrame,
    corpus: DataFrame,
    k: int,
    exclude_self: bool = True,
    shard_rows: int = 16_384,
    block_rows: int = 16_384,
) -> DataFrame:
    """Return each query's top ``k`` by inner product: query_id, rank (from 1), vec_id and score.

    Both inputs have ``vec_id``, ``terms`` (distinct within a vector) and ``weights``. A task holds
    about ``shard_rows`` vectors and ``block_rows`` queries, regardless of duplicates.

    Every vector is a candidate, with score 0 if it shares no term, except those with the query's
    own id if ``exclude_self``. Ties go to the smaller vec_id. Rows with any null or with arrays of
    unequal length are dropped. Duplicate corpus rows are separate candidates, identical queries are
    deduplicated, and different queries with the same id share a ranking. Scores are exact, but
    clamped to the range of a long. Empty input gives empty output; other columns are ignored.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries = _with_row_id(_filter_valid_vectors(queries).distinct())
    corpus = _with_row_id(_filter_valid_vectors(corpus))
    num_blocks = max(1, math.ceil(queries.count() / block_rows))
    parallelism = corpus.sparkSession.sparkContext.defaultParallelism
    num_shards = max(
        math.ceil(parallelism / num_blocks), math.ceil(corpus.count() / shard_rows)
    )

    def partition_vectors(
        vectors: DataFrame, block: Column, shard: Column
    ) -> DataFrame:
        bucketed = vectors.withColumns({"block": block, "shard": shard}).drop("number")
        # Scoring is CPU-bound, so set the partition count to stop AQE from coalescing by size.
        return bucketed.repartition(
            2 * min(num_blocks * num_shards, 8 * parallelism), "block", "shard"
        )

    def search(block: pa.Table, shard: pa.Table) -> pa.Table:
        return _search_shard(block, shard, k, exclude_self)

    query_groups = partition_vectors(
        queries, _hash_bucket(num_blocks), _explode_buckets(num_shards)
    ).groupBy("block", "shard")
    corpus_groups = partition_vectors(
        corpus, _explode_buckets(num_blocks), _hash_bucket(num_shards)
    ).groupBy("block", "shard")
    matches = query_groups.cogroup(corpus_groups).applyInArrow(
        search, "query_id long, vec_id long, score long"
    )
    rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    ranked = matches.withColumn("rank", row_number().over(rank_window))
    return ranked.filter(col("rank") <= k).select("query_id", "rank", "vec_id", "score")


class _Postings:
    """Inverted index mapping each term to the rows that contain it and their weights."""

    def __init__(self, vectors: pa.Table, score_type: np.dtype) -> None:
        terms, weights = (
            vectors[name].combine_chunks() for name in ("terms", "weights")
        )
        flat_terms = terms.flatten().to_numpy()
        order = np.argsort(flat_terms, kind="stable")
        unique_terms, starts = np.unique(flat_terms[order], return_index=True)
        rows = np.split(pc.list_parent_indices(terms).to_numpy()[order], starts[1:])
        values = np.split(
            weights.flatten().to_numpy()[order].astype(score_type), starts[1:]
        )
        self.size = vectors.num_rows
        self.score_type = score_type
        self.lists = dict(zip(unique_terms.tolist(), map(self._packed, rows, values)))

    def scores(self, queries: "_Postings") -> np.ndarray:
        """Return a dense score matrix with one row per query."""
        scores = np.zeros((queries.size, self.size), self.score_type)
        for term in queries.lists.keys() & self.lists.keys():
            (query_rows, query_weights), (corpus_rows, corpus_weights) = (
                queries.lists[term],
                self.lists[term],
            )
            both_sparse = isinstance(query_rows, np.ndarray) and isinstance(
                corpus_rows, np.ndarray
            )
            indices = (
                np.ix_(query_rows, corpus_rows)
                if both_sparse
                else (query_rows, corpus_rows)
            )
            scores[indices] += query_weights[:, None] * corpus_weights
        return scores

    def _packed(self, rows: np.ndarray, weights: np.ndarray) -> tuple:
        """Store frequent terms' postings densely, since adding zeros is cheaper than scattering."""
        if 4 * len(rows) < self.size:
            return rows, weights
        dense_weights = np.zeros(self.size, self.score_type)
        dense_weights[rows] = weights
        return slice(None), dense_weights


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    has_no_nulls = forall(concat("terms", "weights"), lambda value: value.isNotNull())
    is_valid = (
        col("vec_id").isNotNull() & has_no_nulls & (size("terms") == size("weights"))
    )
    arrays = (col(name).cast("array<long>") for name in ("terms", "weights"))
    return vectors.filter(is_valid).select(col("vec_id").cast("long"), *arrays)


def _with_row_id(vectors: DataFrame) -> DataFrame:
    """Add a materialized row id so that duplicate rows are also distributed evenly."""
    return materialize(vectors.withColumn("number", monotonically_increasing_id()))


def _hash_bucket(num_buckets: int) -> Column:
    return pmod(F.hash("number"), lit(num_buckets))


def _explode_buckets(num_buckets: int) -> Column:
    return explode(sequence(lit(0), lit(num_buckets - 1)))


def _search_shard(
    queries: pa.Table, shard: pa.Table, k: int, exclude_self: bool
) -> pa.Table:
    if not (queries.num_rows and shard.num_rows):
        return _MATCH_SCHEMA.empty_table()
    shard = shard.sort_by("vec_id")
    ids = shard["vec_id"].to_numpy()
    score_bound = _score_upper_bound(queries, shard)
    score_type = np.dtype(
        np.int32 if score_bound < 2**31 else np.int64 if score_bound < 2**63 else object
    )
    excluded_score = -min(score_bound, _INT64_MAX) - 1
    postings = _Postings(shard, score_type)

    results = []
    batch_size = max(1, _SCORE_BATCH_SIZE // shard.num_rows)
    for start in range(0, queries.num_rows, batch_size):
        query_batch = queries.slice(start, batch_size)
        query_ids = query_batch["vec_id"].to_numpy()
        scores = postings.scores(_Postings(query_batch, score_type))
        if score_type == object:
            scores = scores.clip(-_INT64_MAX, _INT64_MAX).astype(np.int64)
        if exclude_self:
            scores[query_ids[:, None] == ids] = excluded_score
        rows, columns = _select_top_k(scores, min(k, len(ids)), excluded_score)
        matches = [
            query_ids[rows],
            ids[columns],
            scores[rows, columns].astype(np.int64),
        ]
        results.append(pa.table(matches, schema=_MATCH_SCHEMA))
    return pa.concat_tables(results).combine_chunks()


def _score_upper_bound(queries: pa.Table, shard: pa.Table) -> int:
    """Return a bound on the magnitude of any partial sum, used to choose the accumulator dtype."""
    bound = pc.max(pc.list_value_length(queries["weights"])).as_py() + 1
    for vectors in (queries, shard):
        extremes = pc.min_max(pc.list_flatten(vectors["weights"])).as_py().values()
        bound *= max(abs(extreme or 1) for extreme in extremes)
    return bound


def _select_top_k(
    scores: np.ndarray, k: int, excluded_score: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of each row's ``k`` highest scores, breaking ties by lowest column."""
    kth_scores = np.partition(scores, -k, axis=1)[:, -k]
    rows, columns = np.nonzero(
        scores >= np.maximum(kth_scores, excluded_score + 1)[:, None]
    )
    order = np.argsort(
        2 * rows + (scores[rows, columns] == kth_scores[rows]), kind="stable"
    )
    selected = order[np.arange(len(rows)) - np.searchsorted(rows, rows) < k]
    return rows[selected], columns[selected]
