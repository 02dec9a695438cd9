"""Extract the main text of web pages by classifying DOM nodes with gradient-boosted trees."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, lit, pmod, xxhash64

from barograph.llm.batches import (
    MEGABYTE,
    to_list_array,
    slice_by_bytes,
    to_struct_array,
)
from barograph.llm.frames import text_or_empty, with_struct_fields
from barograph.llm.html.dom import parse
from barograph.llm.html.features import NodeTable, node_features
from barograph.llm.html.hints import BOILERPLATE_MASK
from barograph.llm.html.layouts import labelled_page
from barograph.llm.trees import BoostingConfig, Forest, fit_forest

_HTML_BATCH_BYTES = MEGABYTE
_BOOSTING_CONFIG = BoostingConfig(
    trees=100, depth=6, learning_rate=0.25, row_share=0.5, feature_share=0.25
)
_EXAMPLE_SCHEMA = "lot long, is_main boolean, features array<float>"


def fit_extractor(
    pages: DataFrame,
    sample_pages: int = 100,
    composed_pages: int = 2_000,
    max_nodes: int = 80_000,
) -> Forest:
    """Train a classifier for main text nodes on synthetic pages and a sample of ``pages``.

    About ``sample_pages`` pages are sampled by hashing ``page_id`` and ``html``, so ids may be null
    or duplicated. Sampled rows are deduplicated. Labels come from a page's ``data-main`` attributes
    ("1" or "0", inherited) if present, or else from its single dominant ``article`` element.
    Unlabelled, null and empty pages are skipped. At most ``max_nodes`` nodes are collected.
    """

    def build_synthetic_examples(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _build_training_examples(
                pa.array(map(labelled_page, batch["id"].to_pylist())), batch["id"]
            )

    def build_sampled_examples(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _build_training_examples(batch["html"], batch["id"])

    page_hash = xxhash64("page_id", "html")
    sample = pages.filter(pmod(page_hash, lit(max(pages.count(), 1))) < sample_pages)
    distinct_pages = sample.select(
        page_hash.alias("id"), text_or_empty("html").alias("html")
    ).distinct()
    examples = pages.sparkSession.range(composed_pages).mapInArrow(
        build_synthetic_examples, _EXAMPLE_SCHEMA
    )
    examples = examples.union(
        distinct_pages.mapInArrow(build_sampled_examples, _EXAMPLE_SCHEMA)
    )
    nodes = examples.orderBy(xxhash64("lot"), "features").limit(max_nodes).toArrow()
    if not nodes.num_rows:
        raise ValueError("there are no labelled pages to learn from")
    features = (
        nodes["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(nodes.num_rows, -1)
    )
    return fit_forest(
        features, nodes["is_main"].to_numpy().astype(float), _BOOSTING_CONFIG
    )


def extract_main_text(pages: DataFrame, model: Forest) -> DataFrame:
    """Add ``text``: the main text blocks of the full ``html``, one per line in document order.

    Character references are decoded and whitespace within a block is collapsed. A line break tag
    ends a block. Null, empty and textless pages produce an empty string, and malformed markup is
    parsed on a best-effort basis. All rows are preserved, including duplicates, and any existing
    ``text`` column is replaced.
    """

    @arrow_udf("text string")
    def extract(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for markup in batches:
            for chunk in slice_by_bytes(markup, _HTML_BATCH_BYTES):
                yield to_struct_array(
                    text=pa.array(
                        _predict_main_texts(markup[chunk], model), pa.string()
                    )
                )

    return with_struct_fields(pages, extract(text_or_empty("html")))


def decode(parents: list[int], log_odds: list[float]) -> list[bool]:
    """Return the most likely node selection that includes every selected node's ancestors.

    Parents must precede their children, and a root is its own parent. A node's score is its own
    log-odds plus the scores of its positive-scoring child subtrees. Nodes scoring zero are dropped.
    """
    scores = list(log_odds)
    for node in reversed(range(len(parents))):
        if scores[node] > 0 and parents[node] != node:
            scores[parents[node]] += scores[node]
    selected: list[bool] = []
    for node, parent in enumerate(parents):
        selected.append(scores[node] > 0 and (parent == node or selected[parent]))
    return selected


def _predict_main_texts(markup: pa.Array, model: Forest) -> list[str]:
    table = NodeTable([parse(page) for page in markup.to_pylist()])
    selected = decode(
        table.parent.tolist(), model.log_odds(node_features(table)).tolist()
    )
    blocks_by_page: list[list[str]] = [[] for _ in table.roots]
    for index in np.flatnonzero(table.is_a["text"] & selected):
        blocks_by_page[table.page[index]].append(table.nodes[index].text)
    return ["\n".join(blocks) for blocks in blocks_by_page]


def _build_training_examples(
    markup: pa.Array, ids: pa.Array
) -> Iterator[pa.RecordBatch]:
    for chunk in slice_by_bytes(markup, _HTML_BATCH_BYTES):
        table = NodeTable([parse(page) for page in markup[chunk].to_pylist()])
        is_main = table.in_subtree(_label_main_blocks(table)) > 0
        features = node_features(table)
        examples = pa.record_batch(
            {
                "lot": (ids[chunk].to_numpy()[table.page] << 24)
                + table.index
                - table.root,
                "is_main": is_main,
                "features": to_list_array(features.ravel(), np.full(*features.shape)),
            }
        )
        yield examples.filter(is_main[table.root])


def _label_main_blocks(table: NodeTable) -> np.ndarray:
    """Return a mask of the text blocks that each page's markup identifies as main text."""
    is_text = table.is_a["text"]
    is_article = table.is_a["article"]
    is_labelled_main = is_text & (table.field("labelled_main") > 0)

    is_content = is_text & (table.on_path(table.roles & BOILERPLATE_MASK > 0) == 0)
    in_article = is_content & (table.on_path(is_article) > 0)
    article_prose, total_prose = (
        table.in_subtree(table.own_prose * mask) for mask in (in_article, is_content)
    )
    has_dominant_article = (table.in_subtree(is_article) == 1) & (
        2 * article_prose > total_prose
    )
    has_labels = table.in_subtree(is_labelled_main)[table.root] > 0
    return np.where(
        has_labels, is_labelled_main, in_article & has_dominant_article[table.root]
    )
