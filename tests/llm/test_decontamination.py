"""Test overlap detection against brute-force alignment, using synthetic benchmark items."""

import random
import re
from itertools import combinations

import pytest

from barograph.llm import decontamination
from barograph.llm.decontamination import (
    SEED_MASKS,
    drop_contaminated,
    find_overlaps,
    flag_contamination,
)
from tests.builders import settings, table
from tests.comparison import assert_same_rows
from tests.llm.builders import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    prose,
    with_conflicting_columns,
    words,
)

ITEM_SCHEMA = "item_id bigint, text string"


def required(length):
    return min(length, (length + 10) // 2, 13)


def reference_overlaps(texts, items):
    def tokenize(text):
        return re.findall(r"[^\W_]+", (text or "").lower())

    for doc_id, doc_tokens in enumerate(map(tokenize, texts)):
        for item_id, item_tokens in enumerate(map(tokenize, items)):
            endpoints = []
            for shift in (
                range(-len(item_tokens), len(doc_tokens))
                if len(item_tokens) >= 8
                else ()
            ):
                positions = range(
                    max(shift, 0), min(shift + len(item_tokens), len(doc_tokens))
                )
                matches = [
                    pos
                    for pos in positions
                    if doc_tokens[pos] == item_tokens[pos - shift]
                ]
                spans = zip(matches, matches[required(len(item_tokens)) - 1 :])
                endpoints += [
                    pos for span in spans if span[1] - span[0] < 17 for pos in span
                ]
            if endpoints:
                yield doc_id, item_id, min(endpoints), max(endpoints)


@pytest.mark.parametrize("length", range(8, 18))
def test_seed_masks_cover_all_allowed_substitutions(length):
    placements = [
        {start + index for index, bit in enumerate(mask) if bit == "1"}
        for mask in SEED_MASKS
        for start in range(length - len(mask) + 1)
    ]
    for substituted in combinations(range(length), length - required(length)):
        assert any(placement.isdisjoint(substituted) for placement in placements)


@pytest.mark.parametrize("large_benchmark", [False, True])
def test_overlaps_match_brute_force_alignment(spark, monkeypatch, large_benchmark):
    rng = random.Random(0)
    items = [words(length, length) for length in (7, 8, 11, 14, 16, 17, 40, 300)]
    texts = [*EDGE_CASE_TEXTS, "0 " * 600]
    for seed in range(60):
        item = rng.choice(items)
        passage = item[rng.choice([0, 0, len(item) // 2, 245 % len(item)]) :][:45]
        edited = ["other" if rng.random() < seed % 4 / 10 else word for word in passage]
        prefix, suffix = (
            words(rng.choice([0, 3, 245]), 1000 + seed + offset) for offset in (0, 99)
        )
        texts.append(rng.choice([" ", ",\n"]).join(prefix + edited + suffix).title())
    items = [*map(" ".join, items), None, "", "0, " * 40]
    if large_benchmark:
        monkeypatch.setattr(decontamination, "_FILTER_WORDS", 16)
        monkeypatch.setattr(decontamination, "_BROADCAST_SEEDS", 0)

    expected = list(reference_overlaps(texts, items))
    assert 20 < len(expected) < 55
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        overlaps_df = find_overlaps(
            documents(spark, texts), table(spark, ITEM_SCHEMA, enumerate(items))
        )
    assert_same_rows(overlaps_df, expected)


def test_flags_and_drops_contaminated_edge_case_rows(spark):
    item = prose(20, 1)
    benchmark_df = with_conflicting_columns(
        table(spark, ITEM_SCHEMA, [(5, item), (5, item), (4, item)]), "doc_id seed"
    )
    rows = [
        (None, item),
        (1, f"{prose(30_000, 2)} {item}"),
        (2, None),
        (3, "fine"),
        (3, "fine"),
    ]
    corpus_df = with_conflicting_columns(
        table(spark, DOCUMENT_SCHEMA, rows), "found item_id seed start at"
    )
    clean_flags = (False, 0, None, None, None)
    assert_same_rows(
        flag_contamination(corpus_df, benchmark_df),
        [(None, True, 2, 4, 0, 19), (1, True, 2, 4, 30_000, 30_019)]
        + [(doc_id, *clean_flags) for doc_id in (2, 3, 3)],
    )
    clean_df = drop_contaminated(corpus_df, benchmark_df)
    assert_same_rows(clean_df, [row + ("mine",) * 6 for row in rows[2:]])


@pytest.mark.parametrize("doc_id", [None, 7])
def test_keeps_clean_rows_sharing_id_with_contaminated_row(spark, doc_id):
    item = prose(20, 1)
    clean_rows = [(doc_id, prose(20, 2)), (doc_id, None)]
    corpus_df = with_conflicting_columns(
        table(spark, DOCUMENT_SCHEMA, [(doc_id, item), *clean_rows]), "text_hash"
    )
    benchmark_df = table(spark, ITEM_SCHEMA, [(1, item)])
    flags_df = flag_contamination(corpus_df, benchmark_df).select("contaminated")
    assert_same_rows(flags_df, [(True,), (False,), (False,)])
    assert_same_rows(
        drop_contaminated(corpus_df, benchmark_df).select("doc_id", "text"), clean_rows
    )


def test_empty_tables(spark):
    text = prose(20, 1)
    assert (
        drop_contaminated(
            documents(spark, [text]), table(spark, ITEM_SCHEMA, [])
        ).count()
        == 1
    )
    assert flag_contamination(
        documents(spark, []), table(spark, ITEM_SCHEMA, [(1, text)])
    ).isEmpty()
