"""Test the built-in corpus jobs on the sample tables."""

import html
import re
import zlib

import numpy as np
import pandas as pd
import pytest

from barograph.llm import jobs
from barograph.llm.expected import expected_sql
from tests.comparison import assert_matches_sql, assert_same_rows, collect_rows


def sample(data_dir, table_name):
    return pd.read_parquet(f"{data_dir}/{table_name}.parquet")


def hash_bucket(doc_ids, num_buckets):
    return doc_ids.map(lambda doc_id: zlib.crc32(str(doc_id).encode()) % num_buckets)


@pytest.mark.parametrize(
    "name", ["nearest_vectors", "contamination_flags", "near_duplicate_groups"]
)
def test_jobs_match_reference_sql(spark, medium_tables, name):
    result_df = getattr(jobs, name)(spark, medium_tables)
    assert assert_matches_sql(result_df, expected_sql(name), medium_tables) > 0


def test_quality_accuracy_on_held_out_documents(spark, medium_tables):
    scores = jobs.quality_scores(spark, medium_tables).toPandas()
    assert scores.held_out.equals(hash_bucket(scores.doc_id, 4) == 2)
    held_out = scores[scores.held_out].merge(sample(medium_tables, "labels"))
    assert (held_out.predicted == held_out.quality).groupby(
        held_out.quality
    ).mean().min() >= 0.94


def test_language_accuracy_on_held_out_documents(spark, medium_tables):
    predictions = jobs.document_languages(spark, medium_tables).toPandas()
    held_out = predictions[predictions.held_out].merge(
        sample(medium_tables, "documents")
    )
    assert (held_out.lang_pred == held_out.lang).mean() >= 0.98


def test_language_model_beats_baseline_on_held_out_documents(spark, medium_tables):
    scores = jobs.language_model_scores(spark, medium_tables).toPandas()
    assert scores.held_out.equals(hash_bucket(scores.doc_id, 10) == 0)
    assert (scores.train_tokens == scores.n_tokens[~scores.held_out].sum()).all()
    held_out_totals = scores[scores.held_out].sum()
    assert (
        held_out_totals.score - held_out_totals.base_score
    ) / held_out_totals.n_tokens > 0.2


@pytest.mark.parametrize("job", [jobs.quality_scores, jobs.document_languages])
def test_held_out_labels_do_not_leak_into_predictions(
    spark, small_tables, tmp_path, job
):
    for name, column, wrong_label in (
        ("documents", "lang", "xx"),
        ("labels", "quality", 0),
    ):
        pdf = sample(small_tables, name)
        pdf.loc[hash_bucket(pdf.doc_id, 4) == 2, column] = wrong_label
        pdf.to_parquet(tmp_path / f"{name}.parquet")
    assert_same_rows(job(spark, str(tmp_path)), collect_rows(job(spark, small_tables)))


def test_page_texts_match_article_content(spark, medium_tables):
    expected = []
    for page_id, url, page in sample(medium_tables, "pages").itertuples(index=False):
        article = page[page.index("<article>") : page.index("</article>")]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, blocks))
        expected.append((page_id, url, text, len(text)))
    assert_same_rows(jobs.page_texts(spark, medium_tables), expected)


def test_shard_assignments_record_checksum_and_size_per_document(spark, medium_tables):
    texts = (
        sample(medium_tables, "documents").set_index("doc_id").text.str.encode("utf-8")
    )
    assignments = (
        jobs.shard_assignments(spark, medium_tables).toPandas().set_index("doc_id")
    )
    assert assignments.text_crc32.to_dict() == texts.map(zlib.crc32).to_dict()
    assert assignments["size"].to_dict() == (texts.map(len) + 16).to_dict()
    assert set(assignments.shard) == set(range(40))


def test_packing_and_token_counts_match_reference_tokenizer(
    spark, medium_tables, plain_tokenizer
):
    texts = sample(medium_tables, "documents").set_index("doc_id").text
    token_ids = texts.map(
        lambda text: np.array([*plain_tokenizer.encode(text).ids, 1], "<u4")
    )
    counts_df = jobs.sentence_token_counts(spark, medium_tables).select(
        "doc_id", "n_tokens"
    )
    assert dict(collect_rows(counts_df)) == (token_ids.map(len) - 1).to_dict()

    plan = jobs.packing_plan(spark, medium_tables).toPandas()
    assert plan.groupby("doc_id").length.sum().to_dict() == token_ids.map(len).to_dict()
    for piece in plan.itertuples():
        assert piece.ids_crc32 == zlib.crc32(
            token_ids[piece.doc_id][piece.start :][: piece.length]
        )
    sequence_lengths = plan.groupby("sequence_id").length.sum()
    assert 0.98 * 2048 < sequence_lengths.mean() <= sequence_lengths.max() <= 2048
