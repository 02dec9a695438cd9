"""Test the pipeline end to end on the sample documents plus synthetic cases for each stage."""

import shutil

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from barograph.llm.corpus import Corpus
from tests.llm.builders import with_conflicting_columns


@pytest.fixture
def folder(small_tables, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        shutil.copyfile(f"{small_tables}/{name}.parquet", tmp_path / f"{name}.parquet")
    return tmp_path


def test_stages_drop_expected_documents_and_pack_the_rest(
    spark, folder, plain_tokenizer, monkeypatch
):
    source_table = pq.read_table(folder / "documents.parquet")
    labelled = source_table.to_pandas().merge(
        pd.read_parquet(folder / "labels.parquet")
    )
    valid_texts = labelled.query(
        "quality == 1 and lang == 'en' and n_chars > 1000"
    ).text.unique()
    unseen_texts = [" ".join(reversed(text.split(" "))) for text in valid_texts[:2]]
    benchmark_text = pd.read_parquet(folder / "benchmark.parquet").text[0]
    expected_drops = {
        "language_id": {9001: None, 9002: "", 9003: "12 34"},
        "quality_classifier": {9004: valid_texts[0].replace(" ", "### ")},
        "near_dedup": {9005: unseen_texts[0], 9006: f"{unseen_texts[0]} the end"},
        "decontamination": {9007: f"{unseen_texts[1]} {benchmark_text}"},
    }
    cases = [case for stage in expected_drops.values() for case in stage.items()] + [
        (9000, unseen_texts[0])
    ] * 2
    records = [{"doc_id": doc_id, "text": text} for doc_id, text in cases]
    synthetic_table = pa.Table.from_pylist(records, source_table.schema)
    pq.write_table(
        pa.concat_tables([source_table, synthetic_table]), folder / "documents.parquet"
    )

    stage_inputs = []
    docs = with_conflicting_columns(
        Corpus(spark, str(folder)).documents(), "score document"
    )

    def capture_input(stage):
        def wrapper(session, docs, sf_dir):
            stage_inputs.append(docs.toPandas())
            return stage(session, docs, sf_dir)

        return wrapper

    stages = [(name, capture_input(stage)) for name, stage in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    monkeypatch.setattr(Corpus, "documents", lambda _: docs)
    pieces = corpus_pipeline.run(spark, str(folder)).toPandas().sort_values("start")

    for (name, _), before, after in zip(stages, stage_inputs, stage_inputs[1:]):
        dropped_ids = set(before.doc_id) - set(after.doc_id)
        assert {doc_id for doc_id in dropped_ids if doc_id >= 9000} == expected_drops[
            name
        ].keys()
        assert list(after.columns) == list(before.columns)
        assert (after.score == "mine").all()
    retained_texts = stage_inputs[-1].set_index("doc_id").text
    assert len(retained_texts) > 0.6 * len(source_table)
    token_bytes = pieces.groupby("doc_id").ids.agg(b"".join)
    decoded_texts = token_bytes.map(
        lambda ids: plain_tokenizer.decode(np.frombuffer(ids, "<u4")[:-1])
    )
    assert decoded_texts.to_dict() == retained_texts.to_dict()


def test_empty_input_returns_no_pieces(spark, folder):
    path = folder / "documents.parquet"
    pq.write_table(pq.read_schema(path).empty_table(), path)
    assert corpus_pipeline.run(spark, str(folder)).isEmpty()
