"""Jobs that run each corpus operator on a full table in ``data_dir`` with production settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, lit

from barograph.llm.corpus import CLASSIFIER_FOLD, LANGUAGE_MODEL_FOLD, Corpus
from barograph.llm.decontamination import flag_contamination
from barograph.llm.frames import text_or_empty
from barograph.llm.html.extraction import extract_main_text, fit_extractor
from barograph.llm.language_id import fit_language_models, identify_language
from barograph.llm.lm_scoring import fit_language_model, score_documents
from barograph.llm.near_duplicates import group_near_duplicates
from barograph.llm.packing import tokenize_and_split, pack_pieces
from barograph.llm.quality import fit_quality_rules, score_quality
from barograph.llm.search import quantize, top_k
from barograph.llm.sharding import assign_shards, record_size
from barograph.llm.token_counts import SENTENCE_END, count_in_sections
from barograph.llm.tokenizer import ByteLevelTokenizer


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality with rules fitted on 75% of the labels."""
    corpus = Corpus(spark, data_dir)
    documents = corpus.documents()
    model = fit_quality_rules(documents, CLASSIFIER_FOLD.training(corpus.labels()))
    scored = score_quality(documents, model)
    return scored.select("doc_id", CLASSIFIER_FOLD.held_out(), "score", "predicted")


def shard_assignments(
    spark: SparkSession, data_dir: str, shards: int = 40
) -> DataFrame:
    """Return each document's shard, slot and text checksum, with shards balanced by byte size.

    Adding a shard moves every boundary, so there is no stability guarantee and ``grown_shard``
    is null.
    """
    records = (
        Corpus(spark, data_dir)
        .documents()
        .select(
            "doc_id",
            record_size().alias("size"),
            crc32(text_or_empty()).alias("text_crc32"),
        )
    )
    return assign_shards(records, shards, col("size")).select(
        *records.columns,
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a language model trained on 90% of the corpus."""
    documents = Corpus(spark, data_dir).documents()
    model = fit_language_model(LANGUAGE_MODEL_FOLD.training(documents))
    return score_documents(documents, model).select(
        "doc_id",
        LANGUAGE_MODEL_FOLD.held_out(),
        "n_tokens",
        "n_known",
        lit(model.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language with models trained on 75% of the corpus."""
    documents = Corpus(spark, data_dir).documents()
    models = fit_language_models(CLASSIFIER_FOLD.training(documents))
    predictions = identify_language(documents, models)
    return predictions.select(
        "doc_id", CLASSIFIER_FOLD.held_out(), "lang_pred", "score"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    pages = Corpus(spark, data_dir).pages()
    extracted = extract_main_text(pages, fit_extractor(pages))
    n_chars = length("text").cast("long").alias("n_chars")
    return extracted.select("page_id", "url", "text", n_chars)


def nearest_vectors(
    spark: SparkSession, data_dir: str, every: int = 20, k: int = 20
) -> DataFrame:
    """Find the ``k`` nearest other vectors for each vector whose id is a multiple of ``every``."""
    vectors = quantize(Corpus(spark, data_dir).embeddings())
    return top_k(vectors.filter(col("vec_id") % every == 0), vectors, k)


def contamination_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each document contains a benchmark passage, and report where it matches."""
    corpus = Corpus(spark, data_dir)
    return flag_contamination(corpus.documents(), corpus.benchmark())


def sentence_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count every document's tokens, with a breakdown by sentence."""
    documents = Corpus(spark, data_dir).documents()
    token_counts = count_in_sections(documents, SENTENCE_END, ByteLevelTokenizer())
    return token_counts.select("doc_id", "n_tokens", "sections")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every document to a near-duplicate group and flag one per group to keep."""
    return group_near_duplicates(Corpus(spark, data_dir).documents())


def packing_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in the packed sequences and its token id checksum."""
    pieces = tokenize_and_split(
        Corpus(spark, data_dir).documents(), ByteLevelTokenizer()
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pack_pieces(pieces).select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )
