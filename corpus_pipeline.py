"""Pipeline that turns raw documents into packed training tokens.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
``sf_dir`` is the data directory, which also contains the quality labels and the benchmark.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from barograph.llm.corpus import CLASSIFIER_FOLD, Corpus
from barograph.llm.decontamination import drop_contaminated
from barograph.llm.language_id import fit_language_models, identify_language
from barograph.llm.near_duplicates import drop_near_duplicates
from barograph.llm.packing import tokenize_and_split, pack_pieces
from barograph.llm.quality import fit_quality_rules, score_quality
from barograph.llm.tokenizer import ByteLevelTokenizer
from barograph.sources.workspace import Scratch

MIN_LANGUAGE_CONFIDENCE = 0.8
ARROW_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
ARROW_BATCH_BYTES = "4m"


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents classified with high confidence as any of the corpus's languages.

    Null texts and texts with no letters are dropped. If no row has a language label, all are.
    """
    _limit_arrow_batches(spark)
    models = fit_language_models(CLASSIFIER_FOLD.training(docs))
    predictions = identify_language(_nest_source_row(docs), models)
    return predictions.filter(col("score") >= MIN_LANGUAGE_CONFIDENCE).select(
        "document.*"
    )


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass the quality rules. Null text is treated as an empty string.

    If no rules can be learned from the documents' labels, all documents are kept.
    """
    labels = CLASSIFIER_FOLD.training(Corpus(spark, sf_dir).labels())
    model = fit_quality_rules(docs, labels)
    if not model.weights:
        return docs
    return (
        score_quality(_nest_source_row(docs), model)
        .filter(col("predicted") == 1)
        .select("document.*")
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each near-duplicate group and deduplicate identical rows."""
    _limit_arrow_batches(spark)
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that contain no benchmark passage, including those with null or empty text."""
    return drop_contaminated(docs, Corpus(spark, sf_dir).benchmark())


def pack_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece, with its token IDs and position in a packed sequence.

    Null or empty text produces a single end token.
    """
    _limit_arrow_batches(spark)
    return pack_pieces(tokenize_and_split(docs, ByteLevelTokenizer()))


STAGES = [
    ("language_id", keep_known_languages),
    ("quality_classifier", keep_good_quality),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", keep_uncontaminated),
    ("packing", pack_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``. Empty input produces an empty result.

    Each stage's output is materialized to shared storage, so losing an executor only reruns
    tasks of the current stage. The packing stage materializes its own pieces there.
    """
    *filters, (_, pack) = STAGES
    docs = Corpus(spark, sf_dir).documents()
    with Scratch(spark) as scratch:
        for _, stage in filters:
            previous_docs, docs = docs, scratch.materialize(stage(spark, docs, sf_dir))
            scratch.release(previous_docs)
        return pack(spark, docs, sf_dir)


def _limit_arrow_batches(spark: SparkSession) -> None:
    """Cap the Arrow batch size unless the session already configures it.

    Python workers are reused across stages and retain the memory used by their largest batch.
    """
    if spark.conf.get(ARROW_BATCH_SETTING, None) is None:
        spark.conf.set(ARROW_BATCH_SETTING, ARROW_BATCH_BYTES)


def _nest_source_row(docs: DataFrame) -> DataFrame:
    """Select the text plus the source row as a struct, so classifier columns can't overwrite it."""
    return docs.select("text", struct("*").alias("document"))
