"""Corpus table readers and deterministic train/holdout splits."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32


@dataclass(frozen=True)
class Corpus:
    """Reader for the tables in ``data_dir``, each a Parquet file or directory."""

    spark: SparkSession
    data_dir: str

    def documents(self) -> DataFrame:
        """Read the documents (doc_id, text, lang, source, n_chars)."""
        return self._read("documents")

    def labels(self) -> DataFrame:
        """Read the labels (doc_id, quality, toxic), which cover a subset of the documents."""
        return self._read("labels")

    def benchmark(self) -> DataFrame:
        """Read the evaluation items (item_id, text) that training data must not contain."""
        return self._read("benchmark")

    def pages(self) -> DataFrame:
        """Read the raw web pages (page_id, url, html)."""
        return self._read("pages")

    def embeddings(self) -> DataFrame:
        """Read the embeddings (vec_id, embedding)."""
        return self._read("embeddings")

    def _read(self, table: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.data_dir}/{table}.parquet")


@dataclass(frozen=True)
class Fold:
    """A hash-based split that holds out documents where ``crc32(str(doc_id)) % of == number``."""

    number: int
    of: int

    def held_out(self) -> Column:
        """Check whether a document is in the holdout set. A null ID is never held out."""
        bucket = crc32(col("doc_id").cast("string")) % self.of
        return bucket.eqNullSafe(self.number).alias("held_out")

    def training(self, df: DataFrame) -> DataFrame:
        return df.filter(~self.held_out())


CLASSIFIER_FOLD = Fold(2, of=4)
LANGUAGE_MODEL_FOLD = Fold(0, of=10)
