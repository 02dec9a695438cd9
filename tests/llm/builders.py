"""Builders for small test corpora. All words, texts and pages are synthetic."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.builders import table

DOCUMENT_SCHEMA = "doc_id bigint, text string"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "x",
    "  Two\n\nLINES  ",
    "ÉCOLE école ünï 中文 🙂   é\x00",
    "1234 5678 !!!",
    "a" * 5_000,
]


def words(
    count: int, seed: int, syllables: str = "ka lo mi ne ru ta vi zo be du"
) -> list[str]:
    rng = random.Random(seed)
    syllable_list = syllables.split()
    return [
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4))) for _ in range(count)
    ]


def prose(count: int, seed: int, **options: str) -> str:
    tokens = words(count, seed, **options)
    sentences = (" ".join(tokens[start : start + 9]) for start in range(0, count, 9))
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


def plain_words(text: str | None) -> list[str]:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    return re.findall(r"[^\x20\x09-\x0D]+", lowercased)


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return table(spark, DOCUMENT_SCHEMA, enumerate(texts))


def with_conflicting_columns(df: DataFrame, names: str) -> DataFrame:
    """Add string columns with the given names, plus one whose name needs quoting."""
    return df.select(
        "*", *(lit("mine").alias(name) for name in [*names.split(), "a.b c"])
    )


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
