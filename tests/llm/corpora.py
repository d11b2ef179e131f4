"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import arrow_table

DOCUMENT_SCHEMA = "doc_id long, text string"
VECTOR_SCHEMA = "vec_id long, embedding array<float>, label int"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\v\f\r ",
    "one",
    "Two WORDS",
    " padded\n\nlines\r\nand  double  spaces ",
    "ÄÖÜ İstanbul ΣΑΣ 日本語 🙂 é ́",
    "no break    \u0085 \x1c \x00 end　\n x",
    "it's <|endoftext|> they'll <|startoftext|>123 4.5",
    "x" * 5000,
]

# Names that operators use for their intermediate and output columns.
CONFLICTING_COLUMN_NAMES = (
    "id crc key row hash count score shard slot place low high cell table rate copy lot sums tail cut starts factors"
    " first fingerprint spans offset pool node gain _0 _1 _row _key"
).split()


def create_df(spark: SparkSession, schema: str, rows) -> DataFrame:
    column_names = [field.split()[0] for field in schema.split(", ")]
    return spark.createDataFrame(
        arrow_table(schema, [dict(zip(column_names, row)) for row in rows])
    )


def documents(spark: SparkSession, texts) -> DataFrame:
    return create_df(spark, DOCUMENT_SCHEMA, enumerate(texts))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_columns = {
        name: F.lit(f"own {name}")
        for name in (*CONFLICTING_COLUMN_NAMES, "dotted.name")
    }
    return df.withColumns(
        {**extra_columns, "a map": F.create_map(F.lit("k"), F.lit(1))}
    )


def assert_preserves_conflicting_columns(
    result_df: DataFrame, *overwritten_columns: str
) -> None:
    row = result_df.first().asDict()
    assert len(set(result_df.columns)) == len(result_df.columns) and row["a map"] == {
        "k": 1
    }
    assert [
        name
        for name in (*CONFLICTING_COLUMN_NAMES, "dotted.name")
        if row[name] != f"own {name}"
    ] == list(overwritten_columns)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_text(rng: random.Random, num_words: int, vocabulary: int = 5000) -> str:
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def random_vectors_near(
    rng: np.random.Generator, centre: np.ndarray, count: int, noise: float
) -> np.ndarray:
    """Generate `count` vectors at a distance of about `noise` from the normalised `centre`."""
    return centre / np.linalg.norm(centre) + rng.normal(
        0, noise / np.sqrt(len(centre)), (count, len(centre))
    )
