"""Builders for small test corpora. All texts are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.building import table

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "one",
    "Two  WORDS\n",
    "no\xa0break em\x85next\x1cfile 　 wide",
    "İstanbul ΟΔΟΣ Straße é é ǅ ﬁ ｆｕｌｌ 世界 Привет 😀👍🏽 \x00 �",
    "it's WE'LL x's' 'tis 12,345.6 a_b ²",
    "<s> </s> <unk> <|endoftext|>x<|startoftext|> <|ENDOFTEXT|> ▁ a▁b ▁▁",
    "#*$%&|<> same\n\n \nsame\nsame\r\nsame",
]


def random_text(num_words: int, seed: int = 0) -> str:
    """Generate random words with almost no repeated n-grams."""
    rng = random.Random(seed)
    syllables = "an be con de er fa gi ho in ju ka lé mo nu or pre qui re st tion un ver".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a DataFrame of documents with sequential IDs starting at 0."""
    return table(spark, "doc_id long, text string", enumerate(texts))


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add columns to ``df`` whose names could collide with an operator's internal columns."""
    return df.select(
        "*", *(lit("clutter").alias(name) for name in (*names, "odd.`name"))
    )


def read_column_by_key(
    data_dir: str, table_name: str, key_column: str, value_column: str
) -> dict:
    arrow_table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(
        zip(arrow_table[key_column].to_pylist(), arrow_table[value_column].to_pylist())
    )
