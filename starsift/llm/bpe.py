"""BPE encoding and decoding of DataFrame columns. Both run in the scan stage and need no shuffle.

``tokenizer`` is the path to a byte-level BPE ``.json`` file from the tokenizers library. Results match that
library's, with no special tokens added or skipped. No rows are dropped, texts are never truncated,
and output columns replace existing columns of the same name.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from starsift.llm.arrays import balanced_slices
from starsift.llm.bpe_codec import BpeCodec
from starsift.llm.workers import Columns, read_tokenizer, with_text_columns
from starsift.workspace import ship_library

# Each distinct word is encoded once per batch, so larger batches are faster.
BATCH_BYTES = 2**22
BATCH_TOKENS = 2**20


def encode(df: DataFrame, tokenizer: str, text_col: str = "text") -> DataFrame:
    """Add a ``token_ids`` column. Null and empty texts produce an empty array."""
    tokenizer_broadcast = _broadcast_tokenizer(df.sparkSession, tokenizer)

    def encode_batch(texts: pa.Array) -> Columns:
        return {"token_ids": _load_codec(tokenizer_broadcast.value).encode(texts)}

    return with_text_columns(
        df, text_col, "token_ids array<int>", encode_batch, BATCH_BYTES
    )


def decode(
    df: DataFrame, tokenizer: str, token_ids_col: str = "token_ids"
) -> DataFrame:
    """Add a ``decoded`` text column. Null arrays decode to an empty string, and null or unknown ids are skipped."""
    tokenizer_broadcast = _broadcast_tokenizer(df.sparkSession, tokenizer)

    @arrow_udf("string")
    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in batches:
            for batch_slice in balanced_slices(
                ids.value_lengths().fill_null(0).to_numpy(), BATCH_TOKENS
            ):
                yield _load_codec(tokenizer_broadcast.value).decode(ids[batch_slice])

    return df.withColumn("decoded", decode_batches(token_ids_col))


def encode_and_decode(
    df: DataFrame, tokenizer: str, text_col: str = "text"
) -> DataFrame:
    """Run `encode` and `decode` in one Python worker pass, adding the token ids and the text they represent."""
    tokenizer_broadcast = _broadcast_tokenizer(df.sparkSession, tokenizer)

    def round_trip(texts: pa.Array) -> Columns:
        codec = _load_codec(tokenizer_broadcast.value)
        ids = codec.encode(texts)
        return {"token_ids": ids, "decoded": codec.decode(ids)}

    return with_text_columns(
        df, text_col, "token_ids array<int>, decoded string", round_trip, BATCH_BYTES
    )


def _broadcast_tokenizer(spark: SparkSession, tokenizer: str) -> Broadcast[bytes]:
    ship_library(spark)
    return spark.sparkContext.broadcast(read_tokenizer(spark, tokenizer))


@lru_cache(maxsize=2)
def _load_codec(tokenizer_json: bytes) -> BpeCodec:
    return BpeCodec(tokenizer_json)
