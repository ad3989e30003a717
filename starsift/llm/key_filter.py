"""A Bloom filter, stored as a small broadcast table, that detects rows with no join match at scan time.

All bits for a key are in one 64-bit word (based on Putze, Sanders and Singler, 2007), so a probe is one lookup.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftrightunsigned,
    xxhash64,
    zeroifnull,
)

# Each word is one row of two longs, so this caps the broadcast at 16 MB regardless of the key count.
MAX_WORDS = 2**20

# Below two bits per key, the filter prunes too few rows to be worth building.
MAX_KEYS = 32 * MAX_WORDS

_KEYS_PER_WORD = 4
_MAX_BITS_PER_KEY = 4


def split_by_keys(
    df: DataFrame, keys: DataFrame, key: str, n_keys: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose ``key`` may be in ``keys`` and rows whose key definitely is not.

    ``n_keys`` is the number of keys and sizes the filter. Every row appears in exactly one output, and neither
    output is shuffled. The false positive rate is about 0.5% up to four million keys and 40% at `MAX_KEYS`.
    """
    n_words = min(n_keys // _KEYS_PER_WORD + 1, MAX_WORDS)
    n_bits = min(max(40 * n_words // max(n_keys, 1), 1), _MAX_BITS_PER_KEY)
    key_hash = xxhash64(col(key).try_cast(keys.schema[key].dataType))
    word_no = (shiftrightunsigned(key_hash, 6 * n_bits) % n_words).alias("_word_no")
    key_mask = reduce(
        lambda acc, mask: acc.bitwiseOR(mask),
        (_bit_mask(key_hash, i) for i in range(n_bits)),
    )

    bloom_filter = keys.groupBy(word_no).agg(bit_or(key_mask).alias("_word"))
    joined = df.select("*", word_no).join(broadcast(bloom_filter), "_word_no", "left")
    might_match = zeroifnull("_word").bitwiseAND(key_mask) == key_mask
    return joined.filter(might_match).drop(*bloom_filter.columns), joined.filter(
        ~might_match
    ).drop(*bloom_filter.columns)


def _bit_mask(key_hash: Column, hash_idx: int) -> Column:
    bit_pos = shiftrightunsigned(key_hash, 6 * hash_idx).bitwiseAND(63).cast("int")
    return call_function("shiftleft", lit(1).cast("long"), bit_pos)
