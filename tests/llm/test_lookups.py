from collections import Counter

import pytest
from pyspark.sql.functions import col

from starsift.llm import balanced, key_filter
from starsift.llm.balanced import join_lookup
from starsift.llm.key_filter import split_by_keys
from tests.building import table


@pytest.mark.parametrize(
    "max_words, allowed_share", [(key_filter.MAX_WORDS, 0.01), (63, 0.42)]
)
def test_key_filter_has_no_false_negatives_and_bounded_false_positives(
    spark, monkeypatch, max_words, allowed_share
):
    monkeypatch.setattr(key_filter, "MAX_WORDS", max_words)
    lookup_keys = set(range(0, 20_000, 10))
    all_keys = range(20_000)
    df = spark.range(20_000).select(col("id").cast("int"))

    splits = split_by_keys(df, spark.range(0, 20_000, 10), "id", len(lookup_keys))
    candidate_keys, unmatched_keys = (
        [value for (value,) in split.collect()] for split in splits
    )

    assert sorted(candidate_keys + unmatched_keys) == list(all_keys)
    assert lookup_keys <= set(candidate_keys)
    assert len(candidate_keys) - len(lookup_keys) < allowed_share * (
        len(all_keys) - len(lookup_keys)
    )


@pytest.mark.parametrize("how, max_keys", [("inner", 100), ("left", 100), ("left", 1)])
def test_sparse_lookup_matches_plain_join(
    spark, without_broadcasts, monkeypatch, how, max_keys
):
    monkeypatch.setattr(balanced, "MAX_KEYS", max_keys)
    monkeypatch.setattr(key_filter, "MAX_WORDS", 1)
    keys = [None, None, "", *["hot"] * 30, *map(str, range(200))]
    sizes = {"hot": 30, "unused": 1} | {str(i): 1 for i in range(0, 200, 10)}
    rows = [(key, i % 7) for i, key in enumerate(keys)]
    lookup = table(spark, "key string, size long", sizes.items())

    joined = join_lookup(
        table(spark, "key string, id long", rows),
        lookup,
        "key",
        "size",
        "id",
        how,
        sparse=True,
    )

    expected = [
        (key, row_id, sizes.get(key))
        for key, row_id in rows
        if how == "left" or key in sizes
    ]
    assert Counter(map(tuple, joined.collect())) == Counter(expected)
