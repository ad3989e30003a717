import math
import random
import re
from collections import Counter, defaultdict

import pytest

from starsift.llm import queries
from starsift.llm.mixing import SourceMix, MixConfig, golden_stride
from tests.building import table
from tests.comparing import assert_same_rows, get_executed_plan, collect_rows
from tests.llm.building import (
    EDGE_CASE_TEXTS,
    read_column_by_key,
    random_text,
    with_conflicting_columns,
)
from tests.llm.by_hand import split_words

SCHEMA = "doc_id long, source string, text string"
RECIPE = MixConfig(weights=(5, 2, 1), budget=1.5, max_passes=2, block_words=16)


def reference_targets(source_sizes):
    sources = sorted(source_sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sources)}
    capped = {}
    while True:
        uncapped = [source for source in sources if source not in capped]
        words_per_weight = (
            1.5 * sum(source_sizes.values()) - sum(capped.values())
        ) / sum(weights[source] for source in uncapped)
        newly_capped = {
            source: 2.0 * source_sizes[source]
            for source in uncapped
            if words_per_weight * weights[source] > 2 * source_sizes[source]
        }
        if not newly_capped:
            return capped | {
                source: words_per_weight * weights[source] for source in uncapped
            }
        capped |= newly_capped


def assert_meets_targets(usage, rows):
    source_sizes, sampled_words = Counter(), Counter()
    for _, source, text in rows:
        source_sizes[source] += len(split_words(text))
    targets = reference_targets(source_sizes)
    expected = [
        (doc_id, len(split_words(text)), source_sizes[source], targets[source])
        for doc_id, source, text in rows
    ]
    assert_same_rows([row[:4] for row in usage], expected)
    for _, doc_size, _, _, n_sampled, source in usage:
        assert 0 <= n_sampled <= 2 * doc_size
        sampled_words[source] += n_sampled
    assert all(
        abs(sampled_words[source] - target) <= 0.5 for source, target in targets.items()
    )


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(8)
    sources = ["hot"] * 6 + ["b", "b", "B", "", "é", "😀", "\uff5e", None]
    texts = [
        *EDGE_CASE_TEXTS,
        random_text(4000),
        *(random_text(rng.randint(1, 90), seed) for seed in range(200)),
    ]
    rows = [(doc_id, rng.choice(sources), text) for doc_id, text in enumerate(texts)]
    return [
        *rows,
        *rows[20:25],
        (None, "b", "no id"),
        (30, "hot", "same id"),
        (900, "silent", None),
    ]


@pytest.fixture(scope="module")
def mix(spark, rows):
    return SourceMix(
        with_conflicting_columns(table(spark, SCHEMA, rows), "size", "slot", "doc"),
        RECIPE,
    )


def test_sources_meet_targets_regardless_of_row_order(spark, rows, mix, configure):
    usage = collect_rows(mix.usage())
    assert_meets_targets(usage, rows)
    configure({"spark.sql.shuffle.partitions": "5"})
    reordered = with_conflicting_columns(
        table(spark, SCHEMA, rows[::-1]), "size", "slot", "doc"
    ).repartition(4)
    assert_same_rows(SourceMix(reordered, RECIPE).usage(), usage)


def test_every_schedule_prefix_approximates_target_proportions(mix):
    schedule = sorted(collect_rows(mix.schedule()), key=lambda row: row[0])
    assert [slot for slot, *_ in schedule] == list(range(mix.n_slots))
    totals = Counter(source for _, source, _, _ in schedule)
    running_counts = Counter()
    for slot, source, block, _ in schedule:
        assert block == running_counts[source]
        running_counts[source] += 1
        assert all(
            abs(running_counts[name] - total * (slot + 1) / mix.n_slots) < 4
            for name, total in totals.items()
        )


def test_spans_fill_each_block_without_gaps(mix):
    words_by_slot = defaultdict(int)
    for span in mix.spans().orderBy("slot", "position").collect():
        assert span.position == words_by_slot[span.slot]
        words_by_slot[span.slot] += span.taken
    assert words_by_slot == {
        slot: n_words for slot, _, _, n_words in collect_rows(mix.schedule())
    }


def test_documents_are_returned_untruncated_in_schedule_order(mix, rows):
    first_spans = (
        mix.spans()
        .where("first_word = 0")
        .orderBy("slot", "position")
        .select("doc_id", "source")
    )
    mixed = collect_rows(mix.documents())
    assert [row[:2] for row in mixed] == collect_rows(first_spans)
    assert {row[:3] for row in mixed} <= set(rows) and {row[3:] for row in mixed} == {
        ("clutter",) * 4
    }
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", get_executed_plan(mix.usage())
    )


def test_named_weights_downsample_and_exclude_sources(spark):
    docs = table(
        spark,
        SCHEMA,
        [(doc_id, ["a", None, "c"][doc_id % 3], "w " * 10) for doc_id in range(90)],
    )
    usage = SourceMix(
        docs, MixConfig({"a": 3, None: 1}, budget=0.5, max_passes=1)
    ).usage()
    assert_same_rows(
        usage.groupBy("source").sum("taken"), [("a", 300), (None, 150), ("c", 0)]
    )


def test_handles_empty_input_and_null_text(spark):
    assert SourceMix(table(spark, SCHEMA, []), RECIPE).documents().collect() == []
    assert_same_rows(
        SourceMix(table(spark, SCHEMA, [(1, None, None)]), RECIPE).usage(),
        [(1, 0, 0, 0.0, 0, None)],
    )


def test_stride_is_coprime_with_slot_count():
    assert all(
        math.gcd(golden_stride(n_slots), n_slots) == 1
        for n_slots in [*range(1, 300), 510_510, 10**12]
    )


def test_query_meets_source_targets(spark, data_dir):
    texts, sources = (
        read_column_by_key(data_dir, "documents", "doc_id", name)
        for name in ("text", "source")
    )
    assert_meets_targets(
        collect_rows(queries.source_mix(spark, data_dir)),
        [(doc_id, sources[doc_id], texts[doc_id]) for doc_id in texts],
    )
