import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from starsift.llm import queries
from starsift.llm.repetition import (
    RepetitionRules,
    drop_repetitive,
    evaluate_repetition,
)
from starsift.llm.suffix_arrays import maximal_repeats, suffix_array
from tests.building import table
from tests.comparing import assert_same_rows, get_executed_plan
from tests.llm.building import (
    EDGE_CASE_TEXTS,
    read_column_by_key,
    documents,
    random_text,
    with_conflicting_columns,
)
from tests.llm.by_hand import repeated_ngram_positions, split_words

BASE_METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def reference_base_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    n_repeat_words = len(repeated_ngram_positions(words, 8))
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    base_failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


@settings(deadline=None, max_examples=300)
@given(st.lists(st.integers(0, 2), max_size=30))
def test_suffix_array_and_repeats_match_brute_force(symbols):
    with_sentinel = [*symbols, -1]
    assert suffix_array(np.array(with_sentinel)).tolist() == sorted(
        range(len(with_sentinel)), key=lambda start: with_sentinel[start:]
    )
    size = len(symbols)
    repeats = {
        (start, end)
        for start in range(size)
        for end in range(start + 1, size + 1)
        if sum(
            symbols[offset : offset + end - start] == symbols[start:end]
            for offset in range(size)
        )
        > 1
    }
    expected = [
        (start, end)
        for start, end in sorted(repeats)
        if not {(start - 1, end), (start, end + 1)} & repeats
    ]
    assert list(zip(*maximal_repeats(np.array(symbols, np.int64)))) == expected


def test_base_metrics_for_edge_case_and_long_texts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a " * 8,
        "a " * 9,
        "x " * 200_000,
        random_text(90_000) + " " + random_text(30),
        "y" * 500_000,
    ]
    metrics = evaluate_repetition(documents(spark, texts))
    assert_same_rows(
        metrics.select("doc_id", *BASE_METRIC_COLUMNS),
        [(doc_id, *reference_base_metrics(text)) for doc_id, text in enumerate(texts)],
    )


def test_query_matches_brute_force(spark, data_dir):
    expected = [
        (
            doc_id,
            *reference_base_metrics(text),
            len(repeated_ngram_positions(split_words(text), 5))
            / max(len(split_words(text)), 1),
        )
        for doc_id, text in read_column_by_key(
            data_dir, "documents", "doc_id", "text"
        ).items()
    ]
    assert_same_rows(
        queries.repetition_metrics(spark, data_dir).select(
            "doc_id", *BASE_METRIC_COLUMNS, "covered_fraction"
        ),
        expected,
    )


def test_repeat_limits_reject_documents_that_pass_base_rules(spark):
    repetitive_text = " ".join(
        f"buy our cheap pills today now {random_text(2, seed)}{seed}"
        for seed in range(10)
    )
    long_repeat_texts = [
        f"{random_text(size, 1)} between {random_text(2000, 2)} {random_text(size, 1)}"
        for size in (200, 201)
    ]
    metrics = evaluate_repetition(
        documents(
            spark,
            [random_text(20), random_text(19), repetitive_text, *long_repeat_texts],
        )
    )
    assert_same_rows(
        metrics.select("doc_id", "base_failed", "kept"),
        [
            (0, False, True),
            (1, True, False),
            (2, False, False),
            (3, False, True),
            (4, False, False),
        ],
    )
    assert metrics.filter("doc_id = 4").first().longest_repeat == 201


def test_spans_merge_overlapping_repeats_and_use_code_point_offsets(spark):
    texts = ["é 😀 a b c d — a b c ü b c\nd", "a b c"]
    first, second = evaluate_repetition(
        documents(spark, texts), RepetitionRules(min_repeat_words=3)
    ).collect()
    assert [texts[0][span.start : span.end] for span in first.repeat_spans] == [
        "a b c d",
        "a b c",
        "b c\nd",
    ]
    assert second.repeat_spans == []


def test_filter_returns_valid_rows_unchanged_without_shuffle(spark):
    rows = [
        (1, random_text(30)),
        (1, random_text(30)),
        (None, random_text(40)),
        (2, None),
        (3, "again " * 50),
    ]
    docs = with_conflicting_columns(
        table(spark, "doc_id long, text string", rows), "kept", "row", "N_WORDS"
    )
    filtered = drop_repetitive(docs)
    assert filtered.columns == docs.columns
    assert_same_rows(filtered, [(*row, *["clutter"] * 4) for row in rows[:3]])
    assert get_executed_plan(filtered).count(
        "ArrowEvalPython"
    ) == 1 and "Exchange" not in get_executed_plan(filtered)
    assert evaluate_repetition(docs).filter("kept and n_words >= 30").count() == 3
    assert drop_repetitive(docs.limit(0)).collect() == []
