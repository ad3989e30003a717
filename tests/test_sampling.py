"""Tests for dump resampling, per-business sampling and bootstrap confidence intervals."""

import math
from collections import Counter
from functools import partial
from itertools import accumulate

import numpy as np
import pytest

from starsift.jobs.resample import resample_dump
from starsift.operators import sampling
from starsift.operators.bootstrap import rating_confidence_intervals
from starsift.operators.sampling import (
    LineSampler,
    sample_texts,
    sampled_business_sentiment,
)
from starsift.schemas import LINE_SCHEMA
from tests import by_hand
from tests.building import (
    read_folder_lines,
    make_lines,
    make_edge_case_reviews,
    reviews,
    table,
)
from tests.comparing import assert_same_rows, collect_rows


def test_resample_includes_line_that_crosses_target_size(spark, out):
    run = resample_dump(
        make_lines(spark, ["123456789", "é2345678 \t\r"]),
        out,
        {"exact": 30, "over": 31},
    )
    assert run.written == {
        "exact": {"records": 3, "bytes": 30},
        "over": {"records": 4, "bytes": 40},
    }


def test_resample_rejects_empty_input(spark, out):
    with pytest.raises(ValueError, match="empty"):
        resample_dump(make_lines(spark, []), out, {"any": 10})


def test_resample_writes_uniformly_sampled_lines(spark, out, monkeypatch):
    monkeypatch.setattr("starsift.jobs.resample.ROWS_PER_SALT", 300)
    candidates = {-5: "", 3: "{broken", 4: " {}", 90: "x" * 40, 10**15: "  "}
    run = resample_dump(
        table(spark, LINE_SCHEMA, candidates.items()),
        out,
        lambda size: {"big": 1000 * size},
    )
    draws = sorted(run.draws.collect(), key=lambda draw: draw.draw_no)

    sizes = [len(candidates[draw.line_no].rstrip()) + 1 for draw in draws]
    assert [(draw.draw_no, draw.line_bytes) for draw in draws] == list(
        enumerate(sizes, 1)
    )
    assert [draw.bytes_before for draw in draws] == [0, *accumulate(sizes[:-1])]
    assert sum(sizes[:-1]) < 55_000 <= sum(sizes)
    draw_counts = Counter(draw.line_no for draw in draws)
    assert all(
        abs(draw_counts[line_no] - len(draws) / 5) < 4 * math.sqrt(0.16 * len(draws))
        for line_no in candidates
    )
    assert read_folder_lines(f"{out}/sample=big") == sorted(
        candidates[draw.line_no].rstrip() for draw in draws
    )


def test_sampling_is_deterministic_per_seed(spark, monkeypatch):
    dump = make_lines(spark, ["x" * size for size in range(40)])
    sampler = LineSampler(dump.coalesce(1))
    draws = collect_rows(sampler.draw({"s": 2000}, seed=1))
    assert sorted(collect_rows(sampler.draw({"s": 2000}, seed=2))) != sorted(draws)
    # Underestimate the initial number of draws to force the sampler to retry.
    monkeypatch.setattr(LineSampler, "_enough_draws", lambda self, budget: 40)
    assert_same_rows(LineSampler(dump.repartition(5)).draw({"s": 2000}, seed=1), draws)


def test_duplicate_texts_are_sampled_as_separate_rows(spark):
    texts = ["copied"] * 20 + [f"text {i}" for i in range(40)]
    df = reviews(
        spark,
        [
            {"business_id": str(business_id), "text": text}
            for business_id in range(300)
            for text in texts
        ],
    )
    sample = collect_rows(sample_texts(df, size=12, seed=0))
    assert_same_rows(sample_texts(df.repartition(7), size=12, seed=0), sample)

    sample_counts = Counter(sample)
    assert set(Counter(business_id for business_id, _ in sample).values()) == {12}
    assert {
        count for (_, text), count in sample_counts.items() if text != "copied"
    } == {1}
    # Sampling 12 of 60 rows, 20 of them duplicates, gives a hypergeometric count with mean 4 and variance 2.17.
    duplicate_counts = [
        sample_counts[str(business_id), "copied"] for business_id in range(300)
    ]
    assert np.mean(duplicate_counts) == pytest.approx(4, abs=0.3)
    assert np.var(duplicate_counts) == pytest.approx(2.17, abs=0.6)


def test_sampled_sentiment_is_exact_for_small_businesses(spark, lexicon):
    reviews_by_business = by_hand.group_by(
        make_edge_case_reviews(), lambda row: row.get("business_id")
    )
    estimates = sampled_business_sentiment(
        reviews(spark, make_edge_case_reviews()), lexicon, size=50
    ).collect()
    assert {row.business_id for row in estimates} == set(reviews_by_business)
    for row in estimates:
        scores = [
            by_hand.sentiment(review.get("text"))
            for review in reviews_by_business[row.business_id]
        ]
        tolerance = 1e-9 + (len(scores) > 50) * 4 * np.std(scores) / math.sqrt(50)
        assert (row.review_count, row.sample_size) == (
            len(scores),
            min(50, len(scores)),
        )
        assert row.avg_sentiment == pytest.approx(np.mean(scores), abs=tolerance)


def shuffled_columns(plan) -> set[str]:
    columns = plan.schema().fieldNames() if plan.nodeName() == "Exchange" else []
    return set(columns).union(
        *(
            shuffled_columns(plan.children().apply(i))
            for i in range(plan.children().size())
        )
    )


def test_sampled_sentiment_shuffles_no_text_regardless_of_digest_limit(
    spark, lexicon, monkeypatch, configure
):
    configure({"spark.sql.adaptive.enabled": "false"})
    history = reviews(spark, make_edge_case_reviews())
    captured_inputs = []
    monkeypatch.setattr(
        sampling,
        "sample_texts",
        lambda df, *args: captured_inputs.append(df) or sample_texts(df, *args),
    )
    default_result = sampled_business_sentiment(history, lexicon, size=5)
    monkeypatch.setattr(sampling, "MAX_LISTED_DIGESTS", 30)
    low_limit_result = sampled_business_sentiment(history, lexicon, size=5)
    assert_same_rows(low_limit_result, collect_rows(default_result), tolerance=0)
    assert dict(captured_inputs[0].dtypes)["text"] == "bigint"
    for result in (default_result, low_limit_result):
        shuffled = shuffled_columns(result._jdf.queryExecution().executedPlan())
        assert "digest" in shuffled and "text" not in shuffled


def exact_percentiles(stars: list[float], quantiles: list[float]) -> np.ndarray:
    """Compute exact percentiles of the bootstrap mean of half-star ratings using convolution."""
    rating_pmf = np.bincount(
        [round(2 * (value - min(stars))) for value in stars]
    ) / len(stars)
    sum_pmf = np.ones(1)
    for _ in stars:
        sum_pmf = np.convolve(sum_pmf, rating_pmf)
    return min(stars) + np.searchsorted(np.cumsum(sum_pmf), quantiles) / (
        2 * len(stars)
    )


@pytest.mark.parametrize("max_row_values", [1000, 3], ids=["whole", "in parts"])
def test_confidence_intervals_match_exact_distribution(spark, max_row_values):
    rows = [
        *make_edge_case_reviews(),
        {"business_id": "once", "stars": 4.5},
        {"business_id": "unrated"},
    ]
    rated_rows = [
        row for row in rows if row.get("business_id") and row.get("stars") is not None
    ]
    reviews_by_business = by_hand.group_by(rated_rows, lambda row: row["business_id"])
    compute_intervals = partial(
        rating_confidence_intervals, max_row_values=max_row_values
    )
    intervals = collect_rows(compute_intervals(reviews(spark, rows)))
    assert_same_rows(
        compute_intervals(reviews(spark, rows).repartition(5)), intervals, tolerance=0
    )
    assert len(intervals) == len(reviews_by_business)
    for business_id, count, mean, low, high in intervals:
        stars = [row["stars"] for row in reviews_by_business[business_id]]
        bounds = exact_percentiles(stars, [0.02, 0.09, 0.91, 0.98]) + [
            -1e-9,
            1e-9,
            -1e-9,
            1e-9,
        ]
        assert (count, mean) == (len(stars), pytest.approx(np.mean(stars)))
        assert bounds[0] <= low <= bounds[1] and bounds[2] <= high <= bounds[3]


def test_confidence_interval_width_for_low_variance_ratings(spark):
    stars = 4 + np.random.default_rng(0).uniform(0, 0.001, 2000)
    history = reviews(spark, [{"business_id": "a", "stars": value} for value in stars])
    [row] = rating_confidence_intervals(history).collect()
    assert row.high - row.low == pytest.approx(
        2 * 1.645 * stars.std() / math.sqrt(2000), rel=0.1
    )
