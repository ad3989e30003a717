"""Validate fitted models against dense reference solutions, synthetic data with known structure and held-out reviews."""

import hashlib
import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest

from starsift.functions.text import BAD_WORDS, GOOD_WORDS
from starsift.models.adjusted_ratings import reviewer_adjusted_ratings
from starsift.models.recommendations import recommend_businesses
from starsift.models.segments import FEATURES, business_segments
from starsift.models.text_models import ReviewClassifier, predict_stars
from starsift.models.topics import review_topics
from starsift.models.valences import learn_word_valences, write_lexicon
from starsift.models.word_graphs import keyword_centrality, propagate_word_polarity
from starsift.operators.parsing import decode_records
from starsift.plans.estimates import stream_learned_classes
from starsift.sources.data_folder import DataFolder
from tests import by_hand
from tests.building import make_edge_case_reviews, reviews, make_text_reviews
from tests.comparing import assert_same_rows, collect_rows

TEXTS = [
    *(row.get("text") for row in make_edge_case_reviews(60)),
    "alone alone",
    "left the right",
    "left right",
    "good",
]


def is_labelled(row: dict) -> bool:
    return 1 <= (row["stars"] or 0) <= 5


def indicator_matrix(feature_sets: list, feature_names: list) -> np.ndarray:
    return np.array(
        [[name in features for name in feature_names] for features in feature_sets],
        float,
    )


def test_adjusted_ratings_match_ridge_solution(spark):
    train_rows = [
        row
        for row in make_edge_case_reviews()
        if row.get("business_id") and row.get("user_id") and is_labelled(row)
    ]
    businesses, users = (
        sorted({row[field] for row in train_rows})
        for field in ("business_id", "user_id")
    )
    business_indicators = indicator_matrix(
        [{row["business_id"]} for row in train_rows], businesses
    )
    design = np.hstack(
        [
            business_indicators,
            indicator_matrix([{row["user_id"]} for row in train_rows], users),
        ]
    )
    stars = np.array([row["stars"] for row in train_rows])
    biases = np.linalg.solve(
        design.T @ design + 5 * np.eye(design.shape[1]),
        design.T @ (stars - stars.mean()),
    )

    counts = business_indicators.sum(axis=0)
    expected = zip(
        businesses,
        map(int, counts),
        stars @ business_indicators / counts,
        stars.mean() + biases,
    )
    assert_same_rows(
        reviewer_adjusted_ratings(reviews(spark, make_edge_case_reviews())),
        expected,
        tolerance=1e-8,
    )


def test_centrality_converges_to_fixed_point(spark, stop_words):
    edges = [
        pair
        for text in TEXTS
        for pair in pairwise(by_hand.keywords(text))
        if pair[0] != pair[1]
    ]
    vocab = sorted({word for pair in edges for word in pair})
    weights = indicator_matrix([{a} for a, _ in edges], vocab).T @ indicator_matrix(
        [{b} for _, b in edges], vocab
    )
    weights += weights.T
    degrees = weights.sum(axis=0)
    centrality = np.linalg.solve(
        np.eye(len(vocab)) - 0.85 * weights / degrees, np.full(len(vocab), 0.15)
    )
    expected = zip(vocab, map(int, degrees), centrality)
    assert_same_rows(
        keyword_centrality(make_text_reviews(spark, TEXTS), stop_words),
        expected,
        tolerance=1e-8,
    )


def test_polarity_converges_to_fixed_point(spark, stop_words):
    keyword_sets = [
        keywords for text in TEXTS if (keywords := set(by_hand.keywords(text)))
    ]
    counts = Counter(word for keywords in keyword_sets for word in keywords)
    seeds = {**dict.fromkeys(GOOD_WORDS, 1.0), **dict.fromkeys(BAD_WORDS, 0.0)}
    polarity = dict.fromkeys(counts, 0.0)
    for _ in range(150):
        review_means = [
            (keywords, sum(polarity[word] for word in keywords) / len(keywords))
            for keywords in keyword_sets
        ]
        for word, count in counts.items():
            neighbour_mean = (
                sum(mean for keywords, mean in review_means if word in keywords) / count
            )
            polarity[word] = seeds.get(word, 0.1 + 0.8 * neighbour_mean)

    assert polarity["alone"] == pytest.approx(0.5)
    expected = [
        (word, count, word in seeds, polarity[word]) for word, count in counts.items()
    ]
    assert_same_rows(
        propagate_word_polarity(make_text_reviews(spark, TEXTS), stop_words),
        expected,
        tolerance=1e-8,
    )


def test_valences_match_ridge_solution(spark, stop_words, out):
    rows = [*make_edge_case_reviews(), {"text": "rare good", "stars": 5.0}]
    train_rows = [
        row for row in rows if row.get("text") is not None and is_labelled(row)
    ]
    keyword_sets = [set(by_hand.keywords(row["text"])) for row in train_rows]
    counts = Counter(word for keywords in keyword_sets for word in keywords)
    vocab = sorted(word for word, count in counts.items() if count >= 20)
    design = indicator_matrix(keyword_sets, vocab)
    design -= design.mean(axis=0)
    exact = np.linalg.solve(
        design.T @ design + 10 * np.eye(len(vocab)),
        design.T @ [row["stars"] for row in train_rows],
    )

    valences_df = learn_word_valences(reviews(spark, rows), stop_words)
    assert_same_rows(
        valences_df,
        [(word, counts[word], valence) for word, valence in zip(vocab, exact)],
        tolerance=1e-3,
    )
    for _ in range(2):
        write_lexicon(valences_df, f"{out}/lexicon")
    lexicon_df = spark.read.parquet(f"{out}/lexicon")
    assert (lexicon_df.dtypes, lexicon_df.count()) == (
        [("token", "string"), ("valence", "double")],
        len(vocab),
    )


def make_phrase_reviews(count: int) -> list[dict]:
    """Generate synthetic reviews from overlapping common phrases and a pool of 1,200 rarer words."""
    rng = random.Random(3)
    phrases = [
        " ".join(f"w{word}" for word in rng.sample(range(120), 4)) for _ in range(90)
    ]
    rows = []
    for _ in range(count):
        sampled_ranks = rng.choices(
            range(90), [1 / (rank + 1) for rank in range(90)], k=3
        )
        words = [
            *(phrases[rank] for rank in sampled_ranks),
            *(f"rare{rng.randrange(1200)}" for _ in range(3)),
        ]
        rows.append(
            {
                "business_id": "b",
                "text": " ".join(words),
                "stars": 1.0 + min(sampled_ranks) % 4 + rng.randrange(2),
            }
        )
    return rows


def logged_solver_steps(caplog) -> int:
    (steps,) = (
        record.args[0]
        for record in caplog.records
        if record.name == "starsift.models.linear_systems"
    )
    return steps


def test_valence_solver_converges_quickly_with_correlated_words(
    spark, stop_words, caplog
):
    rows = make_phrase_reviews(20_000)
    keyword_sets = [set(row["text"].split()) for row in rows]
    counts = Counter(word for keywords in keyword_sets for word in keywords)
    vocab = sorted(word for word, count in counts.items() if count >= 20)
    design = indicator_matrix(keyword_sets, vocab)
    design -= design.mean(axis=0)
    exact = np.linalg.solve(
        design.T @ design + 10 * np.eye(len(vocab)),
        design.T @ [row["stars"] for row in rows],
    )

    with caplog.at_level("INFO", "starsift"):
        valences_df = learn_word_valences(reviews(spark, rows), stop_words)
    assert_same_rows(
        valences_df,
        [(word, counts[word], valence) for word, valence in zip(vocab, exact)],
        tolerance=1e-3,
    )
    assert logged_solver_steps(caplog) <= 20


def test_star_predictions_outperform_mean_baseline(spark, data_dir):
    result = predict_stars(DataFolder(spark, data_dir).reviews())
    assert result.held_out_error < 0.85 * result.baseline_error
    assert all(1 <= row.predicted_stars <= 5 for row in result.predictions.collect())


def test_held_out_labels_do_not_leak_into_training(spark):
    def is_held_out(row: dict) -> bool:
        return (
            is_labelled(row)
            and hashlib.md5(row["text"].encode()).hexdigest()[0] in "012"
        )

    rows = [
        {**row, "review_id": row["text"]}
        for row in make_edge_case_reviews()
        if row.get("text") is not None
    ]
    flipped_rows = [
        {**row, "stars": 6 - row["stars"]} if is_held_out(row) else row for row in rows
    ]
    original_df, flipped_df = (
        predict_stars(reviews(spark, [*data, {}])).predictions.drop("stars")
        for data in (rows, flipped_rows)
    )
    expected_ids = [
        [row["text"]] for row in rows if row["stars"] is None or is_held_out(row)
    ]
    assert_same_rows(original_df.select("review_id"), expected_ids)
    assert_same_rows(original_df, collect_rows(flipped_df), tolerance=1e-6)


def test_classifier_ranks_good_reviews_above_bad(spark, data_dir):
    decoded_df = decode_records(DataFolder(spark, data_dir).recorded_stream())
    rows = (
        stream_learned_classes(spark, data_dir)
        .join(decoded_df, "sequence_no", "full")
        .collect()
    )
    assert all((row.p_good is None) == (row.text is None) for row in rows)
    scored_rows = [row for row in rows if row.p_good is not None]
    for row in scored_rows:
        assert row.review_class == (
            "bad" if row.p_good < 0.4 else "neutral" if row.p_good < 0.6 else "good"
        )
    good_scores, bad_scores = (
        [row.p_good for row in scored_rows if low <= (row.stars or 0) <= low + 1]
        for low in (4, 1)
    )
    assert np.greater.outer(good_scores, bad_scores).mean() > 0.85


def test_models_fit_without_labelled_reviews(spark):
    unlabelled_df = make_text_reviews(spark, ["tea", None])
    assert collect_rows(predict_stars(unlabelled_df).predictions) == [(None, None, 3.0)]
    classified_df = ReviewClassifier.train(unlabelled_df).classify(unlabelled_df)
    assert_same_rows(
        classified_df.select("p_good", "review_class"),
        [(0.5, "neutral"), (None, "neutral")],
    )


def test_models_train_only_on_input_rows_and_overwrite_on_save(spark, out):
    positive_df = reviews(
        spark, [{"text": f"fine {i}", "stars": 5.0} for i in range(12)]
    )
    result = predict_stars(positive_df)
    assert (result.held_out_error, result.baseline_error) == (0, 0)
    mixed_df = positive_df.union(reviews(spark, [{"text": "bad", "stars": 1.0}]))
    for train_df, expected_class in (
        (mixed_df, "bad"),
        (mixed_df, "bad"),
        (positive_df, "good"),
    ):
        ReviewClassifier.train(train_df, hashed_features=512).save(spark, out)
        assert (
            ReviewClassifier.load(spark, out)
            .classify(make_text_reviews(spark, ["bad"]))
            .first()
            .review_class
            == expected_class
        )


def test_recommendations_outperform_baseline_without_leaking_held_out_visits(spark):
    def is_held_out(user: str, business: str) -> bool:
        return hashlib.md5(f"{user}|{business}".encode()).hexdigest()[0] in "012"

    rng = random.Random(2)
    businesses = [
        f"town {town} place {place}" for town in range(8) for place in range(10)
    ]
    visits = [
        (f"u{user}", business)
        for user in range(300)
        for business in rng.sample(businesses[user % 8 * 10 :][:10], 4)
    ]
    visits += [("been everywhere", business) for business in businesses[3:]]
    train_visits = [visit for visit in visits if not is_held_out(*visit)]
    rows = [
        {"user_id": user, "business_id": business, "stars": 5.0}
        for user, business in [*train_visits, *visits]
    ]
    result = recommend_businesses(
        reviews(spark, [*rows, {}, {"user_id": "", "business_id": "b", "stars": 5.0}]),
        k=30,
    )

    recs_by_user = by_hand.group_by(
        sorted(collect_rows(result.suggestions)), lambda row: row[0]
    )
    train_visits_by_user = by_hand.group_by(train_visits, lambda visit: visit[0])
    assert recs_by_user.keys() == train_visits_by_user.keys()
    for user, user_recs in recs_by_user.items():
        candidates = {business for _, business in train_visits} - {
            business for _, business in train_visits_by_user[user]
        }
        assert [row[1] for row in user_recs] == list(
            range(1, min(30, len(candidates)) + 1)
        )
        assert len({row[2] for row in user_recs} & candidates) == len(user_recs)
    assert result.hits == len(
        set(visits)
        & {row[::2] for user_recs in recs_by_user.values() for row in user_recs}
    )
    assert result.hits > 2 * result.baseline_hits > 0
    train_only_result = recommend_businesses(
        reviews(spark, rows[: len(train_visits)]), k=30
    )
    assert_same_rows(train_only_result.suggestions, collect_rows(result.suggestions))


def test_segments_have_near_optimal_kmeans_cost(spark, data_dir):
    data = DataFolder(spark, data_dir)
    segments_pdf = business_segments(data.reviews(), data.lexicon()).toPandas()
    points = segments_pdf[list(FEATURES)].to_numpy()
    points /= points.std(axis=0)

    def compute_squared_distances(labels: np.ndarray) -> np.ndarray:
        centroids = np.array(
            [points[labels == label].mean(axis=0) for label in np.unique(labels)]
        )
        return ((points[:, None] - centroids) ** 2).sum(axis=2)

    def compute_kmeans_cost(labels: np.ndarray) -> float:
        for _ in range(30):
            labels = compute_squared_distances(labels).argmin(axis=1)
        return compute_squared_distances(labels).min(axis=1).sum()

    labels = segments_pdf.segment.to_numpy()
    best_cost = min(
        map(
            compute_kmeans_cost,
            np.random.default_rng(0).integers(5, size=(100, len(points))),
        )
    )
    assert set(labels) == set(range(5))
    assert (compute_squared_distances(labels).argmin(axis=1) == labels).mean() >= 0.98
    assert (
        compute_squared_distances(labels)[np.arange(len(points)), labels].sum()
        <= 1.1 * best_cost
    )


@pytest.mark.parametrize("ratings", [[3], [1, 5], [1, 1.001, 1.01, 2, 1000]], ids=len)
def test_up_to_k_distinct_feature_vectors_get_separate_segments(
    spark, lexicon, ratings
):
    rows = [
        {"business_id": f"{stars} {i}", "stars": stars}
        for stars in ratings
        for i in range(20)
    ] * 5
    segments_df = (
        business_segments(reviews(spark, rows), lexicon)
        .select("avg_rating", "segment")
        .distinct()
    )
    assert sorted(row.segment for row in segments_df.collect()) == list(
        range(len(ratings))
    )


def test_topic_model_recovers_synthetic_topics(spark, stop_words):
    true_topics = {
        "café": ("tea latte cake scone", 5.0),
        "garage": ("tires brakes engine oil", 1.0),
    }
    rng = random.Random(0)
    rows = [
        {
            "business_id": business,
            "stars": stars,
            "text": " ".join(["the visit", *rng.sample(words.split(), 3)]),
        }
        for business, (words, stars) in true_topics.items()
        for _ in range(100)
    ]
    reviews_df = reviews(spark, [*rows, {"business_id": "silent"}, {}])
    topics_by_business = by_hand.group_by(
        review_topics(reviews_df, stop_words, topics=2, max_review_share=0.6).collect(),
        lambda row: row.business_id,
    )
    assert [row.business_share for row in topics_by_business.pop("silent")] == [
        None,
        None,
    ]
    assert set(topics_by_business) == set(true_topics)
    for business, (words, stars) in true_topics.items():
        dominant_topic = max(
            topics_by_business[business], key=lambda row: row.business_share
        )
        assert set(dominant_topic.topic_keywords.split(", ")[:4]) == set(words.split())
        assert (
            dominant_topic.business_share,
            dominant_topic.topic_share,
        ) == pytest.approx((1, 0.5), abs=0.05)
        assert dominant_topic.topic_rating == pytest.approx(stars, abs=0.2)


def test_topic_model_includes_rare_topics_and_keywords(spark, stop_words):
    true_topics = {
        "café": "tea latte cake scone",
        "garage": "tires brakes engine oil",
        "vet": "paw fur tail leash",
    }
    rng = random.Random(0)
    businesses = ["café", "garage"] * 20_000 + ["vet"] * 40
    rows = [
        {
            "business_id": business,
            "text": " ".join(rng.sample(true_topics[business].split(), 3)),
        }
        for business in businesses
    ]
    reviews_df = reviews(spark, [*rows, {"business_id": "terse", "text": "unheard"}])
    topic_rows = review_topics(
        reviews_df, stop_words, topics=3, max_review_share=0.6
    ).collect()
    dominant_topics = {
        row.business_id: row
        for row in sorted(topic_rows, key=lambda row: row.business_share)
    }
    for business, words in (true_topics | {"terse": "unheard"}).items():
        assert set(words.split()) <= set(
            dominant_topics[business].topic_keywords.split(", ")
        )
