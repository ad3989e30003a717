"""Keyword centrality and polarity scores computed on co-occurrence graphs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    avg,
    coalesce,
    col,
    count,
    explode,
    get,
    greatest,
    inline,
    least,
    lit,
    size,
    struct,
    transform,
    when,
)

from starsift.functions.expressions import let
from starsift.functions.text import BAD_WORDS, GOOD_WORDS
from starsift.models.linear_systems import solve
from starsift.models.matrices import overlap_matrix, sparse_matrix, sum_by_key
from starsift.operators.keywords import StopWords, with_keywords
from starsift.workspace import materialize


def keyword_centrality(
    reviews: DataFrame,
    stop_words: StopWords,
    damping: float = 0.85,
    tolerance: float = 1e-8,
) -> DataFrame:
    """Compute weighted PageRank on the graph of adjacent keywords, to within a relative ``tolerance``.

    This is TextRank (Mihalcea and Tarau, 2004); centralities average 1. Solving for each keyword's
    centrality divided by its weighted degree makes the linear system symmetric.
    """
    edges = materialize(
        with_keywords(reviews.select("text"), stop_words)
        .select(inline(let(col("keywords"), _bigrams)))
        .filter(col("word") != col("next"))
        .groupBy(
            least("word", "next").alias("source"),
            greatest("word", "next").alias("target"),
        )
        .agg(count("*").alias("weight")),
        "keyword-links",
    )
    symmetric_edges = edges.union(edges.select("target", "source", "weight"))
    link_weight = col("link_weight")
    keywords = materialize(
        symmetric_edges.groupBy(col("source").alias("key")).agg(
            F.sum("weight").alias("link_weight")
        ),
        "keywords",
    )
    approx_centrality = greatest(
        link_weight / lit(keywords.agg(avg(link_weight)).first()[0]), lit(1)
    )
    equations = keywords.withColumns(
        {
            "diagonal": link_weight,
            "scale": link_weight,
            "constant": lit(1 - damping),
            "tolerance": tolerance * (1 - damping) * approx_centrality,
        }
    )
    with sparse_matrix(
        symmetric_edges, "source", "target", -damping * col("weight")
    ) as damped_adjacency:
        solution = solve(equations, damped_adjacency)
    return keywords.join(solution, "key").select(
        col("key").alias("keyword"),
        link_weight,
        (link_weight * col("solution")).alias("centrality"),
    )


def _bigrams(words: Column) -> Column:
    return transform(
        words,
        lambda word, i: struct(word.alias("word"), get(words, i + 1).alias("next")),
    )


def propagate_word_polarity(
    reviews: DataFrame,
    stop_words: StopWords,
    positive_seeds: Sequence[str] = GOOD_WORDS,
    negative_seeds: Sequence[str] = BAD_WORDS,
    damping: float = 0.8,
    tolerance: float = 1e-8,
) -> DataFrame:
    """Score keyword polarity from 0 (bad) to 1 (good) by label propagation from seed words, to within ``tolerance``.

    A review's polarity is the mean polarity of its distinct keywords. A non-seed keyword's polarity is
    ``0.5 + damping * (mean - 0.5)``, where ``mean`` is the mean polarity of the reviews that contain it.
    """
    keywords_col = col("keywords")
    keyword_sets = materialize(
        with_keywords(reviews.select("text"), stop_words).select(
            array_distinct(keywords_col).alias("keywords")
        ),
        "keyword-sets",
    ).filter(size(keywords_col) > 0)
    keywords = materialize(
        keyword_sets.select(explode(keywords_col).alias("key"))
        .groupBy("key")
        .agg(count("*").alias("review_count")),
        "keywords",
    )
    key = col("key")
    review_count = col("review_count")
    # Solve for offsets from 0.5, so keywords unreachable from any seed stay at exactly 0.5.
    seed_offset = when(key.isin(*positive_seeds), 0.5).when(
        key.isin(*negative_seeds), -0.5
    )
    is_seed = seed_offset.isNotNull()
    with overlap_matrix(
        keyword_sets, keywords_col, -damping / size(keywords_col)
    ) as propagate:
        seed_contributions = sum_by_key(
            propagate(
                keywords.filter(is_seed).select(key, (-seed_offset).alias("value"))
            )
        )
        equations = keywords.join(seed_contributions, "key").withColumns(
            {
                "diagonal": review_count,
                "scale": review_count,
                "constant": col("value"),
                "tolerance": tolerance * (1 - damping) * review_count,
            }
        )
        offsets = solve(
            equations.filter(~is_seed),
            lambda vector: propagate(vector).filter(~is_seed),
        )
    return keywords.join(offsets, "key", "left").select(
        key.alias("keyword"),
        review_count,
        is_seed.alias("is_seed"),
        (0.5 + coalesce(seed_offset, col("solution"))).alias("polarity"),
    )
