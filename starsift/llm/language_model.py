"""Score documents by their probability under a subword model and a word-count baseline.

The subword pieces come from a fixed, existing vocabulary. Using its scores as the prior, expectation
maximization (EM) fits the piece probabilities to all words in the training documents.
Pieces never cross word boundaries, so a document's lattice factorizes into per-word lattices.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    floor,
    inline,
    log10,
    log2,
    monotonically_increasing_id,
    octet_length,
    when,
    xxhash64,
    zeroifnull,
)

from starsift.llm.arrays import to_list_array, segment_ids, slices_by_bytes
from starsift.llm.lattice import PieceModel
from starsift.llm.words import WordBatch
from starsift.llm.workers import (
    Columns,
    prepare_workers,
    read_tokenizer,
    text_or_empty,
    with_text_columns,
)
from starsift.operators.skew import Salting
from starsift.workspace import materialize, ensure_parallelism

# Together these limit the frequent-word broadcast to 15 MB.
FREQUENT_WORDS = 2**18
FREQUENT_WORD_BYTES = 32

_BATCH_BYTES = 2**22

# Minimum per-batch document frequency for a hot key candidate. Rarer words cannot overload a task.
_CROWD_TEXTS = 4

_SCANNED = """
    n_words long, n_known long, log_counts double, score double,
    rare array<struct<word: string, n: long, crowded: boolean>>"""


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model. ``counts`` holds every training ``word`` and its ``count``.

    Token totals include one end-of-text token per document.
    """

    pieces: PieceModel
    counts: DataFrame
    frequent: pa.Table
    n_texts: int
    n_tokens: int
    n_distinct: int


def fit_language_model(
    docs: DataFrame,
    tokenizer_path: str,
    passes: int = 2,
    prior_weight: float = 1000.0,
    frequent_words: int = FREQUENT_WORDS,
) -> LanguageModel:
    """Fit a model to the ``text`` of all ``docs``, using the SentencePiece vocabulary at ``tokenizer_path``.

    The texts are read once; each of the EM ``passes`` reads only the distinct words. With no passes or no
    documents, the vocabulary's original scores are kept. ``frequent_words`` affects the query plan of
    `score_documents` but not its result. Null text is treated as empty, and duplicate rows are all counted.
    """
    spark = docs.sparkSession
    prepare_workers(spark)
    batch_counts = docs.select(text_or_empty("text")).mapInArrow(
        _count_words, "word string, count long"
    )
    counts = materialize(
        batch_counts.groupBy("word").agg(F.sum("count").alias("count")), "word-counts"
    )
    histogram = counts.groupBy(floor(8 * log2("count"))).agg(
        F.min("count").alias("least"),
        count("*").alias("words"),
        F.sum("count").alias("tokens"),
    )
    histogram, n_texts = histogram.collect(), docs.count()

    piece_model = prior = PieceModel.from_sentencepiece(
        read_tokenizer(spark, tokenizer_path)
    )
    for _ in range(passes):
        piece_model = prior.updated(
            _expected_piece_counts(ensure_parallelism(counts), piece_model, n_texts),
            prior_weight,
        )

    is_frequent = col("count") >= _frequent_word_threshold(histogram, frequent_words)
    frequent = counts.filter(
        is_frequent & (octet_length("word") <= FREQUENT_WORD_BYTES)
    )
    return LanguageModel(
        piece_model,
        counts,
        _with_word_scores(frequent, piece_model).toArrow().combine_chunks(),
        n_texts,
        n_tokens=sum(bucket.tokens for bucket in histogram) + n_texts,
        n_distinct=sum(bucket.words for bucket in histogram) + (n_texts > 0),
    )


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return the ``doc_id`` and the scores of the full ``text`` for each row of ``docs``.

    Tokens are the ASCII-lowercased words plus an end-of-text token. ``n_tokens`` counts all tokens, and
    ``n_known`` those seen in training. ``base_score`` is their log10 probability under add-one smoothed counts.
    ``score`` is the log10 probability under the subword model, marginalized over all segmentations.

    Frequent words are scored during the scan; only the remaining words are joined with their counts. Null or
    empty text has only the end-of-text token. Null and duplicate ids are preserved; other columns are ignored.
    """
    frequent_bc = docs.sparkSession.sparkContext.broadcast(model.frequent)
    scanned = with_text_columns(
        docs.select("doc_id", "text"),
        "text",
        _SCANNED,
        lambda texts: _score_frequent_words(texts, frequent_bc.value),
        _BATCH_BYTES,
    )
    # Materialized row ids identify documents even with duplicate doc ids, and are stable across task retries.
    scanned = materialize(
        scanned.drop("text").withColumn("row", monotonically_increasing_id()),
        "rare-words",
    )

    mentions = _with_counts(scanned.select("row", inline("rare")), model.counts)
    term_freq = col("n")
    train_count = zeroifnull("count")
    rare_scores = _with_word_scores(mentions, model.pieces).select(
        "row",
        when(train_count > 0, term_freq).alias("n_known"),
        (term_freq * log10(train_count + 1)).alias("log_counts"),
        (term_freq * col("score")).alias("score"),
    )
    sum_cols = ["n_known", "log_counts", "score"]
    rare_scores = rare_scores.groupBy("row").agg(
        *(F.sum(name).alias(f"rare_{name}") for name in sum_cols)
    )
    n_known, log_counts, score = (
        col(name) + zeroifnull(f"rare_{name}") for name in sum_cols
    )
    n_tokens = col("n_words") + 1
    log_total = math.log10(model.n_tokens + model.n_distinct + 1)
    return scanned.join(rare_scores, "row", "left").select(
        "doc_id",
        n_tokens.alias("n_tokens"),
        (n_known + int(model.n_texts > 0)).alias("n_known"),
        (log_counts + math.log10(model.n_texts + 1) - n_tokens * log_total).alias(
            "base_score"
        ),
        (score + model.pieces.log10_end()).alias("score"),
    )


def _with_counts(mentions: DataFrame, counts: DataFrame) -> DataFrame:
    """Add each word's training ``count`` using a salted join.

    A word can occur in most texts without being one of the model's frequent words, if it is too long or the
    model was trained on another corpus. These hot keys are detected by counting ``crowded`` rows, then salted.
    """
    key = xxhash64("word").alias("key")
    salting = Salting(mentions.filter("crowded").groupBy(key).count(), "key", "count")
    salted = salting.scatter(mentions.select("*", key), "row").drop("key", "crowded")
    replicated = salting.replicate(counts.select("*", key)).drop("key")
    return salted.join(
        replicated,
        ["word" if name == "key" else name for name in salting.join_keys],
        "left",
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in slices_by_bytes(batch[0], _BATCH_BYTES):
            words = WordBatch(pc.ascii_lower(batch[0][chunk]))
            yield pa.record_batch(
                {
                    "word": words.vocabulary.cast(batch[0].type),
                    "count": np.bincount(words.ids),
                }
            )


def _expected_piece_counts(
    counts: DataFrame, piece_model: PieceModel, n_texts: int
) -> np.ndarray:
    """Run the E-step. At most one row per vocabulary piece is collected to the driver."""
    model_bc = counts.sparkSession.sparkContext.broadcast(piece_model)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        piece_counts = np.zeros(len(model_bc.value.log_probs))
        for batch in batches:
            piece_counts += model_bc.value.expected_uses(
                batch["word"], batch["count"].to_numpy()
            )
        yield pa.record_batch(
            {
                "piece": np.flatnonzero(piece_counts),
                "uses": piece_counts[piece_counts > 0],
            }
        )

    totals = (
        counts.mapInArrow(count_partition, "piece long, uses double")
        .groupBy("piece")
        .sum("uses")
        .toArrow()
    )
    model_bc.unpersist()
    piece_counts = np.append(np.zeros(len(piece_model.pieces)), n_texts)
    piece_counts[totals[0].to_numpy()] = totals[1].to_numpy()
    return piece_counts


def _frequent_word_threshold(histogram: list[Row], max_words: int) -> float:
    """Return the lowest bucket minimum that selects at most ``max_words`` words as a count threshold."""
    threshold, n_words = math.inf, 0
    for bucket in sorted(histogram, key=lambda bucket: -bucket.least):
        n_words += bucket.words
        if n_words <= max_words:
            threshold = bucket.least
    return threshold


def _with_word_scores(words: DataFrame, piece_model: PieceModel) -> DataFrame:
    model_bc = words.sparkSession.sparkContext.broadcast(piece_model)

    def score_batch(batch: pa.Array) -> Columns:
        encoded = batch.dictionary_encode()
        return {
            "score": model_bc.value.log10_probs(encoded.dictionary)[
                encoded.indices.to_numpy()
            ]
        }

    return with_text_columns(words, "word", "score double", score_batch)


def _score_frequent_words(texts: pa.Array, frequent: pa.Table) -> Columns:
    """Return each text's totals over frequent words, plus its remaining words and their term frequencies."""
    words = WordBatch(pc.ascii_lower(texts))
    text_ids = segment_ids(words.offsets)
    vocab_size = len(words.vocabulary)
    lookup_indices = (
        pc.index_in(words.vocabulary, frequent["word"].combine_chunks())
        .fill_null(-1)
        .to_numpy()
    )
    is_rare = lookup_indices[words.ids] < 0

    def sum_per_text(lookup_values: np.ndarray) -> np.ndarray:
        word_values = np.append(lookup_values, 0.0)[lookup_indices][words.ids]
        return np.bincount(text_ids, word_values, len(texts)).astype(float)

    text_word_keys, term_freqs = np.unique(
        (text_ids * vocab_size + words.ids)[is_rare], return_counts=True
    )
    ids = text_word_keys % vocab_size
    fields = [
        words.vocabulary.take(ids).cast(texts.type),
        term_freqs,
        np.bincount(ids)[ids] >= _CROWD_TEXTS,
    ]
    rare_words = pa.StructArray.from_arrays(fields, ["word", "n", "crowded"])
    return {
        "n_words": words.counts,
        "n_known": np.bincount(text_ids[~is_rare], minlength=len(texts)),
        "log_counts": sum_per_text(np.log10(frequent["count"].to_numpy() + 1)),
        "score": sum_per_text(frequent["score"].to_numpy()),
        "rare": to_list_array(
            rare_words,
            np.searchsorted(text_word_keys, np.arange(len(texts) + 1) * vocab_size),
        ),
    }
