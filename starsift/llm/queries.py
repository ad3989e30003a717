"""Predefined queries: each applies one operator, with production settings, to a full table in a corpus directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    btrim,
    col,
    crc32,
    length,
    lit,
    octet_length,
    replace,
    sha2,
    size,
    to_json,
)

from starsift.llm.bpe import encode_and_decode
from starsift.llm.capture_index import build_capture_index
from starsift.llm.labelled_pages import generate_labelled_pages
from starsift.llm.language_model import fit_language_model, score_documents
from starsift.llm.main_text import extract_main_text, train_block_tree
from starsift.llm.minmax import Similarity
from starsift.llm.mixing import SourceMix, MixConfig
from starsift.llm.near_duplicates import near_duplicate_groups
from starsift.llm.neighbours import build_index, nearest_neighbours
from starsift.llm.repetition import evaluate_repetition
from starsift.llm.tables import read_table
from starsift.llm.token_counts import count_tokens
from starsift.llm.warc import read_archives, write_archives
from starsift.llm.workers import text_or_empty, tokenizer_path
from starsift.workspace import create_scratch_folder, ensure_parallelism

PIECE_TOKENIZER = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"
CONTEXT_TOKENS = 4096
TRAINING_MIX = MixConfig(weights=(5, 2, 1), budget=1.5, max_passes=2)


def repetition_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's size and repetition metrics, and whether it passes the quality rules."""
    base_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    ]
    metrics = evaluate_repetition(_read_document_texts(spark, data_dir))
    return metrics.select(
        "doc_id", *base_columns, "kept", "covered_fraction", "longest_repeat"
    )


def lattice_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log probability under language models trained on the corpus, with a seventh held out."""
    held_out = (crc32(col("doc_id").cast("string")) % 7).eqNullSafe(2)
    docs = _read_document_texts(spark, data_dir)
    model = fit_language_model(docs.filter(~held_out), tokenizer_path(PIECE_TOKENIZER))
    train_tokens = lit(model.n_tokens).cast("long").alias("train_tokens")
    return score_documents(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, removing boilerplate such as menus, adverts and comments."""
    pages = ensure_parallelism(
        read_table(spark, data_dir, "pages").select("page_id", "url", "html")
    )
    extracted = extract_main_text(
        pages, train_block_tree(generate_labelled_pages(spark))
    )
    return extracted.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the model's context window."""
    return count_tokens(
        _read_document_texts(spark, data_dir), tokenizer_path(PIECE_TOKENIZER)
    ).select(
        "doc_id",
        octet_length(text_or_empty("text")).cast("long").alias("n_bytes"),
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def archived_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC archives, read them back, and return each page's entry in the merged capture index."""
    with create_scratch_folder(spark, "archives") as archive_dir:
        write_archives(
            ensure_parallelism(read_table(spark, data_dir, "pages")), archive_dir
        )
        index = build_capture_index(read_archives(spark, archive_dir))
    record_columns = [
        "page_id",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "refers_to",
    ]
    return index.select(
        *record_columns, "url_key", "timestamp", "capture_no", "position"
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the ten nearest neighbours of each one whose id is divisible by 100."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return nearest_neighbours(
        build_index(embeddings), embeddings.filter(col("vec_id") % 100 == 0)
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using an 85% similarity threshold on three-word shingles."""
    return near_duplicate_groups(
        _read_document_texts(spark, data_dir), Similarity(shingle_words=3, percent=85)
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words that each document contributes to the training mix."""
    return SourceMix(read_table(spark, data_dir, "documents"), TRAINING_MIX).usage()


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with checksums of the token ids and the decoded text."""
    return encoded_documents(_read_document_texts(spark, data_dir)).drop("token_ids")


def encoded_documents(docs: DataFrame) -> DataFrame:
    """Return each row's ``token_ids`` and token count, with checksums of the ids and the decoded text."""
    # Convert "[1,2]" to "1 2". Joining strings instead would allocate an object for every token of a long text.
    serialized_ids = replace(btrim(to_json("token_ids"), lit("[]")), lit(","), lit(" "))
    return encode_and_decode(docs, tokenizer_path(WORD_TOKENIZER)).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        sha2(serialized_ids, 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
        "token_ids",
    )


def _read_document_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_parallelism(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


# DuckDB equivalent of `lattice_scores`, except its last column. `list_reduce` computes the id's CRC-32 bit by bit.
WORD_COUNT_SCORES_SQL = r"""
    WITH docs AS (
        SELECT doc_id, text, coalesce(xor(4294967295, list_reduce(
            [4294967295] || flatten([[ascii(digit), 0, 0, 0, 0, 0, 0, 0] FOR digit IN split(doc_id::VARCHAR, '')]),
            lambda crc, byte: xor(xor(crc, byte) >> 1, (xor(crc, byte) & 1) * 3988292384))) % 7 = 2, false) AS held_out
        FROM documents),
    tokens AS (
        SELECT doc_id, held_out, unnest(regexp_extract_all(
            translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
            '[^\x20\x09-\x0D]+') || ['']) AS token
        FROM docs),
    counts AS (SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token),
    totals AS (SELECT coalesce(sum(c), 0)::BIGINT AS n, count(*) AS v FROM counts)
    SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, n AS train_tokens,
        sum(log10((coalesce(c, 0) + 1) / (n + v + 1))) AS base_score
    FROM tokens LEFT JOIN counts USING (token), totals
    GROUP BY doc_id, held_out, n"""

# DuckDB equivalent of the first five columns of `archived_captures`.
RECORD_TYPES_SQL = """
    WITH payloads AS (
        SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes, sha256(coalesce(html, '')) AS payload_digest,
            min(page_id) OVER (PARTITION BY coalesce(html, '')) AS first_id
        FROM pages)
    SELECT page_id, payload_bytes, payload_digest,
        if(payload_bytes >= 100 AND page_id > first_id, 'revisit', 'response') AS record_type,
        if(record_type = 'revisit', first_id, NULL) AS refers_to
    FROM payloads"""
