import os
from collections import Counter

import pyarrow.parquet as pq
from tokenizers import Tokenizer

import corpus_pipeline
from starsift.llm.queries import WORD_TOKENIZER
from starsift.llm.tables import DOCUMENT_SCHEMA
from starsift.llm.workers import tokenizer_path
from tests.building import arrow_table, table
from tests.comparing import assert_same_rows, collect_rows
from tests.llm.building import (
    EDGE_CASE_TEXTS,
    read_column_by_key,
    random_text,
    with_conflicting_columns,
)
from tests.llm.by_hand import near_duplicate_clusters, split_words


def test_stages_filter_deduplicate_mix_and_tokenize_in_sequence(spark, out):
    valid_rows = [
        (doc_id, random_text(120, doc_id), ["a", "b", "c", None][doc_id % 4])
        for doc_id in range(40)
    ]
    valid_rows += [
        (None, random_text(150, 50), "a"),
        *((doc_id, random_text(30_000, doc_id), "c") for doc_id in (60, 61, 62)),
    ]
    duplicate_rows = [
        valid_rows[0],
        (70, valid_rows[1][1], "c"),
        (71, valid_rows[2][1] + " and more", None),
    ]
    low_quality_rows = [
        (100 + i, text, "a")
        for i, text in enumerate([*EDGE_CASE_TEXTS, "buy now " * 100])
    ]
    docs = table(
        spark,
        "doc_id long, text string, source string",
        valid_rows + duplicate_rows + low_quality_rows,
    )
    docs = with_conflicting_columns(docs, "kept", "digest", "row", "size", "token_ids")
    columns, stage_outputs = docs.columns, []
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        stage(spark, docs, out).write.parquet(f"{out}/{name}")
        docs = spark.read.parquet(f"{out}/{name}")
        stage_outputs.append(collect_rows(docs))
    filtered, deduplicated, mixed = (
        [row[:3] for row in rows] for rows in stage_outputs[:3]
    )

    assert_same_rows(filtered, valid_rows + duplicate_rows)
    assert_same_rows(deduplicated, valid_rows)
    assert set(mixed) == set(valid_rows) and set(Counter(mixed).values()) == {1, 2}
    # The target for source "c" is 1.48x its size, so the second pass ends in its second long document regardless of order.
    assert sorted(
        count for row, count in Counter(mixed).items() if row[0] in (60, 61, 62)
    ) == [1, 2, 2]
    reference_tokenizer = Tokenizer.from_file(tokenizer_path(WORD_TOKENIZER))
    assert_same_rows(
        docs.select("doc_id", "token_ids"),
        [(doc_id, reference_tokenizer.encode(text).ids) for doc_id, text, _ in mixed],
    )


def test_run_removes_short_texts_and_near_duplicates(spark):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    texts = read_column_by_key(data_dir, "documents", "doc_id", "text")
    output_texts = {
        row.doc_id: texts[row.doc_id]
        for row in corpus_pipeline.run(spark, data_dir).select("doc_id").collect()
    }
    assert len(output_texts) > len(texts) / 2
    assert all(len(split_words(text)) >= 20 for text in output_texts.values())
    assert all(
        doc_id == cluster_id
        for doc_id, cluster_id in near_duplicate_clusters(output_texts, 5, 80).items()
    )


def test_run_without_documents(spark, tmp_path):
    pq.write_table(arrow_table(DOCUMENT_SCHEMA, []), tmp_path / "documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
