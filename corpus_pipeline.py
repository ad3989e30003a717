"""Convert raw documents to training tokens: quality filtering, near-deduplication, source mixing and BPE encoding.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the output of the previous stage. All but the last
preserve the input columns. Edge cases are handled as documented by the `starsift.llm` operators,
and empty input produces empty output.
"""

from __future__ import annotations

import argparse
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession

from starsift.llm.mixing import SourceMix
from starsift.llm.near_duplicates import drop_near_duplicates
from starsift.llm.queries import TRAINING_MIX, encoded_documents
from starsift.llm.repetition import drop_repetitive
from starsift.llm.tables import read_table
from starsift.session import build_session
from starsift.workspace import materialize, materialized, ensure_parallelism


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short or repetitive, including null and empty ones."""
    return drop_repetitive(ensure_parallelism(docs))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles, keeping one row with the smallest id."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample whole documents to each source's target share, and interleave the sources evenly."""
    return SourceMix(docs, TRAINING_MIX).documents()


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row of token ids per input row, with checksums of the ids and of the decoded text."""
    return encoded_documents(docs)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("near_dedup", remove_near_duplicates),
    ("source_mix", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    *intermediate_stages, (last_name, last_stage) = STAGES
    with ExitStack() as stack:
        for name, stage in intermediate_stages:
            docs = stack.enter_context(materialized(stage(spark, docs, sf_dir), name))
        return materialize(last_stage(spark, docs, sf_dir), last_name)


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn a table of documents into mixed, deduplicated token ids."
    )
    parser.add_argument("corpus", help="folder that holds documents.parquet")
    parser.add_argument("output", help="new folder for the token ids")
    args = parser.parse_args()
    run(build_session("starsift corpus pipeline"), args.corpus).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
