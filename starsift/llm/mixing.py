"""Mix sources to target weights with a low-discrepancy schedule, using only DataFrame functions.

Each source is treated as a stream of words, with its documents reshuffled on every pass. The stream is
truncated at the source's target and split into equal-sized blocks. The mix is a sequence of slots, one per
block. A golden-ratio sequence assigns a source to each slot, so every contiguous range of the mix
approximates the target proportions. A source's n-th slot holds its n-th block.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    regexp_count,
    row_number,
    sequence,
    shiftright,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from starsift.llm.balanced import with_exclusive_prefix_sum
from starsift.llm.tables import columns_of
from starsift.session import get_static_shuffle_partitions
from starsift.workspace import materialize

_WORD = r"[^\x20\x09-\x0D]+"
_GOLDEN_FRACTION = (math.sqrt(5) - 1) / 2
_POINTS_PER_CELL = 1024


@dataclass(frozen=True)
class MixConfig:
    """Mixing settings. ``budget`` times the total word count is allocated to the sources by weight.

    Each source is capped at ``max_passes`` times its own size, and any shortfall is redistributed to the others.
    ``weights`` is either a mapping by source name, where omitted sources have weight 0, or a sequence that is
    cycled over the sources in code point order, nulls last.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    budget: float = 1.0
    max_passes: float = 2.0
    block_words: int = 2048
    seed: int = 0


class SourceMix:
    """A deterministic weighted mix of ``docs``, which must have ``doc_id``, ``source`` and ``text`` columns.

    Null is treated as a regular source. Null texts and texts without words have size 0 and are never sampled.
    Long texts span multiple blocks. Each row is a separate document, even if the row or its id is duplicated.
    Additional columns may have any name. Empty input produces an empty mix.
    """

    def __init__(self, docs: DataFrame, config: MixConfig):
        self._docs, self._recipe = docs, config
        self._strata = get_static_shuffle_partitions(docs.sparkSession)
        doc_sizes = docs.select(
            "doc_id",
            "source",
            # Unlike the source, this key is never null, and it sorts the null source last.
            coalesce(concat(lit("0"), "source"), lit("1")).alias("source_key"),
            zeroifnull(regexp_count("text", lit(_WORD))).cast("long").alias("size"),
            _fingerprint(docs),
            monotonically_increasing_id().alias("row"),
        )
        self._sized = materialize(doc_sizes, "document-sizes")
        self._sources = materialize(
            _source_targets(self._sized, config), "source-targets"
        )
        self.n_slots = self._sources.agg(zeroifnull(F.sum("blocks"))).first()[0]

    def schedule(self) -> DataFrame:
        """Return one row per ``slot`` with its assigned ``source``, ``block`` and the block's size in ``words``."""
        return self._slots().select("slot", "source", "block", "words")

    def spans(self) -> DataFrame:
        """Return document spans: ``taken`` words starting at ``first_word``, placed at ``position`` in ``slot``."""
        columns = [
            "slot",
            "position",
            "source",
            "doc_id",
            "pass_no",
            "first_word",
            "taken",
        ]
        return self._pieces().filter("taken > 0").select(*columns)

    def usage(self) -> DataFrame:
        """Return each document's ``size``, its source's size and ``target``, and words ``taken`` over all passes."""
        columns = ["doc_id", "size", "source_size", "target"]
        totals = (
            self._pieces()
            .groupBy("row", "source", *columns)
            .agg(F.sum("taken").alias("taken"))
        )
        return totals.select(*columns, "taken", "source")

    def documents(self) -> DataFrame:
        """Return the rows of ``docs`` in mix order, once for each pass that samples them.

        Texts are not truncated, so a source may exceed its target by the remainder of its last document.
        """
        starts = (
            self._pieces()
            .filter("taken > 0 AND first_word = 0")
            .select("fingerprint", "slot", "position")
        )
        docs = self._docs.select(
            _fingerprint(self._docs), struct("*").alias("doc")
        ).dropDuplicates(["fingerprint"])
        partitioned = starts.join(docs, "fingerprint").repartitionById(
            self._strata, self._stratum_of_slot()
        )
        return partitioned.sortWithinPartitions("slot", "position").select("doc.*")

    def _stratum_of_slot(self) -> Column:
        return _int_div(col("slot") * self._strata, max(self.n_slots, 1)).cast("int")

    def _slots(self) -> DataFrame:
        """Assign a source and block to each slot.

        The points are a permutation of the slots, so each source's interval contains exactly its share of them.
        """
        slots = self._docs.sparkSession.range(
            self.n_slots, numPartitions=self._strata
        ).toDF("slot")
        point = (
            col("slot").cast("decimal(19)")
            * golden_stride(self.n_slots)
            % max(self.n_slots, 1)
        )
        points = slots.withColumn("point", point.cast("long")).withColumn(
            "cell", _int_div("point", _POINTS_PER_CELL)
        )
        first = col("first_point")
        last = col("first_point") + col("blocks") - 1
        cells = sequence(
            _int_div(first, _POINTS_PER_CELL), _int_div(last, _POINTS_PER_CELL)
        )
        intervals = self._sources.filter("blocks > 0").withColumn(
            "cell", explode(cells)
        )
        assigned = points.join(intervals, "cell").filter(
            col("point").between(first, last)
        )
        assigned = assigned.withColumn("stratum", self._stratum_of_slot())
        ranked = with_exclusive_prefix_sum(
            assigned, lit(1), "source_key", ["slot"]
        ).withColumnRenamed("before", "block")
        block_size = self._recipe.block_words
        return ranked.withColumn(
            "words", least(lit(block_size), col("quota") - col("block") * block_size)
        )

    def _pieces(self) -> DataFrame:
        """Split every pass of every document at block boundaries. Spans beyond the target have ``taken`` = 0."""
        config = self._recipe
        block_size = self._recipe.block_words
        passes = explode(
            sequence(lit(0), lit(max(math.ceil(config.max_passes) - 1, 0)))
        )
        sort_key = shiftrightunsigned(
            xxhash64(lit(config.seed), "pass_no", "fingerprint"), 24
        )
        doc_passes = self._sized.withColumn("pass_no", passes).withColumn(
            "ticket", sort_key
        )
        stratum = col("pass_no") * self._strata + shiftright(
            col("ticket") * self._strata, 40
        )
        streams = with_exclusive_prefix_sum(
            doc_passes.withColumn("stratum", stratum),
            col("size"),
            "source_key",
            ["ticket", "fingerprint", "row"],
            self._sources.select("source_key", "source_size", "target"),
        )
        start = col("before")
        end = col("before") + col("size")
        blocks = sequence(
            _int_div(start, block_size), _int_div(greatest(start, end - 1), block_size)
        )
        slots = self._slots().select("source_key", "block", "slot", "words")
        spans = streams.withColumn("block", explode(blocks)).join(
            slots, ["source_key", "block"], "left"
        )
        block_start = col("block") * block_size
        first = greatest(start, block_start)
        last = least(end, block_start + zeroifnull("words"))
        return spans.withColumns(
            {
                "position": first - block_start,
                "first_word": first - start,
                "taken": greatest(last - first, lit(0)),
            }
        )


def golden_stride(n_slots: int) -> int:
    """Return a stride that is coprime to ``n_slots`` and close to ``n_slots`` divided by the golden ratio.

    Discrepancy grows with the partial quotients of stride / n_slots, so the stride minimizing their sum is used.
    """

    def sum_partial_quotients(stride: int) -> float:
        total, dividend, divisor = 0, n_slots, stride
        while divisor:
            total, dividend, divisor = (
                total + dividend // divisor,
                divisor,
                dividend % divisor,
            )
        return total if dividend == 1 else math.inf

    ideal_stride = round(n_slots * _GOLDEN_FRACTION)
    candidates = range(max(ideal_stride - 200, 1), ideal_stride + 200)
    return min(
        candidates,
        key=lambda stride: (sum_partial_quotients(stride), abs(stride - ideal_stride)),
    )


def _source_targets(doc_sizes: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's target word count. The unpartitioned windows process only one row per source."""
    by_name = Window.orderBy("source_key")
    sources = doc_sizes.groupBy("source_key", "source").agg(
        F.sum("size").alias("source_size")
    )
    sources = sources.withColumn(
        "weight", _source_weight(config.weights, row_number().over(by_name) - 1)
    )
    weight, cap = col("weight"), col("cap")
    sources = sources.withColumn(
        "cap", when(weight > 0, col("source_size") * config.max_passes).otherwise(0.0)
    )

    # Water-filling: sources reach their caps in order of cap / weight. A source's level is the words per unit
    # of weight available once all earlier sources are capped; redistribution stops at the highest level.
    by_cap_ratio = Window.orderBy(try_divide(cap, weight), "source_key")
    all_sources = Window.partitionBy()
    remaining_words = config.budget * F.sum("source_size").over(all_sources) - (
        F.sum(cap).over(by_cap_ratio) - cap
    )
    remaining_weight = F.sum(weight).over(
        by_cap_ratio.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    )
    return (
        sources.withColumn("level", try_divide(remaining_words, remaining_weight))
        .withColumn("target", least(cap, weight * F.max("level").over(all_sources)))
        .withColumn("quota", least(floor(col("target") + 0.5), floor(cap)))
        .withColumn(
            "blocks",
            _int_div(col("quota") + config.block_words - 1, config.block_words),
        )
        .withColumn("first_point", F.sum("blocks").over(by_name) - col("blocks"))
        .drop("weight", "cap", "level")
    )


def _source_weight(
    weights: Mapping[str | None, float] | Sequence[float], source_index: Column
) -> Column:
    if isinstance(weights, Mapping):
        cases = (
            when(col("source").eqNullSafe(name), float(value))
            for name, value in weights.items()
        )
        return coalesce(*cases, lit(0.0))
    return get(lit([float(value) for value in weights]), source_index % len(weights))


def _fingerprint(docs: DataFrame) -> Column:
    """Combine ``doc_id`` with a hash of the full row. Rows with equal fingerprints are interchangeable."""
    row_hash = xxhash64(
        *(
            part
            for column in columns_of(docs)
            for part in (column.isNull(), column.cast("string"))
        )
    )
    return concat_ws(" ", "doc_id", F.hex(row_hash)).alias("fingerprint")


def _int_div(dividend: Column | str, divisor: int) -> Column:
    return call_function("div", dividend, lit(divisor).cast("long"))
