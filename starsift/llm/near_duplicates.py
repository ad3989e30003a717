"""Near-duplicate document detection: min-max hashing generates candidates, and full shingle sets verify them.

No step enumerates all pairs in a group:

1. Identical texts are deduplicated into a single *node*.
2. All buckets with the same minimum node form a *cell*, so a text is shuffled once per cell instead of once per band.
3. Each cell is partitioned into blocks of bounded size. A task compares the texts in one block, skipping those it
   has already connected, and emits one edge per text. The cell's minimum node is replicated to every block.
4. In a multi-block cell, the *unmatched* nodes outside its largest component are then compared with every block,
   unless they have too many unique shingles to reach the similarity threshold with any text there.

The cost is therefore linear for a very large group of near-duplicates, and for many distinct texts that share a
passage. A candidate is pruned only when it is provably safe to do so.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    ceil,
    coalesce,
    col,
    concat,
    count,
    explode,
    inline,
    isnull,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    sequence,
    sha2,
    size,
    struct,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from starsift.llm.arrays import to_list_array
from starsift.llm.balanced import join_lookup
from starsift.llm.components import connected_components
from starsift.llm.minmax import ShingleSets, Similarity, hashed_shingles, sketch
from starsift.llm.workers import Columns, text_or_empty, with_text_columns
from starsift.workspace import materialize, materialized

BLOCK_BYTES = 2**21

# Added to each text's byte length to get its weight, so the block size also bounds the number of texts per block.
_TEXT_OVERHEAD = 2**12
_SKETCH_BATCH_BYTES = 2**19


def near_duplicate_groups(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``docs``.

    ``component_id`` is the minimum ``doc_id`` in the row's connected component, and ``kept`` is true if that is the
    row's own id. A ``text`` that is null or has no words matches nothing. Rows that share an id are evaluated
    independently by their text. A null id is the minimum only if its group has no other id. Other columns are ignored.
    """
    sketches = materialize(_compute_sketches(docs, similarity), "sketches")
    groups = _build_duplicate_groups(docs, sketches, similarity, block_bytes)
    joined = join_lookup(
        sketches.drop("buckets"), groups, "digest", "copies", "doc_id", "left"
    )
    component_id = when(col("has_words"), col("component_id")).otherwise(col("doc_id"))
    is_kept = col("doc_id").eqNullSafe(component_id)
    return joined.select(
        "doc_id",
        "n_shingles",
        component_id.alias("component_id"),
        is_kept.alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Keep exactly one row with the minimum id from each `near_duplicate_groups` group, preserving all columns.

    Rows without words belong to no group and are always retained.
    """
    groups = _build_duplicate_groups(
        docs, _compute_sketches(docs, similarity), similarity, block_bytes
    )
    rows = docs.select(struct("*").alias("row"), "doc_id", _digest())
    rows = join_lookup(rows, groups, "digest", "copies", "doc_id", "left", sparse=True)
    is_canonical = col("leads") & col("doc_id").eqNullSafe(col("component_id"))
    is_ungrouped = ~col("has_words").eqNullSafe(True)
    has_duplicate_id = col("first_rows") > 1
    deduplicated = rows.filter(is_ungrouped | (is_canonical & ~has_duplicate_id))
    if not groups.filter(col("has_words") & has_duplicate_id).isEmpty():
        deduplicated = deduplicated.unionByName(
            rows.filter(~is_ungrouped & is_canonical & has_duplicate_id).dropDuplicates(
                ["digest"]
            )
        )
    return deduplicated.select("row.*")


def _digest() -> Column:
    return unhex(substring(sha2(text_or_empty("text"), 256), 1, 32)).alias("digest")


def _compute_sketches(docs: DataFrame, similarity: Similarity) -> DataFrame:
    weight = zeroifnull(octet_length("text")).cast("long") + _TEXT_OVERHEAD
    rows = docs.select("doc_id", "text", _digest(), weight.alias("weight"))
    schema = "n_shingles long, buckets array<long>"
    rows = with_text_columns(
        rows,
        "text",
        schema,
        partial(sketch, similarity=similarity),
        _SKETCH_BATCH_BYTES,
    )
    return rows.drop("text")


def _build_duplicate_groups(
    docs: DataFrame, sketches: DataFrame, similarity: Similarity, block_bytes: int
) -> DataFrame:
    """Return one row per ``digest`` with exact or near duplicates. ``leads`` flags one minimum-id text per group."""
    with materialized(_build_nodes(sketches), "nodes") as nodes:
        roots = _find_component_roots(docs, nodes, similarity, block_bytes)
        connected_nodes = roots.union(roots.select("root", "root").distinct())
        grouped_nodes = (
            nodes.drop("buckets")
            .join(connected_nodes, "node", "left")
            .filter("copies > 1 OR root IS NOT NULL")
        )
        grouped_nodes = materialize(
            grouped_nodes.withColumn("root", coalesce("root", "node")), "grouped-nodes"
        )
    min_by_id = F.min(struct(isnull("first_id"), "first_id", "digest"))
    canonical_nodes = grouped_nodes.groupBy("root").agg(
        min_by_id["first_id"].alias("component_id"),
        min_by_id["digest"].alias("leader"),
        count("*").alias("size"),
    )
    groups = join_lookup(
        grouped_nodes, canonical_nodes, "root", "size", "node", "inner"
    )
    is_canonical = (col("digest") == col("leader")).alias("leads")
    return materialize(
        groups.select(
            "digest", "copies", "first_rows", "has_words", "component_id", is_canonical
        ),
        "groups",
    )


def _build_nodes(sketches: DataFrame) -> DataFrame:
    """Return one row and node id per distinct text. ``first_rows`` counts its rows with the minimum id, ``first_id``."""
    text_aggs = [any_value(name).alias(name) for name in ("weight", "buckets")]
    counts_by_id = sketches.groupBy("digest", "doc_id").agg(
        count("*").alias("rows"), *text_aggs
    )
    min_by_id = F.min(struct(isnull("doc_id"), "doc_id", "rows"))
    nodes = counts_by_id.groupBy("digest").agg(
        min_by_id["doc_id"].alias("first_id"),
        min_by_id["rows"].alias("first_rows"),
        F.sum("rows").alias("copies"),
        *text_aggs,
    )
    return nodes.withColumns(
        {"node": monotonically_increasing_id(), "has_words": size("buckets") > 0}
    )


def _find_component_roots(
    docs: DataFrame, nodes: DataFrame, similarity: Similarity, block_bytes: int
) -> DataFrame:
    """Return the component ``root`` of each ``node`` that is connected to a smaller node."""
    members = _cell_members(nodes)
    cell_sizes = members.groupBy("cell").agg(
        _block_count(F.sum("weight"), block_bytes, "blocks"), count("*").alias("size")
    )
    large_cells = materialize(cell_sizes.filter("blocks > 1"), "large-cells")
    sized_members = join_lookup(
        members.select("cell", "node", "weight"),
        large_cells,
        "cell",
        "size",
        "node",
        "left",
    )
    sized_members = sized_members.fillna({"blocks": 1})

    with materialized(_candidate_texts(docs, nodes, members), "candidates") as texts:
        block_ids = when(
            col("node") == col("cell"), _all_block_ids("blocks")
        ).otherwise(array(_assigned_block_id("blocks")))
        tiles = sized_members.join(texts, "node").withColumn("tile", explode(block_ids))
        tiles = tiles.withColumns(
            {"root": col("node"), "asks": lit(True), "answers": lit(True)}
        )
        roots = connected_components(_confirmed(tiles, similarity))
        if large_cells.isEmpty():
            return roots
        large_cell_members = sized_members.filter("blocks > 1").select(
            "cell", "node", "weight"
        )
        candidates = large_cell_members.join(
            _find_isolated_nodes(
                texts.join(large_cell_members, "node", "left_semi"), similarity
            ),
            "node",
            "left_anti",
        )
        new_edges = materialize(
            _confirmed(
                _build_unmatched_tiles(candidates, roots, texts, block_bytes),
                similarity,
            ),
            "links",
        )
    return (
        roots if new_edges.isEmpty() else connected_components(roots.union(new_edges))
    )


def _cell_members(nodes: DataFrame) -> DataFrame:
    entries = nodes.select("node", explode("buckets").alias("bucket"))
    buckets = entries.groupBy("bucket").agg(
        F.min("node").alias("cell"), count("*").alias("size")
    )
    with materialized(buckets.filter("size > 1"), "shared-buckets") as shared_buckets:
        shared_entries = join_lookup(
            entries, shared_buckets, "bucket", "size", "node", "inner", sparse=True
        )
        members = shared_entries.select("cell", "node").distinct()
        return materialize(members.join(nodes.drop("buckets"), "node"), "cell-members")


def _candidate_texts(
    docs: DataFrame, nodes: DataFrame, members: DataFrame
) -> DataFrame:
    candidates = members.select("digest", "node", "first_id", "copies").distinct()
    rows = docs.select("doc_id", _digest(), text_or_empty("text").alias("text"))
    rows = join_lookup(
        rows, candidates, "digest", "copies", "doc_id", "inner", sparse=True
    )
    texts = (
        rows.filter(col("doc_id").eqNullSafe(col("first_id")))
        .select("node", "text")
        .dropDuplicates(["node"])
    )
    return texts.join(nodes.select("node", "buckets"), "node")


def _find_isolated_nodes(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Return nodes that would miss the similarity threshold even if a single text contained all their shared shingles."""

    def compute_shingles(batch: pa.Array) -> Columns:
        hashes, offsets = hashed_shingles(batch, similarity)
        return {"shingles": to_list_array(hashes.view(np.int64), offsets)}

    shingle_sets = with_text_columns(
        texts.select("node", "text"), "text", "shingles array<long>", compute_shingles
    )
    return (
        shingle_sets.withColumn("size", size("shingles").cast("long"))
        .select("node", "size", explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(
            count("*").alias("texts"),
            F.min("node").alias("node"),
            F.min("size").alias("size"),
        )
        .filter("texts = 1")
        .groupBy("node", "size")
        .agg(count("*").alias("own"))
        .filter(100 * (col("size") - col("own")) < similarity.percent * col("size"))
    )


def _build_unmatched_tiles(
    members: DataFrame, roots: DataFrame, texts: DataFrame, block_bytes: int
) -> DataFrame:
    """Build tiles that pair each block of a cell's unmatched nodes with each block of all its members."""
    members_with_roots = members.join(roots, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )
    members_with_roots = materialize(members_with_roots, "large-cell-members")
    components = members_with_roots.groupBy("cell", "root").agg(
        F.sum("weight").alias("weight"), count("*").alias("size")
    )
    cells = components.groupBy("cell").agg(
        F.max(struct("weight", "root"))["root"].alias("largest"),
        _block_count(F.sum("weight"), block_bytes, "blocks"),
        _block_count(F.sum("weight") - F.max("weight"), block_bytes, "stray_blocks"),
        F.sum("size").alias("size"),
    )
    unresolved_cells = materialize(cells.filter("stray_blocks > 0"), "open-cells")

    def build_role(
        unmatched_block_id: Column, block_id: Column, is_query: bool
    ) -> Column:
        tile_id = unmatched_block_id * col("blocks") + block_id
        return struct(
            tile_id.alias("tile"),
            lit(is_query).alias("asks"),
            lit(not is_query).alias("answers"),
        )

    candidate_roles = transform(
        _all_block_ids("stray_blocks"),
        lambda block_id: build_role(block_id, _assigned_block_id("blocks"), False),
    )
    query_roles = transform(
        _all_block_ids("blocks"),
        lambda block_id: build_role(_assigned_block_id("stray_blocks"), block_id, True),
    )
    roles = when(col("root") == col("largest"), candidate_roles).otherwise(
        concat(candidate_roles, query_roles)
    )
    joined = join_lookup(
        members_with_roots, unresolved_cells, "cell", "size", "node", "inner"
    )
    return joined.join(texts, "node").select("*", inline(roles))


def _block_count(weight: Column, block_bytes: int, alias: str) -> Column:
    return ceil(weight / block_bytes).alias(alias)


def _assigned_block_id(blocks: str) -> Column:
    return pmod(xxhash64("node"), blocks)


def _all_block_ids(blocks: str) -> Column:
    return sequence(lit(0), col(blocks) - 1)


def _confirmed(tiles: DataFrame, similarity: Similarity) -> DataFrame:
    """Return enough edges between roots to connect each query (``asks``) to all similar candidates (``answers``) in its tile."""

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        shingle_sets = ShingleSets(tile["text"].combine_chunks(), similarity)
        buckets = (
            tile["buckets"]
            .combine_chunks()
            .flatten()
            .to_numpy()
            .reshape(tile.num_rows, -1)
        )
        initial_roots = tile["root"].to_numpy()
        is_candidate = tile["answers"].to_numpy().copy()
        roots = initial_roots.copy()
        for query_idx in np.flatnonzero(tile["asks"].to_numpy()):
            is_candidate[query_idx] = False
            candidates = np.flatnonzero(is_candidate & (roots != roots[query_idx]))
            candidates = candidates[
                (buckets[candidates] == buckets[query_idx]).any(axis=1)
            ]
            if len(candidates) and len(
                matches := shingle_sets.linked(query_idx, candidates)
            ):
                roots_to_merge = np.append(roots[matches], roots[query_idx])
                roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
        return pa.table({"node": initial_roots, "root": roots}).filter(
            initial_roots != roots
        )

    tiles = tiles.select("cell", "tile", "root", "asks", "answers", "buckets", "text")
    return tiles.groupBy("cell", "tile").applyInArrow(
        find_tile_edges, "node long, root long"
    )
