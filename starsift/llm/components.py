"""Distributed connected components for graphs that may not fit on a single machine."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    expr,
    greatest,
    least,
    posexplode,
    when,
)

from starsift.operators.skew import Salting
from starsift.session import get_static_shuffle_partitions
from starsift.workspace import materialize

_MIN_LINKS_PER_SALT = 32


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Map each ``node`` in the two-column ``edge_list`` to its ``root``, the smallest node in its component.

    Root nodes have no row of their own. In each iteration, every node selects its smallest neighbour as its
    parent, points to its grandparent, and moves its other edges to the parent (based on Liu and Tarjan, 2019).
    The edge count never grows, path lengths halve, and each iteration is materialized to shared storage.
    """
    edges = _materialize_edges(edge_list, *map(col, edge_list.columns))
    while True:
        endpoints = edges.select(
            posexplode(array("root", "node")).alias("upward", "root")
        )
        degrees = endpoints.groupBy("root").agg(
            F.sum("upward").alias("parents"), count("*").alias("links")
        )
        n_unconverged, max_degree, n_edges = degrees.agg(
            count_if(expr("parents > 0 AND links > 1")),
            F.max("links"),
            F.sum("parents"),
        ).first()
        if not n_unconverged:
            return edges
        parents = edges.groupBy("node").agg(F.min("root").alias("parent"))
        with_parent = edges.join(parents, "node")
        grandparents = parents.toDF("root", "above")
        join_keys = ["root"]
        edges_per_salt = max(
            n_edges // get_static_shuffle_partitions(edge_list.sparkSession),
            _MIN_LINKS_PER_SALT,
        )
        if max_degree > edges_per_salt:
            salting = Salting(degrees, "root", "links", edges_per_salt)
            with_parent = salting.scatter(with_parent, "node")
            grandparents = salting.replicate(grandparents)
            join_keys = salting.join_keys
        new_src = when(col("root") == col("parent"), col("node")).otherwise(
            col("parent")
        )
        edges = _materialize_edges(
            with_parent.join(grandparents, join_keys, "left"),
            new_src,
            coalesce("above", "root"),
        )


def _materialize_edges(df: DataFrame, src: Column, dst: Column) -> DataFrame:
    edges = df.filter(src != dst).select(
        greatest(src, dst).alias("node"), least(src, dst).alias("root")
    )
    return materialize(edges.distinct(), "links")
