"""Helpers that avoid redundant evaluation of expensive expressions."""

from __future__ import annotations

import json
import zlib
from collections.abc import Callable, Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql.functions import array, crc32, explode, from_json, get, lit, transform

Lookup = Callable[[Column], Column]


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and pass the result to ``body``.

    An expression used inside the lambda of an array function is otherwise evaluated once per
    element, which makes the cost quadratic in the text length.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def evaluate_once(value: Column) -> Column:
    """Wrap ``value`` in a generator so downstream filters reuse the column instead of recomputing it.

    Predicate pushdown inlines a projected expression into the filter regardless of its cost, but Spark
    does not push filters on a generator's output below it. Only one generator is allowed per select.
    """
    return explode(array(value))


def constant_lookup(entries: Mapping[str, Any], value_type: str) -> Lookup:
    """Build a constant-time lookup over a fixed mapping with string keys. Unknown keys return null.

    Spark map lookups are linear scans, so the entries are hashed into many small buckets.

    Use it inside or after a generator such as `evaluate_once`. A plain projection over a local relation
    is evaluated before constant folding, and would rebuild the maps for every word.
    """
    buckets: list[dict[str, Any]] = [{} for _ in range(3 * len(entries) + 1)]
    for key, value in entries.items():
        buckets[zlib.crc32(key.encode()) % len(buckets)][key] = value
    table = from_json(
        lit(json.dumps([bucket or None for bucket in buckets])),
        f"array<map<string, {value_type}>>",
    )
    return lambda key: get(
        table, (crc32(key.cast("binary")) % len(buckets)).cast("int")
    )[key]
