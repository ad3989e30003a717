"""Formatting conversations as training windows that fit a token budget.

A turn is written as ``<turn>role<says>text</turn>`` and a line feed. Inside roles and texts a backslash is
doubled, and one is put after the ``<`` of any of the three markers, so no text can forge or end a turn.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    array_min,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    desc,
    element_at,
    explode,
    floor,
    get,
    greatest,
    inline,
    least,
    left,
    length,
    lit,
    regexp_replace,
    row_number,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starsift.llm.balanced import join_lookup
from starsift.llm.token_counts import count_tokens
from starsift.llm.workers import text_or_empty
from starsift.operators.ranking import with_row_number
from starsift.workspace import materialize, ship_library

TURN, SAYS, END = "<turn>", "<says>", "</turn>\n"

_SUMMARY = """
    conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long,
    n_windows long"""


@dataclass(frozen=True)
class WindowBudget:
    """A window holds ``max_tokens``, of which ``history_tokens`` may repeat up to ``history_turns`` earlier turns.

    A new window also starts every ``section_turns`` turns, so that no task plans more of a conversation.
    """

    max_tokens: int = 1024
    history_turns: int = 2
    history_tokens: int = 384
    section_turns: int = 512


def escape(text: Column) -> Column:
    return regexp_replace(text, r"\\|<(?=/?turn>|says>)", r"$0\\")


def unescape(text: Column) -> Column:
    return regexp_replace(text, r"\\(.)", "$1")


def build_chat_windows(
    turns: DataFrame, tokenizer: str, budget: WindowBudget = WindowBudget()
) -> DataFrame:
    """Cut the conversations in ``turns`` (``conv_id``, ``turn``, ``role``, ``text``) into windows of whole turns.

    A window's ``text`` starts with ``n_repeated`` turns that an earlier window has had: the conversation's
    opening system turn, and some history. New turns follow while they fit, from number ``first_turn``
    (counted from 0). ``loss_spans`` are the half-open ranges of code points that hold the new assistant
    texts, so each is learned once. ``n_tokens`` sums the tokens of the formatted turns. A turn that cannot
    fit is never cut: it gets a window that is marked ``over_budget``.

    Null roles and texts are empty, and null ids form one conversation. Turns are ordered by ``turn`` with
    null last, then by role, the start of the text and its hash. Repeated rows are all kept, other columns
    are ignored, and no turns give no windows.
    """
    rows = turns.select(
        "conv_id",
        "turn",
        text_or_empty("role").alias("role"),
        text_or_empty("text").alias("text"),
    )
    rows = _with_sections(rows, budget)
    header = concat(lit(TURN), escape(col("role")), lit(SAYS))
    formatted = concat(header, escape(col("text")), lit(END))
    rows = count_tokens(
        rows.withColumn("formatted", formatted), tokenizer, "formatted"
    ).drop("formatted")

    loss_from = when(col("role") == "assistant", length(header)).alias("loss_from")
    content = struct("index", formatted.alias("formatted"), "n_tokens", loss_from)
    plan = when(~col("borrowed"), struct("index", "end", "n_history", "reach"))
    sections = (
        _with_window_bounds(rows, budget)
        .groupBy("conv_id", "section", "n_system")
        .agg(
            sort_array(collect_list(content)).alias("turns"),
            sort_array(collect_list(plan)).alias("own"),
        )
    )
    windows = sections.withColumn("openers", _window_start_turns()).select(
        "conv_id", inline(_build_window_array(budget))
    )
    tokens = aggregate(
        "turns.n_tokens", lit(0).cast("long"), lambda total, more: total + more
    )
    return windows.select(
        "conv_id",
        "first_turn",
        "n_repeated",
        array_join("turns.formatted", "").alias("text"),
        _loss_spans().alias("loss_spans"),
        tokens.alias("n_tokens"),
        (tokens > budget.max_tokens).alias("over_budget"),
    )


def parse_windows(windows: DataFrame) -> DataFrame:
    """Parse windows back: append their new ``turns`` as roles and texts, and the ``targets`` under the loss mask."""
    text = col("text")

    def parse(turn: Column) -> Column:
        role = substring_index(turn, SAYS, 1)
        said = substring_index(turn, SAYS, -1)
        return struct(
            unescape(substr(role, lit(len(TURN) + 1))).alias("role"),
            unescape(said).alias("text"),
        )

    new_turns = F.filter(
        split(text, END),
        lambda turn, number: (number >= col("n_repeated")) & (turn != ""),
    )
    targets = transform(
        "loss_spans",
        lambda span: unescape(text.substr(span.start + 1, span.end - span.start)),
    )
    return windows.withColumns(
        {"turns": transform(new_turns, parse), "targets": targets}
    )


def summarize_windows(windows: DataFrame) -> DataFrame:
    """Per conversation, counts and SHA-256 checksums of the turns and targets that its windows read back as.

    Turns are hashed as role, line feed, text, line feed. A checksum is sequential by nature, so a
    conversation's windows stream through one task in order, and only one batch is held at a time.
    """
    ship_library(windows.sparkSession)
    fields = StructType.fromDDL(_SUMMARY)
    schema = to_arrow_schema(fields)

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(*(column.to_pylist() for column in batch.columns))
        )
        summaries = (
            dict(zip(schema.names, _summarize_conversation(*group)))
            for group in groupby(rows, itemgetter(0))
        )
        return (
            pa.RecordBatch.from_pylist(list(some), schema)
            for some in batched(summaries, 4096)
        )

    lines = transform(
        "turns", lambda turn: concat(turn.role, lit("\n"), turn.text, lit("\n"))
    )
    parsed = parse_windows(windows).select(
        "conv_id",
        # This gathers each conversation, without a shuffle if its windows are together already.
        row_number()
        .over(Window.partitionBy("conv_id").orderBy("first_turn"))
        .alias("window_no"),
        size("turns").alias("new_turns"),
        array_join(lines, "").alias("lines"),
        array_join("targets", "").alias("target"),
        length("text").alias("chars"),
    )
    return parsed.sortWithinPartitions("conv_id", "window_no").mapInArrow(
        summarize, fields
    )


def _summarize_conversation(conv_id: int | None, windows: Iterator[tuple]) -> tuple:
    turns = hashlib.sha256()
    targets = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = n_windows = 0
    for _, n_windows, new_turns, lines, target, chars in windows:
        turns.update(lines.encode())
        targets.update(target.encode())
        n_turns += new_turns
        loss_chars += len(target)
        formatted_chars += chars
    return (
        conv_id,
        n_turns,
        turns.hexdigest(),
        loss_chars,
        targets.hexdigest(),
        formatted_chars,
        n_windows,
    )


def _with_sections(rows: DataFrame, budget: WindowBudget) -> DataFrame:
    """Give each turn its ``section``, and lend the turns that later sections repeat to those as ``borrowed``.

    Only the conversations that need several sections are numbered, which takes a distributed sort.
    """
    in_one_section = {"section": lit(0).cast("long"), "borrowed": lit(False)}
    keyed = rows.withColumn("key", coalesce(col("conv_id").cast("string"), lit("")))
    sizes = (
        keyed.groupBy("key")
        .agg(count("*").alias("size"))
        .where(col("size") > budget.section_turns)
    )
    sizes = materialize(sizes, "long-conversations")
    if sizes.isEmpty():
        return rows.withColumns(in_one_section)
    sized = join_lookup(
        keyed.withColumn("content", F.hash("turn", "text")),
        sizes,
        "key",
        "size",
        "content",
        "left",
    )
    numbered = with_row_number(
        sized.where("size > 0").drop("size"), ["key", *_turn_order()]
    )
    extents = numbered.groupBy("key").agg(
        F.min("position").alias("first"), count("*").alias("size")
    )

    place = col("position") - col("first")
    last_place = col("size") - 1
    is_system = (place == 0) & (col("role") == "system")
    needed_until = when(is_system, last_place).otherwise(
        least(place + budget.history_turns, last_place)
    )
    own, last = (
        floor(number / budget.section_turns) for number in (place, needed_until)
    )
    long = join_lookup(numbered, extents, "key", "size", "position", "inner")
    long = long.withColumn("section", explode(sequence(own, last))).withColumn(
        "borrowed", col("section") > own
    )
    short = sized.where("size IS NULL").select(rows.columns).withColumns(in_one_section)
    return short.unionByName(long.select(short.columns))


def _turn_order() -> list[Column | str]:
    """Sort keys of bounded length, since a distributed sort samples them."""
    return [asc_nulls_last("turn"), "role", left("text", lit(100)), xxhash64("text")]


def _with_window_bounds(rows: DataFrame, budget: WindowBudget) -> DataFrame:
    """Append the prefix sum ``end`` of tokens, and what a window that opened at each turn would hold.

    It would repeat ``n_history`` turns, and take all turns whose ``end`` is within its ``reach``.
    """
    in_order = Window.partitionBy("conv_id", "section").orderBy(
        *_turn_order(), desc("borrowed")
    )
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    tokens = col("n_tokens")
    is_system = (col("role") == "system").cast("int")
    rows = rows.withColumns(
        {
            "index": row_number().over(in_order) - 1,
            "end": F.sum(tokens).over(so_far),
            "n_system": F.first(is_system).over(so_far),
            "system_tokens": F.first(is_system * tokens).over(so_far),
        }
    )
    start = col("end") - tokens
    system_tokens = col("system_tokens")
    recent = (
        Window.partitionBy("conv_id", "section")
        .orderBy("index")
        .rowsBetween(-budget.history_turns, 0)
    )
    rows = rows.withColumn("starts", collect_list(start).over(recent))
    room = budget.max_tokens - system_tokens
    earliest = greatest(system_tokens, start - budget.history_tokens, col("end") - room)
    history = F.filter(
        "starts", lambda earlier: (earlier >= earliest) & (earlier < start)
    )
    reach = coalesce(array_min(history), greatest(start, system_tokens)) + room
    return rows.withColumns({"n_history": size(history), "reach": reach})


def _window_start_turns() -> Column:
    """The turns that open a window: the first, and each that the window before it cannot reach."""

    def add(openers: Column, turn: Column) -> Column:
        latest = element_at(openers, -1)
        stays = (turn.end <= latest.reach) | (
            turn["index"] <= greatest(latest["index"], col("n_system"))
        )
        return when(stays, openers).otherwise(concat(openers, array(turn)))

    return aggregate("own", F.slice("own", 1, 1), add)


def _build_window_array(budget: WindowBudget) -> Column:
    def window(opener: Column, number: Column) -> Column:
        first = opener["index"] - opener.n_history
        end = coalesce(get("openers", number + 1)["index"], size("turns"))
        n_system = least(col("n_system"), opener["index"])
        in_section = opener["index"] - col("openers")[0]["index"]
        return struct(
            (col("section") * budget.section_turns + in_section).alias("first_turn"),
            (n_system + opener.n_history).alias("n_repeated"),
            concat(
                F.slice("turns", 1, n_system), F.slice("turns", first + 1, end - first)
            ).alias("turns"),
        )

    return transform("openers", window)


def _loss_spans() -> Column:
    def state(seen: Column, chars: Column, spans: Column) -> Column:
        return struct(seen.alias("seen"), chars.alias("chars"), spans.alias("spans"))

    def add(before: Column, turn: Column) -> Column:
        end = before.chars + length(turn.formatted)
        span = struct(
            (before.chars + turn.loss_from).alias("start"),
            (end - len(END)).alias("end"),
        )
        is_target = turn.loss_from.isNotNull() & (before.seen >= col("n_repeated"))
        spans = when(is_target, array_append(before.spans, span)).otherwise(
            before.spans
        )
        return state(before.seen + 1, end, spans)

    no_spans = array().cast("array<struct<start: int, end: int>>")
    return aggregate(
        "turns", state(lit(0), lit(0), no_spans), add, lambda after: after.spans
    )
