"""Repairs the turn structure of conversations with the cheapest edits.

A repaired conversation may open with a system turn; user and assistant turns
then alternate, from a user turn to an assistant turn, or it is empty. The grammar is in
Chomsky normal form: a symbol [p, q] stands for turns that lead from state p to
state q and splits into [p, r] [r, q]. Spans are parsed bottom-up, of one
turn, then two, four and so on, each with the cheapest edits per symbol. Every way
through a span passes some state in its middle, so one split per span covers all
parses, and spans of one conversation can be parsed by different tasks.

Parsing needs no texts. These are shuffled once, when the edits are applied.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from orderlake.llm.common import checkpointed

# States are the initial of the last turn's role; "" is the start.
NEXT = {("", "s"): "s", ("", "u"): "u", ("s", "u"): "u", ("u", "a"): "a", ("a", "u"): "u"}
STATES = ("", "s", "u", "a")
COMPLETE = ("", "a")
REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
LEGAL = ("su", "ua", "au")
SPAN = 8192  # turns parsed together; longer conversations are parsed in several spans

# Cheapest (cost, edits) by (state before, state after).
Cell = dict[tuple[str, str], tuple[int, str]]


def cheapest(options: Iterable[tuple[tuple[str, str], tuple[int, str]]]) -> Cell:
    """The least cost per symbol, and of equal costs the edits first in ASCII order."""
    cell: Cell = {}
    for symbol, found in options:
        if symbol not in cell or found < cell[symbol]:
            cell[symbol] = found
    return cell


def joined(left: Cell, right: Cell) -> Cell:
    """Parses of two neighbouring spans as parses of both together.

    Of two lists of edits with equal cost, neither is the start of the other, since only
    an insertion can follow the last turn's edit and costs something. So the least
    list of a span stays the least whatever follows.
    """
    return cheapest(
        ((p, q), (cost + more, edits + rest))
        for (p, r), (cost, edits) in left.items()
        for (start, q), (more, rest) in right.items()
        if r == start
    )


def _insertions() -> Cell:
    """What turns inserted between two others can do."""
    stay = [((q, q), (0, "")) for q in STATES]
    one = cheapest(stay + [((p, q), (INSERT, "I")) for (p, role), q in NEXT.items() if role in "ua"])
    return joined(joined(one, one), one)


INSERTED = _insertions()


@lru_cache(maxsize=None)
def parse_turn(role: str, fault: str) -> Cell:
    """Parses of one turn by its role's initial and fault, with turns inserted around it."""
    options = [((q, q), (DELETE, "D")) for q in STATES]
    if fault not in ("blank", "duplicate"):
        extra = TRUNCATED if fault == "truncated" else 0
        for (p, to), q in NEXT.items():
            if to == role:
                options.append(((p, q), (extra, "K")))
            if to in "ua":
                options.append(((p, q), (extra + REROLE, "R")))
    return joined(joined(INSERTED, cheapest(options)), INSERTED)


def join_spans(spans: list[Cell]) -> Cell:
    """Parses of neighbouring spans, joined two by two up to the whole length."""
    while len(spans) > 1:
        pairs = [joined(a, b) for a, b in zip(spans[::2], spans[1::2])]
        spans = pairs + spans[len(pairs) * 2 :]
    return spans[0] if spans else INSERTED


@lru_cache(maxsize=10_000)
def _parse_short(turns: tuple[tuple[str, str], ...]) -> Cell:
    return join_spans([parse_turn(*turn) for turn in turns])


def parse_turns(turns: list[tuple[str, str]]) -> Cell:
    """Parses of a list of turns, each given by its role's initial and its fault."""
    return join_spans([_parse_short(tuple(turns[i : i + 8])) for i in range(0, len(turns), 8)])


def _filled(text: Column) -> Column:
    return F.coalesce(text, F.lit(" "))


def _in_order(conv: str) -> list[Column]:
    """Order of the turns; equal turn numbers are ordered by role and text."""
    return [F.asc_nulls_first(conv), F.asc_nulls_first("turn"), F.asc("role"), F.asc("opening"), F.asc("digest")]


def _with_order(turns: DataFrame, conv: str, turn: str, role: str, text: str) -> DataFrame:
    """The columns that matter, with what orders and identifies a turn."""
    length = F.length("role").cast("string")
    return turns.select(
        F.col(conv).alias("conv"), F.col(turn).alias("turn"), _filled(F.col(role)).alias("role"), _filled(F.col(text)).alias("text")
    ).withColumns({
        "opening": F.substring("text", 1, 32),
        "digest": F.unhex(F.md5(F.concat(length, F.lit(":"), "role", "text"))),
    })


_COUNTS = "blank long, duplicate long, truncated long, illegal long"
_SPAN_COLUMNS = f"""part int, nth int, first_turn long, last_turn long, turns long, opens string, ends string, {_COUNTS},
                    cells array<struct<p string, q string, cost long, edits string>>"""


def _typed(conv: StructField, columns: str) -> StructType:
    return StructType([StructField("conv", conv.dataType)] + StructType.fromDDL(columns).fields)


def _to_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(values, field.type) for values, field in zip(zip(*rows), schema)], schema=schema
    )


def _arrow_schema(schema: StructType) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema

    return to_arrow_schema(schema)


def _batched(rows: Iterator[tuple], schema: pa.Schema, size: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """``rows`` in record batches of up to 4,096 rows or about ``size`` characters."""
    held, chars = [], 0
    for row in rows:
        held.append(row)
        chars += sum(len(v) for v in row if isinstance(v, str))
        if len(held) == 4096 or chars >= size:
            yield _to_batch(held, schema)
            held, chars = [], 0
    if held:
        yield _to_batch(held, schema)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        for at in range(0, len(batch), 1024):
            yield from zip(*(column.to_pylist() for column in batch.slice(at, 1024).columns))


class _Span:
    """Counts and parses of neighbouring turns."""

    def __init__(self) -> None:
        self.turns: list[tuple[str, str]] = []
        self.first = self.last = None
        self.distinct = 0
        self.counts = {"blank": 0, "duplicate": 0, "truncated": 0}

    def add(self, turn: int | None, role: str, fault: str) -> None:
        if turn is not None and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.last = turn
            self.distinct += 1
        if fault:
            self.counts[fault] += 1
        self.turns.append((role, fault))

    def row(self) -> tuple:
        roles = [role for role, _ in self.turns]
        illegal = sum(a + b not in LEGAL for a, b in zip(roles, roles[1:]))
        cells = [{"p": p, "q": q, "cost": c, "edits": e} for (p, q), (c, e) in parse_turns(self.turns).items()]
        return (self.first, self.last, self.distinct, roles[0], roles[-1], *self.counts.values(), illegal, cells)


def _parse_spans(ordered: DataFrame) -> DataFrame:
    """One row per span of up to ``SPAN`` turns of one conversation, in the order of (part, nth)."""
    schema = _typed(ordered.schema["conv"], _SPAN_COLUMNS)
    arrow = _arrow_schema(schema)

    def spans(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        part, nth, span, current, before = TaskContext.get().partitionId(), 0, None, None, None
        for conv, turn, role, digest, fault in _rows(batches):
            if span is not None and (conv != current or len(span.turns) == SPAN):
                yield (current, part, nth, *span.row())
                nth, span = nth + 1, None
            span = span or _Span()
            current = conv
            # Equal turns stand together, and all but the first are duplicates.
            if (conv, turn, digest) == before and fault != "blank":
                fault = "duplicate"
            before = (conv, turn, digest)
            span.add(turn, role, fault)
        if span is not None:
            yield (current, part, nth, *span.row())

    return ordered.select("conv", "turn", F.substring("role", 1, 1), "digest", "fault").mapInArrow(
        lambda batches: _batched(spans(batches), arrow), schema
    )


def _join_conversations(spans: DataFrame) -> DataFrame:
    """One row per conversation from its spans, which are few."""
    schema = _typed(spans.schema["conv"], f"gaps long, {_COUNTS}, cost long, edits string")
    arrow = _arrow_schema(schema)

    def finish(conv: object, parts: list[tuple]) -> tuple:
        gaps = last = first = None
        distinct, ends, totals, cells = 0, None, [0, 0, 0, 0], []
        for start, end, turns, opens, closes, *counts, found in parts:
            if start is not None:
                distinct += turns - (start == last)
                first, last = start if first is None else first, end
            totals = [a + b for a, b in zip(totals, counts)]
            totals[3] += ends is not None and ends + opens not in LEGAL
            ends = closes
            cells.append({(c["p"], c["q"]): (c["cost"], c["edits"]) for c in found})
        gaps = 0 if first is None else last - first + 1 - distinct
        whole = join_spans(cells)
        cost, edits = min(whole[("", q)] for q in COMPLETE if ("", q) in whole)
        return (conv, gaps, *totals, cost, edits)

    def conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        current, parts = None, []
        for conv, _, _, *part in _rows(batches):
            if parts and conv != current:
                yield finish(current, parts)
                parts = []
            current = conv
            parts.append(part)
        if parts:
            yield finish(current, parts)

    return spans.repartition("conv").sortWithinPartitions("conv", "part", "nth").mapInArrow(
        lambda batches: _batched(conversations(batches), arrow), schema
    )


def plan_repairs(turns: DataFrame, conv: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """The faults of every conversation and the cheapest edits that repair it.

    Returns ``conv``; ``gaps`` (missing turn numbers); how many turns are ``blank``,
    ``duplicate`` (same role and text as an earlier turn) or ``truncated`` (no
    closing punctuation), each turn counting for its first fault; ``illegal``
    neighbours; ``cost``; and ``edits``: one letter per turn to Keep it, give
    it another Role or Delete it, and I for each inserted turn. Nulls in role and
    text count as one space. Null turn numbers come first. Rows without a
    conversation id form one conversation.
    """
    keyed = _with_order(turns, conv, turn, role, text)
    closing = F.right(F.rtrim("text", F.lit(" \t\n\x0b\f\r")), F.lit(1))
    place = F.struct(F.col("turn").isNotNull(), F.coalesce(F.col("turn"), F.lit(0)))
    keys = keyed.select("conv", "turn", "role", "opening", "digest", place.alias("place"), closing.alias("closing"))
    earliest = keys.groupBy(F.col("conv").alias("_conv"), F.col("digest").alias("_digest")).agg(
        F.min("place").alias("_place"), F.count("*").alias("_copies")
    ).where("_copies > 1").drop("_copies")
    fault = (
        F.when(F.col("closing") == "", "blank")
        .when(F.col("place") > F.col("_place"), "duplicate")
        .when(~F.col("closing").isin(".", "!", "?"), "truncated")
        .otherwise("")
    )
    same = F.col("conv").eqNullSafe(F.col("_conv")) & (F.col("digest") == F.col("_digest"))
    order = _in_order("conv")
    ordered = (
        keys.join(earliest, same, "left")
        .select("conv", "turn", "role", "opening", "digest", fault.alias("fault"))
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
    )
    return _join_conversations(_parse_spans(ordered)).withColumnRenamed("conv", conv)


def apply_repairs(
    turns: DataFrame, plan: DataFrame, conv: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """The repaired turns: ``conv``, ``position`` (from 0), ``role`` and ``text``.

    ``plan`` is the result of ``plan_repairs`` for the same rows. The turns of a
    conversation stand together and in order within a partition.
    """
    schema = _typed(turns.schema[conv], "position long, role string, text string")
    arrow = _arrow_schema(schema)
    rows = _with_order(turns, conv, turn, role, text).withColumn("edits", F.lit(None).cast(StringType()))
    edits = plan.select(F.col(conv).alias("conv"), "edits")
    # The edits stand before the first turn of their conversation.
    both = rows.unionByName(edits, allowMissingColumns=True).repartition("conv")
    both = both.sortWithinPartitions(F.asc_nulls_first("conv"), F.desc_nulls_last("edits"), *_in_order("conv")[1:])

    def repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        conv, edits, at, position, last = None, "", 0, 0, ""

        def inserted() -> Iterator[tuple]:
            nonlocal at, position, last
            while at < len(edits) and edits[at] == "I":
                name = wanted()
                yield (conv, position, name, "")
                at, position, last = at + 1, position + 1, name[0]

        def wanted() -> str:
            return "assistant" if last == "u" else "user"

        for key, role, text, new_edits in _rows(batches):
            if new_edits is not None:
                yield from inserted()
                conv, edits, at, position, last = key, new_edits, 0, 0, ""
                continue
            yield from inserted()
            edit, at = edits[at], at + 1
            if edit != "D":
                role = wanted() if edit == "R" else role
                yield (conv, position, role, text)
                position, last = position + 1, role[:1]
        yield from inserted()

    repairs = both.select("conv", "role", "text", "edits").mapInArrow(lambda batches: _batched(repaired(batches), arrow), schema)
    return repairs.withColumnRenamed("conv", conv)


def conversation_digests(repaired: DataFrame, conv: str = "conv_id") -> DataFrame:
    """SHA-256 of every conversation that ``apply_repairs`` returned, as
    ``role:text`` lines. The digest needs all turns in order, so one task reads each
    conversation, turn by turn. Conversations left without turns have no row."""
    schema = _typed(repaired.schema[conv], "sha256 string")
    arrow = _arrow_schema(schema)

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        current, digest = None, None
        for key, position, role, text in _rows(batches):
            if position == 0:
                if digest is not None:
                    yield (current, digest.hexdigest())
                current, digest = key, hashlib.sha256()
            else:
                digest.update(b"\n")
            digest.update(f"{role}:{text}".encode())
        if digest is not None:
            yield (current, digest.hexdigest())

    digested = repaired.select(conv, "position", "role", "text").mapInArrow(
        lambda batches: _batched(digests(batches), arrow), schema
    )
    return digested.withColumnRenamed("conv", conv)


def repair_report(turns: DataFrame, conv: str = "conv_id", **columns: str) -> DataFrame:
    """``plan_repairs`` with the digest of every repaired conversation as ``sha256``."""
    plan = checkpointed(plan_repairs(turns, conv, **columns))
    digests = conversation_digests(apply_repairs(turns, plan, conv, **columns), conv)
    found = plan.join(digests.withColumnRenamed(conv, "_conv"), F.col(conv).eqNullSafe(F.col("_conv")), "left")
    return found.drop("_conv").withColumn("sha256", F.coalesce("sha256", F.sha2(F.lit(""), 256)))
