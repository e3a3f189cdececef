"""Find benchmark passages in documents with an Aho-Corasick automaton.

Texts are normalised to lower-cased words of ASCII letters, digits and all
characters beyond ASCII. Every run of ``window`` words of a benchmark item (or the
whole item, if shorter) is a pattern of one automaton over word numbers, which
reads each document once. Matches are mapped back to character offsets in the
original text.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import repeat

import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.llm.common import checkpointed

# Everything ASCII but letters and digits separates words; A-Z is lower-cased.
_NORMAL = bytes(
    ord(chr(i).lower()) if i < 128 and chr(i).isalnum() else i if i >= 128 else 32 for i in range(256)
)
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
# Benchmark text per automaton: 13-word windows then take about 0.2 GB in a worker.
MAX_AUTOMATON_BYTES = 2 << 20
SPANS = "array<struct<item:string,first:long,last:long,start:long,end:long>>"
_SPAN_TYPE = pa.list_(pa.struct([("item", pa.string()), *((n, pa.int64()) for n in ("first", "last", "start", "end"))]))


def normal_words(data: bytes | None) -> list[bytes]:
    return (data or b"").translate(_NORMAL).split()


class PassageFinder:
    """The automaton over all windows of ``items``, (id, UTF-8 text) pairs."""

    def __init__(self, items: list[tuple[str | None, bytes | None]], window: int):
        import ahocorasick

        self.numbers: dict[bytes, int] = {}
        owners: dict[tuple[int, ...], list[str | None]] = defaultdict(list)
        for item, data in items:
            words = [self.numbers.setdefault(w, len(self.numbers) + 1) for w in normal_words(data)]
            for i in range(max(1, len(words) - window + 1) if words else 0):
                if item not in owners[run := tuple(words[i : i + window])]:
                    owners[run].append(item)
        self.automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
        for run, items_with_it in owners.items():
            self.automaton.add_word(run, (len(run), items_with_it))
        if owners:
            self.automaton.make_automaton()

    def find(self, data: bytes | None) -> tuple[int, list[dict]]:
        """Word count of a text and the stretches that item windows cover.

        A stretch has the item, its first and last word and its character
        offsets in the text. Overlapping windows of one item make one stretch.
        """
        words = normal_words(data)
        if not words or not self.numbers:
            return len(words), []
        merged: dict[str | None, list[list[int]]] = defaultdict(list)
        for last, (length, items) in self.automaton.iter(tuple(map(self.numbers.get, words, repeat(0)))):
            for item in items:
                runs, first = merged[item], last - length + 1
                while runs and first <= runs[-1][1] + 1:  # a longer window can reach back over several
                    first = min(first, runs.pop()[0])
                runs.append([first, last])
        if not merged:
            return len(words), []
        offsets = [m.span() for m in _WORD.finditer(data.decode())]
        return len(words), [
            {"item": item, "first": a, "last": b, "start": offsets[a][0], "end": offsets[b][1]}
            for item, runs in merged.items()
            for a, b in runs
        ]


@lru_cache(maxsize=1)
def _finder(shared, window: int) -> PassageFinder:
    """Built once per worker from the broadcast benchmark texts."""
    return PassageFinder(shared.value, window)


def _benchmark_slices(benchmark: DataFrame, item: str, text: str) -> Iterator[Broadcast]:
    """The benchmark texts as broadcasts of a checked size, made one after the other."""
    tests = benchmark.select(F.col(item).cast("string").alias("item"), F.col(text).alias("text"))
    total = tests.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = -(-total // MAX_AUTOMATON_BYTES) or 1
    for k in range(n):
        part = tests.where(F.pmod(F.xxhash64("item", "text"), F.lit(n)) == k).collect()
        yield benchmark.sparkSession.sparkContext.broadcast([(r.item, r.text and r.text.encode()) for r in part])


def _scan(text: str, shared, window: int) -> Column:
    """Struct column of ``n_words`` and ``spans`` for the column ``text``."""

    def look(texts: pa.Array) -> pa.Array:
        finder = _finder(shared, window)
        found = [finder.find(data) for data in texts.cast(pa.binary()).to_pylist()]
        return pa.StructArray.from_arrays(
            [pa.array([n for n, _ in found], pa.int64()), pa.array([s for _, s in found], _SPAN_TYPE)],
            ["n_words", "spans"],
        )

    look.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    # Non-deterministic, so that filters on the result don't scan texts again.
    return F.arrow_udf(look, f"n_words long, spans {SPANS}").asNondeterministic()(F.col(text))


def hit_words(spans: Column) -> Column:
    """Number of words inside any of ``spans``."""
    ordered = F.array_sort(F.transform(spans, lambda s: F.struct(s["first"].alias("a"), s["last"].alias("b"))))
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(-1).cast("long").alias("end"))

    def add(at: Column, s: Column) -> Column:
        new = F.greatest(F.lit(0).cast("long"), s["b"] - F.greatest(s["a"] - 1, at["end"]))
        return F.struct((at["n"] + new).alias("n"), F.greatest(at["end"], s["b"]).alias("end"))

    return F.aggregate(ordered, start, add, lambda at: at["n"])


def _contaminated(n_hit: Column, n_words: Column, words_per_hit: int) -> Column:
    return (n_hit > 0) & (n_hit * words_per_hit >= n_words)


def _found(docs: DataFrame, benchmark: DataFrame, text: str, item: str, item_text: str, window: int) -> DataFrame:
    """``docs`` with the struct column ``_found`` of ``n_words`` and ``spans``.

    A benchmark of more than one automaton is read slice by slice, each by its own
    pass over the documents. Only what the further slices find is kept, by a digest of
    the text: equal texts share it, whatever their ids.
    """
    slices = _benchmark_slices(benchmark, item, item_text)
    found = docs.withColumn("_found", _scan(text, next(slices), window))
    more = None
    digest = F.sha2(text, 256)
    for shared in slices:
        hits = docs.select(digest.alias("_digest"), _scan(text, shared, window)["spans"].alias("_spans"))
        hits = checkpointed(hits.where(F.size("_spans") > 0).groupBy("_digest").agg(F.any_value("_spans").alias("_spans")))
        shared.unpersist()
        more = hits if more is None else more.union(hits)
    if more is None:
        return found
    more = more.groupBy("_digest").agg(F.flatten(F.collect_list("_spans")).alias("_spans"))
    spans = F.concat("_found.spans", F.coalesce("_spans", F.array().cast(SPANS)))
    return (
        found.join(more, digest == F.col("_digest"), "left")
        .withColumn("_found", F.struct("_found.n_words", spans.alias("spans")))
        .drop("_digest", "_spans")
    )


def contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    id: str = "doc_id",
    text: str = "text",
    item: str = "item_id",
    item_text: str = "text",
    window: int = 13,
    words_per_hit: int = 20,
) -> DataFrame:
    """What each whole document shares with the benchmark.

    Returns one row per document: its id, ``n_words``, ``n_hit`` (words inside a
    benchmark window), ``items`` (sorted ids of the items found), ``spans`` (where,
    see ``PassageFinder.find``) and ``contaminated``: at least one word in
    ``words_per_hit`` is hit. Null texts have no words; items without words match
    nothing, and items without an id count as hits but aren't listed. Every row
    is judged by its own text, so ids may be null or repeated.
    """
    rows = docs.select(F.col(id), F.col(text).alias("_text"))
    found = _found(rows, benchmark, "_text", item, item_text, window).select(id, "_found.*")
    items = F.array_sort(F.array_distinct(F.array_compact(F.transform("spans", lambda s: s["item"]))))
    return found.select(id, "n_words", hit_words(F.col("spans")).alias("n_hit"), items.alias("items"), "spans").withColumn(
        "contaminated", _contaminated(F.col("n_hit"), F.col("n_words"), words_per_hit)
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, text: str = "text", window: int = 13, words_per_hit: int = 20
) -> DataFrame:
    """The documents that aren't contaminated, with their columns unchanged."""
    row = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_row"))  # so that no name can clash
    found = _found(row.withColumn("_text", F.col(f"_row.`{text}`")), benchmark, "_text", "item_id", "text", window)
    hit = _contaminated(hit_words(F.col("_found.spans")), F.col("_found.n_words"), words_per_hit)
    return found.where(~hit).select("_row.*")
