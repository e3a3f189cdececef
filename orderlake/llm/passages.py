"""Remove passages that repeat anywhere in the corpus, byte for byte.

Every byte covered by a string of ``LENGTH`` bytes that also starts earlier, in a
document with a smaller id or before it in the same one, is removed.

A suffix array of the whole corpus would not fit a task, so strings that can be
equal are brought together first:

1. Each window of ``LENGTH`` bytes picks an anchor, its ``GRAM`` bytes with the
   smallest hash. Equal windows pick equal anchors. Neighbouring windows with the
   same anchor make one region, and regions are shuffled by their anchor.
2. Of regions that are equal as a whole, all but the earliest are repeats.
3. The different regions of one anchor can still share windows, near the ends of a
   repeated passage. Only their bytes are fetched; tasks sort their suffixes
   (``suffix_array``) and compare the common prefixes of neighbours.

An anchor with very many regions is dealt out in chunks. Windows that are first in
their chunk then meet those of other chunks by digest.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from zstandard import ZstdCompressor, ZstdDecompressor

from orderlake.llm.common import checkpointed
from orderlake.llm.suffix_array import share_prefix, suffix_array, words_at

LENGTH = 100
GRAM = 24
SEGMENT = 1 << 20  # longer texts are hashed in overlapping parts
BLOCK = 1 << 19  # bytes per suffix array, few enough for the processor's cache
CHUNK = 50_000  # different regions of one anchor that a task compares at once
_MIX = np.uint64(0x9E3779B97F4A7C15)


@lru_cache(maxsize=1)
def _tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Random values per byte, and powers of an odd number and of its inverse."""
    values = np.random.default_rng(100).integers(0, 1 << 63, 256, dtype=np.uint64)
    base = 0x5851F42D4C957F2D
    powers = np.ones((2, SEGMENT + LENGTH), np.uint64)
    powers[:, 1:] = np.array([[base], [pow(base, -1, 1 << 64)]], np.uint64)
    return values, *np.multiply.accumulate(powers, axis=1)


def _mixed(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ (hashes >> np.uint64(31))) * _MIX
    return hashes ^ (hashes >> np.uint64(29))


class RollingHash:
    """Hashes of any substrings of ``data``, from one running sum."""

    def __init__(self, data: np.ndarray):
        values, powers, self.inverse = _tables()
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(values[data] * powers[: len(data)], out=self.sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return _mixed((self.sums[end] - self.sums[start]) * self.inverse[start])

    def grams(self, size: int) -> np.ndarray:
        n = len(self.sums) - size
        return _mixed((self.sums[size:] - self.sums[:n]) * self.inverse[:n])


def regions(data: np.ndarray) -> tuple[np.ndarray, ...]:
    """Anchor hash, content hash, first window, number of windows and place of the
    anchor (from the region's start) of each region of ``data`` (at most ``SEGMENT + LENGTH`` bytes)."""
    rolling = RollingHash(data)
    grams = rolling.grams(GRAM)
    bits = np.uint64(21)
    # The position in the low bits makes the leftmost of equal hashes the least.
    least = grams >> bits << bits | np.arange(len(grams), dtype=np.uint64)
    width, span = LENGTH - GRAM + 1, 1
    while 2 * span <= width:
        least, span = np.minimum(least[:-span], least[span:]), 2 * span
    if width > span:
        least = np.minimum(least[: span - width], least[width - span :])
    anchor = (least & np.uint64((1 << 21) - 1)).astype(np.int64)
    start = np.flatnonzero(np.append(True, anchor[1:] != anchor[:-1]))
    count = np.diff(start, append=len(anchor))
    return grams[anchor[start]], rolling.of(start, start + count + LENGTH - 1), start, count, anchor[start] - start


# ``place`` packs the first window's start, the number of windows and the anchor's
# distance from the start, or REPEATED, in one number that sorts by start.
REGION = "id long, place long, anchor long, digest long"
REPEATED = 255


def _region_rows(batches):
    """Region rows of (id, text) batches. A region that already occurs in the
    batch is marked repeated and gets a key of its own, so very frequent
    passages reach the shuffle once per batch."""
    for batch in batches:
        found = []
        for doc, data in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()).to_pylist()):
            whole = np.frombuffer(data or b"", np.uint8)
            for at in range(0, max(len(whole) - LENGTH + 1, 0), SEGMENT):
                anchor, digest, start, count, place = regions(whole[at : at + SEGMENT + LENGTH - 1])
                found.append((np.full(len(start), doc), start + at, count, place, anchor, digest))
        if not found:
            continue
        doc, start, count, place, anchor, digest = map(np.concatenate, zip(*found))
        key = anchor * _MIX ^ digest
        order = np.lexsort((start, doc, key))
        repeated = np.zeros(len(key), bool)
        repeated[order[1:]] = key[order[1:]] == key[order[:-1]]
        own = _mixed(doc.astype(np.uint64) * _MIX + start.astype(np.uint64))
        columns = [
            pa.array(doc), pa.array(start << 16 | count << 8 | np.where(repeated, REPEATED, place)),
            pa.array(np.where(repeated, own, anchor).view(np.int64)),
            pa.array(np.where(repeated, np.uint64(0), digest).view(np.int64)),
        ]
        rows = pa.RecordBatch.from_arrays(columns, ["id", "place", "anchor", "digest"])
        yield from (rows.slice(i, 100_000) for i in range(0, len(rows), 100_000))


def repeated_windows(strings: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Windows of ``LENGTH`` bytes of ``strings``, in order: the string and offset
    of each, and whether an equal one comes before it."""
    data = np.frombuffer(b"".join(strings), np.uint8)
    sizes = np.array([len(s) for s in strings])
    ends = np.cumsum(sizes)
    words = words_at(data, LENGTH + 16)
    room = np.repeat(ends, sizes) - np.arange(len(data))
    order = suffix_array(data, LENGTH, words)
    order = order[room[order] >= LENGTH]
    new = np.append(True, ~share_prefix(order[:-1], order[1:], words, LENGTH))
    first = np.minimum.reduceat(order, np.flatnonzero(new))[np.cumsum(new) - 1]
    earlier = np.zeros(len(data), bool)
    earlier[order[order != first]] = True
    valid = np.flatnonzero(room >= LENGTH)
    string = np.searchsorted(ends, valid, "right")
    return string, valid - (ends - sizes)[string], earlier[valid]


FOUND = "id long, start long, windows int, digest long, digest2 long"


def packed(text: str) -> Column:
    """The UTF-8 bytes of a text column, compressed for a shuffle; null is empty."""

    def pack(texts: pa.Array) -> pa.Array:
        compress = ZstdCompressor().compress
        return pa.array([compress(data or b"") for data in texts.cast(pa.binary()).to_pylist()], pa.binary())

    pack.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return F.arrow_udf(pack, "binary")(F.col(text)).alias("packed")


PIECE = "anchor long, chunk long, id long, start long, split boolean, bytes binary, at int"


def _region_bytes(batches):
    """One row per wanted region, with its bytes."""
    names = [field.split()[0] for field in PIECE.split(", ")]
    kinds = [pa.int64()] * 4 + [pa.bool_(), pa.binary(), pa.int32()]
    for batch in batches:
        columns = [[] for _ in names]
        for doc, regions_, data in zip(*(batch.column(c).to_pylist() for c in ("id", "regions", "packed"))):
            data = ZstdDecompressor().decompress(data)
            for region in regions_:
                start = region["start"]
                region["id"], region["bytes"] = doc, data[start : start + region["windows"] + LENGTH - 1]
            for column, name in zip(columns, names):
                column.extend(region[name] for region in regions_)
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)


def _compare_regions(batches):
    """Repeated windows among the regions of each anchor, which arrive sorted by
    anchor. Of a split anchor any few regions are compared at a time; windows that
    are first among them are passed on with digests."""
    held, size, last = [], 0, None
    for batch in batches:
        columns = ("anchor", "chunk", "id", "start", "split", "bytes", "at")
        for row in zip(*(batch.column(c).to_pylist() for c in columns)):
            if size >= BLOCK and (row[:2] != last or row[4]):
                yield from _compared(held)
                held, size = [], 0
            held.append(row)
            size += len(row[5])
            last = row[:2]
    if held:
        yield from _compared(held)


def _common(a: bytes, b: bytes) -> int:
    """Length of the common prefix."""
    n = min(len(a), len(b))
    differ = int.from_bytes(a[:n], "big") ^ int.from_bytes(b[:n], "big")
    return n - (differ.bit_length() + 7) // 8


def _reach(contexts: list[bytes]) -> list[int]:
    """The longest prefix that each context shares with any other one: with a
    neighbour in sorted order."""
    order = sorted(range(len(contexts)), key=contexts.__getitem__)
    longest = [0] * len(contexts)
    for i, j in pairwise(order):
        shared = _common(contexts[i], contexts[j])
        longest[i], longest[j] = max(longest[i], shared), max(longest[j], shared)
    return longest


def _shared_parts(rows: list[tuple]) -> list[tuple]:
    """(id, start, split, bytes) of what each region can share with others.

    Equal windows hold the anchor at the same place, so they reach no further from
    it, on either side, than some other region of the anchor agrees. Regions of a
    split anchor stay whole, as others are elsewhere.
    """
    parts = []
    for (_, _, split), group in groupby(rows, key=itemgetter(0, 1, 4)):
        found = list(group)
        if split:
            parts += [(id, start, split, data) for _, _, id, start, _, data, _ in found]
            continue
        before = _reach([row[5][: row[6]][::-1] for row in found])
        after = _reach([row[5][row[6] + GRAM :] for row in found])
        for (_, _, id, start, _, data, at), left, right in zip(found, before, after):
            if left + GRAM + right >= LENGTH:
                parts.append((id, start + at - left, split, data[at - left : at + GRAM + right]))
    return parts


def _compared(rows):
    # In document order, the first of equal windows is the earliest.
    parts = sorted(_shared_parts(rows), key=itemgetter(0, 1))
    first: dict[bytes, int] = {}
    copies = [part for i, part in enumerate(parts) if first.setdefault(part[3], i) != i]
    if copies:
        yield _found([c[0] for c in copies], [c[1] for c in copies], [len(c[3]) - LENGTH + 1 for c in copies])
    if not first:
        return
    ids, starts, split, strings = zip(*(parts[i] for i in first.values()))
    string, offset, repeated = repeated_windows(list(strings))
    ids, starts, split = np.array(ids, np.int64), np.array(starts, np.int64), np.array(split)
    # Neighbouring repeated windows of one string make one row.
    of, at = string[repeated], offset[repeated]
    new = np.flatnonzero(np.append(True, (of[1:] != of[:-1]) | (at[1:] != at[:-1] + 1))[: len(of)])
    yield _found(ids[of[new]], starts[of[new]] + at[new], np.diff(new, append=len(of)))
    alone = ~repeated & split[string]
    for i in np.unique(string[alone]):
        at = offset[alone & (string == i)]
        data = np.frombuffer(strings[i], np.uint8)
        digests = [RollingHash(d).of(at, at + LENGTH).view(np.int64) for d in (data, data ^ 255)]
        yield _found(np.full(len(at), ids[i]), starts[i] + at, np.ones(len(at)), *digests)


def _found(ids, starts, windows, digest=None, digest2=None) -> pa.RecordBatch:
    none = pa.nulls(len(ids), pa.int64())
    return pa.RecordBatch.from_arrays(
        [
            pa.array(ids, pa.int64()), pa.array(starts, pa.int64()), pa.array(np.asarray(windows, np.int32)),
            none if digest is None else pa.array(digest), none if digest2 is None else pa.array(digest2),
        ],
        ["id", "start", "windows", "digest", "digest2"],
    )


def repeated_ranges(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Ranges of windows that also start earlier: ``id``, the byte where the first
    window starts and the number of ``windows``."""
    texts = docs.select(F.col(id).cast("long").alias("id"), F.col(text).alias("text"))
    same = Window.partitionBy("anchor", "digest").orderBy("id", "place")
    near = Window.partitionBy("anchor")
    start, at = F.shiftright("place", 16).alias("start"), F.col("place").bitwiseAND(255)
    windows = F.shiftright("place", 8).bitwiseAND(255).cast("int").alias("windows")
    met = checkpointed(
        texts.mapInArrow(_region_rows, REGION)
        .repartition("anchor")  # serves both windows
        .withColumn("repeated", (at == REPEATED) | (F.row_number().over(same) > 1))
        .withColumn("n", F.count_if(~F.col("repeated")).over(near))
        .where("repeated or n > 1")
        .select("id", "place", F.when(~F.col("repeated"), F.struct("anchor", "n")).alias("compare"))
    )
    # Regions to compare, gathered by document to fetch their bytes.
    chunk = F.pmod(F.xxhash64("id"), F.ceil(F.col("n") / CHUNK)).alias("chunk")
    split = (F.col("n") > CHUNK).alias("split")
    wanted = met.where("compare is not null").select("id", "place", "compare.*").select(
        "id", F.struct("anchor", chunk, start, windows, at.cast("int").alias("at"), split).alias("region")
    ).groupBy("id").agg(F.collect_list("region").alias("regions"))
    pieces = wanted.join(texts.select("id", packed("text")), "id").mapInArrow(_region_bytes, PIECE)
    compared = checkpointed(
        pieces.repartition("anchor", "chunk").sortWithinPartitions("anchor", "chunk", "id", "start")
        .mapInArrow(_compare_regions, FOUND)
    )
    by_digest = Window.partitionBy("digest", "digest2").orderBy("id", "start")
    across = compared.where("digest is not null").withColumn("n", F.row_number().over(by_digest)).where("n > 1")
    columns = ["id", "start", "windows"]
    return (
        met.where("compare is null").select("id", start, windows)
        .union(compared.where("digest is null").select(*columns))
        .union(across.select(*columns))
    )


def _numbered(docs: DataFrame, id: str, text: str) -> DataFrame:
    """``docs`` as ``_n``, ``id`` and ``text``, where ``_n`` is unique and sorts like the id.

    The id itself serves, unless ids are null or repeated. Then the rows are sorted
    by id, nulls last, and by a hash of the text, and numbered.
    """
    rows = docs.select(id, text)
    if docs.groupBy(id).count().where((F.col("count") > 1) | F.col(id).isNull()).isEmpty():
        return rows.select(F.col(id).cast("long").alias("_n"), id, text)
    order = [F.col(id).asc_nulls_last(), F.xxhash64(text)]
    placed = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    return checkpointed(placed.select(F.monotonically_increasing_id().alias("_n"), id, text))


def remove_repeated_passages(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document without its repeated passages.

    Returns one row per document: its id (an integer), ``n_bytes``, ``n_removed``,
    ``n_spans`` (removed runs) and ``kept``, the remaining bytes in order, which may
    start or end inside a character. Null texts are empty; texts under ``LENGTH``
    bytes stay whole. Rows with the same id count as documents of their own, and rows
    with a null id come after all others; among them a hash of the text decides.
    """
    docs = _numbered(docs, id, text)
    ranges = repeated_ranges(docs, "_n", text).groupBy("id").agg(
        F.collect_list(F.struct("start", (F.col("start") + F.col("windows") + LENGTH - 1).alias("end"))).alias("_cuts")
    )

    def cut(texts: pa.Array, cuts: pa.Array) -> pa.Array:
        rows = []
        for data, spans in zip(texts.to_pylist(), cuts.to_pylist()):
            data, kept, at, runs = ZstdDecompressor().decompress(data), [], 0, 0
            for start, end in sorted((s["start"], s["end"]) for s in spans or ()):
                if start > at or not runs:
                    kept.append(data[at:start])
                    runs += 1
                at = max(at, end)
            kept.append(data[at:])
            left = b"".join(kept)
            rows.append((len(data), len(data) - len(left), runs, left))
        kinds = {"n_bytes": pa.int64(), "n_removed": pa.int64(), "n_spans": pa.int64(), "kept": pa.binary()}
        return pa.StructArray.from_arrays(
            [pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds.values())], list(kinds)
        )

    cut.__annotations__ = {"texts": pa.Array, "cuts": pa.Array, "return": pa.Array}
    done = F.arrow_udf(cut, "n_bytes long, n_removed long, n_spans long, kept binary")
    return (
        docs.select("_n", id, packed(text))
        .join(ranges.withColumnRenamed("id", "_n"), "_n", "left")
        .select(id, done("packed", "_cuts").alias("_done"))
        .select(id, "_done.*")
    )
