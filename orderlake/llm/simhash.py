"""Near-duplicate documents by SimHash and pivot distance tables.

A document's 64-bit fingerprint keeps, per bit, the majority over the hashes of
its shingles, so similar texts get fingerprints a few bits apart. To find all
pairs within ``max_bits`` bits without comparing everything:

1. Equal fingerprints become one node, so copies are never paired.
2. The 64 bits are cut into ``blocks``; two fingerprints ``max_bits`` apart
   agree on at least ``blocks - max_bits`` whole blocks, so each fingerprint is
   sent to one bucket per choice of that many blocks. No pair is missed.
3. Every row of a bucket gets its Hamming distances to fixed reference
   fingerprints, the pivots. By the triangle inequality two rows within
   ``max_bits`` differ by no more than that in each distance. Rows are sorted by
   the first distance, pairs too far apart in any are discarded, and only the
   survivors are compared bit by bit.

A bucket reports links that span its components, never all its pairs.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.common import LOWER_ASCII, checkpointed, word_blocks
from orderlake.llm.components import components
from orderlake.session import scratch_path

HASH_SEED = 42
PIVOTS = np.random.default_rng(64).integers(0, 1 << 63, 12, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def fingerprint(data: bytes | None, shingle: int = 3) -> int:
    """SimHash of the lower-cased word shingles of a text, as an unsigned int.

    A bit is set if more than half of the shingle hashes (XXH64) have it; fewer
    words than ``shingle`` make one shingle, and no words give zero.
    """
    from xxhash import xxh64_intdigest

    ones, total, tail = np.zeros(64, np.int64), 0, []
    for block in word_blocks((data or b"").translate(LOWER_ASCII)):
        words = tail + block
        tail = words[max(0, len(words) - shingle + 1) :]
        n = len(words) - shingle + 1
        if n > 0:
            runs = map(b" ".join, zip(*(words[i:] for i in range(shingle))))
            hashes = np.fromiter((xxh64_intdigest(run, HASH_SEED) for run in runs), np.uint64, n)
            ones += np.unpackbits(hashes.view(np.uint8).reshape(n, 8), axis=1, bitorder="little").sum(0, np.int64)
            total += n
    if not total:
        return xxh64_intdigest(b" ".join(tail), HASH_SEED) if tail else 0
    return int(np.packbits(2 * ones > total, bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, id: str = "doc_id", text: str = "text", shingle: int = 3) -> DataFrame:
    """One row per document: its id and its ``fingerprint`` as a signed long."""

    def hashed(texts: pa.Array) -> pa.Array:
        prints = [fingerprint(data, shingle) for data in texts.cast(pa.binary()).to_pylist()]
        return pa.array(np.array(prints, np.uint64).view(np.int64))

    hashed.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    return docs.select(F.col(id), F.arrow_udf(hashed, "long")(F.col(text)).alias("fingerprint"))


def block_masks(blocks: int, max_bits: int) -> list[int]:
    """Bit masks of every choice of ``blocks - max_bits`` of ``blocks`` blocks."""
    edges = [64 * i // blocks for i in range(blocks + 1)]
    masks = [(1 << high) - (1 << low) for low, high in zip(edges, edges[1:])]
    return [sum(chosen) for chosen in combinations(masks, blocks - max_bits)]


def spanning_links(bucket: np.ndarray, prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links (positions) that connect what is within ``max_bits`` in a bucket.

    ``bucket`` holds sorted bucket numbers of the rows. Rows already connected
    are not compared again, so dense groups cost little beyond their size.
    """
    distances = np.bitwise_count(prints[:, None] ^ PIVOTS).astype(np.int16)
    order = np.lexsort((distances[:, 0], bucket))
    bucket, prints, distances = bucket[order], prints[order], distances[order]
    # Past the end of a bucket, the first coordinate jumps by more than any distance.
    first = distances[:, 0].astype(np.int64) + 128 * np.cumsum(np.diff(bucket, prepend=bucket[:1]) != 0)
    root = np.arange(len(prints))
    found: list[tuple[int, int]] = []
    rows, step = root[:-1], 1
    while len(rows):
        rows = rows[rows + step < len(prints)]
        rows = rows[first[rows + step] - first[rows] <= max_bits]
        a = rows[root[rows] != root[rows + step]]
        for pivot in range(1, len(PIVOTS)):
            a = a[np.abs(distances[a, pivot] - distances[a + step, pivot]) <= max_bits]
        a = a[np.bitwise_count(prints[a] ^ prints[a + step]) <= max_bits]
        for i, j in zip(a.tolist(), (a + step).tolist()):
            while root[i] != i:
                i = root[i]
            while root[j] != j:
                j = root[j]
            if i != j:
                root[max(i, j)] = min(i, j)
                found.append((i, j))
        if len(a):
            while (root[root] != root).any():
                root = root[root]
        step += 1
    links = np.array(found, np.int64).reshape(-1, 2)
    return order[links[:, 0]], order[links[:, 1]]


def near_links(nodes: DataFrame, max_bits: int = 3, blocks: int = 5, chunk: int = 4096) -> DataFrame:
    """Links ``a``, ``b`` between ``nodes`` (``node``, ``fingerprint``, all
    distinct) whose fingerprints are at most ``max_bits`` apart, enough of them
    to connect every group.

    A bucket of over ``chunk`` rows is dealt out as pairs of chunks, each pair
    its own bucket, so no task holds a large bucket and every pair still meets.
    """
    masks = F.array(*[F.struct(F.lit(i).alias("choice"), F.lit(m - (m >> 63 << 64)).cast("long").alias("mask"))
                      for i, m in enumerate(block_masks(blocks, max_bits))])
    dealt = nodes.select("node", "fingerprint", F.inline(masks)).select(
        "node", "fingerprint", F.xxhash64("choice", F.col("fingerprint").bitwiseAND(F.col("mask"))).alias("bucket")
    )
    sizes = dealt.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    shared = dealt.join(sizes, "bucket")
    chunks = F.ceil(F.col("n") / chunk).cast("int")
    own = F.pmod(F.xxhash64("node"), chunks).cast("int")
    met = F.when(F.col("n") <= chunk, F.array(F.col("bucket"))).otherwise(
        F.transform(
            F.sequence(F.lit(0), chunks - 1),
            lambda other: F.xxhash64("bucket", F.least(own, other), F.greatest(own, other)),
        )
    )
    pairs = shared.select("node", "fingerprint", F.explode(met).alias("bucket"))

    def search(batches):
        held = None
        for batch in batches:
            held = batch if held is None else pa.concat_batches([held, batch])
            bucket = held.column("bucket").to_numpy()
            # The last bucket may go on in the next batch.
            end = int(np.searchsorted(bucket, bucket[-1])) if len(bucket) else 0
            if end:
                yield linked(held.slice(0, end))
                held = held.slice(end)
        if held is not None and len(held):
            yield linked(held)

    def linked(rows):
        node = rows.column("node").to_numpy()
        a, b = spanning_links(
            rows.column("bucket").to_numpy(), rows.column("fingerprint").to_numpy().view(np.uint64), max_bits
        )
        return pa.RecordBatch.from_arrays([pa.array(node[a]), pa.array(node[b])], ["a", "b"])

    return pairs.repartition("bucket").sortWithinPartitions("bucket").mapInArrow(search, "a long, b long")


def _groups(prints: DataFrame, id: str, max_bits: int) -> tuple[DataFrame, DataFrame]:
    """The ``group`` of each fingerprint, and the ``first`` row of each group.

    ``prints`` has an id, a ``fingerprint`` and a ``_row`` number per document. The
    first row has the smallest id, null last, and of equal ids the smallest number.
    """
    order = F.struct(F.col(id).isNull().alias("none"), F.col(id).cast("long").alias("id"), F.col("_row").alias("row"))
    nodes = checkpointed(prints.groupBy("fingerprint").agg(F.min(order).alias("first")))
    linked = components(near_links(nodes.select(F.col("fingerprint").alias("node"), "fingerprint"), max_bits))
    named = checkpointed(
        nodes.join(linked, F.col("fingerprint") == F.col("node"), "left")
        .select(F.col("fingerprint").alias("_print"), F.coalesce("component", "fingerprint").alias("group"), "first")
    )
    return named.select("_print", "group"), named.groupBy("group").agg(F.min("first").alias("first"))


def near_duplicates(
    docs: DataFrame, id: str = "doc_id", text: str = "text", shingle: int = 3, max_bits: int = 3
) -> DataFrame:
    """Group the documents whose fingerprints are linked by steps of at most
    ``max_bits`` bits.

    Returns one row per document: its id (an integer), ``fingerprint`` (16 hex
    digits) and ``component_id``, the smallest id of its group, null if it has none.
    Texts that are null, empty or blank have the fingerprint zero and are grouped
    like others. Ids may be null or repeated.
    """
    prints = checkpointed(fingerprints(docs, id, text, shingle))
    named, firsts = _groups(prints.withColumn("_row", F.lit(0)), id, max_bits)
    named = named.join(firsts, "group").select("_print", F.col("first.id").alias("component_id"))
    return prints.join(named, F.col("fingerprint") == F.col("_print")).select(
        id, F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, id: str = "doc_id", text: str = "text", shingle: int = 3, max_bits: int = 3
) -> DataFrame:
    """One document of each near-duplicate group, the one with the smallest id (null
    last), with its columns unchanged. Of rows with that id, one stays.

    Rows are chosen by a number of their own, stored with them under the checkpoint folder.
    """
    path = scratch_path(docs.sparkSession, "numbered")
    document = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("document")
    docs.select(document, F.monotonically_increasing_id().alias("_row")).write.parquet(path)
    rows = docs.sparkSession.read.parquet(path)
    key = F.struct(F.col(f"document.`{id}`").alias("id"), "_row").alias("_key")
    hashed = fingerprints(rows.select(key, F.col(f"document.`{text}`").alias("_text")), "_key", "_text", shingle)
    prints = checkpointed(hashed.select("_key.*", "fingerprint"))
    _, firsts = _groups(prints, "id", max_bits)
    return rows.join(firsts.select(F.col("first.row").alias("_row")), "_row", "left_semi").select("document.*")
