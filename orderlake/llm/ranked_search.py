"""Ranked search: the best documents of a table for each of a set of queries.

Every task holds the postings of some documents, sorted by their share of the
score, and reads the lists of a query's terms from the top. What has been read
of a document bounds its score from below; adding the last value read from
each list that has not named it yet bounds it from above. Reading stops once no
other document can reach the best ones and their scores are exact.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from orderlake.llm.common import checkpointed, word_blocks

# Terms are runs of ASCII letters (in lower case), digits and non-ASCII characters.
_TERM_BYTES = bytes(ord(chr(b).lower()) if chr(b).isalnum() else 32 for b in range(128)) + bytes(range(128, 256))


def term_counts(data: bytes | None, known: dict[bytes, int]) -> tuple[int, dict[int, int]]:
    """The number of terms in a UTF-8 text, and how often each known one occurs."""
    n, counts = 0, Counter()
    for words in word_blocks((data or b"").translate(_TERM_BYTES)):
        n += len(words)
        counts.update(map(known.get, words))
    counts.pop(None, None)
    return n, counts


def _count_documents(docs: DataFrame, id: str, text: str, known: dict[bytes, int]) -> DataFrame:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths, terms, counts = [], [], []
            for data in batch.column(1):
                n, found = term_counts(data.as_py(), known)
                lengths.append(n)
                terms.append(list(found))
                counts.append(list(found.values()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(lengths, pa.int64()), pa.array(terms, pa.list_(pa.int32())),
                 pa.array(counts, pa.list_(pa.int32()))],
                ["id", "n", "terms", "counts"],
            )

    schema = StructType([
        StructField("id", docs.schema[id].dataType),
        StructField("n", LongType()),
        StructField("terms", ArrayType(IntegerType())),
        StructField("counts", ArrayType(IntegerType())),
    ])
    return docs.select(F.col(id).alias("id"), F.col(text).cast("binary")).mapInArrow(count, schema)


class Postings:
    """Postings of some documents, each term's sorted by falling value."""

    def __init__(self, terms: np.ndarray, docs: np.ndarray, values: np.ndarray, n_terms: int, n_docs: int):
        order = np.lexsort((docs, -values, terms))
        self.docs, self.values, self.n_docs = docs[order], values[order], n_docs
        self.bounds = np.searchsorted(terms[order], np.arange(n_terms + 1))

    def best(self, terms: list[int], k: int, floor: int = 1, step: int = 256) -> tuple[np.ndarray, np.ndarray]:
        """The ``k`` documents with the highest sums of values over ``terms``, and the sums.

        Equal sums are ranked by document number. Sums below ``floor`` are left out.
        """
        spans = [(self.bounds[t], self.bounds[t + 1]) for t in terms]
        lists = [(self.docs[a:b], self.values[a:b]) for a, b in spans if a < b]
        lower = np.zeros(self.n_docs, np.int64)
        unseen = np.ones((len(lists), self.n_docs), bool)
        read = 0
        while True:
            next_values = np.zeros(len(lists), np.int64)
            for i, (docs, values) in enumerate(lists):
                now = docs[read : read + step]
                lower[now] += values[read : read + step]
                unseen[i, now] = False
                if read + step < len(docs):
                    next_values[i] = values[read + step - 1]
            read, step = read + step, 2 * step
            left = np.flatnonzero(next_values)
            if not len(left):
                break
            if self.n_docs > k:
                floor = max(floor, int(np.partition(lower, -k)[-k]))
            if next_values.sum() >= floor:
                continue  # a document not named yet could still be among the best
            more = next_values[left] @ unseen[left]
            if not ((more > 0) & (lower + more >= floor)).any():
                break
        found = np.flatnonzero(lower >= floor)
        found = found[np.lexsort((found, -lower[found]))][:k]
        return found, lower[found]


def _rank_documents(counted: DataFrame, queries: list[list[int]], weights: list[int], n_docs: int, total: int, k: int) -> DataFrame:
    """The best documents of every task for each query (by its place in ``queries``)."""
    weight = np.array(weights, np.int64)

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        floors = [1] * len(queries)  # the k-th best sum this task has seen
        for batch in batches if queries else ():
            batch = batch.take(pc.sort_indices(batch.column(0), null_placement="at_end"))
            terms, counts = batch.column(2), batch.column(3)
            docs = np.repeat(np.arange(len(batch)), pc.list_value_length(terms).to_numpy(zero_copy_only=False))
            tf = counts.flatten().to_numpy().astype(np.int64)
            terms = terms.flatten().to_numpy()
            length = 50 + 50 * batch.column(1).to_numpy() * n_docs // max(total, 1)
            values = weight[terms] * (1_000_000_000 * tf // (1000 * tf + 20 * length[docs]))
            postings = Postings(terms, docs, values, len(weight), len(batch))
            places, found, scores = [], [], []
            for place, query in enumerate(queries):
                best, sums = postings.best(query, k, floors[place])
                if len(best) == k:
                    floors[place] = int(sums[-1])
                places.append(np.full(len(best), place, np.int32))
                found.append(best)
                scores.append(sums)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(places)), batch.column(0).take(pa.array(np.concatenate(found))),
                 pa.array(np.concatenate(scores))],
                ["place", "id", "score"],
            )

    schema = StructType([
        StructField("place", IntegerType()), counted.schema["id"], StructField("score", LongType()),
    ])
    return counted.mapInArrow(rank, schema)


def _search_block(docs: DataFrame, queries: DataFrame, id: str, text: str, query_id: str, query_text: str, k: int) -> DataFrame:
    rows = queries.collect()
    known: dict[bytes, int] = {}
    asked = []
    for row in rows:
        words = (row[query_text] or "").encode().translate(_TERM_BYTES).split()
        asked.append(sorted({known.setdefault(word, len(known)) for word in words}))
    counted = checkpointed(_count_documents(docs, id, text, known))
    n_docs, total = counted.agg(F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))).first()
    weights = [0] * len(known)
    for term, df in counted.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        weights[term] = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
    names = docs.sparkSession.createDataFrame(
        [(place, row[query_id]) for place, row in enumerate(rows)],
        StructType([StructField("place", IntegerType()), StructField(query_id, queries.schema[query_id].dataType)]),
    )
    order = Window.partitionBy("place").orderBy(F.desc("score"), F.asc_nulls_last("id"))
    ranked = _rank_documents(counted, asked, weights, n_docs, total, k)
    ranked = ranked.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.join(F.broadcast(names), "place").select(query_id, "rank", F.col("id").alias(id), "score")


def search(
    docs: DataFrame,
    queries: DataFrame,
    k: int = 50,
    id: str = "doc_id",
    text: str = "text",
    query_id: str = "item_id",
    query_text: str = "text",
    block_bytes: int = 4 << 20,
) -> DataFrame:
    """The ``k`` best documents for every query: query id, rank, id and score.

    A document scores by how often it holds each of the query's terms, for its
    length, and by how rare the terms are. Equal scores are ranked by id, null
    ids last. Documents without any of the terms, and queries without terms, are not
    in the result. Repeated documents are ranked one by one, repeated
    queries (equal id and text) once. Queries are answered in blocks of about
    ``block_bytes`` of text; each block reads the documents once.
    """
    if id == query_id:
        raise ValueError(f"documents and queries need different id columns, not both {id}")
    queries = queries.select(query_id, query_text).distinct()
    size = queries.agg(F.sum(F.octet_length(query_text))).first()[0] or 0
    blocks = 1 + size // block_bytes
    block = F.pmod(F.xxhash64(query_id, query_text), F.lit(blocks))
    return reduce(DataFrame.union, [
        _search_block(docs, queries.where(block == i), id, text, query_id, query_text, k) for i in range(blocks)
    ])
