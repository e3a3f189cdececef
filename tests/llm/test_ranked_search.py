"""Ranked search against scoring every document. All texts are made up."""

import math
import random
import re
from collections import Counter

import pytest

from orderlake.llm.ranked_search import search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def ranking(docs, query, k):
    counts = [(i, Counter(terms(text))) for i, text in docs]
    n_docs, total = sum(bool(c) for _, c in counts), sum(c.total() for _, c in counts)
    scored = []
    for i, found in counts:
        length, score = 50 + 50 * found.total() * n_docs // max(total, 1), 0
        for term in set(terms(query)):
            df = sum(term in c for _, c in counts)
            weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
            score += weight * (10**9 * found[term] // (1000 * found[term] + 20 * length))
        if score:
            scored.append((-score, math.inf if i is None else i))
    return [(rank, None if i == math.inf else i, -score) for rank, (score, i) in enumerate(sorted(scored)[:k], 1)]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(9)
    vocabulary = [f"{a}{b}" for a in "abcdéf" for b in "xyz1"]
    weights = [1 / (i + 1) for i in range(len(vocabulary))]
    texts = [" ".join(rng.choices(vocabulary, weights, k=rng.randint(1, 80))) for _ in range(600)]
    odd = [None, "", " .,; ", "AX-ay'BX", "ax " * 200_000, "unseen words only"]
    return list(enumerate(texts + odd + texts[:40])) + [(None, texts[0]), (3, texts[3]), (3, texts[3])]


QUERIES = [(0, "ax"), (1, "ax AY bz, cx c1 éx"), (2, "fz f1 éz"), (3, "nowhere"), (4, None), (5, ""), (None, "dx ay"), (2, "fz f1 éz")]


@pytest.mark.parametrize("block_bytes", [1 << 20, 20])
def test_equals_scoring_every_document(spark, rows, block_bytes):
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    queries = spark.createDataFrame(QUERIES, "item_id long, text string")
    got = search(docs, queries, k=25, block_bytes=block_bytes).collect()
    expected = {(item, *row) for item, query in QUERIES for row in ranking(rows, query, 25)}
    assert len(got) == len(expected)
    assert {tuple(r) for r in got} == expected


def test_empty_tables(spark, rows):
    docs = spark.createDataFrame(rows[:5], "doc_id long, text string")
    queries = spark.createDataFrame(QUERIES, "item_id long, text string")
    assert search(docs.limit(0), queries).count() == 0
    assert search(docs, queries.limit(0)).count() == 0
