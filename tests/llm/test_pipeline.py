"""The corpus pipeline from end to end on small tables. All texts are made up."""

import os
import random
from collections import Counter, defaultdict

import corpus_pipeline

SCHEMA = "doc_id long, text string, source string, _size string, _target string, _quality string, _row string, shard string"


def prose(rng, n):
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(n))


def written(spark, folder, rows, items):
    docs = spark.createDataFrame([(*row, *["x"] * 5) for row in rows], SCHEMA)
    docs.write.parquet(os.path.join(folder, "documents.parquet"))
    spark.createDataFrame(items, "item_id long, text string").write.parquet(os.path.join(folder, "benchmark.parquet"))
    return folder


def test_clean_documents_reach_the_shards_with_their_texts(spark, tmp):
    rng = random.Random(3)
    texts = [prose(rng, rng.randint(60, 200)) for _ in range(120)]
    asked = " ".join(texts[5].split()[10:40])
    rows = [(i, t, f"s{i % 3}" if i % 10 else None) for i, t in enumerate(texts)]
    rows += [(7, texts[7], "s1"), (None, prose(rng, 90), "s1"), (None, prose(rng, 90), None), (500, None, "s0"), (501, "", "s0"),
             (502, texts[9], "s0"), (503, "word " * 5000, "s2")]
    result = corpus_pipeline.run(spark, written(spark, tmp, rows, [(1, asked), (2, None)]))
    assert result.columns == [c for c in SCHEMA.replace(",", "").split()[::2] if c != "shard"] + ["shard", "slot"]
    kept = result.collect()
    known = {text for _, text, _ in rows}
    assert all(r.text in known and r._size == r._target == r._quality == r._row == "x" for r in kept)
    ids = {r.doc_id for r in kept}
    assert not ids & {5, 500, 501, 502, 503} and None in ids
    # The mix repeats documents of some sources and leaves some of others out.
    assert len(ids) > 60 and max(Counter(r.text for r in kept).values()) <= 3
    slots = defaultdict(list)
    for r in kept:
        slots[r.shard].append(r.slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_no_documents(spark, tmp):
    assert corpus_pipeline.run(spark, written(spark, tmp, [], [])).count() == 0
