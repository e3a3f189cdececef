"""Every column of the reports over documents against plain Python. All texts are made up."""

import hashlib
import random
import re
import zlib
from collections import Counter, defaultdict

import pytest

from orderlake.llm import jobs

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LETTERS = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = {upper: upper + 32 for upper in range(65, 91)}


def prose(rng, n):
    return " ".join("".join(rng.choices("abcdefghijé", k=rng.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(9)
    plain = [prose(rng, rng.randint(15, 250)) for _ in range(40)]
    passage = " ".join(plain[0].split()[:14])
    long = "\n".join(prose(rng, 30) for _ in range(7_000))  # over 1 MB
    odd = [None, "", " \t\n", "#a* <b>\n#a* <b>\n \n#a* <b>", f"{passage.upper()}!", "one two three four five six seven eight " * 9,
           f"{plain[1]}\n{passage}\n{plain[1]}", plain[2], plain[2], "x\u0085y\u00a0z", long, f"{long[500_000:500_400]} {plain[3]}"]
    return dict(enumerate([*plain, *odd]))


@pytest.fixture(scope="module")
def items(texts):
    first = texts[0].split()
    return {"b": " ".join(first[:14]), "a": " ".join(first[3:16]), "short": " ".join(texts[5].split()[4:7]), "none": None, "empty": "", "absent": "q w z"}


@pytest.fixture(scope="module")
def folder(spark, texts, items, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    rows = [(i, text, None if i % 7 == 0 else f"s{i % 3}", "en") for i, text in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, source string, lang string").repartition(4).write.parquet(f"{path}/documents.parquet")
    spark.createDataFrame(list(items.items()), "item_id string, text string").write.parquet(f"{path}/benchmark.parquet")
    labels = [(i, int(i % 2 == 0), 0) for i in texts if i % 3]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{path}/labels.parquet")
    return path


def rows_by_id(df):
    return {r.doc_id: tuple(r)[1:] for r in df.collect()}


def test_contamination(spark, folder, texts, items):
    windows = defaultdict(set)
    for item, text in items.items():
        words = LETTERS.findall((text or "").translate(LOWER))
        size = min(13, len(words))
        for i in range(len(words) - size + 1 if size else 0):
            windows[tuple(words[i : i + size])].add(item)
    expected = {}
    for i, text in texts.items():
        words, hit, found = LETTERS.findall((text or "").translate(LOWER)), set(), set()
        for size in {len(w) for w in windows}:
            for at in range(len(words) - size + 1):
                if owners := windows.get(tuple(words[at : at + size])):
                    hit.update(range(at, at + size))
                    found |= owners
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        expected[i] = (len(words), len(hit), len(found), digest, bool(hit) and 20 * len(hit) >= len(words))
    assert rows_by_id(jobs.document_contamination(spark, folder)) == expected
    assert any(row[-1] for row in expected.values())


def test_quality_measures(spark, folder, texts):
    expected = {}
    for i, text in texts.items():
        words = WORD.findall(text or "")
        runs = [tuple(words[at : at + 8]) for at in range(len(words) - 7)]
        counts, repeated = Counter(runs), set()
        for at, run in enumerate(runs):
            if counts[run] > 1:
                repeated.update(range(at, at + 8))
        lines = Counter(line for line in (text or "").split("\n") if WORD.search(line))
        failed = len(words) < 20 or 100 * len(repeated) > 30 * len(words)
        expected[i] = (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            sum(lines.values()) - len(lines), len(repeated), failed,
        )
    got = rows_by_id(jobs.document_quality_rules(spark, folder))
    assert {i: row[:-1] for i, row in got.items()} == expected
    assert not any(row[-2] and row[-1] for row in got.values())


def test_repeated_passages(spark, folder, texts):
    seen, expected = set(), {}
    for i, text in texts.items():
        data = (text or "").encode()
        covered = bytearray(len(data))
        for at in range(len(data) - 99):
            key = hash(data[at : at + 100])
            if key in seen:
                covered[at : at + 100] = b"\1" * 100
            seen.add(key)
        left = bytes(b for b, c in zip(data, covered) if not c)
        runs = len(re.findall(rb"\x01+", covered))
        expected[i] = (len(data), len(data) - len(left), runs, hashlib.sha256(left).hexdigest())
    assert rows_by_id(jobs.document_repeated_passages(spark, folder)) == expected


def test_shards(spark, folder, texts):
    got = rows_by_id(jobs.document_shards(spark, folder))
    slots = defaultdict(list)
    for i, text in texts.items():
        size, crc, law, shard, slot, grown = got.pop(i)
        data = None if text is None else text.encode()
        assert (size, crc, law, grown) == (len(data or b"") + 16, data if data is None else zlib.crc32(data), "bytes", None)
        assert 0 <= shard < 40
        slots[shard].append(slot)
    assert not got
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_source_mix_and_scores_cover_every_document(spark, folder, texts):
    sizes = {i: len(WORD.findall(text or "")) for i, text in texts.items()}
    sources = Counter()
    for i, size in sizes.items():
        sources[None if i % 7 == 0 else i % 3] += size
    mixed, taken, targets = rows_by_id(jobs.document_mix(spark, folder)), Counter(), {}
    assert mixed.keys() == texts.keys()
    for i, (size, source_size, target, words) in mixed.items():
        source = None if i % 7 == 0 else i % 3
        assert (size, source_size) == (sizes[i], sources[source]) and 0 <= words <= 3 * size
        taken[source] += words
        targets[source] = target
    assert all(abs(taken[s] - target) <= 1 for s, target in targets.items())

    scored = rows_by_id(jobs.document_quality_scores(spark, folder))
    assert scored.keys() == texts.keys()
    for i, (held_out, score, predicted) in scored.items():
        assert held_out == (zlib.crc32(str(i).encode()) % 3 == 1)
        assert 0 <= score <= 1 and predicted == int(score >= 0.5)
