"""The corpus operators on small tables against brute-force versions.

All texts, ids and personal data are made up for the tests.
"""

import hashlib
import random
import re
import textwrap
import time
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from orderlake.llm import decontaminate, passages
from orderlake.llm.decontaminate import contamination, drop_contaminated
from orderlake.llm.html_text import page_text
from orderlake.llm.licences import find_licences
from orderlake.llm.licence_texts import LICENCES, MIT
from orderlake.llm.mixing import BLOCK, mix_sources, mixed_blocks, mixed_documents, schedule, targets
from orderlake.llm.pseudonyms import pseudonymise
from orderlake.llm.quality_cascade import apply_rules, keep_good
from orderlake.llm.quality_classifier import train_and_score
from orderlake.llm.shards import assign_shards, shard_documents
from orderlake.llm.simhash import drop_near_duplicates, near_duplicates
from orderlake.llm.suffix_array import suffix_array, words_at

SCHEMA = "doc_id long, text string, source string, size string, kept string, shard string"


def words(rng, n):
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Odd texts, long ones, exact and near copies, and shared passages."""
    rng = random.Random(5)
    base = [words(rng, rng.randint(30, 200)) for _ in range(40)]
    shared = words(rng, 40)
    odd = [None, "", "   \n ", "a", "é" * 300, "word " * 3000, "A\u0085B c d", "x" * 99, "x" * 100, "x" * 101]
    near = [t.replace("a", "b", 1) for t in base[:10]]
    mixed = [f"{t[:60]} {shared} {t[60:]}" for t in base[10:20]]
    return dict(enumerate([*base, *odd, *near, *mixed, *base[:5], base[0], base[0]]))


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts with sources, a null source, and columns named like results."""
    rows = [(i, t, None if i % 7 == 0 else f"s{i % 3}", "x", "x", "x") for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


@pytest.fixture(scope="module")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


def test_quality_rules_keep_plain_text_and_drop_the_rest(spark, docs, no_docs, texts):
    measured = {r.doc_id: r.m for r in apply_rules(docs, measures=("n_words", "n_repeat_words"), out="m").collect()}
    for i, text in texts.items():
        found = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = Counter(tuple(found[k : k + 8]) for k in range(len(found) - 7))
        inside = {k + j for k in range(len(found) - 7) if runs[tuple(found[k : k + 8])] > 1 for j in range(8)}
        assert (measured[i].n_words, measured[i].n_repeat_words) == (len(found), len(inside))
    kept = keep_good(docs)
    assert kept.columns == docs.columns
    ids = {r.doc_id for r in kept.collect()}
    assert set(range(40)) <= ids and not ids & set(range(40, 50))
    assert keep_good(no_docs).count() == 0


def test_near_duplicates_match_all_pairs(docs, no_docs, texts):
    prints = {}
    for i, text in texts.items():
        found = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        runs = [b" ".join(found[k : k + 3]) for k in range(max(1, len(found) - 2))] if found else []
        hashes = [xxh64_intdigest(run, 42) for run in runs]
        prints[i] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    group = {i: i for i in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 3:
                    group[a] = min(group[a], group[b])
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in near_duplicates(docs).collect()}
    assert got == {i: (f"{prints[i]:016x}", group[i]) for i in prints}
    assert {r.doc_id for r in drop_near_duplicates(docs).collect()} == set(group.values())
    assert near_duplicates(no_docs).count() == 0


def test_near_duplicates_keep_one_row_of_null_and_repeated_ids(spark):
    one, two, three = (words(random.Random(i), 50) for i in range(3))
    rows = [(1, one), (1, one), (None, two), (None, two), (None, three), (7, three), (1, "other words here")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    groups = {(r.doc_id, r.component_id) for r in near_duplicates(docs).collect()}
    assert groups == {(1, 1), (None, None), (None, 7), (7, 7)}
    kept = [(r.doc_id, r.text) for r in drop_near_duplicates(docs).collect()]
    assert sorted(kept, key=str) == sorted([(1, one), (None, two), (7, three), (1, "other words here")], key=str)


@pytest.mark.parametrize("letters", [1, 2, 5])
def test_suffix_array_equals_sorted_suffixes(letters):
    data = np.random.default_rng(letters).integers(0, letters, 700).astype(np.uint8)
    text = data.tobytes()
    got = suffix_array(data, len(data), words_at(data, len(data) + 16))
    assert got.tolist() == sorted(range(len(data)), key=lambda i: text[i:])


@pytest.mark.parametrize("chunk", [50_000, 2])
def test_repeated_passages_match_a_set_of_windows(docs, no_docs, texts, monkeypatch, chunk):
    monkeypatch.setattr(passages, "CHUNK", chunk)
    seen, expected = set(), {}
    for i, text in texts.items():
        data = (text or "").encode()
        covered = bytearray(len(data))
        for start in range(len(data) - 99):
            window = data[start : start + 100]
            if window in seen:
                covered[start : start + 100] = b"\1" * 100
            seen.add(window)
        expected[i] = bytes(b for b, c in zip(data, covered) if not c)
    got = {r.doc_id: bytes(r.kept) for r in passages.remove_repeated_passages(docs).collect()}
    assert got == expected
    assert passages.remove_repeated_passages(no_docs).count() == 0


def test_repeated_passages_accept_null_and_repeated_ids(spark, texts):
    first, second, third = texts[0][:150], texts[1][:150], texts[2][:150]
    rows = [(None, first), (3, f"{second} {first}"), (1, second), (1, second), (None, first), (None, third), (2, None)]
    result = passages.remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string").repartition(3))
    kept = Counter((r.doc_id, bytes(r.kept).decode()) for r in result.collect())
    assert kept == Counter({(1, second): 1, (1, ""): 1, (2, ""): 1, (3, f" {first}"): 1, (None, ""): 2, (None, third): 1})


def test_contamination_counts_words_of_benchmark_windows(spark, docs, no_docs, texts):
    passage = " ".join(texts[3].split()[5:25])
    items = spark.createDataFrame(
        [(1, passage.upper()), (1, passage.upper()), (2, "never, seen! words"), (3, None), (None, "")],
        "item_id long, text string",
    )
    got = {r.doc_id: r for r in contamination(docs, items).collect()}
    assert got[3].n_hit == 20 and got[3].items == ["1"] and got[3].contaminated == (400 >= got[3].n_words)
    span = got[3].spans[0]
    assert texts[3][span.start : span.end] == passage
    runs = [" ".join(passage.split()[k : k + 13]) for k in range(8)]
    copies = {i for i, t in texts.items() if t and any(f" {run} " in f" {t} " for run in runs)}
    assert {i for i, r in got.items() if r.n_hit} == copies
    left = drop_contaminated(docs, items)
    assert left.columns == docs.columns and left.count() == len(texts) - sum(r.contaminated for r in got.values())
    assert contamination(no_docs, items).count() == 0 and contamination(docs, items.limit(0)).count() == len(texts)


def test_contamination_is_the_same_in_slices(spark, docs, texts, monkeypatch):
    clash = "id long, _text string, text string, _found string, spans string"
    passage = texts[3].split()
    items = spark.createDataFrame(
        [(1, " ".join(passage[5:25])), (1, " ".join(passage[9:12])), (None, " ".join(passage[20:40])), (2, texts[7]), (3, texts[8][50:300])],
        "item_id long, text string",
    )
    rows = [(1, "x", texts[0], "x", "x"), (1, "x", texts[3], "x", "x"), (None, "x", texts[3], "x", "x"), (None, "x", texts[1], "x", "x")]
    odd = spark.createDataFrame(rows + rows, clash)

    def results():
        found = contamination(docs, items).drop("spans").collect() + contamination(odd, items, id="id").drop("spans").collect()
        return sorted(map(str, found + drop_contaminated(docs, items).collect() + drop_contaminated(odd, items).collect()))

    whole = results()
    assert {r.n_hit for r in contamination(odd, items, id="id").where("n_hit > 0").collect()} == {min(len(passage), 40) - 5}
    assert drop_contaminated(odd, items).columns == odd.columns and drop_contaminated(odd, items).count() == 4
    monkeypatch.setattr(decontaminate, "MAX_AUTOMATON_BYTES", 300)
    assert results() == whole


@pytest.mark.parametrize(
    "sizes, weights, expected",
    [
        ([100, 100], [5, 1], [1000 / 6, 200 / 6]),
        ([10, 190], [5, 1], [30, 170]),
        ([1, 10, 189], [8, 4, 1], [3, 30, 167]),
        ([10, 90], [1, 0], [30, 0]),
    ],
)
def test_targets_reshare_what_small_sources_cannot_give(spark, sizes, weights, expected):
    rows = [(False, f"s{i}", size) for i, size in enumerate(sizes)]
    sources = spark.createDataFrame(rows, "_unnamed boolean, _name string, _source_size long")
    assert [r._target for r in targets(sources, weights, 3).orderBy("_n").collect()] == pytest.approx(expected)


def test_mix_numbers_more_sources_than_fit_a_list_in_order(spark):
    docs = spark.range(120_000).selectExpr("id AS doc_id", "'a b' AS text", "nullif(lpad(id, 6, '0'), '000000') AS source")
    rows = mix_sources(docs, (1, 2, 0)).collect()
    # The null source comes last, so source i has the number i - 1.
    assert all(r.target == pytest.approx((2, 4, 0)[(r.doc_id - 1) % 3]) for r in rows)
    assert len(rows) == 120_000 and sum(r.taken for r in rows) == pytest.approx(240_000, rel=0.001)


def test_mix_comes_near_its_targets(docs, no_docs, texts):
    rows = mix_sources(docs, (5, 2, 1)).collect()
    assert len(rows) == len(texts) and all(r["taken"] <= 3 * r["size"] for r in rows)
    taken, target = Counter(), {}
    for r in rows:
        taken[r.source_size] += r["taken"]
        target[r.source_size] = r.target
    assert all(abs(taken[s] - target[s]) <= 0.01 * target[s] + 5 for s in target)
    assert sorted(map(str, rows)) == sorted(map(str, mix_sources(docs, (5, 2, 1)).collect()))
    assert mixed_documents(docs, (5, 2, 1)).columns == docs.columns
    assert mix_sources(no_docs, (1,)).count() == 0


def test_every_stretch_of_the_schedule_has_the_sources_by_weight(spark):
    owed = {0: 500, 1: 200, 2: 0, 3: 1, 4: 299}
    rows = schedule(spark.createDataFrame(list(owed.items()), "_n long, _slots long")).orderBy("_slot").collect()
    seen = Counter()
    for i, row in enumerate(rows):
        assert row._rank == seen[row._n]
        seen[row._n] += 1
        assert all(abs(seen[n] - (i + 1) * slots / 1000) < 5 for n, slots in owed.items())
    assert seen == Counter(owed) and len({r._slot for r in rows}) == 1000


def test_blocks_of_the_mix_hold_what_the_report_says(spark):
    rng = random.Random(3)
    rows = [(i, "w " * rng.choice([0, 3, 900, 2 * BLOCK + 5]), f"s{min(i % 9, 3)}") for i in range(120)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    report = {r.doc_id: r for r in mix_sources(docs, (5, 2, 1)).collect()}
    source, used, slots = {i: s for i, _, s in rows}, Counter(), {}
    for slot, i, first, n in mixed_blocks(docs, (5, 2, 1)).collect():
        used.update((i, word) for word in range(first, first + n))
        slots.setdefault(slot, []).append((source[i], n))
    assert all(len({s for s, _ in pieces}) == 1 and sum(n for _, n in pieces) <= BLOCK for pieces in slots.values())
    taken = Counter()
    for (i, word), times in used.items():
        assert word < report[i]["size"] and times <= 3
        taken[i] += times
    assert all(r.taken == taken[i] for i, r in report.items())
    # The words of a source are read equally often, but for one part of a round.
    for name in set(source.values()):
        times = {used[i, word] for i, s in source.items() if s == name for word in range(report[i]["size"])}
        assert max(times) - min(times) <= 1
    copies = Counter(r.doc_id for r in mixed_documents(docs, (5, 2, 1)).collect())
    assert all(r.copies == copies[i] for i, r in report.items())


def test_mix_takes_small_sources_beside_a_large_one(spark):
    rows = [(0, "w " * 900_000, "large")] + [(i, "w " * (i % 3 + 1), f"small{i:03}") for i in range(1, 301)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    assert all(r.taken == r.copies * r["size"] == 3 * r["size"] for r in mix_sources(docs, (1,)).where("doc_id > 0").collect())
    assert mixed_documents(docs, (1,)).where("doc_id > 0").count() == 900


def test_mix_takes_the_right_share_of_sources_with_one_document(spark):
    docs = spark.range(3000).selectExpr("id AS doc_id", "repeat('w ', 7) AS text", "string(id) AS source")
    rows = mix_sources(docs, (1, 3)).collect()
    for target in {r.target for r in rows}:
        mine = [r for r in rows if r.target == target]
        assert sum(r.taken for r in mine) == pytest.approx(target * len(mine), rel=0.01)
        assert sum(r.copies * r["size"] for r in mine) == pytest.approx(target * len(mine), rel=0.01)


def test_mix_counts_every_row_of_null_and_repeated_ids(spark):
    rows = [(None, "a b c", "s"), (None, "d e f", "s"), (1, "g h", "s"), (1, "g h", "s")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    assert sorted(r.taken for r in mix_sources(docs, (1,)).collect()) == [2, 2, 3, 3]
    assert sorted(map(str, mixed_documents(docs, (1,)).collect())) == sorted(map(str, docs.collect()))


def test_copies_are_spread_over_their_shard(spark):
    rng = random.Random(7)
    rows = [(i, text) for i, text in enumerate(words(rng, 30) for _ in range(400)) for _ in range(3)]
    docs = spark.createDataFrame(rows, "doc_id long, slot string").withColumnRenamed("slot", "text")
    placed = shard_documents(docs, 4).orderBy("shard", "slot").collect()
    assert Counter((r.doc_id, r.text) for r in placed) == Counter(rows)
    assert sum(a.doc_id == b.doc_id for a, b in zip(placed, placed[1:])) < 40
    sizes = Counter()
    for r in placed:
        sizes[r.shard] += len(r.text) + 16
    assert max(sizes.values()) < 1.02 * min(sizes.values())


def test_shards_are_even_gapless_and_keep_equal_texts_together(docs, no_docs, texts):
    rows = assign_shards(docs, 4).collect()
    assert len(rows) == len(texts)
    for shard in range(4):
        mine = [r for r in rows if r.shard == shard]
        assert sorted(r.slot for r in mine) == list(range(len(mine)))
    homes = {}
    for r in rows:
        homes.setdefault(texts[r.doc_id], set()).add(r.shard)
    assert all(len(h) == 1 for h in homes.values())
    assert assign_shards(no_docs, 4).count() == 0


def test_classifier_learns_held_out_labels(spark, no_docs):
    rng = random.Random(1)
    good = [words(rng, 60) for _ in range(80)]
    bad = [" ".join(w + "$$$" for w in words(rng, 60).split()) for _ in range(80)]
    rows = [(i, t, None, None, None, None) for i, t in enumerate([*good, *bad, None])]
    docs = spark.createDataFrame(rows, SCHEMA)
    labels = spark.createDataFrame([(i, int(i < 80)) for i in range(0, 160, 2)], "doc_id long, quality int")
    scores = {r.doc_id: r.score for r in train_and_score(docs, labels).collect()}
    assert len(scores) == 161 and all(0 <= s <= 1 for s in scores.values())
    assert all((scores[i] >= 0.5) == (i < 80) for i in range(1, 160, 2))
    assert {r.score for r in train_and_score(docs, labels.limit(0)).collect()} == {0.5}
    assert train_and_score(no_docs, labels).count() == 0


def test_pseudonyms_keep_formats_and_link_equal_values(spark, no_docs):
    card, wrong = "4539578763621486", "4539578763621487"
    text = f"a {card}, b {wrong} jo.doe7@mail.example.com 1999-12-31 2001-02-30 123-45-6789 10.0.0.1 +1 (201) 555-0123"
    rows = [(1, text, *[None] * 4), (2, f"{card}", *[None] * 4), (3, None, *[None] * 4), (4, "", *[None] * 4)]
    got = {r.doc_id: r for r in pseudonymise(spark.createDataFrame(rows, SCHEMA), "made-up key").collect()}

    def shape(value):
        return re.sub("[a-z0-9]", "x", value)

    plain = re.sub(r"\d+(\.\d+){3}", "ip", text)
    assert shape(re.sub(r"\d+(\.\d+){3}", "ip", got[1].text)) == shape(plain)
    assert got[1].n_replaced == 6 and wrong in got[1].text and "2001-02-30" in got[1].text
    assert card not in got[1].text and got[2].text in got[1].text
    assert (got[3].text, got[3].n_replaced, got[4].text) == (None, 0, "")
    assert pseudonymise(no_docs, "k").count() == 0


def test_pseudonyms_of_dates_never_meet(spark):
    days = spark.range(36524).selectExpr("id AS doc_id", "date_format(date_add('1900-01-01', int(id)), 'yyyy-MM-dd') AS text")
    assert pseudonymise(days, "made-up key").select("text").distinct().count() == 36524


def test_every_digit_of_a_card_depends_on_the_others(spark):
    def luhn(digits):
        odd, even = digits[-1::-2], digits[-2::-2]
        return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0

    cards = [c for n in range(400) if luhn(c := f"45395787{n:06}71")]  # made up, always 7 as the 15th digit
    docs = spark.createDataFrame([(c,) for c in cards], "text string")
    new = [r.text for r in pseudonymise(docs, "made-up key").collect()]
    assert all(len(c) == 16 and luhn(c) for c in new) and len(set(new)) == len(cards)
    assert all(len({c[i] for c in new}) > 5 for i in range(16))


def test_pseudonyms_can_be_undone(spark):
    """Runs the rounds of the permutation backwards."""
    key = "made-up key"

    def shift(i, other, size, tag):
        return int(hashlib.sha256(f"{tag}|{i}|{other}".encode()).hexdigest()[:15], 16) % size

    new = pseudonymise(spark.createDataFrame([("201-555-0123",)], "text string"), key).first().text
    digits = new.replace("-", "")
    high, low = int(digits[:5]), int(digits[5:])
    for i in range(8, 0, -1):
        if i % 2 == 0:
            high = (high - shift(i, low, 100_000, f"{key}phone|10")) % 100_000
        else:
            low = (low - shift(i, high, 100_000, f"{key}phone|10")) % 100_000
    assert f"{high:05}{low:05}" == "2015550123"


def test_long_texts_take_time_in_proportion(spark):
    """Made-up texts without a pause, in which values could begin anywhere."""
    for part in ("a.b-", "1-2.", "0af", "a@b-", "x1@y.", "(201) "):
        docs = spark.createDataFrame([(part * (1_000_000 // len(part)),)], "text string")
        start = time.time()
        assert len(pseudonymise(docs, "k").first().text) >= 999_990
        assert time.time() - start < 60, part


def test_licences_are_found_in_any_spelling(spark, no_docs):
    changed = "Copyright (c) 2020 A. Person\n\n" + MIT.replace('"', "'").replace("\n", "  \n").upper()
    rows = [(1, changed), (2, "Prose.\n  released under the MIT licence\nMore."), (3, MIT + " But not quite."), (4, None)]
    docs = spark.createDataFrame([(i, t, *[None] * 4) for i, t in rows], SCHEMA)
    got = {r.doc_id: (r.licence, r.notices) for r in find_licences(docs).collect()}
    assert got == {1: ("MIT", []), 2: (None, ["MIT"]), 3: (None, []), 4: (None, [])}
    assert find_licences(no_docs).count() == 0


def test_spellings_are_whole_words(spark):
    known = spark.createDataFrame([("L", "You fulfil this licence.")], "licence string, text string")
    docs = spark.createDataFrame([(1, "You fulfill this license.")], "doc_id long, text string")
    assert find_licences(docs, known).first().licence == "L"


def wrapped(text, width):
    return "\n\n".join(textwrap.fill(part, width) for part in re.split(r"\n\s*\n", text.strip()))


def test_licences_are_found_at_every_line_width(spark):
    whole = {name: text for name, text in LICENCES if len(text) > 500}
    whole["BSD-3-Clause"] = whole["BSD-3-Clause"].replace("COPYRIGHT HOLDER ", "COPYRIGHT OWNER ")
    rows = [(f"{name} {width}", wrapped(text, width)) for name, text in whole.items() for width in range(40, 121)]
    found = find_licences(spark.createDataFrame(rows, "doc_id string, text string")).collect()
    assert len(found) == len(whole) * 81 and [r.doc_id for r in found if r.licence != r.doc_id.split()[0]] == []


def test_long_licences_are_found(spark):
    folder = Path("/usr/share/common-licenses")
    if not folder.is_dir():
        pytest.skip("no licence texts on this system")
    files = {
        "Apache-2.0": "Apache-2.0", "Artistic": "Artistic-1.0-Perl", "CC0-1.0": "CC0-1.0", "GFDL-1.2": "GFDL-1.2",
        "GFDL-1.3": "GFDL-1.3", "GPL-1": "GPL-1.0", "GPL-2": "GPL-2.0", "GPL-3": "GPL-3.0", "LGPL-2": "LGPL-2.0",
        "LGPL-2.1": "LGPL-2.1", "LGPL-3": "LGPL-3.0", "MPL-1.1": "MPL-1.1", "MPL-2.0": "MPL-2.0",
    }
    rows = [(name, (folder / file).read_text("utf-8", "replace")) for file, name in files.items()]
    rows += [(name, text.split("END OF TERMS AND CONDITIONS")[0]) for name, text in rows]
    terms = rows[len(files)][1]  # without the appendix, whose sample notice would be cut in two
    rows += [("Apache-2.0", wrapped(terms, width)) for width in range(40, 121)]
    found = find_licences(spark.createDataFrame([(f"{n} {i}", t) for i, (n, t) in enumerate(rows)], "doc_id string, text string"))
    assert [r.doc_id for r in found.collect() if r.licence != r.doc_id.split()[0]] == []


@pytest.mark.parametrize(
    "notice",
    ["Copyright 2020 A. Person", "(c) A. Person", "Copyright A. Person\nAll rights reserved.", "  * (C) 2020 A. Person", "© A. Person"],
)
def test_licences_are_found_under_any_copyright_notice(spark, notice):
    docs = spark.createDataFrame([(1, f"MIT License\n\n{notice}\n{MIT}")], "doc_id long, text string")
    assert find_licences(docs).first().licence == "MIT"


@pytest.mark.parametrize(
    "html, text",
    [
        (None, ""),
        ("", ""),
        ("<p>one<p>two <b>bold", "one\n\ntwo bold"),
        ("a<script>x</script><div hidden>no</div><i style='display: none'>no</i> b &amp; c", "a b & c"),
        ("<ul><li>a<li>b<ol><li>c</ol></ul>", "- a\n- b\n  1. c"),
        ("<table><tr><td>long cell<td>1<tr><td>x<td>2</table>", "long cell  1\nx          2"),
        ("<pre>a\n  b</pre>", "a\n  b"),
        ("<div>" * 3000 + "deep", "deep"),
        ("x <![odd]> y <", "x y <"),
        ("<head><title>t</title><meta charset=utf-8><p>one<p>two", "one\n\ntwo"),
        ("<head><title>t</title> text", "text"),
        ("<div>a<noscript><p>no</noscript> b</div>", "a b"),
        ("<div>" * 150 + "<script>no</script><div hidden><div>no</div>no</div><details>no<summary>s</summary></details>", "s"),
        ("a<!-- b --> c<!--> d<textarea>&lt;b></textarea><p title=\"x>y\">e", "a c d<b>\n\ne"),
        ("<table><tr><td>" + "w" * 70 + "<td>1<tr><td>x<td>2</table>", "w" * 70 + "\n" + " " * 62 + "1\nx" + " " * 61 + "2"),
        ("<p>a<object><p>no</object> b", "a b"),
    ],
)
def test_page_text(html, text):
    assert page_text(html) == text


@pytest.mark.parametrize("part", ["<a ", "<!--", "<div>", "<b></i>", '<a b="', "<", "<p><b>", "<ul><li>x", "<table><tr><td>x"])
def test_a_megabyte_of_odd_tags_is_read_in_a_few_seconds(part):
    start = time.process_time()
    page_text(part * (1_000_000 // len(part)))
    assert time.process_time() - start < 8
