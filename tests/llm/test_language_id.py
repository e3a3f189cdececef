"""Language identification: the automaton against substring search, phrase
counts against a plain parse, and odd rows. The languages are made up."""

import random

import pytest

from orderlake.llm.language_id import LanguageModel, identify_languages, learn_languages, plain, suffix_automaton

SYLLABLES = {"xa": ["ka", "to", "mi", "ren", "us"], "xb": ["schl", "ein", "ow", "br", "ü"], "xc": ["la", "es", "ção", "ui"]}


def prose(rng, lang, n):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(n)).capitalize() + "."


def reads(steps, data):
    state = 0
    for byte in data:
        state = steps[state].get(byte)
        if state is None:
            return False
    return True


def test_automaton_reads_exactly_the_substrings():
    rng = random.Random(1)
    data = bytes(rng.choices(b"ab", k=60))
    steps = suffix_automaton(data)
    for _ in range(2000):
        word = bytes(rng.choices(b"ab", k=rng.randint(1, 9)))
        assert reads(steps, word) == (word in data)


def test_phrases_are_the_longest_known_strings():
    rng = random.Random(2)
    samples = tuple(plain(prose(rng, lang, 60)) for lang in SYLLABLES)
    model = LanguageModel(tuple(SYLLABLES), samples, (0.5, 0.3, 0.2))
    texts = [plain(prose(rng, lang, n)) for lang in SYLLABLES for n in (1, 7, 80)] + [b"", b"zz"]
    for text, counts in zip(texts, model.phrases(texts)):
        for sample, count in zip(samples, counts):
            needed, start = int(bool(text)), 0
            for end in range(1, len(text) + 1):
                if text[start:end] not in sample:
                    # A byte that no sample has ends a phrase but starts none.
                    needed, start = needed + 1, end - 1 if text[end - 1 : end] in sample else end
            assert count == needed


def test_held_out_texts_get_their_language(spark):
    rng = random.Random(3)
    rows = [(i, prose(rng, lang, rng.randint(3, 60)), lang) for i, lang in enumerate(list(SYLLABLES) * 100)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = learn_languages(docs.where("doc_id < 150"), samples=20)
    judged = identify_languages(docs.where("doc_id >= 150"), model).collect()
    assert len(judged) == 150
    assert sum(r.lang == r.language.lang for r in judged) >= 148
    assert all(0 <= r.language.score <= 1 for r in judged)


def test_odd_rows(spark):
    rng = random.Random(4)
    long_text = prose(rng, "xb", 300_000)
    rows = [(1, "mitoka renus", "xa"), (1, "mitoka renus", "xa"), (None, "Einow brschl", "xb"), (2, None, "xa"),
            (3, "", "xb"), (4, "12 34 ?!", "xa"), (5, "Ωμέγα", None), (6, long_text, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").withColumn("language", docs_column())
    got = identify_languages(docs, learn_languages(docs))
    assert got.columns == docs.columns
    found = {(r.doc_id, r.language.lang) for r in got.collect()}
    assert got.count() == len(rows)
    assert {(1, "xa"), (None, "xb"), (2, "und"), (3, "und"), (4, "und"), (6, "xb")} <= found
    nothing = learn_languages(docs.where("lang is null"))
    assert {r.language.lang for r in identify_languages(docs, nothing).collect()} == {"und"}
    assert identify_languages(docs.limit(0), learn_languages(docs)).count() == 0


def docs_column():
    from pyspark.sql import functions as F

    return F.lit("replaced")
