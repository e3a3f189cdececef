"""Products bought together, offers and category paths against plain Python.
All orders are made up for the tests."""

import datetime as dt
import itertools
import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from orderlake.operators import baskets as baskets_module
from orderlake.operators.baskets import next_category_paths, products_bought_together, recommend_products
from orderlake.schemas import DOCUMENT_SCHEMA


def documents(spark, orders):
    """Documents from (id, person, purchase time, [(product, category)])."""
    rows = [
        (i, ("shipped", time, None, None, None), ("a", person, None, None, None),
         [(n, product, category, 1.0, 0.0) for n, (product, category) in enumerate(lines, 1)], [])
        for i, person, time, lines in orders
    ]
    return spark.createDataFrame(rows, DOCUMENT_SCHEMA).repartition(4)


def day(n):
    return dt.datetime(2022, 1, 1) + dt.timedelta(days=n)


def test_pairs_of_an_order_with_5000_products(spark):
    huge = [(f"p{i:04}", "c") for i in range(5000)]
    docs = documents(spark, [("big", "u", day(0), huge + huge[:50]), ("small", "u", day(1), huge[7:9] + [(None, "c")]),
                             ("one", "u", day(2), huge[7:8]), ("none", "u", day(3), [(None, "c")])])
    pairs = products_bought_together(docs)
    total = pairs.agg(F.count("*"), F.sum("orders_together"), F.count_if(F.col("product_a") < F.col("product_b"))).first()
    assert tuple(total) == (5000 * 4999 // 2, 5000 * 4999 // 2 + 1, 5000 * 4999 // 2)
    row = pairs.where("product_a = 'p0007' and product_b = 'p0008'").first()
    assert tuple(row)[2:] == (2, 3, 2, 2 * 3 / (3 * 2))


def test_pairs_and_offers_equal_brute_force(spark):
    rng = random.Random(4)
    products = [f"p{i}" for i in range(12)]
    orders = [
        (str(i), rng.choice([None, "u1", "u2", "u3", "u4", "u5"]), day(i),
         [(rng.choice([*products, "p0", "p0", None]), "c") for _ in range(rng.randint(0, 6))])
        for i in range(60)
    ]
    baskets = [{p for p, _ in lines if p} for *_, lines in orders]
    together = Counter(pair for b in baskets for pair in itertools.combinations(sorted(b), 2))
    held = Counter(p for b in baskets for p in b)
    docs, n = documents(spark, orders), sum(map(bool, baskets))
    got = {tuple(r) for r in products_bought_together(docs, block=2).collect()}
    assert got == {(a, b, c, held[a], held[b], c * n / (held[a] * held[b])) for (a, b), c in together.items()}

    listed = products[:9]
    has = defaultdict(set)
    for (_, person, *_), basket in zip(orders, baskets):
        has[person] |= basket
    expected = set()
    for person in set(has) - {None}:
        scores = Counter()
        for (a, b), c in together.items():
            for own, other in ((a, b), (b, a)):
                if own in has[person] and other not in has[person] and other in listed:
                    scores[other] += c
        best = sorted(scores.items(), key=lambda s: (-s[1], s[0]))[:3]
        expected |= {(person, rank, product, score) for rank, (product, score) in enumerate(best, 1)}
    catalogue = spark.createDataFrame([(p,) for p in [*listed, None, "p1"]], "product_id string")
    assert {tuple(r) for r in recommend_products(docs, catalogue, limit=3).collect()} == expected


def test_buyers_of_a_bestseller_do_not_meet_its_rare_partners(spark, monkeypatch):
    rng = random.Random(8)
    rare = [f"r{i:03}" for i in range(300)]
    often = [f"o{i}" for i in range(8)]
    baskets = [{"best", p} for p in rare] + [{"best", p, *rng.sample(often, 2)} for p in often * 6]
    baskets += [{"next", p} for p in rare[::2]] + [set(rng.sample([*rare, *often, "best", "next"], 4)) for _ in range(40)]
    orders = [(str(i), f"u{i % 150}" if i % 3 else f"single{i}", day(i), [(p, "c") for p in b]) for i, b in enumerate(baskets)]
    orders.append(("only", "fan", day(0), [("best", "c")]))
    together = Counter(pair for b in baskets for pair in itertools.permutations(b, 2))
    partners, has = defaultdict(dict), defaultdict(set)
    for (own, other), n in together.items():
        partners[own][other] = n
    for _, person, _, lines in orders:
        has[person] |= {p for p, _ in lines}
    expected = set()
    for person, owned in has.items():
        scores = Counter()
        for own in owned:
            scores.update({p: n for p, n in partners[own].items() if p not in owned})
        best = sorted(scores.items(), key=lambda s: (-s[1], s[0]))[:4]
        expected |= {(person, rank, product, score) for rank, (product, score) in enumerate(best, 1)}
    docs = documents(spark, orders)
    catalogue = spark.createDataFrame([(p,) for p in [*rare, *often, "best", "next"]], "product_id string")
    for long_list in (100, 2):
        monkeypatch.setattr(baskets_module, "LONG_LIST", long_list)
        assert {tuple(r) for r in recommend_products(docs, catalogue, limit=4).collect()} == expected

    numbers, listed = baskets_module._partners(docs, catalogue)
    fan = numbers.where("product_id = 'best'").select(F.lit(1).alias("class"), F.col("number").alias("owned"))
    fourth = sorted(partners["best"].values(), reverse=True)[3]
    assert fourth > 1 and baskets_module._least_counts(fan, listed, 4).first()["least"] == fourth


def follows(purchases, path):
    """Whether ``purchases`` ({time: categories}) holds the path at later and later times."""
    left = list(path)
    for time in sorted(purchases):
        if left and left[0] in purchases[time]:
            left.pop(0)
    return not left


def test_paths_equal_brute_force(spark):
    rng = random.Random(6)
    orders = [
        (str(i), rng.choice([None, *"abcdefg"]), None if i % 11 == 0 else day(rng.randint(0, 25)),
         [("p", rng.choice("xyz")) for _ in range(rng.randint(0, 2))])
        for i in range(45)
    ]
    people = defaultdict(lambda: defaultdict(set))
    for _, person, time, lines in orders:
        if person and time:
            people[person][time] |= {c for _, c in lines}
    expected, paths = {}, [(c,) for c in "xyz"]
    counts = {p: sum(follows(b, p) for b in people.values()) for p in paths}
    while paths:
        longer = {(*p, c): sum(follows(b, (*p, c)) for b in people.values()) for p in paths for c in "xyz"}
        counts |= longer
        paths = [p for p, n in longer.items() if n >= 3]
        expected |= {p: (counts[p], 100 * counts[p] / counts[p[:-1]]) for p in paths}
    returning = sum(len(b) > 1 for b in people.values())
    got = next_category_paths(documents(spark, orders), per_thousand=2500 / returning).collect()
    assert len(expected) > 5 and max(map(len, expected)) > 2
    assert {tuple(r.path): (r.people, r.follow_pct) for r in got} == expected and len(got) == len(expected)
    assert next_category_paths(documents(spark, orders).limit(0)).count() == 0
