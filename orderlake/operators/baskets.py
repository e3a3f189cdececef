"""What people buy together in one order, and one after another.

Pairs of products are counted over whole orders: the products of a large order
are cut into blocks, and every two blocks are paired by whichever task is free.
Paths of categories grow by one purchase at a time, from those that enough
people follow.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.functions.duckdb_sql import DOCUMENT_CTES
from orderlake.operators.kpis import _check_limit
from orderlake.session import checkpoint_root, empty_frame

# Products per block: two blocks give at most 16,384 pairs.
BLOCK = 128

# Products with more partners than this are long lists; of a person's long lists, so
# many are searched from the top only.
LONG_LIST = 100
CUT_LISTS = 4


def _baskets(docs: DataFrame) -> DataFrame:
    """The distinct products of every document that has any, in order."""
    known = F.filter("items.product_id", lambda p: p.isNotNull())
    return docs.select(F.array_sort(F.array_distinct(known)).alias("products")).where(F.size("products") > 0)


def _pair_counts(baskets: DataFrame, block: int) -> DataFrame:
    """``product_a`` < ``product_b`` and the number of baskets holding both."""
    starts = F.sequence(F.lit(1), F.size("products"), F.lit(block))
    blocks = baskets.where(F.size("products") > 1).select(
        F.transform(starts, lambda start: F.slice("products", start, F.lit(block))).alias("blocks")
    )
    lefts = blocks.select("blocks", F.posexplode("blocks").alias("at", "left"))
    # Each block meets itself and those after it. The shuffle spreads a large
    # order's blocks over the tasks before they turn into pairs.
    both = lefts.select(
        "left", F.explode(F.slice("blocks", F.col("at") + 1, F.size("blocks"))).alias("right")
    ).repartition(F.xxhash64("left", "right"))

    def pairs_of(a: Column) -> Column:
        later = F.filter("right", lambda b: b > a)
        return F.transform(later, lambda b: F.struct(a.alias("product_a"), b.alias("product_b")))

    pairs = both.select(F.inline(F.flatten(F.transform("left", pairs_of))))
    return pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_together"))


def products_bought_together(docs: DataFrame, block: int = BLOCK) -> DataFrame:
    """Every pair of products that share an order, with how often they do.

    ``lift`` compares that with what chance would give: above 1, people buy the
    two together more often than their popularity explains. No pair is left
    out, however rare; a repeated order line counts once.
    """
    baskets = _baskets(docs)
    orders = baskets.select(F.explode("products").alias("product")).groupBy("product").agg(F.count(F.lit(1)).alias("n"))
    total = baskets.agg(F.count(F.lit(1)).cast("double")).scalar()
    by_a, by_b = (
        orders.select(F.col("product").alias(f"product_{x}"), F.col("n").alias(f"orders_{x}")) for x in "ab"
    )
    chance = F.col("orders_a").cast("double") * F.col("orders_b")
    return (
        _pair_counts(baskets, block)
        .join(by_a, "product_a")
        .join(by_b, "product_b")
        .select(
            "product_a", "product_b", "orders_together", "orders_a", "orders_b",
            (F.col("orders_together") * total / chance).alias("lift"),
        )
    )


def _partners(docs: DataFrame, products: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Numbers for the products that share an order with another, and each one's partners.

    The numbers (``product_id``, ``number``) rise with the ids. A partner is a product of
    the catalogue: ``owned``, ``offer``, ``together`` and its number of binary digits.
    """
    pairs = _pair_counts(_baskets(docs), BLOCK).checkpoint()
    ids = pairs.select(F.explode(F.array("product_a", "product_b")).alias("product_id")).distinct()
    numbers = ids.orderBy("product_id").withColumn("number", F.monotonically_increasing_id()).checkpoint()
    numbered = pairs
    for x in "ab":
        numbered = numbered.join(numbers.toDF(f"product_{x}", x), f"product_{x}")
    listed = numbers.join(products.select("product_id"), "product_id", "left_semi").select(F.col("number").alias("offer"))
    partners = numbered.select(
        F.inline(F.array(
            F.struct(F.col("a").alias("owned"), F.col("b").alias("offer"), F.col("orders_together").alias("together")),
            F.struct(F.col("b").alias("owned"), F.col("a").alias("offer"), F.col("orders_together").alias("together")),
        ))
    ).join(listed, "offer", "left_semi")
    return numbers, partners.withColumn("digits", _digits("together")).checkpoint()


def _digits(count: str) -> Column:
    return F.length(F.bin(count))


def _least_counts(members: DataFrame, partners: DataFrame, limit: int) -> DataFrame:
    """``members`` (``class``, ``owned``) with the ``least`` count at which a partner of
    ``owned`` must be looked at, and the most digits of any.

    The best partners of a class's products alone give ``limit`` offers of some score or
    more. An offer that stays below ``least`` with every product of the class stays
    below that score, since the parts by which ``least`` exceeds 1 add up to less.
    """
    lists = partners.groupBy("owned").agg(F.count(F.lit(1)).alias("n"), F.max("digits").alias("most"))
    longest = Window.partitionBy("class").orderBy(F.desc("n"), "owned")
    cut = (F.col("n") > LONG_LIST) & (F.row_number().over(longest) <= CUT_LISTS)
    members = members.join(lists, "owned", "left").withColumn("cut", cut).withColumn(
        "cut_n", F.sum(F.when(F.col("cut"), F.col("n"))).over(Window.partitionBy("class"))
    ).checkpoint()

    by_count = Window.partitionBy("owned").orderBy(F.desc("together"), "offer")
    best = partners.withColumn("at", F.row_number().over(by_count)).where(F.col("at") <= 2 * limit)
    own = members.where("cut_n is not null").select("class", "owned")
    # A product of the class itself is no offer: its null makes the sum null.
    seen = own.join(best, "owned").select("class", "offer", "together", F.lit(False).alias("has")).unionByName(
        own.select("class", F.col("owned").alias("offer"), F.lit(0).cast("long").alias("together"), F.lit(True).alias("has"))
    )
    scores = seen.groupBy("class", "offer").agg(F.sum("together").alias("score"), F.max("has").alias("has")).where("not has")
    by_score = Window.partitionBy("class").orderBy(F.desc("score"))
    reached = scores.withColumn("at", F.row_number().over(by_score)).where(F.col("at") == limit).select("class", "score")
    part = F.expr("(score - 1) * n div cut_n")
    return members.join(reached, "class", "left").select(
        "class", "owned", "most", F.when(F.col("cut"), 1 + F.coalesce(part, F.lit(0))).otherwise(1).alias("least")
    )


def recommend_products(docs: DataFrame, products: DataFrame, limit: int = 10) -> DataFrame:
    """For each person, the ``limit`` products most often bought with theirs.

    A product scores the number of orders it shares with each product the
    person has, added up. Offered are only products of the catalogue
    ``products`` that the person never bought. People without such a product
    get no row.

    People who have the same products form a class and get the same offers. Of a
    bestseller's many partners, a class looks only at those that can still be among
    its best; their scores are whole.
    """
    _check_limit(limit)
    checkpoint_root(docs.sparkSession)
    numbers, partners = _partners(docs, products)
    people = (
        docs.where(F.col("customer.unique_id").isNotNull())
        .select(F.col("customer.unique_id").alias("unique_id"), F.explode("items.product_id").alias("product_id"))
        .join(numbers, "product_id")
        .groupBy("unique_id")
        .agg(F.array_sort(F.collect_set("number")).alias("has"))
        .checkpoint()
    )
    classes = people.select("has").distinct().withColumn("class", F.monotonically_increasing_id()).checkpoint()
    members = _least_counts(classes.select("class", F.explode("has").alias("owned")), partners, limit).checkpoint()

    # Partners are met by their number of digits, so that the rare ones of a
    # bestseller never meet its buyers.
    near = members.withColumn("digits", F.explode(F.sequence(_digits("least"), F.greatest("most", _digits("least")))))
    found = near.join(partners, ["owned", "digits"]).where("together >= least").select(
        "class", "offer", "together", F.lit(False).alias("has")
    ).unionByName(members.select(
        "class", F.col("owned").alias("offer"), F.lit(0).cast("long").alias("together"), F.lit(True).alias("has")
    ))
    offers = found.groupBy("class", "offer").agg(F.sum("together").alias("score"), F.max("has").alias("has")).where("not has")

    # What an offer shares with a product below that one's least count is added here.
    cuts = members.where("least > 1").groupBy("class").agg(F.collect_list(F.struct("owned", "least")).alias("cuts"))
    parts = F.concat(F.array(F.lit(None).cast("struct<owned:bigint,least:bigint>")), F.coalesce("cuts", F.array()))
    rest = partners.select("owned", "offer", "together")
    whole = (
        offers.join(cuts, "class", "left")
        .select("class", "offer", "score", F.explode(parts).alias("cut"))
        .select("class", "offer", F.when(F.col("cut").isNull(), F.col("score")).alias("score"), "cut.owned", "cut.least")
        .join(rest, ["owned", "offer"], "left")
        .groupBy("class", "offer")
        .agg((F.sum("score") + F.coalesce(F.sum(F.when(F.col("together") < F.col("least"), F.col("together"))), F.lit(0))).alias("score"))
    )
    best = Window.partitionBy("class").orderBy(F.desc("score"), "offer")
    ranked = whole.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= limit)
    lists = (
        ranked.join(numbers.withColumnRenamed("number", "offer"), "offer")
        .groupBy("class").agg(F.collect_list(F.struct("rank", "product_id", "score")).alias("offers"))
    )
    return people.join(classes.join(lists, "class"), "has").select("unique_id", F.inline("offers"))


def next_category_paths(docs: DataFrame, per_thousand: float = 1) -> DataFrame:
    """Lists of categories that people buy one after another.

    Someone follows a path if they bought its categories in that order, at later
    and later times; other purchases may lie between. Returned are
    paths followed by two people or more, and by at least ``per_thousand`` of a
    thousand people with two purchase times. ``follow_pct`` is the share of
    those who followed the path up to its last entry and then went on to that.

    A path's followers are kept with the earliest time at which they complete
    it, so one more purchase extends it exactly when it came later.
    """
    checkpoint_root(docs.sparkSession)
    person, time = F.col("customer.unique_id").alias("person"), F.col("order.purchase_timestamp").alias("time")
    known = docs.select(person, time, "items.product_category").where("person is not null and time is not null")
    returning = known.groupBy("person").agg((F.min("time") < F.max("time")).alias("again")).where("again")
    needed = max(2.0, per_thousand * returning.count() / 1000)
    bought = known.select("person", "time", F.explode("product_category").alias("category")).distinct().checkpoint()

    def follower_counts(followers: DataFrame) -> DataFrame:
        return followers.groupBy("path").agg(F.count(F.lit(1)).alias("people")).where(F.col("people") >= needed)

    followers = bought.groupBy("person", F.array("category").alias("path")).agg(F.min("time").alias("done"))
    counts = follower_counts(followers).checkpoint()
    followers = followers.join(returning.select("person"), "person", "left_semi")
    found = []
    while not counts.isEmpty():
        later = followers.join(counts.select("path"), "path", "left_semi").join(bought, "person").where("time > done")
        longer = F.concat("path", F.array("category")).alias("path")
        followers = later.groupBy("person", longer).agg(F.min("time").alias("done")).checkpoint()
        before = counts.select(F.col("path").alias("start"), F.col("people").alias("started"))
        counts = follower_counts(followers).checkpoint()
        start = F.slice("path", F.lit(1), F.size("path") - 1)
        found.append(counts.join(before, start == F.col("start")).select(
            "path", "people", (100.0 * F.col("people") / F.col("started")).alias("follow_pct")
        ))
    if not found:
        return empty_frame(docs.sparkSession, "path array<string>, people bigint, follow_pct double")
    return reduce(DataFrame.union, found)


PRODUCTS_BOUGHT_TOGETHER_SQL = DOCUMENT_CTES + """,
basket AS (SELECT DISTINCT order_id, product_id FROM line WHERE product_id IS NOT NULL),
held AS (SELECT product_id, COUNT(*) AS n FROM basket GROUP BY product_id)
SELECT a.product_id AS product_a, b.product_id AS product_b, COUNT(*) AS orders_together,
       ANY_VALUE(ha.n) AS orders_a, ANY_VALUE(hb.n) AS orders_b,
       CAST(COUNT(*) AS DOUBLE) * (SELECT COUNT(DISTINCT order_id) FROM basket)
         / (ANY_VALUE(ha.n) * ANY_VALUE(hb.n)) AS lift
FROM basket a JOIN basket b ON a.order_id = b.order_id AND a.product_id < b.product_id
JOIN held ha ON ha.product_id = a.product_id JOIN held hb ON hb.product_id = b.product_id
GROUP BY a.product_id, b.product_id"""

RECOMMEND_PRODUCTS_SQL = DOCUMENT_CTES + """,
basket AS (SELECT DISTINCT order_id, product_id FROM line WHERE product_id IS NOT NULL),
pair AS (SELECT a.product_id AS owned, b.product_id, COUNT(*) AS n
         FROM basket a JOIN basket b ON a.order_id = b.order_id AND a.product_id <> b.product_id GROUP BY ALL),
has AS (SELECT DISTINCT unique_id, product_id FROM basket JOIN doc USING (order_id) WHERE unique_id IS NOT NULL)
SELECT unique_id, CAST(row_number() OVER (PARTITION BY unique_id ORDER BY score DESC, product_id) AS INTEGER) AS rank,
       product_id, score
FROM (SELECT has.unique_id, pair.product_id, CAST(SUM(pair.n) AS BIGINT) AS score
      FROM has JOIN pair ON has.product_id = pair.owned GROUP BY ALL)
WHERE product_id IN (SELECT product_id FROM sp WHERE product_id IS NOT NULL)
  AND (unique_id, product_id) NOT IN (SELECT (unique_id, product_id) FROM has)
QUALIFY rank <= 10"""
