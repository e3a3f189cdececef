"""City names that look like spellings of one another."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_DISTANCE = 2


def city_spellings(customers: DataFrame) -> DataFrame:
    """Pairs of cities of one state whose names differ by one or two characters.

    ``customers`` has the columns of ``normalize_customers``. Of a name cut into
    three parts, two edits leave one part whole, and it moves by two places at most.
    So only names that share such a part are compared, and no pair is missed.
    """
    cities = (
        customers.where(F.col("city").isNotNull() & F.col("state").isNotNull())
        .groupBy("state", "city")
        .agg(F.count_distinct("customer_id").alias("accounts"))
    )
    parts = MAX_DISTANCE + 1
    length = F.length("city")

    def part(i, size):
        """Start (from 0) and length of the ``i``-th part of a name of ``size`` characters."""
        start = F.floor(size * i / parts).cast("int")
        return start, F.floor(size * (i + 1) / parts).cast("int") - start

    whole = F.transform(
        F.sequence(F.lit(0), F.lit(MAX_DISTANCE)),
        lambda i: F.struct(
            length.alias("size"), i.alias("nth"), F.substring("city", part(i, length)[0] + 1, part(i, length)[1]).alias("part")
        ),
    )
    shorter = cities.select("state", F.col("city").alias("short"), F.inline(whole))
    # The same parts of names up to two characters shorter, wherever edits can have moved them.
    places = F.flatten(F.transform(
        F.sequence(F.greatest(length - MAX_DISTANCE, F.lit(0)), length),
        lambda size: F.flatten(F.transform(
            F.sequence(F.lit(0), F.lit(MAX_DISTANCE)),
            lambda i: F.transform(
                F.sequence(F.greatest(part(i, size)[0] - MAX_DISTANCE, F.lit(0)), part(i, size)[0] + MAX_DISTANCE),
                lambda start: F.struct(
                    size.alias("size"), i.alias("nth"), F.substring("city", start + 1, part(i, size)[1]).alias("part")
                ),
            ),
        )),
    ))
    longer = cities.select("state", F.col("city").alias("long"), F.inline(F.array_distinct(places)))
    distance = F.levenshtein("short", "long", MAX_DISTANCE)
    pairs = (
        shorter.join(longer, ["state", "size", "nth", "part"])
        .where(F.col("short") != F.col("long"))
        .select("state", F.least("short", "long").alias("city_a"), F.greatest("short", "long").alias("city_b"),
                distance.alias("distance"))
        .where(F.col("distance") > 0)
        .distinct()
    )
    for side in "ab":
        names = cities.select("state", F.col("city").alias(f"city_{side}"), F.col("accounts").alias(f"accounts_{side}"))
        pairs = pairs.join(names, ["state", f"city_{side}"])
    return pairs.select("state", "city_a", "city_b", "distance", "accounts_a", "accounts_b")
