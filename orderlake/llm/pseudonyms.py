"""Format-preserving pseudonyms for personal data in texts.

Card numbers, phone numbers, social security numbers, IPv4 addresses, ISO dates,
e-mail names and hexadecimal secrets are replaced by others of the same format.
Each format is numbered from 0 and permuted by a keyed Feistel network on that
range, so the same value gets the same pseudonym in every document, and two
values never share one. Values that fail their check (Luhn digit, calendar,
octets, number ranges) aren't personal data of that kind and stay as they are.

Everything is built from Spark's own column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# An e-mail name has at most 64 characters, and is only looked for where one can begin.
EMAIL = r"(?<![A-Za-z0-9._%+-])(?=[._%+-]*+[A-Za-z0-9])[A-Za-z0-9._%+-]{1,64}+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
SECRET = r"[0-9a-fA-F]{30,}"
PHONE = r"(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
SSN = r"\d{3}-\d{2}-\d{4}"
DATE = r"\d{4}-\d{2}-\d{2}"
IPV4 = r"\d{1,3}(?:\.\d{1,3}){3}"
CARD = r"(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})"
# Longer forms first where one can start like another.
PRIVATE = rf"(?<![A-Za-z0-9])(?:{EMAIL}|{SECRET}|{CARD}|{PHONE}|{SSN}|{DATE}|{IPV4})(?![A-Za-z0-9])"
ROUNDS = 8


def permute(high: Column, low: Column, highs: Column, lows: Column, key: Column) -> Column:
    """Keyed permutation of the pairs (``high`` < ``highs``, ``low`` < ``lows``), all
    longs, as a struct ``h``, ``l``. Each round shifts one part by a hash of the
    other, which can be undone, so no two pairs collide."""

    def shift(round_: Column, other: Column, size: Column) -> Column:
        digest = F.sha2(F.concat_ws("|", key, round_, other), 256)
        return F.pmod(F.conv(F.substring(digest, 1, 15), 16, 10).cast("long"), size)

    def step(at: Column, i: Column) -> Column:
        even = i % 2 == 0
        return F.struct(
            F.when(even, F.pmod(at["h"] + shift(i, at["l"], highs), highs)).otherwise(at["h"]).alias("h"),
            F.when(even, at["l"]).otherwise(F.pmod(at["l"] + shift(i, at["h"], lows), lows)).alias("l"),
        )

    start = F.struct(high.cast("long").alias("h"), low.cast("long").alias("l"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, step)


# Digits of a half that fits a long with room to add, by base.
HALF = {10: 17, 16: 14, 36: 11}


def permute_text(text: Column, base: int, key: Column) -> Column:
    """Permute the strings of one length, up to twice ``HALF``, over the digits of
    ``base`` (10, 16 or 36, lower case). Every digit depends on all others."""
    half = F.floor(F.length(text) / 2).cast("int")
    rest = F.length(text) - half

    def number(s: Column) -> Column:
        return F.coalesce(F.conv(s, base, 10).cast("long"), F.lit(0).cast("long"))

    def size(n: Column) -> Column:
        return F.element_at(F.array(*[F.lit(base**i).cast("long") for i in range(HALF[base] + 1)]), n + 1)

    def digits(value: Column, n: Column) -> Column:
        return F.lpad(F.lower(F.conv(value.cast("string"), 10, base)), n, F.lit("0"))

    mixed = permute(
        number(F.substring(text, F.lit(1), half)), number(F.substring(text, half + 1, rest)),
        size(half), size(rest), F.concat_ws("|", key, F.length(text)),
    )
    return F.transform(F.array(mixed), lambda m: F.concat(digits(m["h"], half), digits(m["l"], rest)))[0]


def permute_pieces(value: Column, kind: str, base: int, key: Column) -> Column:
    """Permute the characters of the class ``kind`` in a value of any length, in pieces
    of 11 characters and a last one of up to 21; other characters stay."""
    pieces = F.regexp_extract_all(value, F.lit(r"(?s).{11}(?=.{11})|.{1,21}$"), F.lit(0))

    def piece(part: Column, i: Column) -> Column:
        letters = F.lower(F.regexp_replace(part, f"[^{kind}]", ""))
        return refill(part, kind, permute_text(letters, base, F.concat_ws("|", key, F.length(value), i)))

    return F.array_join(F.transform(pieces, piece), "")


def refill(template: Column, kind: str, new: Column) -> Column:
    """``template`` with its characters of the class ``kind`` replaced, in order, by
    those of ``new``; capitals stay capitals."""

    def filled(new: Column) -> Column:
        def at(i: Column) -> Column:
            char = F.substring(template, i, F.lit(1))
            seen = F.length(F.regexp_replace(F.substring(template, F.lit(1), i), f"[^{kind}]", ""))
            put = F.substring(new, seen, F.lit(1))
            return F.when(char.rlike(f"[{kind}]"), F.when(char.rlike("[A-Z]"), F.upper(put)).otherwise(put)).otherwise(char)

        return F.array_join(F.transform(F.sequence(F.lit(1), F.length(template)), at), "")

    return F.transform(F.array(new), filled)[0]  # computes ``new`` once, not for every character


def _luhn(digits: Column) -> Column:
    return F.call_function("luhn_check", digits)


def _card(value: Column, key: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    payload = permute_text(F.substring(digits, F.lit(1), F.length(digits) - 1), 10, F.concat(key, F.lit("card")))
    # The one last digit that passes the check.
    valid = F.transform(F.array(payload), lambda p: F.filter(
        F.transform(F.sequence(F.lit(0), F.lit(9)), lambda d: F.concat(p, d.cast("string"))), _luhn
    )[0])[0]
    return F.when(_luhn(digits), refill(value, "0-9", valid)).otherwise(value)


def _phone(value: Column, key: Column) -> Column:
    digits = F.regexp_replace(value, "[^0-9]", "")
    code = F.length(digits) - 10
    number = permute_text(F.substring(digits, code + 1, F.lit(10)), 10, F.concat(key, F.lit("phone")))
    return refill(value, "0-9", F.concat(F.substring(digits, F.lit(1), code), number))


def _ssn(value: Column, key: Column) -> Column:
    """Areas 001 to 899 without 666, groups 01 to 99, serials 0001 to 9999."""
    area, group, serial = (F.substring(value, *at).cast("long") for at in ((1, 3), (5, 2), (8, 4)))
    valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    mixed = permute(
        area - F.when(area > 666, 2).otherwise(1), (group - 1) * 9999 + serial - 1,
        F.lit(898), F.lit(99 * 9999), F.concat(key, F.lit("ssn")),
    )

    def written(m: Column) -> Column:
        return F.format_string(
            "%03d-%02d-%04d", m["h"] + F.when(m["h"] >= 665, 2).otherwise(1),
            F.floor(m["l"] / 9999) + 1, m["l"] % 9999 + 1,
        )

    return F.when(valid, F.transform(F.array(mixed), written)[0]).otherwise(value)


def _date(value: Column, key: Column) -> Column:
    """Dates move within their century: 92 x 397 days, or 75 x 487 from 2000 on."""
    date = F.try_to_date(value, "yyyy-MM-dd")
    late = F.year(date) >= 2000
    start = F.when(late, F.lit("2000-01-01")).otherwise(F.lit("1900-01-01")).cast("date")
    day = F.datediff(date, start)
    highs, lows = F.when(late, 75).otherwise(92), F.when(late, 487).otherwise(397)
    mixed = permute(F.floor(day / lows), day % lows, highs, lows, F.concat(key, F.lit("date")))
    moved = F.transform(F.array(mixed), lambda m: F.date_add(start, (m["h"] * lows + m["l"]).cast("int")))[0]
    return F.when(F.year(date).between(1900, 2099), F.date_format(moved, "yyyy-MM-dd")).otherwise(value)


def _ipv4(value: Column, key: Column) -> Column:
    octets = F.transform(F.split(value, r"\."), lambda o: o.cast("long"))
    mixed = permute(
        octets[0] * 256 + octets[1], octets[2] * 256 + octets[3],
        F.lit(65536), F.lit(65536), F.concat(key, F.lit("ipv4")),
    )

    def written(m: Column) -> Column:
        parts = [F.floor(m["h"] / 256), m["h"] % 256, F.floor(m["l"] / 256), m["l"] % 256]
        return F.concat_ws(".", *[p.cast("string") for p in parts])

    return F.when(F.forall(octets, lambda o: o < 256), F.transform(F.array(mixed), written)[0]).otherwise(value)


def _email(value: Column, key: Column) -> Column:
    """The name before the @ changes; the mail host stays."""
    name = F.substring_index(value, "@", 1)
    return F.concat(permute_pieces(name, "0-9A-Za-z", 36, F.concat(key, F.lit("email"))), F.lit("@"), F.substring_index(value, "@", -1))


def _secret(value: Column, key: Column) -> Column:
    return permute_pieces(value, "0-9A-Fa-f", 16, F.concat(key, F.lit("secret")))


def pseudonym(value: Column, key: Column) -> Column:
    """The pseudonym of one found ``value``."""
    kinds = [(EMAIL, _email), (SSN, _ssn), (DATE, _date), (IPV4, _ipv4), (PHONE, _phone), (CARD, _card), (SECRET, _secret)]
    result = F
    for pattern, replace in kinds:
        result = result.when(value.rlike(f"^(?:{pattern})$"), replace(value, key))
    return result.otherwise(value)


def pseudonymise(docs: DataFrame, key: str, text: str = "text", count: str = "n_replaced") -> DataFrame:
    """``docs`` with the personal data in ``text`` replaced, and a column ``count`` of
    the values that changed.

    ``key`` is a secret: who knows it can undo the pseudonyms. Null texts stay null
    with the count 0. Other columns pass through; one named ``count`` is replaced.
    """
    column = F.col(text)
    # Texts without a match stop after one search.
    found = F.when(column.rlike(PRIVATE), F.regexp_extract_all(column, F.lit(PRIVATE), 0))
    pairs = F.transform(found, lambda old: F.struct(old.alias("old"), pseudonym(old, F.lit(key)).alias("new")))
    filled = F.array_join(F.flatten(F.zip_with(
        F.split(column, PRIVATE), "_pairs",
        lambda between, pair: F.array(between, F.coalesce(pair["new"], F.lit(""))),
    )), "")
    changed = F.size(F.filter("_pairs", lambda pair: pair["old"] != pair["new"]))
    return docs.withColumn("_pairs", pairs).withColumns({
        text: F.when(F.col("_pairs").isNull(), column).otherwise(filled),
        count: F.when(F.col("_pairs").isNull(), 0).otherwise(changed).cast("long"),
    }).drop("_pairs")
