"""Find texts and lines that are known licences, whatever their spelling.

A licence and a text are the same if their canonical forms are: lower case,
without copyright lines, with one spelling for equivalent words, and with single
spaces for punctuation and white space. Canonical forms are compared by digest, as
a whole: once for the entire text and once for each of its lines.

Everything is built from Spark's own column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.llm.licence_texts import DIGESTS, LICENCES
from orderlake.session import literal_rows

# Equivalent spellings, each with the one that is kept.
SPELLINGS = {
    "licence": "license",
    "licenced": "licensed",
    "sublicence": "sublicense",
    "sub license": "sublicense",
    "non commercial": "noncommercial",
    "copyright owner": "copyright holder",
    "organisation": "organization",
    "favour": "favor",
    "fulfill": "fulfil",
    "whilst": "while",
    "per cent": "percent",
    "https": "http",
}
# Lines that name a copyright holder. In the middle of a paragraph only a year, a sign or
# "by" tells them from licence text that happens to be wrapped before "copyright".
COPYRIGHT_LINE = (
    r"(?im)^[^\w\n]*(?:copyright[^\w\n]*(?:\(c\)|©|by\b|year\b|yyyy\b|\d{4}\b)|(?-i:Copyright)\b[^\n]*\b(?:19|20)\d\d\b"
    r"|\(c\)[^\w\n]*(?:copyright[^\w\n]*)?\d{4}\b|©|all rights reserved[^\w\n]*$)[^\n]*$"
    r"|(?<=\A|\n[^\w\n]{0,9}\n)[^\w\n]*(?:(?:copyright|all rights reserved)\b[^\n]*$|\(c\)[^\n]{0,60}$(?=\s*?(?:\n[^\w\n]*\n|\z)))"
)


def canonical(text: Column) -> Column:
    """A text in lower case without copyright lines and punctuation, line breaks kept."""
    return F.regexp_replace(F.lower(F.regexp_replace(text, COPYRIGHT_LINE, "")), r"[^\p{L}\p{N}\n]+", " ")


def digest(canonical_text: Column) -> Column:
    """Digest of a canonical text, with line breaks as spaces and one spelling."""
    plain = F.trim(F.regexp_replace(canonical_text, r"\s+", " "))
    for spelling, kept in SPELLINGS.items():
        plain = F.replace(plain, F.lit(spelling), F.lit(kept))
    return F.sha2(plain, 256)


def known_digests(licences: DataFrame) -> DataFrame:
    """``digest`` and ``licence`` of a table with ``licence`` and ``text``."""
    return (
        licences.select(digest(canonical(F.col("text"))).alias("digest"), "licence")
        .where(F.col("digest") != F.sha2(F.lit(""), 256))
        .groupBy("digest").agg(F.min("licence").alias("licence"))
    )


def builtin_digests(spark) -> DataFrame:
    """``digest`` and ``licence`` of the built-in texts, notices and digests."""
    texts = known_digests(literal_rows(spark, list(LICENCES), "licence string, text string"))
    return texts.unionByName(literal_rows(spark, list(DIGESTS), "licence string, digest string"))


def find_licences(
    docs: DataFrame, licences: DataFrame | None = None, id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Licences of every document.

    ``licences`` (``licence``, ``text``) defaults to the built-in texts and notices.
    Returns one row per document: its id, ``licence`` (the entire text is this
    licence, else null) and ``notices`` (sorted licences that single lines are).
    Null and empty texts have none. Ids must be unique and not null.
    """
    known = builtin_digests(docs.sparkSession) if licences is None else known_digests(licences)
    plain = docs.select(F.col(id).alias("_id"), canonical(F.col(text)).alias("_plain"))
    parts = plain.select(
        "_id",
        F.explode(F.concat(
            F.array(F.struct(F.lit(True).alias("whole"), digest(F.col("_plain")).alias("digest"))),
            F.transform(
                F.array_distinct(F.split("_plain", "\n")),
                lambda line: F.struct(F.lit(False).alias("whole"), digest(line).alias("digest")),
            ),
        )).alias("part"),
    ).select("_id", "part.*")
    found = parts.join(known, "digest").groupBy("_id").agg(
        F.min(F.when(F.col("whole"), F.col("licence"))).alias("licence"),
        F.array_sort(F.collect_set(F.when(~F.col("whole"), F.col("licence")))).alias("notices"),
    )
    return docs.select(id).join(found, F.col(id) == F.col("_id"), "left").select(
        id, "licence", F.coalesce("notices", F.array().cast("array<string>")).alias("notices")
    )
