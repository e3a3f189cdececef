"""The corpus operators applied to a folder of text tables.

``tables_dir`` holds ``documents`` (doc_id, text, lang, source), ``benchmark``
(item_id, text), ``labels`` (doc_id, quality) and ``pages`` (page_id, html) as
Parquet. Every job takes (spark, tables_dir) and returns one row per document or
page, with digests instead of texts where those would be long.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.decontaminate import contamination
from orderlake.llm.html_text import extract_text
from orderlake.llm.language_id import identify_languages, learn_languages
from orderlake.llm.licences import find_licences
from orderlake.llm.mixing import mix_sources
from orderlake.llm.passages import remove_repeated_passages
from orderlake.llm.pseudonyms import pseudonymise
from orderlake.llm.quality_cascade import apply_rules
from orderlake.llm.quality_classifier import train_and_score
from orderlake.llm.ranked_search import search
from orderlake.llm.shards import assign_shards
from orderlake.llm.simhash import near_duplicates

PSEUDONYM_KEY = "spark.orderlake.pseudonymKey"
SHARDS = 40
SOURCE_WEIGHTS = (5, 2, 1)


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents dealt to 40 shards of nearly equal size."""
    placed = assign_shards(table(spark, tables_dir, "documents"), SHARDS)
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents hold passages of the benchmark, and of which items."""
    found = contamination(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated",
    )


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates(table(spark, tables_dir, "documents"))


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document a mix by source weight takes."""
    mixed = mix_sources(table(spark, tables_dir, "documents"), SOURCE_WEIGHTS)
    return mixed.select("doc_id", "size", "source_size", "target", "taken")


def document_quality_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The measures behind the quality rules and their verdict on every document."""
    measures = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    judged = apply_rules(table(spark, tables_dir, "documents"), measures=measures).select("doc_id", "quality.*")
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return judged.select("doc_id", *measures, failed.alias("base_failed"), "kept")


def document_repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What removing repeated passages takes from every document."""
    left = remove_repeated_passages(table(spark, tables_dir, "documents"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def held_out() -> Column:
    """Whether a document belongs to the third, chosen by the CRC of its id,
    whose labels no model learns from."""
    return F.crc32(F.col("doc_id").cast("string")) % 3 == 1


def document_quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document."""
    labels = table(spark, tables_dir, "labels").where(~held_out())
    scored = train_and_score(table(spark, tables_dir, "documents"), labels)
    return scored.select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The visible text of every web page."""
    return extract_text(table(spark, tables_dir, "pages").select("page_id", "html")).select("page_id", "text")


def document_pseudonyms(spark: SparkSession, tables_dir: str, key: str | None = None) -> DataFrame:
    """All documents with personal data replaced by pseudonyms.

    The secret ``key`` can also be the session setting ``spark.orderlake.pseudonymKey``.
    """
    key = key or spark.conf.get(PSEUDONYM_KEY, None)
    if not key:
        raise ValueError(f"pseudonyms need a secret key: pass one or set {PSEUDONYM_KEY}")
    return pseudonymise(table(spark, tables_dir, "documents").select("doc_id", "text"), key)


def document_licences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The known licences that each document is or names."""
    return find_licences(table(spark, tables_dir, "documents"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from the documents not held out."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    model = learn_languages(docs.where(~held_out()))
    judged = identify_languages(docs.select("doc_id", "text"), model)
    return judged.select("doc_id", held_out().alias("held_out"), F.col("language.lang").alias("lang_pred"), "language.score")


def benchmark_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 50 documents that match each benchmark item best."""
    return search(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"), k=50)
