"""Differences between two sets of order documents.

Copies of the documents elsewhere can follow a reload by applying only what
changed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from orderlake.schemas import DOCUMENT_COLUMNS, DOCUMENT_SCHEMA


def _compared_paths() -> list[str]:
    """The fields compared one by one, ascending; lists are compared whole."""
    paths = []
    for field in DOCUMENT_SCHEMA.fields:
        if isinstance(field.dataType, StructType):
            paths += [f"{field.name}.{inner}" for inner in field.dataType.names]
        elif field.name != "_id":
            paths.append(field.name)
    return sorted(paths)


def document_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """One row per document that is in one set only or differs between them.

    ``change`` is added, removed or changed. ``changed_fields`` names the differing
    fields of a changed document; a null equals a null. The other columns are
    the new document's, null if it was removed. Both sets hold one document per
    ``_id``.
    """
    def side(docs: DataFrame, name: str) -> DataFrame:
        return docs.select(F.struct(*DOCUMENT_COLUMNS).alias(name))

    def differs(path: str) -> Column:
        return F.when(~F.col(f"old.{path}").eqNullSafe(F.col(f"new.{path}")), F.lit(path))

    fields = F.array_compact(F.array(*[differs(path) for path in _compared_paths()]))
    none = F.array().cast("array<string>")
    in_both = F.col("old").isNotNull() & F.col("new").isNotNull()
    change = (
        F.when(F.col("old").isNull(), "added")
        .when(F.col("new").isNull(), "removed")
        .when(F.size("changed_fields") > 0, "changed")
    )
    return (
        side(old, "old")
        .join(side(new, "new"), F.col("old._id").eqNullSafe(F.col("new._id")), "full")
        .withColumn("changed_fields", F.when(in_both, fields).otherwise(none))
        .select(
            F.when(F.col("new").isNull(), F.col("old._id")).otherwise(F.col("new._id")).alias("_id"),
            change.alias("change"), "changed_fields", *[f"new.{c}" for c in DOCUMENT_COLUMNS if c != "_id"],
        )
        .where(F.col("change").isNotNull())
    )


def apply_changes(docs: DataFrame, changes: DataFrame) -> DataFrame:
    """``docs`` brought up to date with the rows of ``document_changes``."""
    ids = changes.select(F.col("_id").alias("_changed"))
    kept = docs.join(ids, F.col("_id").eqNullSafe(F.col("_changed")), "left_anti")
    new = changes.where(F.col("change") != "removed")
    return kept.select(*DOCUMENT_COLUMNS).unionByName(new.select(*DOCUMENT_COLUMNS))
