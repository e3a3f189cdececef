"""A quality classifier made of weighted rules.

Shallow trees are grown on text statistics of labelled documents; every path
from a root becomes a rule, a conjunction of thresholds. A lasso-penalised
logistic regression over the rules keeps the few that matter, and these are
compiled into one Spark column expression that scores any table.
"""

from __future__ import annotations

import math
import re
from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.llm.common import checkpointed
from orderlake.llm.textstats import TextMeasures

# Shares per word keep the statistics comparable between short and long texts.
STATISTICS = {
    "n_words": lambda m: m.n_words,
    "word_length": lambda m: m.word_chars / max(m.n_words, 1),
    "symbols": lambda m: m.n_symbols / max(m.n_words, 1),
    "exclamations": lambda m: m.n_exclamations / max(m.n_words, 1),
    "upper_case": lambda m: m.n_upper / max(m.word_chars, 1),
    "digits": lambda m: m.n_digits / max(m.word_chars, 1),
    "echoes": lambda m: m.n_echo_words / max(m.n_words, 1),
    "repeats": lambda m: m.n_repeat_words / max(m.n_words, 1),
    "duplicate_lines": lambda m: m.n_dup_lines / m.n_lines,
    "line_words": lambda m: m.n_words / m.n_lines,
}

_SPLIT = re.compile(r"^( *)(If|Else) \(feature (\d+) (<=|>) ([-\d.E]+)\)")


@dataclass(frozen=True)
class RuleModel:
    """``rules`` are conditions (statistic, is_above, threshold) that must all
    hold; ``weights`` are their log-odds, added to ``intercept``."""

    rules: tuple[tuple[tuple[str, bool, float], ...], ...]
    weights: tuple[float, ...]
    intercept: float

    def score(self) -> Column:
        """Probability of the label 1, over columns named like the statistics."""
        total = F.lit(self.intercept)
        for rule, weight in zip(self.rules, self.weights):
            total = total + F.when(holds(rule), F.lit(weight)).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def holds(rule: Sequence[tuple[str, bool, float]]) -> Column:
    """The condition of a rule as a Spark column."""
    result = F.lit(True)
    for name, above, threshold in rule:
        result = result & (F.col(name) > threshold if above else F.col(name) <= threshold)
    return result


def with_statistics(docs: DataFrame, text: str = "text", keep: Sequence[str] = ("doc_id",)) -> DataFrame:
    """The ``keep`` columns and the statistics of each whole text."""

    def measure(texts: pa.Array) -> pa.Array:
        rows = []
        for data in texts.cast(pa.binary()):
            m = TextMeasures(data.as_py())  # its words are freed before the next text
            rows.append([float(f(m)) for f in STATISTICS.values()])
            del m
        return pa.StructArray.from_arrays(
            [pa.array([row[i] for row in rows], pa.float64()) for i in range(len(STATISTICS))], list(STATISTICS)
        )

    measure.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    measured = F.arrow_udf(measure, ", ".join(f"{name} double" for name in STATISTICS))
    return docs.select(*keep, measured(F.col(text)).alias("_statistics")).select(*keep, "_statistics.*")


def tree_paths(forest_text: str) -> list[tuple[tuple[str, bool, float], ...]]:
    """All distinct paths of the printed trees, inner nodes included."""
    names, found, path = list(STATISTICS), {}, []
    for line in forest_text.splitlines():
        if split := _SPLIT.match(line):
            indent = len(split[1])
            path = [step for step in path if step[0] < indent]
            path.append((indent, names[int(split[3])], split[4] == ">", float(split[5])))
            found[tuple(sorted(step[1:] for step in path))] = None
    return list(found)


def fit_rules(
    labelled: DataFrame,
    label: str = "label",
    trees: int = 12,
    depth: int = 3,
    penalty: float = 0.002,
) -> RuleModel:
    """Fit the ensemble on ``labelled``: statistics columns and a 0/1 ``label``.

    Rows with a null label are left out. With no rows, or only one label, the
    model has no rules and scores every document with that label's share (0.5
    without rows).
    """
    rows = labelled.where(F.col(label).isNotNull()).withColumn("label", F.col(label).cast("double"))
    rows = checkpointed(VectorAssembler(inputCols=list(STATISTICS), outputCol="features").transform(rows))
    share = rows.agg(F.avg("label")).first()[0]
    if share is None or share in (0.0, 1.0):
        share = 0.5 if share is None else min(max(share, 0.01), 0.99)
        return RuleModel((), (), math.log(share / (1 - share)))
    forest = RandomForestClassifier(
        numTrees=trees, maxDepth=depth, seed=7, featureSubsetStrategy="onethird", minInstancesPerNode=5
    ).fit(rows)
    rules = tree_paths(forest.toDebugString)
    if not rules:
        return RuleModel((), (), math.log(share / (1 - share)))
    flags = [holds(rule).cast("double").alias(f"r{i}") for i, rule in enumerate(rules)]
    fired = VectorAssembler(inputCols=[f"r{i}" for i in range(len(rules))], outputCol="fired").transform(
        rows.select("label", *flags)
    ).select("label", "fired")
    lasso = LogisticRegression(
        featuresCol="fired", elasticNetParam=1.0, regParam=penalty, standardization=False, maxIter=100
    ).fit(fired)
    kept = [(rule, float(w)) for rule, w in zip(rules, lasso.coefficients) if abs(w) > 1e-6]
    return RuleModel(tuple(r for r, _ in kept), tuple(w for _, w in kept), float(lasso.intercept))


def train_and_score(
    docs: DataFrame,
    labels: DataFrame,
    id: str = "doc_id",
    text: str = "text",
    label: str = "quality",
    max_labelled: int = 20_000,
) -> DataFrame:
    """Fit on the labelled documents and score all of them.

    ``labels`` has ``id`` and a 0/1 ``label``. At most about ``max_labelled`` labelled
    documents, chosen by a hash of their id, train the model. Returns id and
    ``score`` (0 to 1, higher for label 1). Null texts score like empty ones.
    """
    statistics = checkpointed(with_statistics(docs, text, (id,)))
    known = labels.where(F.col(label).isNotNull()).select(id, F.col(label).alias("label"))
    step = -(-known.count() // max_labelled) or 1
    sample = known.where(F.pmod(F.xxhash64(id), F.lit(step)) == 0)
    model = fit_rules(statistics.join(sample, id))
    return statistics.select(id, model.score().alias("score"))
