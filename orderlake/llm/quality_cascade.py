"""Quality rules evaluated as a short-circuit cascade.

Every rule is first tried on a sample of documents, which gives its cost and
the share it rejects. The rules then run in the order of rejections per
second, and a document leaves the cascade at the first rule that rejects it,
so cheap and selective rules spare the expensive ones most of the work. The
order changes the running time only: a document is kept if no rule rejects it.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from time import perf_counter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderlake.llm.textstats import TextMeasures


@dataclass(frozen=True)
class Rule:
    """``rejects(measures)`` says whether a document fails."""

    name: str
    rejects: Callable[[TextMeasures], bool]


def too_short(m: TextMeasures) -> bool:
    return m.n_words < 20


def repeats_itself(m: TextMeasures) -> bool:
    return 100 * m.n_repeat_words > 30 * m.n_words


def symbol_heavy(m: TextMeasures) -> bool:
    return 5 * m.n_symbols > m.n_words


def echoes_words(m: TextMeasures) -> bool:
    return 5 * m.n_echo_words > m.n_words


def shouts(m: TextMeasures) -> bool:
    return 5 * m.n_exclamations > m.n_words


def repeats_lines(m: TextMeasures) -> bool:
    return m.n_dup_lines > 5 and 2 * m.n_dup_lines > m.n_lines


BASE_RULES = (Rule("too_short", too_short), Rule("repeats_itself", repeats_itself))
RULES = (
    *BASE_RULES,
    Rule("symbol_heavy", symbol_heavy),
    Rule("echoes_words", echoes_words),
    Rule("shouts", shouts),
    Rule("repeats_lines", repeats_lines),
)


def estimate_order(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    text: str = "text",
    sample_fraction: float = 0.1,
    sample_rows: int = 1000,
) -> list[Rule]:
    """``rules`` by rejections per second on up to ``sample_rows`` documents.

    The trial runs in tasks and stops once enough documents were tried; only
    one small row of timings per document comes back. An empty table keeps
    the given order.
    """

    def trial(batches):
        for batch in batches:
            rows = []
            for data in batch.column(0).cast(pa.binary()).to_pylist():
                seconds, failed = [], []
                for rule in rules:
                    measures, start = TextMeasures(data), perf_counter()
                    failed.append(float(rule.rejects(measures)))
                    seconds.append(perf_counter() - start)
                rows.append((seconds, failed))
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[i] for r in rows], pa.list_(pa.float64())) for i in (0, 1)], ["seconds", "failed"]
            )

    tried = (
        docs.select(text)
        .sample(sample_fraction, seed=1)
        .mapInArrow(trial, "seconds array<double>, failed array<double>")
        .limit(sample_rows)
        .collect()
    )
    gain = [
        sum(row.failed[i] for row in tried) / max(sum(row.seconds[i] for row in tried), 1e-9)
        for i in range(len(rules))
    ]
    return [rules[i] for i in sorted(range(len(rules)), key=lambda i: -gain[i])]


def apply_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    measures: Sequence[str] = (),
    text: str = "text",
    out: str = "quality",
) -> DataFrame:
    """``docs`` with a struct column ``out``: ``kept`` (no rule rejects the
    whole text) and the asked ``measures`` of ``TextMeasures`` as longs.

    Null texts are judged as empty ones. Other columns pass through untouched;
    one named like ``out`` is replaced. Asked measures are computed for every
    document, rejected or not.
    """
    ordered = estimate_order(docs, rules, text)
    fields = ["kept boolean", *(f"{name} long" for name in measures)]

    def judge(texts: pa.Array) -> pa.Array:
        kept, asked = [], [[] for _ in measures]
        for data in texts.cast(pa.binary()).to_pylist():
            m = TextMeasures(data)
            kept.append(not any(rule.rejects(m) for rule in ordered))
            for values, name in zip(asked, measures):
                values.append(getattr(m, name))
        return pa.StructArray.from_arrays(
            [pa.array(kept, pa.bool_()), *(pa.array(v, pa.int64()) for v in asked)], ["kept", *measures]
        )

    judge.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    # Marked non-deterministic so that a filter on the verdict is not pushed
    # below this step, which would judge every text twice.
    return docs.withColumn(out, F.arrow_udf(judge, ", ".join(fields)).asNondeterministic()(F.col(text)))


def keep_good(docs: DataFrame, rules: Sequence[Rule] = RULES, text: str = "text") -> DataFrame:
    """The documents that pass every rule, with their columns unchanged."""
    verdict = max(docs.columns, key=len) + "_verdict"  # longer than any name it could clash with
    return apply_rules(docs, rules, text=text, out=verdict).where(F.col(f"`{verdict}`.kept")).drop(verdict)
