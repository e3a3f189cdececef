"""Tells the language of a text by how few known phrases it can be made of.

For every language a suffix automaton holds all substrings of some sample text.
A text is read against each of them: the longest match is one phrase, and the
next phrase starts where it ended. Naming a phrase costs the logarithm of the
sample's length, so the language with the cheapest list of phrases is the one
whose samples resemble the text most.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
# ASCII characters other than letters only separate words.
_LETTERS = bytes(b if chr(b).isalpha() or b > 127 else 32 for b in range(256))
PIECE = 1024  # bytes read side by side; a phrase also ends where its piece does
BATCH = 4 << 20


def plain(text: str | None) -> bytes:
    """``text`` in lower case, with one space between words."""
    return b" ".join((text or "").lower().encode(errors="replace").translate(_LETTERS).split())


def suffix_automaton(data: bytes) -> list[dict[int, int]]:
    """For every state, the next state by byte. From state 0 exactly the
    substrings of ``data`` can be read; no step leads back to state 0."""
    steps, shorter, length = [{}], [-1], [0]
    last = 0
    for byte in data:
        new, at = len(steps), last
        steps.append({})
        shorter.append(0)
        length.append(length[last] + 1)
        while at >= 0 and byte not in steps[at]:
            steps[at][byte] = new
            at = shorter[at]
        if at >= 0:
            to = steps[at][byte]
            if length[to] > length[at] + 1:  # ``to`` also stands for longer strings: split it
                split = len(steps)
                steps.append(dict(steps[to]))
                shorter.append(shorter[to])
                length.append(length[at] + 1)
                shorter[to] = split
                while at >= 0 and steps[at].get(byte) == to:
                    steps[at][byte] = split
                    at = shorter[at]
                to = split
            shorter[new] = to
        last = new
    return steps


@dataclass(frozen=True)
class LanguageModel:
    """Languages with their sample text and their share of the documents."""

    languages: tuple[str, ...]
    samples: tuple[bytes, ...]
    shares: tuple[float, ...]

    @cached_property
    def _column_of(self) -> np.ndarray:
        """Table column of every byte; column 0 is for bytes that no sample has."""
        columns = np.zeros(256, np.int32)
        used = sorted(set(b"".join(self.samples)))
        columns[used] = np.arange(1, len(used) + 1)
        return columns

    @cached_property
    def _tables(self) -> list[np.ndarray]:
        """The automata as flat tables: a state is the place where its row starts."""
        columns, tables = self._column_of, []
        width = int(columns.max()) + 1
        for sample in self.samples:
            steps = suffix_automaton(sample)
            table = np.zeros((len(steps), width), np.int32)
            for state, to in enumerate(steps):
                table[state, columns[list(to)]] = list(to.values())
            tables.append(table.ravel() * width)
        return tables

    def phrases(self, texts: list[bytes]) -> np.ndarray:
        """How many phrases each text needs (rows) in each language (columns)."""
        lengths = np.array([len(t) for t in texts], np.int64)
        data = self._column_of[np.frombuffer(b"".join(texts), np.uint8)]
        pieces = -(-lengths // PIECE)
        owner = np.repeat(np.arange(len(texts)), pieces)
        nth = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
        start = (np.cumsum(lengths) - lengths)[owner] + nth * PIECE
        size = np.minimum(lengths[owner] - nth * PIECE, PIECE)
        order = np.argsort(-size, kind="stable")  # pieces still being read stay in front
        owner, start, size = owner[order], start[order], size[order]
        reading = np.searchsorted(-size, -np.arange(PIECE), side="left")
        counts = np.zeros((len(texts), len(self.languages)), np.int64)
        for column, table in enumerate(self._tables):
            state, found = np.zeros(len(owner), np.int32), np.ones(len(owner), np.int64)
            for at, n in enumerate(reading):
                if n == 0:
                    break
                byte = data[start[:n] + at]
                to = table[state[:n] + byte]
                ended = to == 0
                found[:n] += ended
                state[:n] = np.where(ended, table[byte], to)
            counts[:, column] = np.bincount(owner, found, len(texts))
        return counts

    def costs(self, texts: list[bytes]) -> np.ndarray:
        """Bits to name each text's phrases, and the language itself."""
        bits = np.log2([max(len(s), 2) for s in self.samples])
        return self.phrases(texts) * bits - np.log2(self.shares)


@lru_cache(maxsize=1)
def _ready(model: LanguageModel) -> LanguageModel:
    """One copy per Python worker, so that its tables are built only once."""
    return model


def _batches(texts: Iterable[str | None]) -> Iterable[list[bytes]]:
    batch, size = [], 0
    for text in texts:
        batch.append(plain(text))
        size += len(batch[-1])
        if size >= BATCH:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


def learn_languages(
    labelled: DataFrame,
    id: str = "doc_id",
    text: str = "text",
    lang: str = "lang",
    samples: int = 256,
    length: int = 192,
    max_languages: int = 200,
) -> LanguageModel:
    """Take sample text of every language from ``labelled``.

    The sample of a language is bounded: from between ``samples`` and twice as many
    documents, chosen by a hash of their id, it takes ``length`` characters
    at a place that the hash chooses too. With more than ``max_languages``
    languages, the rarest are not learned. Rows without language or letters
    are left out; without any row the model knows no language.
    """
    rows = labelled.where(F.col(lang).isNotNull() & F.col(text).rlike(r"\p{L}")).select(
        F.col(lang).alias("lang"), F.col(text).alias("text"), F.xxhash64(id).alias("spot")
    )
    known = rows.groupBy("lang").count().orderBy(F.desc("count"), "lang").limit(max_languages).collect()
    if not known:
        return LanguageModel((), (), ())
    every = F.create_map(*[F.lit(v) for r in known for v in (r["lang"], max(r["count"] // samples, 1))])
    place = 1 + F.pmod(F.shiftright("spot", 20), F.greatest(F.length("text") - length, F.lit(0)) + 1)
    picked = rows.where(F.pmod("spot", every[F.col("lang")]) == 0).select(
        "lang", F.substring("text", place.cast("int"), F.lit(length)).alias("piece")
    )
    pieces = defaultdict(set)
    for row in picked.distinct().collect():
        pieces[row["lang"]].add(plain(row["piece"]))
    total = sum(r["count"] for r in known)
    learned = [r for r in known if any(pieces[r["lang"]])]
    return LanguageModel(
        tuple(r["lang"] for r in learned),
        tuple(b" ".join(sorted(pieces[r["lang"]])) for r in learned),
        tuple(r["count"] / total for r in learned),
    )


def identify_languages(docs: DataFrame, model: LanguageModel, text: str = "text", out: str = "language") -> DataFrame:
    """Add the struct column ``out`` with ``lang`` and ``score`` to every row.

    ``score`` (0 to 1) is how much cheaper the best language is than the next.
    Null texts, texts without a letter, and all texts if the model knows no
    language, get ``und`` and score 0. A column already named ``out`` is replaced.
    """

    def judge(texts: pa.Array) -> pa.Array:
        ready, names, scores = _ready(model), [], []
        for batch in _batches(texts.to_pylist()):
            costs = ready.costs(batch)
            best = costs.argmin(axis=1)
            names += [ready.languages[i] for i in best]
            if len(ready.languages) > 1:
                first, second = np.partition(costs, 1, axis=1)[:, :2].T
                scores += (1 - first / second).tolist()
            else:
                scores += [1.0] * len(batch)
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])

    judge.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    unknown = F.struct(F.lit(UNKNOWN).alias("lang"), F.lit(0.0).alias("score"))
    if not model.languages:
        return docs.withColumn(out, unknown)
    found = F.arrow_udf(judge, "lang string, score double")(F.col(text))
    return docs.withColumn(out, F.when(F.col(text).rlike(r"\p{L}"), found).otherwise(unknown))
