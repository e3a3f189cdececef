"""Mix sources to target weights, exactly to the word and for sources of any size.

The documents of a source are shuffled by a hash, put end to end and cut into blocks
of equal length. A schedule of slots says which source gives the next block: the
sources share a line by the number of blocks they owe, and van der Corput points,
which fill a line evenly at every length, are read from it in order. So every stretch
of the schedule has the sources in about their weights. The r-th slot of a source
takes its r-th block, starting over after the last one; its last slot takes only the
words still owed.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orderlake.llm.common import checkpointed, running_total, word_count

BLOCK = 4096  # words
GOLDEN = (5**0.5 - 1) / 2
SOURCE = ["_unnamed", "_name"]  # sorts by code point, null last
SLICE_BITS = 16  # a source is mixed in 65,536 slices, so that one of 50 TB has under 1 GB in each
RUN = 1 << 16  # slots made from one row


def targets(sources: DataFrame, weights: Sequence[float], max_repeats: float) -> DataFrame:
    """``sources`` (``SOURCE`` and ``_source_size``) with their number ``_n`` in order
    and ``_target``, the words to take: the total shared by weight, with no source
    above ``max_repeats`` times its size and the excess reshared.

    The table stays distributed. Only row counts of its partitions and the sums of
    each resharing reach the driver.
    """
    ordered = checkpointed(
        sources.repartitionByRange(*SOURCE).sortWithinPartitions(*SOURCE).withColumn("_at", F.monotonically_increasing_id())
    )
    # The id holds the partition in its upper bits and the row's place there below.
    part, place = F.shiftright("_at", 33).cast("int"), F.col("_at").bitwiseAND((1 << 33) - 1)
    counts = dict(ordered.groupBy(part).count().collect())
    before = [0, *accumulate(counts.get(i, 0) for i in range(max(counts, default=0)))]
    number = F.element_at(F.lit(before).cast("array<long>"), part + 1) + place
    weight = F.element_at(F.lit([float(w) for w in weights]), (F.col("_n") % len(weights) + 1).cast("int"))
    weighed = ordered.withColumn("_n", number).withColumn("_weight", weight).drop("_at")

    limit = F.col("_source_size") * F.lit(float(max_repeats))
    share, full = F.lit(0.0), -1
    while True:
        over = share > limit
        row = weighed.agg(
            F.count_if(over), F.sum("_source_size") - F.coalesce(F.sum(F.when(over, limit)), F.lit(0.0)),
            F.sum(F.when(~over, F.col("_weight"))),
        ).first()
        if row[0] == full or not row[2]:
            return weighed.withColumn("_target", F.least(share, limit)).drop("_weight")
        full, share = row[0], F.lit(row[1]) * F.col("_weight") / F.lit(row[2])


def schedule(sources: DataFrame) -> DataFrame:
    """The slots of the mix: ``_n`` (source), ``_slot`` (place in the mix) and ``_rank``
    (from 0 among the slots of the source), for ``sources`` with ``_n`` and the number
    of ``_slots`` of each."""
    bits = max(1, ((sources.agg(F.sum("_slots")).first()[0] or 1) - 1).bit_length())
    line = running_total(sources.withColumn("_line", F.lit(0)), "_line", F.xxhash64("_n"), "_n", F.col("_slots"), "_first")
    end = F.col("_first") + F.col("_slots") - 1
    runs = line.where("_slots > 0").select("_n", end.alias("_end"), F.explode(F.sequence("_first", end, F.lit(RUN))).alias("_run"))
    points = runs.repartition("_n", "_run").select(
        "_n", F.explode(F.sequence("_run", F.least("_end", F.col("_run") + RUN - 1))).alias("_point")
    )
    # The n-th van der Corput point has the binary digits of n in reverse.
    digits = F.reverse(F.lpad(F.bin("_point"), bits, F.lit("0")))
    slots = points.select("_n", F.conv(digits, 2, 10).cast("long").alias("_slot"))
    spread = F.shiftleft(F.col("_slot") - (1 << (bits - 1)), 64 - bits)
    return running_total(slots, "_n", spread, "_slot", F.lit(1), "_rank")


def _laid_out(
    docs: DataFrame, weights: Sequence[float], id: str, text: str, source: str, max_repeats: float, columns: list[str]
) -> tuple[DataFrame, DataFrame]:
    """The documents in their sources' order, and the slots that take blocks of them.

    Documents: the ``columns`` as the struct ``_row``, ``_size``, ``_start`` (words before
    it in its source), ``_word`` (the word that stands for the whole document), and
    ``_n``, ``_slice`` and ``_place``, which together are unique. Slots: ``_n``, ``_slot``,
    ``_from`` and ``_to``, the words taken, and ``_block``.
    """
    named = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in columns]).alias("_row"),
        F.col(source).isNull().alias("_unnamed"),
        F.coalesce(source, F.lit("")).alias("_name"),
        word_count(F.col(text)).alias("_size"),
        F.xxhash64(F.lit("mix"), id, text).alias("_spread"),
    ).withColumn("_slice", F.shiftright("_spread", 64 - SLICE_BITS).cast("int"))
    slices = checkpointed(named.groupBy(*SOURCE, "_slice").agg(F.sum("_size").alias("_words")))
    sizes = slices.groupBy(*SOURCE).agg(F.sum("_words").alias("_source_size"))

    # Parts of words and of documents are rounded at a golden-ratio point of the source,
    # so that among many small sources the right share is rounded up.
    size, blocks = F.greatest("_source_size", F.lit(1)), F.ceil(F.greatest("_source_size", F.lit(1)) / BLOCK)
    owed = F.floor(F.col("_target") + F.col("_luck"))
    rest = F.col("_owed") % size
    sources = checkpointed(
        targets(sizes, weights, max_repeats)
        .withColumn("_luck", (F.col("_n") + 0.5) * GOLDEN % 1)
        .withColumn("_owed", owed)
        .withColumn("_slots", F.floor(F.col("_owed") / size) * blocks + F.ceil(rest / BLOCK))
    )

    earlier = Window.partitionBy(*SOURCE).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    before = slices.select(*SOURCE, "_slice", F.coalesce(F.sum("_words").over(earlier), F.lit(0)).alias("_before"))
    order = Window.partitionBy(*SOURCE, "_slice").orderBy("_spread", f"_row.`{id}`")
    start = F.col("_before") + F.coalesce(F.sum("_size").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    word = F.col("_start") + F.floor(F.col("_size") * F.col("_luck"))
    laid = (
        named.join(before.join(sources.drop("_owed", "_slots"), SOURCE), [*SOURCE, "_slice"])
        .withColumns({"_start": start, "_place": F.row_number().over(order)})
        # A document without words at the very end of its source goes with the last word.
        .withColumn("_word", F.least(word, size - 1))
    )

    last = (F.col("_rank") == F.col("_slots") - 1) & (rest > 0)
    slots = (
        schedule(sources.select("_n", "_slots"))
        .join(sources.select("_n", "_slots", "_owed", "_source_size"), "_n")
        .withColumn("_block", F.col("_rank") % blocks)
        .withColumn("_from", F.col("_block") * BLOCK)
        .withColumn("_to", F.least(F.col("_from") + BLOCK, F.when(last, rest).otherwise(size)))
    )
    return laid, slots.select("_n", "_slot", "_block", "_from", "_to")


def _taken(laid: DataFrame, slots: DataFrame, how: str) -> DataFrame:
    """Every document once for each slot that takes a block it reaches into, with the
    ``_words`` taken from it, and whether the slot takes its ``_word``."""
    end = F.greatest(F.col("_start") + F.col("_size") - 1, F.col("_word"))
    reached = F.sequence(F.floor(F.least("_start", "_word") / BLOCK), F.floor(end / BLOCK))
    words = F.least(F.col("_start") + F.col("_size"), "_to") - F.greatest("_start", "_from")
    return (
        laid.withColumn("_block", F.explode(reached))
        .join(slots, ["_n", "_block"], how)
        .withColumn("_words", F.when(F.col("_slot").isNotNull(), F.greatest(words, F.lit(0))).otherwise(0))
        .withColumn("_whole", _holds_word())
    )


def _holds_word() -> Column:
    return (F.col("_word") >= F.col("_from")) & (F.col("_word") < F.col("_to"))


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float],
    id: str = "doc_id",
    text: str = "text",
    source: str = "source",
    max_repeats: int = 3,
) -> DataFrame:
    """How much the mix takes of each document.

    ``weights`` belong to the sources in code-point order, null last, and start
    over when there are more sources. The mix has as many words as ``docs``,
    unless ``max_repeats`` leaves less. Returns one row per document: its id,
    ``size`` in words, ``source_size``, ``target`` (words wanted from its source),
    ``taken`` (its words in ``mixed_blocks``, repeats counted) and ``copies``, how often
    ``mixed_documents`` has it. Ids may be null or repeated: every row counts.
    """
    laid, slots = _laid_out(docs, weights, id, text, source, max_repeats, [id])
    keys = ["_n", "_slice", "_place", F.col(f"_row.`{id}`").alias(id)]
    keys += [F.col(f"_{c}").alias(c) for c in ("size", "source_size", "target")]
    taken = _taken(laid, slots, "left").groupBy(*keys)
    return taken.agg(F.sum("_words").alias("taken"), F.count_if("_whole").alias("copies")).drop("_n", "_slice", "_place")


def mixed_blocks(
    docs: DataFrame,
    weights: Sequence[float],
    id: str = "doc_id",
    text: str = "text",
    source: str = "source",
    max_repeats: int = 3,
) -> DataFrame:
    """The mix to the word, as a reading list: each ``slot`` takes ``words`` words of
    document ``id`` from word ``first`` (from 0) on.

    Slots in ascending order are the mix; their numbers may have gaps. The pieces of a
    slot hold up to ``BLOCK`` words of one source. Documents without words have no piece.
    """
    pieces = _taken(*_laid_out(docs, weights, id, text, source, max_repeats, [id]), "inner").where("_words > 0")
    first = F.greatest("_start", "_from") - F.col("_start")
    return pieces.select(
        F.col("_slot").alias("slot"), F.col(f"_row.`{id}`").alias(id), first.alias("first"), F.col("_words").alias("words")
    )


def mixed_documents(
    docs: DataFrame,
    weights: Sequence[float],
    id: str = "doc_id",
    text: str = "text",
    source: str = "source",
    max_repeats: int = 3,
) -> DataFrame:
    """The mix in whole documents, with their columns unchanged.

    A document comes once for each slot that takes the one word standing for it, so a
    source can miss its target by part of a document.
    """
    laid, slots = _laid_out(docs, weights, id, text, source, max_repeats, docs.columns)
    placed = laid.select("_row", "_n", "_word", F.floor(F.col("_word") / BLOCK).alias("_block"))
    return placed.join(slots, ["_n", "_block"]).where(_holds_word()).select("_row.*")
