"""Mixing sources to target weights, along a schedule that keeps every stretch of the mix balanced.

Each source gets a share of the mix by its weight, up to a number of uses of its texts; what a source
can't fill goes to the others by their weights.  The mix is a row of slots.  Multiples of the golden
ratio, taken modulo one, spread evenly over the unit interval, on which each source owns a part as
long as its share: the source that owns a slot's point fills the slot.  So any run of neighbouring
slots has each source close to its share.  A source's documents are shuffled by a hash and used
again from the start if need be; that stream is cut into blocks of equal size, one for each of the
source's slots in turn.  The same documents always give the same mix.

Sizes are counted in words.  Null and wordless texts have none: they are in no block, and a table
without words gives an empty mix.  A null source is a source of its own.  Repeated rows and repeated
ids count one by one.  Columns besides id, text and source are ignored, whatever their names.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil, isqrt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vetrina.llm.running_totals import PLACES, running_totals, stretch
from vetrina.operators.ordering import max_before, number_rows
from vetrina.session import materialise
from vetrina.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"

#: Words in a slot of the mix, about.
SLOT_WORDS = 16_384

#: The golden ratio's share of the places from 0 to PLACES: multiples of it, modulo PLACES, are the slots' points.
GOLDEN = 1_327_217_885


def source_targets(sources: DataFrame, words: float, uses: int) -> DataFrame:
    """``sources`` (size, weight) with the ``target`` of each in a mix of so many ``words``.

    A target is at most ``uses`` times its source's size.  Every pass finds the sources that would
    be above that and shares out the rest anew; only sums come to the driver.
    """
    most, level = F.col("size") * uses, 0.0
    while True:
        full = most <= F.col("weight") * F.lit(level)
        sums = sources.agg(F.sum(F.when(full, most).otherwise(0)).alias("full"),
                           F.sum(F.when(full, 0).otherwise(F.col("weight"))).alias("weight")).first()
        if not sums["weight"] or (words - sums["full"]) / sums["weight"] <= level:
            return sources.withColumn("target", F.when(full, most.cast("double")).otherwise(F.col("weight") * F.lit(level)))
        level = (words - sums["full"]) / sums["weight"]


def scheduled_slots(sources: DataFrame, slots: int) -> DataFrame:
    """The source of each slot and the slot's ``turn`` among those of that source, from 0.

    A source whose part is too short for any point gets a slot of its own behind the others.
    """
    spark = sources.sparkSession
    own = sources.where(F.col("target") > 0).select("source_number", "target", F.lit(0).alias("whole"))
    whole = own.agg(F.sum("target"), F.count("*")).first()
    starts = running_totals(own, "whole", F.floor(F.col("source_number") / (isqrt(whole[1]) + 1)), [F.col("source_number")],
                            {"start": F.col("target")})
    starts = starts.select(F.floor(F.col("start") / F.lit(whole[0]) * PLACES).alias("point"), F.lit(-1).cast("bigint").alias("slot"),
                           "source_number")
    points = spark.range(slots).select(((F.col("id") + 1) % PLACES * GOLDEN % PLACES).alias("point"), F.col("id").alias("slot"),
                                       F.lit(None).cast("bigint").alias("source_number"))
    # The last start at or before a point belongs to the point's owner.
    owned = max_before(starts.unionByName(points), [F.col("point"), F.col("slot"), F.col("source_number")], "source_number", "owner")
    owned = owned.where(F.col("slot") >= 0).select("slot", F.col("owner").alias("source_number"))
    missing = own.join(owned, "source_number", "left_anti").select((F.col("source_number") + slots).alias("slot"), "source_number")
    owned = materialise(owned.unionByName(missing), "slot_owners")
    stretches = F.floor(F.col("slot") / (isqrt(slots) + 1))
    return running_totals(owned, "source_number", stretches, [F.col("slot")], {"turn": F.lit(1)})


def mix_sources(documents: DataFrame, weights: Sequence[float], share: float = 1.5, uses: int = 2, key: str = "doc_id",
                text: str = "text", source: str = "source") -> tuple[DataFrame, DataFrame]:
    """Plan a mix of ``share`` times all words, in which no text is used more than ``uses`` times.

    Sources in code point order, null last, have the ``weights`` in turn, over and over.  Returns the
    documents (``document``, ``doc_id``, ``source``, ``size``, ``source_size``, ``target``) and the mix:
    for each ``slot``, the pieces of documents in it as ``document``, ``first_word`` and ``words``.
    """
    shuffled = F.shiftrightunsigned(F.xxhash64(key, text), 33)
    rows = materialise(documents.select(F.col(key).alias("doc_id"), F.col(source).alias("source"), shuffled.alias("place"), F.coalesce(
        F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint").alias("size")), "document_sizes")
    sums = rows.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("rows"))
    sources = number_rows(sums, [F.col("source").asc_nulls_last()], "source_number")
    weight = F.get(F.array(*map(F.lit, weights)), (F.col("source_number") % len(weights)).cast("int"))
    sources = materialise(sources.withColumn("weight", weight), "source_sizes")
    counts = sources.agg(F.sum("size").alias("words"), F.sum("rows").alias("rows")).first()
    words = (counts["words"] or 0) * share
    sources = materialise(source_targets(sources, words, uses), "source_targets")
    slots = materialise(scheduled_slots(sources, ceil(words / SLOT_WORDS)), "mix_slots")
    turns = slots.groupBy("source_number").agg(F.count("*").alias("turns"))
    taken = F.round("target").cast("bigint")
    blocks = materialise(sources.join(turns, "source_number", "left").select(
        F.col("source").alias("name"), "source_number", F.col("size").alias("source_size"), "target", taken.alias("source_words"),
        F.greatest(F.ceil(taken / F.coalesce("turns", F.lit(1))), F.lit(1)).alias("block_words")), "mix_blocks")

    placed = rows.join(blocks, rows["source"].eqNullSafe(blocks["name"])).drop("name")
    placed = running_totals(placed, "source_number", stretch(F.col("place"), counts["rows"] or 0),
                            [F.col("place"), F.col("doc_id"), F.col("size")], {"start": F.col("size"), "row": F.lit(1)})
    placed = materialise(placed.withColumn("document", F.struct("source_number", "row")), "mixed_documents")
    # Each use of a document covers a stretch of its source's stream, and so one or more blocks.
    used = placed.where(F.col("size") > 0).select("*", F.explode(F.sequence(F.lit(0), F.lit(uses - 1))).alias("use"))
    used = used.withColumn("from", F.col("start") + F.col("use") * F.col("source_size"))
    used = used.withColumn("to", F.least(F.col("from") + F.col("size"), "source_words")).where(F.col("from") < F.col("to"))
    first, last = F.expr("from div block_words"), F.expr("(to - 1) div block_words")
    pieces = used.select("source_number", "document", "from", "to", "block_words", F.explode(F.sequence(first, last)).alias("turn"))
    begin = F.greatest("from", F.col("turn") * F.col("block_words"))
    end = F.least("to", (F.col("turn") + 1) * F.col("block_words"))
    mix = pieces.join(slots, ["source_number", "turn"]).select(
        "slot", "document", (begin - F.col("from")).alias("first_word"), (end - begin).alias("words"))
    return placed.select("document", "doc_id", "source", "size", "source_size", "target"), mix


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    documents, mix = mix_sources(read_table(spark, folder, "documents"), [3.0, 1.0, 2.0])
    taken = mix.groupBy("document").agg(F.sum("words").alias("taken"))
    return documents.join(taken, "document", "left").select(
        "doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).alias("taken"))
