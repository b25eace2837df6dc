"""Shards of nearly equal size, cut from the order of a key.

A sample of the keys, drawn with a chance in proportion to the records' sizes, gives splitters
that cut the order into ranges of similar size.  Ranges that turn out overfull get splitters of
their own, from a sample within them, until none is left.  The exact sizes of the ranges then give each
range's place in the whole order, and a window inside each range gives each record's: the shard
follows from how many bytes lie before a record.

Records with equal keys are told apart by a number, so even a key that holds a third of all
records can be split.  Null keys come first.  An empty table gives an empty table.  Columns
whose names start with ``shard_`` are reserved.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from vetrina.session import materialise
from vetrina.sources.tables import read_table

#: Ranges cut from each shard at first, and records in a range at most.
RANGES_PER_SHARD = 4
RANGE_RECORDS = 5_000_000

#: A range this many times larger than planned is overfull.
OVERFULL = 3

#: Keys sampled for each range.
SAMPLES_PER_RANGE = 40


def range_number(splitters: list[tuple], kind: str) -> Column:
    """How many splitters lie at or before a row's place, by binary search in nested conditions.

    A place is the key, of SQL type ``kind``, and the number that tells equal keys apart.
    """
    def search(low: int, high: int) -> str:
        if low == high:
            return str(low)
        middle = (low + high) // 2
        key, row = splitters[middle]
        value = "NULL" if key is None else "'" + str(key).replace("\\", "\\\\").replace("'", "\\'") + "'"
        border = f"named_struct('key', CAST({value} AS {kind}), 'row', {row}L)"
        return f"CASE WHEN shard_place < {border} THEN {search(low, middle)} ELSE {search(middle + 1, high)} END"

    return F.expr(search(0, len(splitters)))


def quantile_splitters(sample: list[tuple[object, float]], ranges: int) -> list:
    """Keys that cut a sorted, weighted sample into ``ranges`` parts of equal weight."""
    total, passed, targets, splitters = sum(w for _, w in sample), 0.0, 1, []
    for key, weight in sample:
        if passed >= total * targets / ranges:
            splitters.append(key)
            targets = int(passed * ranges / total) + 1
        passed += weight
    return splitters


def assign_shards(records: DataFrame, key: str, size: str, shards: int) -> DataFrame:
    """``records`` with their ``shard`` (from 0) and ``slot`` in it (from 0, without gaps), in ``key`` order.

    ``size`` names a column of positive sizes; shards differ by about one record's size.
    """
    rows = materialise(records.withColumn("shard_row", F.monotonically_increasing_id()), "shard_records")
    whole = rows.agg(F.count("*").alias("rows"), F.sum(size).alias("bytes")).first()
    if not whole["rows"]:
        return rows.drop("shard_row").withColumns({"shard": F.lit(0), "slot": F.lit(0).cast("bigint")})
    kind = rows.schema[key].dataType.simpleString()
    rows = rows.withColumn("shard_place", F.struct(F.col(key).alias("key"), F.col("shard_row").alias("row")))

    def ordered(splitter: tuple) -> tuple:
        return (splitter[0] is not None, splitter[0] if splitter[0] is not None else 0, splitter[1])

    ranges = max(shards * RANGES_PER_SHARD, -(-whole["rows"] // RANGE_RECORDS))
    share = whole["bytes"] / ranges
    splitters: list[tuple] = []
    crowded, wanted = rows, {0: ranges}
    while wanted:
        # A chance in proportion to the size; records larger than one sampling step always come.
        step = share / SAMPLES_PER_RANGE
        drawn = crowded.where(F.rand(11) * step < F.col(size)).select(
            F.col(key).alias("key"), F.col("shard_row").alias("row"), F.greatest(F.col(size), F.lit(step)).alias("weight"),
            range_number(splitters, kind).alias("range")).collect()
        added = []
        for number, parts in wanted.items():
            sample = sorted((((r["key"], r["row"]), float(r["weight"])) for r in drawn if r["range"] == number),
                            key=lambda s: ordered(s[0]))
            added += quantile_splitters(sample, parts)
        if splitters and set(added) <= set(splitters):
            break
        splitters = sorted({*splitters, *added}, key=ordered)
        located = rows.withColumn("shard_range", range_number(splitters, kind))
        sizes = located.groupBy("shard_range").agg(F.sum(size).alias("bytes"), F.count("*").alias("rows")).collect()
        wanted = {r["shard_range"]: int(r["bytes"] / share) + 1 for r in sizes if r["bytes"] > OVERFULL * share and r["rows"] > 1}
        crowded = located.where(F.col("shard_range").isin(list(wanted))).drop("shard_range")
    located = rows.withColumn("shard_range", range_number(splitters, kind))
    earlier = Window.orderBy("shard_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = located.groupBy("shard_range").agg(F.sum(size).alias("bytes"), F.count("*").alias("rows")).select(
        "shard_range", F.coalesce(F.sum("bytes").over(earlier), F.lit(0)).alias("shard_bytes"),
        F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("shard_rows"))
    inside = Window.partitionBy("shard_range").orderBy(F.col(key).asc_nulls_first(), "shard_row")
    before = F.col("shard_bytes") + F.sum(size).over(inside) - F.col(size)
    placed = materialise(
        located.join(F.broadcast(starts), "shard_range")
        .withColumn("shard", F.floor(before * shards / F.lit(whole["bytes"])).cast("int"))
        .withColumn("slot", F.col("shard_rows") + F.row_number().over(inside) - 1)
        .drop("shard_range", "shard_bytes", "shard_rows", "shard_row", "shard_place"), "shard_places")
    firsts = placed.groupBy("shard").agg(F.min("slot").alias("shard_first"))
    return placed.join(F.broadcast(firsts), "shard").withColumn("slot", F.col("slot") - F.col("shard_first")).drop("shard_first")


def write_shards(records: DataFrame, key: str, size: str, shards: int, target: str) -> None:
    """Store ``records`` as Parquet, one folder ``shard=N`` for each shard."""
    (assign_shards(records, key, size, shards).repartition(shards, "shard").sortWithinPartitions("shard", "slot")
     .write.partitionBy("shard").parquet(target))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The place of every document in 40 shards of nearly equal size in bytes.

    A null text counts as an empty one.  Every record counts 16 bytes more than its text.
    """
    text = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    records = read_table(spark, folder, "documents").select(
        "doc_id", (F.octet_length(text) + 16).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32"))
    return assign_shards(records, "doc_id", "size", 40).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
