"""Numbering rows in a total order without pulling them into one task.

``number_rows`` sorts with a range-partitioned sort, tags each row with its partition and its
place inside the partition, and stores the tagged rows (so the numbering is fixed even if a
stage is re-run after an executor loss).  It then counts rows per sorted partition (one number
per partition, a size bounded by the partition count, not by the data) and joins each
partition's offset to its rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vetrina.session import materialise

_LOCAL_BITS = 33


def number_rows(df: DataFrame, order: list[Column], out_col: str, start: int = 0) -> DataFrame:
    """Add ``out_col`` = ``start`` + the number of rows before this one in ``order``.

    ``order`` must be a total order (end it with a unique key) for the numbers to be stable.
    """
    tagged = materialise(df.orderBy(*order).withColumn("_row_tag", F.monotonically_increasing_id()), "numbered")
    part = F.shiftright(F.col("_row_tag"), _LOCAL_BITS)
    local = F.col("_row_tag").bitwiseAND(F.lit((1 << _LOCAL_BITS) - 1))
    earlier = Window.orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
    offsets = tagged.groupBy(part.alias("_p")).count().select(
        "_p", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_offset"))
    joined = tagged.withColumn("_part", part).join(F.broadcast(offsets), F.col("_part") == F.col("_p"))
    return joined.withColumn(out_col, F.col("_offset") + local + F.lit(start)).drop("_row_tag", "_part", "_p", "_offset")


def max_before(df: DataFrame, order: list[Column], value: str, out_col: str) -> DataFrame:
    """Add ``out_col`` = the largest ``value`` among the rows before this one in ``order``.

    A distributed prefix scan: a range-partitioned sort, the maximum of every earlier
    partition (one row per partition) and a running maximum inside each partition.
    """
    tagged = materialise(df.orderBy(*order).withColumn("_row_tag", F.monotonically_increasing_id()), "scanned")
    tagged = tagged.withColumn("_part", F.shiftright(F.col("_row_tag"), _LOCAL_BITS))
    per_part = tagged.groupBy("_part").agg(F.max(value).alias("_pmax"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select(F.col("_part").alias("_p"), F.max("_pmax").over(earlier).alias("_before_part"))
    inside = Window.partitionBy("_part").orderBy("_row_tag").rowsBetween(Window.unboundedPreceding, -1)
    scanned = tagged.withColumn("_before_row", F.max(value).over(inside))
    joined = scanned.join(F.broadcast(offsets), F.col("_part") == F.col("_p"))
    best = F.greatest(F.col("_before_part"), F.col("_before_row"))
    return joined.withColumn(out_col, best).drop("_row_tag", "_part", "_p", "_before_part", "_before_row")


def previous_row(df: DataFrame, group: list[str], order: list[Column], values: dict[str, str]) -> DataFrame:
    """Add, for each row, columns from the preceding row of the same ``group`` in ``order``.

    ``values`` maps a source column to the name of the new column.  Rows are numbered in
    (group, order) with a range-partitioned sort, which splits even a group holding a third of
    all rows over many tasks, and each row is joined to the row numbered one before it; a
    window partitioned by the group would hold that whole group in one task.
    """
    numbered = number_rows(df, [F.col(g).asc() for g in group] + list(order), "_n")
    prev = numbered.select(*[F.col(g).alias(f"_p_{g}") for g in group], (F.col("_n") + 1).alias("_pn"),
                           *[F.col(src).alias(dst) for src, dst in values.items()])
    cond = numbered["_n"] == prev["_pn"]
    for g in group:
        cond = cond & numbered[g].eqNullSafe(prev[f"_p_{g}"])
    joined = numbered.join(prev, cond, "left")
    return joined.drop("_n", "_pn", *[f"_p_{g}" for g in group])


def top_rows(df: DataFrame, order: list[Column], k: int, out_col: str) -> DataFrame:
    """The first ``k`` rows in ``order``, numbered from 1 (a per-partition top-k, then a merge)."""
    top = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return top.withColumn(out_col, F.row_number().over(w))
