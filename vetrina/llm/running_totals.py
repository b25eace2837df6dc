"""Running totals inside groups of any size.

The order of each group is cut into stretches.  The stretches' totals are added up first, then the
rows inside each stretch, so a group that holds a third of all rows is still worked on in many tasks.
"""

from __future__ import annotations

from math import isqrt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Places in an order are numbers from 0 to below this.
PLACES = 1 << 31


def stretch(place: Column, rows: int) -> Column:
    """The number of a place's stretch, where about as many stretches as rows in each suit ``rows`` rows."""
    return F.shiftright(place * F.lit(isqrt(max(rows, 1)) + 1), 31)


def running_totals(table: DataFrame, group: str, stretches: Column, order: list[Column], values: dict[str, Column]) -> DataFrame:
    """``table`` with the sum of each of ``values`` over the earlier rows of the same ``group``.

    ``stretches`` must never fall along ``order``; ``group`` and it must not be null.  ``stretch_number`` and names that start
    with ``part_`` are reserved.
    """
    rows = table.withColumn("stretch_number", stretches).withColumns({f"part_{name}": value for name, value in values.items()})
    earlier = Window.partitionBy(group).orderBy("stretch_number").rowsBetween(Window.unboundedPreceding, -1)
    inside = Window.partitionBy(group, "stretch_number").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)

    def before(column: str, window) -> Column:
        return F.coalesce(F.sum(column).over(window), F.lit(0))

    parts = rows.groupBy(group, "stretch_number").agg(*(F.sum(f"part_{name}").alias(f"part_{name}") for name in values))
    parts = parts.select(group, "stretch_number", *(before(f"part_{name}", earlier).alias(f"part_before_{name}") for name in values))
    placed = rows.withColumns({f"part_{name}": before(f"part_{name}", inside) for name in values}).join(parts, [group, "stretch_number"])
    return placed.select(*table.columns, *((F.col(f"part_{name}") + F.col(f"part_before_{name}")).alias(name) for name in values))
