"""Helpers that several operators share: joins with small tables, and keys for texts."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A stored table of at most so many narrow rows is broadcast in a join; larger ones are shuffled.
BROADCAST_ROWS = 500_000


def sized(table: DataFrame) -> DataFrame:
    """``table``, which must be stored, marked for broadcasting if its counted rows are few."""
    return F.broadcast(table) if table.limit(BROADCAST_ROWS + 1).count() <= BROADCAST_ROWS else table


def with_names_apart(docs: DataFrame, used: Sequence[str], job: Callable[[DataFrame], DataFrame],
                     added: Sequence[str] = ()) -> DataFrame:
    """What ``job`` makes of ``docs``, with the ``added`` columns of the job behind those of ``docs``.

    Columns other than ``used`` have neutral names meanwhile, so they can't clash with the job's own.
    One that is called like an added column is replaced by it.
    """
    names = {name: name if name in used else f"column_{i}" for i, name in enumerate(docs.columns)}
    done = job(docs.toDF(*names.values()))
    return done.select(*(F.col(own).alias(name) for name, own in names.items() if name not in added), *added)


def text_key(text: Column) -> Column:
    """96 bits that stand for a text, so that equal texts are handled once."""
    return F.struct(F.xxhash64(text).alias("a"), F.hash(text).alias("b"))
