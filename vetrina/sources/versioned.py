"""Stored tables that are changed in parts, where every change is a version of its own.

The rows of each table lie in numbered parts.  A change writes new files for the parts that it
touches, and then one small list that names the files of every part.  Readers follow the newest
complete list.  So a crash before the list is written leaves the tables as they were, tables that
belong together change together, and the files of untouched parts stay as they are.  No file is ever
changed or deleted: the folders of replaced parts can be removed once nobody reads old versions.

There can be many readers, but only one writer at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from vetrina.sources.folders import names_in

#: Parts of a table that is dealt out by a key.  More parts mean less rewriting for small changes.
PARTS = 64


def part_of(key: str, parts: int = PARTS) -> Column:
    """The part that holds the rows of a key."""
    return F.pmod(F.xxhash64(key), F.lit(parts)).cast("int")


def parts_in(rows: DataFrame) -> list[int]:
    """The distinct numbers in the column ``part``, at most as many as a table has parts."""
    return [r["part"] for r in rows.select("part").distinct().collect()]


class VersionedTables:
    """The tables under ``folder``, by name with the schema (as DDL text) of each."""

    def __init__(self, spark: SparkSession, folder: str, schemas: dict[str, str]):
        self.spark, self.folder, self.schemas = spark, folder.rstrip("/"), schemas

    def _newest(self) -> tuple[int, str]:
        """Number and folder name of the newest complete version; 0 before the first."""
        lists = f"{self.folder}/versions"
        for name in sorted(names_in(self.spark, lists), key=lambda n: int(n.split("-")[0]), reverse=True):
            if "_SUCCESS" in names_in(self.spark, f"{lists}/{name}"):
                return int(name.split("-")[0]), name
        return 0, ""

    def version(self) -> int:
        return self._newest()[0]

    def _files(self) -> dict[tuple[str, int], str]:
        """The folder of each table's parts, below the tables' own folder."""
        number, name = self._newest()
        rows = self.spark.read.parquet(f"{self.folder}/versions/{name}").collect() if number else []
        return {(r["name"], r["part"]): r["files"] for r in rows}

    def read(self, name: str, parts: Iterable[int] | None = None) -> DataFrame:
        """The rows of a table, or of some of its parts."""
        wanted = None if parts is None else set(parts)
        paths = [f"{self.folder}/{files}" for (table, part), files in self._files().items()
                 if table == name and (wanted is None or part in wanted)]
        if not paths:
            return self.spark.createDataFrame([], self.schemas[name])
        return self.spark.read.schema(self.schemas[name]).parquet(*paths)

    def change(self, version: int, replace: dict[str, tuple[DataFrame, Iterable[int] | None]],
               add: dict[str, DataFrame] | None = None, together: bool = False) -> None:
        """Make ``version``: ``replace`` rewrites the given parts of a table (None: all) with rows
        that carry their number in the column ``part``; ``add`` puts rows into a part of their own.

        A table is always changed in the same one of these ways, as both number the parts.
        ``together`` says that the rows of a part are in one task already, so they needn't be moved.
        """
        files = self._files()
        for name, (_, parts) in replace.items():
            gone = None if parts is None else set(parts)
            files = {key: path for key, path in files.items() if key[0] != name or (gone is not None and key[1] not in gone)}
        written = {name: rows for name, (rows, _) in replace.items()}
        written |= {name: rows.withColumn("part", F.lit(version)) for name, rows in (add or {}).items()}
        for name, rows in written.items():
            target = f"{name}/{version}-{uuid.uuid4().hex}"
            columns = self.spark.createDataFrame([], self.schemas[name]).columns
            rows = rows.select(*columns, "part")
            # Spark splits the files of a large part and gathers small ones.
            rows = rows if together else rows.hint("rebalance", F.col("part"))
            rows.write.partitionBy("part").parquet(f"{self.folder}/{target}")
            for part in names_in(self.spark, f"{self.folder}/{target}"):
                if part.startswith("part="):
                    files[name, int(part.removeprefix("part="))] = f"{target}/{part}"
        self._switch(version, files)

    def _switch(self, version: int, files: dict[tuple[str, int], str]) -> None:
        rows = [(name, part, path) for (name, part), path in files.items()]
        self.spark.createDataFrame(rows, "name string, part int, files string").coalesce(1).write.parquet(
            f"{self.folder}/versions/{version}-{uuid.uuid4().hex}")
