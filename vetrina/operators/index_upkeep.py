"""Keeping a stored index current: one document per key, with the postings of its latest text.

Two versioned tables belong together: ``documents`` and ``postings``, both dealt out by the
document's key.  With no document-frequency weighting a document's postings depend on it alone, so
an update analyses only the documents that changed and rewrites only the parts that hold them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vetrina.operators.analysis import term_vectors
from vetrina.session import materialise
from vetrina.sources.versioned import VersionedTables, part_of, parts_in


def latest_documents(rows: DataFrame, key: str, order: list[str]) -> DataFrame:
    """One row per key, the largest by ``order`` (map-side partial aggregation, so a popular key costs little)."""
    last = F.max_by(F.struct(*[c for c in rows.columns if c != key]), F.struct(*order))
    return rows.groupBy(key).agg(last.alias("_last")).select(key, "_last.*")


def update_index(tables: VersionedTables, version: int, arrived: DataFrame, key: str, order: list[str],
                 stop_words: list[str]) -> None:
    """Merge ``arrived`` documents (``key``, ``description`` and more) into the stored index.

    A document replaces the stored one of its key if it is larger by ``order``; older ones change
    nothing, whenever they come.  Documents get their term vector as ``terms``; postings carry the
    posting columns of the stored table, taken from the document.
    """
    fresh = materialise(latest_documents(arrived, key, order).withColumn("part", part_of(key)), "arrived_documents")
    stored = tables.read("documents", parts_in(fresh)).select(key, F.struct(*order).alias("_stored"))
    newer = F.col("_stored").isNull() | (F.struct(*order) > F.col("_stored"))
    changed = materialise(fresh.join(stored, key, "left").where(newer).drop("_stored"), "changed_documents")
    parts = parts_in(changed)
    vectors = term_vectors(changed.select(key, "description"), [key], "description", stop_words)
    documents = materialise(changed.join(vectors.select(key, "terms", "norm_sq"), key), "analysed_documents")
    carried = [c for c in tables.read("postings", []).columns if c not in ("term", "tf")]
    terms = documents.select("part", *carried, F.inline("terms"))

    def merged(name: str, rows: DataFrame) -> DataFrame:
        kept = tables.read(name, parts).join(changed.select(key), key, "left_anti")
        return kept.withColumn("part", part_of(key)).unionByName(rows.select(*kept.columns, "part"))

    tables.change(version, {"documents": (merged("documents", documents), parts), "postings": (merged("postings", terms), parts)})
