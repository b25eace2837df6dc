"""Column expressions on term vectors (``array<struct<term string, tf bigint>>``).

Raw-count cosine similarity: the dot product over shared terms divided by the product of the
two Euclidean norms, each over the whole vector; 0 when either vector is empty.  These are
higher-order array functions, so they stay in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def norm_sq(vec) -> Column:
    """Sum of squared term counts of a vector (0 for an empty or null vector)."""
    return F.coalesce(F.aggregate(_as_col(vec), F.lit(0).cast("bigint"),
                                  lambda acc, x: acc + x["tf"] * x["tf"]), F.lit(0).cast("bigint"))


def vector_norm(vec) -> Column:
    """Euclidean norm of a term vector."""
    return F.sqrt(norm_sq(vec))


def vector_dot(q, d) -> Column:
    """Sum over shared terms of the two counts."""
    qm = F.map_from_entries(_as_col(q))
    dm = F.map_from_entries(_as_col(d))
    shared = F.map_zip_with(qm, dm, lambda k, a, b: F.coalesce(a, F.lit(0)) * F.coalesce(b, F.lit(0)))
    return F.coalesce(F.aggregate(F.map_values(shared), F.lit(0).cast("bigint"), lambda acc, x: acc + x),
                      F.lit(0).cast("bigint"))


def at_most_one(similarity: Column) -> Column:
    """A similarity without the rounding error that can lift it over 1; 0 where it is undefined."""
    return F.least(F.coalesce(similarity, F.lit(0.0)), F.lit(1.0))


def cosine(q, d) -> Column:
    """Cosine similarity of raw counts; 0 when either vector is empty."""
    denom = F.sqrt(norm_sq(q)) * F.sqrt(norm_sq(d))
    return at_most_one(F.try_divide(vector_dot(q, d).cast("double"), denom))


def cosine_from_parts(dot, q_norm_sq, d_norm_sq) -> Column:
    """Cosine from a dot product and the two sums of squares."""
    denom = F.sqrt(_as_col(q_norm_sq).cast("double")) * F.sqrt(_as_col(d_norm_sq).cast("double"))
    return at_most_one(F.try_divide(_as_col(dot).cast("double"), denom))
