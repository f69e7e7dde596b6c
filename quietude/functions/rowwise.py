"""Row-wise expressions over several columns, with explicit null handling."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def sum_ignoring_nulls(*cols: Column) -> Column:
    """Sum of the non-null values (0 when all are null)."""
    total = F.lit(0.0)
    for c in cols:
        total = total + F.coalesce(c.cast("double"), F.lit(0.0))
    return total


def count_present(*cols: Column) -> Column:
    n = F.lit(0)
    for c in cols:
        n = n + F.when(c.isNotNull(), F.lit(1)).otherwise(F.lit(0))
    return n


def mean_ignoring_nulls(*cols: Column) -> Column:
    """Mean of the non-null values; null when all are null."""
    n = count_present(*cols)
    return F.when(n > 0, sum_ignoring_nulls(*cols) / n)


def band(c: Column, edges: list, labels: list[str], missing: str | None = None) -> Column:
    """Label by ascending upper edges: labels[i] when c < edges[i]; the last label otherwise."""
    out = F.lit(labels[-1])
    for edge, label in reversed(list(zip(edges, labels[:-1]))):
        out = F.when(c < F.lit(edge), F.lit(label)).otherwise(out)
    if missing is not None:
        out = F.when(c.isNull(), F.lit(missing)).otherwise(out)
    else:
        out = F.when(c.isNotNull(), out)
    return out
