"""Aggregate and report expressions: correlation, shares and distance bands."""

from __future__ import annotations

from pyspark.sql import Column, Window
from pyspark.sql import functions as F

from ridewise.schemas import DISTANCE_EDGES, DISTANCE_LABELS


def pearson(a: Column, b: Column) -> Column:
    """Pearson correlation over the rows where both inputs are non-NULL.

    Built from ``regr_sxy``/``regr_sxx``/``regr_syy``, which drop NULLs per pair,
    and ``try_divide``, so a constant column or fewer than two pairs gives NULL
    instead of an ANSI divide-by-zero error.
    """
    a = a.cast("double")
    b = b.cast("double")
    return F.try_divide(F.regr_sxy(b, a), F.sqrt(F.regr_sxx(b, a) * F.regr_syy(b, a)))


def percent_of_total(count_col: str) -> Column:
    """100 * count / total count of the frame it is evaluated on.

    Meant for already-aggregated frames (one row per group), where the
    unpartitioned window only sees as many rows as there are groups.
    """
    return F.lit(100.0) * F.col(count_col) / F.sum(count_col).over(Window.partitionBy())


def distance_band(col: Column, edges: list[float] | None = None, labels: list[str] | None = None) -> Column:
    """Label of the left-closed band holding the distance; NULL outside the edges."""
    edges = DISTANCE_EDGES if edges is None else edges
    labels = DISTANCE_LABELS if labels is None else labels
    expr = None
    for low, high, label in zip(edges[:-1], edges[1:], labels):
        cond = (col >= F.lit(low)) & (col < F.lit(high))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr
