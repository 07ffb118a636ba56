"""A small table that answers the dashboard for any filter, without reading the bookings again.

It holds one row per date, vehicle type and status, with the counts and sums from which all
figures follow. Its size depends on the number of days, not of bookings.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridewise.functions import percent_of_total
from ridewise.operators import dashboard
from ridewise.schemas import CORRELATION_METRICS

METRIC_PAIRS = list(combinations_with_replacement(CORRELATION_METRICS, 2))

#: A metric whose variance is below this share of its mean square counts as constant: that much is rounding.
CONSTANT_SHARE = 1e-12


def summarise(view: DataFrame) -> DataFrame:
    """Summarise the dashboard's booking view by date, vehicle type and status; NULL is a value of its own.

    Sums are taken over decimals, so they do not depend on how the rows are partitioned.
    """
    complete = F.lit(True)
    for metric in CORRELATION_METRICS:
        complete = complete & F.col(metric).isNotNull()

    def total(value: Column) -> Column:
        return F.coalesce(F.sum(value.cast("decimal(28,4)")).cast("double"), F.lit(0.0))

    return view.groupBy("booking_date", "vehicle_type", "booking_status").agg(
        F.count("*").alias("bookings"),
        F.count("booking_value").alias("valued"),
        total(F.col("booking_value")).alias("revenue"),
        F.count_if(complete).alias("complete"),
        *(total(F.when(complete, F.col(m))).alias(f"sum_{m}") for m in CORRELATION_METRICS),
        *(total(F.when(complete, F.col(m) * F.col(n))).alias(f"sum_{m}_x_{n}") for m, n in METRIC_PAIRS),
    )


def select_summary(summary: DataFrame, start_date: dt.date | None = None, end_date: dt.date | None = None,
                   vehicle_type_names: Sequence[str] = (), status_names: Sequence[str] = ()) -> DataFrame:
    """The summary rows of a dashboard filter; filters combine with AND, and an empty list means no filter."""
    if start_date is not None:
        summary = summary.where(F.col("booking_date") >= F.lit(start_date))
    if end_date is not None:
        summary = summary.where(F.col("booking_date") <= F.lit(end_date))
    if vehicle_type_names:
        summary = summary.where(F.col("vehicle_type").isin(list(vehicle_type_names)))
    if status_names:
        summary = summary.where(F.col("booking_status").isin(list(status_names)))
    return summary


def overview_kpis(summary: DataFrame) -> DataFrame:
    """Bookings, revenue and mean value, as ``dashboard.overview_kpis`` gives them for the bookings."""
    totals = summary.agg(*(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("bookings", "valued", "revenue")))
    mean = F.when(F.col("bookings") == 0, 0.0).otherwise(F.try_divide("revenue", "valued"))
    return totals.select(
        F.col("bookings").alias("total_bookings"), F.col("revenue").cast("double").alias("total_revenue"), mean.alias("avg_booking"))


def monthly_revenue_series(summary: DataFrame) -> DataFrame:
    """Revenue per calendar month, gaps filled with 0."""
    return dashboard.monthly_revenue_series(
        summary.where("booking_date IS NOT NULL").withColumnRenamed("revenue", "booking_value"))


def vehicle_revenue(summary: DataFrame) -> DataFrame:
    """Revenue per vehicle type, highest first."""
    return dashboard.vehicle_revenue(summary.withColumnRenamed("revenue", "booking_value"))


def status_counts(summary: DataFrame) -> DataFrame:
    """Bookings and share per status."""
    counts = summary.where("booking_status IS NOT NULL").groupBy("booking_status").agg(F.sum("bookings").alias("count"))
    return counts.withColumn("pct", percent_of_total("count")).orderBy(F.desc("count"), "booking_status")


def correlation_complete_rows(summary: DataFrame) -> DataFrame:
    """Pearson correlation of every metric pair over the complete bookings; no rows when there are none."""
    sums = ["complete", *(f"sum_{m}" for m in CORRELATION_METRICS), *(f"sum_{m}_x_{n}" for m, n in METRIC_PAIRS)]
    totals = summary.agg(*(F.sum(c).cast("double").alias(c) for c in sums)).where("complete > 0")

    def spread(m: str, n: str) -> Column:
        m, n = sorted((m, n), key=CORRELATION_METRICS.index)
        return F.col("complete") * F.col(f"sum_{m}_x_{n}") - F.col(f"sum_{m}") * F.col(f"sum_{n}")

    def varies(m: str) -> Column:
        return spread(m, m) > CONSTANT_SHARE * F.col("complete") * F.col(f"sum_{m}_x_{m}")

    cells = [
        F.struct(F.lit(m).alias("metric_a"), F.lit(n).alias("metric_b"), F.when(
            varies(m) & varies(n), spread(m, n) / (F.sqrt(spread(m, m)) * F.sqrt(spread(n, n)))).alias("corr"))
        for m in CORRELATION_METRICS for n in CORRELATION_METRICS]
    return totals.select(F.inline(F.array(*cells)))


_COMPLETE = " AND ".join(f"b.{m} IS NOT NULL" for m in CORRELATION_METRICS)
_SUMS = [(f"sum_{m}", f"b.{m}") for m in CORRELATION_METRICS]
_SUMS += [(f"sum_{m}_x_{n}", f"b.{m}::DECIMAL(18,2) * b.{n}::DECIMAL(18,2)") for m, n in METRIC_PAIRS]
# ``summarise`` over all bookings, restated for DuckDB.
DASHBOARD_SUMMARY_SQL = f"""
SELECT b.booking_date, v.vehicle_type_name AS vehicle_type, s.status_name AS booking_status, count(*) AS bookings,
       count(b.booking_value) AS valued, coalesce(sum(b.booking_value)::DOUBLE, 0.0) AS revenue,
       count(*) FILTER ({_COMPLETE}) AS complete,
       {", ".join(f"coalesce((sum({value}) FILTER ({_COMPLETE}))::DOUBLE, 0.0) AS {name}" for name, value in _SUMS)}
FROM bookings b LEFT JOIN vehicle_types v USING (vehicle_type_id) LEFT JOIN booking_statuses s USING (status_id)
GROUP BY ALL
"""
