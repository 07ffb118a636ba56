"""Queries behind the bookings dashboard.

``filtered_bookings`` is the dashboard's view: one row per booking with date,
five metrics as doubles, vehicle type and status, filtered by an inclusive
date range and optional lists of vehicle types and statuses. The other
queries aggregate that view; the default view is the full date range of the
bookings, which leaves out bookings without a date.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridewise.functions import percent_of_total
from ridewise.operators.reports import correlation_matrix, money_sum
from ridewise.schemas import CORRELATION_METRICS

VIEW_COLUMNS = [
    "booking_date", "booking_value", "ride_distance", "avg_vtat", "avg_ctat", "customer_rating",
    "vehicle_type", "booking_status",
]


def filtered_bookings(
    bookings: DataFrame,
    vehicle_types: DataFrame,
    statuses: DataFrame,
    start_date: dt.date | str | None = None,
    end_date: dt.date | str | None = None,
    vehicle_type_names: Sequence[str] | None = None,
    status_names: Sequence[str] | None = None,
) -> DataFrame:
    """The dashboard's booking view; filters combine with AND, an empty list means no filter.

    The date filter sits directly on the bookings scan so Spark pushes it into
    the Parquet reader; the two lookups are dimension-sized and broadcast.
    """
    rows = bookings
    if start_date is not None:
        rows = rows.where(F.col("booking_date") >= F.lit(start_date).cast("date"))
    if end_date is not None:
        rows = rows.where(F.col("booking_date") <= F.lit(end_date).cast("date"))
    view = (
        rows.select("booking_date", "vehicle_type_id", "status_id", *CORRELATION_METRICS)
        .join(vehicle_types.select("vehicle_type_id", F.col("vehicle_type_name").alias("vehicle_type")),
              "vehicle_type_id", "left")
        .join(statuses.select("status_id", F.col("status_name").alias("booking_status")), "status_id", "left")
    )
    if vehicle_type_names:
        view = view.where(F.col("vehicle_type").isin(list(vehicle_type_names)))
    if status_names:
        view = view.where(F.col("booking_status").isin(list(status_names)))
    return view.select(
        "booking_date",
        *[F.col(m).cast("double").alias(m) for m in CORRELATION_METRICS],
        "vehicle_type",
        "booking_status",
    )


def _sql_list(values: Sequence[str]) -> str:
    return ", ".join("'" + v.replace("'", "''") + "'" for v in values)


def filtered_bookings_sql(start: str, end: str, vehicles: Sequence[str], statuses: Sequence[str]) -> str:
    """DuckDB statement of ``filtered_bookings`` for fixed parameters."""
    where = [f"b.booking_date >= DATE '{start}'", f"b.booking_date <= DATE '{end}'"]
    if vehicles:
        where.append(f"v.vehicle_type_name IN ({_sql_list(vehicles)})")
    if statuses:
        where.append(f"s.status_name IN ({_sql_list(statuses)})")
    return f"""
SELECT b.booking_date, b.booking_value::DOUBLE AS booking_value, b.ride_distance::DOUBLE AS ride_distance,
       b.avg_vtat::DOUBLE AS avg_vtat, b.avg_ctat::DOUBLE AS avg_ctat, b.customer_rating::DOUBLE AS customer_rating,
       v.vehicle_type_name AS vehicle_type, s.status_name AS booking_status
FROM bookings b
LEFT JOIN vehicle_types v ON b.vehicle_type_id = v.vehicle_type_id
LEFT JOIN booking_statuses s ON b.status_id = s.status_id
WHERE {' AND '.join(where)}
"""


def date_bounds(bookings: DataFrame) -> DataFrame:
    """Earliest and latest booking date; both NULL when no booking has a date."""
    return bookings.agg(F.min("booking_date").alias("min_date"), F.max("booking_date").alias("max_date"))


DATE_BOUNDS_SQL = "SELECT min(booking_date) AS min_date, max(booking_date) AS max_date FROM bookings"


def default_view(bookings: DataFrame, vehicle_types: DataFrame, statuses: DataFrame) -> DataFrame:
    """The view over the default range: every booking with a date, no other filter.

    The range from ``date_bounds`` covers every non-NULL date, so the view is
    the bookings with a date; no extra pass is needed to find the bounds.
    """
    return filtered_bookings(bookings.where(F.col("booking_date").isNotNull()), vehicle_types, statuses)


DEFAULT_VIEW_SQL = """
SELECT b.booking_date, b.booking_value::DOUBLE AS booking_value, b.ride_distance::DOUBLE AS ride_distance,
       b.avg_vtat::DOUBLE AS avg_vtat, b.avg_ctat::DOUBLE AS avg_ctat, b.customer_rating::DOUBLE AS customer_rating,
       v.vehicle_type_name AS vehicle_type, s.status_name AS booking_status
FROM bookings b
LEFT JOIN vehicle_types v ON b.vehicle_type_id = v.vehicle_type_id
LEFT JOIN booking_statuses s ON b.status_id = s.status_id
WHERE b.booking_date IS NOT NULL
"""


def filter_options(vehicle_types: DataFrame, statuses: DataFrame) -> DataFrame:
    """Names offered by the vehicle and status filters, sorted within each kind."""
    vehicles = vehicle_types.select(F.lit("vehicle_type").alias("option_type"), F.col("vehicle_type_name").alias("name"))
    states = statuses.select(F.lit("booking_status").alias("option_type"), F.col("status_name").alias("name"))
    return vehicles.unionByName(states).where(F.col("name").isNotNull()).orderBy("option_type", "name")


FILTER_OPTIONS_SQL = """
SELECT * FROM (
  SELECT 'vehicle_type' AS option_type, vehicle_type_name AS name FROM vehicle_types
  UNION ALL SELECT 'booking_status', status_name FROM booking_statuses) WHERE name IS NOT NULL
ORDER BY option_type, name
"""


def overview_kpis(view: DataFrame) -> DataFrame:
    """Row count, total value and mean value; all 0 for an empty view.

    Values are summed as decimal so the totals do not depend on partitioning.
    """
    n = F.count(F.lit(1))
    total = money_sum(F.col("booking_value"))
    mean = F.try_divide(total, F.count("booking_value").cast("double"))
    return view.agg(
        n.alias("total_bookings"),
        F.coalesce(total, F.lit(0.0)).alias("total_revenue"),
        F.when(n == 0, F.lit(0.0)).otherwise(mean).alias("avg_booking"),
    )


def overview_kpis_sql(view_sql: str) -> str:
    return f"""
SELECT count(*) AS total_bookings,
       coalesce(sum(booking_value::DECIMAL(20,2))::DOUBLE, 0.0) AS total_revenue,
       CASE WHEN count(*) = 0 THEN 0.0
            ELSE sum(booking_value::DECIMAL(20,2))::DOUBLE / nullif(count(booking_value), 0) END AS avg_booking
FROM ({view_sql})
"""


def monthly_revenue_series(view: DataFrame) -> DataFrame:
    """Revenue per calendar month, labelled by month end, gaps filled with 0.

    Months are generated from the view's first to last month, so the month
    frame holds one row per month of the range, whatever the data volume.
    """
    per_month = view.groupBy(F.trunc("booking_date", "month").alias("month_start")).agg(
        money_sum(F.col("booking_value")).alias("revenue")
    )
    months = per_month.agg(F.min("month_start").alias("lo"), F.max("month_start").alias("hi")).select(
        F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 MONTH"))).alias("month_start")
    )
    return (
        months.join(per_month, "month_start", "left")
        .select(F.last_day("month_start").alias("month_end"), F.coalesce("revenue", F.lit(0.0)).alias("revenue"))
        .orderBy("month_end")
    )


MONTHLY_REVENUE_SERIES_SQL = """
WITH per AS (SELECT date_trunc('month', booking_date)::DATE AS month_start, sum(booking_value)::DOUBLE AS revenue
             FROM bookings WHERE booking_date IS NOT NULL GROUP BY 1),
months AS (SELECT unnest(generate_series(min(month_start), max(month_start), INTERVAL 1 MONTH))::DATE AS month_start
           FROM per HAVING count(*) > 0)
SELECT last_day(m.month_start) AS month_end, coalesce(p.revenue, 0.0) AS revenue
FROM months m LEFT JOIN per p ON m.month_start = p.month_start ORDER BY 1
"""


def status_counts(view: DataFrame) -> DataFrame:
    """Rows and share per status name; rows without a status name left out."""
    counts = (
        view.where(F.col("booking_status").isNotNull())
        .groupBy("booking_status")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    return counts.withColumn("pct", percent_of_total("count")).orderBy(F.desc("count"), F.asc("booking_status"))


def status_counts_sql(view_sql: str) -> str:
    return f"""
SELECT booking_status, count, 100.0::DOUBLE * count / sum(count) OVER () AS pct
FROM (SELECT booking_status, count(*) AS count FROM ({view_sql}) WHERE booking_status IS NOT NULL GROUP BY 1)
ORDER BY count DESC, booking_status
"""


def vehicle_revenue(view: DataFrame) -> DataFrame:
    """Revenue per vehicle type name, an all-NULL group counting as 0; highest first."""
    return (
        view.where(F.col("vehicle_type").isNotNull())
        .groupBy("vehicle_type")
        .agg(F.coalesce(money_sum(F.col("booking_value")), F.lit(0.0)).alias("revenue"))
        .orderBy(F.desc("revenue"), F.asc("vehicle_type"))
    )


def vehicle_revenue_sql(view_sql: str) -> str:
    return f"""
SELECT vehicle_type, coalesce(sum(booking_value::DECIMAL(20,2))::DOUBLE, 0.0) AS revenue
FROM ({view_sql}) WHERE vehicle_type IS NOT NULL GROUP BY 1 ORDER BY revenue DESC, vehicle_type
"""


def correlation_complete_rows(view: DataFrame, metrics: list[str] = CORRELATION_METRICS) -> DataFrame:
    """Correlation matrix over rows that have every metric; no rows when none remain."""
    return correlation_matrix(view.dropna(subset=metrics), metrics, empty_when_no_rows=True)


def sample_rows(view: DataFrame, n: int = 500) -> DataFrame:
    """The first ``n`` rows of the view in a total order, so the sample is repeatable."""
    return view.orderBy(*[F.asc_nulls_first(c) for c in VIEW_COLUMNS]).limit(n)


def sample_rows_sql(view_sql: str, n: int = 500) -> str:
    order = ", ".join(f"{c} ASC NULLS FIRST" for c in VIEW_COLUMNS)
    return f"SELECT * FROM ({view_sql}) ORDER BY {order} LIMIT {n}"
