"""The five report families run together over the core tables.

Each family is a set of named result DataFrames. Because DataFrames are lazy,
a family's failure shows at the action, so the suite materialises each family
inside its own error boundary: one failing family is recorded and the others
still run.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridewise.operators import reports
from ridewise.plans.steps import log
from ridewise.sources.tables import written

Family = Callable[[dict[str, DataFrame]], dict[str, DataFrame]]


def bookings_family(t: dict[str, DataFrame]) -> dict[str, DataFrame]:
    return {
        "total_bookings": reports.total_bookings(t["bookings"]),
        "status_distribution": reports.status_distribution(t["bookings"], t["booking_statuses"]),
    }


def revenue_family(t: dict[str, DataFrame]) -> dict[str, DataFrame]:
    return {
        "total_revenue": reports.total_revenue(t["bookings"]),
        "revenue_by_month": reports.revenue_by_month(t["bookings"]),
        "revenue_by_vehicle": reports.revenue_by_vehicle(t["bookings"], t["vehicle_types"]),
        "top_pickup_locations": reports.top_pickup_locations(t["bookings"], t["locations"]),
    }


def cancellations_family(t: dict[str, DataFrame]) -> dict[str, DataFrame]:
    return {
        "total_cancellations": reports.total_cancellations(t["cancellations"]),
        "avg_completed_value": reports.avg_completed_value(t["bookings"], t["booking_statuses"]),
        "lost_revenue": reports.lost_revenue(t["bookings"], t["booking_statuses"], t["cancellations"]),
        "customer_cancel_reasons": reports.customer_cancel_reasons(t["cancellations"], t["cancellation_reasons"]),
        "driver_cancel_reasons": reports.driver_cancel_reasons(t["cancellations"], t["cancellation_reasons"]),
    }


def incomplete_family(t: dict[str, DataFrame]) -> dict[str, DataFrame]:
    return {
        "total_incomplete": reports.total_incomplete(t["incomplete_rides"]),
        "incomplete_cost": reports.incomplete_cost(t["incomplete_rides"], t["bookings"]),
        "avg_incomplete_value": reports.avg_incomplete_value(t["incomplete_rides"], t["bookings"]),
    }


def correlations_family(t: dict[str, DataFrame]) -> dict[str, DataFrame]:
    return {
        "correlation_matrix": reports.correlation_matrix(t["bookings"]),
        "correlation_by_vehicle": reports.correlation_by_vehicle(t["bookings"], t["vehicle_types"]),
        "distance_buckets": reports.distance_buckets(t["bookings"]),
    }


FAMILIES: dict[str, Family] = {
    "bookings": bookings_family,
    "revenue": revenue_family,
    "cancellations": cancellations_family,
    "incomplete": incomplete_family,
    "correlations": correlations_family,
}


# Titles of the families in the table of figures.
FAMILY_TITLES: dict[str, str] = {
    "bookings": "Bookings Insights",
    "revenue": "Revenue Analysis",
    "cancellations": "Cancellation Analysis",
    "incomplete": "Incomplete Rides Analysis",
    "correlations": "Correlation Analysis",
}

FIGURES_SCHEMA = "family string, report string, item string, figure string, value double"


@dataclass
class SuiteResult:
    """Every report's rows as JSON objects, and the error of every family that failed."""

    figures: dict[str, list[str]] = field(default_factory=dict)
    errors: dict[str, str] = field(default_factory=dict)

    def table(self, spark: SparkSession) -> DataFrame:
        """One row per report, its figures as a JSON array, and one per failed family."""
        rows = [(name, "ok", len(found), f"[{','.join(found)}]") for name, found in self.figures.items()]
        rows += [(family, f"failed: {error}", 0, None) for family, error in self.errors.items()]
        return spark.createDataFrame(rows, "report string, status string, rows long, figures string")


def run_report_suite(tables: dict[str, DataFrame], families: dict[str, Family] | None = None) -> SuiteResult:
    """Compute every report, family by family; failures are recorded, not raised.

    Reports have a row per status, month, vehicle type, reason or band, so their
    figures fit on the driver.
    """
    suite = SuiteResult()
    for family, build in (families or FAMILIES).items():
        try:
            suite.figures |= {
                name: [r[0] for r in df.select(F.to_json(F.struct("*"), {"ignoreNullFields": "false"})).collect()]
                for name, df in build(tables).items()}
        except Exception as exc:
            suite.errors[family] = f"{type(exc).__name__}: {exc}"
    return suite


def figure_rows(family: str, report: str, result: DataFrame) -> DataFrame:
    """One row per figure of a report. Its text columns and the month name the item; a month's name is no figure."""
    keys = [c for c, kind in result.dtypes if c == "month" or (kind == "string" and c != "month_name")]
    figures = [F.struct(F.lit(c).alias("figure"), F.col(c).cast("double").alias("value"))
               for c in result.columns if c not in (*keys, "month_name")]
    return result.select(
        F.lit(FAMILY_TITLES.get(family, family)).alias("family"), F.lit(report).alias("report"),
        F.concat_ws("|", *(F.col(c).cast("string") for c in keys)).alias("item"), F.inline(F.array(*figures)))


def report_figures(
    spark: SparkSession, tables: dict[str, DataFrame], families: dict[str, Family] | None = None
) -> tuple[DataFrame, dict[str, str]]:
    """Every figure of the report families in one long table, and the error of every family that failed.

    Each family is stored before the next one runs, so a failure, however late, costs only its own figures.
    """
    out, errors = spark.createDataFrame([], FIGURES_SCHEMA), {}
    for family, build in (families or FAMILIES).items():
        try:
            rows = [figure_rows(family, name, df) for name, df in build(tables).items()]
            out = out.unionByName(written(reduce(DataFrame.unionByName, rows), "figures"))
        except Exception as exc:
            errors[family] = f"{type(exc).__name__}: {exc}"
    if errors:
        log.error("Failed report families: %s", ", ".join(errors))
    return out, errors


# Key columns and figures of each report, for the statement of the table of figures.
_FIGURES_OF: list[tuple[str, str, str, list[str], list[str]]] = [
    ("bookings", "total_bookings", reports.TOTAL_BOOKINGS_SQL, [], ["total_bookings"]),
    ("bookings", "status_distribution", reports.STATUS_DISTRIBUTION_SQL, ["status_name"], ["count", "pct"]),
    ("revenue", "total_revenue", reports.TOTAL_REVENUE_SQL, [], ["total_revenue"]),
    ("revenue", "revenue_by_month", reports.REVENUE_BY_MONTH_SQL, ["month"], ["revenue"]),
    ("revenue", "revenue_by_vehicle", reports.REVENUE_BY_VEHICLE_SQL, ["vehicle_type_name"], ["revenue", "ride_count"]),
    ("revenue", "top_pickup_locations", reports.TOP_PICKUP_LOCATIONS_SQL, ["location_name"], ["revenue", "ride_count"]),
    ("cancellations", "total_cancellations", reports.TOTAL_CANCELLATIONS_SQL, [], ["total_cancellations"]),
    ("cancellations", "avg_completed_value", reports.AVG_COMPLETED_VALUE_SQL, [], ["avg_completed_value"]),
    ("cancellations", "lost_revenue", reports.LOST_REVENUE_SQL, [], ["estimated_lost_revenue"]),
    ("cancellations", "customer_cancel_reasons", reports.CUSTOMER_CANCEL_REASONS_SQL, ["reason_description"], ["count", "pct"]),
    ("cancellations", "driver_cancel_reasons", reports.DRIVER_CANCEL_REASONS_SQL, ["reason_description"], ["count", "pct"]),
    ("incomplete", "total_incomplete", reports.TOTAL_INCOMPLETE_SQL, [], ["total_incomplete"]),
    ("incomplete", "incomplete_cost", reports.INCOMPLETE_COST_SQL, [], ["incomplete_cost"]),
    ("incomplete", "avg_incomplete_value", reports.AVG_INCOMPLETE_VALUE_SQL, [], ["avg_incomplete_value"]),
    ("correlations", "correlation_matrix", reports.CORRELATION_MATRIX_SQL, ["metric_a", "metric_b"], ["corr"]),
    ("correlations", "correlation_by_vehicle", reports.CORRELATION_BY_VEHICLE_SQL,
     ["vehicle_type_name", "metric_a", "metric_b"], ["corr"]),
    ("correlations", "distance_buckets", reports.DISTANCE_BUCKETS_SQL, ["distance_bucket"], ["count", "pct"]),
]
REPORT_FIGURES_SQL = " UNION ALL ".join(
    f"SELECT '{FAMILY_TITLES[family]}' AS family, '{report}' AS report, concat_ws('|', '', {', '.join(keys) or 'NULL'})[2:] AS item, "
    f"'{figure}' AS figure, \"{figure}\"::DOUBLE AS value FROM ({sql})"
    for family, report, sql, keys, figures in _FIGURES_OF for figure in figures)
