"""Integrity audit of the core tables against the model's declared constraints.

Checks are named ``table.column:kind`` and count offending rows:
``duplicate`` (rows whose non-NULL value occurs more than once), ``null``,
``orphan`` (a non-NULL reference without a match), ``domain`` and
``too_long``. Null, domain and length checks on one table share one aggregation pass;
references are counted per value before they are matched against the
distinct keys of the referenced table, so skewed references stay cheap.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Key column of each table, checked for duplicates and NULLs.
KEY_COLUMNS: dict[str, str] = {
    "bookings": "booking_id",
    "customers": "customer_id",
    "cancellations": "booking_id",
    "incomplete_rides": "booking_id",
    "booking_statuses": "status_id",
    "vehicle_types": "vehicle_type_id",
    "locations": "location_id",
    "payment_methods": "payment_method_id",
    "cancellation_reasons": "reason_id",
    "incomplete_reasons": "reason_id",
}
# Name column of each lookup, checked for duplicates and NULLs.
NAME_COLUMNS: dict[str, str] = {
    "booking_statuses": "status_name",
    "vehicle_types": "vehicle_type_name",
    "locations": "location_name",
    "payment_methods": "method_name",
    "cancellation_reasons": "reason_description",
    "incomplete_reasons": "reason_description",
}
# (table, column) -> (referenced table, referenced column).
REFERENCES: dict[tuple[str, str], tuple[str, str]] = {
    ("bookings", "status_id"): ("booking_statuses", "status_id"),
    ("bookings", "customer_id"): ("customers", "customer_id"),
    ("bookings", "vehicle_type_id"): ("vehicle_types", "vehicle_type_id"),
    ("bookings", "pickup_location_id"): ("locations", "location_id"),
    ("bookings", "drop_location_id"): ("locations", "location_id"),
    ("bookings", "payment_method_id"): ("payment_methods", "payment_method_id"),
    ("cancellations", "booking_id"): ("bookings", "booking_id"),
    ("cancellations", "reason_id"): ("cancellation_reasons", "reason_id"),
    ("incomplete_rides", "booking_id"): ("bookings", "booking_id"),
    ("incomplete_rides", "reason_id"): ("incomplete_reasons", "reason_id"),
}
# Largest allowed length in characters of text columns.
MAX_LENGTHS: dict[tuple[str, str], int] = {
    ("bookings", "booking_id"): 20,
    ("bookings", "customer_id"): 20,
    ("customers", "customer_id"): 20,
    ("cancellations", "booking_id"): 20,
    ("incomplete_rides", "booking_id"): 20,
    ("booking_statuses", "status_name"): 100,
    ("vehicle_types", "vehicle_type_name"): 30,
    ("locations", "location_name"): 50,
    ("payment_methods", "method_name"): 20,
    ("cancellation_reasons", "reason_description"): 100,
    ("incomplete_reasons", "reason_description"): 100,
}
CANCELLED_BY_DOMAIN = ["CUSTOMER", "DRIVER"]


def _long_form(wide: DataFrame, names: list[str]) -> DataFrame:
    pairs = [F.struct(F.lit(n).alias("check_name"), F.col(f"`{n}`").cast("long").alias("violations")) for n in names]
    return wide.select(F.explode(F.array(*pairs)).alias("c")).select("c.check_name", "c.violations")


def _duplicates(df: DataFrame, table: str, column: str) -> DataFrame:
    name = f"{table}.{column}:duplicate"
    counts = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("_n"))
    wide = counts.agg(F.coalesce(F.sum(F.when(F.col("_n") > 1, F.col("_n"))), F.lit(0)).alias(name))
    return _long_form(wide, [name])


def _orphans(df: DataFrame, table: str, column: str, ref: DataFrame, ref_col: str) -> DataFrame:
    """Rows whose non-NULL reference has no match.

    References are counted per value first, so a value held by a large share
    of the rows (one customer, one status) becomes a single row before the
    join; the join then pairs distinct values only.
    """
    name = f"{table}.{column}:orphan"
    counts = df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("_n"))
    keys = ref.select(F.col(ref_col).alias(column)).where(F.col(column).isNotNull()).distinct()
    unmatched = counts.join(keys, column, "left_anti")
    return _long_form(unmatched.agg(F.coalesce(F.sum("_n"), F.lit(0)).alias(name)), [name])


def _row_checks(table: str, df: DataFrame) -> DataFrame:
    """Null, domain and length checks of one table in one pass."""
    checks: dict[str, Column] = {}
    joined = df
    for col in {KEY_COLUMNS[table], NAME_COLUMNS.get(table)} - {None}:
        checks[f"{table}.{col}:null"] = F.count(F.when(F.col(col).isNull(), 1))
    for (tab, col), limit in MAX_LENGTHS.items():
        if tab == table:
            checks[f"{table}.{col}:too_long"] = F.count(F.when(F.length(col) > limit, 1))
    if table == "cancellations":
        ok = F.coalesce(F.col("cancelled_by").isin(CANCELLED_BY_DOMAIN), F.lit(False))
        checks["cancellations.cancelled_by:domain"] = F.count(F.when(~ok, 1))
    wide = joined.agg(*[expr.alias(name) for name, expr in checks.items()])
    return _long_form(wide, list(checks))


def integrity_audit(core: dict[str, DataFrame]) -> DataFrame:
    """One row per check with its number of violating rows (0 when clean)."""
    parts = []
    for table, key in KEY_COLUMNS.items():
        df = core[table]
        parts.append(_duplicates(df, table, key))
        if table in NAME_COLUMNS:
            parts.append(_duplicates(df, table, NAME_COLUMNS[table]))
        parts.append(_row_checks(table, df))
        for (tab, col), (ref, ref_col) in REFERENCES.items():
            if tab == table:
                parts.append(_orphans(df, table, col, core[ref], ref_col))
    return reduce(DataFrame.unionByName, parts).orderBy("check_name")
