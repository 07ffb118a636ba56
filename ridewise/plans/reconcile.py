"""Comparing what two feeds say about the same bookings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridewise.schemas import FEED_FIELDS
from ridewise.sources.tables import written

COMPARED_FIELDS = [c for c in FEED_FIELDS if c != "booking_id"]


def _contradiction(column: str) -> Column:
    """The two values of a column and how they differ; NULL where both feeds agree."""
    csv, jsonl = F.col(f"csv.{column}"), F.col(f"jsonl.{column}")
    kind = F.when(jsonl.isNull(), "csv_only").when(csv.isNull(), "jsonl_only").otherwise("different")
    return F.when(~csv.eqNullSafe(jsonl), F.struct(
        F.lit(column).alias("column_name"), kind.alias("kind"),
        csv.cast("string").alias("csv_value"), jsonl.cast("string").alias("jsonl_value")))


def reconcile(csv_staged: DataFrame, jsonl_staged: DataFrame, folder: str) -> DataFrame:
    """Compare the bookings staged from both feeds, column by column.

    Every contradiction goes to a new ``folder`` as a row of booking_id, column_name, kind, csv_value and
    jsonl_value. Returns one row per column with how many shared bookings have the same value in
    both feeds, different ones, or a value in one feed only. Each input has one row per booking.
    """
    csv = csv_staged.select("booking_id", F.struct(*COMPARED_FIELDS).alias("csv"))
    jsonl = jsonl_staged.select("booking_id", F.struct(*COMPARED_FIELDS).alias("jsonl"))
    found = F.array_compact(F.array(*(_contradiction(c) for c in COMPARED_FIELDS)))
    shared = written(csv.join(jsonl, "booking_id").select("booking_id", found.alias("found")), "shared-bookings")
    shared.select("booking_id", F.inline("found")).write.parquet(folder)

    contradictions = csv.sparkSession.read.parquet(folder)
    kinds = ["different", "csv_only", "jsonl_only"]
    per_column = contradictions.groupBy("column_name").agg(*(F.count_if(F.col("kind") == k).alias(k) for k in kinds))
    # One row that holds the number of shared bookings, spread over the compared columns.
    columns = shared.agg(F.count("*").alias("shared")).select(
        "shared", F.explode(F.array(*map(F.lit, COMPARED_FIELDS))).alias("column_name"))
    counted = columns.join(per_column, "column_name", "left").fillna(0, kinds)
    return counted.select("column_name", F.expr("shared - different - csv_only - jsonl_only").alias("same"), *kinds)
