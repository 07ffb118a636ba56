"""Export of the core model as one wide table for analysts and other tools."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridewise.operators.core import named_bookings


def wide_bookings(core: dict[str, DataFrame]) -> DataFrame:
    """Every booking with names instead of ids, its cancellation and whether it was left incomplete.

    An id without an entry in its lookup gives NULL; events without a booking give no row.
    """
    cancelled = core["cancellations"].join(core["cancellation_reasons"], "reason_id", "left").select(
        "booking_id", "cancelled_by", F.col("reason_description").alias("cancellation_reason"))
    incomplete = core["incomplete_rides"].join(core["incomplete_reasons"], "reason_id", "left").select(
        "booking_id", F.lit(True).alias("is_incomplete"), F.col("reason_description").alias("incomplete_reason"))
    wide = named_bookings(core["bookings"], core).join(cancelled, "booking_id", "left").join(incomplete, "booking_id", "left")
    return wide.select(
        "booking_id", F.trunc("booking_date", "month").alias("booking_month"),
        *(c for c in named_bookings(core["bookings"], core).columns if c != "booking_id"),
        "cancelled_by", "cancellation_reason", F.coalesce("is_incomplete", F.lit(False)).alias("is_incomplete"), "incomplete_reason")


def export_wide_bookings(core: dict[str, DataFrame], folder: str) -> DataFrame:
    """Write the wide table to a new ``folder``, one sub-folder per month, and return it as written.

    Bookings without a date have a folder of their own. Spark sizes the files while it runs: a large
    month is spread over several tasks, and small months share one.
    """
    wide = wide_bookings(core)
    wide.hint("rebalance", "booking_month").write.partitionBy("booking_month").parquet(folder)
    return wide.sparkSession.read.schema(wide.schema).parquet(folder).select(wide.columns)
