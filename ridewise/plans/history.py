"""The history of every booking: each state in which it was delivered, and when that state held.

The state after batch ``b`` is ``history.where("valid_from <= b AND (valid_to > b OR valid_to IS NULL)")``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridewise.operators.cleaning import clean_feed
from ridewise.operators.dedup import keep_first
from ridewise.operators.validation import valid_rows
from ridewise.plans.ingest import annotate
from ridewise.schemas import BOOKING_HISTORY_SCHEMA
from ridewise.sources.tables import TableStore, written

STATE_FIELDS = BOOKING_HISTORY_SCHEMA.fieldNames()[4:]


def deliveries(raw: DataFrame) -> DataFrame:
    """The last valid row of each booking in each batch, cleaned, with the batch as ``valid_from``.

    A booking delivered countless times in one batch leaves each task as one row.
    """
    rows = clean_feed(valid_rows(annotate(raw))).where(F.col("booking_id").isNotNull())
    last = keep_first(rows, ["batch_seq", "booking_id"], [F.desc("line_no"), F.desc("file_name")])
    return last.select("booking_id", F.col("batch_seq").alias("valid_from"), *STATE_FIELDS)


def versions(delivered: DataFrame) -> DataFrame:
    """Number the deliveries that changed a booking, and end each version where the next one starts.

    ``delivered`` has one row per booking and batch, so a group holds at most one row per batch.
    """
    in_order = Window.partitionBy("booking_id").orderBy("valid_from")
    state = F.struct(*STATE_FIELDS)
    before = F.lag(state).over(in_order)
    changed = delivered.withColumn("_changed", before.isNull() | ~before.eqNullSafe(state)).where("_changed")
    numbered = changed.withColumns({
        "version": F.row_number().over(in_order), "valid_to": F.lead("valid_from").over(in_order)})
    return numbered.select(BOOKING_HISTORY_SCHEMA.fieldNames())


def extend_history(store: TableStore, raw: DataFrame) -> DataFrame:
    """Add the deliveries of later batches to the stored history, and return the whole history.

    Batches must come in ascending order, several at once or one by one: the result is the same.
    Delivering a stored batch again changes nothing. Only the buckets of bookings that changed are
    written, and readers see the history before or after the change, never between.
    """
    delivered = written(deliveries(raw), "deliveries")
    stored = store.read("booking_history")
    known = stored.join(delivered.select("booking_id").distinct(), "booking_id", "left_semi")
    # A version stands for the delivery that started it; one that arrives again takes its place.
    earlier = known.join(delivered.select("booking_id", "valid_from"), ["booking_id", "valid_from"], "left_anti")
    after = written(versions(earlier.select(delivered.columns).unionByName(delivered)), "versions")
    changed = after.subtract(known).select("booking_id").distinct()
    store.upsert("booking_history", written(after.join(changed, "booking_id", "left_semi"), "changed-versions"), "booking_id")
    return store.read("booking_history")
