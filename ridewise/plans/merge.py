"""Bringing loaded bookings up to date with their latest valid delivery.

A core load only adds bookings. A merge also replaces those that a feed delivers
again: the latest valid row of a booking wins and replaces the stored row whole.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridewise.operators.cleaning import clean_feed
from ridewise.operators.core import FACT_REFERENCES, booking_facts, named_bookings
from ridewise.operators.dedup import DELIVERY_ORDER, keep_first
from ridewise.operators.validation import valid_rows
from ridewise.plans.core_load import extend_names_and_customers
from ridewise.plans.ingest import annotate
from ridewise.plans.merge_names import with_kept_names
from ridewise.sources.tables import TableStore, written


def latest_rows(annotated: DataFrame) -> DataFrame:
    """The last valid row of each cleaned booking id in delivery order, cleaned."""
    return keep_first(clean_feed(valid_rows(annotated)), ["booking_id"], [F.desc(c) for c in DELIVERY_ORDER])


def merge_latest(store: TableStore, raw: DataFrame) -> DataFrame:
    """Merge the latest valid rows of a feed into the stored bookings, and report on every booking.

    New names and customers are added first, so a run that stops half-way leaves the bookings as
    they were. Returns every booking with names in place of ids, and ``change``: ``inserted``,
    ``updated`` or ``unchanged``. A booking delivered with the values it has is unchanged and not
    written, so merging the same feed again writes nothing.
    """
    load_id = f"merge-{uuid.uuid4().hex[:12]}"
    tables = list(dict.fromkeys(table for _, table, _ in FACT_REFERENCES))
    latest = latest_rows(annotate(raw)).where(F.col("booking_id").isNotNull())
    latest = written(with_kept_names(store, latest), "latest")
    extend_names_and_customers(store, latest, load_id, tables, count=False)
    lookups = {t: store.read(t) for t in tables}

    incoming = written(booking_facts(latest, lookups), "incoming")
    names = F.struct(*(c for c in named_bookings(incoming, lookups).columns if c != "booking_id"))
    new = named_bookings(incoming, lookups).select("booking_id", names.alias("new"))
    old = named_bookings(store.read("bookings"), lookups).select("booking_id", names.alias("old"))
    change = F.when(F.col("old").isNull(), "inserted").when(~F.col("old").eqNullSafe(F.col("new")), "updated")
    changes = written(
        new.join(old, "booking_id", "left").select("booking_id", change.alias("change")).where("change IS NOT NULL"), "changes")
    store.upsert("bookings", written(incoming.join(changes, "booking_id"), "changed"), "booking_id")

    merged = store.read("bookings").join(changes, "booking_id", "left")
    columns = ["booking_id", F.coalesce("change", F.lit("unchanged")).alias("change")]
    named = named_bookings(merged, lookups)
    return named.select(*columns, *(c for c in named.columns if c not in ("booking_id", "change")))
