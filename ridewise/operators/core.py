"""Normalisation of staged rides into the core model.

Every operation is insert-if-absent: it computes the rows a core table gains
from a set of staged rows and never changes or removes existing rows, so a
rerun adds nothing and a rerun after a partial load completes it.

Lookup names of all six dimensions are gathered in one pass over the staged
rows. New names receive ids continuing from the largest existing id, in
code-point order of the names; the numbering is distributed (range partition,
per-partition counts, running offsets) so no step funnels all names through
one task.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridewise.schemas import CORE_SCHEMAS
from ridewise.sources.tables import written


@dataclass(frozen=True)
class Lookup:
    table: str
    id_col: str
    name_col: str
    sources: tuple[str, ...]


# Each lookup table, its columns, and the staged columns that feed it.
LOOKUPS: dict[str, Lookup] = {
    "booking_statuses": Lookup("booking_statuses", "status_id", "status_name", ("booking_status",)),
    "vehicle_types": Lookup("vehicle_types", "vehicle_type_id", "vehicle_type_name", ("vehicle_type",)),
    "locations": Lookup("locations", "location_id", "location_name", ("pickup_location", "drop_location")),
    "payment_methods": Lookup("payment_methods", "payment_method_id", "method_name", ("payment_method",)),
    "cancellation_reasons": Lookup(
        "cancellation_reasons", "reason_id", "reason_description",
        ("reason_for_cancelling_by_customer", "driver_cancellation_reason"),
    ),
    "incomplete_reasons": Lookup("incomplete_reasons", "reason_id", "reason_description", ("incomplete_rides_reason",)),
}

# Staged name column -> (lookup, fact id column) for the booking fact.
FACT_REFERENCES: list[tuple[str, str, str]] = [
    ("booking_status", "booking_statuses", "status_id"),
    ("vehicle_type", "vehicle_types", "vehicle_type_id"),
    ("pickup_location", "locations", "pickup_location_id"),
    ("drop_location", "locations", "drop_location_id"),
    ("payment_method", "payment_methods", "payment_method_id"),
]

# Booking measures: staged column -> (core column, decimal type).
MEASURES: list[tuple[str, str, str]] = [
    ("avg_vtat", "avg_vtat", "decimal(6,2)"),
    ("avg_ctat", "avg_ctat", "decimal(6,2)"),
    ("booking_value", "booking_value", "decimal(10,2)"),
    ("ride_distance", "ride_distance", "decimal(6,2)"),
    ("driver_ratings", "driver_rating", "decimal(3,2)"),
    ("customer_rating", "customer_rating", "decimal(3,2)"),
]


def staged_names(staged: DataFrame, tables: list[str] | None = None) -> DataFrame:
    """Distinct ``(lookup, name)`` pairs of the staged rows, for every lookup at once."""
    tables = list(LOOKUPS) if tables is None else tables
    pairs = [
        F.struct(F.lit(t).alias("lookup"), F.col(src).alias("name"))
        for t in tables for src in LOOKUPS[t].sources
    ]
    return (
        staged.select(F.explode(F.array(*pairs)).alias("p"))
        .select("p.lookup", "p.name")
        .where(F.col("name").isNotNull())
        .distinct()
    )


def in_ranges(df: DataFrame, *columns: str) -> DataFrame:
    """``df`` range-partitioned by ``columns``, with each row's partition number in ``_part``.

    The rows are stored, so that recomputation after a lost executor sees
    the same partitions.
    """
    return written(df.repartitionByRange(*columns).withColumn("_part", F.spark_partition_id()), "ranges")


def number_in_order(parted: DataFrame, group_col: str, order_col: str, id_col: str, starts: DataFrame) -> DataFrame:
    """Give each row ``start + rank`` in ascending ``order_col`` within its group.

    ``starts`` holds one row per group (``group_col``, ``_start``). Values of
    ``order_col`` are unique within a group, so the ids depend only on the set
    of rows, never on partitioning. ``parted`` comes from ``in_ranges`` by (group,
    value); each partition numbers its own rows and adds the count of the group's
    rows in earlier partitions.
    """
    counts = parted.groupBy(group_col, "_part").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(group_col).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(group_col, "_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    local = parted.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_part", group_col).orderBy(order_col))
    )
    return (
        local.join(offsets, [group_col, "_part"])
        .join(starts, group_col, "left")
        .withColumn(id_col, (F.coalesce("_start", F.lit(0)) + F.col("_offset") + F.col("_local")).cast("long"))
        .drop("_part", "_offset", "_local", "_start")
    )


def new_lookup_names(names: DataFrame, existing: dict[str, DataFrame]) -> tuple[DataFrame, dict[str, int]]:
    """New ``(lookup, name, id)`` rows for all lookups at once, and their count per lookup.

    ``names`` holds distinct ``(lookup, name)`` candidates. A name already in
    its lookup is dropped; the rest get ids after the lookup's largest id, in
    code-point order of the names. Both results are stored data, so without new
    names nothing is left to number.
    """
    known = None
    starts = None
    for table, frame in existing.items():
        lk = LOOKUPS[table]
        part = frame.select(F.lit(table).alias("lookup"), F.col(lk.name_col).alias("name"))
        known = part if known is None else known.unionByName(part)
        top = frame.agg(F.lit(table).alias("lookup"), F.max(lk.id_col).cast("long").alias("_start"))
        starts = top if starts is None else starts.unionByName(top)
    fresh = written(names.join(known, ["lookup", "name"], "left_anti"), "new-names")
    per_lookup = dict(fresh.groupBy("lookup").count().collect())
    if not per_lookup:
        return fresh.withColumn("id", F.lit(None).cast("long")), per_lookup
    numbered = number_in_order(in_ranges(fresh, "lookup", "name"), "lookup", "name", "id", starts)
    return written(numbered, "numbered-names"), per_lookup


def new_lookup_rows(names: DataFrame, existing: DataFrame, lookup: Lookup) -> DataFrame:
    """Rows one lookup gains: unseen names with ids after the largest existing id.

    ``names`` holds the candidate names in a column called ``name``.
    """
    tagged = names.select(F.lit(lookup.table).alias("lookup"), "name")
    fresh, _ = new_lookup_names(tagged, {lookup.table: existing})
    return fresh.select(F.col("id").alias(lookup.id_col), F.col("name").alias(lookup.name_col))


def extend_lookup(staged: DataFrame, existing: DataFrame, table: str) -> DataFrame:
    """The lookup after a load: existing rows unchanged plus the new names."""
    lookup = LOOKUPS[table]
    names = staged_names(staged, [table]).select("name")
    return existing.select(lookup.id_col, lookup.name_col).unionByName(new_lookup_rows(names, existing, lookup))


def new_customers(staged: DataFrame, customers: DataFrame) -> DataFrame:
    """Customer ids of the staged rows not yet known; customers have no surrogate key."""
    ids = staged.select("customer_id").where(F.col("customer_id").isNotNull()).distinct()
    return ids.join(customers.select("customer_id"), "customer_id", "left_anti")


def _to_decimal(col: Column, dtype: str) -> Column:
    """Round half away from zero to two places; values too wide for the type become NULL."""
    return col.try_cast(dtype)


def new_bookings(staged: DataFrame, bookings: DataFrame, lookups: dict[str, DataFrame]) -> DataFrame:
    """Booking facts for staged bookings not already loaded, names swapped for ids."""
    return booking_facts(staged.join(bookings.select("booking_id"), "booking_id", "left_anti"), lookups)


def booking_facts(staged: DataFrame, lookups: dict[str, DataFrame]) -> DataFrame:
    """Staged bookings as rows of the booking table, names swapped for ids; rows without an id are left out.

    Lookups are dimension-sized; the joins are left joins on the name so that
    a NULL or unknown name gives a NULL id, and Spark broadcasts the lookup
    once its size is known to be under the broadcast threshold.
    """
    rows = staged.where(F.col("booking_id").isNotNull())
    for name_col, table, id_col in FACT_REFERENCES:
        lk = LOOKUPS[table]
        dim = lookups[table].select(F.col(lk.name_col).alias(name_col), F.col(lk.id_col).alias(id_col))
        rows = rows.join(dim, name_col, "left")
    return rows.select(
        "booking_id",
        "booking_date",
        "booking_time",
        "status_id",
        "customer_id",
        "vehicle_type_id",
        "pickup_location_id",
        "drop_location_id",
        *[_to_decimal(F.col(src), dtype).alias(dst) for src, dst, dtype in MEASURES[:4]],
        *[_to_decimal(F.col(src), dtype).alias(dst) for src, dst, dtype in MEASURES[4:]],
        "payment_method_id",
    )


def named_bookings(bookings: DataFrame, lookups: dict[str, DataFrame]) -> DataFrame:
    """Bookings with names in place of lookup ids: NULL for an id that is NULL or unknown. Other columns stay."""
    names = {id_col: name_col for name_col, _, id_col in FACT_REFERENCES}
    columns = [names.get(c, c) for c in bookings.columns]
    for name_col, table, id_col in FACT_REFERENCES:
        lk = LOOKUPS[table]
        dim = lookups[table].select(F.col(lk.id_col).alias(id_col), F.col(lk.name_col).alias(name_col))
        bookings = bookings.join(dim, id_col, "left")
    return bookings.select(*columns)


def new_cancellations(staged: DataFrame, cancellations: DataFrame, reasons: DataFrame) -> DataFrame:
    """One cancellation per staged booking; a customer cancellation wins over a driver one.

    A flag must equal 1 and come with a reason; a flag without a reason gives
    no row. Bookings already in ``cancellations`` are skipped.
    """
    customer = (F.col("cancelled_rides_by_customer") == 1) & F.col("reason_for_cancelling_by_customer").isNotNull()
    driver = (F.col("cancelled_rides_by_driver") == 1) & F.col("driver_cancellation_reason").isNotNull()
    events = staged.where(F.col("booking_id").isNotNull() & (customer | driver)).select(
        "booking_id",
        F.when(customer, F.lit("CUSTOMER")).otherwise(F.lit("DRIVER")).alias("cancelled_by"),
        F.when(customer, F.col("reason_for_cancelling_by_customer"))
        .otherwise(F.col("driver_cancellation_reason")).alias("reason_description"),
    )
    events = events.join(cancellations.select("booking_id"), "booking_id", "left_anti")
    return events.join(reasons.select("reason_id", "reason_description"), "reason_description").select(
        "booking_id", "cancelled_by", "reason_id"
    )


def new_incomplete_rides(staged: DataFrame, incomplete: DataFrame, reasons: DataFrame) -> DataFrame:
    """One incomplete-ride row per staged booking flagged incomplete with a reason."""
    events = staged.where(
        F.col("booking_id").isNotNull()
        & (F.col("incomplete_rides") == 1)
        & F.col("incomplete_rides_reason").isNotNull()
    ).select("booking_id", F.col("incomplete_rides_reason").alias("reason_description"))
    events = events.join(incomplete.select("booking_id"), "booking_id", "left_anti")
    return events.join(reasons.select("reason_id", "reason_description"), "reason_description").select(
        "booking_id", "reason_id"
    )


def core_deltas(staged: DataFrame, core: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Rows each of the ten core tables gains from ``staged``, in load order.

    All lookup names are gathered in one distinct pass; each lookup's new rows
    come from that shared frame. Facts and events are resolved against the
    lookups as extended by the same load.
    """
    fresh, _ = new_lookup_names(staged_names(staged), {t: core[t] for t in LOOKUPS})
    deltas: dict[str, DataFrame] = {}
    extended: dict[str, DataFrame] = {}
    for table, lookup in LOOKUPS.items():
        deltas[table] = fresh.where(F.col("lookup") == F.lit(table)).select(
            F.col("id").alias(lookup.id_col), F.col("name").alias(lookup.name_col)
        )
        extended[table] = core[table].select(lookup.id_col, lookup.name_col).unionByName(deltas[table])
    deltas["customers"] = new_customers(staged, core["customers"])
    deltas["bookings"] = new_bookings(staged, core["bookings"], extended)
    deltas["cancellations"] = new_cancellations(staged, core["cancellations"], extended["cancellation_reasons"])
    deltas["incomplete_rides"] = new_incomplete_rides(staged, core["incomplete_rides"], extended["incomplete_reasons"])
    return {t: deltas[t].select(*CORE_SCHEMAS[t].fieldNames()) for t in deltas}
