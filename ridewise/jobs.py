"""Named jobs over a folder of tables, one function per query.

Every function takes a Spark session and the folder holding the tables as
``<name>.parquet`` (``ride_feed``, ``ride_feed_jsonl``, ``bookings``, the six
lookups, ``customers``, ``cancellations``, ``incomplete_rides``) and returns a
DataFrame. Jobs that load data write only to fresh folders under the
session's checkpoint folder; the table folder itself is never modified.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridewise.functions import (
    flag_to_int,
    parse_booking_date,
    parse_booking_time,
    parse_number,
    standardize_category,
    standardize_id,
)
from ridewise.operators import audit, core, dashboard, dashboard_summary, demand, fares, reports, validation
from ridewise.operators.cleaning import clean_feed
from ridewise.operators.dedup import DELIVERY_ORDER, drop_seen, keep_first
from ridewise.operators.profile import profile_feed
from ridewise.plans import export
from ridewise.plans.core_load import extend_names_and_customers, transfer_to_core
from ridewise.plans.history import extend_history
from ridewise.plans.ingest import annotate, ingest, quarantine, staged_rows
from ridewise.plans.merge import merge_latest
from ridewise.plans.merge_names import merge_lookup_names
from ridewise.plans.reconcile import reconcile
from ridewise.plans.replay import replay_rejects
from ridewise.schemas import CATEGORY_FIELDS, CORE_LOAD_ORDER, FEED_FIELDS, FLAG_FIELDS, NUMERIC_FIELDS
from ridewise.sources.feed import json_members, parse_json_records, read_feed_table
from ridewise.sources.tables import TableStore, new_work_dir, read_table, table_path, written

# Parameters of the dashboard's sample filter.
DASHBOARD_START = dt.date(2024, 3, 1)
DASHBOARD_END = dt.date(2024, 8, 31)
DASHBOARD_VEHICLES = ["Sedan", "Auto", "Prime Suv"]
DASHBOARD_STATUSES = ["Completed", "Incomplete"]


def _t(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, tables_dir, name)


def _feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_feed_table(spark, table_path(tables_dir, "ride_feed"))


def _staged(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staged_rows(annotate(_feed(spark, tables_dir)))


def _core(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return {t: _t(spark, tables_dir, t) for t in CORE_LOAD_ORDER}


# --- feed rules and cleaning ------------------------------------------------

def validate_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every feed row with ``is_valid`` and all the reasons it breaks."""
    return annotate(_feed(spark, tables_dir)).select("file_name", "line_no", "is_valid", "reject_reason")


def _rule(name: str):
    def job(spark: SparkSession, tables_dir: str) -> DataFrame:
        return validation.flag_rule(_feed(spark, tables_dir), name)
    job.__name__ = f"rule_{name}"
    job.__doc__ = f"Feed rows that break the {name.replace('_', ' ')} rule, with the reason."
    return job


rule_not_null = _rule("not_null")
rule_completed_fields = _rule("completed_fields")
rule_rating_range = _rule("rating_range")
rule_non_negative = _rule("non_negative")
rule_dual_cancel = _rule("dual_cancel")
rule_customer_reason = _rule("customer_reason")
rule_driver_reason = _rule("driver_reason")
rule_cancel_incomplete = _rule("cancel_incomplete")


def reject_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rejected feed rows as appended to the reject table."""
    store = TableStore(spark, new_work_dir(spark, "rejects"))
    quarantine(store, written(annotate(_feed(spark, tables_dir)), "annotated"), "feed")
    return store.read_load("rejects", "feed").select("file_name", "line_no", "source_name", "raw_record", "reject_reason")


def replay_withdrawn_reason_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bookings that the quarantine gives back once a cancellation reason no longer needs its flag."""
    store = TableStore(spark, new_work_dir(spark, "replay"), base_dir=tables_dir)
    ingest(_feed(spark, tables_dir), store)
    return replay_rejects(store, ["customer_reason", "driver_reason"]).select("booking_id", "file_name", "line_no", "batch_seq")


def conform_to_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The staging table after tables of other shapes were appended to it."""
    store = TableStore(spark, new_work_dir(spark, "conform"))
    for name in ("bookings", "cancellations", "vehicle_types"):
        store.append("staging", _t(spark, tables_dir, name), name)
    return store.read("staging").select(FEED_FIELDS)


def feed_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each feed column holds in each delivered batch."""
    return profile_feed(_feed(spark, tables_dir))


def reject_reason_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rejected rows per single reason."""
    return validation.reject_reason_counts(annotate(_feed(spark, tables_dir)))


def require_columns_jsonl(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per JSON-lines file, each required column that no parseable line carries.

    One aggregate per file: whether any parsed record has each required key.
    """
    from ridewise.schemas import HEADER_OF, REQUIRED_FIELDS
    records = _t(spark, tables_dir, "ride_feed_jsonl")
    keys = F.transform(F.map_keys(json_members("record")), lambda k: F.lower(k))
    has = [
        F.max(F.array_contains(keys, HEADER_OF[c].lower())).alias(c) for c in REQUIRED_FIELDS
    ]
    per_file = records.groupBy("file_name").agg(*has)
    missing = F.array(*[F.when(~F.coalesce(F.col(c), F.lit(False)), F.lit(HEADER_OF[c])) for c in REQUIRED_FIELDS])
    return (
        per_file.select("file_name", F.explode(missing).alias("missing_column"))
        .where(F.col("missing_column").isNotNull())
    )


def clean_feed_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every feed row cleaned into typed staging columns."""
    from ridewise.schemas import STAGED_SCHEMA
    return clean_feed(_feed(spark, tables_dir)).select(*STAGED_SCHEMA.fieldNames())


def standardize_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    feed = _feed(spark, tables_dir)
    return feed.select(
        "file_name", "line_no",
        standardize_id(F.col("booking_id")).alias("booking_id"),
        standardize_id(F.col("customer_id")).alias("customer_id"),
    )


def standardize_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct raw category value with its standard form.

    Values are made distinct before cleaning, so the title-casing runs once
    per distinct value rather than once per row.
    """
    feed = _feed(spark, tables_dir)
    pairs = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value")) for c in CATEGORY_FIELDS])
    distinct = (
        feed.select(F.explode(pairs).alias("p")).select("p.column_name", "p.raw_value")
        .where(F.col("raw_value").isNotNull()).distinct()
    )
    return distinct.withColumn("clean_value", standardize_category(F.col("raw_value")))


def parse_booking_datetime(spark: SparkSession, tables_dir: str) -> DataFrame:
    feed = _feed(spark, tables_dir)
    return feed.select(
        "file_name", "line_no",
        parse_booking_date(F.col("booking_date")).alias("booking_date"),
        parse_booking_time(F.col("booking_time")).alias("booking_time"),
    )


def coerce_numerics(spark: SparkSession, tables_dir: str) -> DataFrame:
    feed = _feed(spark, tables_dir)
    return feed.select("file_name", "line_no", *[parse_number(F.col(c)).alias(c) for c in NUMERIC_FIELDS])


def coerce_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    feed = _feed(spark, tables_dir)
    return feed.select("file_name", "line_no", *[flag_to_int(F.col(c)).alias(c) for c in FLAG_FIELDS])


# --- deduplication ----------------------------------------------------------

def dedup_keep_first(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The staged rows: first valid row per cleaned booking id in delivery order."""
    return _staged(spark, tables_dir).select("booking_id", "file_name", "line_no", "batch_seq")


def dedup_composite_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First valid row per (booking id, customer id) pair."""
    valid = clean_feed(validation.valid_rows(annotate(_feed(spark, tables_dir))))
    return keep_first(valid, ["booking_id", "customer_id"]).select("booking_id", "customer_id", "file_name", "line_no")


def dedup_against_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Staged bookings whose id no earlier load holds."""
    staged = _staged(spark, tables_dir)
    fresh = drop_seen(staged, _t(spark, tables_dir, "bookings"), ["booking_id"])
    return fresh.select("booking_id", "file_name", "line_no", "batch_seq")


def cross_source_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First valid row per booking across the CSV and JSON-lines feeds.

    Order: batch, then CSV before JSON lines, then line.
    """
    csv_rows = annotate(_feed(spark, tables_dir)).withColumn("source", F.lit("csv"))
    jsonl = parse_json_records(_t(spark, tables_dir, "ride_feed_jsonl")).where(F.col("_parsed"))
    json_rows = annotate(jsonl.drop("_parsed", "_record")).withColumn("source", F.lit("jsonl"))
    cols = ["file_name", "line_no", "batch_seq", "source", "booking_id"]
    both = csv_rows.where("is_valid").select(*cols).unionByName(json_rows.where("is_valid").select(*cols))
    both = both.withColumn("booking_id", standardize_id(F.col("booking_id")))
    kept = keep_first(both, ["booking_id"], ["batch_seq", "source", "line_no", "file_name"])
    return kept.select("booking_id", "source", "file_name", "line_no")


# --- core normalisation -----------------------------------------------------

def _dim(table: str):
    def job(spark: SparkSession, tables_dir: str) -> DataFrame:
        return core.extend_lookup(_staged(spark, tables_dir), _t(spark, tables_dir, table), table)
    job.__name__ = f"dim_{table}"
    job.__doc__ = f"The {table.replace('_', ' ')} lookup extended with the staged rows' new names."
    return job


dim_booking_statuses = _dim("booking_statuses")
dim_vehicle_types = _dim("vehicle_types")
dim_locations = _dim("locations")
dim_payment_methods = _dim("payment_methods")
dim_cancellation_reasons = _dim("cancellation_reasons")
dim_incomplete_reasons = _dim("incomplete_reasons")


def dim_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    customers = _t(spark, tables_dir, "customers")
    return customers.unionByName(core.new_customers(_staged(spark, tables_dir), customers))


def _deltas(spark: SparkSession, tables_dir: str) -> dict[str, DataFrame]:
    return core.core_deltas(_staged(spark, tables_dir), _core(spark, tables_dir))


def fact_bookings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The booking facts that the staged rows add, appended once lookups and customers are extended."""
    store = TableStore(spark, new_work_dir(spark, "facts"), base_dir=tables_dir)
    staged = written(_staged(spark, tables_dir), "staged")
    tables = [t for _, t, _ in core.FACT_REFERENCES]
    extend_names_and_customers(store, staged, "feed", list(dict.fromkeys(tables)), count=False)
    lookups = {t: store.read(t) for t in tables}
    store.append("bookings", core.new_bookings(staged, store.read("bookings"), lookups), "feed")
    return store.read_load("bookings", "feed")


def load_cancellations(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _deltas(spark, tables_dir)["cancellations"]


def load_incomplete_rides(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _deltas(spark, tables_dir)["incomplete_rides"]


def stage_to_core(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stage the feed and transfer it into a copy-on-write core; rows added per table.

    The given tables are the store's read-only base; new rows go to a fresh
    folder under the checkpoint folder.
    """
    store = TableStore(spark, new_work_dir(spark, "stage-to-core"), base_dir=tables_dir)
    store.append("staging", _staged(spark, tables_dir).withColumn("ingestion_ts", F.localtimestamp()), "full")
    added = transfer_to_core(store, store.read_load("staging", "full"), "full")
    return spark.createDataFrame(list(added.items()), "table_name string, new_rows long")


def _accounting(spark: SparkSession, tables_dir: str, key: str) -> DataFrame:
    """Rows read, rejected, deduplicated and loaded per value of ``key``.

    One aggregate over the annotated feed and one over the kept rows, joined
    on the key; both are small (one row per batch or file).
    """
    annotated = annotate(_feed(spark, tables_dir))
    totals = annotated.groupBy(key).agg(
        F.count(F.lit(1)).alias("rows_read"), F.count(F.when(~F.col("is_valid"), 1)).alias("rows_rejected")
    )
    kept = staged_rows(annotated).groupBy(key).agg(F.count(F.lit(1)).alias("rows_loaded"))
    joined = totals.join(kept, key, "left").withColumn("rows_loaded", F.coalesce("rows_loaded", F.lit(0)))
    return joined.select(
        key, "rows_read", "rows_rejected",
        (F.col("rows_read") - F.col("rows_rejected") - F.col("rows_loaded")).alias("rows_deduplicated"),
        "rows_loaded",
    ).orderBy(key)


def run_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row accounting per delivered batch, batches taken in delivery order."""
    return _accounting(spark, tables_dir, "batch_seq")


def quality_by_file(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row accounting per delivered file for one run over the whole feed."""
    return _accounting(spark, tables_dir, "file_name")


def incremental_core_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the feed batch by batch into a copy-on-write core; table sizes afterwards.

    See ``ridewise.plans.incremental`` for how batches are tracked.
    """
    from ridewise.plans.incremental import load_batches
    store = TableStore(spark, new_work_dir(spark, "incremental"), base_dir=tables_dir)
    load_batches(store, _feed(spark, tables_dir))
    rows = [(t, store.read(t).count()) for t in CORE_LOAD_ORDER]
    return spark.createDataFrame(rows, "table_name string, total_rows long")


def merge_latest_bookings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every booking after the latest valid delivery replaced what was stored, and whether it changed."""
    store = TableStore(spark, new_work_dir(spark, "merge"), base_dir=tables_dir)
    return merge_latest(store, _feed(spark, tables_dir))


def booking_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every state in which a booking was delivered, with the batches between which it held."""
    return extend_history(TableStore(spark, new_work_dir(spark, "history")), _feed(spark, tables_dir))


def merged_lookup_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lookup entries after a load of the feed, and the entry that each was merged into."""
    store = TableStore(spark, new_work_dir(spark, "merge-names"), base_dir=tables_dir)
    transfer_to_core(store, written(_staged(spark, tables_dir), "staged"), "feed", count=False)
    return merge_lookup_names(store)


def reconcile_feeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per feed column, for how many bookings the CSV and JSON-lines feeds agree or contradict each other."""
    records = staged_rows(annotate(parse_json_records(_t(spark, tables_dir, "ride_feed_jsonl"))))
    return reconcile(_staged(spark, tables_dir), records, new_work_dir(spark, "contradictions"))


def report_suite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the five report families; one row per report with its figures, or per failed family."""
    from ridewise.plans.report_suite import run_report_suite
    return run_report_suite(_core(spark, tables_dir)).table(spark)


def report_figures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every figure of the five report families, one per row."""
    from ridewise.plans.report_suite import report_figures as figures
    return figures(spark, _core(spark, tables_dir))[0]


def export_wide_bookings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The wide booking table, written by month under the checkpoint folder."""
    return export.export_wide_bookings(_core(spark, tables_dir), new_work_dir(spark, "wide-bookings"))


def integrity_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audit.integrity_audit(_core(spark, tables_dir))


# --- reports ----------------------------------------------------------------

def total_bookings(spark, tables_dir):
    return reports.total_bookings(_t(spark, tables_dir, "bookings"))


def status_distribution(spark, tables_dir):
    return reports.status_distribution(_t(spark, tables_dir, "bookings"), _t(spark, tables_dir, "booking_statuses"))


def total_revenue(spark, tables_dir):
    return reports.total_revenue(_t(spark, tables_dir, "bookings"))


def revenue_by_month(spark, tables_dir):
    return reports.revenue_by_month(_t(spark, tables_dir, "bookings"))


def revenue_by_vehicle(spark, tables_dir):
    return reports.revenue_by_vehicle(_t(spark, tables_dir, "bookings"), _t(spark, tables_dir, "vehicle_types"))


def top_pickup_locations(spark, tables_dir):
    return reports.top_pickup_locations(_t(spark, tables_dir, "bookings"), _t(spark, tables_dir, "locations"))


def total_cancellations(spark, tables_dir):
    return reports.total_cancellations(_t(spark, tables_dir, "cancellations"))


def avg_completed_value(spark, tables_dir):
    return reports.avg_completed_value(_t(spark, tables_dir, "bookings"), _t(spark, tables_dir, "booking_statuses"))


def lost_revenue(spark, tables_dir):
    return reports.lost_revenue(
        _t(spark, tables_dir, "bookings"), _t(spark, tables_dir, "booking_statuses"),
        _t(spark, tables_dir, "cancellations"),
    )


def customer_cancel_reasons(spark, tables_dir):
    return reports.customer_cancel_reasons(
        _t(spark, tables_dir, "cancellations"), _t(spark, tables_dir, "cancellation_reasons")
    )


def driver_cancel_reasons(spark, tables_dir):
    return reports.driver_cancel_reasons(
        _t(spark, tables_dir, "cancellations"), _t(spark, tables_dir, "cancellation_reasons")
    )


def total_incomplete(spark, tables_dir):
    return reports.total_incomplete(_t(spark, tables_dir, "incomplete_rides"))


def incomplete_cost(spark, tables_dir):
    return reports.incomplete_cost(_t(spark, tables_dir, "incomplete_rides"), _t(spark, tables_dir, "bookings"))


def avg_incomplete_value(spark, tables_dir):
    return reports.avg_incomplete_value(_t(spark, tables_dir, "incomplete_rides"), _t(spark, tables_dir, "bookings"))


def correlation_matrix(spark, tables_dir):
    return reports.correlation_matrix(_t(spark, tables_dir, "bookings"))


def correlation_by_vehicle(spark, tables_dir):
    return reports.correlation_by_vehicle(_t(spark, tables_dir, "bookings"), _t(spark, tables_dir, "vehicle_types"))


def distance_buckets(spark, tables_dir):
    return reports.distance_buckets(_t(spark, tables_dir, "bookings"))


def distance_buckets_dense(spark, tables_dir):
    return reports.distance_buckets_dense(_t(spark, tables_dir, "bookings"))


def approx_distinct_customers(spark, tables_dir):
    return reports.approx_distinct_customers(_t(spark, tables_dir, "bookings"))


def approx_distance_quantiles(spark, tables_dir):
    return reports.approx_distance_quantiles(_t(spark, tables_dir, "bookings"), _t(spark, tables_dir, "vehicle_types"))


def cancellation_rate_by_location(spark, tables_dir):
    return reports.cancellation_rate_by_location(
        _t(spark, tables_dir, "bookings"), _t(spark, tables_dir, "locations"), _t(spark, tables_dir, "cancellations")
    )


def customer_repeat_rate(spark, tables_dir):
    return reports.customer_repeat_rate(_t(spark, tables_dir, "bookings"))


def customer_booking_summary(spark, tables_dir):
    return reports.customer_booking_summary(
        _t(spark, tables_dir, "customers"), _t(spark, tables_dir, "bookings"),
        _t(spark, tables_dir, "booking_statuses"), _t(spark, tables_dir, "cancellations"),
    )


def net_lost_revenue(spark, tables_dir):
    return reports.net_lost_revenue(
        _t(spark, tables_dir, "cancellations"), _t(spark, tables_dir, "cancellation_reasons"),
        _t(spark, tables_dir, "bookings"), _t(spark, tables_dir, "booking_statuses"),
    )


def unmet_demand(spark, tables_dir):
    return reports.unmet_demand(
        _t(spark, tables_dir, "bookings"), _t(spark, tables_dir, "booking_statuses"), _t(spark, tables_dir, "locations")
    )


def estimate_missing_values(spark, tables_dir):
    return fares.estimate_missing_values(_t(spark, tables_dir, "bookings"))


def forecast_demand(spark, tables_dir):
    return demand.forecast_demand(_t(spark, tables_dir, "bookings"), _t(spark, tables_dir, "locations"))


# --- dashboard --------------------------------------------------------------

def _view_tables(spark, tables_dir):
    return (
        _t(spark, tables_dir, "bookings"), _t(spark, tables_dir, "vehicle_types"),
        _t(spark, tables_dir, "booking_statuses"),
    )


def filtered_bookings(spark, tables_dir):
    """The dashboard view for its sample filter (March to August 2024, three vehicles, two statuses)."""
    return dashboard.filtered_bookings(
        *_view_tables(spark, tables_dir), DASHBOARD_START, DASHBOARD_END, DASHBOARD_VEHICLES, DASHBOARD_STATUSES
    )


def date_bounds(spark, tables_dir):
    return dashboard.date_bounds(_t(spark, tables_dir, "bookings"))


def filter_options(spark, tables_dir):
    return dashboard.filter_options(_t(spark, tables_dir, "vehicle_types"), _t(spark, tables_dir, "booking_statuses"))


def overview_kpis(spark, tables_dir):
    return dashboard.overview_kpis(filtered_bookings(spark, tables_dir))


def _default_view(spark, tables_dir):
    return dashboard.default_view(*_view_tables(spark, tables_dir))


def monthly_revenue_series(spark, tables_dir):
    return dashboard.monthly_revenue_series(_default_view(spark, tables_dir))


def status_counts(spark, tables_dir):
    return dashboard.status_counts(_default_view(spark, tables_dir))


def vehicle_revenue(spark, tables_dir):
    return dashboard.vehicle_revenue(_default_view(spark, tables_dir))


def correlation_complete_rows(spark, tables_dir):
    return dashboard.correlation_complete_rows(_default_view(spark, tables_dir))


def sample_rows(spark, tables_dir):
    return dashboard.sample_rows(_default_view(spark, tables_dir))


def summarised_dashboard(spark, tables_dir):
    """The stored summary from which the dashboard answers every filter."""
    return written(dashboard_summary.summarise(dashboard.filtered_bookings(*_view_tables(spark, tables_dir))), "dashboard-summary")
