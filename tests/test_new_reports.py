"""Reports whose edges the stored tables do not show, on hand-made bookings."""

import datetime as dt

from pyspark.sql import functions as F

from ridewise import jobs
from ridewise.operators import fares, reports
from ridewise.plans.report_suite import FAMILIES, report_figures
from ridewise.schemas import BOOKINGS_SCHEMA, CORE_LOAD_ORDER

STATUSES = [(1, "Completed"), (2, "Cancelled")]


def bookings(spark, rows):
    """(booking_id, customer, day, time, status, value) as booking rows."""
    names = BOOKINGS_SCHEMA.fieldNames()
    df = spark.createDataFrame(rows, "booking_id string, customer_id string, day string, booking_time string, status_id long, value int")
    df = df.withColumns({"booking_date": F.col("day").cast("date"), "booking_value": F.col("value")})
    return df.select(*(F.col(n).cast(BOOKINGS_SCHEMA[n].dataType) if n in df.columns else
                       F.lit(None).cast(BOOKINGS_SCHEMA[n].dataType).alias(n) for n in names))


def test_recovered_cancellations_at_the_edges_of_the_hour(spark):
    cancelled = {"same": "10:00:00", "hour": "09:30:00", "late": "09:29:59", "across": "23:45:00", "untimed": None}
    rows = [(k, f"c-{k}", "2024-02-29", t, 2, None) for k, t in cancelled.items()]
    rows += [("r1", "c-same", "2024-02-29", "10:00:00", 1, 10), ("r2", "c-hour", "2024-02-29", "10:30:00", 1, 20),
             ("r3", "c-late", "2024-02-29", "10:30:00", 1, 30), ("r4", "c-across", "2024-03-01", "00:45:00", 1, 40),
             ("r5", "c-across", "2024-03-01", "00:10:00", 1, None), ("r6", "c-untimed", None, "10:00:00", 1, None)]
    events = [(k, "CUSTOMER", 1) for k in cancelled] + [("without booking", "DRIVER", 9)]
    found = reports.net_lost_revenue(
        spark.createDataFrame(events, "booking_id string, cancelled_by string, reason_id long"),
        spark.createDataFrame([(1, "Late")], "reason_id long, reason_description string"),
        bookings(spark, rows), spark.createDataFrame(STATUSES, "status_id long, status_name string")).collect()
    assert sorted(map(tuple, found)) == [("CUSTOMER", "Late", 5, 2, 75.0), ("DRIVER", None, 1, 0, 25.0)]


def test_estimates_beat_the_mean_and_ignore_held_out_values(spark, data_root):
    given = spark.read.schema(BOOKINGS_SCHEMA).parquet(f"{data_root}/sf0.01/bookings.parquet")
    estimates = fares.estimate_missing_values(given)
    mean = given.where("ride_distance IS NOT NULL AND NOT endswith(booking_id, '0')").agg(F.avg("booking_value")).first()[0]
    known = estimates.where("held_out").join(given.select("booking_id", "booking_value"), "booking_id").where("booking_value IS NOT NULL")
    errors = known.agg(F.sum(F.abs(F.col("estimated_value") - F.col("booking_value"))), F.sum(F.abs(F.lit(mean) - F.col("booking_value")))).first()
    assert errors[0] < 0.3 * float(errors[1])
    assert estimates.where("estimated_value IS NULL OR isnan(estimated_value)").isEmpty()
    spoilt = given.withColumn("booking_value", F.when(F.col("booking_id").endswith("0"), F.lit(1)).otherwise(F.col("booking_value")))
    rounded = F.round("estimated_value", 6)
    assert fares.estimate_missing_values(spoilt).where("held_out").select("booking_id", rounded).exceptAll(
        estimates.where("held_out").select("booking_id", rounded)).isEmpty()


def test_estimates_without_rides_to_learn_from(spark):
    rows = spark.createDataFrame([("10", 1, 5.0, 7), ("11", None, 5.0, None), ("12", 1, None, None)],
                                 "booking_id string, vehicle_type_id long, ride_distance double, booking_value int")
    assert sorted(map(tuple, fares.estimate_missing_values(rows).collect())) == [("10", True, None), ("11", False, None)]
    one = rows.unionByName(spark.createDataFrame([("13", 2, 4.0, 9)], rows.schema))
    assert sorted(map(tuple, fares.estimate_missing_values(one).collect())) == [("10", True, 9.0), ("11", False, 9.0)]


def test_a_failing_family_costs_only_its_own_figures(spark, small_dir):
    tables = {t: jobs._t(spark, small_dir, t) for t in CORE_LOAD_ORDER}

    def late_failure(t):
        return {"broken": t["bookings"].select(F.raise_error(F.lit("made to fail")).cast("double").alias("x"))}

    figures, errors = report_figures(spark, tables, {"bookings": FAMILIES["bookings"], "late": late_failure})
    assert set(errors) == {"late"} and figures.where("report = 'total_bookings'").count() == 1


def test_export_splits_by_month(spark, small_dir, tmp_path):
    from ridewise.plans.export import export_wide_bookings

    core = {t: jobs._t(spark, small_dir, t) for t in CORE_LOAD_ORDER}
    core["bookings"] = core["bookings"].withColumn(
        "booking_date", F.when(F.col("booking_time") < "02", F.lit(None)).otherwise(F.col("booking_date")))
    wide = export_wide_bookings(core, str(tmp_path / "wide"))
    months = {r[0] for r in core["bookings"].select(F.trunc("booking_date", "month")).distinct().collect()}
    assert None in months and {r[0] for r in wide.select("booking_month").distinct().collect()} == months
    folders = {p.name for p in (tmp_path / "wide").iterdir() if p.is_dir()}
    assert f"booking_month={max(filter(None, months), default=dt.date.max)}" in folders and len(folders) == len(months)
    assert wide.count() == core["bookings"].count()
