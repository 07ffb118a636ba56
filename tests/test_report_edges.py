"""Report behaviour on small frames built here, including empty and all-NULL groups."""

import datetime as dt
from decimal import Decimal

from ridewise.operators import dashboard, reports
from ridewise.schemas import BOOKINGS_SCHEMA, CORE_SCHEMAS


def bookings(spark, rows):
    full = []
    for i, r in enumerate(rows):
        base = {f: None for f in BOOKINGS_SCHEMA.fieldNames()}
        base.update({"booking_id": f"B{i}", "customer_id": "C", "status_id": 1})
        base.update(r)
        full.append(tuple(base[f] for f in BOOKINGS_SCHEMA.fieldNames()))
    return spark.createDataFrame(full, BOOKINGS_SCHEMA)


def lookup(spark, table, rows):
    return spark.createDataFrame(rows, CORE_SCHEMAS[table])


def test_avg_incomplete_counts_valueless_rides(spark):
    b = bookings(spark, [{"booking_value": Decimal("100")}, {"booking_value": None}])
    inc = spark.createDataFrame([("B0", 1), ("B1", 1)], CORE_SCHEMAS["incomplete_rides"])
    assert reports.avg_incomplete_value(inc, b).first()[0] == 50.0
    empty = spark.createDataFrame([], CORE_SCHEMAS["incomplete_rides"])
    assert reports.avg_incomplete_value(empty, b).first()[0] is None


def test_constant_or_single_row_correlation_is_null(spark):
    b = bookings(spark, [{"booking_value": Decimal("5"), "ride_distance": Decimal(str(i))} for i in range(3)])
    rows = {(r.metric_a, r.metric_b): r.corr for r in reports.correlation_matrix(b).collect()}
    assert rows[("booking_value", "ride_distance")] is None
    assert rows[("ride_distance", "ride_distance")] == 1.0
    one = bookings(spark, [{"booking_value": Decimal("5"), "ride_distance": Decimal("1")}])
    assert all(r.corr is None for r in reports.correlation_matrix(one).collect())


def test_null_revenue_sorts_first_and_dashboard_uses_zero(spark):
    vt = lookup(spark, "vehicle_types", [(1, "Auto"), (2, "Bike")])
    b = bookings(spark, [
        {"vehicle_type_id": 1, "booking_value": Decimal("10"), "booking_date": dt.date(2024, 1, 1)},
        {"vehicle_type_id": 2, "booking_value": None, "booking_date": dt.date(2024, 1, 2)},
    ])
    by_vehicle = reports.revenue_by_vehicle(b, vt).collect()
    assert [(r.vehicle_type_name, r.revenue, r.ride_count) for r in by_vehicle] == [("Bike", None, 1), ("Auto", 10.0, 1)]
    st = lookup(spark, "booking_statuses", [(1, "Completed")])
    view = dashboard.default_view(b, vt, st)
    assert [(r.vehicle_type, r.revenue) for r in dashboard.vehicle_revenue(view).collect()] == [
        ("Auto", 10.0), ("Bike", 0.0)]


def test_month_reports_merge_or_fill(spark):
    b = bookings(spark, [
        {"booking_date": dt.date(2023, 1, 10), "booking_value": Decimal("1")},
        {"booking_date": dt.date(2024, 1, 10), "booking_value": Decimal("2")},
        {"booking_date": None, "booking_value": Decimal("4")},
    ])
    merged = [(r.month, r.month_name, r.revenue) for r in reports.revenue_by_month(b).collect()]
    assert merged == [(1, "January", 3.0), (None, None, 4.0)]
    vt = lookup(spark, "vehicle_types", [])
    st = lookup(spark, "booking_statuses", [])
    series = dashboard.monthly_revenue_series(dashboard.default_view(b, vt, st)).collect()
    assert len(series) == 13 and sum(1 for r in series if r.revenue == 0.0) == 11
    assert series[0].month_end == dt.date(2023, 1, 31)


def test_distance_band_edges(spark):
    b = bookings(spark, [{"ride_distance": Decimal(v)} if v is not None else {} for v in
                         ["0", "5", "499.99", "500", None, "-1"]])
    got = {r.distance_bucket: r["count"] for r in reports.distance_buckets(b).collect()}
    assert got == {"0-5km": 1, "5-10km": 1, "100+km": 1}
    dense = [(r.distance_bucket, r["count"]) for r in reports.distance_buckets_dense(b).collect()]
    assert dense == [("0-5", 1), ("5-10", 1), ("10-20", 0), ("20-50", 0), ("50-100", 0), ("100+", 1)]


def test_overview_kpis_empty_and_valueless(spark):
    vt = lookup(spark, "vehicle_types", [(1, "Auto")])
    st = lookup(spark, "booking_statuses", [(1, "Completed")])
    empty = dashboard.filtered_bookings(bookings(spark, []), vt, st)
    assert tuple(dashboard.overview_kpis(empty).first()) == (0, 0.0, 0.0)
    b = bookings(spark, [{"vehicle_type_id": 1, "booking_date": dt.date(2024, 1, 1)}])
    assert tuple(dashboard.overview_kpis(dashboard.default_view(b, vt, st)).first()) == (1, 0.0, None)


def test_correlation_complete_rows_empty(spark):
    vt = lookup(spark, "vehicle_types", [])
    st = lookup(spark, "booking_statuses", [])
    b = bookings(spark, [{"booking_date": dt.date(2024, 1, 1), "booking_value": Decimal("1")}])
    assert dashboard.correlation_complete_rows(dashboard.default_view(b, vt, st)).count() == 0


def test_approximate_reports_stay_in_bounds(spark, small_dir):
    from ridewise import jobs
    approx = {r.month_start: r.distinct_customers for r in jobs.approx_distinct_customers(spark, small_dir).collect()}
    b = jobs._t(spark, small_dir, "bookings")
    from pyspark.sql import functions as F
    exact = {r[0]: r[1] for r in b.where(F.col("booking_date").isNotNull()).groupBy(
        F.trunc("booking_date", "month")).agg(F.countDistinct("customer_id")).collect()}
    assert approx.keys() == exact.keys()
    assert all(abs(approx[k] - exact[k]) <= 0.05 * exact[k] for k in exact)
    q = jobs.approx_distance_quantiles(spark, small_dir).collect()
    vt = {r.vehicle_type_id: r.vehicle_type_name for r in jobs._t(spark, small_dir, "vehicle_types").collect()}
    values = {}
    for r in b.where(F.col("ride_distance").isNotNull()).select("vehicle_type_id", "ride_distance").collect():
        if r[0] in vt:
            values.setdefault(vt[r[0]], []).append(float(r[1]))
    for row in q:
        vals = sorted(values[row.vehicle_type_name])
        n = len(vals)
        for qq, got in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            import math
            pos = math.ceil(qq * n)
            ok = [vals[i - 1] for i in range(1, n + 1) if abs(i - pos) <= 0.01 * n + 1]
            assert got in ok


def test_integrity_audit_counts_each_violation(spark):
    from ridewise.operators.audit import integrity_audit
    from ridewise.schemas import CORE_LOAD_ORDER
    core = {t: spark.createDataFrame([], CORE_SCHEMAS[t]) for t in CORE_LOAD_ORDER}
    core["booking_statuses"] = lookup(spark, "booking_statuses", [(1, "Completed"), (1, "Completed"), (2, None)])
    core["customers"] = spark.createDataFrame([("C",)], CORE_SCHEMAS["customers"])
    core["bookings"] = bookings(spark, [{"status_id": 1}, {"status_id": 9}, {"status_id": 9, "customer_id": "X" * 25}])
    core["cancellations"] = spark.createDataFrame(
        [("B0", "CUSTOMER", 1), ("B7", "RIDER", 1), ("B0", "DRIVER", None)], CORE_SCHEMAS["cancellations"])
    got = {r.check_name: r.violations for r in integrity_audit(core).collect()}
    assert got["booking_statuses.status_id:duplicate"] == 2
    assert got["booking_statuses.status_name:duplicate"] == 2
    assert got["booking_statuses.status_name:null"] == 1
    assert got["bookings.status_id:orphan"] == 2
    assert got["bookings.customer_id:orphan"] == 1
    assert got["bookings.customer_id:too_long"] == 1
    assert got["cancellations.booking_id:orphan"] == 1
    assert got["cancellations.booking_id:duplicate"] == 2
    assert got["cancellations.cancelled_by:domain"] == 1
    assert got["cancellations.reason_id:orphan"] == 2
    assert sum(1 for _ in got) == 54
