"""The dashboard answered from its summary, and the demand forecast."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from ridewise import jobs
from ridewise.operators import dashboard, dashboard_summary
from ridewise.operators.demand import forecast_demand

from .conftest import as_bag

FIGURES = ["overview_kpis", "monthly_revenue_series", "status_counts", "vehicle_revenue", "correlation_complete_rows"]
FILTERS = {
    "all": {},
    "some": {"start_date": jobs.DASHBOARD_START, "end_date": jobs.DASHBOARD_END,
             "vehicle_type_names": jobs.DASHBOARD_VEHICLES, "status_names": jobs.DASHBOARD_STATUSES},
    "none": {"start_date": dt.date(1999, 1, 1), "end_date": dt.date(1999, 1, 2)},
}


@pytest.mark.parametrize("chosen", FILTERS)
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_summary_answers_every_figure_of_the_dashboard(spark, data_root, folder, chosen):
    tables_dir = os.path.join(data_root, folder)
    view = dashboard.filtered_bookings(*jobs._view_tables(spark, tables_dir), **FILTERS[chosen])
    summary = dashboard_summary.select_summary(jobs.summarised_dashboard(spark, tables_dir), **FILTERS[chosen])
    for figure in FIGURES:
        rows = view.where("booking_date IS NOT NULL") if figure == "monthly_revenue_series" else view
        expected, found = getattr(dashboard, figure)(rows), getattr(dashboard_summary, figure)(summary)
        assert found.columns == expected.columns
        assert as_bag(found.collect()) == as_bag(expected.collect()), figure


def test_a_metric_that_never_changes_has_no_correlation(spark):
    rows = [(dt.date(2024, 1, 1), "Auto", "Completed", float(v), 0.1, 1.0, v + 0.5, 4.3) for v in range(1, 50)]
    view = spark.createDataFrame(rows, "booking_date date, vehicle_type string, booking_status string, booking_value double, "
                                       "ride_distance double, avg_vtat double, avg_ctat double, customer_rating double")
    found = {(r.metric_a, r.metric_b): r["corr"] for r in
             dashboard_summary.correlation_complete_rows(dashboard_summary.summarise(view)).collect()}
    varying = {k: v for k, v in found.items() if v is not None}
    assert set(varying) == {(a, b) for a in ("booking_value", "avg_ctat") for b in ("booking_value", "avg_ctat")}
    assert all(abs(v - 1) < 1e-9 for v in varying.values())


def bookings(spark, demand):
    """One booking row per unit of demand, from (location id, day, demand) triples."""
    rows = spark.createDataFrame(demand, "pickup_location_id long, booking_date date, n int")
    return rows.withColumn("_", F.explode(F.expr("sequence(1, n)"))).select("pickup_location_id", "booking_date")


LOCATIONS = [(1, "Airport"), (2, "Harbour"), (3, "Harbour"), (4, "Unused")]


def forecast(spark, demand):
    locations = spark.createDataFrame(LOCATIONS, "location_id long, location_name string")
    return {(r.location_name, r.day): (r.actual, r.expected) for r in forecast_demand(bookings(spark, demand), locations).collect()}


def test_demand_that_repeats_each_week_is_forecast_exactly(spark):
    start = dt.date(2024, 1, 3)
    per_weekday = [5, 0, 2, 9, 1, 1, 3]
    days = [start + dt.timedelta(days=i) for i in range(100)]
    demand = [(1, d, per_weekday[d.weekday()]) for d in days if per_weekday[d.weekday()]]
    demand += [(2, d, 1) for d in days] + [(3, d, 2) for d in days] + [(9, start - dt.timedelta(days=500), 4), (1, None, 5)]
    found = forecast(spark, demand)
    assert len(found) == 2 * 56
    for (name, day), (actual, expected) in found.items():
        wanted = per_weekday[day.weekday()] if name == "Airport" else 3
        assert abs(expected - wanted) < 1e-9
        assert actual == (wanted if day <= days[-1] else None)


def test_short_histories_give_finite_estimates(spark):
    day = dt.date(2024, 5, 1)
    found = forecast(spark, [(1, day, 3), (1, day - dt.timedelta(days=29), 2)])
    assert len(found) == 56 and all(0 <= e <= 3 for _, e in found.values())
    assert found["Airport", day][0] == 3 and found["Airport", day - dt.timedelta(days=1)][0] == 0
    assert len(forecast(spark, [(1, day, 3)])) == 56
    assert forecast(spark, [(9, day, 3)]) == {}


def test_forecast_beats_the_mean_and_ignores_the_days_it_is_judged_on(spark, data_root):
    tables_dir = os.path.join(data_root, "sf0.1")
    given, locations = (jobs._t(spark, tables_dir, t) for t in ("bookings", "locations"))
    found = forecast_demand(given, locations).where("actual IS NOT NULL").cache()
    split = found.agg(F.min("day")).first()[0]
    first = given.agg(F.min("booking_date")).first()[0]
    before = given.where(F.col("booking_date") < split).join(locations, F.col("pickup_location_id") == F.col("location_id"))
    means = before.groupBy("location_name").agg((F.count("*") / (split - first).days).alias("mean"))
    errors = found.join(means, "location_name", "left").fillna(0, ["mean"]).agg(
        F.sum(F.pow(F.col("expected") - F.col("actual"), 2)), F.sum(F.pow(F.col("mean") - F.col("actual"), 2))).first()
    assert errors[0] <= 1.1 * errors[1]
    last = found.agg(F.max("day")).first()[0]
    spoilt = given.where((F.col("booking_date") < split) | (F.col("booking_date") == last))
    again = forecast_demand(spoilt, locations).where("actual IS NOT NULL")
    changed = again.join(found.select("location_name", "day", F.col("expected").alias("first")), ["location_name", "day"])
    assert changed.where("abs(expected - first) > 1e-9").isEmpty() and changed.count() > 0
