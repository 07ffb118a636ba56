"""Forecasting daily bookings per pickup location."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridewise.sources.tables import written

#: Days of a forecast, and of the span before it on which the forecast can be judged.
SPAN = 28


def daily_demand(bookings: DataFrame, locations: DataFrame) -> DataFrame:
    """Bookings per pickup location name and day, for the days that have any.

    Bookings are counted by location id before the join, so a busy location sends one row per day and task.
    """
    dated = bookings.where("booking_date IS NOT NULL AND pickup_location_id IS NOT NULL")
    counts = dated.groupBy(F.col("pickup_location_id").alias("location_id"), F.col("booking_date").alias("day")).agg(F.count("*").alias("n"))
    return counts.join(locations, "location_id").groupBy("location_name", "day").agg(F.sum("n").alias("demand"))


def _expected(first: dt.date, until: dt.date) -> tuple[list[Column], Column]:
    """The sums to take per location over the days ``first`` to ``until``, and the estimates per weekday from them.

    The estimate lies between the location's mean and its mean on that weekday. It leans to the
    weekday as far as the weekdays differ by more than the scatter within them explains: demand that
    repeats each week is forecast exactly, and chance differences between weekdays are left out.
    """
    days = (until - first).days + 1
    if days <= 0:
        return [], F.array(*[F.lit(0.0)] * 7)
    seen = F.col("day") <= F.lit(until)
    sums = [F.sum(F.when(seen & (F.weekday("day") == w), F.col("demand")).otherwise(0)).cast("double").alias(f"_{w}") for w in range(7)]
    sums.append(F.sum(F.when(seen, F.col("demand") * F.col("demand")).otherwise(0)).cast("double").alias("_squares"))

    # How often each weekday occurs; days without bookings count as zero demand.
    occurs = [(days + 6 - (w - first.weekday()) % 7) // 7 for w in range(7)]
    mean = sum(F.col(f"_{w}") for w in range(7)) / days
    weekday_means = [F.col(f"_{w}") / n if n else mean for w, n in enumerate(occurs)]
    between = sum(n * (m - mean) * (m - mean) for n, m in zip(occurs, weekday_means))
    within = F.col("_squares") - sum(F.col(f"_{w}") * F.col(f"_{w}") / n for w, n in enumerate(occurs) if n)
    chance = 6 * F.greatest(within, F.lit(0.0)) / max(days - 7, 1)
    lean = F.when(between > chance, 1 - chance / between).otherwise(0.0)
    return sums, F.array(*(mean + lean * (m - mean) for m in weekday_means))


def forecast_demand(bookings: DataFrame, locations: DataFrame) -> DataFrame:
    """Expected bookings per pickup location for the last four weeks with bookings and the four weeks after.

    The past span shows how good the forecast is: its estimates come from earlier days only, and
    ``actual`` holds what happened. The coming span is estimated from all days. Bookings without a date
    or a known location take no part; without any others there are no rows.
    """
    daily = written(daily_demand(bookings, locations), "daily-demand")
    first, last = daily.agg(F.min("day"), F.max("day")).first()
    if last is None:
        return daily.select("location_name", "day", F.col("demand").alias("actual"), F.lit(0.0).alias("expected"))

    def span(start: dt.date) -> DataFrame:
        sums, expected = _expected(first, start - dt.timedelta(days=1))
        per_location = daily.groupBy("location_name").agg(*sums) if sums else daily.select("location_name").distinct()
        end = start + dt.timedelta(days=SPAN - 1)
        days = per_location.select("location_name", expected.alias("_expected"), F.explode(F.sequence(F.lit(start), F.lit(end))).alias("day"))
        return days.select("location_name", "day", F.get("_expected", F.weekday("day")).alias("expected"))

    past = span(last - dt.timedelta(days=SPAN - 1)).join(daily, ["location_name", "day"], "left")
    past = past.select("location_name", "day", F.coalesce("demand", F.lit(0)).alias("actual"), "expected")
    coming = span(last + dt.timedelta(days=1))
    return past.unionByName(coming.select("location_name", "day", F.lit(None).cast("long").alias("actual"), "expected"))
