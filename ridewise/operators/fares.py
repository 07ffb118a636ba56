"""What rides cost: a line of booking value over distance, learned per vehicle type."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Rides that a vehicle type needs for a line of its own; others use the line of all rides.
LEAST_RIDES = 30


def fit_fares(rides: DataFrame) -> DataFrame:
    """Intercept and slope per vehicle type, and for all rides together in a row with ``every_type``.

    One aggregation over ``rides`` (vehicle_type_id, ride_distance, booking_value) adds up what the lines
    need; a vehicle type is one row, however many rides it has. Rides of a single distance give
    their mean value and no slope.
    """
    distance, value = F.col("ride_distance").cast("double"), F.col("booking_value").cast("double")
    given = rides.where(distance.isNotNull() & value.isNotNull())
    sums = given.rollup("vehicle_type_id").agg(
        F.grouping("vehicle_type_id").alias("every_type"), F.count("*").alias("rides"),
        F.avg(value).alias("mean"), F.avg(distance).alias("mean_distance"),
        F.try_divide(F.regr_sxy(value, distance), F.regr_sxx(value, distance)).alias("slope"))
    slope = F.coalesce("slope", F.lit(0.0))
    return sums.where((F.col("every_type") == 1) | (F.col("rides") >= LEAST_RIDES)).select(
        "vehicle_type_id", (F.col("every_type") == 1).alias("every_type"),
        (F.col("mean") - slope * F.col("mean_distance")).alias("intercept"), slope.alias("slope"))


def estimate_fares(rides: DataFrame, fares: DataFrame) -> DataFrame:
    """``rides`` with ``estimated_value``: by the line of their vehicle type, or that of all rides; never below zero.

    NULL without a distance, and when the lines were learned from no ride.
    """
    own = fares.where("NOT every_type").select("vehicle_type_id", F.struct("intercept", "slope").alias("_own"))
    every = fares.where("every_type").select(F.struct("intercept", "slope")).scalar()
    line = F.coalesce("_own", every)
    estimate = F.greatest(F.lit(0.0), line["intercept"] + line["slope"] * F.col("ride_distance").cast("double"))
    # greatest() skips NULL, so a missing estimate needs saying.
    known = line.isNotNull() & F.col("ride_distance").isNotNull()
    return rides.join(own, "vehicle_type_id", "left").withColumn("estimated_value", F.when(known, estimate)).drop("_own")


def estimate_missing_values(bookings: DataFrame) -> DataFrame:
    """Estimated booking value of each ride that has a distance but no value, and of each held-out ride.

    Rides whose id ends in 0 are held out: they teach nothing, so their recorded values show how
    good the estimates are. Recorded values are never changed.
    """
    held_out = F.col("booking_id").endswith("0")
    rides = bookings.where("ride_distance IS NOT NULL").withColumn("held_out", held_out)
    wanted = rides.where(F.col("held_out") | F.col("booking_value").isNull())
    return estimate_fares(wanted, fit_fares(rides.where("NOT held_out"))).select("booking_id", "held_out", "estimated_value")
