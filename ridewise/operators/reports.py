"""Report families over the core tables: bookings, revenue, cancellations,
incomplete rides, correlations and distance bands.

Each report is a function from core DataFrames to a small result DataFrame.
Money is summed as decimal, so totals are exact and independent of how Spark
partitions the rows, and converted to double at the end. Lookup joins are
against dimension-sized tables, which Spark broadcasts; every aggregate is
planned as a partial aggregate before the shuffle, so a hot customer or
vehicle type never lands whole in one task.

The ``*_SQL`` constants state the same results as DuckDB SQL over tables of
the same names; the tests compare each report with its statement.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ridewise.functions import distance_band, pearson, percent_of_total
from ridewise.schemas import CORRELATION_METRICS, DISTANCE_EDGES, DISTANCE_LABELS, DISTANCE_LABELS_DENSE


def money_sum(col: Column) -> Column:
    """Exact sum of a money column as double; NULL when there are no values."""
    return F.sum(col.cast("decimal(20,2)")).cast("double")


def money_mean(col: Column) -> Column:
    """Exact sum divided by the number of values; NULL when there are none."""
    return F.try_divide(money_sum(col), F.count(col).cast("double"))


# --- bookings ---------------------------------------------------------------

def total_bookings(bookings: DataFrame) -> DataFrame:
    return bookings.agg(F.count("booking_id").alias("total_bookings"))


TOTAL_BOOKINGS_SQL = "SELECT count(booking_id) AS total_bookings FROM bookings"


def status_distribution(bookings: DataFrame, statuses: DataFrame) -> DataFrame:
    """Bookings per status name with each status's share; largest first."""
    counts = (
        bookings.select("status_id")
        .join(statuses.select("status_id", "status_name"), "status_id")
        .groupBy("status_name")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    return counts.withColumn("pct", percent_of_total("count")).orderBy(F.desc("count"), F.asc("status_name"))


STATUS_DISTRIBUTION_SQL = """
SELECT status_name, count, 100.0::DOUBLE * count / sum(count) OVER () AS pct
FROM (SELECT s.status_name, count(*) AS count
      FROM bookings b JOIN booking_statuses s ON b.status_id = s.status_id
      GROUP BY s.status_name)
ORDER BY count DESC, status_name
"""

# --- revenue ----------------------------------------------------------------


def total_revenue(bookings: DataFrame) -> DataFrame:
    """Booking value over every booking of every status and date."""
    return bookings.agg(F.coalesce(money_sum(F.col("booking_value")), F.lit(0.0)).alias("total_revenue"))


TOTAL_REVENUE_SQL = "SELECT coalesce(sum(booking_value)::DOUBLE, 0.0) AS total_revenue FROM bookings"


def revenue_by_month(bookings: DataFrame) -> DataFrame:
    """Revenue per month of the year, years merged; NULL dates form the last row."""
    return (
        bookings.groupBy(
            F.month("booking_date").alias("month"),
            F.date_format("booking_date", "MMMM").alias("month_name"),
        )
        .agg(F.coalesce(money_sum(F.col("booking_value")), F.lit(0.0)).alias("revenue"))
        .orderBy(F.asc_nulls_last("month"))
    )


REVENUE_BY_MONTH_SQL = """
SELECT month(booking_date)::INTEGER AS month, monthname(booking_date) AS month_name,
       coalesce(sum(booking_value)::DOUBLE, 0.0) AS revenue
FROM bookings GROUP BY 1, 2 ORDER BY 1 NULLS LAST
"""


def _revenue_and_rides(facts: DataFrame, key: str) -> DataFrame:
    return facts.groupBy(key).agg(
        money_sum(F.col("booking_value")).alias("revenue"),
        F.count(F.lit(1)).alias("ride_count"),
    )


def revenue_by_vehicle(bookings: DataFrame, vehicle_types: DataFrame) -> DataFrame:
    """Revenue (NULL when every value is NULL) and rides per vehicle type; NULL revenue first."""
    joined = bookings.select("vehicle_type_id", "booking_value").join(
        vehicle_types.select("vehicle_type_id", "vehicle_type_name"), "vehicle_type_id"
    )
    return _revenue_and_rides(joined, "vehicle_type_name").orderBy(
        F.desc_nulls_first("revenue"), F.asc("vehicle_type_name")
    )


REVENUE_BY_VEHICLE_SQL = """
SELECT v.vehicle_type_name, sum(b.booking_value)::DOUBLE AS revenue, count(*) AS ride_count
FROM bookings b JOIN vehicle_types v ON b.vehicle_type_id = v.vehicle_type_id
GROUP BY v.vehicle_type_name ORDER BY revenue DESC NULLS FIRST, vehicle_type_name
"""


def top_pickup_locations(bookings: DataFrame, locations: DataFrame, k: int = 25) -> DataFrame:
    """The ``k`` pickup locations with the highest revenue, NULL revenue ranked first."""
    joined = bookings.select("pickup_location_id", "booking_value").join(
        locations.select(F.col("location_id").alias("pickup_location_id"), "location_name"), "pickup_location_id"
    )
    return (
        _revenue_and_rides(joined, "location_name")
        .orderBy(F.desc_nulls_first("revenue"), F.asc("location_name"))
        .limit(k)
    )


TOP_PICKUP_LOCATIONS_SQL = """
SELECT l.location_name, sum(b.booking_value)::DOUBLE AS revenue, count(*) AS ride_count
FROM bookings b JOIN locations l ON b.pickup_location_id = l.location_id
GROUP BY l.location_name ORDER BY revenue DESC NULLS FIRST, location_name LIMIT 25
"""

# --- cancellations ----------------------------------------------------------


def total_cancellations(cancellations: DataFrame) -> DataFrame:
    return cancellations.agg(F.count(F.lit(1)).alias("total_cancellations"))


TOTAL_CANCELLATIONS_SQL = "SELECT count(*) AS total_cancellations FROM cancellations"


def _completed(bookings: DataFrame, statuses: DataFrame) -> DataFrame:
    done = statuses.where(F.col("status_name") == F.lit("Completed")).select("status_id")
    return bookings.select("status_id", "booking_value").join(done, "status_id", "left_semi")


def avg_completed_value(bookings: DataFrame, statuses: DataFrame) -> DataFrame:
    """Mean value of completed rides; 0 when there is none."""
    return _completed(bookings, statuses).agg(
        F.coalesce(money_mean(F.col("booking_value")), F.lit(0.0)).alias("avg_completed_value")
    )


AVG_COMPLETED_VALUE_SQL = """
SELECT coalesce(sum(b.booking_value)::DOUBLE / nullif(count(b.booking_value), 0), 0.0) AS avg_completed_value
FROM bookings b JOIN booking_statuses s ON b.status_id = s.status_id AND s.status_name = 'Completed'
"""


def lost_revenue(bookings: DataFrame, statuses: DataFrame, cancellations: DataFrame) -> DataFrame:
    """Cancellation count times the mean completed value.

    The two factors come from different tables; each is a one-row aggregate,
    stacked with ``unionByName`` and multiplied in a final one-row aggregate.
    """
    n = cancellations.agg(F.count(F.lit(1)).cast("double").alias("n"), F.lit(None).cast("double").alias("avg"))
    avg = avg_completed_value(bookings, statuses).select(
        F.lit(None).cast("double").alias("n"), F.col("avg_completed_value").alias("avg")
    )
    return n.unionByName(avg).agg((F.max("n") * F.max("avg")).alias("estimated_lost_revenue"))


LOST_REVENUE_SQL = f"""
SELECT (SELECT count(*) FROM cancellations)::DOUBLE * a.avg_completed_value AS estimated_lost_revenue
FROM ({AVG_COMPLETED_VALUE_SQL}) a
"""


def cancel_reasons(cancellations: DataFrame, reasons: DataFrame, party: str) -> DataFrame:
    """Cancellations of one party per reason, with the reason's share; largest first."""
    counts = (
        cancellations.where(F.col("cancelled_by") == F.lit(party))
        .select("reason_id")
        .join(reasons.select("reason_id", "reason_description"), "reason_id")
        .groupBy("reason_description")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    return counts.withColumn("pct", percent_of_total("count")).orderBy(F.desc("count"), F.asc("reason_description"))


def customer_cancel_reasons(cancellations: DataFrame, reasons: DataFrame) -> DataFrame:
    return cancel_reasons(cancellations, reasons, "CUSTOMER")


def driver_cancel_reasons(cancellations: DataFrame, reasons: DataFrame) -> DataFrame:
    return cancel_reasons(cancellations, reasons, "DRIVER")


def _cancel_reasons_sql(party: str) -> str:
    return f"""
SELECT reason_description, count, 100.0::DOUBLE * count / sum(count) OVER () AS pct
FROM (SELECT r.reason_description, count(*) AS count
      FROM cancellations c JOIN cancellation_reasons r ON c.reason_id = r.reason_id
      WHERE c.cancelled_by = '{party}' GROUP BY r.reason_description)
ORDER BY count DESC, reason_description
"""


CUSTOMER_CANCEL_REASONS_SQL = _cancel_reasons_sql("CUSTOMER")
DRIVER_CANCEL_REASONS_SQL = _cancel_reasons_sql("DRIVER")

# --- incomplete rides -------------------------------------------------------


def total_incomplete(incomplete: DataFrame) -> DataFrame:
    return incomplete.agg(F.count(F.lit(1)).alias("total_incomplete"))


TOTAL_INCOMPLETE_SQL = "SELECT count(*) AS total_incomplete FROM incomplete_rides"


def _incomplete_value(incomplete: DataFrame, bookings: DataFrame) -> DataFrame:
    return incomplete.select("booking_id").join(bookings.select("booking_id", "booking_value"), "booking_id")


def incomplete_cost(incomplete: DataFrame, bookings: DataFrame) -> DataFrame:
    """Value of the bookings recorded as incomplete; 0 when none."""
    return _incomplete_value(incomplete, bookings).agg(
        F.coalesce(money_sum(F.col("booking_value")), F.lit(0.0)).alias("incomplete_cost")
    )


INCOMPLETE_COST_SQL = """
SELECT coalesce(sum(b.booking_value)::DOUBLE, 0.0) AS incomplete_cost
FROM incomplete_rides i JOIN bookings b ON i.booking_id = b.booking_id
"""


def avg_incomplete_value(incomplete: DataFrame, bookings: DataFrame) -> DataFrame:
    """Incomplete cost over the number of incomplete rides (valueless rides included).

    A left join keeps every incomplete ride, so the divisor counts rides
    without a value or without a booking; NULL when there are no rides.
    """
    rides = incomplete.select("booking_id").join(
        bookings.select("booking_id", "booking_value"), "booking_id", "left"
    )
    return rides.agg(
        F.try_divide(
            F.coalesce(money_sum(F.col("booking_value")), F.lit(0.0)), F.count(F.lit(1)).cast("double")
        ).alias("avg_incomplete_value")
    )


AVG_INCOMPLETE_VALUE_SQL = f"""
SELECT c.incomplete_cost / nullif((SELECT count(*) FROM incomplete_rides), 0)::DOUBLE AS avg_incomplete_value
FROM ({INCOMPLETE_COST_SQL}) c
"""

# --- correlations -----------------------------------------------------------


def _pair_columns(metrics: list[str]) -> list[Column]:
    """One aggregate per unordered pair; the diagonal is value/value so it is exactly 1."""
    out = []
    for i, a in enumerate(metrics):
        for b in metrics[i:]:
            if a == b:
                x = F.col(a).cast("double")
                sxx = F.regr_sxx(x, x)
                out.append(F.try_divide(sxx, sxx).alias(f"{a}__{b}"))
            else:
                out.append(pearson(F.col(a), F.col(b)).alias(f"{a}__{b}"))
    return out


def _to_long_form(wide: DataFrame, metrics: list[str], keys: list[str]) -> DataFrame:
    pairs = []
    for i, a in enumerate(metrics):
        for j, b in enumerate(metrics):
            col = f"{a}__{b}" if i <= j else f"{b}__{a}"
            pairs.append(F.struct(
                F.lit(i * len(metrics) + j).alias("_order"), F.lit(a).alias("metric_a"),
                F.lit(b).alias("metric_b"), F.col(col).alias("corr"),
            ))
    return wide.select(*keys, F.explode(F.array(*pairs)).alias("p")).select(
        *keys, "p._order", "p.metric_a", "p.metric_b", "p.corr"
    )


def correlation_matrix(
    bookings: DataFrame, metrics: list[str] = CORRELATION_METRICS, empty_when_no_rows: bool = False
) -> DataFrame:
    """Pearson correlation of every ordered metric pair; NULLs drop per pair.

    With ``empty_when_no_rows`` the result has no rows at all for an empty
    input instead of 25 NULL correlations.
    """
    wide = bookings.agg(F.count(F.lit(1)).alias("_rows"), *_pair_columns(metrics))
    out = _to_long_form(wide, metrics, ["_rows"])
    if empty_when_no_rows:
        out = out.where(F.col("_rows") > 0)
    return out.orderBy("_order").drop("_order", "_rows")


def correlation_by_vehicle(
    bookings: DataFrame, vehicle_types: DataFrame, metrics: list[str] = CORRELATION_METRICS
) -> DataFrame:
    """The correlation matrix per vehicle type, all types in one aggregation pass."""
    joined = bookings.select("vehicle_type_id", *metrics).join(
        vehicle_types.select("vehicle_type_id", "vehicle_type_name"), "vehicle_type_id"
    )
    wide = joined.groupBy("vehicle_type_name").agg(*_pair_columns(metrics))
    return (
        _to_long_form(wide, metrics, ["vehicle_type_name"])
        .orderBy("vehicle_type_name", "_order")
        .drop("_order")
    )


def _corr_sql_expr(a: str, b: str) -> str:
    if a == b:
        return f"regr_sxx({a}::DOUBLE, {a}::DOUBLE) / nullif(regr_sxx({a}::DOUBLE, {a}::DOUBLE), 0)"
    return (f"regr_sxy({b}::DOUBLE, {a}::DOUBLE) / nullif(sqrt(regr_sxx({b}::DOUBLE, {a}::DOUBLE) "
            f"* regr_syy({b}::DOUBLE, {a}::DOUBLE)), 0)")


def correlation_sql(source: str, keys: list[str], metrics: list[str] = CORRELATION_METRICS) -> str:
    """DuckDB statement of the correlation matrix over ``source``, grouped by ``keys``."""
    key_sel = "".join(f"{k}, " for k in keys)
    group = f" GROUP BY {', '.join(keys)}" if keys else ""
    parts = []
    for a in metrics:
        for b in metrics:
            parts.append(
                f"SELECT {key_sel}'{a}' AS metric_a, '{b}' AS metric_b, "
                f"{_corr_sql_expr(a, b)} AS corr FROM {source}{group}"
            )
    return "\nUNION ALL\n".join(parts)


CORRELATION_MATRIX_SQL = correlation_sql("bookings", [])
CORRELATION_BY_VEHICLE_SQL = correlation_sql(
    "(SELECT v.vehicle_type_name, b.* FROM bookings b JOIN vehicle_types v ON b.vehicle_type_id = v.vehicle_type_id)",
    ["vehicle_type_name"],
)

# --- distances --------------------------------------------------------------


def distance_buckets(bookings: DataFrame) -> DataFrame:
    """Rides and shares per distance band; empty bands and out-of-band rides left out."""
    order = {label: i for i, label in enumerate(DISTANCE_LABELS)}
    order_map = F.create_map(*[x for k, v in order.items() for x in (F.lit(k), F.lit(v))])
    counts = (
        bookings.select(distance_band(F.col("ride_distance")).alias("distance_bucket"))
        .where(F.col("distance_bucket").isNotNull())
        .groupBy("distance_bucket")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    return (
        counts.withColumn("pct", percent_of_total("count"))
        .orderBy(order_map[F.col("distance_bucket")])
    )


def _band_case_sql(labels: list[str]) -> str:
    whens = " ".join(
        f"WHEN ride_distance >= {lo} AND ride_distance < {hi} THEN '{lab}'"
        for lo, hi, lab in zip(DISTANCE_EDGES[:-1], DISTANCE_EDGES[1:], labels)
    )
    return f"CASE {whens} END"


DISTANCE_BUCKETS_SQL = f"""
SELECT distance_bucket, count, 100.0::DOUBLE * count / sum(count) OVER () AS pct
FROM (SELECT {_band_case_sql(DISTANCE_LABELS)} AS distance_bucket, count(*) AS count
      FROM bookings GROUP BY 1) WHERE distance_bucket IS NOT NULL
"""


def distance_buckets_dense(bookings: DataFrame) -> DataFrame:
    """Rides per band, all six bands listed in band order, empty ones with 0."""
    spark = bookings.sparkSession
    bands = spark.createDataFrame(
        [(i, label) for i, label in enumerate(DISTANCE_LABELS_DENSE)],
        T.StructType([T.StructField("_order", T.IntegerType()), T.StructField("distance_bucket", T.StringType())]),
    )
    counts = (
        bookings.select(
            distance_band(F.col("ride_distance"), DISTANCE_EDGES, DISTANCE_LABELS_DENSE).alias("distance_bucket")
        )
        .where(F.col("distance_bucket").isNotNull())
        .groupBy("distance_bucket")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    return (
        bands.join(counts, "distance_bucket", "left")
        .select("distance_bucket", F.coalesce(F.col("count"), F.lit(0).cast("long")).alias("count"), "_order")
        .orderBy("_order")
        .drop("_order")
    )


DISTANCE_BUCKETS_DENSE_SQL = f"""
WITH bands(distance_bucket, ord) AS (VALUES {", ".join(f"('{b}', {i})" for i, b in enumerate(DISTANCE_LABELS_DENSE))}),
counts AS (SELECT {_band_case_sql(DISTANCE_LABELS_DENSE)} AS distance_bucket, count(*) AS count FROM bookings GROUP BY 1)
SELECT b.distance_bucket, coalesce(c.count, 0) AS count
FROM bands b LEFT JOIN counts c ON b.distance_bucket = c.distance_bucket ORDER BY b.ord
"""

# --- approximate and per-customer summaries ---------------------------------


def approx_distinct_customers(bookings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct customers per booking month.

    The sketch is merged partition by partition, so the answer needs no
    shuffle of customer ids; ``rsd`` 0.01 keeps estimates well inside 5%.
    """
    return (
        bookings.where(F.col("booking_date").isNotNull())
        .groupBy(F.trunc("booking_date", "month").alias("month_start"))
        .agg(F.approx_count_distinct("customer_id", rsd).cast("double").alias("distinct_customers"))
        .orderBy("month_start")
    )


def approx_distance_quantiles(bookings: DataFrame, vehicle_types: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 ride distance per vehicle type.

    ``percentile_approx`` keeps a bounded sketch per group, so a dominant
    vehicle type costs memory proportional to ``accuracy``, not to its rows;
    the rank error is at most n/accuracy.
    """
    joined = (
        bookings.select("vehicle_type_id", F.col("ride_distance").cast("double").alias("d"))
        .where(F.col("d").isNotNull())
        .join(vehicle_types.select("vehicle_type_id", "vehicle_type_name"), "vehicle_type_id")
    )
    q = F.percentile_approx("d", [0.5, 0.9, 0.99], accuracy)
    return (
        joined.groupBy("vehicle_type_name")
        .agg(q.alias("q"))
        .select("vehicle_type_name", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))
        .orderBy("vehicle_type_name")
    )


def customer_booking_summary(
    customers: DataFrame, bookings: DataFrame, statuses: DataFrame, cancellations: DataFrame
) -> DataFrame:
    """Per customer: bookings, completed rides, revenue and customer cancellations.

    Bookings are aggregated per customer first (partial aggregation absorbs a
    customer holding a large share of bookings), then outer-joined with the
    customer table, which has one row per customer.
    """
    completed_ids = statuses.where(F.col("status_name") == F.lit("Completed")).select(
        "status_id", F.lit(1).alias("_done")
    )
    customer_cancelled = cancellations.where(F.col("cancelled_by") == F.lit("CUSTOMER")).select(
        "booking_id", F.lit(1).alias("_cc")
    )
    facts = (
        bookings.select("booking_id", "customer_id", "status_id", "booking_value")
        .join(completed_ids, "status_id", "left")
        .join(customer_cancelled, "booking_id", "left")
    )
    per_customer = facts.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("bookings"),
        F.count("_done").alias("completed_rides"),
        F.coalesce(money_sum(F.col("booking_value")), F.lit(0.0)).alias("revenue"),
        F.count("_cc").alias("customer_cancellations"),
    )
    known = customers.select("customer_id").where(F.col("customer_id").isNotNull())
    return known.join(per_customer, "customer_id", "full").select(
        "customer_id",
        F.coalesce("bookings", F.lit(0).cast("long")).alias("bookings"),
        F.coalesce("completed_rides", F.lit(0).cast("long")).alias("completed_rides"),
        F.coalesce("revenue", F.lit(0.0)).alias("revenue"),
        F.coalesce("customer_cancellations", F.lit(0).cast("long")).alias("customer_cancellations"),
    )


CUSTOMER_BOOKING_SUMMARY_SQL = """
WITH per AS (
  SELECT b.customer_id, count(*) AS bookings,
         count(CASE WHEN s.status_name = 'Completed' THEN 1 END) AS completed_rides,
         coalesce(sum(b.booking_value)::DOUBLE, 0.0) AS revenue,
         count(c.booking_id) AS customer_cancellations
  FROM bookings b
  LEFT JOIN booking_statuses s ON b.status_id = s.status_id
  LEFT JOIN (SELECT booking_id FROM cancellations WHERE cancelled_by = 'CUSTOMER') c ON b.booking_id = c.booking_id
  GROUP BY b.customer_id)
SELECT coalesce(k.customer_id, per.customer_id) AS customer_id,
       coalesce(per.bookings, 0) AS bookings, coalesce(per.completed_rides, 0) AS completed_rides,
       coalesce(per.revenue, 0.0) AS revenue, coalesce(per.customer_cancellations, 0) AS customer_cancellations
FROM (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL) k
FULL OUTER JOIN per ON k.customer_id = per.customer_id
"""


def cancellation_rate_by_location(
    bookings: DataFrame, locations: DataFrame, cancellations: DataFrame
) -> DataFrame:
    """Per pickup location: bookings, cancellations by each party and the cancelled share.

    Each booking has at most one cancellation, so the left join keeps one row
    per booking; counts are partial-aggregated per location before the
    shuffle, so a dominant location stays cheap. Bookings without a known
    pickup location are left out. Ordered by cancelled share, highest first.
    """
    events = cancellations.select("booking_id", "cancelled_by")
    rows = (
        bookings.select("booking_id", "pickup_location_id")
        .join(locations.select(F.col("location_id").alias("pickup_location_id"), "location_name"),
              "pickup_location_id")
        .join(events, "booking_id", "left")
    )
    per = rows.groupBy("location_name").agg(
        F.count(F.lit(1)).alias("bookings"),
        F.count(F.when(F.col("cancelled_by") == "CUSTOMER", 1)).alias("customer_cancellations"),
        F.count(F.when(F.col("cancelled_by") == "DRIVER", 1)).alias("driver_cancellations"),
    )
    return per.withColumn(
        "cancelled_pct",
        F.lit(100.0) * (F.col("customer_cancellations") + F.col("driver_cancellations")) / F.col("bookings"),
    ).orderBy(F.desc("cancelled_pct"), F.asc("location_name"))


CANCELLATION_RATE_BY_LOCATION_SQL = """
SELECT location_name, bookings, customer_cancellations, driver_cancellations,
       100.0::DOUBLE * (customer_cancellations + driver_cancellations) / bookings AS cancelled_pct
FROM (SELECT l.location_name, count(*) AS bookings,
             count(CASE WHEN c.cancelled_by = 'CUSTOMER' THEN 1 END) AS customer_cancellations,
             count(CASE WHEN c.cancelled_by = 'DRIVER' THEN 1 END) AS driver_cancellations
      FROM bookings b JOIN locations l ON b.pickup_location_id = l.location_id
      LEFT JOIN cancellations c ON b.booking_id = c.booking_id
      GROUP BY l.location_name)
ORDER BY cancelled_pct DESC, location_name
"""


def customer_repeat_rate(bookings: DataFrame) -> DataFrame:
    """Per booking month: distinct customers, those who had booked in an earlier month, and their share.

    Bookings are first reduced to distinct (customer, month) pairs and to each
    customer's first month, both by partial aggregation, so a customer with a
    large share of the bookings contributes one row per month to the join.
    Bookings without a date are left out.
    """
    dated = bookings.where(F.col("booking_date").isNotNull() & F.col("customer_id").isNotNull()).select(
        "customer_id", F.trunc("booking_date", "month").alias("month_start")
    )
    active = dated.distinct()
    first = dated.groupBy("customer_id").agg(F.min("month_start").alias("first_month"))
    per = active.join(first, "customer_id").groupBy("month_start").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count(F.when(F.col("first_month") < F.col("month_start"), 1)).alias("returning_customers"),
    )
    return per.withColumn(
        "returning_pct", F.lit(100.0) * F.col("returning_customers") / F.col("customers")
    ).orderBy("month_start")


CUSTOMER_REPEAT_RATE_SQL = """
WITH dated AS (SELECT customer_id, date_trunc('month', booking_date)::DATE AS month_start
               FROM bookings WHERE booking_date IS NOT NULL AND customer_id IS NOT NULL),
first AS (SELECT customer_id, min(month_start) AS first_month FROM dated GROUP BY customer_id),
per AS (SELECT a.month_start, count(*) AS customers,
               count(CASE WHEN f.first_month < a.month_start THEN 1 END) AS returning_customers
        FROM (SELECT DISTINCT customer_id, month_start FROM dated) a JOIN first f ON a.customer_id = f.customer_id
        GROUP BY a.month_start)
SELECT month_start, customers, returning_customers,
       100.0::DOUBLE * returning_customers / customers AS returning_pct
FROM per ORDER BY month_start
"""

# --- demand and recovered cancellations --------------------------------------


def unmet_demand(bookings: DataFrame, statuses: DataFrame, locations: DataFrame) -> DataFrame:
    """Per pickup location, weekday (1 Monday) and hour: bookings, those without a driver, and the mean waiting time."""
    no_driver = statuses.where(F.col("status_name") == "No Driver Found").select("status_id", F.lit(1).alias("_missed"))
    pickups = locations.select(F.col("location_id").alias("pickup_location_id"), "location_name")
    placed = (bookings.where("booking_date IS NOT NULL AND booking_time IS NOT NULL")
              .join(pickups, "pickup_location_id").join(no_driver, "status_id", "left"))
    weekday = (F.weekday("booking_date") + 1).alias("weekday")
    hour = F.substring("booking_time", 1, 2).cast("int").alias("hour")
    waiting = F.try_divide(F.sum(F.col("avg_vtat").cast("decimal(20,2)")).cast("double"), F.count("avg_vtat").cast("double"))
    return placed.groupBy("location_name", weekday, hour).agg(
        F.count("*").alias("bookings"), F.count("_missed").alias("no_driver"),
        (F.count("_missed") / F.count("*")).alias("no_driver_share"), waiting.alias("avg_vtat"))


UNMET_DEMAND_SQL = """
SELECT l.location_name, isodow(b.booking_date)::INTEGER AS weekday, b.booking_time[1:2]::INTEGER AS hour, count(*) AS bookings,
       count(s.status_id) AS no_driver, count(s.status_id)::DOUBLE / count(*) AS no_driver_share,
       sum(b.avg_vtat)::DOUBLE / nullif(count(b.avg_vtat), 0) AS avg_vtat
FROM bookings b JOIN locations l ON b.pickup_location_id = l.location_id
LEFT JOIN booking_statuses s ON b.status_id = s.status_id AND s.status_name = 'No Driver Found'
WHERE b.booking_date IS NOT NULL AND b.booking_time IS NOT NULL GROUP BY ALL
"""

RECOVERY_SECONDS = 3600


def net_lost_revenue(
    cancellations: DataFrame, reasons: DataFrame, bookings: DataFrame, statuses: DataFrame
) -> DataFrame:
    """Cancellations per party and reason, those followed by a completed ride within the hour, and the revenue lost.

    A customer's rides are dealt by the hour. Completed rides also join the hour before, where a ride
    cancelled late in it looks for them, so an hour holds all that its cancellations need. That
    takes one shuffle and spreads a customer with very many rides over as many tasks as hours.
    """
    clock = F.split("booking_time", ":")
    seconds = F.datediff("booking_date", F.lit("1970-01-01").cast("date")).cast("long") * 86400 + (
        clock[0].cast("long") * 3600 + clock[1].cast("long") * 60 + clock[2].cast("long"))
    completed = statuses.where(F.col("status_name") == "Completed").select("status_id")
    timed = bookings.select("booking_id", "customer_id", "status_id", seconds.alias("at"))
    hour = F.expr(f"at div {RECOVERY_SECONDS}")

    lost = cancellations.join(timed, "booking_id", "left").select(
        "cancelled_by", "reason_id", "customer_id", "at", hour.alias("hour"), F.lit(None).cast("long").alias("done"))
    rides = timed.where("at IS NOT NULL").join(completed, "status_id", "left_semi").select(
        F.lit(None).cast("string").alias("cancelled_by"), F.lit(None).cast("long").alias("reason_id"), "customer_id", "at",
        F.explode(F.array(hour, hour - 1)).alias("hour"), F.col("at").alias("done"))
    # Cancellations without a time can't be recovered, and would all meet in one group.
    soon = Window.partitionBy("customer_id", "hour").orderBy("at").rangeBetween(1, RECOVERY_SECONDS)
    followed = (lost.where("at IS NOT NULL").unionByName(rides).withColumn("recovered", F.min("done").over(soon).isNotNull())
                .where("done IS NULL").select("cancelled_by", "reason_id", "recovered"))
    every = followed.unionByName(lost.where("at IS NULL").select("cancelled_by", "reason_id", F.lit(False).alias("recovered")))
    counts = (every.groupBy("cancelled_by", "reason_id").agg(F.count("*").alias("n"), F.count_if("recovered").alias("back"))
              .join(reasons.select("reason_id", "reason_description"), "reason_id", "left")
              .groupBy("cancelled_by", "reason_description").agg(F.sum("n").alias("cancellations"), F.sum("back").alias("recovered")))
    value = avg_completed_value(bookings, statuses).scalar()
    return counts.withColumn("lost_revenue", (F.col("cancellations") - F.col("recovered")) * value)


NET_LOST_REVENUE_SQL = f"""
WITH timed AS (SELECT booking_id, customer_id, status_id, booking_date + booking_time::TIME AS moment FROM bookings),
done AS (SELECT customer_id, moment FROM timed JOIN booking_statuses USING (status_id) WHERE status_name = 'Completed' AND moment IS NOT NULL),
lost AS (SELECT c.cancelled_by, r.reason_description,
                EXISTS (FROM done d WHERE d.customer_id = t.customer_id AND d.moment > t.moment AND d.moment <= t.moment + INTERVAL 60 MINUTE) AS back
         FROM cancellations c LEFT JOIN timed t USING (booking_id) LEFT JOIN cancellation_reasons r ON c.reason_id = r.reason_id)
SELECT cancelled_by, reason_description, count(*) AS cancellations, count(*) FILTER (back) AS recovered,
       count(*) FILTER (NOT back) * (SELECT avg_completed_value FROM ({AVG_COMPLETED_VALUE_SQL})) AS lost_revenue
FROM lost GROUP BY ALL
"""
