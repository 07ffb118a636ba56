"""Feed layout, table schemas and the fixed texts of the ride-booking model.

Everything here is data, not logic: the raw feed headers and their staging
names, the declared types of the staging and core tables, and the exact
wording of validation reasons that downstream tools match on.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Raw feed headers in delivery order, paired with their staging column names.
FEED_COLUMNS: list[tuple[str, str]] = [
    ("Date", "booking_date"),
    ("Time", "booking_time"),
    ("Booking ID", "booking_id"),
    ("Booking Status", "booking_status"),
    ("Customer ID", "customer_id"),
    ("Vehicle Type", "vehicle_type"),
    ("Pickup Location", "pickup_location"),
    ("Drop Location", "drop_location"),
    ("Avg VTAT", "avg_vtat"),
    ("Avg CTAT", "avg_ctat"),
    ("Cancelled Rides by Customer", "cancelled_rides_by_customer"),
    ("Reason for Cancelling by Customer", "reason_for_cancelling_by_customer"),
    ("Cancelled Rides by Driver", "cancelled_rides_by_driver"),
    ("Driver Cancellation Reason", "driver_cancellation_reason"),
    ("Incomplete Rides", "incomplete_rides"),
    ("Incomplete Rides Reason", "incomplete_rides_reason"),
    ("Booking Value", "booking_value"),
    ("Ride Distance", "ride_distance"),
    ("Driver Ratings", "driver_ratings"),
    ("Customer Rating", "customer_rating"),
    ("Payment Method", "payment_method"),
]

FEED_FIELDS: list[str] = [name for _, name in FEED_COLUMNS]
HEADER_OF: dict[str, str] = {name: header for header, name in FEED_COLUMNS}
# Headers are matched without regard to case, so both spellings of the
# customer-reason header land in the same column.
FIELD_OF_HEADER: dict[str, str] = {header.lower(): name for header, name in FEED_COLUMNS}

# Columns every feed file must carry, in the order they are reported.
REQUIRED_FIELDS: list[str] = [
    "booking_id",
    "customer_id",
    "vehicle_type",
    "booking_status",
    "booking_date",
    "booking_time",
]

# The null markers pandas recognises in CSV input; a field equal to one of
# them, quoted or not, reads as NULL.
NULL_TOKENS: list[str] = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
]

# Characters Python's str.strip() removes: ASCII and Unicode whitespace.
WHITESPACE: str = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

NUMERIC_FIELDS: list[str] = [
    "avg_vtat", "avg_ctat", "booking_value", "ride_distance", "driver_ratings", "customer_rating",
]
FLAG_FIELDS: list[str] = [
    "cancelled_rides_by_customer", "cancelled_rides_by_driver", "incomplete_rides",
]
CATEGORY_FIELDS: list[str] = [
    "vehicle_type", "pickup_location", "drop_location", "booking_status", "payment_method",
    "reason_for_cancelling_by_customer", "driver_cancellation_reason", "incomplete_rides_reason",
]
ID_FIELDS: list[str] = ["booking_id", "customer_id"]

# Source name stamped on every quarantined row.
REJECT_SOURCE_NAME = "ride_bookings"
MALFORMED_JSON_REASON = "Malformed JSON record"
MISSING_COLUMNS_MESSAGE = "Missing required columns: "

# The five metrics of the correlation reports, in report order.
CORRELATION_METRICS: list[str] = [
    "booking_value", "ride_distance", "avg_vtat", "avg_ctat", "customer_rating",
]

# Distance bands: left-closed edges in km and their labels.
DISTANCE_EDGES: list[float] = [0, 5, 10, 20, 50, 100, 500]
DISTANCE_LABELS: list[str] = ["0-5km", "5-10km", "10-20km", "20-50km", "50-100km", "100+km"]
DISTANCE_LABELS_DENSE: list[str] = ["0-5", "5-10", "10-20", "20-50", "50-100", "100+"]

# Column of raw rows that names the feed columns their file does not have.
ABSENT_COLUMNS = "_absent"

POSITION_FIELDS: list[str] = ["file_name", "line_no", "batch_seq"]

RAW_FEED_SCHEMA = T.StructType(
    [T.StructField("file_name", T.StringType()),
     T.StructField("line_no", T.LongType()),
     T.StructField("batch_seq", T.LongType())]
    + [T.StructField(name, T.StringType()) for name in FEED_FIELDS]
)

STAGED_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("batch_seq", T.LongType()),
    T.StructField("booking_date", T.DateType()),
    T.StructField("booking_time", T.StringType()),
    T.StructField("booking_id", T.StringType()),
    T.StructField("booking_status", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("vehicle_type", T.StringType()),
    T.StructField("pickup_location", T.StringType()),
    T.StructField("drop_location", T.StringType()),
    T.StructField("avg_vtat", T.DoubleType()),
    T.StructField("avg_ctat", T.DoubleType()),
    T.StructField("cancelled_rides_by_customer", T.IntegerType()),
    T.StructField("reason_for_cancelling_by_customer", T.StringType()),
    T.StructField("cancelled_rides_by_driver", T.IntegerType()),
    T.StructField("driver_cancellation_reason", T.StringType()),
    T.StructField("incomplete_rides", T.IntegerType()),
    T.StructField("incomplete_rides_reason", T.StringType()),
    T.StructField("booking_value", T.DoubleType()),
    T.StructField("ride_distance", T.DoubleType()),
    T.StructField("driver_ratings", T.DoubleType()),
    T.StructField("customer_rating", T.DoubleType()),
    T.StructField("payment_method", T.StringType()),
])

# Staging rows as stored: the cleaned feed row plus its load time.
STAGING_TABLE_SCHEMA = T.StructType(
    STAGED_SCHEMA.fields + [T.StructField("ingestion_ts", T.TimestampNTZType())]
)

# Quarantined rows: the raw row as JSON, where it came from, and which feed columns its file lacked.
REJECTS_TABLE_SCHEMA = T.StructType([
    T.StructField("reject_id", T.LongType()),
    T.StructField("source_name", T.StringType()),
    T.StructField("raw_record", T.StringType()),
    T.StructField("reject_reason", T.StringType()),
    T.StructField("ingestion_ts", T.TimestampNTZType()),
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("batch_seq", T.LongType()),
    T.StructField("absent_columns", T.ArrayType(T.StringType())),
])

# Each state of a booking, from the batch that delivered it to the batch that replaced it.
BOOKING_HISTORY_SCHEMA = T.StructType(
    [T.StructField("booking_id", T.StringType()),
     T.StructField("version", T.IntegerType()),
     T.StructField("valid_from", T.LongType()),
     T.StructField("valid_to", T.LongType())]
    + [f for f in STAGED_SCHEMA.fields if f.name not in (*POSITION_FIELDS, "booking_id")]
)

# Lookup names that were merged into another entry, and the name that stands for them.
MERGED_NAMES_SCHEMA = T.StructType([
    T.StructField("lookup", T.StringType()),
    T.StructField("name", T.StringType()),
    T.StructField("kept_name", T.StringType()),
])

RUN_LOG_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("rows_read", T.LongType()),
    T.StructField("rows_rejected", T.LongType()),
    T.StructField("rows_deduplicated", T.LongType()),
    T.StructField("rows_loaded", T.LongType()),
    T.StructField("finished_ts", T.TimestampNTZType()),
])


def _lookup(id_col: str, name_col: str) -> T.StructType:
    return T.StructType([T.StructField(id_col, T.LongType()), T.StructField(name_col, T.StringType())])


BOOKINGS_SCHEMA = T.StructType([
    T.StructField("booking_id", T.StringType()),
    T.StructField("booking_date", T.DateType()),
    T.StructField("booking_time", T.StringType()),
    T.StructField("status_id", T.LongType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("vehicle_type_id", T.LongType()),
    T.StructField("pickup_location_id", T.LongType()),
    T.StructField("drop_location_id", T.LongType()),
    T.StructField("avg_vtat", T.DecimalType(6, 2)),
    T.StructField("avg_ctat", T.DecimalType(6, 2)),
    T.StructField("booking_value", T.DecimalType(10, 2)),
    T.StructField("ride_distance", T.DecimalType(6, 2)),
    T.StructField("driver_rating", T.DecimalType(3, 2)),
    T.StructField("customer_rating", T.DecimalType(3, 2)),
    T.StructField("payment_method_id", T.LongType()),
])

CORE_SCHEMAS: dict[str, T.StructType] = {
    "booking_statuses": _lookup("status_id", "status_name"),
    "vehicle_types": _lookup("vehicle_type_id", "vehicle_type_name"),
    "locations": _lookup("location_id", "location_name"),
    "payment_methods": _lookup("payment_method_id", "method_name"),
    "cancellation_reasons": _lookup("reason_id", "reason_description"),
    "incomplete_reasons": _lookup("reason_id", "reason_description"),
    "customers": T.StructType([T.StructField("customer_id", T.StringType())]),
    "bookings": BOOKINGS_SCHEMA,
    "cancellations": T.StructType([
        T.StructField("booking_id", T.StringType()),
        T.StructField("cancelled_by", T.StringType()),
        T.StructField("reason_id", T.LongType()),
    ]),
    "incomplete_rides": T.StructType([
        T.StructField("booking_id", T.StringType()),
        T.StructField("reason_id", T.LongType()),
    ]),
}

# Core tables in the order a load extends them: lookups and customers first,
# then bookings, then the two event tables that refer to bookings.
CORE_LOAD_ORDER: list[str] = [
    "booking_statuses", "vehicle_types", "locations", "payment_methods",
    "cancellation_reasons", "incomplete_reasons", "customers",
    "bookings", "cancellations", "incomplete_rides",
]

OTHER_SCHEMAS: dict[str, T.StructType] = {
    "staging": STAGING_TABLE_SCHEMA,
    "rejects": REJECTS_TABLE_SCHEMA,
    "run_log": RUN_LOG_SCHEMA,
    "booking_history": BOOKING_HISTORY_SCHEMA,
    "merged_names": MERGED_NAMES_SCHEMA,
}
