import pytest
from pyspark.sql import functions as F

from ridewise.operators.cleaning import clean_feed
from ridewise.operators.validation import flag_rule, reject_reason_counts, validate
from ridewise.schemas import FEED_FIELDS

# A completed ride that breaks no rule, made up for the tests.
BASE = {
    "booking_id": "CNR0042", "customer_id": "CU17", "vehicle_type": "Auto", "booking_status": "Completed",
    "booking_date": "2024-07-09", "booking_time": "18:45:10", "booking_value": "236", "ride_distance": "8.75",
    "avg_vtat": "3.5", "avg_ctat": "21", "driver_ratings": "3.9", "customer_rating": "5",
}
COLUMNS = ["line_no"] + list(BASE)


def frame(spark, *changes, columns=COLUMNS):
    rows = []
    for i, change in enumerate(changes):
        row = dict(BASE, **change)
        rows.append(tuple([i] + [row.get(c) for c in columns[1:]]))
    schema = "line_no long, " + ", ".join(f"{c} string" for c in columns[1:])
    return spark.createDataFrame(rows, schema)


def reasons(df):
    return [r["reject_reason"] for r in validate(df).orderBy("line_no").collect()]


def test_clean_rows_pass_unchanged(spark):
    df = frame(spark, {}, {"booking_status": "Pending", "booking_value": "50.0"})
    out = validate(df)
    assert [r["is_valid"] for r in out.collect()] == [True, True]
    assert out.drop("reject_reason", "is_valid").collect() == df.collect()


def test_missing_required_columns_fail(spark):
    df = frame(spark, {}).select("line_no", "booking_id", "customer_id")
    with pytest.raises(ValueError, match="Missing required columns"):
        validate(df)


def test_reasons_accumulate_in_rule_order(spark):
    df = frame(spark, {"customer_id": None, "booking_value": "-100", "driver_ratings": "10"})
    assert reasons(df) == [
        "Customer ID is NULL; Driver Ratings outside allowed range 1.0-5.0; Booking Value cannot be negative"
    ]


def test_completed_needs_value_and_distance(spark):
    df = frame(
        spark,
        {"booking_value": None, "ride_distance": None},
        {"booking_status": "  COMPLETED  ", "booking_value": "abc"},
        {"booking_status": "Cancelled", "booking_value": None},
    )
    assert reasons(df) == [
        "Booking Value required for completed rides; Ride Distance required for completed rides",
        "Booking Value required for completed rides",
        None,
    ]


def test_ratings_and_negatives(spark):
    df = frame(spark, {"driver_ratings": "6"}, {"customer_rating": "0.5"}, {"avg_vtat": "-1"},
               {"driver_ratings": "1", "customer_rating": "5", "booking_value": "0"})
    assert reasons(df) == [
        "Driver Ratings outside allowed range 1.0-5.0",
        "Customer Rating outside allowed range 1.0-5.0",
        "Avg VTAT cannot be negative",
        None,
    ]


def test_absent_optional_columns_skip_their_rules(spark):
    cols = [c for c in COLUMNS if c not in ("driver_ratings", "customer_rating", "avg_vtat", "avg_ctat")]
    df = frame(spark, {"driver_ratings": "9"}, columns=cols)
    assert reasons(df) == [None]


def _event_frame(spark, rows):
    fields = ["cancelled_rides_by_customer", "reason_for_cancelling_by_customer",
              "cancelled_rides_by_driver", "driver_cancellation_reason", "incomplete_rides"]
    data = []
    for i, r in enumerate(rows):
        base = dict(BASE, booking_status="Cancelled")
        base.update(dict(zip(fields, r)))
        data.append(tuple([i, "f"] + [base.get(c) for c in FEED_FIELDS if c in base or c in fields]))
    cols = [c for c in FEED_FIELDS if c in BASE or c in fields]
    return spark.createDataFrame(data, "line_no long, file_name string, " + ", ".join(f"{c} string" for c in cols))


def test_event_flags_count_only_when_exactly_one(spark):
    rows = [
        ("1", "late", "1", "busy", None),      # both parties
        (None, "late", None, None, None),      # customer reason, flag NULL
        ("2", "late", "0", "busy", None),      # customer flag 2, driver flag 0 with reason
        ("1.0", "late", None, None, "1"),      # cancelled and incomplete
        ("1.9", None, "x", None, "1"),         # odd flags: neither set
    ]
    df = _event_frame(spark, rows)
    assert reasons(df) == [
        "Both customer and driver cancellation flags set",
        "Customer cancellation reason provided but flag not set",
        "Customer cancellation reason provided but flag not set; Driver cancellation reason provided but flag not set",
        "Ride cannot be both cancelled and incomplete",
        None,
    ]
    dual = flag_rule(df, "dual_cancel").collect()
    assert [r["line_no"] for r in dual] == [0]


def test_whitespace_reason_counts_as_a_reason(spark):
    df = _event_frame(spark, [("0", " ", None, None, None)])
    assert reasons(df) == ["Customer cancellation reason provided but flag not set"]


def test_extra_rules_append_reasons(spark):
    df = frame(spark, {"vehicle_type": "Rocket"}, {})
    out = validate(df, extra_rules=[(F.col("vehicle_type") == "Rocket", "Unknown vehicle")])
    assert [r["reject_reason"] for r in out.orderBy("line_no").collect()] == ["Unknown vehicle", None]


def test_raw_headers_are_accepted(spark):
    df = spark.createDataFrame(
        [("1", "10", "Car", "completed", "2024-01-01", "10:00", None, "5", "late")],
        "`Booking ID` string, `Customer ID` string, `Vehicle Type` string, `Booking Status` string, "
        "`Date` string, `Time` string, `Booking Value` string, `Ride Distance` string, "
        "`Reason for cancelling by Customer` string",
    )
    out = validate(df).first()
    assert out["reject_reason"] == (
        "Booking Value required for completed rides; Customer cancellation reason provided but flag not set"
    )


def test_reasons_are_counted_without_validating_twice(spark):
    df = frame(spark, {"booking_value": "-1"}, {"booking_value": "-2", "booking_id": None}, {})
    counts = reject_reason_counts(validate(df))
    assert dict(counts.collect()) == {"Booking Value cannot be negative": 2, "Booking ID is NULL": 1}
    assert "Filter" not in counts._jdf.queryExecution().executedPlan().toString()


def test_validation_and_cleaning_keep_to_methods_that_the_jvm_compiles(spark):
    for transform in (validate, clean_feed):
        spark.conf.unset("spark.sql.codegen.hugeMethodLimit")
        transform(frame(spark, {}))
        assert int(spark.conf.get("spark.sql.codegen.hugeMethodLimit")) <= 8000
