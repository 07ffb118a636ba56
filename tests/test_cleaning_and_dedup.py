from pyspark.sql import functions as F

from ridewise.operators.cleaning import clean_feed
from ridewise.operators.dedup import drop_seen, keep_first
from ridewise.plans.ingest import annotate, staged_rows
from ridewise.schemas import FEED_FIELDS, RAW_FEED_SCHEMA


def raw_rows(spark, rows):
    """rows: dicts of feed values plus file_name/line_no/batch_seq."""
    data = [tuple(r.get(f.name) for f in RAW_FEED_SCHEMA.fields) for r in rows]
    return spark.createDataFrame(data, RAW_FEED_SCHEMA)


def test_each_kind_of_column_is_cleaned_by_its_rule(spark):
    row = {
        "file_name": "f", "line_no": 1, "batch_seq": 0, "booking_id": '\t"CNR0071" ', "customer_id": '"CU 9"',
        "vehicle_type": "e-bike", "pickup_location": "sector 29a\t", "payment_method": "nan",
        "booking_value": "1,250", "ride_distance": " 7.25", "cancelled_rides_by_customer": "1.9",
        "incomplete_rides": "1.0", "booking_date": "2024-02-30", "booking_time": "24:00:00",
    }
    out = clean_feed(raw_rows(spark, [row])).first()
    assert (out["booking_id"], out["customer_id"]) == ("CNR0071", "CU 9")
    assert (out["vehicle_type"], out["pickup_location"], out["payment_method"]) == ("E-Bike", "Sector 29A", None)
    assert (out["booking_value"], out["ride_distance"]) == (None, 7.25)
    assert out["incomplete_rides"] == 1 and out["cancelled_rides_by_driver"] == 0
    assert out["booking_date"] is None and out["booking_time"] is None


def _valid(booking_id, line, batch=0, file="f", value="10", customer="C1"):
    return {
        "file_name": file, "line_no": line, "batch_seq": batch, "booking_id": booking_id, "customer_id": customer,
        "vehicle_type": "Auto", "booking_status": "Completed", "booking_date": "2024-01-01",
        "booking_time": "10:00:00", "booking_value": value, "ride_distance": "1",
    }


def test_keep_first_follows_delivery_order(spark):
    rows = [_valid("B1", 5, batch=1, value="1"), _valid("B1", 9, batch=0, value="2"),
            _valid('"B1"', 3, batch=1, value="3"), _valid("B2", 1), _valid("b2", 2)]
    staged = staged_rows(annotate(raw_rows(spark, rows)))
    got = {r["booking_id"]: (r["batch_seq"], r["line_no"]) for r in staged.collect()}
    assert got == {"B1": (0, 9), "B2": (0, 1), "b2": (0, 2)}


def test_rejected_row_never_claims_its_key(spark):
    bad = dict(_valid("B1", 1), customer_id=None)
    staged = staged_rows(annotate(raw_rows(spark, [bad, _valid("B1", 2)])))
    assert [r["line_no"] for r in staged.collect()] == [2]


def test_identical_repeats_count_once(spark):
    staged = staged_rows(annotate(raw_rows(spark, [_valid("B1", 1)] * 3)))
    assert staged.count() == 1


def test_composite_key_and_seen_keys(spark):
    df = raw_rows(spark, [_valid("1", 1), _valid("2", 2), _valid("1", 3, customer="C2"), _valid("1", 4)])
    cleaned = clean_feed(df)
    pairs = keep_first(cleaned, ["booking_id", "customer_id"]).select("booking_id", "customer_id", "line_no")
    assert sorted(tuple(r) for r in pairs.collect()) == [("1", "C1", 1), ("1", "C2", 3), ("2", "C1", 2)]
    seen = spark.createDataFrame([("2",)], "booking_id string")
    fresh = drop_seen(keep_first(cleaned, ["booking_id"]), seen, ["booking_id"])
    assert [r["booking_id"] for r in fresh.collect()] == ["1"]


def test_batches_across_seen_set(spark):
    seen = spark.createDataFrame([], "booking_id string")
    kept_all = []
    for batch in ([8, 8, 3], [3, 9, 8, 1, 9], [1], [4, 3]):
        df = raw_rows(spark, [_valid(str(k), i) for i, k in enumerate(batch)])
        fresh = drop_seen(keep_first(clean_feed(df), ["booking_id"]), seen, ["booking_id"]).select("booking_id")
        kept = sorted(int(r[0]) for r in fresh.collect())
        kept_all.append(kept)
        seen = seen.unionByName(fresh)
    assert kept_all == [[3, 8], [1, 9], [], [4]]


def test_clean_keeps_every_row_and_column_set(spark):
    df = raw_rows(spark, [_valid("1", 1), {"file_name": "f", "line_no": 2, "batch_seq": 0}])
    out = clean_feed(df)
    assert out.count() == 2
    assert set(FEED_FIELDS) <= set(out.columns)
    assert out.where(F.col("line_no") == 2).first()["cancelled_rides_by_customer"] == 0
