"""Merges, replays and per-file runs: the loads that change or sort out what is stored. All rides here are made up."""

import json
import logging

import pytest
from pyspark.sql import functions as F

from ridewise.operators.core import LOOKUPS
from ridewise.plans.ingest import ingest, ingest_each_file
from ridewise.plans.merge import merge_latest
from ridewise.plans.replay import replay_rejects
from ridewise.schemas import FEED_COLUMNS, RAW_FEED_SCHEMA
from ridewise.sources import tables
from ridewise.sources.feed import open_csv, open_jsonl, scan_jsonl
from ridewise.sources.tables import TableStore

from .test_loads import HEADERS, ride, write_csv


def feed(spark, *rides):
    """Raw feed rows with ascending line numbers."""
    rows = [("f.csv", i, 1, *(r[h] for h in HEADERS)) for i, r in enumerate(rides)]
    return spark.createDataFrame(rows, RAW_FEED_SCHEMA)


def test_merge_replaces_adds_and_then_changes_nothing(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    ingest(feed(spark, ride("A"), ride("B", value="20"), ride("C")), store)
    ids = {t: set(map(tuple, store.read(t).collect())) for t in LOOKUPS}
    news = feed(spark, ride("B", value="21"), ride("B", value="22", extra={"Vehicle Type": "bike"}), ride("C"), ride("D"),
                ride("A", value="-1"))
    changes = {r.booking_id: (r.change, r.vehicle_type, float(r.booking_value)) for r in merge_latest(store, news).collect()}
    assert changes == {"A": ("unchanged", "Auto", 10), "B": ("updated", "Bike", 22), "C": ("unchanged", "Auto", 10),
                       "D": ("inserted", "Auto", 10)}
    assert all(ids[t] <= set(map(tuple, store.read(t).collect())) for t in LOOKUPS)
    assert {r.change for r in merge_latest(store, news).collect()} == {"unchanged"}
    assert [v.name for v in (tmp_path / "bookings.versions").iterdir()] == ["1"]
    # A later load adds to the merged table, and the next merge takes it in.
    ingest(feed(spark, ride("B"), ride("E")), store)
    assert store.read("bookings").count() == 5
    merge_latest(store, feed(spark, ride("E", value="7")))
    values = {r.booking_id: float(r.booking_value) for r in store.read("bookings").collect()}
    assert values == {"A": 10, "B": 22, "C": 10, "D": 10, "E": 7}


def test_upsert_writes_only_changed_buckets_and_switches_at_the_end(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "BUCKET_ROWS", 50)
    store = TableStore(spark, str(tmp_path))
    store.append("customers", spark.range(1000).select(F.col("id").cast("string").alias("customer_id")), "first")
    one = spark.createDataFrame([("5",)], "customer_id string")
    assert store.upsert("customers", one, "customer_id") == 20
    assert store.upsert("customers", one, "customer_id") == 1
    assert store.upsert("customers", one.where("false"), "customer_id") == 0
    assert store.delete("customers", one, "customer_id") == 1
    assert sorted(int(r[0]) for r in store.read("customers").collect()) == [i for i in range(1000) if i != 5]
    # A version without its end mark, as a broken write leaves it, is not read.
    (tmp_path / "customers.versions" / "99").mkdir()
    assert store.read("customers").count() == 999


def test_the_first_rows_of_an_empty_table_fill_several_buckets(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(tables, "BUCKET_ROWS", 50)
    store = TableStore(spark, str(tmp_path))
    rows = spark.range(1000).selectExpr("concat('C', id) AS customer_id")
    assert store.upsert("customers", rows, "customer_id") == 20
    assert store.read("customers").count() == store.read("customers").distinct().count() == 1000


def test_replay_recovers_once_and_keeps_what_breaks_other_rules(spark, tmp_path):
    late = {"Reason for Cancelling by Customer": "late"}
    store = TableStore(spark, str(tmp_path))
    ingest(feed(spark, ride("A"), ride("A", extra=late), ride("B", value="1", extra=late), ride("B", value="2", extra=late),
                ride("C", value="-3", extra=late), ride("D", value="-4")), store)
    before = set(map(tuple, store.read("staging").collect()))
    recovered = replay_rejects(store, ["customer_reason", "driver_reason"]).collect()
    assert [(r.booking_id, r.line_no, r.booking_value) for r in recovered] == [("B", 2, 1.0)]
    assert before < set(map(tuple, store.read("staging").collect()))
    assert {r.booking_id for r in store.read("bookings").collect()} == {"A", "B"}
    assert {json.loads(r.raw_record)["Booking ID"] for r in store.read("rejects").collect()} == {"C", "D"}
    assert replay_rejects(store, ["customer_reason", "driver_reason"]).count() == 0


def test_files_with_other_columns_are_runs_of_their_own(spark, tmp_path, caplog):
    rides = [ride("A"), ride("A"), ride("B", value=None), ride("C", extra={"Reason for Cancelling by Customer": "late"})]

    def written(name, headers):
        write_csv(tmp_path / name, [[r[h] for h in headers] for r in rides], headers)
        return str(tmp_path / name)

    def without(*gone):
        return [h for h in HEADERS if h not in gone]

    paths = [written("a.csv", HEADERS[::-1]), written("b.csv", without("Booking Value")),
             written("c.csv", without("Customer ID", "Time")), written("d.csv", without("Cancelled Rides by Customer"))]
    write_csv(tmp_path / "e.csv", [])
    store = TableStore(spark, str(tmp_path / "store"))
    figures = {r.file_name[-5:]: tuple(r)[1:] for r in ingest_each_file(open_csv(spark, [*paths, str(tmp_path / "e.csv")]), store).collect()}
    assert figures == {
        "a.csv": (None, 4, 2, 1, 1, 10.0), "b.csv": (None, 4, 1, 1, 2, None), "d.csv": (None, 4, 2, 1, 1, 10.0),
        "c.csv": ("Customer ID, Time", None, None, None, None, None), "e.csv": (None, 0, 0, 0, 0, None)}
    assert "Missing required columns: Customer ID, Time" in caplog.text
    assert store.read("staging").count() == 4 and store.read("rejects").count() == 5
    # The quarantine remembers that a file had no booking values, so replayed rows are not asked for them.
    again = {r.booking_id for r in replay_rejects(store, ["customer_reason"]).collect()}
    assert again == {"C"}


def test_json_numbers_as_written_and_only_whole_objects(spark, tmp_path):
    good = ['{"Booking Value": 87.00, "Ride Distance":1e3}', '{"Booking Value": "a: 5, \\"b\\": 6", "Ride Distance": -0.10 }',
            '{"Booking Value": 123456789012345678901234567890}']
    bad = ['{"Booking Value": 1} junk', "{'Booking Value': 1}", '{"Booking Value": NaN}', '{"Booking Value": 01}', '{"Booking Value": 1}]',
           '{"Booking Value": 1},{"Booking Value": 2}', "[1]", "null", "7", '{"Booking Value": "\x01\x02"}']
    (tmp_path / "feed.jsonl").write_text("\n".join(good + bad), encoding="utf-8")
    rows = scan_jsonl(spark, [str(tmp_path / "feed.jsonl")], check_required=False).orderBy("line_no").collect()
    assert [(r.booking_value, r.ride_distance) for r in rows[:3]] == [
        ("87.00", "1e3"), ('a: 5, "b": 6', "-0.10"), ("123456789012345678901234567890", None)]
    assert [r._parsed for r in rows] == [True] * 3 + [False] * len(bad)


def test_json_file_without_a_required_key_fails(spark, tmp_path):
    path = tmp_path / "feed.jsonl"
    path.write_text('{"booking id": "1"}\n{"Customer ID": null, "Date": 1, "Time": 2}\n', encoding="utf-8")
    with pytest.raises(ValueError, match="^Missing required columns: Vehicle Type, Booking Status in .*feed.jsonl"):
        scan_jsonl(spark, [str(path)])
    figures = ingest_each_file(open_jsonl(spark, [str(path)]), TableStore(spark, str(tmp_path / "store"))).collect()
    assert [(r.missing_columns, r.rows_read) for r in figures] == [("Vehicle Type, Booking Status", None)]


def test_append_without_a_matching_column_warns_and_writes_nothing(spark, tmp_path, caplog):
    store = TableStore(spark, str(tmp_path))
    with caplog.at_level(logging.WARNING, "ridewise"):
        assert not store.append("staging", spark.createDataFrame([(1, "Auto")], "vehicle_type_id long, vehicle_type_name string"), "types")
    assert "No column matches table staging" in caplog.text and store.read("staging").count() == 0
    assert len(FEED_COLUMNS) == 21
