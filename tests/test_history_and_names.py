"""Booking history, merged lookup names and contradicting feeds. All rides here are made up."""

from pyspark.sql import functions as F
from ridewise.plans.history import extend_history
from ridewise.plans.ingest import annotate, staged_rows
from ridewise.plans.reconcile import reconcile
from ridewise.schemas import RAW_FEED_SCHEMA
from ridewise.sources.tables import TableStore

from .test_loads import HEADERS, ride


def feed(spark, *batches):
    """Raw feed rows from (batch number, rides) pairs."""
    rows = [("f.csv", i, batch, *(r[h] for h in HEADERS)) for batch, rides in batches for i, r in enumerate(rides)]
    return spark.createDataFrame(rows, RAW_FEED_SCHEMA)


BATCHES = [
    (1, [ride("A"), ride("B", value="1"), ride("B", value="2")]),
    (2, [ride("A", value="10.0"), ride("B", value="3"), ride("C", value="-5")]),
    (4, [ride("A", value="11"), ride("B", value="3"), ride("C")]),
    (7, [ride("A"), ride("A", value="-1")]),
]


def history_rows(history):
    return sorted((r.booking_id, r.version, r.valid_from, r.valid_to, r.booking_value) for r in history.collect())


def test_history_keeps_each_state_and_grows_batch_by_batch(spark, tmp_path):
    expected = [("A", 1, 1, 4, 10.0), ("A", 2, 4, 7, 11.0), ("A", 3, 7, None, 10.0),
                ("B", 1, 1, 2, 2.0), ("B", 2, 2, None, 3.0), ("C", 1, 4, None, 10.0)]
    at_once = extend_history(TableStore(spark, str(tmp_path / "once")), feed(spark, *BATCHES))
    assert sorted(history_rows(at_once), key=str) == sorted(expected, key=str)
    store = TableStore(spark, str(tmp_path / "steps"))
    for batch in BATCHES:
        history = extend_history(store, feed(spark, batch))
    assert sorted(map(str, history.collect())) == sorted(map(str, at_once.collect()))


def test_a_repeated_batch_writes_no_history(spark, tmp_path):
    store = TableStore(spark, str(tmp_path))
    before = history_rows(extend_history(store, feed(spark, *BATCHES[:2])))
    versions = store._version("booking_history")[0]
    assert history_rows(extend_history(store, feed(spark, BATCHES[1]))) == before
    assert store._version("booking_history")[0] == versions


def vehicle(booking_id, name):
    return ride(booking_id, extra={"Vehicle Type": name})


def test_feeds_that_contradict_each_other(spark, tmp_path):
    csv = feed(spark, (1, [ride("A", value="87"), ride("B"), ride("C"), ride("only csv")]))
    other = feed(spark, (1, [ride("A", value="87.0"), ride("B", value="11", extra={"Drop Location": None}),
                             ride("C", extra={"Payment Method": "cash"}), ride("only jsonl")]))
    counts = {r.column_name: tuple(r)[1:] for r in reconcile(
        staged_rows(annotate(csv)), staged_rows(annotate(other)), str(tmp_path / "found")).collect()}
    assert len(counts) == 20 and all(sum(c) == 3 for c in counts.values())
    changed = {"booking_value": (2, 1, 0, 0), "drop_location": (2, 0, 1, 0), "payment_method": (2, 0, 0, 1)}
    assert counts == dict.fromkeys(counts, (3, 0, 0, 0)) | changed
    found = spark.read.parquet(str(tmp_path / "found")).orderBy("booking_id", "column_name").collect()
    assert [tuple(r) for r in found] == [
        ("B", "booking_value", "different", "10.0", "11.0"), ("B", "drop_location", "csv_only", "Airport", None),
        ("C", "payment_method", "jsonl_only", None, "Cash")]
    none = reconcile(staged_rows(annotate(csv.limit(0))), staged_rows(annotate(other)), str(tmp_path / "none"))
    assert none.count() == 20 and none.agg(F.sum(F.expr("same + different + csv_only + jsonl_only"))).first()[0] == 0
