"""End-to-end loads into a table store: files, reruns, batches and streams."""

import csv
import json
import os

import pytest
from pyspark.sql import functions as F

from ridewise import jobs
from ridewise.operators.audit import integrity_audit
from ridewise.plans.ingest import ingest
from ridewise.plans.report_suite import run_report_suite
from ridewise.schemas import CORE_LOAD_ORDER, FEED_COLUMNS
from ridewise.sources.feed import scan_by_extension, scan_csv, scan_jsonl
from ridewise.sources.tables import TableStore, table_path

HEADERS = [h for h, _ in FEED_COLUMNS]


def core_rows(store):
    return {t: sorted(map(tuple, store.read(t).collect()), key=repr) for t in CORE_LOAD_ORDER}


def write_csv(path, rows, headers=HEADERS):
    with open(path, "w", newline="", encoding="utf-8") as f:
        w = csv.writer(f)
        w.writerow(headers)
        for r in rows:
            w.writerow(r)


def ride(booking_id, status="completed", value="10", extra=None):
    row = {h: None for h in HEADERS}
    row.update({"Date": "2024-01-02", "Time": "10:00:00", "Booking ID": booking_id, "Booking Status": status,
                "Customer ID": '"C1"', "Vehicle Type": " auto ", "Pickup Location": "sector 5a",
                "Drop Location": "Airport", "Booking Value": value, "Ride Distance": "3"})
    row.update(extra or {})
    return row


def test_csv_scan_tokens_quotes_and_blank_lines(spark, tmp_path):
    path = tmp_path / "feed.csv"
    path.write_text(
        ",".join(HEADERS) + "\n"
        + '2024-01-01,10:00:00,"""CNR1""",Completed,C1,auto,,,NaN,#N/A,,,,,,,5, null ,,,\n'
        + "\n"
        + "2024-01-02,10:00:00,X2,Completed,\"\",bike\n",
        encoding="utf-8",
    )
    rows = scan_csv(spark, [str(path)]).orderBy("line_no").collect()
    assert [r["line_no"] for r in rows] == [1, 2]
    assert rows[0]["booking_id"] == '"CNR1"'
    assert rows[0]["avg_vtat"] is None and rows[0]["avg_ctat"] is None
    assert rows[0]["ride_distance"] == " null "
    assert rows[1]["customer_id"] is None and rows[1]["payment_method"] is None


def test_csv_row_numbers_are_exact_across_splits(spark, tmp_path):
    path = tmp_path / "big.csv"
    write_csv(path, [["2024-01-01", "10:00:00", f"B{i}", "Completed", "C1", "auto"] + [""] * 15
                     for i in range(3000)])
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16384")
    try:
        df = scan_csv(spark, [str(path)])
        assert df.rdd.getNumPartitions() > 1
        got = sorted((r["line_no"], r["booking_id"]) for r in df.select("line_no", "booking_id").collect())
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert got == sorted((i + 1, f"B{i}") for i in range(3000))


def test_csv_missing_required_header_fails(spark, tmp_path):
    path = tmp_path / "bad.csv"
    write_csv(path, [["1"]], headers=["Booking ID"])
    with pytest.raises(ValueError, match="Missing required columns"):
        scan_csv(spark, [str(path)])


def test_one_file_without_required_columns_fails_the_whole_ingest(spark, tmp_path, small_dir):
    good = tmp_path / "rides_1.csv"
    write_csv(good, [[ride("G1")[h] for h in HEADERS]])
    bad = tmp_path / "rides_2.csv"
    write_csv(bad, [["B1", "2024-01-01"]], headers=["Booking ID", "Date"])
    store = TableStore(spark, str(tmp_path / "wh"), base_dir=small_dir)
    with pytest.raises(ValueError, match="Missing required columns"):
        ingest(scan_csv(spark, [str(good), str(bad)]), store)
    assert store.read("staging").count() == 0 and store.read("rejects").count() == 0


def test_scan_by_extension_errors(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="File not found"):
        scan_by_extension(spark, str(tmp_path / "nope.csv"))
    other = tmp_path / "feed.xxx"
    other.write_text("x")
    with pytest.raises(ValueError, match="File extension .xxx not supported"):
        scan_by_extension(spark, str(other))


def test_jsonl_scan_keys_without_case_and_malformed_lines(spark, tmp_path):
    path = tmp_path / "feed.jsonl"
    lines = [
        json.dumps({"Booking ID": "007", "reason for cancelling by customer": "late", "Booking Value": 87.0,
                    "Promo Code": "X"}),
        '{"Booking ID": "1", ',
        json.dumps({"Booking ID": None, "Ride Distance": 1}),
    ]
    path.write_text("\n".join(lines) + "\n", encoding="utf-8")
    rows = scan_jsonl(spark, [str(path)], check_required=False).orderBy("line_no").collect()
    assert [r["line_no"] for r in rows] == [1, 2, 3]
    assert rows[0]["booking_id"] == "007" and rows[0]["booking_value"] == "87.0"
    assert rows[0]["reason_for_cancelling_by_customer"] == "late"
    assert not rows[1]["_parsed"] and rows[2]["booking_id"] is None and rows[2]["ride_distance"] == "1"


def test_ingest_csv_then_rerun_adds_nothing(spark, tmp_path, small_dir):
    rows = [ride('"R1"'), ride("R1", value="99"), ride("R2", value="-5"), ride("R3", status="Cancelled by Customer",
            value=None, extra={"Cancelled Rides by Customer": "1", "Reason for Cancelling by Customer": "late"})]
    path = tmp_path / "rides_1.csv"
    write_csv(path, [[r[h] for h in HEADERS] for r in rows])
    store = TableStore(spark, str(tmp_path / "warehouse"), base_dir=small_dir)
    before = core_rows(store)
    summary = ingest(scan_csv(spark, [str(path)]), store).first().asDict()
    assert summary == {"rows_read": 4, "rows_rejected": 1, "rows_deduplicated": 1, "rows_loaded": 2}
    after = core_rows(store)
    assert len(after["bookings"]) == len(before["bookings"]) + 2
    assert len(after["cancellations"]) == len(before["cancellations"]) + 1
    loaded = {r.booking_id: r for r in store.read("bookings").where(F.col("booking_id").isin("R1", "R3")).collect()}
    assert float(loaded["R1"].booking_value) == 10.0
    # Lookup ids given before the load keep their names.
    for t in ("vehicle_types", "locations"):
        assert set(before[t]) <= set(after[t])
    again = ingest(scan_csv(spark, [str(path)]), store).first().asDict()
    assert again["rows_loaded"] == 2
    assert core_rows(store) == after
    assert store.read("staging").count() == 4
    assert store.read("rejects").count() == 2
    audit = {r.check_name: r.violations for r in integrity_audit({t: store.read(t) for t in CORE_LOAD_ORDER}).collect()}
    assert audit["bookings.booking_id:duplicate"] == 0 and audit["cancellations.booking_id:duplicate"] == 0


def _landing(tmp_path, small_dir, batches):
    import pyarrow.compute as pc
    import pyarrow.parquet as pq
    table = pq.read_table(table_path(small_dir, "ride_feed"))
    out = tmp_path / "landing"
    out.mkdir(exist_ok=True)
    for b in batches:
        target = out / f"batch-{b:010d}.parquet"
        pq.write_table(table.filter(pc.equal(table.column("batch_seq"), b)), str(target))
        os.utime(target, (1_700_000_000 + b, 1_700_000_000 + b))
    return str(out)


def test_report_suite_isolates_failures(spark, small_dir):
    tables = {t: jobs._t(spark, small_dir, t) for t in CORE_LOAD_ORDER}

    def broken(_):
        raise RuntimeError("boom")

    from ridewise.plans.report_suite import FAMILIES
    families = dict(FAMILIES, broken=broken)
    suite = run_report_suite(tables, families)
    assert "broken" in suite.errors and len(suite.figures["total_bookings"]) == 1
    assert set(suite.figures) >= {"revenue_by_vehicle", "correlation_matrix", "avg_incomplete_value"}


def test_command_line_ingests_and_reports(spark, tmp_path, small_dir, capsys):
    from ridewise.plans.cli import main
    path = tmp_path / "rides_9.csv"
    write_csv(path, [[ride("CLI1")[h] for h in HEADERS], [ride("CLI2", value="-1")[h] for h in HEADERS]])
    code = main(["--file", str(path), "--warehouse", str(tmp_path / "wh"), "--base", small_dir, "--analyze"])
    out = capsys.readouterr().out
    assert code == 0
    first = json.loads(out.splitlines()[0])
    assert first["ingest"] == {"rows_read": 2, "rows_rejected": 1, "rows_deduplicated": 0, "rows_loaded": 1}
    assert '"total_bookings"' in out.splitlines()[1]
