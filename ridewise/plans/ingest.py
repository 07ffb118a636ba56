"""Batch ingestion of a feed: validate, quarantine, clean, keep first, stage,
then transfer to the core model, and record the run's row accounting.

The annotated feed (raw values plus reasons) is persisted once and read by
both the reject writer and the staging writer. Staging is written and read
back before the core transfer, which cuts the lineage and gives the transfer
a stable, columnar input.
"""

from __future__ import annotations

import uuid
from collections.abc import Collection, Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridewise.operators.cleaning import clean_feed
from ridewise.operators.dedup import DELIVERY_ORDER, keep_first
from ridewise.operators.validation import valid_rows, validate
from ridewise.plans.core_load import transfer_to_core
from ridewise.plans.steps import log, run_concurrently, step
from ridewise.schemas import (
    ABSENT_COLUMNS,
    FEED_COLUMNS,
    MALFORMED_JSON_REASON,
    MISSING_COLUMNS_MESSAGE,
    POSITION_FIELDS,
    REJECT_SOURCE_NAME,
    STAGED_SCHEMA,
)
from ridewise.sources.feed import Feed, missing_required
from ridewise.sources.tables import TableStore, written


def annotate(raw: DataFrame, withdrawn: Collection[str] = ()) -> DataFrame:
    """Validate raw rows, without the ``withdrawn`` rules; JSON lines that did not parse are rejected as malformed."""
    annotated = validate(raw, withdrawn=withdrawn)
    if "_parsed" in raw.columns:
        reason = F.when(~F.col("_parsed"), F.lit(MALFORMED_JSON_REASON)).otherwise(F.col("reject_reason"))
        annotated = annotated.withColumn("reject_reason", reason).withColumn(
            "is_valid", F.col("reject_reason").isNull()
        )
    return annotated


def raw_record_json(df: DataFrame) -> Column:
    """The uncleaned row under its raw headers, plus its reasons, as a JSON object with nulls kept."""
    fields = [F.col(name).alias(header) for header, name in FEED_COLUMNS if name in df.columns]
    fields.append(F.col("reject_reason"))
    as_json = F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
    if "_record" in df.columns and "_parsed" in df.columns:
        line = F.to_json(F.struct(F.col("_record").alias("raw_line"), F.col("reject_reason")))
        return F.when(F.col("_parsed"), as_json).otherwise(line)
    return as_json


def quarantine(store: TableStore, annotated: DataFrame, load_id: str, source_name: str = REJECT_SOURCE_NAME,
               load_time: Column | None = None) -> None:
    """Append the rejected rows to the reject table, with new ids after the largest one and the load time."""
    base_id = store.read("rejects").agg(F.max("reject_id")).first()[0] or 0
    rejects = annotated.where(~F.col("is_valid"))
    given = [c for c in POSITION_FIELDS if c in rejects.columns]
    if ABSENT_COLUMNS in rejects.columns:
        given.append(F.col(ABSENT_COLUMNS).alias("absent_columns"))
    store.append("rejects", rejects.select(
        (F.lit(base_id + 1) + F.monotonically_increasing_id()).alias("reject_id"), F.lit(source_name).alias("source_name"),
        raw_record_json(rejects).alias("raw_record"), "reject_reason",
        (F.localtimestamp() if load_time is None else load_time).alias("ingestion_ts"), *given), load_id)


def staged_rows(annotated: DataFrame, keys: Sequence[str] = ("booking_id",)) -> DataFrame:
    """Valid rows, cleaned, first per cleaned booking id (or other ``keys``) in delivery order."""
    kept = keep_first(clean_feed(valid_rows(annotated)), keys, DELIVERY_ORDER)
    return kept.select(*STAGED_SCHEMA.fieldNames())


def ingest(
    raw: DataFrame,
    store: TableStore,
    run_id: str | None = None,
    source_name: str = REJECT_SOURCE_NAME,
    load_time: Column | None = None,
) -> DataFrame:
    """Load raw feed rows end to end and return the run's one-row accounting.

    ``rows_read = rows_rejected + rows_deduplicated + rows_loaded``. Staging and
    rejects are appended on every run; core tables only gain rows they lack,
    so running the same feed again leaves them unchanged.
    """
    spark = raw.sparkSession
    run_id = run_id or f"run-{uuid.uuid4().hex[:12]}"
    load_time = F.localtimestamp() if load_time is None else load_time
    annotated = annotate(raw).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        with step("validate"):
            totals = annotated.agg(
                F.count(F.lit(1)).alias("read"), F.count(F.when(~F.col("is_valid"), 1)).alias("rejected")
            ).first()
        staging = staged_rows(annotated).withColumn("ingestion_ts", load_time)
        # Quarantine and staging read the same persisted rows and are written side by side.
        with step("rejects and staging"):
            run_concurrently({
                "rejects": lambda: quarantine(store, annotated, run_id, source_name, load_time),
                "staging": lambda: store.append("staging", staging, run_id),
            })
    finally:
        annotated.unpersist()
    staged = store.read_load("staging", run_id)
    loaded = staged.count()
    with step("core transfer"):
        transfer_to_core(store, staged, run_id, count=False)
    read, rejected = int(totals["read"]), int(totals["rejected"])
    summary = spark.createDataFrame(
        [(run_id, read, rejected, read - rejected - loaded, loaded)],
        "run_id string, rows_read long, rows_rejected long, rows_deduplicated long, rows_loaded long",
    )
    store.append("run_log", summary.withColumn("finished_ts", F.localtimestamp()), run_id)
    return summary.drop("run_id")


def ingest_each_file(feed: Feed, store: TableStore, source_name: str = REJECT_SOURCE_NAME) -> DataFrame:
    """Stage every file of a feed as a run of its own, whatever columns the files have.

    A file that lacks a required column fails: it is logged, writes nothing and has no
    figures. The others go on. Returns a row per file: file_name, missing_columns, rows_read,
    rows_rejected, rows_deduplicated, rows_loaded and staged_value, the booking value staged.
    All files are staged in one pass; repeats only count within their file.
    """
    load_id = f"files-{uuid.uuid4().hex[:12]}"
    files = feed.files.select("file_name", missing_required())
    for failed in files.where("missing_columns IS NOT NULL").toLocalIterator():
        log.error("%s%s in %s", MISSING_COLUMNS_MESSAGE, failed.missing_columns, failed.file_name)
    annotated = written(annotate(feed.rows.where(missing_required().isNull())), "annotated")
    quarantine(store, annotated, load_id, source_name)
    staged = staged_rows(annotated, ("file_name", "booking_id")).withColumn("ingestion_ts", F.localtimestamp())
    store.append("staging", staged, load_id)
    read = annotated.groupBy("file_name").agg(
        F.count("*").alias("rows_read"), F.count_if(~F.col("is_valid")).alias("rows_rejected"))
    loaded = store.read_load("staging", load_id).groupBy("file_name").agg(
        F.count("*").alias("rows_loaded"), F.sum(F.col("booking_value").cast("decimal(38,6)")).cast("double").alias("staged_value"))
    counts = files.join(read, "file_name", "left").join(loaded, "file_name", "left")

    def count(column: str) -> Column:
        return F.when(F.col("missing_columns").isNull(), F.coalesce(column, F.lit(0))).alias(column)

    return counts.select("file_name", "missing_columns", count("rows_read"), count("rows_rejected"), count("rows_loaded"), "staged_value").select(
        "file_name", "missing_columns", "rows_read", "rows_rejected",
        F.expr("rows_read - rows_rejected - rows_loaded").alias("rows_deduplicated"), "rows_loaded", "staged_value")
