"""Replaying the quarantine after validation rules were withdrawn."""

from __future__ import annotations

import uuid
from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridewise.operators.dedup import drop_seen
from ridewise.plans.core_load import transfer_to_core
from ridewise.plans.ingest import annotate, staged_rows
from ridewise.schemas import ABSENT_COLUMNS, FEED_COLUMNS, MALFORMED_JSON_REASON
from ridewise.sources.tables import TableStore, written


def quarantined_rows(rejects: DataFrame) -> DataFrame:
    """The raw feed rows held in the reject table, with their reject_id. Lines that were no JSON object stay out."""
    schema = ", ".join(f"`{header}` string" for header, _ in FEED_COLUMNS)
    rows = rejects.where(F.col("reject_reason") != MALFORMED_JSON_REASON).withColumn("_raw", F.from_json("raw_record", schema))
    return rows.select(
        "reject_id", "file_name", "line_no", "batch_seq", *(F.col(f"_raw.`{header}`").alias(name) for header, name in FEED_COLUMNS),
        F.coalesce("absent_columns", F.array().cast("array<string>")).alias(ABSENT_COLUMNS))


def replay_rejects(store: TableStore, withdrawn: Collection[str], run_id: str | None = None) -> DataFrame:
    """Ingest the quarantined rows that break only ``withdrawn`` rules.

    Of these rows, the first of each booking that is not staged yet is staged, cleaned, and
    carried into the core tables. Then all of them leave the quarantine; rows that break
    another rule stay. Staged rows never change, and a second replay recovers nothing. Running
    again with the same ``run_id`` completes a replay that was interrupted. Returns the staged rows.
    """
    run_id = run_id or f"replay-{uuid.uuid4().hex[:12]}"
    annotated = written(annotate(quarantined_rows(store.read("rejects")), withdrawn), "replayed")
    fresh = drop_seen(staged_rows(annotated), store.read_except("staging", run_id), ["booking_id"])
    store.append("staging", fresh.withColumn("ingestion_ts", F.localtimestamp()), run_id)
    recovered = store.read_load("staging", run_id)
    transfer_to_core(store, recovered, run_id, count=False)
    store.delete("rejects", annotated.where("is_valid").select("reject_id"), "reject_id")
    return recovered
