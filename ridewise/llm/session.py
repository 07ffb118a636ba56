"""Session settings and small shared steps of the corpus operators."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridewise.sources.tables import new_work_dir, work_root

#: Bytes of one Arrow batch handed to a Python worker; a single longer row still travels whole.
BATCH_BYTES = 16 * 1024 * 1024

PACKAGE_ROOT = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))


def prepare(spark: SparkSession, batch_bytes: int = BATCH_BYTES) -> SparkSession:
    """Ready a session for the operators.

    Arrow batches are bounded by bytes, so that long texts don't add up; checkpoints
    go to the shared folder; Python workers look for this package where the driver
    has it, besides their own installed or shipped copy.
    """
    paths = spark.sparkContext.environment.get("PYTHONPATH", "").split(os.pathsep)
    if PACKAGE_ROOT not in paths:
        spark.sparkContext.environment["PYTHONPATH"] = os.pathsep.join(p for p in [*paths, PACKAGE_ROOT] if p)
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(batch_bytes))
    work_root(spark)
    return spark


def bucket_of_id(doc_id: str | Column, buckets: int) -> Column:
    """``crc32`` of the id written as text, modulo ``buckets``: a stable split of rows by id."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary") if isinstance(doc_id, str)
                   else doc_id.cast("string").cast("binary")) % buckets


def share_of_id(*columns: str) -> Column:
    """A number in [0, 1) that only depends on the given columns, for repeatable sampling."""
    return F.pmod(F.xxhash64(F.lit("share"), *columns), F.lit(1_000_000_007)) / 1_000_000_007


def text_column(docs: DataFrame) -> Column:
    """The text of each row, empty where null."""
    return F.coalesce(docs["text"].cast("string"), F.lit("")).alias("text")


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written to the shared work folder and read back: later steps don't repeat its work, even after a loss."""
    folder = new_work_dir(df.sparkSession, label)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
