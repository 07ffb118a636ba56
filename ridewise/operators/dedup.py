"""Keep-first deduplication within a load and against keys seen earlier.

"First" is delivery order: batch sequence, then line within the file, with the
file name as a final tie-breaker. Only valid rows take part, so a rejected row
never claims its key. The window filter ``row_number() == 1`` lets Spark insert
a partial group limit before the shuffle, so even a key holding a large share
of all rows sends at most one row per input partition across the network.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DELIVERY_ORDER = ("batch_seq", "line_no", "file_name")


def _order_columns(order: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in order]


def keep_first(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column] = DELIVERY_ORDER) -> DataFrame:
    """The first row of each key in the given order."""
    window = Window.partitionBy(*keys).orderBy(*_order_columns(order))
    return df.withColumn("_rank", F.row_number().over(window)).where(F.col("_rank") == 1).drop("_rank")


def seen_among(seen: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """The keys of ``seen`` that also occur in ``batch``, for a batch that is small beside what was seen.

    Spark sends the small batch to the stored rows, so that these are not shuffled for every batch.
    """
    return seen.select(key).join(batch.select(key), key, "left_semi")


def drop_seen(df: DataFrame, seen: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Rows whose key does not occur in ``seen`` (NULL keys compare equal)."""
    seen_keys = seen.select(*keys)
    cond = [df[k].eqNullSafe(seen_keys[k]) for k in keys]
    return df.join(seen_keys, cond, "left_anti")
