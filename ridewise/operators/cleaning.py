"""Standardisation of raw feed rows into typed staging rows.

Each step is a DataFrame-to-DataFrame transform that skips columns the feed
does not carry. ``clean_feed`` runs them all in one projection so Spark keeps
the whole cleaning inside a single code-generated stage.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridewise.functions import (
    flag_to_int,
    parse_booking_date,
    parse_booking_time,
    parse_number,
    standardize_category,
    standardize_id,
    strip_text,
)
from ridewise.schemas import CATEGORY_FIELDS, FEED_FIELDS, FIELD_OF_HEADER, FLAG_FIELDS, ID_FIELDS, NUMERIC_FIELDS


def rename_columns(df: DataFrame) -> DataFrame:
    """Rename raw feed headers (any case) to staging names; other columns keep their names."""
    renames = {c: FIELD_OF_HEADER[c.strip().lower()] for c in df.columns
               if c.strip().lower() in FIELD_OF_HEADER and FIELD_OF_HEADER[c.strip().lower()] != c}
    return df.withColumnsRenamed(renames) if renames else df


def compile_in_parts(df: DataFrame) -> DataFrame:
    """``df``, with its session set to generate code in methods that the JVM compiles.

    Rules and cleaning of all feed columns make one method of over 8,000 bytes, which HotSpot
    interprets for every row unless Spark keeps to this limit.
    """
    df.sparkSession.conf.set("spark.sql.codegen.hugeMethodLimit", 8000)
    return df


def clean_column(name: str) -> Column:
    """Cleaned value of one feed column, by the rule its kind calls for."""
    col = F.col(name)
    if name in ID_FIELDS:
        return standardize_id(col)
    if name in CATEGORY_FIELDS:
        return standardize_category(col)
    if name in NUMERIC_FIELDS:
        return parse_number(col)
    if name in FLAG_FIELDS:
        return flag_to_int(col)
    if name == "booking_date":
        return parse_booking_date(col)
    if name == "booking_time":
        return parse_booking_time(col)
    return strip_text(col)


def _clean(df: DataFrame, names: list[str]) -> DataFrame:
    present = [n for n in names if n in df.columns]
    return df.withColumns({n: clean_column(n) for n in present})


def standardize_ids(df: DataFrame) -> DataFrame:
    return _clean(df, ID_FIELDS)


def standardize_categories(df: DataFrame) -> DataFrame:
    return _clean(df, CATEGORY_FIELDS)


def coerce_numerics(df: DataFrame) -> DataFrame:
    return _clean(df, NUMERIC_FIELDS)


def coerce_flags(df: DataFrame) -> DataFrame:
    return _clean(df, FLAG_FIELDS)


def parse_datetime(df: DataFrame) -> DataFrame:
    return _clean(df, ["booking_date", "booking_time"])


def clean_feed(df: DataFrame) -> DataFrame:
    """Every feed column cleaned; other string columns stripped; no row dropped.

    Raw headers are renamed to staging names first, so a frame read with the
    feed's own headers can be cleaned directly.
    """
    df = compile_in_parts(rename_columns(df))
    changes = {n: clean_column(n) for n in FEED_FIELDS if n in df.columns}
    extra_text = [
        f.name for f in df.schema.fields
        if f.name not in changes and f.dataType.typeName() == "string" and f.name not in ("file_name", "reject_reason")
    ]
    changes.update({n: strip_text(F.col(n)) for n in extra_text})
    return df.withColumns(changes)


def conform(df: DataFrame, schema) -> DataFrame:
    """Select exactly the target schema: absent columns load as NULL, types are cast leniently."""
    cols = []
    for field in schema.fields:
        if field.name in df.columns:
            cols.append(F.col(field.name).try_cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return df.select(*cols)
