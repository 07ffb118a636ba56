"""Profile of a raw feed: what each column holds in each delivered batch."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridewise.functions import parse_booking_date, parse_booking_time, parse_number
from ridewise.operators.feed_statements import RAW_CTE, date_of, num, time_of
from ridewise.schemas import FEED_FIELDS, FLAG_FIELDS, NUMERIC_FIELDS


def profile_feed(feed: DataFrame) -> DataFrame:
    """Per batch and feed column: rows, nulls, different values, and rows with a value that does not parse.

    The feed is turned into one row per cell and counted in two steps, first per value and
    then per column, so exact distinct counts of all columns take one pass and each different
    value is parsed once. A frequent value is added up before it is shuffled.
    """
    cells = F.inline(F.array(*(F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in FEED_FIELDS)))
    values = feed.select("batch_seq", cells).groupBy("batch_seq", "column_name", "value").agg(F.count("*").alias("n"))
    column, value = F.col("column_name"), F.col("value")
    parses = (F.when(column.isin(NUMERIC_FIELDS + FLAG_FIELDS), parse_number(value).isNotNull())
              .when(column == "booking_date", parse_booking_date(value).isNotNull())
              .when(column == "booking_time", parse_booking_time(value).isNotNull())
              .otherwise(True))

    def rows_where(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0))

    return values.groupBy("batch_seq", "column_name").agg(
        F.sum("n").alias("rows"), rows_where(value.isNull()).alias("nulls"), F.count("value").alias("distinct_values"),
        rows_where(value.isNotNull() & ~parses).alias("unparseable"))


def _column_sql(c: str) -> str:
    parsed = {"booking_date": date_of(c), "booking_time": time_of(c)}.get(c, num(c) if c in NUMERIC_FIELDS + FLAG_FIELDS else c)
    return (f"SELECT batch_seq, '{c}' AS column_name, count(*) AS rows, count(*) - count({c}) AS nulls, "
            f"count(DISTINCT {c}) AS distinct_values, count({c}) - count({parsed}) AS unparseable FROM raw GROUP BY batch_seq")


PROFILE_FEED_SQL = f"WITH {RAW_CTE} " + " UNION ALL ".join(map(_column_sql, FEED_FIELDS))
