"""The feed queries restated as DuckDB SQL over tables of the same names.

They are written from the definitions (null tokens, stripping, number, date,
time and flag parsing, title case, the rule order and keep-first), not from
the Spark code, and serve as independent checks of the Spark jobs.
"""

from __future__ import annotations

from ridewise.operators.validation import (
    CANCEL_INCOMPLETE_REASON,
    COMPLETED_FIELD_REASON,
    COMPLETED_FIELDS,
    CUSTOMER_REASON_REASON,
    DRIVER_REASON_REASON,
    DUAL_CANCEL_REASON,
    NEGATIVE_REASON,
    NON_NEGATIVE_FIELDS,
    NOT_NULL_REASON,
    RATING_FIELDS,
    RATING_RANGE_REASON,
)
from ridewise.schemas import (
    CATEGORY_FIELDS,
    FEED_FIELDS,
    FLAG_FIELDS,
    HEADER_OF,
    NULL_TOKENS,
    NUMERIC_FIELDS,
    REQUIRED_FIELDS,
    STAGED_SCHEMA,
    WHITESPACE,
)


def _lit(text: str) -> str:
    return "'" + text.replace("'", "''") + "'"


_TOKENS = ", ".join(_lit(t) for t in NULL_TOKENS)
_WS = " || ".join(f"chr({ord(c)})" for c in WHITESPACE)


def strip(c: str) -> str:
    return f"trim({c}, {_WS})"


def num(c: str) -> str:
    s = strip(c)
    return (f"(CASE WHEN regexp_full_match({s}, '[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?') "
            f"AND isfinite(TRY_CAST({s} AS DOUBLE)) THEN TRY_CAST({s} AS DOUBLE) END)")


def flag_set(c: str) -> str:
    return f"coalesce({num(c)} = 1, false)"


def flag_int(c: str) -> str:
    return f"coalesce(TRY_CAST(trunc({num(c)}) AS INTEGER), 0)"


def title(c: str) -> str:
    return (f"array_to_string(list_transform(regexp_extract_all({c}, '(\\p{{L}}+|\\P{{L}}+)'), "
            f"lambda x: upper(x[1]) || lower(x[2:])), '')")


def category(c: str) -> str:
    s = strip(c)
    return f"(CASE WHEN {s} = 'nan' THEN NULL ELSE {title(s)} END)"


def ident(c: str) -> str:
    return strip(f"replace({strip(c)}, '\"', '')")


def date_of(c: str) -> str:
    s = strip(c)
    return (f"(CASE WHEN regexp_full_match({s}, '[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}') AND NOT starts_with({s}, '0000') "
            f"THEN try_strptime({s}, '%Y-%m-%d')::DATE END)")


def time_of(c: str) -> str:
    s = strip(c)
    pat = "'([0-9]{1,2}):([0-9]{1,2}):([0-9]{1,2})'"
    h, m, sec = (f"TRY_CAST(regexp_extract({s}, {pat}, {i}) AS INTEGER)" for i in (1, 2, 3))
    return (f"(CASE WHEN regexp_full_match({s}, {pat}) AND {h} <= 23 AND {m} <= 59 AND {sec} <= 59 "
            f"THEN printf('%02d:%02d:%02d', {h}, {m}, {sec}) END)")


def clean(c: str) -> str:
    if c in ("booking_id", "customer_id"):
        return ident(c)
    if c in CATEGORY_FIELDS:
        return category(c)
    if c in NUMERIC_FIELDS:
        return num(c)
    if c in FLAG_FIELDS:
        return flag_int(c)
    if c == "booking_date":
        return date_of(c)
    return time_of(c)


RAW_CTE = (
    "raw AS (SELECT file_name, line_no, batch_seq, "
    + ", ".join(f"CASE WHEN {c} IN ({_TOKENS}) THEN NULL ELSE {c} END AS {c}" for c in FEED_FIELDS)
    + " FROM ride_feed)"
)

_COMPLETED = f"lower({strip('booking_status')}) = 'completed'"
_CUST, _DRV, _INC = (flag_set(c) for c in FLAG_FIELDS)

RULE_CASES: dict[str, list[str]] = {
    "not_null": [f"CASE WHEN {c} IS NULL THEN {_lit(NOT_NULL_REASON.format(col=HEADER_OF[c]))} END"
                 for c in REQUIRED_FIELDS],
    "completed_fields": [
        f"CASE WHEN {_COMPLETED} AND {num(c)} IS NULL THEN {_lit(COMPLETED_FIELD_REASON.format(col=HEADER_OF[c]))} END"
        for c in COMPLETED_FIELDS],
    "rating_range": [
        f"CASE WHEN {num(c)} < 1 OR {num(c)} > 5 THEN {_lit(RATING_RANGE_REASON.format(col=HEADER_OF[c]))} END"
        for c in RATING_FIELDS],
    "non_negative": [f"CASE WHEN {num(c)} < 0 THEN {_lit(NEGATIVE_REASON.format(col=HEADER_OF[c]))} END"
                     for c in NON_NEGATIVE_FIELDS],
    "dual_cancel": [f"CASE WHEN {_CUST} AND {_DRV} THEN {_lit(DUAL_CANCEL_REASON)} END"],
    "customer_reason": [f"CASE WHEN NOT {_CUST} AND reason_for_cancelling_by_customer IS NOT NULL "
                        f"THEN {_lit(CUSTOMER_REASON_REASON)} END"],
    "driver_reason": [f"CASE WHEN NOT {_DRV} AND driver_cancellation_reason IS NOT NULL "
                      f"THEN {_lit(DRIVER_REASON_REASON)} END"],
    "cancel_incomplete": [f"CASE WHEN ({_CUST} OR {_DRV}) AND {_INC} THEN {_lit(CANCEL_INCOMPLETE_REASON)} END"],
}


def _reason(cases: list[str]) -> str:
    return f"nullif(concat_ws('; ', {', '.join(cases)}), '')"


ALL_CASES = [c for cases in RULE_CASES.values() for c in cases]

ANNOTATED_CTE = f"{RAW_CTE}, annotated AS (SELECT *, {_reason(ALL_CASES)} AS reject_reason FROM raw)"

VALIDATE_SPLIT_SQL = (
    f"WITH {ANNOTATED_CTE} SELECT file_name, line_no, reject_reason IS NULL AS is_valid, reject_reason FROM annotated"
)

RULE_SQL: dict[str, str] = {
    rule: f"WITH {RAW_CTE} SELECT * FROM (SELECT file_name, line_no, {_reason(cases)} AS reason FROM raw) "
          f"WHERE reason IS NOT NULL"
    for rule, cases in RULE_CASES.items()
}

REJECT_REASON_SUMMARY_SQL = (
    f"WITH {ANNOTATED_CTE} SELECT reason, count(*) AS rows FROM "
    f"(SELECT unnest(string_split(reject_reason, '; ')) AS reason FROM annotated WHERE reject_reason IS NOT NULL) "
    f"GROUP BY reason"
)

_STAGED_COLUMNS = ", ".join(f"{clean(c)} AS {c}" for c in FEED_FIELDS)
CLEAN_FEED_SQL = (
    f"WITH {RAW_CTE} SELECT file_name, line_no, batch_seq, "
    + ", ".join(f"{clean(c)} AS {c}" for c in [
        "booking_date", "booking_time", "booking_id", "booking_status", "customer_id", "vehicle_type",
        "pickup_location", "drop_location", "avg_vtat", "avg_ctat", "cancelled_rides_by_customer",
        "reason_for_cancelling_by_customer", "cancelled_rides_by_driver", "driver_cancellation_reason",
        "incomplete_rides", "incomplete_rides_reason", "booking_value", "ride_distance", "driver_ratings",
        "customer_rating", "payment_method"])
    + " FROM raw"
)

STANDARDIZE_IDS_SQL = (
    f"WITH {RAW_CTE} SELECT file_name, line_no, {ident('booking_id')} AS booking_id, "
    f"{ident('customer_id')} AS customer_id FROM raw"
)
PARSE_BOOKING_DATETIME_SQL = (
    f"WITH {RAW_CTE} SELECT file_name, line_no, {date_of('booking_date')} AS booking_date, "
    f"{time_of('booking_time')} AS booking_time FROM raw"
)
COERCE_NUMERICS_SQL = (
    f"WITH {RAW_CTE} SELECT file_name, line_no, " + ", ".join(f"{num(c)} AS {c}" for c in NUMERIC_FIELDS) + " FROM raw"
)
COERCE_FLAGS_SQL = (
    f"WITH {RAW_CTE} SELECT file_name, line_no, " + ", ".join(f"{flag_int(c)} AS {c}" for c in FLAG_FIELDS)
    + " FROM raw"
)
STANDARDIZE_CATEGORIES_SQL = (
    f"WITH {RAW_CTE}, pairs AS ("
    + " UNION ".join(f"SELECT '{c}' AS column_name, {c} AS raw_value FROM raw WHERE {c} IS NOT NULL"
                     for c in CATEGORY_FIELDS)
    + f") SELECT column_name, raw_value, {category('raw_value')} AS clean_value FROM pairs"
)

STAGED_CTE = (
    f"{ANNOTATED_CTE}, cleaned AS (SELECT file_name, line_no, batch_seq, {_STAGED_COLUMNS} FROM annotated "
    f"WHERE reject_reason IS NULL), staged AS (SELECT * FROM (SELECT *, row_number() OVER "
    f"(PARTITION BY booking_id ORDER BY batch_seq, line_no, file_name) AS rn FROM cleaned) WHERE rn = 1)"
)

DEDUP_KEEP_FIRST_SQL = f"WITH {STAGED_CTE} SELECT booking_id, file_name, line_no, batch_seq FROM staged"
DEDUP_COMPOSITE_KEY_SQL = (
    f"WITH {STAGED_CTE.split(', staged AS')[0]} SELECT booking_id, customer_id, file_name, line_no FROM "
    f"(SELECT *, row_number() OVER (PARTITION BY booking_id, customer_id ORDER BY batch_seq, line_no, file_name) rn "
    f"FROM cleaned) WHERE rn = 1"
)
DEDUP_AGAINST_SEEN_SQL = (
    f"WITH {STAGED_CTE} SELECT booking_id, file_name, line_no, batch_seq FROM staged "
    f"WHERE booking_id NOT IN (SELECT booking_id FROM bookings WHERE booking_id IS NOT NULL)"
)

# Lookup table -> (id column, name column, staged source columns).
_LOOKUPS = {
    "booking_statuses": ("status_id", "status_name", ["booking_status"]),
    "vehicle_types": ("vehicle_type_id", "vehicle_type_name", ["vehicle_type"]),
    "locations": ("location_id", "location_name", ["pickup_location", "drop_location"]),
    "payment_methods": ("payment_method_id", "method_name", ["payment_method"]),
    "cancellation_reasons": ("reason_id", "reason_description",
                             ["reason_for_cancelling_by_customer", "driver_cancellation_reason"]),
    "incomplete_reasons": ("reason_id", "reason_description", ["incomplete_rides_reason"]),
}


def _new_names_cte(table: str) -> str:
    id_col, name_col, sources = _LOOKUPS[table]
    names = " UNION ".join(f"SELECT {s} AS name FROM staged WHERE {s} IS NOT NULL" for s in sources)
    return (
        f"new_{table} AS (SELECT (SELECT coalesce(max({id_col}), 0) FROM {table}) "
        f"+ row_number() OVER (ORDER BY name) AS {id_col}, name AS {name_col} FROM (SELECT DISTINCT name FROM ({names})) "
        f"WHERE name NOT IN (SELECT {name_col} FROM {table})), "
        f"ext_{table} AS (SELECT {id_col}, {name_col} FROM {table} UNION ALL SELECT * FROM new_{table})"
    )


def dim_sql(table: str) -> str:
    return f"WITH {STAGED_CTE}, {_new_names_cte(table)} SELECT * FROM ext_{table}"


DIM_SQL = {t: dim_sql(t) for t in _LOOKUPS}
DIM_CUSTOMERS_SQL = (
    f"WITH {STAGED_CTE} SELECT customer_id FROM customers UNION ALL "
    f"SELECT DISTINCT customer_id FROM staged WHERE customer_id IS NOT NULL "
    f"AND customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL)"
)

_ALL_DIMS = ", ".join(_new_names_cte(t) for t in _LOOKUPS)

_FACT_BODY = f"""
SELECT s.booking_id, s.booking_date, s.booking_time, st.status_id, s.customer_id, v.vehicle_type_id,
       pl.location_id AS pickup_location_id, dl.location_id AS drop_location_id,
       TRY_CAST(s.avg_vtat AS DECIMAL(6,2)) AS avg_vtat, TRY_CAST(s.avg_ctat AS DECIMAL(6,2)) AS avg_ctat,
       TRY_CAST(s.booking_value AS DECIMAL(10,2)) AS booking_value,
       TRY_CAST(s.ride_distance AS DECIMAL(6,2)) AS ride_distance,
       TRY_CAST(s.driver_ratings AS DECIMAL(3,2)) AS driver_rating,
       TRY_CAST(s.customer_rating AS DECIMAL(3,2)) AS customer_rating, p.payment_method_id
FROM staged s
LEFT JOIN ext_booking_statuses st ON s.booking_status = st.status_name
LEFT JOIN ext_vehicle_types v ON s.vehicle_type = v.vehicle_type_name
LEFT JOIN ext_locations pl ON s.pickup_location = pl.location_name
LEFT JOIN ext_locations dl ON s.drop_location = dl.location_name
LEFT JOIN ext_payment_methods p ON s.payment_method = p.method_name
WHERE s.booking_id NOT IN (SELECT booking_id FROM bookings WHERE booking_id IS NOT NULL)
"""
FACT_BOOKINGS_SQL = f"WITH {STAGED_CTE}, {_ALL_DIMS} {_FACT_BODY}"

_CANCEL_EVENTS_CTE = f"""
ev AS (SELECT booking_id,
         CASE WHEN cancelled_rides_by_customer = 1 AND reason_for_cancelling_by_customer IS NOT NULL
              THEN 'CUSTOMER' ELSE 'DRIVER' END AS cancelled_by,
         CASE WHEN cancelled_rides_by_customer = 1 AND reason_for_cancelling_by_customer IS NOT NULL
              THEN reason_for_cancelling_by_customer ELSE driver_cancellation_reason END AS reason
       FROM staged
       WHERE (cancelled_rides_by_customer = 1 AND reason_for_cancelling_by_customer IS NOT NULL)
          OR (cancelled_rides_by_driver = 1 AND driver_cancellation_reason IS NOT NULL))"""
_CANCEL_BODY = """
SELECT ev.booking_id, ev.cancelled_by, r.reason_id
FROM ev JOIN ext_cancellation_reasons r ON ev.reason = r.reason_description
WHERE ev.booking_id NOT IN (SELECT booking_id FROM cancellations)
"""
LOAD_CANCELLATIONS_SQL = (
    f"WITH {STAGED_CTE}, {_new_names_cte('cancellation_reasons')}, {_CANCEL_EVENTS_CTE} {_CANCEL_BODY}"
)

_INCOMPLETE_BODY = """
SELECT s.booking_id, r.reason_id
FROM staged s JOIN ext_incomplete_reasons r ON s.incomplete_rides_reason = r.reason_description
WHERE s.incomplete_rides = 1 AND s.booking_id NOT IN (SELECT booking_id FROM incomplete_rides)
"""
LOAD_INCOMPLETE_RIDES_SQL = f"WITH {STAGED_CTE}, {_new_names_cte('incomplete_reasons')} {_INCOMPLETE_BODY}"

_NEW_CUSTOMERS = (
    "SELECT DISTINCT customer_id FROM staged WHERE customer_id IS NOT NULL "
    "AND customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL)"
)
STAGE_TO_CORE_SQL = (
    f"WITH {STAGED_CTE}, {_ALL_DIMS}, {_CANCEL_EVENTS_CTE} "
    + " UNION ALL ".join(
        [f"SELECT '{t}' AS table_name, (SELECT count(*) FROM new_{t}) AS new_rows" for t in _LOOKUPS]
        + [f"SELECT 'customers', (SELECT count(*) FROM ({_NEW_CUSTOMERS}))",
           f"SELECT 'bookings', (SELECT count(*) FROM ({_FACT_BODY}))",
           f"SELECT 'cancellations', (SELECT count(*) FROM ({_CANCEL_BODY}))",
           f"SELECT 'incomplete_rides', (SELECT count(*) FROM ({_INCOMPLETE_BODY}))"]
    )
)

REQUIRE_COLUMNS_SQL = """
WITH parsed AS (
  SELECT file_name,
         CASE WHEN json_valid(record) AND json_type(record) = 'OBJECT'
              THEN list_transform(json_keys(record), lambda k: lower(k)) END AS keys
  FROM ride_feed_jsonl),
per_file AS (SELECT file_name, """ + ", ".join(
    f"coalesce(bool_or(list_contains(keys, {_lit(HEADER_OF[c].lower())})), false) AS has_{c}"
    for c in REQUIRED_FIELDS
) + """ FROM parsed GROUP BY file_name)
""" + " UNION ALL ".join(
    f"SELECT file_name, {_lit(HEADER_OF[c])} AS missing_column FROM per_file WHERE NOT has_{c}"
    for c in REQUIRED_FIELDS
)

_KEPT_CTE = (
    f"{ANNOTATED_CTE}, valid AS (SELECT file_name, line_no, batch_seq, {ident('booking_id')} AS booking_id "
    f"FROM annotated WHERE reject_reason IS NULL), "
    f"kept AS (SELECT file_name, line_no, batch_seq FROM (SELECT *, row_number() OVER (PARTITION BY booking_id "
    f"ORDER BY batch_seq, line_no, file_name) rn FROM valid) WHERE rn = 1)"
)


def _accounting_sql(key: str) -> str:
    return f"""
WITH {_KEPT_CTE},
totals AS (SELECT {key}, count(*) AS rows_read, count(reject_reason) AS rows_rejected FROM annotated GROUP BY {key}),
loaded AS (SELECT {key}, count(*) AS rows_loaded FROM kept GROUP BY {key})
SELECT t.{key}, t.rows_read, t.rows_rejected,
       t.rows_read - t.rows_rejected - coalesce(l.rows_loaded, 0) AS rows_deduplicated,
       coalesce(l.rows_loaded, 0) AS rows_loaded
FROM totals t LEFT JOIN loaded l ON t.{key} = l.{key}
"""


RUN_SUMMARY_SQL = _accounting_sql("batch_seq")
QUALITY_BY_FILE_SQL = _accounting_sql("file_name")
INGEST_TOTALS_SQL = f"""
SELECT sum(rows_read)::BIGINT AS rows_read, sum(rows_rejected)::BIGINT AS rows_rejected,
       sum(rows_deduplicated)::BIGINT AS rows_deduplicated, sum(rows_loaded)::BIGINT AS rows_loaded
FROM ({RUN_SUMMARY_SQL})
"""
STREAMING_STATUS_COUNTS_SQL = (
    f"WITH {STAGED_CTE} SELECT booking_status, count(*) AS bookings FROM staged "
    f"WHERE booking_status IS NOT NULL GROUP BY booking_status"
)
STREAMING_MONTHLY_REVENUE_SQL = (
    f"WITH {STAGED_CTE} SELECT date_trunc('month', booking_date)::DATE AS month_start, count(*) AS rides, "
    f"coalesce(sum(booking_value::DECIMAL(38,6))::DOUBLE, 0.0) AS revenue FROM staged "
    f"WHERE booking_date IS NOT NULL GROUP BY 1"
)

SCAN_CSV_FEED_SQL = RAW_CTE.split(" AS (", 1)[1][:-1].replace("SELECT file_name, line_no, batch_seq, ", "SELECT ", 1)

# Table sizes after loading every batch: the given rows plus what one full transfer adds.
CORE_TOTALS_AFTER_LOAD_SQL = f"WITH added AS MATERIALIZED ({STAGE_TO_CORE_SQL}) " + " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) + "
    f"(SELECT new_rows FROM added WHERE table_name = '{t}') AS total_rows"
    for t in ["booking_statuses", "vehicle_types", "locations", "payment_methods", "cancellation_reasons",
              "incomplete_reasons", "customers", "bookings", "cancellations", "incomplete_rides"]
)

_BOOKING_NAMES = "booking_status, customer_id, vehicle_type, pickup_location, drop_location"
_MERGED_COLUMNS = (f"booking_date, booking_time, {_BOOKING_NAMES}, avg_vtat, avg_ctat, booking_value, ride_distance, "
                   "driver_rating, customer_rating, payment_method")
MERGE_LATEST_BOOKINGS_SQL = f"""
WITH {STAGED_CTE.split(', staged AS')[0]},
latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY booking_id
                                 ORDER BY batch_seq DESC, line_no DESC, file_name DESC) AS rn FROM cleaned) WHERE rn = 1),
incoming AS (
  SELECT booking_id, booking_date, booking_time, {_BOOKING_NAMES}, TRY_CAST(avg_vtat AS DECIMAL(6,2)) AS avg_vtat,
         TRY_CAST(avg_ctat AS DECIMAL(6,2)) AS avg_ctat, TRY_CAST(booking_value AS DECIMAL(10,2)) AS booking_value,
         TRY_CAST(ride_distance AS DECIMAL(6,2)) AS ride_distance, TRY_CAST(driver_ratings AS DECIMAL(3,2)) AS driver_rating,
         TRY_CAST(customer_rating AS DECIMAL(3,2)) AS customer_rating, payment_method
  FROM latest),
given AS (
  SELECT b.*, st.status_name AS booking_status, v.vehicle_type_name AS vehicle_type, pl.location_name AS pickup_location,
         dl.location_name AS drop_location, p.method_name AS payment_method
  FROM bookings b LEFT JOIN booking_statuses st USING (status_id) LEFT JOIN vehicle_types v USING (vehicle_type_id)
  LEFT JOIN locations pl ON b.pickup_location_id = pl.location_id LEFT JOIN locations dl ON b.drop_location_id = dl.location_id
  LEFT JOIN payment_methods p USING (payment_method_id)),
same AS (SELECT booking_id FROM (SELECT booking_id, {_MERGED_COLUMNS} FROM incoming
                                 INTERSECT SELECT booking_id, {_MERGED_COLUMNS} FROM given))
SELECT booking_id, CASE WHEN booking_id NOT IN (SELECT booking_id FROM given) THEN 'inserted'
                        WHEN booking_id IN (FROM same) THEN 'unchanged' ELSE 'updated' END AS change, {_MERGED_COLUMNS}
FROM incoming
UNION ALL SELECT booking_id, 'unchanged', {_MERGED_COLUMNS} FROM given WHERE booking_id NOT IN (SELECT booking_id FROM incoming)
"""

_KEPT_RULES = [c for rule, cases in RULE_CASES.items() if rule not in ("customer_reason", "driver_reason") for c in cases]
REPLAY_SQL = f"""
WITH {STAGED_CTE},
recoverable AS (SELECT {ident('booking_id')} AS booking_id, file_name, line_no, batch_seq FROM annotated
                WHERE reject_reason IS NOT NULL AND {_reason(_KEPT_RULES)} IS NULL)
SELECT booking_id, file_name, line_no, batch_seq FROM (
  SELECT *, row_number() OVER (PARTITION BY booking_id ORDER BY batch_seq, line_no, file_name) AS rn FROM recoverable
  WHERE booking_id NOT IN (SELECT booking_id FROM staged)) WHERE rn = 1
"""

_SHARED_COLUMNS = {
    "bookings": ["booking_date", "booking_time", "booking_id", "customer_id", "avg_vtat", "avg_ctat", "booking_value",
                 "ride_distance", "customer_rating"],
    "cancellations": ["booking_id"],
}
CONFORM_TO_TABLE_SQL = " UNION ALL ".join(
    "SELECT " + ", ".join(f"{c if c in shared else 'NULL'} AS {c}" for c in FEED_FIELDS) + f" FROM {table}"
    for table, shared in _SHARED_COLUMNS.items()
)

EXPORT_WIDE_BOOKINGS_SQL = """
SELECT b.booking_id, date_trunc('month', b.booking_date)::DATE AS booking_month, b.booking_date, b.booking_time,
       st.status_name AS booking_status, b.customer_id, v.vehicle_type_name AS vehicle_type, pl.location_name AS pickup_location,
       dl.location_name AS drop_location, b.avg_vtat, b.avg_ctat, b.booking_value, b.ride_distance, b.driver_rating,
       b.customer_rating, p.method_name AS payment_method, c.cancelled_by, cr.reason_description AS cancellation_reason,
       i.booking_id IS NOT NULL AS is_incomplete, ir.reason_description AS incomplete_reason
FROM bookings b LEFT JOIN booking_statuses st ON b.status_id = st.status_id
LEFT JOIN vehicle_types v ON b.vehicle_type_id = v.vehicle_type_id
LEFT JOIN locations pl ON b.pickup_location_id = pl.location_id LEFT JOIN locations dl ON b.drop_location_id = dl.location_id
LEFT JOIN payment_methods p ON b.payment_method_id = p.payment_method_id
LEFT JOIN cancellations c ON b.booking_id = c.booking_id LEFT JOIN cancellation_reasons cr ON c.reason_id = cr.reason_id
LEFT JOIN incomplete_rides i ON b.booking_id = i.booking_id LEFT JOIN incomplete_reasons ir ON i.reason_id = ir.reason_id
"""

_STATE = ", ".join(c for c in STAGED_SCHEMA.fieldNames() if c not in ("file_name", "line_no", "batch_seq", "booking_id"))
BOOKING_HISTORY_SQL = f"""
WITH {STAGED_CTE.split(', staged AS')[0]},
delivered AS (SELECT booking_id, batch_seq, row({_STATE}) AS state, {_STATE} FROM cleaned QUALIFY
              row_number() OVER (PARTITION BY booking_id, batch_seq ORDER BY line_no DESC, file_name DESC) = 1),
changed AS (SELECT * FROM delivered WINDOW batches AS (PARTITION BY booking_id ORDER BY batch_seq)
            QUALIFY row_number() OVER batches = 1 OR lag(state) OVER batches IS DISTINCT FROM state)
SELECT booking_id, row_number() OVER batches AS version, batch_seq AS valid_from, lead(batch_seq) OVER batches AS valid_to, {_STATE}
FROM changed WINDOW batches AS (PARTITION BY booking_id ORDER BY batch_seq)
"""

_USED_IDS = [
    ("booking_statuses", "status_id", "all_bookings"), ("vehicle_types", "vehicle_type_id", "all_bookings"),
    ("locations", "pickup_location_id", "all_bookings"), ("locations", "drop_location_id", "all_bookings"),
    ("payment_methods", "payment_method_id", "all_bookings"), ("cancellation_reasons", "reason_id", "all_cancellations"),
    ("incomplete_reasons", "reason_id", "all_incomplete"),
]
MERGED_LOOKUP_NAMES_SQL = f"""
WITH {STAGED_CTE}, {_ALL_DIMS}, {_CANCEL_EVENTS_CTE},
all_bookings AS (SELECT * FROM bookings UNION ALL BY NAME ({_FACT_BODY})),
all_cancellations AS (SELECT * FROM cancellations UNION ALL BY NAME ({_CANCEL_BODY})),
all_incomplete AS (SELECT * FROM incomplete_rides UNION ALL BY NAME ({_INCOMPLETE_BODY})),
entries AS ({" UNION ALL ".join(f"SELECT '{t}' AS table_name, {i} AS id, {n} AS name FROM ext_{t}" for t, (i, n, _) in _LOOKUPS.items())}),
spelt AS (SELECT *, regexp_replace(lower(name), '[^\\p{{L}}\\p{{Nd}}]', '', 'g') AS spelling FROM entries),
used AS (SELECT table_name, id, count(*) AS uses FROM ({" UNION ALL ".join(
    f"SELECT '{t}' AS table_name, {i} AS id FROM {source}" for t, i, source in _USED_IDS)}) GROUP BY ALL)
SELECT table_name, id, name, CASE WHEN spelling = '' THEN id ELSE min(id) OVER (PARTITION BY table_name, spelling) END AS kept_id,
       coalesce(uses, 0) AS uses
FROM spelt LEFT JOIN used USING (table_name, id)
"""
