"""Row rules on raw feed values and the split into valid rows and rejects.

Rules see the raw text before any cleaning. Every rule runs on every row and
the reasons of all broken rules are joined with ``"; "`` in a fixed order, so a
quarantined row says everything that is wrong with it. A rule whose column is
absent from the feed, or from the row's own file, is skipped; a NULL value in a
present column is not.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridewise.functions import flag_is_set, parse_number, strip_text
from ridewise.schemas import ABSENT_COLUMNS, HEADER_OF, MISSING_COLUMNS_MESSAGE, REQUIRED_FIELDS

# Reason texts; ``{col}`` is the raw header of the offending column.
NOT_NULL_REASON = "{col} is NULL"
COMPLETED_FIELD_REASON = "{col} required for completed rides"
RATING_RANGE_REASON = "{col} outside allowed range 1.0-5.0"
NEGATIVE_REASON = "{col} cannot be negative"
DUAL_CANCEL_REASON = "Both customer and driver cancellation flags set"
CUSTOMER_REASON_REASON = "Customer cancellation reason provided but flag not set"
DRIVER_REASON_REASON = "Driver cancellation reason provided but flag not set"
CANCEL_INCOMPLETE_REASON = "Ride cannot be both cancelled and incomplete"

COMPLETED_FIELDS = ["booking_value", "ride_distance"]
RATING_FIELDS = ["driver_ratings", "customer_rating"]
NON_NEGATIVE_FIELDS = ["booking_value", "ride_distance", "avg_vtat", "avg_ctat"]

Rule = Callable[[Sequence[str]], list[Column]]


def missing_required_columns(columns: Sequence[str]) -> list[str]:
    """Raw headers of the required columns a feed lacks, in reporting order."""
    present = set(columns)
    return [HEADER_OF[c] for c in REQUIRED_FIELDS if c not in present]


def require_columns(columns: Sequence[str]) -> None:
    """Fail before any row is read when a required column is missing."""
    missing = missing_required_columns(columns)
    if missing:
        raise ValueError(f"{MISSING_COLUMNS_MESSAGE}{missing}")


_NUMBER_INPUTS = sorted(set(COMPLETED_FIELDS + RATING_FIELDS + NON_NEGATIVE_FIELDS))
_FLAG_INPUTS = ["cancelled_rides_by_customer", "cancelled_rides_by_driver", "incomplete_rides"]


def with_parsed_inputs(df: DataFrame) -> DataFrame:
    """Add each parsed number, flag and the completed-status test once, as helper columns.

    Rules refer to the helpers, so every raw value is parsed a single time per
    row however many rules read it.
    """
    helpers = {f"_num_{c}": parse_number(F.col(c)) for c in _NUMBER_INPUTS if c in df.columns}
    helpers.update({f"_set_{c}": flag_is_set(F.col(c)) for c in _FLAG_INPUTS if c in df.columns})
    if "booking_status" in df.columns:
        helpers["_completed"] = F.lower(strip_text(F.col("booking_status"))) == F.lit("completed")
    return df.withColumns(helpers)


def drop_parsed_inputs(df: DataFrame) -> DataFrame:
    return df.drop(*[c for c in df.columns if c.startswith(("_num_", "_set_")) or c == "_completed"])


def _num(name: str) -> Column:
    return F.col(f"_num_{name}")


def _flag(columns: Sequence[str], name: str) -> Column:
    return F.col(f"_set_{name}") if name in columns else F.lit(False)


def not_null_rule(columns: Sequence[str]) -> list[Column]:
    return [
        F.when(F.col(c).isNull(), F.lit(NOT_NULL_REASON.format(col=HEADER_OF[c])))
        for c in REQUIRED_FIELDS if c in columns
    ]


def completed_fields_rule(columns: Sequence[str]) -> list[Column]:
    if "booking_status" not in columns:
        return []
    completed = F.col("_completed")
    # The only rule that objects to a missing value of an optional column.
    given = {c: ~F.array_contains(ABSENT_COLUMNS, c) if ABSENT_COLUMNS in columns else F.lit(True) for c in COMPLETED_FIELDS}
    return [
        F.when(completed & given[c] & _num(c).isNull(), F.lit(COMPLETED_FIELD_REASON.format(col=HEADER_OF[c])))
        for c in COMPLETED_FIELDS if c in columns
    ]


def rating_range_rule(columns: Sequence[str]) -> list[Column]:
    out = []
    for c in RATING_FIELDS:
        if c in columns:
            value = _num(c)
            out.append(F.when((value < 1) | (value > 5), F.lit(RATING_RANGE_REASON.format(col=HEADER_OF[c]))))
    return out


def non_negative_rule(columns: Sequence[str]) -> list[Column]:
    return [
        F.when(_num(c) < 0, F.lit(NEGATIVE_REASON.format(col=HEADER_OF[c])))
        for c in NON_NEGATIVE_FIELDS if c in columns
    ]


def dual_cancel_rule(columns: Sequence[str]) -> list[Column]:
    both = _flag(columns, "cancelled_rides_by_customer") & _flag(columns, "cancelled_rides_by_driver")
    return [F.when(both, F.lit(DUAL_CANCEL_REASON))]


def customer_reason_rule(columns: Sequence[str]) -> list[Column]:
    if "reason_for_cancelling_by_customer" not in columns:
        return []
    cond = ~_flag(columns, "cancelled_rides_by_customer") & F.col("reason_for_cancelling_by_customer").isNotNull()
    return [F.when(cond, F.lit(CUSTOMER_REASON_REASON))]


def driver_reason_rule(columns: Sequence[str]) -> list[Column]:
    if "driver_cancellation_reason" not in columns:
        return []
    cond = ~_flag(columns, "cancelled_rides_by_driver") & F.col("driver_cancellation_reason").isNotNull()
    return [F.when(cond, F.lit(DRIVER_REASON_REASON))]


def cancel_incomplete_rule(columns: Sequence[str]) -> list[Column]:
    cancelled = _flag(columns, "cancelled_rides_by_customer") | _flag(columns, "cancelled_rides_by_driver")
    return [F.when(cancelled & _flag(columns, "incomplete_rides"), F.lit(CANCEL_INCOMPLETE_REASON))]


# The rules in the order their reasons are reported.
RULES: dict[str, Rule] = {
    "not_null": not_null_rule,
    "completed_fields": completed_fields_rule,
    "rating_range": rating_range_rule,
    "non_negative": non_negative_rule,
    "dual_cancel": dual_cancel_rule,
    "customer_reason": customer_reason_rule,
    "driver_reason": driver_reason_rule,
    "cancel_incomplete": cancel_incomplete_rule,
}


def _joined(parts: list[Column]) -> Column:
    if not parts:
        return F.lit(None).cast("string")
    return F.nullif(F.concat_ws("; ", *parts), F.lit(""))


def rule_reason(df: DataFrame, rule: str) -> Column:
    """Reason text of one rule for each row of ``df``; NULL when the row passes."""
    return _joined(RULES[rule](df.columns))


def flag_rule(df: DataFrame, rule: str, keep: Sequence[str] = ("file_name", "line_no")) -> DataFrame:
    """The rows that break one rule, with that rule's reason."""
    parsed = with_parsed_inputs(df)
    return (
        parsed.select(*keep, rule_reason(df, rule).alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def validate(
    df: DataFrame,
    extra_rules: Sequence[tuple[Column, str]] = (),
    withdrawn: Collection[str] = (),
) -> DataFrame:
    """Add ``reject_reason`` (all broken rules, NULL when none) and ``is_valid``.

    ``extra_rules`` are ``(predicate, reason)`` pairs appended after the
    built-in rules, so a team can add checks without editing this module, and
    ``withdrawn`` names built-in rules that do not apply.
    One projection computes every rule, so the check is a single narrow stage.
    Raw feed headers are accepted and renamed to staging names first.
    """
    from ridewise.operators.cleaning import compile_in_parts, rename_columns

    df = compile_in_parts(rename_columns(df))
    require_columns(df.columns)
    parsed = with_parsed_inputs(df)
    parts: list[Column] = []
    for name, rule in RULES.items():
        if name not in withdrawn:
            parts.extend(rule(df.columns))
    parts.extend(F.when(pred, F.lit(reason)) for pred, reason in extra_rules)
    reason = _joined(parts)
    annotated = parsed.withColumn("reject_reason", reason)
    return drop_parsed_inputs(annotated).withColumn("is_valid", F.col("reject_reason").isNull())


def split_valid(annotated: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Valid rows (unchanged, without the annotation) and rejected rows."""
    valid = annotated.where(F.col("is_valid")).drop("reject_reason", "is_valid")
    rejects = annotated.where(~F.col("is_valid")).drop("is_valid")
    return valid, rejects


def valid_rows(annotated: DataFrame) -> DataFrame:
    """The valid rows of annotated ones, with all columns.

    Each row is kept or left out as a struct. A plain filter would be pushed below the
    validation and repeat all of its parsing.
    """
    return annotated.select(F.inline(F.when(F.col("is_valid"), F.array(F.struct("*")))))


def reject_reason_counts(annotated: DataFrame) -> DataFrame:
    """Number of rejected rows giving each single reason.

    Valid rows have no reason, so none is left of them. Filtering them out first would be
    pushed below the validation and repeat all of its parsing.
    """
    return (
        annotated.select(F.explode(F.split(F.col("reject_reason"), "; ")).alias("reason"))
        .groupBy("reason")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
