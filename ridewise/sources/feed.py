"""Feed scans: CSV files, JSON-lines files and tables of feed rows.

All scans produce the same shape: the 21 feed columns as raw text, named as
in staging, plus position columns that give delivery order. Null tokens are
turned into NULL for CSV input only; JSON has a real null.

Files may differ in their columns. A first pass over the lines describes every
file in a small table: its columns, its rank and how many lines each split holds.
The rows then join that table, so each knows its exact line number and which feed
columns its file lacks, however many layouts there are. A file is read one line per record.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ridewise.functions import null_if_token, strip_text
from ridewise.schemas import (
    ABSENT_COLUMNS,
    FEED_COLUMNS,
    FEED_FIELDS,
    HEADER_OF,
    MISSING_COLUMNS_MESSAGE,
    RAW_FEED_SCHEMA,
    REQUIRED_FIELDS,
)
from ridewise.sources.tables import written

SUPPORTED_EXTENSIONS = {".csv": "csv", ".json": "jsonl", ".jsonl": "jsonl"}

# Tokens of a JSON line: a string with the colon that may follow it, and then a number that is a member's value.
_JSON_STRING = r'"(?:[^"\\]++|\\.)*+"(?:\s*:\s*)?+'
_JSON_NUMBER = r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][-+]?[0-9]+)?(?=\s*[,}])"
# Control characters that no valid line holds; they mark where quotes go.
_OPEN, _CLOSE = "\x01", "\x02"


def null_tokens_to_null(df: DataFrame, columns: Sequence[str] = FEED_FIELDS) -> DataFrame:
    """Replace CSV null tokens by NULL in the given columns that exist."""
    return df.withColumns({c: null_if_token(F.col(c)) for c in columns if c in df.columns})


def read_feed_table(spark: SparkSession, path: str) -> DataFrame:
    """A stored table of feed rows (position columns plus raw text) as raw rows."""
    return null_tokens_to_null(spark.read.schema(RAW_FEED_SCHEMA).parquet(path))


@dataclass(frozen=True)
class Feed:
    """Delivered files and their rows.

    ``files`` has a row per file: file_name, batch_seq (its rank in path order) and the feed
    columns it lacks. ``rows`` has the raw rows with file_name, line_no and batch_seq, and
    the columns their file lacks.
    """

    files: DataFrame
    rows: DataFrame

    def require_columns(self) -> Feed:
        """Fail when a file lacks a required column; no row has been read into a table by then."""
        bad = self.files.where(missing_required().isNotNull()).orderBy("file_name").select("file_name", missing_required()).first()
        if bad:
            raise ValueError(f"{MISSING_COLUMNS_MESSAGE}{bad[1]} in {bad[0]}")
        return self


def missing_required() -> Column:
    """Raw headers of the required columns that a file lacks, in reporting order; NULL when it has all."""
    lacking = [F.when(F.array_contains(ABSENT_COLUMNS, c), F.lit(HEADER_OF[c])) for c in REQUIRED_FIELDS]
    return F.nullif(F.concat_ws(", ", *lacking), F.lit("")).alias("missing_columns")


def _with(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that is worked out once per row, however many later expressions read it."""
    return df.withColumn(name, F.explode(F.array(value)))


def _lines(spark: SparkSession, paths: Sequence[str], skip_blank: bool) -> DataFrame:
    """The files' lines with their split and an id that increases line by line within it."""
    lines = spark.read.text(list(paths))
    if skip_blank:
        lines = lines.where(F.length(strip_text(F.col("value"))) > 0)
    return lines.select(
        F.col("_metadata.file_path").alias("file_name"), F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_row"), "value")


def _describe(lines: DataFrame, *about: Column) -> DataFrame:
    """One stored row per split: its first line id, the file's lines before it, and the aggregates ``about`` it."""
    splits = written(lines.groupBy("file_name", "_block").agg(
        F.count(F.lit(1)).alias("_rows"), F.min("_row").alias("_first"), *about), "splits")
    earlier = Window.partitionBy("file_name").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    return splits.withColumn("_before", F.coalesce(F.sum("_rows").over(earlier), F.lit(0))).drop("_rows")


def _manifest(splits: DataFrame, files: DataFrame) -> DataFrame:
    """The stored manifest: where each split starts, and its file's rank in path order and columns.

    It is stored so that Spark knows its size and sends it to the rows where it is small.
    The window sees one row per file.
    """
    ranked = files.withColumn("batch_seq", (F.row_number().over(Window.orderBy("file_name")) - 1).cast("long"))
    return written(splits.select("file_name", "_block", "_first", "_before").join(ranked, "file_name"), "manifest")


def _files(manifest: DataFrame) -> DataFrame:
    return manifest.where("_before = 0").select("file_name", "batch_seq", ABSENT_COLUMNS)


def _numbered(lines: DataFrame, manifest: DataFrame) -> DataFrame:
    """The lines with their 1-based number within the file and what is known about their file."""
    number = (F.col("_before") + F.col("_row") - F.col("_first") + 1).cast("long")
    return lines.join(manifest, ["file_name", "_block"]).withColumn("line_no", number)


def open_csv(spark: SparkSession, paths: Sequence[str]) -> Feed:
    """Open headered CSV feed files.

    Headers are matched to feed columns without regard to case, in any order; other
    columns are ignored. Quotes are unescaped by doubling, blank lines are skipped, short
    lines are NULL-padded, and null tokens and columns that the file lacks read as NULL.
    ``line_no`` is the number of the data row within its file.
    """
    lines = _lines(spark, paths, skip_blank=True)
    splits = _describe(lines, F.min_by("value", "_row").alias("_head"))
    heads = splits.groupBy("file_name").agg(F.min_by("_head", "_block").alias("_head"))
    width = heads.agg(F.max(F.size(F.split("_head", ",")))).first()[0] or 1
    schema = ", ".join(f"c{i} string" for i in range(width))

    def with_values(df: DataFrame, line: str) -> DataFrame:
        parsed = _with(df, "_parsed", F.from_csv(line, F.lit(schema), {"escape": '"', "mode": "PERMISSIVE"}))
        return _with(parsed, "_values", F.array(*(F.col(f"_parsed.c{i}") for i in range(width))))

    names = F.transform("_values", lambda h: F.lower(strip_text(F.replace(h, F.lit("\ufeff"), F.lit("")))))
    places = F.array(*(F.coalesce(F.array_position("_names", header.lower()), F.lit(0)) for header, _ in FEED_COLUMNS))
    lacking = F.filter(F.array(*map(F.lit, FEED_FIELDS)), lambda _, i: F.get("_places", i) == 0)
    described = _with(_with(with_values(heads, "_head"), "_names", names), "_places", places)
    manifest = _manifest(splits, described.select("file_name", "_places", lacking.alias(ABSENT_COLUMNS)))
    rows = with_values(_numbered(lines, manifest), "value")
    fields = [F.get("_values", F.get("_places", F.lit(i)).cast("int") - 1).alias(c) for i, c in enumerate(FEED_FIELDS)]
    # The header is the first line, so data rows count from 1 behind it.
    rows = rows.where("line_no > 1").select("file_name", (F.col("line_no") - 1).alias("line_no"), "batch_seq", *fields, ABSENT_COLUMNS)
    return Feed(_files(manifest), null_tokens_to_null(rows))


def scan_csv(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Raw rows of headered CSV feed files; a file without one of the required columns fails the scan."""
    return open_csv(spark, paths).require_columns().rows


def json_members(line: str | Column) -> Column:
    """Members of a JSON object as text; NULL for a line that is anything else.

    Strings are decoded, and numbers keep the text they were written with. The whole
    line must be one object by the JSON standard.
    """
    line = F.col(line) if isinstance(line, str) else line
    marked = F.regexp_replace(line, f"({_JSON_STRING})({_JSON_NUMBER})?", f"$1{_OPEN}$2{_CLOSE}")
    quoted = F.translate(F.replace(marked, F.lit(_OPEN + _CLOSE), F.lit("")), _OPEN + _CLOSE, '""')
    # An empty object after the line shows that the line ended where its object did.
    both = F.from_json(F.concat(F.lit("["), quoted, F.lit(",{}]")), "array<map<string,string>>",
                       {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    return F.when((F.size(both) == 2) & ~line.rlike(f"[{_OPEN}{_CLOSE}]"), F.get(both, F.lit(0)))


def json_field(members: str | Column, header: str) -> Column:
    """Value of a raw header among a record's members, matching the key without regard to case."""
    hits = F.filter(F.map_entries(members), lambda e: F.lower(e["key"]) == F.lit(header.lower()))
    return F.get(hits, F.lit(0))["value"]


def parse_json_records(df: DataFrame, record_col: str = "record") -> DataFrame:
    """Parse one JSON object per row into raw feed columns, plus ``_parsed`` and the line as ``_record``.

    Unknown keys are ignored and a missing key or JSON null gives NULL. ``_parsed`` is false
    for a line that is not a JSON object.
    """
    parsed = _with(df, "_members", json_members(record_col))
    return parsed.select(
        *[c for c in df.columns if c != record_col],
        *[json_field("_members", header).alias(name) for header, name in FEED_COLUMNS],
        F.col("_members").isNotNull().alias("_parsed"),
        F.col(record_col).alias("_record"),
    )


def open_jsonl(spark: SparkSession, paths: Sequence[str]) -> Feed:
    """Open JSON-lines feed files; rows also have ``_parsed`` and ``_record``.

    Lines are read as text, so one bad line never hides the others. A file's columns are all
    keys of its objects. ``line_no`` is the line's number within its file; blank lines are skipped.
    """
    lines = _lines(spark, paths, skip_blank=False)
    keys = _with(lines, "_keys", F.transform(F.map_keys(json_members("value")), lambda k: F.lower(k)))
    splits = _describe(keys, *(
        F.coalesce(F.bool_or(F.array_contains("_keys", header.lower())), F.lit(False)).alias(name) for header, name in FEED_COLUMNS))
    found = splits.groupBy("file_name").agg(*(F.bool_or(c).alias(c) for c in FEED_FIELDS))
    lacking = F.array_compact(F.array(*(F.when(~F.col(c), F.lit(c)) for c in FEED_FIELDS)))
    manifest = _manifest(splits, found.select("file_name", lacking.alias(ABSENT_COLUMNS)))
    rows = _numbered(lines, manifest).where(F.length(strip_text(F.col("value"))) > 0)
    return Feed(_files(manifest), parse_json_records(
        rows.select("file_name", "line_no", "batch_seq", ABSENT_COLUMNS, F.col("value").alias("record"))))


def scan_jsonl(spark: SparkSession, paths: Sequence[str], check_required: bool = True) -> DataFrame:
    """Raw rows of JSON-lines feed files; a file none of whose objects has a required key fails the scan."""
    feed = open_jsonl(spark, paths)
    return (feed.require_columns() if check_required else feed).rows


def scan_by_extension(spark: SparkSession, *paths: str) -> DataFrame:
    """Open feed files of one kind as CSV or JSON lines by their lower-cased extension."""
    kinds = set()
    for path in paths:
        if not _path_exists(spark, path):
            raise FileNotFoundError(f"File not found: {path}")
        ext = os.path.splitext(path)[1].lower()
        if ext not in SUPPORTED_EXTENSIONS:
            raise ValueError(f"File extension {ext} not supported")
        kinds.add(SUPPORTED_EXTENSIONS[ext])
    if len(kinds) != 1:
        raise ValueError("Feed files must be of one kind")
    return scan_csv(spark, paths) if kinds == {"csv"} else scan_jsonl(spark, paths)


def _path_exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.format("binaryFile").load(path).select("path").limit(0).collect()
        return True
    except Exception as exc:  # AnalysisException for PATH_NOT_FOUND
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return False
        raise
