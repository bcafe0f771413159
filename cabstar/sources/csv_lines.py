"""Typed ingest of raw trip CSV lines, with a quarantine for malformed lines.

The input holds one row per physical line of a CSV file: ``file_name``,
``line_no`` and the line's text. Working line by line (rather than through a
CSV reader) keeps each line's file and number, so every rejected line can be
reported where it came from, and it makes the rules explicit:

* a trailing carriage return and a leading byte-order mark are ignored;
* blank lines and lines equal to the header are skipped;
* a data line must split on commas into exactly 19 fields; a field wrapped in
  double quotes stands for the text inside; an empty field is NULL;
* integers are an optional minus and digits (and must fit an int), doubles are
  plain decimal notation; times and the flag stay text.

Every other line goes to the quarantine with a reason. All rules are column
expressions, so lines are checked in parallel wherever they are stored.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cabstar.schema import CSV_HEADER, RAW_FIELDS
from cabstar.sources.files import parquet_sink

INT_PATTERN = r"^-?[0-9]+$"
DOUBLE_PATTERN = r"^-?([0-9]+\.?[0-9]*|\.[0-9]+)$"
FIELD_COUNT = len(RAW_FIELDS)


def clean_line(line: Column) -> Column:
    """The line without a leading byte-order mark or a trailing carriage return."""
    return F.regexp_replace(F.regexp_replace(line, "^\ufeff", ""), "\r$", "")


def _unquote(field: Column) -> Column:
    """The text inside a field wrapped in double quotes; other fields unchanged."""
    quoted = (F.length(field) >= 2) & field.startswith('"') & field.endswith('"')
    return F.when(quoted, F.substring(field, F.lit(2), F.length(field) - 2)).otherwise(field)


def _typed(text: Column, dtype: T.DataType) -> Column:
    """A field's value under its column type; NULL when empty or malformed."""
    if isinstance(dtype, T.IntegerType):
        value = F.when(text.rlike(INT_PATTERN), text.try_cast("int"))
    elif isinstance(dtype, T.DoubleType):
        value = F.when(text.rlike(DOUBLE_PATTERN), text.try_cast("double"))
    else:
        value = text
    return F.when(text != "", value)


@dataclass
class IngestResult:
    rows: DataFrame
    quarantine: DataFrame
    checked: DataFrame


def ingest_csv_lines(lines: DataFrame) -> IngestResult:
    """Split CSV lines into typed trip rows and quarantined lines.

    The work is laid out in narrow steps (clean and split, type each field,
    check the line) so that every field is unquoted and typed once and the
    generated code stays small.
    """
    text = clean_line(F.col("line"))
    kept = lines.select("file_name", "line_no", "line", text.alias("text")) \
        .where((F.trim(F.col("text")) != "") & (F.col("text") != CSV_HEADER))
    split = kept.select(
        "file_name", "line_no", "line",
        F.transform(F.split(F.col("text"), ",", -1), _unquote).alias("fields"))
    names = [name for name, _ in RAW_FIELDS]
    typed = split.select(
        "file_name", "line_no", "line", F.size("fields").alias("n_fields"),
        *[F.get("fields", i).alias(f"raw_{i}") for i in range(FIELD_COUNT)],
        *[_typed(F.get("fields", i), dtype).alias(name)
          for i, (name, dtype) in enumerate(RAW_FIELDS)])
    reason = F.when(F.col("n_fields") != FIELD_COUNT,
                    F.concat(F.lit(f"expected {FIELD_COUNT} fields, found "),
                             F.col("n_fields").cast("string")))
    for i, (name, dtype) in enumerate(RAW_FIELDS):
        bad = (F.col(f"raw_{i}") != "") & F.col(name).isNull()
        reason = reason.when(bad, F.concat(
            F.lit(f"not a valid {dtype.simpleString()} in {name}: "),
            F.substring(F.col(f"raw_{i}"), 1, 60)))
    checked = typed.select("file_name", "line_no", "line", *names, reason.alias("reason"))
    rows = checked.where(F.col("reason").isNull()).select("file_name", "line_no", *names)
    quarantine = checked.where(F.col("reason").isNotNull()).select(
        "file_name", "line_no", "line", "reason")
    return IngestResult(rows, quarantine, checked)


def read_csv_lines(spark: SparkSession, path: str) -> DataFrame:
    """file_name, line_no (1-based) and line for every line of the text files
    under ``path``.

    Each file is read whole by one task and split into numbered lines, so line
    numbers are exact. This suits files of bounded size, such as the monthly
    trip extracts; many files are read in parallel.
    """
    files = spark.read.text(path, wholetext=True, recursiveFileLookup=True)
    pieces = files.select(F.col("_metadata.file_name").alias("file_name"),
                          F.split(F.col("value"), "\n", -1).alias("pieces"))
    numbered = pieces.select("file_name", F.size("pieces").alias("n"),
                             F.posexplode("pieces").alias("pos", "line"))
    # A file ending in a newline yields one empty piece after it; it is not a line.
    trailing = (F.col("line") == "") & (F.col("pos") == F.col("n") - 1)
    return numbered.where(~trailing).select(
        "file_name", (F.col("pos") + 1).cast("bigint").alias("line_no"), "line")


def write_ingest(result: IngestResult, rows_path: str, quarantine_path: str) -> None:
    """Write the typed rows and the quarantine as Parquet tables (overwriting).

    The checked lines are kept (memory, spilling to disk) while both tables
    are written, so every line is split and typed once; a lost block is
    recomputed from the lines.
    """
    result.checked.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        parquet_sink(result.rows, rows_path)
        parquet_sink(result.quarantine, quarantine_path)
    finally:
        result.checked.unpersist()


def _duck_field(i: int, dtype: T.DataType) -> tuple[str, str]:
    raw = f"f[{i + 1}]"
    text = (f"(CASE WHEN length({raw}) >= 2 AND starts_with({raw}, '\"') AND ends_with({raw}, '\"') "
            f"THEN {raw}[2:length({raw}) - 1] ELSE {raw} END)")
    if isinstance(dtype, T.IntegerType):
        value = f"CASE WHEN regexp_full_match({text}, '-?[0-9]+') THEN TRY_CAST({text} AS INTEGER) END"
    elif isinstance(dtype, T.DoubleType):
        value = (f"CASE WHEN regexp_full_match({text}, '-?([0-9]+\\.?[0-9]*|\\.[0-9]+)') "
                 f"THEN TRY_CAST({text} AS DOUBLE) END")
    else:
        value = text
    return f"CASE WHEN {text} <> '' THEN {value} END", f"({text} = '' OR ({value}) IS NOT NULL)"


# Lines that are neither blank nor a header, without byte-order mark and carriage return.
DATA_LINES_SQL = f"""
SELECT file_name, line_no, text FROM (
  SELECT file_name, line_no,
         regexp_replace(regexp_replace(line, '^' || chr(65279), ''), chr(13) || '$', '') AS text
  FROM trip_csv_lines)
WHERE trim(text) <> '' AND text <> '{CSV_HEADER}'
"""


def well_formed_sql() -> str:
    fields = [_duck_field(i, dtype) for i, (_, dtype) in enumerate(RAW_FIELDS)]
    cols = ",\n       ".join(f"{v} AS {name}" for (name, _), (v, _) in zip(RAW_FIELDS, fields))
    ok = " AND ".join(o for _, o in fields)
    return f"""
WITH s AS (SELECT file_name, line_no, string_split(text, ',') AS f FROM ({DATA_LINES_SQL}))
SELECT file_name, line_no,
       {cols}
FROM s WHERE len(f) = {FIELD_COUNT} AND {ok}
"""


# The well-formed lines, typed, as DuckDB computes them from the same rules.
WELL_FORMED_LINES_SQL = well_formed_sql()
