"""Staging: raw trip rows to typed, de-duplicated, keyed trips."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cabstar.functions import reference_sql as R
from cabstar.functions.timeparse import parse_trip_time
from cabstar.operators.keys import with_row_key
from cabstar.schema import RAW_FIELDS, STAGED_COLUMNS, TIME_COLUMNS
from cabstar.sources.files import parquet_sink

log = logging.getLogger(__name__)


def typed_columns() -> list[Column]:
    return [F.col(name).try_cast(dtype).alias(name) for name, dtype in RAW_FIELDS]


def typed_raw(raw: DataFrame) -> DataFrame:
    """The 19 raw columns in file order with their typed-raw types.

    Names match case-insensitively, so CSV headers such as ``VendorID`` work.
    Text that is not a number of the column's type becomes NULL. Times stay
    text here.
    """
    return raw.select(typed_columns())


def parse_timestamps(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Replace each time text column by its strictly parsed timestamp."""
    return df.withColumns({c: parse_trip_time(F.col(c)) for c in (cols or TIME_COLUMNS)})


def drop_duplicate_trips(df: DataFrame) -> DataFrame:
    """Keep one row of each group of rows equal in every column (NULL equals NULL).

    Spark plans this as a hash aggregation with a map-side partial step, so
    repeated rows collapse before the shuffle and a heavily repeated row costs
    no more than a single one.
    """
    return df.dropDuplicates()


def assign_trip_id(df: DataFrame, column: str = "trip_id") -> DataFrame:
    """Add a unique, non-NULL 64-bit trip key."""
    return with_row_key(df, column).select(*df.columns, column)


def stage_trips(raw: DataFrame) -> DataFrame:
    """Lazy plan of the staged trips: typed, times parsed, repeats removed, keyed."""
    parsed = parse_timestamps(typed_raw(raw))
    return assign_trip_id(drop_duplicate_trips(parsed)).select(STAGED_COLUMNS)


def _observed(observation: Observation, fallback: DataFrame) -> int:
    """The row count an observation collected during a write.

    An input without partitions runs no task and reports no metrics; its rows
    are then counted directly (a cheap count of an empty input).
    """
    try:
        return int(observation.get["n"])
    except Exception:  # no metrics were reported for an input without partitions
        return int(fallback.count())


@dataclass(frozen=True)
class ExtractResult:
    path: str
    raw_rows: int
    staged_rows: int

    @property
    def duplicates_removed(self) -> int:
        return self.raw_rows - self.staged_rows


def extract_trips(spark: SparkSession, raw: DataFrame, path: str) -> ExtractResult:
    """Stage ``raw`` trips and write them to ``path`` as Snappy Parquet.

    Earlier output at ``path`` is replaced. Row counts before and after
    de-duplication are observed during the single write, with no extra pass.
    """
    rows_in = Observation("raw_rows")
    rows_out = Observation("staged_rows")
    typed = typed_raw(raw).observe(rows_in, F.count(F.lit(1)).alias("n"))
    parsed = parse_timestamps(typed)
    staged = assign_trip_id(drop_duplicate_trips(parsed)).select(STAGED_COLUMNS)
    staged = staged.observe(rows_out, F.count(F.lit(1)).alias("n"))
    # Sorted by pickup time within each file (no extra shuffle), so scans
    # bounded in time can skip row groups.
    parquet_sink(staged.sortWithinPartitions("tpep_pickup_datetime"), path)
    result = ExtractResult(path, _observed(rows_in, typed), _observed(rows_out, spark.read.parquet(path)))
    log.info("staged %d trips from %d raw rows (%d exact repeats removed) at %s",
             result.staged_rows, result.raw_rows, result.duplicates_removed, path)
    return result


# The staged trips without their free trip_id, as DuckDB computes them.
STAGED_TRIPS_SQL = R.WIDE_TRIPS_CTE + "SELECT * FROM staged\n"
