"""The ETL run: extract, transform and register, in that order.

Each stage writes with overwrite, so a run that stopped part-way is simply run
again: nothing is appended twice and every output is replaced. A failed stage
raises and later stages do not start.
"""

from __future__ import annotations

import hashlib
import json
import threading
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from cabstar.operators.extract import ExtractResult, extract_trips
from cabstar.operators.star import StarLayout, TripStar, transform_trips
from cabstar.plans.reports import TABLE_ROW_COUNTS_SQL
from cabstar.schema import DIMENSION_COLUMNS, FACT_COLUMNS, RAW_SCHEMA, STAR_TABLES
from cabstar.session import file_signature, read_marker, shared_dir, write_marker
from cabstar.sources.catalog import create_database, register_all, register_table, registration_report
from cabstar.sources.csv_lines import DATA_LINES_SQL, ingest_csv_lines, well_formed_sql, write_ingest


class StageFailed(RuntimeError):
    """An ETL stage failed; later stages were not started."""

    def __init__(self, stage: str, cause: BaseException):
        super().__init__(f"ETL stage '{stage}' failed: {cause}")
        self.stage = stage
        self.cause = cause


@dataclass
class EtlResult:
    star: TripStar
    extract: ExtractResult
    registration: DataFrame

    def row_counts(self) -> DataFrame:
        """table_name and row_count of the eight star tables."""
        return self.registration.select("table_name", "row_count")


def _run_stage(name: str, fn, *args):
    try:
        return fn(*args)
    except StageFailed:
        raise
    except Exception as exc:
        raise StageFailed(name, exc) from exc


def joined_trips_table(database: str) -> str:
    """Catalog name of the joined trips that belong to the star in ``database``.

    They lie in a database beside it, which leaves the star's own holding its eight tables.
    """
    return f"{database}_joined.trips_keyed"


def register_star(spark: SparkSession, layout: StarLayout, database: str) -> dict[str, str | None]:
    """Register the eight written star tables in ``database``; errors by table.

    The joined trips are registered beside them, for views that outlast this star build.
    """
    joined, table = joined_trips_table(database).split(".")
    create_database(spark, joined, f"{layout.root}/catalog/{joined}.db")
    register_table(spark, joined, table, layout.keyed)
    paths = {name: layout.table(name) for name in STAR_TABLES}
    return register_all(spark, database, paths, location=f"{layout.root}/catalog/{database}.db")


def load_star(spark: SparkSession, layout: StarLayout, database: str) -> DataFrame:
    """Register the eight written star tables; row and column counts per table."""
    return registration_report(spark, database, register_star(spark, layout, database))


def etl_pipeline(spark: SparkSession, raw: DataFrame, root: str, database: str) -> EtlResult:
    """Extract → transform → register the raw trips under ``root``."""
    layout = StarLayout(root.rstrip("/"))
    extracted = _run_stage("extract", extract_trips, spark, raw, layout.staged)
    _run_stage("transform", transform_trips, spark, layout.staged, layout)
    errors = _run_stage("load", register_star, spark, layout, database)
    failed = {name: error for name, error in errors.items() if error is not None}
    if failed:
        raise StageFailed("load", RuntimeError(
            "; ".join(f"{name}: {error}" for name, error in failed.items())))
    registration = registration_report(spark, database, errors)
    return EtlResult(TripStar(spark, layout, database), extracted, registration)


def csv_to_star(spark: SparkSession, lines: DataFrame, root: str, database: str) -> DataFrame:
    """Take raw CSV lines to the registered star schema in one run, under ``root``.

    Malformed lines go to ``root/quarantine`` with file, line number and reason and do not stop the
    run; a failed stage does. Returns item and row_count: data_lines (neither blank nor header),
    quarantined and typed, which add up to them; repeated and staged, which add up to typed; and
    each star table.
    """
    rows_path, quarantine_path = f"{root}/typed_rows", f"{root}/quarantine"
    _run_stage("ingest", lambda: write_ingest(ingest_csv_lines(lines), rows_path, quarantine_path))
    typed = spark.read.schema(RAW_SCHEMA).parquet(rows_path)
    result = etl_pipeline(spark, typed, root, database)
    quarantined = spark.read.parquet(quarantine_path).count()
    extract = result.extract
    counts = [("data_lines", quarantined + extract.raw_rows), ("quarantined", quarantined), ("typed", extract.raw_rows),
              ("repeated", extract.duplicates_removed), ("staged", extract.staged_rows)]
    # Eight more rows; counted now, so that a later run over the same folder leaves them as they are.
    counts += [tuple(row) for row in result.row_counts().collect()]
    return spark.createDataFrame(counts, "item string, row_count bigint")


_CURRENT_MARKER = "_CURRENT_BUILD"
# Raised whenever the stored layout of a build changes, so that builds made by
# other versions of this library are not reused.
STAR_LAYOUT_VERSION = 1
_prepare_lock = threading.Lock()
_prepared: dict[tuple[str, str], tuple[str, TripStar]] = {}


def forget_prepared_stars() -> None:
    """Forget which stars this process has prepared; the builds stay stored
    and are found again through their markers."""
    with _prepare_lock:
        _prepared.clear()


def prepare_star(spark: SparkSession, raw_path: str, database: str | None = None) -> TripStar:
    """The star for the raw trips at ``raw_path``, built once and reused.

    Builds live in the shared working folder under a name derived from the
    input's path. Each build writes into a new folder of its own; only when it
    has finished is a small marker written that names it together with the
    input's signature (file names, sizes and modification times). Readers
    follow the marker, so they never see a half-written star, a build that
    stops part-way is simply not used, and a changed input, which every call looks
    for, gets a new build
    while older builds stay readable. The tables are registered in this
    session's catalog the first time a session asks.
    """
    digest = hashlib.sha1(raw_path.encode("utf-8")).hexdigest()[:16]
    root = f"{shared_dir(spark)}/trip-star-{digest}"
    database = database or f"trips_{digest[:8]}"
    cache_key = (spark.sparkContext.applicationId, root)
    # Jobs may be started from several threads of one application; only one
    # of them builds or registers a given star.
    with _prepare_lock:
        signature = file_signature(spark, raw_path)
        known, star = _prepared.get(cache_key, (None, None))
        if known != signature:
            star = _build_or_reuse(spark, raw_path, signature, root, database)
            _prepared[cache_key] = signature, star
        return star


def _build_or_reuse(spark: SparkSession, raw_path: str, signature: str, root: str, database: str) -> TripStar:
    marker = f"{root}/{_CURRENT_MARKER}"
    current = read_marker(spark, marker)
    if current:
        recorded = json.loads(current)
        if recorded.get("signature") == signature and \
                recorded.get("layout_version") == STAR_LAYOUT_VERSION:
            layout = StarLayout(f"{root}/{recorded['build']}")
            errors = register_star(spark, layout, database)
            if not any(errors.values()):
                return TripStar(spark, layout, database)
    build = f"build-{uuid.uuid4().hex[:12]}"
    layout = StarLayout(f"{root}/{build}")
    etl_pipeline(spark, spark.read.parquet(raw_path), layout.root, database)
    write_marker(spark, marker, json.dumps({"signature": signature, "build": build,
                                            "layout_version": STAR_LAYOUT_VERSION}))
    return TripStar(spark, layout, database)


# Expected registration report: the star tables' row counts, their column
# counts and no error.
CATALOG_LOAD_SQL = f"""
WITH counts AS ({TABLE_ROW_COUNTS_SQL})
SELECT table_name, row_count,
       CAST(CASE table_name {' '.join(f"WHEN '{n}' THEN {len(c)}" for n, c in DIMENSION_COLUMNS.items())}
            WHEN 'fact_table' THEN {len(FACT_COLUMNS)} END AS INT) AS column_count,
       CAST(NULL AS VARCHAR) AS error
FROM counts
"""


def _csv_star_counts_sql() -> str:
    """The counts of a run from CSV lines, over tables of the lines named ``trip_csv_lines``."""
    typed = well_formed_sql()
    star = TABLE_ROW_COUNTS_SQL.replace("FROM taxi_trips", f"FROM (SELECT * EXCLUDE (file_name, line_no) FROM ({typed}))")
    return f"""
WITH data AS ({DATA_LINES_SQL}), typed AS ({typed}), star AS ({star}),
n AS (SELECT (SELECT count(*) FROM data) AS lines, (SELECT count(*) FROM typed) AS typed,
             (SELECT row_count FROM star WHERE table_name = 'fact_table') AS staged)
SELECT 'data_lines' AS item, lines AS row_count FROM n UNION ALL SELECT 'quarantined', lines - typed FROM n
UNION ALL SELECT 'typed', typed FROM n UNION ALL SELECT 'repeated', typed - staged FROM n
UNION ALL SELECT 'staged', staged FROM n UNION ALL SELECT table_name, row_count FROM star
"""


CSV_TO_STAR_SQL = _csv_star_counts_sql()
