"""Runnable jobs: each takes a session and the folder holding the input tables.

The input folder holds the raw tables as Parquet (``taxi_trips.parquet``,
``late_trips.parquet``, ``trip_csv_lines.parquet``, ``saved_filters.parquet``).
Jobs that report on the star first make sure the star for that input exists:
it is built once under the shared working folder (``spark.checkpoint.dir``)
and reused by every later job over the same, unchanged input.
"""

from __future__ import annotations

import datetime as dt
import hashlib
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from cabstar.operators import partitioned
from cabstar.operators import star as star_ops
from cabstar.operators.star import TripStar
from cabstar.operators.star_update import UpdatedStar
from cabstar.pipeline import csv_to_star, etl_pipeline, joined_trips_table, load_star, prepare_star
from cabstar.plans import alerts, analytics, corrections, dashboards, demand, fares, fleet, metrics, quality, reports, views
from cabstar.plans.quality_trend import quality_by_month
from cabstar.publishing import AuditedPublication
from cabstar.schema import STAR_TABLES
from cabstar.session import file_signature, path_exists, shared_dir, write_marker
from cabstar.sources import catalog, csv_lines, files
from cabstar.sources.files import read_table, table_path
from cabstar.streaming import daily as streaming_daily
from cabstar.streaming import incremental


def trip_star(spark: SparkSession, data_dir: str) -> TripStar:
    """The star built from ``data_dir``'s raw trips (built on first use)."""
    return prepare_star(spark, table_path(data_dir, "taxi_trips"))


def wide_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per trip with natural keys and labels, from the star."""
    return trip_star(spark, data_dir).wide()


def trip_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """The number of trips in the fact table."""
    return reports.trip_count(trip_star(spark, data_dir).fact())


def table_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row count of each of the eight registered star tables."""
    star = trip_star(spark, data_dir)
    return reports.table_row_counts(spark, star.database)


def revenue_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and revenue per pickup year and month."""
    return reports.revenue_by_month(wide_trips(spark, data_dir))


def revenue_by_payment_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, revenue and mean trip value per payment label."""
    return reports.revenue_by_payment_type(wide_trips(spark, data_dir))


def revenue_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and revenue per pickup hour of day."""
    return reports.revenue_by_hour(wide_trips(spark, data_dir))


def passenger_trip_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, mean distance, value and tip per passenger count."""
    return reports.passenger_trip_stats(wide_trips(spark, data_dir))


def preview_fact_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten fact rows with the smallest trip_id."""
    return reports.preview_table(trip_star(spark, data_dir).fact(), "trip_id", 10)


def revenue_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip count and unrounded total, mean, min and max trip value."""
    return reports.revenue_summary(trip_star(spark, data_dir).wide())


# Advanced analytics ---------------------------------------------------------

def revenue_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, sum, mean, deviation, extremes, median and quartiles of trip value."""
    return analytics.revenue_statistics(wide_trips(spark, data_dir))


def revenue_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact percentiles P10 to P99 of trip value."""
    return analytics.revenue_percentiles(wide_trips(spark, data_dir))


def approx_revenue_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percentiles P10 to P99 of trip value from a fixed-memory sketch."""
    return analytics.approx_revenue_percentiles(wide_trips(spark, data_dir))


def daily_moving_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily revenue with trailing 7-row and 30-row means."""
    return analytics.daily_moving_average(wide_trips(spark, data_dir))


def weekly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly revenue with week-over-week growth."""
    return analytics.weekly_growth(wide_trips(spark, data_dir))


def payment_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips and revenue per payment label and pickup month."""
    return analytics.payment_cohorts(wide_trips(spark, data_dir))


def revenue_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlations of distance, passengers, value and tip."""
    return analytics.correlations(wide_trips(spark, data_dir))


def revenue_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips beyond three standard deviations of value, highest first."""
    return analytics.revenue_outliers(wide_trips(spark, data_dir))


def revenue_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, revenue and share per value segment."""
    return analytics.revenue_segments(wide_trips(spark, data_dir))


def payment_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payment labels compared by value, tips and share of trips."""
    return analytics.payment_comparison(wide_trips(spark, data_dir))


def kpi_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five headline figures as text."""
    return analytics.kpi_summary(wide_trips(spark, data_dir))


def peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, revenue and share per pickup hour, busiest first."""
    return analytics.peak_hours(wide_trips(spark, data_dir))


def weekday_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, revenue and mean value per weekday."""
    return analytics.weekday_patterns(wide_trips(spark, data_dir))


def top_rate_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rate-code labels ranked by revenue, ties kept."""
    return analytics.top_rate_codes(wide_trips(spark, data_dir))


# Business metrics -----------------------------------------------------------

def daily_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily KPI view (vw_daily_kpis)."""
    return metrics.publish_daily_kpis(wide_trips(spark, data_dir))


def hourly_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly KPI view (vw_hourly_kpis)."""
    return metrics.publish_hourly_kpis(wide_trips(spark, data_dir))


def kpi_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seven headline KPIs with unit and direction."""
    return metrics.kpi_dashboard(wide_trips(spark, data_dir))


def revenue_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """The latest thirty days of revenue with daily and weekly growth."""
    return metrics.revenue_growth(wide_trips(spark, data_dir))


def payment_revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue share per payment label."""
    return metrics.payment_revenue_share(wide_trips(spark, data_dir))


def trip_volume_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Busiest pickup hour and mean trips per hour."""
    return metrics.trip_volume_metrics(wide_trips(spark, data_dir))


def distance_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean, total and longest trip distance."""
    return metrics.distance_metrics(wide_trips(spark, data_dir))


def passenger_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, revenue and share of trips per passenger count."""
    return metrics.passenger_analysis(wide_trips(spark, data_dir))


def monthly_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, revenue, tips and distance per pickup month."""
    return metrics.monthly_performance(wide_trips(spark, data_dir))


def weekly_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly trips and revenue against the previous week."""
    return metrics.weekly_performance(wide_trips(spark, data_dir))


def revenue_per_mile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per mile as a ratio of sums and as a mean of ratios."""
    return metrics.revenue_per_mile(wide_trips(spark, data_dir))


def tip_efficiency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tips and share of trips tipped per payment label."""
    return metrics.tip_efficiency(wide_trips(spark, data_dir))


# Dashboard datasets ---------------------------------------------------------

def analytics_wide_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """One denormalised row per trip, also as the view tbl_analytics."""
    return trip_star(spark, data_dir).register_wide_view()


def headline_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dashboard cards: total revenue, trips and mean value."""
    return dashboards.headline_kpis(wide_trips(spark, data_dir))


def hourly_trip_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per clock hour on a time axis."""
    return dashboards.hourly_trip_series(wide_trips(spark, data_dir))


def distance_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips in ten equal-width distance bins."""
    return dashboards.distance_histogram(wide_trips(spark, data_dir))


def revenue_by_rate_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per rate-code label."""
    return dashboards.revenue_by_rate_code(wide_trips(spark, data_dir))


def pickup_revenue_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue per pickup point."""
    return dashboards.pickup_revenue_points(wide_trips(spark, data_dir))


def dropoff_trip_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per drop-off point."""
    return dashboards.dropoff_trip_points(wide_trips(spark, data_dir))


def filter_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """The dashboard filter with no condition set: every trip."""
    return dashboards.filter_trips(wide_trips(spark, data_dir))


def trip_calculated_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tip percentage and duration in seconds per trip."""
    return dashboards.trip_calculated_fields(wide_trips(spark, data_dir))


def dispute_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of trips with payment labelled Dispute."""
    return dashboards.dispute_rate(wide_trips(spark, data_dir))


def saved_filter_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """KPI cards for every saved dashboard filter."""
    filters = read_table(spark, data_dir, "saved_filters")
    return dashboards.saved_filter_kpis(wide_trips(spark, data_dir), filters)


def area_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips, revenue and typical duration and distance between areas."""
    return demand.area_flows(wide_trips(spark, data_dir))


def hourly_demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast pickups for every hour of the four weeks from 4 December 2016, beside what happened."""
    return demand.hourly_demand(trip_star(spark, data_dir).staged(), dt.date(2016, 12, 4))


def kpi_anomaly_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every day's KPIs against the thirty days before; the unusual days are also written as a table."""
    star = trip_star(spark, data_dir)
    anomalies = alerts.kpi_anomalies(metrics.daily_kpis(star.wide()))
    path = f"{star.layout.root}/kpi_alerts"
    _write_once(spark, path, lambda: files.parquet_sink(alerts.alerts(anomalies), path))
    return anomalies


def fare_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every trip's fare beside what trips like it paid, far-off fares marked."""
    star = trip_star(spark, data_dir)
    path = f"{star.layout.root}/fare_estimates"
    _write_once(spark, path, lambda: files.parquet_sink(fares.fare_estimates(star.staged()), path))
    return fares.review_fares(star.staged(), spark.read.parquet(path))


def vendor_daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per vendor and pickup date, with the days since the vendor last sent any."""
    return metrics.vendor_activity(wide_trips(spark, data_dir))


def fleet_in_use(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per clock hour, the most vehicles carrying passengers at once."""
    return fleet.vehicles_in_use(trip_star(spark, data_dir).staged())


def taxi_stand_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """A hundred waiting places close to where passengers are picked up."""
    return fleet.taxi_stands(trip_star(spark, data_dir).staged())


# ETL stages, catalog and files -----------------------------------------------

def _job_dir(spark: SparkSession, data_dir: str, job: str) -> str:
    """A working folder for ``job`` over ``data_dir`` in the shared folder."""
    digest = hashlib.sha1(data_dir.rstrip("/").encode("utf-8")).hexdigest()[:12]
    return f"{shared_dir(spark)}/{job}-{digest}"


def _inputs_dir(spark: SparkSession, data_dir: str, job: str, tables: Sequence[str]) -> str:
    """A working folder for ``job`` that is another one once an input table has changed."""
    state = "\n".join(file_signature(spark, table_path(data_dir, name)) for name in tables)
    return f"{_job_dir(spark, data_dir, job)}/{hashlib.sha1(state.encode('utf-8')).hexdigest()[:12]}"


def _write_once(spark: SparkSession, folder: str, write: Callable[[], None]) -> None:
    """Run ``write``, which fills ``folder``, unless an earlier call finished it.

    What a job returned earlier stays readable, since its files are never written again. A write
    that stopped part-way left no marker and is repeated.
    """
    marker = f"{folder}/_COMPLETE"
    if not path_exists(spark, marker):
        write()
        write_marker(spark, marker)


def trip_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged trips: times parsed, exact repeats removed, trip_id added."""
    return trip_star(spark, data_dir).staged()


def trip_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact table of the star built from the staged trips."""
    return trip_star(spark, data_dir).fact()


def trip_catalog_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the eight star tables; row and column counts per table."""
    star = trip_star(spark, data_dir)
    return load_star(spark, star.layout, star.database)


def trip_etl_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """A complete extract → transform → register run in its own folder.

    Reruns overwrite every output, so the counts repeat run after run.
    """
    root = _job_dir(spark, data_dir, "trip-etl-run")
    database = "trip_etl_" + root.rsplit("-", 1)[-1]
    raw = read_table(spark, data_dir, "taxi_trips")
    return etl_pipeline(spark, raw, root, database).row_counts()


def kpi_view_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the wide trips and the daily and hourly KPIs as lasting views; rows and columns of each."""
    star = trip_star(spark, data_dir)
    database = f"{star.database}_views"
    return views.publish_views(spark, joined_trips_table(star.database), database,
                               location=f"{shared_dir(spark)}/catalog/{database}.db")


def trip_csv_to_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw CSV lines to the registered star in one run: lines, typed and staged rows, and star tables counted."""
    root = _job_dir(spark, data_dir, "csv-to-star")
    lines = read_table(spark, data_dir, "trip_csv_lines")
    return csv_to_star(spark, lines, root, "trip_csv_" + root.rsplit("-", 1)[-1])


def list_star_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Names of the tables in the trip database."""
    return catalog.list_tables(spark, trip_star(spark, data_dir).database)


def describe_star_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns, types and positions of the star tables."""
    return catalog.describe_tables(spark, trip_star(spark, data_dir).database, STAR_TABLES)


def discover_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tables found in the star's folders, registered in a discovery database."""
    star = trip_star(spark, data_dir)
    database = "discovered_" + star.database.split("_", 1)[-1]
    return catalog.discover_tables(spark, star.layout.star_root, database,
                                   location=f"{star.layout.root}/catalog/{database}.db")


def trip_hour_payment_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ad-hoc SQL over the registered star tables."""
    star = trip_star(spark, data_dir)
    return catalog.sql_query(spark, reports.trip_hour_payment_sql(star.database))


def pickup_hour_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dimension of pickup hours with surrogate keys."""
    return star_ops.pickup_hour_dim(trip_star(spark, data_dir).staged())


def distance_bucket_dim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dimension of distance buckets with surrogate keys."""
    return star_ops.distance_bucket_dim(trip_star(spark, data_dir).staged())


def data_quality_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the star, save the JSON report and fail on an overall FAIL."""
    star = trip_star(spark, data_dir)
    result = quality.quality_report(spark, star.fact(), star.table("datetime_dim"), star.wide(),
                                    report_dir=f"{star.layout.root}/quality")
    return result.report


def quality_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality checks per pickup month, with each score's change."""
    return quality_by_month(read_table(spark, data_dir, "taxi_trips"))


def type_validity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of raw time texts that fail to parse, as a check."""
    return quality.type_validity(read_table(spark, data_dir, "taxi_trips"))


def report_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the payment-type revenue report as CSV and read it back."""
    star = trip_star(spark, data_dir)
    report = reports.revenue_by_payment_type(star.wide())
    path = f"{star.layout.root}/exports/revenue_by_payment_type"
    _write_once(spark, path, lambda: files.csv_export(report, path))
    return files.csv_read_back(spark, path, report.schema)


def partitioned_trip_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write staged trips by pickup year and month; rows read back per partition."""
    star = trip_star(spark, data_dir)
    path = f"{star.layout.root}/trips_by_month"
    _write_once(spark, path, lambda: partitioned.write_trips_by_month(star.staged(), path))
    return partitioned.rows_per_partition(spark, path)


# Ingest and streaming -------------------------------------------------------

def _csv_ingest_dir(spark: SparkSession, data_dir: str) -> str:
    """The folder of the typed rows and the quarantine, written once for the same input."""
    root = _inputs_dir(spark, data_dir, "csv-ingest", ["trip_csv_lines"])
    lines = csv_lines.ingest_csv_lines(read_table(spark, data_dir, "trip_csv_lines"))
    _write_once(spark, root, lambda: csv_lines.write_ingest(lines, f"{root}/trips", f"{root}/quarantine"))
    return root


def trip_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of the raw CSV lines; malformed lines go to a quarantine table."""
    return spark.read.parquet(f"{_csv_ingest_dir(spark, data_dir)}/trips")


def _stream_root(spark: SparkSession, data_dir: str, job: str) -> tuple[TripStar, str]:
    """The star and a working folder inside its build folder, so a rebuilt
    star never meets state streamed against an older one."""
    star = trip_star(spark, data_dir)
    return star, f"{star.layout.root}/{job}"


def _late_source(data_dir: str) -> str:
    # A glob, so the stream lists the late table's files whether it is one
    # file or a folder of them.
    return table_path(data_dir, "late_trips") + "*"


def incremental_trip_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged trips plus every late trip not loaded before, streamed from late_trips."""
    star, root = _stream_root(spark, data_dir, "incremental-load")
    return incremental.load_late_trips(spark, star.layout.staged, _late_source(data_dir), root)


def trip_correction_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current record per trip: late corrections replace the records they re-issue."""
    inputs = ("taxi_trips", "late_trips")
    path = f"{_inputs_dir(spark, data_dir, 'current-trips', inputs)}/trips"
    versions = corrections.trip_versions(*(read_table(spark, data_dir, name) for name in inputs))
    _write_once(spark, path, lambda: files.parquet_sink(corrections.current_trips(versions), path))
    return spark.read.parquet(path)


def late_arrival_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pickup month, late records as re-sends, corrections or new trips, and their delays."""
    return corrections.late_arrivals(read_table(spark, data_dir, "taxi_trips"), read_table(spark, data_dir, "late_trips"))


def revenue_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each pickup month's revenue as it was known at every later month end."""
    return corrections.restated_revenue(corrections.trip_versions(
        read_table(spark, data_dir, "taxi_trips"), read_table(spark, data_dir, "late_trips")))


def audited_trip_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each month's late trips if they pass the quality checks; one row per month."""
    root = _inputs_dir(spark, data_dir, "audited-trips", ("taxi_trips", "late_trips"))
    return AuditedPublication(spark, trip_star(spark, data_dir).layout.staged, root).run(read_table(spark, data_dir, "late_trips"))


def star_incremental_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add late trips to the star without rebuilding it; each table's rows before, added and after."""
    star, root = _stream_root(spark, data_dir, "incremental-load")
    loader = incremental.IncrementalTripLoad(spark, star.layout.staged, incremental.IncrementalLayout(root))
    loader.run(_late_source(data_dir))
    updated = UpdatedStar(star, f"{star.layout.root}/star-updates")
    fresh, last = loader.appended_after(updated.through)
    if fresh is not None:
        updated.add_trips(fresh, last)
    database = f"{star.database}_updated"
    updated.register(database, location=f"{star.layout.root}/catalog/{database}.db")
    return updated.row_counts()


def streaming_daily_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily KPIs kept current while late trips stream in."""
    star, root = _stream_root(spark, data_dir, "daily-kpis-stream")
    return streaming_daily.streaming_daily_kpis(spark, star.layout.staged,
                                                _late_source(data_dir), root)


def star_key_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Surrogate keys unique and set, and every fact foreign key resolving."""
    star = trip_star(spark, data_dir)
    dims = {d.name: star.table(d.name) for d in star_ops.DIMENSIONS}
    keys = {d.name: d.key for d in star_ops.DIMENSIONS}
    return quality.star_key_integrity(star.fact(), dims, keys)


def trip_csv_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """The malformed CSV lines, with file, line number and reason."""
    return spark.read.parquet(f"{_csv_ingest_dir(spark, data_dir)}/quarantine")
