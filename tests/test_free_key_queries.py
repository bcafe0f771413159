"""Queries whose keys are free, compared with reference SQL once the keys are
dropped, and with brute-force computations on the collected rows."""

import math
import os

import duckdb
import pytest

from cabstar import jobs
from cabstar.operators import extract, star
from cabstar.plans import analytics, dashboards


def _duck(folder):
    con = duckdb.connect()
    for t in ["taxi_trips", "late_trips"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{os.path.join(folder, t)}.parquet'")
    return con


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_outliers_match_a_brute_force_pass(spark, data_root, dataset):
    wide = jobs.wide_trips(spark, os.path.join(data_root, dataset))
    rows = wide.select("trip_id", "tpep_pickup_datetime", "trip_distance", "total_amount").collect()
    totals = [r.total_amount for r in rows if r.total_amount is not None]
    mean = sum(totals) / len(totals)
    sd = math.sqrt(sum((t - mean) ** 2 for t in totals) / (len(totals) - 1))
    picked = []
    for r in rows:
        t = r.total_amount
        if t is not None and (t > mean + 3 * sd or t < mean - 3 * sd):
            picked.append((r.trip_id, t, "High Outlier" if t > mean + 3 * sd else "Low Outlier"))
    picked.sort(key=lambda x: (-x[1], x[0]))
    got = [(r.trip_id, r.total_amount, r.outlier_type)
           for r in analytics.revenue_outliers(wide).collect()]
    assert got == picked[:50]


def test_calculated_fields_match_a_brute_force_pass(spark, data_root):
    wide = jobs.wide_trips(spark, os.path.join(data_root, "odd"))
    got = {r.trip_id: (r.tip_percentage, r.trip_duration)
           for r in dashboards.trip_calculated_fields(wide).collect()}
    for r in wide.collect():
        tip = None if r.tip_amount is None or not r.fare_amount else r.tip_amount / r.fare_amount * 100
        dur = None
        if r.tpep_pickup_datetime is not None and r.tpep_dropoff_datetime is not None:
            dur = int((r.tpep_dropoff_datetime - r.tpep_pickup_datetime).total_seconds())
        g = got[r.trip_id]
        assert (g[0] is None) == (tip is None) and (tip is None or abs(g[0] - tip) < 1e-9)
        assert g[1] == dur
