"""Dashboard datasets: histogram edges, filters and saved filters."""

import datetime

from pyspark.sql import types as T

from cabstar.plans import dashboards
from tests.wide_rows import wide


def test_histogram_bins_and_edges(spark):
    trips = wide(spark, [{"trip_distance": d} for d in (0.0, 0.5, 1.0, 9.99, 10.0, None)])
    rows = dashboards.distance_histogram(trips).collect()
    assert [r.bin for r in rows] == list(range(1, 11))
    counts = {r.bin: r.trips for r in rows}
    assert counts[1] == 2 and counts[2] == 1 and counts[10] == 2
    assert sum(counts.values()) == 5
    assert rows[0].lower == 0.0 and rows[-1].upper == 10.0


def test_histogram_of_equal_values(spark):
    rows = dashboards.distance_histogram(wide(spark, [{"trip_distance": 3.0}] * 3)).collect()
    assert {r.bin: r.trips for r in rows}[1] == 3 and len(rows) == 10


def test_filter_trips(spark):
    trips = wide(spark, [
        {"tpep_pickup_datetime": datetime.datetime(2024, 1, 1, 8), "payment_type_name": "Cash"},
        {"tpep_pickup_datetime": datetime.datetime(2024, 1, 2, 8), "passenger_count": None},
        {"tpep_pickup_datetime": None, "passenger_count": 3},
    ])
    assert dashboards.filter_trips(trips).count() == 3
    assert dashboards.filter_trips(trips, date_from=datetime.date(2024, 1, 2)).count() == 1
    assert dashboards.filter_trips(trips, payment_types=["Cash"]).count() == 1
    assert dashboards.filter_trips(trips, payment_types=["cash"]).count() == 0
    assert dashboards.filter_trips(trips, passenger_min=1).count() == 2
    assert dashboards.filter_trips(trips, passenger_min=2, passenger_max=1).count() == 0


def test_dispute_rate_by_group(spark):
    trips = wide(spark, [{"vendorid": 1, "payment_type_name": "Dispute"},
                         {"vendorid": 1}, {"vendorid": None, "payment_type_name": None}])
    overall = dashboards.dispute_rate(trips).first()
    assert (overall.trips, overall.disputes, overall.dispute_rate_pct) == (3, 1, 33.33)
    by = {r.vendorid: r.dispute_rate_pct for r in dashboards.dispute_rate(trips, ["vendorid"]).collect()}
    assert by == {1: 50.0, None: 0.0}


FILTER_SCHEMA = T.StructType([
    T.StructField("filter_id", T.LongType()), T.StructField("filter_name", T.StringType()),
    T.StructField("date_from", T.DateType()), T.StructField("date_to", T.DateType()),
    T.StructField("payment_type_names", T.ArrayType(T.StringType())),
    T.StructField("rate_code_names", T.ArrayType(T.StringType())),
    T.StructField("passenger_min", T.IntegerType()), T.StructField("passenger_max", T.IntegerType()),
    T.StructField("created_at", T.TimestampType())])


def _brute_force(trips, filters):
    """Each filter applied to each trip in plain Python."""
    out = {}
    for f in filters:
        pays = [p.strip().lower() for p in f["payment_type_names"] or []]
        rates = [p.strip().lower() for p in f["rate_code_names"] or []]
        kept = []
        for t in trips:
            d = t["tpep_pickup_datetime"].date() if t["tpep_pickup_datetime"] else None
            pc = t["passenger_count"]
            ok = True
            if f["date_from"] is not None:
                ok &= d is not None and d >= f["date_from"]
            if f["date_to"] is not None:
                ok &= d is not None and d <= f["date_to"]
            if pays:
                ok &= t["payment_type_name"] is not None and t["payment_type_name"].strip().lower() in pays
            if rates:
                ok &= t["rate_code_name"] is not None and t["rate_code_name"].strip().lower() in rates
            if f["passenger_min"] is not None:
                ok &= pc is not None and pc >= f["passenger_min"]
            if f["passenger_max"] is not None:
                ok &= pc is not None and pc <= f["passenger_max"]
            if ok:
                kept.append(t)
        totals = [round(t["total_amount"] * 100) for t in kept if t["total_amount"] is not None]
        out[f["filter_id"]] = (len(kept), round(sum(totals) / 100, 2) if totals else None)
    return out


def test_saved_filters_match_a_brute_force_pass(spark):
    def day(d):
        return datetime.datetime(2024, 1, d, 9)

    trips = wide(spark, [
        {"tpep_pickup_datetime": day(1), "payment_type_name": "Cash", "rate_code_name": "JFK",
         "passenger_count": 1, "total_amount": 10.0},
        {"tpep_pickup_datetime": day(2), "payment_type_name": "Credit card", "passenger_count": 2,
         "total_amount": 20.0},
        {"tpep_pickup_datetime": day(3), "payment_type_name": None, "passenger_count": None,
         "total_amount": None},
        {"tpep_pickup_datetime": None, "payment_type_name": "Dispute", "passenger_count": 5,
         "total_amount": 5.0},
    ])
    # Made-up saved filters with messy labels.
    now = datetime.datetime(2024, 2, 1)
    filters = [
        (1, "all", None, None, None, None, None, None, now),
        (2, "empty lists", None, None, [], [], None, None, now),
        (3, "cash", None, None, [" CASH"], None, None, None, now),
        (4, "unmatched", None, None, ["Bitcoin"], None, None, None, now),
        (10, "tabbed", None, None, ["\tCash\n"], None, None, None, now),
        (11, "asterisk", None, None, ["*"], None, None, None, now),
        (5, "mixed", None, None, ["bitcoin", "credit CARD "], None, None, None, now),
        (6, "range", datetime.date(2024, 1, 2), datetime.date(2024, 1, 3), None, None, None, None, now),
        (7, "empty range", datetime.date(2024, 1, 3), datetime.date(2024, 1, 2), None, None, None, None, now),
        (8, "jfk riders", None, None, None, ["jfk "], 1, 1, now),
        (9, "big groups", None, None, None, None, 3, None, now),
    ]
    fdf = spark.createDataFrame(filters, FILTER_SCHEMA)
    got = {r.filter_id: (r.total_trips, r.total_revenue)
           for r in dashboards.saved_filter_kpis(trips, fdf).collect()}
    expected = _brute_force([r.asDict() for r in trips.collect()], [r.asDict() for r in fdf.collect()])
    assert got == expected
    assert got[1][0] == 4 and got[4][0] == 0 and got[7][0] == 0
    assert got[10][0] == 1 and got[11][0] == 0
