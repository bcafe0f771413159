"""Shared helpers for the tests: row comparison and hand-made trip rows."""

import datetime
import decimal
import math

from cabstar.schema import RAW_COLUMNS, RAW_SCHEMA


def norm(v):
    if isinstance(v, float):
        # -0.0 equals 0.0; grouping in Spark normalises the sign
        return None if math.isnan(v) else round(v, 6) + 0.0
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, datetime.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def as_multiset(rows):
    return sorted(repr(norm(tuple(r))) for r in rows)


def raw_trip(**values):
    """A made-up raw trip row (times as text) with ordinary values, overridden by ``values``."""
    row = {
        "vendorid": 1, "tpep_pickup_datetime": "2024-01-03 10:00:00",
        "tpep_dropoff_datetime": "2024-01-03 10:20:00", "passenger_count": 1,
        "trip_distance": 2.5, "pickup_longitude": -73.98, "pickup_latitude": 40.75,
        "ratecodeid": 1, "store_and_fwd_flag": "N", "dropoff_longitude": -73.95,
        "dropoff_latitude": 40.78, "payment_type": 1, "fare_amount": 10.0, "extra": 0.5,
        "mta_tax": 0.5, "tip_amount": 2.0, "tolls_amount": 0.0, "improvement_surcharge": 0.3,
        "total_amount": 13.3,
    }
    row.update(values)
    return tuple(row[c] for c in RAW_COLUMNS)


def raw_frame(spark, rows):
    return spark.createDataFrame(rows, RAW_SCHEMA)
