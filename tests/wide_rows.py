"""Made-up wide trip rows for report tests."""

import datetime

from pyspark.sql import types as T

from cabstar.schema import RAW_FIELDS, TIME_COLUMNS, WIDE_COLUMNS

WIDE_SCHEMA = T.StructType(
    [T.StructField("trip_id", T.LongType(), False)]
    + [T.StructField(n, T.TimestampNTZType() if n in TIME_COLUMNS else t, True) for n, t in RAW_FIELDS]
    + [T.StructField("rate_code_name", T.StringType(), True),
       T.StructField("payment_type_name", T.StringType(), True)])

_BASE = {
    "vendorid": 1, "tpep_pickup_datetime": datetime.datetime(2024, 1, 3, 10, 0),
    "tpep_dropoff_datetime": datetime.datetime(2024, 1, 3, 10, 20), "passenger_count": 1,
    "trip_distance": 2.5, "pickup_longitude": -73.98, "pickup_latitude": 40.75, "ratecodeid": 1,
    "store_and_fwd_flag": "N", "dropoff_longitude": -73.95, "dropoff_latitude": 40.78,
    "payment_type": 1, "fare_amount": 10.0, "extra": 0.5, "mta_tax": 0.5, "tip_amount": 2.0,
    "tolls_amount": 0.0, "improvement_surcharge": 0.3, "total_amount": 13.3,
    "rate_code_name": "Standard rate", "payment_type_name": "Credit card",
}


def wide(spark, rows):
    """Made-up wide rows from dicts of overrides; trip_id is the position."""
    data = []
    for i, over in enumerate(rows):
        row = dict(_BASE, trip_id=i + 1)
        row.update(over)
        data.append(tuple(row[c] for c in WIDE_COLUMNS))
    return spark.createDataFrame(data, WIDE_SCHEMA)
