"""Column names, types and code labels of the trip data."""

from __future__ import annotations

from pyspark.sql import types as T

# The 19 raw trip columns, in file order, with their types once typed.
# Pickup and drop-off stay text in the raw form and become timestamps on staging.
RAW_FIELDS = [
    ("vendorid", T.IntegerType()),
    ("tpep_pickup_datetime", T.StringType()),
    ("tpep_dropoff_datetime", T.StringType()),
    ("passenger_count", T.IntegerType()),
    ("trip_distance", T.DoubleType()),
    ("pickup_longitude", T.DoubleType()),
    ("pickup_latitude", T.DoubleType()),
    ("ratecodeid", T.IntegerType()),
    ("store_and_fwd_flag", T.StringType()),
    ("dropoff_longitude", T.DoubleType()),
    ("dropoff_latitude", T.DoubleType()),
    ("payment_type", T.IntegerType()),
    ("fare_amount", T.DoubleType()),
    ("extra", T.DoubleType()),
    ("mta_tax", T.DoubleType()),
    ("tip_amount", T.DoubleType()),
    ("tolls_amount", T.DoubleType()),
    ("improvement_surcharge", T.DoubleType()),
    ("total_amount", T.DoubleType()),
]

RAW_COLUMNS = [name for name, _ in RAW_FIELDS]
RAW_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in RAW_FIELDS])

TIME_COLUMNS = ["tpep_pickup_datetime", "tpep_dropoff_datetime"]

# Staged trips: the raw columns with both times parsed, plus the trip key.
STAGED_SCHEMA = T.StructType(
    [T.StructField(n, T.TimestampNTZType() if n in TIME_COLUMNS else t, True)
     for n, t in RAW_FIELDS]
    + [T.StructField("trip_id", T.LongType(), False)])
STAGED_COLUMNS = RAW_COLUMNS + ["trip_id"]

# Header line of the monthly trip CSV files (source spelling of the names).
CSV_HEADER = ("VendorID,tpep_pickup_datetime,tpep_dropoff_datetime,passenger_count,"
              "trip_distance,pickup_longitude,pickup_latitude,RatecodeID,"
              "store_and_fwd_flag,dropoff_longitude,dropoff_latitude,payment_type,"
              "fare_amount,extra,mta_tax,tip_amount,tolls_amount,"
              "improvement_surcharge,total_amount")

# Payment type codes and their labels; any other code is labelled Unknown.
PAYMENT_TYPE_LABELS = {
    1: "Credit card",
    2: "Cash",
    3: "No charge",
    4: "Dispute",
    5: "Unknown",
    6: "Voided trip",
}

# Rate codes and their labels; any other code is labelled Unknown.
RATE_CODE_LABELS = {
    1: "Standard rate",
    2: "JFK",
    3: "Newark",
    4: "Nassau or Westchester",
    5: "Negotiated fare",
    6: "Group ride",
}

UNKNOWN_LABEL = "Unknown"

# Day names by Spark's dayofweek number (1 = Sunday ... 7 = Saturday).
WEEKDAY_NAMES = {
    1: "Sunday",
    2: "Monday",
    3: "Tuesday",
    4: "Wednesday",
    5: "Thursday",
    6: "Friday",
    7: "Saturday",
}

# The money columns of a trip.
AMOUNT_COLUMNS = ["fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
                  "improvement_surcharge", "total_amount"]

# Star tables in load order, with the column order each is written in.
DIMENSION_COLUMNS = {
    "datetime_dim": ["datetime_id", "tpep_pickup_datetime", "pick_hour", "pick_day",
                     "pick_month", "pick_year", "pick_weekday", "tpep_dropoff_datetime",
                     "drop_hour", "drop_day", "drop_month", "drop_year", "drop_weekday"],
    "passenger_count_dim": ["passenger_count_id", "passenger_count"],
    "trip_distance_dim": ["trip_distance_id", "trip_distance"],
    "rate_code_dim": ["rate_code_id", "ratecodeid", "rate_code_name"],
    "pickup_location_dim": ["pickup_location_id", "pickup_latitude", "pickup_longitude"],
    "dropoff_location_dim": ["dropoff_location_id", "dropoff_latitude", "dropoff_longitude"],
    "payment_type_dim": ["payment_type_id", "payment_type", "payment_type_name"],
}

FACT_COLUMNS = ["trip_id", "vendorid", "datetime_id", "passenger_count_id",
                "trip_distance_id", "rate_code_id", "store_and_fwd_flag",
                "pickup_location_id", "dropoff_location_id", "payment_type_id"] + AMOUNT_COLUMNS

STAR_TABLES = list(DIMENSION_COLUMNS) + ["fact_table"]

WIDE_COLUMNS = ["trip_id"] + RAW_COLUMNS + ["rate_code_name", "payment_type_name"]
