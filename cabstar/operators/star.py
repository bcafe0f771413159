"""Star schema: seven dimensions, the fact table and the wide trip view.

Build order, each step written before the next reads it:

1. Every dimension is the distinct natural keys of the staged trips (NULL keys
   included) with a surrogate key computed from the natural key, written to its own
   folder. The few rows that would share a key get other keys.
2. ``trips_keyed`` holds each staged trip's foreign keys next to its natural key values.
   A trip whose key has a NULL part matches no dimension row, so its foreign key and
   those values are NULL. Most foreign keys follow from the trip's own values; only
   dimension rows with other keys are joined.
3. ``fact_table`` is a projection of ``trips_keyed``; the wide trip view
   (``tbl_analytics``) is another. Reports read the wide view, so the star is
   joined once per load rather than once per report, and each report scans only
   the columns it uses.

Some dimensions grow with the trips (time pairs, coordinates), and one pickup point may hold
a tenth of all trips. Since whole trips never travel to such a dimension, a load shuffles
trips once, to remove repeats, and besides only the natural and surrogate keys.
"""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabstar.functions import reference_sql as R
from cabstar.functions.labels import payment_type_name, rate_code_name
from cabstar.operators.keys import value_key, with_row_key
from cabstar.schema import AMOUNT_COLUMNS, DIMENSION_COLUMNS, FACT_COLUMNS, WIDE_COLUMNS
from cabstar.sources.files import parquet_sink


@dataclass(frozen=True)
class Dimension:
    name: str
    key: str
    natural_key: tuple[str, ...]


DIMENSIONS = [
    Dimension("datetime_dim", "datetime_id", ("tpep_pickup_datetime", "tpep_dropoff_datetime")),
    Dimension("passenger_count_dim", "passenger_count_id", ("passenger_count",)),
    Dimension("trip_distance_dim", "trip_distance_id", ("trip_distance",)),
    Dimension("rate_code_dim", "rate_code_id", ("ratecodeid",)),
    Dimension("pickup_location_dim", "pickup_location_id", ("pickup_latitude", "pickup_longitude")),
    Dimension("dropoff_location_dim", "dropoff_location_id", ("dropoff_latitude", "dropoff_longitude")),
    Dimension("payment_type_dim", "payment_type_id", ("payment_type",)),
]
DIMENSION_BY_NAME = {d.name: d for d in DIMENSIONS}


def _calendar(ts: str, prefix: str) -> dict[str, F.Column]:
    c = F.col(ts)
    return {
        f"{prefix}_hour": F.hour(c),
        f"{prefix}_day": F.dayofmonth(c),
        f"{prefix}_month": F.month(c),
        f"{prefix}_year": F.year(c),
        f"{prefix}_weekday": F.dayofweek(c),
    }


def datetime_dim(staged: DataFrame) -> DataFrame:
    """Distinct (pickup, drop-off) pairs with hour, day, month, year and weekday
    (1 = Sunday) of both ends; without its key."""
    pairs = staged.select("tpep_pickup_datetime", "tpep_dropoff_datetime").distinct()
    return pairs.withColumns({**_calendar("tpep_pickup_datetime", "pick"),
                              **_calendar("tpep_dropoff_datetime", "drop")})


def passenger_count_dim(staged: DataFrame) -> DataFrame:
    return staged.select("passenger_count").distinct()


def trip_distance_dim(staged: DataFrame) -> DataFrame:
    return staged.select("trip_distance").distinct()


def rate_code_dim(staged: DataFrame) -> DataFrame:
    codes = staged.select("ratecodeid").distinct()
    return codes.withColumn("rate_code_name", rate_code_name("ratecodeid"))


def pickup_location_dim(staged: DataFrame) -> DataFrame:
    return staged.select("pickup_latitude", "pickup_longitude").distinct()


def dropoff_location_dim(staged: DataFrame) -> DataFrame:
    return staged.select("dropoff_latitude", "dropoff_longitude").distinct()


def payment_type_dim(staged: DataFrame) -> DataFrame:
    codes = staged.select("payment_type").distinct()
    return codes.withColumn("payment_type_name", payment_type_name("payment_type"))


DIMENSION_BUILDERS = {
    "datetime_dim": datetime_dim,
    "passenger_count_dim": passenger_count_dim,
    "trip_distance_dim": trip_distance_dim,
    "rate_code_dim": rate_code_dim,
    "pickup_location_dim": pickup_location_dim,
    "dropoff_location_dim": dropoff_location_dim,
    "payment_type_dim": payment_type_dim,
}


def keyed_dimension(staged: DataFrame, name: str, shared: Sequence[int] = ()) -> DataFrame:
    """Dimension ``name`` with its surrogate key, in its written column order.

    The key is the row's :func:`value_key`. Rows whose value key is in ``shared`` get negative keys
    instead, each its own.
    """
    dim = DIMENSION_BY_NAME[name]
    key = value_key(dim.natural_key)
    if shared:
        key = F.when(key.isin(*shared), -1 - F.monotonically_increasing_id()).otherwise(key)
    return DIMENSION_BUILDERS[name](staged).withColumn(dim.key, key).select(DIMENSION_COLUMNS[name])


def write_dimension(staged: DataFrame, name: str, path: str) -> DataFrame:
    """Write dimension ``name`` with unique keys to ``path``.

    Returns the stored rows whose key is not their value key, usually none.
    """
    key = DIMENSION_BY_NAME[name].key
    parquet_sink(keyed_dimension(staged, name), path)
    stored = staged.sparkSession.read.parquet(path)
    # A handful at most, however many rows there are.
    shared = [row[0] for row in stored.groupBy(key).count().where("count > 1").select(key).collect()]
    if not shared:
        return stored.where(F.lit(False))
    parquet_sink(keyed_dimension(staged, name, shared), path)
    return F.broadcast(staged.sparkSession.read.parquet(path).where(F.col(key) < 0))


def pickup_hour_dim(staged: DataFrame) -> DataFrame:
    """Distinct pickup hours of day (NULL for an unparsed pickup), keyed."""
    hours = staged.select(F.hour("tpep_pickup_datetime").alias("pick_hour")).distinct()
    return with_row_key(hours, "pickup_hour_id")


# Left-closed distance buckets: (label, lower edge, upper edge or None).
DISTANCE_BUCKETS = [
    ("0-1", 0.0, 1.0),
    ("1-3", 1.0, 3.0),
    ("3-5", 3.0, 5.0),
    ("5-10", 5.0, 10.0),
    ("10-20", 10.0, 20.0),
    ("20+", 20.0, None),
]


def distance_bucket_dim(staged: DataFrame, buckets=None) -> DataFrame:
    """Buckets holding at least one trip distance, keyed.

    Distances below the first edge and NULL distances fall in no bucket.
    """
    buckets = buckets or DISTANCE_BUCKETS
    d = F.col("trip_distance")
    label = None
    for name, lower, upper in buckets:
        cond = (d >= lower) if upper is None else ((d >= lower) & (d < upper))
        label = F.when(cond, name) if label is None else label.when(cond, name)
    edges = F.create_map(*[x for name, lower, _ in buckets for x in (F.lit(name), F.lit(lower))])
    uppers = F.create_map(*[x for name, _, upper in buckets
                            for x in (F.lit(name), F.lit(upper).cast("double"))])
    present = staged.select(label.alias("label")).where(F.col("label").isNotNull()).distinct()
    shaped = present.select(
        "label",
        F.element_at(edges, F.col("label")).cast("double").alias("lower"),
        F.element_at(uppers, F.col("label")).alias("upper"))
    return with_row_key(shaped, "distance_bucket_id")


def _natural_columns() -> list[F.Column]:
    """The columns that trips share with their dimension rows; a key with a NULL part blanks all of its own."""
    def pair(a: str, b: str) -> F.Column:
        return F.col(a).isNotNull() & F.col(b).isNotNull()

    times = pair("tpep_pickup_datetime", "tpep_dropoff_datetime")
    pickup = pair("pickup_latitude", "pickup_longitude")
    dropoff = pair("dropoff_latitude", "dropoff_longitude")
    return [
        *(F.when(times, F.col(c)).alias(c) for c in ("tpep_pickup_datetime", "tpep_dropoff_datetime")),
        "passenger_count", "trip_distance",
        *(F.when(pickup, F.col(c)).alias(c) for c in ("pickup_longitude", "pickup_latitude")),
        "ratecodeid",
        *(F.when(dropoff, F.col(c)).alias(c) for c in ("dropoff_longitude", "dropoff_latitude")),
        "payment_type",
        F.when(F.col("ratecodeid").isNotNull(), rate_code_name("ratecodeid")).alias("rate_code_name"),
        F.when(F.col("payment_type").isNotNull(), payment_type_name("payment_type")).alias("payment_type_name"),
    ]


def key_trips(staged: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Staged trips with the keys of their dimension rows, beside natural keys and labels.

    A trip gets the key of the row in ``dims`` that equals its natural key. Rows keyed by
    their :func:`value_key` may be left out of ``dims``: a trip without a match gets that key.

    Plain equality is used, so a key with a NULL part matches nothing and its
    foreign key is NULL, as are the dimension's columns in the result. Trips
    with such keys are spread over the join's partitions instead of meeting
    in one; a heavily repeated complete key (a busy pickup point) is split by
    adaptive execution's skew handling.
    """
    joined = staged
    keys = []
    for dim in DIMENSIONS:
        prefix = f"{dim.name}__"
        table = dims[dim.name].select([F.col(c).alias(prefix + c) for c in (dim.key, *dim.natural_key)])
        # 0 for every dimension row, written as key * 0 so that the optimizer
        # keeps it as a join key instead of folding it into a constant.
        table = table.withColumn(prefix + "spread", F.col(prefix + dim.key) * F.lit(0))
        complete = joined[dim.natural_key[0]].isNotNull()
        for c in dim.natural_key[1:]:
            complete = complete & joined[c].isNotNull()
        # A key with a NULL part matches nothing, but would still hash every
        # such trip to one partition; spreading them by trip_id keeps that
        # partition from holding, say, every trip without a GPS fix.
        spread = F.when(complete, F.lit(0).cast("long")).otherwise(joined["trip_id"])
        cond = [joined[c] == table[prefix + c] for c in dim.natural_key]
        cond.append(spread == table[prefix + "spread"])
        keys.append(F.when(complete, F.coalesce(F.col(prefix + dim.key), value_key(dim.natural_key))).alias(dim.key))
        joined = joined.join(table, cond, "left")
    return joined.select("trip_id", "vendorid", *keys, "store_and_fwd_flag", *AMOUNT_COLUMNS, *_natural_columns())


def fact_from_keyed(keyed: DataFrame) -> DataFrame:
    return keyed.select(FACT_COLUMNS)


def wide_from_keyed(keyed: DataFrame) -> DataFrame:
    return keyed.select(WIDE_COLUMNS)


def wide_from_staged(staged: DataFrame) -> DataFrame:
    """The wide trip rows computed straight from staged trips.

    Gives the same values as the star's wide view (a key with a NULL part
    blanks all of its columns, codes get their labels) without building the
    dimensions; used where trips arrive in batches after the star was built.
    """
    return staged.select("trip_id", "vendorid", "store_and_fwd_flag", *AMOUNT_COLUMNS, *_natural_columns()).select(WIDE_COLUMNS)


@dataclass(frozen=True)
class StarLayout:
    """Folder layout of one star build under ``root``."""

    root: str

    @property
    def staged(self) -> str:
        return f"{self.root}/staged_trips"

    @property
    def star_root(self) -> str:
        return f"{self.root}/star"

    @property
    def keyed(self) -> str:
        return f"{self.root}/trips_keyed"

    def table(self, name: str) -> str:
        return f"{self.star_root}/{name}"


def transform_trips(spark: SparkSession, staged_path: str, layout: StarLayout,
                    parallel_jobs: int = 4) -> dict[str, str]:
    """Build and write the seven dimensions, the keyed trips and the fact table.

    The dimension writes do not depend on each other, so they are submitted
    as concurrent Spark jobs (each scans only its own key columns of the
    staged trips); the keyed trips wait for all of them.
    """
    staged = spark.read.parquet(staged_path)
    paths = {dim.name: layout.table(dim.name) for dim in DIMENSIONS}
    with ThreadPoolExecutor(max_workers=max(1, parallel_jobs)) as pool:
        futures = {name: pool.submit(write_dimension, staged, name, path) for name, path in paths.items()}
        otherwise_keyed = {name: future.result() for name, future in futures.items()}
    # The staged files are sorted by pickup time and keep their order here, so
    # time-bounded scans (dashboard date filters) can skip data.
    parquet_sink(key_trips(staged, otherwise_keyed), layout.keyed)
    paths["fact_table"] = layout.table("fact_table")
    parquet_sink(fact_from_keyed(spark.read.parquet(layout.keyed)), paths["fact_table"])
    return paths


class TripStar:
    """Handle on a built star: its tables, the staged trips and the wide view."""

    def __init__(self, spark: SparkSession, layout: StarLayout, database: str | None = None):
        self.spark = spark
        self.layout = layout
        self.database = database
        self._keyed: DataFrame | None = None

    def table(self, name: str) -> DataFrame:
        return self.spark.read.parquet(self.layout.table(name))

    def staged(self) -> DataFrame:
        return self.spark.read.parquet(self.layout.staged)

    def keyed(self) -> DataFrame:
        """The keyed trips; the file listing is read once per handle."""
        if self._keyed is None:
            self._keyed = self.spark.read.parquet(self.layout.keyed)
        return self._keyed

    def fact(self) -> DataFrame:
        return self.table("fact_table")

    def wide(self) -> DataFrame:
        """One row per trip with natural keys and labels (``tbl_analytics``)."""
        return wide_from_keyed(self.keyed())

    def register_wide_view(self, name: str = "tbl_analytics") -> DataFrame:
        wide = self.wide()
        wide.createOrReplaceTempView(name)
        return wide


# The wide trip rows without their free trip_id, as DuckDB computes them.
WIDE_TRIPS_SQL = R.WIDE_TRIPS_CTE + "SELECT * FROM wide\n"

# Pickup hours present among the staged trips (NULL for an unparsed pickup).
PICKUP_HOURS_SQL = R.WIDE_TRIPS_CTE + \
    "SELECT DISTINCT CAST(hour(tpep_pickup_datetime) AS INT) AS pick_hour FROM staged\n"


def _distance_buckets_sql() -> str:
    whens = " ".join(
        f"WHEN trip_distance >= {lower}" + ("" if upper is None else f" AND trip_distance < {upper}")
        + f" THEN '{label}'" for label, lower, upper in DISTANCE_BUCKETS)
    rows = ", ".join(f"('{label}', {lower}, {'NULL' if upper is None else upper})"
                     for label, lower, upper in DISTANCE_BUCKETS)
    return R.WIDE_TRIPS_CTE + f""",
present AS (SELECT DISTINCT CASE {whens} END AS label FROM staged),
edges(label, lower, upper) AS (VALUES {rows})
SELECT e.label, CAST(e.lower AS DOUBLE) AS lower, CAST(e.upper AS DOUBLE) AS upper
FROM edges e JOIN present p ON e.label = p.label
"""


# Distance buckets holding at least one staged trip, without their free keys.
DISTANCE_BUCKETS_SQL = _distance_buckets_sql()
