"""Estimate what each trip's fare should have been, and mark fares far off.

Fares are learned from other trips: the median fare of trips of the same rate code and about the
same distance; where the distance is missing or absurd, about the same duration; else of the rate
code, else of all trips. Trips are dealt into two halves by what is not an amount, and each
half is judged by what the other one paid, so no trip vouches for its own fare, nor for a
re-issue of itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cabstar.plans.alerts import HIGH, LOW, NORMAL
from cabstar.schema import AMOUNT_COLUMNS, RAW_COLUMNS

# The ways to look a fare up, best first: what is alike besides the rate code.
FEATURES = ["distance", "duration", "rate", "all"]


def _lookup_keys() -> dict[str, Column]:
    """Per way to look a fare up, a text that trips alike in it share; NULL if it does not apply to a trip."""
    rate = F.coalesce(F.col("ratecodeid").cast("string"), F.lit("none"))
    distance = F.col("trip_distance")
    minutes = F.timestamp_diff("SECOND", F.col("tpep_pickup_datetime"), F.col("tpep_dropoff_datetime")) / 60

    def about(value: Column) -> Column:
        # Steps of about a twelfth of the value.
        return F.concat_ws(" ", rate, F.floor(F.log1p(value) * 12).cast("string"))

    return {"distance": F.when((distance > 0) & (distance <= 100), about(distance)),
            "duration": F.when((minutes > 0) & (minutes <= 300), about(minutes)), "rate": rate, "all": F.lit("")}


def _half() -> Column:
    return F.pmod(F.xxhash64(*(c for c in RAW_COLUMNS if c not in AMOUNT_COLUMNS)), F.lit(2))


def fare_estimates(staged: DataFrame, least_trips: int = 5) -> DataFrame:
    """The median fare by half, feature and key, where at least ``least_trips`` trips set it.

    The table has a few rows per rate code, however many trips there are. Medians come from a
    sketch that is combined before the shuffle.
    """
    paid = staged.where("fare_amount > 0 AND fare_amount <= 1000")
    keys = F.inline(F.array(*[F.struct(F.lit(name).alias("feature"), key.alias("key")) for name, key in _lookup_keys().items()]))
    learned = paid.select((1 - _half()).alias("half"), "fare_amount", keys).where(F.col("key").isNotNull())
    fares = learned.groupBy("half", "feature", "key").agg(
        F.percentile_approx("fare_amount", 0.5, 1000).alias("fare"), F.count(F.lit(1)).alias("trips"))
    return fares.where((F.col("trips") >= least_trips) | (F.col("feature") == "all")).drop("trips")


def review_fares(staged: DataFrame, estimates: DataFrame, k: float = 3.0) -> DataFrame:
    """Every staged trip with ``expected_fare`` and whether its fare is an outlier.

    A fare is an outlier if its difference from the estimate lies more than ``k`` sample deviations from the
    mean difference. ``estimates`` should be a stored table, whose size then decides how it is joined.
    With nothing to learn from, 0 is expected.
    """
    trips = staged.withColumns({"half": _half(), **{f"key_{name}": key for name, key in _lookup_keys().items()}})
    for name in FEATURES:
        fares = estimates.where(F.col("feature") == name).select("half", F.col("key").alias(f"key_{name}"), F.col("fare").alias(f"fare_{name}"))
        trips = trips.join(fares, ["half", f"key_{name}"], "left")
    expected = trips.select("trip_id", "tpep_pickup_datetime", "trip_distance", "fare_amount",
                            F.coalesce(*(f"fare_{name}" for name in FEATURES), F.lit(0.0)).alias("expected_fare"))
    difference = F.col("fare_amount") - F.col("expected_fare")
    bounds = expected.agg(F.struct(F.avg(difference).alias("mean"), F.coalesce(F.stddev_samp(difference), F.lit(0.0)).alias("spread"))).scalar()
    kind = F.when(difference > bounds["mean"] + k * bounds["spread"], HIGH).when(
        difference < bounds["mean"] - k * bounds["spread"], LOW).when(difference.isNotNull(), NORMAL)
    return expected.withColumn("outlier_type", kind)
