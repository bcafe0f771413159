"""Fare estimates: close to what was paid, and never taken from the trip itself."""

import statistics

from cabstar import jobs
from cabstar.operators.extract import stage_trips
from cabstar.plans.fares import fare_estimates, review_fares
from cabstar.schema import AMOUNT_COLUMNS
from tests.helpers import raw_frame, raw_trip


def test_estimates_are_close_on_all_sizes(spark, data_root):
    for size in ("sf0.001", "sf0.01", "odd"):
        rows = jobs.fare_review(spark, f"{data_root}/{size}").collect()
        assert len(rows) == jobs.trip_extract(spark, f"{data_root}/{size}").count()
        assert all(row.expected_fare is not None and (row.outlier_type is None) == (row.fare_amount is None) for row in rows)
        paid = [row for row in rows if row.fare_amount is not None]
        middle = statistics.median(row.fare_amount for row in paid)
        error = sum(abs(row.fare_amount - row.expected_fare) for row in paid)
        assert error <= sum(abs(row.fare_amount - middle) for row in paid) / 2, size
        differences = [row.fare_amount - row.expected_fare for row in paid]
        mean, spread = statistics.fmean(differences), statistics.stdev(differences)
        expected = ["High Outlier" if d > mean + 3 * spread else "Low Outlier" if d < mean - 3 * spread else "Normal" for d in differences]
        assert [row.outlier_type for row in paid] == expected and {"High Outlier", "Normal"} <= set(expected)


def test_a_trips_own_amounts_do_not_matter(spark):
    # Made-up trips, one of them charged absurdly.
    trips = [raw_trip(trip_distance=2.0 + i / 100, fare_amount=9.0 + i % 3) for i in range(60)]
    odd = dict(trip_distance=-5.0, tpep_dropoff_datetime="NaT", ratecodeid=None)

    def expected(**amounts):
        staged = stage_trips(raw_frame(spark, [*trips, raw_trip(vendorid=2, **amounts), raw_trip(vendorid=4, **odd)]))
        return {row.trip_distance: row.expected_fare for row in review_fares(staged, fare_estimates(staged)).collect()}

    plain, absurd = expected(), expected(**{c: 900.0 for c in AMOUNT_COLUMNS})
    assert plain[2.5] == absurd[2.5] and 9 <= plain[2.5] <= 11 and 9 <= plain[-5.0] <= 11
    nothing = stage_trips(raw_frame(spark, [raw_trip()]))
    assert review_fares(nothing, fare_estimates(nothing)).first().expected_fare == 0.0
    assert review_fares(nothing.limit(0), fare_estimates(nothing)).isEmpty()
