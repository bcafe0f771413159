"""Vehicles in use at once, and where they should wait."""

import datetime as dt

import numpy as np

from cabstar import jobs
from cabstar.operators.extract import stage_trips
from cabstar.plans.fleet import DEGREE_KM, taxi_stands, vehicles_in_use
from tests.helpers import raw_frame, raw_trip


def _trip(start, end, **values):
    return raw_trip(tpep_pickup_datetime=f"2024-01-03 {start}", tpep_dropoff_datetime=f"2024-01-03 {end}", **values)


def test_journeys_that_meet_do_not_overlap(spark):
    trips = [_trip("10:10:00", "10:20:00"), _trip("10:20:00", "12:00:00"), _trip("10:50:00", "11:10:00"),
             # The same journey once more, one without a duration and one of over a day.
             _trip("10:50:00", "11:10:00", tip_amount=0.0), _trip("10:15:00", "10:15:00"),
             raw_trip(tpep_pickup_datetime="2024-01-01 10:00:00", tpep_dropoff_datetime="2024-01-02 10:00:01")]
    rows = vehicles_in_use(stage_trips(raw_frame(spark, trips))).orderBy("hour_start").collect()
    day = dt.datetime(2024, 1, 3)
    assert [tuple(row) for row in rows] == [(day.replace(hour=10), 2, day.replace(hour=10, minute=50), 1.0),
                                            (day.replace(hour=11), 2, day.replace(hour=11), 70 / 60)]


def test_stands_lie_amid_their_pickups(spark, data_root):
    staged = jobs.trip_extract(spark, f"{data_root}/sf0.001")
    usable = staged.where("abs(pickup_latitude) <= 90 AND abs(pickup_longitude) <= 180 AND (pickup_latitude != 0 OR pickup_longitude != 0)")
    points = np.array(usable.select("pickup_latitude", "pickup_longitude").collect())
    stands = taxi_stands(staged).collect()
    places = np.array([(row.latitude, row.longitude) for row in stands])

    def nearest(centres):
        squares = (((points[:, None] - centres[None]) * DEGREE_KM) ** 2).sum(axis=2)
        return squares.argmin(axis=1), squares.min(axis=1)

    owner, squares = nearest(places)
    assert len(stands) <= 100 and sum(row.trips for row in stands) == len(points)
    for i, row in enumerate(stands):
        own = points[owner == i]
        assert len(own) == row.trips and np.isclose(np.sqrt(squares[owner == i]).mean(), row.mean_km)
        assert np.sqrt((((own.mean(axis=0) - places[i]) * DEGREE_KM) ** 2).sum()) <= 0.1
    areas, counts = np.unique(points.round(2), axis=0, return_counts=True)
    busiest = np.array([points[(points.round(2) == area).all(axis=1)].mean(axis=0) for area in areas[np.argsort(-counts)][:100]])
    assert squares.mean() <= nearest(busiest)[1].mean()


def test_few_pickup_points_are_all_stands(spark):
    trips = [raw_trip(pickup_latitude=40.0 + i % 3, vendorid=i) for i in range(7)]
    trips += [raw_trip(pickup_latitude=None), raw_trip(pickup_latitude=0.0, pickup_longitude=0.0), raw_trip(pickup_latitude=400.0)]
    staged = stage_trips(raw_frame(spark, trips))
    assert sorted(tuple(row) for row in taxi_stands(staged).collect()) == [
        (40.0, -73.98, 3, 0.0), (41.0, -73.98, 2, 0.0), (42.0, -73.98, 2, 0.0)]
    assert taxi_stands(staged.limit(0)).isEmpty()
