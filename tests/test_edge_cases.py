"""Edge cases on hand-built rows: window boundaries, ISO weeks at a year end,
leap days, month ends, and message bodies around the risk threshold."""

from __future__ import annotations

import datetime as dt

from quarry.plans import games, taxi, viewers

TRIP_COLUMNS = ("VendorID int, tpep_pickup_datetime timestamp, tpep_dropoff_datetime timestamp, "
                "passenger_count int, trip_distance double, RatecodeID int, store_and_fwd_flag string, "
                "PULocationID int, DOLocationID int, payment_type int, fare_amount double, extra double, "
                "mta_tax double, tip_amount double, tolls_amount double, improvement_surcharge double, "
                "total_amount double, congestion_surcharge double")


def _trip(pickup, zone=1, passengers=1, total=10.0, vendor=1):
    return (vendor, pickup, pickup, passengers, 1.0, 1, "N", zone, 2, 1, 5.0, 0.0, 0.5, 0.0, 0.0, 0.3, total, 0.0)


def test_trip_on_a_window_boundary_goes_to_the_later_window(spark):
    t0 = dt.datetime(2021, 1, 1, 0, 0, 5)
    rows = [_trip(t0), _trip(t0 - dt.timedelta(microseconds=1), passengers=2)]
    out = {(r.Start_time, r.end_time): r.Total_Passanger
           for r in taxi.pickup_windows(spark.createDataFrame(rows, TRIP_COLUMNS)).collect()}
    assert out == {("2021-01-01 00:00:05", "2021-01-01 00:00:10"): 1,
                   ("2021-01-01 00:00:00", "2021-01-01 00:00:05"): 2}


def test_recent_zones_window_is_open_on_the_left(spark):
    latest = dt.datetime(2021, 1, 31, 12, 0, 10)
    rows = [_trip(latest, zone=1), _trip(latest - dt.timedelta(seconds=10), zone=2),
            _trip(latest - dt.timedelta(seconds=9), zone=3, passengers=None)]
    out = {r.PULocationID: (r.passengers, r.rank)
           for r in taxi.recent_top_zones(spark.createDataFrame(rows, TRIP_COLUMNS)).collect()}
    assert out == {1: (1, 1), 3: (0, 2)}


def test_iso_weeks_at_a_year_end_and_a_leap_day(spark):
    # Made-up game events for the test.
    def ev(ts, device):
        return ("appOpen", (None, None, None, None, None, device, ts, None))
    rows = [ev(dt.datetime(2021, 1, 1, 10), "a"), ev(dt.datetime(2020, 12, 28, 1), "b"),
            ev(dt.datetime(2020, 2, 29, 23, 59, 59), "c"), ev(None, "d")]
    events = spark.createDataFrame(rows, games.GAME_EVENT_SCHEMA)
    bronze = games.bronze_events(events)
    assert sorted(r.eventDate for r in bronze.collect()) == [
        dt.date(2020, 2, 29), dt.date(2020, 12, 28), dt.date(2021, 1, 1)]
    lookup = spark.createDataFrame([("a", "ios"), ("b", "android"), ("c", None)],
                                   "device_id string, deviceType string")
    silver = games.silver_events(bronze, lookup)
    by_year = {(r.week_year, r.week): r.WAU for r in
               games.weekly_active_users(silver, exact=True, by_year=True).collect()}
    assert by_year == {(2020, 53): 2, (2020, 9): 1}
    merged = {r.week: r.WAU for r in games.weekly_active_users(silver, exact=True).collect()}
    assert merged == {53: 2, 9: 1}


def test_viewer_dates_across_a_month_end(spark):
    # Made-up viewer events for the test.
    rows = [("viewer_base-0.csv", "v1", "Video Watched", "30-09-20", 0, "Web"),
            ("viewer_base-0.csv", "v1", "Video Watched", "01-10-20", 0, "Web"),
            ("viewer_base-0.csv", "v2", "video watched", "01-10-20", 0, "Web"),
            ("viewer_base-0.csv", None, "Video Watched", "02-10-20", 0, None)]
    ev = spark.createDataFrame(rows, "source_file string, distinct_id string, event string, "
                                     "date string, time long, os string")
    daily = {r.date: r.viewers for r in viewers.daily_viewers(ev).collect()}
    assert daily == {dt.date(2020, 9, 30): 1, dt.date(2020, 10, 1): 1, dt.date(2020, 10, 2): 0}
    ranges = {(r.lo, r.hi): r.viewers for r in viewers.viewers_all_ranges(ev).collect()}
    assert ranges[(dt.date(2020, 9, 30), dt.date(2020, 10, 2))] == 1
    assert ranges[(dt.date(2020, 10, 2), dt.date(2020, 10, 2))] == 0
