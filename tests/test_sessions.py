"""Play sessions: pauses at the limit, late joins, repeats. The events are made up for the test."""

from __future__ import annotations

import datetime as dt
import random

from quarry.plans.games import GAME_EVENT_SCHEMA, bronze_events, game_sessions
from tests.conftest import data_dir
from quarry.jobs import games

START = dt.datetime(2021, 1, 1, 23, 50)


def sessions(spark, *events):
    """Sessions of (device, seconds after the start, event name, amount)."""
    rows = [(name, (None, None, None, None, None, device, None if at is None else START + dt.timedelta(seconds=at), amount))
            for device, at, name, amount in events]
    found = game_sessions(bronze_events(spark.createDataFrame(rows, GAME_EVENT_SCHEMA))).collect()
    assert len({r.session_id for r in found}) == len(found)
    return {r.session_id: (r.device_id, (r.started - START).total_seconds(), (r.ended - START).total_seconds(), r.events, r.revenue) for r in found}


def test_a_pause_of_the_whole_limit_joins_and_a_longer_one_parts(spark):
    found = sessions(spark, ("a", 0, "scoreAdjustment", 9.0), ("a", 1800, "purchase", 2.0), ("a", 1800, "purchase", 2.0),
                     ("a", 3600.000001, "purchase", None), ("b", 10, "purchase", None), (None, 5, "purchase", 1.0), ("b", None, "purchase", 1.0))
    assert sorted(found.values()) == [("a", 0, 1800, 3, 4.0), ("a", 3600.000001, 3600.000001, 1, None), ("b", 10, 10, 1, None)]


def test_a_late_event_joins_two_sessions_and_order_does_not_matter(spark):
    events = [("a", 0, "x", None), ("a", 3000, "x", None), ("a", 9000, "x", None)]
    assert len(sessions(spark, *events)) == 3
    joined = events + [("a", 1500, "x", None)]
    found = sessions(spark, *joined)
    assert sorted(v[1:4] for v in found.values()) == [(0, 3000, 3), (9000, 9000, 1)]
    random.Random(1).shuffle(joined)
    assert sessions(spark, *joined) == found


def test_every_event_belongs_to_one_session(spark):
    for folder in ("odd", "sf0.001"):
        d = data_dir(folder)
        events = games.bronze_game_events(spark, d).where("eventParams.device_id IS NOT NULL")
        rows = sorted((r.d, r.t) for r in events.selectExpr("eventParams.device_id d", "eventParams.client_event_time t").collect())
        expected = sum(i == 0 or rows[i - 1][0] != d or t - rows[i - 1][1] > dt.timedelta(minutes=30) for i, (d, t) in enumerate(rows))
        found = games.game_sessions(spark, d).collect()
        assert (len(found), sum(r.events for r in found)) == (expected, len(rows))
