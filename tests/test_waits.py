"""Waits for the next train against SQL and a plain model."""

import bisect
import random

import pytest

from ledgerline.plans.waits import RIDER_WAIT_TIMES_SQL, rider_wait_times
from ledgerline.operators.sequences import with_next_event
from tests.conftest import assert_same_rows, scale_dir


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_waits_match_sql(spark, name):
    assert assert_same_rows(rider_wait_times(spark, scale_dir(name)), scale_dir(name), RIDER_WAIT_TIMES_SQL) > 0


def test_next_event_for_one_busy_key_over_many_buckets(spark):
    draw = random.Random(1)
    rows = [(draw.choice([1] * 9 + [2, 3]), draw.randrange(5000), i) for i in range(3000)]
    events = [(draw.choice([1, 2]), draw.randrange(6000)) for _ in range(60)]
    got = with_next_event(spark.createDataFrame(rows, "k long, t long, n long"), spark.createDataFrame(events, "k long, t long"), ["k"], "t", 50, "next")
    times = {k: sorted(t for key, t in events if key == k) for k in (1, 2, 3)}
    later = lambda k, t: next(iter(times[k][bisect.bisect_left(times[k], t):]), None)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(((k, t, n, later(k, t)) for k, t, n in rows), key=str)
