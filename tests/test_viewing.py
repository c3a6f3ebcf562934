"""Recommendations, concurrent streams and calendar rows against counts worked out the long way.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from reelhouse.functions.calendar import calendar_columns, date_key
from reelhouse.plans.concurrency import peak_concurrency, play_spans


def expected_titles(watched, neighbours, recommended):
    viewers, titles = defaultdict(set), defaultdict(set)
    for customer, title in watched:
        if customer and title:
            viewers[title].add(customer)
            titles[customer].add(title)
    near = {}
    for a in viewers:
        close = [(len(viewers[a] & viewers[b]) / len(viewers[a] | viewers[b]), b) for b in viewers if b != a]
        near[a] = sorted([(-c, b) for c, b in close if c > 0])[:neighbours]
    out = set()
    for customer, own in titles.items():
        matches, best = Counter(), defaultdict(float)
        for a in own:
            for c, b in near[a]:
                if b not in own:
                    matches[b] += 1
                    best[b] = max(best[b], -c)
        order = sorted(matches, key=lambda b: (-matches[b], -best[b], b))[:recommended]
        out |= {(customer, k + 1, b, matches[b], best[b]) for k, b in enumerate(order)}
    return out


def test_peaks_equal_a_count_of_every_second(spark):
    pick, day = random.Random(6), dt.datetime(2024, 2, 28, 23, 58)
    spans = [(day + dt.timedelta(seconds=pick.randrange(200)), pick.randrange(1, 200)) for _ in range(40)]
    spans += [(day - dt.timedelta(hours=9), 60), (day - dt.timedelta(hours=9, seconds=-60), 60), (day, 2 * 86_400)]
    playing, streams = defaultdict(Counter), defaultdict(set)
    for k, (start, seconds) in enumerate(spans):
        for s in range(seconds):
            at = start + dt.timedelta(seconds=s)
            playing[at.date()][at] += 1
            streams[at.date()].add(k)
    peaks = {d: max(c.values()) for d, c in playing.items()}
    expected = {(d, len(streams[d]), peaks[d], min(t for t in c if c[t] == peaks[d])) for d, c in playing.items()}
    rows = [(start, start + dt.timedelta(seconds=seconds)) for start, seconds in spans]
    frame = spark.createDataFrame(rows, "start timestamp_ntz, end timestamp_ntz")
    assert {tuple(r) for r in peak_concurrency(frame).collect()} == expected
    assert peak_concurrency(frame.limit(0)).count() == 0


def test_a_stream_needs_a_start_and_a_duration(spark):
    at = dt.datetime(2024, 1, 1, 10)
    later = at + dt.timedelta(minutes=1)
    events = [("A", "PLAY", later, None), ("A", "PLAY", at, None), ("A", "STOP", None, 30), ("A", "STOP", later, 90), ("B", "PLAY", at, None),
              ("C", "STOP", at, 50), (None, "PLAY", at, None), (None, "STOP", at, 50), ("D", "PLAY", None, None), ("D", "STOP", at, 50)]
    logs = spark.createDataFrame(events, "session_id string, event_type string, event_timestamp timestamp_ntz, duration_seconds int")
    assert [tuple(r) for r in play_spans(logs).collect()] == [("A", at, at + dt.timedelta(seconds=90))]


@pytest.mark.parametrize(("day", "expected"), [
    (dt.date(2024, 2, 29), (20240229, 29, 2, "February", 1, 2024, 5, "Thursday", 0)),
    (dt.date(2023, 12, 31), (20231231, 31, 12, "December", 4, 2023, 1, "Sunday", 1)),
    (dt.date(2022, 10, 1), (20221001, 1, 10, "October", 4, 2022, 7, "Saturday", 1)),
])
def test_calendar_of_a_day(spark, day, expected):
    frame = spark.createDataFrame([(day,)], "d date").select(date_key(F.col("d")).alias("date_key"), *calendar_columns(F.col("d")))
    assert tuple(frame.first()) == expected
