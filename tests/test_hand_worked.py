"""A small warehouse built by hand, with every expected value worked out on paper.

Customers U1 and U2 are active, U3 is not. Content K1 has 40-minute episodes, K2 none.
All rows are made up for the test.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from reelhouse.functions.parsing import parse_event_timestamp
from reelhouse.plans import gold as G
from reelhouse.plans import kpis as K
from reelhouse.plans.analytics import customer_lifetime_value, customer_plan_intervals

D = dt.date
T = dt.datetime

CUSTOMER_SCHEMA = ("customer_id string, first_name string, last_name string, email string, birth_date date, age int, "
                   "country string, city string, gender string, signup_date date, plan_name string, "
                   "plan_start_date date, monthly_price decimal(10,2), is_active int, last_login date")
HISTORY_SCHEMA = ("record_id string, customer_id string, old_plan string, new_plan string, change_date date, "
                  "change_reason string, payment_status string, amount_charged decimal(10,2), payment_method string")
CATALOG_SCHEMA = ("content_id string, title string, content_type string, genre string, original_language string, "
                  "release_year int, avg_episode_duration_min int, total_episodes int, maturity_rating string, "
                  "country_of_origin string, is_original int, date_added_platform date")
LOG_SCHEMA = ("log_id string, customer_id string, content_id string, event_type string, event_timestamp timestamp_ntz, "
              "device_code string, session_id string, duration_seconds int, rating_given int, quality_stream string, "
              "ip_country string, app_version string")


def customers(spark):
    rows = [(cid, "A", "B", None, None, None, "FR", None, "M", D(2024, 1, 1), None, None, None, active, None)
            for cid, active in (("U1", 1), ("U2", 1), ("U3", 0))]
    return spark.createDataFrame(rows, CUSTOMER_SCHEMA)


def catalog(spark, extra=()):
    rows = [("K1", "Alpha", "Movie", None, None, None, 40, None, None, None, 0, None),
            ("K2", "Beta", "Movie", None, None, None, None, None, None, None, 0, None), *extra]
    return spark.createDataFrame(rows, CATALOG_SCHEMA)


BASE_HISTORY = [
    ("R1", "U1", None, "BASIC", D(2024, 1, 1), "NEW", "PAID"),
    ("R2", "U1", "BASIC", "PREMIUM", D(2024, 2, 10), "UPGRADE", "FAILED"),
    ("R3", "U2", None, "STANDARD", D(2024, 1, 15), "NEW", "PAID"),
    ("R4", "U3", None, "BASIC", D(2024, 1, 5), "NEW", "PAID"),
    ("R5", "U3", "BASIC", "FREE", D(2024, 2, 1), "CANCEL", "PAID"),
]
PRICES = {"FREE": "0.00", "BASIC": "7.99", "STANDARD": "13.99", "PREMIUM": "17.99"}


def history(spark, rows=BASE_HISTORY):
    full = [(r, c, o, n, d, why, st, Decimal(PRICES[n]) if n else None, "CARD") for r, c, o, n, d, why, st in rows]
    return spark.createDataFrame(full, HISTORY_SCHEMA)


def _event(n, session, customer, content, kind, when, seconds=None, rating=None, device="PC_WIN"):
    return (f"L{n:03d}", customer, content, kind, when, device, session, seconds, rating, "HD", "FR", "1.0")


BASE_EVENTS = [
    _event(1, "S1", "U1", "K1", "PLAY", T(2024, 1, 7, 20)),
    _event(2, "S1", "U1", "K1", "PAUSE", T(2024, 1, 7, 20, 5)),
    _event(3, "S1", "U1", "K1", "PAUSE", T(2024, 1, 7, 20, 9)),
    _event(4, "S1", "U1", "K1", "STOP", T(2024, 1, 7, 20, 30), seconds=1800),
    _event(5, "S1", "U1", "K1", "RATE", T(2024, 1, 7, 20, 31), rating=5),
    _event(6, "S2", "U1", "K1", "PLAY", T(2024, 2, 10, 9)),
    _event(7, "S2", "U1", "K1", "STOP", T(2024, 2, 10, 9, 30), seconds=1799),
    _event(8, "S3", "U1", "K2", "PLAY", T(2024, 2, 11, 9)),
    _event(9, "S3", "U1", "K2", "STOP", T(2024, 2, 11, 9, 2), seconds=120),
    _event(10, "S3", "U1", "K2", "RATE", T(2024, 2, 11, 9, 3), rating=3),
    _event(11, "S4", "U1", "K1", "PLAY", T(2024, 2, 12, 9)),
    _event(12, "S4", "U1", "K1", "STOP", T(2024, 2, 12, 9, 2), seconds=119),
    _event(13, "S5", "U1", "K1", "PLAY", T(2024, 2, 13, 9)),
    _event(14, "S6", "U2", "K1", "PLAY", T(2024, 1, 14, 9)),
    _event(15, "S6", "U2", "K1", "STOP", T(2024, 1, 14, 9, 10), seconds=600),
    _event(16, "S7", "U2", "K1", "PLAY", T(2024, 1, 20, 9)),
    _event(17, "S7", "U2", "K1", "STOP", T(2024, 1, 20, 9, 10), seconds=600),
    _event(18, "S7", "U2", "K1", "RATE", T(2024, 1, 20, 9, 11), rating=None),
    _event(19, "S8", "U9", "K1", "PLAY", T(2024, 1, 21, 9)),
    _event(20, "S8", "U9", "K1", "STOP", T(2024, 1, 21, 9, 10), seconds=600),
]


def logs(spark, events=BASE_EVENTS):
    return spark.createDataFrame(list(events), LOG_SCHEMA)


def fact(spark, events=BASE_EVENTS, hist=BASE_HISTORY, cat_extra=(), one=False):
    cust, cat = customers(spark), catalog(spark, cat_extra)
    cust_rows = G.unkeyed(cust, G.CUSTOMER_COLUMNS, "customer_key")
    cat_rows = G.unkeyed(cat, G.CONTENT_COLUMNS, "content_key")
    # Logs of the unknown customer U9 stay, as the fact's inner join to customers drops them.
    if one:
        return G.fact_viewing_sessions_one_per_session(logs(spark, events), history(spark, hist), cust_rows, cat_rows,
                                                       keyed=False)
    return G.fact_viewing_sessions(logs(spark, events), history(spark, hist), cust_rows, cat_rows, cat, keyed=False)


def by_session(df):
    return sorted(((r.session_id, r.plan_key, r.watch_time_minutes, r.is_completed, r.rating, r.had_pause)
                   for r in df.collect()), key=repr)


EXPECTED = [
    ("S1", 2, Decimal("30.00"), 1, 5, 1),
    ("S2", 4, Decimal("29.98"), 0, None, 0),
    ("S3", 4, Decimal("2.00"), None, 3, 0),
    ("S7", 3, Decimal("10.00"), 0, None, 0),
]


def test_fact_rows(spark):
    assert by_session(fact(spark)) == EXPECTED


def test_one_per_session_matches_when_nothing_repeats(spark):
    assert by_session(fact(spark, one=True)) == EXPECTED


def test_kpis(spark):
    f = fact(spark)
    comp = K.completion_rate(f).first()
    assert (comp.sessions, comp.completed, comp.completion_rate) == (4, 1, 0.25)
    watch = K.avg_watch_time(f).first()
    assert watch.total_minutes == Decimal("71.98") and watch.avg_watch_time == pytest.approx(17.995)
    ret = {r.month: r for r in K.monthly_retention(f).collect()}
    assert (ret[D(2024, 2, 1)].active_prev, ret[D(2024, 2, 1)].retained) == (2, 1)
    churn = {r.month: r for r in K.churn_rate(f, history(spark)).collect()}
    assert (churn[D(2024, 2, 1)].paying_prev, churn[D(2024, 2, 1)].churned) == (3, 2)
    mrr = K.mrr(customers(spark), history(spark), D(2024, 2, 29)).first()
    assert (mrr.paying_customers, mrr.mrr) == (2, Decimal("31.98"))


def test_second_stop_and_rate_multiply(spark):
    extra = [_event(30, "S1", "U1", "K1", "STOP", T(2024, 1, 7, 20, 40), seconds=2400),
             _event(31, "S1", "U1", "K1", "RATE", T(2024, 1, 7, 20, 41), rating=4)]
    rows = [r for r in by_session(fact(spark, BASE_EVENTS + extra)) if r[0] == "S1"]
    assert len(rows) == 4
    one = [r for r in by_session(fact(spark, BASE_EVENTS + extra, one=True)) if r[0] == "S1"]
    assert one == [("S1", 2, Decimal("40.00"), 1, 4, 1)]


def test_same_day_change_takes_greatest_record(spark):
    hist = BASE_HISTORY + [("R6", "U1", "PREMIUM", "STANDARD", D(2024, 2, 10), "DOWNGRADE", "PAID")]
    plans = {r[0]: r[1] for r in by_session(fact(spark, hist=hist))}
    assert plans["S2"] == 3 and plans["S3"] == 3


def test_null_plan_never_falls_back(spark):
    hist = [r if r[0] != "R2" else ("R2", "U1", "BASIC", None, D(2024, 2, 10), "UPGRADE", "FAILED") for r in BASE_HISTORY]
    sessions = {r[0] for r in by_session(fact(spark, hist=hist))}
    assert sessions == {"S1", "S7"}


def test_repeated_content_id_multiplies_by_square(spark):
    extra = [("K2", "Beta Again", "Movie", None, None, None, 30, None, None, None, 0, None)]
    rows = [r for r in by_session(fact(spark, cat_extra=extra)) if r[0] == "S3"]
    assert len(rows) == 4


def test_unknown_device_gets_key_11(spark):
    events = [e if e[0] != "L006" else _event(6, "S2", "U1", "K1", "PLAY", T(2024, 2, 10, 9), device="SMART_WATCH")
              for e in BASE_EVENTS]
    events = [e if e[0] != "L016" else _event(16, "S7", "U2", "K1", "PLAY", T(2024, 1, 20, 9), device=None)
              for e in events]
    keys = {r.session_id: r.device_key for r in fact(spark, events).select("session_id", "device_key").collect()}
    assert keys["S2"] == 11 and keys["S7"] == 11 and keys["S1"] == 3


def test_keyed_dimensions_and_fact(spark):
    cust = customers(spark).unionByName(customers(spark).filter(F.col("customer_id") == "U1"))
    dim = G.dim_customer(cust).orderBy("customer_key").collect()
    assert [r.customer_key for r in dim] == [1, 2, 3, 4]
    assert [r.customer_id for r in dim] == ["U1", "U1", "U2", "U3"]
    cat = catalog(spark)
    keyed = G.fact_viewing_sessions(logs(spark), history(spark), G.dim_customer(customers(spark)), G.dim_content(cat), cat)
    rows = keyed.orderBy("viewing_session_key").collect()
    assert [r.viewing_session_key for r in rows] == [1, 2, 3, 4]
    assert [r.session_id for r in rows] == ["S1", "S2", "S3", "S7"]
    assert [r.customer_key for r in rows] == [1, 1, 1, 2]
    assert [r.content_key for r in rows] == [1, 1, 2, 1]


def test_repeated_record_on_one_day_has_one_open_interval(spark):
    day = dt.date(2024, 1, 1)
    history = spark.createDataFrame(
        [("C", "R", day, "BASIC", "NEW"), ("C", "R", day, "PREMIUM", "NEW")],
        "customer_id string, record_id string, change_date date, new_plan string, change_reason string")
    rows = customer_plan_intervals(history).collect()
    assert sorted((r.plan_name, r.valid_to) for r in rows if r.valid_to != day) == [("PREMIUM", None)] and len(rows) == 2


def test_padded_epoch_text_is_a_time(spark):
    text = spark.createDataFrame([("0001700000000",)], "t string")
    assert text.select(parse_event_timestamp("t")).first()[0] == dt.datetime(2023, 11, 14, 22, 13, 20)


def test_lifetime_value_counts_sessions_of_paid_months(spark):
    ids = spark.createDataFrame([("U1",), ("U2",), ("U3",), ("U4",)], "customer_id string")
    starts = [("U1", T(2024, 1, 7)), ("U1", T(2024, 2, 1)), ("U1", T(2024, 2, 2)), ("U3", T(2024, 1, 9)), ("U3", T(2024, 2, 9)),
              ("U4", T(2024, 1, 1))]
    sessions = spark.createDataFrame(starts, "customer_id string, session_start timestamp_ntz")
    got = customer_lifetime_value(ids, history(spark), sessions, D(2024, 1, 1), D(2024, 3, 1)).collect()
    assert sorted(map(tuple, got)) == [
        ("U1", 3, Decimal("7.99"), 1.0, 2),  # the failed upgrade is not charged
        ("U2", 3, Decimal("13.99"), 0.0, 1),
        ("U3", 1, Decimal("7.99"), 1.0, 2),
        ("U4", 0, Decimal("0.00"), None, 4),
    ]
