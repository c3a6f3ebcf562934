"""Cleansing expressions on made-up raw values, including blanks, junk and edge dates."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from reelhouse.functions import mappings as M
from reelhouse.functions.parsing import age_in_years, parse_event_timestamp, parse_mixed_date
from reelhouse.functions.text import title_case
from reelhouse.plans import silver as SV


def apply(spark, fn, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return dict(df.select("v", fn(F.col("v")).alias("out")).collect())


def test_dates(spark):
    got = apply(spark, parse_mixed_date, ["2022-01-05", "5/1/2022", "05/01/2022", "31/02/2022", "29/02/2024",
                                          "29/02/2023", "2022-1-5", "n/a", "0000-00-00", "  2021-12-31 ", "", None])
    assert got["2022-01-05"] == dt.date(2022, 1, 5)
    assert got["5/1/2022"] == got["05/01/2022"] == dt.date(2022, 1, 5)
    assert got["29/02/2024"] == dt.date(2024, 2, 29)
    assert got["  2021-12-31 "] == dt.date(2021, 12, 31)
    for bad in ["31/02/2022", "29/02/2023", "2022-1-5", "n/a", "0000-00-00", "", None]:
        assert got[bad] is None


def test_birth_date_placeholder(spark):
    got = apply(spark, SV.parse_birth_date, ["1900-01-01", "01/01/1900", "1950-06-01"])
    assert got["1900-01-01"] is None and got["01/01/1900"] is None and got["1950-06-01"] == dt.date(1950, 6, 1)


def test_age_counts_leap_day_birthdays_from_march(spark):
    df = spark.createDataFrame([(dt.date(2000, 2, 29),), (dt.date(2000, 1, 1),), (dt.date(2000, 1, 2),),
                                (dt.date(2030, 1, 1),), (None,)], "b date")
    got = [r.a for r in df.select(age_in_years(F.col("b"), dt.date(2025, 1, 1)).alias("a")).collect()]
    assert got == [24, 25, 24, None, None]
    leap = spark.createDataFrame([(dt.date(2000, 2, 29),)], "b date")
    assert leap.select(age_in_years(F.col("b"), dt.date(2023, 2, 28)).alias("a")).first().a == 22
    assert leap.select(age_in_years(F.col("b"), dt.date(2023, 3, 1)).alias("a")).first().a == 23


def test_event_timestamps(spark):
    got = apply(spark, parse_event_timestamp, ["2022-01-05 10:11:12", "2022-01-05T10:11:12", "5/1/2022 9:05",
                                               "05/01/2022 09:05:07", "31/02/2022 10:00", "1632938465",
                                               "2022-01-05 25:00:00", "abc", "", None])
    assert got["2022-01-05 10:11:12"] == got["2022-01-05T10:11:12"] == dt.datetime(2022, 1, 5, 10, 11, 12)
    assert got["5/1/2022 9:05"] == dt.datetime(2022, 1, 5, 9, 5)
    assert got["05/01/2022 09:05:07"] == dt.datetime(2022, 1, 5, 9, 5, 7)
    assert got["1632938465"] == dt.datetime(2021, 9, 29, 18, 1, 5)
    for bad in ["31/02/2022 10:00", "2022-01-05 25:00:00", "abc", "", None]:
        assert got[bad] is None


def test_country_language_gender(spark):
    countries = apply(spark, M.standardize_country, ["fr", " France ", "UK", "United Kingdom", "Corée du Sud",
                                                     "SÉNÉGAL", "usa", "Unknown", "", "zz", None])
    assert countries == {"fr": "FR", " France ": "FR", "UK": "GB", "United Kingdom": "GB", "Corée du Sud": "KR",
                         "SÉNÉGAL": "SN", "usa": "US", "Unknown": None, "": None, "zz": "ZZ", None: None}
    langs = apply(spark, M.standardize_language, ["en", "Anglais", "Coréen", "japonais", "Klingon", ""])
    assert langs == {"en": "EN", "Anglais": "EN", "Coréen": "KO", "japonais": "JA", "Klingon": None, "": None}
    genders = apply(spark, M.standardize_gender, ["Homme", "femme", "AUTRE", "X", " m "])
    assert genders == {"Homme": "M", "femme": "F", "AUTRE": "Other", "X": None, " m ": "M"}


def test_catalog_codes(spark):
    assert apply(spark, M.standardize_maturity, ["tvma", "TV MA", "pg-13", "TV-PG", "R", ""]) == {
        "tvma": "TV-MA", "TV MA": "TV-MA", "pg-13": "PG-13", "TV-PG": None, "R": None, "": None}
    assert apply(spark, M.standardize_content_type, ["Série", "serie", "FILM", "docu"]) == {
        "Série": "Series", "serie": "Series", "FILM": "Movie", "docu": None}
    assert apply(spark, M.standardize_genre, ["sci-fi", "THRILLER/ANIME", "Western"]) == {
        "sci-fi": "Sci-Fi", "THRILLER/ANIME": "Thriller/Anime", "Western": None}
    assert apply(spark, M.normalize_boolean, ["TRUE", "no", "1", "y", "t", ""]) == {
        "TRUE": 1, "no": 0, "1": 1, "y": None, "t": None, "": None}


def test_prices_and_plans(spark):
    got = apply(spark, SV.validate_price, ["0", "0.00", "13.990", "7,99", "-7.99", "9.99", "free", ""])
    assert got == {"0": Decimal("0.00"), "0.00": Decimal("0.00"), "13.990": Decimal("13.99"), "7,99": None,
                   "-7.99": None, "9.99": None, "free": None, "": None}
    assert apply(spark, M.standardize_plan, [" premium ", "Std", "Gold", ""]) == {
        " premium ": "PREMIUM", "Std": None, "Gold": None, "": None}


def test_title_case_is_idempotent(spark):
    got = apply(spark, lambda c: title_case(c), ["the lord of  the rings", "ÉCOLE élan", "x" * 101, "  "])
    assert got["the lord of  the rings"] == "The Lord Of  The Rings"
    assert got["ÉCOLE élan"] == "École Élan"
    assert got["x" * 101] is None and got["  "] is None
    again = apply(spark, lambda c: title_case(c), [got["the lord of  the rings"]])
    assert again == {got["the lord of  the rings"]: got["the lord of  the rings"]}


def test_test_account_rule(spark):
    df = spark.createDataFrame([("TEST_1", "a@x"), ("c1", "test.9@x"), ("c2", "testy@x"), ("c3", "TEST@x"),
                                ("c4", "tester@x"), ("test", None), ("c5", None)], "customer_id string, email string")
    flagged = {r.customer_id for r in df.filter(SV.is_test_account()).collect()}
    assert flagged == {"TEST_1", "c1", "c3", "test"}


def test_ratings_only_on_rate_events(spark):
    df = spark.createDataFrame([("RATE", "4"), (" rate ", "5"), ("RATE", "4.0"), ("RATE", "6"), ("PLAY", "3"),
                                ("RATE", None)], "e string, r string")
    got = [row.x for row in df.select(SV.valid_rating(F.col("e"), F.col("r")).alias("x")).collect()]
    assert got == [4, 5, None, None, None, None]
