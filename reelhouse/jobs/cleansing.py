"""Cleansing jobs: the silver tables, their quarantines, and per-rule value profiles.

Each job reads the raw exports from a folder of Parquet files and returns a DataFrame.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse import schemas as S
from reelhouse.functions import mappings as M
from reelhouse.functions.parsing import (
    age_in_years, digits_int, in_range, null_future_dates, parse_event_timestamp, parse_mixed_date, plain_decimal,
    positive, signed_int,
)
from reelhouse.functions.text import clean_text, clean_upper, title_case
from reelhouse.plans import profiles as P
from reelhouse.plans import silver as SV
from reelhouse.plans.context import Warehouse, read_raw_table
from reelhouse.session import scratch_path
from reelhouse.sources.store import TableStore, new_run_id

AS_OF = SV.DEFAULT_AS_OF
# Load time used where a job must give the same stamp on every run.
FIXED_LOAD_TIME = dt.datetime(2025, 1, 1)


def _raw(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    return read_raw_table(spark, source_dir, table)


# silver tables ------------------------------------------------------------------------------

def _write_silver(spark: SparkSession, source_dir: str, table: str, layer: str = "silver") -> DataFrame:
    """Write a cleansed table, and its rejected orphans to ``quarantine``; returns the stored ``layer``."""
    wh = Warehouse.from_parquet(spark, source_dir, persist_silver=False)
    store, run_id = TableStore(spark, scratch_path(spark, "cleansed")), new_run_id()
    if table in (S.HISTORY, S.LOGS):
        flagged = wh.flagged_history if table == S.HISTORY else wh.flagged_logs
        SV.write_flagged(store, run_id, table, flagged, S.RAW_COLUMNS[table][0])
    else:
        store.write(run_id, "silver", table, wh.silver_customers if table == S.CUSTOMERS else wh.silver_catalog)
    return store.read(layer, table)


def silver_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write and return typed, cleansed customers with age; test accounts removed."""
    return _write_silver(spark, source_dir, S.CUSTOMERS)


def silver_content_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write and return typed, standardized catalog rows."""
    return _write_silver(spark, source_dir, S.CATALOG)


def silver_subscription_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write and return typed plan changes with official amounts; changes of unknown customers are set apart."""
    return _write_silver(spark, source_dir, S.HISTORY)


def silver_viewing_logs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write and return typed player events with valid measures; events of unknown customers or titles are set apart."""
    return _write_silver(spark, source_dir, S.LOGS)


def orphan_subscription_records(spark: SparkSession, source_dir: str) -> DataFrame:
    """Plan changes written to quarantine because their customer is unknown."""
    return _write_silver(spark, source_dir, S.HISTORY, "quarantine")


def orphan_viewing_events(spark: SparkSession, source_dir: str) -> DataFrame:
    """Player events written to quarantine because their customer or title is unknown, with the reason."""
    return _write_silver(spark, source_dir, S.LOGS, "quarantine")


def test_accounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw customer rows recognised as test accounts, by id or e-mail."""
    return SV.test_accounts(_raw(spark, source_dir, S.CUSTOMERS))


def conform_and_stamp(spark: SparkSession, source_dir: str) -> DataFrame:
    """Customer text in fixed order and widths with one load stamp (the conforming step alone)."""
    raw = _raw(spark, source_dir, S.CUSTOMERS)
    columns = ["customer_id", "first_name", "last_name", "email", "country", "city", "gender", "plan_name"]
    trimmed = raw.select(*[(clean_upper(c) if c == "customer_id" else clean_text(c)).alias(c) for c in columns])
    return SV.conform_and_stamp(trimmed, columns, S.TEXT_WIDTHS[S.CUSTOMERS], FIXED_LOAD_TIME)


def align_amounts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each change's charged amount replaced by its plan's price, flagging raw amounts that differed."""
    raw = _raw(spark, source_dir, S.HISTORY)
    amount = M.plan_price(M.standardize_plan("new_plan"))
    raw_value = plain_decimal("amount_charged")
    return raw.select(
        clean_upper("record_id").alias("record_id"),
        F.col("amount_charged").alias("raw_amount"),
        amount.alias("amount_charged"),
        F.when(raw_value == amount, 1).otherwise(0).alias("was_aligned"),
    )


# value profiles -----------------------------------------------------------------------------

def _profile(spark, source_dir, sources, name, rule) -> DataFrame:
    pairs = [(_raw(spark, source_dir, t), c) for t, c in sources]
    return P.value_profile(pairs, {name: rule})


def clean_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct raw value of every date column and the date it reads as."""
    cust = _raw(spark, source_dir, S.CUSTOMERS)
    hist = _raw(spark, source_dir, S.HISTORY)
    cat = _raw(spark, source_dir, S.CATALOG)
    return P.labelled_profile([
        ("birth_date", cust, "birth_date", SV.parse_birth_date),
        ("signup_date", cust, "signup_date", parse_mixed_date),
        ("plan_start_date", cust, "plan_start_date", parse_mixed_date),
        ("last_login", cust, "last_login", parse_mixed_date),
        ("change_date", hist, "change_date", parse_mixed_date),
        ("date_added_platform", cat, "date_added_platform", parse_mixed_date),
    ], "parsed_date")


def clean_event_timestamps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct raw event time and the wall-clock time it reads as."""
    return _profile(spark, source_dir, [(S.LOGS, "event_timestamp")], "event_time", parse_event_timestamp)


def derive_customer_age(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct raw birth date, the cleansed date and the age at the reference date."""
    values = P.distinct_values([(_raw(spark, source_dir, S.CUSTOMERS), "birth_date")])
    birth = SV.parse_birth_date(F.col("raw_value"))
    return values.select("raw_value", birth.alias("birth_date"),
                         age_in_years(birth, AS_OF).alias("age"))


def null_future_logins(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct raw last-login value, kept only when not after the load date."""
    values = P.distinct_values([(_raw(spark, source_dir, S.CUSTOMERS), "last_login")])
    parsed = parse_mixed_date(F.col("raw_value"))
    return values.select(
        "raw_value", null_future_dates(parsed, AS_OF).alias("last_login"),
        F.when(parsed > F.lit(AS_OF), 1).otherwise(0).alias("is_future"),
    )


def normalize_booleans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct raw active/original flag and its 0/1 value."""
    return _profile(spark, source_dir, [(S.CUSTOMERS, "is_active"), (S.CATALOG, "is_original")],
                    "flag", M.normalize_boolean)


def standardize_countries(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct raw country and its two-letter code."""
    return _profile(spark, source_dir, [(S.CUSTOMERS, "country"), (S.CATALOG, "country_of_origin")],
                    "country_code", M.standardize_country)


def standardize_genders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct raw gender and its standard form."""
    return _profile(spark, source_dir, [(S.CUSTOMERS, "gender")], "gender", M.standardize_gender)


def standardize_plans(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct raw plan name and its standard name and key."""
    pairs = [(_raw(spark, source_dir, S.CUSTOMERS), "plan_name"), (_raw(spark, source_dir, S.HISTORY), "old_plan"),
             (_raw(spark, source_dir, S.HISTORY), "new_plan")]
    values = P.distinct_values(pairs)
    plan = M.standardize_plan(F.col("raw_value"))
    return values.select("raw_value", plan.alias("plan_name"), M.plan_key(plan).cast("int").alias("plan_key"))


def validate_prices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct raw monthly price and the official price it stands for, if any."""
    return _profile(spark, source_dir, [(S.CUSTOMERS, "monthly_price")], "monthly_price", SV.validate_price)


def validate_durations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct raw duration and the positive whole seconds it stands for, if any."""
    return _profile(spark, source_dir, [(S.LOGS, "duration_seconds")], "duration_seconds",
                    lambda c: positive(digits_int(c)))


def validate_ratings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct (event type, raw rating) pair and the valid rating, if any."""
    raw = _raw(spark, source_dir, S.LOGS)
    pairs = raw.select("event_type", "rating_given").distinct()
    return pairs.select("event_type", "rating_given",
                        SV.valid_rating(F.col("event_type"), F.col("rating_given")).alias("rating"))


def standardize_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct raw stream quality and its standard label."""
    return _profile(spark, source_dir, [(S.LOGS, "quality_stream")], "quality", M.standardize_quality)


def title_case_titles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct raw title in title case."""
    return _profile(spark, source_dir, [(S.CATALOG, "title")], "title", lambda c: title_case(c, 100))


def standardize_content_types(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct raw content type as Series or Movie."""
    return _profile(spark, source_dir, [(S.CATALOG, "content_type")], "content_type", M.standardize_content_type)


def standardize_genres(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct raw genre mapped to the closed genre list."""
    return _profile(spark, source_dir, [(S.CATALOG, "genre")], "genre", M.standardize_genre)


def standardize_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct raw language and its ISO code."""
    return _profile(spark, source_dir, [(S.CATALOG, "original_language")], "language", M.standardize_language)


def validate_release_years(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct raw release year, kept when in range."""
    return _profile(spark, source_dir, [(S.CATALOG, "release_year")], "release_year",
                    lambda c: in_range(digits_int(c), *SV.RELEASE_YEARS))


def validate_episode_durations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct raw episode length, kept when in range."""
    return _profile(spark, source_dir, [(S.CATALOG, "avg_episode_duration_min")], "avg_episode_duration_min",
                    lambda c: in_range(signed_int(c), *SV.EPISODE_MINUTES))


def standardize_maturity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each distinct raw maturity rating and its standard label."""
    return _profile(spark, source_dir, [(S.CATALOG, "maturity_rating")], "maturity_rating", M.standardize_maturity)


# quality reports ----------------------------------------------------------------------------

def data_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per raw column: rows, missing, invalid and valid values under the silver rules."""
    raw = {t: _raw(spark, source_dir, t) for t in S.SOURCE_TABLES}
    return P.data_quality_report(raw)


def repeated_id_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ids repeated in the silver tables, how often, and whether the copies are identical."""
    wh = Warehouse.from_parquet(spark, source_dir, persist_silver=False)
    return P.repeated_ids([
        (S.CUSTOMERS, wh.silver_customers, "customer_id"),
        (S.CATALOG, wh.silver_catalog, "content_id"),
        (S.HISTORY, wh.silver_history, "record_id"),
        (S.LOGS, wh.silver_logs, "log_id"),
    ])
