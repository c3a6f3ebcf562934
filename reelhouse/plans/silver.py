"""Silver layer: typed, cleansed tables built from the raw all-text exports.

Each table is described by a rulebook, an ordered mapping from silver column to a column
expression over the raw row. The silver tables, the per-column data-quality report and the
streaming ingest all apply the same rulebook, so a rule is written once. Every rule is a native
expression; an invalid value becomes NULL and its row stays.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse import schemas as S
from reelhouse.functions import mappings as M
from reelhouse.functions.parsing import (
    age_in_years, digits_int, in_range, null_future_dates, null_sentinel_dates, parse_event_timestamp,
    parse_mixed_date, plain_decimal, positive, signed_int,
)
from reelhouse.functions.text import clean_text, clean_upper, title_case, within_width
from reelhouse.sources.store import TableStore

# Reference date for ages and for rejecting future logins.
DEFAULT_AS_OF = dt.date(2025, 1, 1)
VALID_PRICES = ("0", "7.99", "13.99", "17.99")
RELEASE_YEARS = (1920, 2025)
EPISODE_MINUTES = (5, 240)
ORPHAN = "orphan"
TEST_ACCOUNT_PATTERN = r"(?i)^test($|[^\p{L}])"


def load_stamp(at: dt.datetime | None = None) -> Column:
    """One load time for every row of a load: ``at``, or the driver's clock once."""
    when = at or dt.datetime.now()
    return F.lit(when.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")


def email_local_part(email: str | Column) -> Column:
    return F.substring_index(clean_text(email), "@", 1)


def is_test_account(customer_id: str | Column = "customer_id", email: str | Column = "email") -> Column:
    """True when the id, or the e-mail's part before '@', is 'test' or 'test' plus a non-letter."""
    by_id = F.coalesce(clean_text(customer_id).rlike(TEST_ACCOUNT_PATTERN), F.lit(False))
    by_email = F.coalesce(email_local_part(email).rlike(TEST_ACCOUNT_PATTERN), F.lit(False))
    return by_id | by_email


def validate_price(c: str | Column) -> Column:
    value = plain_decimal(c)
    return F.when(value.isin(*[F.lit(p).cast("decimal(38,10)") for p in VALID_PRICES]), value.cast("decimal(10,2)"))


def valid_rating(event_type: str | Column, rating: str | Column) -> Column:
    is_rate = F.upper(clean_text(event_type)) == "RATE"
    r = clean_text(rating)
    return F.when(is_rate & r.rlike("^[1-5]$"), r.cast("int"))


def parse_birth_date(c: str | Column) -> Column:
    return null_sentinel_dates(parse_mixed_date(c))


# ---------------------------------------------------------------------------------------------
# Rulebooks: silver column -> expression over the raw columns.
# ---------------------------------------------------------------------------------------------

def customer_rules(as_of: dt.date = DEFAULT_AS_OF) -> dict[str, Column]:
    birth = parse_birth_date("birth_date")
    return {
        "customer_id": clean_upper("customer_id"),
        "first_name": within_width(clean_text("first_name"), 50),
        "last_name": within_width(clean_text("last_name"), 50),
        "email": within_width(clean_text("email"), 100),
        "birth_date": birth,
        "age": age_in_years(birth, as_of),
        "country": M.standardize_country("country"),
        "city": within_width(clean_text("city"), 50),
        "gender": M.standardize_gender("gender"),
        "signup_date": parse_mixed_date("signup_date"),
        "plan_name": M.standardize_plan("plan_name"),
        "plan_start_date": parse_mixed_date("plan_start_date"),
        "monthly_price": validate_price("monthly_price"),
        "is_active": M.normalize_boolean("is_active"),
        "last_login": null_future_dates(parse_mixed_date("last_login"), as_of),
    }


def history_rules() -> dict[str, Column]:
    new_plan = M.standardize_plan("new_plan")
    return {
        "record_id": clean_upper("record_id"),
        "customer_id": clean_upper("customer_id"),
        "old_plan": M.standardize_plan("old_plan"),
        "new_plan": new_plan,
        "change_date": parse_mixed_date("change_date"),
        "change_reason": M.keep_listed("change_reason", M.CHANGE_REASONS),
        "payment_status": F.upper(clean_text("payment_status")),
        "amount_charged": M.plan_price(new_plan),
        "payment_method": clean_text("payment_method"),
    }


def catalog_rules() -> dict[str, Column]:
    return {
        "content_id": clean_upper("content_id"),
        "title": title_case("title", 100),
        "content_type": M.standardize_content_type("content_type"),
        "genre": M.standardize_genre("genre"),
        "original_language": M.standardize_language("original_language"),
        "release_year": in_range(digits_int("release_year"), *RELEASE_YEARS),
        "avg_episode_duration_min": in_range(signed_int("avg_episode_duration_min"), *EPISODE_MINUTES),
        "total_episodes": digits_int("total_episodes"),
        "maturity_rating": M.standardize_maturity("maturity_rating"),
        "country_of_origin": M.standardize_country("country_of_origin"),
        "is_original": M.normalize_boolean("is_original"),
        "date_added_platform": parse_mixed_date("date_added_platform"),
    }


def log_rules() -> dict[str, Column]:
    return {
        "log_id": clean_upper("log_id"),
        "customer_id": clean_upper("customer_id"),
        "content_id": clean_upper("content_id"),
        "event_type": M.keep_listed("event_type", M.EVENT_TYPES),
        "event_timestamp": parse_event_timestamp("event_timestamp"),
        "device_code": clean_upper("device_code"),
        "session_id": clean_upper("session_id"),
        "duration_seconds": positive(digits_int("duration_seconds")),
        "rating_given": valid_rating("event_type", "rating_given"),
        "quality_stream": M.standardize_quality("quality_stream"),
        "ip_country": clean_upper("ip_country"),
        "app_version": clean_text("app_version"),
    }


RULEBOOKS = {
    S.CUSTOMERS: customer_rules,
    S.HISTORY: history_rules,
    S.CATALOG: catalog_rules,
    S.LOGS: log_rules,
}


def apply_rules(raw: DataFrame, rules: dict[str, Column], at: dt.datetime | None = None,
                stamp: bool = True) -> DataFrame:
    cols = [expr.alias(name) for name, expr in rules.items()]
    if stamp:
        cols.append(load_stamp(at).alias(S.STAMP))
    return raw.select(*cols)


# ---------------------------------------------------------------------------------------------
# Silver tables
# ---------------------------------------------------------------------------------------------

def silver_customers(raw: DataFrame, at: dt.datetime | None = None, as_of: dt.date = DEFAULT_AS_OF,
                     test_account: Column | None = None) -> DataFrame:
    """Typed customers with age, test accounts removed; repeated rows stay."""
    test = test_account if test_account is not None else is_test_account()
    return apply_rules(raw.filter(~test), customer_rules(as_of), at)


def silver_content_catalog(raw: DataFrame, at: dt.datetime | None = None) -> DataFrame:
    """Typed, standardized catalog; repeated content ids stay."""
    return apply_rules(raw, catalog_rules(), at)


def known_ids(df: DataFrame, column: str) -> DataFrame:
    """Distinct non-NULL ids of a parent table, for existence checks."""
    return df.select(F.col(column).alias(column)).filter(F.col(column).isNotNull()).distinct()


def flag_known(child: DataFrame, parents: dict[str, DataFrame]) -> DataFrame:
    """Add ``_known_<col>`` = 1 when the child's ``col`` is in the parent id set, else NULL.

    A left join with a distinct id set never multiplies rows, so the kept rows and the
    quarantined rows are complementary by construction.
    """
    for column, ids in parents.items():
        child = child.join(ids.withColumn(f"_known_{column}", F.lit(1)), column, "left")
    return child


def flag_orphans(cleansed: DataFrame, parents: dict[str, DataFrame]) -> DataFrame:
    """The rows with ``orphan``: 1 when one of their foreign keys has no parent, otherwise 0, and the keys' flags."""
    known = [F.col(f"_known_{c}").isNotNull() for c in parents]
    return flag_known(cleansed, parents).withColumn(ORPHAN, F.when(reduce(Column.__and__, known), 0).otherwise(1))


def split_orphans(cleansed: DataFrame, parents: dict[str, DataFrame], columns: list[str]) -> tuple[DataFrame, DataFrame]:
    """(rows whose foreign keys all have a parent, rows with some orphan key and the keys' flags)."""
    flagged = flag_orphans(cleansed, parents)
    return flagged.filter(F.col(ORPHAN) == 0).select(*columns), flagged.filter(F.col(ORPHAN) == 1)


def orphan_reason() -> Column:
    """Which parent an orphan event lacks: 'customer', 'content' or 'both'."""
    no_customer, no_content = F.col("_known_customer_id").isNull(), F.col("_known_content_id").isNull()
    return F.when(no_customer & no_content, "both").when(no_customer, "customer").when(no_content, "content")


def flagged_subscription_history(raw: DataFrame, customers: DataFrame, at: dt.datetime | None = None) -> DataFrame:
    """All cleansed plan changes; ``orphan`` is 1 where the customer is missing or unknown."""
    cleansed = apply_rules(raw, history_rules(), at)
    return flag_orphans(cleansed, {"customer_id": known_ids(customers, "customer_id")}).select(*cleansed.columns, ORPHAN)


def silver_subscription_history(raw: DataFrame, customers: DataFrame, at: dt.datetime | None = None) -> DataFrame:
    return kept_rows(flagged_subscription_history(raw, customers, at))


def flagged_viewing_logs(raw: DataFrame, customers: DataFrame, catalog: DataFrame, at: dt.datetime | None = None) -> DataFrame:
    """All cleansed player events; ``orphan`` is 1 where the customer or title is unknown, and ``reason`` says which."""
    cleansed = apply_rules(raw, log_rules(), at)
    parents = {"customer_id": known_ids(customers, "customer_id"), "content_id": known_ids(catalog, "content_id")}
    return flag_orphans(cleansed, parents).select(*cleansed.columns, ORPHAN, orphan_reason().alias("reason"))


def silver_viewing_logs(raw: DataFrame, customers: DataFrame, catalog: DataFrame,
                        at: dt.datetime | None = None) -> DataFrame:
    return kept_rows(flagged_viewing_logs(raw, customers, catalog, at))


def write_flagged(store: TableStore, run_id: str, table: str, flagged: DataFrame, id_column: str) -> None:
    """Write flagged rows once, as ``checked``; the silver and quarantine tables are views of its parts.

    Events also lie apart by type, so that a query for some types reads no others, and in buckets by session, so that
    sessions are put together without an exchange.
    """
    if "session_id" in flagged.columns:
        store.write(run_id, "checked", table, flagged, partition_by=(ORPHAN, "event_type"), bucket_by="session_id")
    else:
        store.write(run_id, "checked", table, flagged, partition_by=(ORPHAN,))
    source = store.name("checked", table)
    views = (("silver", 0, kept_rows(flagged), id_column), ("quarantine", 1, quarantined_rows(flagged), None))
    for layer, orphan, rows, ids in views:
        store.write_view(run_id, layer, table, f"SELECT {', '.join(rows.columns)} FROM {source} WHERE {ORPHAN} = {orphan}", ids)


def kept_rows(flagged: DataFrame) -> DataFrame:
    """The silver table: flagged rows that are no orphans."""
    return flagged.filter(F.col(ORPHAN) == 0).drop(ORPHAN, "reason")


def quarantined_rows(flagged: DataFrame) -> DataFrame:
    """The ids of flagged rows that are orphans, with the reason where there is more than one."""
    ids = [c for c in ("record_id", "log_id", "customer_id", "content_id", "reason") if c in flagged.columns]
    return flagged.filter(F.col(ORPHAN) == 1).select(*ids)


def test_accounts(raw_customers: DataFrame) -> DataFrame:
    """Raw (customer_id, email) pairs recognised as test accounts, with row counts and the match."""
    by_id = F.coalesce(clean_text("customer_id").rlike(TEST_ACCOUNT_PATTERN), F.lit(False))
    by_email = F.coalesce(email_local_part("email").rlike(TEST_ACCOUNT_PATTERN), F.lit(False))
    matched = F.when(by_id & by_email, "both").when(by_id, "id").otherwise("email")
    return (
        raw_customers.filter(by_id | by_email)
        .groupBy("customer_id", "email")
        .agg(F.count(F.lit(1)).alias("rows"), F.first(matched).alias("matched_on"))
    )


def conform_and_stamp(df: DataFrame, columns: list[str], widths: dict[str, int], at: dt.datetime) -> DataFrame:
    """Fixed column order and text widths (longer values become NULL) plus one load stamp."""
    cols = [within_width(F.col(c), widths[c]).alias(c) if c in widths else F.col(c) for c in columns]
    return df.select(*cols, load_stamp(at).alias(S.STAMP))
