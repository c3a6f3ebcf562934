"""Gold layer: five dimensions and two facts over the silver tables.

Dimension and fact keys are dense 1..N numbers in business-id order, valid within one refresh.
The two literal dimensions (plans and devices) are small fixed tables; facts resolve them with
literal lookups instead of joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.functions import mappings as M
from reelhouse.functions.calendar import calendar_columns, completion_flag, date_key, watch_minutes
from reelhouse.operators.history import as_of_lookup, validity_intervals
from reelhouse.operators.keys import with_surrogate_key
from reelhouse.plans import sessions as SX

# Device codes with their key, category, operating system and description; unknown codes get
# the UNKNOWN member, key 11.
DEVICES: tuple[tuple[int, str, str, str, str], ...] = (
    (1, "MOB_IOS", "Mobile", "iOS", "Apple iPhone"),
    (2, "MOB_AND", "Mobile", "Android", "Samsung, Xiaomi, Huawei"),
    (3, "PC_WIN", "Desktop", "Windows", "Chrome, Edge, Firefox"),
    (4, "PC_MAC", "Desktop", "macOS", "Safari, Chrome"),
    (5, "TV_AND", "TV", "Android TV", "Sony, Philips, TCL"),
    (6, "TV_SAM", "TV", "Tizen", "Samsung Smart TV"),
    (7, "TV_LG", "TV", "webOS", "LG Smart TV"),
    (8, "TV_FIRE", "TV", "Fire OS", "Amazon Fire TV Stick"),
    (9, "TAB_IOS", "Tablet", "iPadOS", "Apple iPad"),
    (10, "TAB_AND", "Tablet", "Android", "Samsung Tab, Lenovo"),
    (11, "UNKNOWN", "Inconnu", "Inconnu", "Appareil non identifié"),
)
UNKNOWN_DEVICE_KEY = 11
DEVICE_KEYS = {code: key for key, code, *_ in DEVICES}
DEVICE_CATEGORIES = {key: cat for key, _, cat, *_ in DEVICES}

CUSTOMER_COLUMNS = [
    "customer_id", "first_name", "last_name", "email", "birth_date", "age", "gender", "country", "city",
    "signup_date", "is_active", "last_login",
]
CONTENT_COLUMNS = [
    "content_id", "title", "content_type", "genre", "original_language", "release_year",
    "avg_episode_duration_min", "total_episodes", "maturity_rating", "country_of_origin", "is_original",
    "date_added_platform",
]
FACT_SESSION_COLUMNS = [
    "viewing_session_key", "date_key", "customer_key", "customer_id", "content_key", "device_key", "plan_key",
    "session_id", "watch_time_minutes", "is_completed", "rating", "had_pause", "session_start", "peak_hour",
]
FACT_SUBSCRIPTION_COLUMNS = [
    "subscription_key", "date_key", "customer_key", "customer_id", "new_plan_key", "old_plan_key", "record_id",
    "change_date", "change_reason", "payment_status", "amount_charged", "payment_method", "is_churn",
    "is_upgrade", "is_downgrade", "is_new_customer", "is_reactivation", "is_payment_failed",
]


def dim_subscription_plan(spark: SparkSession) -> DataFrame:
    rows = [(key, name, price, key) for key, name, price in M.PLANS]
    return spark.createDataFrame(rows, "plan_key int, plan_name string, monthly_price string, plan_tier int") \
        .withColumn("monthly_price", F.col("monthly_price").cast("decimal(10,2)"))


def dim_device(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(
        list(DEVICES), "device_key int, device_code string, device_category string, os string, description string"
    )


def device_key(code_col: str = "device_code"):
    return F.coalesce(M.lookup(F.col(code_col), DEVICE_KEYS), F.lit(UNKNOWN_DEVICE_KEY)).cast("int")


def device_category(key_col: str = "device_key"):
    return M.lookup(F.col(key_col), DEVICE_CATEGORIES)


def dim_date(logs: DataFrame, history: DataFrame, customers: DataFrame) -> DataFrame:
    """Calendar rows for every date observed in events, changes, signups and plan starts."""
    observed = (
        logs.select(F.to_date("event_timestamp").alias("full_date"))
        .unionByName(history.select(F.col("change_date").alias("full_date")))
        .unionByName(customers.select(F.col("signup_date").alias("full_date")))
        .unionByName(customers.select(F.col("plan_start_date").alias("full_date")))
        .filter(F.col("full_date").isNotNull())
        .distinct()
    )
    d = F.col("full_date")
    return observed.select(date_key(d).alias("date_key"), d, *calendar_columns(d))


def row_hash(columns: list[str]):
    """Stable tie-break among rows that share a business id."""
    return F.xxhash64(*[F.col(c) for c in columns])


def dim_customer(customers: DataFrame) -> DataFrame:
    """Keyed customer profile; repeated ids keep one key per row; NULL ids come last."""
    keyed = with_surrogate_key(customers.select(*CUSTOMER_COLUMNS), ["customer_id"], "customer_key")
    return keyed.select("customer_key", *CUSTOMER_COLUMNS)


def dim_content(catalog: DataFrame) -> DataFrame:
    keyed = with_surrogate_key(catalog.select(*CONTENT_COLUMNS), ["content_id"], "content_key")
    return keyed.select("content_key", *CONTENT_COLUMNS)


def unkeyed(df: DataFrame, columns: list[str], key: str) -> DataFrame:
    """The dimension's rows with a NULL key, for measures that never read the key."""
    return df.select(F.lit(None).cast("bigint").alias(key), *columns)


def plan_intervals(history: DataFrame) -> DataFrame:
    return validity_intervals(
        history.select("customer_id", "change_date", "record_id", "new_plan", "change_reason"),
        key="customer_id", date_col="change_date", tiebreak="record_id", payload=["new_plan", "change_reason"],
    )


def _session_measures() -> list:
    return [
        date_key(F.col("session_start")).alias("date_key"),
        watch_minutes(F.col("duration_seconds")).alias("watch_time_minutes"),
        completion_flag(F.col("duration_seconds"), F.col("avg_episode_duration_min")).alias("is_completed"),
        F.hour("session_start").alias("peak_hour"),
    ]


def _finish_sessions(df: DataFrame, keyed: bool, carry: list[str] | None = None) -> DataFrame:
    """Fact columns in order; ``carry`` keeps extra columns (such as content attributes)."""
    carry = list(carry or [])
    out = df.select(
        "customer_key", "customer_id", "content_key", device_key().alias("device_key"),
        M.plan_key(F.col("new_plan")).cast("int").alias("plan_key"), "session_id", "rating", "had_pause",
        "session_start", *_session_measures(), *carry,
    )
    cols = [c for c in FACT_SESSION_COLUMNS if c != "viewing_session_key"] + carry
    if keyed:
        keyed_df = with_surrogate_key(out.select(*cols), ["session_id"], "viewing_session_key")
        return keyed_df.select(*FACT_SESSION_COLUMNS, *carry)
    return out.select(F.lit(None).cast("bigint").alias("viewing_session_key"), *cols)


def with_customer_and_plan(sessions: DataFrame, customers: DataFrame, history: DataFrame) -> DataFrame:
    """Keep sessions of known customers who have a change on or before the start date with a plan.

    The two small tables meet first, so sessions join on their customer only once and Spark can deal a customer
    with very many sessions to several tasks.
    """
    known = plan_intervals(history).join(customers, "customer_id")
    found = as_of_lookup(sessions, "customer_id", F.to_date("session_start"), known, key="customer_id",
                         keep=["new_plan", *(c for c in customers.columns if c != "customer_id")], how="inner")
    return found.filter(F.col("new_plan").isNotNull())


def fact_viewing_sessions(logs: DataFrame, history: DataFrame, customer_dim: DataFrame,
                          content_dim: DataFrame, catalog: DataFrame, keyed: bool = True,
                          carry: list[str] | None = None) -> DataFrame:
    """Valid sessions with dimension keys, the plan in force and the watch measures.

    Multiplicities follow the assembly: plays x valid stops x max(1, ratings), times the rows of
    the customer's id in ``customer_dim``, of the content id in ``content_dim`` and again of the
    content id in ``catalog`` (which gives the episode length).
    """
    sessions = SX.assemble_sessions(logs)
    customers = customer_dim.select("customer_id", "customer_key")
    with_plan = with_customer_and_plan(sessions, customers, history)
    lengths = catalog.select("content_id", "avg_episode_duration_min")
    contents = content_dim.select("content_id", "content_key").join(lengths, "content_id", "inner")
    full = with_plan.join(contents, "content_id", "inner")
    return _finish_sessions(full, keyed, carry)


def first_rows(dim: DataFrame, id_col: str, key_col: str, columns: list[str], hash_columns: list[str]) -> DataFrame:
    """One row per id: the row with the smallest key, or with the smallest row hash when unkeyed.

    Keys are assigned in (id, row hash) order, so both choices pick the same row.
    """
    order = F.struct(F.col(key_col), row_hash(hash_columns))
    payload = F.struct(*[F.col(c) for c in [key_col] + columns if c != id_col])
    return (
        dim.filter(F.col(id_col).isNotNull())
        .groupBy(id_col)
        .agg(F.min_by(payload, order).alias("_r"))
        .select(id_col, "_r.*")
    )


def fact_viewing_sessions_one_per_session(logs: DataFrame, history: DataFrame, customer_dim: DataFrame,
                                          content_dim: DataFrame, keyed: bool = True,
                                          carry: list[str] | None = None) -> DataFrame:
    """Exactly one row per valid session; repeated customer or content ids do not multiply.

    ``carry`` names extra columns to keep: ``content_id``, any dim_content attribute or any
    dim_customer attribute, taken from the same first rows that give the keys.
    """
    return sessions_to_fact(SX.assemble_one_per_session(logs), history, customer_dim, content_dim, keyed, carry)


def sessions_to_fact(sessions: DataFrame, history: DataFrame, customer_dim: DataFrame, content_dim: DataFrame,
                     keyed: bool = True, carry: list[str] | None = None) -> DataFrame:
    """One-row-per-session fact rows from assembled sessions (see ``assemble_one_per_session``)."""
    carry = list(carry or [])
    cust_extra = [c for c in carry if c in CUSTOMER_COLUMNS and c != "customer_id"]
    cont_extra = [c for c in carry if c in CONTENT_COLUMNS and c not in ("content_id", "avg_episode_duration_min")]
    customers = first_rows(customer_dim, "customer_id", "customer_key", cust_extra, CUSTOMER_COLUMNS)
    contents = first_rows(content_dim, "content_id", "content_key", ["avg_episode_duration_min"] + cont_extra,
                          CONTENT_COLUMNS)
    with_plan = with_customer_and_plan(sessions, customers, history)
    full = with_plan.join(contents, "content_id", "inner")
    return _finish_sessions(full, keyed, carry)


def subscription_flags() -> list:
    reason, status = F.col("change_reason"), F.col("payment_status")

    def flag(cond):
        return F.when(cond, 1).otherwise(0)

    return [
        flag(reason == "CANCEL").alias("is_churn"),
        flag(reason == "UPGRADE").alias("is_upgrade"),
        flag(reason == "DOWNGRADE").alias("is_downgrade"),
        flag(reason == "NEW").alias("is_new_customer"),
        flag(reason == "REACTIVATE").alias("is_reactivation"),
        flag(status == "FAILED").alias("is_payment_failed"),
    ]


def fact_subscriptions(history: DataFrame, customer_dim: DataFrame, keyed: bool = True) -> DataFrame:
    """Plan changes with customer, date and both plan keys, and six 0/1 flags."""
    customers = customer_dim.select("customer_id", "customer_key")
    joined = history.filter(F.col("new_plan").isNotNull()).join(customers, "customer_id", "inner")
    out = joined.select(
        date_key(F.col("change_date")).alias("date_key"), "customer_key", "customer_id",
        M.plan_key(F.col("new_plan")).cast("int").alias("new_plan_key"),
        M.plan_key(F.col("old_plan")).cast("int").alias("old_plan_key"),
        "record_id", "change_date", "change_reason", "payment_status", "amount_charged", "payment_method",
        *subscription_flags(),
    )
    cols = FACT_SUBSCRIPTION_COLUMNS[1:]
    if keyed:
        return with_surrogate_key(out, ["record_id"], "subscription_key").select(*FACT_SUBSCRIPTION_COLUMNS)
    return out.select(F.lit(None).cast("bigint").alias("subscription_key"), *cols)
