"""Table layouts: the raw export columns and the typed silver schemas.

Raw exports bind columns by position and hold every value as text. Silver tables are typed, keep
the raw column names, and end with the load stamp ``dwh_create_date``.
"""

from __future__ import annotations

from pyspark.sql import types as T

CUSTOMERS = "crm_customers"
HISTORY = "crm_subscription_history"
CATALOG = "erp_content_catalog"
LOGS = "erp_viewing_logs"
CHURN_EXAMPLES = "churn_examples"

# The four exports in the order the loader reads them.
SOURCE_TABLES = (CUSTOMERS, HISTORY, CATALOG, LOGS)

RAW_COLUMNS: dict[str, tuple[str, ...]] = {
    CUSTOMERS: (
        "customer_id", "first_name", "last_name", "email", "birth_date", "country", "city",
        "gender", "signup_date", "plan_name", "plan_start_date", "monthly_price", "is_active",
        "last_login",
    ),
    HISTORY: (
        "record_id", "customer_id", "old_plan", "new_plan", "change_date", "change_reason",
        "payment_status", "amount_charged", "payment_method",
    ),
    CATALOG: (
        "content_id", "title", "content_type", "genre", "original_language", "release_year",
        "avg_episode_duration_min", "total_episodes", "maturity_rating", "country_of_origin",
        "is_original", "date_added_platform",
    ),
    LOGS: (
        "log_id", "customer_id", "content_id", "event_type", "event_timestamp", "device_code",
        "session_id", "duration_seconds", "rating_given", "quality_stream", "ip_country",
        "app_version",
    ),
}


def raw_schema(table: str) -> T.StructType:
    """All-text schema of a raw export; columns bind by position."""
    return T.StructType([T.StructField(c, T.StringType(), True) for c in RAW_COLUMNS[table]])


STAMP = "dwh_create_date"

SILVER_SCHEMAS: dict[str, str] = {
    CUSTOMERS: (
        "customer_id string, first_name string, last_name string, email string, birth_date date, "
        "age int, country string, city string, gender string, signup_date date, plan_name string, "
        "plan_start_date date, monthly_price decimal(10,2), is_active int, last_login date, "
        "dwh_create_date timestamp_ntz"
    ),
    HISTORY: (
        "record_id string, customer_id string, old_plan string, new_plan string, change_date date, "
        "change_reason string, payment_status string, amount_charged decimal(10,2), "
        "payment_method string, dwh_create_date timestamp_ntz"
    ),
    CATALOG: (
        "content_id string, title string, content_type string, genre string, "
        "original_language string, release_year int, avg_episode_duration_min int, "
        "total_episodes int, maturity_rating string, country_of_origin string, is_original int, "
        "date_added_platform date, dwh_create_date timestamp_ntz"
    ),
    LOGS: (
        "log_id string, customer_id string, content_id string, event_type string, "
        "event_timestamp timestamp_ntz, device_code string, session_id string, "
        "duration_seconds int, rating_given int, quality_stream string, ip_country string, "
        "app_version string, dwh_create_date timestamp_ntz"
    ),
}

# Declared text widths of the silver tables, in characters. Longer values become NULL.
TEXT_WIDTHS: dict[str, dict[str, int]] = {
    CUSTOMERS: {
        "customer_id": 50, "first_name": 50, "last_name": 50, "email": 100, "country": 5,
        "city": 50, "gender": 10, "plan_name": 20,
    },
    HISTORY: {
        "record_id": 20, "customer_id": 20, "old_plan": 20, "new_plan": 20, "change_reason": 20,
        "payment_status": 10, "payment_method": 20,
    },
    CATALOG: {
        "content_id": 20, "title": 100, "content_type": 20, "genre": 50, "original_language": 5,
        "maturity_rating": 10, "country_of_origin": 5,
    },
    LOGS: {
        "log_id": 20, "customer_id": 20, "content_id": 20, "event_type": 10, "device_code": 20,
        "session_id": 20, "quality_stream": 5, "ip_country": 5, "app_version": 10,
    },
}
