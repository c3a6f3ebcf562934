"""Reference SQL (DuckDB dialect) for the silver tables, written independently of the Spark code.

``SILVER_CTES`` is a WITH-clause body that turns the four raw tables, registered under their
own names, into ``s_customers``, ``s_catalog``, ``s_history`` and ``s_logs`` (silver rows
without the load stamp) plus ``h_orphans`` and ``l_orphans``. Query-level reference SQL starts
with it. The tests run these texts in DuckDB and compare the results with the Spark jobs.
"""

from __future__ import annotations


def _date(x: str) -> str:
    return (
        f"(CASE WHEN regexp_matches({x}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') "
        f"THEN CASE WHEN {x} >= '0001' THEN try_strptime({x}, '%Y-%m-%d')::DATE END "
        f"WHEN regexp_matches({x}, '^[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}$') "
        f"AND right({x}, 4) >= '0001' THEN try_strptime({x}, '%d/%m/%Y')::DATE END)"
    )


def _plan(x: str) -> str:
    return f"(CASE WHEN upper({x}) IN ('FREE', 'BASIC', 'STANDARD', 'PREMIUM') THEN upper({x}) END)"


def _price(plan: str) -> str:
    return (f"(CASE {plan} WHEN 'FREE' THEN 0.00 WHEN 'BASIC' THEN 7.99 WHEN 'STANDARD' THEN 13.99 "
            f"WHEN 'PREMIUM' THEN 17.99 END)::DECIMAL(10,2)")


def _country(x: str) -> str:
    k = f"lower(strip_accents({x}))"
    return f"""(CASE
        WHEN {k} = 'uk' THEN 'GB'
        WHEN regexp_matches({k}, '^[a-z][a-z]$') THEN upper({k})
        WHEN {k} = 'france' THEN 'FR'
        WHEN {k} IN ('morocco', 'maroc') THEN 'MA'
        WHEN {k} = 'united kingdom' THEN 'GB'
        WHEN {k} IN ('united states', 'usa') THEN 'US'
        WHEN {k} IN ('germany', 'deutschland') THEN 'DE'
        WHEN {k} IN ('spain', 'espagne') THEN 'ES'
        WHEN {k} = 'senegal' THEN 'SN'
        WHEN {k} IN ('belgium', 'belgique') THEN 'BE'
        WHEN {k} = 'canada' THEN 'CA'
        WHEN {k} IN ('japan', 'japon') THEN 'JP'
        WHEN {k} IN ('south korea', 'coree du sud') THEN 'KR'
        WHEN {k} = 'brazil' THEN 'BR'
        WHEN {k} = 'italy' THEN 'IT'
        WHEN {k} = 'israel' THEN 'IL'
    END)"""


def _language(x: str) -> str:
    k = f"lower({x})"
    return f"""(CASE
        WHEN regexp_matches({k}, '^[a-z][a-z]$') THEN upper({k})
        WHEN {k} IN ('english', 'anglais') THEN 'EN'
        WHEN {k} IN ('french', 'français', 'francais') THEN 'FR'
        WHEN {k} IN ('spanish', 'espagnol') THEN 'ES'
        WHEN {k} IN ('korean', 'coréen', 'coreen') THEN 'KO'
        WHEN {k} IN ('japanese', 'japonais') THEN 'JA'
        WHEN {k} IN ('german', 'allemand') THEN 'DE'
        WHEN {k} IN ('italian', 'italien') THEN 'IT'
        WHEN {k} IN ('portuguese', 'portugais') THEN 'PT'
        WHEN {k} IN ('hebrew', 'hébreu') THEN 'HE'
    END)"""


def _bool(x: str) -> str:
    return f"(CASE WHEN lower({x}) IN ('true', '1', 'yes') THEN 1 WHEN lower({x}) IN ('false', '0', 'no') THEN 0 END)"


def _t(c: str) -> str:
    return f"nullif(trim({c}), '')"


def _title(x: str) -> str:
    words = f"list_transform(string_split({x}, ' '), lambda w: upper(w[1]) || lower(w[2:]))"
    return f"(CASE WHEN length(array_to_string({words}, ' ')) <= 100 THEN array_to_string({words}, ' ') END)"


_GENRES = ["Action", "Action/Anime", "Animation", "Comedy", "Crime", "Documentary", "Drama", "Fantasy",
           "Fantasy/Anime", "Horror", "Romance", "Sci-Fi", "Thriller", "Thriller/Anime"]


def _genre(x: str) -> str:
    cases = " ".join(f"WHEN lower({x}) = '{g.lower()}' THEN '{g}'" for g in _GENRES)
    return f"(CASE {cases} END)"


_AS_OF = "DATE '2025-01-01'"

SILVER_CTES = f"""
rc AS (
  SELECT upper({_t('customer_id')}) AS customer_id, {_t('first_name')} AS first_name, {_t('last_name')} AS last_name,
         {_t('email')} AS email, {_t('birth_date')} AS bd, {_t('country')} AS country, {_t('city')} AS city,
         {_t('gender')} AS gender, {_t('signup_date')} AS sd, {_t('plan_name')} AS pn, {_t('plan_start_date')} AS psd,
         {_t('monthly_price')} AS mp, {_t('is_active')} AS ia, {_t('last_login')} AS ll
  FROM crm_customers
  WHERE NOT (coalesce(regexp_matches(lower({_t('customer_id')}), '^test($|[^\\p{{L}}])'), false)
          OR coalesce(regexp_matches(lower(split_part({_t('email')}, '@', 1)), '^test($|[^\\p{{L}}])'), false))
),
rc2 AS (
  SELECT *, CASE WHEN {_date('bd')} <> DATE '1900-01-01' THEN {_date('bd')} END AS birth_date FROM rc
),
s_customers AS (
  SELECT customer_id,
         CASE WHEN length(first_name) <= 50 THEN first_name END AS first_name,
         CASE WHEN length(last_name) <= 50 THEN last_name END AS last_name,
         CASE WHEN length(email) <= 100 THEN email END AS email,
         birth_date,
         CASE WHEN birth_date <= {_AS_OF} THEN
           (year({_AS_OF}) - year(birth_date)
            - CASE WHEN month(birth_date) > 1 OR (month(birth_date) = 1 AND day(birth_date) > 1) THEN 1 ELSE 0 END)::INTEGER
         END AS age,
         {_country('country')} AS country,
         CASE WHEN length(city) <= 50 THEN city END AS city,
         CASE WHEN lower(gender) IN ('m', 'male', 'homme') THEN 'M'
              WHEN lower(gender) IN ('f', 'female', 'femme') THEN 'F'
              WHEN lower(gender) IN ('other', 'autre') THEN 'Other' END AS gender,
         {_date('sd')} AS signup_date,
         {_plan('pn')} AS plan_name,
         {_date('psd')} AS plan_start_date,
         CASE WHEN regexp_matches(mp, '^[+-]?[0-9]+([.][0-9]+)?$') AND TRY_CAST(mp AS DECIMAL(38,10)) IN (0, 7.99, 13.99, 17.99)
              THEN TRY_CAST(mp AS DECIMAL(38,10))::DECIMAL(10,2) END AS monthly_price,
         {_bool('ia')} AS is_active,
         CASE WHEN {_date('ll')} <= {_AS_OF} THEN {_date('ll')} END AS last_login
  FROM rc2
),
s_catalog AS (
  SELECT upper({_t('content_id')}) AS content_id,
         {_title(_t('title'))} AS title,
         CASE WHEN lower(strip_accents({_t('content_type')})) IN ('series', 'serie') THEN 'Series'
              WHEN lower(strip_accents({_t('content_type')})) IN ('movie', 'film') THEN 'Movie' END AS content_type,
         {_genre(_t('genre'))} AS genre,
         {_language(_t('original_language'))} AS original_language,
         CASE WHEN regexp_matches({_t('release_year')}, '^[0-9]+$') AND TRY_CAST({_t('release_year')} AS INTEGER) BETWEEN 1920 AND 2025
              THEN TRY_CAST({_t('release_year')} AS INTEGER) END AS release_year,
         CASE WHEN regexp_matches({_t('avg_episode_duration_min')}, '^[+-]?[0-9]+$')
               AND TRY_CAST({_t('avg_episode_duration_min')} AS INTEGER) BETWEEN 5 AND 240
              THEN TRY_CAST({_t('avg_episode_duration_min')} AS INTEGER) END AS avg_episode_duration_min,
         CASE WHEN regexp_matches({_t('total_episodes')}, '^[0-9]+$') THEN TRY_CAST({_t('total_episodes')} AS INTEGER) END AS total_episodes,
         CASE regexp_replace(upper({_t('maturity_rating')}), '[^A-Z0-9]', '', 'g')
              WHEN 'PG' THEN 'PG' WHEN 'PG13' THEN 'PG-13' WHEN 'TV14' THEN 'TV-14' WHEN 'TVMA' THEN 'TV-MA'
              WHEN 'TVG' THEN 'TV-G' END AS maturity_rating,
         {_country(_t('country_of_origin'))} AS country_of_origin,
         {_bool(_t('is_original'))} AS is_original,
         {_date(_t('date_added_platform'))} AS date_added_platform
  FROM erp_content_catalog
),
customer_ids AS (SELECT DISTINCT customer_id FROM s_customers WHERE customer_id IS NOT NULL),
content_ids AS (SELECT DISTINCT content_id FROM s_catalog WHERE content_id IS NOT NULL),
h_all AS (
  SELECT upper({_t('record_id')}) AS record_id, upper({_t('customer_id')}) AS customer_id,
         {_plan(_t('old_plan'))} AS old_plan, {_plan(_t('new_plan'))} AS new_plan,
         {_date(_t('change_date'))} AS change_date,
         CASE WHEN upper({_t('change_reason')}) IN ('NEW', 'UPGRADE', 'DOWNGRADE', 'CANCEL', 'REACTIVATE')
              THEN upper({_t('change_reason')}) END AS change_reason,
         upper({_t('payment_status')}) AS payment_status,
         {_price(_plan(_t('new_plan')))} AS amount_charged,
         {_t('payment_method')} AS payment_method
  FROM crm_subscription_history
),
s_history AS (SELECT * FROM h_all WHERE customer_id IN (SELECT customer_id FROM customer_ids)),
h_orphans AS (SELECT record_id, customer_id FROM h_all
              WHERE customer_id IS NULL OR customer_id NOT IN (SELECT customer_id FROM customer_ids)),
l_all AS (
  SELECT upper({_t('log_id')}) AS log_id, upper({_t('customer_id')}) AS customer_id,
         upper({_t('content_id')}) AS content_id,
         CASE WHEN upper({_t('event_type')}) IN ('PLAY', 'PAUSE', 'RESUME', 'STOP', 'RATE') THEN upper({_t('event_type')}) END AS event_type,
         CASE
           WHEN regexp_matches({_t('event_timestamp')}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[ T][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}$')
             THEN try_strptime(replace({_t('event_timestamp')}, 'T', ' '), '%Y-%m-%d %H:%M:%S')
           WHEN regexp_matches({_t('event_timestamp')}, '^[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}} [0-9]{{1,2}}:[0-9]{{2}}$')
             THEN try_strptime({_t('event_timestamp')}, '%d/%m/%Y %H:%M')
           WHEN regexp_matches({_t('event_timestamp')}, '^[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}} [0-9]{{1,2}}:[0-9]{{2}}:[0-9]{{2}}$')
             THEN try_strptime({_t('event_timestamp')}, '%d/%m/%Y %H:%M:%S')
           WHEN regexp_matches({_t('event_timestamp')}, '^[0-9]+$') AND length({_t('event_timestamp')}) <= 12
             THEN make_timestamp(TRY_CAST({_t('event_timestamp')} AS BIGINT) * 1000000)
         END AS event_timestamp,
         upper({_t('device_code')}) AS device_code,
         upper({_t('session_id')}) AS session_id,
         CASE WHEN regexp_matches({_t('duration_seconds')}, '^[0-9]+$') AND TRY_CAST({_t('duration_seconds')} AS INTEGER) > 0
              THEN TRY_CAST({_t('duration_seconds')} AS INTEGER) END AS duration_seconds,
         CASE WHEN upper({_t('event_type')}) = 'RATE' AND regexp_matches({_t('rating_given')}, '^[1-5]$')
              THEN TRY_CAST({_t('rating_given')} AS INTEGER) END AS rating_given,
         CASE WHEN upper({_t('quality_stream')}) IN ('SD', 'HD', '4K') THEN upper({_t('quality_stream')}) END AS quality_stream,
         upper({_t('ip_country')}) AS ip_country,
         {_t('app_version')} AS app_version
  FROM erp_viewing_logs
),
s_logs AS (SELECT * FROM l_all WHERE customer_id IN (SELECT customer_id FROM customer_ids)
                                 AND content_id IN (SELECT content_id FROM content_ids)),
l_orphans AS (
  SELECT log_id, customer_id, content_id,
         CASE WHEN (customer_id IS NULL OR customer_id NOT IN (SELECT customer_id FROM customer_ids))
               AND (content_id IS NULL OR content_id NOT IN (SELECT content_id FROM content_ids)) THEN 'both'
              WHEN customer_id IS NULL OR customer_id NOT IN (SELECT customer_id FROM customer_ids) THEN 'customer'
              ELSE 'content' END AS reason
  FROM l_all
  WHERE customer_id IS NULL OR customer_id NOT IN (SELECT customer_id FROM customer_ids)
     OR content_id IS NULL OR content_id NOT IN (SELECT content_id FROM content_ids)
)"""


def with_silver(query: str) -> str:
    """A complete statement: the silver CTEs followed by more CTEs and/or the final SELECT."""
    return f"WITH {SILVER_CTES}\n{query}"


SILVER_CUSTOMERS_SQL = with_silver("SELECT * FROM s_customers")
SILVER_CONTENT_CATALOG_SQL = with_silver("SELECT * FROM s_catalog")
SILVER_SUBSCRIPTION_HISTORY_SQL = with_silver("SELECT * FROM s_history")
SILVER_VIEWING_LOGS_SQL = with_silver("SELECT * FROM s_logs")
ORPHAN_SUBSCRIPTION_RECORDS_SQL = with_silver("SELECT * FROM h_orphans")
ORPHAN_VIEWING_EVENTS_SQL = with_silver("SELECT * FROM l_orphans")


def _profile(sources: list[tuple[str, str]], expr_of, name: str) -> str:
    """Distinct raw values of the given (table, column) pairs with one rule applied."""
    union = " UNION ".join(f"SELECT {col} AS raw_value FROM {table}" for table, col in sources)
    return f"SELECT raw_value, {expr_of(_t('raw_value'))} AS {name} FROM (SELECT DISTINCT raw_value FROM ({union}))"


STANDARDIZE_COUNTRIES_SQL = _profile([("crm_customers", "country"), ("erp_content_catalog", "country_of_origin")],
                                     _country, "country_code")
STANDARDIZE_LANGUAGES_SQL = _profile([("erp_content_catalog", "original_language")], _language, "language")
NORMALIZE_BOOLEANS_SQL = _profile([("crm_customers", "is_active"), ("erp_content_catalog", "is_original")], _bool, "flag")
STANDARDIZE_GENRES_SQL = _profile([("erp_content_catalog", "genre")], _genre, "genre")
TITLE_CASE_TITLES_SQL = _profile([("erp_content_catalog", "title")], _title, "title")

CHURN_COMPLETE_CASES_SQL = """
SELECT * FROM churn_examples
WHERE total_sessions IS NOT NULL AND avg_watch_time IS NOT NULL AND NOT isnan(avg_watch_time)
  AND completion_rate IS NOT NULL AND NOT isnan(completion_rate) AND avg_rating IS NOT NULL AND NOT isnan(avg_rating)
  AND total_pauses IS NOT NULL AND had_upgrade IS NOT NULL AND had_downgrade IS NOT NULL
  AND had_failed_payment IS NOT NULL AND is_churn IS NOT NULL"""

CHURN_TRAIN_TEST_SPLIT_SQL = f"""
SELECT customer_id, bucket, CASE WHEN bucket < 20 THEN 'test' ELSE 'train' END AS split FROM (
  SELECT customer_id, (('0x' || substr(md5('42:' || customer_id), 1, 8))::UBIGINT % 100)::INTEGER AS bucket
  FROM ({CHURN_COMPLETE_CASES_SQL}))"""


def _gender(x: str) -> str:
    return (f"(CASE WHEN lower({x}) IN ('m', 'male', 'homme') THEN 'M' WHEN lower({x}) IN ('f', 'female', 'femme') "
            f"THEN 'F' WHEN lower({x}) IN ('other', 'autre') THEN 'Other' END)")


def _quality(x: str) -> str:
    return f"(CASE WHEN upper({x}) IN ('SD', 'HD', '4K') THEN upper({x}) END)"


def _content_type(x: str) -> str:
    k = f"lower(strip_accents({x}))"
    return f"(CASE WHEN {k} IN ('series', 'serie') THEN 'Series' WHEN {k} IN ('movie', 'film') THEN 'Movie' END)"


def _maturity(x: str) -> str:
    k = f"regexp_replace(upper({x}), '[^A-Z0-9]', '', 'g')"
    return (f"(CASE {k} WHEN 'PG' THEN 'PG' WHEN 'PG13' THEN 'PG-13' WHEN 'TV14' THEN 'TV-14' "
            f"WHEN 'TVMA' THEN 'TV-MA' WHEN 'TVG' THEN 'TV-G' END)")


def _int_in(pattern: str, lo: int | None, hi: int | None):
    def rule(x: str) -> str:
        bound = f" AND TRY_CAST({x} AS INTEGER) BETWEEN {lo} AND {hi}" if lo is not None else ""
        return f"(CASE WHEN regexp_matches({x}, '{pattern}'){bound} THEN TRY_CAST({x} AS INTEGER) END)"
    return rule


def _positive_seconds(x: str) -> str:
    return f"(CASE WHEN regexp_matches({x}, '^[0-9]+$') AND TRY_CAST({x} AS INTEGER) > 0 THEN TRY_CAST({x} AS INTEGER) END)"


def _price(x: str) -> str:
    return (f"(CASE WHEN regexp_matches({x}, '^[+-]?[0-9]+([.][0-9]+)?$') AND TRY_CAST({x} AS DECIMAL(38,10)) "
            f"IN (0, 7.99, 13.99, 17.99) THEN TRY_CAST({x} AS DECIMAL(38,10))::DECIMAL(10,2) END)")


STANDARDIZE_GENDERS_SQL = _profile([("crm_customers", "gender")], _gender, "gender")
STANDARDIZE_QUALITY_SQL = _profile([("erp_viewing_logs", "quality_stream")], _quality, "quality")
STANDARDIZE_CONTENT_TYPES_SQL = _profile([("erp_content_catalog", "content_type")], _content_type, "content_type")
STANDARDIZE_MATURITY_SQL = _profile([("erp_content_catalog", "maturity_rating")], _maturity, "maturity_rating")
VALIDATE_RELEASE_YEARS_SQL = _profile([("erp_content_catalog", "release_year")], _int_in("^[0-9]+$", 1920, 2025),
                                      "release_year")
VALIDATE_EPISODE_DURATIONS_SQL = _profile([("erp_content_catalog", "avg_episode_duration_min")],
                                          _int_in("^[+-]?[0-9]+$", 5, 240), "avg_episode_duration_min")
VALIDATE_DURATIONS_SQL = _profile([("erp_viewing_logs", "duration_seconds")], _positive_seconds, "duration_seconds")
VALIDATE_PRICES_SQL = _profile([("crm_customers", "monthly_price")], _price, "monthly_price")
STANDARDIZE_PLANS_SQL = f"""
SELECT raw_value, plan_name, CASE plan_name WHEN 'FREE' THEN 1 WHEN 'BASIC' THEN 2 WHEN 'STANDARD' THEN 3
       WHEN 'PREMIUM' THEN 4 END AS plan_key
FROM ({_profile([("crm_customers", "plan_name"), ("crm_subscription_history", "old_plan"),
                 ("crm_subscription_history", "new_plan")], _plan, "plan_name")})"""


def _timestamp(x: str) -> str:
    return f"""(CASE
      WHEN regexp_matches({x}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[ T][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}$')
        THEN try_strptime(replace({x}, 'T', ' '), '%Y-%m-%d %H:%M:%S')
      WHEN regexp_matches({x}, '^[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}} [0-9]{{1,2}}:[0-9]{{2}}$')
        THEN try_strptime({x}, '%d/%m/%Y %H:%M')
      WHEN regexp_matches({x}, '^[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}} [0-9]{{1,2}}:[0-9]{{2}}:[0-9]{{2}}$')
        THEN try_strptime({x}, '%d/%m/%Y %H:%M:%S')
      WHEN regexp_matches({x}, '^[0-9]+$') AND length({x}) <= 12 THEN make_timestamp(TRY_CAST({x} AS BIGINT) * 1000000)
    END)"""


def _birth(x: str) -> str:
    return f"(CASE WHEN {_date(x)} <> DATE '1900-01-01' THEN {_date(x)} END)"


CLEAN_EVENT_TIMESTAMPS_SQL = _profile([("erp_viewing_logs", "event_timestamp")], _timestamp, "event_time")

CLEAN_DATES_SQL = " UNION ALL ".join(
    f"SELECT '{label}' AS column_name, raw_value, {rule(_t('raw_value'))} AS parsed_date "
    f"FROM (SELECT DISTINCT {col} AS raw_value FROM {table})"
    for label, table, col, rule in [
        ("birth_date", "crm_customers", "birth_date", _birth),
        ("signup_date", "crm_customers", "signup_date", _date),
        ("plan_start_date", "crm_customers", "plan_start_date", _date),
        ("last_login", "crm_customers", "last_login", _date),
        ("change_date", "crm_subscription_history", "change_date", _date),
        ("date_added_platform", "erp_content_catalog", "date_added_platform", _date),
    ])

DERIVE_CUSTOMER_AGE_SQL = f"""
SELECT raw_value, birth_date,
       CASE WHEN birth_date <= {_AS_OF} THEN (year({_AS_OF}) - year(birth_date)
         - CASE WHEN (month(birth_date), day(birth_date)) > (1, 1) THEN 1 ELSE 0 END)::INTEGER END AS age
FROM (SELECT raw_value, {_birth(_t('raw_value'))} AS birth_date
      FROM (SELECT DISTINCT birth_date AS raw_value FROM crm_customers))"""

NULL_FUTURE_LOGINS_SQL = f"""
SELECT raw_value, CASE WHEN d <= {_AS_OF} THEN d END AS last_login, CASE WHEN d > {_AS_OF} THEN 1 ELSE 0 END AS is_future
FROM (SELECT raw_value, {_date(_t('raw_value'))} AS d FROM (SELECT DISTINCT last_login AS raw_value FROM crm_customers))"""

VALIDATE_RATINGS_SQL = f"""
SELECT event_type, rating_given,
       CASE WHEN upper({_t('event_type')}) = 'RATE' AND regexp_matches({_t('rating_given')}, '^[1-5]$')
            THEN TRY_CAST({_t('rating_given')} AS INTEGER) END AS rating
FROM (SELECT DISTINCT event_type, rating_given FROM erp_viewing_logs)"""
