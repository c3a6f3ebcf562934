"""Standardizing lookups for coded text columns.

Each rule folds the raw value to a lookup key (trimmed, lower-cased, and for some rules with
accents folded) and looks it up in a literal map with ``try_element_at``, so an unknown value is
NULL instead of an error. Callers can pass an extended map.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelhouse.functions.text import clean_text, fold_key

# Country names (English, French and local spellings, compared without case or accents) and
# their ISO 3166 two-letter codes. Two-letter values map to themselves, upper-cased, except UK.
COUNTRY_NAMES: dict[str, str] = {
    "france": "FR",
    "morocco": "MA", "maroc": "MA",
    "united kingdom": "GB", "uk": "GB",
    "united states": "US", "usa": "US",
    "germany": "DE", "deutschland": "DE",
    "spain": "ES", "espagne": "ES",
    "senegal": "SN",
    "belgium": "BE", "belgique": "BE",
    "canada": "CA",
    "japan": "JP", "japon": "JP",
    "south korea": "KR", "coree du sud": "KR",
    "brazil": "BR",
    "italy": "IT",
    "israel": "IL",
}

# Language names in English and French, compared without case, and their ISO 639-1 codes.
LANGUAGE_NAMES: dict[str, str] = {
    "english": "EN", "anglais": "EN",
    "french": "FR", "français": "FR", "francais": "FR",
    "spanish": "ES", "espagnol": "ES",
    "korean": "KO", "coréen": "KO", "coreen": "KO",
    "japanese": "JA", "japonais": "JA",
    "german": "DE", "allemand": "DE",
    "italian": "IT", "italien": "IT",
    "portuguese": "PT", "portugais": "PT",
    "hebrew": "HE", "hébreu": "HE",
}

# Gender spellings in English and French.
GENDERS: dict[str, str] = {
    "m": "M", "male": "M", "homme": "M",
    "f": "F", "female": "F", "femme": "F",
    "other": "Other", "autre": "Other",
}

# The four plans in key order, with their official monthly prices.
PLANS: tuple[tuple[int, str, str], ...] = (
    (1, "FREE", "0.00"),
    (2, "BASIC", "7.99"),
    (3, "STANDARD", "13.99"),
    (4, "PREMIUM", "17.99"),
)
PLAN_KEYS: dict[str, int] = {name: key for key, name, _ in PLANS}
PLAN_PRICES: dict[str, str] = {name: price for _, name, price in PLANS}

# Content types, compared without case or accents.
CONTENT_TYPES: dict[str, str] = {"series": "Series", "serie": "Series", "movie": "Movie", "film": "Movie"}

# The closed list of genre labels.
GENRES: tuple[str, ...] = (
    "Action", "Action/Anime", "Animation", "Comedy", "Crime", "Documentary", "Drama", "Fantasy",
    "Fantasy/Anime", "Horror", "Romance", "Sci-Fi", "Thriller", "Thriller/Anime",
)

# Maturity ratings keyed by their letters and digits only, upper-cased.
MATURITY: dict[str, str] = {"PG": "PG", "PG13": "PG-13", "TV14": "TV-14", "TVMA": "TV-MA", "TVG": "TV-G"}

STREAM_QUALITIES: tuple[str, ...] = ("SD", "HD", "4K")

# Boolean spellings for the active and original flags.
BOOLEANS: dict[str, int] = {"true": 1, "1": 1, "yes": 1, "false": 0, "0": 0, "no": 0}

EVENT_TYPES: tuple[str, ...] = ("PLAY", "PAUSE", "RESUME", "STOP", "RATE")
CHANGE_REASONS: tuple[str, ...] = ("NEW", "UPGRADE", "DOWNGRADE", "CANCEL", "REACTIVATE")


def literal_map(mapping: dict) -> Column:
    return F.create_map(*chain.from_iterable((F.lit(k), F.lit(v)) for k, v in mapping.items()))


def lookup(key: Column, mapping: dict) -> Column:
    """The mapped value of ``key``, NULL when the key is NULL or unlisted."""
    return F.try_element_at(literal_map(mapping), key)


def standardize_country(c: str | Column, names: dict[str, str] = COUNTRY_NAMES) -> Column:
    key = fold_key(c, accents=True)
    return F.when(key.rlike("^[a-z]{2}$") & (key != "uk"), F.upper(key)).otherwise(lookup(key, names))


def standardize_language(c: str | Column, names: dict[str, str] = LANGUAGE_NAMES) -> Column:
    key = fold_key(c)
    return F.when(key.rlike("^[a-z]{2}$"), F.upper(key)).otherwise(lookup(key, names))


def standardize_gender(c: str | Column, spellings: dict[str, str] = GENDERS) -> Column:
    return lookup(fold_key(c), spellings)


def standardize_plan(c: str | Column) -> Column:
    return lookup(fold_key(c), {name.lower(): name for _, name, _ in PLANS})


def plan_key(plan_name: Column) -> Column:
    return lookup(plan_name, PLAN_KEYS)


def plan_price(plan_name: Column) -> Column:
    """Official monthly price of a standardized plan name, as decimal(10,2)."""
    return lookup(plan_name, PLAN_PRICES).cast("decimal(10,2)")


def standardize_content_type(c: str | Column, spellings: dict[str, str] = CONTENT_TYPES) -> Column:
    return lookup(fold_key(c, accents=True), spellings)


def standardize_genre(c: str | Column, genres: tuple[str, ...] = GENRES) -> Column:
    return lookup(fold_key(c), {g.lower(): g for g in genres})


def standardize_maturity(c: str | Column, ratings: dict[str, str] = MATURITY) -> Column:
    key = F.regexp_replace(F.upper(clean_text(c)), "[^A-Z0-9]", "")
    return lookup(key, ratings)


def standardize_quality(c: str | Column) -> Column:
    key = F.upper(clean_text(c))
    return F.when(key.isin(*STREAM_QUALITIES), key)


def normalize_boolean(c: str | Column) -> Column:
    return lookup(fold_key(c), BOOLEANS).cast("int")


def keep_listed(c: str | Column, allowed: tuple[str, ...]) -> Column:
    """Upper-cased value when it is one of ``allowed``, else NULL."""
    key = F.upper(clean_text(c))
    return F.when(key.isin(*allowed), key)
