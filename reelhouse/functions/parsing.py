"""Parsers for dirty numeric, date and timestamp text.

Every parser returns NULL for text it cannot read and never raises, so it is safe under ANSI
mode. Patterns are checked with a regular expression before any conversion.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelhouse.functions.text import clean_text

ISO_DATE = r"^\d{4}-\d{2}-\d{2}$"
DAY_FIRST_DATE = r"^\d{1,2}/\d{1,2}/\d{4}$"
ISO_TIMESTAMP = r"^(\d{4})-(\d{2})-(\d{2})[ T](\d{2}):(\d{2}):(\d{2})$"
DAY_FIRST_TIMESTAMP = r"^(\d{1,2})/(\d{1,2})/(\d{4}) (\d{1,2}):(\d{2})(:\d{2})?$"
DIGITS = r"^\d+$"
SIGNED_INTEGER = r"^[+-]?\d+$"
PLAIN_DECIMAL = r"^[+-]?\d+(\.\d+)?$"
# Largest epoch second that is still inside year 9999.
_MAX_EPOCH_SECONDS = 253402300799


def parse_mixed_date(c: str | Column) -> Column:
    """Read ``yyyy-MM-dd`` or day-first ``d/M/yyyy`` text naming a real calendar day."""
    s = clean_text(c)
    return (
        F.when(s.rlike(ISO_DATE), F.try_to_date(s, "yyyy-MM-dd"))
        .when(s.rlike(DAY_FIRST_DATE), F.try_to_date(s, "d/M/yyyy"))
    )


def null_sentinel_dates(d: Column, sentinels: tuple[dt.date, ...] = (dt.date(1900, 1, 1),)) -> Column:
    """NULL for placeholder dates such as 1900-01-01."""
    return F.when(~d.isin([F.lit(x) for x in sentinels]), d)


def null_future_dates(d: Column, as_of: dt.date) -> Column:
    """NULL for dates after ``as_of``."""
    return F.when(d <= F.lit(as_of), d)


def parse_event_timestamp(c: str | Column) -> Column:
    """Read ISO, day-first European or Unix-second text into a zone-free wall-clock time.

    ``yyyy-MM-dd HH:mm:ss`` and ``yyyy-MM-ddTHH:mm:ss`` read as given; ``d/M/yyyy H:mm`` and
    ``d/M/yyyy H:mm:ss`` read day first; digits only are seconds since 1970-01-01 UTC. The text
    must match one pattern exactly; European text is rewritten to ISO order with one regular
    expression, and the zone-free cast rejects impossible dates and times.
    """
    s = clean_text(c)
    iso = F.regexp_replace(s, "T", " ").try_cast("timestamp_ntz")
    eu = F.regexp_replace(s, DAY_FIRST_TIMESTAMP, "$3-$2-$1 $4:$5$6").try_cast("timestamp_ntz")
    seconds = s.try_cast("bigint")
    epoch = F.when(
        seconds <= F.lit(_MAX_EPOCH_SECONDS),
        F.timestamp_add("SECOND", seconds, F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")),
    )
    return (
        F.when(s.rlike(ISO_TIMESTAMP), iso)
        .when(s.rlike(DAY_FIRST_TIMESTAMP), eu)
        .when(s.rlike(DIGITS), epoch)
    )


def digits_int(c: str | Column) -> Column:
    """The 32-bit integer when the trimmed text is digits only, else NULL."""
    s = clean_text(c)
    return F.when(s.rlike(DIGITS), s.try_cast("int"))


def signed_int(c: str | Column) -> Column:
    """The integer when the trimmed text is an optionally signed whole number, else NULL."""
    s = clean_text(c)
    return F.when(s.rlike(SIGNED_INTEGER), s.try_cast("int"))


def plain_decimal(c: str | Column, type_name: str = "decimal(38,10)") -> Column:
    """A plain decimal number (sign, digits, optional point and digits); a comma is not a point."""
    s = clean_text(c)
    return F.when(s.rlike(PLAIN_DECIMAL), s.try_cast(type_name))


def positive(c: Column) -> Column:
    return F.when(c > 0, c)


def in_range(c: Column, lo: int, hi: int) -> Column:
    """The value when it lies in ``lo..hi`` inclusive."""
    return F.when(c.between(lo, hi), c)


def age_in_years(birth: Column, as_of: dt.date) -> Column:
    """Completed years from ``birth`` to ``as_of``; NULL for a NULL or later birth date.

    A 29 February birthday counts as reached on 1 March in common years.
    """
    ref = F.lit(as_of)
    years = F.year(ref) - F.year(birth)
    not_reached = (F.month(ref) < F.month(birth)) | (
        (F.month(ref) == F.month(birth)) & (F.dayofmonth(ref) < F.dayofmonth(birth))
    )
    age = years - F.when(not_reached, 1).otherwise(0)
    return F.when(birth <= ref, age.cast("int"))


__all__ = [
    "parse_mixed_date", "null_sentinel_dates", "null_future_dates",
    "parse_event_timestamp", "digits_int", "signed_int", "plain_decimal", "positive", "in_range",
    "age_in_years",
]
