"""Text cleansing expressions: trimming, blanks, accents, widths and title case."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accented Latin letters and the plain letters they fold to, position by position.
_ACCENTED = "àáâãäåçèéêëìíîïñòóôõöùúûüýÿÀÁÂÃÄÅÇÈÉÊËÌÍÎÏÑÒÓÔÕÖÙÚÛÜÝ"
_PLAIN = "aaaaaaceeeeiiiinooooouuuuyyAAAAAACEEEEIIIINOOOOOUUUUY"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_text(c: str | Column) -> Column:
    """Trim spaces; an empty or all-space value becomes NULL."""
    return F.nullif(F.trim(col_of(c)), F.lit(""))


def clean_upper(c: str | Column) -> Column:
    """Trimmed, upper-cased text; blank is NULL. Used for ids and codes."""
    return F.upper(clean_text(c))


def fold_key(c: str | Column, accents: bool = False) -> Column:
    """Lookup key: trimmed and lower-cased, optionally with accents folded to plain letters."""
    key = F.lower(clean_text(c))
    if accents:
        key = F.translate(key, _ACCENTED.lower(), _PLAIN.lower())
    return key


def within_width(c: str | Column, width: int) -> Column:
    """The value when it has at most ``width`` characters, else NULL."""
    c = col_of(c)
    return F.when(F.char_length(c) <= width, c)


def title_case(c: str | Column, width: int | None = 100) -> Column:
    """Each space-separated word gets an upper-case first letter and lower-case rest.

    Every word is treated alike, short ones included; inner spaces are kept. A result longer
    than ``width`` characters is NULL.
    """
    titled = F.initcap(clean_text(c))
    return within_width(titled, width) if width is not None else titled
