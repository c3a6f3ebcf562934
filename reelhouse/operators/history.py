"""Change-history operators: latest change per key, validity intervals and as-of lookups.

A change history has one row per change with a date, a tie-break id and a payload, and no end
date. Same-day changes are resolved by the greatest tie-break id. Every operator first reduces
the history to one winner per (key, day), so the per-key window that follows holds at most one
row per calendar day, whatever the skew of the key.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: str, order: list[str], payload: list[str],
                   as_of: dt.date | None = None, date_col: str | None = None) -> DataFrame:
    """The row with the greatest ``order`` tuple per ``key``, optionally up to ``as_of``.

    One ``groupBy`` taking the maximum of a struct led by the order columns: partial aggregation
    runs map-side, so a hot key never gathers all of its rows in one task. NULL payload values
    are kept as they are.
    """
    if as_of is not None:
        df = df.filter(F.col(date_col or order[0]) <= F.lit(as_of))
    df = df.filter(F.col(key).isNotNull())
    # The payload breaks remaining ties, so repeated ids with different content resolve the same
    # way on every run.
    cols = [c for c in order + payload if c != key]
    winner = F.max(F.struct(*[F.col(c) for c in cols]))
    return df.groupBy(key).agg(winner.alias("_w")).select(key, "_w.*")


def day_winners(history: DataFrame, key: str, date_col: str, tiebreak: str, payload: list[str]) -> DataFrame:
    """One change per (key, date): the greatest by (``tiebreak``, payload...)."""
    cols = [tiebreak] + [c for c in payload if c not in (key, date_col, tiebreak)]
    return (
        history.filter(F.col(key).isNotNull() & F.col(date_col).isNotNull())
        .groupBy(key, date_col)
        .agg(F.max(F.struct(*[F.col(c) for c in cols])).alias("_w"))
        .select(key, date_col, "_w.*")
    )


def validity_intervals(history: DataFrame, key: str, date_col: str, tiebreak: str, payload: list[str]) -> DataFrame:
    """``[valid_from, valid_to)`` per winning change; ``valid_to`` is NULL for the last one."""
    winners = day_winners(history, key, date_col, tiebreak, payload)
    nxt = Window.partitionBy(key).orderBy(date_col)
    return (
        winners.withColumn("valid_from", F.col(date_col))
        .withColumn("valid_to", F.lead(date_col).over(nxt))
    )


def as_of_lookup(facts: DataFrame, fact_key: str, fact_date: Column, intervals: DataFrame,
                 key: str, keep: list[str], how: str = "inner") -> DataFrame:
    """Attach to each fact the interval of its key that contains its date.

    An equi-join on the key plus a range condition. Intervals of one key never overlap, so a
    fact matches at most one. Adaptive execution broadcasts a small interval table and splits
    a hot key on the fact side.
    """
    iv = intervals.select(F.col(key).alias("_iv_key"), "valid_from", "valid_to", *keep)
    cond = (
        (F.col(fact_key) == F.col("_iv_key"))
        & (fact_date >= F.col("valid_from"))
        & (F.col("valid_to").isNull() | (fact_date < F.col("valid_to")))
    )
    return facts.join(iv, cond, how).drop("_iv_key", "valid_from", "valid_to")
