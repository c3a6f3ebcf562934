"""Calendar and measure expressions shared by the gold tables and KPIs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def date_key(c: Column) -> Column:
    """``yyyyMMdd`` of the value's calendar date, as an int."""
    d = F.to_date(c)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def calendar_columns(d: Column) -> list[Column]:
    """Day, month, names, quarter, year, weekday (Sunday = 1) and weekend flag of a date."""
    dow = F.dayofweek(d)
    return [
        F.dayofmonth(d).alias("day"),
        F.month(d).alias("month"),
        F.date_format(d, "MMMM").alias("month_name"),
        F.quarter(d).alias("quarter"),
        F.year(d).alias("year"),
        dow.alias("day_of_week"),
        F.date_format(d, "EEEE").alias("day_name"),
        F.when(dow.isin(1, 7), 1).otherwise(0).alias("is_weekend"),
    ]


def watch_minutes(seconds: Column) -> Column:
    """Seconds / 60 rounded half-up to two places, exact decimal(10,2)."""
    return F.round(seconds.cast("decimal(10,0)") / F.lit(60), 2).cast("decimal(10,2)")


def completion_flag(seconds: Column, episode_minutes: Column, ratio_num: int = 3, ratio_den: int = 4) -> Column:
    """1 when the session reached ``ratio`` of the episode length, 0 if not, NULL if unknown.

    Compared exactly in integers: ``seconds * den >= 60 * num * minutes``.
    """
    reached = seconds.cast("bigint") * ratio_den >= episode_minutes.cast("bigint") * (60 * ratio_num)
    return (
        F.when(episode_minutes.isNull() | (episode_minutes <= 0), F.lit(None).cast("int"))
        .when(reached, 1)
        .otherwise(0)
    )


def month_start(c: Column) -> Column:
    return F.trunc(F.to_date(c), "month")


def ratio(num: Column, den: Column) -> Column:
    """``num / den`` as a double; NULL when ``den`` is 0 or NULL."""
    return F.try_divide(num.cast("double"), den.cast("double"))
