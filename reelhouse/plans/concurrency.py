"""How many streams play at the same time.

A stream is cut at midnight, so each date is counted by itself. Starts and ends are first added up for each
instant. Event times are whole seconds, so a date has 86,400 instants at most, however many streams it has, and one
task can run through them in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def play_spans(logs: DataFrame) -> DataFrame:
    """``(session_id, start, end)``: from a session's first PLAY for its longest STOP duration; ``end`` is outside."""
    play = F.when(F.col("event_type") == "PLAY", F.col("event_timestamp"))
    stop = F.when(F.col("event_type") == "STOP", F.col("duration_seconds"))
    return (
        logs.where(F.col("session_id").isNotNull() & F.col("event_type").isin("PLAY", "STOP"))
        .groupBy("session_id").agg(F.min(play).alias("start"), F.max(stop).alias("seconds"))
        .where("start is not null and seconds > 0")
        .select("session_id", "start", F.expr("start + make_dt_interval(0, 0, 0, seconds)").alias("end"))
    )


def peak_concurrency(spans: DataFrame) -> DataFrame:
    """For each date on which a span ``(start, end)`` lies: date, streams, peak and peak_at.

    ``streams`` counts the spans on the date and ``peak`` those at one instant; ``peak_at`` is the first such instant. A span
    that goes on past midnight counts on each date from 00:00:00. Where one ends as another starts, they don't overlap.
    """
    dates = F.explode(F.expr("sequence(to_date(start), to_date(end - interval 1 second))"))
    cut = spans.select("start", "end", dates.alias("date")).select(
        "date", F.expr("greatest(start, cast(date as timestamp_ntz))").alias("start"),
        F.expr("least(end, cast(date_add(date, 1) as timestamp_ntz))").alias("end"))
    changes = cut.select("date", F.explode(F.array(
        F.struct(F.col("start").alias("at"), F.lit(1).alias("change")), F.struct(F.col("end").alias("at"), F.lit(-1).alias("change"))))).select(
        "date", "col.*").groupBy("date", "at").agg(F.sum("change").alias("change"), F.count_if(F.col("change") > 0).alias("starts"))
    playing = F.sum("change").over(Window.partitionBy("date").orderBy("at"))
    return changes.withColumn("playing", playing).groupBy("date").agg(
        F.sum("starts").alias("streams"), F.max("playing").alias("peak"), F.min_by("at", F.struct(-F.col("playing"), F.col("at"))).alias("peak_at"))
