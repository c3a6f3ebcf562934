"""Viewing-session assembly from player events.

A session is the set of events sharing a ``session_id``. The PLAY row gives the customer,
content, device and start time; a STOP row with at least two minutes carries the watched
seconds; a RATE row rated 1..5 carries the rating; any PAUSE sets the pause flag. Durations come
from the STOP row, never from timestamps.

All joins here are on ``session_id``, between events of the four useful types. Spark chooses how to
exchange or broadcast each side at run time and can split sides that are skewed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_STOP_SECONDS = 120


def session_events(logs: DataFrame) -> DataFrame:
    """Events that can take part in a session."""
    return (
        logs.filter(F.col("session_id").isNotNull() & F.col("event_type").isin("PLAY", "STOP", "RATE", "PAUSE"))
        .select("log_id", "session_id", "customer_id", "content_id", "device_code", "event_type",
                "event_timestamp", "duration_seconds", "rating_given")
    )


def play_events(events: DataFrame) -> DataFrame:
    return events.filter(F.col("event_type") == "PLAY").select(
        "session_id", "customer_id", "content_id", "device_code",
        F.col("event_timestamp").alias("session_start"),
    )


def valid_stop_events(events: DataFrame, min_seconds: int = MIN_STOP_SECONDS) -> DataFrame:
    return events.filter(
        (F.col("event_type") == "STOP") & F.col("duration_seconds").isNotNull()
        & (F.col("duration_seconds") >= min_seconds)
    ).select("session_id", "duration_seconds")


def valid_rate_events(events: DataFrame) -> DataFrame:
    return events.filter(
        (F.col("event_type") == "RATE") & F.col("rating_given").between(1, 5)
    ).select("session_id", F.col("rating_given").alias("rating"))


def paused_sessions(events: DataFrame) -> DataFrame:
    """One row per session with a PAUSE: the number of PAUSE rows and ``had_pause`` = 1."""
    return (
        events.filter(F.col("event_type") == "PAUSE")
        .groupBy("session_id")
        .agg(F.count(F.lit(1)).alias("pauses"))
        .withColumn("had_pause", F.lit(1))
    )


def pair_play_stop(plays: DataFrame, stops: DataFrame) -> DataFrame:
    """Every PLAY row paired with every valid STOP row of its session (inner join)."""
    return plays.join(stops, "session_id", "inner")


def attach_rating(pairs: DataFrame, rates: DataFrame) -> DataFrame:
    """One row per valid rating of the session, or one row with a NULL rating."""
    return pairs.join(rates, "session_id", "left")


def attach_pause_flag(sessions: DataFrame, pauses: DataFrame) -> DataFrame:
    flags = pauses.select("session_id", F.col("had_pause").alias("_paused"))
    return sessions.join(flags, "session_id", "left").withColumn(
        "had_pause", F.coalesce(F.col("_paused"), F.lit(0))
    ).drop("_paused")


def assemble_sessions(logs: DataFrame, min_seconds: int = MIN_STOP_SECONDS) -> DataFrame:
    """Sessions as plays x valid stops x max(1, valid ratings) rows, with the pause flag."""
    events = session_events(logs)
    pairs = pair_play_stop(play_events(events), valid_stop_events(events, min_seconds))
    rated = attach_rating(pairs, valid_rate_events(events))
    return attach_pause_flag(rated, paused_sessions(events))


def session_partials(logs: DataFrame, min_seconds: int = MIN_STOP_SECONDS) -> DataFrame:
    """Per-session partial state from any subset of the events, mergeable with ``merge_partials``.

    ``play`` is the smallest PLAY by (NULL time last, event_timestamp, log_id) with its payload;
    ``stop`` and ``rate`` are the greatest valid STOP and RATE by (event_timestamp, log_id).
    Struct minima and maxima aggregate partially map-side and merge associatively, so batches
    of a stream and tasks of a batch combine the same way.
    """
    ts, lid, et = F.col("event_timestamp"), F.col("log_id"), F.col("event_type")
    is_stop = (et == "STOP") & F.col("duration_seconds").isNotNull() & (F.col("duration_seconds") >= min_seconds)
    is_rate = (et == "RATE") & F.col("rating_given").between(1, 5)
    play = F.when(et == "PLAY", F.struct(
        ts.isNull().alias("no_time"), ts.alias("t"), lid.alias("l"), F.col("customer_id"), F.col("content_id"),
        F.col("device_code")))
    stop = F.when(is_stop, F.struct(ts.alias("t"), lid.alias("l"), F.col("duration_seconds").alias("v")))
    rate = F.when(is_rate, F.struct(ts.alias("t"), lid.alias("l"), F.col("rating_given").alias("v")))
    return (
        logs.filter(F.col("session_id").isNotNull() & et.isin("PLAY", "STOP", "RATE", "PAUSE"))
        .groupBy("session_id")
        .agg(F.min(play).alias("play"), F.max(stop).alias("stop"), F.max(rate).alias("rate"),
             F.max((et == "PAUSE").cast("int")).alias("had_pause"))
    )


def merge_partials(partials: DataFrame) -> DataFrame:
    """Combine partial session states (for example one per stream batch) into one per session."""
    return partials.groupBy("session_id").agg(
        F.min("play").alias("play"), F.max("stop").alias("stop"), F.max("rate").alias("rate"),
        F.max("had_pause").alias("had_pause"))


def finish_sessions(states: DataFrame) -> DataFrame:
    """Sessions with a PLAY and a valid STOP, one row each."""
    return states.filter(F.col("play").isNotNull() & F.col("stop").isNotNull()).select(
        "session_id", "play.customer_id", "play.content_id", "play.device_code",
        F.col("play.t").alias("session_start"), F.col("stop.v").alias("duration_seconds"),
        F.col("rate.v").alias("rating"), "had_pause",
    )


def assemble_one_per_session(logs: DataFrame, min_seconds: int = MIN_STOP_SECONDS) -> DataFrame:
    """Exactly one row per session having a PLAY and a valid STOP, in one aggregation.

    The first PLAY by (event_timestamp, log_id) with NULL times last, the last valid STOP and
    the last valid RATE by (event_timestamp, log_id).
    """
    return finish_sessions(session_partials(logs, min_seconds))
