"""Structured Streaming jobs over the player-event export.

The event export is read with ``readStream`` (files in arrival order) and each micro-batch is
handled in ``foreachBatch``: cleansed with the silver rulebook, split from orphan events, and
written to a folder named after the batch id. A retried batch overwrites its own folder and the
checkpoint records finished batches, so a restart resumes where it stopped and every batch lands
exactly once. Per-batch state is written as mergeable partial aggregates; the current result is
the merge of all batches, so an event arriving days late updates its session or hour like any
other.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from reelhouse import schemas as S
from reelhouse.plans import sessions as SX
from reelhouse.plans import silver as SV
from reelhouse.plans.gold import sessions_to_fact

LATENESS_DAYS = 30  # how late an event still counts in its hour
SILVER_EVENT_COLUMNS = list(S.RAW_COLUMNS[S.LOGS])
SESSION_FACT_COLUMNS = [
    "session_id", "date_key", "customer_id", "device_key", "plan_key", "watch_time_minutes", "is_completed",
    "rating", "had_pause", "session_start", "peak_hour",
]


def raw_event_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """The raw event export at ``path`` (a Parquet file, folder or glob) as a stream of all-text rows."""
    reader = spark.readStream.schema(S.raw_schema(S.LOGS))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def known_id_sets(customers: DataFrame, catalog: DataFrame) -> dict[str, DataFrame]:
    """Distinct customer and content ids of the static silver tables, materialized once."""
    return {
        "customer_id": SV.known_ids(customers, "customer_id").checkpoint(eager=True),
        "content_id": SV.known_ids(catalog, "content_id").checkpoint(eager=True),
    }


def cleanse_batch(batch: DataFrame, known: dict[str, DataFrame]) -> tuple[DataFrame, DataFrame]:
    """(silver events, quarantined events) of one micro-batch, by the silver rules."""
    cleansed = SV.apply_rules(batch, SV.log_rules(), stamp=False)
    kept, orphans = SV.split_orphans(cleansed, known, list(cleansed.columns))
    return kept, orphans.select("log_id", "customer_id", "content_id", SV.orphan_reason().alias("reason"))


def hour_start(ts):
    """The clock hour of a zone-free timestamp, built from its parts (no session time zone)."""
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0))


def _write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{root}/batch_id={batch_id}")


def run_to_end(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def ingest_events(stream: DataFrame, known: dict[str, DataFrame], out_root: str, checkpoint: str) -> StreamingQuery:
    """Silver events to ``<out_root>/silver``, orphans to ``<out_root>/quarantine``, per batch."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        kept, orphans = cleanse_batch(batch, known)
        _write_batch(kept, f"{out_root}/silver", batch_id)
        _write_batch(orphans, f"{out_root}/quarantine", batch_id)

    return (stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def read_batches(spark: SparkSession, root: str, schema: str | None = None) -> DataFrame:
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(root).drop("batch_id")


def session_state_stream(stream: DataFrame, known: dict[str, DataFrame], out_root: str,
                         checkpoint: str) -> StreamingQuery:
    """Per-batch partial session states to ``<out_root>/partials``."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        kept, _ = cleanse_batch(batch, known)
        _write_batch(SX.session_partials(kept), f"{out_root}/partials", batch_id)

    return (stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def _folder(spark: SparkSession, path: str) -> DataFrame | None:
    """The rows stored there, if any have been yet."""
    try:
        return spark.read.parquet(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return None
        raise


def session_states(spark: SparkSession, out_root: str) -> DataFrame:
    """Current partial state per session: the latest compaction merged with later batches.

    Merging partial states is associative, so a compaction up to batch K plus the batches after
    K equals the merge of every batch.
    """
    partials = spark.read.parquet(f"{out_root}/partials")
    compacted = _folder(spark, f"{out_root}/compacted")
    if compacted is None:
        return SX.merge_partials(partials.drop("batch_id"))
    upto = compacted.agg(F.max("upto")).first()[0]
    base = compacted.filter(F.col("upto") == upto).drop("upto")
    later = partials.filter(F.col("batch_id") > upto).drop("batch_id")
    return SX.merge_partials(base.unionByName(later))


def compact_session_states(spark: SparkSession, out_root: str) -> int | None:
    """Merge all session states written so far into ``<out_root>/compacted/upto=<last batch>``.

    Later reads start from that folder and only the batches after it, so read cost stays bounded
    as the stream grows. Returns the last batch id included, or None when nothing was written.
    """
    partials = spark.read.parquet(f"{out_root}/partials")
    upto = partials.agg(F.max("batch_id")).first()[0]
    if upto is None:
        return None
    compacted = _folder(spark, f"{out_root}/compacted")
    if compacted is not None and compacted.agg(F.max("upto")).first()[0] == upto:
        return upto  # nothing new; writing again would replace the folder that is being read
    session_states(spark, out_root).write.mode("overwrite").parquet(f"{out_root}/compacted/upto={upto}")
    return upto


def current_session_facts(spark: SparkSession, out_root: str, history: DataFrame, customer_dim: DataFrame,
                          content_dim: DataFrame) -> DataFrame:
    """The one-row-per-session fact as of the batches written so far."""
    states = session_states(spark, out_root)
    facts = sessions_to_fact(SX.finish_sessions(states), history, customer_dim, content_dim, keyed=False)
    return facts.select(*SESSION_FACT_COLUMNS)


def _instant(ts: Column) -> Column:
    """A zone-free time as the UTC instant with the same clock reading, whatever the session's time zone."""
    return F.timestamp_seconds(F.unix_date(F.to_date(ts)).cast("long") * 86_400 + F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts))


def hourly_stream(stream: DataFrame, known: dict[str, DataFrame], out_root: str, checkpoint: str) -> StreamingQuery:
    """Event counts per (hour, type, session, customer), kept as streaming state until the hour closes.

    An hour closes 30 days after the latest event so far; its state is dropped, and so are events that come later
    still. Each batch writes the new totals of the counts that it changed to ``<out_root>/hourly``. State is spread by
    all four columns, so no hour is heavier than another.
    """
    cleansed = SV.apply_rules(stream, SV.log_rules(), stamp=False)
    kept, _ = SV.split_orphans(cleansed, known, list(cleansed.columns))
    counted = (
        kept.filter(F.col("event_timestamp").isNotNull() & F.col("event_type").isNotNull())
        .select(_instant(F.col("event_timestamp")).alias("at"), "event_type", "session_id", "customer_id")
        .withWatermark("at", f"{LATENESS_DAYS} days")
        .groupBy(F.window("at", "1 hour").alias("hour"), "event_type", "session_id", "customer_id")
        .agg(F.count(F.lit(1)).alias("events"))
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        seconds = F.unix_seconds(F.col("hour.start"))
        day = F.date_from_unix_date((seconds / 86_400).cast("int")).cast("timestamp_ntz")
        hour = day + F.make_dt_interval(F.lit(0), (seconds % 86_400 / 3600).cast("int"))
        _write_batch(batch.select(hour.alias("hour_start"), "event_type", "session_id", "customer_id", "events"), f"{out_root}/hourly", batch_id)

    return (counted.writeStream.foreachBatch(handle).outputMode("update").option("checkpointLocation", checkpoint)
            .trigger(availableNow=True).start())


def _hourly_totals(counts: DataFrame) -> DataFrame:
    # A count only grows, so its greatest total is the latest.
    latest = counts.groupBy("hour_start", "event_type", "session_id", "customer_id").agg(F.max("events").alias("events"))
    return latest.groupBy("hour_start", "event_type").agg(
        F.sum("events").cast("bigint").alias("events"), F.count_distinct("session_id").alias("sessions"),
        F.count_distinct("customer_id").alias("customers"))


def _closed_hours(spark: SparkSession, out_root: str) -> tuple[DataFrame | None, dt.datetime | None]:
    """Results of the hours closed last, and the hour before which all are closed."""
    closed = _folder(spark, f"{out_root}/closed")
    if closed is None:
        return None, None
    upto = closed.agg(F.max("upto")).first()[0]
    return closed.filter(F.col("upto") == upto).drop("upto"), dt.datetime.strptime(upto, "h%Y%m%d%H")


def close_hours(spark: SparkSession, out_root: str) -> dt.datetime | None:
    """Store the results of all closed hours, so that later reads count only open ones; returns the first open hour."""
    counts = spark.read.parquet(f"{out_root}/hourly").drop("batch_id")
    latest = counts.agg(F.max("hour_start")).first()[0]
    if latest is None:
        return None
    bound, (closed, before) = latest - dt.timedelta(days=LATENESS_DAYS, hours=1), _closed_hours(spark, out_root)
    if before is None or before < bound:
        since = F.lit(True) if before is None else F.col("hour_start") >= F.lit(before)
        new = _hourly_totals(counts.filter(since & (F.col("hour_start") < F.lit(bound))))
        if new.isEmpty():
            return bound
        (closed.unionByName(new) if closed is not None else new).write.mode("overwrite").parquet(f"{out_root}/closed/upto=h{bound:%Y%m%d%H}")
    return bound


def current_hourly_viewing(spark: SparkSession, out_root: str) -> DataFrame:
    """Events, distinct sessions and distinct customers per (hour, event type): closed hours as stored, open ones counted."""
    counts = spark.read.parquet(f"{out_root}/hourly").drop("batch_id")
    closed, before = _closed_hours(spark, out_root)
    if closed is None:
        return _hourly_totals(counts)
    return closed.unionByName(_hourly_totals(counts.filter(F.col("hour_start") >= F.lit(before))))


__all__ = [
    "raw_event_stream", "known_id_sets", "cleanse_batch", "ingest_events", "session_state_stream",
    "session_states", "compact_session_states",
    "current_session_facts", "hourly_stream", "close_hours", "current_hourly_viewing", "run_to_end",
]
