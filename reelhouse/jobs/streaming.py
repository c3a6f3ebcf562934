"""Streaming jobs: the player-event export read as a stream, run until it is caught up.

Checkpoints and outputs live under the shared work folder; rerunning a job with the same folder
resumes from its checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelhouse import schemas as S
from reelhouse.plans.context import Warehouse
from reelhouse.session import ensure_checkpoint_dir, scratch_path
from reelhouse.streaming import events as E


def event_export(source_dir: str) -> str:
    """The event export as a file-stream path: a one-file glob, since the stream lists a folder."""
    return f"{source_dir.rstrip('/')}/{S.LOGS}.parque[t]"


def _static(spark: SparkSession, source_dir: str) -> tuple[Warehouse, dict]:
    ensure_checkpoint_dir(spark)
    wh = Warehouse.from_parquet(spark, source_dir)
    return wh, E.known_id_sets(wh.silver_customers, wh.silver_catalog)


def stream_viewing_logs_to_silver(spark: SparkSession, source_dir: str, out_root: str | None = None) -> DataFrame:
    """Player events read as a stream into the silver event table, once per event."""
    _, known = _static(spark, source_dir)
    root = out_root or scratch_path(spark, "stream-silver")
    E.run_to_end(E.ingest_events(E.raw_event_stream(spark, event_export(source_dir)), known, root,
                                 f"{root}/_checkpoint"))
    return E.read_batches(spark, f"{root}/silver")


def stream_session_facts(spark: SparkSession, source_dir: str, out_root: str | None = None) -> DataFrame:
    """The one-row-per-session fact kept current from the event stream, late events included."""
    wh, known = _static(spark, source_dir)
    root = out_root or scratch_path(spark, "stream-sessions")
    E.run_to_end(E.session_state_stream(E.raw_event_stream(spark, event_export(source_dir)), known, root,
                                        f"{root}/_checkpoint"))
    E.compact_session_states(spark, root)
    return E.current_session_facts(spark, root, wh.silver_history, wh.customer_rows, wh.content_rows)


def stream_hourly_viewing(spark: SparkSession, source_dir: str, out_root: str | None = None) -> DataFrame:
    """Hourly events, sessions and customers per event type from the event stream."""
    _, known = _static(spark, source_dir)
    root = out_root or scratch_path(spark, "stream-hourly")
    E.run_to_end(E.hourly_stream(E.raw_event_stream(spark, event_export(source_dir)), known, root,
                                 f"{root}/_checkpoint"))
    E.close_hours(spark, root)
    return E.current_hourly_viewing(spark, root)
