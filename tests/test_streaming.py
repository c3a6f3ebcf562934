"""The event stream, run in several batches with a restart, equals the batch tables."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from reelhouse import schemas as S
from reelhouse.jobs.streaming import stream_session_facts
from reelhouse.plans.context import Warehouse, read_raw_table
from reelhouse.streaming import events as E
from tests.compare import rows_of_spark


def _write_chunks(spark, source, folder, bounds):
    raw = read_raw_table(spark, source, S.LOGS)
    for i, (lo, hi) in enumerate(bounds):
        part = raw.filter((F.col("log_id") >= lo) & (F.col("log_id") < hi))
        part.coalesce(1).write.parquet(os.path.join(folder, f"chunk{i}"))


def test_ingest_and_sessions_survive_a_restart(spark, data_root):
    source = os.path.join(data_root, "sf0.001")
    wh = Warehouse.from_parquet(spark, source)
    known = E.known_id_sets(wh.silver_customers, wh.silver_catalog)
    staging = tempfile.mkdtemp(prefix="chunks-")
    _write_chunks(spark, source, staging, [("", "LOG_00000000001500"), ("LOG_00000000001500", "LOG_00000000003000"),
                                           ("LOG_00000000003000", "LOG_99999999999999")])
    out = tempfile.mkdtemp(prefix="stream-")
    glob = f"{staging}/chunk*/*.parquet"
    first = E.raw_event_stream(spark, f"{staging}/chunk[01]/*.parquet", files_per_batch=1)
    E.run_to_end(E.ingest_events(first, known, out, f"{out}/_ck"))
    E.run_to_end(E.session_state_stream(
        E.raw_event_stream(spark, f"{staging}/chunk[01]/*.parquet", files_per_batch=1), known, out, f"{out}/_ck2"))
    assert E.compact_session_states(spark, out) is not None
    # Restart with the same checkpoints over all files: only the new file is read.
    E.run_to_end(E.ingest_events(E.raw_event_stream(spark, glob, files_per_batch=1), known, out, f"{out}/_ck"))
    E.run_to_end(E.session_state_stream(E.raw_event_stream(spark, glob, files_per_batch=1), known, out, f"{out}/_ck2"))
    streamed = E.read_batches(spark, f"{out}/silver")
    batch = wh.silver_logs.drop(S.STAMP)
    cols = list(streamed.columns)
    assert rows_of_spark(streamed, cols) == rows_of_spark(batch, cols)
    facts = E.current_session_facts(spark, out, wh.silver_history, wh.customer_rows, wh.content_rows)
    expected = wh.fact_sessions_one(keyed=False).select(*E.SESSION_FACT_COLUMNS)
    assert rows_of_spark(facts, E.SESSION_FACT_COLUMNS) == rows_of_spark(expected, E.SESSION_FACT_COLUMNS)


def test_session_job_compacts_and_can_run_again(spark, data_root, tmp_path):
    source, out = os.path.join(data_root, "sf0.001"), str(tmp_path / "sessions")
    first = rows_of_spark(stream_session_facts(spark, source, out), E.SESSION_FACT_COLUMNS)
    assert first and os.listdir(f"{out}/compacted")
    assert rows_of_spark(stream_session_facts(spark, source, out), E.SESSION_FACT_COLUMNS) == first


def test_hourly_counts_over_batches_equal_batch_counts(spark, data_root):
    source = os.path.join(data_root, "sf0.001")
    wh = Warehouse.from_parquet(spark, source)
    known = E.known_id_sets(wh.silver_customers, wh.silver_catalog)
    staging = tempfile.mkdtemp(prefix="chunks-")
    _write_chunks(spark, source, staging, [("", "LOG_00000000002000"), ("LOG_00000000002000", "LOG_99999999999999")])
    out = tempfile.mkdtemp(prefix="hourly-")
    E.run_to_end(E.hourly_stream(E.raw_event_stream(spark, f"{staging}/chunk0/*.parquet", files_per_batch=1),
                                 known, out, f"{out}/_ck"))
    E.run_to_end(E.hourly_stream(E.raw_event_stream(spark, f"{staging}/chunk*/*.parquet", files_per_batch=1),
                                 known, out, f"{out}/_ck"))
    got = E.current_hourly_viewing(spark, out)
    logs = wh.silver_logs.filter(F.col("event_timestamp").isNotNull() & F.col("event_type").isNotNull())
    expected = logs.groupBy(E.hour_start(F.col("event_timestamp")).alias("hour_start"), "event_type").agg(
        F.count(F.lit(1)).alias("events"), F.count_distinct("session_id").alias("sessions"),
        F.count_distinct("customer_id").alias("customers"))
    cols = ["hour_start", "event_type", "events", "sessions", "customers"]
    assert rows_of_spark(got, cols) == rows_of_spark(expected, cols)


def test_hours_take_late_events_for_thirty_days_and_then_close(spark, tmp_path):
    known = {"customer_id": spark.createDataFrame([("C1",)], "customer_id string"), "content_id": spark.createDataFrame([("T1",)], "content_id string")}
    out, day = str(tmp_path / "out"), dt.datetime(2024, 3, 1, 10, 30)

    def send(name, *times):  # one batch of events made up for the test
        rows = [{**dict.fromkeys(S.RAW_COLUMNS[S.LOGS]), "log_id": f"L{k}", "customer_id": "c1", "content_id": "T1", "event_type": "play",
                 "session_id": f"{name}{k}", "event_timestamp": f"{at:%Y-%m-%d %H:%M:%S}"} for k, at in enumerate(times)]
        spark.createDataFrame(rows, S.raw_schema(S.LOGS)).coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))
        query = E.hourly_stream(E.raw_event_stream(spark, str(tmp_path / "in")), known, out, f"{out}/_ck")
        E.run_to_end(query)
        E.close_hours(spark, out)
        state = query.lastProgress and query.lastProgress["stateOperators"]
        return {r.hour_start: (r.events, r.sessions) for r in E.current_hourly_viewing(spark, out).collect()}, state

    hour, later = dt.datetime(2024, 3, 1, 10), day + dt.timedelta(days=30)
    assert send("a", day, day)[0] == {hour: (2, 2)}
    counts, _ = send("b", later)
    assert counts[hour] == (2, 2)
    counts, _ = send("c", day)  # exactly 30 days late
    assert counts[hour] == (3, 3)
    send("d", later + dt.timedelta(hours=3))
    counts, state = send("e", day, later)
    assert counts[hour] == (3, 3) and counts[dt.datetime(2024, 3, 31, 10)] == (2, 2)
    assert state[0]["numRowsTotal"] == 3  # the closed hour has left the state
    assert E.current_hourly_viewing(spark, out).count() == 3
    again = E.hourly_stream(E.raw_event_stream(spark, str(tmp_path / "in")), known, out, f"{out}/_ck")
    E.run_to_end(again)
    assert {r.hour_start: (r.events, r.sessions) for r in E.current_hourly_viewing(spark, out).collect()} == counts
