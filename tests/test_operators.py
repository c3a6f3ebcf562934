"""Distributed operators: dense keys, history intervals and as-of lookups, line numbers."""

from __future__ import annotations

import datetime as dt
import os
import random
import tempfile

from pyspark.sql import functions as F

from reelhouse.operators.history import as_of_lookup, latest_per_key, validity_intervals
from reelhouse.operators.keys import with_surrogate_key

D = dt.date


def test_keys_are_dense_and_ordered_whatever_the_partitioning(spark):
    rows = [(f"ID{i % 37:03d}" if i % 11 else None, i) for i in range(500)]
    base = spark.createDataFrame(rows, "id string, v int")
    for parts in (1, 3, 17):
        keyed = with_surrogate_key(base.repartition(parts), ["id"], "k").orderBy("k").collect()
        assert [r.k for r in keyed] == list(range(1, 501))
        ids = [r.id for r in keyed]
        non_null = [i for i in ids if i is not None]
        assert non_null == sorted(non_null)
        assert ids[len(non_null):] == [None] * (len(ids) - len(non_null))


def test_latest_and_intervals(spark):
    hist = spark.createDataFrame([
        ("C1", D(2024, 1, 1), "R1", "BASIC"), ("C1", D(2024, 2, 1), "R2", "PREMIUM"),
        ("C1", D(2024, 2, 1), "R3", None), ("C1", D(2024, 3, 1), "R4", "FREE"),
        ("C2", None, "R5", "BASIC"), ("C2", D(2024, 1, 9), "R6", "BASIC"), ("C2", D(2024, 1, 9), "R6", "BASIC"),
    ], "c string, d date, r string, p string")
    latest = {x.c: (x.r, x.p) for x in latest_per_key(hist.filter(F.col("d").isNotNull()), "c", ["d", "r"], ["p"],
                                                      as_of=D(2024, 2, 15), date_col="d").collect()}
    assert latest == {"C1": ("R3", None), "C2": ("R6", "BASIC")}
    iv = {(x.c, x.r): (x.valid_from, x.valid_to) for x in validity_intervals(hist, "c", "d", "r", ["p"]).collect()}
    assert iv == {("C1", "R1"): (D(2024, 1, 1), D(2024, 2, 1)), ("C1", "R3"): (D(2024, 2, 1), D(2024, 3, 1)),
                  ("C1", "R4"): (D(2024, 3, 1), None), ("C2", "R6"): (D(2024, 1, 9), None)}
    facts = spark.createDataFrame([("C1", D(2023, 12, 31)), ("C1", D(2024, 1, 31)), ("C1", D(2024, 2, 1)),
                                   ("C1", D(2030, 1, 1)), ("C3", D(2024, 1, 1))], "c string, day date")
    found = sorted((x.day, x.p) for x in as_of_lookup(
        facts, "c", F.col("day"), validity_intervals(hist, "c", "d", "r", ["p"]), "c", ["p"], how="left").collect())
    assert found == [(D(2023, 12, 31), None), (D(2024, 1, 1), None), (D(2024, 1, 31), "BASIC"),
                     (D(2024, 2, 1), None), (D(2030, 1, 1), "FREE")]
