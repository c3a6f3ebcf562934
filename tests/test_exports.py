"""CSV exports into bronze, and the versioned store's failure and rerun behaviour.

Every file here is made up for the test.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from reelhouse import schemas as S
from reelhouse.sources.store import TableStore

CUSTOMERS = [
    ["CUS_000000000001", " Ana ", "Lopez", "ana@mail.example", "1990-02-03", "fr", "Paris", "F", "2021-01-05",
     "basic", "2021-01-05", "7.99", "yes", "2024-01-01"],
    ["CUS_000000000002", "Bo, Jr", "", "bo@mail.example", "03/02/1980", "USA", "", "m", "02/02/2022",
     "PREMIUM", "", "17.99", "1", ""],
    ["TEST_000000000003", "T", "T", "test@mail.example", "", "", "", "", "", "", "", "", "", ""],
]
HISTORY = [
    ["SUB_000000000001", "CUS_000000000001", "", "BASIC", "2021-01-05", "NEW", "PAID", "7.99", "CARD"],
    ["SUB_000000000002", "CUS_000000000002", "", "PREMIUM", "2022-02-02", "NEW", "PAID", "17.99", "PAYPAL"],
    ["SUB_000000000003", "CUS_000000000009", "", "BASIC", "2022-02-02", "NEW", "PAID", "7.99", "CARD"],
]
CATALOG = [["CNT_0000000001", "the film", "Movie", "drama", "en", "2001", "40", "", "tvma", "us", "true", "2020-01-01"]]
LOGS = [
    ["LOG_00000000000001", "CUS_000000000001", "CNT_0000000001", "PLAY", "2022-03-01 10:00:00", "PC_WIN",
     "SES_000000000001", "", "", "HD", "FR", "1.0"],
    ["LOG_00000000000002", "CUS_000000000001", "CNT_0000000001", "STOP", "2022-03-01 10:40:00", "PC_WIN",
     "SES_000000000001", "2400", "", "HD", "FR", "1.0"],
]


def csv_line(fields):
    out = []
    for f in fields:
        out.append('"' + f.replace('"', '""') + '"' if ("," in f or '"' in f or f == "") and f != "" else f)
    return ",".join(out)


def write_exports(folder, tables=None, bad_header=None, extra_lines=None):
    data = {S.CUSTOMERS: CUSTOMERS, S.HISTORY: HISTORY, S.CATALOG: CATALOG, S.LOGS: LOGS}
    for table in tables or S.SOURCE_TABLES:
        header = ",".join(S.RAW_COLUMNS[table]) if table != bad_header else "id,name"
        lines = [header] + [csv_line(r) for r in data[table]] + list((extra_lines or {}).get(table, []))
        with open(os.path.join(folder, f"{table}.csv"), "w", encoding="utf-8", newline="") as fh:
            fh.write("\r\n".join(lines) + "\r\n")
    return folder


def test_failed_write_keeps_the_old_table(spark):
    store = TableStore(spark, tempfile.mkdtemp(prefix="wh-"))
    store.write("run1", "bronze", "numbers", spark.range(3))
    with pytest.raises(Exception, match="made to fail"):
        store.write("run2", "bronze", "numbers", spark.range(9).select(F.raise_error(F.lit("made to fail")).cast("long").alias("id")))
    assert store.read("bronze", "numbers").count() == 3
    assert [r.status for r in store.log().orderBy("written_at").collect()] == ["OK", "FAILED"]
