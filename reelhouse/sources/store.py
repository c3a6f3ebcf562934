"""Warehouse tables in Spark's catalog, with an audit log of their loads.

A load writes a new table, in a folder of its own. Only when all of it is there does it take the old one's name,
so a failed or interrupted load leaves the table as it was. The log says what each load did; it takes no part
in finding tables. Nothing is deleted: old folders can be expired by retention outside the jobs.

Tables are external Parquet tables in one database for each layer, named after the warehouse's root folder. They
outlive the session where the cluster has a lasting catalog, such as a Hive metastore.
"""

from __future__ import annotations

import datetime as dt
import re
import time
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LOG_SCHEMA = (
    "run_id string, layer string, table_name string, path string, rows_written bigint, repeated_ids bigint, "
    "status string, error string, seconds double, written_at timestamp"
)


@dataclass
class LoadResult:
    layer: str
    table_name: str
    path: str | None
    rows_written: int
    repeated_ids: int | None
    status: str
    seconds: float
    error: str | None = None


class LoadLog:
    """An append-only table of loads: one row for each attempt."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.log_path = f"{self.root}/_load_log"

    def log(self) -> DataFrame:
        """All load-log rows; empty before the first load."""
        try:
            return self.spark.read.schema(LOG_SCHEMA).parquet(self.log_path)
        except Exception as exc:  # the log folder does not exist before the first load
            if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
                return self.spark.createDataFrame([], LOG_SCHEMA)
            raise

    def append_log(self, run_id: str, result: LoadResult) -> None:
        row = [(run_id, result.layer, result.table_name, result.path, result.rows_written, result.repeated_ids,
                result.status, result.error, result.seconds, dt.datetime.now())]
        self.spark.createDataFrame(row, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(self.log_path)


class TableStore(LoadLog):
    def database(self, layer: str) -> str:
        return re.sub(r"\W", "_", f"{self.root.rsplit('/', 1)[-1]}_{layer}").lower()

    def name(self, layer: str, table: str) -> str:
        """The table's name in the catalog."""
        return f"`{self.database(layer)}`.`{table}`"

    def exists(self, layer: str, table: str) -> bool:
        return self.spark.catalog.tableExists(self.name(layer, table))

    def read(self, layer: str, table: str) -> DataFrame:
        return self.spark.table(self.name(layer, table))

    def committed_in_run(self, run_id: str) -> set[tuple[str, str]]:
        """Tables that this run has loaded and that the catalog still knows."""
        rows = (self.log().filter((F.col("run_id") == run_id) & (F.col("status") == "OK"))
                .select("layer", "table_name").distinct().collect())
        return {(r["layer"], r["table_name"]) for r in rows if self.exists(r["layer"], r["table_name"])}

    def _logged(self, run_id: str, layer: str, table: str, path: str | None, id_column: str | None, load) -> LoadResult:
        """Run ``load`` and log its outcome; a failure is logged and raised."""
        start = time.monotonic()
        try:
            written = load()
            # A count with no columns reads only the Parquet footers.
            rows, repeated = written.count(), repeated_id_count(written, id_column) if id_column else None
        except Exception as exc:
            self.append_log(run_id, LoadResult(layer, table, None, 0, None, "FAILED", time.monotonic() - start, str(exc)))
            raise
        result = LoadResult(layer, table, path, rows, repeated, "OK", time.monotonic() - start)
        self.append_log(run_id, result)
        return result

    def _create_database(self, layer: str) -> None:
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.database(layer)}` LOCATION '{self.root}/{layer}'")

    def write(self, run_id: str, layer: str, table: str, df: DataFrame, id_column: str | None = None,
              partition_by: tuple[str, ...] = (), bucket_by: str | None = None) -> LoadResult:
        """Replace a table by ``df``; on failure it stays as it was.

        ``bucket_by`` deals rows to as many sorted buckets as there are shuffle partitions, so that joins on that
        column need no exchange later.
        """
        version = f"{dt.datetime.now():%Y%m%d%H%M%S}_{uuid.uuid4().hex[:8]}"
        path = f"{self.root}/{layer}/{table}/{version}"

        def load() -> DataFrame:
            self._create_database(layer)
            writer = df.write
            if bucket_by:
                buckets = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
                writer = df.repartition(buckets, bucket_by).write.bucketBy(buckets, bucket_by).sortBy(bucket_by)
            if partition_by:
                writer = writer.partitionBy(*partition_by)
            new = self.name(layer, f"{table}_{version}")
            writer.option("path", path).format("parquet").saveAsTable(new)
            self.spark.sql(f"DROP TABLE IF EXISTS {self.name(layer, table)}")
            self.spark.sql(f"ALTER TABLE {new} RENAME TO {self.name(layer, table)}")
            return self.read(layer, table)

        return self._logged(run_id, layer, table, path, id_column, load)

    def write_view(self, run_id: str, layer: str, table: str, query: str, id_column: str | None = None) -> LoadResult:
        """Replace a table by a view of others; ``query`` is its SQL."""

        def load() -> DataFrame:
            self._create_database(layer)
            self.spark.sql(f"CREATE OR REPLACE VIEW {self.name(layer, table)} AS {query}")
            return self.read(layer, table)

        return self._logged(run_id, layer, table, None, id_column, load)


def repeated_id_count(df: DataFrame, id_column: str) -> int:
    """Distinct ids (trimmed, upper-cased, NULL skipped) that occur on more than one row."""
    ids = F.upper(F.trim(F.col(id_column)))
    return (df.select(ids.alias("_id")).filter(F.col("_id").isNotNull()).groupBy("_id").count()
            .filter(F.col("count") > 1).count())


def new_run_id() -> str:
    return f"{dt.datetime.now():%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
