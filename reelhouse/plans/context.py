"""One job's view of the warehouse: raw exports in, silver and gold frames out, built once.

A ``Warehouse`` reads the four raw exports (or takes them as DataFrames), stamps every silver
table with one load time and memoizes each derived frame, so a job that needs a dimension in
several places builds it once. With ``persist_silver`` (the default) each silver table is written
once as Parquet under the shared work folder and read back: later branches share one cleansing
pass and get column pruning and filter pushdown. Tables named in ``read_once`` are not written. Keyed dimensions and facts are materialized by
the key operator.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse import schemas as S
from reelhouse.plans import gold as G
from reelhouse.plans import silver as SV
from reelhouse.session import scratch_path


def read_raw_table(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """A raw export stored as Parquet, projected onto its fixed all-text layout."""
    df = spark.read.parquet(f"{source_dir.rstrip('/')}/{table}.parquet")
    return df.select(*[F.col(c).cast("string").alias(c) for c in S.RAW_COLUMNS[table]])


class Warehouse:
    def __init__(self, spark: SparkSession, raw: dict[str, DataFrame], at: dt.datetime | None = None,
                 as_of: dt.date = SV.DEFAULT_AS_OF, persist_silver: bool = True, read_once: tuple[str, ...] = ()):
        self.spark = spark
        self.raw = raw
        self.at = at or dt.datetime.now().replace(microsecond=0)
        self.as_of = as_of
        self.persist_silver = persist_silver
        self.read_once = read_once

    @classmethod
    def from_parquet(cls, spark: SparkSession, source_dir: str, **kwargs) -> "Warehouse":
        raw = {t: read_raw_table(spark, source_dir, t) for t in S.SOURCE_TABLES}
        return cls(spark, raw, **kwargs)

    @classmethod
    def from_silver(cls, spark: SparkSession, silver: dict[str, DataFrame], **kwargs) -> "Warehouse":
        """A warehouse over already written silver tables."""
        wh = cls(spark, {}, **kwargs)
        wh.__dict__.update({
            "silver_customers": silver[S.CUSTOMERS], "silver_catalog": silver[S.CATALOG],
            "silver_history": silver[S.HISTORY], "silver_logs": silver[S.LOGS],
        })
        return wh

    @classmethod
    def from_store(cls, spark: SparkSession, root: str, **kwargs) -> "Warehouse":
        """A warehouse over the silver tables last committed by a refresh under ``root``.

        Reports built this way read stored, column-pruned silver tables and never re-cleanse the
        raw exports; this is how the jobs run at scale once the nightly refresh has run.
        """
        from reelhouse.sources.store import TableStore

        store = TableStore(spark, root)
        return cls.from_silver(spark, {t: store.read("silver", t) for t in S.SOURCE_TABLES}, **kwargs)

    def _keep(self, df: DataFrame, name: str) -> DataFrame:
        if not self.persist_silver or name in self.read_once:
            return df
        path = scratch_path(self.spark, f"silver-{name}")
        df.write.parquet(path)
        return self.spark.read.parquet(path)

    # silver ---------------------------------------------------------------------------------
    @cached_property
    def silver_customers(self) -> DataFrame:
        return self._keep(SV.silver_customers(self.raw[S.CUSTOMERS], self.at, self.as_of), S.CUSTOMERS)

    @cached_property
    def silver_catalog(self) -> DataFrame:
        return self._keep(SV.silver_content_catalog(self.raw[S.CATALOG], self.at), S.CATALOG)

    @cached_property
    def flagged_history(self) -> DataFrame:
        return SV.flagged_subscription_history(self.raw[S.HISTORY], self.silver_customers, self.at)

    @cached_property
    def silver_history(self) -> DataFrame:
        return self._keep(SV.kept_rows(self.flagged_history), S.HISTORY)

    @cached_property
    def flagged_logs(self) -> DataFrame:
        return SV.flagged_viewing_logs(self.raw[S.LOGS], self.silver_customers, self.silver_catalog, self.at)

    @cached_property
    def silver_logs(self) -> DataFrame:
        return self._keep(SV.kept_rows(self.flagged_logs), S.LOGS)

    # dimensions -----------------------------------------------------------------------------
    @cached_property
    def dim_customer(self) -> DataFrame:
        return G.dim_customer(self.silver_customers)

    @cached_property
    def dim_content(self) -> DataFrame:
        return G.dim_content(self.silver_catalog)

    @cached_property
    def dim_date(self) -> DataFrame:
        return G.dim_date(self.silver_logs, self.silver_history, self.silver_customers)

    @cached_property
    def dim_subscription_plan(self) -> DataFrame:
        return G.dim_subscription_plan(self.spark)

    @cached_property
    def dim_device(self) -> DataFrame:
        return G.dim_device(self.spark)

    @cached_property
    def customer_rows(self) -> DataFrame:
        """dim_customer's rows without keys: same rows, no numbering pass."""
        return G.unkeyed(self.silver_customers, G.CUSTOMER_COLUMNS, "customer_key")

    @cached_property
    def content_rows(self) -> DataFrame:
        return G.unkeyed(self.silver_catalog, G.CONTENT_COLUMNS, "content_key")

    # facts ----------------------------------------------------------------------------------
    def fact_viewing_sessions(self, keyed: bool = True, carry: list[str] | None = None) -> DataFrame:
        cust = self.dim_customer if keyed else self.customer_rows
        cont = self.dim_content if keyed else self.content_rows
        return G.fact_viewing_sessions(self.silver_logs, self.silver_history, cust, cont, self.silver_catalog,
                                       keyed, carry)

    def fact_sessions_one(self, keyed: bool = True, carry: list[str] | None = None) -> DataFrame:
        cust = self.dim_customer if keyed else self.customer_rows
        cont = self.dim_content if keyed else self.content_rows
        return G.fact_viewing_sessions_one_per_session(self.silver_logs, self.silver_history, cust, cont, keyed,
                                                       carry)

    def fact_subscriptions(self, keyed: bool = True) -> DataFrame:
        cust = self.dim_customer if keyed else self.customer_rows
        return G.fact_subscriptions(self.silver_history, cust, keyed)

    def content_attributes(self) -> DataFrame:
        """One catalog row per content id: the one the keyed dimension numbers first."""
        return G.first_rows(self.content_rows, "content_id", "content_key",
                            [c for c in G.CONTENT_COLUMNS if c != "content_id"], G.CONTENT_COLUMNS)
