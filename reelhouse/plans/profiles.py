"""Per-value profiles of cleansing rules and data-quality reports over the raw exports.

A profile lists each distinct raw value of one or more columns with what a rule makes of it.
Values are deduplicated first (partial aggregation map-side), so the rule runs once per
distinct value however often it occurs.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelhouse import schemas as S
from reelhouse.functions.text import clean_text
from reelhouse.plans import silver as SV


def distinct_values(sources: list[tuple[DataFrame, str]]) -> DataFrame:
    """Distinct raw values of the given (table, column) pairs, NULL included, as ``raw_value``."""
    frames = [df.select(F.col(c).cast("string").alias("raw_value")) for df, c in sources]
    union = frames[0]
    for f in frames[1:]:
        union = union.unionByName(f)
    return union.distinct()


def value_profile(sources: list[tuple[DataFrame, str]], rules: dict[str, Callable[[Column], Column]]) -> DataFrame:
    """One row per distinct raw value with each rule's result as its own column."""
    values = distinct_values(sources)
    return values.select("raw_value", *[rule(F.col("raw_value")).alias(name) for name, rule in rules.items()])


def labelled_profile(sources: list[tuple[str, DataFrame, str, Callable[[Column], Column]]], result: str) -> DataFrame:
    """Distinct (column_name, raw_value) pairs, each cleansed by its own column's rule."""
    out = None
    for label, df, column, rule in sources:
        values = df.select(F.col(column).alias("raw_value")).distinct()
        part = values.select(F.lit(label).alias("column_name"), "raw_value", rule(F.col("raw_value")).alias(result))
        out = part if out is None else out.unionByName(part)
    return out


def data_quality_report(raw: dict[str, DataFrame]) -> DataFrame:
    """Per raw column: rows, missing (NULL or blank), invalid (present but cleansed to NULL), valid.

    One aggregation pass per table computes every column's counts together; the silver rulebook
    is the one the silver tables apply.
    """
    out = None
    for table in S.SOURCE_TABLES:
        rules = SV.RULEBOOKS[table]()
        df = raw[table]
        aggs = [F.count(F.lit(1)).alias("_rows")]
        for column in S.RAW_COLUMNS[table]:
            missing = clean_text(column).isNull()
            aggs.append(F.count_if(missing).alias(f"m_{column}"))
            aggs.append(F.count_if(~missing & rules[column].isNull()).alias(f"i_{column}"))
        counts = df.agg(*aggs)
        stacked = counts.select(
            F.lit(table).alias("table_name"),
            F.col("_rows").alias("rows"),
            F.explode(F.array(*[
                F.struct(F.lit(c).alias("column_name"), F.col(f"m_{c}").alias("missing"), F.col(f"i_{c}").alias("invalid"))
                for c in S.RAW_COLUMNS[table]
            ])).alias("_c"),
        )
        part = stacked.select("table_name", "_c.column_name", "rows", "_c.missing", "_c.invalid").withColumn(
            "valid", F.col("rows") - F.col("missing") - F.col("invalid"))
        out = part if out is None else out.unionByName(part)
    return out


def repeated_ids(tables: list[tuple[str, DataFrame, str]]) -> DataFrame:
    """Ids on more than one row of a table, with their count and whether all rows are equal.

    Rows are compared on every column except the load stamp: a repeated id is "identical" when
    its rows form a single distinct struct (NULLs compare equal).
    """
    out = None
    for name, df, id_col in tables:
        body = [c for c in df.columns if c != S.STAMP]
        part = (
            df.filter(F.col(id_col).isNotNull())
            .groupBy(F.col(id_col).alias("id"))
            .agg(
                F.count(F.lit(1)).alias("rows"),
                F.count_distinct(F.struct(*[F.col(c) for c in body])).alias("_versions"),
            )
            .filter(F.col("rows") > 1)
            .select(F.lit(name).alias("table_name"), "id", "rows",
                    F.when(F.col("_versions") == 1, 1).otherwise(0).alias("identical"))
        )
        out = part if out is None else out.unionByName(part)
    return out
