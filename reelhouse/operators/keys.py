"""Dense surrogate keys 1..N in a sort order, computed without a single-partition window.

``row_number()`` over an unpartitioned window moves the whole table into one task. Instead the
table is range-sorted across many partitions (with a row hash as the last sort column, so a
repeated key is spread like any other), each row takes its position inside its partition, the
per-partition row counts become offsets, and key = offset + position + 1. The sorted table is
checkpointed once so both passes see the same partitions; the count table has one row per
partition, a bounded size, so it is broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.session import ensure_checkpoint_dir

_POSITION_BITS = 33  # monotonically_increasing_id keeps the row position in the low 33 bits


def _order_columns(order_by: list[str | Column]) -> list[Column]:
    return [F.col(c).asc_nulls_last() if isinstance(c, str) else c for c in order_by]


def with_surrogate_key(df: DataFrame, order_by: list[str | Column], name: str) -> DataFrame:
    """Add ``name`` numbering the rows 1..N with no gaps, non-decreasing in ``order_by``.

    Rows equal in ``order_by`` take their numbers in an unspecified order; NULLs sort last.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    columns = df.columns
    tiebreak = F.xxhash64(*[F.col(c) for c in columns]).alias("_tiebreak")
    ranked = (
        df.select(*columns, tiebreak)
        .orderBy(*_order_columns(order_by), F.col("_tiebreak"))
        .withColumn("_pos", F.monotonically_increasing_id())
        .drop("_tiebreak")
        .checkpoint(eager=True)
    )
    part = F.shiftright(F.col("_pos"), _POSITION_BITS)
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        ranked.groupBy(part.alias("_part"))
        .agg(F.count(F.lit(1)).alias("_rows"))
        .withColumn("_offset", F.coalesce(F.sum("_rows").over(before), F.lit(0)))
        .select("_part", "_offset")
    )
    position = F.col("_pos").bitwiseAND(F.lit((1 << _POSITION_BITS) - 1))
    return (
        ranked.join(F.broadcast(offsets), part == F.col("_part"))
        .select((F.col("_offset") + position + 1).cast("bigint").alias(name), *columns)
    )
