"""Place rows on shards through a permutation-filled lookup table.

Every shard has its own order of preference over the slots of a table of prime size, and the shards
take turns to claim their next free slot. Shards so get equal shares, and few slots move when one comes
or goes. The table has a fixed size, whatever the data, and is broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

SLOTS = 65_537  # a prime, so that any step visits every slot


def fill_slots(shards: Sequence[str], slots: int = SLOTS) -> list[int]:
    """The number of the shard that owns each slot. ``slots`` must be a prime above the number of shards."""
    if not 0 < len(shards) < slots or len(set(shards)) < len(shards):
        raise ValueError("shards must be distinct names, at least one and fewer than the slots")
    owner = [-1] * slots
    at = [xxh3_64_intdigest(name, 1) % slots for name in shards]
    step = [xxh3_64_intdigest(name, 2) % (slots - 1) + 1 for name in shards]
    for turn in range(slots):
        shard = turn % len(shards)
        while owner[at[shard]] >= 0:
            at[shard] = (at[shard] + step[shard]) % slots
        owner[at[shard]] = shard
    return owner


def place_rows(rows: DataFrame, key: str | Column, shards: Sequence[str], slots: int = SLOTS) -> DataFrame:
    """``rows`` with ``slot`` and ``shard``, which replace columns of these names.

    Rows with equal keys share a shard; a missing key is a key of its own.
    """
    owners = ",".join(map(str, fill_slots(shards, slots)))
    table = rows.sparkSession.range(1).select(F.posexplode(F.split(F.lit(owners), ",")).alias("slot", "owner")).select(
        "slot", F.element_at(F.array(*map(F.lit, shards)), F.col("owner").cast("int") + 1).alias("shard"))
    key = F.col(key) if isinstance(key, str) else key
    placed = rows.withColumn("slot", F.pmod(F.xxhash64(key), F.lit(slots)).cast("int")).drop("shard")
    return placed.join(F.broadcast(table), "slot").select(*placed.columns, "shard")
