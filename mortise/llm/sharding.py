"""Assign rows to shards using Maglev consistent hashing (Eisenbud et al., 2016).

Each shard derives a preference order over the slots of a prime-sized lookup table from its name
alone. The table is filled round-robin, with each shard taking its most preferred free slot. Slot
counts of equally weighted shards differ by at most one, and adding or removing a shard moves few
slots between the others. A row's key hashes to a slot, so assignment is a single broadcast join.

The table is independent of the data. Rows are processed with built-in Spark functions only.
"""

import hashlib
import heapq
from collections.abc import Iterator, Mapping, Sequence
from math import isqrt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, lit, pmod, posexplode, split, xxhash64

DEFAULT_TABLE_SIZE = 65_537
MAX_TABLE_SIZE = 2**21

Shards = Sequence[str] | Mapping[str, float]


def make_shard_names(count: int) -> list[str]:
    """Return ``count`` shard names. Existing names stay the same as ``count`` grows."""
    return [f"shard-{index:05d}" for index in range(count)]


def _iter_preferred_slots(name: str, size: int) -> Iterator[int]:
    """Yield slots in the shard's preference order. With a prime size, any stride visits each once."""
    digest = hashlib.sha256(name.encode()).digest()
    offset = int.from_bytes(digest[:8]) % size
    stride = int.from_bytes(digest[8:16]) % (size - 1) + 1
    return ((offset + step * stride) % size for step in range(size))


def assign_slots(shards: Shards, size: int = DEFAULT_TABLE_SIZE) -> list[str]:
    """Return the shard for each slot, allocating proportionally if ``shards`` maps names to weights.

    The result does not depend on the order of ``shards``.
    """
    weights = dict(shards) if isinstance(shards, Mapping) else dict.fromkeys(shards, 1)
    if not 2 <= size <= MAX_TABLE_SIZE or any(
        size % d == 0 for d in range(2, isqrt(size) + 1)
    ):
        raise ValueError(f"The table size must be a prime of at most {MAX_TABLE_SIZE}.")
    if not 0 < len(weights) <= size or min(weights.values()) <= 0:
        raise ValueError(
            "There must be between one shard and one per slot, of positive weights."
        )

    table: list[str | None] = [None] * size
    preferences = {name: _iter_preferred_slots(name, size) for name in weights}
    heap = sorted((1 / weight, name, 1) for name, weight in weights.items())
    for _ in range(size):
        _, name, turn = heap[0]
        table[next(slot for slot in preferences[name] if table[slot] is None)] = name
        heapq.heapreplace(heap, ((turn + 1) / weights[name], name, turn + 1))
    return table


def build_lookup_table(
    spark: SparkSession, shards: Shards, size: int = DEFAULT_TABLE_SIZE
) -> DataFrame:
    """Return the lookup table as a ``(slot, shard)`` DataFrame."""
    table = assign_slots(shards, size)
    index_by_name = {name: index for index, name in enumerate(sorted(set(table)))}
    shard_indices = split(
        lit(",".join(str(index_by_name[name]) for name in table)), ","
    )
    slots = spark.range(1, numPartitions=1).select(
        posexplode(shard_indices).alias("slot", "owner")
    )
    return slots.select(
        "slot", lit(list(index_by_name))[col("owner").cast("int")].alias("shard")
    )


def assign_shards(
    df: DataFrame,
    key: str | Column,
    shards: Shards,
    table_size: int = DEFAULT_TABLE_SIZE,
) -> DataFrame:
    """Add or replace the ``slot`` and ``shard`` columns, without a shuffle.

    The key is cast to string before hashing, so its integer width does not matter. Rows with equal
    keys share a shard, as do all rows with a null key; use a unique key to avoid skew. The broadcast
    table has ``table_size`` rows, at most ``MAX_TABLE_SIZE``; 100 slots per shard keep the shards
    balanced to within 1%.
    """
    key = col(key) if isinstance(key, str) else key
    slot = pmod(xxhash64(key.cast("string")), lit(table_size)).cast("int")
    lookup_df = build_lookup_table(df.sparkSession, shards, table_size)
    hashed_df = df.withColumn("slot", slot).drop("shard")
    return hashed_df.join(
        broadcast(lookup_df), hashed_df["slot"] == lookup_df["slot"]
    ).drop(hashed_df["slot"])


def write_shards(
    df: DataFrame,
    key: str | Column,
    shards: Shards,
    folder: str,
    table_size: int = DEFAULT_TABLE_SIZE,
) -> DataFrame:
    """Write the rows to a new ``folder`` as Parquet partitioned by shard, and read them back.

    Spark splits large shards across tasks and files as needed, including shards with hot keys.
    """
    sharded_df = assign_shards(df, key, shards, table_size)
    sharded_df.hint("rebalance", "shard").write.partitionBy("shard").parquet(folder)
    return df.sparkSession.read.schema(sharded_df.schema).parquet(folder)
