"""Stable, balanced sharding with Maglev consistent hashing (Eisenbud et al., 2016).

Each shard has its own permutation of the slots in a prime-sized lookup table. The table is filled
round-robin, with each shard taking the next free slot in its permutation. Slot counts differ by
at most one, and adding or removing a shard remaps little more than that shard's own slots.
"""

from collections.abc import Iterable
from itertools import cycle, islice
from math import isqrt

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from driftwing.workspace import read_back

TABLE_SIZE = 65_537
# The table is broadcast; at this size it holds 32 MiB of integers and can balance 40,000 shards.
MAX_TABLE_SIZE = 2**22


def build_lookup_table(shards: Iterable[int], size: int = TABLE_SIZE) -> list[int]:
    """Return the shard assigned to each slot. Order and duplicates in `shards` are ignored."""
    shards = sorted(set(shards))
    if not 2 <= size <= MAX_TABLE_SIZE or any(
        size % n == 0 for n in range(2, isqrt(size) + 1)
    ):
        raise ValueError(f"The table size must be a prime of at most {MAX_TABLE_SIZE}")
    if not 0 < len(shards) <= size:
        raise ValueError(
            "There must be at least one shard, and no more shards than slots"
        )

    # The size is prime, so any stride visits every slot.
    next_slot = {shard: xxh64_intdigest(b"%d" % shard, 1) % size for shard in shards}
    stride = {
        shard: xxh64_intdigest(b"%d" % shard, 2) % (size - 1) + 1 for shard in shards
    }
    slot_to_shard = [None] * size
    for shard in islice(cycle(shards), size):
        while slot_to_shard[next_slot[shard]] is not None:
            next_slot[shard] = (next_slot[shard] + stride[shard]) % size
        slot_to_shard[next_slot[shard]] = shard
    return slot_to_shard


def assign_shards(
    df: DataFrame,
    shards: Iterable[int],
    key: str = "doc_id",
    table_size: int = TABLE_SIZE,
) -> DataFrame:
    """Add `slot`, from the hash of `key` cast to a string, and the `shard` assigned to that slot.

    Uses a broadcast join to avoid a shuffle. Rows with equal keys share a shard, as do all rows
    with a null key. Existing `slot` and `shard` columns are replaced. Document text is not read,
    so its length does not matter. Empty input gives empty output.
    """
    slot_to_shard = pa.array(build_lookup_table(shards, table_size), pa.int32())
    slots = pa.array(range(table_size), pa.int32())
    lookup = df.sparkSession.createDataFrame(
        pa.table({"slot": slots, "shard": slot_to_shard})
    )
    slot = F.pmod(F.xxhash64(F.col(key).cast("string")), F.lit(table_size)).cast("int")
    with_slot = df.withColumn("slot", slot).drop("shard")
    return with_slot.join(
        F.broadcast(lookup), with_slot["slot"] == lookup["slot"]
    ).drop(lookup["slot"])


def write_shards(df: DataFrame, folder: str) -> DataFrame:
    """Write rows to `{folder}/shard=N/` and read them back. `folder` must not already exist.

    A shard that is too large for one task, e.g. due to a hot key, is split across several files.
    """
    rebalanced = df.hint("rebalance", "shard")
    rebalanced.write.partitionBy("shard").option("compression", "zstd").parquet(folder)
    return read_back(df, folder)
