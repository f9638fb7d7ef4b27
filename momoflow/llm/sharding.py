"""Consistent placement of documents on shards by a permutation-filled lookup table.

Every shard has its own order of preference over the slots of a prime-sized
table. Shards take turns: each claims the first free slot in its order, until
the table is full. All shards get an equal number of slots (give or take one),
and adding or removing a shard moves few documents besides that shard's own. A
document's slot is its hash modulo the table size; the table is broadcast, so
placement costs one constant-time lookup and no shuffle.
"""

from __future__ import annotations

from hashlib import blake2b

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from momoflow.sources.tables import read_table

#: A prime about a thousand times the usual number of shards. It alone bounds the broadcast table.
TABLE_SIZE = 65_537


def fill_table(shards: list[str], table_size: int = TABLE_SIZE) -> list[int]:
    """For each slot, the index in `shards` of the shard that claimed it.

    `table_size` must be a prime and no smaller than the number of shards; shard
    names must differ.
    """
    if not shards or len(set(shards)) < len(shards) or len(shards) > table_size:
        raise ValueError("shard names must be given, must differ and must not outnumber the slots")
    preferences = []
    for name in shards:
        digest = blake2b(name.encode(), digest_size=16).digest()
        offset, step = int.from_bytes(digest[:8]) % table_size, int.from_bytes(digest[8:]) % (table_size - 1) + 1
        preferences.append([offset, step])
    owners, free = [-1] * table_size, table_size
    while free:
        for shard, preference in enumerate(preferences):
            slot, step = preference
            while owners[slot] >= 0:
                slot = (slot + step) % table_size
            owners[slot] = shard
            preference[0] = (slot + step) % table_size
            free -= 1
            if not free:
                break
    return owners


def place_on_shards(rows: DataFrame, key: str, shards: list[str], table_size: int = TABLE_SIZE) -> DataFrame:
    """Each row's key, as `key`, with the index and name of its shard.

    Equal keys always share a shard; null keys share one too. Other columns of
    `rows` are dropped, so their names can't clash with the result's.
    """
    owners = ",".join(map(str, fill_table(shards, table_size)))
    names = F.array(*[F.lit(name) for name in shards])
    table = rows.sparkSession.range(1).select(F.posexplode(F.split(F.lit(owners), ",")).alias("slot", "owner")).select("slot", F.col("owner").cast("int").alias("shard"))
    return (
        rows.select(F.col(key).alias("key"))
        .withColumn("slot", F.pmod(F.xxhash64("key"), F.lit(table_size)).cast("int"))
        .join(F.broadcast(table), "slot")
        .select(F.col("key").alias(key), "shard", F.element_at(names, F.col("shard") + 1).alias("shard_name"))
    )


def document_shards(spark: SparkSession, data_dir: str, shards: int = 64) -> DataFrame:
    """The shard of every document, over `shards` shards."""
    return place_on_shards(read_table(spark, data_dir, "documents"), "doc_id", [f"shard-{i:05d}" for i in range(shards)])
