"""Placing rows on shards through a permutation-filled lookup table.

Every shard has its own order of preference over the slots of a table of prime
size.  The shards take turns, each claiming the first slot of its order that is
still free, until the table is full.  All shards so hold the same number of
slots, give or take one, and when a shard leaves or joins, few slots of the
others change hands.  A row's slot is the hash of its key; the table is broadcast,
so placing a row takes one lookup whatever the number of shards.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftlens.llm.text import read_documents

#: A prime, at least a hundred times the number of shards for an even load.
TABLE_SIZE = 65_537
SHARDS = tuple(f"shard-{k:03d}" for k in range(64))


def fill_table(shards: list[str] | tuple[str, ...], table_size: int = TABLE_SIZE) -> list[int]:
    """The number of the shard that holds each slot.

    A shard's preferences step through the table from a first slot by a fixed
    stride, both taken from its name, so they reach every slot of a prime table
    once and do not depend on the other shards.
    """
    if not shards or len(set(shards)) != len(shards) or len(shards) > table_size:
        raise ValueError("shards must be different names, at least one and no more than slots")
    if table_size < 2 or any(table_size % k == 0 for k in range(2, int(table_size**0.5) + 1)):
        raise ValueError(f"table_size must be a prime number, not {table_size}")
    order = sorted(range(len(shards)), key=shards.__getitem__)
    at, stride = {}, {}
    for k in order:
        digest = hashlib.sha256(shards[k].encode()).digest()
        at[k] = int.from_bytes(digest[:8], "big") % table_size
        stride[k] = 1 + int.from_bytes(digest[8:16], "big") % (table_size - 1)
    owner = [-1] * table_size
    free = table_size
    while True:
        for k in order:
            while owner[at[k]] >= 0:
                at[k] = (at[k] + stride[k]) % table_size
            owner[at[k]] = k
            free -= 1
            if not free:
                return owner


def lookup_table(spark: SparkSession, shards: list[str] | tuple[str, ...], table_size: int = TABLE_SIZE) -> DataFrame:
    """The filled table as rows (slot, shard), ``table_size`` of them."""
    owners = F.split(F.lit(",".join(map(str, fill_table(shards, table_size)))), ",")
    names = F.array(*map(F.lit, shards))
    rows = spark.range(1).select(F.posexplode(owners).alias("slot", "owner"))
    return rows.select(F.col("slot").cast("long").alias("slot"), F.get(names, F.col("owner").cast("int")).alias("shard"))


def place_rows(
    rows: DataFrame,
    keys: list[str],
    shards: list[str] | tuple[str, ...] = SHARDS,
    table_size: int = TABLE_SIZE,
) -> DataFrame:
    """Every row, whole, with its slot and shard.

    Rows with equal keys share a slot, so the keys should tell rows apart (an id,
    not a source).  A null key has a slot like any value.  Repeated rows stay, an
    empty table gives no rows, and columns named slot or shard are replaced.
    """
    placed = rows.withColumn("_slot", F.pmod(F.xxhash64(*keys), F.lit(table_size))).drop("slot", "shard")
    table = F.broadcast(lookup_table(rows.sparkSession, shards, table_size))  # table_size rows, whatever the data
    return placed.join(table, placed["_slot"] == table["slot"]).drop("_slot")


def write_shards(placed: DataFrame, path: str, files: int) -> None:
    """Write placed rows as one folder per shard, in about ``files`` files of equal size in all."""
    placed.repartitionByRange(files, "shard", "slot").write.partitionBy("shard").parquet(path)


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Slot and shard of every document, by its id."""
    return place_rows(read_documents(spark, data_dir).select("doc_id"), ["doc_id"])
