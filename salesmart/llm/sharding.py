"""Stable assignment of rows to shards by jump consistent hashing.

A row's shard follows from its key and the number of shards alone. Appending
a shard moves only the rows that the new shard takes; no ring table is kept.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from salesmart.session import stored

from .tables import read, with_start

SHARDS = 40
ROW_OVERHEAD_BYTES = 16
# Jumps tried in a row before the rest are skipped for keys that have arrived.
JUMPS_PER_ROUND = 32


def jump_shard(key: Column, shards: int) -> Column:
    """The shard, from 0 to ``shards - 1``, of a key; a null key hashes like any other value.

    From shard ``b`` a key jumps to ``floor((b + 1) / r)``, with ``r`` uniform
    in (0, 1] drawn by hashing the key and ``b``. The last shard reached below
    ``shards`` is its own. About ``ln(shards)`` jumps are needed.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")

    def jump(at: Column, _: Column) -> Column:
        here = at["next"]
        uniform = (F.shiftrightunsigned(F.xxhash64(key, here), 33) + 1) / F.lit(float(2**31))
        then = F.floor((here + 1) / uniform).cast("long")
        return F.when(here < shards, F.struct(here.alias("shard"), then.alias("next"))).otherwise(at)

    def jumps(at: Column, _: Column) -> Column:
        steps = F.sequence(F.lit(1), F.lit(min(shards, JUMPS_PER_ROUND)))
        return F.when(at["next"] < shards, F.aggregate(steps, at, jump)).otherwise(at)

    start = F.struct(F.lit(0).cast("long").alias("shard"), F.lit(0).cast("long").alias("next"))
    rounds = F.sequence(F.lit(1), F.lit(math.ceil(shards / JUMPS_PER_ROUND)))
    return F.aggregate(rounds, start, jumps)["shard"].cast("int")


def assign_shards(rows: DataFrame, key: str, shards: int) -> DataFrame:
    """Add ``shard``, ``slot`` and ``grown_shard`` to a table.

    ``slot`` numbers the rows of a shard from 0 without gaps; ``grown_shard``
    is the shard the row would have with one shard more. Rows that repeat a
    key share its shard and get slots of their own. An empty table stays empty.
    """
    placed = stored(
        rows.withColumn("shard", jump_shard(F.col(key), shards))
        .withColumn("grown_shard", jump_shard(F.col(key), shards + 1))
    )
    return with_start(placed, "shard", key, F.lit(1), seed=7, out="slot")


def shard_documents(spark: SparkSession, root: str) -> DataFrame:
    """Place every document in one of 40 shards by its id, with its size and checksum.

    A null text counts as empty.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = read(spark, root, "documents").select(
        "doc_id",
        (F.octet_length(text) + ROW_OVERHEAD_BYTES).cast("long").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
    )
    return assign_shards(rows, "doc_id", SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard"
    )
