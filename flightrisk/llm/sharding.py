"""Stable shards by jump consistent hashing.

A key's shard depends on the key and the number of shards alone. Each key
follows its own random sequence of jumps through the shard numbers, and its
last landing place below the number of shards is its shard. Adding a shard
only adds places to jump to: of ``n + 1`` shards, the new one takes its share
of ``1 / (n + 1)`` of the keys and no other key moves. There is no ring table
to store or to send to the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from flightrisk.llm.numbering import number_within

SHARDS = 16


def jump_shard(key: Column, shards: int) -> Column:
    """The shard, 0 to ``shards`` - 1, of a key of any hashable type.

    The jump from shard ``b`` is drawn from the hash of the key and ``b``,
    evenly from (0, 1]. Null keys are one key, so they share a shard.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")

    def jump(state: Column, _: Column) -> Column:
        landed, target = state["landed"], state["target"]
        # 2**53 steps: the largest number of equal steps that a double keeps apart.
        draw = (F.shiftrightunsigned(F.xxhash64(key, target), 11) + 1) / F.lit(2.0**53)
        onward = F.least(F.floor((target + 1) / draw), F.lit(shards)).cast("long")
        return F.when(
            target < shards, F.struct(target.alias("landed"), onward.alias("target"))
        ).otherwise(F.struct(landed.alias("landed"), target.alias("target")))

    start = F.struct(F.lit(0).cast("long").alias("landed"), F.lit(0).cast("long").alias("target"))
    # Every jump moves up by one shard at least, so this many always suffice.
    return F.aggregate(F.sequence(F.lit(1), F.lit(shards)), start, jump, lambda s: s["landed"]).cast("int")


def assign_shards(df: DataFrame, key: str, shards: int = SHARDS, shard: str = "shard") -> DataFrame:
    """Add the shard of each row's key as column ``shard``, replacing one of that name."""
    return df.withColumn(shard, jump_shard(F.col(key), shards))


def shard_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard of 16, its slot there, and its shard once a 17th is added.

    ``size`` is the text's UTF-8 bytes and a separator; a null text has no
    bytes. Slots count from 0 without gaps in each shard. Only ids, sizes and
    checksums are shuffled, never texts.
    """
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = documents.select(
        "doc_id",
        (F.octet_length(text).cast("long") + 1).alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
    )
    sharded = assign_shards(rows, "doc_id", SHARDS)
    numbered = number_within(sharded, "shard", [F.col("doc_id")], "slot")
    return assign_shards(numbered, "doc_id", SHARDS + 1, "grown_shard")
