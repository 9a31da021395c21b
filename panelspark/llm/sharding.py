"""Stable shards by jump consistent hashing.

A key jumps through growing shard counts: in shard ``b`` it stays until the count reaches the next
jump, which its own hash draws.  No ring table is kept, and when a shard is appended only the keys
whose next jump lands on it move, all of them into the new shard.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F


def jumps(key: Column, shards: int) -> Column:
    """Struct of the key's ``shard`` among ``shards`` shards and the shard count's ``next`` jump.

    A count of up to ``next`` shards leaves the key where it is; with ``next + 1`` shards it moves
    to the shard numbered ``next``.  A null key is a key like any other.
    """
    key = F.coalesce(key.cast("string"), F.lit("\0null"))

    def jump(state: Column, shard: Column) -> Column:
        draw = (F.shiftrightunsigned(F.xxhash64(key, shard), 11) + 1) / F.lit(float(1 << 53))  # in (0, 1]
        landing = F.least(F.floor((shard + 1) / draw), F.lit((1 << 62))).cast("long")
        return F.when(state["next"] == shard, F.struct(shard.alias("shard"), landing.alias("next"))).otherwise(state)

    start = F.struct(F.lit(-1).cast("long").alias("shard"), F.lit(0).cast("long").alias("next"))
    return F.aggregate(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long")), start, jump)


def sharded(docs: DataFrame, shards: int = 16, parts: int = 1024) -> DataFrame:
    """Deal documents to shards by ``doc_id``; returns one row per input row.

    Columns: ``doc_id``, ``size`` (UTF-8 bytes of the text, null: none, plus 1), ``text_crc32``,
    ``shard``, ``slot`` (place in the shard, from 0 without gaps) and ``grown_shard`` (with one more
    shard).  Equal keys share a shard.  Slots are numbered in ``parts`` parts of a shard, so no
    shard passes through one task.  Equal rows are counted before they are numbered, so a key
    repeated very often doesn't either.
    """
    text, at = F.encode(F.coalesce("text", F.lit("")), "UTF-8"), F.col("at")
    part = F.pmod(F.xxhash64("doc_id", F.lit("part")), F.lit(parts)).alias("part")
    placed = docs.select("doc_id", jumps(F.col("doc_id"), shards).alias("at"), (F.length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    placed = placed.select("doc_id", "size", "text_crc32", at["shard"].alias("shard"), at["next"].alias("next"), part)
    rows = placed.groupBy("doc_id", "size", "text_crc32", "shard", "next", "part").agg(F.count("*").alias("n"))
    ids = docs.select(jumps(F.col("doc_id"), shards)["shard"].alias("shard"), part).groupBy("shard", "part").agg(F.count("*").alias("n"))
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    first = ids.select("shard", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))  # shards x parts rows
    inside = Window.partitionBy("shard", "part").orderBy("doc_id", "size", "text_crc32").rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("place", F.coalesce(F.sum("n").over(inside), F.lit(0))).join(F.broadcast(first), ["shard", "part"])
    begin = F.col("first") + F.col("place")
    return rows.select(
        "doc_id", "size", "text_crc32", F.col("shard").cast("int").alias("shard"),
        F.explode(F.sequence(begin, begin + F.col("n") - 1)).alias("slot"),
        F.when(F.col("next") == shards, shards).otherwise(F.col("shard")).cast("int").alias("grown_shard"),
    )
