"""Shards of nearly equal size, by way of a fixed number of virtual slots.

A record's key is hashed into one of thousands of slots, and that never changes.
Which shard holds a slot is written in a small map. Its versions are kept, so every
earlier placement can be read again. When sizes drift or shards are added, the map
is edited: only records of the slots that move change their shard.
"""

from __future__ import annotations

import heapq
import posixpath

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderlens.session import work_dir
from orderlens.sources.intermediate import stored

SLOTS = 8192
_MAP = "slot int, shard int, version int"


def with_slots(records: DataFrame, key: str = "doc_id", slots: int = SLOTS) -> DataFrame:
    """Add virtual_slot, a function of the key alone. Equal keys, and all null keys, share a slot."""
    return records.withColumn("virtual_slot", F.pmod(F.xxhash64(F.col(key)), F.lit(slots)).cast("int"))


def slot_sizes(placed: DataFrame, size: str = "size") -> dict[int, int]:
    """The bytes in each slot that holds any record; null sizes count as 0."""
    sums = placed.groupBy("virtual_slot").agg(F.coalesce(F.sum(size), F.lit(0)).alias("bytes"))
    return {row.virtual_slot: row.bytes for row in sums.collect()}


def balanced_map(sizes: dict[int, int], shards: int, current: list[int] | None = None, slots: int = SLOTS) -> list[int]:
    """The shard of each slot, starting from the `current` map.

    Slots without a shard, or on one that no longer exists, go to the emptiest
    shard, largest first. Then the fullest shard hands slots to the emptiest one
    as long as that brings the two closer; each time it is the largest slot that
    does. So a map that is balanced already stays as it is.
    """
    found = [at if at < shards else -1 for at in current] if current else [-1] * slots
    held = [0] * shards
    for slot, shard in enumerate(found):
        if shard >= 0:
            held[shard] += sizes.get(slot, 0)
    room = [(total, shard) for shard, total in enumerate(held)]
    heapq.heapify(room)
    for slot in sorted((s for s, shard in enumerate(found) if shard < 0), key=lambda s: (-sizes.get(s, 0), s)):
        total, shard = room[0]
        found[slot] = shard
        held[shard] = total + sizes.get(slot, 0)
        heapq.heapreplace(room, (held[shard], shard))
    members = [sorted((sizes.get(s, 0), s) for s, at in enumerate(found) if at == shard) for shard in range(shards)]
    while True:
        full, empty = max(range(shards), key=lambda k: (held[k], -k)), min(range(shards), key=lambda k: (held[k], k))
        gap = held[full] - held[empty]
        fitting = [entry for entry in members[full] if 0 < 2 * entry[0] <= gap]
        if not fitting:
            return found
        entry = fitting[-1]
        members[full].remove(entry)
        members[empty] = sorted([*members[empty], entry])
        found[entry[1]] = empty
        held[full] -= entry[0]
        held[empty] += entry[0]


def save_map(spark: SparkSession, path: str, found: list[int]) -> int:
    """Store a map as the next version below `path`, and return its number; earlier versions stay."""
    last = load_map(spark, path)
    version = last[0] + 1 if last else 1
    rows = spark.createDataFrame([(slot, shard) for slot, shard in enumerate(found)], "slot int, shard int")
    rows.coalesce(1).write.parquet(posixpath.join(path, f"version={version}"))
    return version


def load_map(spark: SparkSession, path: str, version: int | None = None) -> tuple[int, list[int]] | None:
    """The newest map below `path`, or the given version, with its number; None if there is none."""
    try:
        maps = spark.read.schema(_MAP).parquet(path)
    except AnalysisException:
        return None
    if version is None:
        version = maps.agg(F.max("version")).first()[0]
    rows = maps.filter(F.col("version") == version).orderBy("slot").collect() if version else []
    return (version, [row.shard for row in rows]) if rows else None


def in_shards(placed: DataFrame, found: list[int], key: str = "doc_id") -> DataFrame:
    """Add shard and place, the record's number in its shard from 0.

    `placed` comes from :func:`with_slots`. Slots follow each other within a
    shard and number their own records in the order of the key, so the work is
    split by slot, not by shard. Rows with equal keys are numbered in any order.
    """
    spark = placed.sparkSession
    shards = spark.createDataFrame(list(enumerate(found)), "virtual_slot int, shard int")
    # One row per slot, a fixed number.
    rows = placed.groupBy("virtual_slot").agg(F.count(F.lit(1)).alias("slot_rows")).join(F.broadcast(shards), "virtual_slot")
    before = F.sum("slot_rows").over(Window.partitionBy("shard").orderBy("virtual_slot")) - F.col("slot_rows")
    starts = rows.select("virtual_slot", "shard", before.alias("slot_start"))
    number = F.row_number().over(Window.partitionBy("virtual_slot").orderBy(key)) - 1
    return (
        placed.withColumn("number_in_slot", number)
        .join(F.broadcast(starts), "virtual_slot")
        .withColumn("place", F.col("slot_start") + F.col("number_in_slot"))
        .drop("slot_start", "number_in_slot")
    )


def document_shards(spark: SparkSession, data_dir: str, shards: int = 8) -> DataFrame:
    """The documents table in shards of nearly equal bytes, with each text's size and checksum."""
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    sized = docs.select("doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32"))
    placed = stored(with_slots(sized), "sized-documents")
    path = work_dir(spark, "shard-map")
    save_map(spark, path, balanced_map(slot_sizes(placed), shards))
    version, found = load_map(spark, path)
    return in_shards(placed, found).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", F.col("place").alias("slot"),
        F.lit(None).cast("int").alias("grown_shard"), "virtual_slot", F.lit(version).alias("map_version"),
    )
