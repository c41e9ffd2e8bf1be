"""Balanced shards: longest-processing-time scheduling of groups that stay together.

Groups are equal texts.  Sorted by size, each goes to the least-loaded shard,
taken from a heap.  Groups larger than ``1 / GRAIN`` of the table are scheduled
one by one; there are fewer than ``GRAIN`` of them.  The others travel in
``GRAIN`` bundles picked by the hash of the text, so the heap sees under
2 * ``GRAIN`` items for a table of any size, and shards differ by about one
bundle.  A group larger than a fair share fills a shard alone.

Defined results: a null text is an empty text of no bytes and checksum 0; repeated
rows are separate members of their group; an empty table gives an empty result.
"""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from clickwise.llm.common import read_table, stored

SHARDS = 40
GRAIN = 16384
ROW_OVERHEAD = 16
# Rows that one task numbers within a shard.
SLOT_ROWS = 50_000


def least_loaded(items: list[tuple[int, int]], shards: int) -> list[tuple[int, int]]:
    """(item, shard) for ``items`` of (item, size): largest first, each to the least-loaded shard."""
    heap = [(0, shard) for shard in range(shards)]
    placed = []
    for item, size in sorted(items, key=lambda x: (-x[1], x[0])):
        load, shard = heap[0]
        heapq.heapreplace(heap, (load + size, shard))
        placed.append((item, shard))
    return placed


def _bundle(group: Column) -> Column:
    return F.pmod(group, F.lit(GRAIN))


def assign_shards(docs: DataFrame, shards: int = SHARDS) -> DataFrame:
    """``docs`` (doc_id, text) as (doc_id, size, text_crc32, shard, slot)."""
    spark = docs.sparkSession
    text = F.coalesce("text", F.lit(""))
    rows = stored(docs.select(
        "doc_id", (F.octet_length(text) + ROW_OVERHEAD).cast("long").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"), F.xxhash64(text).alias("group")), "sizes")
    groups = stored(rows.groupBy("group").agg(F.sum("size").alias("size")), "groups")
    total = groups.agg(F.sum("size")).first()[0] or 0
    large = F.col("size") > total / GRAIN
    # Below: at most GRAIN groups, and GRAIN bundles.
    single = [(r["group"], r["size"]) for r in groups.filter(large).collect()]
    bundles = groups.filter(~large).groupBy(_bundle(F.col("group")).alias("b")).agg(F.sum("size").alias("size")).collect()
    alone = {group for group, _ in single}
    items = [(i, size) for i, (_, size) in enumerate(single)]
    items += [(len(single) + i, r["size"]) for i, r in enumerate(bundles)]
    keys = [group for group, _ in single] + [r["b"] for r in bundles]
    placed = [(keys[i], i < len(single), shard) for i, shard in least_loaded(items, shards)]
    plan = spark.createDataFrame(placed, "unit long, single boolean, shard int")
    heavy = F.broadcast(spark.createDataFrame([(g,) for g in alone], "heavy long"))
    units = (rows.join(heavy, F.col("group") == F.col("heavy"), "left")
             .withColumn("single", F.col("heavy").isNotNull())
             .withColumn("unit", F.when(F.col("single"), F.col("group")).otherwise(_bundle(F.col("group"))))
             .join(F.broadcast(plan), ["unit", "single"]))
    return _with_slots(units.select("doc_id", "size", "text_crc32", "shard"), shards)


def _with_slots(rows: DataFrame, shards: int) -> DataFrame:
    """Number each shard's rows from 0 without a gap, in parts that one task can hold."""
    parts = max(1, rows.count() // SLOT_ROWS)
    rows = rows.withColumn("part", F.pmod(F.xxhash64("doc_id", "size", "text_crc32", F.monotonically_increasing_id()),
                                          F.lit(parts)))
    rows = stored(rows, "placed")
    counts = rows.groupBy("shard", "part").agg(F.count("*").alias("n"))
    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("shard", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    number = F.row_number().over(Window.partitionBy("shard", "part").orderBy("doc_id", "text_crc32"))
    return (rows.withColumn("number", number).join(offsets, ["shard", "part"])
            .select("doc_id", "size", "text_crc32", "shard", (F.col("offset") + F.col("number") - 1).alias("slot")))


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's shard and slot; shard sizes are near equal."""
    placed = assign_shards(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"))
