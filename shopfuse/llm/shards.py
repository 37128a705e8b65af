"""Dealing documents into shards of equal size, by Karmarkar-Karp differencing.

Documents with equal texts form a group that must not be split. Differencing (Karmarkar and Karp, "The
Differencing Method of Set Partitioning", 1982) starts from one partial partition for each group and keeps
combining the two of largest spread, oppositely ordered: the largest part of one goes with the
smallest part of the other.

Groups that hold a noticeable share of all bytes or rows, of which there can only be a few, are dealt first. The
others are dealt in buckets, each in a task of its own. A bucket starts from the parts that the large
groups made, scaled to its share of the bytes, so it evens out what they left uneven, and its
parts belong to known shards. All buckets together therefore come out even.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfuse.operators.ordering import number_rows
from shopfuse.session import cut_lineage, ship_package, table_path

BUCKET_GROUPS = 100_000
FINE = 64  # a group is large if it holds more than this part of a shard


def differenced(sizes: list[int], begun: list[int]) -> list[int]:
    """The shard of each item, given what the shards hold already.

    A partial partition is a list of (size, node), largest first, without its empty parts. Two parts that are
    joined get a new node above both, so that in the end each item's shard can be read from the top down.
    """
    shards, above = len(begun), [-1] * (len(begun) + len(sizes))
    start = sorted(((size, node) for node, size in enumerate(begun)), reverse=True)
    waiting = [(-size if shards > 1 else 0, shards + i, [(size, shards + i)]) for i, size in enumerate(sizes)]
    waiting.append((start[-1][0] - start[0][0], -1, start))
    heapq.heapify(waiting)
    while len(waiting) > 1:
        _, _, one = heapq.heappop(waiting)
        _, name, other = waiting[0]
        free = shards - len(other)
        parts = one[:free] + other[:max(0, shards - len(one))]
        for i in range(free, len(one)):
            (x, a), (y, b) = one[i], other[shards - 1 - i]
            above[a] = above[b] = len(above)
            parts.append((x + y, len(above)))
            above.append(-1)
        parts.sort(reverse=True)
        heapq.heapreplace(waiting, (-parts[0][0] + (parts[-1][0] if len(parts) == shards else 0), min(name, parts[0][1]), parts))
    top = list(range(len(above)))
    for node in range(len(above) - 1, -1, -1):
        if above[node] >= 0:
            top[node] = top[above[node]]
    shard = {top[node]: node for node in range(shards)}  # every part holds one of the shards' own beginnings
    return [shard[top[shards + i]] for i in range(len(sizes))]


def _dealt(begun: list[int], rest: int):
    """Deal the groups of a task. ``begun`` counts in proportion to the task's part of ``rest`` bytes, if there are any."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [(b.column(0).to_numpy(), b.column(1).to_numpy()) for b in batches]
        if not sum(len(x) for x, _ in parts):
            return
        keys, sizes = (np.concatenate(x) for x in zip(*parts))
        order = np.argsort(keys)  # the result doesn't depend on the order of arrival
        share = int(sizes.sum())
        shard = differenced(sizes[order].tolist(), [x * share // rest for x in begun] if rest else begun)
        yield pa.RecordBatch.from_arrays([pa.array(keys[order]), pa.array(shard, pa.int32())], ["key", "shard"])

    return run


def deal(docs: DataFrame, shards: int, group: str, size: str) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (from 0 without gaps in each shard) to all rows.

    Rows that agree in ``group`` stay together, nulls too; the sums of ``size`` (null: 0; no negative numbers) come out
    as even as the groups allow. Slots follow the row's size and all its other columns that can be
    ordered. The table's own columns named ``shard`` or ``slot`` are replaced.
    """
    spark = docs.sparkSession
    ship_package(spark)
    names = [c for c in docs.columns if c not in ("shard", "slot")]
    plain = docs.select(*[F.col(f"`{c}`").alias(f"own_{i}") for i, c in enumerate(names)],
                        F.xxhash64(F.col(f"`{group}`")).alias("key"), F.coalesce(F.col(f"`{size}`"), F.lit(0)).cast("bigint").alias("size"))
    groups = cut_lineage(plain.groupBy("key").agg(F.sum("size").alias("size"), F.count(F.lit(1)).alias("n")))
    count, total, rows = (x or 0 for x in groups.agg(F.count("*"), F.sum("size"), F.sum("n")).first())
    # At most 2 * FINE * shards groups can be large.
    large = (F.col("size") * FINE * shards > total) | (F.col("n") * FINE * shards > rows)
    first = cut_lineage(groups.filter(large).select("key", "size").repartition(1).mapInArrow(_dealt([0] * shards, 0), "key bigint, shard int"))
    begun = [0] * shards
    for shard, held in groups.join(F.broadcast(first), "key").groupBy("shard").agg(F.sum("size")).collect():
        begun[shard] = held
    buckets = max(1, -(-count // BUCKET_GROUPS))
    others = groups.filter(~large).select("key", "size", F.pmod("key", F.lit(buckets)).cast("int").alias("bucket"))
    then = others.repartitionById(buckets, "bucket").select("key", "size").mapInArrow(_dealt(begun, max(1, total - sum(begun))), "key bigint, shard int")
    held = plain.join(F.broadcast(first), "key", "left")
    placed = held.filter("shard is not null").unionByName(held.filter("shard is null").drop("shard").join(then, "key"))
    sortable = [f.name for f in placed.schema.fields if f.name.startswith("own_") and f.dataType.typeName() not in ("map", "variant")]
    numbered = number_rows(placed, ["shard", "size", *sortable], start=0, out_col="place")
    starts = numbered.groupBy("shard").agg(F.min("place").alias("start"))  # a row for each shard
    return numbered.join(F.broadcast(starts), "shard").select(
        *[F.col(f"own_{i}").alias(c) for i, c in enumerate(names)], "shard", (F.col("place") - F.col("start")).alias("slot"))


def write_shards(docs: DataFrame, path: str, shards: int, text: str = "text") -> None:
    """Store documents below a new folder ``path``, one folder for each shard, of nearly equal bytes of text.

    Equal texts lie in one shard. Files of a shard hold its rows in order of ``slot``.
    """
    sized = docs.withColumn("_bytes", F.octet_length(F.col(f"`{text}`")))
    deal(sized, shards, text, "_bytes").drop("_bytes").repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)


def sharded_documents(spark: SparkSession, tables: str) -> DataFrame:
    """All documents in 24 shards of nearly equal bytes; each document weighs eight bytes besides its text."""
    text = F.coalesce("text", F.lit(""))
    docs = cut_lineage(spark.read.parquet(table_path(tables, "documents")).select(
        "doc_id", (F.octet_length(text) + 8).cast("bigint").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(text).alias("same")))
    return deal(docs, 24, "same", "size").select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                                                 F.lit(None).cast("int").alias("grown_shard"))
