"""Sharding: groups stay whole, slots have no gaps, and bytes are even."""

import random
import zlib
from collections import Counter, defaultdict
from itertools import product

from pyspark.sql import functions as F


def test_differencing_is_close_to_the_best_split():
    from shopfuse.llm.shards import differenced
    rng = random.Random(4)
    for shards in (1, 2, 3):
        sizes = [rng.randint(1, 100) for _ in range(9)]

        def spread(deal, begun):
            sums = list(begun)
            for shard, size in zip(deal, sizes):
                sums[shard] += size
            return max(sums) - min(sums)
        for begun in ([0] * shards, [40 * i for i in range(shards)]):
            found = differenced(sizes, begun)
            best = min(spread(deal, begun) for deal in product(range(shards), repeat=9))
            assert spread(found, begun) <= best + 20
    # A shard that already holds more than its share gets nothing more.
    assert 1 not in differenced([5] * 30, [0, 1000, 0])
    assert differenced([], [0, 0]) == [] and sorted(differenced([8, 7, 6, 5, 4], [0, 0])) == [0, 0, 0, 1, 1]


def test_groups_stay_whole_and_shards_even(spark, monkeypatch):
    from shopfuse.llm import shards
    monkeypatch.setattr(shards, "BUCKET_GROUPS", 500)
    rng = random.Random(5)
    texts = ["x" * rng.randint(1, 400) for _ in range(3000)] + ["common"] * 1500 + [None] * 300 + [""] * 5 + ["long" * 20_000]
    rows = [(i if i % 50 else None, t, "own") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, shard string").withColumn("bytes", F.octet_length("text"))
    got = shards.deal(docs, 6, "text", "bytes").collect()
    assert Counter((r.doc_id, r.text) for r in got) == Counter((i, t) for i, t, _ in rows)
    size, slots, where = Counter(), defaultdict(list), defaultdict(set)
    for r in got:
        size[r.shard] += r.bytes or 0
        slots[r.shard].append(r.slot)
        where[r.text].add(r.shard)
    assert all(len(x) == 1 for x in where.values())
    assert set(slots) == set(range(6)) and all(sorted(x) == list(range(len(x))) for x in slots.values())
    largest = max(size.values())
    rest = [x for x in size.values() if x != largest] if largest >= 80_000 and 6 * largest > sum(size.values()) * 1.01 else size.values()
    assert max(rest) - min(rest) <= 500
    assert shards.deal(docs.limit(0), 6, "text", "bytes").count() == 0


def test_stored_shards_hold_all_documents(spark, data_dir, tmp_path):
    from shopfuse.llm.shards import sharded_documents, write_shards
    docs = {r.doc_id: (r.text or "").encode() for r in spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").collect()}
    got = sharded_documents(spark, f"{data_dir}/sf0.001")
    assert got.columns == ["doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"]
    rows = got.collect()
    assert {(r.doc_id, r.size, r.text_crc32) for r in rows} == {(i, len(t) + 8, zlib.crc32(t)) for i, t in docs.items()} and len(rows) == len(docs)
    size = Counter()
    for r in rows:
        size[r.shard] += r.size
    assert max(size.values()) <= max(max(len(t) + 8 for t in docs.values()), sum(size.values()) / 24) * 1.05
    write_shards(spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet"), f"{tmp_path}/shards", 4)
    assert spark.read.parquet(f"{tmp_path}/shards").groupBy("shard").count().count() == 4
    assert spark.read.parquet(f"{tmp_path}/shards").count() == len(docs)
