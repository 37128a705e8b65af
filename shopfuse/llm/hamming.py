"""Nearest neighbours by binary codes: of the codes themselves, and of the vectors behind them.

Codes are cut into segments of 16 bits (Norouzi, Punjani and Fleet, "Fast Exact Search in
Hamming Space with Multi-Index Hashing", 2014). If two codes of ``s`` segments differ in at most
``s (r + 1) - 1`` bits, some segment differs in at most ``r``. So each query looks up its segments, then
all values one bit away, then two, verifying what it finds, until what is covered is enough. Where
looking up the next values costs more than comparing all codes, these are compared directly.

Vectors are searched through codes of 1024 random planes. Two vectors at an angle of ``t`` differ in each
bit with probability ``t / pi``, so the kth smallest angle found so far says how far the codes of nearer
vectors can lie. All vectors up to there are compared by their own numbers. The range follows from the
data and not from a number of candidates, so as few neighbours are missed in a large table as in a small one.

Codes lie in blocks, each with an index of its own, and every query visits every block. A block gives
its k best for each query, and the best of these are the answer.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopfuse.session import ship_package, table_path

WIDTH = 16
PLANES = 1024
LOOKUP = 8  # a value looked up costs about as much as so many codes compared
DEVIATIONS = 3  # of the number of differing bits; beyond lies one in 700 vectors at the kth angle, and fewer nearer ones
_FLIPS = [np.array([sum(1 << b for b in bits) for bits in combinations(range(WIDTH), r)], np.uint16) for r in range(WIDTH + 1)]


def _coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sides of 64 random planes (fixed seed) on which each vector lies, as the bits of an integer."""
    planes: dict[int, np.ndarray] = {}
    for batch in batches:
        ids, codes = [], []
        for vec_id, vector in zip(batch.column(0).to_pylist(), batch.column(1)):
            values = np.nan_to_num(vector.values.to_numpy(zero_copy_only=False).astype(np.float64)) if vector.is_valid else np.zeros(0)
            if vec_id is None or not len(values):
                continue
            if len(values) not in planes:
                planes[len(values)] = np.random.default_rng(11).standard_normal((64, len(values)))
            ids.append(vec_id)
            codes.append(np.packbits(planes[len(values)] @ values > 0).view(np.int64)[0])
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(codes, pa.int64())], ["id", "code"])


def binary_codes(vectors: DataFrame, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``id`` and 64-bit ``code`` of every vector; rows without an id or without numbers have none."""
    ship_package(vectors.sparkSession)
    return vectors.select(vec_id, vector).mapInArrow(_coded, "id bigint, code bigint")


class CodeIndex:
    """Codes (rows of 64-bit words) that can be looked up by each of their segments."""

    def __init__(self, codes: np.ndarray):
        parts = np.ascontiguousarray(codes).view(np.uint16)
        self.words = np.ascontiguousarray(codes.T)
        self.segments = parts.shape[1]
        self._names = np.arange(self.segments, dtype=np.uint32) << WIDTH
        keys = (parts + self._names).ravel()
        order = np.argsort(keys, kind="stable")
        self._keys, self._places = keys[order], order // self.segments

    def distances(self, query: np.ndarray, places: np.ndarray | slice = slice(None)) -> np.ndarray:
        return np.bitwise_count(self.words[:, places] ^ query[:, None]).sum(axis=0, dtype=np.int64)

    def around(self, query: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
        """Ever more codes near a query: (places, distances, distance up to which none is missing)."""
        count, found = self.words.shape[1], np.zeros(0, np.int64)
        for radius, flips in enumerate(_FLIPS):
            if self.segments * len(flips) * LOOKUP > count:
                break
            values = ((query.view(np.uint16) ^ flips[:, None]) + self._names).ravel()
            first = np.searchsorted(self._keys, values)
            sizes = np.searchsorted(self._keys, values, "right") - first
            first, sizes = first[sizes > 0], sizes[sizes > 0]
            more = self._places[np.arange(sizes.sum()) + np.repeat(first - np.cumsum(sizes) + sizes, sizes)]
            found = np.unique(np.concatenate([found, more]))
            yield found, self.distances(query, found), self.segments * (radius + 1) - 1
        yield np.arange(count), self.distances(query), self.segments * WIDTH


def nearest(codes: np.ndarray, queries: np.ndarray, k: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each query the distinct codes that can be among its k nearest: (query, places in ``codes``, distances).

    ``codes`` are distinct. All codes at the kth distance are given, so that ties can be settled by id.
    """
    index = CodeIndex(codes[:, None])
    for number, query in enumerate(queries[:, None]):
        for found, distances, covered in index.around(query):
            if (distances <= covered).sum() >= k:
                break
        last = np.partition(distances, k - 1)[k - 1] if len(distances) >= k else 64
        yield number, found[distances <= last], distances[distances <= last]


def nearest_vectors(vectors: np.ndarray, queries: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each query the vectors that can be among its k nearest: (places in ``vectors``, cosines, differing bits).

    All have length 1, or 0 where a vector has no direction. At least k are given if there are as many.
    """
    planes = np.random.default_rng(11).standard_normal((vectors.shape[1], PLANES))
    codes, asked = (np.packbits(x @ planes > 0, axis=1).view(np.uint64) for x in (vectors, queries))
    index = CodeIndex(codes)
    for query, code in zip(queries, asked):
        for found, distances, covered in index.around(code):
            if len(found) < k and covered < PLANES:
                continue
            few = np.argpartition(distances, 4 * k)[:4 * k] if len(found) > 4 * k else np.arange(len(found))
            cosines = vectors[found[few]] @ query
            differ = np.arccos(np.clip(np.sort(cosines)[-k:][0], -1, 1)) / np.pi
            reach = PLANES * differ + DEVIATIONS * np.sqrt(PLANES * differ * (1 - differ)) + DEVIATIONS
            if reach <= covered or covered >= PLANES:
                break
        near = distances <= max(reach, distances[few].max())
        # Rounded, so that equal vectors tie whatever the order of summation.
        yield found[near], np.round(vectors[found[near]] @ query, 12), distances[near]


def _block_search(k: int):
    names = ["query_id", "neighbour_id", "distance"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [[], []]
        for batch in batches:
            asks = batch.column(3).to_numpy(zero_copy_only=False).astype(bool)
            ids, codes = batch.column(1).to_numpy(), batch.column(2).to_numpy().view(np.uint64)
            for kind in (0, 1):
                held[kind].append((codes[asks == kind], ids[asks == kind]))
        if not held[0]:
            return
        (codes, ids), (queries, query_ids) = (map(np.concatenate, zip(*x)) for x in held)
        if not len(codes) or not len(queries):
            return
        order = np.lexsort((ids, codes))
        codes, ids = codes[order], ids[order]
        starts = np.flatnonzero(np.append(True, codes[1:] != codes[:-1]))
        ends = np.append(starts[1:], len(codes))
        distinct, asked = np.unique(queries, return_inverse=True)
        members = np.split(np.argsort(asked, kind="stable"), np.cumsum(np.bincount(asked))[:-1])
        rows: list[tuple] = []
        # One code more than asked for, as a query may find itself.
        for number, places, distances in nearest(codes[starts], distinct, k + 1):
            best = sorted((d, int(i)) for p, d in zip(places.tolist(), distances.tolist()) for i in ids[starts[p]:min(ends[p], starts[p] + k + 1)])[:k + 1]
            for q in query_ids[members[number]].tolist():
                rows += [(q, i, d) for d, i in best if i != q][:k]
            if len(rows) > 50_000:
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*rows)], names)
                rows = []
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*rows)], names)

    return run


def search(codes: DataFrame, queries: DataFrame, k: int = 10, blocks: int | None = None) -> DataFrame:
    """The k nearest codes of each query: ``query_id``, ``rank``, ``neighbour_id``, ``distance``.

    Both tables have ``id`` and ``code``. Ties go to the smaller id, and a row is not its own neighbour.
    ``blocks`` is the number of blocks of codes, by default one for each shuffle partition; a block and the
    queries have to fit in a task. Fewer than k rows come back only where there are fewer codes.
    """
    ship_package(codes.sparkSession)
    blocks = blocks or int(codes.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = codes.select(F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias("block"), "id", "code", F.lit(False).alias("asks"))
    sent = queries.select(F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), "id", "code", F.lit(True).alias("asks"))
    best = dealt.unionByName(sent).repartitionById(blocks, "block").mapInArrow(
        _block_search(k), "query_id bigint, neighbour_id bigint, distance bigint")
    order = Window.partitionBy("query_id").orderBy("distance", "neighbour_id")
    return best.distinct().withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select(
        "query_id", "rank", "neighbour_id", "distance")


def _vector_search(k: int):
    names = ["query_id", "neighbour_id", "distance", "cosine"]
    types = [pa.int64(), pa.int64(), pa.int64(), pa.float64()]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, tuple[dict, dict]] = {}  # by length; a row that is stored twice is one vector
        for batch in batches:
            for vec_id, vector, asks in zip(batch.column(1).to_pylist(), batch.column(2), batch.column(3).to_pylist()):
                values = np.nan_to_num(vector.values.to_numpy(zero_copy_only=False).astype(np.float64))
                held.setdefault(len(values), ({}, {}))[asks][vec_id, values.tobytes()] = values / (np.linalg.norm(values) or 1)
        for stored, asking in held.values():
            if not stored or not asking:
                continue
            ids, query_ids = (np.array([vec_id for vec_id, _ in x]) for x in (stored, asking))
            vectors, queries = (np.array(list(x.values())) for x in (stored, asking))
            own = int(np.unique(ids, return_counts=True)[1].max())
            rows: list[tuple] = []
            # More than asked for, as a query may find itself.
            for query_id, (places, cosines, distances) in zip(query_ids.tolist(), nearest_vectors(vectors, queries, k + own)):
                other = ids[places] != query_id
                places, cosines, distances = places[other], cosines[other], distances[other]
                best = np.lexsort((ids[places], -cosines))[:k]
                rows += zip([query_id] * len(best), ids[places[best]].tolist(), distances[best].tolist(), cosines[best].tolist())
                if len(rows) > 50_000:
                    yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), types)], names)
                    rows = []
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), types)], names)

    return run


def search_vectors(vectors: DataFrame, queries: DataFrame, k: int = 10, blocks: int | None = None) -> DataFrame:
    """The k vectors of largest cosine for each query: ``query_id``, ``rank``, ``neighbour_id``, ``distance``, ``cosine``.

    Both tables have ``vec_id`` and ``embedding``; rows without an id or without numbers take no part, and
    vectors are compared with those of their own length. ``distance`` is the number of differing
    bits of 1024. Ties, a row's own id and ``blocks`` are as in ``search``.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    blocks = blocks or int(spark.conf.get("spark.sql.shuffle.partitions"))
    usable = "vec_id is not null and size(embedding) > 0"
    dealt = vectors.filter(usable).select(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block"), "vec_id", "embedding", F.lit(False).alias("asks"))
    sent = queries.filter(usable).select(F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"), "vec_id", "embedding", F.lit(True).alias("asks"))
    best = dealt.unionByName(sent).repartitionById(blocks, "block").mapInArrow(
        _vector_search(k), "query_id bigint, neighbour_id bigint, distance bigint, cosine double")
    order = Window.partitionBy("query_id").orderBy(F.desc("cosine"), "neighbour_id")
    return best.distinct().withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select(
        "query_id", "rank", "neighbour_id", "distance", "cosine")


def similar_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The ten nearest vectors of every vector whose id is divisible by 20."""
    vectors = spark.read.parquet(table_path(tables, "embeddings")).select("vec_id", "embedding")
    return search_vectors(vectors, vectors.filter("vec_id % 20 = 0"))
