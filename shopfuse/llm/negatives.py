"""Hard negatives for contrastive training: rows of other labels that score nearly as high as a positive.

A score is the inner product of two vectors whose components were scaled and rounded down to integers.
Matrices are multiplied in float32, which is fast but exact only below 2**24. So they are multiplied
modulo several small primes, where no sum gets that large, and the exact signed score is put
together from its remainders (Chinese remainder theorem).

Rows lie in blocks, and blocks in groups of bounded size. A task holds one group and compares all anchors with
it, block by block. The first pass finds the positives of each anchor among the rows of its label, the
second its negatives within a window below each positive.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopfuse.session import cut_lineage, ship_package, table_path

# Moduli of the remainders: the largest primes whose remainders lie within 510 of zero.
PRIMES = (1021, 1019, 1013, 1009, 997, 991)
SLICE = 64  # components added up in float32: 64 * 510**2 < 2**24
LARGEST = 2 ** 55  # of scores
BLOCK_ROWS, BLOCK_ANCHORS, GROUP_ROWS = 4096, 512, 500_000
NONE = -2 ** 62
_PACKED = "n int, width int, ids binary, labels binary, numbers binary, goals binary"


def _rest(x: np.ndarray, prime: int) -> np.ndarray:
    return x - x // prime * prime


def residues(vectors: np.ndarray, primes: tuple[int, ...]) -> list[np.ndarray]:
    """Remainders of integer vectors, as near to zero as can be, for each prime."""
    found = []
    for prime in primes:
        rest = _rest(vectors, prime)
        found.append((rest - prime * (rest > prime // 2)).astype(np.float32))
    return found


def inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Exact inner products of all rows of two integer matrices."""
    longest = [np.sqrt((x.astype(np.float64) ** 2).sum(axis=1).max(initial=0)) for x in (left, right)]
    bound = float(longest[0] * longest[1]) * (1 + 1e-9) + 1
    if bound > LARGEST:
        raise ValueError(f"scores may reach {bound:.3g}, beyond {LARGEST}; use a smaller scale")
    count, span = 1, PRIMES[0]
    while span <= 2 * bound:
        span *= PRIMES[count]
        count += 1
    primes, value, unit = PRIMES[:count], np.zeros((len(left), len(right)), np.int64), 1
    for prime, x, y in zip(primes, residues(left, primes), residues(right, primes)):
        rest = np.zeros(value.shape, np.int32)
        for at in range(0, left.shape[1], SLICE):
            rest += _rest((x[:, at:at + SLICE] @ y[:, at:at + SLICE].T).astype(np.int32), prime)
        digit = _rest((rest - _rest(value, prime)) * pow(unit, -1, prime), prime)
        value += unit * digit
        unit *= prime
    value[value > unit // 2] -= unit
    return value


@dataclass
class Block:
    """Vectors of one length, sorted by label; ``goals`` has the positives' ids and scores of each anchor."""
    ids: np.ndarray
    labels: np.ndarray
    numbers: np.ndarray
    goals: np.ndarray | None

    def of(self, label: int) -> slice:
        return slice(*np.searchsorted(self.labels, [label, label + 1]))


def _packer(scale: float, size: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def packed(ids: np.ndarray, labels: np.ndarray, numbers: np.ndarray, goals: list | None) -> tuple:
        few = np.int16 if np.abs(numbers).max(initial=0) < 2 ** 15 else np.int64
        order = np.lexsort((ids, labels))
        pairs = None
        if goals is not None:
            most = max(map(len, goals))
            pairs = np.array([[(g["id"], g["score"]) for g in goals[i]] + [(0, NONE)] * (most - len(goals[i])) for i in order], np.int64).tobytes()
        return len(ids), numbers.shape[1], ids[order].tobytes(), labels[order].tobytes(), numbers[order].astype(few).tobytes(), pairs

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, size):
                piece = batch.slice(at, size)
                ids, labels = (piece.column(i).to_numpy().astype(np.int64) for i in (0, 1))
                goals = piece.column(3).to_pylist() if batch.num_columns > 3 else None
                vectors = piece.column(2)
                widths = vectors.value_lengths().to_numpy()
                flat, ends = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64), np.cumsum(widths)
                rows = []
                for width in np.unique(widths):
                    of = np.flatnonzero(widths == width)
                    numbers = np.floor(scale * flat[(ends[of] - width)[:, None] + np.arange(width)])
                    if np.abs(numbers).max(initial=0) >= LARGEST:
                        raise ValueError("a component is too large; use a smaller scale")
                    rows.append(packed(ids[of], labels[of], numbers.astype(np.int64), None if goals is None else [goals[i] for i in of]))
                kinds = (pa.int32(), pa.int32(), *[pa.binary()] * 4)
                yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*rows), kinds)], ["n", "width", "ids", "labels", "numbers", "goals"])

    return run


def _blocks(batch: pa.RecordBatch) -> Iterator[tuple[bool, int, Block]]:
    for asks, n, width, ids, labels, numbers, goals in zip(*(c.to_pylist() for c in batch.columns)):
        kind = np.int64 if n * width and len(numbers) == 8 * n * width else np.int16
        yield asks, width, Block(np.frombuffer(ids, np.int64), np.frombuffer(labels, np.int64), np.frombuffer(numbers, kind).reshape(n, width).astype(np.int64),
                                 None if goals is None else np.frombuffer(goals, np.int64).reshape(n, -1, 2))


def best(k: int, owner: np.ndarray, slot: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> tuple[np.ndarray, ...]:
    """The first ``k`` candidates of each (owner, slot), higher scores and then smaller ids first; equal ones count once."""
    order = np.lexsort((ids, -scores, slot, owner))
    owner, slot, ids, scores = (x[order] for x in (owner, slot, ids, scores))
    same = (np.diff(owner) == 0) & (np.diff(slot) == 0)
    new = np.append(True, ~(same & (np.diff(ids) == 0) & (np.diff(scores) == 0)))[:len(owner)]
    count = np.cumsum(new)
    first = np.append(True, ~same)[:len(owner)]
    begins = np.maximum.accumulate(np.where(first, count, 0))
    chosen = new & (count - begins < k)
    return owner[chosen], slot[chosen], ids[chosen], scores[chosen]


def _positives(k: int):
    def select(anchors: Block, rows: Block) -> Iterator[tuple[np.ndarray, ...]]:
        for label in np.intersect1d(anchors.labels, rows.labels).tolist():
            a, r = anchors.of(label), rows.of(label)
            ids = rows.ids[r]
            scores = inner_products(anchors.numbers[a], rows.numbers[r])
            scores[anchors.ids[a][:, None] == ids] = NONE
            # A stored row may be repeated; its copies must not take the places of others.
            fresh = np.unique(np.column_stack([ids, rows.numbers[r]]), axis=0, return_index=True)[1] if len(np.unique(ids)) < len(ids) else slice(None)
            scores, ids = scores[:, fresh], ids[fresh]
            last = np.partition(scores, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(scores), NONE)
            owner, place = np.nonzero((scores >= last[:, None]) & (scores > NONE))
            yield owner + a.start, np.zeros(len(owner), np.int64), ids[place], scores[owner, place]

    return select


def _negatives(low: int, high: int):
    def select(anchors: Block, rows: Block) -> Iterator[tuple[np.ndarray, ...]]:
        goals = anchors.goals[:, :, 1]
        exists = goals > NONE
        least, most = -(-np.where(exists, goals, 0) * low // 100), np.where(exists, goals, 0) * high // 100
        least, most = np.where(exists, least, -NONE), np.where(exists, most, NONE)
        scores = inner_products(anchors.numbers, rows.numbers)
        owner, place = np.nonzero((scores >= least.min(axis=1)[:, None]) & (scores <= most.max(axis=1)[:, None])
                                  & (anchors.labels[:, None] != rows.labels))
        found, ids = scores[owner, place], rows.ids[place]
        for slot in range(goals.shape[1]):
            inside = (found >= least[owner, slot]) & (found <= most[owner, slot])
            yield owner[inside], np.full(inside.sum(), slot), ids[inside], found[inside]

    return select


def _compared(k: int, select: Callable[[Block, Block], Iterator[tuple[np.ndarray, ...]]]):
    names = ["anchor_id", "positive_id", "positive_score", "id", "score"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list[Block]] = defaultdict(list)
        for batch in batches:  # rows come before anchors
            for asks, width, block in _blocks(batch):
                if not asks:
                    held[width].append(block)
                    continue
                # Each block of rows leaves k candidates at most, whatever the number of ties.
                found = [best(k, *(np.concatenate(x) for x in zip(*parts))) for rows in held[width] if (parts := list(select(block, rows)))]
                if not found:
                    continue
                owner, slot, ids, scores = best(k, *(np.concatenate(x) for x in zip(*found)))
                goals = block.goals[owner, slot] if block.goals is not None else np.zeros((len(owner), 2), np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in (block.ids[owner], goals[:, 0], goals[:, 1], ids, scores)], names)

    return run


def _search(rows: DataFrame, anchors: DataFrame, groups: int, k: int, select: Callable) -> DataFrame:
    """The best ``k`` rows of each anchor and positive: all groups of rows see all anchors."""
    dealt = rows.withColumn("group", F.pmod(F.xxhash64("ids", "numbers"), F.lit(groups)).cast("int"))
    sent = anchors.withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
    fields = ["n", "width", "ids", "labels", "numbers", "goals"]
    both = dealt.select("group", F.lit(False).alias("asks"), *fields).unionByName(sent.select("group", F.lit(True).alias("asks"), *fields))
    found = both.repartitionById(groups, "group").sortWithinPartitions("asks").select("asks", *fields).mapInArrow(
        _compared(k, select), "anchor_id bigint, positive_id bigint, positive_score bigint, id bigint, score bigint")
    order = Window.partitionBy("anchor_id", "positive_id", "positive_score").orderBy(F.desc("score"), "id")
    return found.distinct().withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 5,
                   low: int = 80, high: int = 100, scale: float = 256.0) -> DataFrame:
    """For each anchor and positive, the rows of other labels that score between ``low`` and ``high`` percent of it.

    Both tables have ``vec_id``, ``label`` (an integer) and ``embedding``. Scores are inner products of the integers
    ``floor(scale * x)``; higher scores come first, then smaller ids. The positives of an anchor are the
    best ``positives`` rows of its label with another id. Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1, at most
    ``negatives``), ``negative_id``, ``positive_score`` and ``negative_score``.

    Rows with a null id or label, or a vector that is null or has a null or infinite component or one that is not
    a number, take no part. Vectors are compared with those of their own length. A row that is stored
    several times counts once; of anchors that share an id, the least by label and vector counts.
    """
    ship_package(vectors.sparkSession)
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("embedding").isNotNull() & finite
    fields = ["vec_id", "label", "embedding"]
    rows = cut_lineage(vectors.select(*fields).filter(usable).mapInArrow(_packer(scale, BLOCK_ROWS), _PACKED))
    stored = rows.agg(F.sum("n")).first()[0] or 0
    groups = max(int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions")), -(-stored // GROUP_ROWS))
    asked = cut_lineage(anchors.select(*fields).filter(usable).groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("v"))
                        .select("vec_id", "v.label", "v.embedding"))
    near = _search(rows, asked.mapInArrow(_packer(scale, BLOCK_ANCHORS), _PACKED), groups, positives, _positives(positives))
    goals = near.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct("id", "score"))).alias("goals"))
    aimed = asked.join(goals, asked["vec_id"] == goals["anchor_id"]).select(*fields, "goals")
    hard = _search(rows, aimed.mapInArrow(_packer(scale, BLOCK_ANCHORS), _PACKED), groups, negatives, _negatives(low, high))
    return hard.select("anchor_id", "positive_id", F.col("rank").cast("int").alias("rank"), F.col("id").alias("negative_id"),
                       "positive_score", F.col("score").alias("negative_score"))


def mined_negatives(spark: SparkSession, tables: str) -> DataFrame:
    """Hard negatives of every vector whose id is divisible by 100.

    One label in seven is moved on by one, as wrongly labelled rows are what mining must cope with.
    """
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = spark.read.parquet(table_path(tables, "embeddings")).select("vec_id", moved.alias("label"), "embedding")
    return hard_negatives(vectors, vectors.filter("vec_id % 100 = 0"))
