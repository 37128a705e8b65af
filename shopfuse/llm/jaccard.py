"""Exact Jaccard join of documents on word shingles, by PartEnum signatures.

PartEnum (Arasu, Ganti and Kaushik, "Efficient Exact Set-Similarity Joins", VLDB 2006)
turns similarity into equality. Sets are put into bands of similar size. Two sets of
a band that are similar enough differ in at most ``k`` features, so when the feature domain
is cut into more than ``k / 2`` parts, the sets differ by at most one feature in one of them; cut
into smaller parts again, all of these but one agree. Every choice of all but one is hashed to
a signature, and similar sets share at least one. Candidates are then compared exactly.

Documents with equal sets count as one throughout. To find which documents are connected,
not every pair is needed. Two sets that share a signature with no third are compared at once. In
larger groups, a set with too many features that no other such set has can be linked with nothing
there and is left out. The others are then compared with the one among them that has most in common
with others, and after that only pairs that this left in different components are compared, unless
a parity check of their features shows them unlike.
"""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfuse.llm.aside import set_aside
from shopfuse.llm.components import components
from shopfuse.llm.kernels import Packets, scramble, sliced, unpacked, word_hashes
from shopfuse.operators.joins import DEFAULT_BROADCAST_BYTES, stored_size
from shopfuse.session import cut_lineage, ship_package, table_path

PARTS = 3  # second-level parts, of which one may differ
PARITIES = 16  # words of 64 parity bits that tell most unlike sets apart
HELD_PAIRS = 1_000_000  # that a task collects before it sends them; each takes about 110 bytes then
SPARE = 3  # first-level parts beyond those needed, so that nearly empty ones can be left out


def shingle_sets(body: np.ndarray, at: np.ndarray, width: int) -> list[np.ndarray]:
    """Sorted distinct hashes of the ``width``-word shingles of each text.

    A text with fewer words gives its whole word sequence as one shingle; one without words, none.
    """
    words, text = word_hashes(body, at)
    counts = np.bincount(text, minlength=len(at) - 1)
    ends = np.cumsum(counts)
    windows = words
    for i in range(1, width):
        windows = scramble(windows[:-1] * np.uint64(3) ^ words[i:]) if len(words) > i else windows[:0]
    found = []
    for n, end in zip(counts.tolist(), ends.tolist()):
        if n >= width:
            found.append(np.unique(windows[end - n:end - width + 1]))
        elif n:
            whole = words[end - n:end - n + 1]
            for i in range(1, n):
                whole = scramble(whole * np.uint64(3) ^ words[end - n + i:end - n + i + 1])
            found.append(whole)
        else:
            found.append(words[:0])
    return found


class Signer:
    """Signatures of sets for links of at least ``percent`` of 100 in Jaccard similarity."""

    def __init__(self, percent: int):
        self.percent, self.least = percent, [1]  # the least size of each band

    def _most(self, band: int) -> int:
        while len(self.least) <= band + 1:
            self.least.append(self.least[-1] * 100 // self.percent + 1)
        return self.least[band + 1] - 1

    def sign(self, features: np.ndarray) -> np.ndarray:
        """All signatures of a set: those of its own band and of the next larger one."""
        while self.least[-1] <= len(features):
            self._most(len(self.least))
        own = bisect_right(self.least, len(features)) - 1
        return np.concatenate([self._signatures(features, band) for band in (own, own + 1)])

    def _signatures(self, features: np.ndarray, band: int) -> np.ndarray:
        differ = 2 * self._most(band) * (100 - self.percent) // (100 + self.percent)
        salt = scramble(np.array([band], np.uint64))
        if not differ:
            return scramble(np.sum(features, keepdims=True) ^ salt)
        outer = differ // 2 + 1 + SPARE
        cells = np.zeros(outer * PARTS, np.uint64)
        inner = np.zeros(outer * PARTS, np.int64)
        cell = (scramble(features ^ salt) % np.uint64(outer * PARTS)).astype(np.int64)
        np.add.at(cells, cell, features)
        np.add.at(inner, cell, 1)
        cells, inner = cells.reshape(outer, PARTS), inner.reshape(outer, PARTS)
        rest = cells.sum(axis=1, keepdims=True) - cells  # all parts but one
        bare = inner.sum(axis=1, keepdims=True) == inner
        names = scramble(np.arange(outer * PARTS, dtype=np.uint64).reshape(outer, PARTS) + salt)
        signatures = scramble(rest ^ names)
        # Linked sets agree in more than SPARE outer parts. One that is bare in no more of them
        # therefore shares a signature elsewhere, and these say nothing about it.
        if bare.any(axis=1).sum() <= SPARE:
            return signatures[~bare]
        return signatures.ravel()


def _signed(width: int, percent: int, buckets: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        signer, packets, seen = Signer(percent), Packets(buckets, brief=True, held=HELD_PAIRS), set()

        def sent() -> pa.RecordBatch:
            rows = packets.batch()
            none = pa.nulls(rows.num_rows, pa.int64())
            return pa.RecordBatch.from_arrays([rows.column(0), none, none, none, *rows.columns[1:]],
                                              ["bucket", "doc_id", "n_shingles", "set_id", "keys", "owners"])

        for piece, body, at in sliced(batches, 1):
            sizes, ids = [], []
            for features in shingle_sets(body, at, width):
                sizes.append(len(features))
                name = int(scramble(np.sum(scramble(features), keepdims=True))[0].astype(np.int64)) if len(features) else None
                ids.append(name)
                if name is not None and name not in seen:
                    seen.add(name)
                    signatures = signer.sign(features)
                    packets.add(signatures, np.full(len(signatures), name, np.int64))
            none = pa.nulls(len(sizes), pa.binary())
            bucket = pa.array((np.arange(len(sizes)) % buckets).astype(np.int32))
            yield pa.RecordBatch.from_arrays([bucket, piece.column(0), pa.array(sizes, pa.int64()), pa.array(ids, pa.int64()), none, none],
                                             ["bucket", "doc_id", "n_shingles", "set_id", "keys", "owners"])
            if packets.full():
                yield sent()
        yield sent()

    return run


def _matched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Groups of sets that share a signature, as rows (group, set_id); document rows pass through."""
    names = ["doc_id", "n_shingles", "set_id", "group"]
    parts = []
    for batch in batches:
        rows = batch.filter(batch.column(4).is_null())
        yield pa.RecordBatch.from_arrays([*rows.columns[1:4], pa.nulls(rows.num_rows, pa.int64())], names)
        parts.append(unpacked(batch.column(4), batch.column(5)))
    if not parts:
        return
    key, owner = (np.concatenate(x) for x in zip(*parts))
    parts.clear()
    order = np.argsort(key, kind="stable")
    key = key[order]
    same = key[1:] == key[:-1]
    shared = np.zeros(len(key), bool)
    shared[1:] |= same
    shared[:-1] |= same
    key, owner = key[shared], owner[order][shared]
    order = np.lexsort((owner, key))
    key, owner = key[order], owner[order]
    once = np.ones(len(key), bool)  # a set may come from several tasks
    once[1:] = (key[1:] != key[:-1]) | (owner[1:] != owner[:-1])
    key, owner = key[once], owner[once]
    if not len(key):
        return
    starts = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
    lengths = np.diff(starts, append=len(key))
    group = np.add.reduceat(scramble(owner.astype(np.uint64)), starts)
    _, first = np.unique(group, return_index=True)  # signatures shared by the same sets say it once
    chosen = np.zeros(len(starts), bool)
    chosen[first] = True
    chosen &= lengths > 1
    keep = np.repeat(chosen, lengths)
    none = pa.nulls(int(keep.sum()), pa.int64())
    yield pa.RecordBatch.from_arrays([none, none, pa.array(owner[keep]), pa.array(np.repeat(group, lengths)[keep].astype(np.int64))], names)


def _named_sets(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[list[tuple[int, np.ndarray]]]:
    for _, body, at in sliced(batches, 0):
        yield [(int(scramble(np.sum(scramble(s), keepdims=True))[0].astype(np.int64)), s) for s in shingle_sets(body, at, width) if len(s)]


def _parities(width: int):
    """Size and parity bits of each text's set. Sets that differ in h features differ in at most h of these bits."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for sets in _named_sets(batches, width):
            bits = [np.packbits(np.bincount((s % np.uint64(64 * PARITIES)).astype(np.int64), minlength=64 * PARITIES) & 1 > 0) for _, s in sets]
            yield pa.RecordBatch.from_arrays([pa.array([name for name, _ in sets], pa.int64()), pa.array([len(s) for _, s in sets], pa.int64()),
                                              pa.array([b.view(np.int64) for b in bits], pa.list_(pa.int64()))], ["set_id", "size", "parities"])

    return run


def _features(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for sets in _named_sets(batches, width):
            yield pa.RecordBatch.from_arrays([pa.array([name for name, _ in sets], pa.int64()),
                                              pa.array([s.view(np.int64) for _, s in sets], pa.list_(pa.int64()))], ["set_id", "features"])

    return run


def _packed_features(width: int, buckets: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packets = Packets(buckets, brief=True, held=HELD_PAIRS)
        for sets in _named_sets(batches, width):
            for name, features in sets:
                packets.add(features, np.full(len(features), name, np.int64))
            if packets.full():
                yield packets.batch()
        yield packets.batch()

    return run


def _alone(buckets: int):
    """For each set, how many features of this bucket no other set has, packed by the bucket of the set."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [unpacked(b.column(1), b.column(2)) for b in batches] or [unpacked([], [])]
        key, owner = (np.concatenate(x) for x in zip(*parts))
        order = np.argsort(key, kind="stable")
        same = np.diff(key[order]) == 0
        shared = (np.append(same, False) | np.append(False, same))[:len(key)]
        packets = Packets(buckets)
        ids, counts = np.unique(owner[order][~shared], return_counts=True)
        packets.add(ids.view(np.uint64), counts)
        yield packets.batch()

    return run


def _summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sum of all counts of a set."""
    parts = [unpacked(b.column(1), b.column(2)) for b in batches] or [unpacked([], [])]
    ids, counts = (np.concatenate(x) for x in zip(*parts))
    ids, place = np.unique(ids, return_inverse=True)
    yield pa.RecordBatch.from_arrays([pa.array(ids.view(np.int64)), pa.array(np.bincount(place, counts, len(ids)).astype(np.int64))], ["set_id", "alone"])


def _possible(shared: str, size: Column, other: Column, percent: int) -> Column:
    """Whether a set can be linked with one of size ``other`` when it has ``shared`` features in common with any."""
    common = F.least(F.col(shared), other)
    return common * 100 >= (size + other - common) * percent


def _alike(size: Column, other: Column, bits: str, other_bits: str, percent: int) -> Column:
    """Whether the parity bits of two sets allow a link."""
    unlike = sum((F.bit_count(F.col(bits)[i].bitwiseXOR(F.col(other_bits)[i])) for i in range(PARITIES)), F.lit(0))
    return unlike * (100 + percent) <= (size + other) * (100 - percent)


def _links(pairs: DataFrame, sets: DataFrame, texts_of: Callable[[DataFrame], DataFrame], width: int, percent: int) -> DataFrame:
    """Those pairs (``a``, ``b``) whose sets are similar enough. Features are only made where the parity bits allow a link."""
    near = pairs
    for side in "ab":
        near = near.join(sets.select(F.col("set_id").alias(side), F.col("size").alias(f"n{side}"), F.col("parities").alias(f"p{side}")), side)
    near = cut_lineage(near.filter(_alike(F.col("na"), F.col("nb"), "pa", "pb", percent)).select("a", "b", (F.col("na") + F.col("nb")).alias("n")))
    features = texts_of(near.select(F.explode(F.array("a", "b")).alias("set_id"))).mapInArrow(
        _features(width), "set_id bigint, features array<bigint>").dropDuplicates(["set_id"])
    both = (near.join(features.select(F.col("set_id").alias("a"), F.col("features").alias("fa")), "a")
            .join(features.select(F.col("set_id").alias("b"), F.col("features").alias("fb")), "b"))
    return (both.select("a", "b", "n", F.size(F.array_intersect("fa", "fb")).alias("i"))
            .filter(F.col("i") * 100 >= (F.col("n") - F.col("i")) * percent).select("a", "b"))


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """Group documents (``doc_id``, ``text``) that similarity links connect.

    Two documents are linked when their sets of ``width``-word shingles (A-Z taken as a-z) have a
    Jaccard similarity of at least ``percent`` of 100. Returns, for each row, ``doc_id``, ``n_shingles``
    (distinct ones) and ``component_id``, the smallest ``doc_id`` that links reach. Texts without words,
    null ones included, are linked with nothing. Rows without a ``doc_id`` may go unlinked; name them first, as ``one_of_each`` does.
    """
    spark = docs.sparkSession
    ship_package(spark)
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select("doc_id", "text")
    signed = texts.mapInArrow(_signed(width, percent, buckets),
                              "bucket int, doc_id bigint, n_shingles bigint, set_id bigint, keys binary, owners binary")
    found = cut_lineage(signed.repartitionById(buckets, "bucket").mapInArrow(
        _matched, "doc_id bigint, n_shingles bigint, set_id bigint, group bigint"))
    members = found.filter("group is not null").select("group", "set_id").distinct()
    sized = found.filter("group is null").select("doc_id", "n_shingles", "set_id")

    # One document speaks for each set that takes part in a comparison.
    asked = members.select("set_id").distinct()
    speakers = cut_lineage(sized.join(asked, "set_id", "left_semi").groupBy("set_id").agg(F.min("doc_id").alias("doc_id")))

    def texts_of(ids: DataFrame) -> DataFrame:
        """The texts of some sets, and others of equal ``doc_id``. They are only shuffled if the ids are too many to send to every task."""
        chosen = cut_lineage(speakers.join(ids.distinct(), "set_id", "left_semi").select("doc_id").distinct())
        few = stored_size(chosen) <= DEFAULT_BROADCAST_BYTES
        return texts.join(F.broadcast(chosen) if few else chosen, "doc_id", "left_semi").select("text")

    sets = cut_lineage(texts_of(asked).mapInArrow(_parities(width), "set_id bigint, size bigint, parities array<bigint>").dropDuplicates(["set_id"]))
    # Only groups of more than two can save comparisons, so only their sets are counted.
    crowds = members.join(members.groupBy("group").agg((F.count("*") > 2).alias("crowd")), "group")
    crowded = crowds.filter("crowd").select("set_id").distinct()
    alone = (texts_of(crowded).mapInArrow(_packed_features(width, buckets), Packets.TYPES).repartitionById(buckets, "bucket")
             .mapInArrow(_alone(buckets), Packets.TYPES).repartitionById(buckets, "bucket").mapInArrow(_summed, "set_id bigint, alone bigint"))
    rating = sets.join(alone, "set_id", "left").select("set_id", "size", (F.col("size") - F.coalesce("alone", F.lit(0))).alias("shared"))
    rated = cut_lineage(crowds.join(rating, "set_id").withColumn("shared", F.when(F.col("crowd"), F.col("shared")).otherwise(F.col("size"))))
    centres = rated.groupBy("group").agg(F.min("size").alias("least"), F.min_by(
        "set_id", F.struct(-F.col("shared") / F.col("size"), F.col("set_id"))).alias("centre"))
    # No set of the group is smaller than the least, and a larger partner has no more in common.
    members = cut_lineage(rated.join(centres, "group").filter(
        _possible("shared", F.col("size"), F.greatest("least", F.least("shared", "size")), percent)))
    star = members.filter("centre <> set_id").select(F.least("centre", "set_id").alias("a"), F.greatest("centre", "set_id").alias("b")).distinct()
    links = cut_lineage(_links(star, sets, texts_of, width, percent))
    reached = components(links)

    # Sets that still lie apart, though they share a signature, are compared with each other.
    placed = members.filter("crowd").join(reached.withColumnRenamed("vertex", "set_id"), "set_id", "left").select(
        "group", "set_id", "size", "shared", F.coalesce("component", "set_id").alias("place"))
    apart = placed.groupBy("group").agg(F.min("place").alias("x"), F.max("place").alias("y")).filter("x <> y").select("group")
    open_groups = cut_lineage(placed.join(apart, "group", "left_semi").join(sets.select("set_id", "parities"), "set_id"))
    left, right = (open_groups.select("group", *[F.col(c).alias(f"{c}_{side}") for c in ("set_id", "size", "shared", "place", "parities")]) for side in "ab")
    could = (_possible("shared_a", F.col("size_a"), F.col("size_b"), percent) & _possible("shared_b", F.col("size_b"), F.col("size_a"), percent)
             & (F.col("set_id_a") < F.col("set_id_b")) & (F.col("place_a") != F.col("place_b"))
             & _alike(F.col("size_a"), F.col("size_b"), "parities_a", "parities_b", percent))
    rest = left.join(right.withColumnRenamed("group", "_group"), (F.col("group") == F.col("_group")) & could).select(
        F.col("set_id_a").alias("a"), F.col("set_id_b").alias("b")).distinct().join(star, ["a", "b"], "left_anti")
    more = cut_lineage(_links(rest, sets, texts_of, width, percent))
    if not more.isEmpty():
        reached = components(links.unionByName(more))

    whole = sized.join(reached.withColumnRenamed("vertex", "set_id"), "set_id", "left").withColumn("_c", F.coalesce("component", "set_id"))
    whole = cut_lineage(whole.select("doc_id", "n_shingles", "_c"))
    least = whole.filter("_c is not null").groupBy("_c").agg(F.min("doc_id").alias("least"))
    return whole.join(least, "_c", "left").select("doc_id", "n_shingles", F.coalesce("least", "doc_id").alias("component_id"))


def one_of_each(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """One document of each group of near duplicates, the one of smallest ``doc_id``, with its own columns.

    Rows equal in id and text count as one; rows that share an id and differ in text are documents of
    their own. Null ids come before all others. Texts without words are duplicates of nothing.
    """
    shown, restored = set_aside(docs, "doc_id", "text")
    named = shown.withColumn("name", F.xxhash64("doc_id", "text"))
    groups = near_duplicates(named.select(F.col("name").alias("doc_id"), "text"), width, percent).select(
        F.col("doc_id").alias("name"), "component_id").dropDuplicates(["name"])
    first = named.select("name", "doc_id").join(groups, "name").groupBy("component_id").agg(
        F.min_by("name", F.struct("doc_id", "name")).alias("name"))
    return restored(named.join(first.select("name"), "name", "left_semi").dropDuplicates(["name"]))


def linked_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Components of all documents whose four-word shingles agree to 85 percent."""
    return near_duplicates(spark.read.parquet(table_path(tables, "documents")), width=4, percent=85)
