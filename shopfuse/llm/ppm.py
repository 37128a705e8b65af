"""Scoring texts by prediction by partial matching (PPM) over byte contexts.

The model is a trie of byte contexts up to ``ORDER`` bytes, counted over all training texts.
A byte is predicted by the longest context in which it was seen. Each shorter context costs an
escape, whose probability grows with the number of different bytes seen (as in method D), and leaves
out the bytes that the longer context already ruled out (symbol exclusion).

The trie grows with the corpus, so it is never held in one place. Texts are gathered in blocks.
A block asks for the log probability of each different (context, byte) string in it, and these
requests are dealt out by the last two bytes of the context, so that a context and its longer
forms lie together; only contexts of one byte or none are shared with all tasks, at most 65,536
numbers. What comes back to a block is as long as its own list of different strings.

A unigram word model is computed on the way, as a base to compare with.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfuse.llm.kernels import LOWER, scramble, sliced, word_hashes
from shopfuse.session import cut_lineage, ship_package, table_path

ORDER = 5
#: Taken from the count of each byte seen in a context, and given to its escape.
DISCOUNT = 0.3
BLOCK_BYTES = 24 << 20
_FULL = 8 * (ORDER + 1)
_STRINGS, _WORDS = 0, 1


def _packed(values: np.ndarray) -> bytes:
    return len(values).to_bytes(8, "little") + (pa.compress(values.tobytes(), codec="zstd", asbytes=True) if len(values) else b"")


def _unpacked(data: bytes, kind: type) -> np.ndarray:
    n = int.from_bytes(data[:8], "little")
    return np.frombuffer(pa.decompress(data[8:], n * np.dtype(kind).itemsize, codec="zstd", asbytes=True), kind) if n else np.zeros(0, kind)


def _gaps(keys: np.ndarray) -> bytes:
    return _packed(np.diff(keys, prepend=np.uint64(0)))


def _from_gaps(data: bytes) -> np.ndarray:
    return np.cumsum(_unpacked(data, np.uint64), dtype=np.uint64)


def context_strings(body: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each byte with the ``ORDER`` bytes before it, as one integer, and the number of its text.

    A text begins after zero bytes and ends with one, which is predicted like the others.
    """
    sizes = np.diff(at)
    padded = np.zeros(len(body) + ORDER * (len(sizes) + 1) + 8, np.uint8)
    text = np.repeat(np.arange(len(sizes)), sizes)
    padded[np.arange(len(body)) + ORDER * text + 7] = LOWER[body]
    # Eight bytes from each place on, read as one integer: the last is the byte to predict.
    windows = np.ndarray(len(padded) - 7, ">u8", padded, strides=(1,))
    text = np.repeat(np.arange(len(sizes)), sizes + 1)
    return windows[np.arange(len(text)) + text * (ORDER - 1)].astype(np.uint64) & np.uint64((1 << _FULL) - 1), text


def _summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, with their summed counts."""
    if not len(keys):
        return keys, counts
    order = np.argsort(keys)
    keys, counts = keys[order], counts[order]
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    return keys[starts], np.add.reduceat(counts, starts)


def _counted(keys: np.ndarray, train: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys with the number of times that training texts hold them."""
    seen, times = np.unique(keys[train], return_counts=True)
    other, _ = np.unique(keys[~train], return_counts=True)  # with counts it sorts, which is faster here than hashing
    return _summed(np.concatenate([seen, other]), np.concatenate([times, np.zeros(len(other), np.int64)]))


def _blocks(buckets: int):
    """Rows of two kinds: a block's texts, and for each bucket what the block asks for."""
    names = ["block", "ids", "held", "sizes", "body", "kind", "bucket", "keys", "counts"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = TaskContext.get().partitionId() << 24
        pieces, bodies, found, size = [], [], ([], []), 0

        def sent() -> Iterator[pa.RecordBatch]:
            ids, held = (pa.concat_arrays([p.column(i) for p in pieces]) for i in (0, 1))
            sizes = pa.array(np.concatenate([np.diff(at) for _, at in bodies]))
            whole = _packed(np.concatenate([body for body, _ in bodies]))
            lists = [pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), x) for x in (ids, held, sizes)]
            yield pa.RecordBatch.from_arrays([pa.array([block]), *lists, pa.array([whole], pa.binary()), pa.nulls(1, pa.int32()),
                                              pa.nulls(1, pa.int32()), pa.nulls(1, pa.binary()), pa.nulls(1, pa.binary())], names)
            for kind in (_STRINGS, _WORDS):
                keys, counts = _summed(*(np.concatenate(x) for x in zip(*found[kind])))
                shown = scramble(keys >> np.uint64(8) & np.uint64(0xFFFF)) if kind == _STRINGS else keys
                bucket = (shown % np.uint64(buckets)).astype(np.int64)
                order = np.argsort(bucket, kind="stable")
                ends = np.searchsorted(bucket[order], np.arange(buckets + 1))
                rows = [(b, _gaps(keys[order[i:j]]), _packed(counts[order[i:j]])) for b, (i, j) in enumerate(zip(ends, ends[1:])) if j > i]
                none = [pa.nulls(len(rows), t) for t in (pa.list_(pa.int64()), pa.list_(pa.bool_()), pa.list_(pa.int64()), pa.binary())]
                yield pa.RecordBatch.from_arrays([pa.array([block] * len(rows), pa.int64()), *none, pa.array([kind] * len(rows), pa.int32()),
                                                  pa.array([r[0] for r in rows], pa.int32()), pa.array([r[1] for r in rows], pa.binary()),
                                                  pa.array([r[2] for r in rows], pa.binary())], names)

        for piece, body, at in sliced(batches, 2):
            train = ~piece.column(1).to_numpy(zero_copy_only=False).astype(bool)
            strings, text = context_strings(body, at)
            found[_STRINGS].append(_counted(strings, train[text]))
            words, text = word_hashes(body, at)
            found[_WORDS].append(_counted(words, train[text]))
            pieces.append(piece)
            bodies.append((body, at))
            size += len(body)
            if size >= BLOCK_BYTES:
                yield from sent()
                block, pieces, bodies, found, size = block + 1, [], [], ([], []), 0
        if pieces:
            yield from sent()

    return run


def _pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of single bytes after one byte, of which there are 65,536 at most."""
    total = np.zeros(1 << 16, np.int64)
    for batch in batches:
        for keys, counts in zip(batch.column(0), batch.column(1)):
            pair = (_from_gaps(keys.as_py()) & np.uint64(0xFFFF)).astype(np.int64)
            np.add.at(total, pair, _unpacked(counts.as_py(), np.int64))
    seen = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["pair", "n"])


class _Level:
    """Counts of bytes after the contexts of one length, as sorted arrays."""

    def __init__(self, strings: np.ndarray, counts: np.ndarray, longer: _Level | None):
        self.strings, self.counts = strings, counts
        context = strings >> np.uint64(8)
        starts = np.flatnonzero(np.append(True, context[1:] != context[:-1])) if len(context) else np.zeros(0, np.int64)
        self.contexts, self.starts = context[starts], starts
        self.total = np.add.reduceat(counts, starts) if len(starts) else counts
        self.different = np.diff(starts, append=len(strings))
        self.longer = longer

    def ruled_out(self, mask: np.uint64) -> np.ndarray:
        """How often the bytes seen after each longer context follow its shorter form here."""
        if not len(self.longer.starts):
            return np.zeros(0, np.int64)
        return np.add.reduceat(self.counts[np.searchsorted(self.strings, self.longer.strings & mask)], self.longer.starts)


def _find(sorted_keys: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of keys in a sorted array, and whether they are there."""
    if not len(sorted_keys):
        return np.zeros(len(keys), np.int64), np.zeros(len(keys), bool)
    place = np.minimum(np.searchsorted(sorted_keys, keys), len(sorted_keys) - 1)
    return place, sorted_keys[place] == keys


def log_probabilities(strings: np.ndarray, counts: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """log10 probability of the last byte of each string after the others.

    ``strings`` are sorted and distinct, ``counts`` say how often training texts hold them (0 for
    strings only asked for), and ``pairs`` counts all two-byte strings.
    """
    result, waiting, longer = np.zeros(len(strings)), np.arange(len(strings)), None
    known = counts > 0
    for order in range(ORDER, -1, -1):
        mask = np.uint64((1 << 8 * (order + 1)) - 1)
        if order >= 2:
            level = _Level(*_summed(strings[known] & mask, counts[known]), longer)
        else:
            table = pairs if order else pairs.reshape(256, 256).sum(axis=0)
            level = _Level(np.flatnonzero(table).astype(np.uint64), table[table > 0], longer)
        asked = strings[waiting]
        place, seen = _find(level.contexts, (asked & mask) >> np.uint64(8))
        total, different = (np.where(seen, x[place], 0) if len(x) else np.zeros(len(asked)) for x in (level.total, level.different))
        if longer is not None:
            above, had = _find(longer.contexts, (asked & longer.mask) >> np.uint64(8))
            if len(longer.contexts):
                total = total - np.where(had, level.ruled_out(mask)[above], 0)
                different = different - np.where(had, longer.different[above], 0)
        at, hit = _find(level.strings, asked & mask)
        hit &= seen
        result[waiting[hit]] += np.log10((level.counts[at[hit]] - DISCOUNT) / total[hit])
        escapes = ~hit & (different > 0)
        result[waiting[escapes]] += np.log10(DISCOUNT * different[escapes] / total[escapes])
        waiting = waiting[~hit]
        level.mask, longer = mask, level
    return result - np.where(np.isin(np.arange(len(strings)), waiting), np.log10(max(1, 256 - len(longer.strings))), 0)


def _answers(pairs: np.ndarray):
    names = ["block", "kind", "keys", "values", "n", "v"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked = [[], []]
        for batch in batches:
            for block, kind, keys, counts in zip(*(batch.column(i) for i in range(4))):
                asked[kind.as_py()].append((block.as_py(), _from_gaps(keys.as_py()), _unpacked(counts.as_py(), np.int64)))
        for kind, requests in enumerate(asked):
            if not requests:
                continue
            keys, counts = _summed(np.concatenate([r[1] for r in requests]), np.concatenate([r[2] for r in requests]))
            values = log_probabilities(keys, counts, pairs).astype(np.float32) if kind == _STRINGS else counts
            for i, (block, own, _) in enumerate(requests):
                told = (int(counts.sum()), int((counts > 0).sum())) if kind == _WORDS and not i else (0, 0)
                yield pa.RecordBatch.from_arrays([pa.array([block]), pa.array([kind], pa.int32()), pa.array([_gaps(own)], pa.binary()),
                                                  pa.array([_packed(values[np.searchsorted(keys, own)])], pa.binary()),
                                                  pa.array([told[0]]), pa.array([told[1]])], names)

    return run


def _scored(tokens: int, different: int, ends: int):
    names = ["doc_id", "held_out", "n_tokens", "n_known", "base_score", "score"]
    scale = tokens + 0.1 * (different + 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                ids, held, sizes, body, answers = (batch.column(i)[row] for i in range(5))
                tables = []
                for kind, value in ((_STRINGS, np.float32), (_WORDS, np.int64)):
                    own = [a for a in answers.as_py() or [] if a["kind"] == kind]
                    keys = np.concatenate([np.zeros(0, np.uint64)] + [_from_gaps(a["keys"]) for a in own])
                    values = np.concatenate([np.zeros(0, value)] + [_unpacked(a["values"], value) for a in own])
                    order = np.argsort(keys)
                    tables.append((keys[order], values[order]))
                at = np.append(0, np.cumsum(sizes.values.to_numpy()))
                whole, n = _unpacked(body.as_py(), np.uint8), len(at) - 1
                texts = pa.Array.from_buffers(pa.large_string(), n, [None, pa.py_buffer(at.astype(np.int64)), pa.py_buffer(whole)])
                record = pa.RecordBatch.from_arrays([texts, ids.values, held.values], ["text", "id", "held"])
                for piece, part, ends_at in sliced([record], 0):
                    count = piece.num_rows
                    strings, text = context_strings(part, ends_at)
                    # Strings are looked up in order, which is much faster than at random. They leave 16 bits
                    # for the number of their text, so that both are sorted as one integer.
                    score = np.zeros(count)
                    for first in range(0, count, 1 << 16):
                        some = slice(*np.searchsorted(text, (first, first + (1 << 16))))
                        both = np.sort(strings[some] << np.uint64(16) | (text[some] - first).astype(np.uint64))
                        keys = both >> np.uint64(16)
                        starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
                        values = np.repeat(tables[0][1][np.searchsorted(tables[0][0], keys[starts])], np.diff(starts, append=len(keys)))
                        sums = np.bincount((both & np.uint64(0xFFFF)).astype(np.int64), values)
                        score[first:first + len(sums)] = sums
                    words, text = word_hashes(part, ends_at)
                    times = tables[1][1][np.searchsorted(tables[1][0], words)] if len(words) else np.zeros(0, np.int64)
                    base = np.bincount(text, np.log10((times + 0.1) / scale), count) + np.log10((ends + 0.1) / scale)
                    yield pa.RecordBatch.from_arrays([piece.column(1), piece.column(2), pa.array(np.bincount(text, minlength=count) + 1),
                                                      pa.array(np.bincount(text[times > 0], minlength=count) + int(ends > 0)),
                                                      pa.array(base), pa.array(score)], names)

    return run


def held_out(doc_id: str) -> Column:
    """One document in ten, chosen by its id; documents of null id are held out."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit(""))) % 10 == 0


def score_texts(docs: DataFrame) -> DataFrame:
    """Score texts (``doc_id``, ``text``, ``held``) by a model of those that are not ``held``.

    Returns for each row ``doc_id``, ``held_out``, ``n_tokens`` (words and one end), ``n_known`` (tokens
    that training texts hold), ``train_tokens``, ``base_score`` (log10 probability under word frequencies,
    0.1 added to each count) and ``score`` (log10 probability of the bytes under PPM). A-Z counts as a-z.
    Null and empty texts consist of their end. Without training texts all bytes are equally likely.
    """
    spark = docs.sparkSession
    ship_package(spark)
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    plain = docs.select("doc_id", "held", "text")
    staged = cut_lineage(plain.mapInArrow(_blocks(buckets), "block bigint, ids array<bigint>, held array<boolean>, sizes array<bigint>, "
                                                            "body binary, kind int, bucket int, keys binary, counts binary"))
    asked = staged.filter("kind is not null").select("block", "kind", "keys", "counts", "bucket")
    pairs = np.zeros(1 << 16, np.int64)
    small = asked.filter(F.col("kind") == _STRINGS).select("keys", "counts").mapInArrow(_pairs, "pair bigint, n bigint")
    for pair, n in small.groupBy("pair").agg(F.sum("n")).collect():  # at most 65,536 rows
        pairs[pair] = n
    answers = cut_lineage(asked.repartitionById(buckets, "bucket").mapInArrow(
        _answers(pairs), "block bigint, kind int, keys binary, values binary, n bigint, v bigint"))
    texts = staged.filter("kind is null").select("block", "ids", "held", "sizes", "body")
    ends = texts.select(F.sum(F.size(F.filter("held", lambda h: ~h)))).first()[0] or 0
    words, different = answers.agg(F.sum("n"), F.sum("v")).first()
    tokens, different = (words or 0) + ends, (different or 0) + int(ends > 0)
    told = answers.groupBy("block").agg(F.collect_list(F.struct("kind", "keys", "values")).alias("answers"))
    joined = texts.join(told, "block", "left").select("ids", "held", "sizes", "body", "answers")
    scored = joined.mapInArrow(_scored(tokens, different, ends), "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, "
                                                                 "base_score double, score double")
    return scored.select("doc_id", "held_out", "n_tokens", "n_known", F.lit(tokens).cast("bigint").alias("train_tokens"), "base_score", "score")


def scored_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Score every document by a model of nine tenths of them."""
    docs = spark.read.parquet(table_path(tables, "documents"))
    return score_texts(docs.select("doc_id", "text", held_out("doc_id").alias("held")))
