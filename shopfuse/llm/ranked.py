"""Ranked lexical search: the documents that best match the words of a query, by a BM25-like score in integers.

Terms are runs of ASCII letters and digits and of all other characters beyond ASCII. The index has blocks of
documents, and in each the lists of all terms asked for, those of greatest impact first. A search reads its lists in
step, only forwards, and knows for each document a lower bound (what it has read) and an upper one (what
the lists may still add), as in the NRA algorithm (Fagin, Lotem and Naor, "Optimal Aggregation Algorithms
for Middleware", 2003). It reads on until every document that can be among the best has its final score.

A list that has come to impacts smaller than the least that a document of some length can have there holds
that document no more. So most lists need not be read to their end.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopfuse.llm.kernels import sliced, word_hashes
from shopfuse.session import cut_lineage, ship_package, table_path

QUERY_TERMS = 500_000  # terms of queries searched together; more are searched in turn
BLOCK_DOCS, BLOCK_ENTRIES = 8192, 1_000_000
READ_FIRST = 256
_AS_WORDS = np.array([b if b > 127 or chr(b).isalnum() else 32 for b in range(256)], np.uint8)
_INDEX = "n int, ids binary, lengths binary, terms binary, places binary, times binary, counts array<bigint>"


def _query_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for piece, body, at in (x for x in sliced(batches, 1)):
        words, text = word_hashes(_AS_WORDS[body], at)
        yield pa.RecordBatch.from_arrays([pa.array(piece.column(0).to_numpy()[text]), pa.array(words.view(np.int64))], ["item_id", "term"])


def _indexed(asked: np.ndarray, most_docs: int):
    """Blocks of the index, and at the end of a task its counts: documents with terms, all terms, documents of each term."""
    names = ["n", "ids", "lengths", "terms", "places", "times", "counts"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(len(asked) + 2, np.int64)
        parts: list[tuple[np.ndarray, ...]] = []
        docs = entries = 0

        def block() -> pa.RecordBatch:
            ids, lengths, terms, places, times = (np.concatenate(x) for x in zip(*parts))
            order = np.argsort(terms, kind="stable")
            packed = [ids, lengths, *(x[order].astype(np.uint32) for x in (terms, places, times))]
            return pa.RecordBatch.from_arrays([pa.array([docs], pa.int32()), *[pa.array([x.tobytes()], pa.binary()) for x in packed],
                                               pa.nulls(1, pa.list_(pa.int64()))], names)

        for piece, body, at in sliced(batches, 1):
            words, text = word_hashes(_AS_WORDS[body], at)
            lengths = np.bincount(text, minlength=piece.num_rows)
            counts[:2] += (lengths > 0).sum(), len(words)
            if len(asked):
                term = np.minimum(np.searchsorted(asked, words), len(asked) - 1)
                hit = asked[term] == words
                pairs, times = np.unique(text[hit] * len(asked) + term[hit], return_counts=True)
                places, terms = np.divmod(pairs, len(asked))
                counts[2:] += np.bincount(terms, minlength=len(asked))
                parts.append((piece.column(0).to_numpy().astype(np.int64), lengths.astype(np.int64), terms, places + docs, times))
                docs, entries = docs + piece.num_rows, entries + len(terms)
            if docs >= most_docs or entries >= BLOCK_ENTRIES:
                yield block()
                parts.clear()
                docs = entries = 0
        if parts:
            yield block()
        yield pa.RecordBatch.from_arrays([pa.array([0], pa.int32()), *[pa.nulls(1, pa.binary())] * 5, pa.array([counts.tolist()], pa.list_(pa.int64()))], names)

    return run


def resolved(lists: list[tuple[np.ndarray, np.ndarray]], weights: np.ndarray, once: np.ndarray, k: int, least: int,
             step: int = READ_FIRST) -> tuple[np.ndarray, np.ndarray]:
    """Read impact-sorted lists until the documents that can be among the best ``k`` have their final scores.

    Each list has documents and their gains, largest first; a document scores the sum of its gains times the list's
    weight. ``once`` is the smallest gain that each document can have in any list. Only scores of
    at least ``least`` matter. ``step`` entries of each list are read at first, then ever more. Returns documents, all that tie with the kth included, and their scores.
    """
    lower, seen = np.zeros(len(once), np.int64), np.zeros((len(lists), len(once)), bool)
    open_docs, read = np.arange(len(once)), 0
    while True:
        following = np.full(len(lists), -1, np.int64)  # what each list gives next at most
        for i, (places, gains) in enumerate(lists):
            now = places[read:read + step]
            lower[now] += weights[i] * gains[read:read + step]
            seen[i, now] = True
            if len(gains) > read + step:
                following[i] = gains[read + step]
        read, step = read + step, step * 2
        known = lower[open_docs]
        missing = ~seen[:, open_docs] & (following[:, None] >= once[open_docs])
        upper = known + np.where(missing, (weights * following)[:, None], 0).sum(axis=0)
        bar = max(least, int(np.partition(known, -k)[-k])) if len(known) > k else least
        within = upper >= bar
        open_docs = open_docs[within]
        if not missing[:, within].any():
            return open_docs, lower[open_docs]


def _searched(queries: list[tuple[int, np.ndarray, np.ndarray]], weights: np.ndarray, docs: int, words: int, k: int):
    """The best documents of a task's blocks for each query (id, terms, how often it has them)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * len(queries)
        for batch in batches:
            for row in range(batch.num_rows):
                ids, lengths = (np.frombuffer(batch.column(i)[row].as_buffer(), np.int64) for i in (1, 2))
                terms, places, times = (np.frombuffer(batch.column(i)[row].as_buffer(), np.uint32).astype(np.int64) for i in (3, 4, 5))
                damping = 12 * (75 + 25 * lengths * docs // max(words, 1))
                gains, once = 10 ** 9 * times // (1000 * times + damping[places]), 10 ** 9 // (1000 + damping)
                order = np.lexsort((-gains, terms))
                places, gains = places[order], gains[order]
                ends = np.searchsorted(terms, np.arange(len(weights) + 1))
                for number, (_, own, often) in enumerate(queries):
                    here = (ends[own] < ends[own + 1]) & (weights[own] > 0)
                    if not here.any():
                        continue
                    lists = [(places[a:b], gains[a:b]) for a, b in zip(ends[own[here]], ends[own[here] + 1])]
                    found, scores = best[number]
                    fresh, fresh_scores = resolved(lists, (weights[own] * often)[here], once, k, int(scores[-1]) if len(scores) == k else 1)
                    found, scores = np.append(found, ids[fresh]), np.append(scores, fresh_scores)
                    first = np.lexsort((found, -scores))[:k]
                    best[number] = found[first], scores[first]
        sizes = [len(x) for x, _ in best]
        rows = [np.repeat(np.array([q[0] for q in queries], np.int64), sizes), *(np.concatenate(x) for x in zip(*best))]
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in rows], ["item_id", "doc_id", "score"])

    return run


def _search(texts: DataFrame, asked: DataFrame, k: int) -> DataFrame:
    table = asked.toArrow()
    items, terms, often = (table.column(i).to_numpy() for i in range(3))
    vocabulary, own = np.unique(terms.view(np.uint64), return_inverse=True)
    index = cut_lineage(texts.mapInArrow(_indexed(vocabulary, BLOCK_DOCS), _INDEX))
    counts = np.zeros(len(vocabulary) + 2, np.int64)
    sums = index.filter("counts is not null").select(F.posexplode("counts")).filter("col > 0").groupBy("pos").agg(F.sum("col").alias("n")).toArrow()
    counts[sums.column(0).to_numpy()] = sums.column(1).to_numpy()
    docs, words = map(int, counts[:2])
    weights = np.array([math.floor(1000 * math.log((2 * docs + 2) / (2 * n + 1))) for n in counts[2:].tolist()], np.int64)
    order = np.argsort(items, kind="stable")
    ids, first = np.unique(items[order], return_index=True)
    queries = [(int(i), own[of], often[of].astype(np.int64)) for i, of in zip(ids, np.split(order, first[1:]))] if len(ids) else []
    if not queries:
        return texts.sparkSession.createDataFrame([], "item_id bigint, doc_id bigint, score bigint")
    return index.filter("counts is null").mapInArrow(_searched(queries, weights, docs, words, k), "item_id bigint, doc_id bigint, score bigint")


def search(docs: DataFrame, items: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` documents (``doc_id``, ``text``) of highest score for each item (``item_id``, ``text``), if above 0.

    Returns ``item_id``, ``rank`` (from 1; equal scores by ascending ``doc_id``), ``doc_id`` and ``score``. Rows without an id
    take no part, and null texts have no terms. Documents that are stored several times are found several times;
    of items, equal rows count once, and different texts of one id are one query.
    """
    spark = docs.sparkSession
    ship_package(spark)
    asked = cut_lineage(items.select("item_id", "text").filter("item_id is not null").distinct().mapInArrow(_query_terms, "item_id bigint, term bigint")
                        .groupBy("item_id", "term").agg(F.count(F.lit(1)).alias("n")))
    turns = max(1, -(-asked.count() // QUERY_TERMS))
    texts = docs.select("doc_id", "text").filter("doc_id is not null")
    found = reduce(DataFrame.unionByName, [_search(texts, asked.filter(F.pmod(F.xxhash64("item_id"), F.lit(turns)) == turn), k) for turn in range(turns)])
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("item_id", "rank", "doc_id", "score")


def matching_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The 20 documents that best match each benchmark item."""
    return search(spark.read.parquet(table_path(tables, "documents")), spark.read.parquet(table_path(tables, "benchmark")))
