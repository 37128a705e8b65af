"""Removing repeated lines: the earliest occurrence stays, the rest go.

Lines, and the sentences in them, are normalised (case, digits, punctuation and spacing do not count) and reduced
to 128-bit digests, which are grouped over all documents. What is removed is given as
character offsets into the original text, so nothing but the marked units is touched.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfuse.session import cut_lineage, ship_package, table_path

_NOT_LETTERS = re.compile(r"[\W\d_]+")
_UNITS = "doc_id bigint, start bigint, stop bigint, n_words bigint, high bigint, low bigint"
SENTENCES = r"\n|(?<=[.!?…])\s+|(?<=[。！？])"  # what lies between sentences; no sentence goes on in the next line
PASSAGE_WORDS = 30  # repeated words that make a document one with a copied passage, not just a common phrase


def _split_units(pattern: str, min_words: int):
    separator = re.compile(pattern)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, starts, stops, sizes, digests = [], [], [], [], []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                text, at = text.as_py() or "", 0
                ends = [(m.start(), m.end()) for m in separator.finditer(text)] + [(len(text), len(text))]
                for stop, following in ends:
                    plain = _NOT_LETTERS.sub(" ", text[at:stop].lower()).strip()
                    if plain and plain.count(" ") + 1 >= min_words:
                        ids.append(doc_id)
                        starts.append(at)
                        stops.append(stop)
                        sizes.append(plain.count(" ") + 1)
                        digests.append(hashlib.blake2b(plain.encode("utf-8", "replace"), digest_size=16).digest())
                    at = following
            halves = pa.Array.from_buffers(pa.int64(), 2 * len(ids), [None, pa.py_buffer(b"".join(digests))]).to_numpy()
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(starts, pa.int64()), pa.array(stops, pa.int64()),
                                              pa.array(sizes, pa.int64()), pa.array(halves[::2]), pa.array(halves[1::2])],
                                             ["doc_id", "start", "stop", "n_words", "high", "low"])

    return run


def repeated_units(docs: DataFrame, separator: str = "\n", min_words: int = 1) -> DataFrame:
    """Spans to remove so that every line occurs once in the corpus.

    ``docs`` has ``doc_id`` and ``text``; ``separator`` is a regular expression between units
    (``\\n\\s*\\n`` for paragraphs). Units without letters are left alone; a caller may also
    spare those under ``min_words`` words (runs of letters). The occurrence with the smallest (``doc_id``, offset), null ids first, stays; equal rows of one document
    are occurrences like any other, of which the span is then given for each further row.
    Returns ``doc_id``, ``start`` and ``stop`` (character offsets), ``kept_doc_id``, ``kept_start`` and ``n_words`` (of the unit).
    """
    ship_package(docs.sparkSession)
    units = cut_lineage(docs.select("doc_id", "text").mapInArrow(_split_units(separator, min_words), _UNITS))
    place = F.struct(F.col("doc_id"), F.col("start"))
    first = units.groupBy("high", "low").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("n")).filter("n > 1")
    spans = units.join(first, ["high", "low"])
    later = spans.filter(place != F.col("first"))
    # Rows repeated as a whole share id and offset: all but one of them go as well.
    same = spans.filter(place == F.col("first")).groupBy("doc_id", "start", "stop", "n_words", "first").agg(F.count(F.lit(1)).alias("k"))
    twins = same.filter("k > 1").withColumn("_i", F.explode(F.sequence(F.lit(2), F.col("k").cast("int"))))
    fields = ["doc_id", "start", "stop", "n_words", "first"]
    return later.select(*fields).unionByName(twins.select(*fields)).select(
        "doc_id", "start", "stop", F.col("first.doc_id").alias("kept_doc_id"), F.col("first.start").alias("kept_start"), "n_words")


def repeated_lines(spark: SparkSession, tables: str) -> DataFrame:
    """What each document repeats of earlier ones, or of itself, in whole lines and sentences.

    One row per document: ``spans`` to remove in order, with the place of the occurrence that stays, ``n_repeated`` words in them, and
    ``copied``, whether these are as many as a copied passage has.
    """
    docs = spark.read.parquet(table_path(tables, "documents")).select("doc_id", "text")
    span = F.struct("start", "stop", "kept_doc_id", "kept_start")
    found = repeated_units(docs, SENTENCES).groupBy("doc_id").agg(F.sort_array(F.collect_list(span)).alias("spans"), F.sum("n_words").alias("n_repeated"))
    none = F.array().cast(found.schema["spans"].dataType)
    words = F.coalesce("n_repeated", F.lit(0))
    return docs.select("doc_id").join(found, "doc_id", "left").select(
        "doc_id", F.coalesce("spans", none).alias("spans"), words.alias("n_repeated"), (words >= PASSAGE_WORDS).alias("copied"))
