"""Mixing sources to target weights by Pareto order sampling.

Every source gets a target number of words from its weight. A source's documents
are then wanted ``target / size`` times on average: the whole part is taken as certain
copies, and the fraction decides a last copy by Pareto order sampling (Rosén,
1997). Long documents are likelier to get it than short ones, by odds that
expect just the words still missing. Each document draws a fixed pseudo-random number ``u`` from its id, and
documents are taken in the order of their odds ``u / (1 - u)`` divided by the odds
of their inclusion until the words still missing are reached.

The order is cut at one key for each source, found by summing words in ever finer
ranges of the key. A document's copies then follow from its own row and its
source's line in a small table, so texts are never shuffled or sorted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopfuse.llm.aside import set_aside
from shopfuse.operators.joins import lookup_join
from shopfuse.operators.ordering import number_rows
from shopfuse.session import cut_lineage, table_path

WORD = r"[^\x20\x09-\x0D]+"
_KEY_BITS, _CELL_BITS = 52, 13
HALF_APPEAL = 200  # words of a document that appeals half as much as an endless one


def word_count(text: str) -> Column:
    """Number of words in a text column; 0 for null."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("bigint")


def _source_key(source: str) -> Column:
    return F.coalesce(F.concat(F.lit("="), F.col(source).cast("string")), F.lit(""))


def source_targets(sizes: DataFrame, weights: list[float], share: float, most: float) -> DataFrame:
    """Words wanted of each source.

    ``sizes`` holds ``source`` and ``source_size``, one row for each source. Sources
    in code-point order, null last, weigh ``weights`` in turn and share ``share``
    times all words. No target exceeds ``most`` times its source's size: what is
    above is shared again by weight until no target is above. Adds ``target``.
    """
    listed = sizes.withColumn("_last", F.col("source").isNull())
    numbered = number_rows(listed, ["_last", "source"], start=0, out_col="_n").drop("_last")
    turn = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("_n") % len(weights) + 1).cast("int"))
    weighed = cut_lineage(numbered.select("source", "source_size", turn.alias("_w"),
                                          (F.col("source_size") * F.lit(float(most))).alias("_cap")))
    total = weighed.agg(F.sum("source_size")).first()[0] or 0
    level, full = 0.0, -1
    while True:  # each step fills at least one more source to its cap
        capped = F.col("_w") * F.lit(level) >= F.col("_cap")
        held, free, n = weighed.agg(F.sum(F.when(capped, F.col("_cap")).otherwise(0.0)),
                                    F.sum(F.when(capped, 0.0).otherwise(F.col("_w"))),
                                    F.count(F.when(capped, 1))).first()
        if n == full or not free:
            break
        level, full = (share * total - held) / free, n
    return weighed.select("source", "source_size", F.least(F.col("_w") * F.lit(level), "_cap").alias("target"))


def _appeal(size: str) -> Column:
    """How much a document is wanted for its length, in thousandths: an integer, so that sums don't depend on their order."""
    return F.floor(F.col(size) * 1000 / (F.col(size) + HALF_APPEAL)).cast("bigint")


def _inclusion(fraction: Column, size: str, usual: str) -> Column:
    """Probability that a document gets a last copy.

    It lies around the source's ``fraction``, between 0 and 1, by the document's appeal against the ``usual`` one, the mean
    over the source's words. So the expected words are ``fraction`` of the source's.
    """
    return fraction + F.least(fraction, 1 - fraction) * (_appeal(size) / 1000 - F.col(usual))


def _order_key(doc_id: str, fraction: Column, seed: int) -> Column:
    """Pareto rank of a document as an integer of 52 bits; the least ranks are taken first."""
    u = (F.pmod(F.xxhash64(F.lit(seed), F.col(doc_id)), F.lit(1 << _KEY_BITS)) + F.lit(0.5)) / F.lit(float(1 << _KEY_BITS))
    rank = (u / (1 - u)) * ((1 - fraction) / fraction)
    return F.floor(rank / (1 + rank) * F.lit(float(1 << _KEY_BITS))).cast("bigint")


def _cut_keys(drawn: DataFrame) -> DataFrame:
    """The last key taken of each source: (``_s``, ``_last_key``).

    ``drawn`` holds ``_s``, ``_key``, ``size`` and ``_missing``, the words that the source
    still needs. Each step sums words in 2**13 ranges of the range that holds the cut,
    so a window sees a bounded number of rows for each source, however large it is.
    """
    bits = _KEY_BITS
    at = drawn.withColumn("_at", F.lit(0).cast("bigint"))
    while bits > 0:
        bits = max(0, bits - _CELL_BITS)
        cells = at.groupBy("_s", F.shiftright("_key", bits).alias("_cell")).agg(
            F.sum("size").alias("_words"), F.first("_missing").alias("_missing"))
        upto = F.sum("_words").over(Window.partitionBy("_s").orderBy("_cell"))
        before = cells.select("_s", "_cell", "_missing", "_words", (upto - F.col("_words")).alias("_before"))
        # The cut lies in the last range that begins before the missing words are reached.
        edge = before.filter(F.col("_before") < F.col("_missing")).groupBy("_s").agg(
            F.max_by(F.struct("_cell", (F.col("_missing") - F.col("_before")).alias("rest"), "_words"), "_cell").alias("e"))
        edge = cut_lineage(edge.select("_s", "e.*"))
        if bits:
            rows = drawn.select("_s", "_key", "size")
            at = lookup_join(rows, edge.select("_s", "_cell", F.col("rest").alias("_missing")), ["_s"],
                             "inner").filter(F.shiftright("_key", bits) == F.col("_cell")).drop("_cell")
    # At the cut, the nearer of both sides: with the last key, or without it.
    return edge.select("_s", F.when(F.col("rest") * 2 >= F.col("_words"), F.col("_cell"))
                       .otherwise(F.col("_cell") - 1).alias("_last_key"))


def plan_mix(sized: DataFrame, weights: list[float], share: float = 1.5, most: float = 2.0, seed: int = 17) -> DataFrame:
    """What each source gives: ``source``, ``source_size``, ``target``, ``_s`` and the cut of its order.

    ``sized`` holds ``doc_id``, ``source`` and ``size`` for each document.
    """
    per_source = cut_lineage(sized.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.sum(F.col("size") * _appeal("size")).alias("_appeals")))
    usual = per_source.select(_source_key("source").alias("_s"),
                              F.coalesce(F.try_divide(F.col("_appeals"), F.col("source_size") * 1000), F.lit(0.0)).alias("_usual"))
    targets = source_targets(per_source.drop("_appeals"), weights, share, most).select(
        "*", _source_key("source").alias("_s"),
        F.when(F.col("source_size") > 0, F.least(F.col("target") / F.col("source_size"), F.lit(float(most))))
        .otherwise(0.0).alias("_times"))
    targets = cut_lineage(targets.join(usual, "_s"))
    fraction = F.col("_times") - F.floor("_times")
    wanted = targets.filter(fraction > 0).select("_s", "_usual", fraction.alias("_fraction"),
                                                 (fraction * F.col("source_size")).alias("_missing"))
    drawn = lookup_join(sized.select(_source_key("source").alias("_s"), "doc_id", "size"), wanted, ["_s"], "inner")
    chance = _inclusion(F.col("_fraction"), "size", "_usual")
    drawn = cut_lineage(drawn.select("_s", "size", "_missing", _order_key("doc_id", chance, seed).alias("_key")))
    return cut_lineage(targets.join(_cut_keys(drawn), "_s", "left"))


def copies(docs: DataFrame, plan: DataFrame, seed: int = 17) -> DataFrame:
    """Add ``copies``, the number of times that the mix takes each document, and its source's targets.

    ``docs`` has ``doc_id``, ``source`` and ``size``. The number follows from these alone, so reruns agree and rows
    equal in them are taken together.
    """
    side = plan.select("_s", "source_size", "target", "_times", "_usual", "_last_key")
    joined = lookup_join(docs.withColumn("_s", _source_key("source")), side, ["_s"], "left")
    fraction = F.col("_times") - F.floor("_times")
    last = F.when(fraction > 0, (_order_key("doc_id", _inclusion(fraction, "size", "_usual"), seed) <= F.col("_last_key")).cast("bigint"))
    return joined.withColumn("copies", F.floor("_times").cast("bigint") + F.coalesce(last, F.lit(0))).drop(
        "_s", "_times", "_usual", "_last_key")


def mix(docs: DataFrame, weights: list[float], share: float = 1.5, most: float = 2.0, seed: int = 17) -> DataFrame:
    """The mixed corpus: each document as often as the mix takes it, with its own columns.

    Texts without words and documents of null source take part like others; an empty
    table gives an empty mix.
    """
    shown, restored = set_aside(docs, "doc_id", "source", "text")
    sized = cut_lineage(docs.select("doc_id", "source", word_count("text").alias("size")))
    taken = copies(shown.withColumn("size", word_count("text")), plan_mix(sized, weights, share, most, seed), seed)
    again = F.explode(F.sequence(F.lit(1).cast("bigint"), F.col("copies")))
    return restored(taken.filter("copies > 0").withColumn("_copy", again))


def mixed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """How many words of each document a mix takes when sources weigh 3, 1, 2 in turn.

    The mix is half as large again as the corpus. One row for each document:
    ``doc_id``, ``size`` in words, its source's ``source_size`` and ``target``, the words
    ``taken`` (repeats counted), ``source`` and ``copies``.
    """
    docs = spark.read.parquet(table_path(tables, "documents"))
    sized = cut_lineage(docs.select("doc_id", "source", word_count("text").alias("size")))
    return copies(sized, plan_mix(sized, [3, 1, 2])).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")
