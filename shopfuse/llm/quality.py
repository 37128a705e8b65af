"""Quality rules whose limits adapt to each language and source.

A document is measured once. Mergeable quantile sketches (KLL) of the measures are
kept for each language and source, and a document is rejected where a measure lies
far outside the middle half of its group. The fewer documents a group has,
the more the sketch merged over its whole language counts too. Only built-in functions run, so texts stay in the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfuse.llm.aside import set_aside
from shopfuse.operators.joins import lookup_join
from shopfuse.session import cut_lineage, table_path

SPACES = " \t\n\x0b\f\r"
#: Measures with a limit: the least distance between the upper quartile and the limit.
MARGINS = {"symbols_per_word": 0.1, "capital_share": 0.25, "word_length": 2.5}


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the measures of each text (null counts as empty).

    ``n_words``; ``word_chars``, the code points in words; ``n_symbols`` of ``#*$%&|<>``;
    ``n_dup_lines``, lines with a word that equal an earlier line; ``n_repeat_words``, words
    inside windows of three words that occur more than once; ``n_capitals``.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    trimmed = F.btrim(body, F.lit(SPACES))
    none = F.array().cast("array<string>")
    split = docs.select(
        "*", F.when(trimmed == "", none).otherwise(F.split(trimmed, r"[\x20\x09-\x0D]+")).alias("_words"),
        F.filter(F.split(body, "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "").alias("_lines"),
        F.regexp_count(body, F.lit(r"[#*$%&|<>]")).cast("bigint").alias("n_symbols"),
        F.regexp_count(body, F.lit(r"\p{Lu}")).cast("bigint").alias("n_capitals"))
    n = F.size("_words")
    windows = F.transform(F.slice("_words", 1, F.greatest(n - 2, F.lit(0))),
                          lambda w, i: F.xxhash64(w, F.get("_words", i + 1), F.get("_words", i + 2)))
    counted = split.select(
        *[c for c in split.columns if c not in ("_words", "_lines")], n.cast("bigint").alias("n_words"),
        F.length(F.array_join("_words", "")).cast("bigint").alias("word_chars"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("bigint").alias("n_dup_lines"),
        windows.alias("_windows"))
    # Only texts with a repeated window need their windows in order.
    repeats = F.size(F.array_distinct("_windows")) < F.size("_windows")
    ordered = counted.withColumn("_ordered", F.when(repeats, F.array_sort(F.transform(
        "_windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))))).drop("_windows")
    twice = F.filter("_ordered", lambda x, j: F.coalesce(x["h"] == F.get("_ordered", j - 1)["h"], F.lit(False))
                     | F.coalesce(x["h"] == F.get("_ordered", j + 1)["h"], F.lit(False)))
    covered = F.array_distinct(F.flatten(F.transform(twice, lambda x: F.array(x["i"], x["i"] + 1, x["i"] + 2))))
    return ordered.withColumn("n_repeat_words", F.coalesce(
        F.when(F.col("_ordered").isNotNull(), F.size(covered)), F.lit(0)).cast("bigint")).drop("_ordered")


def _ratios() -> dict[str, Column]:
    words = F.greatest(F.col("n_words"), F.lit(1))
    return {"symbols_per_word": F.col("n_symbols") / words,
            "capital_share": F.col("n_capitals") / F.greatest(F.col("word_chars"), F.lit(1)),
            "word_length": F.col("word_chars") / words}


def _named(column: str) -> Column:
    return F.coalesce(F.concat(F.lit("="), F.col(column)), F.lit(""))


def limits(measured: DataFrame, spread: float = 4.0, own_weight: int = 200) -> DataFrame:
    """Upper limits of the measures for each language and source.

    A limit is the upper quartile plus ``spread`` times the distance between the
    quartiles, and at least the measure's margin above the upper quartile. Quartiles are those of the
    group and of its whole language, averaged; the language weighs as much as ``own_weight`` documents of the group.
    """
    names = list(MARGINS)
    each = cut_lineage(measured.select(_named("lang").alias("_lang"), _named("source").alias("_source"),
                                       *[r.alias(k) for k, r in _ratios().items()])
                       .groupBy("_lang", "_source").agg(F.count(F.lit(1)).alias("_n"),
                                                        *[F.kll_sketch_agg_double(k).alias(k) for k in names]))
    whole = each.groupBy("_lang").agg(*[F.kll_merge_agg_double(k).alias(f"_all_{k}") for k in names])

    def limit(k: str) -> Column:
        def quartile(q: float) -> Column:
            own, whole = (F.kll_sketch_get_quantile_double(F.col(sketch), F.lit(q)) for sketch in (k, f"_all_{k}"))
            return (own * F.col("_n") + whole * own_weight) / (F.col("_n") + own_weight)

        low, high = quartile(0.25), quartile(0.75)
        return high + F.greatest((high - low) * spread, F.lit(MARGINS[k]))

    return cut_lineage(each.join(whole, "_lang").select("_lang", "_source", *[limit(k).alias(f"_max_{k}") for k in names]))


def judge(docs: DataFrame, columns: list[str] | None = None, min_words: int = 50) -> DataFrame:
    """Measure and judge documents that have ``text``, ``lang`` and ``source``.

    Returns ``columns`` (by default all of ``docs``), the measures, ``base_failed`` (fewer than
    ``min_words`` words, or over half of the words repeated) and ``kept``. Null languages and
    sources form groups of their own. Texts are measured once and staged with the columns.
    """
    columns = columns or docs.columns
    measures = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals"]
    needed = list(dict.fromkeys([*columns, "lang", "source"]))
    measured = cut_lineage(measure(docs).select(*needed, *measures))
    keyed = measured.select("*", _named("lang").alias("_lang"), _named("source").alias("_source"))
    joined = lookup_join(keyed, limits(measured), ["_lang", "_source"], "left")
    failed = (F.col("n_words") < min_words) | (F.col("n_repeat_words") * 100 > F.col("n_words") * 50)
    usual = F.lit(True)
    for k, ratio in _ratios().items():
        usual = usual & (ratio <= F.col(f"_max_{k}"))
    return joined.select(*columns, *measures, failed.alias("base_failed"), (~failed & usual).alias("kept"))


def keep_good(docs: DataFrame) -> DataFrame:
    """The documents that the rules keep, with their own columns."""
    shown, restored = set_aside(docs, "text", "lang", "source")
    return restored(judge(shown, [c for c in shown.columns if c.startswith("own_")]).filter("kept"))


def rated_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Measures and verdict of every document."""
    docs = spark.read.parquet(table_path(tables, "documents"))
    return judge(docs, ["doc_id"]).select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines",
                                          "n_repeat_words", "base_failed", "kept")
