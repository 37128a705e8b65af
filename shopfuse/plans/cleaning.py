"""Per-shop cleaning of daily feed snapshots.

Each shop's recipe is data: an ordered list of rules over its columns, the
"contact us" marker that disqualifies a price, and the output layout. One
code path compiles a recipe into a single projection, so the whole recipe
runs inside one code-generated stage. After the rules, every column loses
scraping residue and nulls are filled with the day's most frequent value.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfuse.functions import text as tx
from shopfuse.operators.impute import fill_from_modes, impute_mode, mode_maps, value_counts
from shopfuse.session import cut_lineage
from shopfuse.sources.feeds import SOURCES, TITLE_COLUMN, drop_copies, read_feed

# Price texts containing these markers mean "contact us" (no usable price).
CONTACT_MARKER_UPPER = "Liên Hệ"
CONTACT_MARKER = "Liên hệ"

# Texts the recipes remove or rewrite, as shops print them.
GRAPHICS_BOILERPLATE = "Đồ họa | cho Bộ xử lý Intel"
INCH_MARKS = '"|″|”'
WEIGHT_MARKER = "Nặng"


@dataclass(frozen=True)
class Rule:
    """One rewrite of ``column``; ``source`` names a raw column to start from."""
    column: str
    op: str
    args: tuple = ()
    source: str | None = None


@dataclass(frozen=True)
class Recipe:
    source: str
    marker: str
    rules: tuple
    output: tuple
    label_separator: bool = False


def _apply(rule: Rule, exprs: dict[str, Column], raw: dict[str, Column]) -> Column:
    base = raw[rule.source] if rule.source else exprs[rule.column]
    if rule.op == "delete_chars":
        return tx.delete_chars(base, rule.args[0])
    if rule.op == "regex":
        return tx.regex_replace(base, rule.args[0], rule.args[1] if len(rule.args) > 1 else "")
    if rule.op == "replace":
        return tx.literal_replace(base, rule.args[0], rule.args[1] if len(rule.args) > 1 else "")
    if rule.op == "before":
        return tx.text_before(base, rule.args[0])
    if rule.op == "merge":
        return tx.merge_fragments(base, *[exprs[c] for c in rule.args])
    if rule.op == "piece":
        return tx.piece_after(base, rule.args[0], rule.args[1])
    raise ValueError(f"unknown rule {rule.op}")


RECIPES = {
    "laptop88": Recipe(
        source="laptop88", marker=CONTACT_MARKER_UPPER,
        rules=(
            Rule("price", "delete_chars", (".đ",)),
            Rule("display", "regex", ("''|\"\"", " inch")),
            Rule("display", "replace", ("I", "i")),
            Rule("name", "regex", (r"\[.*?\]", "")),
            Rule("name", "before", ("|",)),
            Rule("name", "before", ("-",)),
        ),
        output=("name", "price", "url", "img_url", "cpu", "ram", "storage", "graphics",
                "display", "status")),
    "phucanh": Recipe(
        source="phucanh", marker=CONTACT_MARKER, label_separator=True,
        rules=(
            Rule("graphics", "regex", (GRAPHICS_BOILERPLATE, "")),
            Rule("price", "delete_chars", (",.₫",)),
            Rule("weight", "regex", ("kg|KG", "")),
            Rule("name", "regex", (r"\(.*?\)", "")),
            Rule("display", "regex", (INCH_MARKS, " inch")),
            Rule("cpu", "delete_chars", ("®™",)),
            Rule("cpu", "merge", ("cpu_code", "cpu_speed")),
            Rule("ram", "replace", (" GB", "GB")),
            Rule("ram", "merge", ("ram_type", "ram_speed")),
            Rule("storage", "replace", (" GB", "GB")),
            Rule("storage", "merge", ("storage_type", "storage_drive")),
        ),
        output=("name", "price", "url", "img_url", "cpu", "ram", "ram_slot", "storage",
                "graphics", "display", "battery", "wireless", "weight", "size", "color", "os")),
    "techcare": Recipe(
        source="techcare", marker=CONTACT_MARKER,
        rules=(
            Rule("price", "delete_chars", (".đ",)),
            Rule("ram", "replace", (" GB", "GB")),
            Rule("storage", "replace", (" GB", "GB")),
        ),
        output=("product", "price", "image", "link", "cpu", "ram", "storage", "graphics",
                "screen", "status", "weight", "battery", "brand")),
    "trungtran": Recipe(
        source="trungtran", marker=CONTACT_MARKER,
        rules=(
            Rule("cpu", "delete_chars", ("®™",)),
            Rule("graphics", "regex", (GRAPHICS_BOILERPLATE, "")),
            Rule("price", "delete_chars", (".đ",)),
            Rule("ram", "replace", (" GB", "GB")),
            Rule("storage", "replace", (" GB", "GB")),
            Rule("size", "replace", ("cm", "")),
            Rule("weight", "regex", ("kg|KG", "")),
            Rule("display", "regex", (INCH_MARKS, " inch")),
        ),
        output=("name", "price", "url", "img_url", "cpu", "ram", "storage", "graphics",
                "display", "status", "battery", "wireless", "weight", "size", "color", "os",
                "brand", "mfg_year")),
    "thinkpro": Recipe(
        source="thinkpro", marker=CONTACT_MARKER,
        rules=(
            Rule("price", "delete_chars", (".đ",)),
            Rule("ram", "replace", (" GB", "GB")),
            Rule("storage", "replace", (" GB", "GB")),
            Rule("screen", "replace", ("inches", " inch")),
        ),
        output=("product", "price", "image", "link", "cpu", "ram", "storage", "graphics",
                "screen", "status", "color", "weight", "battery", "brand")),
    "tgdd": Recipe(
        source="tgdd", marker=CONTACT_MARKER,
        rules=(
            Rule("price", "delete_chars", (".đ",)),
            Rule("ram", "replace", (" GB", "GB")),
            Rule("storage", "replace", (" GB", "GB")),
            Rule("screen", "replace", ("inches", " inch")),
            Rule("weight", "piece", (WEIGHT_MARKER, 1), source="size"),
            Rule("size", "regex", ("(?s) - " + WEIGHT_MARKER + ".*", "")),
            Rule("size", "regex", ("Dài|Rộng|Dày", "")),
            Rule("size", "replace", ("-", "x")),
        ),
        output=("product", "price", "image", "link", "cpu", "ram", "storage", "graphics",
                "screen", "status", "os", "size", "connector", "brand", "weight")),
}


def cleaned_columns(source: str) -> list[str]:
    """Output layout of a cleaned snapshot."""
    return ["row_id", "crawl_day", *RECIPES[source].output]


def priced(df: DataFrame, marker: str) -> Column:
    """Predicate of rows with a usable price: non-null and without the marker."""
    return F.col("price").isNotNull() & ~F.col("price").contains(marker)


def apply_rules(df: DataFrame, recipe: Recipe) -> DataFrame:
    """Compile a recipe into one projection (rules, then the residue tail)."""
    raw = {c: F.col(c) for c in df.columns}
    exprs = dict(raw)
    for rule in recipe.rules:
        exprs[rule.column] = _apply(rule, exprs, raw)
    out = [F.col("row_id"), F.col("crawl_day")]
    out += [tx.strip_residue(exprs[c], recipe.label_separator).alias(c) for c in recipe.output]
    return df.select(*out)


def clean_snapshot(feed: DataFrame, source: str, impute: bool = True) -> DataFrame:
    """Clean feed rows of one shop: one row per kept ``row_id``.

    ``feed`` holds the declared feed columns; copies are dropped, unpriced rows
    filtered out (the filter reaches the scan), rules applied, and nulls
    filled per crawl day with the day's most frequent value.
    """
    recipe = RECIPES[source]
    kept = drop_copies(feed.filter(priced(feed, recipe.marker)))
    cleaned = apply_rules(kept, recipe)
    if not impute:
        return cleaned
    return impute_mode(cleaned, list(recipe.output), ["crawl_day"])


def rejected_rows(feed: DataFrame, source: str) -> DataFrame:
    """Rows the cleaning drops for lack of a usable price, with the reason."""
    recipe = RECIPES[source]
    reason = (F.when(F.col("price").isNull(), F.lit("no_price"))
              .when(F.col("price").contains(recipe.marker), F.lit("contact_price")))
    return (drop_copies(feed.filter(~priced(feed, recipe.marker)))
            .select(F.lit(source).alias("source"), "row_id", "crawl_day", reason.alias("reason"),
                    "price", F.col(TITLE_COLUMN[source]).alias("title")))


def clean_source(spark: SparkSession, base: str, source: str) -> DataFrame:
    """Read and clean every daily snapshot of one shop's feed table."""
    return clean_snapshot(read_feed(spark, base, source), source)


def clean_feeds(feeds: dict[str, DataFrame], columns: dict[str, list[str]] | None = None) -> dict[str, DataFrame]:
    """Clean several shops' feeds with one shared pass for their fill values.

    ``columns`` names the output columns wanted of each shop; others are neither read nor filled.

    The value counts of all shops run as one aggregation and give one small
    table of fill values keyed by (source, crawl_day), instead of one job per
    shop.
    """
    # The de-duplicated, rewritten rows are read twice (fill values, then the
    # fill itself): one job writes those of all shops, so that neither read
    # repeats the de-duplication shuffle and the rewrites.
    recipes = {s: replace(RECIPES[s], output=tuple(c for c in RECIPES[s].output if columns is None or c in columns[s]))
               for s in feeds}
    ruled = [apply_rules(drop_copies(f.filter(priced(f, recipes[s].marker))), recipes[s]).withColumn("source", F.lit(s))
             for s, f in feeds.items()]
    staged = cut_lineage(reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), ruled))
    texts = [c for c in staged.columns if c not in ("source", "row_id", "crawl_day")]
    modes = cut_lineage(mode_maps(value_counts(staged, texts, ["source", "crawl_day"]), ["source", "crawl_day"]))
    out = {}
    for s in feeds:
        rows = staged.filter(F.col("source") == s).select("source", "row_id", "crawl_day", *recipes[s].output)
        filled = fill_from_modes(rows, modes.filter(F.col("source") == s), list(recipes[s].output),
                                 ["source", "crawl_day"])
        out[s] = filled.drop("source")
    return out


def clean_all(spark: SparkSession, base: str, sources: list[str] | None = None,
              columns: dict[str, list[str]] | None = None) -> dict[str, DataFrame]:
    """Read and clean the feed tables of several shops (all six by default)."""
    return clean_feeds({s: read_feed(spark, base, s) for s in (sources or SOURCES)}, columns)


def write_cleaned(df: DataFrame, path: str, source: str, mode: str = "errorifexists") -> None:
    """Store cleaned snapshots as Parquet, one folder per source and crawl day.

    Rows are only sorted within their tasks, so a large day is written by many
    tasks in parallel rather than gathered into one. An existing folder is an
    error unless ``mode="overwrite"``, which replaces only the days written.
    """
    (df.withColumn("source", F.lit(source))
       .sortWithinPartitions("crawl_day")
       .write.mode(mode).option("partitionOverwriteMode", "dynamic")
       .partitionBy("source", "crawl_day").parquet(path))


def clean_laptop88(spark: SparkSession, base: str) -> DataFrame:
    """Cleaned laptop88 snapshots: price, screen and name normalised, gaps filled."""
    return clean_source(spark, base, "laptop88")


def clean_phucanh(spark: SparkSession, base: str) -> DataFrame:
    """Cleaned phucanh snapshots: split CPU, RAM and storage fragments merged."""
    return clean_source(spark, base, "phucanh")


def clean_techcare(spark: SparkSession, base: str) -> DataFrame:
    """Cleaned techcare snapshots: price and capacities normalised."""
    return clean_source(spark, base, "techcare")


def clean_trungtran(spark: SparkSession, base: str) -> DataFrame:
    """Cleaned trungtran snapshots: price, graphics, units and screen normalised."""
    return clean_source(spark, base, "trungtran")


def clean_thinkpro(spark: SparkSession, base: str) -> DataFrame:
    """Cleaned thinkpro snapshots: price, capacities and screen normalised."""
    return clean_source(spark, base, "thinkpro")


def clean_tgdd(spark: SparkSession, base: str) -> DataFrame:
    """Cleaned tgdd snapshots: weight split out of size, dimensions normalised."""
    return clean_source(spark, base, "tgdd")


# The same result as one SQL statement (DuckDB dialect) for the six cleaning jobs; tests compare each
# job with it. Per shop: the rewrites, then the residue tail on every column,
# then the per-day mode fill (null counted as a value, ties to the smallest).
def _cleaning_sql(source: str, rewrites: dict, marker: str, label_separator: bool = False) -> str:
    cols = list(RECIPES[source].output)
    ruled = ", ".join(f"{rewrites.get(c, c)} AS {c}" for c in cols)
    tail = "regexp_replace({c}, '^\\n|\"', '', 'g')"
    if label_separator:
        tail = f"replace({tail}, ': ', '')"
    tail = f"trim(translate({tail}, '®™', ''), ' ')"
    tailed = ", ".join(tail.format(c=c) + f" AS {c}" for c in cols)
    filled = ", ".join(f"coalesce(t.{c}, (SELECT mode FROM modes m WHERE m.crawl_day = t.crawl_day "
                       f"AND m.col = '{c}')) AS {c}" for c in cols)
    return f"""
WITH kept AS (
  SELECT DISTINCT * FROM feed_{source} WHERE price IS NOT NULL AND NOT contains(price, '{marker}')
), ruled AS (
  SELECT row_id, crawl_day, {ruled} FROM kept
), tailed AS (
  SELECT row_id, crawl_day, {tailed} FROM ruled
), long AS (
  SELECT crawl_day, col, val FROM tailed UNPIVOT INCLUDE NULLS (val FOR col IN ({", ".join(cols)}))
), counts AS (
  SELECT crawl_day, col, val, count(*) AS n FROM long GROUP BY ALL
), best AS (
  SELECT crawl_day, col, max(n) FILTER (WHERE val IS NOT NULL) AS best_n,
         coalesce(max(n) FILTER (WHERE val IS NULL), 0) AS null_n
  FROM counts GROUP BY ALL
), modes AS (
  SELECT b.crawl_day, b.col, min(c.val) AS mode
  FROM best b JOIN counts c ON c.crawl_day = b.crawl_day AND c.col = b.col AND c.n = b.best_n
  WHERE c.val IS NOT NULL AND b.best_n > b.null_n
  GROUP BY ALL
)
SELECT row_id, crawl_day, {filled} FROM tailed t
"""


_GRAPHICS = "regexp_replace(graphics, 'Đồ họa | cho Bộ xử lý Intel', '', 'g')"
_INCH = "regexp_replace(display, '\"|″|”', ' inch', 'g')"

CLEAN_LAPTOP88_SQL = _cleaning_sql("laptop88", {
    "price": "translate(price, '.đ', '')",
    "display": "replace(regexp_replace(display, '''''|\"\"', ' inch', 'g'), 'I', 'i')",
    "name": "split_part(split_part(regexp_replace(name, '\\[.*?\\]', '', 'g'), '|', 1), '-', 1)",
}, CONTACT_MARKER_UPPER)

CLEAN_PHUCANH_SQL = _cleaning_sql("phucanh", {
    "graphics": _GRAPHICS,
    "price": "translate(price, ',.₫', '')",
    "weight": "regexp_replace(weight, 'kg|KG', '', 'g')",
    "name": "regexp_replace(name, '\\(.*?\\)', '', 'g')",
    "display": _INCH,
    "cpu": "concat_ws(' ', translate(cpu, '®™', ''), cpu_code, cpu_speed)",
    "ram": "concat_ws(' ', replace(ram, ' GB', 'GB'), ram_type, ram_speed)",
    "storage": "concat_ws(' ', replace(storage, ' GB', 'GB'), storage_type, storage_drive)",
}, CONTACT_MARKER, label_separator=True)

CLEAN_TECHCARE_SQL = _cleaning_sql("techcare", {
    "price": "translate(price, '.đ', '')",
    "ram": "replace(ram, ' GB', 'GB')",
    "storage": "replace(storage, ' GB', 'GB')",
}, CONTACT_MARKER)

CLEAN_TRUNGTRAN_SQL = _cleaning_sql("trungtran", {
    "cpu": "translate(cpu, '®™', '')",
    "graphics": _GRAPHICS,
    "price": "translate(price, '.đ', '')",
    "ram": "replace(ram, ' GB', 'GB')",
    "storage": "replace(storage, ' GB', 'GB')",
    "size": "replace(size, 'cm', '')",
    "weight": "regexp_replace(weight, 'kg|KG', '', 'g')",
    "display": _INCH,
}, CONTACT_MARKER)

CLEAN_THINKPRO_SQL = _cleaning_sql("thinkpro", {
    "price": "translate(price, '.đ', '')",
    "ram": "replace(ram, ' GB', 'GB')",
    "storage": "replace(storage, ' GB', 'GB')",
    "screen": "replace(screen, 'inches', ' inch')",
}, CONTACT_MARKER)

CLEAN_TGDD_SQL = _cleaning_sql("tgdd", {
    "price": "translate(price, '.đ', '')",
    "ram": "replace(ram, ' GB', 'GB')",
    "storage": "replace(storage, ' GB', 'GB')",
    "screen": "replace(screen, 'inches', ' inch')",
    "weight": "string_split(size, 'Nặng')[2]",
    "size": "replace(regexp_replace(regexp_replace(size, '(?s) - Nặng.*', ''), 'Dài|Rộng|Dày', '', 'g'), '-', 'x')",
}, CONTACT_MARKER)
