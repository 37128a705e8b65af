"""Mediated listings and catalog fusion.

Cleaned shop snapshots are mapped onto one listing schema with a typed price
and provenance (``source``, ``source_rank``, ``row_id``). Listings that name
the same product are fused into one catalog record per day: each attribute
takes the first non-null value in (source_rank, row_id) order, and offers
are collected per shop as sorted sets of links, prices and conditions.

Fusion is a two-level aggregation: first per (day, product, shop), then per
(day, product). Both levels aggregate partially before the shuffle, so a
product listed very many times does not gather its rows in one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopfuse.functions import text as tx
from shopfuse.plans.cleaning import RECIPES, clean_all
from shopfuse.sources.feeds import SOURCE_RANK, SOURCES

# Shop column → mediated column, where the names differ.
MEDIATED_ALIASES = {"name": "product", "url": "link", "img_url": "image", "display": "screen"}

ATTRIBUTES = ["image", "cpu", "ram", "storage", "graphics", "screen", "status", "color",
              "weight", "battery", "os", "brand"]

MEDIATED_COLUMNS = ["source", "row_id", "crawl_day", "source_rank", "product", "price",
                    "image", "link", "cpu", "ram", "storage", "graphics", "screen", "status",
                    "color", "weight", "battery", "os", "brand"]

OFFER_TYPE = T.MapType(T.StringType(), T.StructType([
    T.StructField("link", T.ArrayType(T.StringType())),
    T.StructField("price", T.ArrayType(T.LongType())),
    T.StructField("status", T.ArrayType(T.StringType())),
]))


def conform(cleaned: DataFrame, source: str, extra: list[str] | None = None) -> DataFrame:
    """Map one shop's cleaned rows onto the mediated listing schema.

    Blank texts become null; the price becomes a bigint when it is a plain
    digit string within range, else null. ``extra`` columns are carried along.
    """
    have = {MEDIATED_ALIASES.get(c, c): c for c in cleaned.columns}
    cols = []
    for name in MEDIATED_COLUMNS:
        if name == "source":
            cols.append(F.lit(source).alias(name))
        elif name == "source_rank":
            cols.append(F.lit(SOURCE_RANK[source]).cast("int").alias(name))
        elif name in ("row_id", "crawl_day"):
            cols.append(F.col(name))
        elif name == "price" and name in have:
            cols.append(tx.digits_to_bigint(F.col(have["price"])).alias(name))
        elif name in have:
            cols.append(tx.blank_to_null(F.col(have[name])).alias(name))
        else:
            cols.append(F.lit(None).cast("bigint" if name == "price" else "string").alias(name))
    return cleaned.select(*cols, *(extra or []))


def conform_listings(spark: SparkSession, base: str, sources: list[str] | None = None,
                     columns: list[str] | None = None) -> DataFrame:
    """Clean and conform every shop's feed table, appended by column name.

    With ``columns`` (of the mediated schema) only those are read, cleaned and filled; the rest is null.
    """
    sources = sources or SOURCES
    wanted = None if columns is None else {s: [c for c in RECIPES[s].output if MEDIATED_ALIASES.get(c, c) in columns] for s in sources}
    cleaned = clean_all(spark, base, sources, wanted)
    parts = [conform(df, s) for s, df in cleaned.items()]
    return reduce(lambda a, b: a.unionByName(b), parts)


def _first_known(c: str, order: list[str]) -> Column:
    """Aggregate: the value of ``c`` on the first row (by ``order``) where it is set."""
    return F.min(F.when(F.col(c).isNotNull(), F.struct(*[F.col(o) for o in order], F.col(c).alias("v"))))


def fuse_records(listings: DataFrame, key: str = "product", day: str = "crawl_day") -> DataFrame:
    """One catalog record per (day, key) with first-known attributes and offers.

    ``originals`` maps each shop with at least one row holding both link and
    price to three ascending distinct arrays (link, price, status); a null
    status is a member and sorts first. Groups without such rows get ``{}``.
    """
    offer = F.col("link").isNotNull() & F.col("price").isNotNull()
    per_shop = (
        listings.filter(F.col(key).isNotNull())
        .groupBy(day, key, "source", "source_rank")
        .agg(*[_first_known(c, ["row_id"]).alias(f"_f_{c}") for c in ATTRIBUTES],
             F.collect_set(F.when(offer, F.col("link"))).alias("_links"),
             F.collect_set(F.when(offer, F.col("price"))).alias("_prices"),
             F.collect_set(F.when(offer, F.struct(F.col("status").alias("s")))).alias("_statuses"),
             F.max(offer).alias("_has_offer")))
    shop_offer = F.when(F.col("_has_offer"), F.struct(
        F.col("source").alias("key"),
        F.struct(F.sort_array("_links").alias("link"),
                 F.sort_array("_prices").alias("price"),
                 F.transform(F.sort_array("_statuses"), lambda x: x["s"]).alias("status")).alias("value")))
    # A key has few rows by now. Dealt by the key alone, they are in place for grouping by day and for merging days.
    fused = per_shop.repartition(key).groupBy(day, key).agg(
        *[F.min(F.when(F.col(f"_f_{c}").isNotNull(),
                       F.struct(F.col("source_rank"), F.col(f"_f_{c}.row_id"), F.col(f"_f_{c}.v").alias("v"))))
          .alias(f"_g_{c}") for c in ATTRIBUTES],
        F.array_sort(F.collect_list(shop_offer)).alias("_offers"))
    return fused.select(
        F.col(day), F.col(key).alias("product_group"),
        *[F.col(f"_g_{c}.v").alias(c) for c in ATTRIBUTES],
        F.map_from_entries(F.col("_offers")).cast(OFFER_TYPE).alias("originals"))


def catalog_by_exact_name(spark: SparkSession, base: str) -> DataFrame:
    """Each day's listings fused into catalog records by exact product name."""
    return fuse_records(conform_listings(spark, base))


def originals_json(c: Column) -> Column:
    """Offers as compact JSON text: shops in name order, nulls kept, ``{}`` when empty."""
    ordered = F.map_from_entries(F.array_sort(F.map_entries(c)))
    return F.when(c.isNull(), F.lit(None)).otherwise(F.to_json(ordered))


def write_catalog_csv(catalog: DataFrame, path: str, by: tuple[str, ...] = (), mode: str = "errorifexists") -> None:
    """Write a catalog whose offers are JSON text as headed CSV, a folder for each value of ``by``."""
    (catalog.sortWithinPartitions(*by) if by else catalog).write.mode(mode).partitionBy(*by).options(
        header=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(path)


def export_catalog(catalog: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write the catalog as headed CSV with offers flattened to JSON text."""
    write_catalog_csv(catalog.withColumn("originals", originals_json(F.col("originals"))), path, mode=mode)


# Served catalog: offers arrive as JSON text; members of price arrays keep their JSON type, so
# that a malformed member does not void the whole object and text is told from numbers.
SERVED_OFFER_TYPE = T.MapType(T.StringType(), T.StructType([
    T.StructField("link", T.ArrayType(T.StringType())),
    T.StructField("price", T.ArrayType(T.VariantType())),
    T.StructField("status", T.ArrayType(T.StringType())),
]))


def parse_served_offers(c: Column) -> Column:
    """Parse served ``originals`` text; anything that is not an object of objects gives null.

    The text is parsed as the one member of an array, so that anything after the object is an error.
    """
    whole = F.from_json(F.concat(F.lit("["), c, F.lit("]")), T.ArrayType(SERVED_OFFER_TYPE),
                        {"mode": "PERMISSIVE", "allowSingleQuotes": "false"})
    only = F.get(whole, 0)
    return F.when((F.size(whole) == 1) & ~F.exists(F.map_values(only), lambda v: v.isNull()), only)


def integer_members(arr: Column) -> Column:
    """Members of an array of JSON values that are integers, as bigint."""
    return F.transform(F.filter(arr, lambda x: F.schema_of_variant(x) == "BIGINT"), lambda x: x.cast("bigint"))


# The same result as one SQL statement (DuckDB dialect) for the mediated listings: the six cleaning
# queries mapped onto the shared columns.
def _conform_sql() -> str:
    from shopfuse.plans import cleaning
    parts = []
    for rank, s in enumerate(SOURCES):
        sql = getattr(cleaning, f"CLEAN_{s.upper()}_SQL")
        have = set(cleaning.RECIPES[s].output)
        named = {MEDIATED_ALIASES.get(c, c): c for c in have}
        cols = [f"'{s}' AS source", "row_id", "crawl_day", f"{rank} AS source_rank"]
        for m in MEDIATED_COLUMNS[4:]:
            if m == "price":
                cols.append("CASE WHEN regexp_full_match(price, '[0-9]+') THEN TRY_CAST(price AS BIGINT) END AS price")
            elif m in named:
                cols.append(f"nullif({named[m]}, '') AS {m}")
            else:
                cols.append(f"CAST(NULL AS VARCHAR) AS {m}")
        parts.append(f"SELECT {', '.join(cols)} FROM ({sql}) AS c")
    return "\nUNION ALL\n".join(parts)


CONFORM_LISTINGS_SQL = _conform_sql()
