"""Publishing to served tables, and reports over the served catalog.

Shop listing tables are keyed by (title, cpu, ram, storage) and catalog
records by product group. Publishing all days at once is the set-based
equivalent of applying the days in order: the last row of a key (by crawl
day, then row id) wins for updated columns and the first for insert-only
columns, so the served result is the same as a day-by-day replay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfuse.operators.ordering import number_rows
from shopfuse.operators.upsert import ServedTable, merge, stage_batch
from shopfuse.plans.catalog import (ATTRIBUTES, conform_listings, fuse_records, integer_members,
                                    originals_json, parse_served_offers)
from shopfuse.plans.cleaning import RECIPES, clean_source
from shopfuse.session import cut_lineage
from shopfuse.sources.feeds import SOURCES, TITLE_COLUMN, read_feed, read_table

# Columns a key's first row sets and later rows never change.
INSERT_ONLY = {"phucanh": ["ram_slot"], "thinkpro": ["color"]}


def listing_layout(source: str) -> tuple[list[str], list[str], list[str], list[str]]:
    """(keys, updated columns, insert-only columns, output order) of a shop's served table."""
    out = list(RECIPES[source].output)
    keys = [TITLE_COLUMN[source], "cpu", "ram", "storage"]
    insert_only = INSERT_ONLY.get(source, [])
    updates = [c for c in out if c not in keys and c not in insert_only]
    return keys, updates, insert_only, out


def stage_listings(cleaned: DataFrame, source: str) -> DataFrame:
    """Reduce cleaned rows to one staged row per served key."""
    keys, updates, insert_only, out = listing_layout(source)
    staged = stage_batch(cleaned, keys, updates, insert_only, ["crawl_day", "row_id"])
    return staged.select(*out)


def publish_listings(spark: SparkSession, base: str, source: str,
                     target: DataFrame | None = None) -> DataFrame:
    """The shop's served listing table after upserting every cleaned snapshot."""
    keys, updates, insert_only, out = listing_layout(source)
    staged = stage_listings(clean_source(spark, base, source), source)
    if target is None:
        return staged
    return merge(target, staged, keys, updates, insert_only, out)


def listing_table(spark: SparkSession, path: str, source: str) -> ServedTable:
    """The shop's served listing table stored under ``path``."""
    keys, updates, insert_only, out = listing_layout(source)
    return ServedTable(spark, path, keys, updates, insert_only, out)


def publish_listing_days(spark: SparkSession, base: str, source: str, path: str) -> list:
    """Apply each cleaned day as one batch, in day order; replays are no-ops."""
    table = listing_table(spark, path, source)
    cleaned = clean_source(spark, base, source)
    days = [r[0] for r in cleaned.select("crawl_day").distinct().orderBy("crawl_day").collect()]
    applied = []
    for day in days:
        batch_id = int(day.strftime("%Y%m%d"))
        if table.apply(batch_id, stage_listings(cleaned.filter(F.col("crawl_day") == F.lit(day)), source)):
            applied.append(day)
    return applied


# ---------------------------------------------------------------- served catalog


CATALOG_COLUMNS = ["product_id", "product_group", *ATTRIBUTES, "originals"]


def catalog_batches(spark: SparkSession, base: str) -> DataFrame:
    """Each day's fused catalog with offers rendered as compact JSON text."""
    fused = fuse_records(conform_listings(spark, base))
    return fused.select("crawl_day", "product_group", *ATTRIBUTES,
                        originals_json(F.col("originals")).alias("originals"))


def merge_catalog(served: DataFrame, batches: DataFrame, numbered: DataFrame | None = None) -> DataFrame:
    """Apply daily catalog batches (in day order) to the served catalog.

    Groups already served keep their id and take the values of the last day
    they appear in, nulls included; groups never batched stay as they are.
    New groups are numbered after the largest id, by (first day, group), unless ``numbered``
    (``product_group``, ``product_id``) holds the id they had before. A column ``created_on`` of ``served`` is
    kept and gets the first day of new groups.
    """
    dated = "created_on" in served.columns
    latest = batches.groupBy("product_group").agg(
        F.max_by(F.struct(*[F.col(c) for c in [*ATTRIBUTES, "originals"]]), F.col("crawl_day")).alias("v"),
        F.min("crawl_day").alias("first_day"))
    s = served.alias("t")
    joined = s.join(latest.alias("b"), F.col("t.product_group") == F.col("b.product_group"), "full_outer")
    values = [F.when(F.col("b.v").isNotNull(), F.col(f"b.v.{c}")).otherwise(F.col(f"t.{c}")).alias(c)
              for c in [*ATTRIBUTES, "originals"]]
    created = F.when(F.col("t.product_id").isNull(), F.col("b.first_day")).otherwise(F.col("t.created_on") if dated else F.lit(None))
    merged = joined.select(F.coalesce(F.col("t.product_group"), F.col("b.product_group")).alias("product_group"),
                           F.col("t.product_id").alias("product_id"), created.cast("date").alias("created_on"), *values)
    largest = served.select("product_id")
    if numbered is not None:
        known = numbered.select("product_group", F.col("product_id").alias("had"))
        merged = merged.join(known, "product_group", "left").withColumn("product_id", F.coalesce("product_id", "had")).drop("had")
        largest = largest.unionByName(numbered.select("product_id"))
    merged = cut_lineage(merged)  # read twice below, and costly to compute
    known = merged.filter(F.col("product_id").isNotNull())
    fresh = merged.filter(F.col("product_id").isNull()).drop("product_id")
    start = largest.agg((F.coalesce(F.max("product_id"), F.lit(0)) + 1).alias("start"))
    new = number_rows(fresh, ["created_on", "product_group"], start=start, out_col="product_id")
    return known.unionByName(new).select(*CATALOG_COLUMNS, *(["created_on"] if dated else []))


def publish_catalog(spark: SparkSession, base: str) -> DataFrame:
    """The served catalog after merging every day's fused catalog, in day order."""
    served = read_table(spark, base, "catalog_served").select(*CATALOG_COLUMNS)
    return merge_catalog(served, catalog_batches(spark, base))


def _served_offers(spark: SparkSession, base: str) -> DataFrame:
    served = read_table(spark, base, "catalog_served")
    return served.select("product_id", "product_group", "brand", "ram", "storage",
                         parse_served_offers(F.col("originals")).alias("o"))


def catalog_source_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Per shop: served products it offers, offers alone, and offers with a price."""
    offers = _served_offers(spark, base).filter(F.col("o").isNotNull())
    entries = offers.select(F.size("o").alias("shops"), F.explode("o").alias("source", "offer"))
    return entries.groupBy("source").agg(
        F.count(F.lit(1)).alias("products"),
        F.count_if(F.col("shops") == 1).alias("exclusive"),
        F.count_if(F.coalesce(F.size("offer.price"), F.lit(0)) > 0).alias("priced"))


def catalog_price_spread(spark: SparkSession, base: str) -> DataFrame:
    """Per served product: shops with prices, lowest and highest price, relative gap."""
    offers = _served_offers(spark, base).filter(F.col("o").isNotNull())
    values = F.map_values("o")
    prices = F.flatten(F.transform(values, lambda v: F.coalesce(integer_members(v["price"]),
                                                               F.array().cast("array<bigint>"))))
    low, high = F.col("min_price").cast("double"), F.col("max_price").cast("double")
    shops = F.size(F.filter(values, lambda v: F.coalesce(F.size(v["price"]), F.lit(0)) > 0))
    out = offers.select("product_id", "product_group", shops.cast("int").alias("shops"),
                        F.array_min(prices).alias("min_price"), F.array_max(prices).alias("max_price"))
    return out.filter(F.col("min_price").isNotNull()).select(
        "product_id", "product_group", "shops", "min_price", "max_price",
        F.try_divide(100.0 * (high - low), low).alias("spread_pct"))


def catalog_spec_mix(spark: SparkSession, base: str) -> DataFrame:
    """Served products per (brand, ram, storage), nulls forming their own value."""
    served = read_table(spark, base, "catalog_served")
    return served.groupBy("brand", "ram", "storage").agg(F.count(F.lit(1)).alias("products"))


def latest_crawl_day(spark: SparkSession, base: str) -> DataFrame:
    """One-row table with the greatest crawl day over the six feeds."""
    days = [read_feed(spark, base, s).select("crawl_day") for s in SOURCES]
    union = days[0]
    for d in days[1:]:
        union = union.unionByName(d)
    return union.agg(F.max("crawl_day").alias("latest"))


def stale_catalog_groups(spark: SparkSession, base: str) -> DataFrame:
    """Served products that no shop lists on the latest crawl day, with their last day seen."""
    served = read_table(spark, base, "catalog_served").select("product_id", "product_group")
    listed = (conform_listings(spark, base, columns=["product"]).filter(F.col("product").isNotNull())
              .select(F.col("product").alias("product_group"), "crawl_day").distinct())
    last_seen = listed.groupBy("product_group").agg(F.max("crawl_day").alias("last_seen"))
    latest = latest_crawl_day(spark, base)
    on_latest = listed.join(F.broadcast(latest), F.col("crawl_day") == F.col("latest")).select("product_group")
    stale = served.join(on_latest, "product_group", "left_anti")
    return stale.join(last_seen, "product_group", "left").select("product_id", "product_group", "last_seen")


def publish_listings_laptop88(spark: SparkSession, base: str) -> DataFrame:
    """The served laptop88 listing table after every cleaned snapshot is upserted."""
    return publish_listings(spark, base, "laptop88")


def publish_listings_phucanh(spark: SparkSession, base: str) -> DataFrame:
    """The served phucanh listing table after every cleaned snapshot is upserted."""
    return publish_listings(spark, base, "phucanh")


def publish_listings_techcare(spark: SparkSession, base: str) -> DataFrame:
    """The served techcare listing table after every cleaned snapshot is upserted."""
    return publish_listings(spark, base, "techcare")


def publish_listings_trungtran(spark: SparkSession, base: str) -> DataFrame:
    """The served trungtran listing table after every cleaned snapshot is upserted."""
    return publish_listings(spark, base, "trungtran")


def publish_listings_thinkpro(spark: SparkSession, base: str) -> DataFrame:
    """The served thinkpro listing table after every cleaned snapshot is upserted."""
    return publish_listings(spark, base, "thinkpro")


def publish_listings_tgdd(spark: SparkSession, base: str) -> DataFrame:
    """The served tgdd listing table after every cleaned snapshot is upserted."""
    return publish_listings(spark, base, "tgdd")


# The same result as one SQL statement (DuckDB dialect) for the served-catalog assortment report.
CATALOG_SPEC_MIX_SQL = """
SELECT brand, ram, storage, count(*) AS products
FROM catalog_served
GROUP BY brand, ram, storage
"""
