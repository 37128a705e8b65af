"""From stored shop pages to the served catalog.

``add_laptoptcc_offers`` brings in laptoptcc, a shop that delivers no feed: its product pages are matched with
served products and their prices added as offers. ``catalog_from_pages`` takes the pages of the shops that do deliver feeds
through the same cleaning and matching as a day's feeds.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfuse.operators.ordering import number_rows
from shopfuse.operators.simjoin import MATCH_FIELDS, best_matches
from shopfuse.plans.catalog import conform, originals_json, parse_served_offers
from shopfuse.plans.cleaning import clean_feeds
from shopfuse.plans.extract import (LAPTOPTCC_LABELS, extract_listings_laptop88, extract_listings_phucanh,
                                    extract_listings_trungtran, latest_details)
from shopfuse.plans.matching import DEFAULT_THRESHOLD, fuse_groups, match_listings
from shopfuse.plans.review import shown_price
from shopfuse.plans.served import CATALOG_COLUMNS, merge_catalog
from shopfuse.session import cut_lineage, scratch_path
from shopfuse.sources.feeds import LINK_COLUMN, TITLE_COLUMN, read_table

SHOP = "laptoptcc"


def linked_pages(parsed: DataFrame, served: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Parsed laptoptcc product pages with the served product that each is most similar to, if any, and their prices."""
    def spec(phrase: str):
        rows = F.filter(F.arrays_zip("spec_pairs", "spec_rows"), lambda x: x["spec_pairs"]["label"].contains(phrase))
        return F.regexp_replace(F.get(rows, 0)["spec_rows"], r"(?U)\A\s+|\s+\z", "")

    prices = F.filter(F.transform("configs", lambda c: shown_price(c["price"])), lambda p: p.isNotNull())
    pages = cut_lineage(parsed.select(
        F.col("page_id").alias("row_id"), "url", F.col("h1").alias("product"), F.array_sort(F.array_distinct(prices)).alias("prices"),
        *[spec(phrase).alias("screen" if name == "display" else name) for name, phrase in LAPTOPTCC_LABELS.items()]))
    one_day = F.lit(0).alias("day")
    products = served.select(one_day, F.col("product_id").alias("row_id"), F.col("product_group").alias("product"), *MATCH_FIELDS[1:])
    found = best_matches(pages.select(one_day, "row_id", *MATCH_FIELDS), products, "day", ["row_id"], threshold).select(
        F.col("left.row_id").alias("row_id"), F.col("right.row_id").alias("product_id"), "score")
    return pages.join(found, "row_id").select(F.col("row_id").alias("page_id"), "url", "product_id", "score", "prices", "status")


def add_offers(served: DataFrame, linked: DataFrame, source: str) -> DataFrame:
    """Set the offers of ``source`` in the served catalog's ``originals`` to those of its linked pages that have prices.

    Offers of other sources stay as they are. Text that holds no offers is replaced.
    """
    linked_offers = linked.filter(F.col("product_id").isNotNull() & (F.size("prices") > 0)).select(
        "product_id", "url", "status", F.explode("prices").alias("price"))
    offers = linked_offers.groupBy("product_id").agg(
        F.sort_array(F.collect_set("url")).alias("link"), F.sort_array(F.collect_set("price")).alias("price"),
        F.sort_array(F.collect_set(F.struct("status"))).alias("statuses"))
    new = offers.select("product_id", F.create_map(F.lit(source), F.struct(
        "link", F.transform("price", lambda p: p.cast("variant")).alias("price"),
        F.transform("statuses", lambda s: s["status"]).alias("status"))).alias("_new"))
    others = F.map_filter(parse_served_offers(F.col("originals")), lambda k, _: k != source)
    joined = served.join(new, "product_id", "left").withColumn("_all", F.when(others.isNull(), F.col("_new")).otherwise(F.map_concat(others, "_new")))
    ordered = F.map_from_entries(F.transform(F.array_sort(F.map_keys("_all")), lambda k: F.struct(k, F.element_at("_all", k))))
    return joined.withColumn("originals", F.when(F.col("_new").isNull(), F.col("originals")).otherwise(F.to_json(ordered))).select(*served.columns)


def add_laptoptcc_offers(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """laptoptcc's product pages with the served product each is linked to and the prices that it shows.

    The served catalog with these offers is written below ``root``, or a new folder.
    """
    served = read_table(spark, base, "catalog_served").select(*CATALOG_COLUMNS)
    linked = cut_lineage(linked_pages(latest_details(spark, base, SHOP), served))
    add_offers(served, linked, SHOP).write.parquet(f"{root or scratch_path(spark, 'offers')}/catalog")
    return linked


def page_feeds(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    """The listings on stored pages as feed rows, all of the day on which the newest page was fetched."""
    day = read_table(spark, base, "shop_pages").agg(F.to_date(F.max("fetched_at")).alias("crawl_day"))
    feeds = {}
    for s, extract in (("laptop88", extract_listings_laptop88), ("phucanh", extract_listings_phucanh), ("trungtran", extract_listings_trungtran)):
        rows = extract(spark, base)
        order = [LINK_COLUMN[s], TITLE_COLUMN[s], *[c for c in rows.columns if c not in (LINK_COLUMN[s], TITLE_COLUMN[s])]]
        feeds[s] = number_rows(rows, order, out_col="row_id").crossJoin(F.broadcast(day))  # a single row
    return feeds


def catalog_from_pages(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """The served catalog after the listings on stored shop pages are cleaned, matched, fused and merged into it.

    It is written below ``root``, or a new folder.
    """
    listings = cut_lineage(reduce(DataFrame.unionByName, [conform(rows, s) for s, rows in clean_feeds(page_feeds(spark, base)).items()]))
    fused = cut_lineage(fuse_groups(match_listings(listings)).withColumn("originals", originals_json(F.col("originals"))))
    path = f"{root or scratch_path(spark, 'page-catalog')}/catalog"
    merge_catalog(read_table(spark, base, "catalog_served").select(*CATALOG_COLUMNS), fused).write.parquet(path)
    return spark.read.parquet(path)
