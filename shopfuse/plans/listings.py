"""Feed profiling, landing and price analytics over shop listings.

All reports here are aggregations over cleaned or raw feed rows. Groupings
aggregate partially before their shuffle, windows are only ever partitioned
by a listing (source, link), whose size is bounded by the number of crawl
days, and per-day rankings are computed in two salted phases so that one
large day is never sorted by a single task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopfuse.plans.catalog import conform_listings, fuse_records
from shopfuse.plans.cleaning import clean_all, rejected_rows
from shopfuse.sources.feeds import (FEED_COLUMNS, SOURCE_RANK, SOURCES, TITLE_COLUMN,
                                    drop_copies, read_feed)

def source_ranks() -> Column:
    """Map column from shop name to its source rank."""
    return F.create_map(*[x for s in SOURCES for x in (F.lit(s), F.lit(SOURCE_RANK[s]))])


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), parts)


# ---------------------------------------------------------------- landing


def land_feed_snapshots(spark: SparkSession, base: str) -> DataFrame:
    """Per source and crawl day: rows, late rows, redelivered copies, landing times."""
    parts = []
    for s in SOURCES:
        feed = read_feed(spark, base, s).select("row_id", "crawl_day", "landed_at")
        # Copies share row_id and every column, so their landing time is equal too.
        per_row = feed.groupBy("crawl_day", "row_id").agg(
            F.count(F.lit(1)).alias("n"), F.min("landed_at").alias("landed_at"))
        parts.append(per_row.groupBy("crawl_day").agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.to_date("landed_at") > F.col("crawl_day")).alias("late_rows"),
            (F.sum("n") - F.count(F.lit(1))).alias("copies"),
            F.min("landed_at").alias("first_landed"),
            F.max("landed_at").alias("last_landed"),
        ).select(F.lit(s).alias("source"), "crawl_day", "rows", "late_rows", "copies",
                 "first_landed", "last_landed"))
    return _union(parts)


def land_feeds(spark: SparkSession, base: str, landed_path: str, archive_path: str | None = None,
               mode: str = "errorifexists") -> None:
    """Write de-duplicated feed rows by source and crawl day, columns unchanged.

    With ``archive_path`` each source also gets a headerless raw CSV copy per
    crawl day. Existing folders are an error unless ``mode="overwrite"``, which
    replaces the copies of the days written and no others.
    """
    for s in SOURCES:
        rows = drop_copies(read_feed(spark, base, s)).sortWithinPartitions("crawl_day")
        (rows.write.mode(mode).option("partitionOverwriteMode", "dynamic")
         .partitionBy("crawl_day").parquet(f"{landed_path}/source={s}"))
        if archive_path:
            (rows.write.mode(mode).option("partitionOverwriteMode", "dynamic")
             .partitionBy("crawl_day").option("header", False).option("escape", '"')
             .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
             .csv(f"{archive_path}/source={s}"))


# ---------------------------------------------------------------- profiling


def _raw_long(spark: SparkSession, base: str, source: str) -> DataFrame:
    cols = FEED_COLUMNS[source]
    feed = drop_copies(read_feed(spark, base, source))
    return feed.unpivot(ids=["crawl_day", "row_id"], values=cols,
                        variableColumnName="column_name", valueColumnName="value")


def feed_value_counts(spark: SparkSession, base: str) -> DataFrame:
    """Every raw value of every feed column with the number of rows holding it."""
    parts = []
    for s in SOURCES:
        long = _raw_long(spark, base, s)
        parts.append(long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))
                     .select(F.lit(s).alias("source"), "column_name", "value", "rows"))
    return _union(parts)


def feed_null_rates(spark: SparkSession, base: str) -> DataFrame:
    """Share of missing values per source, crawl day and feed column."""
    parts = []
    for s in SOURCES:
        long = _raw_long(spark, base, s)
        blank = F.col("value").isNotNull() & (F.regexp_replace("value", "[ \t\n]", "") == "")
        parts.append(long.groupBy("crawl_day", "column_name").agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_if(F.col("value").isNull()).alias("nulls"),
            F.count_if(blank).alias("blanks"))
            .select(F.lit(s).alias("source"), "crawl_day", "column_name", "rows", "nulls", "blanks",
                    (F.col("nulls") / F.col("rows")).alias("null_share")))
    return _union(parts)


# ---------------------------------------------------------------- cleaning audit


def rejected_listings(spark: SparkSession, base: str) -> DataFrame:
    """Feed rows dropped for having no usable price, with the reason."""
    return _union([rejected_rows(read_feed(spark, base, s), s) for s in SOURCES])


def write_quarantine(rejected: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Store rejected rows as a quarantine table, one folder per source and crawl day."""
    (rejected.sortWithinPartitions("source", "crawl_day")
     .write.mode(mode).option("partitionOverwriteMode", "dynamic")
     .partitionBy("source", "crawl_day").parquet(path))


def _cleaned_all(spark: SparkSession, base: str) -> DataFrame:
    """All six cleaned snapshots with their title, key specs and price."""
    parts = []
    wanted = {s: [TITLE_COLUMN[s], "cpu", "ram", "storage", "price"] for s in SOURCES}
    for s, c in clean_all(spark, base, columns=wanted).items():
        parts.append(c.select(F.lit(s).alias("source"), "row_id", "crawl_day",
                              F.col(TITLE_COLUMN[s]).alias("title"), "cpu", "ram", "storage",
                              "price"))
    return _union(parts)


def duplicate_listing_keys(spark: SparkSession, base: str) -> DataFrame:
    """Upsert keys occurring more than once in one day's cleaned snapshot."""
    keys = ["source", "crawl_day", "title", "cpu", "ram", "storage"]
    return (_cleaned_all(spark, base).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("price").alias("prices"),
        F.max("row_id").alias("last_row_id"))
        .filter(F.col("rows") >= 2))


# ---------------------------------------------------------------- prices


def shop_price_quantiles(spark: SparkSession, base: str, listings: DataFrame | None = None) -> DataFrame:
    """Exact nearest-rank quartiles and 90th percentile per shop and day.

    Rows are first counted per distinct price (a partial aggregation), and
    the running count runs over distinct prices only.
    """
    listings = listings if listings is not None else conform_listings(spark, base, columns=["price"])
    counts = (listings.filter(F.col("price").isNotNull())
              .groupBy("source", "crawl_day", "price").agg(F.count(F.lit(1)).alias("n")))
    w = Window.partitionBy("source", "crawl_day").orderBy("price")
    cum = counts.select("source", "crawl_day", "price", "n",
                        F.sum("n").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("cum"),
                        F.sum("n").over(Window.partitionBy("source", "crawl_day")).alias("total"))

    def pick(pct: int) -> Column:
        return F.min(F.when(F.col("cum") * 100 >= F.col("total") * pct, F.col("price")))

    return cum.groupBy("source", "crawl_day").agg(
        F.sum("n").alias("listings"), pick(25).alias("p25"), pick(50).alias("p50"),
        pick(75).alias("p75"), pick(90).alias("p90"))


def approx_shop_price_quantiles(spark: SparkSession, base: str, accuracy: int = 10_000) -> DataFrame:
    """Approximate price quantiles per shop and day (rank error about 1/accuracy)."""
    listings = conform_listings(spark, base, columns=["price"]).filter(F.col("price").isNotNull())
    q = F.percentile_approx("price", [0.25, 0.5, 0.75, 0.9], accuracy)
    return (listings.groupBy("source", "crawl_day")
            .agg(F.count(F.lit(1)).alias("listings"), q.alias("q"))
            .select("source", "crawl_day", "listings",
                    *[F.col("q")[i].alias(n) for i, n in enumerate(["p25", "p50", "p75", "p90"])]))


def approx_distinct_links(spark: SparkSession, base: str, rsd: float = 0.005) -> DataFrame:
    """Estimated distinct links per shop and day (HyperLogLog++), exact row count."""
    listings = conform_listings(spark, base, columns=["link"]).filter(F.col("link").isNotNull())
    return listings.groupBy("source", "crawl_day").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("link", rsd).alias("links_estimate"))


def daily_price_history(spark: SparkSession, base: str) -> DataFrame:
    """Lowest and highest price and number of rows per listing link and day."""
    listings = conform_listings(spark, base, columns=["link", "price"]).filter(F.col("link").isNotNull() & F.col("price").isNotNull())
    return listings.groupBy("source", "link", "crawl_day").agg(
        F.min("price").alias("min_price"), F.max("price").alias("max_price"),
        F.count(F.lit(1)).alias("listings"))


def day_prices(listings: DataFrame) -> DataFrame:
    """A link's price on a day: the least price among its rows that day."""
    return (listings.filter(F.col("link").isNotNull() & F.col("price").isNotNull())
            .groupBy("source", "link", "crawl_day").agg(F.min("price").alias("price")))


def changes_from_day_prices(prices: DataFrame) -> DataFrame:
    """Rows where a link's day price differs from its previous seen day's price."""
    w = Window.partitionBy("source", "link").orderBy("crawl_day")
    with_prev = prices.select("source", "link", "crawl_day", "price",
                              F.lag("crawl_day").over(w).alias("prev_day"),
                              F.lag("price").over(w).alias("prev_price"))
    return (with_prev.filter(F.col("prev_day").isNotNull() & (F.col("price") != F.col("prev_price")))
            .select("source", "link", "crawl_day", "prev_day", "prev_price", "price",
                    F.try_divide(100.0 * (F.col("price").cast("double") - F.col("prev_price").cast("double")),
                                 F.col("prev_price").cast("double")).alias("change_pct")))


def price_changes(spark: SparkSession, base: str) -> DataFrame:
    """Every listing whose price changed since the previous day it was seen."""
    return changes_from_day_prices(day_prices(conform_listings(spark, base, columns=["link", "price"])))


def top_per_group(df: DataFrame, group: list[str], order: list[Column], k: int,
                  spread: Column, buckets: int = 64, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows per group by ``order``, ranked from 1.

    A first ranking runs per (group, bucket of ``spread``) and keeps ``k`` rows
    each, so a large group is sorted by many tasks; the final ranking then sees
    at most ``k * buckets`` rows per group.
    """
    bucket = F.pmod(spread, F.lit(buckets))
    local = (df.withColumn("_bucket", bucket)
             .withColumn("_r", F.row_number().over(Window.partitionBy(*group, "_bucket").orderBy(*order)))
             .filter(F.col("_r") <= k).drop("_bucket", "_r"))
    ranked = local.withColumn(rank_col, F.row_number().over(Window.partitionBy(*group).orderBy(*order)))
    return ranked.filter(F.col(rank_col) <= k)


def top_price_drops(spark: SparkSession, base: str, k: int = 20) -> DataFrame:
    """Per crawl day, the ``k`` largest relative price drops across all shops."""
    drops = price_changes(spark, base).filter(F.col("change_pct") < 0)
    top = top_per_group(drops, ["crawl_day"], [F.col("change_pct"), F.col("source"), F.col("link")], k,
                        spread=F.xxhash64("source", "link"))
    return top.select("crawl_day", F.col("rank").cast("int").alias("rank"), "source", "link",
                      "prev_price", "price", "change_pct")


def listing_churn(spark: SparkSession, base: str) -> DataFrame:
    """Per shop and day: links new, kept, returning and dropped since the day before."""
    present = (conform_listings(spark, base, columns=["link"]).filter(F.col("link").isNotNull())
               .select("source", "link", "crawl_day").distinct())
    w = Window.partitionBy("source", "link").orderBy("crawl_day")
    seen = present.select("source", "crawl_day",
                          F.lag("crawl_day").over(w).alias("prev_seen"),
                          F.lead("crawl_day").over(w).alias("next_seen"))
    day_before = F.date_sub(F.col("crawl_day"), 1)
    arrivals = seen.groupBy("source", "crawl_day").agg(
        F.count_if(F.col("prev_seen").isNull()).alias("new_links"),
        F.count_if(F.col("prev_seen") == day_before).alias("kept"),
        F.count_if(F.col("prev_seen") < day_before).alias("returning"))
    departures = (seen.filter(F.col("next_seen").isNull() | (F.col("next_seen") > F.date_add("crawl_day", 1)))
                  .groupBy("source", F.date_add("crawl_day", 1).alias("crawl_day"))
                  .agg(F.count(F.lit(1)).alias("dropped")))
    days = _union([read_feed(spark, base, s).select("crawl_day") for s in SOURCES])
    span = days.agg(F.min("crawl_day").alias("lo"), F.max("crawl_day").alias("hi"))
    # One row per shop and calendar day after the first: a few hundred rows at most.
    grid = (span.filter(F.col("hi") > F.col("lo"))
            .select(F.explode(F.sequence(F.date_add("lo", 1), "hi")).alias("crawl_day"))
            .select(F.explode(F.array(*[F.lit(s) for s in SOURCES])).alias("source"), "crawl_day"))
    out = (grid.join(arrivals, ["source", "crawl_day"], "left")
           .join(departures, ["source", "crawl_day"], "left"))
    return out.select("source", "crawl_day",
                      *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
                        for c in ["new_links", "kept", "returning", "dropped"]])


# ---------------------------------------------------------------- comparisons


def _offer_entries(catalog: DataFrame) -> DataFrame:
    """One row per (day, product, shop) offer with the shop's least price."""
    return catalog.select("crawl_day", "product_group",
                          F.explode("originals").alias("source", "offer")).select(
        "crawl_day", "product_group", "source",
        F.array_min("offer.price").alias("shop_price"),
        F.array_max("offer.price").alias("shop_high"))


def cheapest_offer(spark: SparkSession, base: str, catalog: DataFrame | None = None) -> DataFrame:
    """Per product and day: the lowest price, the shop offering it, and the shop count."""
    catalog = catalog if catalog is not None else fuse_records(conform_listings(spark, base, columns=["product", "link", "price"]))
    entries = F.filter(
        F.transform(F.map_entries("originals"), lambda e: F.struct(
            F.array_min(e["value"]["price"]).alias("p"), source_ranks()[e["key"]].alias("r"),
            e["key"].alias("s"), F.array_max(e["value"]["price"]).alias("hi"))),
        lambda x: x["p"].isNotNull())
    return (catalog.filter(F.size("originals") > 0)
            .select("crawl_day", "product_group", entries.alias("e"), F.size("originals").alias("shops"))
            .select("crawl_day", "product_group",
                    F.array_min("e").alias("best"), "shops",
                    F.array_max(F.transform("e", lambda x: x["hi"])).alias("highest_price"))
            .select("crawl_day", "product_group", F.col("best.p").alias("best_price"),
                    F.col("best.s").alias("best_source"), F.col("shops").cast("int").alias("shops"),
                    "highest_price"))


def shop_price_index(spark: SparkSession, base: str, catalog: DataFrame | None = None) -> DataFrame:
    """Per shop and day: mean price relative to the cheapest shop, over shared products."""
    catalog = catalog if catalog is not None else fuse_records(conform_listings(spark, base))
    priced = F.filter(F.map_entries("originals"), lambda e: F.size(e["value"]["price"]) > 0)
    shared = (catalog.select("crawl_day", "product_group", priced.alias("e"))
              .filter(F.size("e") >= 2)
              .select("crawl_day", "product_group",
                      F.transform("e", lambda x: F.struct(x["key"].alias("source"),
                                                          F.array_min(x["value"]["price"]).alias("p"))).alias("e"))
              .select("crawl_day", "e", F.array_min(F.transform("e", lambda x: x["p"])).alias("best"))
              .select("crawl_day", "best", F.explode("e").alias("x")))
    return shared.groupBy(F.col("x.source").alias("source"), "crawl_day").agg(
        F.count(F.lit(1)).alias("products"),
        F.avg(F.try_divide(100.0 * F.col("x.p").cast("double"), F.col("best").cast("double"))).alias("index"),
        F.count_if(F.col("x.p") == F.col("best")).alias("cheapest"))


# ---------------------------------------------------------------- frequent titles


def approx_heavy_products(spark: SparkSession, base: str, share: float = 0.01) -> DataFrame:
    """Titles holding at least ``share`` of a shop's cleaned rows, with their number of rows.

    Rows are counted per title within each task before they are shuffled, so the exact count
    costs no more than an estimate would.
    """
    cleaned = _union([c.select(F.lit(s).alias("source"), F.col(TITLE_COLUMN[s]).alias("title")) for s, c in
                      clean_all(spark, base, columns={s: [TITLE_COLUMN[s]] for s in SOURCES}).items()])
    counts = cleaned.groupBy("source", "title").agg(F.count(F.lit(1)).alias("rows_estimate"))
    totals = counts.groupBy("source").agg(F.sum("rows_estimate").alias("n"))  # one row for each shop
    return (counts.join(F.broadcast(totals), "source")
            .filter(F.col("title").isNotNull() & (F.col("rows_estimate") >= F.col("n") * share))
            .select("source", "title", "rows_estimate"))


# The same result as one SQL statement (DuckDB dialect) for the landing report; tests compare
# ``land_feed_snapshots`` with it over the same tables.
def _landing_sql(source: str) -> str:
    return f"""
  SELECT '{source}' AS source, crawl_day, count(DISTINCT row_id) AS rows,
         count(DISTINCT row_id) FILTER (WHERE CAST(landed_at AT TIME ZONE 'UTC' AS DATE) > crawl_day) AS late_rows,
         count(*) - count(DISTINCT row_id) AS copies,
         min(landed_at) AS first_landed, max(landed_at) AS last_landed
  FROM feed_{source} GROUP BY crawl_day"""


LAND_FEED_SNAPSHOTS_SQL = "\nUNION ALL".join(_landing_sql(s) for s in SOURCES) + "\n"

REJECTED_LISTINGS_SQL = "\nUNION ALL".join(
    f"""
  SELECT DISTINCT '{s}' AS source, row_id, crawl_day,
         CASE WHEN price IS NULL THEN 'no_price' ELSE 'contact_price' END AS reason,
         price, {TITLE_COLUMN[s]} AS title
  FROM feed_{s}
  WHERE price IS NULL OR contains(price, '{"Liên Hệ" if s == "laptop88" else "Liên hệ"}')"""
    for s in SOURCES) + "\n"


# The same result as one SQL statement (DuckDB dialect) for price reports over the mediated listings.
def _over_listings(body: str) -> str:
    from shopfuse.plans.catalog import CONFORM_LISTINGS_SQL
    return f"WITH listings AS (\n{CONFORM_LISTINGS_SQL}\n)\n{body}"


SHOP_PRICE_QUANTILES_SQL = _over_listings("""
, ranked AS (
  SELECT source, crawl_day, price,
         row_number() OVER (PARTITION BY source, crawl_day ORDER BY price) AS k,
         count(*) OVER (PARTITION BY source, crawl_day) AS n
  FROM listings WHERE price IS NOT NULL
)
SELECT source, crawl_day, max(n) AS listings,
       min(price) FILTER (WHERE k * 100 >= n * 25) AS p25,
       min(price) FILTER (WHERE k * 100 >= n * 50) AS p50,
       min(price) FILTER (WHERE k * 100 >= n * 75) AS p75,
       min(price) FILTER (WHERE k * 100 >= n * 90) AS p90
FROM ranked GROUP BY source, crawl_day
""")

DAILY_PRICE_HISTORY_SQL = _over_listings("""
SELECT source, link, crawl_day, min(price) AS min_price, max(price) AS max_price, count(*) AS listings
FROM listings WHERE link IS NOT NULL AND price IS NOT NULL
GROUP BY source, link, crawl_day
""")

PRICE_CHANGES_SQL = _over_listings("""
, days AS (
  SELECT source, link, crawl_day, min(price) AS price
  FROM listings WHERE link IS NOT NULL AND price IS NOT NULL GROUP BY ALL
), prev AS (
  SELECT *, lag(crawl_day) OVER w AS prev_day, lag(price) OVER w AS prev_price
  FROM days WINDOW w AS (PARTITION BY source, link ORDER BY crawl_day)
)
SELECT source, link, crawl_day, prev_day, prev_price, price,
       100.0 * (price - prev_price) / prev_price AS change_pct
FROM prev WHERE prev_day IS NOT NULL AND price <> prev_price
""")
