"""Entity resolution across shops: fuzzy matching, relabelling and clustering.

``fuzzy_match_pairs`` links each laptop88 listing to its best phucanh listing
of the same day. ``relabel_first_round`` turns those matches into shared
product groups the way the catalog's first matching round does: by product
name, the last match winning, without chaining. ``build_catalog`` folds all
six shops in, one round per shop, and fuses the groups into catalog records. All its
rounds are matched in one join, and groups are then followed back over the names alone.
``product_clusters`` is the order-free alternative: connected components of
strong similarity links and equal names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfuse.operators.components import connected_components
from shopfuse.operators.joins import lookup_join
from shopfuse.operators.simjoin import (MATCH_FIELDS, best_matches, best_of_left, set_name, similar_sets,
                                        threshold_fraction, token_set, weigh, weigh_parts)
from shopfuse.plans.catalog import conform_listings, fuse_records
from shopfuse.session import cut_lineage
from shopfuse.sources.feeds import SOURCES

DEFAULT_THRESHOLD = 0.6


def staged_listings(spark: SparkSession, base: str, sources: list[str] | None = None) -> DataFrame:
    """Conformed listings written once to the checkpoint folder.

    Matching reads the listings many times; a staged copy keeps each of
    those reads a plain scan instead of re-running the cleaning plan.
    """
    return cut_lineage(conform_listings(spark, base, sources))


def match_sources(listings: DataFrame, left: list[str], right: str,
                  threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Best match of each listing of the ``left`` shops among ``right``'s, per day."""
    l_rows = listings.filter(F.col("source").isin(left))
    r_rows = listings.filter(F.col("source") == right)
    return best_matches(l_rows, r_rows, "crawl_day", ["source_rank", "row_id"], threshold)


def fuzzy_match_pairs(spark: SparkSession, base: str, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Each laptop88 listing's most similar phucanh listing of the same day."""
    listings = staged_listings(spark, base, ["laptop88", "phucanh"])
    m = match_sources(listings, ["laptop88"], "phucanh", threshold)
    return m.select("crawl_day", F.col("left.row_id").alias("left_row_id"),
                    F.col("right.row_id").alias("right_row_id"), "score")


def relabel(rows: DataFrame, matches: DataFrame, group_col: str = "product_group") -> DataFrame:
    """Apply one matching round's relabelling to ``rows``.

    ``rows`` hold ``crawl_day``, ``source_rank``, ``row_id``, ``product`` and the
    current ``group_col``. For each accepted match with a labelled left row,
    every row whose product equals the right row's product takes the left
    row's (pre-round) group; the match with the greatest left row wins.
    """
    keyed = rows.select("crawl_day", F.struct("source_rank", "row_id").alias("k"), "product", group_col)
    lefts = keyed.select("crawl_day", F.col("k").alias("left"), F.col(group_col).alias("_lgroup"))
    rights = keyed.select("crawl_day", F.col("k").alias("right"), F.col("product").alias("_rproduct"))
    accepted = matches.filter(F.col("right").isNotNull()).select("crawl_day", "left", "right")
    # Many matches may point at one popular right row: keyed lookups.
    accepted = lookup_join(accepted, lefts, ["crawl_day", "left"], how="inner")
    accepted = (lookup_join(accepted, rights, ["crawl_day", "right"], how="inner")
                .filter(F.col("_lgroup").isNotNull() & F.col("_rproduct").isNotNull()))
    new_labels = accepted.groupBy("crawl_day", F.col("_rproduct").alias("product")).agg(
        F.max_by("_lgroup", "left").alias("_new"))
    out = lookup_join(rows, new_labels, ["crawl_day", "product"], how="left")
    return out.withColumn(group_col, F.coalesce(F.col("_new"), F.col(group_col))).drop("_new")


def relabel_first_round(spark: SparkSession, base: str, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """laptop88 and phucanh listings in shared product groups after the first round."""
    listings = staged_listings(spark, base, ["laptop88", "phucanh"])
    matches = match_sources(listings, ["laptop88"], "phucanh", threshold)
    rows = listings.select("crawl_day", "source", "source_rank", "row_id", "product",
                           F.col("product").alias("product_group"))
    out = relabel(rows, matches)
    return out.filter(F.col("product_group").isNotNull()).select(
        "crawl_day", "source", "row_id", "product", "product_group")


def listing_sets(listings: DataFrame) -> DataFrame:
    """Distinct token sets of each day and shop.

    ``members`` counts a set's listings, ``named`` those with a product. ``first`` is the least (row, product), ``last`` the
    greatest with a product.
    """
    rows = listings.select("crawl_day", "source_rank", "row_id", "product", F.array_sort(token_set(MATCH_FIELDS)).alias("tokens"))
    row = F.struct("row_id", "product")
    return cut_lineage(rows.groupBy("crawl_day", "source_rank", "tokens").agg(
        F.count(F.lit(1)).alias("members"), F.count("product").alias("named"), F.min(row).alias("first"),
        F.max(F.when(F.col("product").isNotNull(), row)).alias("last")).withColumn("id", set_name("source_rank")))


def round_matches(sets: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """The best match of each token set in every matching round, all rounds in one join.

    Round n matches the listings of all shops before the nth with those of the nth (shops count from 0). What
    a listing matches depends on its texts alone, never on the groups of earlier rounds. Listings without a product
    leave after the first round. Returns ``crawl_day``, ``round``, ``l_id`` and ``best``.
    """
    def entering(n: int) -> Column:
        left = F.when(F.col("source_rank") < 2, F.col("named" if n > 1 else "members")).otherwise(F.col("members"))
        return F.when(F.col("source_rank") <= n, left).otherwise(F.lit(0).cast("bigint"))

    rounds = len(SOURCES) - 1
    entered = weigh_parts(sets.withColumn("members", F.array(*[entering(n) for n in range(1, rounds + 1)])), ["crawl_day"], "round", rounds)
    entered = entered.withColumn("side", (F.col("source_rank") == F.col("round")).cast("int"))
    scope = ["crawl_day", "round"]
    return best_of_left(similar_sets(entered, scope, threshold), scope, "r_first")


def renamed_products(listings: DataFrame, matches: DataFrame) -> DataFrame:
    """The final group of each (day, shop, product) that some round moved to another group.

    In a round, the product of a matched right listing takes the group that the left listing had before the round; the
    greatest left listing wins. So a group is found backwards: from a product's last change to the
    left product that caused it, then to the last change of that one before, once for each round at most.
    Returns ``crawl_day``, ``source_rank``, ``product`` and ``product_group``.
    """
    left = F.struct(F.col("best.l_source_rank").alias("rank"), F.col("best.l_last.row_id").alias("row_id"))
    cause = F.struct("round", F.col("best.l_source_rank").alias("rank"), F.col("best.l_last.product").alias("product"))
    changes = cut_lineage(
        matches.filter("best.l_last is not null and best.r_first.product is not null")
        .groupBy("crawl_day", "round", F.col("best.r_first.product").alias("now")).agg(F.max_by(cause, left).alias("cause"))
        .groupBy("crawl_day", "now").agg(F.collect_list("cause").alias("causes")))
    found = (listings.filter("product is not null").select("crawl_day", "source_rank", "product").distinct()
             .withColumn("now", F.col("product")).withColumn("rank", F.col("source_rank")).withColumn("before", F.lit(len(SOURCES))))
    for step in range(len(SOURCES) - 1):
        # A product takes part from the round in which its shop joins.
        earlier = F.filter("causes", lambda c: (c["round"] >= F.col("rank")) & (c["round"] < F.col("before")))
        found = (lookup_join(found, changes, ["crawl_day", "now"], how="left" if step else "inner")
                 .withColumn("cause", F.array_max(earlier)).filter(F.lit(step > 0) | F.col("cause").isNotNull())
                 .select("crawl_day", "source_rank", "product", F.coalesce("cause.product", "now").alias("now"),
                         F.coalesce("cause.rank", "rank").alias("rank"), F.coalesce("cause.round", F.lit(0)).alias("before")))
    return cut_lineage(found.select("crawl_day", "source_rank", "product", F.col("now").alias("product_group")))


def grouped_listings(listings: DataFrame, renamed: DataFrame) -> DataFrame:
    """Listings with their ``product_group``; those without a group are left out."""
    named = lookup_join(listings.filter("product is not null"), renamed, ["crawl_day", "source_rank", "product"])
    return named.withColumn("product_group", F.coalesce("product_group", "product"))


def match_listings(listings: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Stored listings of any number of days with the product groups that the matching rounds give them."""
    return grouped_listings(listings, renamed_products(listings, round_matches(listing_sets(listings), threshold)))


def fuse_groups(grouped: DataFrame) -> DataFrame:
    """Catalog records of product groups, instead of products."""
    return fuse_records(grouped.drop("product").withColumnRenamed("product_group", "product"))


def build_catalog(spark: SparkSession, base: str) -> DataFrame:
    """Six cleaned feeds linked by five matching rounds and fused into catalog records."""
    return fuse_groups(match_listings(staged_listings(spark, base)))


def product_clusters(spark: SparkSession, base: str, threshold: float = DEFAULT_THRESHOLD) -> DataFrame:
    """Listings of a day grouped as connected components of strong links and equal names."""
    listings = staged_listings(spark, base)
    rows = cut_lineage(listings.select("crawl_day", F.col("source_rank").alias("side"), F.struct("source_rank", "row_id").alias("rid"),
                                       F.array_sort(token_set(MATCH_FIELDS)).alias("tokens")).withColumn("id", set_name("side")))
    sets = cut_lineage(rows.groupBy("crawl_day", "side", "id", "tokens").agg(F.min("rid").alias("rep"), F.count(F.lit(1)).alias("members")))
    members = lookup_join(rows.select("crawl_day", "id", "rid"), sets.select("crawl_day", "id", "rep"), ["crawl_day", "id"],
                          how="inner")
    pairs = cut_lineage(similar_sets(weigh(sets, ["crawl_day"]), ["crawl_day"], threshold, last_side=len(SOURCES) - 1)
                        .select("crawl_day", "l_rep", "r_rep"))
    links = pairs.select("crawl_day", F.col("l_rep").alias("a"), F.col("r_rep").alias("b"))
    linked_reps = (links.select("crawl_day", F.col("a").alias("rep"))
                   .unionByName(links.select("crawl_day", F.col("b").alias("rep"))).distinct())
    # Members of a linked signature all share its links: a star to the representative.
    stars = (lookup_join(members, linked_reps.withColumn("_linked", F.lit(True)), ["crawl_day", "rep"],
                         how="inner")
             .select("crawl_day", F.col("rid").alias("a"), F.col("rep").alias("b")))
    keyed = listings.select("crawl_day", F.struct("source_rank", "row_id").alias("v"), "product")
    names = (keyed.filter(F.col("product").isNotNull())
             .groupBy("crawl_day", "product").agg(F.min("v").alias("rep")))
    same_name = (lookup_join(keyed.filter(F.col("product").isNotNull()), names, ["crawl_day", "product"],
                             how="inner")
                 .select("crawl_day", F.col("v").alias("a"), F.col("rep").alias("b")))
    edges = links.unionByName(stars).unionByName(same_name)
    labels = connected_components(keyed.select("crawl_day", "v"), edges, ["crawl_day"])
    sizes = labels.groupBy("crawl_day", "label").agg(F.count(F.lit(1)).alias("members"))
    out = labels.join(sizes, ["crawl_day", "label"])
    return out.select("crawl_day",
                      F.element_at(F.array(*[F.lit(s) for s in SOURCES]), F.col("v.source_rank") + 1).alias("source"),
                      F.col("v.row_id").alias("row_id"),
                      F.col("label.source_rank").cast("int").alias("cluster_rank"),
                      F.col("label.row_id").alias("cluster_row_id"), "members")


def _min_hash(seed: int):
    """The least hash of a token set under the hash function numbered ``seed``."""
    salt = F.lit(seed)
    return F.array_min(F.transform("t", lambda x: F.xxhash64(x, salt)))


def approx_similar_listings(spark: SparkSession, base: str, bands: int = 20, rows_per_band: int = 5,
                            threshold: float = 0.6) -> DataFrame:
    """Cross-shop pairs of near-identical listings found by MinHash banding.

    Each distinct token set (per day and shop) gets ``bands * rows_per_band``
    min-hashes; sets colliding in a band become candidates, named by their ids alone, and each candidate is
    verified once by exact Jaccard similarity. With 20 bands of 5, a pair of similarity 0.8 is found with
    probability above 0.999. Verified set pairs are expanded to the listing
    pairs they stand for by joining each side's members.
    """
    num, den = threshold_fraction(threshold)
    listings = staged_listings(spark, base)
    members = cut_lineage(listings.select("crawl_day", "source_rank", "row_id", F.array_sort(token_set(MATCH_FIELDS)).alias("t"))
                          .withColumn("id", set_name("source_rank", "t")))
    sets = cut_lineage(members.filter(F.size("t") > 0).select("crawl_day", "source_rank", "id", "t").distinct())
    hashes = [_min_hash(i) for i in range(bands * rows_per_band)]
    band_keys = F.array(*[F.xxhash64(*hashes[b * rows_per_band:(b + 1) * rows_per_band]) for b in range(bands)])
    keyed = sets.select("crawl_day", "source_rank", "id", F.posexplode(band_keys).alias("band", "key"))

    def side(df: DataFrame, p: str, *columns: str) -> DataFrame:
        return df.select(*[F.col(c).alias(p + c) if c in columns else F.col(c) for c in df.columns])
    pairs = (side(keyed, "l_", "source_rank", "id").join(side(keyed, "r_", "source_rank", "id"), ["crawl_day", "band", "key"])
             .filter(F.col("l_source_rank") < F.col("r_source_rank")).select("crawl_day", "l_id", "r_id").distinct())
    for p in ("l_", "r_"):
        pairs = lookup_join(pairs, side(sets, p, "source_rank", "id", "t"), ["crawl_day", p + "id"], how="inner")
    inter = F.size(F.array_intersect("l_t", "r_t"))
    union = F.size(F.array_union("l_t", "r_t"))
    out = pairs.filter(inter * den >= union * num).select(
        "crawl_day", "l_id", "l_source_rank", "r_id", "r_source_rank", (inter / union).alias("similarity"))
    for p, row in (("l_", "left_row_id"), ("r_", "right_row_id")):
        out = out.join(members.select("crawl_day", F.col("id").alias(p + "id"), F.col("row_id").alias(row)), ["crawl_day", p + "id"])
    names = F.array(*[F.lit(s) for s in SOURCES])
    return out.select("crawl_day", F.element_at(names, F.col("l_source_rank") + 1).alias("left_source"),
                      "left_row_id", F.element_at(names, F.col("r_source_rank") + 1).alias("right_source"),
                      "right_row_id", "similarity")
