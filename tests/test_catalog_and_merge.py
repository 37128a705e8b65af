"""Fusion, offers, upserts and catalog merges on hand-made rows."""

import datetime
import json

from pyspark.sql import functions as F
from shopfuse.plans.catalog import MEDIATED_COLUMNS, fuse_records, originals_json
from shopfuse.plans.served import CATALOG_COLUMNS, merge_catalog, stage_listings
from shopfuse.plans.matching import relabel

DAY = datetime.date(2026, 3, 1)
SCHEMA = ", ".join(f"{c} {'bigint' if c in ('row_id', 'price') else 'int' if c == 'source_rank' else 'date' if c == 'crawl_day' else 'string'}"
                   for c in MEDIATED_COLUMNS)


def _listing(source, rank, row_id, product, **kw):
    vals = {c: None for c in MEDIATED_COLUMNS}
    vals.update(source=source, source_rank=rank, row_id=row_id, crawl_day=DAY, product=product, **kw)
    return tuple(vals[c] for c in MEDIATED_COLUMNS)


def test_first_known_attributes(spark):
    rows = [_listing("laptop88", 0, 5, "P", cpu=None, ram="8GB"), _listing("phucanh", 1, 1, "P", cpu="i5", ram="16GB")]
    out = fuse_records(spark.createDataFrame(rows, SCHEMA)).first()
    assert (out.cpu, out.ram) == ("i5", "8GB")


def test_merging_days_needs_no_further_shuffle(spark):
    records = fuse_records(spark.createDataFrame([_listing("laptop88", 0, 1, "P", cpu="i5")], SCHEMA))
    latest = records.groupBy("product_group").agg(F.max_by("cpu", "crawl_day").alias("cpu"))
    plan = latest._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 2
    assert latest.first().cpu == "i5"


def test_cheapest_offer_reads_only_what_it_needs(spark, monkeypatch):
    from shopfuse.plans import listings
    asked = []

    def conformed(spark, base, sources=None, columns=None):
        asked.append(columns)
        return spark.createDataFrame([_listing("laptop88", 0, 1, "P", link="u1", price=12), _listing("phucanh", 1, 1, "P", link="u2", price=10)], SCHEMA)

    monkeypatch.setattr(listings, "conform_listings", conformed)
    best = listings.cheapest_offer(spark, "unused").first()
    assert (best.best_price, best.best_source, best.shops, best.highest_price) == (10, "phucanh", 2, 12)
    assert asked == [["product", "link", "price"]]


def test_offers_are_independent_sets(spark):
    rows = [_listing("laptop88", 0, 1, "P", link="u1", price=10, status="New"),
            _listing("laptop88", 0, 2, "P", link="u2", price=10, status=None),
            _listing("laptop88", 0, 3, "P", link=None, price=12, status="Used")]
    out = fuse_records(spark.createDataFrame(rows, SCHEMA)).select(
        "originals", originals_json(F.col("originals")).alias("j")).first()
    offer = out.originals["laptop88"]
    assert offer.link == ["u1", "u2"] and offer.price == [10] and offer.status == [None, "New"]
    assert json.loads(out.j) == {"laptop88": {"link": ["u1", "u2"], "price": [10], "status": [None, "New"]}}
    assert " " not in out.j


def test_no_offer_gives_empty_map(spark):
    rows = [_listing("tgdd", 5, 1, "P", link=None, price=3)]
    out = fuse_records(spark.createDataFrame(rows, SCHEMA)).select(originals_json(F.col("originals")).alias("j")).first()
    assert out.j == "{}"


def test_thinkpro_insert_only_color(spark):
    cleaned = spark.createDataFrame(
        [(1, DAY, "X", "10", "red"), (2, DAY, "X", "12", "blue")],
        "row_id bigint, crawl_day date, product string, price string, color string")
    cols = ["product", "price", "image", "link", "cpu", "ram", "storage", "graphics", "screen", "status",
            "color", "weight", "battery", "brand"]
    for c in cols:
        if c not in cleaned.columns:
            cleaned = cleaned.withColumn(c, F.lit(None).cast("string"))
    out = stage_listings(cleaned, "thinkpro").collect()
    assert len(out) == 1 and (out[0].price, out[0].color) == ("12", "red")


def test_catalog_merge_keeps_ids_and_numbers_new_groups(spark):
    served = spark.createDataFrame([(1, "A", "i5"), (2, "B", None)], "product_id bigint, product_group string, cpu string")
    for c in CATALOG_COLUMNS:
        if c not in served.columns:
            served = served.withColumn(c, F.lit(None).cast("string"))
    batch = spark.createDataFrame([(DAY, "A", None), (DAY, "C", "i7")], "crawl_day date, product_group string, cpu string")
    for c in CATALOG_COLUMNS:
        if c not in batch.columns and c != "product_id":
            batch = batch.withColumn(c, F.lit(None).cast("string"))
    out = {r.product_group: r for r in merge_catalog(served.select(*CATALOG_COLUMNS), batch).collect()}
    assert out["A"].product_id == 1 and out["A"].cpu is None
    assert out["B"].product_id == 2
    assert out["C"].product_id == 3


def test_relabel_by_name_last_match_wins(spark):
    rows = spark.createDataFrame(
        [(DAY, 0, 1, "A", "A"), (DAY, 0, 2, "B", "B"), (DAY, 0, 3, "X", "X"), (DAY, 1, 1, "X", "X"), (DAY, 1, 2, "Y", "Y")],
        "crawl_day date, source_rank int, row_id bigint, product string, product_group string")
    k = lambda r, i: {"source_rank": r, "row_id": i}
    matches = spark.createDataFrame(
        [(DAY, k(0, 1), k(1, 1)), (DAY, k(0, 2), k(1, 1)), (DAY, k(0, 3), k(1, 2))],
        "crawl_day date, left struct<source_rank:int,row_id:bigint>, right struct<source_rank:int,row_id:bigint>")
    out = {(r.source_rank, r.row_id): r.product_group for r in relabel(rows, matches).collect()}
    assert out == {(0, 1): "A", (0, 2): "B", (0, 3): "B", (1, 1): "B", (1, 2): "X"}
