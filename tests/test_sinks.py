"""Sinks read back: catalog CSV, comment JSON feed, landed and archived feeds, quarantine."""

import datetime
import json
import os

from pyspark.sql import functions as F

from shopfuse.plans.catalog import MEDIATED_COLUMNS, export_catalog, fuse_records
from shopfuse.plans.comments import clean_comment_rows, export_comments
from shopfuse.plans.listings import land_feeds, rejected_listings, write_quarantine
from shopfuse.sources.feeds import SOURCES

DAY = datetime.date(2026, 3, 1)


def test_catalog_csv_round_trip(spark, tmp_path):
    schema = ", ".join(f"{c} {'bigint' if c in ('row_id', 'price') else 'int' if c == 'source_rank' else 'date' if c == 'crawl_day' else 'string'}"
                       for c in MEDIATED_COLUMNS)
    vals = {c: None for c in MEDIATED_COLUMNS}
    vals.update(source="laptop88", source_rank=0, row_id=1, crawl_day=DAY, product=' Acme "14"\n',
                link="u1", price=10, status="Mới")
    catalog = fuse_records(spark.createDataFrame([tuple(vals[c] for c in MEDIATED_COLUMNS)], schema))
    path = str(tmp_path / "catalog")
    export_catalog(catalog, path)
    back = (spark.read.option("header", True).option("multiLine", True).option("escape", '"')
            .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path).first())
    assert back.product_group == ' Acme "14"\n'
    assert json.loads(back.originals) == {"laptop88": {"link": ["u1"], "price": [10], "status": ["Mới"]}}


def test_comment_feed_keeps_nulls(spark, tmp_path):
    # Made-up comment records for the test.
    raw = spark.createDataFrame([("\n  An  ", None, "3/4/2023"), (None, None, None)], "user string, comment string, time string")
    path = str(tmp_path / "comments")
    export_comments(clean_comment_rows(raw), path)
    lines = [json.loads(l) for f in os.listdir(path) if f.endswith(".json") for l in open(os.path.join(path, f), encoding="utf-8")]
    assert lines == [{"user": "An", "comment": None, "day": "2023-04-03"}]


def test_landing_and_quarantine(spark, data_dir, tmp_path):
    base = os.path.join(data_dir, "sf0.001")
    landed, archive = str(tmp_path / "landed"), str(tmp_path / "archive")
    land_feeds(spark, base, landed, archive)
    for s in SOURCES:
        raw = spark.read.parquet(os.path.join(base, f"feed_{s}.parquet"))
        back = spark.read.parquet(f"{landed}/source={s}")
        assert back.count() == raw.select("row_id").distinct().count()
        copy = spark.read.option("multiLine", True).option("escape", '"').csv(f"{archive}/source={s}")
        assert copy.count() == back.count()
    rejected = rejected_listings(spark, base)
    q = str(tmp_path / "quarantine")
    write_quarantine(rejected, q)
    assert spark.read.parquet(q).count() == rejected.count()


def test_day_by_day_publish_equals_set_based_and_replays(spark, data_dir, tmp_path):
    from shopfuse.plans.served import listing_table, publish_listing_days, publish_listings
    base = os.path.join(data_dir, "sf0.001")
    path = str(tmp_path / "served_thinkpro")
    applied = publish_listing_days(spark, base, "thinkpro", path)
    assert applied
    table = listing_table(spark, path, "thinkpro").read()
    want = publish_listings(spark, base, "thinkpro")
    assert {tuple(r) for r in table.collect()} == {tuple(r) for r in want.select(*table.columns).collect()}
    assert publish_listing_days(spark, base, "thinkpro", path) == []
