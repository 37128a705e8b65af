"""Pages of a shop without a feed as offers of served products. The pages are made up for the tests."""

import json
import os
from shopfuse.plans.from_pages import catalog_from_pages
from shopfuse.sources.feeds import read_table


def _page(name, specs, prices):
    spans = "".join(f"<span><b>{k}:</b> {v} </span>" for k, v in specs)
    items = "".join(f"<li><span class='variable-item-span'>c</span><span class='price-mini'>{p}</span>" for p in prices)
    return f"<script>'<h1>No</h1>'</script><h1>{name}</h1>{spans}<ul class='variable-items-wrapper'>{items}</ul>"


def test_stored_pages_reach_the_catalog(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    before = {r.product_group: r.product_id for r in read_table(spark, base, "catalog_served").collect()}
    rows = catalog_from_pages(spark, base).collect()
    after = {r.product_group: r.product_id for r in rows}
    assert before.items() <= after.items() and len(set(after.values())) == len(rows)
    offered = {s for r in rows if r.product_id > max(before.values()) for s in json.loads(r.originals)}
    assert offered and offered <= {"laptop88", "phucanh", "trungtran"}
    assert {(r.product_group, r.originals) for r in catalog_from_pages(spark, base).collect()} == {(r.product_group, r.originals) for r in rows}
