"""Jobs compared with SQL statements of the same results, run by DuckDB over the same tables."""

import glob
import math
import os

import duckdb
import pandas as pd
import pytest

from shopfuse.plans import catalog, cleaning, comments, listings, rentals, served

CASES = {
    **{f"clean_{s}": (getattr(cleaning, f"clean_{s}"), getattr(cleaning, f"CLEAN_{s.upper()}_SQL"))
       for s in ["laptop88", "phucanh", "techcare", "trungtran", "thinkpro", "tgdd"]},
    "conform_listings": (catalog.conform_listings, catalog.CONFORM_LISTINGS_SQL),
    "shop_price_quantiles": (listings.shop_price_quantiles, listings.SHOP_PRICE_QUANTILES_SQL),
    "daily_price_history": (listings.daily_price_history, listings.DAILY_PRICE_HISTORY_SQL),
    "price_changes": (listings.price_changes, listings.PRICE_CHANGES_SQL),
    "rental_districts": (rentals.rental_districts, rentals.RENTAL_DISTRICTS_SQL),
    "rental_reposts": (rentals.rental_reposts, rentals.RENTAL_REPOSTS_SQL),
    "catalog_spec_mix": (served.catalog_spec_mix, served.CATALOG_SPEC_MIX_SQL),
    "land_feed_snapshots": (listings.land_feed_snapshots, listings.LAND_FEED_SNAPSHOTS_SQL),
    "rejected_listings": (listings.rejected_listings, listings.REJECTED_LISTINGS_SQL),
    "comment_activity": (comments.comment_activity, comments.COMMENT_ACTIVITY_SQL),
}


def _normal(df: pd.DataFrame) -> list:
    def cell(v):
        if v is None or v is pd.NA or v is pd.NaT or (isinstance(v, float) and math.isnan(v)):
            return None
        if hasattr(v, "isoformat"):
            v = pd.Timestamp(v)
            return (v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v).isoformat()
        if isinstance(v, float):
            return round(v, 6)
        return v.item() if hasattr(v, "item") else v
    rows = [tuple(cell(v) for v in r) for r in df.itertuples(index=False)]
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_matches_sql_statement(spark, data_dir, name, scale):
    base = os.path.join(data_dir, scale)
    if not os.path.isdir(base):
        pytest.skip(f"no {scale} tables")
    job, sql = CASES[name]
    got = job(spark, base).toPandas()
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(base, "*.parquet")):
        table = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{path}')")
    want = con.execute(sql).df()
    assert list(got.columns) == list(want.columns)
    assert _normal(got) == _normal(want)
