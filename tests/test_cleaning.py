"""Cleaning recipes on hand-made rows, including the common residue tail."""

import pytest
from pyspark.sql import functions as F

from shopfuse.plans.cleaning import RECIPES, apply_rules, clean_snapshot
from shopfuse.sources.feeds import FEED_COLUMNS, feed_schema

CASES = [
    ("laptop88", "price", "12.990.000đ", "12990000"),
    ("laptop88", "name", "[Mới 100%] Acme 14 i5-8250U | FHD", "Acme 14 i5"),
    ("laptop88", "display", "14'' IPS", "14 inch iPS"),
    ("laptop88", "display", '14" FHD', "14 FHD"),
    ("laptop88", "ram", "8 GB", "8 GB"),
    ("phucanh", "price", "15,490,000 ₫", "15490000"),
    ("phucanh", "name", "Acme 15 (i5/8GB) Bạc", "Acme 15  Bạc"),
    ("phucanh", "weight", ": 1.7 kg", "1.7"),
    ("trungtran", "graphics", "\n  Đồ họa Intel® UHD cho Bộ xử lý Intel®", "Intel UHD"),
    ("trungtran", "display", "13.3″ FHD", "13.3 inch FHD"),
    ("trungtran", "weight", "1.2 Kg", "1.2 Kg"),
    ("techcare", "storage", "512 GB SSD", "512GB SSD"),
    ("techcare", "brand", "\n\nAcme™ ", "\nAcme"),
    ("thinkpro", "screen", "15.6 inches", "15.6  inch"),
    ("tgdd", "size", "Dài 358 mm - Rộng 235 mm - Dày 19 mm - Nặng 1.7 kg", "358 mm x  235 mm x  19 mm"),
]


def _row(spark, source, values):
    cols = FEED_COLUMNS[source]
    import datetime
    base = {c: None for c in cols}
    base.update(values)
    data = [(1, datetime.date(2026, 3, 1), datetime.datetime(2026, 3, 1, 10)) + tuple(base[c] for c in cols)]
    return spark.createDataFrame(data, feed_schema(source))


@pytest.mark.parametrize("source,column,raw,expected", CASES)
def test_recipe_cases(spark, source, column, raw, expected):
    df = _row(spark, source, {column: raw, "price": raw if column == "price" else "1"})
    out = apply_rules(df, RECIPES[source]).first()
    assert out[column] == expected


@pytest.mark.parametrize("raw,expected", [("Dài 358 mm - Nặng 1.7 kg", "1.7 kg"), ("Dài 358 mm", None)])
def test_tgdd_weight_from_size(spark, raw, expected):
    out = apply_rules(_row(spark, "tgdd", {"size": raw, "price": "1"}), RECIPES["tgdd"]).first()
    assert out["weight"] == expected


def test_phucanh_fragments_merge_and_blank(spark):
    df = _row(spark, "phucanh", {"price": "1", "cpu": "Core®", "cpu_code": "i5", "ram": "8 GB",
                                 "ram_type": None, "ram_speed": "3200"})
    out = apply_rules(df, RECIPES["phucanh"]).first()
    assert out["cpu"] == "Core i5"
    assert out["ram"] == "8GB 3200"
    assert out["storage"] == ""  # every fragment null gives an empty text


def test_contact_markers_are_case_sensitive(spark):
    import datetime
    rows = [(i, datetime.date(2026, 3, 1), datetime.datetime(2026, 3, 1, 9), p)
            for i, p in enumerate(["Liên hệ", "Liên Hệ", None, "Giá: Liên hệ", "9.990.000đ"])]
    for source, kept in [("laptop88", {0, 3, 4}), ("tgdd", {1, 4})]:
        cols = FEED_COLUMNS[source]
        data = [r + tuple(r[3] if c == "price" else None for c in cols) for r in rows]
        df = spark.createDataFrame([d[:3] + d[4:] for d in data], feed_schema(source))
        got = {r.row_id for r in clean_snapshot(df, source, impute=False).collect()}
        assert got == kept


def test_copies_count_once_and_modes_fill(spark):
    import datetime
    day = datetime.date(2026, 3, 2)
    ts = datetime.datetime(2026, 3, 2, 9)
    cols = FEED_COLUMNS["techcare"]

    def row(i, cpu, status):
        vals = {c: None for c in cols}
        vals.update({"price": "1.000đ", "cpu": cpu, "status": status, "product": f"P{i}"})
        return (i, day, ts) + tuple(vals[c] for c in cols)
    # row 1 is delivered twice; without the copy "a" and null would tie.
    data = [row(1, "a", "x"), row(1, "a", "x"), row(2, "a", None), row(3, None, None), row(4, "b", None)]
    df = spark.createDataFrame(data, feed_schema("techcare"))
    out = {r.row_id: r for r in clean_snapshot(df, "techcare").collect()}
    assert len(out) == 4
    assert out[3]["cpu"] == "a"
    # null is the most frequent status: no fill
    assert out[2]["status"] is None
    assert out[1]["price"] == "1000"
