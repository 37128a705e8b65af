"""Rental parsing functions against hand-made boundary cases."""

import datetime

import pytest
from pyspark.sql import functions as F

from shopfuse.functions import rentals as rf


def _eval(spark, fn, values, kind):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, x {kind}")
    return [r.y for r in df.select("i", fn(F.col("x")).alias("y")).orderBy("i").collect()]


CASES = {
    "district": (rf.extract_district, "string",
                 [("5 Lê Lợi, Quận 3, HCM", "Quận 3"), ("Huyện Nhà Bè", "Huyện Nhà Bè"),
                  ("5 Lê Lợi, Quận 3", None), (None, None), ("", None)]),
    "currency": (rf.parse_currency, "string",
                 [("2,500,000 đồng", 2500000.0), ("Miễn phí", 0.0), (None, -1.0), ("unknown", None),
                  (" 12 ", 12.0), ("1e5", None)]),
    "rent": (rf.rescale_rent, "double",
             [(2500.0, 2500000.0), (999999.0, 999999000.0), (1000000.0, 1000000.0), (0.0, 0.0), (-1.0, -1.0)]),
    "post_date": (rf.parse_post_date, "string",
                  [("05-03-2022", datetime.date(2022, 3, 5)), ("5-3-2022", datetime.date(2022, 3, 5)),
                   ("31-02-2022", None), ("2022-03-05", None)]),
    "water": (rf.repair_water_price, "double",
              [(20.0, 120000.0), (100.0, 100000.0), (500.0, None), (1000.0, 6000.0), (25000.0, 150000.0),
               (25001.0, 25001.0), (200000.0, 200000.0), (200001.0, None), (0.0, 0.0), (-1.0, -1.0)]),
    "electric": (rf.repair_electric_price, "double",
                 [(3.5, 3500.0), (500.0, 500000.0), (1000.0, 1000.0), (200001.0, None), (-1.0, -1000.0)]),
    "male": (rf.accepts_male, "string", [("2 Nam", 1), ("2 Nữ", 0), ("3 Nam hoặc Nữ", 1), ("2 nam", 0), (None, 0)]),
    "female": (rf.accepts_female, "string", [("2 Nam", 0), ("2 Nữ", 1), ("3 Nam hoặc Nữ", 1)]),
    "capacity": (rf.parse_capacity, "string",
                 [("2-4 người", 4.0), ("1, 2, 3 Nam hoặc Nữ", 3.0), ("2...3 người", 23.0), ("2-", 0.0),
                  ("Nam", 0.0), (None, 0.0)]),
    "area": (rf.parse_area, "string", [("25 mét vuông", 25.0), ("rộng", None)]),
}


@pytest.mark.parametrize("name", sorted(CASES))
def test_cases(spark, name):
    fn, kind, pairs = CASES[name]
    assert _eval(spark, fn, [p[0] for p in pairs], kind) == [p[1] for p in pairs]
