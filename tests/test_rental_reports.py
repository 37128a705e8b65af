"""Rental reports on six made-up adverts, with results worked out by hand."""

import pytest

from shopfuse.plans import rentals

ADVERTS = [  # address, rent, area, capacity, electricity, water, air conditioning, post date
    ("1 A, Quận 1, HCM", "2,000,000 đồng", "20 mét vuông", "2 người", "3,000 đồng", "30,000 đồng", "Có", "05-03-2022"),
    ("2 A, Quận 1, HCM", "4,000 đồng", "20 mét vuông", "4 người", "5,000 đồng", "50,000 đồng", "Không", "6-3-2022"),
    ("3 A, Quận 1, HCM", "9,000,000 đồng", "30 mét vuông", "4 người", None, "unknown", None, "31-02-2022"),
    ("4 A, Quận 2, HCM", "45,000,000 đồng", "90 mét vuông", "30 người", "3,000 đồng", "30,000 đồng", "Có", "01-04-2022"),
    ("somewhere", "3,000,000 đồng", "10 mét vuông", "2 người", "9,000 đồng", "90,000 đồng", "Có", "01-04-2022"),
    (None, None, None, None, None, None, None, None),
]


@pytest.fixture()
def adverts(spark, tmp_path):
    filled = ["dia_chi", "gia_phong", "dien_tich", "suc_chua", "dien", "nuoc", "may_lanh", "ngay_dang"]
    rows = [(i, *[dict(zip(filled, advert)).get(c) for c in rentals.SCRAPED]) for i, advert in enumerate(ADVERTS, 1)]
    spark.createDataFrame(rows, "advert_id bigint, " + ", ".join(f"{c} string" for c in rentals.SCRAPED)).write.parquet(
        f"{tmp_path}/room_adverts.parquet")
    return str(tmp_path)


def test_district_reports(spark, adverts):
    stats = [tuple(r) for r in rentals.rental_district_stats(spark, adverts).collect()]
    assert stats == [("Quận 1", 3, 4_000_000.0, 200_000.0)]
    assert [tuple(r) for r in rentals.approx_rent_quantiles(spark, adverts).collect()] == [
        ("Quận 1", 3, 2_000_000.0, 4_000_000.0, 9_000_000.0)]
    rates = {(r.district, r.amenity): (r.known, r.yes, r.share) for r in rentals.rental_amenity_rates(spark, adverts).collect()}
    assert rates["Quận 1", "may_lanh"] == (2, 1, 0.5)
    assert rates["Quận 2", "may_lanh"] == (1, 1, 1.0)
    assert rates["Quận 2", "wifi"] == (0, 0, None)


def test_counts_of_rules_and_months(spark, adverts):
    assert rentals.rental_rule_counts(spark, adverts).first().asDict() == {
        "adverts": 4, "capacity_ok": 3, "rent_ok": 3, "area_ok": 4, "all_ok": 3}
    months = {str(r.month): r.adverts for r in rentals.rental_post_volume(spark, adverts).collect()}
    assert months == {"2022-03-01": 2, "2022-04-01": 2, "None": 2}


def test_missing_utility_prices_take_the_mean(spark, adverts):
    """A missing price counts as -1, which the electricity repair takes for thousands; an unreadable one is filled."""
    means = rentals.rental_utility_means(spark, adverts).first()
    assert means.water_mean == pytest.approx((30_000 + 50_000 + 30_000) / 3)
    assert means.electricity_mean == pytest.approx((3_000 + 5_000 - 1_000 + 3_000) / 4)
    cleaned = {r.advert_id: r for r in rentals.clean_rentals(spark, adverts).collect()}
    assert sorted(cleaned) == [1, 2, 3]
    assert cleaned[3].water == pytest.approx(means.water_mean) and cleaned[3].electricity == -1_000
