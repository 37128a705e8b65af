"""Versions of served listings, against a replay of the upserts day by day."""

import os

from pyspark.sql import functions as F

from shopfuse.plans.catalog import MEDIATED_ALIASES
from shopfuse.plans.cleaning import clean_all
from shopfuse.plans.history import KEYS, VALUES, ListingHistory, listing_versions
from shopfuse.sources.feeds import SOURCES


def _replayed(rows, source):
    """(key, valid_from) -> (valid_to, values), from cleaned rows as dictionaries."""
    served, versions = {}, {}
    for day in sorted({r["crawl_day"] for r in rows}):
        before = dict(served)
        for r in sorted((r for r in rows if r["crawl_day"] == day), key=lambda r: r["row_id"]):
            served[tuple(r.get(c) for c in KEYS)] = tuple(r.get(c) for c in VALUES)
        for key, values in served.items():
            if key not in before or before[key] != values:
                for (s, k, start), (end, old) in list(versions.items()):
                    if k == key and end is None:
                        versions[s, k, start] = (day, old)
                versions[source, key, day] = (None, values)
    return versions


def _found(table):
    rows = table.collect()
    found = {(r.source, tuple(r[c] for c in KEYS), r.valid_from): (r.valid_to, tuple(r[c] for c in VALUES)) for r in rows}
    assert len(found) == len(rows)
    return found


def test_versions_equal_a_replay_of_the_upserts(spark, data_dir):
    base = os.path.join(data_dir, "sf0.001")
    expected = {}
    for s, cleaned in clean_all(spark, base).items():
        rows = [{MEDIATED_ALIASES.get(c, c): v for c, v in r.asDict().items()} for r in cleaned.collect()]
        expected |= _replayed(rows, s)
    assert _found(listing_versions(spark, base)) == expected


def test_days_in_any_order_and_again(spark, tmp_path):
    def rows(*listed):  # made-up rows of a shop without graphics
        return spark.createDataFrame([(i, d, "A", None, "8GB", "", price, link) for i, d, price, link in listed],
                                     "row_id long, crawl_day string, product string, cpu string, ram string, storage string, price string, link string"
                                     ).withColumn("crawl_day", F.to_date("crawl_day"))

    first, second = rows((1, "2026-01-01", "5", None), (2, "2026-01-01", "6", None)), rows((3, "2026-01-02", "6", None))
    third, fifth = rows((4, "2026-01-03", "7", ""), (5, "2026-01-04", "7", "")), rows((6, "2026-01-05", "6", None))
    history = ListingHistory(spark, str(tmp_path / "history"))
    for batch in (first, second, third, fifth):
        history.apply({"tgdd": batch})
    versions = sorted((str(r.valid_from), str(r.valid_to), r.price, r.link, r.graphics) for r in history.versions().collect())
    assert versions == [("2026-01-01", "2026-01-03", "6", None, None), ("2026-01-03", "2026-01-05", "7", "", None),
                        ("2026-01-05", "None", "6", None, None)]
    before = _found(history.versions())
    history.apply({"tgdd": third})
    assert _found(history.versions()) == before
    other = ListingHistory(spark, str(tmp_path / "other"))
    for batch in (fifth, third, first.unionByName(second)):
        other.apply({"tgdd": batch})
    assert _found(other.versions()) == before
    import datetime
    assert [r.price for r in other.as_of(datetime.date(2026, 1, 4)).collect()] == ["7"]
    assert other.as_of(datetime.date(2025, 12, 31)).count() == 0
    other.apply({"tgdd": first.limit(0)})
    assert {v[0] for v in _found(other.versions())} <= set(SOURCES)
