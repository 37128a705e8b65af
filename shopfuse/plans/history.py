"""The history of the served listing tables: what each listing said, and from when to when.

A daily upsert keeps only a listing's last values. Here each listing has a row for every version: a longest
run of crawl days over which its price, link, image, graphics and screen stayed the same. ``valid_to`` is the
crawl day on which other values came, or null for the version that is served now.
"""

from __future__ import annotations

import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shopfuse.operators.runs import RunStore
from shopfuse.plans.catalog import MEDIATED_ALIASES
from shopfuse.plans.cleaning import RECIPES, clean_all
from shopfuse.session import scratch_path
from shopfuse.sources.feeds import SOURCES

KEYS = ["product", "cpu", "ram", "storage"]
VALUES = ["price", "link", "image", "graphics", "screen"]
_STATES = ", ".join(f"{c} string" for c in [*KEYS, *VALUES]) + ", crawl_day date"
_VERSIONS = ", ".join(f"{c} string" for c in [*KEYS, *VALUES]) + ", valid_from date, valid_to date"


def day_states(cleaned: DataFrame) -> DataFrame:
    """What each listing says at the end of each crawl day that names it: its last row of the day counts.

    Columns that a shop doesn't have are null; texts stay as they are, empty ones included.
    """
    have = {MEDIATED_ALIASES.get(c, c): c for c in cleaned.columns}
    named = cleaned.select("crawl_day", "row_id", *[
        (F.col(have[c]) if c in have else F.lit(None).cast("string")).alias(c) for c in [*KEYS, *VALUES]])
    last = named.groupBy("crawl_day", *KEYS).agg(F.max_by(F.struct(*VALUES), "row_id").alias("v"))
    return last.select(*KEYS, "v.*", "crawl_day")


def as_versions(states: DataFrame) -> DataFrame:
    """Join a listing's states of successive days to versions. A window holds one row for each day of a listing."""
    days = Window.partitionBy(*KEYS).orderBy("crawl_day")
    said = F.struct(*VALUES)
    changes = states.withColumn("_before", F.lag(said).over(days)).filter(
        F.col("_before").isNull() | ~F.col("_before").eqNullSafe(said))
    return changes.select(*KEYS, *VALUES, F.col("crawl_day").alias("valid_from"), F.lead("crawl_day").over(days).alias("valid_to"))


class ListingHistory:
    """The stored versions of every shop's listings below ``root``.

    New days only continue the versions that are still open. A day that comes again replaces its former states, and
    the shop's versions are then made anew from the states of all days, so a replayed day leaves the table unchanged.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.store = spark, RunStore(spark, root)

    def apply(self, cleaned: dict[str, DataFrame]) -> None:
        """Take in whole cleaned days by source."""
        store = self.store
        store.reload()
        store.begin()
        store.write({f"states/{s}": day_states(rows) for s, rows in cleaned.items()})
        tables = {}
        for s in cleaned:
            earlier, days = store.days(s), self._written_days(s)
            if not days:
                continue
            store.process(s, days)
            if earlier and days[0] > earlier[-1]:
                before = store.snapshot(f"versions/{s}", _VERSIONS, s, before=True)
                still = before.filter("valid_to is null").withColumnRenamed("valid_from", "crawl_day").drop("valid_to")
                new = as_versions(still.unionByName(store.current(f"states/{s}", _STATES, s, days)))
                tables[f"versions/{s}"] = before.filter("valid_to is not null").unionByName(new)
            else:
                tables[f"versions/{s}"] = as_versions(store.current(f"states/{s}", _STATES, s))
        if tables:
            store.write(tables, by=())
            store.commit()

    def _written_days(self, source: str) -> list[datetime.date]:
        rows = self.spark.read.schema(_STATES).parquet(f"{self.store.root}/states/{source}/run={self.store.run}")
        return sorted(r[0] for r in rows.select("crawl_day").distinct().collect())

    def versions(self) -> DataFrame:
        parts = [self.store.snapshot(f"versions/{s}", _VERSIONS, s).select(
            F.lit(s).alias("source"), *KEYS, "valid_from", "valid_to", *VALUES) for s in SOURCES]
        return reduce(DataFrame.unionByName, parts)

    def as_of(self, day: datetime.date) -> DataFrame:
        """The served listings of all shops as they stood after a day."""
        return self.versions().filter((F.col("valid_from") <= F.lit(day)) & (F.col("valid_to").isNull() | (F.col("valid_to") > F.lit(day))))


def listing_versions(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Every version of each served listing of the six shops, with the days from and to which it was valid.

    The versions are stored below ``root``, or a new folder.
    """
    wanted = {s: [c for c in RECIPES[s].output if MEDIATED_ALIASES.get(c, c) in [*KEYS, *VALUES]] for s in SOURCES}
    history = ListingHistory(spark, root or scratch_path(spark, "history"))
    history.apply(clean_all(spark, base, SOURCES, wanted))
    return history.versions()
