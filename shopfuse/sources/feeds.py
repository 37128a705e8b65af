"""Shop feeds: declared layouts, reading, de-duplication and landing.

Every feed row carries three landing columns (``row_id``, ``crawl_day``,
``landed_at``) followed by the shop's own text columns in the shop's
positional order. A redelivered copy shares its ``row_id`` with the original
and is equal in every column, so one row per ``row_id`` is kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shopfuse.session import table_path

# Shops in the order the catalog integrates them; the index is the source rank.
SOURCES = ["laptop88", "phucanh", "techcare", "trungtran", "thinkpro", "tgdd"]
SOURCE_RANK = {name: rank for rank, name in enumerate(SOURCES)}

LANDING_COLUMNS = ["row_id", "crawl_day", "landed_at"]

# Each shop's own columns, in the positional order its files declare them.
FEED_COLUMNS = {
    "laptop88": ["cpu", "display", "graphics", "img_url", "name", "price", "ram",
                 "status", "storage", "url"],
    "phucanh": ["battery", "cpu", "cpu_code", "cpu_speed", "color", "display", "graphics",
                "img_url", "name", "num_cores", "num_thread", "os", "ports", "price", "ram",
                "ram_slot", "ram_speed", "ram_type", "resolutions", "size", "storage",
                "storage_drive", "storage_type", "url", "weight", "wireless"],
    "techcare": ["product", "price", "image", "link", "cpu", "ram", "storage", "graphics",
                 "screen", "status", "weight", "battery", "brand"],
    "trungtran": ["battery", "brand", "cpu", "color", "display", "graphics", "img_url",
                  "mfg_year", "name", "os", "price", "ram", "size", "status", "storage",
                  "url", "weight", "wireless"],
    "thinkpro": ["product", "price", "image", "link", "cpu", "ram", "storage", "graphics",
                 "screen", "status", "color", "weight", "battery", "brand"],
    "tgdd": ["product", "price", "image", "link", "cpu", "ram", "storage", "graphics",
             "screen", "status", "os", "size", "connector", "brand"],
}

# The title column of each shop: laptop88, phucanh and trungtran call it name.
TITLE_COLUMN = {s: ("name" if "name" in cols else "product") for s, cols in FEED_COLUMNS.items()}
LINK_COLUMN = {s: ("url" if "url" in cols else "link") for s, cols in FEED_COLUMNS.items()}


def feed_schema(source: str) -> T.StructType:
    """The declared schema of a feed: landing columns, then all-string shop columns."""
    fields = [
        T.StructField("row_id", T.LongType(), False),
        T.StructField("crawl_day", T.DateType(), False),
        T.StructField("landed_at", T.TimestampType(), False),
    ]
    fields += [T.StructField(c, T.StringType(), True) for c in FEED_COLUMNS[source]]
    return T.StructType(fields)


def conform_to_declared(df: DataFrame, source: str) -> DataFrame:
    """Bind a feed to its declared schema by position and cast each column."""
    schema = feed_schema(source)
    if len(df.columns) != len(schema.fields):
        raise ValueError(f"feed {source} has {len(df.columns)} columns, "
                         f"its declared layout {len(schema.fields)}")
    return df.select([F.col(f"`{have}`").cast(want.dataType).alias(want.name)
                      for have, want in zip(df.columns, schema.fields)])


def read_feed(spark: SparkSession, base: str, source: str) -> DataFrame:
    """Read one landed feed table (Parquet) from a folder of tables.

    Columns are selected by their declared names, so the scan reads only what
    later steps use once Catalyst prunes the projection.
    """
    df = spark.read.parquet(table_path(base, f"feed_{source}"))
    schema = feed_schema(source)
    return df.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def drop_copies(df: DataFrame) -> DataFrame:
    """Keep one row per ``row_id``; copies are equal in every column."""
    return df.dropDuplicates(["row_id"])


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(base, name))
