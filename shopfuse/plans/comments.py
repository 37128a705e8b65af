"""A shop's review comment feed: cleaning and monthly activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopfuse.sources.feeds import read_table

PADDING = " \t\n"


def clean_comment_rows(raw: DataFrame) -> DataFrame:
    """Drop all-empty records, trim padded texts, parse the dd/MM/yyyy date."""
    def trimmed(c: str):
        return F.nullif(F.btrim(F.col(c), F.lit(PADDING)), F.lit(""))

    day = F.when(F.col("time").rlike(r"\A[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"),
                 F.try_to_date(F.col("time"), "d/M/yyyy"))
    return (raw.filter(F.col("user").isNotNull() | F.col("comment").isNotNull() | F.col("time").isNotNull())
            .select(trimmed("user").alias("user"), trimmed("comment").alias("comment"), day.alias("day")))


def clean_comments(spark: SparkSession, base: str) -> DataFrame:
    return clean_comment_rows(read_table(spark, base, "review_comments"))


def export_comments(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write records as a UTF-8 JSON feed that keeps null fields."""
    df.write.mode(mode).option("ignoreNullFields", False).option("encoding", "UTF-8").json(path)


def comment_activity(spark: SparkSession, base: str) -> DataFrame:
    """Comments and distinct commenters per month of the comment date."""
    rows = clean_comments(spark, base).filter(F.col("day").isNotNull())
    return rows.groupBy(F.trunc("day", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("comments"), F.count_distinct("user").alias("users"))


# The same result as one SQL statement (DuckDB dialect) for the monthly activity report.
COMMENT_ACTIVITY_SQL = """
WITH cleaned AS (
  SELECT nullif(trim("user", E' \\t\\n'), '') AS u,
         CASE WHEN regexp_full_match("time", '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
              THEN try_strptime("time", '%d/%m/%Y')::DATE END AS day
  FROM review_comments
  WHERE "user" IS NOT NULL OR comment IS NOT NULL OR "time" IS NOT NULL
)
SELECT date_trunc('month', day)::DATE AS month, count(*) AS comments, count(DISTINCT u) AS users
FROM cleaned WHERE day IS NOT NULL GROUP BY 1
"""
