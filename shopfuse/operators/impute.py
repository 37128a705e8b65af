"""Value profiles and mode imputation.

The most frequent value of a column is found with one aggregation over an
unpivoted view of all columns at once, so a table is scanned once however
many columns it has. Counting is partial (map-side) per task, which keeps a
value held by a large share of the rows from concentrating in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopfuse.operators.joins import lookup_join


def value_counts(df: DataFrame, cols: list[str], group_cols: list[str] | None = None,
                 count_col: str = "rows") -> DataFrame:
    """Frequency of each value per column (and group), null being one value.

    Output: ``group_cols..., column_name, value, rows``. Values are cast to string.
    """
    group_cols = group_cols or []
    long = df.select(*group_cols, *[F.col(c).cast("string").alias(c) for c in cols]).unpivot(
        ids=group_cols, values=cols, variableColumnName="column_name", valueColumnName="value")
    return long.groupBy(*group_cols, "column_name", "value").agg(F.count(F.lit(1)).alias(count_col))


def top_values(counts: DataFrame, group_cols: list[str], count_col: str = "rows") -> DataFrame:
    """The fill value per group and column from ``value_counts`` output.

    The fill value is the most frequent non-null value, ties going to the
    smallest value in code-point order. It is null (no fill) when null occurs
    at least as often as that value, or when the column has no value at all.
    """
    best = F.min(F.when(F.col("value").isNotNull(),
                        F.struct((-F.col(count_col)).alias("neg"), F.col("value").alias("v"))))
    null_rows = F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col(count_col))), F.lit(0))
    agg = counts.groupBy(*group_cols, "column_name").agg(best.alias("best"), null_rows.alias("null_rows"))
    return agg.select(
        *group_cols, "column_name",
        F.when(F.col("best").isNotNull() & (F.col("null_rows") < -F.col("best.neg")),
               F.col("best.v")).alias("mode"))


def mode_maps(counts: DataFrame, group_cols: list[str], count_col: str = "rows") -> DataFrame:
    """One row per group: a map from column name to its fill value (only columns with one)."""
    modes = top_values(counts, group_cols, count_col).filter(F.col("mode").isNotNull())
    return modes.groupBy(*group_cols).agg(
        F.map_from_entries(F.collect_list(F.struct("column_name", "mode"))).alias("_modes"))


def fill_from_modes(df: DataFrame, modes: DataFrame, cols: list[str], group_cols: list[str],
                    known_rows: int | None = None) -> DataFrame:
    """Fill nulls of ``cols`` from a ``mode_maps`` table joined on the group columns."""
    joined = lookup_join(df, modes, group_cols, how="left", known_rows=known_rows)
    return joined.select(*[
        F.coalesce(F.col(c), F.col("_modes")[F.lit(c)]).alias(c) if c in cols else F.col(c)
        for c in df.columns])


def impute_mode(df: DataFrame, cols: list[str], group_cols: list[str]) -> DataFrame:
    """Fill nulls of ``cols`` with their group's most frequent value.

    Null counts as a value: a column where null is (or ties for) the most
    frequent value is left as it is. The per-group fill values form a small
    table (one row per group) that is joined back without a shuffle on the
    skewed group key.
    """
    modes = mode_maps(value_counts(df, cols, group_cols), group_cols)
    return fill_from_modes(df, modes, cols, group_cols)


def impute_constant(df: DataFrame, value: str, cols: list[str] | None = None) -> DataFrame:
    """Fill nulls of string columns (all by default) with a constant."""
    cols = cols or [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
    return df.fillna(value, subset=cols)


def distinct_values(df: DataFrame, cols: list[str]) -> DataFrame:
    """The value domain of each column: one row per (column_name, value), values as text."""
    long = df.select(*[F.col(c).cast("string").alias(c) for c in cols]).unpivot(
        ids=[], values=cols, variableColumnName="column_name", valueColumnName="value")
    return long.distinct()


def preview(df: DataFrame, n: int, order_by: list[str]) -> DataFrame:
    """The first ``n`` rows in a stated order (a top-n, not a sample)."""
    return df.orderBy(*order_by).limit(n)
