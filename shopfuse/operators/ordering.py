"""Distributed dense numbering of rows in a total order.

``number_rows`` gives consecutive numbers to rows sorted by a key without a
window over the whole table (which would run in one task): rows are range
partitioned and sorted within partitions, each row gets its position inside
its partition, and partition offsets come from per-partition counts, a table
with one row per partition. The numbered rows are checkpointed first, so a
recomputation cannot renumber them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopfuse.session import cut_lineage

_POSITION_BITS = 33


def number_rows(df: DataFrame, order_cols: list[str], start: int | DataFrame = 1,
                out_col: str = "n", partitions: int | None = None) -> DataFrame:
    """Add ``out_col`` = start, start+1, ... following ``order_cols`` (must be a total order).

    ``start`` may be a one-row DataFrame with a single column holding the start.
    """
    spark = df.sparkSession
    parts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(parts, *order_cols).sortWithinPartitions(*order_cols)
              .withColumn("_mid", F.monotonically_increasing_id()))
    ranged = cut_lineage(ranged)
    with_part = ranged.withColumn("_pid", F.shiftright("_mid", _POSITION_BITS)).withColumn(
        "_pos", F.col("_mid") - F.shiftleft(F.col("_pid"), _POSITION_BITS))
    counts = with_part.groupBy("_pid").agg(F.count(F.lit(1)).alias("_cnt"))
    # One row per partition: a window over it is tiny.
    offsets = counts.select("_pid", (F.sum("_cnt").over(Window.orderBy("_pid")) - F.col("_cnt")).alias("_off"))
    if isinstance(start, DataFrame):
        offsets = offsets.crossJoin(F.broadcast(start.select(F.col(start.columns[0]).alias("_start"))))
    else:
        offsets = offsets.withColumn("_start", F.lit(start).cast("bigint"))
    numbered = with_part.join(F.broadcast(offsets), "_pid")
    return numbered.withColumn(out_col, F.col("_start") + F.col("_off") + F.col("_pos")).drop(
        "_mid", "_pid", "_pos", "_off", "_start")
