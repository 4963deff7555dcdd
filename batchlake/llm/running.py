"""Running totals within groups of any size, without one task per group."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from batchlake.llm.storage import stored


def running_total(rows: DataFrame, group: str, key: list[str], amount: str, result: str,
                  block_rows: int = 8192) -> DataFrame:
    """Add ``result``: the sum of ``amount`` over the rows of the group that come earlier.

    Rows of a group are ordered by a hash of ``key``, then by ``key``. The hash also
    deals each group into blocks that are summed apart, so a group that holds most
    rows is still spread over many tasks. ``group`` must not be null; rows should be
    a stored table, since they are read three times. Rows equal in ``key`` get
    different totals if their amounts are not zero.
    """
    blocks = max(1, rows.count() // block_rows)
    place = F.xxhash64(*key)
    dealt = rows.withColumns({
        "_place": place, "_block": F.pmod(F.shiftright(place, 20), F.lit(blocks)).cast("int")})
    sums = dealt.groupBy(group, "_block").agg(F.sum(amount).alias("_sum"))
    earlier = Window.partitionBy(group).orderBy("_block").rowsBetween(
        Window.unboundedPreceding, -1)
    sums = sums.select(group, "_block",
                       F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_blocks_before"))
    within = Window.partitionBy(group, "_block").orderBy("_place", *key).rowsBetween(
        Window.unboundedPreceding, -1)
    return (dealt.withColumn("_before", F.coalesce(F.sum(amount).over(within), F.lit(0)))
            .join(sums, [group, "_block"])
            .withColumn(result, F.col("_blocks_before") + F.col("_before"))
            .drop("_place", "_block", "_before", "_blocks_before"))


def ordered_total(rows: DataFrame, order: str, amount: str, result: str) -> DataFrame:
    """Add ``result``: the sum of ``amount`` over all rows that come earlier by ``order``."""
    ranges = stored(rows.repartitionByRange(order).withColumn("_range", F.spark_partition_id()), "ranges")
    every, upto = Window.orderBy("_range"), (Window.unboundedPreceding, -1)
    begins = ranges.groupBy("_range").agg(F.sum(amount).alias("_sum")).select(
        "_range", F.coalesce(F.sum("_sum").over(every.rowsBetween(*upto)), F.lit(0)).alias("_begin"))
    within = Window.partitionBy("_range").orderBy(order).rowsBetween(*upto)
    return (ranges.withColumn("_before", F.coalesce(F.sum(amount).over(within), F.lit(0)))
            .join(begins, "_range").withColumn(result, F.col("_begin") + F.col("_before"))
            .drop("_range", "_before", "_begin"))
