"""Reading tables and running sums, shared by the operators."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from salesmart.session import stored

# Rows of one group that share a bin of the running sum, on average, in large tables.
ROWS_PER_BIN = 100_000
LEAST_BINS = 256


def read(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The Parquet table ``name`` below ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def with_start(rows: DataFrame, group: str, ident: str, value: Column, seed: int, out: str = "start") -> DataFrame:
    """Add the sum of ``value`` over the earlier rows of each group, in a seeded random order.

    The order is that of a hash of ``ident``. Its range is cut into bins that
    are summed first, so a group of any size is spread over many tasks.
    ``rows`` must be a stored table and ``group`` never null.
    """
    bins = max(LEAST_BINS, 2 ** math.ceil(math.log2(rows.count() / ROWS_PER_BIN + 1)))
    rows = (
        rows.withColumn("_value", value.cast("long"))
        .withColumn("_order", F.xxhash64(F.lit(seed), F.col(ident)))
        .withColumn("_bin", F.pmod(F.shiftright("_order", 16), F.lit(bins)))
    )
    sums = rows.groupBy(group, "_bin").agg(F.sum("_value").alias("_sum"))
    before = Window.partitionBy(group).orderBy("_bin").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select(group, "_bin", F.coalesce(F.sum("_sum").over(before), F.lit(0)).alias("_offset"))
    within = (
        Window.partitionBy(group, "_bin").orderBy("_order", ident, "_value")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        rows.join(offsets, [group, "_bin"])
        .withColumn(out, F.col("_offset") + F.coalesce(F.sum("_value").over(within), F.lit(0)))
        .drop("_value", "_order", "_bin", "_offset")
    )
