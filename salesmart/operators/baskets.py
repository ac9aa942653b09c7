"""Product pairs bought together in one basket.

A basket is one customer's distinct SKUs on one day from one distributor.
A pair can reach ``min_baskets`` only if both of its SKUs do, so SKUs below
the threshold are dropped from every basket before pairs are formed
(the Apriori bound). Pairs come from a self-join of the pruned baskets on the
basket key; AQE splits an oversized basket's join partition across tasks,
and pair counts are combined map-side right after the join. SKUs go through the
join and the counting as numbers, which are far cheaper to compare and move than
their codes. The baskets are stored once, so the sales lines are read once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.operators.lookups import broadcast_if_small
from salesmart.session import stored

BASKET = ["distribuidor", "codigo_cliente", "fecha"]


def basket_items(kept: DataFrame) -> DataFrame:
    """Distinct (basket, SKU) for lines with positive units."""
    return (
        kept.where((F.col("venta_unidades") > 0) & F.col("codigo_cliente").isNotNull()
                   & F.col("SKU_codigo").isNotNull())
        .select(*BASKET, "SKU_codigo").distinct()
    )


def basket_pairs(kept: DataFrame, min_baskets: int = 20) -> DataFrame:
    """sku_a < sku_b and the number of baskets holding both, for pairs in >= min_baskets."""
    items = stored(basket_items(kept))
    # Stored, so that a SKU keeps its number wherever it is read.
    frequent = broadcast_if_small(stored(
        items.groupBy("SKU_codigo").agg(F.count(F.lit(1)).alias("_support")).where(F.col("_support") >= min_baskets)
        .select("SKU_codigo", F.monotonically_increasing_id().alias("_sku"))
    ))
    numbered = items.join(frequent, "SKU_codigo").select(*BASKET, "_sku")
    a, b = (numbered.withColumnRenamed("_sku", side) for side in ("_a", "_b"))
    counts = (
        a.join(b, BASKET).where(F.col("_a") < F.col("_b"))
        .groupBy("_a", "_b").agg(F.count(F.lit(1)).alias("baskets")).where(F.col("baskets") >= min_baskets)
    )
    for side in ("_a", "_b"):
        counts = counts.join(frequent.select(F.col("_sku").alias(side), F.col("SKU_codigo").alias(f"{side}_code")), side)
    codes = ["_a_code", "_b_code"]
    return counts.select(F.least(*codes).alias("sku_a"), F.greatest(*codes).alias("sku_b"), "baskets")
