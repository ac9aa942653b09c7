"""Products a customer hasn't bought yet, ranked by what others buy at its distributors."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.session import stored


def cross_sell_recommendations(kept_sales: DataFrame, cutoff: dt.date, per_customer: int = 10) -> DataFrame:
    """The ``per_customer`` best new SKUs for every customer, from sales before ``cutoff``.

    A SKU's score is the share of a distributor's customers that bought it, the
    highest over the distributors that the customer buys from. Each distributor
    has one list of SKUs, best first. A customer that bought n SKUs finds its
    recommendations among the first n + ``per_customer`` of each list, so only
    those are read, never customers times catalogue.
    """
    bought = stored(kept_sales.where(
        (F.col("fecha") < F.lit(cutoff)) & (F.col("venta_unidades") > 0)
        & F.col("codigo_cliente").isNotNull() & F.col("SKU_codigo").isNotNull()
    ).select("distribuidor", "codigo_cliente", "SKU_codigo").distinct())
    baskets = bought.select("codigo_cliente", "SKU_codigo").distinct()

    customers = bought.groupBy("distribuidor").agg(F.count_distinct("codigo_cliente").alias("_customers"))
    buyers = bought.groupBy("distribuidor", "SKU_codigo").agg(F.count(F.lit(1)).alias("_buyers"))
    entry = F.struct((-F.col("_buyers") / F.col("_customers")).alias("score"), "SKU_codigo")
    lists = buyers.join(customers, "distribuidor").groupBy("distribuidor").agg(
        F.sort_array(F.collect_list(entry)).alias("_list"))

    sizes = baskets.groupBy("codigo_cliente").agg(F.count(F.lit(1)).cast("int").alias("_bought"))
    visits = bought.select("distribuidor", "codigo_cliente").distinct().join(sizes, "codigo_cliente")
    offers = visits.join(lists, "distribuidor").select(
        "codigo_cliente", F.explode(F.slice("_list", F.lit(1), F.col("_bought") + per_customer)).alias("_offer"))
    new = (
        offers.groupBy("codigo_cliente", F.col("_offer.SKU_codigo").alias("SKU_codigo"))
        .agg((-F.min("_offer.score")).alias("score"))
        .join(baskets, ["codigo_cliente", "SKU_codigo"], "left_anti")
    )
    best_first = Window.partitionBy("codigo_cliente").orderBy(F.col("score").desc(), "SKU_codigo")
    ranked = new.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= per_customer)
    return ranked.select("codigo_cliente", "rank", "SKU_codigo", "score")
