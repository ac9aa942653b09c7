"""Supplier-facing reports: how complete and how clean each distributor's data is."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.lineage import distributor_number
from salesmart.operators import quality as Q
from salesmart.plans.inventory import FEED_COMPLETENESS_SQL, LATE_FILE_REPORT_SQL
from salesmart.plans.sqlviews import with_views
from salesmart.plans.star import Star
from salesmart.schemas import FEEDS


def price_list_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per distributor and month: kept sales lines and amount whose SKU is not in the price list.

    Lines whose SKU is missing from the list cannot be priced or checked for
    price exceptions; this shows how much of each supplier's business that is.
    """
    star = Star(spark, root)
    listed = star.table("lista_precios").select(F.col("SKU_codigo").alias("_listed")).distinct()
    kept = star.kept_sales.join(listed, F.col("SKU_codigo") == F.col("_listed"), "left")
    missing = F.col("_listed").isNull()
    return kept.groupBy("distribuidor", F.trunc("fecha", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(missing).alias("unlisted_lines"),
        F.coalesce(F.sum("venta_importe"), F.lit(0.0)).alias("amount"),
        F.coalesce(F.sum(F.when(missing, F.col("venta_importe"))), F.lit(0.0)).alias("unlisted_amount"),
    )


PRICE_LIST_COVERAGE_SQL = with_views("""
SELECT k.distribuidor, date_trunc('month', k.fecha)::DATE AS month, count(*) AS lines,
       count(*) FILTER (WHERE p.SKU_codigo IS NULL) AS unlisted_lines,
       coalesce(sum(k.venta_importe), 0)::DOUBLE AS amount,
       coalesce(sum(k.venta_importe) FILTER (WHERE p.SKU_codigo IS NULL), 0)::DOUBLE AS unlisted_amount
FROM kept_sales k LEFT JOIN (SELECT DISTINCT SKU_codigo FROM lista_precios) p ON k.SKU_codigo = p.SKU_codigo
GROUP BY ALL
""", "kept_sales")


def distributor_scorecard(spark: SparkSession, root: str) -> DataFrame:
    """One row per distributor: late deliveries, missing daily drops and out-of-block branches.

    late_deliveries counts deliveries of any feed landing more than a day
    after their business date; missing_drops counts (feed, day) pairs with no
    drop over the business calendar; sales_lines and foreign_branch_lines
    count raw sales lines and those whose branch lies outside the
    distributor's block of 25 codes.
    """
    star = Star(spark, root)
    feeds = {spec.name: star.table(spec.feed_table) for spec in FEEDS}
    late = Q.late_file_report(feeds).groupBy("distribuidor").agg(F.count(F.lit(1)).alias("late_deliveries"))
    missing = Q.feed_completeness(feeds).groupBy("distribuidor").agg(F.count(F.lit(1)).alias("missing_drops"))
    n = distributor_number(F.col("distribuidor"))
    branch = F.col("codigo_sucursal")
    foreign = branch.isNotNull() & n.isNotNull() & ~branch.between(n * 25 + 1, (n + 1) * 25)
    sales = star.raw_ventas.groupBy("distribuidor").agg(
        F.count(F.lit(1)).alias("sales_lines"), F.count_if(foreign).alias("foreign_branch_lines"))
    out = sales.join(late, "distribuidor", "full").join(missing, "distribuidor", "full")
    return out.select(
        "distribuidor",
        F.coalesce("sales_lines", F.lit(0)).alias("sales_lines"),
        F.coalesce("foreign_branch_lines", F.lit(0)).alias("foreign_branch_lines"),
        F.coalesce("late_deliveries", F.lit(0)).alias("late_deliveries"),
        F.coalesce("missing_drops", F.lit(0)).alias("missing_drops"),
    )


DISTRIBUTOR_SCORECARD_SQL = with_views(f"""
WITH late AS (SELECT distribuidor, count(*) AS n FROM ({LATE_FILE_REPORT_SQL}) GROUP BY ALL),
miss AS (SELECT distribuidor, count(*) AS n FROM ({FEED_COMPLETENESS_SQL}) GROUP BY ALL),
s AS (SELECT distribuidor, count(*) AS sales_lines,
             count(*) FILTER (WHERE codigo_sucursal IS NOT NULL
               AND regexp_full_match(distribuidor, 'Distribuidor_[0-9]+')
               AND NOT codigo_sucursal BETWEEN 25 * TRY_CAST(regexp_extract(distribuidor, '[0-9]+') AS BIGINT) + 1
                                           AND 25 * (TRY_CAST(regexp_extract(distribuidor, '[0-9]+') AS BIGINT) + 1))
               AS foreign_branch_lines
      FROM raw_ventas GROUP BY ALL)
SELECT coalesce(s.distribuidor, late.distribuidor, miss.distribuidor) AS distribuidor,
       coalesce(s.sales_lines, 0) AS sales_lines, coalesce(s.foreign_branch_lines, 0) AS foreign_branch_lines,
       coalesce(late.n, 0) AS late_deliveries, coalesce(miss.n, 0) AS missing_drops
FROM s FULL JOIN late ON s.distribuidor = late.distribuidor
       FULL JOIN miss ON coalesce(s.distribuidor, late.distribuidor) = miss.distribuidor
""", "raw_ventas")
