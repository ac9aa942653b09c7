"""Sales analytics jobs over a feed root, each with its reference SQL.

``kept sales`` are the raw sales lines that pass the fact filter (units or
amount non-zero), still carrying the distributor from the path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesmart.operators import sales as S
from salesmart.plans.refresh import publish
from salesmart.plans.sqlviews import with_views
from salesmart.plans.star import Star


def sales_summary(spark: SparkSession, root: str) -> DataFrame:
    """Daily lines, units, amount and distinct customers per date, published as ``datamart.sales_summary``."""
    return publish(spark, "datamart.sales_summary", S.sales_summary(Star(spark, root).fact_ventas))


SALES_SUMMARY_SQL = with_views("""
SELECT fecha, count(*) AS lines, sum(venta_unidades)::BIGINT AS units,
       sum(venta_importe) AS amount, count(DISTINCT codigo_cliente) AS customers
FROM fact_ventas GROUP BY fecha
""", "fact_ventas")


def daily_sales_by_distributor(spark: SparkSession, root: str) -> DataFrame:
    """Daily lines, units, amount, customers and SKUs per distributor."""
    return S.daily_sales_by_distributor(Star(spark, root).kept_sales)


DAILY_SALES_BY_DISTRIBUTOR_SQL = with_views("""
SELECT distribuidor, fecha, count(*) AS lines, sum(venta_unidades)::BIGINT AS units,
       sum(venta_importe) AS amount, count(DISTINCT codigo_cliente) AS customers,
       count(DISTINCT SKU_codigo) AS skus
FROM kept_sales GROUP BY distribuidor, fecha
""", "kept_sales")


def monthly_growth_by_distributor(spark: SparkSession, root: str) -> DataFrame:
    """Monthly amount per distributor with the previous month and month-over-month growth."""
    return S.monthly_growth_by_distributor(Star(spark, root).kept_sales)


MONTHLY_GROWTH_BY_DISTRIBUTOR_SQL = with_views("""
WITH m AS (SELECT distribuidor, date_trunc('month', fecha)::DATE AS month,
                  coalesce(sum(venta_importe), 0)::DOUBLE AS amount
           FROM kept_sales GROUP BY ALL)
SELECT m.distribuidor, m.month, m.amount, p.amount AS prev_amount,
       CASE WHEN p.amount IS NULL OR p.amount = 0 THEN NULL ELSE m.amount / p.amount - 1 END AS growth
FROM m LEFT JOIN m p ON p.distribuidor = m.distribuidor
                    AND p.month = (m.month - INTERVAL 1 MONTH)::DATE
""", "kept_sales")


def top_skus_by_distributor_month(spark: SparkSession, root: str) -> DataFrame:
    """The ten best-selling SKUs by amount per distributor and month."""
    return S.top_skus_by_distributor_month(Star(spark, root).kept_sales)


TOP_SKUS_BY_DISTRIBUTOR_MONTH_SQL = with_views("""
SELECT distribuidor, month, rank::INTEGER AS rank, SKU_codigo, amount, units FROM (
  SELECT *, row_number() OVER (PARTITION BY distribuidor, month
                               ORDER BY amount DESC, SKU_codigo) AS rank
  FROM (SELECT distribuidor, date_trunc('month', fecha)::DATE AS month, SKU_codigo,
               coalesce(sum(venta_importe), 0)::DOUBLE AS amount,
               coalesce(sum(venta_unidades), 0)::BIGINT AS units
        FROM kept_sales WHERE SKU_codigo IS NOT NULL GROUP BY ALL))
WHERE rank <= 10
""", "kept_sales")


def top_customers_by_distributor(spark: SparkSession, root: str) -> DataFrame:
    """The twenty customers with the highest amount per distributor."""
    return S.top_customers_by_distributor(Star(spark, root).kept_sales)


TOP_CUSTOMERS_BY_DISTRIBUTOR_SQL = with_views("""
SELECT distribuidor, rank::INTEGER AS rank, codigo_cliente, amount, lines, days FROM (
  SELECT *, row_number() OVER (PARTITION BY distribuidor ORDER BY amount DESC, codigo_cliente) AS rank
  FROM (SELECT distribuidor, codigo_cliente, coalesce(sum(venta_importe), 0)::DOUBLE AS amount,
               count(*) AS lines, count(DISTINCT fecha) AS days
        FROM kept_sales WHERE codigo_cliente IS NOT NULL GROUP BY ALL))
WHERE rank <= 20
""", "kept_sales")


def customer_rfm(spark: SparkSession, root: str, as_of: str = "2025-08-31") -> DataFrame:
    """Recency, frequency and monetary value per customer."""
    return S.customer_rfm(Star(spark, root).fact_ventas, as_of)


CUSTOMER_RFM_SQL = with_views("""
SELECT codigo_cliente, max(fecha) AS last_purchase,
       (DATE '2025-08-31' - max(fecha))::INTEGER AS recency_days,
       count(DISTINCT fecha) AS frequency, coalesce(sum(venta_importe), 0)::DOUBLE AS monetary
FROM fact_ventas WHERE codigo_cliente IS NOT NULL GROUP BY codigo_cliente
""", "fact_ventas")


def sku_abc_classification(spark: SparkSession, root: str) -> DataFrame:
    """Pareto ABC class of each SKU within its distributor."""
    return S.sku_abc_classification(Star(spark, root).kept_sales)


SKU_ABC_CLASSIFICATION_SQL = with_views("""
WITH a AS (SELECT distribuidor, SKU_codigo, sum(venta_importe) AS amount
           FROM kept_sales WHERE SKU_codigo IS NOT NULL GROUP BY ALL HAVING sum(venta_importe) > 0),
s AS (SELECT *, amount / sum(amount) OVER (PARTITION BY distribuidor) AS share FROM a),
c AS (SELECT *, sum(share) OVER (PARTITION BY distribuidor ORDER BY amount DESC, SKU_codigo
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum_share FROM s)
SELECT distribuidor, SKU_codigo, amount, share, cum_share,
       CASE WHEN cum_share - share < 0.80 THEN 'A' WHEN cum_share - share < 0.95 THEN 'B' ELSE 'C' END AS abc
FROM c
""", "kept_sales")


def sales_cube_geo_business(spark: SparkSession, root: str) -> DataFrame:
    """Sales totals by distributor, province and business type with all subtotals."""
    star = Star(spark, root)
    return S.sales_cube_geo_business(star.fact_ventas, star.stored_customers, star.stored_branches)


SALES_CUBE_GEO_BUSINESS_SQL = with_views("""
SELECT distribuidor, provincia, tipo_negocio,
       grouping(distribuidor, provincia, tipo_negocio)::INTEGER AS level,
       count(*) AS lines, sum(venta_unidades)::BIGINT AS units, sum(venta_importe) AS amount
FROM dm_marketing GROUP BY CUBE (distribuidor, provincia, tipo_negocio)
""", "dm_marketing")


def payment_terms_mix(spark: SparkSession, root: str) -> DataFrame:
    """Share of each distributor's amount by normalised payment terms."""
    return S.payment_terms_mix(Star(spark, root).kept_sales)


PAYMENT_TERMS_MIX_SQL = with_views("""
WITH t AS (SELECT distribuidor, upper(trim(condicion_venta)) AS condicion_venta, count(*) AS lines,
                  coalesce(sum(venta_importe), 0)::DOUBLE AS amount
           FROM kept_sales GROUP BY ALL)
SELECT *, CASE WHEN sum(amount) OVER (PARTITION BY distribuidor) = 0 THEN NULL
               ELSE amount / sum(amount) OVER (PARTITION BY distribuidor) END AS share
FROM t
""", "kept_sales")


def weekday_sales_profile(spark: SparkSession, root: str) -> DataFrame:
    """Share of units sold on each weekday, per business type."""
    star = Star(spark, root)
    return S.weekday_sales_profile(star.fact_ventas, star.stored_customers)


WEEKDAY_SALES_PROFILE_SQL = with_views("""
WITH t AS (SELECT tipo_negocio, numero_dia_semana, count(*) AS lines,
                  coalesce(sum(venta_unidades), 0)::BIGINT AS units
           FROM dm_marketing GROUP BY ALL)
SELECT *, CASE WHEN sum(units) OVER (PARTITION BY tipo_negocio) = 0 THEN NULL
               ELSE units / sum(units) OVER (PARTITION BY tipo_negocio) END AS share
FROM t
""", "dm_marketing")


def customer_churn_flags(spark: SparkSession, root: str, as_of: str = "2025-08-31") -> DataFrame:
    """Customers who bought in the prior ninety days but not in the last thirty."""
    return S.customer_churn_flags(Star(spark, root).fact_ventas, as_of)


CUSTOMER_CHURN_FLAGS_SQL = with_views("""
SELECT codigo_cliente, max(fecha) AS last_purchase,
       count(*) FILTER (WHERE fecha BETWEEN DATE '2025-08-31' - 29 AND DATE '2025-08-31') AS recent_lines,
       count(*) FILTER (WHERE fecha BETWEEN DATE '2025-08-31' - 119 AND DATE '2025-08-31' - 30) AS prior_lines,
       count(*) FILTER (WHERE fecha BETWEEN DATE '2025-08-31' - 29 AND DATE '2025-08-31') = 0
         AND count(*) FILTER (WHERE fecha BETWEEN DATE '2025-08-31' - 119 AND DATE '2025-08-31' - 30) > 0
         AS churned
FROM fact_ventas
WHERE codigo_cliente IS NOT NULL AND fecha BETWEEN DATE '2025-08-31' - 119 AND DATE '2025-08-31'
GROUP BY codigo_cliente
""", "fact_ventas")


def new_customers_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Customer sign-ups per month and business type, from the customer dimension."""
    return S.new_customers_by_month(Star(spark, root).dim_cliente)


NEW_CUSTOMERS_BY_MONTH_SQL = with_views("""
SELECT date_trunc('month', fecha_alta)::DATE AS month, tipo_negocio, count(*) AS new_customers
FROM dim_cliente WHERE fecha_alta IS NOT NULL GROUP BY ALL
""", "dim_cliente")


def debt_by_distributor(spark: SparkSession, root: str) -> DataFrame:
    """Overdue debt exposure per distributor from each customer's latest snapshot there."""
    return S.debt_by_distributor(Star(spark, root).raw_maestro)


DEBT_BY_DISTRIBUTOR_SQL = with_views("""
WITH l AS (SELECT distribuidor, codigo_cliente, deuda_vencida AS debt FROM (
             SELECT *, row_number() OVER (PARTITION BY distribuidor, codigo_cliente
                                          ORDER BY fecha DESC, deuda_vencida DESC NULLS LAST) AS rn
             FROM raw_maestro WHERE codigo_cliente IS NOT NULL) WHERE rn = 1)
SELECT distribuidor, count(*) AS customers, count(*) FILTER (WHERE debt > 0) AS debtors,
       coalesce(sum(debt) FILTER (WHERE debt > 0), 0)::DOUBLE AS total_debt, max(debt) AS max_debt
FROM l GROUP BY distribuidor
""", "raw_maestro")


def duplicate_customer_records(spark: SparkSession, root: str) -> DataFrame:
    """Tax ids registered under more than one customer code."""
    return S.duplicate_customer_records(Star(spark, root).raw_maestro)


DUPLICATE_CUSTOMER_RECORDS_SQL = with_views("""
SELECT cuit, list_sort(list(DISTINCT codigo_cliente)) AS codes, count(DISTINCT distribuidor) AS distributors
FROM raw_maestro WHERE cuit IS NOT NULL AND codigo_cliente IS NOT NULL
GROUP BY cuit HAVING count(DISTINCT codigo_cliente) >= 2
""", "raw_maestro")


def visit_day_compliance(spark: SparkSession, root: str) -> DataFrame:
    """Share of each customer's purchase days on their scheduled visit weekday."""
    star = Star(spark, root)
    return S.visit_day_compliance(star.fact_ventas, S.visit_days(star.raw_maestro))
