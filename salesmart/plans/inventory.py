"""Stock analytics and data-quality jobs over a feed root, with reference SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesmart.operators import inventory as I
from salesmart.operators import quality as Q
from salesmart.operators import replenishment
from salesmart.plans.sqlviews import with_views
from salesmart.plans.star import Star
from salesmart.schemas import FEEDS

_DAILY_STOCK_CTE = """
ds AS (SELECT codigo_sucursal, SKU_codigo, fecha, max(Stock_unidades) AS stock FROM fact_stock
       WHERE codigo_sucursal IS NOT NULL AND SKU_codigo IS NOT NULL GROUP BY ALL),
du AS (SELECT codigo_sucursal, SKU_codigo, fecha, sum(venta_unidades) AS units FROM fact_ventas
       WHERE codigo_sucursal IS NOT NULL AND SKU_codigo IS NOT NULL GROUP BY ALL)"""


def stock_coverage_days(spark: SparkSession, root: str) -> DataFrame:
    """Days of stock cover per branch and SKU."""
    star = Star(spark, root)
    return I.stock_coverage_days(star.fact_stock, star.fact_ventas)


STOCK_COVERAGE_DAYS_SQL = with_views(f"""
WITH {_DAILY_STOCK_CTE},
l AS (SELECT codigo_sucursal, SKU_codigo, max(fecha) AS last_fecha FROM ds GROUP BY ALL),
a AS (SELECT l.codigo_sucursal, l.SKU_codigo, l.last_fecha, ds.stock,
             coalesce((SELECT sum(du.units) FROM du WHERE du.codigo_sucursal = l.codigo_sucursal
                        AND du.SKU_codigo = l.SKU_codigo AND du.fecha > l.last_fecha - 28
                        AND du.fecha <= l.last_fecha), 0) / 28.0 AS avg_daily_units
      FROM l JOIN ds ON ds.codigo_sucursal = l.codigo_sucursal AND ds.SKU_codigo = l.SKU_codigo
                    AND ds.fecha = l.last_fecha)
SELECT *, CASE WHEN stock IS NULL OR avg_daily_units <= 0 THEN NULL ELSE stock / avg_daily_units END AS cover_days
FROM a
""", "fact_stock", "fact_ventas")


def replenishment_plan(spark: SparkSession, root: str) -> DataFrame:
    """Next week's stock moves between branches, and what has to be bought."""
    star = Star(spark, root)
    return replenishment.replenishment_plan(star.fact_stock, star.fact_ventas)


REPLENISHMENT_PLAN_SQL = with_views(f"""
WITH {_DAILY_STOCK_CTE},
l AS (SELECT codigo_sucursal, SKU_codigo, fecha AS last_fecha, stock FROM ds
      QUALIFY fecha = max(fecha) OVER (PARTITION BY codigo_sucursal, SKU_codigo)),
n AS (SELECT l.codigo_sucursal AS b, l.SKU_codigo AS s, floor((l.codigo_sucursal - 1) / 25) AS d,
             l.stock - greatest(0, ceil(coalesce(sum(du.units), 0) / 4))::BIGINT AS balance
      FROM l LEFT JOIN du ON du.codigo_sucursal = l.codigo_sucursal AND du.SKU_codigo = l.SKU_codigo
                         AND du.fecha BETWEEN l.last_fecha - 27 AND l.last_fecha
      WHERE l.stock IS NOT NULL GROUP BY l.codigo_sucursal, l.SKU_codigo, l.stock),
g AS (SELECT *, sum(balance) OVER (PARTITION BY d, s ORDER BY b) AS upto FROM n WHERE balance > 0),
r AS (SELECT *, sum(-balance) OVER (PARTITION BY d, s ORDER BY b) AS upto FROM n WHERE balance < 0),
m AS (SELECT r.b AS codigo_sucursal, r.s AS SKU_codigo, g.b AS from_sucursal,
             (least(r.upto, g.upto) - greatest(r.upto + r.balance, g.upto - g.balance))::BIGINT AS units
      FROM r JOIN g ON r.d = g.d AND r.s = g.s AND r.upto > g.upto - g.balance AND g.upto > r.upto + r.balance)
SELECT * FROM m
UNION ALL
SELECT b, s, NULL, (-balance - coalesce((SELECT sum(units) FROM m WHERE codigo_sucursal = b AND SKU_codigo = s), 0))::BIGINT AS u
FROM r WHERE -balance > coalesce((SELECT sum(units) FROM m WHERE codigo_sucursal = b AND SKU_codigo = s), 0)
""", "fact_stock", "fact_ventas")


def stockout_days(spark: SparkSession, root: str) -> DataFrame:
    """Zero-stock days per branch and SKU and how many still had sales."""
    star = Star(spark, root)
    return I.stockout_days(star.fact_stock, star.fact_ventas)


STOCKOUT_DAYS_SQL = with_views(f"""
WITH {_DAILY_STOCK_CTE}
SELECT ds.codigo_sucursal, ds.SKU_codigo, count(*) AS snapshot_days,
       count(*) FILTER (WHERE ds.stock = 0) AS zero_days,
       count(*) FILTER (WHERE ds.stock = 0 AND du.units > 0) AS sold_on_zero_days
FROM ds LEFT JOIN du USING (codigo_sucursal, SKU_codigo, fecha)
GROUP BY ds.codigo_sucursal, ds.SKU_codigo
""", "fact_stock", "fact_ventas")


def sales_without_stock(spark: SparkSession, root: str) -> DataFrame:
    """Sales lines without a stock snapshot for their branch, SKU and day."""
    star = Star(spark, root)
    return I.sales_without_stock(star.fact_ventas, star.fact_stock)


SALES_WITHOUT_STOCK_SQL = with_views("""
SELECT * FROM fact_ventas v WHERE NOT EXISTS (
  SELECT 1 FROM fact_stock s WHERE s.codigo_sucursal = v.codigo_sucursal
    AND s.SKU_codigo = v.SKU_codigo AND s.fecha = v.fecha)
""", "fact_ventas", "fact_stock")


def stock_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Day-to-day stock reconciled with units sold, exposing losses and restocking."""
    star = Star(spark, root)
    return I.stock_reconciliation(star.fact_stock, star.fact_ventas)


STOCK_RECONCILIATION_SQL = with_views(f"""
WITH {_DAILY_STOCK_CTE}
SELECT c.codigo_sucursal, c.SKU_codigo, c.fecha, p.stock AS opening,
       coalesce(du.units, 0)::BIGINT AS sold, c.stock AS closing,
       p.stock - coalesce(du.units, 0) - c.stock AS gap
FROM ds c JOIN ds p ON p.codigo_sucursal = c.codigo_sucursal AND p.SKU_codigo = c.SKU_codigo
                   AND p.fecha = c.fecha - 1
LEFT JOIN du ON du.codigo_sucursal = c.codigo_sucursal AND du.SKU_codigo = c.SKU_codigo AND du.fecha = c.fecha
WHERE c.stock IS NOT NULL AND p.stock IS NOT NULL
""", "fact_stock", "fact_ventas")


def dead_stock(spark: SparkSession, root: str, as_of: str = "2025-08-31") -> DataFrame:
    """Branch and SKU pairs holding stock without a sale in the last thirty days."""
    star = Star(spark, root)
    return I.dead_stock(star.fact_stock, star.fact_ventas, as_of)


DEAD_STOCK_SQL = with_views(f"""
WITH {_DAILY_STOCK_CTE},
l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY codigo_sucursal, SKU_codigo
                                                 ORDER BY fecha DESC) AS rn
                     FROM ds WHERE fecha <= DATE '2025-08-31') WHERE rn = 1 AND stock > 0)
SELECT l.codigo_sucursal, l.SKU_codigo, l.fecha AS last_fecha, l.stock,
       (SELECT max(v.fecha) FROM fact_ventas v WHERE v.codigo_sucursal = l.codigo_sucursal
          AND v.SKU_codigo = l.SKU_codigo AND v.venta_unidades > 0 AND v.fecha <= DATE '2025-08-31') AS last_sale
FROM l WHERE NOT EXISTS (
  SELECT 1 FROM fact_ventas v WHERE v.codigo_sucursal = l.codigo_sucursal AND v.SKU_codigo = l.SKU_codigo
    AND v.venta_unidades > 0 AND v.fecha BETWEEN DATE '2025-08-31' - 29 AND DATE '2025-08-31')
""", "fact_stock", "fact_ventas")


def branch_assortment_changes(spark: SparkSession, root: str) -> DataFrame:
    """SKUs entering or leaving each branch's listed assortment, week over reported week."""
    return I.assortment_changes(Star(spark, root).fact_stock)


BRANCH_ASSORTMENT_CHANGES_SQL = with_views("""
WITH a AS (SELECT DISTINCT codigo_sucursal, date_trunc('week', fecha)::DATE AS week, SKU_codigo FROM fact_stock
           WHERE codigo_sucursal IS NOT NULL AND SKU_codigo IS NOT NULL AND fecha IS NOT NULL),
w AS (SELECT * FROM (SELECT codigo_sucursal, week, lag(week) OVER (PARTITION BY codigo_sucursal ORDER BY week)
                            AS prev_week FROM (SELECT DISTINCT codigo_sucursal, week FROM a))
      WHERE prev_week IS NOT NULL)
SELECT codigo_sucursal, week, prev_week, SKU_codigo, 'entered' AS change FROM (
  SELECT w.codigo_sucursal, w.week, w.prev_week, a.SKU_codigo FROM w JOIN a USING (codigo_sucursal, week)
  EXCEPT
  SELECT w.codigo_sucursal, w.week, w.prev_week, a.SKU_codigo FROM w JOIN a
    ON a.codigo_sucursal = w.codigo_sucursal AND a.week = w.prev_week)
UNION ALL
SELECT codigo_sucursal, week, prev_week, SKU_codigo, 'left' AS change FROM (
  SELECT w.codigo_sucursal, w.week, w.prev_week, a.SKU_codigo FROM w JOIN a
    ON a.codigo_sucursal = w.codigo_sucursal AND a.week = w.prev_week
  EXCEPT
  SELECT w.codigo_sucursal, w.week, w.prev_week, a.SKU_codigo FROM w JOIN a USING (codigo_sucursal, week))
""", "fact_stock")


def orphan_keys_report(spark: SparkSession, root: str) -> DataFrame:
    """Fact sales whose customer, product or branch key is missing from its dimension."""
    star = Star(spark, root)
    return Q.orphan_keys_report(star.fact_ventas, star.stored_customers, star.stored_products,
                                star.stored_branches)


ORPHAN_KEYS_REPORT_SQL = with_views("""
SELECT 'cliente' AS dimension, count(*) AS fact_rows,
       count(*) FILTER (WHERE v.codigo_cliente IS NULL) AS null_key_rows,
       count(*) FILTER (WHERE v.codigo_cliente IS NOT NULL AND d.codigo_cliente IS NULL) AS orphan_rows,
       count(DISTINCT v.codigo_cliente) FILTER (WHERE v.codigo_cliente IS NOT NULL AND d.codigo_cliente IS NULL) AS orphan_keys
FROM fact_ventas v LEFT JOIN dim_cliente d ON v.codigo_cliente = d.codigo_cliente
UNION ALL
SELECT 'producto', count(*), count(*) FILTER (WHERE v.SKU_codigo IS NULL),
       count(*) FILTER (WHERE v.SKU_codigo IS NOT NULL AND d.SKU_codigo IS NULL),
       count(DISTINCT v.SKU_codigo) FILTER (WHERE v.SKU_codigo IS NOT NULL AND d.SKU_codigo IS NULL)
FROM fact_ventas v LEFT JOIN dim_producto d ON v.SKU_codigo = d.SKU_codigo
UNION ALL
SELECT 'sucursal', count(*), count(*) FILTER (WHERE v.codigo_sucursal IS NULL),
       count(*) FILTER (WHERE v.codigo_sucursal IS NOT NULL AND d.codigo_sucursal IS NULL),
       count(DISTINCT v.codigo_sucursal) FILTER (WHERE v.codigo_sucursal IS NOT NULL AND d.codigo_sucursal IS NULL)
FROM fact_ventas v LEFT JOIN dim_sucursal d ON v.codigo_sucursal = d.codigo_sucursal
""", "fact_ventas", "dim_cliente", "dim_producto", "dim_sucursal")


def _feeds(star: Star) -> dict[str, DataFrame]:
    return {spec.name: star.table(spec.feed_table) for spec in FEEDS}


def late_file_report(spark: SparkSession, root: str) -> DataFrame:
    """Feed deliveries that landed more than one day after their business date."""
    return Q.late_file_report(_feeds(Star(spark, root)))


_DELIVERIES_SQL = """
SELECT '{name}' AS feed, archivo, recibido, count(*) AS lines FROM {table}
WHERE archivo LIKE '%.csv' GROUP BY archivo, recibido"""

_ALL_DELIVERIES = " UNION ALL ".join(
    _DELIVERIES_SQL.format(name=n, table=t)
    for n, t in (("ventas", "ventas_feed"), ("stock", "stock_feed"), ("maestro", "maestro_feed"))
)

_LINEAGE_SQL = """
coalesce(nullif(regexp_extract(archivo, 'Distribuidor_[0-9]+'), ''), 'Desconocido') AS distribuidor,
try_strptime(regexp_extract(archivo, '([0-9]{4})[-_]?([0-9]{2})[-_]?([0-9]{2})', 1) ||
             regexp_extract(archivo, '([0-9]{4})[-_]?([0-9]{2})[-_]?([0-9]{2})', 2) ||
             regexp_extract(archivo, '([0-9]{4})[-_]?([0-9]{2})[-_]?([0-9]{2})', 3), '%Y%m%d')::DATE AS fecha"""

LATE_FILE_REPORT_SQL = f"""
SELECT feed, archivo, distribuidor, fecha, recibido, (recibido::DATE - fecha)::INTEGER AS delay_days, lines
FROM (SELECT *, {_LINEAGE_SQL} FROM ({_ALL_DELIVERIES}))
WHERE fecha IS NOT NULL AND recibido::DATE - fecha > 1
"""


def feed_completeness(spark: SparkSession, root: str) -> DataFrame:
    """Missing daily drops per feed, distributor and business day."""
    return Q.feed_completeness(_feeds(Star(spark, root)))


FEED_COMPLETENESS_SQL = f"""
WITH p AS (SELECT DISTINCT feed, distribuidor, fecha FROM (SELECT feed, {_LINEAGE_SQL} FROM ({_ALL_DELIVERIES}))
           WHERE distribuidor LIKE 'Distribuidor_%'),
g AS (SELECT f.feed, d.distribuidor, s.fecha::DATE AS fecha
      FROM (SELECT DISTINCT distribuidor FROM p) d,
           (VALUES ('ventas'), ('stock'), ('maestro')) f(feed),
           generate_series(DATE '2025-03-01', DATE '2025-08-31', INTERVAL 1 DAY) s(fecha))
SELECT * FROM g WHERE NOT EXISTS (SELECT 1 FROM p WHERE p.feed = g.feed
  AND p.distribuidor = g.distribuidor AND p.fecha = g.fecha)
"""


def duplicate_sales_lines(spark: SparkSession, root: str) -> DataFrame:
    """Raw sales lines occurring more than once with identical values."""
    return Q.duplicate_sales_lines(Star(spark, root).raw_ventas)


DUPLICATE_SALES_LINES_SQL = with_views("""
SELECT *, count(*) AS copies FROM raw_ventas GROUP BY ALL HAVING count(*) >= 2
""", "raw_ventas")


def sku_description_drift(spark: SparkSession, root: str) -> DataFrame:
    """SKUs reported under more than one description in stock snapshots."""
    return Q.sku_description_drift(Star(spark, root).raw_stock)


SKU_DESCRIPTION_DRIFT_SQL = with_views("""
WITH r AS (SELECT * FROM raw_stock WHERE SKU_codigo IS NOT NULL AND SKU_descripcion IS NOT NULL),
d AS (SELECT SKU_codigo, fecha, min(SKU_descripcion) AS m FROM r GROUP BY ALL),
e AS (SELECT SKU_codigo, arg_min(m, fecha) AS first_description, arg_max(m, fecha) AS last_description
      FROM d GROUP BY SKU_codigo),
c AS (SELECT SKU_codigo, count(DISTINCT SKU_descripcion) AS descriptions,
             count(DISTINCT lower(regexp_replace(trim(SKU_descripcion, ' '), ' +', ' ', 'g'))) AS normalized
      FROM r GROUP BY SKU_codigo HAVING count(DISTINCT SKU_descripcion) >= 2)
SELECT c.SKU_codigo, descriptions, normalized, first_description, last_description FROM c JOIN e USING (SKU_codigo)
""", "raw_stock")
