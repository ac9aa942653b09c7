"""Retail-rule and data-quality check jobs over a feed root, with reference SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesmart.operators import rules as R
from salesmart.plans.sqlviews import with_views
from salesmart.plans.star import Star

_TYPE_SQL = """CASE
  WHEN lower({d}) LIKE '%bebida%' OR lower({d}) LIKE '%gaseosa%' OR lower({d}) LIKE '%jugo%'
       OR lower({d}) LIKE '%cerveza%' THEN 'beverages'
  WHEN lower({d}) LIKE '%snack%' OR lower({d}) LIKE '%galleta%' OR lower({d}) LIKE '%chocolate%'
       OR lower({d}) LIKE '%dulce%' THEN 'snacks'
  WHEN lower({d}) LIKE '%limpieza%' OR lower({d}) LIKE '%detergente%' OR lower({d}) LIKE '%jabón%'
       THEN 'cleaning'
  ELSE 'default' END"""

_TIER_SQL = """CASE
  WHEN lower({d}) LIKE '%premium%' OR lower({d}) LIKE '%exclusive%' OR lower({d}) LIKE '%top%'
       OR lower({d}) LIKE '%elite%' THEN 'PREMIUM'
  WHEN lower({d}) LIKE '%basic%' OR lower({d}) LIKE '%simple%' OR lower({d}) LIKE '%standard%'
       THEN 'BASIC'
  ELSE 'STANDARD' END"""

_SEASON_SQL = """CASE WHEN month({d}) IN (12, 1, 2) THEN 'SUMMER' WHEN month({d}) IN (3, 4, 5) THEN 'AUTUMN'
  WHEN month({d}) IN (6, 7, 8) THEN 'WINTER' WHEN month({d}) IN (9, 10, 11) THEN 'SPRING' END"""

_SEASONAL_FACTOR_SQL = """CASE {s}
  WHEN 'SUMMER' THEN CASE {t} WHEN 'beverages' THEN 1.5 WHEN 'snacks' THEN 1.3 WHEN 'cleaning' THEN 1.2 ELSE 1.1 END
  WHEN 'AUTUMN' THEN CASE {t} WHEN 'beverages' THEN 0.9 WHEN 'snacks' THEN 0.9 WHEN 'cleaning' THEN 1.2 ELSE 0.95 END
  WHEN 'WINTER' THEN CASE {t} WHEN 'beverages' THEN 0.7 WHEN 'snacks' THEN 0.8 WHEN 'cleaning' THEN 1.3 ELSE 0.9 END
  WHEN 'SPRING' THEN CASE {t} WHEN 'beverages' THEN 1.1 WHEN 'snacks' THEN 1.2 WHEN 'cleaning' THEN 1.1 ELSE 1.0 END
  END::DOUBLE"""

_BUSINESS_SQL = """CASE {b} WHEN 'Supermercado' THEN {v[0]} WHEN 'Mayorista' THEN {v[1]}
  WHEN 'Distribuidora' THEN {v[2]} WHEN 'Comercial' THEN {v[3]} WHEN 'Almacén' THEN {v[4]} ELSE {v[5]} END"""


def _business(b: str, values: tuple) -> str:
    return _BUSINESS_SQL.format(b=b, v=values)


_BIZ_SEASONALITY = ("1.1", "0.9", "1.0", "1.1", "1.2", "1.0")
_BIZ_TURNOVER = ("1.2", "1.1", "1.0", "0.9", "0.8", "1.0")
_STOCK_MULT = ("2.0", "3.0", "1.5", "1.0", "0.8", "1.0")
_SALES_MULT = ("2.5", "3.0", "1.8", "1.0", "0.8", "1.0")
_DEBT_BASE = ("0.1", "0.15", "0.2", "0.25", "0.3", "0.2")


def classify_product_type(spark: SparkSession, root: str) -> DataFrame:
    """Product type of every catalogue product from description keywords."""
    return R.classify_product_type(Star(spark, root).table("lista_precios"))


CLASSIFY_PRODUCT_TYPE_SQL = f"""
SELECT SKU_codigo, {_TYPE_SQL.format(d='SKU_descripcion')} AS product_type FROM lista_precios
"""


def classify_product_tier(spark: SparkSession, root: str) -> DataFrame:
    """Tier and tier price range of every catalogue product."""
    return R.classify_product_tier(Star(spark, root).table("lista_precios"))


CLASSIFY_PRODUCT_TIER_SQL = f"""
SELECT SKU_codigo, tier,
       CASE tier WHEN 'PREMIUM' THEN 800 WHEN 'STANDARD' THEN 300 ELSE 100 END::DOUBLE AS price_lo,
       CASE tier WHEN 'PREMIUM' THEN 2000 WHEN 'STANDARD' THEN 799 ELSE 299 END::DOUBLE AS price_hi
FROM (SELECT SKU_codigo, {_TIER_SQL.format(d='SKU_descripcion')} AS tier FROM lista_precios)
"""


def seasonal_factor(spark: SparkSession, root: str) -> DataFrame:
    """Finance mart rows with season and the season x product type demand factor."""
    return R.seasonal_factor(Star(spark, root).dm_finanzas)


SEASONAL_FACTOR_SQL = with_views(f"""
SELECT *, {_SEASONAL_FACTOR_SQL.format(s='season', t='product_type')} AS seasonal_factor
FROM (SELECT *, {_TYPE_SQL.format(d='SKU_descripcion')} AS product_type,
             {_SEASON_SQL.format(d='fecha')} AS season FROM dm_finanzas)
""", "dm_finanzas")


def demand_factors(spark: SparkSession, root: str) -> DataFrame:
    """Finance mart rows with business, tier and turnover factors."""
    return R.demand_factors(Star(spark, root).dm_finanzas)


DEMAND_FACTORS_SQL = with_views(f"""
SELECT *, {_business('tipo_negocio', _BIZ_SEASONALITY)}::DOUBLE AS business_factor,
       CASE tier WHEN 'PREMIUM' THEN 1.2 WHEN 'STANDARD' THEN 1.0 ELSE 0.8 END::DOUBLE AS product_factor,
       ({_business('tipo_negocio', _BIZ_TURNOVER)}
        * CASE tier WHEN 'PREMIUM' THEN 0.8 WHEN 'STANDARD' THEN 1.0 ELSE 1.2 END)::DOUBLE AS turnover_factor
FROM (SELECT *, {_TIER_SQL.format(d='SKU_descripcion')} AS tier FROM dm_finanzas)
""", "dm_finanzas")

_FACTORS_CTE = f"""
f AS (SELECT *, {_TIER_SQL.format(d='SKU_descripcion')} AS _tier,
             {_SEASONAL_FACTOR_SQL.format(s=_SEASON_SQL.format(d='fecha'), t=_TYPE_SQL.format(d='SKU_descripcion'))} AS _sf,
             {_business('tipo_negocio', _BIZ_SEASONALITY)}::DOUBLE AS _bf
      FROM dm_finanzas)"""


def stock_band(spark: SparkSession, root: str) -> DataFrame:
    """Finance mart rows with the expected stock range and an under/overstock flag."""
    return R.stock_band(Star(spark, root).dm_finanzas)


STOCK_BAND_SQL = with_views(f"""
WITH {_FACTORS_CTE},
b AS (SELECT * EXCLUDE (_tier, _sf, _bf),
        CASE WHEN unidad = 'UNI' THEN floor(CASE _tier WHEN 'PREMIUM' THEN 100.0 WHEN 'STANDARD' THEN 50.0 ELSE 30.0 END::DOUBLE
                 * {_business('tipo_negocio', _STOCK_MULT)}::DOUBLE * _sf * _bf)
             ELSE floor(10.0::DOUBLE * {_business('tipo_negocio', _STOCK_MULT)}::DOUBLE) END::BIGINT AS stock_lo,
        CASE WHEN unidad = 'UNI' THEN floor(CASE _tier WHEN 'PREMIUM' THEN 300.0 WHEN 'STANDARD' THEN 200.0 ELSE 150.0 END::DOUBLE
                 * {_business('tipo_negocio', _STOCK_MULT)}::DOUBLE * _sf * _bf)
             ELSE floor(50.0::DOUBLE * {_business('tipo_negocio', _STOCK_MULT)}::DOUBLE) END::BIGINT AS stock_hi
      FROM f)
SELECT *, CASE WHEN Stock_unidades IS NULL THEN NULL WHEN Stock_unidades < stock_lo THEN 'below'
               WHEN Stock_unidades > stock_hi THEN 'above' ELSE 'within' END AS stock_status
FROM b
""", "dm_finanzas")


def sales_band(spark: SparkSession, root: str) -> DataFrame:
    """Finance mart rows with the expected daily units, capped by stock, and a flag."""
    return R.sales_band(Star(spark, root).dm_finanzas)


SALES_BAND_SQL = with_views(f"""
WITH {_FACTORS_CTE},
b AS (SELECT * EXCLUDE (_tier, _sf, _bf),
        CASE WHEN unidad = 'UNI' THEN floor(CASE _tier WHEN 'PREMIUM' THEN 5.0 WHEN 'STANDARD' THEN 10.0 ELSE 15.0 END::DOUBLE
                 * {_business('tipo_negocio', _SALES_MULT)}::DOUBLE * _sf * _bf)
             ELSE 0 END::BIGINT AS _lo,
        CASE WHEN unidad = 'UNI' THEN floor(CASE _tier WHEN 'PREMIUM' THEN 30.0 WHEN 'STANDARD' THEN 50.0 ELSE 70.0 END::DOUBLE
                 * {_business('tipo_negocio', _SALES_MULT)}::DOUBLE * _sf * _bf)
             ELSE floor(30.0::DOUBLE * {_business('tipo_negocio', _SALES_MULT)}::DOUBLE) END::BIGINT AS _hi
      FROM f),
c AS (SELECT * EXCLUDE (_lo, _hi), _lo,
        CASE WHEN Stock_unidades IS NULL THEN _hi ELSE least(_hi, Stock_unidades) END AS sales_hi FROM b),
d AS (SELECT * EXCLUDE (_lo, sales_hi), least(_lo, sales_hi) AS sales_lo, sales_hi FROM c)
SELECT *, CASE WHEN venta_unidades IS NULL THEN NULL WHEN venta_unidades < sales_lo THEN 'below'
               WHEN venta_unidades > sales_hi THEN 'above' ELSE 'within' END AS sales_status
FROM d
""", "dm_finanzas")


def volume_pricing(spark: SparkSession, root: str) -> DataFrame:
    """Sales lines with list price and the allowed amount range under volume discounts."""
    star = Star(spark, root)
    return R.volume_pricing(star.fact_ventas, star.stored_customers, star.table("lista_precios"))


_PRICED_CTE = f"""
priced AS (
  SELECT v.*, p.precio_base,
    round(p.precio_base::DECIMAL(18,6) * v.venta_unidades::DECIMAL(12,0)
          * (1 - CASE WHEN v.venta_unidades > 50 THEN 0.15 WHEN v.venta_unidades > 20 THEN 0.08 ELSE 0 END)::DECIMAL(3,2)
          * ({_business('c.tipo_negocio', _SALES_MULT)})::DECIMAL(3,1), 2)::DOUBLE AS amount_lo,
    round(p.precio_base::DECIMAL(18,6) * v.venta_unidades::DECIMAL(12,0)
          * (1 - CASE WHEN v.venta_unidades > 50 THEN 0.05 WHEN v.venta_unidades > 20 THEN 0.02 ELSE 0 END)::DECIMAL(3,2)
          * ({_business('c.tipo_negocio', _SALES_MULT)})::DECIMAL(3,1), 2)::DOUBLE AS amount_hi
  FROM fact_ventas v
  LEFT JOIN lista_precios p ON v.SKU_codigo = p.SKU_codigo
  LEFT JOIN dim_cliente c ON v.codigo_cliente = c.codigo_cliente)"""

VOLUME_PRICING_SQL = with_views(f"WITH {_PRICED_CTE} SELECT * FROM priced", "fact_ventas", "dim_cliente")


def price_exceptions(spark: SparkSession, root: str) -> DataFrame:
    """Sales lines whose amount falls outside the allowed price range."""
    return R.price_exceptions(volume_pricing(spark, root))


PRICE_EXCEPTIONS_SQL = with_views(f"""
WITH {_PRICED_CTE}
SELECT * EXCLUDE (precio_base), CASE WHEN venta_importe < amount_lo THEN 'below' ELSE 'above' END AS status
FROM priced
WHERE amount_lo IS NOT NULL AND amount_hi IS NOT NULL AND venta_importe IS NOT NULL
  AND (venta_importe < amount_lo OR venta_importe > amount_hi)
""", "fact_ventas", "dim_cliente")


def stock_depletion(spark: SparkSession, root: str, as_of: str = "2025-08-31",
                    horizon: int = 30) -> DataFrame:
    """Finance mart rows with the stock projected to be left on the as-of date."""
    return R.stock_depletion(Star(spark, root).dm_finanzas, as_of, horizon)


STOCK_DEPLETION_SQL = with_views("""
SELECT *, CASE WHEN (DATE '2025-08-31' - fecha) >= 0 AND (DATE '2025-08-31' - fecha) < 30
                    AND Stock_unidades IS NOT NULL AND venta_unidades IS NOT NULL
               THEN greatest(0, floor(Stock_unidades::DOUBLE * (1.0::DOUBLE - (DATE '2025-08-31' - fecha)::DOUBLE / 30.0::DOUBLE))::BIGINT
                                - venta_unidades) END::BIGINT AS projected_stock
FROM dm_finanzas
""", "dm_finanzas")


def debt_exposure(spark: SparkSession, root: str) -> DataFrame:
    """Overdue-debt probability and expected debt per customer."""
    return R.debt_exposure(Star(spark, root).dim_cliente)


DEBT_EXPOSURE_SQL = with_views(f"""
SELECT codigo_cliente, tipo_negocio, deuda_vencida, p::DOUBLE AS debt_probability,
       round(5500 * p, 2)::DOUBLE AS expected_debt
FROM (SELECT *, least(0.7, 2 * ({_business('tipo_negocio', _DEBT_BASE)})::DECIMAL(4,3)) AS p FROM dim_cliente)
""", "dim_cliente")


def check_geography(spark: SparkSession, root: str) -> DataFrame:
    """Master rows flagged when coordinates or city do not fit their province."""
    star = Star(spark, root)
    return R.check_geography(star.raw_maestro, star.table("provincias"))


CHECK_GEOGRAPHY_SQL = with_views("""
SELECT m.*,
  CASE WHEN m.lat IS NULL OR m.long IS NULL THEN NULL
       WHEN p.provincia IS NULL THEN m.lat BETWEEN -55 AND -22 AND m.long BETWEEN -73 AND -53
       ELSE m.lat BETWEEN p.lat_min AND p.lat_max AND m.long BETWEEN p.lon_min AND p.lon_max END AS coords_ok,
  CASE WHEN m.ciudad IS NULL THEN NULL WHEN p.provincia IS NULL THEN false
       ELSE list_contains(p.ciudades, m.ciudad) END AS city_ok
FROM raw_maestro m LEFT JOIN provincias p ON m.provincia = p.provincia
""", "raw_maestro")


def check_identifiers(spark: SparkSession, root: str) -> DataFrame:
    """Checked and malformed SKU codes, tax ids and phones per distributor."""
    star = Star(spark, root)
    return R.check_identifiers(star.raw_ventas, star.raw_maestro, star.table("provincias"))


CHECK_IDENTIFIERS_SQL = with_views("""
SELECT distribuidor, 'sku' AS rule, count(SKU_codigo) AS checked,
       count(*) FILTER (WHERE SKU_codigo IS NOT NULL
                        AND NOT regexp_full_match(SKU_codigo, '[A-Z]{3}-[0-9]{5}-[0-9]{2}')) AS failed
FROM raw_ventas GROUP BY distribuidor
UNION ALL
SELECT distribuidor, 'cuit', count(cuit),
       count(*) FILTER (WHERE cuit IS NOT NULL
                        AND NOT regexp_full_match(cuit::VARCHAR, '(20|23|24|25|26|27|30|33|34)[0-9]{9}'))
FROM raw_maestro GROUP BY distribuidor
UNION ALL
SELECT m.distribuidor, 'telefono', count(m.telefono),
       count(*) FILTER (WHERE m.telefono IS NOT NULL AND NOT (
         regexp_full_match(m.telefono, '[0-9]+-[0-9]{7}')
         AND list_contains(coalesce(p.codigos_area, ['11']), split_part(m.telefono, '-', 1))))
FROM raw_maestro m LEFT JOIN provincias p ON m.provincia = p.provincia GROUP BY m.distribuidor
""", "raw_ventas", "raw_maestro")


def check_code_ranges(spark: SparkSession, root: str) -> DataFrame:
    """Raw sales flagged when the branch or customer code is out of range."""
    return R.check_code_ranges(Star(spark, root).raw_ventas)


CHECK_CODE_RANGES_SQL = with_views("""
SELECT *,
  CASE WHEN codigo_sucursal IS NULL OR NOT regexp_full_match(distribuidor, 'Distribuidor_[0-9]+') THEN NULL
       ELSE codigo_sucursal BETWEEN 25 * regexp_extract(distribuidor, '[0-9]+')::BIGINT + 1
                                AND 25 * (regexp_extract(distribuidor, '[0-9]+')::BIGINT + 1) END AS branch_ok,
  CASE WHEN codigo_cliente IS NULL THEN NULL ELSE codigo_cliente BETWEEN 1000 AND 9999 END AS customer_ok
FROM raw_ventas
""", "raw_ventas")
