"""The building blocks of the layers as jobs of their own.

Path lineage, calendar labels, the star lookup and the sales-stock join are
steps inside the raw loaders and marts; these jobs expose each one over the
feed tables, so it can be inspected and reused on its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.calendar import date_parts as _parts
from salesmart.functions.calendar import month_label as _month
from salesmart.functions.calendar import weekday_name as _weekday_name
from salesmart.functions.calendar import weekday_number as _weekday_number
from salesmart.functions.lineage import date_from_path, distributor_from_path, is_csv_object
from salesmart.operators import marts as M
from salesmart.plans.sqlviews import with_views
from salesmart.plans.star import Star
from salesmart.schemas import FEEDS


def _objects(spark: SparkSession, root: str) -> DataFrame:
    """Distinct '.csv' objects of the three feeds: feed, archivo."""
    star = Star(spark, root)
    out = None
    for spec in FEEDS:
        objs = star.table(spec.feed_table).select("archivo").where(
            is_csv_object(F.col("archivo"))).distinct().select(F.lit(spec.name).alias("feed"), "archivo")
        out = objs if out is None else out.unionByName(objs)
    return out


def lineage_distributor(spark: SparkSession, root: str) -> DataFrame:
    """Each delivered object with the distributor named in its path ('Desconocido' if none)."""
    return _objects(spark, root).withColumn("distribuidor", distributor_from_path(F.col("archivo")))


def lineage_date(spark: SparkSession, root: str) -> DataFrame:
    """Each delivered object with the business date in its path (NULL when unreadable)."""
    return _objects(spark, root).withColumn("fecha", date_from_path(F.col("archivo")))


_OBJECTS_SQL = " UNION ALL ".join(
    f"SELECT DISTINCT '{n}' AS feed, archivo FROM {t} WHERE archivo LIKE '%.csv'"
    for n, t in (("ventas", "ventas_feed"), ("stock", "stock_feed"), ("maestro", "maestro_feed"))
)

LINEAGE_DISTRIBUTOR_SQL = f"""
SELECT feed, archivo, coalesce(nullif(regexp_extract(archivo, 'Distribuidor_[0-9]+'), ''), 'Desconocido') AS distribuidor
FROM ({_OBJECTS_SQL})
"""

LINEAGE_DATE_SQL = f"""
SELECT feed, archivo,
  try_strptime(regexp_extract(archivo, '([0-9]{{4}})[-_]?([0-9]{{2}})[-_]?([0-9]{{2}})', 1) ||
               regexp_extract(archivo, '([0-9]{{4}})[-_]?([0-9]{{2}})[-_]?([0-9]{{2}})', 2) ||
               regexp_extract(archivo, '([0-9]{{4}})[-_]?([0-9]{{2}})[-_]?([0-9]{{2}})', 3), '%Y%m%d')::DATE AS fecha
FROM ({_OBJECTS_SQL})
"""


def _fact_dates(spark: SparkSession, root: str) -> DataFrame:
    return Star(spark, root).fact_ventas.select("fecha").distinct()


def date_parts(spark: SparkSession, root: str) -> DataFrame:
    """Day of month, month and year of every business date in the sales fact."""
    return _fact_dates(spark, root).select("fecha", *[c.alias(n) for n, c in _parts(F.col("fecha")).items()])


def weekday_name(spark: SparkSession, root: str) -> DataFrame:
    """Spanish weekday name of every business date in the sales fact."""
    return _fact_dates(spark, root).select("fecha", _weekday_name(F.col("fecha")).alias("nombre_dia"))


def weekday_number(spark: SparkSession, root: str) -> DataFrame:
    """Weekday number, Monday 1 to Sunday 7, of every business date in the sales fact."""
    return _fact_dates(spark, root).select("fecha", _weekday_number(F.col("fecha")).alias("numero_dia_semana"))


def month_label(spark: SparkSession, root: str) -> DataFrame:
    """The marts' month label and the full month name of every business date in the sales fact."""
    d = F.col("fecha")
    return _fact_dates(spark, root).select(
        "fecha", _month(d).alias("nombre_mes"), _month(d, "full").alias("nombre_mes_completo"))


_FACT_DATES = "(SELECT DISTINCT fecha FROM fact_ventas)"

DATE_PARTS_SQL = with_views(f"""
SELECT fecha, dayofmonth(fecha)::BIGINT AS dia, month(fecha)::BIGINT AS mes, year(fecha)::BIGINT AS anio
FROM {_FACT_DATES}
""", "fact_ventas")

WEEKDAY_NAME_SQL = with_views(f"""
SELECT fecha, ['Lunes','Martes','Miércoles','Jueves','Viernes','Sábado','Domingo'][isodow(fecha)] AS nombre_dia
FROM {_FACT_DATES}
""", "fact_ventas")

WEEKDAY_NUMBER_SQL = with_views(f"""
SELECT fecha, isodow(fecha)::BIGINT AS numero_dia_semana FROM {_FACT_DATES}
""", "fact_ventas")

MONTH_LABEL_SQL = with_views(f"""
SELECT fecha, CASE WHEN month(fecha) = 5 THEN 'Mayo' ELSE 'Junio' END AS nombre_mes,
       ['Enero','Febrero','Marzo','Abril','Mayo','Junio','Julio','Agosto','Septiembre','Octubre',
        'Noviembre','Diciembre'][month(fecha)] AS nombre_mes_completo
FROM {_FACT_DATES}
""", "fact_ventas")


def star_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Every sale with the attributes of its customer, product and branch (NULL when missing)."""
    star = Star(spark, root)
    return M.star_lookup(star.fact_ventas, [
        (star.stored_customers, "codigo_cliente", "codigo_cliente",
         {"tipo_negocio": "tipo_negocio", "provincia": "provincia", "ciudad": "ciudad"}),
        (star.stored_products, "SKU_codigo", "SKU_codigo", {"SKU_descripcion": "SKU_descripcion"}),
        (star.stored_branches, "codigo_sucursal", "codigo_sucursal", {"distribuidor": "distribuidor"}),
    ])


STAR_LOOKUP_SQL = with_views("""
SELECT v.*, c.tipo_negocio, c.provincia, c.ciudad, p.SKU_descripcion, s.distribuidor
FROM fact_ventas v
LEFT JOIN dim_cliente c ON v.codigo_cliente = c.codigo_cliente
LEFT JOIN dim_producto p ON v.SKU_codigo = p.SKU_codigo
LEFT JOIN dim_sucursal s ON v.codigo_sucursal = s.codigo_sucursal
""", "fact_ventas", "dim_cliente", "dim_producto", "dim_sucursal")


def sales_with_stock(spark: SparkSession, root: str) -> DataFrame:
    """Every sale with each same-day stock count of its branch and SKU."""
    star = Star(spark, root)
    return M.sales_with_stock(star.fact_ventas, star.fact_stock)


SALES_WITH_STOCK_SQL = with_views("""
SELECT v.*, s.Stock_unidades FROM fact_ventas v
LEFT JOIN fact_stock s ON v.codigo_sucursal = s.codigo_sucursal AND v.SKU_codigo = s.SKU_codigo
                      AND v.fecha = s.fecha
""", "fact_ventas", "fact_stock")
