"""Reference SQL, in DuckDB's dialect, for the raw, warehouse and mart tables.

Each constant states in plain SQL what one table holds, over the feed tables
registered as views under their own names. The test suite runs the same
questions through the Spark jobs and through these statements and compares
the answers. :func:`with_views` prefixes a statement with the tables it
reads, in dependency order.
"""

from __future__ import annotations

_PATH_DISTRIBUTOR = "coalesce(nullif(regexp_extract(f.archivo, 'Distribuidor_[0-9]+'), ''), 'Desconocido')"
_PATH_DATE = (
    "try_strptime(regexp_extract(f.archivo, '([0-9]{4})[-_]?([0-9]{2})[-_]?([0-9]{2})', 1) || "
    "regexp_extract(f.archivo, '([0-9]{4})[-_]?([0-9]{2})[-_]?([0-9]{2})', 2) || "
    "regexp_extract(f.archivo, '([0-9]{4})[-_]?([0-9]{2})[-_]?([0-9]{2})', 3), '%Y%m%d')::DATE"
)


def _raw_sql(feed: str, columns: str) -> str:
    return f"""
SELECT {columns}, {_PATH_DISTRIBUTOR} AS distribuidor, {_PATH_DATE} AS fecha
FROM {feed} f
JOIN (SELECT archivo, max(recibido) AS recibido FROM {feed}
      WHERE archivo LIKE '%.csv' GROUP BY archivo) l
  ON f.archivo = l.archivo AND f.recibido = l.recibido
"""


RAW_VENTAS_SQL = _raw_sql(
    "ventas_feed",
    "codigo_sucursal, codigo_cliente, fecha_cierre_comercial, SKU_codigo, venta_unidades, "
    "venta_importe, condicion_venta",
)
RAW_STOCK_SQL = _raw_sql(
    "stock_feed",
    "codigo_sucursal, fecha_cierre_comercial, SKU_codigo, SKU_descripcion, Stock_unidades, unidad",
)
RAW_MAESTRO_SQL = _raw_sql(
    "maestro_feed",
    "codigo_sucursal, codigo_cliente, ciudad, provincia, estado, nombre_cliente, cuit, "
    "razon_social, direccion, dias_visita, telefono, fecha_alta, fecha_baja, lat, long, "
    "condicion_venta, deuda_vencida, tipo_negocio",
)

KEPT_SALES_SQL = """
SELECT * FROM raw_ventas WHERE coalesce(venta_unidades <> 0 OR venta_importe <> 0, false)
"""

FACT_VENTAS_SQL = """
SELECT codigo_cliente, SKU_codigo, fecha, codigo_sucursal, venta_unidades, venta_importe,
       condicion_venta
FROM raw_ventas WHERE venta_unidades <> 0 OR venta_importe <> 0
"""

FACT_STOCK_SQL = "SELECT codigo_sucursal, SKU_codigo, fecha, Stock_unidades FROM raw_stock"

DIM_CLIENTE_SQL = """
SELECT codigo_cliente, nombre_cliente, tipo_negocio, provincia, ciudad, razon_social,
       fecha_alta, deuda_vencida, estado
FROM (SELECT *, row_number() OVER (PARTITION BY codigo_cliente ORDER BY
        fecha_alta DESC NULLS LAST, fecha DESC NULLS LAST, nombre_cliente NULLS LAST,
        tipo_negocio NULLS LAST, provincia NULLS LAST, ciudad NULLS LAST,
        razon_social NULLS LAST, fecha_alta NULLS LAST, deuda_vencida NULLS LAST,
        estado NULLS LAST) AS rn
      FROM raw_maestro)
WHERE rn = 1
"""

DIM_PRODUCTO_SQL = """
SELECT SKU_codigo, SKU_descripcion, unidad
FROM (SELECT *, row_number() OVER (PARTITION BY SKU_codigo ORDER BY fecha DESC NULLS LAST,
        SKU_descripcion NULLS LAST, unidad NULLS LAST) AS rn FROM raw_stock)
WHERE rn = 1
"""

DIM_SUCURSAL_SQL = """
SELECT codigo_sucursal, direccion, lat, long, distribuidor
FROM (SELECT *, row_number() OVER (PARTITION BY codigo_sucursal ORDER BY fecha DESC NULLS LAST,
        direccion NULLS LAST, lat NULLS LAST, long NULLS LAST, distribuidor NULLS LAST) AS rn
      FROM raw_maestro)
WHERE rn = 1
"""

_WEEKDAY = "['Lunes','Martes','Miércoles','Jueves','Viernes','Sábado','Domingo'][isodow({d})]"
_MONTH_LABEL = "CASE WHEN month({d}) = 5 THEN 'Mayo' ELSE 'Junio' END"

DIM_FECHA_SQL = f"""
SELECT fecha, dayofmonth(fecha)::BIGINT AS dia, month(fecha)::BIGINT AS mes,
       year(fecha)::BIGINT AS anio, {_WEEKDAY.format(d='fecha')} AS nombre_dia
FROM (SELECT DISTINCT fecha FROM raw_ventas)
"""

DM_MARKETING_SQL = f"""
SELECT v.codigo_cliente, p.SKU_codigo, p.SKU_descripcion, v.fecha,
       {_WEEKDAY.format(d='v.fecha')} AS nombre_dia, isodow(v.fecha)::BIGINT AS numero_dia_semana,
       {_MONTH_LABEL.format(d='v.fecha')} AS nombre_mes, p.unidad, c.tipo_negocio,
       s.distribuidor, c.provincia, c.ciudad, v.venta_unidades, v.venta_importe,
       v.condicion_venta, c.estado
FROM fact_ventas v
LEFT JOIN dim_cliente c ON v.codigo_cliente = c.codigo_cliente
LEFT JOIN dim_producto p ON v.SKU_codigo = p.SKU_codigo
LEFT JOIN dim_sucursal s ON v.codigo_sucursal = s.codigo_sucursal
"""

DM_LOGISTICA_SQL = f"""
SELECT s.codigo_sucursal, v.fecha, {_WEEKDAY.format(d='v.fecha')} AS nombre_dia,
       {_MONTH_LABEL.format(d='v.fecha')} AS nombre_mes, c.provincia, c.ciudad, c.razon_social,
       s.direccion, s.distribuidor, s.long, s.lat, c.tipo_negocio, v.venta_unidades
FROM fact_ventas v
LEFT JOIN dim_cliente c ON v.codigo_cliente = c.codigo_cliente
LEFT JOIN dim_sucursal s ON v.codigo_sucursal = s.codigo_sucursal
"""

DM_FINANZAS_SQL = f"""
SELECT v.codigo_sucursal, p.SKU_codigo, v.fecha, {_WEEKDAY.format(d='v.fecha')} AS nombre_dia,
       isodow(v.fecha)::BIGINT AS numero_dia_semana, {_MONTH_LABEL.format(d='v.fecha')} AS nombre_mes,
       c.tipo_negocio, p.SKU_descripcion, st.Stock_unidades, s.distribuidor, p.unidad,
       v.venta_unidades, v.venta_importe, v.condicion_venta, c.deuda_vencida
FROM fact_ventas v
LEFT JOIN fact_stock st ON v.codigo_sucursal = st.codigo_sucursal
     AND v.SKU_codigo = st.SKU_codigo AND v.fecha = st.fecha
LEFT JOIN dim_cliente c ON v.codigo_cliente = c.codigo_cliente
LEFT JOIN dim_producto p ON v.SKU_codigo = p.SKU_codigo
LEFT JOIN dim_sucursal s ON v.codigo_sucursal = s.codigo_sucursal
"""

# Derived tables in dependency order, with what each reads.
VIEWS = {
    "raw_ventas": (RAW_VENTAS_SQL, ()),
    "raw_stock": (RAW_STOCK_SQL, ()),
    "raw_maestro": (RAW_MAESTRO_SQL, ()),
    "kept_sales": (KEPT_SALES_SQL, ("raw_ventas",)),
    "fact_ventas": (FACT_VENTAS_SQL, ("raw_ventas",)),
    "fact_stock": (FACT_STOCK_SQL, ("raw_stock",)),
    "dim_cliente": (DIM_CLIENTE_SQL, ("raw_maestro",)),
    "dim_producto": (DIM_PRODUCTO_SQL, ("raw_stock",)),
    "dim_sucursal": (DIM_SUCURSAL_SQL, ("raw_maestro",)),
    "dim_fecha": (DIM_FECHA_SQL, ("raw_ventas",)),
    "dm_marketing": (DM_MARKETING_SQL, ("fact_ventas", "dim_cliente", "dim_producto", "dim_sucursal")),
    "dm_logistica": (DM_LOGISTICA_SQL, ("fact_ventas", "dim_cliente", "dim_sucursal")),
    "dm_finanzas": (DM_FINANZAS_SQL, ("fact_ventas", "fact_stock", "dim_cliente", "dim_producto",
                                      "dim_sucursal")),
}


def with_views(body: str, *needs: str) -> str:
    """``body`` prefixed with CTEs for the derived tables it reads."""
    ordered: list[str] = []

    def visit(name: str) -> None:
        if name in ordered:
            return
        for dep in VIEWS[name][1]:
            visit(dep)
        ordered.append(name)

    for n in needs:
        visit(n)
    if not ordered:
        return body
    ctes = ",\n".join(f"{n} AS ({VIEWS[n][0]})" for n in ordered)
    stripped = body.lstrip()
    if stripped[:5].upper() == "WITH ":
        return f"WITH {ctes},\n{stripped[5:]}"
    return f"WITH {ctes}\n{body}"


def view_sql(name: str) -> str:
    """The whole statement for one derived table."""
    return with_views(f"SELECT * FROM {name}", name)
