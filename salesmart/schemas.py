"""Column contracts of the feeds and of every stored table.

Spanish table and column names are the data contract; column order is part
of it. Each feed is described once, so one reader serves all three.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# Value columns of each feed as delivered, in file order.
SALES_COLUMNS = (
    ("codigo_sucursal", T.LongType()),
    ("codigo_cliente", T.LongType()),
    ("fecha_cierre_comercial", T.DateType()),
    ("SKU_codigo", T.StringType()),
    ("venta_unidades", T.LongType()),
    ("venta_importe", T.DoubleType()),
    ("condicion_venta", T.StringType()),
)

STOCK_COLUMNS = (
    ("codigo_sucursal", T.LongType()),
    ("fecha_cierre_comercial", T.DateType()),
    ("SKU_codigo", T.StringType()),
    ("SKU_descripcion", T.StringType()),
    ("Stock_unidades", T.LongType()),
    ("unidad", T.StringType()),
)

MASTER_COLUMNS = (
    ("codigo_sucursal", T.LongType()),
    ("codigo_cliente", T.LongType()),
    ("ciudad", T.StringType()),
    ("provincia", T.StringType()),
    ("estado", T.StringType()),
    ("nombre_cliente", T.StringType()),
    ("cuit", T.LongType()),
    ("razon_social", T.StringType()),
    ("direccion", T.StringType()),
    ("dias_visita", T.StringType()),
    ("telefono", T.StringType()),
    ("fecha_alta", T.DateType()),
    ("fecha_baja", T.StringType()),
    ("lat", T.DoubleType()),
    ("long", T.DoubleType()),
    ("condicion_venta", T.StringType()),
    ("deuda_vencida", T.DoubleType()),
    ("tipo_negocio", T.StringType()),
)

# Lineage columns that the raw loaders add from each object's path.
LINEAGE_COLUMNS = (("distribuidor", T.StringType()), ("fecha", T.DateType()))


@dataclass(frozen=True)
class FeedSpec:
    """A delivered feed: its short name, table names, drop folder and columns."""

    name: str
    feed_table: str
    raw_table: str
    folder: str
    columns: tuple

    @property
    def value_names(self) -> list[str]:
        return [c for c, _ in self.columns]

    @property
    def raw_names(self) -> list[str]:
        return self.value_names + [c for c, _ in LINEAGE_COLUMNS]

    def value_schema(self) -> T.StructType:
        return T.StructType([T.StructField(c, t, True) for c, t in self.columns])

    def raw_schema(self) -> T.StructType:
        return T.StructType(
            [T.StructField(c, t, True) for c, t in self.columns + LINEAGE_COLUMNS]
        )


SALES = FeedSpec(
    "ventas", "ventas_feed", "archivos_ventaclientes", "Archivos_VentaClientes", SALES_COLUMNS
)
STOCK = FeedSpec("stock", "stock_feed", "archivos_stock", "Archivos_Stock", STOCK_COLUMNS)
MASTER = FeedSpec(
    "maestro", "maestro_feed", "archivos_maestro", "Archivos_Maestro", MASTER_COLUMNS
)
FEEDS = (SALES, STOCK, MASTER)

# Output columns of the warehouse tables, in contract order.
FACT_VENTAS = [
    "codigo_cliente", "SKU_codigo", "fecha", "codigo_sucursal",
    "venta_unidades", "venta_importe", "condicion_venta",
]
FACT_STOCK = ["codigo_sucursal", "SKU_codigo", "fecha", "Stock_unidades"]
DIM_CLIENTE = [
    "codigo_cliente", "nombre_cliente", "tipo_negocio", "provincia", "ciudad",
    "razon_social", "fecha_alta", "deuda_vencida", "estado",
]
DIM_PRODUCTO = ["SKU_codigo", "SKU_descripcion", "unidad"]
DIM_FECHA = ["fecha", "dia", "mes", "anio", "nombre_dia"]
DIM_SUCURSAL = ["codigo_sucursal", "direccion", "lat", "long", "distribuidor"]

DM_MARKETING = [
    "codigo_cliente", "SKU_codigo", "SKU_descripcion", "fecha", "nombre_dia",
    "numero_dia_semana", "nombre_mes", "unidad", "tipo_negocio", "distribuidor",
    "provincia", "ciudad", "venta_unidades", "venta_importe", "condicion_venta", "estado",
]
DM_LOGISTICA = [
    "codigo_sucursal", "fecha", "nombre_dia", "nombre_mes", "provincia", "ciudad",
    "razon_social", "direccion", "distribuidor", "long", "lat", "tipo_negocio",
    "venta_unidades",
]
DM_FINANZAS = [
    "codigo_sucursal", "SKU_codigo", "fecha", "nombre_dia", "numero_dia_semana",
    "nombre_mes", "tipo_negocio", "SKU_descripcion", "Stock_unidades", "distribuidor",
    "unidad", "venta_unidades", "venta_importe", "condicion_venta", "deuda_vencida",
]
