"""Raw tables to the star schema: two facts and four dimensions.

Dimensions keep one row per natural key, chosen by a fixed order so reruns
give the same rows. Top-1 per key is ``row_number() == 1``, which Spark plans
with a partial ``WindowGroupLimit`` before the shuffle: each map task keeps
one row per key, so a key holding a third of the rows still moves only one
row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart import schemas
from salesmart.functions.calendar import date_parts, weekday_name


def keep_sale(units: Column, amount: Column) -> Column:
    """Three-valued ``units <> 0 OR amount <> 0``: a NULL result drops the line."""
    return F.coalesce((units != 0) | (amount != 0), F.lit(False))


def fact_ventas(raw_sales: DataFrame) -> DataFrame:
    """Sales lines with units or amount non-zero; the path date is the fact date."""
    return raw_sales.where(
        keep_sale(F.col("venta_unidades"), F.col("venta_importe"))
    ).select(*schemas.FACT_VENTAS)


def kept_sales(raw_sales: DataFrame) -> DataFrame:
    """Raw sales rows that pass the fact filter, keeping distribuidor and all columns."""
    return raw_sales.where(keep_sale(F.col("venta_unidades"), F.col("venta_importe")))


def fact_stock(raw_stock: DataFrame) -> DataFrame:
    """Stock snapshots as delivered: zero, NULL and repeated keys all stay."""
    return raw_stock.select(*schemas.FACT_STOCK)


def latest_per_key(df: DataFrame, key: str, order: list[Column]) -> DataFrame:
    """The first row per ``key`` under ``order``; NULL keys form one group."""
    w = Window.partitionBy(key).orderBy(*order)
    return df.withColumn("_rank", F.row_number().over(w)).where("_rank = 1").drop("_rank")


def dim_cliente(raw_master: DataFrame) -> DataFrame:
    """One row per customer: latest sign-up date, then latest snapshot, then smallest values."""
    order = [F.col("fecha_alta").desc_nulls_last(), F.col("fecha").desc_nulls_last()]
    order += [F.col(c).asc_nulls_last() for c in schemas.DIM_CLIENTE[1:]]
    picked = latest_per_key(
        raw_master.select(*schemas.DIM_CLIENTE, "fecha"), "codigo_cliente", order
    )
    return picked.select(*schemas.DIM_CLIENTE)


def dim_producto(raw_stock: DataFrame) -> DataFrame:
    """Description and unit of each SKU from its latest stock row.

    A catalogue has few distinct descriptions, so each one's latest date is found
    first. Only those are then sorted, not every stock row.
    """
    order = [
        F.col("fecha").desc_nulls_last(),
        F.col("SKU_descripcion").asc_nulls_last(),
        F.col("unidad").asc_nulls_last(),
    ]
    described = raw_stock.groupBy(*schemas.DIM_PRODUCTO).agg(F.max("fecha").alias("fecha"))
    picked = latest_per_key(described, "SKU_codigo", order)
    return picked.select(*schemas.DIM_PRODUCTO)


def dim_sucursal(raw_master: DataFrame) -> DataFrame:
    """Address, coordinates and distributor of each branch from its latest master row."""
    order = [F.col("fecha").desc_nulls_last()]
    order += [F.col(c).asc_nulls_last() for c in schemas.DIM_SUCURSAL[1:]]
    picked = latest_per_key(
        raw_master.select(*schemas.DIM_SUCURSAL, "fecha"), "codigo_sucursal", order
    )
    return picked.select(*schemas.DIM_SUCURSAL)


def dim_fecha(raw_sales: DataFrame) -> DataFrame:
    """One row per distinct business date of raw sales, zero-sale days included."""
    days = raw_sales.select("fecha").distinct()
    d = F.col("fecha")
    return days.select("fecha", *[c.alias(n) for n, c in date_parts(d).items()],
                       weekday_name(d).alias("nombre_dia"))
