"""Star schema to the three published marts.

Every mart is driven by ``fact_ventas`` with left outer equi-joins, so a sale
never disappears: orphan and NULL keys keep their row and get NULL
attributes. Dimension sides are pruned to the columns a mart needs before
the join. A small dimension is broadcast. A larger one is hashed partition by
partition, so the sales stream past it unsorted, and AQE splits the partition of
a hot key (the national chain customer holds about a tenth of all lines).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart import schemas
from salesmart.functions.calendar import month_label, weekday_name, weekday_number
from salesmart.operators.lookups import is_small

# Largest dimension, in rows, that is sent whole to the tasks that read sales.
SMALL_DIMENSION = 150_000

# What each mart takes from a dimension, by the key that leads there.
CUSTOMER, PRODUCT, BRANCH = "codigo_cliente", "SKU_codigo", "codigo_sucursal"
MART_ATTRIBUTES = {
    "dm_marketing": {
        CUSTOMER: ["tipo_negocio", "provincia", "ciudad", "estado"],
        PRODUCT: ["SKU_codigo", "SKU_descripcion", "unidad"],
        BRANCH: ["distribuidor"],
    },
    "dm_logistica": {
        CUSTOMER: ["provincia", "ciudad", "razon_social", "tipo_negocio"],
        BRANCH: ["codigo_sucursal", "direccion", "distribuidor", "long", "lat"],
    },
    "dm_finanzas": {
        CUSTOMER: ["tipo_negocio", "deuda_vencida"],
        PRODUCT: ["SKU_codigo", "SKU_descripcion", "unidad"],
        BRANCH: ["distribuidor"],
    },
}


def _attributes(mart: str, key: str) -> dict[str, str]:
    return {name: name for name in MART_ATTRIBUTES[mart][key]}


def star_lookup(fact: DataFrame, lookups: list[tuple[DataFrame, str, str, dict]],
                arrange: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Left-join ``fact`` to dimensions.

    Each lookup is ``(dim, fact_key, dim_key, columns)`` where ``columns`` maps
    a dimension column to its output name. Keys match by plain equality, so a
    NULL key matches nothing. Dimensions are counted, so they should be stored.

    ``arrange`` may deal the rows out anew, say for writing. It gets them after
    the joins that shuffle them, when small dimensions have yet to widen them.
    """
    sides = []
    for i, (dim, fact_key, dim_key, columns) in enumerate(lookups):
        side = dim.select(F.col(dim_key).alias(f"_k{i}"), *[F.col(c).alias(n) for c, n in columns.items()])
        sides.append((side, fact_key, f"_k{i}", is_small(dim, SMALL_DIMENSION)))

    def joined(rows: DataFrame, small: bool) -> DataFrame:
        for side, fact_key, k, fits in sides:
            if fits == small:
                side = F.broadcast(side) if small else side.hint("shuffle_hash")
                rows = rows.join(side, rows[fact_key] == side[k], "left").drop(k)
        return rows

    wide = joined(fact, small=False)
    wide = joined(arrange(wide) if arrange else wide, small=True)
    return wide.select(*fact.columns, *[name for *_, columns in lookups for name in columns.values()])


def _calendar(fact: DataFrame, with_number: bool, month_names: str) -> DataFrame:
    d = F.col("fecha")
    cols = {"nombre_dia": weekday_name(d), "nombre_mes": month_label(d, month_names)}
    if with_number:
        cols["numero_dia_semana"] = weekday_number(d)
    return fact.withColumns(cols)


def dm_marketing(fact_ventas: DataFrame, dim_cliente: DataFrame, dim_producto: DataFrame,
                 dim_sucursal: DataFrame, month_names: str = "mart", keep: tuple[str, ...] = (),
                 arrange: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Each sale with product, customer and branch attributes and calendar labels.

    ``keep`` names further columns of the fact to carry along, and ``arrange`` deals
    out the rows as in :func:`star_lookup`; the other marts have both too.
    """
    wide = star_lookup(fact_ventas.withColumnRenamed("SKU_codigo", "_sku"), [
        (dim_cliente, CUSTOMER, CUSTOMER, _attributes("dm_marketing", CUSTOMER)),
        (dim_producto, "_sku", PRODUCT, _attributes("dm_marketing", PRODUCT)),
        (dim_sucursal, BRANCH, BRANCH, _attributes("dm_marketing", BRANCH)),
    ], arrange)
    return _calendar(wide, True, month_names).select(*schemas.DM_MARKETING, *keep)


def dm_logistica(fact_ventas: DataFrame, dim_cliente: DataFrame, dim_sucursal: DataFrame,
                 month_names: str = "mart", keep: tuple[str, ...] = (),
                 arrange: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Units sold with customer location and branch address and coordinates."""
    wide = star_lookup(fact_ventas.withColumnRenamed("codigo_sucursal", "_branch"), [
        (dim_cliente, CUSTOMER, CUSTOMER, _attributes("dm_logistica", CUSTOMER)),
        (dim_sucursal, "_branch", BRANCH, _attributes("dm_logistica", BRANCH)),
    ], arrange)
    return _calendar(wide, False, month_names).select(*schemas.DM_LOGISTICA, *keep)


def sales_with_stock(fact_ventas: DataFrame, fact_stock: DataFrame) -> DataFrame:
    """Each sale with every same-day stock row of its branch and SKU; no carry-forward.

    Both sides are large, so this is the one shuffle join of two facts. It
    runs first, on narrow rows, before the dimension lookups widen them. The
    stock side grows with the data, so it is never broadcast: a sort-merge
    join is requested, and AQE splits any skewed (branch, SKU, day) partition.
    """
    stock = fact_stock.hint("merge").select(
        F.col("codigo_sucursal").alias("_sb"), F.col("SKU_codigo").alias("_ss"),
        F.col("fecha").alias("_sf"), "Stock_unidades",
    )
    cond = (
        (F.col("codigo_sucursal") == F.col("_sb"))
        & (F.col("SKU_codigo") == F.col("_ss"))
        & (F.col("fecha") == F.col("_sf"))
    )
    return fact_ventas.join(stock, cond, "left").drop("_sb", "_ss", "_sf")


def dm_finanzas(fact_ventas: DataFrame, fact_stock: DataFrame, dim_cliente: DataFrame,
                dim_producto: DataFrame, dim_sucursal: DataFrame,
                month_names: str = "mart", keep: tuple[str, ...] = (),
                arrange: Callable[[DataFrame], DataFrame] | None = None) -> DataFrame:
    """Sales with same-day stock, payment terms, product and the customer's overdue debt.

    Stock is not deduplicated: a sale with k stock rows for its day gives k rows.
    """
    with_stock = sales_with_stock(fact_ventas, fact_stock).withColumnRenamed("SKU_codigo", "_sku")
    wide = star_lookup(with_stock, [
        (dim_cliente, CUSTOMER, CUSTOMER, _attributes("dm_finanzas", CUSTOMER)),
        (dim_producto, "_sku", PRODUCT, _attributes("dm_finanzas", PRODUCT)),
        (dim_sucursal, BRANCH, BRANCH, _attributes("dm_finanzas", BRANCH)),
    ], arrange)
    return _calendar(wide, True, month_names).select(*schemas.DM_FINANZAS, *keep)
