"""Sales analytics over the sales fact and the kept raw sales lines.

Every metric is a grouped aggregate, so Spark combines map-side before the
shuffle: a hot key (the national chain customer) sends one partial row per
map task, not its lines. Rankings run on the aggregated rows; top-k filters
are planned as a partial ``WindowGroupLimit`` before the shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart.functions.calendar import weekday_number
from salesmart.operators.marts import star_lookup


def _sum_or_zero(c: str) -> Column:
    """Sum ignoring NULLs, 0 when every input is NULL."""
    return F.coalesce(F.sum(c), F.lit(0))


def _as_date(value) -> Column:
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)


def sales_summary(fact_ventas: DataFrame) -> DataFrame:
    """Per business date: lines, units, amount and distinct customers."""
    return fact_ventas.groupBy("fecha").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("venta_unidades").cast("bigint").alias("units"),
        F.sum("venta_importe").alias("amount"),
        F.countDistinct("codigo_cliente").alias("customers"),
    )


def daily_sales_by_distributor(kept: DataFrame) -> DataFrame:
    """Per distributor and day: lines, units, amount, customers and SKUs sold."""
    return kept.groupBy("distribuidor", "fecha").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("venta_unidades").cast("bigint").alias("units"),
        F.sum("venta_importe").alias("amount"),
        F.countDistinct("codigo_cliente").alias("customers"),
        F.countDistinct("SKU_codigo").alias("skus"),
    )


def monthly_growth_by_distributor(kept: DataFrame) -> DataFrame:
    """Monthly amount per distributor, the previous calendar month's amount and growth."""
    monthly = kept.groupBy("distribuidor", F.trunc("fecha", "month").alias("month")).agg(
        _sum_or_zero("venta_importe").alias("amount")
    )
    prev = monthly.select(
        "distribuidor",
        F.add_months("month", 1).alias("month"),
        F.col("amount").alias("prev_amount"),
    )
    out = monthly.join(prev, ["distribuidor", "month"], "left")
    growth = F.when(
        F.col("prev_amount").isNull() | (F.col("prev_amount") == 0), F.lit(None)
    ).otherwise(F.col("amount") / F.col("prev_amount") - 1)
    return out.select("distribuidor", "month", "amount", "prev_amount", growth.alias("growth"))


def top_skus_by_distributor_month(kept: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` SKUs with the highest amount per distributor and month."""
    per_sku = (
        kept.where(F.col("SKU_codigo").isNotNull())
        .groupBy("distribuidor", F.trunc("fecha", "month").alias("month"), "SKU_codigo")
        .agg(_sum_or_zero("venta_importe").alias("amount"),
             _sum_or_zero("venta_unidades").alias("units"))
    )
    w = Window.partitionBy("distribuidor", "month").orderBy(
        F.col("amount").desc(), F.col("SKU_codigo").asc()
    )
    return (
        per_sku.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("distribuidor", "month", "rank", "SKU_codigo", "amount", "units")
    )


def top_customers_by_distributor(kept: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` customers with the highest amount over the whole period, per distributor."""
    per_customer = (
        kept.where(F.col("codigo_cliente").isNotNull())
        .groupBy("distribuidor", "codigo_cliente")
        .agg(_sum_or_zero("venta_importe").alias("amount"),
             F.count(F.lit(1)).alias("lines"),
             F.countDistinct("fecha").alias("days"))
    )
    w = Window.partitionBy("distribuidor").orderBy(
        F.col("amount").desc(), F.col("codigo_cliente").asc()
    )
    return (
        per_customer.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("distribuidor", "rank", "codigo_cliente", "amount", "lines", "days")
    )


def customer_rfm(fact_ventas: DataFrame, as_of="2025-08-31") -> DataFrame:
    """Recency, frequency and monetary value per customer across distributors."""
    return (
        fact_ventas.where(F.col("codigo_cliente").isNotNull())
        .groupBy("codigo_cliente")
        .agg(F.max("fecha").alias("last_purchase"),
             F.countDistinct("fecha").alias("frequency"),
             _sum_or_zero("venta_importe").alias("monetary"))
        .select("codigo_cliente", "last_purchase",
                F.datediff(_as_date(as_of), F.col("last_purchase")).alias("recency_days"),
                "frequency", "monetary")
    )


def sku_abc_classification(kept: DataFrame) -> DataFrame:
    """Pareto class of each SKU within its distributor by share of amount.

    The running share is a window over one distributor's SKUs; that set is
    bounded by the catalogue, not by the number of sales lines.
    """
    per_sku = (
        kept.where(F.col("SKU_codigo").isNotNull())
        .groupBy("distribuidor", "SKU_codigo")
        .agg(F.sum("venta_importe").alias("amount"))
        .where(F.col("amount") > 0)
    )
    total = Window.partitionBy("distribuidor")
    running = total.orderBy(F.col("amount").desc(), F.col("SKU_codigo").asc()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    shared = per_sku.withColumn("share", F.col("amount") / F.sum("amount").over(total))
    ranked = shared.withColumn("cum_share", F.sum("share").over(running))
    before = F.col("cum_share") - F.col("share")
    abc = F.when(before < 0.80, "A").when(before < 0.95, "B").otherwise("C")
    return ranked.select("distribuidor", "SKU_codigo", "amount", "share", "cum_share",
                         abc.alias("abc"))


def sales_cube_geo_business(fact_ventas: DataFrame, dim_cliente: DataFrame,
                            dim_sucursal: DataFrame) -> DataFrame:
    """Totals by distributor, province and business type with every subtotal.

    The dimensions a marketing-mart row would carry come from the customer
    (province, business type) and the branch (distributor); both have one
    row per key, so the lines can be summed per (customer, branch) first.
    The joins and the cube's grouping-set expansion then work on those
    partial sums, which are bounded by the customer-branch pairs rather than
    by the number of sales lines; every measure is additive, so the totals
    are unchanged.
    """
    partial = fact_ventas.groupBy("codigo_cliente", "codigo_sucursal").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("venta_unidades").alias("units"),
        F.sum("venta_importe").alias("amount"),
    )
    wide = star_lookup(partial, [
        (dim_cliente, "codigo_cliente", "codigo_cliente",
         {"tipo_negocio": "tipo_negocio", "provincia": "provincia"}),
        (dim_sucursal, "codigo_sucursal", "codigo_sucursal", {"distribuidor": "distribuidor"}),
    ])
    cube = wide.cube("distribuidor", "provincia", "tipo_negocio").agg(
        F.grouping_id().alias("level"),
        F.sum("lines").alias("lines"),
        F.sum("units").cast("bigint").alias("units"),
        F.sum("amount").alias("amount"),
    )
    return cube.select("distribuidor", "provincia", "tipo_negocio",
                       F.col("level").cast("int").alias("level"), "lines", "units", "amount")


def payment_terms(c: Column) -> Column:
    """Payment terms code, trimmed and upper-cased so 'ctd ' and 'CTD' agree."""
    return F.upper(F.trim(c))


def payment_terms_mix(kept: DataFrame) -> DataFrame:
    """Share of each distributor's amount by payment terms."""
    per_terms = kept.groupBy(
        "distribuidor", payment_terms(F.col("condicion_venta")).alias("condicion_venta")
    ).agg(F.count(F.lit(1)).alias("lines"), _sum_or_zero("venta_importe").alias("amount"))
    total = F.sum("amount").over(Window.partitionBy("distribuidor"))
    share = F.when(total == 0, F.lit(None)).otherwise(F.col("amount") / total)
    return per_terms.select("distribuidor", "condicion_venta", "lines", "amount",
                            share.alias("share"))


def weekday_sales_profile(fact_ventas: DataFrame, dim_cliente: DataFrame) -> DataFrame:
    """Share of units sold on each weekday, per business type.

    Lines are summed per (customer, weekday) before the business type is
    looked up, so the join with the customer dimension sees at most seven
    rows per customer however many lines they have.
    """
    partial = fact_ventas.groupBy(
        "codigo_cliente", weekday_number(F.col("fecha")).alias("numero_dia_semana")
    ).agg(F.count(F.lit(1)).alias("lines"), F.sum("venta_unidades").alias("units"))
    wide = star_lookup(partial, [
        (dim_cliente, "codigo_cliente", "codigo_cliente", {"tipo_negocio": "tipo_negocio"}),
    ])
    per_day = wide.groupBy("tipo_negocio", "numero_dia_semana").agg(
        F.sum("lines").alias("lines"), _sum_or_zero("units").alias("units")
    )
    total = F.sum("units").over(Window.partitionBy("tipo_negocio"))
    share = F.when(total == 0, F.lit(None)).otherwise(F.col("units") / total)
    return per_day.select("tipo_negocio", "numero_dia_semana", "lines", "units",
                          share.alias("share"))


def customer_churn_flags(fact_ventas: DataFrame, as_of="2025-08-31") -> DataFrame:
    """Customers who bought in the ninety days before the last thirty but not in those thirty."""
    as_of_c = _as_date(as_of)
    recent_start = F.date_sub(as_of_c, 29)
    prior_start = F.date_sub(as_of_c, 119)
    d = F.col("fecha")
    in_recent = (d >= recent_start) & (d <= as_of_c)
    in_prior = (d >= prior_start) & (d < recent_start)
    per_customer = (
        fact_ventas.where(F.col("codigo_cliente").isNotNull() & (d >= prior_start) & (d <= as_of_c))
        .groupBy("codigo_cliente")
        .agg(F.max("fecha").alias("last_purchase"),
             F.count_if(in_recent).alias("recent_lines"),
             F.count_if(in_prior).alias("prior_lines"))
    )
    return per_customer.withColumn(
        "churned", (F.col("recent_lines") == 0) & (F.col("prior_lines") > 0)
    )


def new_customers_by_month(dim_cliente: DataFrame) -> DataFrame:
    """Sign-ups per month of fecha_alta and business type."""
    return (
        dim_cliente.where(F.col("fecha_alta").isNotNull())
        .groupBy(F.trunc("fecha_alta", "month").alias("month"), "tipo_negocio")
        .agg(F.count(F.lit(1)).alias("new_customers"))
    )


def debt_by_distributor(raw_master: DataFrame) -> DataFrame:
    """Overdue debt per distributor from each customer's latest snapshot there.

    The latest snapshot per (distributor, customer) is a max over a struct,
    an aggregate that combines map-side, so a customer present in every
    file costs one partial row per task.
    """
    latest = (
        raw_master.where(F.col("codigo_cliente").isNotNull())
        .groupBy("distribuidor", "codigo_cliente")
        .agg(F.max(F.struct(
            F.col("fecha"),
            F.coalesce(F.col("deuda_vencida").isNotNull(), F.lit(False)).alias("has_debt"),
            F.col("deuda_vencida"),
        )).alias("s"))
        .select("distribuidor", "codigo_cliente", F.col("s.deuda_vencida").alias("debt"))
    )
    return latest.groupBy("distribuidor").agg(
        F.count(F.lit(1)).alias("customers"),
        F.count_if(F.col("debt") > 0).alias("debtors"),
        F.coalesce(F.sum(F.when(F.col("debt") > 0, F.col("debt"))), F.lit(0.0)).alias("total_debt"),
        F.max("debt").alias("max_debt"),
    )


def duplicate_customer_records(raw_master: DataFrame) -> DataFrame:
    """Tax ids registered under two or more customer codes."""
    pairs = (
        raw_master.where(F.col("cuit").isNotNull() & F.col("codigo_cliente").isNotNull())
        .select("cuit", "codigo_cliente", "distribuidor")
        .distinct()
    )
    return (
        pairs.groupBy("cuit")
        .agg(F.sort_array(F.collect_set("codigo_cliente")).alias("codes"),
             F.countDistinct("distribuidor").alias("distributors"))
        .where(F.size("codes") >= 2)
    )


def visit_day_compliance(fact_ventas: DataFrame, dim_cliente_visits: DataFrame) -> DataFrame:
    """Share of each customer's purchase days that fall on their scheduled visit weekday.

    ``dim_cliente_visits`` holds codigo_cliente and dia_visita (1 = Monday to
    7 = Sunday) from the customer's current master row. A purchase day is a
    distinct (customer, fecha) in the sales fact.
    """
    days = (
        fact_ventas.where(F.col("codigo_cliente").isNotNull())
        .select("codigo_cliente", "fecha").distinct()
    )
    joined = days.join(dim_cliente_visits, "codigo_cliente", "inner")
    on_day = weekday_number(F.col("fecha")) == F.col("dia_visita")
    return (
        joined.groupBy("codigo_cliente", "dia_visita")
        .agg(F.count(F.lit(1)).alias("purchase_days"),
             F.count_if(on_day).alias("visit_day_purchases"))
        .withColumn("share", F.col("visit_day_purchases") / F.col("purchase_days"))
    )


def visit_days(raw_master: DataFrame) -> DataFrame:
    """Each customer's scheduled visit weekday from their latest master snapshot.

    ``dias_visita`` is ``01`` (Monday) to ``07`` (Sunday). The latest
    snapshot with a readable value wins; ties go to the smaller day.
    """
    day = F.col("dias_visita").try_cast("int")
    valid = raw_master.where(
        F.col("codigo_cliente").isNotNull() & day.between(1, 7) & F.col("fecha").isNotNull()
    )
    latest = valid.groupBy("codigo_cliente").agg(
        F.max(F.struct(F.col("fecha"), (-day).alias("neg_day"))).alias("s")
    )
    return latest.select("codigo_cliente", (-F.col("s.neg_day")).cast("bigint").alias("dia_visita"))
