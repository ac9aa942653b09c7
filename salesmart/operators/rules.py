"""Retail rules applied to a user's tables.

Each rule gives the range that the business expects and flags rows that fall
outside it. All rules are column expressions: they add
columns to whatever rows they are given without any shuffle.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from salesmart.functions import rules as R
from salesmart.functions.lineage import distributor_number
from salesmart.operators.lookups import broadcast_if_small


def classify_product_type(products: DataFrame) -> DataFrame:
    """SKU_codigo and its product type from the description keywords."""
    return products.select("SKU_codigo", R.product_type(F.col("SKU_descripcion")).alias("product_type"))


def classify_product_tier(products: DataFrame) -> DataFrame:
    """SKU_codigo, its tier from description keywords, and the tier's price range."""
    tier = R.product_tier(F.col("SKU_descripcion"))
    return products.select("SKU_codigo", tier.alias("tier")).select(
        "SKU_codigo", "tier",
        R.tier_attribute(F.col("tier"), "price", 0).alias("price_lo"),
        R.tier_attribute(F.col("tier"), "price", 1).alias("price_hi"),
    )


def _season_columns(d: Column, description: Column) -> dict[str, Column]:
    return {"product_type": R.product_type(description), "season": R.season(d)}


def seasonal_factor(rows: DataFrame) -> DataFrame:
    """Adds product_type, southern-hemisphere season and the season x type demand factor."""
    out = rows.withColumns(_season_columns(F.col("fecha"), F.col("SKU_descripcion")))
    return out.withColumn(
        "seasonal_factor", R.seasonal_factor(F.col("season"), F.col("product_type"))
    )


def _exact_product(a: Column, b: Column) -> Column:
    """Product of two one-decimal factors, exact, as a double."""
    return (a.cast("decimal(4,2)") * b.cast("decimal(4,2)")).cast("double")


def demand_factors(rows: DataFrame) -> DataFrame:
    """Adds tier, business seasonality, tier seasonality and turnover."""
    out = rows.withColumn("tier", R.product_tier(F.col("SKU_descripcion")))
    biz = F.col("tipo_negocio")
    return out.withColumns({
        "business_factor": R.business_attribute(biz, "seasonality"),
        "product_factor": R.tier_attribute(F.col("tier"), "seasonality"),
        "turnover_factor": _exact_product(
            R.business_attribute(biz, "turnover"), R.tier_attribute(F.col("tier"), "turnover")
        ),
    })


def _factors(rows: DataFrame, multiplier: str) -> DataFrame:
    """Internal factor columns shared by the stock and sales bands.

    Keyword matches and lookups are materialised once as columns, and later
    expressions refer to those columns, so each CASE runs once per row.
    """
    desc, d = F.col("SKU_descripcion"), F.col("fecha")
    out = rows.withColumns({
        "_tier": R.product_tier(desc),
        "_ptype": R.product_type(desc),
        "_season": R.season(d),
        "_business_factor": R.business_attribute(F.col("tipo_negocio"), "seasonality"),
        "_mult": R.business_attribute(F.col("tipo_negocio"), multiplier),
    })
    return out.withColumn("_season_factor", R.seasonal_factor(F.col("_season"), F.col("_ptype")))


def _status(value: Column, lo: Column, hi: Column) -> Column:
    return (
        F.when(value.isNull(), F.lit(None))
        .when(value < lo, "below")
        .when(value > hi, "above")
        .otherwise("within")
    )


def _band(tier_range: str, non_unit: tuple[float, float]) -> tuple[Column, Column]:
    mult = F.col("_mult")
    is_unit = F.col("unidad") == F.lit("UNI")
    bounds = []
    for i in (0, 1):
        unit_bound = F.floor(
            R.tier_attribute(F.col("_tier"), tier_range, i) * mult
            * F.col("_season_factor") * F.col("_business_factor")
        )
        other = F.floor(F.lit(non_unit[i]) * mult)
        bounds.append(F.when(is_unit, unit_bound).otherwise(other).cast("bigint"))
    return bounds[0], bounds[1]


def stock_band(rows: DataFrame) -> DataFrame:
    """Adds the expected stock range and under/within/over flag of each row."""
    out = _factors(rows, "stock_mult")
    lo, hi = _band("stock", R.NON_UNIT_STOCK)
    out = out.withColumns({"stock_lo": lo, "stock_hi": hi})
    out = out.withColumn(
        "stock_status", _status(F.col("Stock_unidades"), F.col("stock_lo"), F.col("stock_hi"))
    )
    return out.select(*rows.columns, "stock_lo", "stock_hi", "stock_status")


def sales_band(rows: DataFrame) -> DataFrame:
    """Adds the expected daily units, capped by opening stock, and an unusual-sales flag."""
    out = _factors(rows, "sales_mult")
    lo, hi = _band("sales", R.NON_UNIT_SALES)
    stock = F.col("Stock_unidades")
    out = out.withColumns({"_lo": lo, "_hi": hi})
    out = out.withColumn(
        "sales_hi", F.when(stock.isNotNull(), F.least(F.col("_hi"), stock)).otherwise(F.col("_hi"))
    )
    out = out.withColumn("sales_lo", F.least(F.col("_lo"), F.col("sales_hi")))
    out = out.withColumn(
        "sales_status", _status(F.col("venta_unidades"), F.col("sales_lo"), F.col("sales_hi"))
    )
    cols = [c for c in rows.columns] + ["sales_lo", "sales_hi", "sales_status"]
    return out.select(*cols)


def _discount(units: Column, which: int) -> Column:
    expr = None
    for above, low, high in R.VOLUME_DISCOUNTS:
        value = F.lit(high if which == 1 else low).cast("decimal(3,2)")
        expr = F.when(units > above, value) if expr is None else expr.when(units > above, value)
    return expr.otherwise(F.lit(0).cast("decimal(3,2)"))


def volume_pricing(fact_ventas: DataFrame, dim_cliente: DataFrame, price_list: DataFrame) -> DataFrame:
    """Adds the list price and the allowed amount range of each sales line.

    amount = price x units x (1 - discount) x business sales multiplier,
    computed in decimal and rounded half up to cents; the highest discount
    gives amount_lo and the lowest amount_hi.
    """
    prices = price_list.select(F.col("SKU_codigo").alias("_sku"), "precio_base")
    business = dim_cliente.select(F.col("codigo_cliente").alias("_cust"), F.col("tipo_negocio").alias("_biz"))
    rows = (
        fact_ventas.join(prices, F.col("SKU_codigo") == F.col("_sku"), "left")
        .join(business, F.col("codigo_cliente") == F.col("_cust"), "left")
    )
    units = F.col("venta_unidades")
    base = (
        F.col("precio_base").cast("decimal(18,6)") * units.cast("decimal(12,0)")
    )
    mult = R.business_attribute(F.col("_biz"), "sales_mult").cast("decimal(3,1)")

    def amount(which: int) -> Column:
        raw = base * (F.lit(1).cast("decimal(3,2)") - _discount(units, which)) * mult
        return F.round(raw, 2).cast("double")

    return rows.select(*fact_ventas.columns, "precio_base",
                       amount(1).alias("amount_lo"), amount(0).alias("amount_hi"))


def price_exceptions(priced: DataFrame) -> DataFrame:
    """Priced sales lines whose amount falls outside the allowed range."""
    amt, lo, hi = F.col("venta_importe"), F.col("amount_lo"), F.col("amount_hi")
    known = amt.isNotNull() & lo.isNotNull() & hi.isNotNull()
    out = priced.where(known & ((amt < lo) | (amt > hi)))
    cols = [c for c in priced.columns if c != "precio_base"]
    return out.select(*cols, F.when(amt < lo, "below").otherwise("above").alias("status"))


def stock_depletion(rows: DataFrame, as_of="2025-08-31", horizon: int = 30) -> DataFrame:
    """Adds the stock left on ``as_of`` after linear depletion and the day's sales.

    d = as_of - fecha in days; projected = max(0, floor(stock x (1 - d / horizon)) - units),
    in double precision, per row. NULL unless 0 <= d < horizon and both inputs are present.
    """
    if isinstance(as_of, str):
        as_of = dt.date.fromisoformat(as_of)
    d = F.datediff(F.lit(as_of), F.col("fecha"))
    stock, units = F.col("Stock_unidades"), F.col("venta_unidades")
    projected = F.greatest(
        F.lit(0).cast("bigint"),
        F.floor(stock * (F.lit(1.0) - d / F.lit(float(horizon)))) - units,
    )
    ok = (d >= 0) & (d < horizon) & stock.isNotNull() & units.isNotNull()
    return rows.withColumn("projected_stock", F.when(ok, projected).cast("bigint"))


def debt_exposure(dim_cliente: DataFrame) -> DataFrame:
    """Overdue-debt probability and expected debt per customer from the business type."""
    base = R.business_attribute(F.col("tipo_negocio"), "debt").cast("decimal(4,3)")
    p = F.least(F.lit(R.DEBT_PROBABILITY_CAP).cast("decimal(4,3)"), base * 2)
    mean_debt = F.lit(sum(R.DEBT_RANGE) // 2).cast("decimal(8,0)")
    return dim_cliente.select(
        "codigo_cliente", "tipo_negocio", "deuda_vencida",
        p.cast("double").alias("debt_probability"),
        F.round(mean_debt * p, 2).cast("double").alias("expected_debt"),
    )


# Box used when a province is not in the geography lookup: all of Argentina.
COUNTRY_BOX = {"lat_min": -55.0, "lat_max": -22.0, "lon_min": -73.0, "lon_max": -53.0}


def check_geography(raw_master: DataFrame, provinces: DataFrame) -> DataFrame:
    """Adds coords_ok (inside the province box) and city_ok (city belongs to the province)."""
    geo = broadcast_if_small(provinces.select(
        F.col("provincia").alias("_prov"), "lat_min", "lat_max", "lon_min", "lon_max",
        F.col("ciudades").alias("_cities"),
    ))
    rows = raw_master.join(geo, F.col("provincia") == F.col("_prov"), "left")
    found = F.col("_prov").isNotNull()
    box = {k: F.when(found, F.col(k)).otherwise(F.lit(v)) for k, v in COUNTRY_BOX.items()}
    lat, lon = F.col("lat"), F.col("long")
    coords_ok = F.when(lat.isNull() | lon.isNull(), F.lit(None)).otherwise(
        lat.between(box["lat_min"], box["lat_max"]) & lon.between(box["lon_min"], box["lon_max"])
    )
    city = F.col("ciudad")
    city_ok = (
        F.when(city.isNull(), F.lit(None))
        .when(~found, F.lit(False))
        .otherwise(F.coalesce(F.array_contains(F.col("_cities"), city), F.lit(False)))
    )
    return rows.select(*raw_master.columns, coords_ok.alias("coords_ok"), city_ok.alias("city_ok"))


# Identifier formats of the distributor feeds.
SKU_FORMAT = r"^[A-Z]{3}-[0-9]{5}-[0-9]{2}\z"
CUIT_FORMAT = r"^(20|23|24|25|26|27|30|33|34)[0-9]{9}\z"
PHONE_FORMAT = r"^([0-9]+)-[0-9]{7}\z"
# Area code assumed when the row's province is not in the lookup.
DEFAULT_AREA_CODE = "11"


def check_identifiers(raw_sales: DataFrame, raw_master: DataFrame, provinces: DataFrame) -> DataFrame:
    """Counts checked and malformed SKU codes, tax ids and phones per distributor and rule."""
    sku = F.col("SKU_codigo")
    sales = raw_sales.groupBy("distribuidor").agg(
        F.lit("sku").alias("rule"),
        F.count(sku).alias("checked"),
        F.count_if(sku.isNotNull() & ~sku.rlike(SKU_FORMAT)).alias("failed"),
    )
    areas = broadcast_if_small(provinces.select(
        F.col("provincia").alias("_prov"), F.col("codigos_area").alias("_codes")))
    master = raw_master.select("distribuidor", "cuit", "telefono", "provincia").join(
        areas, F.col("provincia") == F.col("_prov"), "left")
    cuit_text = F.col("cuit").cast("string")
    tel = F.col("telefono")
    area = F.regexp_extract(tel, PHONE_FORMAT, 1)
    codes = F.coalesce(F.col("_codes"), F.array(F.lit(DEFAULT_AREA_CODE)))
    tel_ok = tel.rlike(PHONE_FORMAT) & F.coalesce(F.array_contains(codes, area), F.lit(False))
    per_master = master.groupBy("distribuidor").agg(
        F.count("cuit").alias("cuit_checked"),
        F.count_if(F.col("cuit").isNotNull() & ~cuit_text.rlike(CUIT_FORMAT)).alias("cuit_failed"),
        F.count(tel).alias("tel_checked"),
        F.count_if(tel.isNotNull() & ~tel_ok).alias("tel_failed"),
    )
    master_rules = per_master.select(
        "distribuidor",
        F.explode(F.array(
            F.struct(F.lit("cuit").alias("rule"), F.col("cuit_checked").alias("checked"),
                     F.col("cuit_failed").alias("failed")),
            F.struct(F.lit("telefono").alias("rule"), F.col("tel_checked").alias("checked"),
                     F.col("tel_failed").alias("failed")),
        )).alias("r"),
    ).select("distribuidor", "r.rule", "r.checked", "r.failed")
    return sales.unionByName(master_rules)


def check_code_ranges(raw_sales: DataFrame, block: int = 25) -> DataFrame:
    """Adds branch_ok (branch inside the distributor's block) and customer_ok (1000-9999)."""
    n = distributor_number(F.col("distribuidor"))
    branch = F.col("codigo_sucursal")
    branch_ok = F.when(branch.isNull() | n.isNull(), F.lit(None)).otherwise(
        branch.between(n * block + 1, (n + 1) * block)
    )
    cust = F.col("codigo_cliente")
    customer_ok = F.when(cust.isNull(), F.lit(None)).otherwise(cust.between(1000, 9999))
    return raw_sales.withColumns({"branch_ok": branch_ok, "customer_ok": customer_ok})
