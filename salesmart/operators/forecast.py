"""Daily demand forecast per branch and SKU.

The forecast multiplies three factors, each computed from the sales fact:

* the recent rate: units sold in the last ``window_days`` days of history
  divided by the window length;
* a weekday index for the branch's main business type: that type's share
  of units on the weekday times seven (1.0 is an average day);
* a season ratio: the demand factor of the product type in the target day's
  season over the factor in the season the history window ends in.

Every factor is a grouped aggregate over daily sums, which are stored once; the forecast rows are generated per
(branch, SKU) with ``sequence`` over the horizon, not by a join to a calendar.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions import rules as R
from salesmart.functions.calendar import weekday_number
from salesmart.session import stored

KEYS = ["codigo_sucursal", "SKU_codigo"]


def demand_forecast(sales_lines: DataFrame, history_end=None, window_days: int = 28,
                    horizon_days: int = 14) -> DataFrame:
    """Forecast units for each of the ``horizon_days`` days after the history.

    ``sales_lines`` holds codigo_sucursal, SKU_codigo, fecha, venta_unidades,
    tipo_negocio and SKU_descripcion, one row per fact sale.
    """
    sales = stored(
        sales_lines.where(F.col("SKU_codigo").isNotNull() & F.col("codigo_sucursal").isNotNull())
        .groupBy(*KEYS, "tipo_negocio", "fecha")
        .agg(F.sum("venta_unidades").alias("venta_unidades"), F.max("SKU_descripcion").alias("SKU_descripcion"))
    )
    end = (
        F.lit(history_end) if history_end is not None
        else F.lit(sales.agg(F.max("fecha")).first()[0])
    )
    start = F.date_sub(end, window_days - 1)
    recent = sales.where((F.col("fecha") >= start) & (F.col("fecha") <= end))
    base = recent.groupBy(*KEYS).agg(
        (F.coalesce(F.sum("venta_unidades"), F.lit(0)) / F.lit(float(window_days))).alias("base_daily_units"),
        F.max("SKU_descripcion").alias("_desc"),
    )
    main_type = (
        recent.groupBy(*KEYS, "tipo_negocio")
        .agg(F.coalesce(F.sum("venta_unidades"), F.lit(0)).alias("_u"))
        .groupBy(*KEYS).agg(F.max(F.struct("_u", "tipo_negocio")).alias("_m"))
        .select(*KEYS, F.col("_m.tipo_negocio").alias("tipo_negocio"))
    )
    units = F.coalesce(F.col("venta_unidades"), F.lit(0))
    weekday = weekday_number(F.col("fecha"))
    by_type = sales.groupBy(F.col("tipo_negocio").alias("_type")).agg(
        F.sum(units).alias("_total"),
        F.array(*[F.sum(F.when(weekday == d, units).otherwise(0)) for d in range(1, 8)]).alias("_by_weekday"),
    )
    days = base.join(main_type, KEYS, "left").select(
        *KEYS, "tipo_negocio", "base_daily_units", "_desc",
        F.explode(F.sequence(F.date_add(end, 1), F.date_add(end, horizon_days))).alias("fecha"),
    )
    ptype = R.product_type(F.col("_desc"))
    ratio = R.seasonal_factor(R.season(F.col("fecha")), ptype) / R.seasonal_factor(R.season(end), ptype)
    out = days.join(by_type, F.col("tipo_negocio").eqNullSafe(F.col("_type")), "left")
    share = F.element_at("_by_weekday", weekday.cast("int")) / F.col("_total")
    wd = F.when(F.col("_total") > 0, share * 7.0).otherwise(F.lit(1.0))
    return out.select(
        *KEYS, "fecha", "tipo_negocio", "base_daily_units", wd.alias("weekday_index"),
        ratio.alias("season_ratio"),
        F.greatest(F.lit(0.0), F.col("base_daily_units") * wd * ratio).alias("forecast_units"),
    )
