"""Overdue debt followed through the daily master snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def overdue_debt_episodes(raw_master: DataFrame) -> DataFrame:
    """One row per unbroken run of reported days with debt, per distributor and customer.

    A day's debt is the largest its rows report. Days without a report don't
    end a run; the first reported day without debt does and is its
    ``cleared_fecha``. Rows are reduced to one per day map-side, so the walk
    over a customer's days is bounded by the calendar.
    """
    days = (
        raw_master.where(F.col("codigo_cliente").isNotNull() & F.col("deuda_vencida").isNotNull())
        .groupBy("distribuidor", "codigo_cliente", "fecha").agg(F.max("deuda_vencida").alias("debt"))
    )
    owing = F.col("debt") > 0
    earlier = (
        Window.partitionBy("distribuidor", "codigo_cliente").orderBy("fecha")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # A day without debt closes the run before it, so it belongs to that run.
    runs = days.withColumn("_run", F.count_if(~owing).over(earlier))
    return (
        runs.groupBy("distribuidor", "codigo_cliente", "_run").agg(
            F.min(F.when(owing, F.col("fecha"))).alias("start_fecha"),
            F.max(F.when(owing, F.col("fecha"))).alias("end_fecha"),
            F.max(F.when(~owing, F.col("fecha"))).alias("cleared_fecha"),
            F.count_if(owing).alias("snapshots"),
            F.max("debt").alias("max_debt"),
            F.max_by("debt", F.when(owing, F.col("fecha"))).alias("last_debt"),
        )
        .where("snapshots > 0").drop("_run")
    )
