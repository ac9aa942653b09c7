"""Data-quality reports on the feeds and the star schema."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from salesmart.functions.lineage import date_from_path, distributor_from_path, is_csv_object
from salesmart.sources.feeds import deliveries

# Rows that one task groups by all of their columns, on average.
ROWS_TOGETHER = 500_000


def orphan_keys_report(fact_ventas: DataFrame, dim_cliente: DataFrame, dim_producto: DataFrame,
                       dim_sucursal: DataFrame) -> DataFrame:
    """Per dimension: fact rows, NULL-key rows, orphan rows and distinct orphan keys."""
    parts = []
    for name, dim, key in (
        ("cliente", dim_cliente, "codigo_cliente"),
        ("producto", dim_producto, "SKU_codigo"),
        ("sucursal", dim_sucursal, "codigo_sucursal"),
    ):
        keys = dim.select(F.col(key).alias("_k")).where(F.col("_k").isNotNull()).distinct()
        flagged = fact_ventas.select(key).join(
            keys.withColumn("_found", F.lit(True)), F.col(key) == F.col("_k"), "left"
        )
        k = F.col(key)
        orphan = k.isNotNull() & F.col("_found").isNull()
        parts.append(flagged.agg(
            F.lit(name).alias("dimension"),
            F.count(F.lit(1)).alias("fact_rows"),
            F.count_if(k.isNull()).alias("null_key_rows"),
            F.count_if(orphan).alias("orphan_rows"),
            F.countDistinct(F.when(orphan, k.cast("string"))).alias("orphan_keys"),
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def late_file_report(feeds: dict[str, DataFrame], max_delay_days: int = 1) -> DataFrame:
    """Deliveries that landed more than ``max_delay_days`` after their business date."""
    parts = []
    for name, feed in feeds.items():
        d = deliveries(feed)
        path = F.col("archivo")
        d = d.select(
            F.lit(name).alias("feed"), "archivo",
            distributor_from_path(path).alias("distribuidor"),
            date_from_path(path).alias("fecha"), "recibido", "lines",
        ).where(F.col("fecha").isNotNull())
        delay = F.datediff(F.to_date("recibido"), F.col("fecha"))
        parts.append(d.withColumn("delay_days", delay).where(F.col("delay_days") > max_delay_days))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("feed", "archivo", "distribuidor", "fecha", "recibido", "delay_days", "lines")


def feed_completeness(feeds: dict[str, DataFrame], start="2025-03-01", end="2025-08-31") -> DataFrame:
    """(feed, distributor, day) combinations with no drop, over the business calendar.

    The expected grid is generated per distributor with ``sequence`` rather
    than a cross join, then the delivered objects are anti-joined away.
    """
    start_d = dt.date.fromisoformat(start) if isinstance(start, str) else start
    end_d = dt.date.fromisoformat(end) if isinstance(end, str) else end
    present = None
    for name, feed in feeds.items():
        objs = feed.select("archivo").where(is_csv_object(F.col("archivo"))).distinct().select(
            F.lit(name).alias("feed"),
            distributor_from_path(F.col("archivo")).alias("distribuidor"),
            date_from_path(F.col("archivo")).alias("fecha"),
        )
        present = objs if present is None else present.unionByName(objs)
    present = present.where(F.col("distribuidor").startswith("Distribuidor_")).distinct()
    distributors = present.select("distribuidor").distinct()
    grid = distributors.select(
        F.explode(F.array(*[F.lit(n) for n in feeds])).alias("feed"),
        "distribuidor",
        F.explode(F.sequence(F.lit(start_d), F.lit(end_d))).alias("fecha"),
    )
    return grid.join(present.where(F.col("fecha").isNotNull()), ["feed", "distribuidor", "fecha"],
                     "left_anti")


def in_small_parts(rows: DataFrame) -> DataFrame:
    """``rows`` dealt evenly over partitions of about ``ROWS_TOGETHER`` at most, whatever values they hold."""
    settled = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(max(settled, rows.count() // ROWS_TOGETHER + 1), F.monotonically_increasing_id())


def duplicate_sales_lines(raw_sales: DataFrame) -> DataFrame:
    """Raw sales lines present two or more times with identical values.

    Nearly every line is a group of its own, so a task that counts copies holds
    all of its lines in memory. They are dealt out first, since one part of a
    compressed file has very many.
    """
    cols = raw_sales.columns
    return (
        in_small_parts(raw_sales).groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") >= 2)
    )


def normalised_text(c):
    """Trimmed, inner runs of spaces collapsed, lower-cased; accents kept."""
    return F.lower(F.regexp_replace(F.trim(c), " +", " "))


def sku_description_drift(raw_stock: DataFrame) -> DataFrame:
    """SKUs reported under more than one description, with first and last description."""
    rows = (
        raw_stock.where(F.col("SKU_codigo").isNotNull() & F.col("SKU_descripcion").isNotNull())
        .select("SKU_codigo", "fecha", "SKU_descripcion").distinct()
    )
    per_day = rows.groupBy("SKU_codigo", "fecha").agg(F.min("SKU_descripcion").alias("d"))
    ends = per_day.groupBy("SKU_codigo").agg(
        F.min(F.struct("fecha", "d")).alias("first"), F.max(F.struct("fecha", "d")).alias("last")
    )
    counts = rows.select("SKU_codigo", "SKU_descripcion").distinct().groupBy("SKU_codigo").agg(
        F.count(F.lit(1)).alias("descriptions"),
        F.countDistinct(normalised_text(F.col("SKU_descripcion"))).alias("normalized"),
    ).where(F.col("descriptions") >= 2)
    return counts.join(ends, "SKU_codigo").select(
        "SKU_codigo", "descriptions", "normalized",
        F.col("first.d").alias("first_description"), F.col("last.d").alias("last_description"),
    )
