"""The whole refresh: three raw loads, six warehouse tables and three marts.

Layers are catalog databases (``raw``, ``dwh``, ``dms``) of Parquet tables. Each
table is written to new version folders, and all of them come into force
together when the last one is written (see :mod:`salesmart.plans.releases`), so
a failed run leaves readers on one consistent set. Each layer is built from the
stored tables of the layer below, which cuts lineage between layers and lets
the three marts share the stored dimensions. Earlier versions are never
removed by the job; retention is the operator's choice.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.operators import warehouse as W
from salesmart.schemas import FEEDS, MASTER, SALES, STOCK
from salesmart.plans import mart_parts, releases
from salesmart.plans.releases import Release
from salesmart.plans.sqlviews import with_views
from salesmart.session import work_dir
from salesmart.sources import batches, csvdrops, feeds

# Tables of each layer in build order.
RAW_TABLES = [f"raw.{spec.raw_table}" for spec in FEEDS]
DWH_TABLES = ["dwh.fact_ventas", "dwh.fact_stock", "dwh.dim_cliente", "dwh.dim_producto",
              "dwh.dim_fecha", "dwh.dim_sucursal"]
DMS_TABLES = ["dms.dm_marketing", "dms.dm_logistica", "dms.dm_finanzas"]


def date_ordered(df: DataFrame, *tiebreak: str) -> DataFrame:
    """Rows laid out in ascending ``fecha`` order across and within files.

    Range bounds are sampled on (fecha, tiebreak...), so one busy day can be
    split over several files instead of landing in a single task.
    """
    keys = ["fecha", *tiebreak]
    return df.repartitionByRange(*keys).sortWithinPartitions(*keys)


def publish(spark: SparkSession, name: str, df: DataFrame) -> DataFrame:
    """Replace one table with ``df`` in the session's shared work folder and read it back."""
    return releases.publish(spark, name, df, f"{work_dir(spark)}/warehouse")


def append(spark: SparkSession, name: str, df: DataFrame) -> None:
    """Add the rows of ``df`` to a table, which is made when it doesn't exist."""
    release = Release(spark, f"{work_dir(spark)}/warehouse")
    release.append(name, df)
    release.commit()


def refresh(raw_tables: dict[str, DataFrame], release: Release, patch: bool = False) -> dict[str, DataFrame]:
    """Write the three layers from each feed's raw rows and put them in force together; returns the stored tables.

    With ``patch`` the marts keep the parts that the changes since their last
    version don't touch.
    """
    raw = {spec.name: release.write(f"raw.{spec.raw_table}", raw_tables[spec.name]) for spec in (SALES, STOCK, MASTER)}
    built = {
        "dwh.fact_ventas": lambda: date_ordered(W.fact_ventas(raw["ventas"]), "codigo_sucursal"),
        "dwh.fact_stock": lambda: date_ordered(W.fact_stock(raw["stock"]), "codigo_sucursal"),
        "dwh.dim_cliente": lambda: W.dim_cliente(raw["maestro"]),
        "dwh.dim_producto": lambda: W.dim_producto(raw["stock"]),
        "dwh.dim_fecha": lambda: W.dim_fecha(raw["ventas"]).orderBy("fecha"),
        "dwh.dim_sucursal": lambda: W.dim_sucursal(raw["maestro"]),
    }
    star = {name: release.write(name, build()) for name, build in built.items()}
    marts = {name: mart_parts.write_mart(release, name, star, patch) for name in DMS_TABLES}
    release.commit()
    return {f"raw.{spec.raw_table}": raw[spec.name] for spec in FEEDS} | star | marts


def control_totals(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows, units and amount of each table, to reconcile a refresh with its source.

    Units are those sold, or those in stock where a table has no sales.
    """
    def totals(name: str, df: DataFrame) -> DataFrame:
        units = next((c for c in ("venta_unidades", "Stock_unidades") if c in df.columns), None)
        amount = "venta_importe" if "venta_importe" in df.columns else None
        return df.agg(
            F.count(F.lit(1)).alias("rows"),
            F.sum(F.col(units) if units else F.lit(None).cast("bigint")).alias("units"),
            F.sum(F.col(amount) if amount else F.lit(None).cast("double")).alias("amount"),
        ).select(F.lit(name).alias("table"), "rows", "units", "amount")

    return reduce(DataFrame.unionByName, [totals(name, df) for name, df in tables.items()])


def refresh_from_drops(spark: SparkSession, drops_root: str, warehouse_root: str) -> DataFrame:
    """Refresh every layer from folders of CSV drops, one per feed below ``drops_root``; returns control totals."""
    raw = {spec.name: csvdrops.raw_from_drops(spark, f"{drops_root.rstrip('/')}/{spec.folder}", spec) for spec in FEEDS}
    return control_totals(refresh(raw, Release(spark, warehouse_root)))


def apply_deliveries(
    spark: SparkSession, deliveries: dict[str, DataFrame], warehouse_root: str
) -> dict[str, DataFrame]:
    """Merge each feed's new deliveries into the warehouse and publish its tables again; returns them.

    Delivered rows are stored under ``warehouse_root`` once, whole batches at a
    time. A changed dimension row also changes old mart rows: the parts of a mart
    that hold such rows are written again, the others are kept. After a stop, the same call
    finishes the work; applied twice, it changes nothing.
    """
    raw = {}
    for spec in FEEDS:
        path = f"{warehouse_root.rstrip('/')}/deliveries/{spec.raw_table}"
        batches.merge_deliveries(deliveries[spec.name], spec, path)
        raw[spec.name] = feeds.raw_from_feed(batches.read_deliveries(spark, path, spec), spec)
    return refresh(raw, Release(spark, warehouse_root), patch=True)


def table_changes(name: str, old: DataFrame, new: DataFrame) -> DataFrame:
    """Row counts before and after, and whole rows added and removed, repeated rows counted each time."""
    both = old.withColumn("_new", F.lit(0)).unionByName(new.withColumn("_new", F.lit(1)))
    counts = both.groupBy(*old.columns).agg(
        F.count_if(F.col("_new") == 0).alias("_before"), F.count_if(F.col("_new") == 1).alias("_after"))
    more = F.col("_after") - F.col("_before")

    def total(value: Column) -> Column:
        return F.coalesce(F.sum(value), F.lit(0)).cast("bigint")

    return counts.agg(
        total(F.col("_before")).alias("rows_before"), total(F.greatest(more, F.lit(0))).alias("added"),
        total(F.greatest(-more, F.lit(0))).alias("removed"), total(F.col("_after")).alias("rows_after"),
    ).select(F.lit(name).alias("table"), "*")


def refresh_new_deliveries(spark: SparkSession, deliveries: dict[str, DataFrame], warehouse_root: str) -> DataFrame:
    """Bring all tables up to date with new deliveries and report what changed in each.

    Versions that a table kept hold the same rows before and after, so they are
    only counted.
    """
    before = releases.in_force(spark)
    new = apply_deliveries(spark, deliveries, warehouse_root)
    after = releases.in_force(spark)

    def changes(name: str) -> DataFrame:
        old_folders, new_folders = before[name]["folders"], after[name]["folders"]
        kept = [f for f in new_folders if f in set(old_folders)]
        old, now = ([f for f in folders if f not in set(kept)] for folders in (old_folders, new_folders))
        schema = new[name].schema
        same = releases.read_folders(spark, kept, schema).count()
        return table_changes(
            name, releases.read_folders(spark, old, schema), releases.read_folders(spark, now, schema)
        ).withColumns({c: F.col(c) + F.lit(same) for c in ("rows_before", "rows_after")})

    return reduce(DataFrame.unionByName, [changes(name) for name in RAW_TABLES + DWH_TABLES + DMS_TABLES])


def overwrite_table(spark: SparkSession, root: str, warehouse_root: str | None = None) -> DataFrame:
    """Publish the raw sales table as a new version of ``raw.archivos_ventaclientes``.

    The catalog entry moves to the new version only after it is written; a
    rerun replaces the table's contents and adds no rows.
    """
    feed = feeds.read_table(spark, root, SALES.feed_table)
    return releases.publish(spark, f"raw.{SALES.raw_table}", feeds.raw_from_feed(feed, SALES),
                            warehouse_root or f"{work_dir(spark)}/warehouse")


def date_ordered_write(spark: SparkSession, root: str, warehouse_root: str | None = None) -> DataFrame:
    """Publish the sales fact laid out in ascending business-date order and read it back."""
    feed = feeds.read_table(spark, root, SALES.feed_table)
    fact = W.fact_ventas(feeds.raw_from_feed(feed, SALES))
    return releases.publish(spark, "dwh.fact_ventas", date_ordered(fact, "codigo_sucursal"),
                            warehouse_root or f"{work_dir(spark)}/warehouse")


def warehouse_refresh(spark: SparkSession, root: str, warehouse_root: str | None = None) -> DataFrame:
    """Refresh every layer from the feeds under ``root`` into ``warehouse_root``.

    Without ``warehouse_root`` the tables go under the session's shared
    checkpoint folder.
    """
    release = Release(spark, warehouse_root or f"{work_dir(spark)}/warehouse")
    tables = refresh({spec.name: feeds.load_raw(spark, root, spec) for spec in FEEDS}, release)
    return spark.createDataFrame([(name, df.count()) for name, df in tables.items()], "table string, rows bigint")

CONTROL_TOTALS_SQL = with_views("""
SELECT 'raw.archivos_ventaclientes' AS "table", count(*) AS "rows", sum(venta_unidades)::BIGINT AS units,
       sum(venta_importe) AS amount FROM raw_ventas
UNION ALL SELECT 'raw.archivos_stock', count(*), sum(Stock_unidades)::BIGINT, NULL FROM raw_stock
UNION ALL SELECT 'raw.archivos_maestro', count(*), NULL, NULL FROM raw_maestro
UNION ALL SELECT 'dwh.fact_ventas', count(*), sum(venta_unidades)::BIGINT, sum(venta_importe) FROM fact_ventas
UNION ALL SELECT 'dwh.fact_stock', count(*), sum(Stock_unidades)::BIGINT, NULL FROM fact_stock
UNION ALL SELECT 'dwh.dim_cliente', count(*), NULL, NULL FROM dim_cliente
UNION ALL SELECT 'dwh.dim_producto', count(*), NULL, NULL FROM dim_producto
UNION ALL SELECT 'dwh.dim_fecha', count(*), NULL, NULL FROM dim_fecha
UNION ALL SELECT 'dwh.dim_sucursal', count(*), NULL, NULL FROM dim_sucursal
UNION ALL SELECT 'dms.dm_marketing', count(*), sum(venta_unidades)::BIGINT, sum(venta_importe) FROM dm_marketing
UNION ALL SELECT 'dms.dm_logistica', count(*), sum(venta_unidades)::BIGINT, NULL FROM dm_logistica
UNION ALL SELECT 'dms.dm_finanzas', count(*), sum(venta_unidades)::BIGINT, sum(venta_importe) FROM dm_finanzas
""", "raw_ventas", "raw_stock", "raw_maestro", "fact_ventas", "fact_stock", "dim_cliente",
    "dim_producto", "dim_fecha", "dim_sucursal", "dm_marketing", "dm_logistica", "dm_finanzas")

WAREHOUSE_REFRESH_SQL = with_views("""
SELECT 'raw.archivos_ventaclientes' AS "table", count(*) AS "rows" FROM raw_ventas
UNION ALL SELECT 'raw.archivos_stock', count(*) FROM raw_stock
UNION ALL SELECT 'raw.archivos_maestro', count(*) FROM raw_maestro
UNION ALL SELECT 'dwh.fact_ventas', count(*) FROM fact_ventas
UNION ALL SELECT 'dwh.fact_stock', count(*) FROM fact_stock
UNION ALL SELECT 'dwh.dim_cliente', count(*) FROM dim_cliente
UNION ALL SELECT 'dwh.dim_producto', count(*) FROM dim_producto
UNION ALL SELECT 'dwh.dim_fecha', count(*) FROM dim_fecha
UNION ALL SELECT 'dwh.dim_sucursal', count(*) FROM dim_sucursal
UNION ALL SELECT 'dms.dm_marketing', count(*) FROM dm_marketing
UNION ALL SELECT 'dms.dm_logistica', count(*) FROM dm_logistica
UNION ALL SELECT 'dms.dm_finanzas', count(*) FROM dm_finanzas
""", "raw_ventas", "raw_stock", "raw_maestro", "fact_ventas", "fact_stock", "dim_cliente",
    "dim_producto", "dim_fecha", "dim_sucursal", "dm_marketing", "dm_logistica", "dm_finanzas")
