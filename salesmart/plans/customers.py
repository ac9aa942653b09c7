"""Customer identity, history and incremental dimension jobs over a feed root."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.lineage import is_csv_object
from salesmart.operators import history as H
from salesmart.operators import debt, identity, routes
from salesmart.plans import releases
from salesmart.plans.refresh import publish
from salesmart.plans.releases import Release
from salesmart.plans.sqlviews import with_views
from salesmart.plans.star import Star
from salesmart.schemas import MASTER, DIM_CLIENTE
from salesmart.session import ensure_checkpoint_dir, stored, work_dir
from salesmart.sources import feeds
from salesmart.sources.csvdrops import new_run_folder

DIMENSION = "dwh.dim_cliente"
CANDIDATES = "dwh.dim_cliente_candidates"
# Candidates in more versions than this are written together again.
MOST_VERSIONS = 64


def customer_identity_clusters(spark: SparkSession, root: str) -> DataFrame:
    """Customer codes grouped into businesses linked by shared tax ids or phones."""
    ensure_checkpoint_dir(spark)
    return identity.customer_identity_clusters(Star(spark, root).raw_maestro)


def dim_cliente_history(spark: SparkSession, root: str) -> DataFrame:
    """Customer attributes as validity periods, one version per change, published as ``dwh.dim_cliente_history``."""
    return publish(spark, "dwh.dim_cliente_history", H.dim_cliente_history(Star(spark, root).raw_maestro))


DIM_CLIENTE_HISTORY_SQL = with_views("""
WITH d AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY codigo_cliente, fecha ORDER BY
             fecha_alta DESC NULLS LAST, fecha DESC NULLS LAST, nombre_cliente NULLS LAST,
             tipo_negocio NULLS LAST, provincia NULLS LAST, ciudad NULLS LAST, razon_social NULLS LAST,
             fecha_alta NULLS LAST, deuda_vencida NULLS LAST, estado NULLS LAST, direccion NULLS LAST) AS rn
           FROM raw_maestro WHERE codigo_cliente IS NOT NULL) WHERE rn = 1),
s AS (SELECT *, lag(fecha) OVER w IS NULL
        OR nombre_cliente IS DISTINCT FROM lag(nombre_cliente) OVER w
        OR tipo_negocio IS DISTINCT FROM lag(tipo_negocio) OVER w
        OR provincia IS DISTINCT FROM lag(provincia) OVER w
        OR ciudad IS DISTINCT FROM lag(ciudad) OVER w
        OR razon_social IS DISTINCT FROM lag(razon_social) OVER w
        OR direccion IS DISTINCT FROM lag(direccion) OVER w
        OR estado IS DISTINCT FROM lag(estado) OVER w AS start
      FROM d WINDOW w AS (PARTITION BY codigo_cliente ORDER BY fecha)),
v AS (SELECT *, lead(fecha) OVER (PARTITION BY codigo_cliente ORDER BY fecha) AS valid_to FROM s WHERE start)
SELECT codigo_cliente, fecha AS valid_from, valid_to, nombre_cliente, tipo_negocio, provincia, ciudad,
       razon_social, direccion, estado, valid_to IS NULL AS is_current
FROM v
""", "raw_maestro")


def overdue_debt_episodes(spark: SparkSession, root: str) -> DataFrame:
    """When each customer's overdue debt began, how high it rose and when it was cleared."""
    return debt.overdue_debt_episodes(Star(spark, root).raw_maestro)


OVERDUE_DEBT_EPISODES_SQL = with_views("""
WITH d AS (SELECT distribuidor, codigo_cliente, fecha, max(deuda_vencida) AS debt FROM raw_maestro
           WHERE codigo_cliente IS NOT NULL AND deuda_vencida IS NOT NULL GROUP BY ALL),
c AS (SELECT a.*, (SELECT min(b.fecha) FROM d b WHERE b.distribuidor = a.distribuidor AND b.fecha > a.fecha
                   AND b.codigo_cliente = a.codigo_cliente AND b.debt <= 0) AS cleared_fecha
      FROM d a WHERE a.debt > 0)
SELECT distribuidor, codigo_cliente, min(fecha) AS start_fecha, max(fecha) AS end_fecha, cleared_fecha,
       count(*) AS snapshots, max(debt) AS max_debt, arg_max(debt, fecha) AS last_debt
FROM c GROUP BY distribuidor, codigo_cliente, cleared_fecha
""", "raw_maestro")


def delivery_routes(spark: SparkSession, root: str) -> DataFrame:
    """The order in which each branch visits its customers on every visit day."""
    star = Star(spark, root)
    return routes.delivery_routes(star.raw_maestro, star.dim_sucursal)


def merge_customers(spark: SparkSession, feed: DataFrame, warehouse_root: str) -> DataFrame:
    """Merge the master deliveries that ``dwh.dim_cliente`` doesn't know yet into it, and return it.

    What it knows stands in ``dwh.dim_cliente_candidates`` below the same
    ``warehouse_root``; both come into force together. Without new deliveries
    nothing is written. A dimension that another job has replaced is ranked
    anew from the candidates.
    """
    release = Release(spark, warehouse_root)
    earlier = release.before.get(CANDIDATES, {"folders": []})["folders"]
    earlier = [f for f in earlier if f"{release.root}/" in f]
    path = F.col("archivo")
    drops = feed.where(is_csv_object(path)).withColumn("fecha", feeds.checked_path_date(path))
    schema = H.customer_candidates(drops).schema
    known = releases.read_folders(spark, earlier, schema)
    new = drops.join(known.select("archivo", "recibido").distinct(), ["archivo", "recibido"], "left_anti")
    fresh = stored(H.customer_candidates(new))

    row = release.before.get(DIMENSION, {"basis": {}, "folders": []})
    follows = bool(earlier) and row["basis"].get(CANDIDATES) == earlier
    dim = releases.read_folders(spark, row["folders"] if follows else [], fresh.select(*DIM_CLIENTE).schema)
    if follows and fresh.isEmpty():
        return dim
    if len(earlier) < MOST_VERSIONS:
        folders = [*earlier, *release.write_folder(CANDIDATES, fresh)]
    else:
        folders = release.write_folder(CANDIDATES, known.unionByName(fresh))
    candidates = release.hold(CANDIDATES, schema, folders)
    objects = (fresh if follows else candidates).select("archivo").distinct()
    merged = release.write(DIMENSION, H.upsert_customers(dim, candidates, objects), {CANDIDATES: folders})
    release.commit()
    return merged


def upsert_dim_cliente(spark: SparkSession, root: str, batches: int = 4, warehouse_root: str | None = None) -> DataFrame:
    """The customer dimension maintained by merging master deliveries in arrival order.

    The feed is merged ``batches`` times, each time with the deliveries that had
    arrived by then, into the tables below ``warehouse_root`` (by default a new
    work folder). The result equals a full rebuild.
    """
    warehouse = warehouse_root or new_run_folder(work_dir(spark), "customers")
    feed = feeds.read_table(spark, root, MASTER.feed_table)
    feeds.require_drops(feed, MASTER.feed_table)
    for end in _arrival_bounds(feed, batches)[1:]:
        merged = merge_customers(spark, feed.where(F.col("recibido") < F.lit(end)), warehouse)
    return merged


def _arrival_bounds(feed: DataFrame, batches: int) -> list:
    """Arrival-time cut points splitting the deliveries into ``batches`` windows."""
    import datetime as dt

    span = feed.agg(F.min("recibido").alias("lo"), F.max("recibido").alias("hi")).first()
    lo, hi = span["lo"], span["hi"] + dt.timedelta(microseconds=1)
    step = (hi - lo) / batches
    return [lo + step * i for i in range(batches)] + [hi]
