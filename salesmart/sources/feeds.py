"""Delivered feeds to typed raw tables.

Each feed table holds one row per data line of a delivered object, with the
object's path (``archivo``) and arrival time (``recibido``). A redelivered
object replaces its earlier delivery, so the raw loaders keep, per path, the
rows of its latest delivery only; they never deduplicate lines.

Plan shape: the lines are never shuffled to pick the latest delivery. The
per-object work (latest arrival, distributor and date parsed from the path)
runs once per object on the table of distinct objects, which a map-side
partial aggregate builds from two columns. One small job over that table
counts the objects and finds any path without a valid date (the load then
fails naming it). When the count allows, the object table is broadcast and
the lines are inner-joined to it in the scan stage, which keeps only each
object's latest delivery and adds its lineage. Beyond that size the lines
are anti-joined against the much smaller table of stale, replaced
deliveries and parse their own path, still without a shuffle of the lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.lineage import date_from_path, distributor_from_path, is_csv_object
from salesmart.operators.lookups import BROADCAST_MAX_ROWS, broadcast_if_small
from salesmart.schemas import MASTER, SALES, STOCK, FeedSpec


class EmptyFeedError(ValueError):
    """Raised when a feed has no drops, so a load would silently empty a table."""


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One Parquet table ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def checked_path_date(path: Column) -> Column:
    """The path date; a path without a readable date fails the job when evaluated."""
    d = date_from_path(path)
    return F.when(
        d.isNull(),
        F.raise_error(F.concat(F.lit("no valid business date in path: "), path)),
    ).otherwise(d)


def deliveries(feed: DataFrame) -> DataFrame:
    """Every delivery of a drop object: archivo, recibido, lines (its row count)."""
    return (
        feed.where(is_csv_object(F.col("archivo")))
        .groupBy("archivo", "recibido")
        .agg(F.count(F.lit(1)).alias("lines"))
    )


def latest_deliveries(feed: DataFrame, strict: bool = True) -> DataFrame:
    """One row per drop object: its latest arrival, distributor and path date.

    With ``strict`` a path without a valid date fails the job; otherwise its
    date is NULL.
    """
    path = F.col("archivo")
    files = (
        feed.select("archivo", "recibido")
        .where(is_csv_object(path))
        .groupBy("archivo")
        .agg(F.max("recibido").alias("recibido"))
    )
    fecha = checked_path_date(path) if strict else date_from_path(path)
    return files.select(
        "archivo", "recibido",
        distributor_from_path(path).alias("distribuidor"),
        fecha.alias("fecha"),
    )


def require_drops(feed: DataFrame, name: str) -> None:
    """Refuse to load from a feed that holds no '.csv' object."""
    if feed.where(is_csv_object(F.col("archivo"))).select("archivo").isEmpty():
        raise EmptyFeedError(f"feed {name} has no .csv drops; refusing to replace the table")


def stale_deliveries(feed: DataFrame) -> DataFrame:
    """(archivo, recibido) of every delivery that a later delivery of the same object replaced."""
    delivered = (
        feed.select("archivo", "recibido").where(is_csv_object(F.col("archivo")))
        .distinct()
    )
    redelivered = (
        delivered.groupBy("archivo")
        .agg(F.max("recibido").alias("_latest"), F.count(F.lit(1)).alias("_n"))
        .where(F.col("_n") > 1)
    )
    return (
        delivered.join(redelivered, "archivo")
        .where(F.col("recibido") < F.col("_latest"))
        .select("archivo", "recibido")
    )


class BadPathError(ValueError):
    """Raised when a drop's path holds no valid business date."""


def raw_from_feed(
    feed: DataFrame, spec: FeedSpec, keep_archivo: bool = False, check_empty: bool = True,
    max_objects: int = BROADCAST_MAX_ROWS,
) -> DataFrame:
    """The raw table of a feed: value columns of each object's latest delivery plus lineage.

    Fails with :class:`EmptyFeedError` when there is no '.csv' object (unless
    ``check_empty`` is off) and with :class:`BadPathError` when an object's
    path has no valid date.
    """
    cols = (["archivo"] if keep_archivo else []) + spec.raw_names
    objects = latest_deliveries(feed, strict=False)
    stats = objects.agg(
        F.count(F.lit(1)).alias("objects"),
        F.min(F.when(F.col("fecha").isNull(), F.col("archivo"))).alias("bad_path"),
    ).first()
    if check_empty and stats["objects"] == 0:
        raise EmptyFeedError(f"feed {spec.feed_table} has no .csv drops; refusing to replace the table")
    if stats["bad_path"] is not None:
        raise BadPathError(f"no valid business date in path: {stats['bad_path']}")
    path = F.col("archivo")
    lines = feed.where(is_csv_object(path))
    if stats["objects"] <= max_objects:
        return lines.join(F.broadcast(objects), ["archivo", "recibido"], "inner").select(*cols)
    current = lines.join(broadcast_if_small(stale_deliveries(feed)), ["archivo", "recibido"], "left_anti")
    return current.withColumns({
        "distribuidor": distributor_from_path(path), "fecha": date_from_path(path),
    }).select(*cols)


def load_raw(spark: SparkSession, root: str, spec: FeedSpec, **kwargs) -> DataFrame:
    return raw_from_feed(read_table(spark, root, spec.feed_table), spec, **kwargs)


def raw_ventas(spark: SparkSession, root: str) -> DataFrame:
    """Typed raw sales: every line of each sales drop's latest delivery, with path lineage."""
    return load_raw(spark, root, SALES)


def raw_stock(spark: SparkSession, root: str) -> DataFrame:
    """Typed raw stock snapshots with distributor and date from the path."""
    return load_raw(spark, root, STOCK)


def raw_maestro(spark: SparkSession, root: str) -> DataFrame:
    """Typed raw customer-master snapshots with distributor and date from the path."""
    return load_raw(spark, root, MASTER)
