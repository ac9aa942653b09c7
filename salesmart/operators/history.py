"""Customer history and incremental maintenance of the customer dimension.

``dim_cliente_history`` keeps one version per change of a customer's tracked
attributes across master snapshots. The incremental customer dimension keeps
a table of candidates, the best row of each customer within each delivery, so
a redelivered object can replace its earlier ones and only the customers it
touches are ranked again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from salesmart import schemas
from salesmart.operators.warehouse import latest_per_key

TRACKED = ["nombre_cliente", "tipo_negocio", "provincia", "ciudad", "razon_social", "direccion", "estado"]


def customer_order() -> list[Column]:
    """The customer dimension's ranking: latest sign-up, latest snapshot, smallest values."""
    order = [F.col("fecha_alta").desc_nulls_last(), F.col("fecha").desc_nulls_last()]
    return order + [F.col(c).asc_nulls_last() for c in schemas.DIM_CLIENTE[1:]]


def dim_cliente_history(raw_master: DataFrame) -> DataFrame:
    """Validity periods of each customer's tracked attributes.

    One snapshot per customer and day (the row the dimension's order ranks
    first); a version starts on the first day and whenever any tracked
    attribute differs from the previous snapshot, NULL equal to NULL. The
    per-customer walk is over snapshot days, so its size is bounded by the
    calendar, not by the number of master rows.
    """
    rows = raw_master.where(F.col("codigo_cliente").isNotNull())
    w_day = Window.partitionBy("codigo_cliente", "fecha").orderBy(*customer_order(), F.col("direccion").asc_nulls_last())
    daily = (
        rows.withColumn("_r", F.row_number().over(w_day)).where("_r = 1")
        .select("codigo_cliente", "fecha", *TRACKED)
    )
    w = Window.partitionBy("codigo_cliente").orderBy("fecha")
    same = None
    for c in TRACKED:
        eq = F.col(c).eqNullSafe(F.lag(c).over(w))
        same = eq if same is None else same & eq
    first = F.lag("fecha").over(w).isNull()
    starts = daily.withColumn("_start", first | ~same).where("_start")
    versions = starts.withColumn("valid_to", F.lead("fecha").over(w))
    return versions.select(
        "codigo_cliente", F.col("fecha").alias("valid_from"), "valid_to", *TRACKED,
        F.col("valid_to").isNull().alias("is_current"),
    )


def customer_candidates(deliveries: DataFrame) -> DataFrame:
    """The best row of each customer within each delivery, under the dimension's order.

    ``deliveries`` holds master rows with archivo, recibido and fecha.
    """
    keys = ["archivo", "recibido"]
    w = Window.partitionBy(*keys, "codigo_cliente").orderBy(*customer_order())
    return (
        deliveries.select(*keys, *schemas.DIM_CLIENTE, "fecha")
        .withColumn("_r", F.row_number().over(w)).where("_r = 1").drop("_r")
    )


def upsert_customers(dim: DataFrame, candidates: DataFrame, objects: DataFrame) -> DataFrame:
    """The customer dimension after the given objects (``archivo``) were delivered.

    ``candidates`` holds those of every delivery so far; an object's latest one
    counts. Customers that the objects touch, in any of their deliveries, are
    ranked again; all others keep their row in ``dim``.
    """
    hit = F.col("codigo_cliente").eqNullSafe(F.col("_touched"))
    touched = candidates.join(objects, "archivo", "left_semi").select(F.col("codigo_cliente").alias("_touched")).distinct()
    latest = candidates.groupBy("archivo").agg(F.max("recibido").alias("recibido"))
    current = candidates.join(touched, hit, "left_semi").join(latest, ["archivo", "recibido"], "left_semi")
    ranked = latest_per_key(current, "codigo_cliente", customer_order()).select(*schemas.DIM_CLIENTE)
    return dim.join(touched, hit, "left_anti").unionByName(ranked)
