"""Driving routes over a branch's customers, one per visit day."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
ROUTE_SCHEMA = (
    "codigo_sucursal bigint, dias_visita string, stop int, codigo_cliente bigint, lat double, long double, leg_km double"
)


def distance_km(lat: float, long: float, lats: np.ndarray, longs: np.ndarray) -> np.ndarray:
    """Great-circle distances from one point to many (haversine)."""
    lat, long, lats, longs = (np.radians(v) for v in (lat, long, lats, longs))
    half = np.sin((lats - lat) / 2) ** 2 + np.cos(lat) * np.cos(lats) * np.sin((longs - long) / 2) ** 2
    return 2 * EARTH_RADIUS_KM * np.arcsin(np.sqrt(np.minimum(half, 1.0)))


def drive(customers: pd.DataFrame) -> pd.DataFrame:
    """One route: always on to the nearest customer left, the smaller code on a tie."""
    left = customers.sort_values("codigo_cliente", ignore_index=True)
    lats, longs = left["lat"].to_numpy(), left["long"].to_numpy()
    lat, long = left["_start_lat"].iloc[0], left["_start_long"].iloc[0]
    unvisited, order, legs = np.arange(len(left)), [], []
    while len(unvisited):
        if pd.isna(lat) or pd.isna(long):
            nearest, leg = 0, None
        else:
            km = distance_km(lat, long, lats[unvisited], longs[unvisited])
            nearest = int(np.argmin(np.nan_to_num(km, nan=np.inf)))
            leg = km[nearest]
        stop = unvisited[nearest]
        order.append(stop)
        legs.append(leg)
        lat, long = lats[stop], longs[stop]
        unvisited = np.delete(unvisited, nearest)
    route = left.iloc[order].assign(stop=np.arange(1, len(left) + 1), leg_km=pd.array(legs, dtype="Float64"))
    return route[["codigo_sucursal", "dias_visita", "stop", "codigo_cliente", "lat", "long", "leg_km"]]


def delivery_routes(raw_master: DataFrame, dim_sucursal: DataFrame) -> DataFrame:
    """Every customer once on the route of its branch and visit day, with the length of each leg.

    Each stop depends on the one before, so a route is built in one task from
    its customers' codes and coordinates alone; master rows are first reduced to
    one per branch and customer, which Spark does before the shuffle.
    """
    needed = ["codigo_sucursal", "codigo_cliente", "dias_visita", "lat", "long"]
    latest = Window.partitionBy("codigo_sucursal", "codigo_cliente").orderBy(
        F.col("fecha").desc(), "dias_visita", "lat", "long")
    customers = (
        raw_master.select(*needed, "fecha").dropna(subset=needed[:3])
        .where(F.col("lat").isNotNull() & F.col("long").isNotNull())
        .withColumn("_rank", F.row_number().over(latest)).where("_rank = 1").select(*needed)
    )
    starts = dim_sucursal.select("codigo_sucursal", F.col("lat").alias("_start_lat"), F.col("long").alias("_start_long"))
    return (
        customers.join(starts, "codigo_sucursal", "left")
        .groupBy("codigo_sucursal", "dias_visita").applyInPandas(drive, ROUTE_SCHEMA)
    )
