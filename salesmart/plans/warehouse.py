"""Jobs that return one warehouse layer table each, from a feed root.

Each function takes ``(spark, root)``, where ``root`` holds the feed tables,
and returns a lazy DataFrame. :mod:`salesmart.plans.refresh` writes them all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from salesmart.plans.star import Star
from salesmart.sources import feeds


def raw_ventas(spark: SparkSession, root: str) -> DataFrame:
    """Every sales drop as typed raw sales, with distributor and date from its path."""
    return feeds.raw_ventas(spark, root)


def raw_stock(spark: SparkSession, root: str) -> DataFrame:
    """Every stock snapshot drop as typed raw stock."""
    return feeds.raw_stock(spark, root)


def raw_maestro(spark: SparkSession, root: str) -> DataFrame:
    """Every customer-master drop as typed raw master rows; no customer dedup."""
    return feeds.raw_maestro(spark, root)


def fact_ventas(spark: SparkSession, root: str) -> DataFrame:
    """Sales fact: raw sales lines with units or amount non-zero."""
    return Star(spark, root).fact_ventas


def fact_stock(spark: SparkSession, root: str) -> DataFrame:
    """Daily stock snapshot fact, zero stock and repeated keys kept."""
    return Star(spark, root).fact_stock


def dim_cliente(spark: SparkSession, root: str) -> DataFrame:
    """Customer dimension: the row with the latest sign-up date per customer code."""
    return Star(spark, root).dim_cliente


def dim_producto(spark: SparkSession, root: str) -> DataFrame:
    """Product dimension: description and unit from each SKU's latest stock row."""
    return Star(spark, root).dim_producto


def dim_sucursal(spark: SparkSession, root: str) -> DataFrame:
    """Branch dimension: address, coordinates and distributor from the latest master row."""
    return Star(spark, root).dim_sucursal


def dim_fecha(spark: SparkSession, root: str) -> DataFrame:
    """Calendar dimension over the distinct business dates of raw sales."""
    return Star(spark, root).dim_fecha


def dm_marketing(spark: SparkSession, root: str) -> DataFrame:
    """Marketing mart: every sale with product, customer, branch and calendar labels."""
    return Star(spark, root).dm_marketing


def dm_logistica(spark: SparkSession, root: str) -> DataFrame:
    """Logistics mart: units sold with customer location and branch coordinates."""
    return Star(spark, root).dm_logistica


def dm_finanzas(spark: SparkSession, root: str) -> DataFrame:
    """Finance mart: sales with same-day stock, product and the customer's overdue debt."""
    return Star(spark, root).dm_finanzas
