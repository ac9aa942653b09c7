"""Lazy access to every layer built from one feed root.

``Star(spark, root)`` exposes the raw tables, the star schema and the marts
as DataFrame plans built on first use; jobs that read several layers share one
set of plans. Only the dimensions that the marts look up are written first.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from salesmart.operators import marts as M
from salesmart.operators import warehouse as W
from salesmart.session import stored
from salesmart.sources import feeds


class Star:
    def __init__(self, spark: SparkSession, root: str, month_names: str = "mart"):
        self.spark = spark
        self.root = root
        self.month_names = month_names

    def table(self, name: str) -> DataFrame:
        return feeds.read_table(self.spark, self.root, name)

    @cached_property
    def raw_ventas(self) -> DataFrame:
        return feeds.raw_ventas(self.spark, self.root)

    @cached_property
    def raw_stock(self) -> DataFrame:
        return feeds.raw_stock(self.spark, self.root)

    @cached_property
    def raw_maestro(self) -> DataFrame:
        return feeds.raw_maestro(self.spark, self.root)

    @cached_property
    def kept_sales(self) -> DataFrame:
        return W.kept_sales(self.raw_ventas)

    @cached_property
    def fact_ventas(self) -> DataFrame:
        return W.fact_ventas(self.raw_ventas)

    @cached_property
    def fact_stock(self) -> DataFrame:
        return W.fact_stock(self.raw_stock)

    @cached_property
    def dim_cliente(self) -> DataFrame:
        return W.dim_cliente(self.raw_maestro)

    @cached_property
    def dim_producto(self) -> DataFrame:
        return W.dim_producto(self.raw_stock)

    @cached_property
    def dim_sucursal(self) -> DataFrame:
        return W.dim_sucursal(self.raw_maestro)

    @cached_property
    def dim_fecha(self) -> DataFrame:
        return W.dim_fecha(self.raw_ventas)

    # A dimension built inside the plan of a join is already partitioned by its
    # key, which keeps Spark from splitting a hot customer's sales. Joins to
    # sales take these copies, which are written and read back.

    @cached_property
    def stored_customers(self) -> DataFrame:
        return stored(self.dim_cliente)

    @cached_property
    def stored_products(self) -> DataFrame:
        return stored(self.dim_producto)

    @cached_property
    def stored_branches(self) -> DataFrame:
        return stored(self.dim_sucursal)

    @cached_property
    def dm_marketing(self) -> DataFrame:
        return M.dm_marketing(self.fact_ventas, self.stored_customers, self.stored_products,
                              self.stored_branches, self.month_names)

    @cached_property
    def dm_logistica(self) -> DataFrame:
        return M.dm_logistica(self.fact_ventas, self.stored_customers, self.stored_branches,
                              self.month_names)

    @cached_property
    def dm_finanzas(self) -> DataFrame:
        return M.dm_finanzas(self.fact_ventas, self.fact_stock, self.stored_customers,
                             self.stored_products, self.stored_branches, self.month_names)
