"""Stock moves between a distributor's branches before anything is bought."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from salesmart.operators.inventory import KEYS, latest_stock_and_sales

HISTORY_WEEKS = 4
BRANCHES_PER_DISTRIBUTOR = 25  # distributor n has branches 25n+1 to 25n+25


def replenishment_plan(fact_stock: DataFrame, fact_ventas: DataFrame) -> DataFrame:
    """Units each short branch receives of a SKU, from a sister branch or bought.

    A branch needs one average week of sales. Within a distributor and SKU,
    spare and missing units are laid end to end in branch order on two lines of
    units; where a giver's stretch overlaps a receiver's, that many units move.
    What lies beyond the last spare unit is bought (``from_sucursal`` NULL). A
    group holds a distributor's branches, so its list of givers stays short.
    """
    pairs = latest_stock_and_sales(fact_stock, fact_ventas, 7 * HISTORY_WEEKS).where("stock IS NOT NULL")
    need = F.greatest(F.ceil(F.col("sold") / HISTORY_WEEKS), F.lit(0).cast("bigint"))
    balance = pairs.select(
        *KEYS, F.floor((F.col("codigo_sucursal") - 1) / BRANCHES_PER_DISTRIBUTOR).alias("_distributor"),
        (F.col("stock") - need).alias("_balance"),
    )
    group = Window.partitionBy("_distributor", "SKU_codigo")
    so_far = group.orderBy("codigo_sucursal").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    zero = F.lit(0).cast("bigint")
    spare, short = F.greatest(F.col("_balance"), zero), F.greatest(-F.col("_balance"), zero)
    laid = balance.withColumns({
        "_given": F.sum(spare).over(so_far), "_taken": F.sum(short).over(so_far), "_spare": F.sum(spare).over(group),
    })
    giver = F.struct(
        F.col("codigo_sucursal").alias("branch"), (F.col("_given") - spare).alias("begin"), F.col("_given").alias("end")
    )
    market = F.struct(
        F.lit(None).cast("bigint").alias("branch"), F.col("_spare").alias("begin"), F.col("_taken").alias("end")
    )
    givers = laid.withColumn("_givers", F.collect_list(F.when(F.col("_balance") > 0, giver)).over(group))
    moves = givers.where("_balance < 0").withColumn("_from", F.explode(F.concat("_givers", F.array(market))))
    units = F.least("_taken", "_from.end") - F.greatest(F.col("_taken") - short, F.col("_from.begin"))
    return moves.select(*KEYS, F.col("_from.branch").alias("from_sucursal"), units.alias("units")).where("units > 0")
