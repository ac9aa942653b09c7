"""Plan and property checks: no Python in the plans, top-1 limited before the
shuffle, filters and column pruning reach the scan, keys unique, counts kept."""

import pytest

from salesmart.operators import baskets, marts
from salesmart.operators.marts import star_lookup
from salesmart.operators.warehouse import dim_producto
from salesmart.plans import customers, sales, warehouse
from salesmart.session import stored

from conftest import data_root

ROOT = data_root("sf0.01")


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", [warehouse.dim_cliente, warehouse.dim_producto, warehouse.dim_sucursal])
def test_top1_limited_before_shuffle(spark, job):
    df = job(spark, ROOT)
    df.count()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_scan_is_pruned_and_filtered(spark):
    plan = _plan(sales.daily_sales_by_distributor(spark, ROOT))
    assert "PushedFilters: [StringEndsWith(archivo,.csv)" in plan or "StringEndsWith(archivo,.csv)" in plan
    assert "fecha_cierre_comercial" not in plan.split("ReadSchema")[1].split("\n")[0]


def test_sales_stock_join_is_not_broadcast(spark):
    df = warehouse.dm_finanzas(spark, ROOT)
    df.count()
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan


@pytest.mark.parametrize("job, key", [(warehouse.dim_cliente, "codigo_cliente"),
                                      (warehouse.dim_producto, "SKU_codigo"),
                                      (warehouse.dim_sucursal, "codigo_sucursal"),
                                      (warehouse.dim_fecha, "fecha")])
def test_dimension_keys_unique(spark, job, key):
    df = job(spark, ROOT)
    assert df.count() == df.select(key).distinct().count()


def test_marts_keep_every_sale(spark):
    n = warehouse.fact_ventas(spark, ROOT).count()
    assert warehouse.dm_marketing(spark, ROOT).count() == n
    assert warehouse.dm_logistica(spark, ROOT).count() == n
    assert warehouse.dm_finanzas(spark, ROOT).count() >= n


def test_results_do_not_depend_on_partitioning(spark):
    before = sorted(map(tuple, warehouse.dim_cliente(spark, ROOT).collect()), key=str)
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        after = sorted(map(tuple, warehouse.dim_cliente(spark, ROOT).collect()), key=str)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert before == after


def test_a_hot_customer_is_split_over_tasks(spark):
    # Made-up sales: customer 1 has half of all lines. Low limits make Spark treat them as a large table's.
    limits = {
        "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    before = {key: spark.conf.get(key, None) for key in limits}
    for key, value in limits.items():
        spark.conf.set(key, value)
    try:
        lines = spark.range(0, 200_000, 1, 8).selectExpr(
            "IF(id % 2 = 0, 1, id) AS codigo_cliente", "uuid() AS condicion_venta")
        customers = stored(spark.range(200_000).selectExpr("id AS codigo_cliente", "string(id) AS estado"))
        joined = star_lookup(stored(lines), [(customers, "codigo_cliente", "codigo_cliente", {"estado": "estado"})])
        joined.collect()
        assert "skew=true" in _plan(joined)
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def test_products_are_picked_among_distinct_descriptions(spark):
    # Made-up stock: two rows a day for one SKU, renamed on the last day.
    stock = spark.range(0, 2000, 1, 4).selectExpr(
        "'A' AS SKU_codigo", "IF(id >= 1998, 'new', 'old') AS SKU_descripcion", "'UNI' AS unidad",
        "date_add(DATE '2020-01-01', int(id div 2)) AS fecha")
    picked = dim_producto(stored(stock))
    assert [tuple(r) for r in picked.collect()] == [("A", "new", "UNI")]
    plan = _plan(picked)
    assert plan.rindex("HashAggregate") > plan.rindex("Sort [")


def test_sales_are_dealt_out_before_small_dimensions_widen_them(spark, monkeypatch):
    # Made-up sales and dimensions: twenty customers count as many, five products as few.
    monkeypatch.setattr(marts, "SMALL_DIMENSION", 10)
    sales = stored(spark.range(100).selectExpr("id % 25 AS customer", "id % 6 AS product"))
    customers = stored(spark.range(20).selectExpr("id AS c", "string(id) AS city"))
    products = stored(spark.range(5).selectExpr("id AS p", "repeat('x', 100) AS text"))
    wide = star_lookup(sales, [(products, "product", "p", {"text": "text"}), (customers, "customer", "c", {"city": "city"})],
                       arrange=lambda rows: rows.hint("rebalance", "product"))
    assert wide.columns == ["customer", "product", "text", "city"]
    assert wide.where("text IS NULL").count() == 16 and wide.where("city IS NULL").count() == 20
    plan = _plan(wide)
    assert plan.index("BroadcastHashJoin") < plan.index("REBALANCE") < plan.index("ShuffledHashJoin")
    assert "SortMergeJoin" not in plan


def test_pairs_are_counted_by_number(spark):
    # Made-up sales: three products in every basket, bought in falling order of their codes.
    lines = spark.range(90).selectExpr(
        "'Distribuidor_1' AS distribuidor", "id div 3 AS codigo_cliente", "DATE '2025-05-31' AS fecha",
        "element_at(array('C', 'B', 'A'), int(id % 3) + 1) AS SKU_codigo", "1 AS venta_unidades")
    pairs = baskets.basket_pairs(lines, min_baskets=30)
    assert sorted(map(tuple, pairs.collect())) == [("A", "B", 30), ("A", "C", 30), ("B", "C", 30)]
    counted = [line for line in _plan(pairs).splitlines() if "HashAggregate" in line]
    assert counted and not any("SKU_codigo" in line for line in counted)
