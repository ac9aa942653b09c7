"""Identity clusters, incremental dimension, history, baskets and sketches."""

import collections
import datetime as dt

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from salesmart.operators import forecast, identity, sales
from salesmart.plans import customers, ingest, sales as sales_jobs, warehouse
from salesmart.plans.star import Star
from salesmart.sources.feeds import read_table

from compare import assert_rows_equal, assert_same_rows
from conftest import data_root, duck

ROOT = data_root("sf0.01")


def _union_find_clusters(rows):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    hubs = {}
    for code, cuit, tel in rows:
        find(code)
        for hub in (("c", cuit) if cuit is not None else None, ("t", tel) if tel is not None else None):
            if hub is None:
                continue
            if hub in hubs:
                a, b = find(hubs[hub]), find(code)
                if a != b:
                    parent[max(a, b)] = min(a, b)
            else:
                hubs[hub] = code
    groups = collections.defaultdict(list)
    for code in parent:
        groups[find(code)].append(code)
    return [(c, min(g), len(g)) for g in groups.values() for c in g]


def test_identity_clusters_match_union_find(spark):
    raw = Star(spark, ROOT).raw_maestro.where(F.col("codigo_cliente").isNotNull())
    rows = [tuple(r) for r in raw.select("codigo_cliente", "cuit", "telefono").collect()]
    got = [tuple(r) for r in customers.customer_identity_clusters(spark, ROOT).collect()]
    assert_rows_equal(got, _union_find_clusters(rows))


def test_identity_long_chain(spark):
    # Made-up chain for the test: code i shares a phone with i+1, so 40 codes form one cluster.
    rows = [Row(codigo_cliente=i, cuit=None, telefono=f"11-{1000000 + i // 2 * 2 + (i % 2)}")
            for i in range(40)]
    rows = [Row(codigo_cliente=i, cuit=None, telefono=f"11-{1000000 + i}") for i in range(40)]
    rows += [Row(codigo_cliente=i + 1, cuit=None, telefono=f"11-{1000000 + i}") for i in range(39)]
    rows += [Row(codigo_cliente=100, cuit=20123456789, telefono=None)]
    df = spark.createDataFrame(rows, "codigo_cliente bigint, cuit bigint, telefono string")
    got = sorted(tuple(r) for r in identity.customer_identity_clusters(df).collect())
    assert got == sorted([(i, 0, 40) for i in range(40)] + [(100, 100, 1)])


def test_upsert_in_batches_equals_rebuild(spark):
    got = [tuple(r) for r in customers.upsert_dim_cliente(spark, ROOT, batches=3).collect()]
    want = [tuple(r) for r in warehouse.dim_cliente(spark, ROOT).collect()]
    assert_rows_equal(got, want)


def test_history_matches_sql(spark):
    assert_same_rows(customers.dim_cliente_history(spark, ROOT), duck(ROOT),
                     customers.DIM_CLIENTE_HISTORY_SQL)


def test_forecast_by_hand(spark):
    # Made-up sales: 21 units on a Sunday and 7 on a Monday, so one unit a day over 28 days.
    lines = spark.createDataFrame([
        (26, "A", dt.date(2025, 8, 31), 20, "Kiosco", "Jugo"), (26, "A", dt.date(2025, 8, 31), 1, "Kiosco", "Jugo"),
        (26, "A", dt.date(2025, 8, 25), 7, "Kiosco", "Jugo"),
    ], "codigo_sucursal long, SKU_codigo string, fecha date, venta_unidades long, tipo_negocio string, SKU_descripcion string")
    rows = forecast.demand_forecast(lines, horizon_days=7).orderBy("fecha").collect()
    spring = 1.1 / 0.7  # beverages: demand in September over demand in August
    want = [1.75 * spring, 0, 0, 0, 0, 0, 5.25 * spring]  # Monday to Sunday
    assert [r["forecast_units"] for r in rows] == pytest.approx(want)


def test_visit_days_by_hand(spark):
    # Made-up customer, visited on Mondays since the latest snapshot; it bought on two Mondays and a Tuesday.
    master = spark.createDataFrame(
        [(1001, "02", dt.date(2025, 5, 1)), (1001, "01", dt.date(2025, 5, 2)), (1001, "x", dt.date(2025, 5, 3))],
        "codigo_cliente long, dias_visita string, fecha date")
    days = [dt.date(2025, 6, 2), dt.date(2025, 6, 2), dt.date(2025, 6, 9), dt.date(2025, 6, 10)]
    bought = spark.createDataFrame([(1001, d) for d in days] + [(1002, days[0])], "codigo_cliente long, fecha date")
    got = [tuple(r) for r in sales.visit_day_compliance(bought, sales.visit_days(master)).collect()]
    assert got == [(1001, 1, 3, 2, pytest.approx(2 / 3))]


def test_stored_results_after_two_runs(spark):
    for job, table in ((sales_jobs.sales_summary, "datamart.sales_summary"),
                       (customers.dim_cliente_history, "dwh.dim_cliente_history")):
        for _ in range(2):
            assert_rows_equal(job(spark, ROOT).collect(), spark.table(table).collect())
    users = ingest.staging_users(spark, ROOT).count()
    before = spark.table("staging.users").count()
    ingest.staging_users(spark, ROOT)
    assert spark.table("staging.users").count() == before + users > users > 0


def test_identity_chain_with_smallest_codes_at_its_ends(spark):
    # Made-up chain of 500 codes for the test; neighbours share a phone.
    n = 500
    order = [1, *range(3, n + 1), 2]
    rows = [(code, f"p{i + side}") for i, code in enumerate(order) for side in (0, 1)]
    df = spark.createDataFrame(rows, "codigo_cliente long, telefono string").selectExpr("*", "CAST(NULL AS LONG) AS cuit")
    got = identity.customer_identity_clusters(df).collect()
    assert {r["cluster_id"] for r in got} == {1} and len(got) == n
