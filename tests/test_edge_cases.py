"""Hand-derived edge cases: tiny feeds with known answers, rule cases and path cases.

All rows here are made up for the tests.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from salesmart.functions.lineage import date_from_path, distributor_from_path
from salesmart.operators import marts as M
from salesmart.operators import quality
from salesmart.operators import rules as R
from salesmart.operators import warehouse as W
from salesmart.schemas import MASTER, SALES, STOCK
from salesmart.sources import feeds

D = dt.date.fromisoformat
ARRIVED = dt.datetime(2025, 9, 1)


def _feed(spark, spec, stem, rows):
    """Feed rows: each row is (fecha, *values); the path carries the date."""
    data = [(f"Distribuidor_1/{stem}_{r[0]}.csv", ARRIVED, *r[1:]) for r in rows]
    schema = "archivo string, recibido timestamp_ntz, " + ", ".join(
        f"{n} {t.simpleString()}" for n, t in spec.columns)
    return spark.createDataFrame(data, schema)


@pytest.fixture(scope="module")
def star(spark):
    sales = _feed(spark, SALES, "Venta_Clientes", [
        ("2025-05-31", 26, 1001, None, "A", 10, 100.0, "CTD"),     # v1
        ("2025-05-30", 26, 1001, None, "A", 0, 0.0, "CTD"),        # v2
        ("2025-06-01", 26, 1002, None, "B", 0, 5.0, "CTD"),        # v3
        ("2025-07-07", 99, 9999, None, "Z", -2, -20.0, "CTD"),     # v4
        ("2025-06-01", 26, 1001, None, "A", None, 0.0, "CTD"),     # v5
        ("2025-06-01", 26, None, None, "A", None, 7.5, "CTD"),     # v6
    ])
    stock = _feed(spark, STOCK, "StockPeriodo", [
        ("2025-05-31", 26, None, "A", "Jugo viejo", 50, "UNI"),    # s1
        ("2025-05-31", 26, None, "A", "Jugo viejo", 60, "UNI"),    # s2
        ("2025-06-02", 26, None, "A", "Jugo nuevo", 40, "CAJ"),    # s3
        ("2025-06-01", 26, None, "B", "Galleta", 0, "UNI"),        # s4
    ])
    master_cols = [n for n, _ in MASTER.columns]

    def m(fecha, branch, cust, addr, alta, debt):
        v = {c: None for c in master_cols}
        v.update(codigo_sucursal=branch, codigo_cliente=cust, direccion=addr, fecha_alta=D(alta),
                 deuda_vencida=debt, tipo_negocio="Comercial", nombre_cliente="X")
        return (fecha, *[v[c] for c in master_cols])

    master = _feed(spark, MASTER, "Maestro", [
        m("2025-05-30", 26, 1001, "Calle 1", "2024-03-01", 100.0),   # m1
        m("2025-06-02", 26, 1001, "Calle 2", "2023-01-01", 200.0),   # m2
        m("2025-05-30", 26, 1002, "Calle 3", "2024-01-01", 0.0),     # m3
        m("2025-05-31", 26, 1002, "Calle 4", "2024-01-01", 50.0),    # m4
        m("2025-05-31", 27, None, "Calle 5", "2024-01-01", 9.0),     # m5
    ])
    raw_s = feeds.raw_from_feed(sales, SALES)
    raw_k = feeds.raw_from_feed(stock, STOCK)
    raw_m = feeds.raw_from_feed(master, MASTER)
    fv, fs = W.fact_ventas(raw_s), W.fact_stock(raw_k)
    dc, dp, ds = W.dim_cliente(raw_m), W.dim_producto(raw_k), W.dim_sucursal(raw_m)
    return dict(raw_sales=raw_s, fv=fv, fs=fs, dc=dc, dp=dp, ds=ds, df=W.dim_fecha(raw_s),
                mk=M.dm_marketing(fv, dc, dp, ds), lg=M.dm_logistica(fv, dc, ds),
                fz=M.dm_finanzas(fv, fs, dc, dp, ds))


def test_fact_filter_is_three_valued(star):
    got = sorted((r.codigo_cliente or 0, str(r.fecha)) for r in star["fv"].collect())
    assert got == [(0, "2025-06-01"), (1001, "2025-05-31"), (1002, "2025-06-01"), (9999, "2025-07-07")]


def test_fact_stock_keeps_repeats_and_zero(star):
    assert sorted(r.Stock_unidades for r in star["fs"].collect()) == [0, 40, 50, 60]


def test_customer_dimension_order(star):
    got = {r.codigo_cliente: (str(r.fecha_alta), r.deuda_vencida) for r in star["dc"].collect()}
    assert got == {1001: ("2024-03-01", 100.0), 1002: ("2024-01-01", 50.0), None: ("2024-01-01", 9.0)}


def test_product_and_branch_dimensions(star):
    assert {(r.SKU_codigo, r.SKU_descripcion, r.unidad) for r in star["dp"].collect()} == {
        ("A", "Jugo nuevo", "CAJ"), ("B", "Galleta", "UNI")}
    assert {(r.codigo_sucursal, r.direccion) for r in star["ds"].collect()} == {(26, "Calle 2"), (27, "Calle 5")}


def test_date_dimension(star):
    got = sorted((str(r.fecha), r.nombre_dia, r.dia, r.mes, r.anio) for r in star["df"].collect())
    assert got == [("2025-05-30", "Viernes", 30, 5, 2025), ("2025-05-31", "Sábado", 31, 5, 2025),
                   ("2025-06-01", "Domingo", 1, 6, 2025), ("2025-07-07", "Lunes", 7, 7, 2025)]


def test_marketing_mart(star):
    rows = star["mk"].collect()
    assert len(rows) == 4
    v1 = next(r for r in rows if r.codigo_cliente == 1001)
    assert (v1.SKU_descripcion, v1.numero_dia_semana, v1.nombre_mes) == ("Jugo nuevo", 6, "Mayo")
    v4 = next(r for r in rows if r.codigo_cliente == 9999)
    assert (v4.SKU_codigo, v4.nombre_mes, v4.distribuidor) == (None, "Junio", None)


def test_logistics_mart(star):
    rows = star["lg"].collect()
    assert len(rows) == 4
    assert sorted((r.codigo_sucursal or 0, r.direccion or "") for r in rows) == [
        (0, ""), (26, "Calle 2"), (26, "Calle 2"), (26, "Calle 2")]


def test_finance_mart_repeats_stock(star):
    rows = star["fz"].collect()
    assert len(rows) == 5
    v1 = sorted(r.Stock_unidades for r in rows if str(r.fecha) == "2025-05-31")
    assert v1 == [50, 60]
    v3 = [r for r in rows if r.SKU_codigo == "B"]
    assert [r.Stock_unidades for r in v3] == [0]
    v4 = [r for r in rows if r.codigo_sucursal == 99]
    assert len(v4) == 1 and v4[0].SKU_codigo is None
    v6 = [r for r in rows if r.venta_importe == 7.5]
    assert v6[0].Stock_unidades is None and v6[0].deuda_vencida is None


@pytest.mark.parametrize("path, distributor, date", [
    ("Distribuidor_12/x_2025-05-31.csv", "Distribuidor_12", "2025-05-31"),
    ("Distribuidor_1/x_20250531.csv", "Distribuidor_1", "2025-05-31"),
    ("Distribuidor_1/x_2025_05_31.csv", "Distribuidor_1", "2025-05-31"),
    ("otros/x_2025-05-31.csv", "Desconocido", "2025-05-31"),
    ("2024-01-01/Distribuidor_1/x_2025-05-31.csv", "Distribuidor_1", "2024-01-01"),
    ("Distribuidor_1/x.csv", "Distribuidor_1", None),
    ("Distribuidor_1/x_20251345.csv", "Distribuidor_1", None),
    ("Distribuidor_1/x_2025-02-30.csv", "Distribuidor_1", None),
])
def test_path_lineage(spark, path, distributor, date):
    row = spark.createDataFrame([(path,)], "p string").select(
        distributor_from_path(F.col("p")).alias("d"), date_from_path(F.col("p")).alias("f")).first()
    assert row.d == distributor
    assert (str(row.f) if row.f else None) == date


def test_bad_path_date_fails_the_load(spark):
    feed = spark.createDataFrame(
        [("Distribuidor_1/x.csv", ARRIVED, 1, 1, None, "A", 1, 1.0, "CTD")],
        "archivo string, recibido timestamp_ntz, " + ", ".join(
            f"{n} {t.simpleString()}" for n, t in SALES.columns))
    with pytest.raises(feeds.BadPathError, match="no valid business date in path: Distribuidor_1/x.csv"):
        feeds.raw_from_feed(feed, SALES).collect()


def test_empty_feed_is_refused(spark):
    feed = spark.createDataFrame([("notes.txt", ARRIVED, *([None] * 7))],
                                 "archivo string, recibido timestamp_ntz, " + ", ".join(
                                     f"{n} {t.simpleString()}" for n, t in SALES.columns))
    with pytest.raises(feeds.EmptyFeedError):
        feeds.raw_from_feed(feed, SALES)


def test_redelivery_replaces_earlier_rows(spark):
    cols = "archivo string, recibido timestamp_ntz, " + ", ".join(
        f"{n} {t.simpleString()}" for n, t in SALES.columns)
    path = "Distribuidor_1/Venta_Clientes_2025-05-31.csv"
    feed = spark.createDataFrame([
        (path, dt.datetime(2025, 6, 1), 26, 1001, None, "A", 5, 1.0, "CTD"),
        (path, dt.datetime(2025, 6, 1), 26, 1001, None, "A", 5, 1.0, "CTD"),
        (path, dt.datetime(2025, 6, 3), 26, 1001, None, "A", 7, 1.0, "CTD"),
    ], cols)
    assert [r.venta_unidades for r in feeds.raw_from_feed(feed, SALES).collect()] == [7]


def _rows(spark, rows, schema):
    return spark.createDataFrame(rows, schema)


def test_classification_cases(spark):
    df = _rows(spark, [("a", "Jugo dulce"), ("b", "JABÓN"), ("c", "jabon"), ("d", "laptop basic"),
                       ("e", "Standard"), ("f", "agua"), ("g", None)], "SKU_codigo string, SKU_descripcion string")
    types = {r.SKU_codigo: r.product_type for r in R.classify_product_type(df).collect()}
    tiers = {r.SKU_codigo: (r.tier, r.price_lo) for r in R.classify_product_tier(df).collect()}
    assert [types[k] for k in "abcg"] == ["beverages", "cleaning", "default", "default"]
    assert [tiers[k][0] for k in "defg"] == ["PREMIUM", "BASIC", "STANDARD", "STANDARD"]
    assert tiers["d"][1] == 800.0


FIN = ("fecha date, SKU_descripcion string, tipo_negocio string, unidad string, "
       "Stock_unidades bigint, venta_unidades bigint")


def test_season_and_factor_cases(spark):
    df = _rows(spark, [(D("2025-01-15"), "Jugo", "Supermercado", "UNI", 1, 1),
                       (D("2025-05-15"), "agua", "Supermercado", "UNI", 1, 1)], FIN)
    got = [(r.season, r.seasonal_factor) for r in R.seasonal_factor(df).orderBy("fecha").collect()]
    assert got == [("SUMMER", 1.5), ("AUTUMN", 0.95)]
    prem = _rows(spark, [(D("2025-01-15"), "Premium", "Supermercado", "UNI", 1, 1)], FIN)
    r = R.demand_factors(prem).first()
    assert (r.business_factor, r.product_factor, r.turnover_factor) == (1.1, 1.2, 0.96)


def test_band_cases(spark):
    df = _rows(spark, [(D("2025-01-15"), "Jugo", "Distribuidora", "UNI", 100, 30),
                       (D("2025-01-15"), "Jugo", "Mayorista", "CAJ", None, None)], FIN)
    stock = {r.tipo_negocio: (r.stock_lo, r.stock_hi) for r in R.stock_band(df).collect()}
    assert stock == {"Distribuidora": (112, 450), "Mayorista": (30, 150)}
    sales = {r.tipo_negocio: (r.sales_lo, r.sales_hi, r.sales_status) for r in R.sales_band(df).collect()}
    assert sales["Distribuidora"] == (27, 100, "within")
    assert sales["Mayorista"][2] is None


def test_volume_pricing_cases(spark):
    fact = _rows(spark, [(1, "P", D("2025-01-01"), 1, u, 0.0, "CTD") for u in (20, 21, 50, 51)],
                 "codigo_cliente bigint, SKU_codigo string, fecha date, codigo_sucursal bigint, "
                 "venta_unidades bigint, venta_importe double, condicion_venta string")
    dim = _rows(spark, [(1, "Comercial")], "codigo_cliente bigint, tipo_negocio string")
    prices = _rows(spark, [("P", 100.0)], "SKU_codigo string, precio_base double")
    got = {r.venta_unidades: (r.amount_lo, r.amount_hi) for r in R.volume_pricing(fact, dim, prices).collect()}
    assert got == {20: (2000.0, 2000.0), 21: (1932.0, 2058.0), 50: (4600.0, 4900.0), 51: (4335.0, 4845.0)}


def test_depletion_cases(spark):
    df = _rows(spark, [(D("2025-08-31") - dt.timedelta(days=d), "x", "x", "UNI", 100, 5) for d in (0, 24, 29, 30)],
               FIN)
    got = sorted((str(r.fecha), r.projected_stock) for r in R.stock_depletion(df, "2025-08-31", 30).collect())
    assert [g[1] for g in got] == [None, 0, 14, 95]


def test_debt_cases(spark):
    df = _rows(spark, [(1, "Almacén", 0.0), (2, "Kiosco", 0.0)],
               "codigo_cliente bigint, tipo_negocio string, deuda_vencida double")
    got = {r.codigo_cliente: (r.debt_probability, r.expected_debt) for r in R.debt_exposure(df).collect()}
    assert got == {1: (0.6, 3300.0), 2: (0.4, 2200.0)}


def test_geography_cases(spark):
    provinces = _rows(spark, [("Santa Fe", -34.0, -30.0, -62.0, -60.0, ["34"], ["Rosario"]),
                              ("Buenos Aires", -38.0, -34.0, -62.0, -57.0, ["11"], ["La Plata"])],
                      "provincia string, lat_min double, lat_max double, lon_min double, lon_max double, "
                      "codigos_area array<string>, ciudades array<string>")
    cols = [n for n, _ in MASTER.columns]

    def row(prov, city, lat, lon):
        v = {c: None for c in cols}
        v.update(provincia=prov, ciudad=city, lat=lat, long=lon)
        return (*[v[c] for c in cols], "Distribuidor_1", D("2025-05-31"))

    master = spark.createDataFrame([row("Santa Fe", "Rosario", -32.0, -61.0),
                                    row("Santa Fe", "La Plata", -36.0, -58.0),
                                    row("Otra", "Rosario", -40.0, None)], MASTER.raw_schema())
    got = [(r.coords_ok, r.city_ok) for r in R.check_geography(master, provinces).collect()]
    assert sorted(got, key=str) == sorted([(True, True), (False, False), (None, False)], key=str)


def test_identifier_and_range_cases(spark):
    raw = spark.createDataFrame(
        [(b, 1500, None, "ABC-12345-01", 1, 1.0, "CTD", "Distribuidor_1", D("2025-05-31"))
         for b in (25, 26, 50, 51)] + [(None, None, None, "abc-12345-01", 1, 1.0, "CTD", "Desconocido",
                                        D("2025-05-31"))],
        SALES.raw_schema())
    ranges = {(r.distribuidor, r.codigo_sucursal): r.branch_ok for r in R.check_code_ranges(raw).collect()}
    assert [ranges[("Distribuidor_1", b)] for b in (25, 26, 50, 51)] == [False, True, True, False]
    assert ranges[("Desconocido", None)] is None
    cols = [n for n, _ in MASTER.columns]

    def m(cuit, tel):
        v = {c: None for c in cols}
        v.update(cuit=cuit, telefono=tel, provincia="Nowhere")
        return (*[v[c] for c in cols], "Distribuidor_1", D("2025-05-31"))

    master = spark.createDataFrame([m(20123456789, "11-1234567"), m(21123456789, "341234567")],
                                   MASTER.raw_schema())
    provinces = _rows(spark, [("Santa Fe", ["34"])], "provincia string, codigos_area array<string>")
    got = {(r.distribuidor, r.rule): (r.checked, r.failed)
           for r in R.check_identifiers(raw, master, provinces).collect()}
    assert got[("Distribuidor_1", "cuit")] == (2, 1)
    assert got[("Distribuidor_1", "telefono")] == (2, 1)
    assert got[("Desconocido", "sku")] == (1, 1)


def _assortment_brute_force(rows):
    listed = {}
    for branch, sku, day, _ in rows:
        if branch is None or sku is None or day is None:
            continue
        week = day - dt.timedelta(days=day.weekday())
        listed.setdefault(branch, {}).setdefault(week, set()).add(sku)
    out = set()
    for branch, weeks in listed.items():
        order = sorted(weeks)
        for prev, week in zip(order, order[1:]):
            out |= {(branch, week, prev, s, "entered") for s in weeks[week] - weeks[prev]}
            out |= {(branch, week, prev, s, "left") for s in weeks[prev] - weeks[week]}
    return out


def test_copies_are_counted_in_small_parts(spark, monkeypatch):
    monkeypatch.setattr(quality, "ROWS_TOGETHER", 100)
    # Made-up lines in one partition: one value 1,900 times, 100 others once.
    rows = spark.range(2000).coalesce(1).selectExpr("greatest(id, 1899) AS line")
    parts = quality.in_small_parts(rows).groupBy(F.spark_partition_id().alias("part")).count()
    assert parts.agg({"count": "max"}).first()[0] < 200
    assert [tuple(r) for r in quality.duplicate_sales_lines(rows).collect()] == [(1899, 1900)]
