"""Delivery routes checked against a walk in plain Python."""

import datetime as dt
import math

from salesmart.operators.routes import delivery_routes

from compare import assert_rows_equal

DAY = dt.date(2025, 5, 1)
MASTER = "codigo_sucursal bigint, codigo_cliente bigint, dias_visita string, lat double, long double, fecha date"


def _km(a, b):
    if a == b:
        return 0.0
    (lat, long), (lat2, long2) = ([math.radians(v) for v in p] for p in (a, b))
    cos = math.sin(lat) * math.sin(lat2) + math.cos(lat) * math.cos(lat2) * math.cos(long2 - long)
    return 6371 * math.acos(min(1.0, cos))


def _walk(branch, day, start, customers):
    here, left, stops = start, dict(customers), []
    while left:
        code = min(left) if None in here else min(left, key=lambda c: (_km(here, left[c]), c))
        leg = None if None in here else _km(here, left[code])
        here = left.pop(code)
        stops.append((branch, day, len(stops) + 1, code, *here, leg))
    return stops


def test_routes_go_to_the_nearest_customer_left(spark):
    # Made-up customers on a bent line; 1005 and 1006 share an address.
    places = {1000 + i: (-34.0 - i * i % 7 * 0.3, -58.0 - i * 0.21) for i in range(1, 12)} | {1006: (-35.2, -59.05)}
    places[1005] = places[1006]
    rows = [(26, c, "01", lat, long, DAY) for c, (lat, long) in places.items()]
    rows += [(27, c, "02", lat, long, DAY) for c, (lat, long) in places.items()]
    starts = spark.createDataFrame([(26, -34.0, -58.0), (27, None, -58.0)], "codigo_sucursal bigint, lat double, long double")
    got = [tuple(r) for r in delivery_routes(spark.createDataFrame(rows, MASTER), starts).collect()]
    assert_rows_equal([(*r[:6], r[6] and round(r[6], 5)) for r in got], [
        (*r[:6], r[6] and round(r[6], 5))
        for r in _walk(26, "01", (-34.0, -58.0), places) + _walk(27, "02", (None, -58.0), places)])


def test_a_customer_is_on_one_route_of_its_branch(spark):
    # Made-up master rows: an older day, a tie, repeated rows and missing values.
    rows = [
        (26, 1001, "02", -34.0, -58.0, dt.date(2025, 4, 1)), (26, 1001, "03", -34.0, -58.0, DAY),
        (26, 1001, "01", -34.5, -58.0, DAY), (26, 1001, "01", -34.5, -58.0, DAY), (26, 1002, None, -34.0, -58.0, DAY),
        (26, 1003, "01", None, -58.0, DAY), (None, 1004, "01", -34.0, -58.0, DAY),
    ]
    starts = spark.createDataFrame([], "codigo_sucursal bigint, lat double, long double")
    got = [tuple(r) for r in delivery_routes(spark.createDataFrame(rows, MASTER), starts).collect()]
    assert got == [(26, "01", 1, 1001, -34.5, -58.0, None)]
