"""Backlog line parsing checked against Python's csv module on the same lines."""

import csv
import datetime as dt
import re
import tempfile

import pytest
from pyspark.sql import Row
from salesmart.plans import ingest
from salesmart.schemas import MASTER, SALES

from compare import assert_rows_equal, assert_same_rows
from conftest import data_root, duck


def _fields(text):
    out = next(csv.reader([text])) if text else []
    return [None if f == "" else f for f in out]


def _lines(spark, sf="sf0.01"):
    return [r.asDict() for r in spark.read.parquet(f"{data_root(sf)}/feed_lines.parquet").collect()]


def _by_file(rows, folder):
    files = {}
    for r in rows:
        if r["archivo"].startswith(folder + "/") and r["archivo"].endswith(".csv"):
            files.setdefault(r["archivo"], []).append(r)
    return files


def _path_date(path):
    m = re.search(r"(\d{4})[-_]?(\d{2})[-_]?(\d{2})", path)
    if not m:
        return None
    try:
        return dt.date(int(m.group(1)), int(m.group(2)), int(m.group(3)))
    except ValueError:
        return None


def test_union_by_name_matches_csv_module(spark):
    rows = _lines(spark)
    expected = []
    for path, lines in _by_file(rows, MASTER.folder).items():
        header = next((_fields(r["texto"]) for r in lines if r["linea"] == 1), None)
        for r in lines:
            if r["linea"] == 1 or r["texto"] == "":
                continue
            f = _fields(r["texto"])
            vals = []
            for n in MASTER.value_names:
                i = header.index(n) if header and n in header else -1
                vals.append(f[i] if 0 <= i < len(f) else None)
            expected.append((path, r["linea"], *vals))
    got = [tuple(r) for r in ingest.union_feeds_by_name(spark, data_root("sf0.01")).collect()]
    assert_rows_equal(got, expected)


def _ok(value, kind):
    if kind == "long":
        return re.fullmatch(r"-?[0-9]+", value) is not None and abs(int(value)) < 2**63
    if kind == "double":
        return re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", value) is not None
    if kind == "date":
        if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", value):
            return False
        try:
            dt.date.fromisoformat(value)
            return True
        except ValueError:
            return False
    return True


def _cast(value, kind):
    if value is None:
        return None
    return {"long": int, "double": float, "date": dt.date.fromisoformat}.get(kind, str)(value)


def test_quarantine_matches_brute_force(spark):
    rows = _lines(spark)
    expected = []
    for path, lines in _by_file(rows, SALES.folder).items():
        header = next((_fields(r["texto"]) for r in lines if r["linea"] == 1), None)
        fecha = _path_date(path)
        m = re.search(r"Distribuidor_\d+", path)
        dist = m.group(0) if m else "Desconocido"
        for r in lines:
            if r["linea"] == 1 or r["texto"] == "":
                continue
            f = _fields(r["texto"])
            vals = {}
            for n, _ in SALES.columns:
                i = header.index(n) if header and n in header else -1
                vals[n] = f[i] if 0 <= i < len(f) else None
            if fecha is None:
                motivo = "path"
            elif header is None or len(f) != len(header):
                motivo = "fields"
            else:
                bad = [(header.index(n), n) for n, t in SALES.columns
                       if vals[n] is not None and not _ok(vals[n], t.typeName())]
                motivo = min(bad)[1] if bad else None
            typed = [None if motivo else _cast(vals[n], t.typeName()) for n, t in SALES.columns]
            expected.append((path, r["linea"], *typed, dist, fecha, motivo))
    got = [tuple(r) for r in ingest.quarantine_bad_rows(spark, data_root("sf0.01")).collect()]
    assert_rows_equal(got, expected)
    assert any(e[-1] is not None for e in expected) and any(e[-1] is None for e in expected)


STOCK_HEADER = "SKU_codigo,codigo_sucursal,fecha_cierre_comercial,SKU_descripcion,Stock_unidades,unidad"


def _backlog(spark, files):
    """Backlog lines of files given as path: lines, the first being line 1."""
    return spark.createDataFrame([
        Row(archivo=path, linea=i, texto=text, recibido=dt.datetime(2025, 6, 1))
        for path, texts in files.items() for i, text in enumerate(texts, 1)
    ])


def test_header_layouts(spark):
    con = duck(data_root("sf0.01"))
    assert_same_rows(ingest.header_layouts(spark, data_root("sf0.01")), con, ingest.HEADER_LAYOUTS_SQL)


@pytest.mark.parametrize("name", ["staging_users", "signup_daily_counts"])
def test_signups(spark, name):
    con = duck(data_root("sf0.01"))
    assert_same_rows(getattr(ingest, name)(spark, data_root("sf0.01")), con,
                     getattr(ingest, name.upper() + "_SQL"))
