"""Backlog-drop loading and signup staging jobs over a feed root."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from salesmart.functions.lineage import date_from_path, distributor_from_path
from salesmart.plans.refresh import append
from salesmart.schemas import FEEDS, MASTER, SALES, STOCK, FeedSpec
from salesmart.session import stored, work_dir
from salesmart.sources import batches, csvdrops
from salesmart.sources import lines as L
from salesmart.sources.csvdrops import new_run_folder
from salesmart.sources.feeds import read_table


def typed_csv_load(spark: SparkSession, root: str) -> DataFrame:
    """Typed rows of the backlog stock drops without any fault; :func:`refused_stock_drops` names the others."""
    return L.strict_load(read_table(spark, root, "feed_lines"), STOCK, refused_stock_drops(spark, root))


def refused_stock_drops(spark: SparkSession, root: str) -> DataFrame:
    """Backlog stock drops that :func:`typed_csv_load` leaves out, with the first faulty line and its reason."""
    return stored(L.refused_drops(read_table(spark, root, "feed_lines"), STOCK))


def union_feeds_by_name(spark: SparkSession, root: str) -> DataFrame:
    """Backlog master drops of differing header layouts, unioned by column name as text."""
    return L.union_by_name(read_table(spark, root, "feed_lines"), MASTER)


def quarantine_bad_rows(spark: SparkSession, root: str, table_root: str | None = None) -> DataFrame:
    """Load the backlog sales lines and return them, typed when valid, with the rejection reason when not.

    The tables ``raw_ventas`` and ``dead_letters`` stand below ``table_root``, by default a new work folder.
    """
    tables = table_root or new_run_folder(work_dir(spark), "sales_backlog")
    return load_sales_backlog(read_table(spark, root, "feed_lines"), f"{tables}/{SALES.raw_table}", f"{tables}/dead_letters")


def load_drops(spark: SparkSession, drops_root: str, table_root: str, spec: FeedSpec = SALES) -> DataFrame:
    """Load the CSV drops below ``drops_root``: good records into the raw table, the others into ``dead_letters``.

    A record is dead if a value doesn't fit its column, if it has another number
    of fields than its header, or if its path has no valid date. It is kept as
    text, line breaks in its fields included, with its file and the ``motivo``,
    ``path`` or ``record``. Spaces around a decimal are no fault here. Both tables stand below ``table_root`` and get each
    file once, so a rerun adds nothing. Returns the dead letters.
    """
    reason = F.when(F.col("fecha").isNull(), F.lit("path")).when(F.col("texto").isNotNull(), F.lit("record"))
    read = csvdrops.read_drop_tree(spark, drops_root, spec, faulty="texto", of_path=csvdrops.lineage)
    # A record without a fault has no text of its own, so that of an undated file is put together again.
    text = F.coalesce("texto", F.to_csv(F.struct(*spec.value_names)))
    rows = stored(read.withColumns({"motivo": reason, "texto": text}))
    keys = ["archivo", "recibido"]
    batches.append_new(rows.where("motivo IS NULL").select(*keys, *spec.raw_names), f"{table_root}/{spec.raw_table}", keys)
    dead = rows.where("motivo IS NOT NULL").select(*keys, "motivo", "texto")
    batches.append_new(dead, f"{table_root}/dead_letters", keys)
    return batches.read_batches(spark, f"{table_root}/dead_letters", dead.schema)


def header_layouts(spark: SparkSession, root: str) -> DataFrame:
    """Header layouts of the backlog drops per feed, and whether each matches the schema."""
    return L.header_layouts(read_table(spark, root, "feed_lines"), FEEDS)


HEADER_LAYOUTS_SQL = """
SELECT split_part(archivo, '/', 1) AS feed, texto AS header, count(DISTINCT archivo) AS files,
  coalesce(texto = CASE split_part(archivo, '/', 1)
    WHEN 'Archivos_VentaClientes' THEN 'codigo_sucursal,codigo_cliente,fecha_cierre_comercial,SKU_codigo,venta_unidades,venta_importe,condicion_venta'
    WHEN 'Archivos_Stock' THEN 'codigo_sucursal,fecha_cierre_comercial,SKU_codigo,SKU_descripcion,Stock_unidades,unidad'
    WHEN 'Archivos_Maestro' THEN 'codigo_sucursal,codigo_cliente,ciudad,provincia,estado,nombre_cliente,cuit,razon_social,direccion,dias_visita,telefono,fecha_alta,fecha_baja,lat,long,condicion_venta,deuda_vencida,tipo_negocio'
  END, false) AS matches_schema
FROM feed_lines WHERE archivo LIKE '%.csv' AND linea = 1 GROUP BY ALL
"""


def signups(events: DataFrame) -> DataFrame:
    """Signup events as staged users: id as text, e-mail trimmed and lower-cased, UTC time."""
    return events.where(F.col("event_type") == "signup").select(
        F.col("user_id").cast("string").alias("user_id"),
        F.lower(F.trim(F.col("email"))).alias("email"),
        F.timestamp_seconds(F.col("event_time")).alias("created_at"),
    )


def staging_users(spark: SparkSession, root: str) -> DataFrame:
    """Append the normalised users of the signup events to ``staging.users`` and return them."""
    users = signups(read_table(spark, root, "raw_events"))
    append(spark, "staging.users", users)
    return users


STAGING_USERS_SQL = """
SELECT user_id::VARCHAR AS user_id, lower(trim(email, ' ')) AS email,
       make_timestamp(event_time * 1000000) AS created_at
FROM raw_events WHERE event_type = 'signup'
"""


def signup_daily_counts(spark: SparkSession, root: str) -> DataFrame:
    """Daily signups, distinct users and distinct e-mails from the staged users."""
    users = signups(read_table(spark, root, "raw_events")).where(F.col("created_at").isNotNull())
    return users.groupBy(F.to_date("created_at").alias("day")).agg(
        F.count(F.lit(1)).alias("signups"),
        F.countDistinct("user_id").alias("users"),
        F.countDistinct("email").alias("emails"),
    )


SIGNUP_DAILY_COUNTS_SQL = f"""
SELECT created_at::DATE AS day, count(*) AS signups, count(DISTINCT user_id) AS users,
       count(DISTINCT email) AS emails
FROM ({STAGING_USERS_SQL}) WHERE created_at IS NOT NULL GROUP BY ALL
"""


def load_sales_backlog(lines: DataFrame, raw_path: str, dead_letter_path: str) -> DataFrame:
    """Load the sales drops of a backlog and return their checked lines.

    Good lines are appended to the raw sales table and rejected ones, with their
    text and reason, to a dead-letter table. Bad lines never fail the load. Each
    table takes a file's lines once and as a whole: a load that stopped can
    simply be run again. Read both with :func:`~salesmart.sources.batches.read_batches`.
    """
    checked = stored(L.quarantine(lines, SALES))
    good, rejected = checked.where("motivo IS NULL"), checked.where("motivo IS NOT NULL")
    batches.append_new(rejected.select("archivo", "linea", "texto", "motivo"), dead_letter_path, ["archivo"])
    batches.append_new(good.select("archivo", *SALES.raw_names), raw_path, ["archivo"])
    return checked.drop("texto")
