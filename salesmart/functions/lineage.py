"""Distributor and business date taken from an object's path.

A feed object is named ``Distribuidor_<n>/<Stem>_<date>.csv`` below its
feed root. Neither value is a column of the file, so both come from the path.
The date may be spelled ``2025-05-31``, ``20250531`` or ``2025_05_31``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whole match of the first distributor folder in a path.
DISTRIBUTOR_PATTERN = r"Distribuidor_\d+"
# First date-like run in a path: year, optional '-' or '_', month, optional separator, day.
DATE_PATTERN = r"(\d{4})[-_]?(\d{2})[-_]?(\d{2})"
# Distributor label of a path that names none.
UNKNOWN_DISTRIBUTOR = "Desconocido"


def is_csv_object(path: Column) -> Column:
    """Objects ending in ``.csv`` (case-sensitive) are feed drops; others are not."""
    return path.endswith(".csv")


def distributor_from_path(path: Column) -> Column:
    return F.coalesce(
        F.regexp_substr(path, F.lit(DISTRIBUTOR_PATTERN)), F.lit(UNKNOWN_DISTRIBUTOR)
    )


def date_from_path(path: Column) -> Column:
    """The path date, or NULL when the path has none or it is not a real day."""
    parts = [F.regexp_extract(path, DATE_PATTERN, i) for i in (1, 2, 3)]
    return F.try_to_date(F.concat_ws("-", *parts), "yyyy-MM-dd")


def distributor_number(distributor: Column) -> Column:
    """``n`` of ``Distribuidor_n``; NULL for any other label."""
    return F.regexp_extract(distributor, r"^Distribuidor_(\d+)$", 1).try_cast("bigint")
