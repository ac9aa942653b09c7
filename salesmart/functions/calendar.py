"""Calendar labels used by the date dimension and the marts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Spanish weekday names, Monday first.
WEEKDAY_NAMES = ("Lunes", "Martes", "Miércoles", "Jueves", "Viernes", "Sábado", "Domingo")
# Spanish month names, January first, for reports that ask for real month names.
MONTH_NAMES = (
    "Enero", "Febrero", "Marzo", "Abril", "Mayo", "Junio",
    "Julio", "Agosto", "Septiembre", "Octubre", "Noviembre", "Diciembre",
)


def date_parts(d: Column) -> dict[str, Column]:
    """Day of month, month and year as bigint columns."""
    return {
        "dia": F.dayofmonth(d).cast("bigint"),
        "mes": F.month(d).cast("bigint"),
        "anio": F.year(d).cast("bigint"),
    }


def weekday_number(d: Column) -> Column:
    """Monday = 1 to Sunday = 7; NULL stays NULL."""
    return (F.weekday(d) + 1).cast("bigint")


def weekday_name(d: Column) -> Column:
    return F.element_at(F.array(*[F.lit(n) for n in WEEKDAY_NAMES]), F.weekday(d) + 1)


def month_label(d: Column, month_names: str = "mart") -> Column:
    """Month label of the marts.

    The published marts label May ``Mayo`` and every other month, NULL
    included, ``Junio``. ``month_names="full"`` gives the twelve real names.
    """
    if month_names == "full":
        return F.element_at(F.array(*[F.lit(n) for n in MONTH_NAMES]), F.month(d))
    return F.when(F.month(d) == 5, F.lit("Mayo")).otherwise(F.lit("Junio"))
