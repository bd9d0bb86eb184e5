"""Day-first date parsing and Portuguese date labels.

Sheets type dates by hand: ``20/01/2024``, ``2/1/24``, ``20-01-2024``,
``20.01.2024``, ISO ``2024-01-20``, each possibly followed by a time. One
regular-expression rewrite turns every accepted form into year, month and day,
and a strict ``try_to_date`` rejects impossible days such as 31 February.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arflow.functions.text import add_columns_once, strip_ws

_TIME = r"(?: (\d{2}):(\d{2})(?::(\d{2}))?)?"
# Day, month and year with the same separator twice; two- or four-digit year.
DAY_FIRST_PATTERN = r"^(\d{1,2})([/.\-])(\d{1,2})\2(\d{4}|\d{2})" + _TIME + "$"
# Four-digit year first, then month and day, separated by '-' or '/'.
YEAR_FIRST_PATTERN = r"^(\d{4})([\-/])(\d{1,2})\2(\d{1,2})" + _TIME + "$"

# Month names for labels, January to December.
MONTHS_PT = ["Janeiro", "Fevereiro", "Março", "Abril", "Maio", "Junho", "Julho",
             "Agosto", "Setembro", "Outubro", "Novembro", "Dezembro"]

UNKNOWN_DATE_LABEL = "Não Informado"
UNKNOWN_COHORT_LABEL = "Data Desconhecida"


def _normalised(text: Column) -> Column:
    """``#Y|M|D|h|m|s`` for an accepted form, anything else for the rest."""
    s = strip_ws(text)
    s = F.regexp_replace(s, DAY_FIRST_PATTERN, "#$4|$3|$1|$5|$6|$7")
    return F.regexp_replace(s, YEAR_FIRST_PATTERN, "#$1|$3|$4|$5|$6|$7")


def _year(part: Column, as_of: dt.date) -> Column:
    """Four-digit years as written; ``yy`` lands in [as_of year - 50, + 49]."""
    base = as_of.year - 50
    two = F.pmod(part.cast("int") - F.lit(base), F.lit(100)) + F.lit(base)
    return F.when(F.length(part) == 2, two.cast("string")).otherwise(part)


def _parts(text: Column) -> Column:
    norm = _normalised(text)
    return F.when(norm.startswith("#"), F.split(F.substring(norm, F.lit(2), F.length(norm)), r"\|"))


def _date_from_parts(p: Column, as_of: dt.date) -> Column:
    iso = F.concat_ws("-", _year(p[0], as_of), p[1], p[2])
    return F.try_to_date(iso, "y-M-d")


def _timestamp_from_parts(p: Column, as_of: dt.date) -> Column:
    def two(part: Column) -> Column:
        return F.when(part != "", part).otherwise(F.lit("00"))

    text = F.concat(_year(p[0], as_of), F.lit("-"), p[1], F.lit("-"), p[2], F.lit(" "),
                    two(p[3]), F.lit(":"), two(p[4]), F.lit(":"), two(p[5]))
    return F.try_to_timestamp(text, F.lit("y-M-d HH:mm:ss")).cast("timestamp_ntz")


def with_date(df: DataFrame, src: str, out: str, as_of: dt.date,
              timestamp: bool = False) -> DataFrame:
    """Add ``out``: the date (or timestamp) of text column ``src``, NULL if unparseable.

    Accepted: day, month and year separated twice by the same one of ``/``,
    ``-`` or ``.`` (two- or four-digit year), or a four-digit year first with
    ``-`` or ``/``; either optionally followed by ``HH:mm`` or ``HH:mm:ss``.
    A two-digit year lands within 50 years of ``as_of``. The text is split
    into parts in its own projection so the regular expressions run once.
    """
    tmp = f"__{out}_parts"
    staged = df.withColumn(tmp, _parts(F.col(src)))
    build = _timestamp_from_parts if timestamp else _date_from_parts
    return add_columns_once(staged, {out: build(F.col(tmp), as_of)}).drop(tmp)


def month_name(date: Column) -> Column:
    return F.element_at(F.array(*[F.lit(m) for m in MONTHS_PT]), F.month(date))


def day_month_label(date: Column) -> Column:
    """``dd/MM``, or ``Não Informado``."""
    return F.coalesce(F.date_format(date, "dd/MM"), F.lit(UNKNOWN_DATE_LABEL))


def full_date_label(date: Column) -> Column:
    """``dd/MM/yyyy``, or ``Não Informado``."""
    return F.coalesce(F.date_format(date, "dd/MM/yyyy"), F.lit(UNKNOWN_DATE_LABEL))


def cohort_label(date: Column) -> Column:
    """``yyyy-MM (Month/yyyy)`` with the Portuguese month, or ``Data Desconhecida``."""
    label = F.concat(F.date_format(date, "yyyy-MM"), F.lit(" ("), month_name(date),
                     F.lit("/"), F.date_format(date, "yyyy"), F.lit(")"))
    return F.coalesce(label, F.lit(UNKNOWN_COHORT_LABEL))
