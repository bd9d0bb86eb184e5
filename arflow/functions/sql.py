"""DuckDB SQL spellings of the column rules, used to write reference queries.

The library computes on Spark; these fragments let each module state, next to
its code, an independent SQL version of what a query returns so tests can
compare the two on the same tables.
"""

from __future__ import annotations

import datetime as dt

from arflow.functions.phones import digit_class
from arflow.functions.text import whitespace_chars


def sql_str(value: str) -> str:
    return "'" + value.replace("'", "''") + "'"


def strip(expr: str) -> str:
    return f"trim({expr}, {sql_str(whitespace_chars())})"


def digits(expr: str) -> str:
    return f"coalesce(regexp_replace({expr}, '[^{digit_class()}]', '', 'g'), '')"


def phone_core(digits_expr: str) -> str:
    """Digits without country code and trunk zero."""
    d1 = (f"(CASE WHEN starts_with({digits_expr}, '55') AND length({digits_expr}) >= 12 "
          f"THEN substr({digits_expr}, 3) ELSE {digits_expr} END)")
    return f"(CASE WHEN starts_with({d1}, '0') AND length({d1}) >= 11 THEN substr({d1}, 2) ELSE {d1} END)"


def phone_key(core: str, area: str = "19") -> str:
    return (f"(CASE WHEN length({core}) IN (10, 11) THEN '55' || {core} "
            f"WHEN length({core}) IN (8, 9) THEN '55{area}' || {core} ELSE {core} END)")


def phone_flag(core: str) -> str:
    return (f"(CASE WHEN length({core}) IN (10, 11) THEN substr({core}, 3, 1) <> '3' "
            f"WHEN length({core}) IN (8, 9) THEN substr({core}, 1, 1) <> '3' ELSE false END)")


_TIME = r"( \d{2}:\d{2}(:\d{2})?)?"


def parse_date(expr: str, as_of: dt.date) -> str:
    """Day-first or ISO date text to DATE, NULL when it does not parse."""
    s = strip(expr)
    base = as_of.year - 50
    branches = []
    for sep in ["/", "-", r"\."]:
        pat = rf"^(\d{{1,2}}){sep}(\d{{1,2}}){sep}(\d{{4}}|\d{{2}}){_TIME}$"
        branches.append((pat, 3, 2, 1))
    for sep in ["-", "/"]:
        pat = rf"^(\d{{4}}){sep}(\d{{1,2}}){sep}(\d{{1,2}}){_TIME}$"
        branches.append((pat, 1, 2, 3))
    cases = []
    for pat, yi, mi, di in branches:
        y = f"regexp_extract({s}, '{pat}', {yi})"
        year = (f"(CASE WHEN length({y}) = 2 THEN (((CAST({y} AS INTEGER) - {base}) % 100 + 100) % 100 + {base}) "
                f"ELSE CAST({y} AS INTEGER) END)")
        m = f"CAST(regexp_extract({s}, '{pat}', {mi}) AS INTEGER)"
        d = f"CAST(regexp_extract({s}, '{pat}', {di}) AS INTEGER)"
        cases.append(f"WHEN regexp_matches({s}, '{pat}') THEN "
                     f"try_cast(printf('%04d-%02d-%02d', {year}, {m}, {d}) AS DATE)")
    return "(CASE " + " ".join(cases) + " END)"


def parse_amount(expr: str) -> str:
    t = strip(f"replace(replace({expr}, '.', ''), ',', '.')")
    return f"(CASE WHEN regexp_matches({t}, '^[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)$') THEN CAST({t} AS DOUBLE) END)"


def format_amount(expr: str) -> str:
    return f"translate(format('{{:,.2f}}', {expr}), ',.', '.,')"


def percent_encode(expr: str) -> str:
    return f"replace(url_encode({expr}), '%2F', '/')"


def render(template: str, fields: dict[str, str]) -> str:
    """One-pass template render: split on a marker-free tokenisation."""
    cases = " ".join(f"WHEN t = '{{{name}}}' THEN coalesce({value}, '')" for name, value in fields.items())
    return (f"array_to_string(list_transform(regexp_extract_all({template}, "
            r"'\{\{|\}\}|\{[^{}]*\}|[^{}]+|[{}]'" f", 0), lambda t: CASE WHEN t = '{{{{' THEN '{{' "
            f"WHEN t = '}}}}' THEN '}}' {cases} ELSE t END), '')")
