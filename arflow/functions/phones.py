"""Phone keys.

The clean key is ``55`` + two-digit area code + number. It is the join key of
invoice state, funnel state and the customer master, so every sheet phone goes
through ``clean_phone`` before it meets those tables.
"""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arflow.functions.text import add_columns_once

DEFAULT_AREA_CODE = "19"


@lru_cache(maxsize=1)
def digit_class() -> str:
    """Regex character class body of every character ``str.isdigit`` accepts.

    Built from the rule (decimal digits of every script plus superscript,
    subscript and circled digits) as ranges of ``\\x{...}`` escapes, which both
    Java and RE2 understand.
    """
    ranges: list[tuple[int, int]] = []
    for cp in range(0x110000):
        if chr(cp).isdigit():
            if ranges and ranges[-1][1] == cp - 1:
                ranges[-1] = (ranges[-1][0], cp)
            else:
                ranges.append((cp, cp))
    return "".join(
        f"\\x{{{a:x}}}" if a == b else f"\\x{{{a:x}}}-\\x{{{b:x}}}" for a, b in ranges
    )


def phone_digits(raw: Column) -> Column:
    """The characters of ``raw`` that count as digits, in order; NULL gives ``''``."""
    return F.coalesce(F.regexp_replace(raw, f"[^{digit_class()}]", ""), F.lit(""))


def _split_key(digits: Column) -> Column:
    """Drop a leading country code (12+ digits) and then a trunk zero (11+)."""
    no_country = F.when(digits.startswith("55") & (F.length(digits) >= 12),
                        F.substring(digits, F.lit(3), F.length(digits))).otherwise(digits)
    return F.when(no_country.startswith("0") & (F.length(no_country) >= 11),
                  F.substring(no_country, F.lit(2), F.length(no_country))).otherwise(no_country)


def with_clean_phone(df: DataFrame, raw: str, key: str = "telefone",
                     flag: str = "is_whatsapp",
                     default_area_code: str = DEFAULT_AREA_CODE) -> DataFrame:
    """Add the clean phone ``key`` and the WhatsApp flag computed from column ``raw``.

    With 10 or 11 digits left the first two are the area code; 8 or 9 digits
    take ``default_area_code``; any other count keeps the digits and is not
    reachable. A number starting with 3 is a landline and is not reachable.
    The work is staged over two projections so the digit extraction runs once.
    """
    tmp = f"__{key}_core"
    staged = df.withColumn(tmp, _split_key(phone_digits(F.col(raw))))
    core = F.col(tmp)
    n = F.length(core)
    long_form = n.isin(10, 11)
    short_form = n.isin(8, 9)
    number_first = F.when(long_form, F.substring(core, 3, 1)).otherwise(F.substring(core, 1, 1))
    derived = {
        key: F.when(long_form, F.concat(F.lit("55"), core))
        .when(short_form, F.concat(F.lit("55" + default_area_code), core)).otherwise(core),
        flag: (long_form | short_form) & (number_first != "3"),
    }
    return add_columns_once(staged, derived).drop(tmp)


def legacy_phone(raw: Column) -> Column:
    """Older key: digits, with ``55`` prefixed to 9 to 11 digits that lack it."""
    d = phone_digits(raw)
    return F.when((F.length(d) > 8) & (F.length(d) <= 11) & ~d.startswith("55"),
                  F.concat(F.lit("55"), d)).otherwise(d)
