"""Text helpers: white-space stripping, template mail merge and URL encoding.

Everything here returns a ``Column`` built from Spark's built-in functions, so
it runs inside whole-stage code generation on the executors.
"""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F


@lru_cache(maxsize=1)
def whitespace_chars() -> str:
    """Every character that ``str.isspace`` treats as white space.

    Derived from the rule rather than listed: ASCII blanks, line and paragraph
    separators, no-break spaces and the other Unicode space characters.
    """
    return "".join(chr(cp) for cp in range(0x110000) if chr(cp).isspace())


def strip_ws(col: Column | str) -> Column:
    """Strip Unicode white space from both ends (``trim`` only removes spaces)."""
    return F.btrim(F.col(col) if isinstance(col, str) else col, F.lit(whitespace_chars()))


def blank_to_null(col: Column) -> Column:
    """NULL for NULL or ``''``, otherwise the value."""
    return F.when(col != "", col)


# One token of a message template: a doubled brace, a field in braces, a run of
# plain text, or a lone brace.
TEMPLATE_TOKEN_PATTERN = r"\{\{|\}\}|\{[^{}]*\}|[^{}]+|[{}]"


def template_tokens(template: Column) -> Column:
    """Split a template into the tokens that ``render_tokens`` substitutes.

    Tokenising is done once per template (a handful of settings rows), not once
    per data row; the token array is then joined onto the rows.
    """
    return F.regexp_extract_all(template, F.lit(TEMPLATE_TOKEN_PATTERN), 0)


def render_tokens(tokens: Column, fields: dict[str, Column]) -> Column:
    """Mail-merge ``{name}`` fields into a tokenised template in one pass.

    ``{{`` and ``}}`` become single braces, each known ``{field}`` becomes the
    row's value (NULL as ``''``) and everything else is kept as written.
    Inserted values are never scanned again, so a name that contains
    ``{valor}`` stays literal.
    """

    def substitute(token: Column) -> Column:
        out = F.when(token == "{{", F.lit("{")).when(token == "}}", F.lit("}"))
        for name, value in fields.items():
            out = out.when(token == "{" + name + "}", F.coalesce(value, F.lit("")))
        return out.otherwise(token)

    return F.array_join(F.transform(tokens, substitute), "")


def render_template(template: Column, fields: dict[str, Column]) -> Column:
    """Tokenise and render in one expression (for per-row templates)."""
    return render_tokens(template_tokens(template), fields)


def percent_encode(col: Column) -> Column:
    """Percent-encode the UTF-8 bytes of ``col``.

    ASCII letters, digits and ``_ . - ~ /`` stay; every other byte becomes
    ``%XX`` with upper-case hex. ``url_encode`` does form encoding, so its
    ``+`` for space and its handling of ``*``, ``~`` and ``/`` are fixed up.
    """
    out = F.url_encode(col)
    out = F.replace(out, F.lit("+"), F.lit("%20"))
    out = F.replace(out, F.lit("*"), F.lit("%2A"))
    out = F.replace(out, F.lit("%7E"), F.lit("~"))
    return F.replace(out, F.lit("%2F"), F.lit("/"))


def whatsapp_link(phone: Column, text: Column, reachable: Column | None = None) -> Column:
    """``https://wa.me/<phone>?text=<encoded text>``; ``''`` when not reachable."""
    url = F.concat(F.lit("https://wa.me/"), F.coalesce(phone, F.lit("")), F.lit("?text="),
                   percent_encode(F.coalesce(text, F.lit(""))))
    if reachable is None:
        return url
    return F.when(reachable, url).otherwise(F.lit(""))


def add_columns_once(df, columns: dict[str, Column]):
    """Add ``columns`` computed exactly once per row.

    A later filter on a plain projected column is pushed below it with the
    column's expression copied into the condition, once per reference; for a
    regular-expression pipeline that means parsing the same text many times.
    Emitting the columns from a one-row generator keeps such filters above it,
    so each expression runs once per row. Existing columns with the same
    names (compared case-insensitively, as Spark resolves them) are replaced.
    """
    new = {n.lower() for n in columns}
    keep = [F.col(f"`{c}`") for c in df.columns if c.lower() not in new]
    return df.select(*keep, F.inline(F.array(F.struct(*[c.alias(n) for n, c in columns.items()]))))
