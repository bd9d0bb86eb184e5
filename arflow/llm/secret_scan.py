"""Secrets in text, found through an inverted index of trigrams.

Each rule's regular expression is read for the trigrams that any match must
hold, as a Boolean query: all of its groups, in each group one of several
strings, of each string every trigram (after Cox, 2012). The index lists, for
the trigrams that some rule asks for, the documents that hold them. Postings are
intersected per document, and only candidates are searched with the rule's
expression. A rule without such trigrams searches every document.

All steps are Spark's own functions; texts are not sent to Python.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from itertools import product
from re import _constants as op
from re import _parser as parser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arflow.llm.staging import free_name


@dataclass(frozen=True)
class SecretRule:
    """``pattern`` finds matches; one counts if its ``group`` has at least ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


BASE_RULES = (
    SecretRule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
                         r"""([A-Za-z0-9+/_.=-]+)""", 2, 8),
    SecretRule("access", r"AKIA[A-Z0-9]+", 0, 16),
    SecretRule("hex", r"[0-9a-f]{32,}"),
)
#: What may stand between the lines of a PEM key: white space, escaped line ends, quotes and comment marks.
_BETWEEN = r"""(?:\\++[nrt]|[\s"'+,;>#*|])"""
#: A PEM key's header fields and base64 text up to its END line; where that is missing, its full lines and a shorter last one.
_KEY_BODY = (rf"(?:{_BETWEEN}*+[A-Z][A-Za-z-]*+:\x20[^\r\n\\]*+)*+"
             r"""(?:[A-Za-z0-9/=\s\\"'+,;>#*|]*+-----END [A-Z ]*PRIVATE KEY-----"""
             rf"|(?:{_BETWEEN}*+[A-Za-z0-9+/=]{{40,}}+)++"
             rf"(?:(?<!=)(?!\r?\n[\x20\t]*+\r?\n){_BETWEEN}++[A-Za-z0-9+/=]++(?=\s*+$|[\x20\t]*+[\r\n\\\"']))?)")
#: Public formats of issued credentials.
ISSUED_RULES = (
    SecretRule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("jwt", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
    SecretRule("private_key", rf"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:{_KEY_BODY})?"),
)
RULES = BASE_RULES + ISSUED_RULES
#: Longest list of alternative strings that is followed through an expression.
_STRINGS = 64
#: Matches of one text are worked on in blocks of so many.
BLOCK = 256
_SPANS = "array<struct<start: int, kind: int, end: int>>"

Query = list[frozenset[str]]


def required_strings(pattern: str) -> Query:
    """Lower-case strings that every match holds: of each set at least one.

    Only sets whose strings all have three characters or more can be asked of a
    trigram index; others are left out, so an empty list means that any text may match.
    """
    query: Query = []

    def close(strings: set[str]) -> set[str]:
        if strings and min(map(len, strings)) >= 3:
            query.append(frozenset(s for s in strings if not any(t != s and t in s for t in strings)))
        return {""}

    def walk(nodes, before: set[str], top: bool) -> set[str] | None:
        """``before``, each with what ``nodes`` may add; None if that is too many or not exact."""
        strings = before
        for kind, value in nodes:
            added: set[str] | None = None
            if kind is op.LITERAL:
                added = {chr(value).lower()}
            elif kind is op.IN and all(k is op.LITERAL for k, _ in value):
                added = {chr(c).lower() for _, c in value}
            elif kind is op.SUBPATTERN:
                added = walk(value[3], {""}, False)
            elif kind is op.BRANCH:
                branches = [walk(b, {""}, False) for b in value[1]]
                added = None if None in branches else set().union(*branches)
            elif kind is op.MAX_REPEAT and value[1] == 1:
                one = walk(value[2], {""}, False)
                added = None if one is None else one | ({""} if value[0] == 0 else set())
            elif kind is op.AT:
                added = {""}
            if added is not None and len(strings) * len(added) <= _STRINGS:
                strings = {a + b for a, b in product(strings, added)}
            elif not top:
                return None
            else:
                strings = close(strings)
                if added is not None:
                    strings = added
        return strings

    close(walk(parser.parse(pattern), {""}, True))
    return query


def trigrams(text: str) -> set[str]:
    return {text[i:i + 3] for i in range(len(text) - 2)}


def trigram_index(documents: DataFrame, wanted: set[str]) -> DataFrame:
    """Postings ``trigram``, ``doc_id`` of the ``wanted`` lower-case trigrams in whole texts."""
    low = F.lower("text")
    held = F.array_compact(F.array(*[F.when(F.contains(low, F.lit(t)), F.lit(t)) for t in sorted(wanted)]))
    return documents.where("doc_id IS NOT NULL").select(F.explode(held).alias("trigram"), "doc_id")


def _asks(query: Query, held: Column) -> Column:
    """Whether the trigrams ``held`` satisfy a Boolean query."""
    def every(string: str) -> Column:
        return reduce(Column.__and__, [F.array_contains(held, t) for t in sorted(trigrams(string))])
    return reduce(Column.__and__, [reduce(Column.__or__, [every(s) for s in sorted(group)]) for group in query])


def _in_blocks(items: Column) -> Column:
    """An array cut into arrays of ``BLOCK``.

    Appending to an array copies it, so what is built up item by item is built in blocks: with n
    items, nothing takes more than about n * sqrt(n) steps.
    """
    count = F.floor((F.size(items) - 1) / BLOCK)
    return F.when(F.size(items) > 0, F.transform(
        F.sequence(F.lit(0), count.cast("int")), lambda b: F.slice(items, b * BLOCK + 1, F.lit(BLOCK))))


def _carried(blocks: Column, total: Callable[[Column], Column], add: Callable[[Column, Column], Column]) -> Column:
    """For each block what the blocks before it add up to, from 0."""
    def step(seen: Column, block: Column) -> Column:
        return F.struct(add(seen["at"], block).alias("at"), F.array_append(seen["before"], seen["at"]).alias("before"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<int>").alias("before"))
    return F.aggregate(F.transform(blocks, total), start, step, lambda seen: seen["before"])


def _parts(rule: SecretRule) -> Column:
    """``text`` as pieces in order: what comes before a match of ``rule``, the match, and the part of it that counts."""
    pattern = F.lit(rule.pattern)
    return F.arrays_zip(F.split("text", rule.pattern, -1).alias("gap"),
                        F.regexp_extract_all("text", pattern, F.lit(0)).alias("match"),
                        F.regexp_extract_all("text", pattern, F.lit(rule.group)).alias("value"))


def _matches(parts: Column, least: int, order: int) -> Column:
    """Matches among ``parts`` as (start, kind's order, end), leftmost first, never overlapping."""
    def size(part: Column) -> Column:
        return F.length(part["gap"]) + F.coalesce(F.length(part["match"]), F.lit(0))

    def step(seen: Column, part: Column) -> Column:
        end = seen["at"] + size(part)
        span = F.struct((seen["at"] + F.length(part["gap"])).alias("start"), F.lit(order).alias("kind"), end.alias("end"))
        counts = F.coalesce(F.length(part["value"]) >= least, F.lit(False))
        return F.struct(end.alias("at"), F.when(counts, F.array_append(seen["spans"], span))
                        .otherwise(seen["spans"]).alias("spans"))

    none = F.array().cast(_SPANS)
    blocks = _in_blocks(parts)
    before = _carried(blocks, lambda block: F.aggregate(block, F.lit(0), lambda n, part: n + size(part)), lambda a, b: a + b)
    found = F.zip_with(blocks, before, lambda block, at: F.aggregate(
        block, F.struct(at.alias("at"), none.alias("spans")), step, lambda seen: seen["spans"]))
    return F.coalesce(F.flatten(found), none)


def find_secrets(documents: DataFrame, rules: tuple[SecretRule, ...] = RULES, into: str = "secrets") -> DataFrame:
    """Add ``secrets``: every match of every rule in the whole text, by start, then in the order of the rules.

    Each has ``kind``, ``start`` and ``end`` (code points, end exclusive). Matches of
    one rule never overlap, those of different rules may. A null or empty text has
    none. Rows without ``doc_id``, which no posting can name, are searched with every
    rule; rows that share a ``doc_id`` are searched if one of them is a candidate. The
    new column is called ``into``. One of that name is replaced, all others are kept.
    """
    asked = {rule.kind: required_strings(rule.pattern) for rule in rules}
    wanted = {t for query in asked.values() for group in query for s in group for t in trigrams(s)}
    indexed = [rule.kind for rule in rules if asked[rule.kind]]
    kinds_column, parts_column = free_name(documents, "kinds"), free_name(documents, "parts")
    searched = documents
    if indexed:
        held = trigram_index(documents, wanted).groupBy("doc_id").agg(F.collect_set("trigram").alias("_held"))
        kinds = F.array_compact(F.array(*[F.when(_asks(asked[k], F.col("_held")), F.lit(k)) for k in indexed]))
        candidates = held.select("doc_id", kinds.alias(kinds_column)).where(F.size(kinds_column) > 0)
        searched = documents.join(candidates, "doc_id", "left")
    parts = []
    for rule in rules:
        may = F.lit(True)
        if rule.kind in indexed:
            may = F.coalesce(F.array_contains(kinds_column, rule.kind), F.col("doc_id").isNull())
        parts.append(F.when(may & F.col("text").rlike(rule.pattern), _parts(rule)).alias(f"p{len(parts)}"))
    # A column of its own, so that each text is searched once.
    searched = searched.select(*[F.col(f"`{c}`") for c in documents.columns], F.struct(*parts).alias(parts_column))
    spans = [_matches(F.col(parts_column)[f"p{i}"], rule.least, i) for i, rule in enumerate(rules)]
    names = F.array(*[F.lit(rule.kind) for rule in rules])
    secrets = F.transform(F.array_sort(F.concat(*spans)), lambda s: F.struct(
        F.get(names, s["kind"]).alias("kind"), s["start"].alias("start"), s["end"].alias("end")))
    others = [F.col(f"`{c}`") for c in documents.columns if c != into]
    return searched.select(*others, secrets.alias(into))


def _masked(spans: Column, mask: str) -> Column:
    """``text`` with ``mask`` for each of the spans, which come by start; overlapping ones are one."""
    blocks = _in_blocks(spans)
    reach = _carried(blocks, lambda block: F.array_max(F.transform(block, lambda s: s["end"])), F.greatest)
    # Every block gets its own stretch of the text, in which a place is found quickly.
    stretches = F.zip_with(blocks, reach, lambda block, at: F.struct(
        block.alias("spans"), at.alias("from"),
        F.substring(F.col("text"), at + 1, F.greatest(F.element_at(block, -1)["start"] - at, F.lit(0))).alias("text")))

    def cut(stretch: Column) -> Column:
        def step(seen: Column, span: Column) -> Column:
            kept = F.substring(stretch["text"], seen["at"] - stretch["from"] + 1,
                               F.greatest(span["start"] - seen["at"], F.lit(0)))
            return F.struct(F.greatest(seen["at"], span["end"]).alias("at"),
                            F.when(span["start"] >= seen["at"], F.concat(seen["out"], F.array(kept, F.lit(mask))))
                            .otherwise(seen["out"]).alias("out"))

        start = F.struct(stretch["from"].alias("at"), F.array().cast("array<string>").alias("out"))
        return F.aggregate(stretch["spans"], start, step, lambda seen: F.array_join(seen["out"], ""))

    last = F.array_max(F.transform(spans, lambda s: s["end"]))
    return F.concat(F.array_join(F.transform(stretches, cut), ""), F.substring(F.col("text"), last + 1, F.length("text")))


def mask_secrets(documents: DataFrame, rules: tuple[SecretRule, ...] = RULES, mask: str = "[secret]") -> DataFrame:
    """The documents with every secret in their texts replaced by ``mask``; all rows and columns stay.

    Overlapping secrets are replaced as one. ``n_chars``, if there is one, follows the new text.
    """
    spans, masked = free_name(documents, "secrets"), free_name(documents, "masked")
    found = find_secrets(documents, rules, spans).withColumn(
        masked, F.when(F.size(spans) > 0, _masked(F.col(spans), mask)).otherwise(F.col("text")))
    columns = []
    for c in documents.columns:
        if c == "text":
            columns.append(F.col(masked).alias("text"))
        elif c == "n_chars":
            size = F.length(masked).cast(documents.schema[c].dataType)
            columns.append(F.when(F.size(spans) > 0, size).otherwise(F.col(c)).alias(c))
        else:
            columns.append(F.col(f"`{c}`"))
    return found.select(*columns)
