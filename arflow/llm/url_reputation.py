"""Filtering of pages by the reputation of their hosts, with listed rules first.

Labelled page outcomes are counted per host. Few pages say little, so a host's
share of bad pages is shrunk to that of its registered domain, the domain's to
that of its suffix, and the suffix's to that of all pages: each level is a
beta-binomial prior for the next, whose strength is estimated from how much the
shares really differ. A host is blocked if even the lower bound of its posterior
share exceeds the limit. A host without labelled pages is judged by its domain,
or else by its suffix, in the same way.

Everything is counting and joining with Spark's own functions. Counts are
aggregated before they are shuffled, and written before they are joined back to
pages, so that one host may own a third of them.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arflow.llm.staging import free_name, staged

#: Suffixes of two labels under which names are registered.
TWO_LABEL_SUFFIXES = ("co.uk", "org.uk", "ac.uk", "com.au", "com.br", "co.jp", "co.nz", "co.za", "co.in", "com.mx")


@dataclass(frozen=True)
class UrlRule:
    """Holds for ``host`` and its subdomains where the path begins with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


def with_host_and_path(pages: DataFrame) -> DataFrame:
    """Add ``host`` (A-Z lower-cased) and ``path`` of ``url``; both empty for a null url or one without ``://``."""
    rest = F.when(F.contains("url", F.lit("://")), F.expr("substring(url, locate('://', url) + 3)")).otherwise("")
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    lower = F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return pages.withColumn("host", F.coalesce(lower, F.lit(""))).withColumn(
        "path", F.coalesce(F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1), F.lit("")))


def _levels() -> tuple[Column, Column]:
    """Registered domain and suffix of ``host`` without user and port; an address is both itself."""
    name = F.regexp_replace("host", r"^.*@|\.?(:\d*)?$", "")
    labels = F.split(name, r"\.")
    last_two = F.concat_ws(".", F.slice(labels, -2, 2))
    deep = last_two.isin(*TWO_LABEL_SUFFIXES)
    many = F.size(labels)
    address = name.rlike(r"^[\d.]+$")
    domain = F.when(address, name).when(deep & (many > 2), F.concat_ws(".", F.slice(labels, -3, 3))).when(
        many > 1, last_two).otherwise(name)
    return domain, F.when(address, name).when(deep, last_two).otherwise(F.element_at(labels, -1))


def _shrunk(groups: DataFrame, name: str) -> DataFrame:
    """Add the posterior ``a`` and ``b`` of each group, given its ``prior`` share, ``n`` and ``bad``.

    The prior's strength follows from the correlation of outcomes within groups
    (method of moments); groups that differ no more than chance are shrunk hard.
    """
    p, n = F.col("prior"), F.col("n")
    totals = staged(groups.agg(
        F.sum(n * F.pow(F.col("bad") / n - p, F.lit(2)) - p * (1 - p)).alias("excess"),
        F.sum((n - 1) * p * (1 - p)).alias("scale")), f"{name}-spread")
    within = F.greatest(F.lit(1e-3), F.least(F.lit(0.5), F.coalesce(F.try_divide("excess", "scale"), F.lit(1e-3))))
    strength = 1 / within - 1
    return groups.crossJoin(F.broadcast(totals.select(strength.alias("strength")))).select(
        *groups.columns, (F.col("bad") + p * F.col("strength")).alias("a"),
        (n - F.col("bad") + (1 - p) * F.col("strength")).alias("b"))


def host_reputation(outcomes: DataFrame, deviations: float = 1.645) -> DataFrame:
    """Reputation of hosts, domains and suffixes from ``outcomes`` (``host``, ``bad`` 0 or 1, one row a page).

    Returns ``level`` (host, domain or suffix), ``name``, ``bad_share`` and ``bad_at_least``. ``bad_share`` is the posterior mean, ``bad_at_least`` lies ``deviations`` posterior
    standard deviations below it. Rows without an outcome are left out.
    """
    domain, suffix = _levels()
    hosts = staged(outcomes.where("bad IS NOT NULL").groupBy("host").agg(
        F.count(F.lit(1)).alias("n"), F.sum("bad").alias("bad")).select(
        "host", domain.alias("domain"), suffix.alias("suffix"), "n", "bad"), "host-counts")
    counts = [F.sum("n").alias("n"), F.sum("bad").alias("bad")]
    size = F.col("a") + F.col("b")
    share = F.col("a") / size
    deviation = F.sqrt(F.col("a") * F.col("b") / (size * size * (size + 1)))
    least = F.greatest(F.lit(0.0), share - deviations * deviation).alias("bad_at_least")
    # One more good and one more bad page keep the share of all pages off 0 and 1.
    overall = hosts.agg(((F.sum("bad") + 1) / (F.sum("n") + 2)).alias("prior"))
    level = hosts.groupBy("suffix").agg(*counts).crossJoin(F.broadcast(overall))
    suffixes = staged(_shrunk(level, "suffix").select("suffix", share.alias("prior"), least), "suffix-priors")
    level = hosts.groupBy("domain", "suffix").agg(*counts).join(suffixes.drop("bad_at_least"), "suffix")
    domains = staged(_shrunk(level, "domain").select("domain", share.alias("prior"), least), "domain-priors")
    found = _shrunk(hosts.join(domains.drop("bad_at_least"), "domain"), "host").select(
        F.lit("host").alias("level"), F.col("host").alias("name"), share.alias("bad_share"), least)
    for level, groups in (("domain", domains), ("suffix", suffixes)):
        found = found.unionAll(groups.select(F.lit(level), level, "prior", "bad_at_least"))
    return found


def _rule_for_url(rules: tuple[UrlRule, ...]) -> Column:
    """Rule and verdict of the longest rule that fits, as a struct; null if none does."""
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    for rule in sorted(rules, key=lambda r: (len(r.name), r.name)):
        fits = ((F.col("host") == rule.host) | F.endswith("host", F.lit("." + rule.host))) & F.startswith(
            "path", F.lit(rule.path))
        found = F.when(fits, F.struct(F.lit(rule.name).alias("rule"), F.lit(rule.verdict).alias("verdict"))).otherwise(
            found)
    return found


def judge_urls(pages: DataFrame, reputation: DataFrame, rules: tuple[UrlRule, ...] = (),
               limit: float = 0.5) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``verdict`` and the host's ``bad_share`` to ``pages``.

    The longest fitting rule decides; else a host is blocked whose share of bad
    pages is above ``limit`` even at its lower bound. A host without labelled pages
    has the share and bound of its domain, or else of its suffix. Where neither has
    labelled pages, and for urls without a host, pages are allowed. Columns of those
    names are replaced.
    """
    known = staged(reputation, "reputation")
    domain, suffix = _levels()
    hosts = with_host_and_path(pages.select("url")).where("host != ''").select("host").distinct().select(
        "host", domain.alias("domain"), suffix.alias("suffix"))
    for level in ("host", "domain", "suffix"):
        own = known.where(F.col("level") == level).select(
            F.col("name").alias(level), F.struct("bad_share", "bad_at_least").alias(f"_{level}"))
        hosts = hosts.join(own, level, "left")
    nearest = F.coalesce("_host", "_domain", "_suffix")
    judged_hosts = staged(hosts.select("host", nearest.alias("_own")).select("host", "_own.*"), "judged-hosts")
    clean = pages.drop("bad_share", "bad_at_least", "host", "path", "rule", "verdict")
    found = free_name(clean, "found")
    judged = with_host_and_path(clean).join(judged_hosts, "host", "left").withColumn(found, _rule_for_url(rules))
    method = F.when(F.col("bad_at_least") > limit, "block").otherwise("allow")
    return judged.select(*[F.col(f"`{c}`") for c in clean.columns], "host", "path", F.col(f"{found}.rule").alias("rule"),
                         F.coalesce(f"{found}.verdict", method).alias("verdict"), "bad_share")
