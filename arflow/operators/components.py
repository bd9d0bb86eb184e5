"""Connected components of a graph given as an edge list.

Used wherever records must be grouped by chains of pairwise links: identity
groups of customers and sign-ups that share a CPF or phone, and groups of
near-duplicate documents.

The large-star / small-star method rewires every node to the smallest node it
can see, over all neighbours and over smaller neighbours in turn, until each
component is a star around its smallest node. The number of rounds grows with
the logarithm of the number of nodes, not with the length of a chain, and there
is no limit on it: the loop ends when a round changes nothing.

Every minimum is pre-aggregated before its shuffle and checkpointed before it
is joined back, so both sides of the join arrive by a plain shuffle and
adaptive execution can split a hub that a third of all edges touch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from arflow.sources.tables import cut_lineage, written


def _rewire(edges: DataFrame, smallest: DataFrame) -> DataFrame:
    """Point every neighbour at the smallest node seen from ``src``."""
    return edges.join(cut_lineage(smallest), "src").select(F.col("dst").alias("a"), F.col("m").alias("b"))


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select(F.col("a").alias("src"), F.col("b").alias("dst")).unionByName(
        edges.select(F.col("b").alias("src"), F.col("a").alias("dst")))
    smallest = both.groupBy("src").agg(F.min("dst").alias("m")).select(
        "src", F.least("src", "m").alias("m"))
    return _rewire(both.where(F.col("dst") > F.col("src")), smallest).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    down = edges.select(F.col("a").alias("src"), F.col("b").alias("dst"))
    smallest = down.groupBy("src").agg(F.min("dst").alias("m"))
    own = smallest.select(F.col("src").alias("a"), F.col("m").alias("b"))
    return _rewire(down, smallest).unionByName(own).where(F.col("a") != F.col("b")).distinct()


def _fingerprint(edges: DataFrame) -> tuple:
    """Size and hash sum of an edge set; equal for equal sets."""
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def link_components(edges: DataFrame) -> DataFrame:
    """Label every linked node with the smallest node of its component.

    ``edges`` has two columns of one orderable type, in any direction, with
    repeats and self-links allowed; links with a NULL end are ignored. Returns
    ``node`` and ``component`` for each node that is linked to another one
    (the component's own smallest node included); no links give no rows.
    """
    x, y = (F.col(f"`{c}`") for c in edges.columns)
    stars = cut_lineage(edges.where(x != y).select(F.greatest(x, y).alias("a"), F.least(x, y).alias("b"))
                        .distinct())
    seen = _fingerprint(stars)
    while seen[0]:
        # A table read back brings no inferred constraints along. A checkpoint keeps
        # them, and over many rounds they outgrow the data in planning time.
        stars = written(_small_star(_large_star(stars)), "components")
        now = _fingerprint(stars)
        if now == seen:
            break
        seen = now
    members = stars.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = members.select(F.col("component").alias("node"), "component").distinct()
    return members.unionByName(roots)


def connected_components(records: DataFrame, links: DataFrame) -> DataFrame:
    """Label every record with the smallest record of its component.

    ``records``: ``node`` (unique, any orderable type). ``links``: ``node`` and
    ``value``; records that share a value are linked, a NULL value links
    nothing. Returns ``node``, ``component`` and ``size``. Records that share
    nothing stay out of the rounds.
    """
    links = cut_lineage(links.where(F.col("value").isNotNull()).select("value", "node").distinct())
    hubs = cut_lineage(links.groupBy("value").agg(F.min("node").alias("hub"), F.count(F.lit(1)).alias("n"))
                       .where("n > 1").select("value", "hub"))
    groups = cut_lineage(link_components(links.join(hubs, "value").select("node", "hub")))
    sizes = cut_lineage(groups.groupBy("component").agg(F.count(F.lit(1)).alias("size")))
    grouped = groups.join(sizes, "component")
    return (records.select("node").join(grouped, "node", "left")
            .select("node", F.coalesce("component", "node").alias("component"),
                    F.coalesce("size", F.lit(1).cast("bigint")).alias("size")))
