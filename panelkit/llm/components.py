"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelkit.llm.storage import WorkFolder


def _with_least(links: DataFrame, work: WorkFolder) -> DataFrame:
    """Give every link (node, other) the least ``other`` of its node.

    The least value is an aggregate that combines before the shuffle. It is stored, so that the join back
    is one of plain shuffles, in which Spark can spread the links of a hub over several tasks.
    """
    least = work.keep(links.groupBy("node").agg(F.min("other").alias("least")))
    return links.join(least, "node")


def _large_star(links: DataFrame, work: WorkFolder) -> DataFrame:
    """Hang each node's larger neighbours on the least node of its neighbourhood."""
    both = links.union(links.select(F.col("other"), F.col("node"))).toDF("node", "other")
    return (
        _with_least(both, work)
        .where(F.col("other") > F.col("node"))
        .select(
            F.col("other").alias("node"), F.least("least", "node").alias("other")
        )
        .distinct()
    )


def _small_star(links: DataFrame, work: WorkFolder) -> DataFrame:
    """Hang each node and its smaller neighbours on the least of them (links point downwards)."""
    near = _with_least(links, work)
    smaller = near.where(F.col("other") > F.col("least")).select("other", "least")
    own = near.select("node", "least")
    return own.union(smaller).toDF("node", "other").distinct()


def connected_components(links: DataFrame, work: WorkFolder) -> DataFrame:
    """Root of every linked node: columns ``node`` and ``root`` (least node of its component).

    ``links`` has two columns of one orderable type; direction, repeats, links of a node to itself
    and links with a null end do not matter. Nodes without a link to another node do not appear.

    Alternates two star contractions until the links no longer change, which takes a number of
    steps logarithmic in the size of the largest component. Each step is stored, so an executor
    lost later costs at most one step.
    """
    a, b = (F.col(name) for name in links.columns)
    current = work.keep(
        links.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other")).distinct()
    )
    before = None
    while True:
        state = current.agg(
            F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))
        ).first()
        if state == before or state[0] == 0:
            break
        before = state
        following = work.keep(_small_star(work.keep(_large_star(current, work)), work))
        work.drop(current)
        current = following
    roots = current.toDF("node", "root")
    return roots.union(roots.select("root", "root").distinct())
