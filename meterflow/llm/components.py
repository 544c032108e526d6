"""Connected components of a large sparse graph, with DataFrame operations only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .common import stored


def _stars(edges: DataFrame, lower_only: bool) -> DataFrame:
    """Hang each node's neighbours onto the smallest of them.

    ``lower_only`` hangs the neighbours below a node and the node itself;
    otherwise the neighbours above it.
    """
    around = edges if lower_only else edges.union(edges.select("low", "high"))
    around = around.toDF("node", "next")
    least = around.groupBy("node").agg(F.min("next").alias("least"))
    least = least.select("node", F.least("node", "least").alias("least"))
    joined = around.join(least, "node")
    if lower_only:
        hung = joined.select("next", "least").union(least.select("node", "least"))
    else:
        hung = joined.where("next > node").select("next", "least")
    return hung.toDF("high", "low").where("high > low").distinct()


def components(links: DataFrame) -> DataFrame:
    """Nodes of ``links`` with the smallest node each can reach.

    ``links`` has two columns of one orderable type; direction, repeated links
    and links of a node to itself don't matter. Returns ``node`` and ``root``
    for every node that has a link to another. Each step halves long chains and
    leaves at most as many edges as before, so a few steps suffice; every step
    is stored, so lineage stays short.
    """
    a, b = links.columns
    edges = stored(
        links.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low"))
        .distinct()
    )

    def state(df: DataFrame):
        return df.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()

    before = state(edges)
    while True:
        edges = stored(_stars(_stars(edges, lower_only=False), lower_only=True))
        after = state(edges)
        if after == before:
            break
        before = after
    roots = edges.select("low").distinct()
    return edges.toDF("node", "root").union(roots.select("low", "low"))
