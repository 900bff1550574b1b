"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.sources.tables import materialize


def star_links(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Fewest links that join the same nodes as the links ``left[i]``-``right[i]``.

    Each node is linked to the smallest node it can reach, so a group of k nodes
    keeps k - 1 links, however many links it had.
    """
    nodes, ends = np.unique(np.concatenate([left, right]), return_inverse=True)
    a, b = ends[: len(left)], ends[len(left):]
    root = np.arange(len(nodes))
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        np.minimum.at(new, root, new)
        new = new[new]
        if (new == root).all():
            break
        root = new
    moved = root != np.arange(len(nodes))
    return nodes[moved], nodes[root[moved]]


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach: ``node, component``.

    ``links`` has two columns of node ids, in any order and number. Nodes are moved
    towards the smallest one of their neighbourhood, from above and from below in
    turn, until each component is a star around its smallest node. Every round is
    written to the checkpoint folder; only the count and a checksum of the links
    come to the driver. Nodes without links to others are not returned.
    """
    a, b = links.columns
    # high > low in every link.
    edges = materialize(
        links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct()
    )
    state = None
    while True:
        # Every higher neighbour of a node is linked to the smallest node around that node.
        around = edges.select(F.col("low").alias("node"), F.col("high").alias("near")).union(edges.select("high", "low"))
        smallest = around.groupBy("node").agg(F.least(F.min("near"), F.first("node")).alias("to"))
        raised = edges.join(smallest.withColumnRenamed("node", "low"), "low").select("high", F.col("to").alias("low"))
        # Then the lower neighbours of a node, and the node itself, are linked to the smallest of them.
        lowest = raised.groupBy("high").agg(F.min("low").alias("to"))
        lowered = raised.join(lowest, "high").select(F.col("low").alias("high"), F.col("to").alias("low")).where("high != low")
        edges = materialize(lowered.union(lowest).distinct())
        new_state = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if new_state == state:
            return edges.select(F.col("high").alias("node"), F.col("low").alias("component"))
        state = new_state
