"""Connected components of link tables that no single machine holds."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from idlescope.session import checkpoint_root


def local_forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links (node, smallest node it reaches) that connect what the links a-b do, one for each node but the smallest."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    i, j = ends[:len(a)], ends[len(a):]
    label = np.arange(len(nodes))
    while True:
        low = np.minimum(label[i], label[j])
        new = label.copy()
        np.minimum.at(new, i, low)
        np.minimum.at(new, j, low)
        new = new[new]
        if np.array_equal(new, label):
            break
        label = new
    child = label != np.arange(len(nodes))
    return nodes[child], nodes[label[child]]


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of `links` (a, b) that isn't the smallest of its component.

    Alternates two steps until nothing changes: larger neighbours move to a
    node's smallest neighbour, then the node and its smaller neighbours do.
    Each round is checkpointed, and a node with very many links is never
    gathered in one place: its minimum is an aggregate, joined back.
    """
    checkpoint_root(links.sparkSession)
    star = (links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("component"))
            .distinct().checkpoint())
    before = None
    while True:
        n, digest = star.agg(F.count("*"), F.sum(F.xxhash64("node", "component").cast("decimal(38,0)"))).first()
        if n == 0 or (n, digest) == before:
            return star
        before = n, digest
        both = star.unionByName(star.select(F.col("component").alias("node"), F.col("node").alias("component")))
        smallest = both.groupBy("node").agg(F.min("component").alias("low"))
        large = (both.join(smallest, "node").where("component > node")
                 .select(F.col("component").alias("node"), F.least("low", "node").alias("component")).distinct())
        smallest = large.groupBy("node").agg(F.min("component").alias("low"))
        small = large.join(smallest, "node")
        star = (small.where("component <> low").select(F.col("component").alias("node"), F.col("low").alias("component"))
                .unionByName(smallest.select("node", F.col("low").alias("component"))).distinct().checkpoint())
