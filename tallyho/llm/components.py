"""Connected components of an undirected graph whose edges are rows.

Alternating large-star and small-star steps (Kiveris et al., 2014): each step
re-links every node to the smallest neighbour it sees, so components collapse to
stars around their smallest node in a logarithmic number of rounds. Every step
is a grouped minimum, which Spark combines before its shuffle, and a join back.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyho.llm.storage import saved


def _state(links: DataFrame) -> tuple:
    row = links.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
    return tuple(row)


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges(a, b)`` that has a neighbour.

    ``component`` is the smallest node reachable. Self-links, repeated links and
    links with a null end are ignored; no edges give no rows.
    """
    links = saved(
        edges.where(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
        .distinct(),
        "links",
    )
    before = _state(links)
    while before[0]:
        both = links.union(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
        lowest = both.groupBy("high").agg(F.least(F.min("low"), F.col("high")).alias("root"))
        large = (
            both.join(lowest, "high")
            .where(F.col("low") > F.col("high"))
            .select(F.col("low").alias("high"), F.col("root").alias("low"))
            .distinct()
        )
        root = large.groupBy("high").agg(F.min("low").alias("root"))
        small = large.join(root, "high").select(
            F.explode(
                F.array(
                    F.struct(F.col("low").alias("high"), F.col("root").alias("low")),
                    F.struct(F.col("high").alias("high"), F.col("root").alias("low")),
                )
            ).alias("link")
        )
        links = saved(small.select("link.*").where(F.col("high") != F.col("low")).distinct(), "links")
        after = _state(links)
        if after == before:
            break
        before = after
    nodes = links.select(F.col("high").alias("node"), F.col("low").alias("component"))
    return nodes.union(links.select(F.col("low"), F.col("low")).distinct())


def merge_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Join the groups of ``a[i]`` and ``b[i]`` in ``labels``, where each entry names its group's smallest member."""
    while a.size:
        left, right = labels[a], labels[b]
        apart = left != right
        if not apart.any():
            return
        a, b, left, right = a[apart], b[apart], left[apart], right[apart]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while True:
            up = labels[labels]
            if (up == labels).all():
                break
            labels[:] = up
