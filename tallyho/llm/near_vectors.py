"""Exact near-duplicate search among embeddings by a subspace pigeonhole join.

For unit vectors, a cosine of ``t`` is a squared distance of ``2 - 2t``. The vectors are rotated
to their principal axes and split into blocks, and the squared distance is shared out among
the blocks in proportion to their variance. A near pair must keep to the share of one block
at least, so a range join per block finds every pair: vectors meet if they lie in the same or
neighbouring cells along the block's first axis. What keeps to the block's share is then
compared in full, and counted only in the first block that finds it.

Equal vectors travel as one with their number. Crowded cells are cut into tiles of bounded
size. A tile reports how many vectors each of its own is linked to, and a spanning forest of the
links, not the pairs themselves.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyho.llm.components import connected_components, merge_labels
from tallyho.llm.sampling import hashed_sample
from tallyho.llm.storage import saved
from tallyho.llm.vectors import matrix, usable
from tallyho.plans.tables import read_table

MIN_COSINE = 0.93
BLOCKS = 4
#: Vectors that the rotation is fitted on, at most.
ROTATION_SAMPLE = 4096
#: Vectors of one part of a cell; a tile compares two parts.
PART_ROWS = 20_000
_SLACK = 1e-9


@dataclass
class Subspaces:
    """A rotation, and the columns and squared-distance share of each block."""

    turn: np.ndarray
    edges: list[int]
    shares: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, budget: float, blocks: int) -> Subspaces:
        """Principal axes of ``sample``, dealt out so that each block starts with one of the widest."""
        size = sample.shape[1]
        spread, axes = np.linalg.eigh(np.cov(sample.T).reshape(size, size) if len(sample) > 1 else np.eye(size))
        blocks = min(blocks, size)
        order = np.concatenate([np.arange(size)[::-1][b::blocks] for b in range(blocks)])
        edges = np.cumsum([0, *(len(range(b, size, blocks)) for b in range(blocks))]).tolist()
        weight = np.add.reduceat(np.maximum(spread[order], 1e-6), edges[:-1])
        return cls(axes[:, order], edges, budget * weight / weight.sum())

    def block(self, turned: np.ndarray, number: int) -> np.ndarray:
        return turned[:, self.edges[number] : self.edges[number + 1]]


def tile_links(
    unit: np.ndarray, spaces: Subspaces, number: int, own: np.ndarray, part: np.ndarray, copies: np.ndarray, min_cosine: float
) -> tuple[np.ndarray, np.ndarray]:
    """For each vector of a tile, how many it is linked to in block ``number`` first, and its group's first member."""
    turned = unit @ spaces.turn
    block = spaces.block(turned, number)
    square = (block**2).sum(axis=1)
    links, labels = np.zeros(len(unit), np.int64), np.arange(len(unit))
    split = part.size and part.min() != part.max()
    step = max(1, (1 << 20) // max(1, len(unit)))
    for at in range(0, len(unit), step):
        far = square[at : at + step, None] + square[None, at:] - 2 * block[at : at + step] @ block[at:].T
        left, right = np.nonzero(far <= spaces.shares[number] + 1e-7)
        left, right = left + at, right + at
        fits = (left < right) & (own[left] | own[right])
        if split:
            fits &= part[left] != part[right]
        left, right = left[fits], right[fits]
        for first in range(0, left.size, 1 << 16):
            a, b = left[first : first + (1 << 16)], right[first : first + (1 << 16)]
            gap = np.add.reduceat((turned[a] - turned[b]) ** 2, spaces.edges[:-1], axis=1) <= spaces.shares + _SLACK
            new = gap[:, number] & ~gap[:, :number].any(axis=1) & (np.einsum("ij,ij->i", unit[a], unit[b]) >= min_cosine)
            a, b = a[new], b[new]
            np.add.at(links, a, copies[b])
            np.add.at(links, b, copies[a])
            merge_labels(labels, a, b)
    return links, labels


def near_vectors(rows: DataFrame, min_cosine: float = MIN_COSINE, blocks: int = BLOCKS, part_rows: int = PART_ROWS) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for every row of ``rows(vec_id, embedding, label)``.

    Vectors of equal, non-null label and equal length are linked if their cosine is ``min_cosine``
    or more. ``component_id`` is the smallest ``vec_id`` reachable by links, and ``kept`` marks it.
    Null, zero and non-finite vectors and those without a label link with nothing. Repeated rows
    link with each other. Other columns are ignored.
    """
    known = rows.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"), "label")
    known = known.withColumn("linkable", F.col("label").isNotNull() & usable("embedding"))
    joined = known.where("linkable")
    classes = saved(
        joined.groupBy("label", "embedding").agg(F.min("vec_id").alias("first"), F.count("*").alias("copies")).withColumns(
            {"size": F.size("embedding"), "node": F.xxhash64("label", "embedding")}
        ),
        "vector-classes",
    )
    budget, spaces = 2 - 2 * min_cosine + _SLACK, {}
    for (size,) in classes.select("size").distinct().collect():
        alike = classes.where(F.col("size") == size).select("node", "embedding")
        vectors = matrix(hashed_sample(alike, "node", ROTATION_SAMPLE).toArrow()["embedding"])
        spaces[size] = Subspaces.fit(vectors / np.linalg.norm(vectors, axis=1, keepdims=True), budget, blocks)

    def place(batches):
        for batch in batches:
            sizes = np.asarray(batch.column("size"))
            for size in np.unique(sizes):
                at = pa.array(np.flatnonzero(sizes == size))
                rows, space = batch.take(at), spaces[int(size)]
                vectors = matrix(rows.column("embedding"))
                turned = vectors / np.linalg.norm(vectors, axis=1, keepdims=True) @ space.turn
                for number, (edge, share) in enumerate(zip(space.edges, space.shares)):
                    cell = np.floor(turned[:, edge] / np.sqrt(share + _SLACK)).astype(np.int64)
                    for own in (True, False):
                        added = [pa.array(np.full(len(rows), number, np.int32)), pa.array(cell + (not own)), pa.array(np.full(len(rows), own))]
                        yield pa.RecordBatch.from_arrays([*rows.columns, *added], [*rows.schema.names, "block", "cell", "own"])

    fields = classes.select("label", "size", "node", "copies", "embedding")
    kind = fields.schema["label"].dataType.simpleString()
    schema = f"label {kind}, size int, node long, copies long, embedding array<double>, block int, cell long, own boolean"
    placed = fields.mapInArrow(place, schema)
    cell = ["label", "size", "block", "cell"]
    parts = placed.groupBy(*cell).agg(F.ceil(F.count("*") / part_rows).cast("int").alias("parts"), F.max("own").alias("used"))
    divided = placed.join(parts.where("used"), cell).withColumn("part", F.pmod("node", "parts").cast("int"))
    tiles = divided.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).withColumns(
        {"low": F.least("part", "other"), "high": F.greatest("part", "other")}
    )

    def link(tile: pa.Table) -> pa.Table:
        vectors = matrix(tile["embedding"])
        unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
        own, part, copies, node = (tile[c].to_numpy() for c in ("own", "part", "copies", "node"))
        links, labels = tile_links(unit, spaces[tile["size"][0].as_py()], tile["block"][0].as_py(), own, part, copies, min_cosine)
        found = links > 0
        return pa.table({"a": node[found], "b": node[labels[found]], "links": links[found]})

    found = saved(tiles.groupBy(*cell, "low", "high").applyInArrow(link, "a long, b long, links long"), "vector-links")
    counts = found.groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("others"))
    groups = connected_components(found.select("a", "b")).select("node", "component")
    known_classes = classes.join(counts, "node", "left").join(groups, "node", "left")
    known_classes = known_classes.withColumn("component", F.coalesce("component", "node"))
    lowest = known_classes.groupBy("component").agg(F.min("first").alias("component_id"))
    named = known_classes.join(lowest, "component").select(
        "node", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"), "component_id"
    )
    keyed = joined.select("vec_id", F.xxhash64("label", "embedding").alias("node"))
    alone = known.where("NOT linkable").select("vec_id", F.lit(0).cast("long"), "vec_id")
    result = keyed.join(named, "node").select("vec_id", "n_links", "component_id").union(alone)
    return result.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))


def linked_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of all ``embeddings`` with equal labels."""
    return near_vectors(read_table(spark, sf_dir, "embeddings"))
