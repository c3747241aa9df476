"""Approximate nearest neighbours by inner product with a hierarchical k-means tree.

The tree is fitted on a bounded sample; every vector is then stored in the leaf whose centres
it follows down. A query visits leaves best bin first: a priority queue holds the branches seen so
far by the inner product that they promise. How many leaves it visits is calibrated: for a
sample of queries the true neighbours are found by comparing with every vector, and visits are
widened until enough of those neighbours lie in visited leaves.

Queries are sent to the leaves they visit, in parts of bounded size, and each part returns
its best rows only. Vectors of each length have a tree of their own.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tallyho.llm.sampling import hashed_sample
from tallyho.llm.storage import saved
from tallyho.llm.vectors import matrix, usable
from tallyho.plans.tables import read_table

NEIGHBOURS = 20
RECALL = 0.95
BRANCHES = 8
#: Vectors that the tree is fitted on, at most.
TREE_SAMPLE = 16_384
#: Queries that visits are calibrated on, at most.
CALIBRATION_QUERIES = 200
#: Vectors aimed at per leaf, leaves of a tree at most, and vectors or queries of a leaf compared at once.
LEAF_ROWS, MOST_LEAVES, PART_ROWS = 5000, 1024, 20_000


class KMeansTree:
    """Centres of nested k-means clusters; a node without children is a leaf."""

    def __init__(self, sample: np.ndarray, leaves: int, branches: int = BRANCHES, seed: int = 0):
        self._rng = np.random.default_rng(seed)
        self.centres, self.reach = [sample.mean(axis=0)], [0.0]
        self.children: list[range] = [range(0)]
        open_nodes, count = [(-len(sample), 0, np.arange(len(sample)))], 1
        while open_nodes and count < leaves:
            _, node, rows = heapq.heappop(open_nodes)
            groups = self._split(sample[rows], min(branches, leaves - count + 1))
            if len(groups) < 2:
                continue
            self.children[node] = range(len(self.centres), len(self.centres) + len(groups))
            count += len(groups) - 1
            for group in groups:
                inside = sample[rows[group]]
                self.centres.append(inside.mean(axis=0))
                self.reach.append(float(np.sqrt(inside.var(axis=0).mean())))
                self.children.append(range(0))
                heapq.heappush(open_nodes, (-len(group), len(self.centres) - 1, rows[group]))
        self.centres, self.reach = np.array(self.centres), np.array(self.reach)
        self.leaves = [n for n, c in enumerate(self.children) if not c]

    def _split(self, rows: np.ndarray, count: int, rounds: int = 12) -> list[np.ndarray]:
        centres = np.unique(rows[self._rng.permutation(len(rows))[: 4 * count]], axis=0)
        centres = centres[self._rng.permutation(len(centres))[:count]]
        nearest = np.zeros(len(rows), int)
        for _ in range(rounds):
            nearest = np.argmin((centres**2).sum(axis=1) - 2 * rows @ centres.T, axis=1)
            centres = np.array([rows[nearest == i].mean(axis=0) if (nearest == i).any() else c for i, c in enumerate(centres)])
        return [np.flatnonzero(nearest == i) for i in range(len(centres)) if (nearest == i).any()]

    def leaf_of(self, rows: np.ndarray) -> np.ndarray:
        """The leaf that each row belongs to."""
        node = np.zeros(len(rows), int)
        inner = [n for n, c in enumerate(self.children) if c]
        for parent in inner:  # parents come before their children
            at = np.flatnonzero(node == parent)
            centres = self.centres[self.children[parent].start : self.children[parent].stop]
            node[at] = self.children[parent].start + np.argmin((centres**2).sum(axis=1) - 2 * rows[at] @ centres.T, axis=1)
        return node

    def visits(self, query: np.ndarray, most: int) -> list[int]:
        """The first ``most`` leaves for a query, the most promising branch always first."""
        promise = self.centres @ query + np.linalg.norm(query) * self.reach
        queue, found = [(-promise[0], 0)], []
        while queue and len(found) < most:
            _, node = heapq.heappop(queue)
            if self.children[node]:
                for child in self.children[node]:
                    heapq.heappush(queue, (-promise[child], child))
            else:
                found.append(node)
        return found


def best_rows(scores: np.ndarray, ids: np.ndarray, count: int) -> np.ndarray:
    """Positions of the ``count`` highest scores, ties to the smaller id."""
    if scores.size > count:
        at = np.flatnonzero(scores >= np.partition(scores, -count)[-count])
    else:
        at = np.flatnonzero(scores > -np.inf)
    return at[np.lexsort((ids[at], -scores[at]))[:count]]


def compare(rows: np.ndarray, ids: np.ndarray, queries: np.ndarray, query_ids: np.ndarray, count: int) -> tuple[np.ndarray, ...]:
    """Positions of queries, positions of their best ``count`` of ``rows``, and scores; a query's own id is left out."""
    found = []
    for at in range(0, len(queries), 256):
        scores = queries[at : at + 256] @ rows.T
        scores[query_ids[at : at + 256, None] == ids[None]] = -np.inf
        for number, line in enumerate(scores, at):
            best = best_rows(line, ids, count)
            best = best[line[best] > -np.inf]
            # The matrix product may round differently from one shape to the next; these are the scores that count.
            exact = np.einsum("ij,j->i", rows[best], queries[number])
            found.append((np.full(best.size, number), best, exact))
    return tuple(np.concatenate(p) for p in zip(*found)) if found else (np.zeros(0, int), np.zeros(0, int), np.zeros(0))


def _ranked(found: DataFrame, count: int, *query: str) -> DataFrame:
    order = Window.partitionBy(*query).orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def _by_length(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.RecordBatch]]:
    """The batches cut into rows of equally long ``embedding``, with that length."""
    for batch in batches:
        sizes = np.asarray(batch.column("embedding").value_lengths())
        for size in np.unique(sizes):
            yield int(size), batch.take(pa.array(np.flatnonzero(sizes == size)))


def calibrated_visits(tree: KMeansTree, rows: DataFrame, queries: DataFrame, count: int, recall: float) -> int:
    """How many leaves queries must visit to find the share ``recall`` of their true neighbours."""
    sample = hashed_sample(queries, "vec_id", CALIBRATION_QUERIES).toArrow()
    if not len(sample):
        return 1
    asked, names = matrix(sample["embedding"]), sample["vec_id"].to_numpy()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, leaves = np.asarray(batch.column(0)), np.asarray(batch.column(2))
            query, best, scores = compare(matrix(batch.column(1)), ids, asked, names, count)
            columns = {"query": query, "vec_id": ids[best], "score": scores, "leaf": leaves[best]}
            yield pa.RecordBatch.from_pydict(columns)

    found = rows.select("vec_id", "embedding", "leaf").mapInArrow(run, "query long, vec_id long, score double, leaf int")
    truth = _ranked(found, count, "query").select("query", "leaf").toArrow()
    place = [{leaf: n for n, leaf in enumerate(tree.visits(v, len(tree.leaves)))} for v in asked]
    needed = np.sort([place[q][leaf] for q, leaf in zip(truth["query"].to_pylist(), truth["leaf"].to_pylist())])
    return int(needed[min(len(needed) - 1, int(np.ceil(recall * len(needed))) - 1)]) + 1 if len(needed) else 1


def nearest(rows: DataFrame, is_query: Column, count: int = NEIGHBOURS, recall: float = RECALL) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``count`` rows of largest inner product found for each query.

    Queries are the rows of ``rows(vec_id, embedding)`` for which ``is_query`` holds; every row of
    another ``vec_id`` is a candidate. Ranks start at 1, ties go to the smaller ``vec_id``, and a
    query with fewer candidates gets all of them. Repeated rows count once, as query and as candidate;
    different vectors under one ``vec_id`` are rows of their own, each with its own ranks. Only
    vectors of equal length are compared. Null, zero and non-finite vectors and rows without a
    ``vec_id`` take no part. Other columns are ignored.
    """
    known = rows.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>"), is_query.alias("asks"))
    known = known.where(F.col("vec_id").isNotNull() & usable("embedding"))
    size = F.size("embedding")
    totals = dict(known.groupBy(size).agg(F.approx_count_distinct(F.xxhash64("vec_id", "embedding"))).collect())
    if not totals:
        return known.selectExpr("vec_id AS query_id", "0 AS rank", "vec_id", "0D AS score").limit(0)
    trees = {}
    for length, total in totals.items():
        sample = hashed_sample(known.where(size == length).select("vec_id", "embedding"), "vec_id", TREE_SAMPLE).toArrow()
        trees[length] = KMeansTree(matrix(sample["embedding"]), min(MOST_LEAVES, max(1, round(total / LEAF_ROWS))))

    def store(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for length, batch in _by_length(batches):
            leaf = pa.array(trees[length].leaf_of(matrix(batch.column("embedding"))).astype(np.int32))
            added = [pa.array(np.full(len(batch), length, np.int32)), leaf]
            yield pa.RecordBatch.from_arrays([*batch.columns, *added], [*batch.schema.names, "size", "leaf"])

    schema = "vec_id long, embedding array<double>, asks boolean, size int, leaf int"
    once = known.groupBy("vec_id", "embedding").agg(F.max("asks").alias("asks"))
    indexed = saved(once.mapInArrow(store, schema), "vector-leaves")
    queries = indexed.where("asks").select("vec_id", "embedding")
    most = {
        length: calibrated_visits(tree, indexed.where(F.col("size") == length), queries.where(size == length), count, recall)
        for length, tree in trees.items()
    }

    def visit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for length, batch in _by_length(batches):
            found = [trees[length].visits(v, most[length]) for v in matrix(batch.column("embedding"))]
            at = pa.array(np.repeat(np.arange(len(found)), [len(f) for f in found]))
            added = [pa.array(np.full(len(at), length, np.int32)), pa.array(np.concatenate(found).astype(np.int32))]
            yield pa.RecordBatch.from_arrays([*batch.take(at).columns, *added], ["vec_id", "embedding", "size", "leaf"])

    asked = queries.mapInArrow(visit, "vec_id long, embedding array<double>, size int, leaf int")
    place = ["size", "leaf"]
    sizes = indexed.groupBy(*place).agg(F.ceil(F.count("*") / PART_ROWS).cast("int").alias("parts"))
    asked_sizes = asked.groupBy(*place).agg(F.ceil(F.count("*") / PART_ROWS).cast("int").alias("turns"))
    both = sizes.join(asked_sizes, place)
    spread = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    mine = lambda n: F.pmod(F.xxhash64("vec_id", "embedding"), n).cast("int")
    held = indexed.join(F.broadcast(both), place).withColumn("part", mine("parts")).withColumn("turn", spread("turns"))
    sent = asked.join(F.broadcast(both), place).withColumn("turn", mine("turns")).withColumn("part", spread("parts"))
    fields = [*place, "part", "turn", "vec_id", "embedding", F.xxhash64("embedding").alias("vector")]
    together = held.select(*fields, F.lit(False).alias("asks")).union(sent.select(*fields, F.lit(True)))

    def search(leaf: pa.Table) -> pa.Table:
        asks, ids, vectors = leaf["asks"].to_numpy(), leaf["vec_id"].to_numpy(), matrix(leaf["embedding"])
        query, best, scores = compare(vectors[~asks], ids[~asks], vectors[asks], ids[asks], count)
        asked = leaf["vector"].to_numpy()[asks][query]
        return pa.table({"query_id": ids[asks][query], "vector": asked, "vec_id": ids[~asks][best], "score": scores})

    found = together.groupBy(*place, "part", "turn").applyInArrow(search, "query_id long, vector long, vec_id long, score double")
    return _ranked(found, count, "query_id", "vector").select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest ``embeddings`` of every row whose ``vec_id`` is divisible by 20."""
    return nearest(read_table(spark, sf_dir, "embeddings"), F.col("vec_id") % 20 == 0)
