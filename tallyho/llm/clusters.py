"""Exact k-means clustering that rescans only the vectors whose bounds have expired.

When a vector is scanned, the gap between its nearest and second nearest centroid says how far
centroids may move before another one can be nearer. Each cluster adds up how far it and the
others have moved, and keeps its vectors in a heap by the drift at which their gap is used up.
After each move of the centroids, only the vectors at the top of the heap that have expired are
popped, compared with all centroids again and put back.

Vectors lie in blocks of bounded size, each with heaps of its own, so tasks share nothing but
the centroids. A heap is stored in ascending order. Components are whole numbers, and so are
all sums and squared distances: results do not depend on how rows are dealt to tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyho.llm.storage import saved
from tallyho.llm.vectors import matrix
from tallyho.plans.tables import read_table

CLUSTERS = 40
ROUNDS = 5
SIZE = 64
#: Components are multiplied by this and rounded down to whole numbers.
SCALE = 256
#: Vectors of one block.
BLOCK_ROWS = 4096
#: Whole components must stay below this, so that squared distances fit into 64 bits.
LARGEST = 1 << 27
#: Below this, squared distances are exact in double precision too, which is faster.
_EXACT = 1 << 21
#: Far above the rounding errors of distances and drifts; a vector expires this much early.
_SLACK = 1e-5

_BLOCK = "ids array<long>, vectors binary, cluster binary, expiry binary, scanned long"
_MOVED = "array<struct<cluster: int, count: long, total: array<long>>>"


def clusterable(embedding: str, size: int = SIZE, scale: int = SCALE) -> Column:
    """Whether a vector has exactly ``size`` components, none null, non-finite or too large."""
    known = F.forall(embedding, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < LARGEST / scale))
    return F.coalesce((F.size(embedding) == size) & known, F.lit(False))


def distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """The exact squared distance of every vector to every centroid."""
    largest = max(np.abs(vectors).max(initial=0), np.abs(centroids).max(initial=0))
    kind = np.float64 if largest < _EXACT else np.int64
    a, b = vectors.astype(kind), centroids.astype(kind)
    return (a * a).sum(axis=1)[:, None] - 2 * (a @ b.T) + (b * b).sum(axis=1)


def blocks(rows: DataFrame, scale: int = SCALE, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``rows(vec_id, embedding)`` as blocks of whole-number vectors that are in no cluster yet."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), block_rows):
                part = batch.slice(at, block_rows)
                whole = np.floor(matrix(part.column(1)) * scale).astype(np.int32)
                none, expired = np.full(len(part), -1, np.int32), np.full(len(part), -np.inf)
                yield _block(part.column(0), whole, none, expired, 0)

    return rows.mapInArrow(run, _BLOCK)


def _block(ids: pa.Array, vectors: np.ndarray, cluster: np.ndarray, expiry: np.ndarray, scanned: int, *more: pa.Array) -> pa.RecordBatch:
    listed = pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids)
    packed = [pa.array([x.tobytes()], pa.binary()) for x in (vectors, cluster, expiry)]
    names = [f.split()[0] for f in _BLOCK.split(", ")] + ["moved"] * len(more)
    return pa.RecordBatch.from_arrays([listed, *packed, pa.array([scanned]), *more], names)


def _opened(batch: pa.RecordBatch, row: int) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    ids = batch.column(0)[row].values
    vectors, cluster, expiry = (np.frombuffer(batch.column(c)[row].as_py(), kind) for c, kind in ((1, np.int32), (2, np.int32), (3, np.float64)))
    return ids, vectors.reshape(len(ids), -1), cluster, expiry


def rescan(
    vectors: np.ndarray, cluster: np.ndarray, expiry: np.ndarray, centroids: np.ndarray, drift: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """New clusters and expiries of a block, and which of its vectors were compared with all centroids.

    ``drift`` is what each cluster has added up so far. Vectors come ordered by cluster and expiry, so
    the expired ones of each heap are its first.
    """
    edges = np.searchsorted(cluster, np.arange(-1, len(centroids) + 1))
    popped = [np.arange(edges[0], edges[1])]
    for number, (top, stop) in enumerate(zip(edges[1:-1], edges[2:])):
        popped.append(np.arange(top, top + np.searchsorted(expiry[top:stop], drift[number] + _SLACK, "right")))
    popped = np.concatenate(popped)
    cluster, expiry = cluster.copy(), expiry.copy()
    far = distances(vectors[popped], centroids)
    nearest = far.argmin(axis=1) if popped.size else np.zeros(0, int)
    rows = np.arange(popped.size)
    own = np.sqrt(far[rows, nearest].astype(float))
    far = far.astype(float)
    far[rows, nearest] = np.inf
    cluster[popped] = nearest
    expiry[popped] = np.sqrt(far.min(axis=1, initial=np.inf)) - own + drift[nearest]
    return cluster, expiry, popped


def _assigned(state: DataFrame, centroids: np.ndarray, drift: np.ndarray) -> DataFrame:
    """``state`` after one round, with what each cluster has gained and lost in each block as ``moved``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                ids, vectors, old, expiry = _opened(batch, row)
                new, expiry, popped = rescan(vectors, old, expiry, centroids, drift)
                changed = popped[old[popped] != new[popped]]
                moved = []
                for number in np.unique(np.concatenate((old[changed], new[changed]))):
                    sign = (new[changed] == number).astype(np.int64) - (old[changed] == number)
                    if number >= 0:
                        total = sign @ vectors[changed].astype(np.int64)
                        moved.append({"cluster": int(number), "count": int(sign.sum()), "total": total.tolist()})
                order = np.lexsort((expiry, new))
                kind = pa.list_(pa.struct({"cluster": pa.int32(), "count": pa.int64(), "total": pa.list_(pa.int64())}))
                yield _block(ids.take(pa.array(order)), vectors[order], new[order], expiry[order], popped.size, pa.array([moved], kind))

    return state.drop("moved").mapInArrow(run, f"{_BLOCK}, moved {_MOVED}")


def first_centroids(rows: DataFrame, count: int, scale: int = SCALE, seed: int = 2) -> np.ndarray:
    """The whole-number vectors of the ``count`` rows whose seeded hash of ``vec_id`` is smallest, in its order."""
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = rows.orderBy(drawn.asc_nulls_last(), "embedding").limit(count).toArrow()["embedding"]
    return np.floor(matrix(first) * scale).astype(np.int64) if len(first) else np.zeros((0, 0), np.int64)


def cluster_blocks(state: DataFrame, centroids: np.ndarray, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """The blocks of ``state`` assigned to clusters after ``rounds`` moves of the centroids, and these."""
    size = centroids.shape[1]
    count, total, drift = np.zeros(len(centroids), np.int64), np.zeros_like(centroids), np.zeros(len(centroids))
    for turn in range(rounds + 1):
        state = saved(_assigned(state, centroids, drift), "vector-clusters")
        if turn == rounds:
            break
        # A row per cluster reaches the driver.
        moves = state.select(F.inline("moved")).groupBy("cluster")
        for row in moves.agg(F.sum("count"), *(F.sum(F.col("total")[i]) for i in range(size))).collect():
            count[row[0]] += row[1]
            total[row[0]] += np.array(row[2:], np.int64)
        full, moved = count > 0, centroids.copy()
        moved[full] = total[full] // count[full, None]
        step = np.sqrt(((moved - centroids).astype(float) ** 2).sum(axis=1))
        others = [np.delete(step, i).max(initial=0) for i in range(len(step))]
        centroids, drift = moved, drift + step + others
    return state, centroids


def cluster_vectors(
    rows: DataFrame, count: int = CLUSTERS, rounds: int = ROUNDS, size: int = SIZE, seed: int = 2, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """``(vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256)`` of ``rows(vec_id, embedding)``.

    Vectors of another length than ``size``, and null or non-finite ones, are left out; so are those
    with a component of 2**19 or more, whose distances may not fit into 64 bits. Centroids start as
    vectors drawn by ``seed`` and ``vec_id``, fewer if the table holds fewer. Ties go to the smaller
    cluster number, and a cluster without vectors keeps its centroid. ``distance`` is the exact
    squared distance in whole units, added up as ``cluster_inertia`` and ``inertia``. Repeated rows
    are returned as often as they occur; other columns are ignored.
    """
    spark = rows.sparkSession
    known = rows.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")).where(clusterable("embedding", size))
    start = first_centroids(known, count, seed=seed)
    if not len(start):
        return spark.createDataFrame(
            [], "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid_sha256 string"
        )
    state, centroids = cluster_blocks(blocks(known, block_rows=block_rows), start, rounds)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                ids, vectors, cluster, _ = _opened(batch, row)
                far = ((vectors - centroids[cluster]) ** 2).sum(axis=1)
                yield pa.RecordBatch.from_arrays([ids, pa.array(cluster), pa.array(far)], ["vec_id", "cluster", "distance"])

    placed = state.drop("moved").mapInArrow(run, "vec_id long, cluster int, distance long")
    spent = dict(placed.groupBy("cluster").agg(F.sum("distance")).collect())
    digest = lambda centroid: hashlib.sha256(",".join(map(str, centroid.tolist())).encode()).hexdigest()
    facts = [(number, total, sum(spent.values()), digest(centroids[number])) for number, total in spent.items()]
    # One row per cluster.
    named = spark.createDataFrame(facts, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return placed.join(F.broadcast(named), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def clustered_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All ``embeddings`` in 40 clusters after five moves of the centroids."""
    return cluster_vectors(read_table(spark, sf_dir, "embeddings"))
