"""Clustering against plain k-means in whole numbers. All vectors are made up for the tests."""

import hashlib
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyho.llm import clusters


def plainly_clustered(rows, count, rounds):
    whole = [(i, [math.floor(256 * x) for x in v]) for i, v in rows]
    centroids = [v for i, v in sorted(whole, key=lambda r: hashlib.sha256(f"2:{r[0]}".encode()).hexdigest())[:count]]
    far = lambda a, b: sum((x - y) ** 2 for x, y in zip(a, b))
    nearest = lambda v: min((far(v, c), n) for n, c in enumerate(centroids))
    for _ in range(rounds):
        members = [[] for _ in centroids]
        for _, v in whole:
            members[nearest(v)[1]].append(v)
        centroids = [[sum(x) // len(m) for x in zip(*m)] if m else c for m, c in zip(members, centroids)]
    placed = [(i, *nearest(v)[::-1]) for i, v in whole]
    spent = [sum(d for _, c, d in placed if c == n) for n in range(len(centroids))]
    sha = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids]
    return sorted((i, c, d, spent[c], sum(spent), sha[c]) for i, c, d in placed)


@pytest.mark.parametrize("spread, count, block_rows", [(1.0, 12, 50), (0.0, 5, 4096), (30_000.0, 7, 1000), (1e-3, 600, 100)])
def test_clusters_match_a_plain_version(spark, spread, count, block_rows):
    rng = random.Random(3)
    centres = [[rng.gauss(0, 3 * spread) for _ in range(6)] for _ in range(8)]
    rows = [(i, [x + rng.gauss(0, spread) for x in centres[i % 8]]) for i in range(400)]
    # Ties and vectors that are left out.
    rows += [(400 + i, rows[0][1]) for i in range(100)]
    odd = [(900, None), (901, [1.0] * 5), (902, [1.0] * 5 + [None]), (903, [float("nan")] * 6), (904, [1e300] * 6), (905, [])]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").withColumn("cluster", F.lit("x")).repartition(3)
    found = clusters.cluster_vectors(table, count, rounds=4, size=6, block_rows=block_rows).collect()
    assert sorted(map(tuple, found)) == plainly_clustered(rows, count, 4)


def test_few_vectors_are_scanned_again_once_centroids_settle(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(10, 16)) * 4
    rows = [(i, (centres[i % 10] + rng.normal(size=16) * 0.3).tolist()) for i in range(3000)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    start = np.floor(np.array([r[1] for r in rows[:10]]) * 256).astype(np.int64)
    state, _ = clusters.cluster_blocks(clusters.blocks(table), start, rounds=3)
    assert state.agg(F.sum("scanned")).first()[0] < 300


def test_no_usable_vectors(spark):
    rows = spark.createDataFrame([(1, None)], "vec_id long, embedding array<float>")
    assert clusters.cluster_vectors(rows).count() == clusters.cluster_vectors(rows.limit(0)).count() == 0
