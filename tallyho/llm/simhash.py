"""SimHash fingerprints of whole texts, and exact near-duplicate groups by vantage-point trees.

Fingerprints within ``max_distance`` bits of each other are linked. Splitting the
64 bits into ``max_distance // 2 + 1`` blocks leaves at least one block in which a
linked pair differs by one bit at most, so each block gets a vantage-point tree
searched with that small radius: the triangle inequality then prunes most branches,
where a radius of four over all 64 bits would visit nearly all of them.

The upper levels of each tree are built from a bounded sample. Every distinct
fingerprint is stored in one leaf (a shard) per tree and also sent to the later
shards that its search radius overlaps; within a shard, all 64 bits are compared.
Where many fingerprints are alike in a block, their shard is cut into parts, and each pair of
parts is a task of its own.
Exact copies share a fingerprint and travel as one. A shard reports its groups as a
spanning forest, so a large group yields one link per member, not one per pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from tallyho.llm.components import connected_components, merge_labels
from tallyho.llm.sampling import hashed_sample
from tallyho.llm.storage import saved
from tallyho.plans.tables import read_table

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
#: Distinct fingerprints from which the vantage points and their radii are chosen: this many at
#: least, and more for deeper trees, up to the larger number.
TREE_SAMPLE, LARGEST_SAMPLE = 8192, 1 << 18
#: Fingerprints of one part of a crowded shard.
PART_ROWS = 1 << 15
#: The deepest tree; each level more would double its vantage points.
LARGEST_DEPTH = 16
#: Fingerprints aimed at per shard; trees get deeper as the corpus grows.
SHARD_ROWS = 1024


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of one text: bit ``i`` is set if it is set in over half of the shingle hashes."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = memoryview(b" ".join(words))
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    span = min(shingle_words, len(words)) - 1
    starts, ends = starts[: len(words) - span].tolist(), ends[span:].tolist()
    digest, ones = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for at in range(0, len(starts), 1 << 16):
        pairs = zip(starts[at : at + (1 << 16)], ends[at : at + (1 << 16)])
        hashes = np.array([digest(joined[i:j], 42) for i, j in pairs], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int32)
    return int(np.packbits(ones * 2 > len(starts), bitorder="little").view("<u8")[0])


def _marked(rows: DataFrame, shingle_words: int) -> DataFrame:
    """The first column of ``rows``, and as ``bits`` the fingerprint of the text in the second as a signed long."""
    schema = StructType([rows.schema[0], StructField("bits", LongType())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.fromiter((fingerprint(x.as_py(), shingle_words) for x in batch.column(1)), np.uint64, len(batch))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], schema.names)

    return rows.mapInArrow(run, schema)


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``(doc_id, bits)`` for every row of ``docs(doc_id, text)``, the fingerprint as a signed long."""
    return _marked(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")), shingle_words)


def bit_blocks(max_distance: int) -> tuple[list[int], int]:
    """Masks that split 64 bits into blocks, and the distance that a linked pair keeps to in one of them at least."""
    count = min(64, max_distance // 2 + 1)
    edges = [64 * i // count for i in range(count + 1)]
    return [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:])], max_distance // count


class VantageTree:
    """A complete binary vantage-point tree over the bits of ``mask``; its leaves are numbered from 0."""

    def __init__(self, sample: np.ndarray, mask: int, depth: int, seed: int = 0):
        self.mask, self.depth = np.uint64(mask), depth
        self.points = np.zeros(2**depth - 1, np.uint64)
        self.cuts = np.full(2**depth - 1, 64, np.int64)
        rng, parts = np.random.default_rng(seed), {0: sample & self.mask}
        for node in range(2**depth - 1):
            inside = parts.pop(node)
            outside = inside[:0]
            if inside.size:
                self.points[node] = inside[rng.integers(inside.size)]
                far = np.bitwise_count(inside ^ self.points[node])
                self.cuts[node] = int(np.median(far))
                inside, outside = inside[far <= self.cuts[node]], inside[far > self.cuts[node]]
            parts[2 * node + 1], parts[2 * node + 2] = inside, outside

    def visits(self, bits: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """Row numbers and leaves: each row with every leaf that may hold a point within ``radius`` of it."""
        rows, nodes, bits = np.arange(bits.size), np.zeros(bits.size, np.int64), bits & self.mask
        for _ in range(self.depth):
            far = np.bitwise_count(bits[rows] ^ self.points[nodes]).astype(np.int64)
            near, beyond = far - radius <= self.cuts[nodes], far + radius > self.cuts[nodes]
            rows = np.concatenate([rows[near], rows[beyond]])
            nodes = np.concatenate([2 * nodes[near] + 1, 2 * nodes[beyond] + 2])
        return rows, nodes - (2**self.depth - 1)


def shard_links(own: np.ndarray, guests: np.ndarray, max_distance: int, within: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """A spanning forest of the links of ``own`` fingerprints with ``guests`` and, if ``within``, each other."""
    everyone = np.concatenate([own, guests])
    labels = np.arange(everyone.size)
    step = max(1, (1 << 21) // max(1, everyone.size))
    for at in range(0, own.size, step):
        first = at if within else own.size
        close = np.bitwise_count(own[at : at + step, None] ^ everyone[None, first:]) <= max_distance
        left, right = np.nonzero(close)
        left, right = left + at, right + first
        apart = left != right
        merge_labels(labels, left[apart], right[apart])
    linked = labels != np.arange(everyone.size)
    return everyone[linked], everyone[labels[linked]]


def near_links(
    bits: DataFrame, max_distance: int = MAX_DISTANCE, shard_rows: int = SHARD_ROWS, part_rows: int = PART_ROWS
) -> DataFrame:
    """Links ``(a, b)`` that join every group of near fingerprints among the distinct ``bits(bits)``."""
    masks, radius = bit_blocks(max_distance)
    depth = min(LARGEST_DEPTH, max(0, int(np.ceil(np.log2(max(1, bits.count()) / shard_rows)))))
    sample = hashed_sample(bits, "bits", min(LARGEST_SAMPLE, max(TREE_SAMPLE, 32 << depth))).toArrow()["bits"]
    sample = sample.to_numpy().astype(np.int64).view(np.uint64)
    trees = [VantageTree(sample, mask, depth, seed) for seed, mask in enumerate(masks)]

    def route(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            values = frame["bits"].to_numpy(np.int64)
            for number, tree in enumerate(trees):
                rows, home = tree.visits(values.view(np.uint64), 0)
                leaf = np.empty(values.size, np.int64)
                leaf[rows] = home
                rows, visited = tree.visits(values.view(np.uint64), radius)
                later = visited >= leaf[rows]
                rows, visited = rows[later], visited[later]
                yield pd.DataFrame({"tree": number, "leaf": visited, "own": visited == leaf[rows], "bits": values[rows]})

    def link(tile: pd.DataFrame) -> pd.DataFrame:
        values, own, part = (tile[c].to_numpy() for c in ("bits", "own", "part"))
        values, own, low = values.astype(np.int64).view(np.uint64), own.astype(bool), part == tile["low"].iloc[0]
        found = [shard_links(values[own & low], values[~own & low], max_distance)]
        if tile["low"].iloc[0] != tile["high"].iloc[0]:
            # What lies in one part is compared in that part's own tile.
            found = [shard_links(values[own & low], values[~low], max_distance, within=False)]
            found += [shard_links(values[own & ~low], values[~own & low], max_distance, within=False)]
        a, b = (np.concatenate(side).view(np.int64) for side in zip(*found))
        return pd.DataFrame({"a": a, "b": b})

    shard = ["tree", "leaf"]
    routed = saved(bits.mapInPandas(route, "tree int, leaf long, own boolean, bits long"), "fingerprint-shards")
    crowded = routed.groupBy(*shard).agg(F.ceil(F.count("*") / part_rows).cast("int").alias("parts")).where("parts > 1")
    parts = F.coalesce("parts", F.lit(1))
    dealt = routed.join(crowded, shard, "left").withColumn("part", F.pmod(F.xxhash64("bits"), parts).cast("int"))
    tiles = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1))).select(
        *shard, F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "part", "own", "bits"
    )
    tile = [*shard, "low", "high"]
    return tiles.repartition(*tile).groupBy(*tile).applyInPandas(link, "a long, b long")


def _grouped(docs: DataFrame, shingle_words: int, max_distance: int) -> tuple[DataFrame, DataFrame]:
    """The fingerprints of ``docs``, and for each different one ``(bits, first, component)``: its smallest ``doc_id`` and its group."""
    marked = saved(fingerprints(docs, shingle_words), "fingerprints")
    classes = saved(marked.groupBy("bits").agg(F.min("doc_id").alias("first")), "fingerprint-classes")
    groups = saved(connected_components(near_links(classes.select("bits"), max_distance)), "fingerprint-groups")
    linked = classes.join(groups, F.col("bits") == F.col("node"), "left")
    return marked, linked.select("bits", "first", F.coalesce("component", "bits").alias("component"))


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for every row of ``docs(doc_id, text)``.

    Texts are lower-cased (A-Z) and cut into words at blanks. Documents are linked when
    their fingerprints differ in ``max_distance`` bits at most; ``component_id`` is the
    smallest ``doc_id`` reachable by links. Null, empty and blank texts have fingerprint
    zero and are linked like any other; rows without a ``doc_id`` take part, but name no
    component. Repeated rows are returned as often as they occur; other columns are ignored.
    """
    marked, linked = _grouped(docs, shingle_words, max_distance)
    lowest = linked.groupBy("component").agg(F.min("first").alias("component_id"))
    named = linked.join(lowest, "component").select("bits", "component_id")
    return marked.join(named, "bits").select(
        "doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id"
    )


def document_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of all ``documents``."""
    return near_duplicates(read_table(spark, sf_dir, "documents"))


def first_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``docs`` with one row of each near-duplicate group: the one with the smallest ``doc_id``.

    Rows are judged by their own texts: different texts under one ``doc_id`` are kept or dropped
    apart, and rows without a ``doc_id`` are kept only where no other row of the group has one.
    """
    marked, linked = _grouped(docs, SHINGLE_WORDS, MAX_DISTANCE)
    best = linked.groupBy("component").agg(F.min(F.struct(F.col("first").isNull(), "first", "bits")).alias("best"))
    chosen = best.select("best.first", "best.bits")
    others = linked.join(best, "component").select("bits", F.col("best.first").alias("kept_id"), F.col("best.bits").alias("kept_bits"))
    stays = (F.col("bits") == F.col("kept_bits")) & F.col("doc_id").eqNullSafe(F.col("kept_id"))
    dropped = marked.join(others, "bits").where(~stays).select("doc_id").distinct()
    shared = marked.groupBy("doc_id").count().where("count > 1 OR doc_id IS NULL").select("doc_id")
    if shared.isEmpty():
        return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)
    # An id that several rows share, or none, does not tell which row is meant; the fingerprint does.
    single = docs.where(F.col("doc_id").isNotNull()).join(dropped.union(shared), "doc_id", "left_anti").select(docs.columns)
    unclear = docs.join(shared, "doc_id", "left_semi").select(docs.columns).union(docs.where(F.col("doc_id").isNull()))
    rows = _marked(unclear.select(F.struct(*docs.columns).alias("row"), F.col("text").cast("string")), SHINGLE_WORDS)
    found = rows.join(chosen, "bits").where(F.col("row.doc_id").eqNullSafe(F.col("first")))
    return single.union(found.dropDuplicates(["bits"]).select("row.*"))
