"""Removal of word sequences that occur more than once in a corpus, by seed and extend.

Seed: every window of ``WINDOW`` words is represented by the smallest hash among its
``ANCHOR``-word sequences (winnowing). The choice depends on the window's words only,
so equal windows have equal anchors, and consecutive windows mostly share theirs: one
row stands for a run of windows around an anchor. Documents are joined on anchors that
occur more than once.

Extend: around a shared anchor, a whole run is compared first, to the left and right as
far as its windows reach. Runs equal to another are repeated throughout. Where runs of one
anchor differ (the ends of a copied passage, an edited word), one copy of each distinct run
is extended word by word: its windows are counted among those of the same anchor. Overlapping
repeated windows then make up the maximal repeats.

Copies are counted, never paired, so a passage in a third of all documents costs one row
per occurrence.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyho.llm.storage import saved
from tallyho.llm.words import Digests, sliding_minimum, text_blocks, word_hashes, word_spans
from tallyho.plans.tables import read_table

WINDOW = 35
ANCHOR = 6

_RUNS = "doc_id long, digest long, first int, windows int, anchor long, span long, inner boolean"


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def _repeated_inside(window: np.ndarray, run: np.ndarray, runs: int) -> np.ndarray:
    """For each run, whether two of its windows are equal."""
    ordered = np.sort(window)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    found = np.zeros(runs, bool)
    if twice.size:
        at = np.flatnonzero(twice[np.minimum(np.searchsorted(twice, window), twice.size - 1)] == window)
        at = at[np.lexsort((run[at], window[at]))]
        same = (window[at][1:] == window[at][:-1]) & (run[at][1:] == run[at][:-1])
        found[run[at][1:][same]] = True
    return found


def anchor_runs(docs: DataFrame, window: int, anchor: int) -> DataFrame:
    """The runs of windows that share an anchor, of ``docs(doc_id, digest, text)``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [f.split()[0] for f in _RUNS.split(", ")]
        for batch in batches:
            for row, data, offsets in text_blocks(batch.column(2)):
                starts, ends, owner = word_spans(data, offsets)
                if starts.size < window:
                    continue
                digests = Digests(word_hashes(data, starts, ends))
                lowest = sliding_minimum(digests.of(np.arange(starts.size - anchor + 1), anchor), window - anchor + 1)
                at = np.flatnonzero(owner[: lowest.size] == owner[window - 1 :])
                if not at.size:
                    continue
                fresh = np.concatenate(([True], (np.diff(at) != 1) | (lowest[at][1:] != lowest[at][:-1])))
                heads = np.flatnonzero(fresh)
                count = np.diff(np.append(heads, at.size))
                first = at[heads]
                inner = _repeated_inside(digests.of(at, window), np.cumsum(fresh) - 1, heads.size)
                rows = pa.array(owner[first] + row)
                begin = np.searchsorted(owner, owner[first])
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).take(rows),
                        batch.column(1).take(rows),
                        pa.array((first - begin).astype(np.int32)),
                        pa.array(count.astype(np.int32)),
                        _signed(lowest[first]),
                        _signed(digests.of(first, count + window - 1)),
                        pa.array(inner),
                    ],
                    names,
                )

    return docs.select("doc_id", "digest", "text").mapInArrow(run, _RUNS)


def run_windows(samples: DataFrame, window: int) -> DataFrame:
    """The single windows of the runs listed in ``samples(text, runs)``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            listed = batch.column(1)
            for row, data, offsets in text_blocks(batch.column(0)):
                starts, ends, owner = word_spans(data, offsets)
                digests = Digests(word_hashes(data, starts, ends))
                part = listed.slice(row, offsets.size - 1)
                runs, per_row = part.flatten(), np.diff(part.offsets.to_numpy())
                begin = np.repeat(np.searchsorted(owner, np.arange(offsets.size - 1)), per_row)
                first, count, copies, anchor, span = (np.asarray(runs.field(i)) for i in range(5))
                which = np.repeat(np.arange(count.size), count)
                step = np.arange(which.size) - np.repeat(np.cumsum(count) - count, count)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(anchor[which]),
                        pa.array(span[which]),
                        pa.array(step.astype(np.int32)),
                        pa.array(copies[which]),
                        _signed(digests.of((begin + first)[which] + step, window)),
                    ],
                    ["anchor", "span", "step", "copies", "window"],
                )

    return samples.select("text", "runs").mapInArrow(run, "anchor long, span long, step int, copies long, window long")


def _same_row(a: DataFrame, b: DataFrame) -> Column:
    return a["doc_id"].eqNullSafe(b["doc_id"]) & (a["digest"] == b["digest"])


def repeated_ranges(docs: DataFrame, window: int = WINDOW, anchor: int = ANCHOR) -> DataFrame:
    """``(doc_id, digest, ranges)``: the repeated word ranges of each row of ``docs(doc_id, digest, text)`` that has any.

    A range is a struct of its first word and the number of its words; ranges may overlap.
    """
    runs = saved(anchor_runs(docs, window, anchor), "anchor-runs")
    shared = (
        runs.groupBy("anchor")
        .agg(
            F.count("*").alias("copies"),
            ((F.min("span") == F.max("span")) & ~F.max("inner")).alias("alike"),
            F.max("inner").alias("inside"),
        )
        .where((F.col("copies") > 1) | F.col("inside"))
        .select("anchor", "alike")
    )
    seeds = saved(runs.join(shared, "anchor"), "shared-anchors")
    whole = seeds.where("alike").select(
        "doc_id", "digest", F.array(F.struct("first", (F.col("windows") + window - 1).alias("words"))).alias("ranges")
    )

    differing = seeds.where(~F.col("alike"))
    distinct = differing.groupBy("anchor", "span").agg(
        F.count("*").alias("copies"), F.min(F.struct("doc_id", "digest", "first", "windows")).alias("sample")
    )
    listed = distinct.groupBy("sample.doc_id", "sample.digest").agg(
        F.collect_list(F.struct("sample.first", "sample.windows", "copies", "anchor", "span")).alias("runs")
    )
    samples = docs.join(listed, _same_row(docs, listed)).select("text", "runs")
    windows = saved(run_windows(samples, window), "run-windows")
    # Stored before the join, which Spark can then split where one passage has most of the windows.
    repeated = windows.groupBy("anchor", "window").agg(F.sum("copies").alias("seen")).where("seen > 1")
    counted = saved(repeated.drop("seen"), "repeated-windows")
    steps = windows.join(counted, ["anchor", "window"]).groupBy("anchor", "span").agg(F.collect_set("step").alias("steps"))
    partly = differing.join(steps, ["anchor", "span"]).select(
        "doc_id",
        "digest",
        F.transform("steps", lambda i: F.struct((F.col("first") + i).alias("first"), F.lit(window).alias("words"))).alias("ranges"),
    )
    return whole.union(partly).groupBy("doc_id", "digest").agg(F.flatten(F.collect_list("ranges")).alias("ranges"))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts without the words of their ranges: ``(rest, text, ranges)`` to ``(rest, text, n_words, n_removed)``."""
    for batch in batches:
        for row, data, offsets in text_blocks(batch.column(1)):
            rows = offsets.size - 1
            starts, _, owner = word_spans(data, offsets)
            begin = np.searchsorted(owner, np.arange(rows + 1))
            ranges = batch.column(2).slice(row, rows)
            listed, per_row = ranges.flatten(), np.asarray(pc.list_value_length(ranges).fill_null(0))
            first = np.asarray(listed.field(0)) + np.repeat(begin[:-1], per_row)
            depth = np.zeros(starts.size + 1, np.int64)
            np.add.at(depth, first, 1)
            np.add.at(depth, first + np.asarray(listed.field(1)), -1)
            gone = np.cumsum(depth)[:-1] > 0
            removed = np.diff(np.concatenate(([0], np.cumsum(gone)))[begin])
            # A removed word goes with the blanks behind it, up to the next word or the end of its text.
            stop = np.minimum(np.append(starts[1:], data.size), offsets[owner + 1])
            edge = np.zeros(data.size + 1, np.int8)
            np.add.at(edge, starts[gone], 1)
            np.add.at(edge, stop[gone], -1)
            stay = np.cumsum(edge[:-1], dtype=np.int8) == 0
            kept = np.concatenate(([0], np.cumsum(stay)))[offsets]
            text = pa.LargeStringArray.from_buffers(rows, pa.py_buffer(kept.astype(np.int64)), pa.py_buffer(data[stay].tobytes()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(row, rows), text.cast(pa.string()), pa.array(np.diff(begin)), pa.array(removed)],
                ["rest", "text", "n_words", "n_removed"],
            )


def remove_repeats(docs: DataFrame, window: int = WINDOW, anchor: int = ANCHOR) -> DataFrame:
    """``docs`` with repeated words cut from ``text``, and ``n_words`` and ``n_removed`` of each row.

    A word goes if any ``window`` consecutive words around it also start anywhere else, in the
    same text or another. What stays keeps its blanks and line breaks, so texts without repeats
    are unchanged; a text may end up empty. Null and empty texts have no words and come back
    empty. Repeated rows repeat each other. Other columns are returned as they are, except that
    columns named ``n_words`` or ``n_removed`` are replaced.
    """
    others = [c for c in docs.columns if c not in ("text", "n_words", "n_removed")]
    packed = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        F.xxhash64("text").alias("digest"),
        F.col("text").cast("string").alias("text"),
        F.struct(*others).alias("rest"),
    )
    ranges = repeated_ranges(packed, window, anchor)
    joined = packed.join(ranges, _same_row(packed, ranges), "left").select("rest", "text", "ranges")
    rest = packed.schema["rest"].dataType.simpleString()
    cut = joined.mapInArrow(_cut, f"rest {rest}, text string, n_words long, n_removed long")
    columns = [F.col("text") if c == "text" else F.col("rest")[c].alias(c) for c in docs.columns if c in ("text", *others)]
    return cut.select(*columns, "n_words", "n_removed")


def document_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document of ``documents``: its words, how many were repeated elsewhere, and a digest of the rest."""
    cut = remove_repeats(read_table(spark, sf_dir, "documents").select("doc_id", "text"))
    single = F.regexp_replace(F.regexp_replace("text", r"[\x20\x09-\x0D]+", " "), r"^ | \z", "")
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(single, 256).alias("kept_sha256"))


def without_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``docs`` without repeated word sequences; ``n_chars`` follows the text that is left."""
    return remove_repeats(docs).withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)
