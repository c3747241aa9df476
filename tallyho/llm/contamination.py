"""Benchmark passages in training documents, found by one Aho-Corasick automaton.

The windows of all benchmark items (ten consecutive words, or a whole shorter item) are
compiled into one automaton, and every text is scanned by it once. Text is normalised byte by
byte: capitals become small letters and whatever is no word becomes a blank. The number of the
blank that ends a match is the number of the word before it, so a match leads back to the
words, and so to the characters, of the text as it was written.

An automaton takes far more memory than its text. Benchmarks of more than
``SCAN_WINDOWS`` windows are therefore dealt to several automata, each with a scan of its own.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import lru_cache

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyho.llm.storage import saved
from tallyho.plans.tables import read_table

WINDOW = 10
#: Windows of one automaton; at 60 characters each they take about 150 MB in a worker.
SCAN_WINDOWS = 30_000

#: Capitals to small letters, digits and bytes of other scripts as they are, all else to blanks.
_NORMAL = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))
_SPAN = "struct<first_word: int, words: int, start: int, length: int>"
_SCANNED = f"doc_id long, text string, n_words long, spans array<{_SPAN}>, items array<string>"


def normal_words(text: str | None) -> list[bytes]:
    """The words of a text: runs of small ASCII letters, digits and characters beyond ASCII, after lower-casing A to Z."""
    return (text or "").encode().translate(_NORMAL).split()


def _padded(words: list[bytes]) -> str:
    """Words between single blanks, one character for each byte."""
    return b" ".join([b"", *words, b""]).decode("latin-1")


def item_windows(items: DataFrame, window: int = WINDOW) -> DataFrame:
    """``(pattern, words, items)``: each different window of ``items(item_id, text)``, and the items that hold it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for item, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                words = normal_words(text.as_py())
                starts = range(max(1, len(words) - window + 1) if words else 0)
                found = [_padded(words[at : at + window]) for at in starts]
                size = pa.array([min(window, len(words))] * len(found), pa.int32())
                yield pa.RecordBatch.from_arrays([pa.array([item] * len(found), pa.string()), pa.array(found, pa.string()), size], ["item", "pattern", "words"])

    known = items.select(F.col("item_id").cast("string"), F.col("text").cast("string"))
    windows = known.mapInArrow(run, "item string, pattern string, words int")
    return windows.groupBy("pattern", "words").agg(F.collect_set("item").alias("items"))


@lru_cache(maxsize=1)
def _automaton(patterns: tuple[tuple[str, int, tuple[str, ...]], ...]) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for pattern, words, items in patterns:
        found.add_word(pattern, (words, items))
    found.make_automaton()
    return found


def _spans(data: np.ndarray, depth: np.ndarray) -> list[dict[str, int]]:
    """The runs of words of positive depth, with their place in the text (UTF-8 bytes ``data``) in characters."""
    word = np.frombuffer(_NORMAL, np.uint8)[data] != 32
    edge = np.diff(np.concatenate(([0], word.astype(np.int8), [0])))
    chars = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
    starts, ends = chars[np.flatnonzero(edge == 1)], chars[np.flatnonzero(edge == -1)]
    turn = np.diff(np.concatenate(([0], (depth > 0).astype(np.int8), [0])))
    first, stop = np.flatnonzero(turn == 1), np.flatnonzero(turn == -1)
    return [
        {"first_word": int(a), "words": int(b - a), "start": int(starts[a]), "length": int(ends[b - 1] - starts[a])}
        for a, b in zip(first, stop)
    ]


def _scan(docs: DataFrame, patterns: tuple, last: bool) -> DataFrame:
    """``docs`` with the words that ``patterns`` hit added to its spans and items; the last scan drops the texts."""
    shared = docs.sparkSession.sparkContext.broadcast(patterns)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = _automaton(shared.value)
        for batch in batches:
            spans, items = batch.column(3).to_pylist(), batch.column(4).to_pylist()
            counts = np.zeros(len(batch), np.int64)
            for row, text in enumerate(batch.column(1)):
                raw = (text.as_py() or "").encode()
                words = raw.translate(_NORMAL).split()
                counts[row] = len(words)
                if not words or not len(automaton):
                    continue
                padded = _padded(words)
                matches = list(automaton.iter(padded))
                if not matches:
                    continue
                blanks = np.flatnonzero(np.frombuffer(padded.encode("latin-1"), np.uint8) == 32)
                stop = np.searchsorted(blanks, np.array([end for end, _ in matches]))
                depth = np.zeros(len(words) + 1, np.int64)
                np.add.at(depth, stop - np.array([size for _, (size, _) in matches]), 1)
                np.add.at(depth, stop, -1)
                for span in spans[row]:
                    depth[span["first_word"]] += 1
                    depth[span["first_word"] + span["words"]] -= 1
                spans[row] = _spans(np.frombuffer(raw, np.uint8), np.cumsum(depth)[:-1])
                items[row] = sorted({*items[row], *(item for _, (_, own) in matches for item in own)})
            texts = pa.nulls(len(batch), pa.string()) if last else batch.column(1)
            columns = [batch.column(0), texts, pa.array(counts), pa.array(spans, batch.schema.field(3).type), pa.array(items, pa.list_(pa.string()))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text", "n_words", "spans", "items"])

    return docs.mapInArrow(run, _SCANNED)


def benchmark_passages(docs: DataFrame, items: DataFrame, window: int = WINDOW, scan_windows: int = SCAN_WINDOWS) -> DataFrame:
    """Where the rows of ``docs(doc_id, text)`` repeat ``window`` consecutive words of ``items(item_id, text)``.

    One row per document row: ``n_words``; ``spans``, the runs of words inside such passages, with
    their place in the text in characters (from 0); and ``items``, the ids of the items found, as
    text in ascending order. An item of fewer words counts as a whole; one without words is never
    found. Null texts have no words. Items without an id mark words but are not listed; items that
    share an id count as one. Repeated documents are returned as often as they occur, and other
    columns are ignored.
    """
    windows = saved(item_windows(items, window), "benchmark-windows")
    scans = max(1, math.ceil(windows.count() / scan_windows))
    found = docs.select(
        F.col("doc_id").cast("long"),
        F.col("text").cast("string"),
        F.lit(0).cast("long").alias("n_words"),
        F.array().cast(f"array<{_SPAN}>").alias("spans"),
        F.array().cast("array<string>").alias("items"),
    )
    for scan in range(scans):
        own = windows.where(F.pmod(F.xxhash64("pattern"), F.lit(scans)) == scan).collect()
        patterns = tuple((r["pattern"], r["words"], tuple(r["items"])) for r in own)
        found = _scan(found, patterns, last=scan == scans - 1)
        if scan < scans - 1:
            found = saved(found, "scanned-documents")
    return found.drop("text")


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document of ``documents``: how many words repeat passages of ``benchmark``, and a digest of the items they are from."""
    found = benchmark_passages(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"))
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span["words"])
    return found.select(
        "doc_id",
        "n_words",
        hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.size("spans") > 0).alias("contaminated"),
    )
