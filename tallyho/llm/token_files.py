"""Token counts of documents in flat token files, which hold ids and nothing else.

A file is a run of little-endian 16-bit ids; every document ends with a separator id, and no
index says where. The scan searches blocks of ids for separators, all at once. A document
that runs past its block ends at the first separator of a later block, which a scan over the
blocks of its file supplies, together with the number of documents before each block. That scan
sees one short row per block, so a file can be of any size; large ones are read by many tasks.

``write_token_files`` makes such files. It puts each document's key in front of its ids, as
``KEY_IDS`` ids that cannot be taken for a separator, so a count can be traced to its document.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from tallyho.llm.storage import saved
from tallyho.plans.tables import read_table
from tallyho.session import new_run_dir

SEPARATOR = 2
#: Ids searched at a time.
BLOCK_IDS = 1 << 20
#: A key is written as five digits of 13 bits, shifted past the ids of special tokens.
KEY_IDS = 5
_KEY_BITS, _KEY_SHIFT, _NO_KEY = 13, 1024, 4096
#: Documents per file; with texts of common length, its ids fit into one range.
FILE_DOCUMENTS = 10_000
#: Larger files are read in ranges of this size, each by a task of its own.
RANGE_BYTES = 64 << 20


def default_tokenizer() -> str:
    """The piece model in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@lru_cache(maxsize=1)
def _processor(path: str) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=path)


def key_ids(key: int | None) -> np.ndarray:
    """The ids that stand for a document's key."""
    if key is None:
        return np.array([*[_KEY_SHIFT] * (KEY_IDS - 1), _NO_KEY + _KEY_SHIFT], "<u2")
    digits = [(key % 2**64 >> _KEY_BITS * i) % 2**_KEY_BITS for i in range(KEY_IDS)]
    return np.array(digits, "<u2") + np.uint16(_KEY_SHIFT)


def read_keys(ids: np.ndarray, starts: np.ndarray) -> pa.Array:
    """The keys written at ``starts``."""
    digits = ids[np.minimum(starts[:, None] + np.arange(KEY_IDS), ids.size - 1)].astype(np.uint64) - np.uint64(_KEY_SHIFT)
    keys = (digits << (np.arange(KEY_IDS, dtype=np.uint64) * np.uint64(_KEY_BITS))).sum(axis=1, dtype=np.uint64)
    return pa.array(keys.view(np.int64), mask=digits[:, -1] == _NO_KEY)


def write_token_files(docs: DataFrame, path: str, tokenizer: str | None = None, separator: int = SEPARATOR) -> None:
    """Write ``docs(doc_id, text)`` as flat token files below ``path``; a null text has no ids of its own."""
    model = tokenizer or default_tokenizer()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _processor(model).encode
        for batch in batches:
            for at in range(0, len(batch), 256):
                keys, texts = (c.to_pylist() for c in batch.slice(at, 256).columns)
                ids = encode([t or "" for t in texts], num_threads=1)
                rows = [key_ids(k).tobytes() + np.array(i, "<u2").tobytes() for k, i in zip(keys, ids)]
                yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary())], ["ids"])

    ids = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "ids binary")
    # Spark's text writer puts the bytes of each row and then the line separator: here, the separator id.
    writer = ids.select(F.col("ids").cast("string")).write.option("maxRecordsPerFile", FILE_DOCUMENTS)
    writer.option("lineSep", int(separator).to_bytes(2, "little").decode()).text(path)


def scan_block(ids: np.ndarray, first: int, size: int, separator: int, block: int) -> tuple[np.ndarray, np.ndarray]:
    """Separators among the first ``block`` of ``ids``, and the starts of documents that follow one (or open the file).

    ``first`` is the position of the block in its file of ``size`` ids; the results count from there.
    """
    found = np.flatnonzero(ids[:block] == separator)
    starts = found + 1 if first else np.append(0, found + 1)
    return found, starts[starts + first < size]


def _read_ranges(spark: SparkSession, path: str, range_bytes: int | None) -> DataFrame:
    """``(file, size, first, stop, content)``: byte ranges of the files below ``path``; those of large files come without content."""
    files = spark.read.format("binaryFile").load(path)
    row = ["path AS file", "length AS size"]
    if range_bytes is None:
        return files.selectExpr(*row, "0L AS first", "length AS stop", "content")
    step = range_bytes // 2 * 2
    small = files.where(F.col("length") <= step).selectExpr(*row, "0L AS first", "length AS stop", "content")
    large = files.where(F.col("length") > step).selectExpr(*row, f"explode(sequence(0L, length - 1, {step}L)) AS first")
    tasks = large.count()
    if not tasks:
        return small
    return small.union(large.repartition(tasks).selectExpr("*", f"least(first + {step}, size) AS stop", "CAST(NULL AS BINARY) AS content"))


def count_tokens(
    spark: SparkSession,
    path: str,
    separator: int = SEPARATOR,
    keyed: bool = True,
    block: int = BLOCK_IDS,
    range_bytes: int | None = RANGE_BYTES,
) -> DataFrame:
    """``(doc_id, n_tokens, file, document, first_id)`` for every document in the flat token files below ``path``.

    ``n_tokens`` leaves out the separator and the key; ``document`` counts from 0 in its file, and
    ``first_id`` is the position of its first token there. A last document without a separator
    ends with its file. Without keys (``keyed=False``), ``doc_id`` is null. Empty files have no documents.

    The files are searched at once; what is found lies in the scratch folder. Files above ``range_bytes``
    are opened by pyarrow, as Spark reads binary files only whole. On storage that pyarrow can't
    open, pass None; then no file may exceed 2 GB.
    """
    skip = KEY_IDS if keyed else 0
    documents = pa.list_(pa.struct([("doc_id", pa.int64()), ("first_id", pa.int64()), ("stop", pa.int64())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name, size, start, stop, content in (row for batch in batches for row in zip(*batch.columns)):
            if content.is_valid:
                source = pa.BufferReader(content.as_buffer())
            else:
                system, place = fs.FileSystem.from_uri(quote(name.as_py(), safe="/:@"))
                source = system.open_input_file(place)
            size = size.as_py() // 2
            with source:
                for first in range(start.as_py() // 2, stop.as_py() // 2, block):
                    # The key of a document that starts after the block's last id is read too.
                    last = min(first + block, stop.as_py() // 2)
                    source.seek(2 * first)
                    ids = np.frombuffer(source.read_buffer(2 * (min(last + KEY_IDS, size) - first)), "<u2")
                    found, starts = scan_block(ids, first, size, separator, last - first)
                    ends = np.append(found + first, -1)[np.searchsorted(found, starts)]
                    keys = read_keys(ids, starts) if keyed else pa.nulls(starts.size, pa.int64())
                    parts = [keys, pa.array(starts + first + skip), pa.array(ends, mask=ends < 0)]
                    rows = pa.StructArray.from_arrays(parts, ["doc_id", "first_id", "stop"])
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array([name.as_py()]),
                            pa.array([first]),
                            pa.array([size]),
                            pa.array([int(found[0]) + first if found.size else None], pa.int64()),
                            pa.array([starts.size]),
                            pa.ListArray.from_arrays(pa.array([0, starts.size], pa.int32()), rows).cast(documents),
                        ],
                        ["file", "block", "size", "first_stop", "n_documents", "documents"],
                    )

    schema = (
        "file string, block long, size long, first_stop long, n_documents long, "
        "documents array<struct<doc_id long, first_id long, stop long>>"
    )
    blocks = saved(_read_ranges(spark, path, range_bytes).mapInArrow(run, schema), "token-blocks")
    others = Window.partitionBy("file").rowsBetween(Window.unboundedPreceding, -1)
    stitched = blocks.select(
        "file",
        "block",
        F.coalesce(F.min("first_stop").over(others.orderBy(F.desc("block"))), "size").alias("next_stop"),
        F.coalesce(F.sum("n_documents").over(others.orderBy("block")), F.lit(0)).alias("before"),
    )
    found = blocks.select("file", "block", "documents").join(stitched, ["file", "block"])
    return found.select("file", "next_stop", "before", F.posexplode("documents").alias("place", "found")).select(
        "found.doc_id",
        (F.coalesce("found.stop", "next_stop") - F.col("found.first_id")).alias("n_tokens"),
        "file",
        (F.col("before") + F.col("place")).alias("document"),
        "found.first_id",
    )


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All ``documents`` written as flat token files, and the token count of each found there by scanning."""
    path = new_run_dir(spark, "token-files")
    write_token_files(read_table(spark, sf_dir, "documents"), path)
    return count_tokens(spark, path)
