"""Packing of documents into fixed-length training sequences of balanced attention cost.

A document is tokenised, ended by a separator id and cut into pieces of at most one
sequence. Attention over a piece of ``n`` tokens costs ``n * LINEAR + n * n``, up to a
factor. In descending order of length, each piece goes to the cheapest sequence that still
has room for it. A group starts with as many sequences as its tokens need, so the short
pieces at the end fill what the long ones left.

Tokens are read once and never shuffled: pieces travel as their position, length and
checksum. Pieces are dealt to groups of bounded size, each packed by itself.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyho.llm.storage import saved
from tallyho.llm.tokens import default_tokenizer, word_ids
from tallyho.plans.tables import read_table

SEQUENCE_TOKENS = 4096
SEPARATOR = 2
#: Pieces packed together; more fill sequences slightly better but take longer per piece.
GROUP_PIECES = 8192
#: Cost of a token beside attention, in units of one attended pair: six times the width over the sequence share.
LINEAR = 6 * 1024

_PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"


def document_pieces(docs: DataFrame, capacity: int, separator: int, tokenizer: str) -> DataFrame:
    """The pieces of every row of ``docs(doc_id, text)``, in order, with the checksum of their ids."""
    names, end, width = [f.split()[0] for f in _PIECES.split(", ")], int(separator).to_bytes(4, "little"), 4 * capacity

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_ids(tokenizer)
        for batch in batches:
            rows = []
            for row, text in enumerate(batch.column(1)):
                ids = memoryview(encoder.text(text.as_py()) + end)
                for at in range(0, len(ids), width):
                    piece = ids[at : at + width]
                    rows.append((row, at // 4, len(piece) // 4, zlib.crc32(piece), len(ids) // 4))
            found = np.array(rows, np.int64).reshape(-1, 5)
            columns = [batch.column(0).take(pa.array(found[:, 0])), *(pa.array(found[:, i]) for i in range(1, 5))]
            yield pa.RecordBatch.from_arrays(columns, names)

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, _PIECES)


def pack(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence of each piece and its offset there."""
    count = int(-(-lengths.sum() // capacity))
    cost, room = np.zeros(2 * count + 1), np.zeros(2 * count + 1, np.int64)
    room[:count] = capacity
    sequence, offset = np.empty(lengths.size, np.int64), np.empty(lengths.size, np.int64)
    for piece in np.argsort(-lengths, kind="stable"):
        size = int(lengths[piece])
        best = int(np.argmin(np.where(room[:count] >= size, cost[:count], np.inf)))
        if room[best] < size:
            best, count = count, count + 1
            if count > room.size:
                cost, room = np.append(cost, np.zeros(count)), np.append(room, np.zeros(count, np.int64))
            room[best] = capacity
        sequence[piece], offset[piece] = best, capacity - room[best]
        room[best] -= size
        cost[best] += size * LINEAR + size * size
    return sequence, offset


def pack_documents(
    docs: DataFrame, capacity: int = SEQUENCE_TOKENS, separator: int = SEPARATOR, tokenizer: str | None = None
) -> DataFrame:
    """Every token of ``docs(doc_id, text)`` placed in a sequence of at most ``capacity`` tokens.

    One row per piece: its document, ``start`` (ids of the document before it), ``length``,
    ``ids_crc32``, ``doc_tokens``, and its ``sequence_id`` and ``offset`` there. Null and empty
    texts hold the separator only. Repeated rows are packed as often as they occur, a null
    ``doc_id`` stays null, and other columns are ignored.
    """
    pieces = saved(document_pieces(docs, capacity, separator, tokenizer or default_tokenizer()), "pieces")
    groups = max(1, round(pieces.count() / GROUP_PIECES))

    def run(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        sequence, offset = pack(group["length"].to_numpy(), capacity)
        return group.drop(columns="pack").assign(sequence_id=(key[0] << 32) + sequence, offset=offset)

    # Row numbers of a stored table are the same each time it is read, and deal equal keys to different groups.
    dealt = pieces.withColumn("pack", F.monotonically_increasing_id() % groups)
    return dealt.groupBy("pack").applyInPandas(run, f"{_PIECES}, sequence_id long, offset long")


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All ``documents`` packed into sequences of 4096 tokens."""
    return pack_documents(read_table(spark, sf_dir, "documents"))


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``docs`` packed into sequences of 4096 tokens."""
    return pack_documents(docs)
