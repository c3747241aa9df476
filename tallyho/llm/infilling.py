"""Fill-in-the-middle transformation of texts that are stored as seekable compressed frames.

A text is cut into frames that are compressed by themselves and know how many units (runs of
ASCII letters, or single other characters) and characters lie before them. A cut after so
many units therefore opens one frame only; all other frames move to their new place as they are.
The transformed text is again a list of frames, whose digests and original text are read frame
by frame. Stored once, the frames serve any number of transformations with other seeds.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StringType

from tallyho.llm.words import text_blocks
from tallyho.plans.tables import read_table

#: Bytes of text in a frame; a longer run of letters stays in one.
FRAME_BYTES = 1 << 16
PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
MARKS = (PREFIX, SUFFIX, MIDDLE)
#: The order of the parts in each form; each part follows its mark.
ORDERS = {"psm": (PREFIX, SUFFIX, MIDDLE), "spm": (SUFFIX, PREFIX, MIDDLE)}

_FRAMES = "array<struct<units: long, chars: long, data: binary>>"


def _starts(data: np.ndarray) -> np.ndarray:
    """Whether a unit starts at each byte of UTF-8 text, if one starts at its first."""
    letter = (data | 32) - np.uint8(97) < 26
    starts = (data & 0xC0) != 0x80
    starts[1:] &= ~(letter[1:] & letter[:-1])
    return starts


def framed(docs: DataFrame, frame_bytes: int = FRAME_BYTES) -> DataFrame:
    """``(doc_id, marked, units, chars, frames)`` for every row of ``docs(doc_id, text)``: its text as frames.

    ``units`` and ``chars`` are those of the whole text; ``marked`` says whether it holds one of the
    ``MARKS``. Null texts count as empty and have no frames. Other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compress = zstandard.ZstdCompressor(level=1).compress
        for batch in batches:
            for row, data, offsets in text_blocks(batch.column(1)):
                texts = batch.column(1).slice(row, offsets.size - 1)
                marked = np.zeros(len(texts), bool)
                for mark in MARKS:
                    marked |= pc.match_substring(texts, mark.decode()).fill_null(False).to_numpy(zero_copy_only=False)
                starts = _starts(data)
                starts[offsets[:-1][offsets[:-1] < data.size]] = True
                units = np.concatenate(([0], np.cumsum(starts)))
                chars = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
                frames = []
                for first, stop in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
                    own, at = [], first
                    while at < stop:
                        end = at + frame_bytes
                        end = stop if end >= stop else end + int(np.argmax(starts[end:stop])) if starts[end:stop].any() else stop
                        own.append({"units": int(units[at] - units[first]), "chars": int(chars[at] - chars[first]), "data": compress(data[at:end].tobytes())})
                        at = end
                    frames.append(own)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(row, len(texts)),
                        pa.array(marked),
                        pa.array(np.diff(units[offsets])),
                        pa.array(np.diff(chars[offsets])),
                        pa.array(frames, pa.list_(pa.struct({"units": pa.int64(), "chars": pa.int64(), "data": pa.binary()}))),
                    ],
                    ["doc_id", "marked", "units", "chars", "frames"],
                )

    known = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return known.mapInArrow(run, f"doc_id long, marked boolean, units long, chars long, frames {_FRAMES}")


class FrameWriter:
    """Collects pieces of text and whole frames, in order, as a list of frames."""

    def __init__(self):
        self.frames: list[bytes] = []
        self._open: list[bytes] = []
        self._compress = zstandard.ZstdCompressor(level=1).compress

    def text(self, piece: bytes) -> None:
        self._open.append(piece)

    def frame(self, data: bytes) -> None:
        """Add a compressed frame as it is."""
        self.close()
        self.frames.append(data)

    def close(self) -> list[bytes]:
        if any(self._open):
            self.frames.append(self._compress(b"".join(self._open)))
        self._open = []
        return self.frames


def _opened(frame: bytes) -> bytes:
    return zstandard.ZstdDecompressor().decompress(frame)


def _cut(frames: Sequence[dict], units: int, total: int, chars: int) -> tuple[int, int, int]:
    """The frame, the byte in it and the character of the text at which ``units`` units have ended."""
    if units == total:
        return len(frames), 0, chars
    number = bisect_right(frames, units, key=lambda f: f["units"]) - 1
    data = np.frombuffer(_opened(frames[number]["data"]), np.uint8)
    at = int(np.flatnonzero(_starts(data))[units - frames[number]["units"]])
    return number, at, frames[number]["chars"] + int(((data[:at] & 0xC0) != 0x80).sum())


def rearranged(frames: Sequence[dict], cuts: Sequence[tuple[int, int]], order: Sequence[bytes]) -> list[bytes]:
    """The frames of the text cut at two ``(frame, byte)`` places, its parts in ``order``, each behind its mark."""
    begin, (low, high), end = (0, 0), cuts, (len(frames), 0)
    parts = {PREFIX: (begin, low), MIDDLE: (low, high), SUFFIX: (high, end)}
    out = FrameWriter()
    for mark in order:
        out.text(mark)
        (first, start), (last, stop) = parts[mark]
        for number in range(first, min(last + 1, len(frames))):
            until = stop if number == last else None
            if number == first and start or until is not None:
                if until != 0:
                    out.text(_opened(frames[number]["data"])[start if number == first else 0 : until])
            elif len(frames) == 1:
                out.text(_opened(frames[number]["data"]))
            else:
                out.frame(frames[number]["data"])
    return out.close()


def fill_in_middle(stored: DataFrame, seed: int = 1, share: int = 90, suffix_first: int = 20) -> DataFrame:
    """``(doc_id, n, form, prefix_chars, middle_chars, output)`` for every row of :func:`framed` texts.

    Of 100 texts, about ``share`` are cut at two random places into prefix, middle and suffix. Form
    ``psm`` moves the middle to the end; ``suffix_first`` of 100 such texts also have the suffix first
    (``spm``). Texts that are empty or hold a mark, and all others, stay as they are (``plain``, with
    null lengths). ``output`` is the new text as compressed frames, ``n`` its units before. The draws
    depend on ``seed`` and ``doc_id`` alone, so rows that share an id share them; a null id is drawn
    as the text ``None``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, marked, units, chars, frames in zip(*(c.to_pylist() for c in batch.columns)):
                draws = hashlib.sha256(f"{seed}:{doc_id}".encode()).digest()
                one, two, plain, turned = (int.from_bytes(draws[i : i + 4]) for i in range(0, 16, 4))
                if not units or marked or plain % 100 >= share:
                    rows.append((doc_id, units, "plain", None, None, [f["data"] for f in frames]))
                    continue
                form = "spm" if turned % 100 < suffix_first else "psm"
                low, high = (_cut(frames, cut, units, chars) for cut in sorted((one % (units + 1), two % (units + 1))))
                output = rearranged(frames, (low[:2], high[:2]), ORDERS[form])
                rows.append((doc_id, units, form, low[2], high[2] - low[2], output))
            kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.list_(pa.binary())]
            columns = [pa.array(column, kind) for column, kind in zip(zip(*rows) if rows else [()] * 6, kinds)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])

    known = stored.select("doc_id", "marked", "units", "chars", "frames")
    return known.mapInArrow(run, "doc_id long, n long, form string, prefix_chars long, middle_chars long, output array<binary>")


def original(frames: Sequence[bytes], form: str) -> Iterator[bytes]:
    """The text before its transformation, piece by piece, from nothing but the new text and its form."""
    if form == "plain":
        yield from map(_opened, frames)
        return
    # Where each mark starts: found in order, also across the border of two frames.
    places, edges, tail = [], [0], b""
    for frame in frames:
        piece = _opened(frame)
        seen, at = tail + piece, 0
        while len(places) < 3 and (at := seen.find(ORDERS[form][len(places)], at)) >= 0:
            places.append(edges[-1] - len(tail) + at)
        tail = seen[-2:]
        edges.append(edges[-1] + len(piece))
    stops = [*places[1:], edges[-1]]
    parts = {mark: (place + len(mark), stop) for mark, place, stop in zip(ORDERS[form], places, stops)}
    for mark in (PREFIX, MIDDLE, SUFFIX):
        start, stop = parts[mark]
        for number in range(bisect_right(edges, start) - 1, len(frames)):
            if edges[number] >= stop:
                break
            yield _opened(frames[number])[max(0, start - edges[number]) : stop - edges[number]]


@arrow_udf(StringType())
def frames_sha256(frames: pa.Array) -> pa.Array:
    """The SHA-256 of a text in frames, in hexadecimal digits."""
    return pa.array([_digest(map(_opened, own or ())) for own in frames.to_pylist()], pa.string())


@arrow_udf(StringType())
def original_sha256(frames: pa.Array, form: pa.Array) -> pa.Array:
    """The SHA-256 of the text that a transformed text in frames was made from."""
    return pa.array([_digest(original(own or (), kind)) for own, kind in zip(frames.to_pylist(), form.to_pylist())], pa.string())


def _digest(pieces: Iterator[bytes]) -> str:
    found = hashlib.sha256()
    for piece in pieces:
        found.update(piece)
    return found.hexdigest()


def infilling_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All ``documents`` transformed, with digests of the new text and of the text rebuilt from it."""
    cut = fill_in_middle(framed(read_table(spark, sf_dir, "documents")))
    return cut.select(
        "doc_id",
        "n",
        "form",
        "prefix_chars",
        "middle_chars",
        frames_sha256("output").alias("output_sha256"),
        original_sha256("output", "form").alias("restored_sha256"),
    )
