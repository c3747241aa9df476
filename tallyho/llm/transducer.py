"""SentencePiece encoding and decoding with a weighted finite-state transducer.

The model is compiled into a trie of its pieces, each final state emitting a piece's id;
characters outside the vocabulary have an arc that emits their bytes. Composing the trie
with a text gives a lattice, and the encoding is its shortest path in the tropical semiring.
The model's normaliser is a transducer of its own in front of the trie (``normaliser``).

Arc weights make that path the model's own answer. A unigram model weighs a piece by its
negative log-probability. A BPE model is given by merges, not by a sum of weights; but a row of
pieces is its encoding exactly if every two neighbours are what their joint text encodes to.
So an arc costs nothing after a piece it may follow, and infinity after any other. Only runs of
blanks, whose merges all have the same rank, are encoded by merging.

No piece reaches across the blank before a word, so each distinct word is composed once per
worker.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache
from struct import pack

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from tallyho.llm.normaliser import Normaliser
from tallyho.plans.tables import read_table

BLANK = "▁"
#: Words with the blanks before them. Merging takes blanks from the left, so a long run may come apart at a multiple of its pieces.
_BLANKS = re.compile(" {256}(?= {16})| *[^ ]+| +")
#: Words, and pairs of pieces, that a worker remembers; when there are more, it starts afresh.
REMEMBERED = 1_000_000
REMEMBERED_LENGTH = 48


class PieceTransducer(dict):
    """The packed little-endian 32-bit ids of each word, read with the blank before it; remembers what it has met."""

    def __init__(self, path: str):
        super().__init__()
        model = sentencepiece_model_pb2.ModelProto()
        with open(path, "rb") as file:
            model.ParseFromString(file.read())
        normal, spec = model.normalizer_spec, model.trainer_spec
        if not normal.escape_whitespaces or spec.treat_whitespace_as_suffix or any(p.type == p.USER_DEFINED for p in model.pieces):
            raise ValueError("models with unmarked blanks, blanks after words or user-defined pieces can't be compiled")
        self._trim = normal.remove_extra_whitespaces
        self._normalise = Normaliser(normal.precompiled_charsmap, self._trim) if normal.precompiled_charsmap or self._trim else str
        self.prefix = " " if normal.add_dummy_prefix else ""
        self._merging = spec.model_type == spec.BPE
        self._ids = {p.piece: i for i, p in enumerate(model.pieces) if p.type == p.NORMAL}
        self._scores = [p.score for p in model.pieces]
        self._names = [p.piece for p in model.pieces]
        self._unknown = next(i for i, p in enumerate(model.pieces) if p.type == p.UNKNOWN)
        self._bytes = {int(p.piece[3:5], 16): i for i, p in enumerate(model.pieces) if p.type == p.BYTE}
        self._weights: dict[tuple[int, int], float] = {}
        self._trie: dict = {}
        for piece, number in self._ids.items():
            state = self._trie
            for letter in piece:
                state = state.setdefault(letter, {})
            state[""] = number
        self._joined = {pair for piece in self._ids for pair in zip(piece, piece[1:])}
        texts = [b""] * len(self._names)
        for piece, number in self._ids.items():
            texts[number] = piece.replace(BLANK, " ").encode()
        for value, number in self._bytes.items():
            texts[number] = bytes([value])
        self._sizes = np.array([len(t) for t in texts])
        self._starts = np.cumsum(self._sizes) - self._sizes
        self._letters = np.frombuffer(b"".join(texts), np.uint8)

    def merge(self, text: str) -> list[str]:
        """The pieces that merging leaves of ``text``: the best-ranked pair first, from the left."""
        parts = list(text)
        while len(parts) > 1:
            joined = [self._ids.get(a + b) for a, b in zip(parts, parts[1:])]
            ranks = [-np.inf if i is None else self._scores[i] for i in joined]
            at = max(range(len(ranks)), key=ranks.__getitem__)
            if joined[at] is None:
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def _weight(self, last: int, piece: int) -> float:
        """The weight of ``piece`` after ``last`` (-1: none)."""
        if not self._merging:
            return -self._scores[piece]
        pair = [self._names[i] for i in (last, piece) if i >= 0]
        return 0.0 if self.merge("".join(pair)) == pair else np.inf

    def free_path(self, text: str) -> list[int]:
        """The shortest path where arcs cost nothing or infinity: depth first, longest pieces first, it is the first to arrive."""
        size, trie, weights, met = len(text), self._trie, self._weights, set()
        open_arcs = [(0, -1, -1, None)]
        while open_arcs:
            start, before, piece, path = open_arcs.pop()
            if piece >= 0:
                weight = weights.get((before, piece))
                if weight is None:
                    if len(weights) >= REMEMBERED:
                        weights.clear()
                    weight = weights[before, piece] = self._weight(before, piece)
                if weight or (start, piece) in met:
                    continue
                met.add((start, piece))
                path = (path, (piece,))
            if start == size:
                break
            if text[start] not in self._ids:
                open_arcs.append((start + 1, -1, -1, (path, self._spelled(text[start]))))
            state, stop = trie, start
            while stop < size:
                state = state.get(text[stop])
                if state is None:
                    break
                stop += 1
                if "" in state:
                    open_arcs.append((stop, piece, state[""], path))
        parts = []
        while path:
            path, ids = path
            parts.append(ids)
        return [i for ids in reversed(parts) for i in ids]

    def shortest_path(self, text: str) -> list[int]:
        """The ids on the cheapest path through the lattice of ``text``."""
        if self._merging:
            return self.free_path(text)
        size, trie, weights = len(text), self._trie, self._weights
        cost, last, came = [0.0] + [np.inf] * size, [-1] * (size + 1), [0] * (size + 1)
        for start in range(size):
            here, before, state = cost[start], last[start], trie
            if here == np.inf:
                continue
            stop = start
            while stop < size:
                state = state.get(text[stop])
                if state is None:
                    break
                stop += 1
                piece = state.get("")
                # Weights are never negative, so a node that is as cheap already stays as it is.
                if piece is not None and cost[stop] > here:
                    weight = weights.get((before, piece))
                    if weight is None:
                        if len(weights) >= REMEMBERED:
                            weights.clear()
                        weight = weights[before, piece] = self._weight(before, piece)
                    if here + weight < cost[stop]:
                        cost[stop], last[stop], came[stop] = here + weight, piece, start
            if text[start] not in self._ids:
                # Outside the vocabulary: dearer than any piece, so taken only if nothing else fits.
                if here + 1e6 < cost[start + 1]:
                    cost[start + 1], last[start + 1], came[start + 1] = here + 1e6, -1, start
        ids, stop = [], size
        while stop:
            start = came[stop]
            ids.extend([last[stop]] if last[stop] >= 0 else self._spelled(text[start:stop])[::-1])
            stop = start
        return ids[::-1]

    def _spelled(self, letter: str) -> list[int]:
        return [self._bytes[b] for b in letter.encode()] if self._bytes else [self._unknown]

    def _compose(self, word: str) -> bytes:
        text = word.replace(" ", BLANK)
        # Where no piece holds two neighbouring characters, the word comes apart; plain words hardly ever do.
        plain = text[1:].isalpha()
        cuts = [] if plain else [i for i in range(1, len(text)) if (text[i - 1], text[i]) not in self._joined]
        numbers: list[int] = []
        for start, stop in zip([0, *cuts], [*cuts, len(text)]):
            part = text[start:stop]
            if self._merging and BLANK * 2 in part:
                for piece in self.merge(part):
                    numbers += [self._ids[piece]] if piece in self._ids else self._spelled(piece)
            elif part in self._ids and len(part) == 1:
                numbers.append(self._ids[part])
            else:
                numbers += self.shortest_path(part)
        return pack(f"<{len(numbers)}i", *numbers)

    def __missing__(self, word: str) -> bytes:
        if len(word) > 1 and word[-1] in ",." and (word[-2], word[-1]) not in self._joined:
            ids = self[word[:-1]] + self._compose(word[-1])
        else:
            ids = self._compose(" " + word)
        if len(word) <= REMEMBERED_LENGTH:
            if len(self) >= REMEMBERED:
                self.clear()
            self[word] = ids
        return ids

    def encode(self, text: str | None) -> bytes:
        """The packed ids of a whole text; null and empty texts have none, nor have those of which trimming leaves nothing."""
        if not text:
            return b""
        text = self.prefix + self._normalise(text).replace(BLANK, " ")
        if self._trim:
            text = text.rstrip(" ")
        if not text:
            return b""
        if "  " in text or text[-1] == " " or text[0] != " ":
            return b"".join([self[w[1:]] if w[0] == " " != w[1:2] else self._compose(w) for w in _BLANKS.findall(text)])
        return b"".join(map(self.__getitem__, text[1:].split(" ")))

    def decode(self, ids: np.ndarray) -> bytes:
        """The UTF-8 text that ``ids`` spell, with the blank that encoding puts in front."""
        sizes = self._sizes[ids]
        within = np.arange(int(sizes.sum())) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        return self._letters[within + np.repeat(self._starts[ids], sizes)].tobytes()

    def spell(self, ids: np.ndarray) -> str:
        """The text of ``ids``, without the blank that encoding puts in front."""
        return self.decode(ids).decode(errors="replace").removeprefix(self.prefix) if ids.size else ""


def default_model() -> str:
    """The piece model in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


@lru_cache(maxsize=1)
def transducer(path: str) -> PieceTransducer:
    """This process's transducer for the model file at ``path``."""
    return PieceTransducer(path)


def encode_texts(docs: DataFrame, model: str | None = None, decoded: bool = False) -> DataFrame:
    """``(doc_id, ids)`` for every row of ``docs(doc_id, text)``; null and empty texts have no ids.

    With ``decoded``, a third column ``text`` holds what the ids spell, as ``decode_ids`` gives it.
    """
    path = model or default_model()
    names = ["doc_id", "ids", "text"][: 3 if decoded else 2]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine = transducer(path)
        for batch in batches:
            for at in range(0, len(batch), 512):
                part = batch.slice(at, 512)
                found = [machine.encode(t.as_py()) for t in part.column(1)]
                edges = np.cumsum([0, *(len(f) // 4 for f in found)], dtype=np.int32)
                columns = [part.column(0), pa.ListArray.from_arrays(pa.array(edges), pa.array(np.frombuffer(b"".join(found), "<i4")))]
                if decoded:
                    columns.append(pa.array([machine.spell(np.frombuffer(f, "<i4")) for f in found], pa.string()))
                yield pa.RecordBatch.from_arrays(columns, names)

    known = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return known.mapInArrow(run, "doc_id long, ids array<int>" + ", text string" * decoded)


def decode_ids(tokens: DataFrame, model: str | None = None) -> DataFrame:
    """``(doc_id, ids, text)`` for every row of ``tokens(doc_id, ids)``; null and empty ids spell an empty text."""
    path = model or default_model()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        machine = transducer(path)
        for batch in batches:
            for at in range(0, len(batch), 512):
                part = batch.slice(at, 512)
                texts = [machine.spell(np.asarray(ids.values)) if ids.is_valid else "" for ids in part.column(1)]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    return tokens.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, text string")


def document_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The piece ids of every row of ``documents``, with the digest of the text decoded from them."""
    tokens = encode_texts(read_table(spark, sf_dir, "documents"), decoded=True)
    return tokens.select("doc_id", "ids", F.size("ids").alias("n_ids"), F.sha2("text", 256).alias("decoded_sha256"))
