"""Document quality from a linear-chain conditional random field over lines.

Each line is good or bad. Its evidence is a linear score of features of the line and of
its neighbours, and the chain rewards equal labels on adjacent lines. The forward-backward
pass gives each line's probability of being good; their mean, weighted by length, is the
quality of the document, rescaled so that 0.5 separates the two classes.

The field is fitted on a bounded sample of labelled documents, whose lines take the label
of their document. Only the text is ever a feature.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from tallyho.llm.sampling import hashed_sample
from tallyho.llm.words import text_blocks, word_hashes, word_spans
from tallyho.plans.tables import read_table

#: Labelled documents that the model is fitted on, at most.
TRAINING_DOCUMENTS = 3000
#: Longer documents are not used for fitting; they are scored like any other.
TRAINING_CHARS = 20_000

_GROUPS = (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"#$%&*@^~<>{}[]=+\\/_", b"|", b"!", b".,;:?")
_CLASSES = np.zeros((len(_GROUPS), 256), bool)
for _row, _group in enumerate(_GROUPS):
    _CLASSES[_row, list(_group)] = True


def line_features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A feature row for every line of the texts, the lines' lengths, and how many lines each text has.

    A text without any byte has one line of length zero.
    """
    heads = np.concatenate((offsets[:-1][np.diff(offsets) > 0], np.flatnonzero(data == 10) + 1))
    heads = np.unique(heads[heads < data.size])
    owner = np.searchsorted(offsets, heads, "right") - 1
    length = np.diff(np.append(heads, data.size)).astype(np.float64)
    starts, ends, _ = word_spans(data, offsets)
    line = np.searchsorted(heads, starts, "right") - 1
    words = np.maximum(1, np.bincount(line, minlength=heads.size))
    hashes = word_hashes(data, starts, ends)
    same = (hashes[1:] == hashes[:-1]) & (line[1:] == line[:-1])
    echoes = np.bincount(line[1:][same], minlength=heads.size) / words
    shares = [np.add.reduceat(c[data], heads, dtype=np.int64) if heads.size else np.zeros(0) for c in _CLASSES]
    shares = [np.sqrt(x / length) for x in shares[:-1]] + [shares[-1] / words]
    own = np.column_stack([*shares, echoes, np.minimum(length / words, 30), np.log1p(length), words == 1])

    empty = np.flatnonzero(np.diff(offsets) == 0)
    at = np.searchsorted(owner, empty)
    own, length, owner = np.insert(own, at, 0.0, axis=0), np.insert(length, at, 0.0), np.insert(owner, at, empty)
    near = np.zeros((2, *own.shape))
    inside = owner[1:] == owner[:-1]
    near[0, 1:][inside], near[1, :-1][inside] = own[:-1][inside], own[1:][inside]
    edges = np.column_stack([~np.append(False, inside), ~np.append(inside, False)]) if owner.size else np.zeros((0, 2))
    return np.hstack([own, near[0], near[1], edges]), length, np.bincount(owner, minlength=offsets.size - 1)


def marginals(evidence: np.ndarray, lines: np.ndarray, bond: float) -> tuple[np.ndarray, np.ndarray]:
    """Each line's probability of being good, and of having the same label as the line before it.

    ``evidence`` is each line's log-odds by itself, ``lines`` the number of lines of each
    chain, ``bond`` the log-odds in favour of equal neighbours.
    """
    order = np.argsort(-lines, kind="stable")
    first, counts = (np.cumsum(lines) - lines)[order], lines[order]
    longest = int(counts.max(initial=0))
    active = np.searchsorted(-counts, -np.arange(longest), "left")
    odds = np.clip(evidence, -30, 30)
    keep = 1 / (1 + np.exp(-bond))
    ahead, behind = np.full(evidence.size, 0.5), np.full(evidence.size, 0.5)
    # ahead: P(good | lines before), behind: the message from the lines after, both without the line's own evidence.
    for step in range(1, longest):
        at = first[: active[step]] + step
        good = 1 / (1 + np.exp(-odds[at - 1]) * (1 / ahead[at - 1] - 1))
        ahead[at] = np.clip(good * keep + (1 - good) * (1 - keep), 1e-12, 1 - 1e-12)
    for step in range(longest - 2, -1, -1):
        at = first[: active[step + 1]] + step
        good = 1 / (1 + np.exp(-odds[at + 1]) * (1 / behind[at + 1] - 1))
        behind[at] = np.clip(good * keep + (1 - good) * (1 - keep), 1e-12, 1 - 1e-12)
    up = np.log(ahead / (1 - ahead)) + odds
    good = 1 / (1 + np.exp(-up - np.log(behind / (1 - behind))))
    left = np.append(0.5, 1 / (1 + np.exp(-up[:-1])))[: evidence.size]
    right = 1 / (1 + np.exp(-odds - np.log(behind / (1 - behind))))
    equal, apart = keep * (left * right + (1 - left) * (1 - right)), (1 - keep) * (left * (1 - right) + (1 - left) * right)
    return good, equal / (equal + apart)


def _document_quality(good: np.ndarray, length: np.ndarray, lines: np.ndarray) -> np.ndarray:
    heads = np.cumsum(lines) - lines
    weight = length + 1
    return np.add.reduceat(good * weight, heads) / np.add.reduceat(weight, heads)


def _logit(p: np.ndarray) -> np.ndarray:
    p = np.clip(p, 1e-6, 1 - 1e-6)
    return np.log(p / (1 - p))


@dataclass
class LineField:
    """A fitted field: feature scaling and weights, the bond of adjacent lines, and the final rescaling."""

    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    bias: float
    bond: float
    slope: float = 1.0
    shift: float = 0.0

    @classmethod
    def fit(cls, texts: pa.Array, labels: np.ndarray, rounds: int = 150) -> LineField:
        """The field that makes the labels of the texts' lines most likely (Adam, with a small ridge penalty).

        Without any text, it is the field that gives every text 0.5.
        """
        parts = [line_features(data, offsets) for _, data, offsets in text_blocks(texts)]
        if not parts:
            width = line_features(np.zeros(0, np.uint8), np.zeros(2, np.int64))[0].shape[1]
            return cls(np.zeros(width), np.ones(width), np.zeros(width), 0.0, 0.0)
        x, length, lines = (np.concatenate(p) for p in zip(*parts))
        centre, scale = x.mean(axis=0), x.std(axis=0) + 1e-6
        x = (x - centre) / scale
        truth = np.repeat(labels.astype(float), lines)
        # Documents weigh alike however many lines they have, and so do the two classes.
        share = np.where(labels == 1, 0.5 / max(1, labels.sum()), 0.5 / max(1, (1 - labels).sum()))
        weight = np.repeat(share / lines, lines)
        follows = np.ones(truth.size, bool)
        follows[np.cumsum(lines) - lines] = False
        theta, mean, square = np.zeros(x.shape[1] + 2), 0.0, 0.0
        for turn in range(1, rounds + 1):
            good, equal = marginals(x @ theta[:-2] + theta[-2], lines, theta[-1])
            miss = weight * (truth - good)
            slope = np.concatenate([miss @ x, [miss.sum(), (weight * (1 - equal))[follows].sum()]]) - 1e-3 * theta
            mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
            theta += 0.1 * (mean / (1 - 0.9**turn)) / (np.sqrt(square / (1 - 0.99**turn)) + 1e-8)
        field = cls(centre, scale, theta[:-2], float(theta[-2]), float(theta[-1]))
        field._rescale(_logit(_document_quality(good, length, lines)), labels)
        return field

    def _rescale(self, odds: np.ndarray, labels: np.ndarray) -> None:
        """Logistic regression of the labels on the documents' log-odds, by Newton steps."""
        x, theta = np.column_stack([odds, np.ones(odds.size)]), np.array([1.0, 0.0])
        for _ in range(25):
            p = 1 / (1 + np.exp(-np.clip(x @ theta, -30, 30)))
            bend = (x * (p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(2)
            theta += np.linalg.solve(bend, x.T @ (labels - p) - 1e-2 * (theta - [1.0, 0.0]))
        self.slope, self.shift = max(1e-3, float(theta[0])), float(theta[1])

    def score(self, texts: pa.Array) -> np.ndarray:
        """The quality of each text, from 0 to 1."""
        found = [np.zeros(0)]
        for _, data, offsets in text_blocks(texts):
            x, length, lines = line_features(data, offsets)
            evidence = (x - self.centre) / self.scale @ self.weights + self.bias
            quality = _document_quality(marginals(evidence, lines, self.bond)[0], length, lines)
            found.append(1 / (1 + np.exp(-np.clip(self.slope * _logit(quality) + self.shift, -30, 30))))
        return np.concatenate(found)


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept for evaluation: its labels are never used for fitting."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1


def fit_quality(docs: DataFrame, labels: DataFrame, documents: int = TRAINING_DOCUMENTS) -> LineField:
    """A field fitted on up to ``documents`` labelled rows of ``docs(doc_id, text)``, chosen by a hash of their id.

    If no row can be used (no labels, or only texts above ``TRAINING_CHARS``), the field gives every text 0.5.
    """
    known = labels.where(F.col("quality").isin(0, 1) & ~held_out(F.col("doc_id"))).select("doc_id", "quality")
    chosen = hashed_sample(known, "doc_id", documents)
    rows = docs.select("doc_id", "text").where(F.length("text") <= TRAINING_CHARS).join(F.broadcast(chosen), "doc_id")
    sample = rows.orderBy("doc_id", "text").limit(documents).toArrow()
    return LineField.fit(sample["text"].combine_chunks(), sample["quality"].to_numpy())


def quality_score(field: LineField) -> callable:
    """The field's score as a column function of a text column."""

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(field.score(texts))

    return score


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A quality score for every row of ``documents``, null and empty texts included (they score as one empty line).

    ``held_out`` marks the documents whose labels had no part in the fit. Without any usable label, every
    document scores 0.5. Repeated rows are scored as often as they occur.
    """
    docs = read_table(spark, sf_dir, "documents")
    score = quality_score(fit_quality(docs, read_table(spark, sf_dir, "labels")))
    scored = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score("text").alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The rows of ``docs`` that the quality field accepts: those of a score of 0.5 or more.

    Null and empty texts are judged as one empty line. Without any usable label, all rows stay.
    """
    score = quality_score(fit_quality(docs, read_table(spark, sf_dir, "labels")))
    return docs.where(score("text") >= 0.5)
