"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad. What a line looks like, what its neighbours look
like and what its neighbours are decide together. The marginal probabilities,
weighted by line length, make up the document's quality.

Only documents have labels. The lines of a bad document start out as bad; after
each round of fitting, those that the model finds good become good, but for the worst one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from civicstream.llm.arrow_text import slices, utf8, word_hashes
from civicstream.llm.labels import labelled_sample, remainder
from civicstream.sources.landed import read_table

#: Most labelled documents of either quality that the model is fitted on.
SAMPLE_DOCUMENTS = 2_000
ROUNDS, STEPS = 3, 80

KINDS = np.zeros(256, np.int64)  # other bytes, such as those of accented letters
for _kind, _bytes in enumerate((b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t\r\n\x0b\x0c", b".,;:!?'\"()-", b"#$%&*+/<=>@[\\]^_`{|}~"), 1):
    KINDS[list(_bytes)] = _kind
NOT_SPACE = np.where(KINDS == 4, 0, np.arange(256) + 1)


@dataclass
class Lines:
    """Lines of many documents, one after another."""

    features: np.ndarray
    length: np.ndarray
    doc: np.ndarray


def read_lines(data: np.ndarray, offsets: np.ndarray) -> Lines:
    """The lines of the texts and their features, neighbours' included. An empty text has one empty line."""
    docs = len(offsets) - 1
    after = np.flatnonzero(data == 10) + 1
    of = np.searchsorted(offsets, after - 1, "right") - 1
    inner = after < offsets[of + 1]
    start, doc = np.concatenate([offsets[:-1], after[inner]]), np.concatenate([np.arange(docs), of[inner]])
    order = np.lexsort((start, doc))
    start, doc, n = start[order], doc[order], len(order)
    length = np.diff(np.append(start, len(data)))
    line = np.repeat(np.arange(n), length)
    kinds = np.bincount(line * 7 + KINDS[data], minlength=7 * n).reshape(n, 7)
    hashes, at = word_hashes(data, offsets, NOT_SPACE)
    where = line[at]
    words = np.bincount(where, minlength=n)
    again = np.bincount(where[1:][(hashes[1:] == hashes[:-1]) & (where[1:] == where[:-1])], minlength=n)
    of_line = np.zeros(n, np.uint64)
    np.add.at(of_line, where, hashes * (at - start[where] + 1).astype(np.uint64))
    _, which, count = np.unique(of_line + doc.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15), return_inverse=True, return_counts=True)
    size, some = np.maximum(length, 1)[:, None], np.maximum(words, 1)
    own = np.column_stack([kinds[:, [0, 2, 3, 5, 6]] / size, np.sqrt(kinds[:, 6:] / size), again / some, np.minimum(length / some, 40) / 10, np.log1p(length) / 5, (count[which] > 1) & (words > 0), words == 0])
    first, last = np.append(True, doc[1:] != doc[:-1])[:n, None], np.append(doc[1:] != doc[:-1], True)[:n, None]
    before, behind = np.roll(own, 1, axis=0) * ~first, np.roll(own, -1, axis=0) * ~last
    return Lines(np.column_stack([np.ones(n), own, before, behind, first, last]).astype(np.float32), np.maximum(length, 1), doc)


def marginals(score: np.ndarray, doc: np.ndarray, change: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward pass over all documents at once.

    ``score``: log-odds of each line being good by its features; ``change``:
    2 x 2 log weights from a line's state to the next one's. Returns each
    line's probability of being good, and the expected number of changes.
    """
    n, weight = len(score), np.exp(change)
    state = np.column_stack([np.ones(n), np.exp(np.clip(score, -30, 30))])
    _, first, count = np.unique(doc, return_index=True, return_counts=True)
    order = np.argsort(-count, kind="stable")
    first, count = first[order], count[order]
    active = np.searchsorted(-count, -np.arange(count.max(initial=0)), "left")  # documents with more than t lines
    ahead, back = state / state.sum(1, keepdims=True), np.ones((n, 2))
    for t in range(1, len(active)):
        at = first[: active[t]] + t
        now = (ahead[at - 1] @ weight) * state[at]
        ahead[at] = now / now.sum(1, keepdims=True)
    for t in range(len(active) - 1, 0, -1):
        at = first[: active[t]] + t
        now = (state[at] * back[at]) @ weight.T
        back[at - 1] = now / now.sum(1, keepdims=True)
    both = ahead * back
    pair = np.flatnonzero(doc[1:] == doc[:-1])
    joint = ahead[pair][:, :, None] * weight * (state * back)[pair + 1][:, None, :]
    return both[:, 1] / both.sum(1), (joint / joint.sum((1, 2), keepdims=True)).sum(0)


def _fit_scale(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Slope and offset of a logistic curve, by damped Newton steps."""
    x, w = np.column_stack([x, np.ones(len(x))]), np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w = w + np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(2), x.T @ (y - p) - 0.1 * (w - [1, 0]))
    return w


@dataclass
class QualityModel:
    """Weights of the line features, of state changes, and of the scale from line marginals to a document's score."""

    weights: np.ndarray
    change: np.ndarray
    scale: np.ndarray

    def _document(self, lines: Lines) -> tuple[np.ndarray, np.ndarray]:
        good, _ = marginals(lines.features @ self.weights, lines.doc, self.change)
        share = np.bincount(lines.doc, good * lines.length) / np.bincount(lines.doc, lines.length)
        share = np.clip(share, 1e-4, 1 - 1e-4)
        return good, np.log(share / (1 - share))

    def score(self, lines: Lines) -> np.ndarray:
        """Probability that each document is of good quality."""
        return 1 / (1 + np.exp(-np.clip(self._document(lines)[1] * self.scale[0] + self.scale[1], -30, 30)))


def fit(lines: Lines, label: np.ndarray) -> QualityModel:
    """Fit on documents with labels 0 (bad) and 1 (good)."""
    good = label[lines.doc].astype(float)
    model = QualityModel(np.zeros(lines.features.shape[1]), np.zeros((2, 2)), np.array([1.0, 0.0]))
    size = np.concatenate([model.weights, model.change.ravel()])
    pair = lines.doc[1:] == lines.doc[:-1]
    for _ in range(ROUNDS):
        seen = np.bincount((2 * good[:-1] + good[1:])[pair].astype(int), minlength=4)
        mean, square = np.zeros_like(size), np.zeros_like(size)
        for step in range(1, STEPS + 1):  # Adam
            p, moves = marginals(lines.features @ model.weights, lines.doc, model.change)
            slope = np.concatenate([lines.features.T @ (good - p), seen - moves.ravel()]) / len(p) - 1e-5 * np.concatenate([model.weights, model.change.ravel()])
            mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
            moved = 0.2 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-9)
            model.weights, model.change = model.weights + moved[:-4], model.change + moved[-4:].reshape(2, 2)
        p, _ = marginals(lines.features @ model.weights, lines.doc, model.change)
        least = np.full(len(label), 2.0)
        np.minimum.at(least, lines.doc, p)
        good = ((label[lines.doc] == 1) | (p >= 0.5) & (p > least[lines.doc])).astype(float)
    model.scale = _fit_scale(model._document(lines)[1], label)
    return model


def fit_quality(sample: DataFrame) -> QualityModel | None:
    """Fit on a bounded table of ``text, label``; only line features come to the driver. None without labels of both kinds."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            lines = read_lines(*utf8(batch.column("text")))
            ends = np.searchsorted(lines.doc, np.arange(batch.num_rows + 1))
            parts = [(lines.features[a:b].tobytes(), lines.length[a:b].tobytes()) for a, b in zip(ends, ends[1:], strict=False)]
            yield pa.RecordBatch.from_arrays([pa.array([p[0] for p in parts]), pa.array([p[1] for p in parts]), batch.column("label")], ["features", "length", "label"])

    rows = sample.select("text", "label").mapInArrow(run, "features binary, length binary, label int").collect()
    if len({r.label for r in rows}) < 2:
        return None
    rows = sorted(rows, key=lambda r: (r.length, r.features))  # the same model whatever the order of arrival
    length = [np.frombuffer(r.length, np.int64) for r in rows]
    features = np.frombuffer(b"".join(r.features for r in rows), np.float32).reshape(sum(map(len, length)), -1)
    return fit(Lines(features, np.concatenate(length), np.repeat(np.arange(len(rows)), list(map(len, length)))), np.array([r.label for r in rows]))


def score_quality(docs: DataFrame, model: QualityModel | None) -> DataFrame:
    """All rows and columns of ``docs`` with ``quality_score`` added: 0 (bad) to 1 (good).

    Null texts count as empty. Without a model every score is 1. A column of
    that name is replaced.
    """
    docs = docs.drop("quality_score")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            score = np.ones(batch.num_rows) if model is None else model.score(read_lines(*utf8(batch.column("text"))))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(score)], [*batch.schema.names, "quality_score"])

    return docs.mapInArrow(run, StructType([*docs.schema.fields, StructField("quality_score", DoubleType())]))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, by a model that never saw the labels of the held-out third."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    model = fit_quality(labelled_sample(docs, labels.filter(remainder(3) != 1), "quality", SAMPLE_DOCUMENTS))
    scored = score_quality(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", (remainder(3) == 1).alias("held_out"), F.col("quality_score").alias("score"), (F.col("quality_score") >= 0.5).cast("int").alias("predicted"))
