"""Toxicity by a convolutional text classifier over hashed word embeddings.

A word's embedding is the sum of one row from each of several hashed tables,
so two words rarely share all rows. Filters of several widths slide over the
words; each keeps its largest value in the text, and a logistic unit weighs
these. Thresholds are calibrated for each language.

Every labelled document counts. They are dealt into shares of bounded size. In
each round all shares go on from one model, each on its own, and the mean of
their changes makes the next model. One document in five only calibrates.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicstream.llm.arrow_text import slices, utf8, word_hashes
from civicstream.llm.labels import labelled_documents, remainder
from civicstream.llm.shared import free_shuffles, new_folder
from civicstream.sources.landed import read_table

#: Labelled text that one task learns from before the changes of all are joined.
SHARE_TEXT = 20_000_000
TABLES, ROWS, SIZE = 3, 65_536, 8
WIDTHS, FILTERS = (1, 2, 3), 8
ROUNDS, PASSES, BATCH = 4, 2, 32
THRESHOLD = 0.3

#: Letters in lower case count as themselves, as do all bytes of accented ones; others end a word.
LETTERS = np.array([b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 0 for b in range(256)])


@dataclass
class Words:
    """Table rows of the words of many documents; ``at`` has the words of document i from ``ends[i]`` to ``ends[i + 1]``.

    Blank words stand after each document, so that a filter never reaches into the next one.
    """

    rows: np.ndarray
    at: np.ndarray
    ends: np.ndarray


def arrange(found: np.ndarray, count: np.ndarray) -> Words:
    """Words of documents with ``count`` words each, by their table rows; a document without words has a blank one."""
    gap = max(WIDTHS)
    first = np.cumsum(count + gap) - count - gap
    at = np.repeat(first - np.cumsum(count) + count, count) + np.arange(count.sum())
    rows = np.zeros((int((count + gap).sum()), TABLES), np.int64)  # row 0 stays zero: a blank
    rows[at] = found
    seen = np.maximum(count, 1)
    return Words(rows, np.repeat(first - np.cumsum(seen) + seen, seen) + np.arange(seen.sum()), np.append(0, np.cumsum(seen)))


def read_words(text: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Table rows of all words, and the number of words of each text."""
    data, offsets = utf8(text)
    hashes, at = word_hashes(data, offsets, LETTERS)
    rows = [1 + (hashes >> np.uint64(14 + 16 * k)) % np.uint64(ROWS - 1) for k in range(TABLES)]
    return np.stack(rows, 1).astype(np.uint16), np.diff(np.searchsorted(at, offsets))


@dataclass
class ToxicityModel:
    """Weights of the network, all in one table with rows of ``SIZE`` numbers, and each language's threshold."""

    values: np.ndarray
    thresholds: dict[str, float] = field(default_factory=dict)

    @classmethod
    def untrained(cls) -> ToxicityModel:
        model = cls(np.random.default_rng(11).normal(0, 0.3, (TABLES * ROWS + sum(WIDTHS) * FILTERS + len(WIDTHS) * FILTERS // SIZE + 1, SIZE)).astype(np.float32))
        model.embeddings[:] /= 3
        model.embeddings[:, 0] = 0
        model.values[-1] = 0
        return model

    @property
    def embeddings(self) -> np.ndarray:
        return self.values[: TABLES * ROWS].reshape(TABLES, ROWS, SIZE)

    @property
    def filters(self) -> list[np.ndarray]:
        """By width: width x SIZE x FILTERS."""
        ends = TABLES * ROWS + np.cumsum([0, *WIDTHS]) * FILTERS
        return [self.values[a:b].reshape(w, SIZE, FILTERS) for w, a, b in zip(WIDTHS, ends, ends[1:], strict=False)]

    @property
    def weights(self) -> np.ndarray:
        return self.values[TABLES * ROWS + sum(WIDTHS) * FILTERS : -1].ravel()

    @property
    def bias(self) -> np.ndarray:
        return self.values[-1, :1]

    def pooled(self, words: Words, places: bool = False) -> tuple[np.ndarray, np.ndarray]:
        """Largest value of each filter in each document and, if asked for, the word where it is."""
        vectors = sum(self.embeddings[k][words.rows[:, k]] for k in range(TABLES))
        most, where = [], []
        for width, filters in zip(WIDTHS, self.filters, strict=True):
            values = sum(vectors[words.at + k] @ filters[k] for k in range(width))
            most.append(np.maximum.reduceat(values, words.ends[:-1]))
            if places:
                where.append(np.array([a + values[a:b].argmax(0) for a, b in zip(words.ends, words.ends[1:], strict=False)]))
        return np.concatenate(most, 1), np.concatenate(where, 1) if places else np.zeros(0)

    def odds(self, words: Words) -> np.ndarray:
        """Log-odds of each document being toxic."""
        return np.clip(np.tanh(self.pooled(words)[0]) @ self.weights + self.bias, -30, 30)

    def score(self, words: Words) -> np.ndarray:
        """Probability that each document is toxic."""
        return 1 / (1 + np.exp(-self.odds(words)))


def learn(model: ToxicityModel, squares: ToxicityModel, rows: np.ndarray, count: np.ndarray, label: np.ndarray, order: np.ndarray) -> None:
    """Improve the model by one pass over documents with labels 0 and 1; ``squares`` has the sums of squared slopes so far."""
    ends = np.append(0, np.cumsum(count))
    parts, sums = [*model.filters, model.weights], [*squares.filters, squares.weights]
    for i in range(0, len(order), BATCH):
        at = order[i : i + BATCH]
        words = arrange(np.concatenate([rows[ends[d] : ends[d + 1]] for d in at]), count[at])
        most, where = model.pooled(words, places=True)
        active = np.tanh(most)
        error = 1 / (1 + np.exp(-np.clip(active @ model.weights + model.bias, -30, 30))) - label[at]
        slopes = [np.zeros_like(p) for p in parts]
        slopes[-1] = error @ active + 1e-3 * model.weights
        back = (error[:, None] * model.weights * (1 - active**2)).astype(np.float32)
        used_rows, steps = [], []
        for k, width in enumerate(WIDTHS):
            own = slice(k * FILTERS, (k + 1) * FILTERS)
            for j in range(width):
                row = words.rows[words.at[where[:, own]] + j]  # document x filter x table
                vector = sum(model.embeddings[t][row[..., t]] for t in range(TABLES))
                slopes[k][j] = np.einsum("df,dfs->sf", back[:, own], vector)
                used_rows.append(row.reshape(-1, TABLES))
                steps.append((back[:, own, None] * model.filters[k][j].T).reshape(-1, SIZE))
        used_rows, steps = np.concatenate(used_rows), np.concatenate(steps)
        for t in range(TABLES):  # Adagrad, on the rows used only
            used, which = np.unique(used_rows[:, t], return_inverse=True)
            slope = np.zeros((len(used), SIZE), np.float32)
            np.add.at(slope, which, steps)
            slope[used == 0] = 0
            squares.embeddings[t, used] += slope**2
            model.embeddings[t, used] -= 0.1 * slope / np.sqrt(squares.embeddings[t, used])
        for part, square, slope in zip(parts, sums, slopes, strict=True):
            square += slope**2
            part -= 0.1 * slope / np.sqrt(square)
        model.bias[:] -= 0.01 * error.sum()


def best_threshold(score: np.ndarray, toxic: np.ndarray, count: np.ndarray) -> float:
    """The threshold with the best F1 measure, half-way to the next lower score; the usual one if nothing is toxic.

    ``count`` documents have each score, ``toxic`` of them with label 1.
    """
    if not toxic.any():
        return THRESHOLD
    order = np.argsort(-score, kind="stable")
    hits = np.cumsum(toxic[order])
    best = int(np.argmax(2 * hits / (np.cumsum(count[order]) + hits[-1])))
    lower = score[order[best + 1]] if best + 1 < len(order) else 0.0
    return float((score[order[best]] + lower) / 2)


def _pack(table: pa.Table) -> pa.Table:
    """A share's documents as one row, in the order of their hashes."""
    table = table.sort_by("order")
    found = [read_words(batch.column("text")) for batch in slices(table.combine_chunks().to_batches())]
    kept = table.column("order").to_numpy().view(np.uint64) >> np.uint64(40)
    row = {"words": np.concatenate([f[0] for f in found]).tobytes(), "count": np.concatenate([f[1] for f in found]).astype(np.int64).tobytes()}
    return pa.Table.from_pylist([row | {"label": table.column("label").to_pylist(), "lang": table.column("lang").to_pylist(), "kept": (kept % 5 == 0).tolist()}], PACKED)


PACKED = pa.schema([("words", pa.binary()), ("count", pa.binary()), ("label", pa.list_(pa.int32())), ("lang", pa.list_(pa.string())), ("kept", pa.list_(pa.bool_()))])


def _shares(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
    """Table rows of the words, word counts, labels and whether they only calibrate, of each share's documents; then their languages."""
    for batch in batches:
        for i in range(batch.num_rows):
            words, count, label, lang, kept = (column[i] for column in batch.columns)
            yield np.frombuffer(words.as_py(), np.uint16).reshape(-1, TABLES), np.frombuffer(count.as_py(), np.int64), label.values.to_numpy(), kept.values.to_numpy(zero_copy_only=False), lang.values


CHANGES = [*(f"value{i}" for i in range(SIZE)), "square"]


def _changes(batches: Iterator[pa.RecordBatch], model: ToxicityModel, squares: ToxicityModel, number: int) -> Iterator[pa.RecordBatch]:
    """What each share changes in the rows of the model and, on average over a row, of the squared slopes."""
    for words, count, label, kept, _ in _shares(batches):
        mine, sums = ToxicityModel(model.values.copy()), ToxicityModel(squares.values.copy())
        rng = np.random.default_rng(number)
        for _ in range(PASSES):
            learn(mine, sums, words, count, label, rng.permutation(np.flatnonzero(~kept)))
        change = np.column_stack([mine.values - model.values, (sums.values - squares.values).mean(1)])
        rows = np.flatnonzero(change.any(1))
        yield pa.RecordBatch.from_arrays([pa.array(rows), *(pa.array(x) for x in change[rows].T.copy())], ["row", *CHANGES])


def _odds(batches: Iterator[pa.RecordBatch], model: ToxicityModel) -> Iterator[pa.RecordBatch]:
    """Language, label and rounded log-odds of the documents that calibrate."""
    for words, count, label, kept, lang in _shares(batches):
        ends, at = np.append(0, np.cumsum(count)), np.flatnonzero(kept)
        for i in range(0, len(at), BATCH):
            some = at[i : i + BATCH]
            odds = model.odds(arrange(np.concatenate([words[ends[d] : ends[d + 1]] for d in some]), count[some]))
            yield pa.RecordBatch.from_arrays([lang.take(pa.array(some)), pa.array(label[some]), pa.array(np.rint(odds * 1000).astype(np.int64))], ["lang", "label", "odds"])


def calibrate(model: ToxicityModel, found: pa.Table) -> None:
    """Set the thresholds by ``lang, odds, toxic, count``: how many documents have these log-odds, in thousandths."""
    lang = np.array([x or "" for x in found.column("lang").to_pylist()], object)
    odds, toxic, count = (found.column(name).to_numpy() for name in ("odds", "toxic", "count"))
    score = lambda odds: 1 / (1 + np.exp(-odds / 1000))
    distinct, which = np.unique(odds, return_inverse=True)
    best = np.clip(best_threshold(score(distinct), np.bincount(which, toxic), np.bincount(which, count)), 1e-6, 1 - 1e-6)
    # The best threshold for all becomes the usual one.
    shift = np.log(THRESHOLD / (1 - THRESHOLD)) - np.log(best / (1 - best))
    model.bias[:] += shift
    odds = odds + 1000 * shift
    model.thresholds = {name: best_threshold(score(odds[lang == name]), toxic[lang == name], count[lang == name]) for name in set(lang)} | {"": THRESHOLD}


def fit_toxicity(labelled: DataFrame) -> ToxicityModel | None:
    """Fit on all rows of ``text, lang, label``; other columns, such as an id, only help to deal them out. None without labels of both kinds.

    Only the model and counts of scores come to the driver, whatever the number of documents.
    """
    sizes = labelled if "n_bytes" in labelled.columns else labelled.withColumn("n_bytes", F.octet_length("text"))
    size, least, most = sizes.agg(F.sum("n_bytes"), F.min("label"), F.max("label")).first()
    if least == most:
        return None
    spark = labelled.sparkSession
    dealt = labelled.select("text", "lang", "label", F.xxhash64(*labelled.columns).alias("order"))
    dealt = dealt.withColumn("share", F.pmod("order", F.lit(1 + (size or 0) // SHARE_TEXT)))
    folder = new_folder(spark, "shares")
    packed = dealt.groupBy("share").applyInArrow(_pack, "words binary, count binary, label array<int>, lang array<string>, kept array<boolean>")
    packed.write.option("maxRecordsPerFile", 1).parquet(folder)  # so that every share can have a task
    packed = spark.read.schema(packed.schema).parquet(folder)
    free_shuffles(spark)
    model = ToxicityModel.untrained()
    squares = ToxicityModel(np.full_like(model.values, 1e-3))
    for number in range(ROUNDS):
        changes = packed.mapInArrow(partial(_changes, model=model, squares=squares, number=number), "row long, " + ", ".join(f"{name} float" for name in CHANGES))
        # A row changes by the mean over the shares that use it.
        total = changes.groupBy("row").agg(F.count("*").alias("shares"), *(F.sum(name).alias(name) for name in CHANGES)).toArrow()
        rows, shares = total.column("row").to_numpy(), total.column("shares").to_numpy()
        change = np.stack([total.column(name).to_numpy() / shares for name in CHANGES], 1).astype(np.float32)
        model.values[rows] += change[:, :SIZE]
        squares.values[rows] += change[:, SIZE:]
    scored = packed.mapInArrow(partial(_odds, model=model), "lang string, label int, odds long")
    found = scored.groupBy("lang", "odds").agg(F.sum("label").alias("toxic"), F.count("*").alias("count")).toArrow()
    if found.num_rows:
        calibrate(model, found)
    return model


def score_toxicity(docs: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """Every row's ``doc_id``, toxicity ``score`` (0 to 1) and ``flagged``: whether it reaches the threshold of its language.

    Null texts count as empty; other languages share one threshold. Without a
    model every score is 0. The language decides on ``flagged`` only.
    """
    lang = F.col("lang") if "lang" in docs.columns else F.lit(None)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            score = np.zeros(batch.num_rows) if model is None else model.score(arrange(*read_words(batch.column("text")))).astype(float)
            known = model.thresholds if model else {}
            least = [known.get(x or "", known.get("", THRESHOLD)) for x in batch.column("lang").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(score), pa.array(score >= np.array(least))], ["doc_id", "score", "flagged"])

    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"), lang.cast("string").alias("lang"))
    return docs.mapInArrow(run, "doc_id long, score double, flagged boolean")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, by a model that never saw the labels of the held-out quarter."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    model = fit_toxicity(labelled_documents(docs, labels.filter(remainder(4) != 2), "toxic"))
    found = score_toxicity(docs, model)
    return found.select("doc_id", (remainder(4) == 2).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"), "flagged")
