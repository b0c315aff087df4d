"""Ranked search of a corpus for the words of given items, by scanning the texts.

There is no index of the documents. The words of all items go into one
Aho-Corasick automaton, each between two spaces as guards, and every task runs
it over its texts, in which all that isn't part of a word has become a space.
A first scan counts how common the words are, a second one scores every
document for every item and keeps each item's best ones.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicstream.llm.arrow_text import slices, utf8
from civicstream.sources.landed import read_table

BEST = 20
#: Characters of items searched for at once; more items take more scans.
PASS_CHARS = 1_000_000
#: Scores computed at once, as 64-bit numbers.
CELLS = 4_000_000

#: What each byte of a text becomes: letters in lower case, digits, all bytes beyond ASCII, and a space for the rest.
WORD_BYTES = np.array([b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256)], np.uint8)


def words(text: str | None) -> list[str]:
    """The words of a text, one character for each of their bytes."""
    return WORD_BYTES[np.frombuffer((text or "").encode(), np.uint8)].tobytes().decode("latin-1").split()


class Items:
    """Items with the automaton of their words."""

    def __init__(self, texts: dict[int, str]):
        numbers: dict[str, int] = {}
        self.ids = list(texts)
        #: The words of each item by number, repeats included.
        self.terms = [np.array([numbers.setdefault(w, len(numbers)) for w in words(t)], np.int64) for t in texts.values()]
        self.n_terms = len(numbers)
        self.machine = ahocorasick.Automaton()
        for word, number in numbers.items():
            self.machine.add_word(f" {word} ", number)
        self.machine.make_automaton()

    def count(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Words of each text; and text, item word and number of occurrences wherever there are some."""
        data, ends = utf8(texts)
        begins = ends[:-1] + np.arange(1, len(ends))  # a space before each text and one after the last
        padded = np.full(len(data) + len(ends), 32, np.uint8)
        padded[np.arange(len(data)) + np.repeat(np.arange(1, len(ends)), np.diff(ends))] = WORD_BYTES[data]
        first = np.flatnonzero((padded[1:] != 32) & (padded[:-1] == 32)) + 1
        lengths = np.bincount(np.searchsorted(begins, first, "right") - 1, minlength=len(texts))
        hits = np.fromiter(self.machine.iter(padded.tobytes().decode("latin-1")), np.dtype("i8,i8")) if self.n_terms else np.zeros(0, "i8,i8")
        # A hit ends with the space after the word, which may be the one before the next text.
        keys, times = np.unique((np.searchsorted(begins, hits["f0"] - 1, "right") - 1) * max(self.n_terms, 1) + hits["f1"], return_counts=True)
        return lengths, keys // max(self.n_terms, 1), keys % max(self.n_terms, 1), times


class Best:
    """The highest scores of each item so far."""

    def __init__(self, n_items: int, most: int):
        self.most, self.least = most, np.ones(n_items, np.int64)
        self.rows = np.zeros((3, 0), np.int64)  # item, document, score
        self.new: list[np.ndarray] = []

    def add(self, doc_ids: np.ndarray, scores: np.ndarray) -> None:
        """``scores`` has a row for each item and a column for each document."""
        item, column = np.nonzero(scores >= self.least[:, None])
        self.new.append(np.stack([item, doc_ids[column], scores[item, column]]))
        if sum(n.shape[1] for n in self.new) > self.most * len(self.least):
            self.reduce()

    def reduce(self) -> np.ndarray:
        rows = np.concatenate([self.rows, *self.new], axis=1)
        rows = rows[:, np.lexsort((rows[1], -rows[2], rows[0]))]
        place = np.arange(rows.shape[1]) - np.searchsorted(rows[0], rows[0])
        self.rows, self.new = rows[:, place < self.most], []
        last = rows[:, place == self.most - 1]
        self.least[last[0]] = last[2]  # equal scores may still win by their document
        return self.rows


def _statistics(docs: DataFrame, items) -> tuple[int, int, np.ndarray]:
    """Documents with a word, words of all documents, and documents that hold each word of the items."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = items.value
        totals = np.zeros(found.n_terms + 2, np.int64)
        for batch in slices(batches):
            lengths, _, terms, _ = found.count(batch.column("text"))
            totals[:-2] += np.bincount(terms, minlength=found.n_terms)
            totals[-2:] += np.count_nonzero(lengths), lengths.sum()
        held = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(totals[held])], ["term", "n"])

    totals = np.zeros(items.value.n_terms + 2, np.int64)
    for row in docs.select("text").mapInArrow(run, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).toLocalIterator():
        totals[row.term] = row.n
    return int(totals[-2]), int(totals[-1]), totals[:-2]


def _best_of_tasks(docs: DataFrame, items, most: int) -> DataFrame:
    """``item_id, doc_id, score``: the best documents of each item within every task."""
    n_docs, n_words, holders = _statistics(docs, items)
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(df) + 1))) for df in holders], np.int64)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = items.value
        best = Best(len(found.ids), most)
        for batch in slices(batches):
            lengths, texts, terms, times = found.count(batch.column("text"))
            doc_ids = batch.column("doc_id").to_numpy(zero_copy_only=False)
            size = np.array([75 + 25 * int(n) * n_docs // n_words for n in lengths], np.int64) if n_words else lengths
            gains = weights[terms] * (1_000_000_000 * times // (1000 * times + 12 * size[texts]))
            # Rows for the words that these texts hold, and one of zeros for all others.
            held, rows = np.unique(terms, return_inverse=True)
            row_of = np.full(found.n_terms, len(held))
            row_of[held] = np.arange(len(held))
            width = max(1, CELLS // (len(held) + len(found.ids) + 1))
            for a in range(0, len(doc_ids), width):
                b = min(a + width, len(doc_ids))
                inside = slice(*np.searchsorted(texts, [a, b]))
                table = np.zeros((len(held) + 1, b - a), np.int64)
                table[rows[inside], texts[inside] - a] = gains[inside]
                best.add(doc_ids[a:b], np.stack([table[row_of[t]].sum(0) for t in found.terms]))
        item, doc_id, score = best.reduce()
        yield pa.RecordBatch.from_arrays([pa.array(np.array(found.ids, np.int64)[item]), pa.array(doc_id), pa.array(score)], ["item_id", "doc_id", "score"])

    return docs.filter("doc_id IS NOT NULL").mapInArrow(run, "item_id long, doc_id long, score long")


def ranked_documents(docs: DataFrame, items: DataFrame, most: int = BEST) -> DataFrame:
    """The ``most`` best documents of each item: ``item_id, rank, doc_id, score``.

    ``docs`` has ``doc_id, text`` and ``items`` has ``item_id, text``. A word is
    a run of ASCII letters and digits and of characters beyond ASCII; only A to
    Z are lower-cased. A word counts for more the fewer documents hold it, the
    more often a document does, and the shorter the document is. Equal scores
    are ranked by doc_id; documents without any of an item's words are left out.

    Null and empty texts have no words. Documents without an id count for how
    common words are but aren't returned, nor are items without an id. Repeated
    rows of a document are ranked one by one. Rows with one item_id are one
    item with the words of all their different texts.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    rows = items.select(F.col("item_id").cast("long"), F.col("text").cast("string")).filter("item_id IS NOT NULL").distinct()
    best = docs.sparkSession.createDataFrame([], "item_id long, doc_id long, score long")
    held: dict[int, str] = {}
    size = 0
    for row in rows.groupBy("item_id").agg(F.array_join(F.sort_array(F.collect_list("text")), " ").alias("text")).toLocalIterator():
        held[row.item_id] = row.text
        size += len(row.text)
        if size >= PASS_CHARS:
            best = best.unionByName(_best_of_tasks(docs, docs.sparkSession.sparkContext.broadcast(Items(held)), most))
            held, size = {}, 0
    if held:
        best = best.unionByName(_best_of_tasks(docs, docs.sparkSession.sparkContext.broadcast(Items(held)), most))
    # Every task gives each item's best, so an item's rows grow with the tasks: they are cut down in parts first.
    order = [F.desc("score"), F.asc("doc_id")]
    part = F.pmod(F.xxhash64("doc_id"), F.lit(64))
    best = best.withColumn("rank", F.row_number().over(Window.partitionBy("item_id", part).orderBy(*order))).filter(F.col("rank") <= most)
    best = best.withColumn("rank", F.row_number().over(Window.partitionBy("item_id").orderBy(*order))).filter(F.col("rank") <= most)
    return best.select("item_id", "rank", "doc_id", "score")


def benchmark_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents closest to every benchmark item by their words."""
    return ranked_documents(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


#: What ``benchmark_neighbours`` returns.
BENCHMARK_NEIGHBOURS_SQL = r"""
WITH doc_words AS (
    SELECT doc_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[0-9a-z\x{80}-\x{10FFFF}]+')) AS word
    FROM documents
), item_words AS (
    SELECT item_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[0-9a-z\x{80}-\x{10FFFF}]+')) AS word
    FROM benchmark
), sizes AS (SELECT doc_id, count(*) AS n FROM doc_words GROUP BY doc_id),
totals AS (SELECT count(*) AS docs, CAST(sum(n) AS BIGINT) AS words FROM sizes),
times AS (SELECT doc_id, word, count(*) AS tf FROM doc_words SEMI JOIN item_words USING (word) GROUP BY doc_id, word),
weights AS (
    SELECT word, CAST(floor(1000 * ln(CAST(2 * any_value(docs) + 2 AS DOUBLE) / (2 * count(*) + 1))) AS BIGINT) AS w
    FROM times, totals GROUP BY word
), scores AS (
    SELECT item_id, doc_id, CAST(sum(w * ((1000000000 * tf) // (1000 * tf + 12 * (75 + (25 * n * docs) // words)))) AS BIGINT) AS score
    FROM item_words JOIN times USING (word) JOIN weights USING (word) JOIN sizes USING (doc_id), totals
    GROUP BY item_id, doc_id
)
SELECT item_id, CAST(row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id) AS INTEGER) AS rank, doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 20
"""
