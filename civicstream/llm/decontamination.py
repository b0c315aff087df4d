"""Benchmark items in a corpus, found despite small edits.

An item may differ from a passage by a tenth of its characters. Cut into one
piece more than that error budget, at least one piece must occur unchanged, so
exact hits of pieces are the only places to look at. A hit is then checked
with Myers' bit-parallel edit distance on twice as many pieces each time (two
pieces allow one error, four allow three, ...) up to the whole item, which
ends most chance hits after a few characters.

With edits, short items would match ordinary prose. They are looked for as
they are, between word boundaries.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicstream.llm.arrow_text import slices
from civicstream.sources.landed import read_table

ERROR_SHARE = 0.1
#: An item with so many words or characters may differ by edits. Some scripts have no spaces, so words alone don't tell.
MIN_WORDS, MIN_CHARS = 5, 20
#: Letters of scripts without spaces between words: Thai, Lao, Burmese, Khmer, Japanese and Chinese.
UNSPACED = re.compile("[\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3005-\u3007\u3040-\u30ff\u31f0-\u31ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\uff66-\uff9f\U00020000-\U0003ffff]")
#: Characters of benchmark items sent to the tasks at once; more items take more passes.
PASS_CHARS = 1_000_000


def normalise(text: str | None) -> str:
    """Lower case, with one space between words."""
    return " ".join((text or "").lower().split())


def is_boundary(text: str, at: int) -> bool:
    """Whether a word may begin or end before the character ``at``; in scripts without spaces it may anywhere."""
    return not 0 < at < len(text) or not all((c.isalnum() or unicodedata.category(c)[0] == "M") and not UNSPACED.match(c) for c in text[at - 1 : at + 1])


def edit_distance(peq: dict[str, int], length: int, text: str, most: int) -> tuple[int, int]:
    """Fewest edits between a pattern and any part of ``text``, and where that part ends.

    ``peq`` has a bit mask of the pattern's positions for each character.
    Stops once the rest of the text can't bring the distance to ``most``.
    """
    ones, high = (1 << length) - 1, 1 << (length - 1)
    plus, minus, score, best, end = ones, 0, length, length, 0
    for i, c in enumerate(text, 1):
        eq = peq.get(c, 0)
        vertical = eq | minus
        horizontal = (((eq & plus) + plus) ^ plus) | eq
        up = minus | (ones & ~(horizontal | plus))
        down = plus & horizontal
        if up & high:
            score += 1
        elif down & high:
            score -= 1
        if score < best:
            best, end = score, i
        elif score - (len(text) - i) > most and best > most:
            break
        up, down = up << 1, down << 1  # a match may begin anywhere, so nothing is carried in
        plus, minus = (down | ~(vertical | up)) & ones, up & vertical & ones
    return best, end


class Item:
    """A benchmark item in pieces, with what is needed to check a hit of each."""

    def __init__(self, item_id: int, text: str, error_share: float, min_words: int = MIN_WORDS):
        self.item_id, self.text = item_id, text
        self.is_short = text.count(" ") + 1 < min_words and len(text) < MIN_CHARS
        self.budget = 0 if self.is_short else int(error_share * len(text))
        n = self.budget + 1
        self.bounds = [len(text) * i // n for i in range(n + 1)]
        self.masks: dict[tuple[int, int], dict[str, int]] = {}

    def pieces(self) -> list[str]:
        return [self.text[a:b] for a, b in zip(self.bounds, self.bounds[1:], strict=False)]

    def _levels(self, piece: int) -> list[tuple[int, int]]:
        """Ranges of pieces around one, each about twice as long, up to the whole item."""
        a, b, levels = 0, len(self.bounds) - 1, []
        while b - a > 1:
            levels.append((a, b))
            middle = (a + b) // 2
            a, b = (a, middle) if piece < middle else (middle, b)
        return levels[::-1] or [(0, 1)]

    def check(self, piece: int, text: str, at: int) -> tuple[int, int, int] | None:
        """Edits, begin and end of the item around a piece found at ``at``; None if there are too many."""
        if self.is_short:
            end = at + len(self.text)
            return (0, at, end) if is_boundary(text, at) and is_boundary(text, end) else None
        for a, b in self._levels(piece):
            if (a, b) not in self.masks:
                masks: dict[str, int] = {}
                for i, c in enumerate(self.text[self.bounds[a] : self.bounds[b]]):
                    masks[c] = masks.get(c, 0) | 1 << i
                self.masks[a, b] = masks
            most, length = b - a - 1, self.bounds[b] - self.bounds[a]
            begin = max(0, at - (self.bounds[piece] - self.bounds[a]) - most)
            apart, end = edit_distance(self.masks[a, b], length, text[begin : at + self.bounds[b] - self.bounds[piece] + most], most)
            if apart > most:
                return None
        return apart, max(0, begin + end - length), begin + end


def _passes(benchmark: DataFrame, min_words: int, error_share: float) -> Iterator[list[Item]]:
    """Benchmark items in groups of bounded size."""
    held, size = [], 0
    for row in benchmark.select(F.col("item_id").cast("long"), F.col("text").cast("string")).filter("item_id IS NOT NULL").distinct().toLocalIterator():
        text = normalise(row.text)
        if not text:
            continue
        held.append(Item(row.item_id, text, error_share, min_words))
        size += len(text)
        if size >= PASS_CHARS:
            yield held
            held, size = [], 0
    if held:
        yield held


def find_items(items: list[Item], machine: ahocorasick.Automaton, text: str) -> dict[int, tuple[int, int]]:
    """For each item in a normalised text: its fewest edits and where that passage begins."""
    found: dict[int, tuple[int, int]] = {}
    covered: dict[int, int] = {}  # end of each item's last passage: its other pieces need no check
    for end, pieces in machine.iter(text):
        for i, piece, length in pieces:
            if end < covered.get(i, 0):
                continue
            if hit := items[i].check(piece, text, end - length + 1):
                apart, begin, covered[i] = hit
                found[items[i].item_id] = min(found.get(items[i].item_id, (apart, begin)), (apart, begin))
    return found


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, error_share: float = ERROR_SHARE, min_words: int = MIN_WORDS) -> DataFrame:
    """Each document and benchmark item that it holds: ``doc_id, item_id, edits, position``.

    Compares lower-case texts with single spaces; ``position`` counts their
    characters. Items of fewer than ``min_words`` words and ``MIN_CHARS``
    characters must occur unchanged and as whole words. Empty items and items
    without an id aren't looked for. Rows that repeat a document repeat its
    matches. An empty benchmark matches nothing.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    schema = "doc_id long, item_id long, edits int, position long"
    found = docs.sparkSession.createDataFrame([], schema)
    for items in _passes(benchmark, min_words, error_share):

        def run(batches: Iterator[pa.RecordBatch], items: list[Item] = items) -> Iterator[pa.RecordBatch]:
            places: dict[str, list[tuple[int, int, int]]] = {}
            for i, item in enumerate(items):
                for k, piece in enumerate(item.pieces()):
                    places.setdefault(piece, []).append((i, k, len(piece)))
            machine = ahocorasick.Automaton()
            for piece, where in places.items():
                machine.add_word(piece, where)
            machine.make_automaton()
            for batch in slices(batches):
                rows = [
                    {"doc_id": doc_id, "item_id": item_id, "edits": edits, "position": begin}
                    for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True)
                    for item_id, (edits, begin) in find_items(items, machine, normalise(text)).items()
                ]
                yield pa.RecordBatch.from_pylist(rows, pa.schema([("doc_id", pa.int64()), ("item_id", pa.int64()), ("edits", pa.int32()), ("position", pa.int64())]))

        found = found.unionByName(docs.mapInArrow(run, schema))
    return found


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every passage of the benchmark in the documents."""
    return benchmark_matches(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
