"""Near-duplicate detection by SimHash fingerprints and BK-trees.

A fingerprint bit is set when more than half of a text's shingle hashes have
it set. Texts whose fingerprints differ in few bits are linked; linked texts
form a group.

Two fingerprints that differ in at most r bits agree on at least two of r + 2
blocks of bits. So each fingerprint goes to one tree per pair of blocks,
shared only by those with the same bits there. All such trees together are as
large as the data, which is why they are spread over the tasks, not broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicstream.llm.arrow_text import slices
from civicstream.llm.components import connected_components
from civicstream.llm.shared import materialise
from civicstream.sources.landed import read_table

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
#: Fingerprints in one tree; more that share a pair of blocks are dealt over several trees.
TREE_SIZE = 1_000
#: Rows of sorted tree groups that a task handles at once.
FOREST_ROWS = 200_000


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """SimHash of the word shingles of a text, A-Z taken as a-z; 0 if it has no word."""
    joined = b" ".join((text or "").encode().lower().split())
    if not joined:
        return 0
    gaps = np.flatnonzero(np.frombuffer(joined, np.uint8) == 32)
    starts = [0, *(gaps + 1).tolist()]
    ends = [*gaps.tolist(), len(joined)][min(words, len(starts)) - 1 :]
    total = np.zeros(64)
    for i in range(0, len(ends), 65536):  # bounds the bit matrix of a very long text
        parts = map(joined.__getitem__, map(slice, starts[i : i + 65536], ends[i : i + 65536]))
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, parts, repeat(SEED)), np.uint64)
        bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64)
        total += np.ones(len(bits), np.float32) @ bits.astype(np.float32)  # whole numbers, exact at this length
    return int(np.packbits(2 * total > len(ends), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, words: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``fp`` (the 64 bits as a signed long) of every row; null texts count as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = np.array([fingerprint(t, words) for t in batch.column("text").to_pylist()], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found)], ["doc_id", "fp"])

    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, "doc_id long, fp long")


class BKForest:
    """BK-trees over the fingerprints of many groups, one tree per group.

    A node's children are keyed by their Hamming distance to it; items at the
    same distance from a node share one child, the first of them.
    """

    def __init__(self, groups: np.ndarray, items: np.ndarray):
        n = len(items)
        self.items, self.parent, self.edge = items, np.full(n, -1), np.zeros(n, np.int64)
        _, at = np.unique(groups, return_index=True)
        self.roots = dict(zip(groups[at].tolist(), at.tolist(), strict=True))
        self.root_groups, self.root_nodes = groups[at], at
        left = np.setdiff1d(np.arange(n), at)
        above = at[np.searchsorted(groups[at], groups[left])]
        while len(left):  # one level of all trees at a time
            apart = np.bitwise_count(items[left] ^ items[above]).astype(np.int64)
            _, first, which = np.unique(above * 65 + apart, return_index=True, return_inverse=True)
            nodes = left[first]
            self.parent[nodes], self.edge[nodes] = above[first], apart[first]
            rest = np.ones(len(left), bool)
            rest[first] = False
            left, above = left[rest], nodes[which[rest]]
        self.keys = self.parent * 65 + self.edge
        self.order = np.argsort(self.keys, kind="stable")
        self.keys = self.keys[self.order]

    def within(self, groups: np.ndarray, queries: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (query, node) of the same group that differ in at most ``radius`` bits."""
        at = np.minimum(np.searchsorted(self.root_groups, groups), len(self.root_groups) - 1)
        who = np.flatnonzero(self.root_groups[at] == groups)
        node, found = self.root_nodes[at[who]], []
        while len(who):
            apart = np.bitwise_count(queries[who] ^ self.items[node]).astype(np.int64)
            near = apart <= radius
            found.append((who[near], node[near]))
            low = np.searchsorted(self.keys, node * 65 + np.maximum(apart - radius, 0), "left")
            high = np.searchsorted(self.keys, node * 65 + np.minimum(apart + radius, 64), "right")
            count = high - low
            who = np.repeat(who, count)
            node = self.order[np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())]
        return np.concatenate([f[0] for f in found] or [who]), np.concatenate([f[1] for f in found] or [who])


def smallest_reachable(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """For nodes 0 to n - 1 and links a-b: the smallest node that each can reach."""
    label = np.arange(n)
    while len(a):
        before = label.copy()
        np.minimum.at(label, a, before[b])
        np.minimum.at(label, b, before[a])
        label = label[label]
        if (label == before).all():
            break
    return label


def _forest_links(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    """Links of sorted tree groups: each fingerprint with one of its linked group, never all pairs."""

    def linked(key: np.ndarray, fp: np.ndarray, side: np.ndarray) -> pa.RecordBatch:
        items = fp.view(np.uint64)
        tree, query = np.flatnonzero(side != 2), np.flatnonzero(side != 1)
        forest = BKForest(key[tree], items[tree])
        parts = [(np.zeros(0, np.int64),) * 2]
        for i in range(0, len(query), TREE_SIZE):
            q, node = forest.within(key[query[i : i + TREE_SIZE]], items[query[i : i + TREE_SIZE]], radius)
            parts.append((query[i + q], tree[node]))
        label = smallest_reachable(len(fp), *map(np.concatenate, zip(*parts, strict=True)))
        moved = np.flatnonzero(label != np.arange(len(fp)))
        return pa.RecordBatch.from_arrays([pa.array(fp[moved]), pa.array(fp[label[moved]])], ["a", "b"])

    held: list[tuple[np.ndarray, ...]] = []
    for batch in batches:
        held.append(tuple(batch.column(c).to_numpy(zero_copy_only=False) for c in ("key", "fp", "side")))
        if sum(len(h[0]) for h in held) >= FOREST_ROWS:
            key, fp, side = map(np.concatenate, zip(*held, strict=True))
            cut = int(np.searchsorted(key, key[-1]))  # the last group may go on
            if cut:
                yield linked(key[:cut], fp[:cut], side[:cut])
            held = [(key[cut:], fp[cut:], side[cut:])]
    if held:
        yield linked(*map(np.concatenate, zip(*held, strict=True)))


def fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Links ``a, b`` that connect all distinct ``fp`` values differing in at most ``max_bits`` bits.

    The links join the same fingerprints into the same components as all close
    pairs would, without listing these pairs.
    """
    parts = max_bits + 2
    bounds = [round(64 * i / parts) for i in range(parts + 1)]
    masks = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(bounds, bounds[1:], strict=False)]
    signed = lambda x: x - (1 << 64) if x >> 63 else x
    keys = [F.xxhash64(F.lit(i), F.col("fp").bitwiseAND(F.lit(signed(a | b)).cast("long"))) for i, (a, b) in enumerate(combinations(masks, 2))]
    dealt = prints.select("fp").distinct().select("fp", F.explode(F.array(*keys)).alias("bucket"))
    sizes = dealt.groupBy("bucket").count().filter("count > 1").select("bucket", F.ceil(F.col("count") / TREE_SIZE).cast("int").alias("trees"))
    # A crowded bucket becomes several trees; each is searched by its own items and by those of later trees.
    own = F.pmod(F.xxhash64("fp", "bucket"), F.col("trees")).cast("int")
    cells = F.transform(F.sequence(F.lit(0), F.col("trees") - 1), lambda j: F.struct(F.least(j, F.col("own")).alias("i"), F.greatest(j, F.col("own")).alias("j"), F.when(j == F.col("own"), 0).when(j > F.col("own"), 1).otherwise(2).alias("side")))
    dealt = dealt.join(sizes, "bucket").withColumn("own", own).select("fp", "bucket", F.explode(cells).alias("c"))
    dealt = dealt.select(F.xxhash64("bucket", "c.i", "c.j").alias("key"), "fp", F.col("c.side").alias("side"))
    return dealt.repartition("key").sortWithinPartitions("key").mapInArrow(partial(_forest_links, radius=max_bits), "a long, b long").distinct()


def near_duplicate_groups(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """Every row's ``doc_id``, ``fp`` and ``component_id``, the smallest doc_id that its links reach.

    Texts without a word have fingerprint 0 and are linked like any other. A
    null doc_id gets the group's smallest known one. Repeated rows each return a row.
    """
    prints = materialise(fingerprints(docs, words), "fingerprints")
    roots = connected_components(fingerprint_links(prints, max_bits))
    by_print = prints.groupBy("fp").agg(F.min("doc_id").alias("least")).join(roots, F.col("fp") == F.col("node"), "left")
    by_print = by_print.select("fp", "least", F.coalesce("root", "fp").alias("root"))
    ids = by_print.groupBy("root").agg(F.min("least").alias("component_id"))
    return prints.join(by_print.join(ids, "root").select("fp", "component_id"), "fp").select("doc_id", "fp", "component_id")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id")
