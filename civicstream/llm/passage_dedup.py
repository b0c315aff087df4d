"""Removal of passages that occur in an earlier document.

Every string of 50 bytes counts that also begins in a document with a smaller
id. Equal strings have equal anchors: the smallest hash of the 16-byte strings
in them. So neighbouring strings with one anchor travel together, as a stretch
of text, to the shard of this anchor. A shard sorts the suffixes of the
stretches whose anchor several documents share, with enough of the text on one
side of it, and reads from common prefixes which strings are equal and where
each occurs first.

A passage that very many documents have would fill its shards. So stretches
with the commonest anchors go another way: equal ones close to each other are
merged, their strings are compared by hash in an aggregation, and a join brings
the first document of each string back to the copies. No task has to hold all
copies of anything.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicstream.llm.arrow_text import slices, utf8
from civicstream.llm.shared import free_shuffles, materialise
from civicstream.llm.suffixes import MOST_BYTES, common_prefixes, suffix_array
from civicstream.sources.landed import read_table

LEAST_BYTES = 50
ANCHOR_BYTES = 16
#: Text for each shard; their number follows the size of the corpus.
SHARD_TEXT = 12_000_000
#: Text that the stretches of one anchor may have in a shard.
COMMON_TEXT = 2_000_000
#: Text from which common anchors are known at least, and share of a large corpus.
SAMPLE_TEXT, SAMPLE_SHARE = 2_000_000, 0.01
#: Text that a task cuts up before it sends the stretches on.
SENT_TEXT = 8_000_000
#: Strings whose removal a task works out at once.
BLOCK_STRINGS = 1_000_000
#: Strings in a stretch at most.
MOST_STRINGS = 4_096
NO_ID = np.iinfo(np.int64).max
MIX = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0xD6E8FEB86659FD93], np.uint64)


@lru_cache(maxsize=8)
def factors(n: int) -> np.ndarray:
    """Two odd factors for each of ``n`` places in a string, the same for every ``n``."""
    mixed = np.arange(1, n + 1, dtype=np.uint64) * MIX[:2, None]
    for shift in (31, 29):
        mixed = (mixed ^ mixed >> np.uint64(shift)) * MIX[2]
    return mixed ^ mixed >> np.uint64(32) | np.uint64(1)


def gather(data: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """The given parts of ``data``, one after another."""
    before = np.cumsum(length) - length
    return data[np.repeat(start - before, length) + np.arange(length.sum())]


def anchor_hashes(data: np.ndarray) -> np.ndarray:
    """Hash of every string of ``ANCHOR_BYTES`` bytes in ``data``."""
    eight = np.lib.stride_tricks.sliding_window_view(data, 8).copy().view("<u8").ravel()
    hashes = (eight[: 8 - ANCHOR_BYTES] * MIX[0]) ^ (eight[ANCHOR_BYTES - 8 :] * MIX[1] >> np.uint64(9))
    return (hashes * MIX[2] >> np.uint64(32)).astype(np.uint32)


def stretches(data: np.ndarray, offsets: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte, number of strings and anchor of each run of neighbouring strings with one anchor."""
    n = len(data) - least + 1
    if n < 1:
        return (np.zeros(0, np.int64),) * 3
    least_hash = anchor_hashes(data)
    width, done = least - ANCHOR_BYTES + 1, 1
    while done < width:  # the minimum over a window, from two overlapping halves
        step = min(done, width - done)
        least_hash = np.minimum(least_hash[:-step], least_hash[step:])
        done += step
    ends = np.repeat(offsets[1:], np.diff(offsets))[:n]
    whole = np.arange(n) + least <= ends  # not across documents
    begins = whole.copy()
    begins[1:] &= ~whole[:-1] | (least_hash[1:] != least_hash[:-1])
    start = np.flatnonzero(begins)
    count = np.add.reduceat(whole, start, dtype=np.int64) if len(start) else start
    # A long run, as of one repeated letter, is cut: its parts keep their anchor.
    parts = -(-count // MOST_STRINGS)
    part = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    start, rest = np.repeat(start, parts) + part * MOST_STRINGS, np.repeat(count, parts) - part * MOST_STRINGS
    return start, np.minimum(rest, MOST_STRINGS), least_hash[start].astype(np.int64)


def _send(batches: Iterator[pa.RecordBatch], shards: int, least: int, common: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Stretches of text without a common anchor, by shard: compressed numbers (document, tag, place, strings, anchor) and bytes."""
    squeeze = zstandard.ZstdCompressor(level=6).compress
    held: dict[int, list[tuple[np.ndarray, np.ndarray]]] = defaultdict(list)

    def sent() -> Iterator[pa.RecordBatch]:
        for shard, parts in held.items():
            numbers = np.concatenate([p[0] for p in parts], 1)
            numbers[:3, 1:] = np.diff(numbers[:3])  # neighbours are alike
            packed = squeeze(numbers[:3].tobytes() + numbers[3:].astype("<u4").tobytes())
            yield pa.RecordBatch.from_pydict({"shard": pa.array([shard], pa.int32()), "n": pa.array([numbers.shape[1]], pa.int32()), "numbers": [packed], "bytes": [squeeze(np.concatenate([p[1] for p in parts]).tobytes())]})
        held.clear()

    size = 0
    for batch in slices(batches):
        data, offsets = utf8(batch.column("text"))
        start, count, anchor = stretches(data, offsets, least)
        if len(common):
            rare = ~np.isin(anchor, common)
            start, count, anchor = start[rare], count[rare], anchor[rare]
        doc = np.searchsorted(offsets, start, "right") - 1
        shard = (anchor.astype(np.uint64) * MIX[0] >> np.uint64(33)).astype(np.int64) % shards
        order = np.argsort(shard, kind="stable")
        start, count, anchor, doc, shard = (x[order] for x in (start, count, anchor, doc, shard))
        numbers = np.stack([batch.column("doc").to_numpy()[doc], batch.column("tag").to_numpy()[doc], start - offsets[doc], count, anchor])
        cuts = np.append(np.flatnonzero(np.diff(shard, prepend=-1)), len(shard))
        for a, b in zip(cuts, cuts[1:], strict=False):
            held[int(shard[a])].append((numbers[:, a:b], gather(data, start[a:b], count[a:b] + least - 1)))
        size += len(data)
        if size >= SENT_TEXT:
            yield from sent()
            size = 0
    yield from sent()


def _unpack(numbers: bytes, n: int) -> np.ndarray:
    data = zstandard.ZstdDecompressor().decompress(numbers)
    near, far = np.frombuffer(data, np.int64, 3 * n).reshape(3, n), np.frombuffer(data, "<u4", offset=24 * n).reshape(2, n)
    return np.concatenate([np.cumsum(near, 1), far.astype(np.int64)])


def _segment_hashes(data: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Two 64-bit hashes of each stretch."""
    before = np.cumsum(length) - length
    place = np.arange(len(data)) - np.repeat(before, length)
    return np.stack([np.add.reduceat((data.astype(np.uint64) + np.uint64(1)) * f[place], before) for f in factors(int(length.max(initial=0)))])


def may_repeat(text: np.ndarray, length: np.ndarray, anchor: np.ndarray, first: np.ndarray, last: np.ndarray, least: int) -> np.ndarray:
    """Which stretches may have a string of ``least`` bytes in common with another document.

    ``first`` and ``last`` are the smallest and largest document with each
    stretch. Of what a string has besides its anchor, at least half lies on one
    side. So where two stretches share a string, their bytes up to the anchor
    or from it on are the same for that far. If a stretch has its anchor
    several times, nothing is known about any stretch with this anchor.
    """
    end = np.cumsum(length)
    side = (least - ANCHOR_BYTES + 1) // 2
    of = np.repeat(np.arange(len(length)), length)[: 1 - ANCHOR_BYTES]
    at = np.flatnonzero(anchor_hashes(text) == anchor[of])
    at = at[at + ANCHOR_BYTES <= end[of[at]]]
    places = np.bincount(of[at], minlength=len(length))
    found = np.isin(anchor, anchor[places != 1])
    at = at[places[of[at]] == 1]
    windows = np.lib.stride_tricks.sliding_window_view(text, side + ANCHOR_BYTES)
    for begin in (at - side, at):
        inside = (begin >= (end - length)[of[at]]) & (begin + side + ANCHOR_BYTES <= end[of[at]])
        mine, begin = of[at[inside]], begin[inside]
        if not len(mine):
            continue
        key = ((windows[begin].astype(np.uint64) + np.uint64(1)) * factors(side + ANCHOR_BYTES)[0]).sum(1, dtype=np.uint64)
        order = np.argsort(key)
        group = np.flatnonzero(np.append(True, np.diff(key[order]) != 0))
        mine = mine[order]
        several = np.minimum.reduceat(first[mine], group) < np.maximum.reduceat(last[mine], group)
        found[mine[np.repeat(several, np.diff(np.append(group, len(mine))))]] = True
    return found


def first_documents(text: np.ndarray, count: np.ndarray, doc: np.ndarray, anchor: np.ndarray, least: int, most_bytes: int = MOST_BYTES) -> np.ndarray:
    """The smallest document that each string of the stretches occurs in.

    The stretches, ordered by anchor, are cut into pieces short enough for a
    suffix array. Equal strings meet in one piece, unless an anchor has more
    text than fits; then the pieces' sorted strings are merged by binary search.
    """
    length = count + least - 1
    end = np.cumsum(length)
    found, cut, parts = np.full(count.sum(), NO_ID), 0, []
    strings = np.append(0, np.cumsum(count))
    while cut < len(count):
        last = max(cut + 1, int(np.searchsorted(end, end[cut] - length[cut] + most_bytes, "right")))
        if last < len(count) and anchor[last] == anchor[last - 1]:
            whole = int(np.searchsorted(anchor, anchor[last]))
            last = whole if whole > cut else last
        parts.append((cut, last))
        cut = last
    sorted_parts: dict[int, list[tuple[np.ndarray, np.ndarray]]] = defaultdict(list)
    for a, b in parts:
        piece = text[end[a] - length[a] : end[b - 1]]
        of = np.repeat(np.arange(a, b), length[a:b])
        place = np.arange(len(piece)) - np.repeat(end[a:b] - length[a:b] - (end[a] - length[a]), length[a:b])
        is_string = place < count[of]
        order = suffix_array(piece, least)
        group = np.flatnonzero(common_prefixes(piece, order, least) < least)
        owner = np.where(is_string[order], doc[of[order]], NO_ID)
        least_doc = np.repeat(np.minimum.reduceat(owner, group), np.diff(np.append(group, len(order))))
        here = np.empty(len(piece), np.int64)
        here[order] = least_doc
        found[strings[a] : strings[b]] = here[is_string]
        if a and anchor[a - 1] == anchor[a] or b < len(anchor) and anchor[b] == anchor[b - 1]:
            mine = order[is_string[order]]  # sorted strings of a piece whose anchor goes on elsewhere
            number = np.cumsum(is_string) - 1 + strings[a]
            windows = np.lib.stride_tricks.sliding_window_view(piece, least)[mine]
            sorted_parts[int(anchor[a])].append((np.ascontiguousarray(windows).view(f"S{least}").ravel(), number[mine]))
    for pieces in sorted_parts.values():
        for keys, number in pieces:
            for others, there in pieces:
                if others is not keys:
                    at = np.minimum(np.searchsorted(others, keys), len(others) - 1)
                    same = others[at] == keys
                    found[number[same]] = np.minimum(found[number[same]], found[there[at[same]]])
    return found


def _repeats(table: pa.Table, least: int) -> pa.Table:
    """Spans ``doc, tag, span`` of one shard's strings that a smaller document has; a span is its begin times 2^32 plus its end."""
    blobs = [(_unpack(p, n), b) for p, n, b in zip(table.column("numbers").to_pylist(), table.column("n").to_pylist(), table.column("bytes").to_pylist(), strict=True)]
    anchor, doc = np.concatenate([b[0][4] for b in blobs]), np.concatenate([b[0][0] for b in blobs])
    order = np.argsort(anchor, kind="stable")
    group = np.flatnonzero(np.diff(anchor[order], prepend=-1))
    several = np.minimum.reduceat(doc[order], group) < np.maximum.reduceat(doc[order], group)
    shared = np.zeros(len(anchor), bool)
    shared[order] = np.repeat(several, np.diff(np.append(group, len(order))))
    del anchor, doc, order
    numbers, texts, hashes, done = [], [], [], 0
    for own, packed in blobs:
        kept = np.flatnonzero(shared[done : done + own.shape[1]])
        done += own.shape[1]
        if len(kept):
            length = own[3] + least - 1
            data = np.frombuffer(zstandard.ZstdDecompressor().decompress(packed), np.uint8)
            texts.append(gather(data, (np.cumsum(length) - length)[kept], length[kept]))
            hashes.append(_segment_hashes(texts[-1], length[kept]))
            numbers.append(own[:, kept])
    blobs.clear()
    schema = pa.schema([("doc", pa.int64()), ("tag", pa.int64()), ("span", pa.int64())])
    if not numbers:
        return schema.empty_table()
    doc, tag, place, count, anchor = np.concatenate(numbers, 1)
    text, hashes = np.concatenate(texts), np.concatenate(hashes, 1)
    # Copies of a stretch count once, with the smallest document that has it.
    order = np.lexsort((doc, hashes[1], hashes[0], count, anchor))
    new = np.append(True, (np.diff(anchor[order]) != 0) | (np.diff(count[order]) != 0) | (hashes[:, order[1:]] != hashes[:, order[:-1]]).any(0))
    one, last = order[new], doc[order[np.append(new[1:], True)]]
    which = np.empty(len(order), np.int64)
    which[order] = np.cumsum(new) - 1
    length = count + least - 1
    distinct = gather(text, (np.cumsum(length) - length)[one], length[one])
    kept = may_repeat(distinct, length[one], anchor[one], doc[one], last, least)
    string = np.cumsum(count[one]) - count[one]
    first = np.full(count[one].sum(), NO_ID)
    if kept.any():
        first[np.repeat(kept, count[one])] = first_documents(distinct[np.repeat(kept, length[one])], count[one][kept], doc[one][kept], anchor[one][kept], least)
    found = []
    ends = np.cumsum(count)
    a = 0
    while a < len(doc):
        b = max(a + 1, int(np.searchsorted(ends, ends[a] - count[a] + BLOCK_STRINGS, "right")))
        of = np.repeat(np.arange(a, b), count[a:b])
        gone = gather(first, string[which[a:b]], count[a:b]) < doc[of]
        edge = np.flatnonzero(np.diff(of, prepend=-1))
        start = gone & np.append(True, ~gone[:-1])
        start[edge] = gone[edge]
        start = np.flatnonzero(start)
        if len(start):
            run = np.add.reduceat(gone, start, dtype=np.int64)
            owner = of[start]
            begin = place[owner] + start - (ends[owner] - count[owner] - (ends[a] - count[a]))
            found.append(np.stack([doc[owner], tag[owner], begin << 32 | begin + run + least - 1]))
        a = b
    return pa.Table.from_arrays(list(np.concatenate(found, 1)), schema=schema) if found else schema.empty_table()


def _without(data: bytes, spans: np.ndarray) -> tuple[bytes, int]:
    """``data`` without the given spans, and the number of separate parts removed."""
    spans = np.sort(spans)
    begin, end = spans >> 32, np.maximum.accumulate(spans & 0xFFFFFFFF)
    new = np.append(True, begin[1:] > end[:-1])
    begin, end = begin[new].tolist(), end[np.append(new[1:], True)].tolist()
    return b"".join(data[a:b] for a, b in zip([0, *end], [*begin, len(data)], strict=True)), len(begin)


def common_anchors(keyed: DataFrame, size: int, least: int, common_text: int) -> np.ndarray:
    """Anchors whose stretches have about ``common_text`` bytes or more, judged by a sample of the documents."""
    share = min(1.0, max(SAMPLE_SHARE, SAMPLE_TEXT / max(size, 1)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            _, count, anchor = stretches(*utf8(batch.column("text")), least)
            anchors, which = np.unique(anchor, return_inverse=True)
            sizes = np.bincount(which, count + least - 1, len(anchors)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(anchors), pa.array(sizes)], ["anchor", "size"])

    sizes = keyed.select("text").sample(share, seed=1).mapInArrow(run, "anchor long, size long").groupBy("anchor").agg(F.sum("size").alias("size"))
    return np.array([r.anchor for r in sizes.filter(F.col("size") >= common_text * share).collect()], np.int64)


def _merge(batches: Iterator[pa.RecordBatch], least: int, common: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Stretches with a common anchor, equal ones of a slice as one row with the places of all copies."""
    for batch in slices(batches):
        data, offsets = utf8(batch.column("text"))
        start, count, anchor = stretches(data, offsets, least)
        mine = np.isin(anchor, common)
        start, length = start[mine], count[mine] + least - 1
        if not len(start):
            continue
        row = np.searchsorted(offsets, start, "right") - 1
        doc, tag = batch.column("doc").to_numpy()[row], batch.column("tag").to_numpy()[row]
        hashes = _segment_hashes(gather(data, start, length), length)
        order = np.lexsort((doc, hashes[1], hashes[0], length))
        new = np.append(True, (np.diff(length[order]) != 0) | (hashes[:, order[1:]] != hashes[:, order[:-1]]).any(0))
        group = np.append(np.flatnonzero(new), len(order))
        one = order[group[:-1]]
        ends = np.append(0, np.cumsum(length[one])).astype(np.int32)
        text = pa.Array.from_buffers(pa.binary(), len(one), [None, pa.py_buffer(ends), pa.py_buffer(gather(data, start[one], length[one]))])
        copies = [pa.ListArray.from_arrays(pa.array(group, pa.int32()), pa.array(x[order])) for x in (doc, tag, start - offsets[row])]
        yield pa.RecordBatch.from_arrays([text, pa.array(doc[one]), pa.array(doc[order[group[1:] - 1]]), *copies], ["text", "first", "last", "docs", "tags", "places"])


def _strings(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    """Two 64-bit hashes of every string of the merged stretches, with its place and the stretch's first and last document."""
    for batch in slices(batches):
        data, offsets = utf8(batch.column("text"))
        count = np.diff(offsets) - least + 1
        of = np.repeat(np.arange(len(count)), count)
        place = np.arange(len(of)) - np.repeat(np.cumsum(count) - count, count)
        hashes = np.zeros((2, len(data) - least + 1), np.uint64)
        bytes_ = data.astype(np.uint64) + np.uint64(1)
        for i in range(least):
            hashes += bytes_[i : i + hashes.shape[1]] * factors(least)[:, i : i + 1]
        hashes = hashes[:, offsets[of] + place].view(np.int64)
        columns = [batch.column(name).to_numpy()[of] for name in ("id", "first", "last")]
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (*columns, place, *hashes)], ["id", "first", "last", "place", "a", "b"])


def _copies_spans(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    """Spans ``doc, tag, span`` of every copy of the merged stretches, from the first document of their repeated strings."""
    for batch in batches:
        found = [np.zeros((3, 0), np.int64)]
        copies, strings = batch.column("docs").offsets.to_numpy(), batch.column("strings").offsets.to_numpy()
        docs, tags, places = (batch.column(name).values.to_numpy() for name in ("docs", "tags", "places"))
        place, earliest = (batch.column("strings").values.field(i).to_numpy() for i in range(2))
        for a, b, c, d in zip(copies, copies[1:], strings, strings[1:], strict=False):
            gone = np.zeros((b - a, place[c:d].max() + 3), np.int8)
            gone[:, place[c:d] + 1] = earliest[c:d] < docs[a:b, None]
            edges = np.diff(gone, axis=1)
            (copy, begin), (_, end) = np.nonzero(edges == 1), np.nonzero(edges == -1)
            copy += a
            found.append(np.stack([docs[copy], tags[copy], places[copy] + begin << 32 | places[copy] + end + least - 1]))
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in np.concatenate(found, 1)], ["doc", "tag", "span"])


def common_spans(keyed: DataFrame, common: np.ndarray, least: int) -> DataFrame:
    """Spans ``doc, tag, span`` of the strings with a common anchor that a smaller document has."""
    merged = keyed.select("doc", "tag", "text").mapInArrow(partial(_merge, least=least, common=common), "text binary, first long, last long, docs array<long>, tags array<long>, places array<long>")
    merged = materialise(merged.withColumn("id", F.monotonically_increasing_id()), "common")
    strings = merged.select("id", "text", "first", "last").mapInArrow(partial(_strings, least=least), "id long, first long, last long, place long, a long, b long")
    repeated = strings.groupBy("a", "b").agg(F.min("first").alias("earliest"), F.max("last").alias("latest")).filter("earliest < latest").drop("latest")
    found = strings.join(repeated, ["a", "b"]).filter("last > earliest").groupBy("id").agg(F.collect_list(F.struct("place", "earliest")).alias("strings"))
    return merged.join(found, "id").select("docs", "tags", "places", "strings").mapInArrow(partial(_copies_spans, least=least), "doc long, tag long, span long")


def repeated_spans(keyed: DataFrame, least: int, common_text: int = COMMON_TEXT) -> DataFrame:
    """``doc, tag, spans``: what earlier documents have of each document of ``keyed`` (``doc, tag, text``)."""
    size = keyed.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    shards = 1 + size // SHARD_TEXT
    common = common_anchors(keyed, size, least, common_text)
    sent = keyed.select("doc", "tag", "text").mapInArrow(partial(_send, shards=shards, least=least, common=common), "shard int, n int, numbers binary, bytes binary")
    spans = sent.groupBy("shard").applyInArrow(lambda table: _repeats(table, least), "doc long, tag long, span long")
    if len(common):
        spans = spans.unionByName(common_spans(keyed, common, least))
    return materialise(spans.groupBy("doc", "tag").agg(F.collect_list("span").alias("spans")), "spans")


def remove_repeats(docs: DataFrame, least: int = LEAST_BYTES, with_text: bool = True, common_text: int = COMMON_TEXT) -> DataFrame:
    """Remove every byte covered by a string of ``least`` bytes that also begins in a document with a smaller doc_id.

    Returns one row per row of ``docs``: ``doc_id, n_bytes, n_removed, n_spans,
    kept_sha256`` and, if asked for, ``kept`` (the remaining bytes, which may
    begin or end inside a character). Rows with one doc_id remove nothing from
    each other; a null doc_id counts as larger than any other. Null texts are empty.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text.alias("text"))
    keyed = docs.select(F.coalesce("doc_id", F.lit(int(NO_ID))).alias("doc"), F.hash("text").cast("long").alias("tag"), "doc_id", "text")
    spans = repeated_spans(keyed, least, common_text)
    free_shuffles(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = []
            for doc_id, text, spans in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), batch.column("spans"), strict=True):
                data = text.encode()
                kept, n = _without(data, spans.values.to_numpy()) if spans.is_valid else (data, 0)
                rows.append({"doc_id": doc_id, "n_bytes": len(data), "n_removed": len(data) - len(kept), "n_spans": n, "kept_sha256": hashlib.sha256(kept).hexdigest(), "kept": kept})
            schema = [("doc_id", pa.int64()), ("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept_sha256", pa.string())]
            yield pa.RecordBatch.from_pylist(rows, pa.schema(schema + [("kept", pa.binary())] * with_text))

    joined = keyed.join(spans, ["doc", "tag"], "left").select("doc_id", "text", "spans")
    return joined.mapInArrow(run, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string" + ", kept binary" * with_text)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the passages of earlier ones."""
    return remove_repeats(read_table(spark, data_dir, "documents"), with_text=False)
