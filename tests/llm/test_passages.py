"""Passage removal against a plain search for every string; the texts are made up."""

import hashlib
import random
from functools import partial

import numpy as np
import pyarrow as pa
import pytest

from civicstream.llm import passage_dedup
from civicstream.llm.suffixes import common_prefixes, suffix_array


@pytest.mark.parametrize("letters", [b"a", b"ab", b"abcdefgh\x00\xff"])
def test_suffix_array_and_common_prefixes(letters):
    rng = random.Random(1)
    data = bytes(rng.choice(letters) for _ in range(900))
    most = 50
    order = suffix_array(np.frombuffer(data, np.uint8), most)
    keys = [data[i : i + most] for i in order]
    assert sorted(order) == list(range(len(data)))
    assert keys == sorted(keys)
    shared = common_prefixes(np.frombuffer(data, np.uint8), order, most)
    for a, b, n in zip(keys, keys[1:], shared[1:], strict=False):
        assert a[:n] == b[:n]
        assert n == most or a[n : n + 1] != b[n : n + 1] or not a[n:]


def test_common_prefixes_equal_a_plain_comparison():
    rng = np.random.default_rng(1)
    for _ in range(300):
        text, most = rng.integers(0, rng.integers(1, 5), rng.integers(1, 120)).astype(np.uint8), int(rng.integers(1, 60))
        order = suffix_array(text, most)
        suffixes = [text[i : i + most].tolist() for i in order]
        plain = [next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), min(len(a), len(b))) for a, b in zip(suffixes, suffixes[1:], strict=False)]
        assert common_prefixes(text, order, most).tolist() == [0, *plain]


def removed(docs: list[tuple[int | None, str | None]], least: int) -> list[tuple]:
    first: dict[bytes, float] = {}
    rows = [(float("inf") if i is None else i, (t or "").encode()) for i, t in docs]
    for i, data in rows:
        for p in range(len(data) - least + 1):
            first[data[p : p + least]] = min(first.get(data[p : p + least], i), i)
    out = []
    for (i, data), (doc_id, _) in zip(rows, docs, strict=True):
        gone = np.zeros(len(data) + 1, bool)
        for p in range(len(data) - least + 1):
            if first[data[p : p + least]] < i:
                gone[p : p + least] = True
        kept = bytes(b for b, g in zip(data, gone, strict=False) if not g)
        out.append((doc_id, len(data), len(data) - len(kept), int((np.diff(gone.astype(int)) == -1).sum()), hashlib.sha256(kept).hexdigest()))
    return sorted(out, key=str)


def made_up_documents() -> list[tuple[int | None, str | None]]:
    rng = random.Random(5)
    words = ["der", "the", "é", "une", "x\x00", "\x00", "ab", "\n", "naïve", "of"]
    passage = lambda n: " ".join(rng.choice(words) for _ in range(n))
    shared = [passage(rng.randint(8, 60)) for _ in range(12)]
    docs = [(i, " ".join(rng.choice(shared) if rng.random() < 0.4 else passage(rng.randint(1, 30)) for _ in range(rng.randint(1, 6)))) for i in range(120)]
    docs += [(200 + i, "z" * (40 + 3 * i)) for i in range(8)] + [(300, None), (301, ""), (302, "short"), (7, docs[9][1]), (9, docs[9][1]), (None, docs[3][1]), (None, docs[3][1])]
    docs += [(400, "long " * 9000), (401, "long " * 9000 + "end")]
    return docs


def test_removes_what_a_plain_search_finds(spark):
    docs = made_up_documents()
    table = spark.createDataFrame([(i, t, "kept") for i, t in docs], "doc_id long, text string, n_removed string").repartition(3)
    found = passage_dedup.remove_repeats(table)
    assert sorted(map(tuple, found.drop("kept").collect()), key=str) == removed(docs, 50)
    assert all(hashlib.sha256(r.kept).hexdigest() == r.kept_sha256 for r in found.collect())


@pytest.mark.parametrize("common_text", [1, 3_000])
def test_common_passages_are_removed_without_their_shards(spark, common_text):
    docs = made_up_documents()
    table = spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
    found = passage_dedup.remove_repeats(table, common_text=common_text)
    assert sorted(map(tuple, found.drop("kept").collect()), key=str) == removed(docs, 50)


@pytest.mark.parametrize("common_text", [1, passage_dedup.COMMON_TEXT])
def test_long_runs_that_differ_in_one_place(spark, common_text):
    rng = random.Random(6)
    docs = [(1, "&" + "$" * 4144), (2, "$" * 4096 + "&" + "$" * 48)]
    for i in range(3, 30):
        run = ["$"] * rng.choice([4096, 4145, 8192, 8300])
        for _ in range(rng.randint(0, 2)):
            run[rng.randrange(len(run))] = "&"
        docs.append((i, "".join(run)))
    found = passage_dedup.remove_repeats(spark.createDataFrame(docs, "doc_id long, text string"), common_text=common_text)
    assert sorted(map(tuple, found.drop("kept").collect()), key=str) == removed(docs, 50)


def test_shards_do_not_grow_with_the_copies_of_a_passage(spark):
    rng = random.Random(8)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(9))
    passage = " ".join(word() for _ in range(30))
    docs = [(i, 0, f"{word()} {passage} {word()}") for i in range(600)]
    keyed = spark.createDataFrame(docs, "doc long, tag long, text string")
    common = passage_dedup.common_anchors(keyed, 200_000, 50, 5_000)
    sent = keyed.mapInArrow(partial(passage_dedup._send, shards=1, least=50, common=common), "shard int, n int, numbers binary, bytes binary")
    _, _, _, count, anchor = np.concatenate([passage_dedup._unpack(r.numbers, r.n) for r in sent.collect()], 1)
    assert np.bincount(np.unique(anchor, return_inverse=True)[1], count + 49).max() < 5_000
    spans = passage_dedup.repeated_spans(keyed, 50, 5_000).collect()
    assert sorted(r.doc for r in spans) == list(range(1, 600))


@pytest.mark.parametrize(("phrase", "repeats"), [(30, False), (60, True)])
def test_only_text_that_may_repeat_is_sorted(monkeypatch, phrase, repeats):
    rng = random.Random(9)
    letters = lambda n: "".join(rng.choice("abcdefgh") for _ in range(n))  # made-up text
    shared = letters(phrase)
    texts = [letters(70) + shared + letters(70) for _ in range(40)]
    batch = pa.RecordBatch.from_pydict({"doc": pa.array(range(40), pa.int64()), "tag": pa.array([0] * 40, pa.int64()), "text": texts})
    sent = pa.Table.from_batches(passage_dedup._send(iter([batch]), 1, 50, np.zeros(0, np.int64)))
    whole, sizes = passage_dedup.first_documents, []
    monkeypatch.setattr(passage_dedup, "first_documents", lambda text, *rest: sizes.append(len(text)) or whole(text, *rest))
    spans = passage_dedup._repeats(sent, 50)
    assert sorted(set(spans.column("doc").to_pylist())) == (list(range(1, 40)) if repeats else [])
    assert bool(sum(sizes)) == repeats


def test_pieces_of_one_anchor_are_merged():
    docs = [(i, t) for i, t in made_up_documents()[:60]]
    least = 50
    texts = [t.encode() for _, t in docs if len(t.encode()) >= least]
    text, length = np.frombuffer(b"".join(texts), np.uint8), np.array(list(map(len, texts)))
    count, doc, anchor = length - least + 1, np.arange(len(texts)), np.zeros(len(texts), np.int64)
    whole = passage_dedup.first_documents(text, count, doc, anchor, least)
    cut = passage_dedup.first_documents(text, count, doc, anchor, least, most_bytes=700)
    assert (whole == cut).all()


def test_empty_table(spark):
    assert passage_dedup.remove_repeats(spark.createDataFrame([], "doc_id long, text string")).count() == 0
