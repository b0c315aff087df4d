"""SentencePiece encoding and decoding of whole texts."""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicstream.llm.arrow_text import slices
from civicstream.llm.chunk_table import ChunkTable
from civicstream.sources.landed import read_table

MARK = "▁"
MODEL_FILE = "piece_bpe_32k.model"
#: Characters of distinct words that a worker keeps at most, twice over: less than 80 MB each time.
TABLE_CHARS = 3_000_000


class PieceEncoder:
    """Encodes texts as the library does, segmenting each distinct marked word once.

    The model writes a space as a mark and puts one more before the text. If
    no piece has a mark after another character, no piece crosses from one
    marked word into the next. A model with such pieces, or one that rewrites
    texts, encodes whole texts instead.
    """

    def __init__(self, model: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = self.model.id_to_piece(list(range(self.model.get_piece_size())))
        self.marked = np.array([p[:1] == MARK for p in pieces])
        plain = " a  b\tﬁÀ "
        self.decimals = [str(i) for i in range(len(pieces))]
        self.by_word = all(MARK not in p.lstrip(MARK) for p in pieces) and self.model.normalize(plain) == MARK + plain.replace(" ", MARK)
        self.table = ChunkTable(self._segment, TABLE_CHARS)

    def _segment(self, words: list[str]) -> Iterator[bytes]:
        # Words that begin without a space go to the model as one text: each of its marks begins one of them.
        plain = [w for w in words if w and w[0] != " "]
        ids = np.array(self.model.encode(" ".join(plain)), np.int32)
        parts = iter(np.split(ids, np.flatnonzero(self.marked[ids])[1:]))
        for word in words:
            if not word:
                found = [self.model.piece_to_id(MARK)]  # a mark with nothing after it
            else:
                found = self.model.encode(word) if word[0] == " " else next(parts).tolist()
            yield np.array(found, np.int32).tobytes()

    def encode(self, text: str) -> tuple[np.ndarray, str]:
        """The ids of a text, and the same as decimal numbers joined by commas."""
        if not text:
            return np.zeros(0, np.int32), ""
        if not self.by_word:
            ids = self.model.encode(text)
            return np.array(ids, np.int32), ",".join(map(self.decimals.__getitem__, ids))
        text = text.replace(MARK, " ")  # the model doesn't tell them apart
        if "  " in text or text[0] == " ":
            words = [w[1:] for w in re.findall(" +[^ ]*", " " + text)]
        else:
            words = text.split(" ")
        ids = np.frombuffer(b"".join(self.table.look_up(words)), np.int32)
        return ids, ",".join(map(self.decimals.__getitem__, ids.tolist()))


@lru_cache(maxsize=1)
def shared_encoder(model: bytes) -> PieceEncoder:
    """The encoder of this Python worker: its later tasks find the words of earlier ones."""
    return PieceEncoder(model)


def encode_documents(docs: DataFrame, model_path: str, with_texts: bool = True, with_decoded: bool = True) -> DataFrame:
    """Every row's ``doc_id, n_tokens, ids_sha256, decoded_sha256`` and, if asked for, ``ids`` and ``decoded``.

    ``with_decoded`` leaves out only the latter. ``ids_sha256`` covers the decimal ids joined by commas. A null text counts
    as empty and has no ids. The model file is read once, on the driver.
    """
    with open(model_path, "rb") as file:
        model = file.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(model)
        digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
        for batch in slices(batches):
            encoded = [encoder.encode(t or "") for t in batch.column("text").to_pylist()]
            ids = [e[0] for e in encoded]
            decoded = encoder.model.decode([i.tolist() for i in ids], num_threads=1)
            columns = {"doc_id": batch.column("doc_id"), "n_tokens": pa.array(map(len, ids), pa.int64()), "ids_sha256": [digest(e[1]) for e in encoded], "decoded_sha256": list(map(digest, decoded))}
            if with_texts:
                columns["ids"] = pa.array(ids, pa.list_(pa.int32()))
            if with_texts and with_decoded:
                columns["decoded"] = decoded
            yield pa.RecordBatch.from_pydict(columns)

    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string" + ", ids array<int>" * with_texts + ", decoded string" * (with_texts and with_decoded)
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, schema)


def piece_digests(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Number of ids of every document, with digests of the ids and of the text decoded from them."""
    model_path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE)
    return encode_documents(read_table(spark, data_dir, "documents"), model_path, with_texts=False)
