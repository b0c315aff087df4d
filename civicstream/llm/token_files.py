"""Token ids of a corpus in bit-packed binary files with random access.

A file holds the packed blocks one after another, each with ``BLOCK_TOKENS``
ids of the fewest bits that the vocabulary needs (least significant bit
first), then an Arrow stream with one row per document (``doc_id, end``), and
at last five unsigned 64-bit integers: bits per id, ids per block, ids in all,
where the Arrow stream begins, and the magic number. Every block but the last
has the same size, so block i begins at i times that size.
"""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicstream.llm.arrow_text import slices
from civicstream.llm.chunk_table import ChunkTable
from civicstream.llm.shared import create_file, materialise, new_folder, open_file
from civicstream.sources.landed import read_table

TOKENIZER_FILE = "byte_bpe_50k.json"
END_ID = 2
BLOCK_TOKENS = 65_536
MAGIC = int.from_bytes(b"packedid", "little")
#: How the vocabulary writes a space.
SPACE_TOKEN = "Ġ"
#: White space as the tokenizer's split pattern takes it.
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: The split pattern never joins characters of two of these chunks.
CHUNKS = re.compile(f" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")


class ByteEncoder:
    """Encodes texts as the tokenizers library does, each distinct chunk once."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(definition)
        added = [re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile("|".join(added) or r"(?!)")
        spaced = [t for t, _ in sorted(self.tokenizer.get_vocab().items(), key=lambda x: x[1])]
        self.spaced = np.array([t[:1] == SPACE_TOKEN for t in spaced])
        self.words, self.chunks = ChunkTable(self._segment_words), ChunkTable(self._segment)  # after a space; as they are

    def _segment(self, chunks: list[str]) -> list[bytes]:
        return [np.array(e.ids, "<u4").tobytes() for e in self.tokenizer.encode_batch_fast(chunks, add_special_tokens=False)]

    def _segment_words(self, words: list[str]) -> Iterator[bytes]:
        """Ids of words after a space. One text of all words is split where its tokens begin with a space."""
        plain = [w for w in words if w]
        data = self._segment(["".join([" " + w for w in plain])])[0]
        starts = (4 * np.flatnonzero(self.spaced[np.frombuffer(data, "<u4")])).tolist()
        parts = (data[a:b] for a, b in zip(starts, [*starts[1:], len(data)], strict=True))
        for word in words:
            yield next(parts) if word else self._segment([" "])[0]

    def encode(self, text: str) -> np.ndarray:
        if self.special.search(text):  # such a token changes how the space around it is split
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, np.uint32)
        if "  " in text:
            return np.frombuffer(b"".join(self.chunks.look_up(CHUNKS.findall(text))), "<u4")
        first, *words = text.split(" ")
        return np.frombuffer(b"".join(self.chunks.look_up([first]) + self.words.look_up(words)), "<u4")


@lru_cache(maxsize=1)
def shared_encoder(definition: str) -> ByteEncoder:
    """The encoder of this Python worker: its later tasks find the chunks of earlier ones."""
    return ByteEncoder(definition)


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Ids in ``bits`` bits each."""
    each = ids.astype("<u4").view(np.uint8).reshape(-1, 4)
    if bits % 8 == 0:
        return each[:, : bits // 8].tobytes()
    each = np.unpackbits(each, axis=1, bitorder="little")
    return np.packbits(each[:, :bits], bitorder="little").tobytes()


def unpack(data: bytes, bits: int, n: int) -> np.ndarray:
    """The first ``n`` ids of packed ``data``."""
    if bits % 8 == 0:
        each = np.frombuffer(data, np.uint8, n * bits // 8).reshape(n, bits // 8)
        return np.pad(each, ((0, 0), (0, 4 - bits // 8))).view("<u4").ravel()
    each = np.unpackbits(np.frombuffer(data, np.uint8), count=n * bits, bitorder="little").reshape(n, bits)
    return np.packbits(np.pad(each, ((0, 0), (0, 32 - bits))), axis=1, bitorder="little").view("<u4").ravel()


class TokenWriter:
    """Writes one file; holds a block of ids and 16 bytes per document."""

    def __init__(self, folder: str, bits: int):
        self.name, self.out = create_file(folder, ".ids")
        self.bits, self.held, self.waiting, self.n, self.docs, self.ends = bits, [], 0, 0, [], []

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        self.held.append(ids)
        self.waiting += len(ids)
        self.n += len(ids)
        self.docs.append(doc_id)
        self.ends.append(self.n)
        if self.waiting >= BLOCK_TOKENS:
            ids = np.concatenate(self.held)
            full = len(ids) - len(ids) % BLOCK_TOKENS
            for i in range(0, full, BLOCK_TOKENS):
                self.out.write(pack(ids[i : i + BLOCK_TOKENS], self.bits))
            self.held, self.waiting = [ids[full:]], len(ids) - full

    def close(self) -> None:
        self.out.write(pack(np.concatenate([np.zeros(0, np.uint32), *self.held]), self.bits))
        index_at = self.out.tell()
        table = pa.table({"doc_id": pa.array(self.docs, pa.int64()), "end": pa.array(self.ends, pa.int64())})
        with pa.ipc.new_stream(self.out, table.schema) as index:
            index.write_table(table)
        self.out.write(np.array([self.bits, BLOCK_TOKENS, self.n, index_at, MAGIC], "<u8").tobytes())
        self.out.close()


class TokenReader:
    """Reads any range of ids of a file, touching only the blocks that hold it."""

    def __init__(self, folder: str, name: str):
        self.file = open_file(folder, name)
        size = self.file.size()
        self.bits, self.block, self.n, index_at, magic = map(int, np.frombuffer(self.file.read_at(40, size - 40), "<u8"))
        if magic != MAGIC:
            raise ValueError(f"{name} is not a token file")
        self.docs = pa.ipc.open_stream(self.file.read_at(size - 40 - index_at, index_at)).read_all()
        self.loaded: tuple[int, np.ndarray] = (-1, np.zeros(0, np.uint32))

    def _block(self, i: int) -> np.ndarray:
        if self.loaded[0] != i:
            n = min(self.block, self.n - i * self.block)
            data = self.file.read_at((n * self.bits + 7) // 8, i * self.block * self.bits // 8)
            self.loaded = i, unpack(data, self.bits, n)
        return self.loaded[1]

    def tokens(self, start: int, end: int) -> Iterator[np.ndarray]:
        """The ids from ``start`` to ``end``, block by block."""
        while start < end:
            i = start // self.block
            stop = min(end, (i + 1) * self.block)
            yield self._block(i)[start - i * self.block : stop - i * self.block]
            start = stop


def write_token_files(docs: DataFrame, folder: str, tokenizer_path: str, end_id: int = END_ID) -> DataFrame:
    """Write every text's ids and ``end_id`` to files in ``folder``, in ascending doc_id order.

    Returns the finished files in order: ``name, n_tokens, start`` (ids in the
    files before it). Null texts are empty; null doc_ids come first and rows of
    one doc_id in the order of their texts. An empty table gives no file.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = file.read()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(definition)
        bits = max(end_id, encoder.tokenizer.get_vocab_size() - 1).bit_length()
        writer, part = None, 0
        for batch in slices(batches):
            part = batch.column("part")[0].as_py()
            writer = writer or TokenWriter(folder, bits)
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True):
                writer.add(doc_id, np.append(encoder.encode(text or ""), np.uint32(end_id)))
        if writer:
            writer.close()
            yield pa.RecordBatch.from_pydict({"part": pa.array([part], pa.int32()), "name": [writer.name], "n_tokens": pa.array([writer.n], pa.int64())})

    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    ordered = docs.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text").withColumn("part", F.spark_partition_id())
    files = materialise(ordered.mapInArrow(run, "part int, name string, n_tokens long"), "token-files")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per file
    return files.select("name", "n_tokens", F.coalesce(F.sum("n_tokens").over(before), F.lit(0)).alias("start"))


def read_token_files(files: DataFrame, folder: str) -> DataFrame:
    """Every document of the listed files: ``doc_id, start, n_tokens, ids_crc32``.

    ``start`` counts the ids of all documents before it; the checksum covers
    the ids as little-endian unsigned 32-bit integers.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for row in (r for b in batches for r in b.to_pylist()):
            reader = TokenReader(folder, row["name"])
            ends = reader.docs.column("end").to_numpy()
            starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)
            sums = np.zeros(len(ends), np.int64)
            for i, (start, end) in enumerate(zip(starts.tolist(), ends.tolist(), strict=True)):
                for ids in reader.tokens(start, end):
                    sums[i] = zlib.crc32(ids.tobytes(), int(sums[i]))
            columns = [reader.docs.column("doc_id").combine_chunks(), pa.array(starts + row["start"]), pa.array(ends - starts), pa.array(sums)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "n_tokens", "ids_crc32"])

    # A given number of partitions stays: few small rows would else be put into one task.
    return files.repartition(max(1, files.count())).mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_file_index(spark: SparkSession, data_dir: str, tokenizer_path: str | None = None) -> DataFrame:
    """Position, length and checksum of every document's ids, read back from the files written for the corpus."""
    tokenizer_path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    folder = new_folder(spark, "tokens")
    files = write_token_files(read_table(spark, data_dir, "documents"), folder, tokenizer_path)
    return read_token_files(files, folder)
