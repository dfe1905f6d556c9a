"""Token ids in files of fixed-width bit-packed integers.

Every id takes the fewest bits that hold the vocabulary. A file is a run of blocks,
each starting at a whole byte, followed by an index and a trailer:

    blocks        BLOCK_TOKENS ids each (the last may be shorter), lowest bit first
    block offsets int64 per block, and one for the end
    document ids  int64 per document
    token starts  int64 per document, and one for the end
    trailer       magic "BITIDS01", then int64: bits per id, tokens, documents, blocks

So any document is found from the index, and only the blocks it lies in are read and
unpacked, in whole numpy arrays. All integers are little-endian.

Files are written by the tasks that encode the texts, to the cluster's shared folder;
a file counts once the table of files, which Spark commits, names it.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lendscope.llm.rows import stored, table
from lendscope.llm.tokens import encoder_for, tokenizer_path
from lendscope.session import job_dir

MAGIC = b"BITIDS01"
BLOCK_TOKENS = 65_536
END_ID = 2
_TRAILER = len(MAGIC) + 4 * 8


def pack_bits(ids: np.ndarray, bits: int) -> bytes:
    """Ids as ``bits``-wide integers one after another, lowest bit first."""
    if bits == 16:
        return ids.astype("<u2").tobytes()
    wide = (ids.astype(np.uint32)[:, None] >> np.arange(bits, dtype=np.uint32)) & 1
    return np.packbits(wide.astype(np.uint8), bitorder="little").tobytes()


def unpack_bits(data: bytes, bits: int, count: int) -> np.ndarray:
    if bits == 16:
        return np.frombuffer(data, "<u2", count).astype("<u4")
    wide = np.unpackbits(np.frombuffer(data, np.uint8), count=count * bits, bitorder="little").reshape(count, bits)
    return (wide.astype("<u4") << np.arange(bits, dtype=np.uint32)).sum(axis=1, dtype=np.uint32).astype("<u4")


class BitFileWriter:
    """Writes documents one by one, holding one block and the index in memory."""

    def __init__(self, stream, bits: int, block_tokens: int = BLOCK_TOKENS):
        self._stream, self._bits, self._block = stream, bits, block_tokens
        self._waiting: list[np.ndarray] = []
        self._held = self.tokens = self._at = 0
        self._offsets, self._ids, self._starts = [0], [], [0]

    def add(self, doc_id: int, ids: np.ndarray) -> None:
        self._ids.append(doc_id)
        self.tokens += len(ids)
        self._starts.append(self.tokens)
        self._waiting.append(ids)
        self._held += len(ids)
        if self._held >= self._block:
            held = np.concatenate(self._waiting)
            whole = len(held) - len(held) % self._block
            for begin in range(0, whole, self._block):
                self._write(held[begin:begin + self._block])
            self._waiting, self._held = [held[whole:]], len(held) - whole

    def _write(self, ids: np.ndarray) -> None:
        data = pack_bits(ids, self._bits)
        self._stream.write(data)
        self._at += len(data)
        self._offsets.append(self._at)

    def close(self) -> None:
        if self._held:
            self._write(np.concatenate(self._waiting))
        for numbers in (self._offsets, self._ids, self._starts):
            self._stream.write(np.array(numbers, "<i8").tobytes())
        counts = [self._bits, self.tokens, len(self._ids), len(self._offsets) - 1]
        self._stream.write(MAGIC + np.array(counts, "<i8").tobytes())


class BitFile:
    """Random access to the documents of one file."""

    def __init__(self, source, block_tokens: int = BLOCK_TOKENS):
        self._source, self._block = source, block_tokens
        size = source.size()
        trailer = source.read_at(_TRAILER, size - _TRAILER)
        if trailer[:len(MAGIC)] != MAGIC:
            raise ValueError("not a bit-packed token file")
        self.bits, self.tokens, documents, blocks = np.frombuffer(trailer, "<i8", offset=len(MAGIC)).tolist()
        length = 8 * (blocks + 1 + documents + documents + 1)
        index = np.frombuffer(source.read_at(length, size - _TRAILER - length), "<i8")
        self._offsets, self.ids, self.starts = np.split(index, [blocks + 1, blocks + 1 + documents])

    def __len__(self) -> int:
        return len(self.ids)

    def tokens_between(self, start: int, stop: int) -> np.ndarray:
        """Ids from token ``start`` up to ``stop``, from the blocks that hold them."""
        if stop <= start:
            return np.empty(0, "<u4")
        first, last = start // self._block, (stop - 1) // self._block
        begin, end = int(self._offsets[first]), int(self._offsets[last + 1])
        data = self._source.read_at(end - begin, begin)
        # Blocks fill whole bytes, so neighbouring ones unpack as one run.
        ids = unpack_bits(data, self.bits, min((last + 1) * self._block, self.tokens) - first * self._block)
        return ids[start - first * self._block:stop - first * self._block]

    def document(self, i: int) -> np.ndarray:
        return self.tokens_between(int(self.starts[i]), int(self.starts[i + 1]))

    def documents(self, read_tokens: int = 16 * BLOCK_TOKENS) -> Iterator[np.ndarray]:
        """All documents in order, reading many small ones at a time."""
        i = 0
        while i < len(self):
            stop = max(i + 1, int(np.searchsorted(self.starts, self.starts[i] + read_tokens, "right")) - 1)
            base = int(self.starts[i])
            ids = self.tokens_between(base, int(self.starts[stop]))
            for k in range(i, stop):
                yield ids[self.starts[k] - base:self.starts[k + 1] - base]
            i = stop


def _filesystem(folder: str):
    from pyarrow import fs

    return fs.FileSystem.from_uri(folder)


def write_token_files(docs: DataFrame, tokenizer_file: str, end_id: int, folder: str, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """Encode all texts into files under ``folder``, in ascending order of ids.

    Returns the stored table of files: part (their order), file, documents, tokens. Rows
    without an id are left out, since the files find documents by id; NULL texts are
    empty; repeated ids stand next to each other, an empty table gives no file.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        encoder = encoder_for(tokenizer_file)
        bits = max(1, int(max(encoder.vocabulary_size - 1, end_id)).bit_length())
        end, writer, stream = int(end_id).to_bytes(4, "little"), None, None
        system, root = _filesystem(folder)
        part = TaskContext.get().partitionId()
        name = f"part-{part:06d}-{uuid4().hex}.bits"
        documents = 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                if writer is None:
                    system.create_dir(root, recursive=True)
                    stream = system.open_output_stream(f"{root}/{name}")
                    writer = BitFileWriter(stream, bits)
                writer.add(doc_id, np.frombuffer(encoder.encode(text.as_py()) + end, "<u4"))
                documents += 1
        if writer is not None:
            writer.close()
            stream.close()
            yield pa.RecordBatch.from_arrays(
                [pa.array([part], pa.int32()), pa.array([name]), pa.array([documents], pa.int64()),
                 pa.array([writer.tokens], pa.int64())], ["part", "file", "documents", "tokens"])

    ordered = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).alias("text")).filter(
        "id is not null").repartitionByRange("id").sortWithinPartitions("id", "text")
    return stored(ordered.mapInArrow(write, "part int, file string, documents bigint, tokens bigint"), "token-files")


def read_token_files(files: DataFrame, folder: str, id_col: str = "doc_id") -> DataFrame:
    """One row per document in the files: ``id_col``, start, n_tokens, ids_crc32."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = _filesystem(folder)
        for batch in batches:
            for name, before in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                with system.open_input_file(f"{root}/{name}") as source:
                    file = BitFile(source)
                    crc = np.fromiter((zlib.crc32(np.ascontiguousarray(ids)) for ids in file.documents()),
                                      np.int64, len(file))
                    whole = pa.RecordBatch.from_arrays(
                        [pa.array(file.ids), pa.array(file.starts[:-1] + before), pa.array(np.diff(file.starts)),
                         pa.array(crc)], [id_col, "start", "n_tokens", "ids_crc32"])
                yield from (whole.slice(i, 10_000) for i in range(0, len(file), 10_000))

    # One small row per file, whatever it holds, so one window over all of them is in order.
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.select("file", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("before"))
    return placed.repartition(max(1, files.count()), "file").mapInArrow(
        read, f"{id_col} bigint, start bigint, n_tokens bigint, ids_crc32 bigint")


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as bit-packed token files and list every document as read from them."""
    folder = job_dir(spark, "bit-files")
    files = write_token_files(table(spark, data_dir, "documents"), tokenizer_path("byte_bpe_50k.json"), END_ID, folder)
    return read_token_files(files, folder)
