"""Packing documents into training sequences by hierarchical best fit.

Token pieces are dealt out to partitions of bounded size. Each partition packs its
pieces best-fit, longest first. Sequences that are nearly full are done; the others go
on as items of their own, dealt out to fewer partitions, which pack them again. The
rounds end when one partition has seen all that is left, or when no two fitted together
anywhere. Every round deals anew, so that others meet.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.llm.rows import stored, table
from lendscope.llm.tokens import encoder_for, tokenizer_path

SEQUENCE_TOKENS = 4096
END_ID = 1
#: Free tokens with which a sequence still counts as nearly full.
SLACK = 8
#: Items per partition: enough for a tight fit, little enough for one task's memory.
ITEMS_PER_TASK = 20_000


def token_pieces(docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int, id_col: str,
                 text_col: str) -> DataFrame:
    """(id, row, piece, start, length, ids_crc32) of every document cut at ``capacity`` tokens."""
    source = docs.select(F.col(id_col).alias("id"), F.monotonically_increasing_id().alias("row"),
                         F.col(text_col).alias("text"))
    end = int(end_id).to_bytes(4, "little")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = encoder_for(tokenizer_file)
        for batch in batches:
            at, piece, start, length, crc = [], [], [], [], []
            for i, text in enumerate(batch.column(2)):
                ids = memoryview(encoder.encode(text.as_py()) + end)
                for k, begin in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[begin:begin + 4 * capacity]
                    at.append(i)
                    piece.append(k)
                    start.append(begin // 4)
                    length.append(len(part) // 4)
                    crc.append(zlib.crc32(part))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(at, pa.int64())), batch.column(1).take(pa.array(at, pa.int64())),
                 pa.array(piece, pa.int32()), pa.array(start, pa.int64()), pa.array(length, pa.int64()),
                 pa.array(crc, pa.int64())], ["id", "row", "piece", "start", "length", "ids_crc32"])

    id_type = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(
        cut, f"id {id_type}, row bigint, piece int, start bigint, length bigint, ids_crc32 bigint")


def best_fit(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """The bin of each item: longest first, each into the fullest bin that it fits."""
    open_bins: list[list[int]] = [[] for _ in range(capacity + 1)]
    free_sizes = 0  # bit f is set while some bin has f tokens free
    bins, made = np.empty(len(lengths), np.int64), 0
    for item in np.argsort(-lengths, kind="stable").tolist():
        need = int(lengths[item])
        fitting = free_sizes >> need
        if fitting:
            free = need + (fitting & -fitting).bit_length() - 1
            bin_id = open_bins[free].pop()
            if not open_bins[free]:
                free_sizes ^= 1 << free
        else:
            free, bin_id, made = capacity, made, made + 1
        bins[item] = bin_id
        left = free - need
        if left:
            open_bins[left].append(bin_id)
            free_sizes |= 1 << left
    return bins


def _packed_round(items: DataFrame, tasks: int, capacity: int, deal: int) -> DataFrame:
    """One round: (length, parts) rows in, rows of fuller sequences out."""
    parts_type = items.schema["parts"].dataType.simpleString()
    schema = f"length bigint, parts {parts_type}"

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [batch for batch in batches if batch.num_rows]
        if not held:
            return
        rows = pa.Table.from_batches(held)
        lengths = rows.column("length").to_numpy()
        bins = best_fit(lengths, capacity)
        parts = rows.column("parts").combine_chunks()
        order = np.argsort(bins, kind="stable")
        counts = np.diff(parts.offsets.to_numpy())
        ordered = parts.take(pa.array(order))
        sizes = np.bincount(bins, weights=counts).astype(np.int64)
        offsets = pa.array(np.concatenate(([0], np.cumsum(sizes))).astype(np.int32))
        merged = pa.ListArray.from_arrays(offsets, ordered.flatten())
        totals = pa.array(np.bincount(bins, weights=lengths).astype(np.int64))
        yield from pa.Table.from_arrays([totals, merged], ["length", "parts"]).to_batches(max_chunksize=10_000)

    first = F.element_at("parts", 1)
    return items.repartition(tasks, F.xxhash64(first["row"], first["piece"], F.lit(deal))).mapInArrow(pack, schema)


def _places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per piece with its sequence and the tokens before it there."""
    for batch in batches:
        parts = batch.column(1)
        counts = np.diff(parts.offsets.to_numpy())
        row, piece, length = parts.flatten().flatten()
        ends = np.cumsum(length.to_numpy())
        starts = ends - length.to_numpy()
        firsts = np.cumsum(counts) - counts
        offsets = starts - np.repeat(starts[firsts], counts) if len(starts) else starts
        yield pa.RecordBatch.from_arrays(
            [row, piece, pa.array(np.repeat(batch.column(0).to_numpy(), counts)), pa.array(offsets)],
            ["row", "piece", "sequence_id", "offset"])


def pack_documents(docs: DataFrame, tokenizer_file: str, end_id: int = END_ID, capacity: int = SEQUENCE_TOKENS,
                   id_col: str = "doc_id", text_col: str = "text",
                   items_per_task: int = ITEMS_PER_TASK) -> DataFrame:
    """One row per piece: ``id_col``, piece, start, length, ids_crc32, sequence_id, offset.

    A document is its token ids and ``end_id``; only longer ones than ``capacity`` are cut.
    NULL and empty texts are documents of one token, repeated rows are packed each by
    itself, and an empty table gives an empty result.
    """
    pieces = stored(token_pieces(docs, tokenizer_file, end_id, capacity, id_col, text_col), "pieces")
    items = pieces.select("length", F.array(F.struct("row", "piece", "length")).alias("parts"))
    full = F.col("length") >= capacity - SLACK
    done, items = [items.filter(full)], items.filter(~full)
    left = items.count()
    while left:
        tasks = -(-left // items_per_task)
        packed = stored(_packed_round(items, tasks, capacity, len(done)), "packed")
        remaining = packed.filter(~full)
        count = remaining.count()
        if tasks == 1 or packed.count() == left:
            done.append(packed)
            break
        done.append(packed.filter(full))
        # What the partitions left over meets in fewer partitions in the next round.
        items, left = remaining, count
    sequences = done[0]
    for more in done[1:]:
        sequences = sequences.unionByName(more)
    placed = sequences.withColumn("sequence_id", F.monotonically_increasing_id()).select(
        "sequence_id", "parts").mapInArrow(_places, "row bigint, piece int, sequence_id bigint, offset bigint")
    return pieces.join(placed, ["row", "piece"]).select(
        F.col("id").alias(id_col), "piece", "start", "length", "ids_crc32", "sequence_id", "offset")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document of the corpus packed into sequences of at most 4096 tokens."""
    return pack_documents(table(spark, data_dir, "documents"), tokenizer_path("word_bpe_49k.json"))
