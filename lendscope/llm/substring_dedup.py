"""Removing passages that repeat an earlier document, by level-wise doubling.

A window of ``window`` words can only repeat if the half-length windows in it do. So the
first level looks at half-length windows alone, and of those only at the one with the
smallest hash in every full window: equal windows pick equal ones, so none is missed.
Windows around a repeated half are extended to full length in the second level, and
those that also start in a document with a smaller id are removed. Exact copies of a
whole document are settled before, one of them standing for all.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.llm.rows import TEXT_KEY, stored, table, text_key

WINDOW = 50
_LAST = 2**63 - 1


def _mixed(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Hashes of two runs of words joined in this order."""
    x = a * np.uint64(0x9E3779B97F4A7C15) ^ (b + np.uint64(0x632BE59BD9B4E019))
    x ^= x >> np.uint64(31)
    x *= np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def _doubled(values: np.ndarray, length: int, combine) -> np.ndarray:
    """``combine`` over every run of ``length`` values, by doubling the run's length.
    The last step joins two overlapping runs, so any length can be reached."""
    reached = 1
    while reached < length:
        step = min(reached, length - reached)
        values = combine(values[:-step], values[step:]) if len(values) > step else values[:0]
        reached += step
    return values


def _word_hashes(words: list[bytes], seed: int = 0) -> np.ndarray:
    from xxhash import xxh64_intdigest

    return np.fromiter((xxh64_intdigest(w, seed) for w in words), np.uint64, len(words))


def _anchors(words: list[bytes], window: int) -> np.ndarray:
    """For every window, the smallest hash of the half-length windows in it."""
    half = (window + 1) // 2
    halves = _doubled(_word_hashes(words), half, _mixed)
    return _doubled(halves, window - half + 1, np.minimum).view(np.int64)


def _summaries(docs: DataFrame, window: int) -> DataFrame:
    """(id, place, key, n_words, words_sha256, anchors) per row."""
    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, digests, anchors = [], [], []
            for text in batch.column(3):
                words = text.as_py().split()
                counts.append(len(words))
                digests.append(sha256(b" ".join(words)).hexdigest())
                anchors.append(np.unique(_anchors(words, window)) if len(words) >= window else np.empty(0, np.int64))
            offsets = np.concatenate(([0], np.cumsum([len(a) for a in anchors]))).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), batch.column(2), pa.array(counts, pa.int64()), pa.array(digests),
                 pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(anchors)))],
                ["id", "place", TEXT_KEY, "n_words", "words_sha256", "anchors"])

    return docs.mapInArrow(summarise, f"id {docs.schema['id'].dataType.simpleString()}, place bigint, "
                                      f"{TEXT_KEY} bigint, n_words bigint, words_sha256 string, anchors array<bigint>")


def _windows(candidates: DataFrame, window: int) -> DataFrame:
    """(place, words_sha256, at, hash, check) of every window around a repeated anchor."""
    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for place, digest, text, repeated in zip(*(batch.column(i) for i in range(4))):
                words = text.as_py().split()
                at = np.flatnonzero(np.isin(_anchors(words, window), repeated.values.to_numpy()))
                # A second, independent hash makes equal hashes of different windows impossible in practice.
                hashes = _doubled(_word_hashes(words), window, _mixed).view(np.int64)[at]
                checks = _doubled(_word_hashes(words, 1), window, _mixed).astype(np.uint32).view(np.int32)[at]
                for i in range(0, len(at), 50_000):
                    part = slice(i, i + 50_000)
                    n = len(at[part])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(n, place.as_py())), pa.array([digest.as_py()] * n),
                         pa.array(at[part].astype(np.int32)), pa.array(hashes[part]), pa.array(checks[part])],
                        ["place", "words_sha256", "at", "hash", "check"])

    return candidates.select("place", "words_sha256", "text", "repeated").mapInArrow(
        extend, "place bigint, words_sha256 string, at int, hash bigint, check int")


def _without(candidates: DataFrame, window: int) -> DataFrame:
    """(words_sha256, n_removed, kept_sha256) after removing the windows that start at ``at``."""
    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            removed, digests = [], []
            for text, at in zip(batch.column(1), batch.column(2)):
                words = text.as_py().split()
                edges = np.zeros(len(words) + 1, np.int64)
                starts = at.values.to_numpy()
                np.add.at(edges, starts, 1)
                np.add.at(edges, starts + window, -1)
                kept = np.cumsum(edges[:-1]) == 0
                removed.append(len(words) - int(kept.sum()))
                digests.append(sha256(b" ".join([w for w, k in zip(words, kept.tolist()) if k])).hexdigest())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(removed, pa.int64()), pa.array(digests)],
                                             ["words_sha256", "n_removed", "kept_sha256"])

    return candidates.select("words_sha256", "text", "starts").mapInArrow(
        remove, "words_sha256 string, n_removed bigint, kept_sha256 string")


def repeated_passages(docs: DataFrame, window: int = WINDOW, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """One row per input row: ``id_col``, n_words, n_removed, kept_sha256.

    A word is removed when a window that covers it has the same words as a window of a row
    with a smaller id. Ids are integers; a NULL id counts as larger than any other. Repeated
    rows give repeated results, since none has the smaller id; NULL texts are empty.
    """
    source = docs.select(
        F.col(id_col).alias("id"), F.coalesce(F.col(id_col).cast("bigint"), F.lit(_LAST)).alias("place"),
        text_key(F.col(text_col)).alias(TEXT_KEY), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
    rows = stored(_summaries(source, window), "passage-anchors")

    # Equal word sequences: the row with the smallest id stands for all.
    first = stored(rows.groupBy("words_sha256").agg(
        F.min(F.struct("place", TEXT_KEY)).alias("f")).select("words_sha256", "f.*"), "first-copies")
    single = rows.filter(F.size("anchors") > 0).select("words_sha256", "place", TEXT_KEY, "anchors").join(
        first, ["words_sha256", "place", TEXT_KEY], "left_semi").select(
        "words_sha256", "place", TEXT_KEY, F.explode("anchors").alias("anchor"))

    # First level: half-length windows that start in more than one document.
    # Stored, like the earliest places below: a join that still has to aggregate one side can't split
    # the places of a very common window.
    shared = stored(single.groupBy("anchor").agg(F.min("place").alias("a"), F.max("place").alias("b")).filter("a < b"),
                    "shared-anchors")
    alive = single.join(shared.select("anchor"), "anchor").groupBy("words_sha256", "place", TEXT_KEY).agg(
        F.collect_set("anchor").alias("repeated"))
    candidates = stored(source.select("place", TEXT_KEY, "text").join(alive, ["place", TEXT_KEY]).select(
        "words_sha256", "place", "text", "repeated"), "passage-candidates")

    # Second level: full windows around them.
    windows = stored(_windows(candidates, window), "passage-windows")
    earliest = stored(windows.groupBy("hash", "check").agg(F.min("place").alias("a"), F.max("place").alias("b")).filter(
        "a < b").select("hash", "check", "a"), "first-windows")
    starts = windows.join(earliest, ["hash", "check"]).filter("a < place").groupBy("words_sha256").agg(
        F.collect_set("at").alias("starts"))
    changed = _without(candidates.join(starts, "words_sha256"), window).dropDuplicates(["words_sha256"])

    copy = (F.col("place") > F.col("first")) & (F.col("n_words") >= window)
    settled = first.join(changed, "words_sha256", "left").withColumnRenamed("place", "first").drop(TEXT_KEY)
    return rows.drop("anchors").join(settled, "words_sha256").select(
        F.col("id").alias(id_col), "n_words",
        F.when(copy, F.col("n_words")).otherwise(F.coalesce("n_removed", F.lit(0))).alias("n_removed"),
        F.when(copy, F.sha2(F.lit(""), 256)).otherwise(F.coalesce("kept_sha256", "words_sha256")).alias("kept_sha256"))


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stays of every document of the corpus once repeated 50-word passages are removed."""
    return repeated_passages(table(spark, data_dir, "documents"))
