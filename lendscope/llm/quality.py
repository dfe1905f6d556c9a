"""Text quality by naive Bayes support vectors.

A text becomes the set of its word n-grams (one and two words, hashed), plus marks for how
much of it repeats. Every n-gram is weighted by its log-count ratio between good and bad
training texts, counted over all of them. A linear hinge-loss model on the weighted
indicators is then fitted by dual coordinate descent on a bounded sample of the training
texts, and a second such sample turns its margins into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.llm.rows import stored, table

#: Hashed n-grams; the marks for repetition come after them.
BUCKETS = 1 << 18
REPEAT_MARKS = 5
FEATURES = BUCKETS + REPEAT_MARKS
#: Run of words that counts as repetition when it comes again.
REPEAT_WORDS = 4
#: Most labelled documents that training uses at all; all of them count towards the ratios.
LABELLED_ROWS = 20_000
#: Most training texts the model is fitted on; as many again, at most, set its probabilities.
FIT_ROWS = 4000
THRESHOLD = 0.3


def features(text: bytes) -> np.ndarray:
    """Sorted distinct feature numbers of a UTF-8 text; an empty text has none."""
    import re

    from xxhash import xxh64_intdigest

    # Words, and runs of other signs; letters beyond ASCII count as letters.
    tokens = re.findall(rb"[A-Za-z0-9\x80-\xff]+|[^A-Za-z0-9\x80-\xff\s]+", text)
    if not tokens:
        return np.empty(0, np.int32)
    ones = np.fromiter(map(xxh64_intdigest, tokens), np.uint64, len(tokens))
    follow = np.uint64(0x9E3779B97F4A7C15)
    twos = (ones[:-1] * follow + ones[1:]) * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(20)
    found = np.unique(np.concatenate((ones, twos)) % np.uint64(BUCKETS)).astype(np.int32)
    runs = ones[:max(0, len(ones) - REPEAT_WORDS + 1)]
    for k in range(1, REPEAT_WORDS):
        runs = runs * follow + ones[k:k + len(runs)]
    again = 1 - len(np.unique(runs)) / len(runs) if len(runs) else 0.0
    mark = int(np.searchsorted([0.02, 0.1, 0.3, 0.6], again, "right"))
    return np.append(found, np.int32(BUCKETS + mark))


def log_count_ratios(good: np.ndarray, bad: np.ndarray, smoothing: float = 1.0) -> np.ndarray:
    """log of how much more often each feature is found in good texts than in bad ones."""
    p, q = good + smoothing, bad + smoothing
    return np.log((p / p.sum()) / (q / q.sum()))


def fit_hinge(rows: list[np.ndarray], signs: np.ndarray, ratios: np.ndarray, cost: float = 1.0,
              passes: int = 12, seed: int = 7) -> tuple[np.ndarray, float]:
    """Weights and bias of the L2-regularised hinge-loss model on ``ratios``-weighted indicators.

    Solves the dual problem one example at a time. Rows are scaled to unit length, and the
    rarer class's errors cost more, so that both classes weigh the same.
    """
    scaled = [ratios[r] / max(float(np.linalg.norm(ratios[r])), 1e-9) for r in rows]
    share = np.array([np.mean(signs == s) for s in signs]) if len(signs) < 2 else np.where(
        signs > 0, np.mean(signs > 0), np.mean(signs < 0))
    upper = cost * 0.5 / share
    weights, bias, alpha = np.zeros(len(ratios)), 0.0, np.zeros(len(rows))
    order = np.random.default_rng(seed)
    for _ in range(passes):
        for i in order.permutation(len(rows)):
            r, x, y = rows[i], scaled[i], signs[i]
            gradient = y * (weights[r] @ x + bias) - 1
            # Every row has squared length 1, and 1 more for the bias.
            new = min(max(alpha[i] - gradient / (float(x @ x) + 1), 0.0), upper[i])
            if new != alpha[i]:
                change = (new - alpha[i]) * y
                weights[r] += change * x
                bias += change
                alpha[i] = new
    return weights, bias


def fit_sigmoid(margins: np.ndarray, labels: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and offset that turn margins into probabilities (damped Newton steps)."""
    x = np.column_stack((margins, np.ones(len(margins))))
    line = np.zeros(2)
    # Targets a little inside 0 and 1 keep the slope finite when the classes separate.
    good, bad = labels.sum(), len(labels) - labels.sum()
    target = np.where(labels == 1, (good + 1) / (good + 2), 1 / (bad + 2))
    loss = lambda w: float(np.sum(np.logaddexp(0, x @ w) - target * (x @ w)))
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ line, -500, 500)))
        step = np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + 1e-6 * np.eye(2), x.T @ (p - target))
        size = 1.0
        while size > 1e-6 and loss(line - size * step) > loss(line):
            size /= 2
        line = line - size * step
        if size * np.abs(step).max() < 1e-8:
            break
    return float(line[0]), float(line[1])


@dataclass(frozen=True)
class QualityModel:
    ratios: np.ndarray
    weights: np.ndarray
    bias: float
    slope: float
    offset: float

    def margin(self, found: np.ndarray) -> float:
        r = self.ratios[found]
        return float(self.weights[found] @ r) / max(float(np.linalg.norm(r)), 1e-9) + self.bias

    def score(self, text: bytes) -> float:
        """Probability that a text is of good quality."""
        return float(1 / (1 + np.exp(-np.clip(self.slope * self.margin(features(text)) + self.offset, -500, 500))))


def _binary(text_col: str):
    return F.coalesce(F.col(text_col), F.lit("")).cast("binary")


def fit_quality(labelled: DataFrame, text_col: str = "text", label_col: str = "quality",
                fit_rows: int = FIT_ROWS) -> QualityModel:
    """Fit on rows with a text and a label of 0 or 1; rows with another label are left out.

    All rows count towards the n-gram ratios. Of the 2 x ``fit_rows`` rows that come first in
    the order of their texts' hashes, half fit the model and half its probabilities.
    With one class only, every text gets that class's share with a little doubt.
    """
    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [features(t.as_py()).tobytes() for t in batch.column(2)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(found, pa.binary())],
                                             ["place", "label", "found"])

    rows = stored(
        labelled.filter(F.col(label_col).isin(0, 1)).select(
            F.xxhash64(F.coalesce(F.col(text_col), F.lit(""))).alias("place"), F.col(label_col).cast("int").alias("label"),
            _binary(text_col).alias("text"),
        ).mapInArrow(extract, "place bigint, label int, found binary"), "quality-features")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, FEATURES), np.int64)
        for batch in batches:
            for label, found in zip(batch.column(0).to_pylist(), batch.column(1)):
                counts[label, np.frombuffer(found.as_py(), np.int32)] += 1
        used = np.flatnonzero(counts.sum(axis=0))
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(counts[0, used]), pa.array(counts[1, used])],
                                         ["feature", "bad", "good"])

    counts = np.zeros((2, FEATURES))
    # At most FEATURES rows come back, however many texts there are.
    for batch in rows.select("label", "found").mapInArrow(count, "feature bigint, bad bigint, good bigint").groupBy(
            "feature").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good")).toArrow().to_batches():
        counts[:, batch.column(0).to_numpy()] = batch.column(1).to_numpy(), batch.column(2).to_numpy()

    # The order is settled on the short column alone; only the chosen rows come with their features.
    last = rows.select("place").orderBy("place").limit(2 * fit_rows).agg(F.max("place")).first()[0]
    sample = rows.filter(F.col("place") <= F.lit(last)).limit(2 * fit_rows).collect()
    sample.sort(key=lambda r: (r.place, r.label))
    found = [np.frombuffer(r.found, np.int32) for r in sample]
    labels = np.array([r.label for r in sample])
    ratios = log_count_ratios(counts[1], counts[0])
    # Every other row fits the model, the rest its probabilities.
    fit, check = (slice(0, None, 2), slice(1, None, 2))
    if len(set(labels[fit])) < 2 or len(set(labels[check])) < 2:
        share = (labels.sum() + 1) / (len(labels) + 2)
        return QualityModel(ratios, np.zeros(FEATURES), 0.0, 1.0, float(np.log(share / (1 - share))))
    weights, bias = fit_hinge(found[fit], np.where(labels[fit] == 1, 1.0, -1.0), ratios)
    model = QualityModel(ratios, weights, bias, 1.0, 0.0)
    slope, offset = fit_sigmoid(np.array([model.margin(f) for f in found[check]]), labels[check])
    return QualityModel(ratios, weights, bias, slope, offset)


def with_scores(docs: DataFrame, model: QualityModel, score_col: str = "score", text_col: str = "text") -> DataFrame:
    """``docs`` with the quality score of each text; a column of that name is replaced.
    NULL and empty texts get the score of a text without n-grams."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(texts):
        import pandas as pd

        return pd.Series([shared.value.score(t) for t in texts], dtype="float64")

    return docs.withColumn(score_col, score(_binary(text_col)))


def held_out(id_col: str):
    """Every fifth id by checksum is kept for measuring and never learned from."""
    return F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit(""))) % 5 == 0


def fit_on_labels(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit on documents that have a quality label and are not held out, LABELLED_ROWS at most,
    chosen by a hash of their ids."""
    known = labels.select(F.col("doc_id").alias("_labelled"), F.col("quality").alias("_quality")).filter(
        ~held_out("_labelled") & F.col("_quality").isin(0, 1)).orderBy(
        F.xxhash64("_labelled"), "_labelled", "_quality").limit(LABELLED_ROWS)
    learned = docs.filter(~held_out("doc_id")).select("doc_id", "text").join(
        # Bounded by LABELLED_ROWS, so the texts stay where they are.
        F.broadcast(known), F.col("doc_id") == F.col("_labelled"))
    return fit_quality(learned, label_col="_quality")


def drop_low_quality(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The documents that score at least ``threshold``, with all their columns."""
    scored = with_scores(docs, fit_on_labels(docs, labels), "_quality_score")
    return scored.filter(F.col("_quality_score") >= threshold).select(*docs.columns)


def scored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document of the corpus."""
    docs = table(spark, data_dir, "documents")
    model = fit_on_labels(docs, table(spark, data_dir, "labels"))
    scored = with_scores(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
