"""Preprocessing fitted on training rows: median fill and robust scaling for numbers,
mode fill and one-hot slots for categories.

* numeric: fill NULL with the exact median; scale = IQR of the filled values
  (75th minus 25th percentile, linear interpolation), or 1 when the IQR is 0;
  output (value - median) / scale.
* categorical: fill NULL with the mode (most frequent, smallest on ties); one
  slot per sorted training value; a value never seen in training gives zeros.
* a column with no value in training is dropped and recorded as such.

Fitting needs per-column statistics only: one value-count aggregation over the
training rows, then exact quantiles by bucketed running counts, sorted once for all training sets. The fitted
statistics (a few numbers and vocabularies per column) are the only thing that
reaches the driver. The transform is one projection of built-in expressions.
"""

from __future__ import annotations

import json

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import keyword_only
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from lendscope.operators import profile as prof
from lendscope.operators.ordered import middle_of_ranked, quantiles_of_ranked, running_sums


#: Names the training set of all rows; training set ``f`` has all rows but those of fold ``f``.
ALL_ROWS = -1


def fit_statistics(df: DataFrame, numeric: list[str], categorical: list[str], fold_col: str | None = None,
                   folds: int = 0, bins: int = 1) -> DataFrame:
    """One row per training set and feature: training_set, feature, position, kind, dropped, median, scale, mode,
    vocabulary, and edges, the upper ends of up to ``bins`` bins of about as many rows each.

    Numbers are counted and sorted once, with one count per training set beside each value.
    """
    spark = df.sparkSession
    by = ["training_set", "column_name"]
    sets = [ALL_ROWS, *range(folds)]
    fold = F.col(fold_col).cast("int") if folds else F.lit(ALL_ROWS)
    names = spark.createDataFrame(
        [(s, c, i, "numeric" if i < len(numeric) else "categorical") for s in sets
         for i, c in enumerate(numeric + categorical)],
        "training_set int, column_name string, position int, kind string",
    )
    out = names
    if numeric:
        out = out.join(_number_statistics(df, numeric, fold, sets, bins), ["training_set", "position"], "left")
    else:
        out = out.select("*", *[F.lit(None).cast("double").alias(c) for c in ("median", "scale")],
                         F.lit(None).cast("array<double>").alias("edges"))
    if categorical:
        learns = F.array_compact(F.array(F.lit(ALL_ROWS), *[F.when(F.col("table_name") != s, F.lit(s)) for s in sets[1:]]))
        counts = prof.value_counts_by(df, fold, categorical).filter(F.col("txt").isNotNull()).select(
            "*", F.explode(learns).alias("training_set")).groupBy(*by, "txt").agg(F.sum("n").alias("n"))
        out = out.join(counts.groupBy(*by).agg(
            F.min_by(F.col("txt"), F.struct(-F.col("n"), F.col("txt"))).alias("mode"),
            F.sort_array(F.collect_list("txt")).alias("vocabulary"),
        ), by, "left")
    else:
        out = out.select("*", F.lit(None).cast("string").alias("mode"), F.lit(None).cast("array<string>").alias("vocabulary"))
    dropped = F.when(F.col("kind") == "numeric", F.col("median").isNull()).otherwise(F.col("mode").isNull())
    return out.select(
        "training_set", F.col("column_name").alias("feature"), "position", "kind", dropped.alias("dropped"),
        "median", "scale", "mode", "vocabulary", "edges",
    )


def _number_statistics(df: DataFrame, numeric: list[str], fold: Column, sets: list[int], bins: int) -> DataFrame:
    """training_set, position, median, scale and edges of every number column with a value in the training set."""
    by = ["training_set", "position"]
    learns = [F.lit(True) if s == ALL_ROWS else F.col("fold") != s for s in sets]
    weights = [f"n{i}" for i in range(len(sets))]
    rows = df.select(fold.alias("fold"), *numeric)
    sizes = rows.agg(*[F.count(F.when(used, F.lit(1))) for used in learns]).first()
    cells = F.posexplode(F.array(*[F.col(c).cast("double") for c in numeric])).alias("position", "v")
    counts = rows.select("fold", cells).filter(F.col("v").isNotNull()).groupBy("position", "v").agg(
        *[F.count(F.when(used, F.lit(1))).alias(w) for used, w in zip(learns, weights)])
    each = F.explode(F.array(*[
        F.struct(F.lit(s).alias("training_set"), F.lit(size).cast("bigint").alias("rows"), F.col(w).alias("n"),
                 F.col(f"cum_{w}").alias("cum_n"), F.col(f"total_{w}").alias("total_n"))
        for s, size, w in zip(sets, sizes, weights)])).alias("s")
    ranked = running_sums(counts, ["position"], "v", weights).select("position", "v", each).select(
        "position", "v", "s.*").filter(F.col("n") > 0)

    middle = middle_of_ranked(ranked, by, "v", "n", F.count(F.lit(1)).alias("distinct"), F.max("total_n").alias("total_n"),
                              F.max("rows").alias("rows"))
    # Filling NULLs with the median adds that many copies of it before the quartiles. Where it is no value of its own,
    # it lies between the two middle ones, each half of the values on its side.
    copies = F.col("rows") - F.col("total_n")
    own = (copies > 0) & (F.col("median") != F.col("lower")) & (F.col("median") != F.col("upper"))
    middle = middle.select(*by, "median", "total_n", copies.alias("copies"), own.alias("own"),
                           (F.col("distinct") + own.cast("int")).alias("distinct")).checkpoint(eager=True)
    stretched = ranked.drop("rows", "total_n").join(F.broadcast(middle), by).select(
        *by, "v", "distinct",
        (F.col("n") + F.when(F.col("v") == F.col("median"), F.col("copies")).otherwise(0)).alias("n"),
        (F.col("cum_n") + F.when(F.col("v") >= F.col("median"), F.col("copies")).otherwise(0)).alias("cum_n"),
        (F.col("total_n") + F.col("copies")).alias("total_n"))
    filled = stretched.unionByName(middle.filter("own").select(
        *by, F.col("median").alias("v"), "distinct", F.col("copies").alias("n"),
        (F.expr("total_n div 2") + F.col("copies")).alias("cum_n"), (F.col("total_n") + F.col("copies")).alias("total_n")))
    quart = quantiles_of_ranked(filled, by, "v", "n", {"p25": 0.25, "p75": 0.75})
    # Few distinct values each have a bin of their own.
    place = F.when(F.col("distinct") <= bins, F.col("v")).otherwise(
        F.floor((F.col("cum_n") - F.col("n")) * bins / F.col("total_n")).cast("double"))
    edges = filled.groupBy(*by, place.alias("bin")).agg(F.max("v").alias("edge")).groupBy(*by).agg(
        F.sort_array(F.collect_list("edge")).alias("edges"))
    spread = F.col("p75") - F.col("p25")
    return middle.join(quart, by, "left").join(edges, by, "left").select(
        *by, "median", F.when(spread == 0, F.lit(1.0)).otherwise(spread).alias("scale"), "edges")


class _PreprocessParams(Params):
    statistics = Param(Params._dummy(), "statistics", "fitted statistics as JSON", TypeConverters.toString)
    numericCols = Param(Params._dummy(), "numericCols", "numeric input columns", TypeConverters.toListString)
    categoricalCols = Param(Params._dummy(), "categoricalCols", "categorical input columns",
                            TypeConverters.toListString)
    outputCol = Param(Params._dummy(), "outputCol", "output vector column", TypeConverters.toString)


class PreprocessModel(Model, _PreprocessParams, DefaultParamsReadable, DefaultParamsWritable):
    """Fitted preprocessing; ``transform`` appends a vector (and an array) of features."""

    @keyword_only
    def __init__(self, statistics: str = "[]", numericCols=None, categoricalCols=None, outputCol="features"):
        super().__init__()
        self._setDefault(statistics="[]", numericCols=[], categoricalCols=[], outputCol="features")
        self._set(**self._input_kwargs)

    def stats(self) -> list[dict]:
        return json.loads(self.getOrDefault(self.statistics))

    def slot_names(self) -> list[str]:
        names = []
        for s in self.stats():
            if s["dropped"]:
                continue
            if s["kind"] == "numeric":
                names.append(s["feature"])
            else:
                names.extend(f"{s['feature']}={v}" for v in s["vocabulary"])
        return names

    def feature_array(self) -> F.Column:
        slots = []
        stats = self.stats()
        for s in (x for x in stats if x["kind"] == "numeric" and not x["dropped"]):
            med = float(s["median"])
            slots.append((F.coalesce(F.col(s["feature"]).cast("double"), F.lit(med)) - F.lit(med)) / F.lit(float(s["scale"])))
        for s in (x for x in stats if x["kind"] == "categorical" and not x["dropped"]):
            filled = F.coalesce(F.col(s["feature"]).cast("string"), F.lit(s["mode"]))
            slots.extend((filled == F.lit(v)).cast("double") for v in s["vocabulary"])
        return F.array(*slots) if slots else F.array().cast("array<double>")

    def _transform(self, dataset: DataFrame) -> DataFrame:
        out = self.getOrDefault(self.outputCol)
        arr = self.feature_array()
        return dataset.withColumn(f"{out}_array", arr).withColumn(out, array_to_vector(F.col(f"{out}_array")))


class Encoder:
    """What ``PreprocessModel`` does, for batches inside a task. Takes the model's ``stats``."""

    def __init__(self, stats: list[dict]):
        # Slots stand in the order of ``feature_array``: numbers, then categories.
        self._stats = sorted((s for s in stats if not s["dropped"]), key=lambda s: s["kind"] != "numeric")

    def encode(self, batch: pa.RecordBatch) -> np.ndarray:
        """One row per row, one column per slot."""
        slots = []
        for s in self._stats:
            column = batch.column(s["feature"])
            if s["kind"] == "numeric":
                slots.append((column.cast(pa.float64()).fill_null(s["median"]).to_numpy() - s["median"]) / s["scale"])
            else:
                at = pd.Index(s["vocabulary"]).get_indexer(column.fill_null(s["mode"]).to_pandas())
                slots.extend((at == i).astype(np.float64) for i in range(len(s["vocabulary"])))
        return np.column_stack(slots) if slots else np.zeros((batch.num_rows, 0))


class Preprocessor(Estimator, _PreprocessParams, DefaultParamsReadable, DefaultParamsWritable):
    """Estimator of ``PreprocessModel``: statistics from the rows it is fitted on only."""

    @keyword_only
    def __init__(self, numericCols=None, categoricalCols=None, outputCol="features"):
        super().__init__()
        self._setDefault(statistics="[]", numericCols=[], categoricalCols=[], outputCol="features")
        self._set(**self._input_kwargs)

    def _fit(self, dataset: DataFrame) -> PreprocessModel:
        numeric = self.getOrDefault(self.numericCols)
        categorical = self.getOrDefault(self.categoricalCols)
        rows = fit_statistics(dataset, numeric, categorical).collect()
        return from_statistics(rows, numeric, categorical, self.getOrDefault(self.outputCol))


def from_statistics(rows: list[Row], numeric: list[str], categorical: list[str],
                    output_col: str = "features") -> PreprocessModel:
    """The preprocessing of one training set, from its rows of ``fit_statistics``."""
    wanted = {*numeric, *categorical}
    stats = [
        {
            "feature": r.feature, "kind": r.kind, "dropped": bool(r.dropped),
            "median": r.median, "scale": r.scale, "mode": r.mode,
            "vocabulary": list(r.vocabulary) if r.vocabulary is not None else None,
        }
        for r in sorted(rows, key=lambda r: r.position) if r.feature in wanted
    ]
    return PreprocessModel(statistics=json.dumps(stats), numericCols=numeric, categoricalCols=categorical,
                           outputCol=output_col)
