"""Splitting, preprocessing, model fitting, cross-validation and model selection.

Features are built once per job (the feature matrix, with its split and fold
columns, is checkpointed to the shared folder); preprocessing is fitted inside
every model on that model's own training rows. Models are Spark ML pipelines:
``Preprocessor`` then a classifier trained with a row-weight column. Class
weights are computed from each training set's own class counts.

All models of a cross-validation or search are fitted side by side, by ``operators.boosting`` and
``operators.logistic``.
"""

from __future__ import annotations

import json
import logging
import math
import os
import random
import time
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendscope.operators import ranking
from lendscope.operators import split as splits
from lendscope.operators.boosting import (MAX_BINS, Bins, BoostedTreesModel, ColumnCodes, TreeModelSpec,
                                          TreeSettings, encode_blocks, fit_models, to_model)
from lendscope.operators.encoding import fit_encoding
from lendscope.operators.logistic import LogisticModel, fit_logistic, probabilities
from lendscope.operators.preprocess import (ALL_ROWS, Encoder, PreprocessModel, Preprocessor, fit_statistics, from_statistics)
from lendscope.operators.shapley import TreeExplainer
from lendscope.plans.features import feature_matrix
from lendscope.session import job_dir
from lendscope.sources.tables import ID, LABEL, Tables

SEED = 42
HOLDOUT_SHARE = 0.2
FOLDS = 5
TRAIN, VALID = "train", "valid"
#: Encoded rows (one short vector each) that one task of an iterative learner passes over.
ENCODED_ROWS_PER_TASK = 50_000

log = logging.getLogger(__name__)


# --------------------------------------------------------------------------- splits


def split_table(t: Tables, seed: int = SEED, share: float = HOLDOUT_SHARE) -> DataFrame:
    return splits.stratified_split(t["application_train"], ID, LABEL, share, seed, TRAIN, VALID)


def persist_split(split: DataFrame, path: str) -> DataFrame:
    split.write.mode("errorifexists").parquet(path)
    return split.sparkSession.read.parquet(path)


def stratified_split(spark: SparkSession, data_dir: str, path: str | None = None) -> DataFrame:
    """Seeded 80/20 class-preserving split of labelled applicants, persisted as id -> split."""
    return persist_split(split_table(Tables(spark, data_dir)), path or job_dir(spark, "split"))


class SplitMismatch(RuntimeError):
    pass


def split_check(spark: SparkSession, data_dir: str, stored_path: str | None = None) -> DataFrame:
    """Recompute the split, require it to equal the stored one, and report each side."""
    t = Tables(spark, data_dir)
    recomputed = split_table(t)
    stored = spark.read.parquet(stored_path) if stored_path else persist_split(recomputed, job_dir(spark, "split"))
    differences = recomputed.exceptAll(stored).union(stored.exceptAll(recomputed)).limit(1).count()
    if differences:
        raise SplitMismatch("the recomputed split differs from the stored split")
    labelled = stored.join(t["application_train"].select(ID, LABEL), ID)
    return labelled.groupBy("split").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col(LABEL) == 1, F.lit(1))).alias("positives"),
    ).withColumn("positive_rate", F.col("positives") / F.col("rows"))


def folds_table(t: Tables, split: DataFrame | None = None, k: int = FOLDS, seed: int = SEED) -> DataFrame:
    split = split if split is not None else split_table(t)
    dev = t["application_train"].select(ID, LABEL).join(split.filter(F.col("split") == TRAIN), ID, "left_semi")
    return splits.stratified_folds(dev, ID, LABEL, k, seed)


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five shuffled class-balanced folds over the development side of the split."""
    return folds_table(Tables(spark, data_dir))


def class_counts(df: DataFrame, label: str = LABEL) -> dict[int, int]:
    return {r[0]: r[1] for r in df.groupBy(label).count().collect()}


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balanced weights per class and the positive-class weight over development rows."""
    t = Tables(spark, data_dir)
    dev = t["application_train"].join(split_table(t).filter(F.col("split") == TRAIN), ID, "left_semi")
    per = dev.groupBy(F.col(LABEL).alias("target")).agg(F.count(F.lit(1)).alias("rows"))
    # Two rows, one per class: the window spans them.
    allw = per.select(
        "*",
        F.sum("rows").over(_everything()).alias("_n"),
        F.sum(F.when(F.col("target") == 0, F.col("rows"))).over(_everything()).alias("_n0"),
        F.sum(F.when(F.col("target") == 1, F.col("rows"))).over(_everything()).alias("_n1"),
    )
    return allw.select(
        "target", "rows",
        (F.col("_n") / (F.lit(2.0) * F.col("rows"))).alias("balanced_weight"),
        F.when(F.col("target") == 1, F.when(F.col("_n1") > 0, F.coalesce(F.col("_n0"), F.lit(0)) / F.col("_n1")))
        .otherwise(F.lit(1.0)).alias("pos_weight"),
    )


def _everything():
    from pyspark.sql import Window

    return Window.partitionBy()


# --------------------------------------------------------------------------- the modelling matrix


RAW_ONLY = "raw"
ENGINEERED = "engineered"


@dataclass
class ModelData:
    """The labelled feature matrix with split and fold, checkpointed once."""

    matrix: DataFrame
    numeric: list[str]
    categorical: list[str]
    raw_numeric: list[str]
    raw_categorical: list[str]

    def columns(self, feature_set: str = ENGINEERED) -> tuple[list[str], list[str]]:
        if feature_set == RAW_ONLY:
            return self.raw_numeric, self.raw_categorical
        return self.numeric, self.categorical

    def development(self) -> DataFrame:
        return self.matrix.filter(F.col("split") == TRAIN)

    def holdout(self) -> DataFrame:
        return self.matrix.filter(F.col("split") == VALID)


def _kinds(schema: T.StructType, exclude: set[str]) -> tuple[list[str], list[str]]:
    numeric = [f.name for f in schema.fields if f.name not in exclude and isinstance(f.dataType, T.NumericType)]
    categorical = [f.name for f in schema.fields if f.name not in exclude and isinstance(f.dataType, T.StringType)]
    return numeric, categorical


def model_data(t: Tables, seed: int = SEED) -> ModelData:
    apps = t["application_train"]
    split = split_table(t, seed)
    folds = folds_table(t, split, FOLDS, seed)
    fm = feature_matrix(t, apps)
    exclude = {ID, LABEL, "split", "fold", "label"}
    numeric, categorical = _kinds(fm.schema, exclude)
    raw_numeric, raw_categorical = _kinds(apps.schema, exclude)
    matrix = (
        fm.join(split, ID, "inner").join(folds, ID, "left").withColumn("label", F.col(LABEL).cast("double"))
        # A fixed layout: the same rows in the same order in every run, so seeded
        # learners that sample rows see identical input.
        .repartition(int(t.spark.conf.get("spark.sql.shuffle.partitions")), ID).sortWithinPartitions(ID)
    )
    return ModelData(matrix.checkpoint(eager=True), numeric, categorical, raw_numeric, raw_categorical)


# --------------------------------------------------------------------------- candidates


@dataclass
class Recipe:
    """A model recipe: classifier settings plus how training rows are weighted."""

    name: str
    kind: str  # "prior", "logistic" or "gbt"
    params: dict = field(default_factory=dict)
    weighting: str = "balanced"  # "balanced", "positive" or "none"

    def tree_settings(self) -> TreeSettings:
        p = {"maxIter": 100, "stepSize": 0.1, "maxDepth": 5, "minInstancesPerNode": 20, "subsamplingRate": 1.0,
             "featureSubsetStrategy": 1.0, "seed": SEED} | self.params
        return TreeSettings(
            trees=p["maxIter"], learning_rate=p["stepSize"], leaves=p.get("maxLeaves", 2 ** p["maxDepth"]),
            depth=p["maxDepth"], min_rows_per_leaf=p["minInstancesPerNode"], row_share=p["subsamplingRate"],
            column_share=float(p["featureSubsetStrategy"]), seed=p["seed"])


BOOSTED = Recipe("boosted", "gbt", {"maxIter": 100, "stepSize": 0.1, "maxLeaves": 31, "maxDepth": 5,
                                    "minInstancesPerNode": 20})
CHALLENGER = Recipe("challenger", "gbt", {"maxIter": 100, "stepSize": 0.3, "maxDepth": 6, "minInstancesPerNode": 1},
                    weighting="positive")
LOGISTIC = Recipe("logistic", "logistic")
PRIOR = Recipe("prior", "prior", weighting="none")
CANDIDATES = [PRIOR, LOGISTIC, BOOSTED, CHALLENGER]


def label_weights(n0: int, n1: int, weighting: str) -> tuple[float, float]:
    """Weights of rows with label 0 and 1 in a training set with so many of each."""
    if weighting == "balanced":
        n = n0 + n1
        return n / (2.0 * n0) if n0 else 0.0, n / (2.0 * n1) if n1 else 0.0
    if weighting == "positive":
        return 1.0, n0 / n1 if n1 else 1.0
    return 1.0, 1.0


@dataclass
class Fitted:
    recipe: Recipe
    model: PipelineModel | None
    prior: float | None = None

    def score(self, rows: DataFrame) -> DataFrame:
        """Rows with a ``probability`` column (double, P(label = 1))."""
        if self.recipe.kind == "prior":
            return rows.withColumn("probability", F.lit(self.prior))
        scored = self.model.transform(rows)
        return scored.withColumn("probability", vector_to_array(F.col("probability"))[1]).drop(
            "features", "features_array", "rawPrediction", "prediction")

    def preprocessing(self) -> PreprocessModel:
        return self.model.stages[0]


def _column_codes(statistics: list[Row]) -> list[ColumnCodes]:
    """How the tree learner reads each column of one training set."""
    return [ColumnCodes(r.feature, False, r.median, r.edges) if r.kind == "numeric" else
            ColumnCodes(r.feature, True, r.mode, r.vocabulary)
            for r in sorted(statistics, key=lambda r: r.position) if not r.dropped]


def _bins(columns: list[ColumnCodes]) -> Bins:
    return Bins([len(c.values) for c in columns], [c.is_text for c in columns])


def _tree_model(trees: list, base: float, prep: PreprocessModel, columns: list[ColumnCodes]) -> BoostedTreesModel:
    """Trees over bin codes as a model over the vectors that the preprocessing makes."""
    slots = {name: i for i, name in enumerate(prep.slot_names())}
    scales = {x["feature"]: x["scale"] for x in prep.stats()}

    def slot_of(column: int, code: int) -> tuple[int, float]:
        c = columns[column]
        if c.is_text:
            return slots[f"{c.name}={c.values[code]}"], 0.5
        return slots[c.name], (c.values[code] - c.fill) / scales[c.name]

    return to_model(trees, base, slot_of)


def fit_tree_model(recipe: Recipe, train: DataFrame, numeric: list[str], categorical: list[str],
                   statistics: list[Row] | None = None) -> tuple[Fitted, DataFrame]:
    """A boosted-tree model fitted on ``train``, and its scores of those rows (id, label, probability).

    ``statistics`` are those of ``train``, where a cross-validation has found them already.
    """
    statistics = statistics or fit_statistics(train, numeric, categorical, bins=MAX_BINS).collect()
    prep, columns = from_statistics(statistics, numeric, categorical), _column_codes(statistics)
    counts = class_counts(train, "label")
    weights = label_weights(counts.get(0.0, 0), counts.get(1.0, 0), recipe.weighting)
    spec = TreeModelSpec(0, ALL_ROWS, recipe.tree_settings(), tuple(range(len(columns))), weights)
    blocks = encode_blocks(train.withColumn("fold", F.lit(None)), {ALL_ROWS: columns}, ID, "label", "fold")
    models = fit_models(blocks, {ALL_ROWS: _bins(columns)}, [spec])
    learned = _tree_model(models.trees(0), spec.base, prep, columns)
    return Fitted(recipe, PipelineModel(stages=[prep, learned])), models.scores().drop("model", "trained")


def fit(recipe: Recipe, train: DataFrame, numeric: list[str], categorical: list[str]) -> Fitted:
    """Fit a fresh model, preprocessing included, on ``train`` only."""
    if recipe.kind == "prior":
        rate = train.agg(F.avg("label")).first()[0]
        return Fitted(recipe, None, float(rate) if rate is not None else 0.0)
    if recipe.kind == "gbt":
        return fit_tree_model(recipe, train, numeric, categorical)[0]
    prep = Preprocessor(numericCols=numeric, categoricalCols=categorical, outputCol="features").fit(train)
    counts = class_counts(train, "label")
    weights = label_weights(counts.get(0.0, 0), counts.get(1.0, 0), recipe.weighting)
    (found,), _ = fit_logistic_models(train, [LogisticSpec(prep, weights)])
    return Fitted(recipe, PipelineModel(stages=[prep, LogisticModel(coefficients=json.dumps(found.tolist()))]))


@dataclass
class LogisticSpec:
    """A logistic model to fit: its preprocessing, how labels 0 and 1 weigh, and the fold it is not trained on."""

    prep: PreprocessModel
    weights: tuple[float, float]
    held_out: int | None = None


def fit_logistic_models(rows: DataFrame, specs: list[LogisticSpec]) -> tuple[list[np.ndarray], DataFrame]:
    """Coefficients of all models, fitted side by side, and (model, id, fold, label, probability) of held-out rows."""
    spark, names = rows.sparkSession, sorted({x["feature"] for s in specs for x in s.prep.stats()})
    packed = [(s.prep.getOrDefault(s.prep.statistics), s.weights, s.held_out) for s in specs]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        preps = [Encoder(json.loads(statistics)) for statistics, *_ in packed]
        for batch in batches:
            label, fold = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("label", "fold"))
            for model, (_, (w0, w1), held_out) in enumerate(packed):
                features = preps[model].encode(batch)
                weight = np.where(fold == held_out, 0.0, np.where(label == 1, w1, w0))
                flat = pa.ListArray.from_arrays(np.arange(len(label) + 1, dtype=np.int32) * features.shape[1], features.ravel())
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(label), model, np.int32)), batch.column("id"), batch.column("fold"),
                     batch.column("label"), pa.array(weight), flat],
                    ["model", "id", "fold", "label", "weight", "features"])

    fold = F.col("fold").cast("int") if "fold" in rows.columns else F.lit(None).cast("int")
    tasks = math.ceil(rows.count() * len(specs) / ENCODED_ROWS_PER_TASK) or 1
    # The learner passes over its input several times, so rows are encoded once; their order is fixed.
    source = rows.select(F.col(ID).alias("id"), fold.alias("fold"), "label", *names).repartition(
        tasks, "id").sortWithinPartitions("id")
    encoded = source.mapInArrow(encode, "model int, id bigint, fold int, label double, weight double, "
                                        "features array<double>")
    encoded = encoded.checkpoint(eager=True)
    found = fit_logistic(encoded, {i: len(s.prep.slot_names()) for i, s in enumerate(specs)})

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            models = batch.column("model").to_numpy()
            p = np.zeros(len(models))
            for model in np.unique(models).tolist():
                at = np.flatnonzero(models == model)
                features = batch.column("features").take(pa.array(at)).flatten().to_numpy().reshape(len(at), -1)
                p[at] = probabilities(features, found[model])
            yield batch.select(["model", "id", "fold", "label"]).append_column("probability", pa.array(p))

    held_out = encoded.filter("weight = 0").mapInArrow(
        score, "model int, id bigint, fold int, label double, probability double")
    return [found[i] for i in range(len(specs))], held_out


def holdout_scores(data: ModelData, recipe: Recipe, feature_set: str = ENGINEERED) -> DataFrame:
    numeric, categorical = data.columns(feature_set)
    fitted = fit(recipe, data.development(), numeric, categorical)
    return fitted.score(data.holdout()).select(ID, "probability")


# --------------------------------------------------------------------------- queries: single models


def prior_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every holdout applicant scored with the development positive rate."""
    t = Tables(spark, data_dir)
    labelled = t["application_train"].select(ID, LABEL).join(split_table(t), ID)
    rate = labelled.filter(F.col("split") == TRAIN).agg(F.avg(F.col(LABEL).cast("double"))).first()[0]
    return labelled.filter(F.col("split") == VALID).select(ID, F.lit(rate).cast("double").alias("probability"))


def preprocess_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preprocessing statistics fitted on development rows only."""
    data = model_data(Tables(spark, data_dir))
    return fit_statistics(data.development(), data.numeric, data.categorical).select(
        "feature", "kind", "dropped", "median", "scale", "mode", "vocabulary")


def preprocess_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdout rows encoded by the development-fitted preprocessing."""
    data = model_data(Tables(spark, data_dir))
    encoding = fit_encoding(data.development(), data.numeric, data.categorical)
    return encoding.transform(data.holdout()).select(ID, vector_to_array("features").alias("features"))


def logistic_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class-weighted L2 logistic regression scoring the holdout."""
    return holdout_scores(model_data(Tables(spark, data_dir)), LOGISTIC)


def boosted_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The final model (balanced gradient-boosted trees) scoring the holdout."""
    return holdout_scores(model_data(Tables(spark, data_dir)), BOOSTED)


def boosted_challenger(spark: SparkSession, data_dir: str) -> DataFrame:
    """The deeper, faster-learning boosted candidate with a positive-class weight."""
    return holdout_scores(model_data(Tables(spark, data_dir)), CHALLENGER)


# --------------------------------------------------------------------------- cross-validation


def _fold_metrics(scored: DataFrame) -> tuple[int, int, float | None, float | None]:
    counts = ranking.score_counts(scored, [], "label", "probability")
    auc = ranking.roc_auc(counts, []).first()
    ap = ranking.average_precision(counts, []).first()
    return auc["rows"], auc["positives"], auc["roc_auc"], ap["average_precision"]


#: Columns that name one fitted fold model.
FOLD_MODEL = ["feature_set", "model", "fold"]


def _score_tree_folds(data: ModelData, recipes: list[Recipe], sets: list[str], statistics: dict[int, list[Row]],
                      weights: Callable[[int, str], tuple[float, float]],
                      final: list[Recipe]) -> tuple[DataFrame, dict[str, tuple[Fitted, DataFrame]]]:
    """Held-out scores of all tree recipes, every fold model fitted side by side; and, fitted beside them, the
    ``final`` recipes on all rows, as ``fit_tree_model`` returns them."""
    columns = {fold: _column_codes(rows) for fold, rows in statistics.items() if final or fold != ALL_ROWS}
    specs, names = [], []
    for feature_set in sets:
        wanted = {name for kind in data.columns(feature_set) for name in kind}
        for recipe in recipes:
            for fold, codes in columns.items():
                if fold == ALL_ROWS:
                    continue
                names.append((len(specs), feature_set, recipe.name, fold))
                specs.append(TreeModelSpec(
                    len(specs), fold, recipe.tree_settings(),
                    tuple(i for i, c in enumerate(codes) if c.name in wanted), weights(fold, recipe.weighting)))
    whole = [TreeModelSpec(len(specs) + i, ALL_ROWS, recipe.tree_settings(), tuple(range(len(columns[ALL_ROWS]))),
                           weights(ALL_ROWS, recipe.weighting)) for i, recipe in enumerate(final)]
    blocks = encode_blocks(data.development(), columns, ID, "label", "fold")
    models = fit_models(blocks, {fold: _bins(codes) for fold, codes in columns.items()}, specs + whole)
    fitted = {}
    for recipe, spec in zip(final, whole):
        prep = from_statistics(statistics[ALL_ROWS], data.numeric, data.categorical)
        learned = _tree_model(models.trees(spec.name), spec.base, prep, columns[ALL_ROWS])
        fitted[recipe.name] = (Fitted(recipe, PipelineModel(stages=[prep, learned])),
                               models.scores().filter(F.col("model") == spec.name).drop("model", "trained"))
    return _named_scores(models.scores().filter(~F.col("trained")), names), fitted


def _named_scores(scores: DataFrame, names: list[tuple[int, str, str, int]]) -> DataFrame:
    """Held-out scores with the (number, feature set, recipe, fold) of their models."""
    named = scores.sparkSession.createDataFrame(names, "model int, feature_set string, name string, fold int")
    return scores.drop("fold").join(F.broadcast(named), "model").select(
        "feature_set", F.col("name").alias("model"), "fold", F.col("id").alias(ID), "label", "probability")


def _score_prior_folds(dev: DataFrame, recipes: list[Recipe], sets: list[str], counts: dict[tuple[int, float], int],
                       folds: int) -> DataFrame:
    """Each fold scored with the positive rate of the others."""
    rates = []
    for fold in range(folds):
        n0, n1 = (sum(n for (f, label), n in counts.items() if f != fold and label == y) for y in (0.0, 1.0))
        rates += [(fs, r.name, fold, n1 / (n0 + n1) if n0 + n1 else 0.0) for fs in sets for r in recipes]
    named = dev.sparkSession.createDataFrame(rates, "feature_set string, model string, fold int, probability double")
    return dev.join(F.broadcast(named), "fold").select("feature_set", "model", "fold", ID, "label", "probability")


def _score_logistic_folds(data: ModelData, recipes: list[Recipe], sets: list[str], statistics: dict[int, list[Row]],
                          weights: Callable[[int, str], tuple[float, float]]) -> DataFrame:
    """Held-out scores of all logistic recipes, every fold model fitted side by side."""
    wanted = [(fs, r, f) for fs in sets for r in recipes for f in statistics if f != ALL_ROWS]
    _, scores = fit_logistic_models(data.development(), [
        LogisticSpec(from_statistics(statistics[f], *data.columns(fs)), weights(f, r.weighting), f) for fs, r, f in wanted])
    return _named_scores(scores, [(i, fs, r.name, f) for i, (fs, r, f) in enumerate(wanted)])


@dataclass
class Validated:
    """Fold metrics and out-of-fold scores, as ``cross_validation`` returns them; what is known of all rows together:
    their preprocessing statistics, and tree models fitted on them, each with its scores of those rows."""

    rows: list[tuple]
    scores: DataFrame
    statistics: list[Row]
    final: dict[str, tuple[Fitted, DataFrame]]


def cross_validation(data: ModelData, recipes: list[Recipe], feature_set: str | list[str] = ENGINEERED,
                     folds: int = FOLDS) -> tuple[list[tuple], DataFrame]:
    """Per (model, fold): rows, positives, ROC-AUC, average precision, seconds; and all out-of-fold
    scores (feature_set, model, fold, id, label, probability). With several feature sets, rows start
    with the feature set."""
    found = validate_and_fit(data, recipes, [], feature_set, folds)
    return found.rows, found.scores


def validate_and_fit(data: ModelData, recipes: list[Recipe], final: list[Recipe], feature_set: str | list[str] = ENGINEERED,
                     folds: int = FOLDS) -> Validated:
    """Cross-validate ``recipes`` and fit those of ``final`` that are tree models on all development rows, side by side.

    Values are counted once for all training sets, and the metrics of all folds come from one
    aggregation. Models that are fitted side by side share their time.
    """
    sets = [feature_set] if isinstance(feature_set, str) else list(feature_set)
    dev = data.development()
    statistics: dict[int, list[Row]] = {}
    if any(recipe.kind != "prior" for recipe in recipes):
        for row in fit_statistics(dev, data.numeric, data.categorical, "fold", folds, MAX_BINS).collect():
            statistics.setdefault(row.training_set, []).append(row)
    counts = {(row.fold, row.label): row["count"] for row in dev.groupBy("fold", "label").count().collect()}

    def weights(fold: int, weighting: str) -> tuple[float, float]:
        n0, n1 = (sum(n for (f, label), n in counts.items() if f != fold and label == y) for y in (0.0, 1.0))
        return label_weights(n0, n1, weighting)

    parts, seconds, fitted = [], {}, {}

    def add(kind: str, score: Callable[[list[Recipe]], DataFrame]) -> None:
        start, chosen = time.time(), [r for r in recipes if r.kind == kind]
        if chosen:
            parts.append(score(chosen).checkpoint(eager=True))
            keys = [(fs, r.name, f) for fs in sets for r in chosen for f in range(folds)]
            seconds.update(dict.fromkeys(keys, (time.time() - start) / len(keys)))

    add("prior", lambda chosen: _score_prior_folds(dev, chosen, sets, counts, folds))
    add("logistic", lambda chosen: _score_logistic_folds(data, chosen, sets, statistics, weights))

    def score_trees(chosen: list[Recipe]) -> DataFrame:
        scores, models = _score_tree_folds(data, chosen, sets, statistics, weights, [r for r in final if r.kind == "gbt"])
        fitted.update(models)
        return scores

    add("gbt", score_trees)
    scores = reduce(DataFrame.unionByName, parts)

    per_score = ranking.score_counts(scores, FOLD_MODEL, "label", "probability")
    metrics = ranking.roc_auc(per_score, FOLD_MODEL).join(
        ranking.average_precision(per_score, FOLD_MODEL).select(*FOLD_MODEL, "average_precision"), FOLD_MODEL).collect()
    found_metrics = {(m.feature_set, m.model, m.fold): m for m in metrics}
    rows = []
    for key in ((fs, r.name, f) for fs in sets for r in recipes for f in range(folds)):
        m = found_metrics.get(key)
        row = key + ((m.rows, m.positives, m.roc_auc, m.average_precision) if m else (0, 0, None, None)) + (seconds[key],)
        rows.append(row[1:] if isinstance(feature_set, str) else row)
    return Validated(rows, scores, statistics.get(ALL_ROWS, []), fitted)


CV_SCHEMA = ("model string, fold int, rows bigint, positives bigint, roc_auc double, average_precision double, "
             "seconds double")


def cross_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-fold cross-validation of every candidate on identical folds."""
    data = model_data(Tables(spark, data_dir))
    rows, _ = cross_validation(data, CANDIDATES)
    return spark.createDataFrame(rows, CV_SCHEMA)


def out_of_fold(scores: DataFrame) -> DataFrame:
    return scores.select(ID, "fold", F.col("label").cast("bigint").alias("label"), "probability")


def oof_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every development applicant scored by the final recipe fitted without its fold."""
    return out_of_fold(cross_validation(model_data(Tables(spark, data_dir)), [BOOSTED])[1])


def compare_candidates(spark: SparkSession, data_dir: str, ledger_path: str | None = None) -> DataFrame:
    """Leaderboard of candidates on raw and engineered features, upserted into the ledger."""
    from lendscope.sources.sinks import upsert_versioned

    data = model_data(Tables(spark, data_dir))
    rows, _ = cross_validation(data, CANDIDATES, [ENGINEERED, RAW_ONLY])
    cv_df = spark.createDataFrame(rows, "feature_set string, " + CV_SCHEMA)
    per = cv_df.groupBy("model", "feature_set").agg(
        F.avg("roc_auc").alias("mean_roc_auc"),
        F.stddev_samp("roc_auc").alias("std_roc_auc"),
        F.avg("average_precision").alias("mean_average_precision"),
    )
    prior = per.filter(F.col("model") == PRIOR.name).select("feature_set", F.col("mean_roc_auc").alias("_prior"))
    board = per.join(prior, "feature_set", "left").select(
        "model", "feature_set", "mean_roc_auc", "std_roc_auc", "mean_average_precision",
        (F.col("mean_roc_auc") - F.col("_prior")).alias("delta_vs_prior"),
    )
    path = ledger_path or os.path.join(job_dir(spark, "ledger"), "candidates")
    return upsert_versioned(board, path, ["model", "feature_set"])


# --------------------------------------------------------------------------- final model


def train_final(data: ModelData, path: str, recipe: Recipe = BOOSTED,
                validated: Validated | None = None) -> tuple[Fitted, PipelineModel]:
    """Fit on development rows (unless ``validated`` has that model), save, reload, and check the reload predicts the same."""
    if validated is not None and recipe.name in validated.final:
        fitted = validated.final[recipe.name][0]
    else:
        fitted = fit(recipe, data.development(), data.numeric, data.categorical)
    fitted.model.save(path)
    reloaded = PipelineModel.load(path)
    probe = data.development()
    a = Fitted(recipe, fitted.model).score(probe).select(ID, F.col("probability").alias("a"))
    b = Fitted(recipe, reloaded).score(probe).select(ID, F.col("probability").alias("b"))
    if a.join(b, ID).filter(F.abs(F.col("a") - F.col("b")) > 1e-12).limit(1).count():
        raise RuntimeError("the reloaded model predicts differently")
    return fitted, reloaded


def train_final_model(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Fit the final model on development rows, save it, evaluate the holdout once."""
    data = model_data(Tables(spark, data_dir))
    _, model = train_final(data, model_path or job_dir(spark, "final_model"))
    scored = Fitted(BOOSTED, model).score(data.holdout()).select(ID, "label", "probability").checkpoint(eager=True)
    n, pos, auc, ap = _fold_metrics(scored)
    conf = ranking.confusion(scored, [], "label", "probability", 0.5).first()
    return spark.createDataFrame(
        [(n, pos, auc, ap, conf.tn, conf.fp, conf.fn, conf.tp)],
        "rows bigint, positives bigint, roc_auc double, average_precision double, tn bigint, fp bigint, "
        "fn bigint, tp bigint",
    )


def select_operating_point(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Out-of-fold scores pick the recall-floor threshold; the final model is then
    evaluated on the holdout at that threshold."""
    from lendscope.plans.evaluation import RECALL_FLOOR_GRID, choose_threshold

    data = model_data(Tables(spark, data_dir))
    base = out_path or job_dir(spark, "operating_point")
    # The final model doesn't depend on the threshold, so it is fitted beside the fold models.
    validated = validate_and_fit(data, [BOOSTED], [BOOSTED])
    oof = out_of_fold(validated.scores)
    oof.write.mode("errorifexists").parquet(os.path.join(base, "oof_scores"))
    oof = spark.read.parquet(os.path.join(base, "oof_scores"))
    table = ranking.threshold_table(ranking.score_counts(oof, [], "label", "probability"), [], RECALL_FLOOR_GRID)
    chosen = choose_threshold(table).first()
    if chosen is None:
        return spark.createDataFrame([], "threshold double, oof_recall double, rows bigint, positives bigint, "
                                         "precision double, recall double, f1 double, flagged_rate double")
    fitted, _ = train_final(data, os.path.join(base, "model"), validated=validated)
    spark.createDataFrame([(float(chosen.threshold),)], "threshold double").write.mode("errorifexists").parquet(
        os.path.join(base, "model_threshold"))
    scored = fitted.score(data.holdout()).select(ID, "label", "probability")
    conf = ranking.confusion(scored, [], "label", "probability", float(chosen.threshold))
    return conf.select(
        "threshold", F.lit(float(chosen.recall)).alias("oof_recall"), "rows",
        (F.col("tp") + F.col("fn")).alias("positives"), "precision", "recall", "f1", "flagged_rate",
    )


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gain and split-count importance per encoded slot of the final boosted model."""
    data = model_data(Tables(spark, data_dir))
    return importance(spark, fit(BOOSTED, data.development(), data.numeric, data.categorical))


def importance(spark: SparkSession, fitted: Fitted) -> DataFrame:
    """(feature, gain, split_count, gain_pct, rank, top20_share) of every encoded slot of a boosted model."""
    names = fitted.preprocessing().slot_names()
    nodes = fitted.model.stages[-1].nodes()
    split = nodes["slot"] >= 0
    gains = np.bincount(nodes["slot"][split], nodes["gain"][split], len(names)).tolist()
    splits_n = np.bincount(nodes["slot"][split], minlength=len(names)).tolist()
    total = sum(gains)
    rows = [(names[i], float(gains[i]), int(splits_n[i])) for i in range(len(names))]
    df = spark.createDataFrame(rows, "feature string, gain double, split_count bigint")
    from pyspark.sql import Window

    w = Window.orderBy(F.col("gain").desc(), F.col("feature").asc())
    ranked = df.withColumn("rank", F.row_number().over(w).cast("int"))
    top = sum(sorted(gains, reverse=True)[:20])
    return ranked.select(
        "feature", "gain", "split_count",
        (F.lit(100.0) * F.col("gain") / F.lit(total) if total > 0 else F.lit(0.0)).alias("gain_pct"),
        "rank", F.lit(top / total if total > 0 else 0.0).alias("top20_share"),
    )


def explained_scores(fitted: Fitted, rows: DataFrame, features: list[str]) -> DataFrame:
    """(id, feature, probability, base_value, contribution, rank): how far each of ``features`` moved the
    log-odds of each row, rank 1 raising them most. Features that the model doesn't use contribute 0."""
    stats, nodes = fitted.preprocessing().stats(), fitted.model.stages[-1].nodes()
    features = sorted(features)
    column_of = np.array([features.index(x["feature"]) for x in stats if not x["dropped"]
                          for _ in (x["vocabulary"] if x["kind"] == "categorical" else [0])])

    def explain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, explainer = Encoder(stats), TreeExplainer(nodes, column_of, len(features))
        names = pa.array(features)
        for batch in batches:
            found = explainer.contributions(encoder.encode(batch))
            p = 1 / (1 + np.exp(-(explainer.base_value + found.sum(axis=1))))
            # Names are in order, so a stable sort leaves ties to the smaller one.
            rank = np.argsort(np.argsort(-found, axis=1, kind="stable"), axis=1) + 1
            each = pa.array(np.repeat(np.arange(len(found)), len(features)))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(each), names.take(pa.array(np.tile(np.arange(len(features)), len(found)))),
                 pa.array(np.repeat(p, len(features))), pa.array(np.full(found.size, explainer.base_value)),
                 pa.array(found.ravel()), pa.array(rank.ravel(), pa.int32())],
                [ID, "feature", "probability", "base_value", "contribution", "rank"])

    return rows.select(ID, *[x["feature"] for x in stats]).mapInArrow(
        explain, f"{ID} bigint, feature string, probability double, base_value double, contribution double, rank int")


def explain_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """What raised and lowered each holdout applicant's risk score, as a notice of adverse action has to say."""
    data = model_data(Tables(spark, data_dir))
    fitted = fit(BOOSTED, data.development(), data.numeric, data.categorical)
    return explained_scores(fitted, data.holdout(), data.numeric + data.categorical)


# --------------------------------------------------------------------------- search


SEARCH_SPACE = {
    "leaves": (15, 127),
    "learning_rate": (0.01, 0.2),
    "trees": (100, 800),
    "min_rows_per_leaf": (10, 100),
    "row_share": (0.6, 1.0),
    "column_share": (0.6, 1.0),
}


def search_draws(n: int = 30, seed: int = SEED) -> list[dict]:
    rng = random.Random(seed)
    draws = []
    for i in range(n):
        lo, hi = SEARCH_SPACE["learning_rate"]
        draws.append({
            "draw": i,
            "leaves": rng.randint(*SEARCH_SPACE["leaves"]),
            "learning_rate": math.exp(rng.uniform(math.log(lo), math.log(hi))),
            "trees": rng.randint(*SEARCH_SPACE["trees"]),
            "min_rows_per_leaf": rng.randint(*SEARCH_SPACE["min_rows_per_leaf"]),
            "row_share": rng.uniform(*SEARCH_SPACE["row_share"]),
            "column_share": rng.uniform(*SEARCH_SPACE["column_share"]),
        })
    return draws


def draw_recipe(d: dict) -> Recipe:
    return Recipe(f"draw{d['draw']}", "gbt", {
        "maxLeaves": int(d["leaves"]),
        "maxDepth": int(math.ceil(math.log2(d["leaves"]))),
        "stepSize": float(d["learning_rate"]),
        "maxIter": int(d["trees"]),
        "minInstancesPerNode": int(d["min_rows_per_leaf"]),
        "subsamplingRate": float(d["row_share"]),
        "featureSubsetStrategy": float(d["column_share"]),
    })


SEARCH_SCHEMA = ("draw int, leaves int, learning_rate double, trees int, min_rows_per_leaf int, row_share double, "
                 "column_share double, mean_roc_auc double, rank int")


def _mean_roc_auc(rows: list[tuple]) -> dict[str, float | None]:
    """Each model's mean over the folds that have both classes."""
    scores: dict[str, list[float]] = {}
    for name, _fold, _rows, _positives, auc, *_ in rows:
        scores.setdefault(name, []).extend([auc] if auc is not None else [])
    return {name: sum(found) / len(found) if found else None for name, found in scores.items()}


def search(data: ModelData, settings: list[dict], others: list[Recipe] = []) -> tuple[list[tuple], dict[str, float | None]]:
    """Cross-validate all ``settings`` (and ``others``) side by side: rows of SEARCH_SCHEMA, and every
    recipe's mean ROC-AUC."""
    return search_and_fit(data, settings, others)[:2]


def search_and_fit(data: ModelData, settings: list[dict],
                   others: list[Recipe]) -> tuple[list[tuple], dict[str, float | None], Validated]:
    """``search``, with ``others`` fitted on all development rows beside it."""
    validated = validate_and_fit(data, [*others, *map(draw_recipe, settings)], others)
    means = _mean_roc_auc(validated.rows)
    scores = [means[draw_recipe(d).name] for d in settings]
    order = sorted(range(len(settings)), key=lambda i: (-(scores[i] if scores[i] is not None else -1.0), settings[i]["draw"]))
    ranks = {i: rank for rank, i in enumerate(order, 1)}
    return [(*d.values(), scores[i], ranks[i]) for i, d in enumerate(settings)], means, validated


def random_search(spark: SparkSession, data_dir: str, draws: int = 30, model_path: str | None = None) -> DataFrame:
    """Seeded random search over boosted-tree settings ranked by five-fold ROC-AUC;
    the best setting is refitted on all development rows and saved."""
    data = model_data(Tables(spark, data_dir))
    settings = search_draws(draws)
    rows, _, validated = search_and_fit(data, settings, [])
    best = next(d for d, row in zip(settings, rows) if row[-1] == 1)
    fitted, _ = fit_tree_model(draw_recipe(best), data.development(), data.numeric, data.categorical, validated.statistics)
    fitted.model.save(model_path or job_dir(spark, "search_best"))
    return spark.createDataFrame(rows, SEARCH_SCHEMA)


def prediction_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drift of the final model's probability between labelled and unlabelled applications."""
    from lendscope.operators import drift as dr

    t = Tables(spark, data_dir)
    data = model_data(t)
    fitted = fit(BOOSTED, data.development(), data.numeric, data.categorical)
    base = fitted.score(feature_matrix(t, t["application_train"])).select(F.lit("baseline").alias("side"),
                                                                          "probability")
    cur = fitted.score(feature_matrix(t, t["application_test"])).select(F.lit("current").alias("side"),
                                                                        "probability")
    both = base.unionByName(cur).filter(F.col("probability").isNotNull())
    counts = both.groupBy("side", F.col("probability").alias("v")).agg(F.count(F.lit(1)).alias("n")).withColumn(
        "column_name", F.lit("probability"))
    per_value = dr.side_counts(counts, ["column_name"], "v")
    dist = dr.with_verdict(dr.wasserstein(per_value, ["column_name"], "v")).first()
    means = both.agg(
        F.avg(F.when(F.col("side") == "baseline", F.col("probability"))).alias("baseline_mean"),
        F.avg(F.when(F.col("side") == "current", F.col("probability"))).alias("current_mean"),
    ).first()
    return spark.createDataFrame(
        [(dist.baseline_rows, dist.current_rows, means.baseline_mean, means.current_mean, dist.distance,
          dist.drifted)],
        "baseline_rows bigint, current_rows bigint, baseline_mean double, current_mean double, distance double, "
        "drifted boolean",
    )


def overfit_gap(spark: SparkSession, data_dir: str, draws: int = 30) -> DataFrame:
    """In-sample minus cross-validated ROC-AUC for the untuned final recipe and the
    random-search winner, with the winner's gain over the untuned one.

    Both come from one search, and the learner's own training scores give the in-sample side.
    """
    data = model_data(Tables(spark, data_dir))
    settings = search_draws(draws)
    found, means, validated = search_and_fit(data, settings, [BOOSTED])
    tuned = draw_recipe(next(d for d, row in zip(settings, found) if row[-1] == 1))
    rows = []
    refitted = fit_tree_model(tuned, data.development(), data.numeric, data.categorical, validated.statistics)
    for name, recipe, (_, scored) in (("untuned", BOOSTED, validated.final[BOOSTED.name]), ("tuned", tuned, refitted)):
        _, _, train_auc, _ = _fold_metrics(scored)
        cv_auc = means[recipe.name]
        both = train_auc is not None and cv_auc is not None
        gain = cv_auc - means[BOOSTED.name] if both and name == "tuned" else None
        rows.append((name, cv_auc, train_auc, train_auc - cv_auc if both else None, gain))
    return spark.createDataFrame(
        rows, "model string, cv_roc_auc double, train_roc_auc double, gap double, tuning_gain double")
