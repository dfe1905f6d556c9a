"""L2-regularised logistic regression for many models at once, by Newton's method.

Each pass over the rows gives every model's loss, gradient and second derivatives, which tasks add
up for their rows and Spark adds up between tasks. A handful of passes reaches the optimum to
machine precision, where a first-order learner takes hundreds of them.

A model's own size, the square of its number of features, has to fit a task's memory.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import keyword_only
from pyspark.ml import Model
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_PASSES = 100
#: The loss that another step could still save, relative to the loss, at which a model is done.
TOLERANCE = 1e-12
#: Groups in which tasks' sums are added up before the last addition.
SUM_GROUPS = 64


def _sums_of_rows(x: np.ndarray, label: np.ndarray, weight: np.ndarray, beta: np.ndarray) -> np.ndarray:
    """Weighted loss, gradient and second derivatives of some rows, end to end."""
    margin = x @ beta
    p = 1 / (1 + np.exp(-margin))
    loss = weight @ (np.logaddexp(0, margin) - label * margin)
    return np.concatenate([[loss], x.T @ (weight * (p - label)), ((x * (weight * p * (1 - p))[:, None]).T @ x).ravel()])


def _add_up(parts: pd.DataFrame) -> pd.DataFrame:
    return pd.DataFrame({"model": parts["model"].iloc[:1], "part": parts["part"].iloc[:1] % SUM_GROUPS,
                         "sums": [np.sum(np.stack(parts["sums"].to_list()), axis=0)]})


def _sums(rows: DataFrame, betas: dict[int, np.ndarray]) -> dict[int, np.ndarray]:
    """The sums over all rows of each model in ``betas``, at its coefficients."""
    def of_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark import TaskContext

        found: dict[int, np.ndarray] = {}
        for batch in batches:
            models = batch.column("model").to_numpy()
            label, weight = (batch.column(c).to_numpy() for c in ("label", "weight"))
            for model in np.unique(models).tolist():
                if model in betas:
                    at = np.flatnonzero(models == model)
                    x = batch.column("features").take(pa.array(at)).flatten().to_numpy().reshape(len(at), -1)
                    x = np.column_stack([x, np.ones(len(at))])
                    found[model] = found.get(model, 0) + _sums_of_rows(x, label[at], weight[at], betas[model])
        part = TaskContext.get().partitionId()
        for model, sums in found.items():
            yield pa.RecordBatch.from_pydict({"model": pa.array([model], pa.int32()), "part": pa.array([part], pa.int32()),
                                              "sums": pa.array([sums], pa.list_(pa.float64()))})

    schema = "model int, part int, sums array<double>"
    partial = rows.mapInArrow(of_task, schema)
    if rows.rdd.getNumPartitions() > SUM_GROUPS:
        partial = partial.groupBy("model", F.col("part") % SUM_GROUPS).applyInPandas(_add_up, schema)
    totals: dict[int, np.ndarray] = {}
    for row in partial.orderBy("model", "part").collect():
        totals[row.model] = totals.get(row.model, 0) + np.array(row.sums)
    return totals


def fit_logistic(rows: DataFrame, sizes: dict[int, int]) -> dict[int, np.ndarray]:
    """Coefficients of each model, the intercept last.

    ``rows`` (model, features, label, weight) holds each model's own training rows, ``sizes`` the number
    of its features. Minimises the weighted log-loss plus half the squared length of the coefficients; the
    intercept is free.
    """
    at = {model: np.zeros(size + 1) for model, size in sizes.items()}
    step = {model: np.zeros(size + 1) for model, size in sizes.items()}
    loss = {model: np.inf for model in sizes}
    running = set(sizes)
    for _ in range(MAX_PASSES):
        sums = _sums(rows, {model: at[model] + step[model] for model in running})
        for model in sorted(running):
            if model not in sums:  # no rows
                running.discard(model)
                continue
            n, new = sizes[model] + 1, at[model] + step[model]
            penalised = np.append(new[:-1], 0.0)
            value = sums[model][0] + penalised @ penalised / 2
            if value > loss[model] * (1 + 1e-14):
                step[model] = step[model] / 2  # too far: try half the way
                continue
            at[model], loss[model] = new, value
            gradient = sums[model][1:n + 1] + penalised
            curvature = sums[model][n + 1:].reshape(n, n) + np.diag(np.append(np.ones(n - 1), 1e-12))
            step[model] = -np.linalg.solve(curvature, gradient)
            if -gradient @ step[model] <= TOLERANCE * max(value, 1.0):
                running.discard(model)
        if not running:
            break
    return at


def probabilities(features: np.ndarray, coefficients: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-(features @ coefficients[:-1] + coefficients[-1])))


class LogisticModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    """Fitted coefficients over a vector column ``features``; ``transform`` appends a ``probability`` vector."""

    coefficients = Param(Params._dummy(), "coefficients", "coefficients as JSON, the intercept last", TypeConverters.toString)

    @keyword_only
    def __init__(self, coefficients: str = "[0.0]"):
        super().__init__()
        self._setDefault(coefficients="[0.0]")
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        *beta, intercept = json.loads(self.getOrDefault(self.coefficients))
        terms = F.zip_with(vector_to_array("features"), F.array(*map(F.lit, beta)).cast("array<double>"), lambda x, b: x * b)
        p = 1 / (1 + F.exp(-F.aggregate(terms, F.lit(float(intercept)), lambda total, x: total + x)))
        return dataset.withColumn("_p", p).withColumn("probability", array_to_vector(F.array(1 - F.col("_p"), "_p"))).drop("_p")
