"""Model fitting on a planted signal built here: probabilities, determinism, reload."""

import tempfile

import numpy as np
import pandas as pd
import pytest
from pyspark.ml import PipelineModel

from lendscope.operators import ordered, preprocess, ranking
from lendscope.plans import modeling


@pytest.fixture(scope="module")
def planted(spark):
    rng = np.random.default_rng(0)
    n = 400
    x = rng.normal(size=(n, 5))
    label = (x[:, 0] + 0.5 * rng.normal(size=n) > 0).astype(float)
    pdf = pd.DataFrame(x, columns=[f"f{i}" for i in range(5)])
    pdf["cat"] = np.where(x[:, 1] > 0, "up", "down")
    pdf["label"] = label
    pdf["SK_ID_CURR"] = np.arange(n)
    df = spark.createDataFrame(pdf).repartition(1).sortWithinPartitions("SK_ID_CURR")
    return df.filter("SK_ID_CURR % 4 != 0"), df.filter("SK_ID_CURR % 4 = 0")


def _auc(scored):
    counts = ranking.score_counts(scored, [], "label", "probability")
    return ranking.roc_auc(counts, []).first().roc_auc


@pytest.mark.parametrize("recipe", [
    modeling.LOGISTIC,
    modeling.Recipe("small_boosted", "gbt", {"maxIter": 10, "maxDepth": 3, "minInstancesPerNode": 5}),
])
def test_scores_in_range_and_above_prior(spark, planted, recipe):
    train, test = planted
    numeric = [f"f{i}" for i in range(5)]
    fitted = modeling.fit(recipe, train, numeric, ["cat"])
    scored = fitted.score(test)
    probs = [r.probability for r in scored.select("probability").collect()]
    assert all(0.0 <= p <= 1.0 for p in probs)
    assert _auc(scored) > 0.75
    again = modeling.fit(recipe, train, numeric, ["cat"]).score(test)
    a = sorted((r.SK_ID_CURR, r.probability) for r in scored.select("SK_ID_CURR", "probability").collect())
    b = sorted((r.SK_ID_CURR, r.probability) for r in again.select("SK_ID_CURR", "probability").collect())
    assert a == b


def test_prior_scores_constant(spark, planted):
    train, test = planted
    fitted = modeling.fit(modeling.PRIOR, train, [], [])
    rate = train.agg({"label": "avg"}).first()[0]
    assert {r.probability for r in fitted.score(test).collect()} == {rate}
    assert _auc(fitted.score(test)) == pytest.approx(0.5)


def test_saved_model_predicts_the_same(spark, planted):
    train, test = planted
    numeric = [f"f{i}" for i in range(5)]
    recipe = modeling.Recipe("small_boosted", "gbt", {"maxIter": 5, "maxDepth": 3})
    fitted = modeling.fit(recipe, train, numeric, ["cat"])
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/model"
    fitted.model.save(path)
    reloaded = modeling.Fitted(recipe, PipelineModel.load(path))
    a = {r.SK_ID_CURR: r.probability for r in fitted.score(test).collect()}
    b = {r.SK_ID_CURR: r.probability for r in reloaded.score(test).collect()}
    assert a == b


def test_search_draws_are_seeded_and_in_range():
    draws = modeling.search_draws(30, 42)
    assert draws == modeling.search_draws(30, 42)
    assert draws != modeling.search_draws(30, 7)
    for d in draws:
        assert 15 <= d["leaves"] <= 127 and 100 <= d["trees"] <= 800 and 10 <= d["min_rows_per_leaf"] <= 100
        assert 0.01 <= d["learning_rate"] <= 0.2
        assert 0.6 <= d["row_share"] <= 1.0 and 0.6 <= d["column_share"] <= 1.0
        r = modeling.draw_recipe(d)
        assert 2 ** (r.params["maxDepth"] - 1) < d["leaves"] <= 2 ** r.params["maxDepth"]


def test_numbers_are_sorted_once_for_all_training_sets(spark, monkeypatch):
    rng, n = np.random.default_rng(11), 400
    values = {"many": rng.normal(size=n).round(3), "few": rng.integers(0, 4, n).astype(float), "none": np.full(n, np.nan)}
    for name in ("many", "few"):
        values[name][rng.random(n) < 0.3] = np.nan
    pdf = pd.DataFrame(values | {"fold": np.arange(n) % 3})
    rows = spark.createDataFrame(pdf).replace(float("nan"), None, list(values))
    sorts, running_sums = [], ordered.running_sums
    for module in (ordered, preprocess):
        monkeypatch.setattr(module, "running_sums", lambda *args, **named: sorts.append(1) or running_sums(*args, **named))
    found = {(r.training_set, r.feature): r for r in preprocess.fit_statistics(rows, list(values), [], "fold", 3, 8).collect()}
    assert len(sorts) == 1 and len(found) == 12
    for (training_set, name), r in found.items():
        column = pdf.loc[pdf["fold"] != training_set, name]
        if name == "none":
            assert r.dropped and r.median is None and r.edges is None
            continue
        filled = column.fillna(column.median()).sort_values()
        spread = filled.quantile(0.75) - filled.quantile(0.25)
        assert r.median == column.median() and r.scale == pytest.approx(spread or 1.0)
        start = filled.rank(method="min") - 1
        bins = filled if filled.nunique() <= 8 else np.floor(start * 8 / len(filled))
        assert r.edges == sorted(filled.groupby(bins).max())
