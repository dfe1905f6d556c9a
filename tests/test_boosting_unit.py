"""The learners for many models at once, on planted signals built here."""

from itertools import permutations

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from lendscope.operators import boosting
from lendscope.operators.boosting import Bins, ColumnCodes, TreeModelSpec, TreeSettings, encode_blocks, fit_models
from lendscope.operators.shapley import TreeExplainer
from lendscope.plans import modeling

NUMBERS, TEXTS = ["f0", "f1", "f2", "f3"], ["cat"]


@pytest.fixture(scope="module")
def data(spark):
    rng = np.random.default_rng(3)
    n = 600
    x = rng.normal(size=(n, 4)).round(2)
    cat = np.array(["a", "b", "c"])[rng.integers(0, 3, n)]
    pdf = pd.DataFrame(x, columns=NUMBERS)
    pdf["cat"] = np.where(rng.random(n) < 0.1, None, cat)
    pdf["f1"] = pdf["f1"].where(rng.random(n) > 0.2)
    pdf["label"] = (x[:, 0] + (cat == "b") + 0.5 * rng.normal(size=n) > 0.8).astype(float)
    pdf["SK_ID_CURR"], pdf["fold"] = np.arange(n), np.arange(n) % 6 - 1
    pdf["split"] = np.where(pdf["fold"] < 0, "valid", "train")
    matrix = spark.createDataFrame(pdf).withColumn("fold", F.when(F.col("fold") >= 0, F.col("fold")).cast("int"))
    matrix = matrix.replace(float("nan"), None, NUMBERS).checkpoint()
    return modeling.ModelData(matrix, NUMBERS, TEXTS, NUMBERS[:2], [])


def test_trees_do_not_depend_on_how_rows_are_dealt(data, monkeypatch):
    monkeypatch.setattr(boosting, "TREES_PER_STATE", 2)
    columns = [*(ColumnCodes(c, False, 0.0, [-1.0, -0.3, 0.0, 0.4, 1.1, 5.0]) for c in NUMBERS),
               ColumnCodes("cat", True, "a", ["a", "b", "c"])]
    bins = {1: Bins([len(c.values) for c in columns], [c.is_text for c in columns])}
    settings = [TreeSettings(trees=5, leaves=7, depth=3), TreeSettings(trees=3, row_share=0.7, column_share=0.6, depth=4)]
    specs = [TreeModelSpec(i, 1, s, (0, 1, 2, 3, 4), (0.8, 1.5)) for i, s in enumerate(settings)]
    context = data.matrix.sparkSession.sparkContext._jsc
    found, kept = [], len(context.getPersistentRDDs())
    for rows_per_block in (10_000, 150):
        blocks = encode_blocks(data.development(), {1: columns}, "SK_ID_CURR", "label", "fold", rows_per_block)
        models = fit_models(blocks, bins, specs)
        scores = sorted(map(tuple, models.scores().collect()))
        found.append(([[t.tolist() for t in models.trees(i)] for i in (0, 1)], [s[:4] for s in scores], [s[4] for s in scores]))
    assert found[0][:2] == found[1][:2]
    assert len(context.getPersistentRDDs()) == kept  # the blocks don't stay in the executors' memory
    assert found[0][2] == pytest.approx(found[1][2], abs=1e-12)
    trees = found[0][0]
    assert [len(t) for t in trees] == [5, 3]
    assert all(sum(node[0] < 0 for node in tree) <= 7 for tree in trees[0])
    assert {s[3] for s in found[0][1]} == {True, False}


def test_a_level_is_one_round_over_all_blocks(data, monkeypatch):
    columns = [ColumnCodes("f0", False, 0.0, [-1.0, 0.0, 1.0, 5.0])]
    rounds, sums = [], boosting._best_of_slice
    monkeypatch.setattr(boosting, "_best_of_slice", lambda *args: rounds.append(1) or sums(*args))
    blocks = encode_blocks(data.development(), {1: columns}, "SK_ID_CURR", "label", "fold", 150)
    models = fit_models(blocks, {1: Bins([4], [False])}, [TreeModelSpec(0, 1, TreeSettings(trees=2, depth=1), (0,), (1.0, 1.0))])
    assert [len(tree) for tree in models.trees(0)] == [3, 3] and len(rounds) == 2


def test_a_level_of_a_spread_out_tree_is_one_job(data):
    columns = [ColumnCodes("f0", False, 0.0, [-1.0, 0.0, 1.0, 5.0])]
    context, jobs = data.matrix.sparkSession.sparkContext, []
    for trees in (2, 6):
        context.setJobGroup(f"{trees} trees", "")
        blocks = encode_blocks(data.development(), {1: columns}, "SK_ID_CURR", "label", "fold", 150)
        fit_models(blocks, {1: Bins([4], [False])}, [TreeModelSpec(0, 1, TreeSettings(trees=trees, depth=1), (0,), (1.0, 1.0))])
        jobs.append(len(context.statusTracker().getJobIdsForGroup(f"{trees} trees")))
    context.setLocalProperty("spark.jobGroup.id", None)
    assert jobs[1] - jobs[0] == 4


def test_levels_below_the_root_add_up_at_most_half_of_the_rows(monkeypatch):
    rng = np.random.default_rng(5)
    codes = rng.integers(0, 8, (6, 2000)).astype(np.int8)
    block = {"codes": codes, "labels": (codes[0] + codes[1] + rng.integers(0, 5, 2000) > 9).astype(float),
             "keys": np.arange(2000, dtype=np.uint64), "trained": np.ones(2000, bool)}
    counted, sums = [], boosting.Layout.sums

    def counting(self, codes, rows, parts):
        counted.append(sum(map(len, rows)))
        return sums(self, codes, rows, parts)

    monkeypatch.setattr(boosting.Layout, "sums", counting)
    spec = TreeModelSpec(0, 0, TreeSettings(trees=1, depth=4), tuple(range(6)), (1.0, 1.0))
    (tree,), margin = boosting.grow_alone(block, Bins([8] * 6, [False] * 5 + [True]), spec)
    assert counted[0] == 2000 and len(counted) == 4 and max(counted[1:]) <= 1000
    held = boosting.rows_of_nodes(tree, codes, np.array([False] * 5 + [True]))
    assert sorted(np.concatenate(list(held.values()))) == list(range(2000))
    assert all(len(rows) >= 20 and (margin[rows] == tree[node, 4]).all() for node, rows in held.items())


def test_sums_take_a_bounded_number_of_rows_at_a_time(monkeypatch):
    rng = np.random.default_rng(7)
    codes, n = rng.integers(0, 5, (3, 1000)).astype(np.int8), 1000
    parts = [rng.integers(-2**20, 2**20, n).astype(float), rng.integers(0, 2**20, n).astype(float)]
    rows = [np.arange(0, 300), np.arange(0), np.arange(300, 1000)]
    monkeypatch.setattr(boosting, "ROWS_IN_CACHE", 128)
    layout, counted, bincount = boosting.Layout(Bins([5] * 3, [False] * 3), np.array([0, 2])), [], np.bincount
    for scale in (1.0, 2.0**24):  # with the larger numbers, rows are counted apart
        given = [part * scale for part in parts]
        monkeypatch.setattr(np, "bincount", lambda at, *args: counted.append(len(at)) or bincount(at, *args))
        found = layout.sums(codes, rows, given)
        monkeypatch.setattr(np, "bincount", bincount)
        expected = [[[part[r][codes[c, r] == b].sum() for c in (0, 2) for b in range(5)] for r in rows]
                    for part in (*given, np.ones(n))]
        assert (found == np.array(expected)).all()
    assert max(counted) == 128


def test_columns_share_passes_over_the_rows(monkeypatch):
    rng = np.random.default_rng(11)
    sizes, n = [2, 63, 3, 60, 2, 5, 300], 20_000
    codes = np.array([rng.integers(0, size, n) for size in sizes], np.int16)
    parts = [rng.integers(-2**20, 2**20, n).astype(float), rng.integers(0, 2**18, n).astype(float)]
    layout, passes, bincount = boosting.Layout(Bins(sizes, [False] * 7), np.arange(7)), [], np.bincount
    for rows in ([np.arange(n)], [np.arange(i, n, 400) for i in range(50)]):  # few nodes with many rows, many with few
        passes.clear()
        monkeypatch.setattr(np, "bincount", lambda *args: passes.append(1) or bincount(*args))
        found = layout.sums(codes, rows, parts)
        monkeypatch.setattr(np, "bincount", bincount)
        assert len(passes) < 2 * len(sizes)
        for i, r in enumerate(rows):
            for j, part in enumerate((*parts, np.ones(n))):
                assert found[j, i].tolist() == [x for c, size in enumerate(sizes) for x in bincount(codes[c, r], part[r], size)]


def test_learner_and_saved_model_score_alike(data):
    fitted, scores = modeling.fit_tree_model(modeling.BOOSTED, data.development(), NUMBERS, TEXTS)
    mine = dict(scores.select("id", "probability").collect())
    model = dict(fitted.score(data.development()).select("SK_ID_CURR", "probability").collect())
    assert mine.keys() == model.keys()
    assert [mine[i] for i in sorted(mine)] == pytest.approx([model[i] for i in sorted(mine)], abs=1e-12)


def test_importance_covers_every_slot(spark, data):
    fitted = modeling.fit(modeling.BOOSTED, data.development(), NUMBERS, TEXTS)
    rows = modeling.importance(spark, fitted).orderBy("rank").collect()
    assert sorted(r.feature for r in rows) == sorted([*NUMBERS, "cat=a", "cat=b", "cat=c"])
    assert rows[0].feature == "f0" and sum(r.gain_pct for r in rows) == pytest.approx(100)
    assert [r.gain for r in rows] == sorted((r.gain for r in rows), reverse=True)
    assert all((r.gain > 0) == (r.split_count > 0) for r in rows)
    trees = fitted.model.stages[-1].nodes()
    assert sum(r.split_count for r in rows) == int((trees["slot"] >= 0).sum())


def test_logistic_reaches_the_optimum(data):
    train = data.development()
    fitted = modeling.fit(modeling.LOGISTIC, train, NUMBERS, TEXTS)
    n = train.count()
    counts = modeling.class_counts(train, "label")
    weight = F.when(F.col("label") == 1, n / (2 * counts[1.0])).otherwise(n / (2 * counts[0.0]))
    encoded = fitted.preprocessing().transform(train).withColumn("weight", weight)
    other = LogisticRegression(weightCol="weight", regParam=1 / n, standardization=False, maxIter=1000, tol=1e-12).fit(encoded)
    expected = dict(other.transform(encoded).select("SK_ID_CURR", vector_to_array("probability")[1]).collect())
    found = dict(fitted.score(train).select("SK_ID_CURR", "probability").collect())
    assert [found[i] for i in sorted(found)] == pytest.approx([expected[i] for i in sorted(found)], rel=1e-4)


def test_cross_validation_never_scores_with_a_model_that_saw_the_row(data):
    small = modeling.Recipe("small", "gbt", {"maxIter": 5, "maxDepth": 3, "minInstancesPerNode": 5})
    recipes = [modeling.PRIOR, modeling.LOGISTIC, small]
    rows, scores = modeling.cross_validation(data, recipes, ["engineered", "raw"])
    assert [(r[0], r[1], r[2]) for r in rows] == [
        (fs, m.name, f) for fs in ("engineered", "raw") for m in recipes for f in range(5)]
    assert all(r[3] == 100 and r[5] == 0.5 for r in rows if r[1] == "prior")
    assert all(r[5] > 0.7 for r in rows if r[1] != "prior")
    assert scores.groupBy("feature_set", "model", "SK_ID_CURR").count().filter("count != 1").isEmpty()
    # Each fold by itself, fitted on the others only.
    for recipe in (modeling.LOGISTIC, small):
        alone = modeling.fit(recipe, data.development().filter("fold != 2"), NUMBERS, TEXTS)
        expected = dict(alone.score(data.development().filter("fold = 2")).select("SK_ID_CURR", "probability").collect())
        found = dict(scores.filter((F.col("model") == recipe.name) & (F.col("feature_set") == "engineered") & (F.col("fold") == 2))
                     .select("SK_ID_CURR", "probability").collect())
        assert [found[i] for i in sorted(expected)] == pytest.approx([expected[i] for i in sorted(expected)], abs=1e-9)


def test_final_model_is_fitted_beside_the_fold_models(data, monkeypatch, tmp_path):
    small = modeling.Recipe("small", "gbt", {"maxIter": 5, "maxDepth": 3, "minInstancesPerNode": 5})
    expected, expected_scores = modeling.fit_tree_model(small, data.development(), NUMBERS, TEXTS)
    fits, fit_models = [], modeling.fit_models
    monkeypatch.setattr(modeling, "fit_models", lambda *args: fits.append(len(args[2])) or fit_models(*args))
    validated = modeling.validate_and_fit(data, [small], [small])
    fitted, _ = modeling.train_final(data, str(tmp_path / "model"), small, validated)
    assert fits == [6]
    trees, wanted = fitted.model.stages[-1].nodes(), expected.model.stages[-1].nodes()
    assert all((trees[name] == wanted[name]).all() for name in wanted)
    assert sorted(validated.final["small"][1].collect()) == sorted(expected_scores.collect())
    # Held-out scores are those of the fold models alone.
    assert sorted(validated.scores.collect()) == sorted(modeling.cross_validation(data, [small])[1].collect())


def test_search_ranks_every_draw(data):
    settings = [d | {"trees": 4 + i} for i, d in enumerate(modeling.search_draws(4))]
    rows, means = modeling.search(data, settings, [modeling.PRIOR])
    assert [row[0] for row in rows] == [0, 1, 2, 3] and sorted(row[-1] for row in rows) == [1, 2, 3, 4]
    best = sorted(rows, key=lambda r: r[-1])
    assert [r[-2] for r in best] == sorted((r[-2] for r in rows), reverse=True)
    assert means["prior"] == 0.5


def test_contributions_are_shapley_values():
    # A made-up tree with a feature that is split twice; slots 1 and 2 belong to one feature.
    nodes = {"slot": [0, 1, 0, -1, -1, -1, 2, -1, -1], "threshold": [0.5, 0.5, 0.8, 0, 0, 0, 0.5, 0, 0],
             "left": [1, 3, 5, 3, 4, 5, 7, 7, 8], "right": [2, 4, 6, 3, 4, 5, 8, 7, 8],
             "value": [0, 0, 0, 1.0, -2.0, 0.5, 0, 3.0, -1.0], "cover": [10, 6, 4, 5, 1, 1, 3, 2, 1], "roots": [0], "base": 0.25}
    nodes = {k: np.array(v) for k, v in nodes.items()}
    explainer = TreeExplainer(nodes, np.array([0, 1, 1]), 3)

    def known(row, features, node=0):
        if nodes["slot"][node] < 0:
            return nodes["value"][node]
        slot, sides = nodes["slot"][node], (nodes["left"][node], nodes["right"][node])
        if (0, 1, 1)[slot] in features:
            return known(row, features, sides[int(row[slot] > nodes["threshold"][node])])
        return sum(nodes["cover"][s] / nodes["cover"][node] * known(row, features, s) for s in sides)

    for row in np.array([[0.1, 0, 1], [0.1, 1, 0], [0.7, 0, 0], [0.9, 1, 0], [0.9, 0, 1]]):
        expected = np.zeros(3)
        for order in permutations(range(3)):
            for i, feature in enumerate(order):
                expected[feature] += (known(row, order[:i + 1]) - known(row, order[:i])) / 6
        assert explainer.contributions(row[None])[0] == pytest.approx(expected)
        assert explainer.base_value == pytest.approx(0.25 + known(row, ()))


def test_explanations_add_up_to_the_score(data):
    fitted = modeling.fit(modeling.BOOSTED, data.development(), NUMBERS, TEXTS)
    rows = modeling.explained_scores(fitted, data.holdout(), NUMBERS + TEXTS).toPandas()
    scores = dict(fitted.score(data.holdout()).select("SK_ID_CURR", "probability").collect())
    assert len(rows) == 5 * len(scores)
    for applicant, found in rows.groupby("SK_ID_CURR"):
        p = scores[applicant]
        assert found["base_value"].iloc[0] + found["contribution"].sum() == pytest.approx(np.log(p / (1 - p)), abs=1e-6)
        assert sorted(found["rank"]) == [1, 2, 3, 4, 5]
        assert found.sort_values("rank")["feature"].tolist() == found.sort_values(
            ["contribution", "feature"], ascending=[False, True])["feature"].tolist()
