"""Operators on small inputs built here: ordered statistics, ranking, drift, keys,
preprocessing, splits, correlations and upserts."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from lendscope.functions.columns import decide
from lendscope.operators import drift as dr
from lendscope.operators import profile as prof
from lendscope.operators import ranking
from lendscope.operators.correlation import pairwise_correlations
from lendscope.operators import ordered
from lendscope.operators.ordered import exact_median, exact_quantiles, value_counts
from lendscope.operators.preprocess import Preprocessor
from lendscope.operators.split import stratified_folds, stratified_split


def _scored(spark, labels, scores):
    return spark.createDataFrame(list(zip(labels, scores)), "label bigint, probability double")


def test_auc_and_average_precision_hand_case(spark):
    counts = ranking.score_counts(_scored(spark, [0, 0, 1, 1], [0.1, 0.4, 0.35, 0.8]), [], "label", "probability")
    assert ranking.roc_auc(counts, []).first().roc_auc == pytest.approx(0.75)
    assert ranking.average_precision(counts, []).first().average_precision == pytest.approx(5 / 6)


def test_constant_score(spark):
    counts = ranking.score_counts(_scored(spark, [0, 1, 0, 0], [0.3] * 4), [], "label", "probability")
    assert ranking.roc_auc(counts, []).first().roc_auc == pytest.approx(0.5)
    assert ranking.average_precision(counts, []).first().average_precision == pytest.approx(0.25)


def test_auc_matches_brute_force_with_ties(spark):
    rng = np.random.default_rng(3)
    labels = rng.integers(0, 2, 400).tolist()
    scores = (np.round(rng.random(400), 2)).tolist()
    counts = ranking.score_counts(_scored(spark, labels, scores), [], "label", "probability")
    got = ranking.roc_auc(counts, []).first().roc_auc
    pos = [s for s, y in zip(scores, labels) if y == 1]
    neg = [s for s, y in zip(scores, labels) if y == 0]
    want = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg) / (len(pos) * len(neg))
    assert got == pytest.approx(want, rel=1e-12)
    flipped = ranking.roc_auc(ranking.score_counts(_scored(spark, labels, [-s for s in scores]), [], "label",
                                                   "probability"), []).first().roc_auc
    assert flipped == pytest.approx(1 - want, rel=1e-12)


def test_threshold_table_inclusive(spark):
    table = ranking.threshold_table(
        ranking.score_counts(_scored(spark, [1, 0], [0.485, 0.484]), [], "label", "probability"), [], [0.485])
    r = table.first()
    assert (r.flagged, r.tp) == (1, 1)
    row = spark.createDataFrame([(0.485,), (0.484,), (None,)], "p double").select(decide("p").alias("d")).collect()
    assert [x.d for x in row] == [True, False, None]


def test_exact_quantiles_match_numpy_under_any_partitioning(spark):
    rng = np.random.default_rng(7)
    pdf = pd.DataFrame({"g": rng.integers(0, 4, 3000).astype(str), "v": rng.normal(size=3000).round(2)})
    for parts in (1, 7):
        df = spark.createDataFrame(pdf).repartition(parts)
        got = exact_quantiles(value_counts(df, ["g"], "v"), ["g"], "v", "n", {"p25": .25, "p50": .5, "p75": .75})
        for r in got.collect():
            want = np.quantile(pdf[pdf.g == r.g].v, [.25, .5, .75])
            assert [r.p25, r.p50, r.p75] == pytest.approx(list(want), abs=1e-12)


def test_exact_median_sorts_only_values_near_the_middle(spark, monkeypatch):
    rng = np.random.default_rng(9)
    groups = {"odd": rng.normal(size=2001) * 1e4, "even": rng.normal(size=2000), "apart": np.array([-5.0, -4.0, 1e6, 1e7]),
              "heavy": np.array([1.0] * 50 + [2.0, 3.0]), "infinite": np.array([-np.inf, 1.0, np.inf])}
    rows = [(g, float(v)) for g, values in groups.items() for v in values]
    counts, sorted_rows, running_sums = value_counts(spark.createDataFrame(rows, "g string, v double"), ["g"], "v"), [], ordered.running_sums
    monkeypatch.setattr(ordered, "running_sums", lambda df, *args: sorted_rows.append(df.count()) or running_sums(df, *args))
    found = dict(exact_median(counts, ["g"], "v", "n").collect())
    assert found == {g: pytest.approx(np.median(values)) for g, values in groups.items()}
    assert sum(sorted_rows) < 200


def test_value_counts_name_the_columns_of_every_table(spark):
    tables = {"a": spark.createDataFrame([(1, "x", 0.5), (1, None, 0.5)], "i int, t string, d double"),
              "b": spark.createDataFrame([("x", 2)], "t string, i bigint")}
    found = prof.value_counts(tables).select("table_name", "column_name", "txt", "lng", "dbl", "n", "num").collect()
    assert {tuple(r) for r in found} == {
        ("a", "i", None, 1, None, 2, 1.0), ("a", "t", "x", None, None, 1, None), ("a", "t", None, None, None, 1, None),
        ("a", "d", None, None, 0.5, 2, 0.5), ("b", "t", "x", None, None, 1, None), ("b", "i", None, 2, None, 1, 2.0)}


def test_wasserstein_hand_case(spark):
    per_value = spark.createDataFrame([("x", 0.0, 1, 0), ("x", 1.0, 0, 1), ("x", 2.0, 1, 0), ("x", 3.0, 0, 1)],
                                      "column_name string, v double, nb bigint, nc bigint")
    # baseline 0, 2 (std 1) and current 1, 3: W = 1.
    assert dr.wasserstein(per_value, ["column_name"], "v").first().distance == pytest.approx(1.0)


def test_jensen_shannon_bounds(spark):
    same = spark.createDataFrame([("c", "a", 3, 3), ("c", "b", 1, 1)], "column_name string, v string, nb bigint, nc bigint")
    assert dr.jensen_shannon(same, ["column_name"]).first().distance == pytest.approx(0.0, abs=1e-12)
    apart = spark.createDataFrame([("c", "a", 3, 0), ("c", "b", 0, 2)], "column_name string, v string, nb bigint, nc bigint")
    assert dr.jensen_shannon(apart, ["column_name"]).first().distance == pytest.approx(np.sqrt(np.log(2)))


def test_key_and_orphan_counts(spark):
    keys = spark.createDataFrame([(1,), (1,), (1,), (2,)], "k bigint")
    assert prof.key_check("t", keys, "k").first().duplicate_keys == 1
    child = spark.createDataFrame([(1,), (9,), (9,), (None,)], "k bigint")
    parent = spark.createDataFrame([(1,)], "k bigint")
    assert prof.orphan_check("c", child, "k", "p", parent, "k").first().orphan_keys == 2


def test_preprocessing_statistics_and_unseen_category(spark):
    train = spark.createDataFrame(
        [(1.0, 0.0, "b"), (2.0, 0.0, "a"), (3.0, 0.0, "b"), (10.0, 0.0, "a"), (None, 0.0, None),
         (2.5, 0.0, "a"), (2.5, 0.0, "b"), (2.5, 5.0, "b")],
        "x double, z double, c string")
    # x: median of 1, 2, 2.5, 2.5, 2.5, 3, 10 is 2.5; z: seven zeros and one 5 (IQR 0, scale 1).
    model = Preprocessor(numericCols=["x", "z"], categoricalCols=["c"]).fit(train)
    stats = {s["feature"]: s for s in model.stats()}
    assert stats["x"]["median"] == pytest.approx(2.5)
    assert stats["z"]["scale"] == 1.0
    assert stats["c"]["mode"] == "b" and stats["c"]["vocabulary"] == ["a", "b"]
    test = spark.createDataFrame([(None, 5.0, "zz")], "x double, z double, c string")
    arr = model.transform(test).first().features_array
    assert arr == [0.0, 5.0, 0.0, 0.0]


def test_mode_tie_goes_to_smallest(spark):
    train = spark.createDataFrame([("b",), ("a",), ("b",), ("a",), (None,)], "c string")
    model = Preprocessor(numericCols=[], categoricalCols=["c"]).fit(train)
    assert model.stats()[0]["mode"] == "a"


def test_split_quota_and_determinism(spark):
    rows = [(i, 1 if i % 10 == 0 else 0) for i in range(1, 1001)]
    df = spark.createDataFrame(rows, "id bigint, y bigint")
    a = stratified_split(df, "id", "y", 0.2, 42)
    b = stratified_split(df.repartition(5).orderBy(F.rand(1)), "id", "y", 0.2, 42)
    assert sorted(a.collect()) == sorted(b.collect())
    valid = a.filter(F.col("split") == "valid").join(df, "id").groupBy("y").count()
    assert {r.y: r["count"] for r in valid.collect()} == {0: 180, 1: 20}
    other = stratified_split(df, "id", "y", 0.2, 7)
    assert sorted(a.collect()) != sorted(other.collect())


def test_folds_balanced(spark):
    rows = [(i, 1 if i % 7 == 0 else 0) for i in range(1, 503)]
    df = spark.createDataFrame(rows, "id bigint, y bigint")
    folds = stratified_folds(df, "id", "y", 5, 42).join(df, "id")
    sizes = folds.groupBy("y", "fold").count().collect()
    for y in (0, 1):
        n = sum(r["count"] for r in sizes if r.y == y)
        assert {r["count"] for r in sizes if r.y == y} <= {n // 5, -(-n // 5)}


def test_pairwise_correlation_skips_nulls(spark):
    rng = np.random.default_rng(5)
    a = rng.normal(size=500)
    b = 0.5 * a + rng.normal(size=500)
    c = np.full(500, 3.0)
    pdf = pd.DataFrame({"a": a, "b": b, "c": c})
    pdf.loc[::7, "b"] = np.nan
    df = spark.createDataFrame(pdf).select(*[F.nanvl(F.col(x), F.lit(None).cast("double")).alias(x) for x in "abc"])
    got = {(r.column_a, r.column_b): r for r in pairwise_correlations(df, ["a", "b", "c"]).collect()}
    mask = ~np.isnan(pdf.b)
    assert got[("a", "b")].r == pytest.approx(np.corrcoef(a[mask], pdf.b[mask])[0, 1], rel=1e-9)
    assert got[("a", "b")].rows == mask.sum()
    assert got[("a", "c")].r is None  # constant side
