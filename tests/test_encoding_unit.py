"""The encoding with its vocabulary in a table gives the vectors of the one that holds it in the model."""

import os

import pytest
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from lendscope.operators.encoding import fit_encoding
from lendscope.operators.preprocess import Preprocessor
from lendscope.plans import modeling

SCHEMA = "id int, x double, c string, d string, e string"


def test_equals_the_encoding_held_by_the_model(spark):
    train = spark.createDataFrame(
        [(1, 1.0, "b", "p", None), (2, 4.0, "a", None, None), (3, None, None, "q", None), (4, 9.0, "b", "", None)], SCHEMA)
    rows = spark.createDataFrame(
        [(1, None, None, None, "new"), (2, 2.0, "unseen", "q", None), (3, 9.0, "a", "", None), (3, 9.0, "a", "", None)], SCHEMA)
    got = fit_encoding(train, ["x"], ["c", "d", "e"]).transform(rows)
    want = Preprocessor(numericCols=["x"], categoricalCols=["c", "d", "e"]).fit(train).transform(rows)
    assert got.columns == [*rows.columns, "features"]
    assert sorted((r.id, r.f) for r in got.select("id", vector_to_array("features").alias("f")).collect()) == \
        sorted((r.id, r.features_array) for r in want.collect())


def test_text_column_of_very_many_values(spark):
    rows = spark.range(200_000).select("id", F.format_string("v%07d", F.col("id")).alias("c"))
    encoding = fit_encoding(rows, [], ["c"])
    assert encoding.texts[0].values == 200_000 and encoding.texts[0].mode == "v0000000"
    some = encoding.transform(rows.filter(F.col("id") % 50_000 == 7)).collect()
    assert sorted((r.id, r.features.size, list(r.features.indices)) for r in some) == [
        (i, 200_000, [i]) for i in (7, 50_007, 100_007, 150_007)]


def test_holdout_rows_are_encoded_with_development_statistics(spark, data_root):
    data_dir = os.path.join(data_root, "sf0.001")
    fitted = modeling.preprocess_fit(spark, data_dir).collect()
    rows = modeling.preprocess_transform(spark, data_dir).collect()
    slots = sum(1 if r.kind == "numeric" else len(r.vocabulary) for r in fitted if not r.dropped)
    assert rows and {len(r.features) for r in rows} == {slots}
    assert all(v is not None and v == v for r in rows for v in r.features)
    numbers = [r for r in fitted if r.kind == "numeric" and not r.dropped]
    data = modeling.model_data(modeling.Tables(spark, data_dir))
    raw = {r.SK_ID_CURR: r for r in data.holdout().collect()}
    assert set(raw) == {r.SK_ID_CURR for r in rows}
    order = {c: i for i, c in enumerate(data.numeric)}
    numbers.sort(key=lambda r: order[r.feature])
    for row in rows[:20]:
        for i, column in enumerate(numbers):
            value = raw[row.SK_ID_CURR][column.feature]
            assert row.features[i] == pytest.approx(0.0 if value is None else (value - column.median) / column.scale)
