"""Tables split by key: upserts leave untouched parts alone, and readers always see a whole table."""

import os

from pyspark.sql import functions as F

from lendscope.sources.keyed import create_keyed, read_keyed, upsert_keyed


def _data_files(path):
    return {os.path.join(folder, f) for folder, _, files in os.walk(path) for f in files if f.endswith(".parquet")}


def test_a_small_upsert_rewrites_one_part(spark, tmp_path):
    path = str(tmp_path / "t")
    rows = spark.range(1000).select("id", F.lit("old").alias("v"))
    create_keyed(rows, path, ["id"], parts=8)
    before = _data_files(path)
    # The key's type may differ from the table's, and a new column is NULL in all other rows.
    new = spark.createDataFrame([(5, "new", 1.5)], "id int, v string, w double")
    first = upsert_keyed(new, path)
    added = _data_files(path) - before
    assert before <= _data_files(path) and len({os.path.dirname(f) for f in added}) == 1
    got = {r.id: (r.v, r.w) for r in first.collect()}
    assert len(got) == first.count() == 1000
    assert got[5] == ("new", 1.5) and {v for k, v in got.items() if k != 5} == {("old", None)}
    assert sorted(upsert_keyed(new, path).collect()) == sorted(first.collect())


def test_lookup_reads_only_parts_of_its_keys(spark, tmp_path):
    path = str(tmp_path / "t")
    create_keyed(spark.range(1000).toDF("id"), path, ["id"], parts=8)
    upsert_keyed(spark.createDataFrame([(2000,)], "id bigint"), path)
    wanted = spark.createDataFrame([(7,), (2000,), (-1,)], "id int")
    some = read_keyed(spark, path, wanted)
    assert {r.id for r in some.join(wanted, "id", "left_semi").collect()} == {7, 2000}
    assert some.count() < 600


def test_empty_table(spark, tmp_path):
    path = str(tmp_path / "t")
    assert create_keyed(spark.range(0).toDF("id"), path, ["id"], parts=1).count() == 0
    assert upsert_keyed(spark.range(2).toDF("id"), path).count() == 2
