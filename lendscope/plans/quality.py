"""Profiling, data-quality and leakage-audit jobs over the credit tables.

``profile_tables`` computes every table's profile in one pass per table and
stores one JSON profile document per table; the report jobs
(``quality_scorecard``, ``data_dictionary``, ``table_inventory``,
``top_missing_columns``, ``constant_columns``) read those documents, never the
data. Run on their own, they first build and store the documents.
"""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendscope.operators import profile as prof
from lendscope.operators.ordered import exact_quantiles
from lendscope.plans.features import APPLICATION_FEATURES, with_application_features
from lendscope.plans.value_store import stored_value_counts
from lendscope.session import job_dir
from lendscope.sources.tables import (
    CREDIT_TABLES,
    FOREIGN_KEYS,
    ID,
    LABEL,
    PRIMARY_KEYS,
    Tables,
)

# Description-sheet labels that do not follow "<table>.csv".
DESCRIPTION_LABELS = {
    "application_train": "application_{train|test}.csv",
    "application_test": "application_{train|test}.csv",
    "pos_cash_balance": "POS_CASH_balance.csv",
}

# (table, day or month offset column) pairs that history features read; a positive
# offset lies after the application day.
AUDITED_OFFSETS = [
    ("bureau", "DAYS_CREDIT"),
    ("previous_application", "DAYS_DECISION"),
    ("pos_cash_balance", "MONTHS_BALANCE"),
    ("credit_card_balance", "MONTHS_BALANCE"),
    ("installments_payments", "DAYS_INSTALMENT"),
    ("installments_payments", "DAYS_ENTRY_PAYMENT"),
]

STAT_COLUMNS = ["column_name", "data_type", "row_count", "null_count", "null_pct", "distinct_count",
                "min_value", "max_value", "mean_value", "median_value"]


def _tables(spark: SparkSession, data_dir: str, names: list[str]) -> dict[str, DataFrame]:
    t = Tables(spark, data_dir)
    return {n: t[n] for n in names}


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


# --------------------------------------------------------------------------- checks


def duplicate_checks(tables: dict[str, DataFrame]) -> DataFrame:
    return _union([prof.duplicate_rows(n, df) for n, df in tables.items()])


def key_checks(tables: dict[str, DataFrame]) -> DataFrame:
    return _union([prof.key_check(n, tables[n], k) for n, k in PRIMARY_KEYS.items() if n in tables])


def orphan_checks(tables: dict[str, DataFrame]) -> DataFrame:
    spine = tables["application_train"].select(ID).unionByName(tables["application_test"].select(ID))
    parts = []
    for child, col, parent, parent_col in FOREIGN_KEYS:
        parent_df = spine if parent == "spine" else tables[parent]
        parts.append(prof.orphan_check(child, tables[child], col, parent, parent_df, parent_col))
    return _union(parts)


# --------------------------------------------------------------------------- profile documents


def profile_documents(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table holding its column statistics, top values, duplicate rows,
    key check and orphan checks as nested fields."""
    counts = prof.value_counts(tables)
    stats = prof.column_stats(spark, tables, counts)
    tops = prof.top_values(stats, counts)
    col_docs = stats.groupBy("table_name").agg(
        F.first("row_count").alias("row_count"),
        F.count(F.lit(1)).cast("int").alias("column_count"),
        F.sort_array(F.collect_list(F.struct(
            "position", "column_name", "data_type", "spark_type", "null_count", "null_pct", "distinct_count",
            "min_value", "max_value", "mean_value", "median_value"))).alias("columns"),
    )
    top_docs = tops.groupBy("table_name").agg(
        F.sort_array(F.collect_list(F.struct("column_name", "rank", "value", "count"))).alias("top_values")
    )
    dups = duplicate_checks(tables).select("table_name", "duplicate_rows")
    keys = key_checks(tables).select(
        "table_name",
        F.struct("key_column", "distinct_keys", "duplicate_keys", "null_keys", "is_unique").alias("primary_key"),
    )
    fks = orphan_checks(tables).groupBy("table_name").agg(
        F.collect_list(F.struct("column_name", "ref_table", "ref_column", "child_keys", "orphan_keys"))
        .alias("foreign_keys")
    )
    return (
        col_docs.join(top_docs, "table_name", "left")
        .join(dups, "table_name", "left")
        .join(keys, "table_name", "left")
        .join(fks, "table_name", "left")
    )


def write_profiles(docs: DataFrame, path: str) -> str:
    """Store one JSON document per table under ``path/table_name=<name>/``."""
    docs.write.mode("errorifexists").partitionBy("table_name").json(path)
    return path


def read_profiles(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.json(path)


def stored_profiles(spark: SparkSession, data_dir: str, profile_path: str | None = None) -> DataFrame:
    """Profiles read from their stored documents, building and storing them first when
    no path is given."""
    if profile_path is None:
        profile_path = job_dir(spark, "profiles")
        write_profiles(profile_documents(spark, _tables(spark, data_dir, CREDIT_TABLES)), profile_path)
    return read_profiles(spark, profile_path)


def profile_columns(docs: DataFrame) -> DataFrame:
    """Column statistics rows out of profile documents."""
    return docs.select("table_name", F.explode("columns").alias("c")).select(
        "table_name",
        "c.column_name",
        F.col("c.position").cast("int").alias("position"),
        "c.data_type",
        "c.spark_type",
        F.col("c.null_count").cast("bigint").alias("null_count"),
        F.col("c.null_pct").cast("double").alias("null_pct"),
        F.col("c.distinct_count").cast("bigint").alias("distinct_count"),
        F.col("c.min_value").cast("double").alias("min_value"),
        F.col("c.max_value").cast("double").alias("max_value"),
        F.col("c.mean_value").cast("double").alias("mean_value"),
        F.col("c.median_value").cast("double").alias("median_value"),
    )


def profile_top_values(docs: DataFrame) -> DataFrame:
    return docs.select("table_name", F.explode("top_values").alias("t")).select(
        "table_name", "t.column_name", F.col("t.rank").cast("int").alias("rank"), "t.value",
        F.col("t.count").cast("bigint").alias("count")
    )


# --------------------------------------------------------------------------- jobs reading data


def column_profile(spark: SparkSession, data_dir: str, counts_path: str | None = None) -> DataFrame:
    """Per-column profile of application_train.

    With ``counts_path``, value counts are kept there and later runs read only files added since.
    """
    tables = _tables(spark, data_dir, ["application_train"])
    counts = stored_value_counts(spark, data_dir, "application_train", counts_path) if counts_path else None
    return prof.column_stats(spark, tables, counts).select(*STAT_COLUMNS)


def profile_tables(spark: SparkSession, data_dir: str, profile_path: str | None = None) -> DataFrame:
    """Profile all eight credit tables; store one profile document per table and
    return the column statistics read back from the stored documents."""
    path = profile_path or job_dir(spark, "profiles")
    write_profiles(profile_documents(spark, _tables(spark, data_dir, CREDIT_TABLES)), path)
    docs = read_profiles(spark, path)
    return profile_columns(docs.withColumn("row_count", F.col("row_count").cast("bigint"))).join(
        docs.select("table_name", F.col("row_count").cast("bigint").alias("row_count")), "table_name"
    ).select("table_name", *STAT_COLUMNS)


def top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten most frequent values of each low-cardinality text column of application_train."""
    tables = _tables(spark, data_dir, ["application_train"])
    counts = prof.value_counts(tables)
    stats = prof.column_stats(spark, tables, counts)
    return prof.top_values(stats, counts).select("column_name", "rank", "value", "count")


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fully repeated rows per credit table."""
    return duplicate_checks(_tables(spark, data_dir, CREDIT_TABLES))


def primary_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Uniqueness of each declared primary key."""
    return key_checks(_tables(spark, data_dir, list(PRIMARY_KEYS)))


def foreign_key_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct child keys without a parent, per declared relationship."""
    return orphan_checks(_tables(spark, data_dir, CREDIT_TABLES))


def sentinel_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applications at the 365243 DAYS_EMPLOYED sentinel, by income type."""
    apps = Tables(spark, data_dir)["application_train"]
    per_type = apps.groupBy(F.col("NAME_INCOME_TYPE").alias("name_income_type")).agg(
        F.count(F.when(F.col("DAYS_EMPLOYED") == 365243, F.lit(1))).alias("sentinel_rows"),
        F.count(F.lit(1)).alias("_rows"),
    )
    # One row per income type: the window spans a handful of rows.
    everything = Window.partitionBy()
    totals = per_type.select(
        "*",
        F.sum("sentinel_rows").over(everything).alias("table_sentinel_rows"),
        F.sum("_rows").over(everything).alias("_table_rows"),
    )
    return totals.filter(F.col("sentinel_rows") > 0).select(
        "name_income_type",
        "sentinel_rows",
        (F.lit(100.0) * F.col("sentinel_rows") / F.col("table_sentinel_rows")).alias("group_pct"),
        "table_sentinel_rows",
        (F.lit(100.0) * F.col("table_sentinel_rows") / F.col("_table_rows")).alias("table_sentinel_pct"),
    )


def target_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class balance of the training label."""
    apps = Tables(spark, data_dir)["application_train"]
    per_class = apps.groupBy(F.col(LABEL).alias("target")).agg(F.count(F.lit(1)).alias("rows"))
    # One row per class value: the window spans two or three rows.
    everything = Window.partitionBy()
    with_totals = per_class.select(
        "*",
        F.sum("rows").over(everything).alias("_all"),
        F.sum(F.when(F.col("target") == 0, F.col("rows"))).over(everything).alias("_neg"),
        F.sum(F.when(F.col("target") == 1, F.col("rows"))).over(everything).alias("_pos"),
    )
    return with_totals.select(
        "target",
        "rows",
        (F.lit(100.0) * F.col("rows") / F.col("_all")).alias("pct"),
        F.when(F.col("_pos") > 0, F.coalesce(F.col("_neg"), F.lit(0)) / F.col("_pos")).alias("neg_to_pos_ratio"),
    )


def describe_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample std, min, quartiles and max of the derived application columns."""
    apps = with_application_features(Tables(spark, data_dir)["application_train"])
    long = apps.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("v"))
                            for c in APPLICATION_FEATURES])).alias("x")
    ).select("x.*")
    moments = long.groupBy("feature").agg(
        F.count("v").alias("count"),
        F.avg("v").alias("mean"),
        F.stddev_samp("v").alias("std"),
        F.min("v").alias("min"),
        F.max("v").alias("max"),
    )
    counts = long.filter(F.col("v").isNotNull()).groupBy("feature", "v").agg(F.count(F.lit(1)).alias("n"))
    quartiles = exact_quantiles(counts, ["feature"], "v", "n", {"p25": 0.25, "p50": 0.5, "p75": 0.75})
    names = spark.createDataFrame([(c, i) for i, c in enumerate(APPLICATION_FEATURES)], "feature string, pos int")
    out = names.join(moments, "feature", "left").join(quartiles, "feature", "left")
    return out.select(
        "feature",
        F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count"),
        "mean",
        F.when(F.col("count") >= 2, F.col("std")).alias("std"),
        "min", "p25", "p50", "p75", "max",
    )


def feature_sanity(spark: SparkSession, data_dir: str) -> DataFrame:
    """No infinities, the sentinel rate, and no employment years on sentinel rows."""
    apps = with_application_features(Tables(spark, data_dir)["application_train"])
    infinite = reduce(lambda a, b: a + b, [
        F.count(F.when(F.abs(F.col(c).cast("double")) == F.lit(float("inf")), F.lit(1))) for c in APPLICATION_FEATURES
    ])
    return apps.agg(
        infinite.cast("bigint").alias("infinite_values"),
        F.avg(F.col("is_employment_unknown").cast("double")).alias("unknown_employment_rate"),
        F.count(F.when(F.col("is_employment_unknown") == 1, F.lit(1))).alias("sentinel_rows"),
        F.count(F.when((F.col("is_employment_unknown") == 1) & F.col("employment_years").isNotNull(), F.lit(1)))
        .alias("sentinel_rows_with_years"),
    )


class AuditFailed(RuntimeError):
    pass


def future_date_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    t = Tables(spark, data_dir)
    parts = []
    by_table: dict[str, list[str]] = {}
    for table, column in AUDITED_OFFSETS:
        by_table.setdefault(table, []).append(column)
    for table, columns in by_table.items():
        df = t[table]
        # One scan per table covers all of its audited columns.
        aggs = []
        for c in columns:
            v = F.col(c).cast("double")
            aggs += [F.min(v).alias(f"{c}__min"), F.max(v).alias(f"{c}__max"),
                     F.count(F.when(v > 0, F.lit(1))).alias(f"{c}__pos")]
        one = df.agg(*aggs)
        parts.append(one.select(F.explode(F.array(*[
            F.struct(F.lit(table).alias("table_name"), F.lit(c).alias("column_name"),
                     F.col(f"{c}__min").alias("min_value"), F.col(f"{c}__max").alias("max_value"),
                     F.col(f"{c}__pos").alias("positive_rows"))
            for c in columns])).alias("r")).select("r.*"))
    out = _union(parts)
    return out.withColumn("passed", F.col("positive_rows") == 0)


def future_date_audit(spark: SparkSession, data_dir: str, fail: bool = False) -> DataFrame:
    """Leakage audit of history offsets dated after the application day.

    The result is materialised once; when any pair has positive rows the audit
    has failed, which raises ``AuditFailed`` if ``fail`` is set (the rows are
    always returned otherwise, so the findings can be reported).
    """
    findings = future_date_findings(spark, data_dir)
    rows = findings.collect()  # six rows, one per audited pair
    result = spark.createDataFrame(rows, findings.schema)
    failing = [f"{r.table_name}.{r.column_name}" for r in rows if not r.passed]
    if failing:
        message = "history rows dated after the application: " + ", ".join(failing)
        if fail:
            raise AuditFailed(message)
        logging.getLogger(__name__).warning("future-date audit failed: %s", message)
    return result


def categorical_cardinality(spark: SparkSession, data_dir: str, k: int = 15) -> DataFrame:
    """Text columns of application_train with the most distinct values."""
    stats = prof.column_stats(spark, _tables(spark, data_dir, ["application_train"]))
    w = Window.orderBy(F.col("distinct_count").desc(), F.col("position").asc())
    # The window spans one row per text column of one table: bounded by its schema.
    ranked = stats.filter(F.col("spark_type") == "string").withColumn("rank", F.row_number().over(w))
    return ranked.filter(F.col("rank") <= k).select(F.col("rank").cast("int"), "column_name", "distinct_count")


# --------------------------------------------------------------------------- reports over stored profiles


def top_missing_from_profiles(docs: DataFrame, k: int = 3) -> DataFrame:
    cols = profile_columns(docs).filter(F.col("null_pct") > 0)
    w = Window.partitionBy("table_name").orderBy(F.col("null_pct").desc(), F.col("position").asc())
    ranked = cols.withColumn("rank", F.row_number().over(w))
    return ranked.filter(F.col("rank") <= k).select("table_name", F.col("rank").cast("int"), "column_name", "null_pct")


def constant_columns_from_profiles(docs: DataFrame) -> DataFrame:
    cols = profile_columns(docs).filter(F.col("distinct_count") <= 1)
    return cols.select("table_name", "column_name", "distinct_count")


def table_inventory_from_profiles(docs: DataFrame) -> DataFrame:
    cols = profile_columns(docs).groupBy("table_name").agg(
        F.count(F.lit(1)).cast("int").alias("column_count"),
        F.count(F.when(F.col("data_type") == prof.NUMERIC, F.lit(1))).cast("int").alias("numeric_columns"),
        F.count(F.when(F.col("data_type") != prof.NUMERIC, F.lit(1))).cast("int").alias("categorical_columns"),
    )
    return docs.select(
        "table_name",
        F.col("row_count").cast("bigint").alias("row_count"),
        F.col("primary_key.key_column").alias("key_column"),
        F.col("primary_key.is_unique").alias("key_unique"),
    ).join(cols, "table_name").select(
        "table_name", "row_count", "column_count", "numeric_columns", "categorical_columns", "key_column",
        "key_unique"
    )


def quality_scorecard_from_profiles(docs: DataFrame) -> DataFrame:
    cols = profile_columns(docs)
    worst_w = Window.partitionBy("table_name").orderBy(F.col("null_pct").desc(), F.col("position").asc())
    # A few NULLs in very many rows have a rounded share of 0, so their count decides.
    worst = cols.filter(F.col("null_count") > 0).withColumn("_r", F.row_number().over(worst_w)).filter(
        F.col("_r") == 1).select("table_name", F.col("column_name").alias("worst_missing_column"),
                                 F.col("null_pct").alias("_worst_pct"))
    consts = cols.groupBy("table_name").agg(
        F.count(F.when(F.col("distinct_count") <= 1, F.lit(1))).cast("int").alias("constant_columns"))
    fk = docs.select("table_name", F.explode_outer("foreign_keys").alias("fk")).groupBy("table_name").agg(
        F.sum(F.col("fk.orphan_keys").cast("bigint")).alias("orphan_keys"))
    return docs.select(
        "table_name",
        F.col("row_count").cast("bigint").alias("row_count"),
        F.size("columns").cast("int").alias("column_count"),
        F.col("duplicate_rows").cast("bigint").alias("duplicate_rows"),
        F.col("primary_key.duplicate_keys").cast("bigint").alias("duplicate_keys"),
    ).join(fk, "table_name", "left").join(worst, "table_name", "left").join(consts, "table_name", "left").select(
        "table_name", "row_count", "column_count", "duplicate_rows", "duplicate_keys", "orphan_keys",
        "worst_missing_column",
        F.coalesce(F.bround(F.col("_worst_pct"), 4), F.lit(0.0)).alias("worst_missing_pct"),
        F.coalesce(F.col("constant_columns"), F.lit(0)).alias("constant_columns"),
    )


def data_dictionary_from_profiles(docs: DataFrame, descriptions: DataFrame) -> DataFrame:
    cols = profile_columns(docs)
    label = F.coalesce(
        F.element_at(F.create_map(*[x for k, v in DESCRIPTION_LABELS.items() for x in (F.lit(k), F.lit(v))]),
                     F.col("table_name")),
        F.concat(F.col("table_name"), F.lit(".csv")),
    )
    keyed = cols.withColumn("_label", label)
    desc = descriptions.select(
        F.col("table_label").alias("_label"),
        F.trim(F.col("column_name")).alias("column_name"),
        "desc_id", "description", "special",
    )
    # The description sheet is a fixed, small sheet; pick the lowest desc_id per match.
    matched = keyed.join(desc, ["_label", "column_name"], "left")
    w = Window.partitionBy("table_name", "column_name").orderBy(F.col("desc_id").asc_nulls_last())
    best = matched.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") == 1)
    tops = profile_top_values(docs).filter(F.col("rank") <= 5).groupBy("table_name", "column_name").agg(
        F.sort_array(F.collect_list(F.struct("rank", F.coalesce(F.col("value"), F.lit("NULL")).alias("v"))))
        .alias("_tops"))
    out = best.join(tops, ["table_name", "column_name"], "left")
    return out.select(
        "table_name", "column_name", "data_type", "description", "special", "null_pct", "distinct_count",
        F.coalesce(F.transform("_tops", lambda x: x["v"]), F.array().cast("array<string>")).alias("top_values"),
    )


def top_missing_columns(spark: SparkSession, data_dir: str, profile_path: str | None = None) -> DataFrame:
    """Up to three columns with the highest non-zero missing share per credit table."""
    return top_missing_from_profiles(stored_profiles(spark, data_dir, profile_path))


def constant_columns(spark: SparkSession, data_dir: str, profile_path: str | None = None) -> DataFrame:
    """Columns of the credit tables with at most one distinct non-NULL value."""
    return constant_columns_from_profiles(stored_profiles(spark, data_dir, profile_path))


def table_inventory(spark: SparkSession, data_dir: str, profile_path: str | None = None) -> DataFrame:
    """Rows, columns, numeric and categorical counts, declared key and whether it holds."""
    return table_inventory_from_profiles(stored_profiles(spark, data_dir, profile_path))


def quality_scorecard(spark: SparkSession, data_dir: str, profile_path: str | None = None) -> DataFrame:
    """One data-quality line per credit table."""
    return quality_scorecard_from_profiles(stored_profiles(spark, data_dir, profile_path))


def data_dictionary(spark: SparkSession, data_dir: str, profile_path: str | None = None) -> DataFrame:
    """Column profiles joined to the description sheet, with five most frequent values."""
    docs = stored_profiles(spark, data_dir, profile_path)
    return data_dictionary_from_profiles(docs, Tables(spark, data_dir)["column_descriptions"])


# --------------------------------------------------------------------------- two-table comparison


def train_test_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled and unlabelled applications side by side, label excluded."""
    t = Tables(spark, data_dir)
    sides = {"train": t["application_train"].drop(LABEL), "test": t["application_test"]}
    counts = prof.value_counts(sides)
    stats = prof.column_stats(spark, sides, counts)
    top = (
        counts.join(stats.filter(F.col("spark_type") == "string").select("table_name", "column_name"),
                    ["table_name", "column_name"], "left_semi")
        .filter(F.col("txt").isNotNull())
        .groupBy("table_name", "column_name")
        .agg(F.min_by(F.col("txt"), F.struct(-F.col("n"), F.col("txt"))).alias("top_value"))
    )
    per_side = stats.join(top, ["table_name", "column_name"], "left").withColumn(
        "null_pct", F.when(F.col("row_count") > 0, F.lit(100.0) * F.col("null_count") / F.col("row_count")))
    train = per_side.filter(F.col("table_name") == "train").select(
        "column_name", F.col("position").alias("_pos_train"),
        F.col("null_pct").alias("train_null_pct"), F.col("distinct_count").alias("train_distinct"),
        F.col("mean_value").alias("train_mean"), F.col("top_value").alias("train_top_value"))
    test = per_side.filter(F.col("table_name") == "test").select(
        "column_name", F.col("position").alias("_pos_test"),
        F.col("null_pct").alias("test_null_pct"), F.col("distinct_count").alias("test_distinct"),
        F.col("mean_value").alias("test_mean"), F.col("top_value").alias("test_top_value"))
    both = train.join(test, "column_name", "full")
    present = (F.when(F.col("_pos_train").isNotNull() & F.col("_pos_test").isNotNull(), F.lit("both"))
               .when(F.col("_pos_train").isNotNull(), F.lit("train")).otherwise(F.lit("test")))
    return both.select(
        "column_name", present.alias("present_in"), "train_null_pct", "test_null_pct", "train_distinct",
        "test_distinct", "train_mean", "test_mean", "train_top_value", "test_top_value",
    )


# --------------------------------------------------------------------------- approximate profile


def _sketch_key(name: str, data_type) -> "F.Column":
    """HLL sketches take integers or text; fractions go in by their exact text form."""
    from pyspark.sql import types as T

    if isinstance(data_type, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return F.col(name).cast("bigint")
    return F.col(name).cast("string")


def approx_column_profile(spark: SparkSession, data_dir: str, relative_error: float = 0.001,
                          sketch_log_k: int = 14) -> DataFrame:
    """Approximate distinct counts (HyperLogLog sketches, about 0.8% standard error at
    the default size) and quartiles (Greenwald-Khanna) of every numeric column: one
    scan per table, fixed-size sketches, no exact sort and no per-value shuffle."""
    tables = _tables(spark, data_dir, CREDIT_TABLES)
    parts = []
    accuracy = int(round(1.0 / relative_error))
    for name, df in tables.items():
        numeric = [f.name for f in df.schema.fields if prof.kind_of(f.dataType) == prof.NUMERIC]
        if not numeric:
            continue
        aggs = [F.count(F.lit(1)).alias("__rows")]
        for c in numeric:
            aggs += [
                F.count(F.when(F.col(c).isNull(), F.lit(1))).alias(f"{c}__nulls"),
                F.hll_sketch_estimate(F.hll_sketch_agg(_sketch_key(c, df.schema[c].dataType), sketch_log_k))
                .alias(f"{c}__ndv"),
                F.percentile_approx(F.col(c).cast("double"), [0.25, 0.5, 0.75], accuracy).alias(f"{c}__q"),
            ]
        one = df.agg(*aggs)
        parts.append(one.select(F.explode(F.array(*[
            F.struct(F.lit(name).alias("table_name"), F.lit(c).alias("column_name"),
                     F.col("__rows").alias("rows"), F.col(f"{c}__nulls").alias("null_count"),
                     F.when(F.col(f"{c}__nulls") < F.col("__rows"), F.col(f"{c}__ndv")).alias("approx_distinct"),
                     F.col(f"{c}__q")[0].alias("approx_p25"), F.col(f"{c}__q")[1].alias("approx_median"),
                     F.col(f"{c}__q")[2].alias("approx_p75"))
            for c in numeric])).alias("r")).select("r.*"))
    return _union(parts)


def land_raw_tables(spark: SparkSession, data_dir: str, landing_dir: str | None = None) -> DataFrame:
    """Land the eleven raw tables into typed columnar tables, resuming where a stopped run left off."""
    from lendscope.sources.landing import land_all

    return land_all(spark, data_dir, landing_dir or job_dir(spark, "landing"))
