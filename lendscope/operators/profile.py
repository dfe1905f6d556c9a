"""Table profiling and data-quality checks as DataFrame operators.

Column statistics are derived from one table of counts per (table, column,
value): every row is exploded once into (column, value) pairs and counted in a
single aggregation, with map-side partial counts. Distinct counts, NULL counts,
min, max, mean, exact medians and top values all come from that table, so a
table is scanned once however many columns it has. Exact medians use the
bucketed running totals of ``ordered``.

Missing values are NULL only (NaN is turned into NULL when tables are read).
Text compares exactly. Integral values are counted as integers, never as
doubles, so large ids stay distinct.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lendscope.operators.ordered import exact_median
from lendscope.session import job_dir

NUMERIC = "numeric"
CATEGORICAL = "categorical"
TOP_VALUE_MAX_DISTINCT = 100


def kind_of(data_type: T.DataType) -> str:
    return NUMERIC if isinstance(data_type, T.NumericType) else CATEGORICAL


def column_catalog(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """One row per (table, column): schema position and kind. Built from schemas only."""
    rows = [
        (name, field.name, pos, kind_of(field.dataType), field.dataType.simpleString())
        for name, df in tables.items()
        for pos, field in enumerate(df.schema.fields)
    ]
    schema = "table_name string, column_name string, position int, data_type string, spark_type string"
    return spark.createDataFrame(rows, schema)


def _cell(field: T.StructField, place: int) -> Column:
    c = F.col(field.name)
    txt, lng, dbl = (F.lit(None).cast(kind) for kind in ("string", "bigint", "double"))
    if isinstance(field.dataType, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        lng = c.cast("bigint")
    elif isinstance(field.dataType, T.NumericType):
        dbl = c.cast("double")
    else:
        txt = c.cast("string")
    return F.struct(F.lit(place).alias("place"), txt.alias("txt"), lng.alias("lng"), dbl.alias("dbl"))


def value_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows per (table_name, column_name, value), NULL forming one group per column.

    The value sits in ``txt`` (text and other non-numeric columns), ``lng``
    (integers) or ``dbl`` (fractions); ``num`` is the numeric value as double.
    The counts are stored, since every statistic of a profile or comparison reads them, each only some columns.
    """
    names = [(name, column) for name, df in tables.items() for column in df.columns]
    cells = [_cells(df, df.columns, names.index((name, df.columns[0]))) for name, df in tables.items()]
    counts = _count_values(reduce(DataFrame.unionByName, cells), [], names)
    path = job_dir(counts.sparkSession, "value-counts")
    counts.write.parquet(path)
    return counts.sparkSession.read.parquet(path)


def value_counts_by(df: DataFrame, group: Column, columns: list[str]) -> DataFrame:
    """``value_counts`` of some columns per value of ``group``, which takes the place of the table's name."""
    return _count_values(_cells(df, columns, 0, group.alias("table_name")), ["table_name"], [(None, c) for c in columns])


def _cells(df: DataFrame, columns: list[str], first: int, *group: Column) -> DataFrame:
    """One row per row and column; columns are numbered from ``first``."""
    cells = F.explode(F.array(*[_cell(df.schema[name], first + i) for i, name in enumerate(columns)])).alias("cell")
    return df.select(*group, cells).select(*(["table_name"] if group else []), "cell.*")


def _count_values(stacked: DataFrame, group: list[str], names: list[tuple[str | None, str]]) -> DataFrame:
    """Counts per value; ``names`` has the table and column of each number. Every cell is a row here, so names come last."""
    counted = stacked.groupBy(*group, "place", "txt", "lng", "dbl").agg(F.count(F.lit(1)).alias("n"))
    tables, columns = (F.array(*[F.lit(name) for name in some])[F.col("place")] for some in zip(*names))
    return counted.select(F.col("table_name") if group else tables.alias("table_name"), columns.alias("column_name"), "txt",
                          "lng", "dbl", "n", F.coalesce(F.col("dbl"), F.col("lng").cast("double")).alias("num"))


def _is_null_group() -> Column:
    return F.col("txt").isNull() & F.col("lng").isNull() & F.col("dbl").isNull()


def column_stats(spark: SparkSession, tables: dict[str, DataFrame], counts: DataFrame | None = None) -> DataFrame:
    """Per (table, column): kind, rows, NULLs, NULL share, distinct values and, for
    numeric columns, min, max, mean and exact median over non-NULL values."""
    counts = counts if counts is not None else value_counts(tables)
    present = ~_is_null_group()
    # Multiples of 1/1024 add up exactly, and the rest is tiny, so means hardly depend on the order of rows.
    weighted = F.col("num") * F.col("n")
    coarse = F.when(F.abs(weighted) < 2.0**43, F.rint(weighted * 1024) / 1024).otherwise(weighted)
    per_column = counts.groupBy("table_name", "column_name").agg(
        F.sum("n").alias("_rows"),
        F.sum(F.when(~present, F.col("n")).otherwise(F.lit(0))).alias("null_count"),
        F.count(F.when(present, F.lit(1))).alias("distinct_count"),
        F.min("num").alias("min_value"),
        F.max("num").alias("max_value"),
        ((F.sum(coarse) + F.sum(F.when(weighted == coarse, 0.0).otherwise(weighted - coarse))) / F.sum(F.when(F.col("num").isNotNull(), F.col("n")))).alias("mean_value"),
    )
    numbers = counts.filter(F.col("num").isNotNull()).select("table_name", "column_name", "num", "n")
    medians = exact_median(numbers, ["table_name", "column_name"], "num", "n", "median_value")
    catalog = column_catalog(spark, tables)
    # Every column's counts add up to the table's rows; an empty table has no counts.
    rows = per_column.groupBy("table_name").agg(F.max("_rows").alias("_table_rows"))
    out = (
        catalog.join(rows, "table_name", "left")
        .withColumn("row_count", F.coalesce(F.col("_table_rows"), F.lit(0)).cast("bigint"))
        .join(per_column, ["table_name", "column_name"], "left")
        .join(medians, ["table_name", "column_name"], "left")
    )
    numeric = F.col("data_type") == NUMERIC
    return out.select(
        "table_name",
        "column_name",
        "position",
        "data_type",
        "spark_type",
        "row_count",
        F.coalesce(F.col("null_count"), F.lit(0)).cast("bigint").alias("null_count"),
        F.when(F.col("row_count") > 0,
               F.bround(F.lit(100.0) * F.coalesce(F.col("null_count"), F.lit(0)) / F.col("row_count"), 4))
        .alias("null_pct"),
        F.coalesce(F.col("distinct_count"), F.lit(0)).cast("bigint").alias("distinct_count"),
        F.when(numeric, F.col("min_value")).alias("min_value"),
        F.when(numeric, F.col("max_value")).alias("max_value"),
        F.when(numeric, F.col("mean_value")).alias("mean_value"),
        F.when(numeric, F.col("median_value")).alias("median_value"),
    )


def top_values(stats: DataFrame, counts: DataFrame, k: int = 10,
               max_distinct: int = TOP_VALUE_MAX_DISTINCT) -> DataFrame:
    """Most frequent values of text columns with 1 to ``max_distinct`` distinct values.

    NULL is a group of its own. Order: count descending, then value ascending by
    code point, the NULL group last among equals. Each ranked group holds at most
    ``max_distinct + 1`` rows, so the ranking window is bounded.
    """
    eligible = stats.filter(
        (F.col("spark_type") == "string") & (F.col("distinct_count") >= 1) & (F.col("distinct_count") <= max_distinct)
    ).select("table_name", "column_name")
    w = Window.partitionBy("table_name", "column_name").orderBy(
        F.col("n").desc(), F.col("txt").asc_nulls_last()
    )
    ranked = counts.join(eligible, ["table_name", "column_name"], "left_semi").withColumn(
        "rank", F.row_number().over(w)
    )
    return ranked.filter(F.col("rank") <= k).select(
        "table_name", "column_name", F.col("rank").cast("int"), F.col("txt").alias("value"), F.col("n").alias("count")
    )


def duplicate_rows(name: str, df: DataFrame) -> DataFrame:
    """Rows minus distinct rows, NULL equal to NULL."""
    grouped = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("n"))
    return grouped.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("row_count"),
        F.count(F.lit(1)).alias("distinct_rows"),
    ).select(
        F.lit(name).alias("table_name"),
        "row_count",
        "distinct_rows",
        (F.col("row_count") - F.col("distinct_rows")).alias("duplicate_rows"),
    )


def key_check(name: str, df: DataFrame, key: str) -> DataFrame:
    """Keys seen more than once (counting keys, NULL included as one value)."""
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    return per_key.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("row_count"),
        F.count(F.lit(1)).alias("distinct_keys"),
        F.count(F.when(F.col("n") > 1, F.lit(1))).alias("duplicate_keys"),
        F.coalesce(F.sum(F.when(F.col(key).isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("null_keys"),
    ).select(
        F.lit(name).alias("table_name"),
        F.lit(key).alias("key_column"),
        "row_count",
        "distinct_keys",
        "duplicate_keys",
        "null_keys",
        (F.col("duplicate_keys") == 0).alias("is_unique"),
    )


def orphan_check(child_name: str, child: DataFrame, child_col: str, parent_name: str, parent: DataFrame,
                 parent_col: str) -> DataFrame:
    """Distinct child keys with no parent; a NULL child key is one orphan."""
    keys = child.select(F.col(child_col).alias("_k")).distinct()
    parents = (parent.select(F.col(parent_col).alias("_k")).filter(F.col("_k").isNotNull()).distinct()
               .withColumn("_has_parent", F.lit(True)))
    return keys.join(parents, "_k", "left").agg(
        F.count(F.lit(1)).alias("child_keys"),
        F.count(F.when(F.col("_has_parent").isNull(), F.lit(1))).alias("orphan_keys"),
    ).select(
        F.lit(child_name).alias("table_name"),
        F.lit(child_col).alias("column_name"),
        F.lit(parent_name).alias("ref_table"),
        F.lit(parent_col).alias("ref_column"),
        "child_keys",
        "orphan_keys",
    )
