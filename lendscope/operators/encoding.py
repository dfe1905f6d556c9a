"""One-hot encoding whose vocabularies are a table, for text columns of any number of values.

The vocabulary has one row per (column, value) with the value's slot, its place among the sorted
values. It is written to the shared folder, partitioned by column, and joined to the rows once per
text column. Spark sends a small vocabulary to the rows and shuffles for a large one. Per column,
only a few numbers reach the driver: median and scale, or mode and number of values.

Encoded rows are sparse vectors: their size is that of the vocabularies, but each holds one entry
per text column. Numbers are filled and scaled as in ``preprocess``.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendscope.operators.ordered import running_sums, value_counts
from lendscope.operators.preprocess import fit_statistics
from lendscope.session import job_dir


@dataclass
class NumberColumn:
    name: str
    median: float
    scale: float


@dataclass
class TextColumn:
    name: str
    mode: str
    values: int


@dataclass
class TableEncoding:
    """Fitted encoding. ``vocabulary`` has column_name, value and slot; columns without any value are left out."""

    numbers: list[NumberColumn]
    texts: list[TextColumn]
    vocabulary: DataFrame

    def transform(self, rows: DataFrame, output_col: str = "features") -> DataFrame:
        """``rows`` with a sparse vector: the numbers, then one slot per value of each text column.

        A NULL counts as the column's median or mode. A value not seen in training sets no slot.
        """
        keep = rows.columns
        out = rows
        for i, column in enumerate(self.texts):
            known = self.vocabulary.filter(F.col("column_name") == column.name).select(
                F.col("value").alias(f"_value_{i}"), F.col("slot").alias(f"_found_{i}"))
            out = out.join(known, F.coalesce(F.col(column.name), F.lit(column.mode)) == F.col(f"_value_{i}"), "left")
        # The number of slots is stated with the column, so that the encoder need not look for it. One past the
        # last slot stands for an unseen value, which becomes a vector of zeros.
        slots = [F.coalesce(F.col(f"_found_{i}"), F.lit(c.values)).cast("double").alias(
            f"_slot_{i}", metadata={"ml_attr": {"type": "nominal", "num_vals": c.values}})
            for i, c in enumerate(self.texts)]
        numbers = [(F.coalesce(F.col(c.name).cast("double"), F.lit(c.median)) - F.lit(c.median)) / F.lit(c.scale)
                   for c in self.numbers]
        parts = []
        if numbers:
            parts.append("_numbers")
            slots.append(array_to_vector(F.array(*numbers)).alias("_numbers"))
        out = out.select(*keep, *slots)
        if self.texts:
            hot = [f"_hot_{i}" for i in range(len(self.texts))]
            encoder = OneHotEncoder(inputCols=[f"_slot_{i}" for i in range(len(self.texts))], outputCols=hot,
                                    handleInvalid="keep", dropLast=True)
            out = encoder.fit(out).transform(out)
            parts.extend(hot)
        return VectorAssembler(inputCols=parts, outputCol=output_col).transform(out).select(*keep, output_col)


def vocabulary_counts(rows: DataFrame, columns: list[str]) -> DataFrame:
    """column_name, value, n and slot of every value in the text columns."""
    cells = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns]))
    counts = value_counts(rows.select(cells.alias("cell")).select("cell.*"), ["column_name"], "value")
    ranked = running_sums(counts.withColumn("one", F.lit(1)), ["column_name"], "value", ["one"])
    return ranked.select("column_name", "value", "n", (F.col("cum_one") - 1).cast("bigint").alias("slot"))


def fit_encoding(rows: DataFrame, numeric: list[str], categorical: list[str]) -> TableEncoding:
    """Fit on ``rows`` alone. Mode ties go to the smallest value."""
    spark = rows.sparkSession
    numbers = [] if not numeric else [
        NumberColumn(r.feature, r.median, r.scale)
        for r in fit_statistics(rows, numeric, []).filter(~F.col("dropped")).orderBy("position").select(
            "feature", "median", "scale").collect()]
    schema = "value string, n bigint, slot bigint, column_name string"
    if not categorical:
        return TableEncoding(numbers, [], spark.createDataFrame([], schema))
    path = os.path.join(job_dir(spark, "vocabulary"), "values")
    vocabulary_counts(rows, categorical).write.partitionBy("column_name").parquet(path)
    vocabulary = spark.read.schema(schema).parquet(path)
    found = {r.column_name: r for r in vocabulary.groupBy("column_name").agg(
        F.min_by("value", F.struct(-F.col("n"), F.col("value"))).alias("mode"),
        F.count(F.lit(1)).alias("size")).collect()}
    texts = [TextColumn(c, found[c].mode, found[c].size) for c in categorical if c in found]
    return TableEncoding(numbers, texts, vocabulary)
