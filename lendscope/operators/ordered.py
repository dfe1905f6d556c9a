"""Ordered statistics without sending a whole group to one task.

Exact medians, quartiles, ROC-AUC, average precision and Wasserstein distances
all need running totals in value order. A window partitioned only by the group
(a column name, a model, a side) would put every row of a large group in one
task. Instead the rows are range-partitioned on (group, value) into buckets;
each bucket (stored, so that every use sees the same buckets) computes its running totals locally, and a small table of per-bucket
totals (groups x buckets rows) supplies each bucket's offset. The input is
usually already reduced to one row per distinct value with counts as weights.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendscope.session import shared_dir

_BUCKET = "_bucket"


def _buckets(df: DataFrame, requested: int | None) -> int:
    if requested:
        return requested
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def running_sums(
    df: DataFrame,
    by: list[str],
    order: str,
    weights: list[str],
    descending: bool = False,
    buckets: int | None = None,
) -> DataFrame:
    """Append, per group ``by`` and in ``order`` (distinct within a group):

    * ``cum_<w>``   - running sum of each weight up to and including the row,
    * ``total_<w>`` - the group's total of each weight,
    * ``next_<order>`` - the next value of ``order`` in the group, NULL for the last.
    """
    order_col = F.col(order).desc() if descending else F.col(order).asc()
    # Range bounds come from a sample, so two runs of the same partitioning can differ. The
    # bucketed rows are stored once, and offsets and local totals both read those.
    shared_dir(df.sparkSession)
    ranged = df.repartitionByRange(_buckets(df, buckets), *[F.col(c) for c in by], order_col).withColumn(
        _BUCKET, F.spark_partition_id()
    ).checkpoint(eager=True)

    # One row per (group, bucket): its totals and its first value in order.
    first_value = F.max(order) if descending else F.min(order)
    per_bucket = ranged.groupBy(*by, _BUCKET).agg(
        *[F.sum(w).alias(f"_b_{w}") for w in weights], first_value.alias("_b_first")
    )
    wb = Window.partitionBy(*by).orderBy(_BUCKET)
    before = wb.rowsBetween(Window.unboundedPreceding, -1)
    whole = wb.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    offsets = per_bucket.select(
        *by,
        _BUCKET,
        *[F.coalesce(F.sum(f"_b_{w}").over(before), F.lit(0)).alias(f"_off_{w}") for w in weights],
        *[F.sum(f"_b_{w}").over(whole).alias(f"total_{w}") for w in weights],
        F.lead("_b_first").over(wb).alias("_next_bucket_first"),
    )

    wr = Window.partitionBy(_BUCKET, *by).orderBy(order_col)
    running = wr.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = ranged.select(
        "*",
        *[F.sum(w).over(running).alias(f"_local_{w}") for w in weights],
        F.lead(order).over(wr).alias("_local_next"),
    )
    joined = local.join(offsets, [*by, _BUCKET], "inner")
    out = joined.select(
        *df.columns,
        *[(F.col(f"_local_{w}") + F.col(f"_off_{w}")).alias(f"cum_{w}") for w in weights],
        *[F.col(f"total_{w}") for w in weights],
        F.coalesce(F.col("_local_next"), F.col("_next_bucket_first")).alias(f"next_{order}"),
    )
    return out


def value_counts(df: DataFrame, by: list[str], value: str) -> DataFrame:
    """Rows per (group, non-NULL value): the usual input of the ordered operators."""
    return df.filter(F.col(value).isNotNull()).groupBy(*by, value).agg(F.count(F.lit(1)).alias("n"))


def exact_quantiles(counts: DataFrame, by: list[str], value: str, weight: str,
                    probabilities: dict[str, float]) -> DataFrame:
    """Exact quantiles with linear interpolation between closest ranks.

    ``counts`` has one row per (group, distinct value) with a row count in
    ``weight``. The q-quantile of sorted values x_0..x_{n-1} lies at position
    q x (n - 1). One output row per group with one column per probability.
    """
    return quantiles_of_ranked(running_sums(counts, by, value, [weight]), by, value, weight, probabilities)


def quantiles_of_ranked(ranked: DataFrame, by: list[str], value: str, weight: str,
                        probabilities: dict[str, float]) -> DataFrame:
    """``exact_quantiles`` of counts that already have their running sums."""
    cum, total = F.col(f"cum_{weight}"), F.col(f"total_{weight}")
    start = cum - F.col(weight)  # values at 0-based ranks start .. cum-1 equal this row's value
    aggs: list[Column] = []
    helpers = []
    for name, q in probabilities.items():
        pos = F.lit(q) * (total - F.lit(1)).cast("double")
        lo = F.floor(pos)
        hi = F.ceil(pos)
        aggs.append(F.max(F.when((start <= lo) & (lo < cum), F.col(value))).alias(f"_lo_{name}"))
        aggs.append(F.max(F.when((start <= hi) & (hi < cum), F.col(value))).alias(f"_hi_{name}"))
        aggs.append(F.max(pos - lo).alias(f"_frac_{name}"))
        helpers.append(name)
    grouped = ranked.groupBy(*by).agg(*aggs)
    return grouped.select(
        *by,
        *[
            (F.col(f"_lo_{n}").cast("double")
             + F.col(f"_frac_{n}") * (F.col(f"_hi_{n}").cast("double") - F.col(f"_lo_{n}").cast("double"))).alias(n)
            for n in helpers
        ],
    )


def exact_median(counts: DataFrame, by: list[str], value: str, weight: str, name: str = "median") -> DataFrame:
    """The middle value, or the mean of the two middle values when the count is even.

    Only values near the middle are sorted. ``counts`` is read twice, so it should be stored.
    """
    near = _near_middle(counts, by, value, weight)
    ranked = running_sums(near, by, value, [weight]).withColumns({
        f"cum_{weight}": F.col(f"cum_{weight}") + F.col("_before"), f"total_{weight}": F.col("_all")})
    return middle_of_ranked(ranked, by, value, weight, name=name).select(*by, name)


#: Stretches that values are dealt to lie so many to a factor of e.
_STRETCHES = 1000


def _near_middle(counts: DataFrame, by: list[str], value: str, weight: str) -> DataFrame:
    """The rows in the stretches of values that hold the two middle ones, with the weight ``_before`` them and of ``_all``."""
    v = F.col(value).cast("double")
    # Never falls as the value grows. NaN stands above all numbers.
    stretch = F.when(F.isnan(v), F.lit(2**62)).otherwise(F.floor(F.signum(v) * F.log1p(F.abs(v)) * _STRETCHES))
    rows = counts.select(*by, value, weight, stretch.cast("bigint").alias("_stretch"))
    # At most some thousand stretches per group, whatever its size.
    sums = rows.groupBy(*by, "_stretch").agg(F.sum(weight).alias("_n"))
    group = Window.partitionBy(*by)
    placed = sums.select(*by, "_stretch", "_n", F.sum("_n").over(group).alias("_all"), F.sum("_n").over(
        group.orderBy("_stretch").rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("_cum"))
    start, low, high = F.col("_cum") - F.col("_n"), F.floor((F.col("_all") - 1) / 2), F.floor(F.col("_all") / 2)
    middle = placed.filter((start <= high) & (low < F.col("_cum"))).select(
        *by, "_stretch", "_all", F.min(start).over(group).alias("_before"))
    return rows.join(F.broadcast(middle), [*by, "_stretch"]).drop("_stretch")


def middle_of_ranked(ranked: DataFrame, by: list[str], value: str, weight: str, *others: Column,
                     name: str = "median") -> DataFrame:
    """``exact_median`` of counts that already have their running sums, with the ``lower`` and ``upper`` middle value
    and ``others``, further aggregates per group."""
    cum, total = F.col(f"cum_{weight}"), F.col(f"total_{weight}")
    start = cum - F.col(weight)
    lo = F.floor((total - F.lit(1)) / F.lit(2))
    hi = F.floor(total / F.lit(2))
    grouped = ranked.groupBy(*by).agg(
        F.max(F.when((start <= lo) & (lo < cum), F.col(value))).alias("lower"),
        F.max(F.when((start <= hi) & (hi < cum), F.col(value))).alias("upper"),
        *others,
    )
    middle = (F.col("lower").cast("double") + F.col("upper").cast("double")) / F.lit(2.0)
    return grouped.withColumn(name, middle)
