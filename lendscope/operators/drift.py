"""Distribution drift between a baseline and a current sample, per column.

Both distances are computed from counts per (column, value, side), so a column
costs one aggregation however many rows it has:

* Wasserstein-1 for numeric columns: the integral of |F_baseline - F_current|,
  from running counts in value order (bucketed, see ``ordered``), divided by the
  baseline's population standard deviation (floor 0.001).
* Jensen-Shannon distance for categorical columns: sqrt of the mean of the two
  Kullback-Leibler divergences to the midpoint distribution, natural log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendscope.operators.ordered import running_sums

DRIFT_LIMIT = 0.1
STD_FLOOR = 0.001


def side_counts(counts: DataFrame, by: list[str], value: str) -> DataFrame:
    """Pivot (by..., value, side, n) counts into one row per value with nb and nc."""
    return counts.groupBy(*by, value).agg(
        F.sum(F.when(F.col("side") == "baseline", F.col("n")).otherwise(F.lit(0))).alias("nb"),
        F.sum(F.when(F.col("side") == "current", F.col("n")).otherwise(F.lit(0))).alias("nc"),
    )


def wasserstein(per_value: DataFrame, by: list[str], value: str, std_floor: float = STD_FLOOR,
                baseline_std: float | None = None) -> DataFrame:
    """Normalised Wasserstein-1 distance per group from (by..., value, nb, nc) rows.

    The scale is the baseline's population standard deviation, computed from the
    rows unless ``baseline_std`` is given. Output: by..., baseline_rows,
    current_rows, distance (NULL when a side is empty).
    """
    ranked = running_sums(per_value, by, value, ["nb", "nc"])
    v = F.col(value).cast("double")
    gap = F.abs(F.try_divide("cum_nb", "total_nb") - F.try_divide("cum_nc", "total_nc"))
    step = F.col(f"next_{value}").cast("double") - v
    grouped = ranked.groupBy(*by).agg(
        F.first("total_nb").alias("baseline_rows"),
        F.first("total_nc").alias("current_rows"),
        F.sum(F.when(F.col(f"next_{value}").isNotNull(), gap * step).otherwise(F.lit(0.0))).alias("w"),
        F.sum(F.col("nb") * v).alias("_s1"),
        F.sum(F.col("nb") * v * v).alias("_s2"),
    )
    nb = F.col("baseline_rows").cast("double")
    mean = F.try_divide(F.col("_s1"), nb)
    var = F.greatest(F.try_divide(F.col("_s2"), nb) - mean * mean, F.lit(0.0))
    std = F.sqrt(var) if baseline_std is None else F.lit(float(baseline_std))
    ok = (F.col("baseline_rows") > 0) & (F.col("current_rows") > 0)
    return grouped.select(
        *by, F.col("baseline_rows").cast("bigint").alias("baseline_rows"),
        F.col("current_rows").cast("bigint").alias("current_rows"),
        F.when(ok, F.col("w") / F.greatest(std, F.lit(std_floor))).alias("distance"),
    )


def jensen_shannon(per_value: DataFrame, by: list[str]) -> DataFrame:
    """Jensen-Shannon distance per group from (by..., value, nb, nc) rows."""
    totals = per_value.groupBy(*by).agg(F.sum("nb").alias("baseline_rows"), F.sum("nc").alias("current_rows"))
    joined = per_value.join(totals, by)
    p = F.try_divide("nb", "baseline_rows")
    q = F.try_divide("nc", "current_rows")
    m = (p + q) / F.lit(2.0)
    term = (F.when(p > 0, p * F.log(p / m)).otherwise(F.lit(0.0))
            + F.when(q > 0, q * F.log(q / m)).otherwise(F.lit(0.0)))
    grouped = joined.groupBy(*by).agg(
        F.first("baseline_rows").alias("baseline_rows"),
        F.first("current_rows").alias("current_rows"),
        F.sum(term).alias("_js2"),
    )
    ok = (F.col("baseline_rows") > 0) & (F.col("current_rows") > 0)
    return grouped.select(
        *by, F.col("baseline_rows").cast("bigint").alias("baseline_rows"),
        F.col("current_rows").cast("bigint").alias("current_rows"),
        F.when(ok, F.sqrt(F.greatest(F.col("_js2") / F.lit(2.0), F.lit(0.0)))).alias("distance"),
    )


def with_verdict(distances: DataFrame, limit: float = DRIFT_LIMIT) -> DataFrame:
    return distances.withColumn("drifted", F.coalesce(F.col("distance") >= F.lit(limit), F.lit(False)))
