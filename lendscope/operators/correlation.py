"""Pearson correlations over pairwise-complete rows, for many column pairs in one pass.

For k columns, each Spark task reduces its rows to k x k moment matrices with
numpy (counts, sums, sums of squares and cross products, each pair using only
rows where both values are present), and the per-task matrices are summed by a
``groupBy`` over (i, j). One scan, no pair explosion of rows, no NULL-blind
correlation. Values are centred by their column means first, which keeps the
one-pass formula numerically stable.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_MOMENTS_SCHEMA = (
    "i int, j int, n double, sa double, sb double, saa double, sbb double, sab double, "
    "min_a double, max_a double, min_b double, max_b double"
)


def _pair_moments(k: int, pairs: list[tuple[int, int]]):
    ii = np.array([p[0] for p in pairs], dtype=np.int64)
    jj = np.array([p[1] for p in pairs], dtype=np.int64)

    def run(batches):
        n = sa = saa = sab = None
        mins = np.full((k, k), np.inf)
        maxs = np.full((k, k), -np.inf)
        for pdf in batches:
            x = pdf.to_numpy(dtype=np.float64, na_value=np.nan)
            if x.shape[0] == 0:
                continue
            m = ~np.isnan(x)
            x0 = np.where(m, x, 0.0)
            mf = m.astype(np.float64)
            # [a, b] entries use rows where column b is present (and a, through x0 / mf).
            bn, bsa, bsaa, bsab = mf.T @ mf, x0.T @ mf, (x0 * x0).T @ mf, x0.T @ x0
            n = bn if n is None else n + bn
            sa = bsa if sa is None else sa + bsa
            saa = bsaa if saa is None else saa + bsaa
            sab = bsab if sab is None else sab + bsab
            for b in np.unique(jj):
                rows = m[:, b]
                if rows.any():
                    sub = np.where(m[rows], x[rows], np.nan)
                    with np.errstate(all="ignore"):
                        mins[:, b] = np.fmin(mins[:, b], np.nanmin(np.where(np.isnan(sub), np.inf, sub), axis=0))
                        maxs[:, b] = np.fmax(maxs[:, b], np.nanmax(np.where(np.isnan(sub), -np.inf, sub), axis=0))
            for a in np.unique(ii):
                rows = m[:, a]
                if rows.any():
                    sub = np.where(m[rows], x[rows], np.nan)
                    with np.errstate(all="ignore"):
                        mins[:, a] = np.fmin(mins[:, a], np.nanmin(np.where(np.isnan(sub), np.inf, sub), axis=0))
                        maxs[:, a] = np.fmax(maxs[:, a], np.nanmax(np.where(np.isnan(sub), -np.inf, sub), axis=0))
        if n is None:
            return
        # min/max of column a over rows where b is present sit at [a, b].
        yield pd.DataFrame({
            "i": ii.astype(np.int32), "j": jj.astype(np.int32),
            "n": n[ii, jj], "sa": sa[ii, jj], "sb": sa[jj, ii], "saa": saa[ii, jj], "sbb": saa[jj, ii],
            "sab": sab[ii, jj],
            "min_a": mins[ii, jj], "max_a": maxs[ii, jj], "min_b": mins[jj, ii], "max_b": maxs[jj, ii],
        })

    return run


def pairwise_correlations(df: DataFrame, columns: list[str], targets: list[str] | None = None) -> DataFrame:
    """Pearson r per column pair over rows where both are non-NULL.

    Without ``targets``: every unordered pair of ``columns``, ``column_a`` being the
    name that sorts first. With ``targets``: each column paired with each target
    (``column_a`` the column, ``column_b`` the target). r is NULL when fewer than
    two rows remain or either side is constant on them.
    """
    names = list(dict.fromkeys(list(columns) + list(targets or [])))
    index = {c: i for i, c in enumerate(names)}
    if targets:
        pairs = [(index[c], index[t]) for c in columns for t in targets if c != t]
    else:
        ordered = sorted(columns)
        pairs = [(index[a], index[b]) for x, a in enumerate(ordered) for b in ordered[x + 1:]]
    values = df.select(*[F.col(c).cast("double").alias(f"x{i}") for i, c in enumerate(names)])
    means = values.agg(*[F.avg(f"x{i}").alias(f"m{i}") for i in range(len(names))]).first()
    centred = values.select(*[
        (F.col(f"x{i}") - F.lit(float(means[i]) if means[i] is not None else 0.0)).alias(f"x{i}")
        for i in range(len(names))
    ])
    partial = centred.mapInPandas(_pair_moments(len(names), pairs), _MOMENTS_SCHEMA)
    total = partial.groupBy("i", "j").agg(
        *[F.sum(c).alias(c) for c in ["n", "sa", "sb", "saa", "sbb", "sab"]],
        F.min("min_a").alias("min_a"), F.max("max_a").alias("max_a"),
        F.min("min_b").alias("min_b"), F.max("max_b").alias("max_b"),
    )
    lookup = df.sparkSession.createDataFrame([(i, c) for c, i in index.items()], "idx int, name string")
    n = F.col("n")
    cov = n * F.col("sab") - F.col("sa") * F.col("sb")
    va = n * F.col("saa") - F.col("sa") * F.col("sa")
    vb = n * F.col("sbb") - F.col("sb") * F.col("sb")
    defined = (n >= 2) & (F.col("min_a") < F.col("max_a")) & (F.col("min_b") < F.col("max_b")) & (va > 0) & (vb > 0)
    r = F.when(defined, F.least(F.lit(1.0), F.greatest(F.lit(-1.0), cov / F.sqrt(va * vb))))
    a = F.broadcast(lookup.select(F.col("idx").alias("i"), F.col("name").alias("column_a")))
    b = F.broadcast(lookup.select(F.col("idx").alias("j"), F.col("name").alias("column_b")))
    return total.join(a, "i").join(b, "j").select("column_a", "column_b", n.cast("bigint").alias("rows"), r.alias("r"))
