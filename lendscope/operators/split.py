"""Seeded, class-stratified splits and folds that do not depend on partitioning.

Each row gets a pseudo-random rank within its class from a hash of the seed and
its key: the first 15 hex digits of md5("<seed>:<key>") as an integer, ties
broken by the key. The holdout takes the first floor(share x n_c + 0.5) ranks of
each class; fold f takes ranks r with (r - 1) mod k = f. Ranks come from the
bucketed running counts of ``ordered``, so a class is never ranked in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendscope.operators.ordered import running_sums


def hash_order(key: str, seed: int) -> Column:
    digest = F.md5(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")))
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint")


def class_ranks(df: DataFrame, key: str, label: str, seed: int) -> DataFrame:
    """(key, label, rank 1..n_c within the class, n_c)."""
    keyed = df.select(key, label).withColumn("_order", F.struct(hash_order(key, seed).alias("h"), F.col(key).alias("k")))
    keyed = keyed.withColumn("_one", F.lit(1))
    ranked = running_sums(keyed, [label], "_order", ["_one"])
    return ranked.select(key, label, F.col("cum__one").alias("rank"), F.col("total__one").alias("class_rows"))


def stratified_split(df: DataFrame, key: str, label: str, holdout_share: float = 0.2, seed: int = 42,
                     train_name: str = "train", holdout_name: str = "valid") -> DataFrame:
    """One row per distinct key with its split; each class sends floor(share x n_c + 0.5)
    keys to the holdout."""
    ranked = class_ranks(df.select(key, label).dropDuplicates([key]), key, label, seed)
    quota = F.floor(F.lit(holdout_share) * F.col("class_rows") + F.lit(0.5))
    return ranked.select(
        key, F.when(F.col("rank") <= quota, F.lit(holdout_name)).otherwise(F.lit(train_name)).alias("split")
    )


def stratified_folds(df: DataFrame, key: str, label: str, k: int = 5, seed: int = 42) -> DataFrame:
    """One row per key with its fold in 0..k-1; each class is spread evenly over the folds."""
    ranked = class_ranks(df.select(key, label).dropDuplicates([key]), key, label, seed)
    return ranked.select(key, ((F.col("rank") - 1) % F.lit(k)).cast("int").alias("fold"))
