"""Mixing sources by temperature, realised as blocks that all hold the same mix.

A source's weight is its share of all tokens to the power of an exponent between 0 (all
sources alike) and 1 (as they come). The exponent is the largest that brings the mix to a
target entropy, unless small sources would have to be repeated more often than a limit
allows; both are found by bisection. The mix is made just long enough to hold every
document once, so nothing is left out, and small sources are repeated.

Each pass over a source is a new random order of its documents. All sources are cut along
their orders into the same number of blocks, so each block holds the target mix.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lendscope.llm.rows import TEXT_KEY, stored, table, text_key

#: Target entropy as a share of that of equal weights.
TARGET_ENTROPY = 0.97
#: Passes over the most repeated source, at most.
MAX_REPETITION = 2.0
BLOCK_TOKENS = 1_000_000
#: Documents per stretch of a source's order that one task sorts.
STRETCH_DOCUMENTS = 20_000
_RANGE = 1 << 62


def word_count(text: Column) -> Column:
    """White-space separated words, as a measure of tokens; at least 1."""
    return F.greatest(F.size(F.split(F.trim(F.coalesce(text, F.lit(""))), r"\s+")), F.lit(1)).cast("bigint")


def _bisected(reaches, low: float = 0.0, high: float = 1.0, steps: int = 20) -> float:
    """The end of [low, high] nearest to 1 at which ``reaches`` holds; it holds below it."""
    if reaches(high):
        return high
    for _ in range(steps):
        middle = (low + high) / 2
        low, high = (middle, high) if reaches(middle) else (low, middle)
    return low


def temperature(sources: DataFrame, target_entropy: float, max_repetition: float) -> float:
    """The exponent for a table of sources (column share)."""
    raised = lambda a: F.exp(F.lit(a) * F.log("share"))

    def entropy(a: float) -> float:
        w = raised(a)
        return sources.agg((F.log(F.sum(w)) - F.sum(w * F.log(w)) / F.sum(w)).alias("h")).first().h

    smallest, largest, count = sources.agg(F.min("share"), F.max("share"), F.count(F.lit(1))).first()
    if count < 2:
        return 1.0
    wanted = target_entropy * entropy(0.0)
    by_entropy = _bisected(lambda a: entropy(a) >= wanted)
    # The smallest source is repeated (largest / smallest) ** (1 - exponent) times.
    by_limit = 1 - _bisected(lambda b: (largest / smallest) ** b <= max_repetition)
    return max(by_entropy, by_limit)


def mix_sources(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                target_entropy: float = TARGET_ENTROPY, max_repetition: float = MAX_REPETITION,
                block_tokens: int = BLOCK_TOKENS, seed: int = 42) -> DataFrame:
    """One row per place of a document in the mix: ``id_col``, source, weight, tokens, pass, block,
    position (from 1 in its block).

    Every document is there at least once. A NULL source is a source of its own. Rows that
    repeat both id and text count as one document; an empty table gives an empty mix.
    """
    sized = stored(docs.select(
        F.col(id_col).alias("id"), text_key(F.col(text_col)).alias(TEXT_KEY), F.col(source_col).alias("source"),
        word_count(F.col(text_col)).alias("tokens")).dropDuplicates(["id", TEXT_KEY]), "document-sizes")
    sources = sized.groupBy("source").agg(F.sum("tokens").alias("source_tokens"), F.count(F.lit(1)).alias("documents"))
    total = sized.agg(F.sum("tokens")).first()[0]
    if not total:
        total = 1
    sources = stored(sources.withColumn("share", F.col("source_tokens") / F.lit(total)), "sources")
    exponent = temperature(sources, target_entropy, max_repetition)
    raised = F.pow("share", F.lit(exponent))
    # The source that is furthest above its weight is passed once, all others more often.
    whole, most = sources.agg(F.sum(raised), F.max(F.col("share") / raised)).first()
    blocks = max(1, round(total * (most or 1) * (whole or 1) / block_tokens))
    plan = sources.select(
        "source", "documents", "source_tokens", (raised / F.lit(whole or 1)).alias("weight"),
        F.greatest(F.lit(1.0), raised / F.col("share") * F.lit(most or 1.0)).alias("passes"))

    # The few rows of sources join by a NULL-safe key; a source may hold any share of the documents.
    planned = sized.withColumnRenamed("source", "of").join(plan, F.col("of").eqNullSafe(F.col("source"))).drop("of")
    order = F.pmod(F.xxhash64(F.lit(seed), "pass", "id", TEXT_KEY), F.lit(_RANGE))
    copies = planned.withColumn("pass", F.explode(F.sequence(F.lit(0), F.ceil("passes").cast("int") - 1))).withColumn(
        "order", order).withColumn(
        # Fixed bounds cut each pass into stretches, so no task has to sort a whole source.
        "stretch", F.floor(F.col("order") / F.lit(float(_RANGE)) * F.ceil(F.col("documents") / STRETCH_DOCUMENTS)))
    group = ["source", "pass"]
    stretches = copies.groupBy(*group, "stretch").agg(F.sum("tokens").alias("held"))
    earlier = Window.partitionBy(*group).orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    offsets = stretches.select(F.col("source").alias("_s"), F.col("pass").alias("_p"), F.col("stretch").alias("_t"),
                               F.coalesce(F.sum("held").over(earlier), F.lit(0)).alias("before"))
    within = Window.partitionBy(*group, "stretch").orderBy("order", "id", TEXT_KEY).rowsBetween(
        Window.unboundedPreceding, -1)
    placed = copies.withColumn("local", F.coalesce(F.sum("tokens").over(within), F.lit(0))).join(
        offsets, F.col("source").eqNullSafe(F.col("_s")) & (F.col("pass") == F.col("_p"))
        & (F.col("stretch") == F.col("_t")))
    at = F.col("pass") + (F.col("before") + F.col("local")) / F.col("source_tokens")
    dealt = placed.withColumn("at", at).filter("pass = 0 or at < passes").withColumn(
        "block", F.least(F.floor(F.col("at") / F.col("passes") * blocks), F.lit(blocks - 1)))
    in_block = Window.partitionBy("block").orderBy(F.xxhash64(F.lit(seed), "block", "order"), "order", "id")
    return dealt.select(
        F.col("id").alias(id_col), "source", "weight", "tokens", "pass", "block",
        F.row_number().over(in_block).alias("position"), TEXT_KEY)


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The documents in the order of the mix, with all their columns, as often as it has them.
    Every file holds whole blocks."""
    places = mix_sources(docs).select(
        F.col("doc_id").alias("_id"), F.col(TEXT_KEY).alias("_key"), "block", "position")
    places = places.select("_id", "_key", F.struct("block", "position").alias("_place"))
    distinct = docs.withColumn("_text_key", text_key(F.col("text")))
    joined = distinct.join(places, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_text_key") == F.col("_key")))
    return joined.repartition(F.col("_place.block")).sortWithinPartitions("_place").select(*docs.columns)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where the documents of the corpus stand in a mix of their sources."""
    return mix_sources(table(spark, data_dir, "documents")).drop(TEXT_KEY)
