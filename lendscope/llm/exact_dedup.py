"""Exact de-duplication with a split for heavy hitters.

Texts are equal when they are identical after white space is deleted. Every text is
reduced to a SHA-256 digest once. A frequent-items sketch (Misra-Gries counters) then
finds the digests that a large share of the rows have; the row that stays for each of
them is worked out by an exact aggregation and broadcast, at most ``HEAVY`` rows, so the
large groups are decided where their rows lie. All other digests are shuffled; none of
their groups can hold more than a few ``1 / HEAVY`` of the rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lendscope.llm.rows import TEXT_KEY, keep_rows, stored, table, text_key

#: Counters of the frequent-items sketch, and so the most rows that are broadcast.
HEAVY = 4096

#: Space, tab, line feed, vertical tab, form feed, carriage return.
WHITE_SPACE = " \t\n\x0b\f\r"


def without_white_space(text: Column) -> Column:
    return reduce(lambda c, space: F.replace(c, F.lit(space), F.lit("")), WHITE_SPACE, text)


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     heavy: int = HEAVY) -> DataFrame:
    """One row per input row: ``id_col``, keep_id, group_size, kept, text_sha256.

    Of equal texts the row with the most characters stays, then the one with the smallest
    id; a NULL id comes last, and of fully repeated rows one stays. A NULL text counts as
    empty. An empty table gives an empty result. Other columns of ``docs`` are not read.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    digests = stored(docs.select(
        F.col(id_col).alias("id"),
        text_key(F.col(text_col)).alias(TEXT_KEY),
        F.sha2(without_white_space(text), 256).alias("digest"),
        F.length(text).cast("bigint").alias("length"),
        F.monotonically_increasing_id().alias("row"),
    ), "digests")

    first = F.min(F.struct((-F.col("length")).alias("shorter"), F.col("id").isNull().alias("no_id"), "id", "row"))
    frequent = (
        digests.agg(F.expr(f"approx_top_k(digest, {heavy}, {heavy})").alias("items"))
        .select(F.explode("items").alias("item")).select("item.item").withColumnRenamed("item", "digest")
    )
    winners = stored(
        digests.join(F.broadcast(frequent), "digest", "left_semi")
        .groupBy("digest").agg(first.alias("keep"), F.count(F.lit(1)).alias("group_size")),
        "frequent-digests")
    # Bounded by the sketch's number of counters, whatever the size of the table.
    heavy_rows = digests.join(F.broadcast(winners), "digest")
    group = Window.partitionBy("digest")
    other_rows = digests.join(F.broadcast(winners.select("digest")), "digest", "left_anti").select(
        "*", first.over(group).alias("keep"), F.count(F.lit(1)).over(group).alias("group_size"))
    return heavy_rows.unionByName(other_rows).select(
        F.col("id").alias(id_col),
        F.col("keep.id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("keep.row")).alias("kept"),
        F.col("digest").alias("text_sha256"),
        TEXT_KEY,
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """The documents that stay, with all their columns."""
    kept = exact_duplicates(docs).filter("kept")
    return keep_rows(docs, kept)


def duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which document stays for every document of the corpus."""
    return exact_duplicates(table(spark, data_dir, "documents")).drop(TEXT_KEY)
