"""License notices in texts, found by diagonal voting.

Every run of three consecutive words is hashed and joined to the positions of the same
three words in known phrases and notices. A place where a notice stands gives hits with
one offset between text and notice, a diagonal. Hits are counted by diagonal; diagonals
close to each other, as inserted or missing words cause them, are merged; and a span is
accepted when it holds enough of the notice. Whole phrases must stand word for word.
The templates are a fixed list, so they are broadcast whatever the size of the corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lendscope.llm.rows import table

GRAM = 3

#: Short phrases that name a license wherever they stand, and its label.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

#: Opening passages of license notices, which may be worded a little differently in a text.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated"
    " documentation files": "mit",
    "licensed under the apache license version 2 0 the license you may not use this file except in compliance"
    " with the license": "apache-2",
    "licensed under the gnu general public license": "gpl",
    "this program is free software you can redistribute it and or modify it under the terms of the gnu general"
    " public license as published by the free software foundation": "gpl",
    "redistribution and use in source and binary forms with or without modification are permitted provided that"
    " the following conditions are met": "bsd",
    "this source code form is subject to the terms of the mozilla public license": "mpl",
    "licensed under a creative commons attribution sharealike": "cc-by-sa",
    "licensed under a creative commons attribution noncommercial": "cc-by-nc",
}

#: Share of a notice's word runs that a span must hold.
COVERAGE = 0.8
#: Words that may be inserted or missing between two neighbouring diagonals.
MAX_SHIFT = 3

#: What separates words once A-Z counts as a-z: ASCII other than letters and digits.
_BETWEEN = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: Stands for a document itself among its hits; real hashes of this value are put aside.
_DOCUMENT = 0


def words_of(text: Column) -> Column:
    """Words of a text: runs of ASCII letters and digits and of all other non-ASCII characters,
    A-Z lowered. Two characters whose lower case is ASCII keep apart from it."""
    apart = F.replace(F.replace(F.coalesce(text, F.lit("")), F.lit("\u212a"), F.lit("\u0138")),
                      F.lit("\u0130"), F.lit("\u0131"))
    return F.filter(F.split(F.lower(apart), _BETWEEN), lambda w: w != "")


def with_grams(texts: DataFrame) -> DataFrame:
    """Append ``grams``, the hashes of all runs of GRAM words in ``words``, in order."""
    hashed = texts.withColumn("hashed", F.transform("words", lambda w: F.xxhash64(w)))
    runs = F.transform("hashed", lambda h, i: F.xxhash64(h, *[F.get("hashed", i + k) for k in range(1, GRAM)]))
    return hashed.withColumn("grams", F.slice(runs, 1, F.greatest(F.size("words") - (GRAM - 1), F.lit(0)))).drop(
        "hashed")


def template_grams(spark: SparkSession, phrases: dict[str, str], notices: dict[str, str]) -> DataFrame:
    """One row per word run of every template: its label, position, hash and words."""
    rows = [(i, text, label, exact) for i, (text, label, exact) in enumerate(
        [(t, lab, True) for t, lab in phrases.items()] + [(t, lab, False) for t, lab in notices.items()])]
    templates = spark.createDataFrame(rows, "template int, text string, label string, exact boolean")
    templates = with_grams(templates.withColumn("words", F.split("text", " ")))
    grams = templates.select("template", "label", "exact", F.size("grams").alias("length"), "words",
                             F.posexplode("grams").alias("at", "gram"))
    return grams.select("template", "label", "exact", "length", "at", "gram",
                        F.slice("words", F.col("at") + 1, GRAM).alias("run"))


def license_scan(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 phrases: dict[str, str] | None = None, notices: dict[str, str] | None = None) -> DataFrame:
    """One row per input row: ``id_col``, n_words, n_base, first_word, last_word, base_labels,
    labels, score.

    n_base counts the places of whole phrases, first_word and last_word are the first and
    last of their starts (NULL without one). labels adds those of the notices found; score is
    the largest share of a template found. Labels are distinct, sorted and comma-joined, empty
    when there are none. NULL and empty texts have no words; repeated rows give repeated
    results; an empty table gives an empty one.
    """
    templates = template_grams(docs.sparkSession, PHRASES if phrases is None else phrases,
                               NOTICES if notices is None else notices)
    document = docs.sparkSession.range(1).select(
        F.lit(-1).alias("template"), F.lit("").alias("label"), F.lit(False).alias("exact"), F.lit(1).alias("length"),
        F.lit(0).alias("at"), F.lit(_DOCUMENT).cast("bigint").alias("gram"),
        F.array().cast("array<string>").alias("run"))

    texts = with_grams(docs.select(F.col(id_col).alias("id"), F.xxhash64(F.coalesce(F.col(text_col), F.lit(""))).alias("key"),
                                   words_of(F.col(text_col)).alias("words")))
    # Position 0 stands for the document itself, which so stays in the result without any hit.
    grams = texts.select("id", "key", "words", F.size("words").cast("bigint").alias("n_words"), F.posexplode(
        F.concat(F.array(F.lit(_DOCUMENT).cast("bigint")), F.col("grams"))).alias("pos", "gram"))
    # The words are compared as well, so that equal hashes of different words give no hit.
    same_words = F.when(F.col("template") < 0, F.col("pos") == 0).otherwise(
        (F.col("pos") > 0) & (F.slice("words", F.greatest("pos", F.lit(1)), GRAM) == F.col("run")))
    hits = grams.join(F.broadcast(templates.unionByName(document)), "gram").filter(same_words).select(
        "id", "key", "n_words", "template", "label", "exact", "length", "at",
        (F.col("pos") - 1 - F.col("at")).alias("diagonal"))

    # All later steps group by document first, so this is the only shuffle.
    place = ["id", "key", "n_words", "template", "label", "exact", "length"]
    hits = hits.repartition("id", "key").groupBy(*place, "diagonal", "at").agg(F.count(F.lit(1)).alias("copies"))
    diagonals = hits.groupBy(*place, "diagonal").agg(
        F.collect_set("at").alias("found"), F.max("copies").alias("copies"))
    in_order = Window.partitionBy("id", "key", "n_words", "template").orderBy("diagonal")
    apart = F.col("exact") | (F.col("diagonal") - F.lag("diagonal", 1, -1_000_000).over(in_order) > MAX_SHIFT)
    spans = (
        diagonals.withColumn("apart", apart.cast("int"))
        .withColumn("span", F.sum("apart").over(in_order))
        .groupBy(*place, "span").agg(
            F.min("diagonal").alias("start"), F.max("copies").alias("copies"),
            F.size(F.array_distinct(F.flatten(F.collect_list("found")))).alias("found"))
        .withColumn("share", F.col("found") / F.col("length"))
    )
    is_template = F.col("template") >= 0
    whole = is_template & F.col("exact") & (F.col("found") == F.col("length"))
    accepted = whole | (is_template & ~F.col("exact") & (F.col("share") >= COVERAGE))
    joined = lambda condition: F.array_join(F.array_sort(F.collect_set(F.when(condition, F.col("label")))), ",")
    result = spans.groupBy("id", "key", "n_words").agg(
        F.max(F.when(~is_template, F.col("copies"))).alias("copies"),
        F.count(F.when(whole, 1)).alias("n_base"),
        F.min(F.when(whole, F.col("start"))).cast("bigint").alias("first_word"),
        F.max(F.when(whole, F.col("start"))).cast("bigint").alias("last_word"),
        joined(whole).alias("base_labels"),
        joined(accepted).alias("labels"),
        F.coalesce(F.max(F.when(is_template, F.col("share"))), F.lit(0.0)).alias("score"),
    )
    return result.withColumn("copy", F.explode(F.sequence(F.lit(1), "copies"))).select(
        F.col("id").alias(id_col), "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score")


def licensed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and notices of every document of the corpus."""
    return license_scan(table(spark, data_dir, "documents"))
