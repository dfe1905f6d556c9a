"""Conversations from messages that quote each other.

Mail and forum messages repeat what they answer behind ``>`` marks, one more for every level.
Each paragraph of a message is normalised and hashed with its quote level. A quoted paragraph
is joined to the latest earlier message that wrote it itself; the message that most of the
outermost quotes point to is the one replied to. Following these links to their first
message gives the conversations, in reply order and without the quotes.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lendscope.llm.rows import stored

#: Paragraphs with one hash that one task puts in order of time.
STRETCH = 20_000

_MARKS = re.compile(r"(?:[ \t]?>)*[ \t]?")


def paragraphs(text: str) -> list[tuple[int, str]]:
    """(quote level, text) of every paragraph: lines of one level without a blank one between."""
    found: list[tuple[int, list[str]]] = []
    last = None
    for line in text.splitlines():
        marks = _MARKS.match(line).group()
        level, rest = marks.count(">"), line[len(marks):] if ">" in marks else line
        if not rest.strip():
            last = None
        elif last == level:
            found[-1][1].append(rest)
        else:
            found.append((level, [rest]))
            last = level
    return [(level, "\n".join(lines)) for level, lines in found]


def _parsed(messages: DataFrame) -> DataFrame:
    """(id, sent, body, passages) with passages of (level, hash) and the body without quotes."""
    passage = pa.struct([("level", pa.int32()), ("hash", pa.int64())])

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from xxhash import xxh3_64_intdigest

        for batch in batches:
            bodies, passages = [], []
            for text in batch.column(2).to_pylist():
                parts = paragraphs(text or "")
                bodies.append("\n\n".join(p for level, p in parts if level == 0))
                passages.append([
                    {"level": level, "hash": xxh3_64_intdigest(" ".join(p.split()).casefold()) - (1 << 63)}
                    for level, p in parts])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(bodies, pa.string()), pa.array(passages, pa.list_(passage))],
                ["id", "sent", "body", "passages"])

    return messages.mapInArrow(
        parse, "id bigint, sent bigint, body string, passages array<struct<level:int,hash:bigint>>")


def _originals(passages: DataFrame) -> DataFrame:
    """(id, level, original): the latest earlier writer of each quoted passage.

    A passage may be as common as it likes: its uses are cut into stretches of time, each
    put in order by itself, and handed the last writer before it.
    """
    # Stored, so that the join below can split the uses of a common passage.
    spread = stored(passages.groupBy("hash").agg(
        F.min("sent").alias("low"), (F.max("sent") - F.min("sent") + 1).alias("span"),
        F.ceil(F.count(F.lit(1)) / STRETCH).alias("stretches"), F.max("level").alias("deepest"),
        F.min("level").alias("own")).filter("deepest > 0 and own = 0"), "passage-uses")
    used = passages.join(spread, "hash").select(
        "hash", "id", "sent", "level",
        F.floor((F.col("sent") - F.col("low")) / F.col("span") * F.col("stretches")).alias("stretch"),
        F.when(F.col("level") == 0, F.struct("sent", "id")).alias("writer")).repartition("hash", "stretch")
    carried = used.groupBy("hash", "stretch").agg(F.max("writer").alias("last")).select(
        "hash", "stretch", F.max("last").over(
            Window.partitionBy("hash").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)).alias("before"))
    earlier = Window.partitionBy("hash", "stretch").orderBy("sent").rangeBetween(Window.unboundedPreceding, -1)
    return used.withColumn("near", F.max("writer").over(earlier)).join(carried, ["hash", "stretch"]).filter(
        "level > 0").select("id", "level", F.coalesce("near", "before").alias("original")).filter("original is not null")


def reply_conversations(messages: DataFrame, id_col: str = "message_id", sent_col: str = "sent",
                        text_col: str = "text") -> DataFrame:
    """One row per message: conversation_id, depth, sent, ``id_col``, reply_to, text, in this order.

    ``sent`` is an integer time. A message replies to the one that most of its outermost
    quotes come from, the latest among equals; quotes of unknown texts link to nothing.
    Without a link a message begins a conversation. depth counts the replies before it.
    text is what the message itself says. Rows without an id or a time are left out, since
    they cannot be linked; of rows that share an id the first by time and text stays; NULL texts are empty.
    """
    source = messages.select(F.col(id_col).cast("bigint").alias("id"), F.col(sent_col).cast("bigint").alias("sent"),
                             F.coalesce(F.col(text_col), F.lit("")).alias("text")).filter(
        "id is not null and sent is not null").groupBy("id").agg(
        F.min(F.struct("sent", "text")).alias("m")).select("id", "m.sent", "m.text")
    parsed = stored(_parsed(source), "messages")
    originals = _originals(parsed.select("id", "sent", F.explode("passages").alias("p")).select("id", "sent", "p.*"))
    votes = originals.groupBy("id", "level", "original").agg(F.count(F.lit(1)).alias("votes"))
    replies = votes.groupBy("id").agg(F.max_by(
        "original.id", F.struct(-F.col("level"), "votes", "original")).alias("reply_to"))

    links = stored(parsed.select("id").join(replies, "id", "left").select(
        "id", "reply_to", F.coalesce("reply_to", "id").alias("root"),
        F.col("reply_to").isNotNull().cast("bigint").alias("depth")), "reply-links")
    done, moving = links.filter("root = id"), links.filter("root != id")
    while not moving.isEmpty():
        # Every message still on its way jumps to where its present root has got, so the way left
        # halves each time. Messages that have arrived are only looked up.
        ahead = done.filter("root != id").withColumn("arrived", F.lit(True)).unionByName(
            moving.withColumn("arrived", F.lit(False))).select(
            F.col("id").alias("root"), F.col("root").alias("next"), F.col("depth").alias("more"), "arrived")
        moved = stored(moving.join(ahead, "root", "left").select(
            "id", "reply_to", F.coalesce("next", "root").alias("root"),
            (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth"),
            F.coalesce("arrived", F.lit(True)).alias("arrived")), "reply-links")
        done = done.unionByName(moved.filter("arrived").drop("arrived"))
        moving = moved.filter("not arrived").drop("arrived")
    links = done
    order = ["conversation_id", "depth", "sent", id_col]
    return parsed.select("id", "sent", "body").join(links, "id").select(
        F.col("root").alias("conversation_id"), "depth", "sent", F.col("id").alias(id_col), "reply_to",
        F.col("body").alias("text")).repartitionByRange(*order).sortWithinPartitions(*order)
