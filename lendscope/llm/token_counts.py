"""Token counts of whole texts by a two-tier lookup in the tasks that read them.

A text has as many tokens as its pre-tokens (words, numbers, signs) together, and few
pre-tokens make up most of any corpus. So counting takes two passes over the texts:

1. A frequent-items sketch finds the most common pre-tokens of all texts. Only sketches
   leave the tasks. Their token counts, one byte each, go to every worker as a hash table
   of at most ``FREQUENT`` entries.
2. Each worker cuts its texts into pre-tokens and adds up their counts: from that table,
   then from its own bounded memory of rarer ones, and last from the tokenizer.

No pre-token is ever shuffled, and the result is the tokenizer's own for every text, since
the sketch only decides what is looked up fast.
"""

from __future__ import annotations

from collections.abc import Iterator
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.llm.rows import table
from lendscope.llm.tokens import encoder_for, tokenizer_path

#: Entries of the broadcast table, each a pre-token of at most LONGEST_FREQUENT characters.
FREQUENT = 32_768
LONGEST_FREQUENT = 32
#: Pre-tokens as the sketch sees them: runs of letters, digits or signs with the space before them.
#: Where the tokenizer cuts otherwise (as in "it's"), a sketched word is just never looked up.
SKETCHED = r" ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++"
#: Rarer pre-tokens whose counts a worker remembers (about 120 bytes each); a full memory is emptied.
REMEMBERED = 1_000_000
#: Groups in which sketches are merged before the last merge.
SKETCH_GROUPS = 256
TOKEN_LIMIT = 1024


def frequent_pretokens(docs: DataFrame, text_col: str, most: int) -> list[str]:
    """The most common short pre-tokens of all texts, at most ``most``."""
    words = docs.select(
        F.pmod(F.spark_partition_id(), F.lit(SKETCH_GROUPS)).alias("part"),
        F.explode(F.regexp_extract_all(text_col, F.lit(SKETCHED), F.lit(0))).alias("word"),
    ).filter(F.length("word") <= LONGEST_FREQUENT)
    sketches = words.groupBy("part").agg(F.expr(f"approx_top_k_accumulate(word, {most})").alias("sketch"))
    # Grouped by a constant, since an empty table has no sketch to combine.
    found = sketches.groupBy(F.lit("all")).agg(F.expr(f"approx_top_k_combine(sketch, {most})").alias("sketch")).select(
        F.explode(F.expr(f"approx_top_k_estimate(sketch, {most})")).alias("item"))
    return [row.item for row in found.select("item.item").collect()]


class TokenCounter(dict):
    """Tokens per pre-token: the frequent ones for good, the others while they fit."""

    def __init__(self, tokenizer_file: str, frequent: dict[str, int]):
        super().__init__(frequent)
        self._encoder = encoder_for(tokenizer_file)
        self._frequent = frequent

    def __missing__(self, word: str) -> int:
        count = len(self._encoder.pretoken_ids(word))
        if len(word) <= LONGEST_FREQUENT:
            self[word] = count
        return count

    def count(self, text: str) -> int:
        if len(self) > len(self._frequent) + REMEMBERED:
            self.clear()
            self.update(self._frequent)
        parts, tokens = self._encoder.around_added_tokens(text)
        return tokens + sum(sum(map(self.__getitem__, self._encoder.pretokens(part))) for part in parts)


#: This worker's counter, under the name of the run it belongs to.
_counters: dict[str, TokenCounter] = {}


def token_counts(docs: DataFrame, tokenizer_file: str, limit: int = TOKEN_LIMIT, id_col: str = "doc_id",
                 text_col: str = "text", frequent: int = FREQUENT) -> DataFrame:
    """One row per input row: ``id_col``, n_bytes, n_tokens, over_limit (more than ``limit`` tokens).

    Counts are those of the byte-level tokenizer file with its default settings, without tokens
    added at the ends: an added token's string inside a text is one token. A NULL text counts
    as empty, repeated rows and NULL ids are counted like others, an empty table gives an empty
    result. Other columns of ``docs`` are not read.
    """
    spark = docs.sparkSession
    encoder = encoder_for(tokenizer_file)
    lengths = {word: len(encoder.pretoken_ids(word)) for word in frequent_pretokens(docs, text_col, frequent)}
    # Texts of all words, and one byte per word: a pre-token of 32 characters has at most 128 tokens.
    compact = spark.sparkContext.broadcast((list(lengths), bytes(lengths.values())))
    run = uuid4().hex

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if run not in _counters:
            words, counts = compact.value
            _counters.clear()
            _counters[run] = TokenCounter(tokenizer_file, dict(zip(words, counts)))
        for batch in batches:
            tokens = [_counters[run].count(text.as_py() or "") for text in batch.column(2)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(tokens, pa.int64())], ["id", "n_bytes", "n_tokens"])

    source = docs.select(F.col(id_col).alias("id"),
                         F.coalesce(F.octet_length(text_col), F.lit(0)).cast("bigint").alias("n_bytes"),
                         F.col(text_col).alias("text"))
    id_type = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(count, f"id {id_type}, n_bytes bigint, n_tokens bigint").select(
        F.col("id").alias(id_col), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))


def counted_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bytes and tokens of every document, and which ones exceed a model's context."""
    return token_counts(table(spark, data_dir, "documents"), tokenizer_path("byte_bpe_50k.json"))
