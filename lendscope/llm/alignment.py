"""Which tokens of two tokenizers stand for the same bytes of a text.

Both tokenizers encode a text behind one space, so their tokens cover the same bytes. Tasks
lay the tokens of many documents out as two tables with the bytes each token covers, and
find, keyed by document, the token of the other side that covers each token's first byte
(``pandas.merge_asof``). Two tokens overlap exactly if one of them covers the other's first
byte, so both directions together give every overlap. Where both sides end a token at the
same byte, a group of tokens ends: groups are the smallest parts of the text that hold whole
tokens of both sides.

Tokens of one group are linked. How many documents link a pair of token ids says how far the
pair can be trusted, for instance to carry embeddings over from one vocabulary to the other.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.llm.rows import stored, table
from lendscope.llm.tokens import LONGEST_REMEMBERED, encoder_for, packed, tokenizer_path

#: Characters of text aligned in one table; a longer document has a table of its own.
BATCH_CHARACTERS = 400_000
#: Chunks whose ids a worker remembers (about 200 bytes each); a full memory is emptied.
REMEMBERED_CHUNKS = 800_000

_SPACE = "▁"
_BEFORE_SPACES = re.compile(r"(?<=[^ ])(?= )")
_piece_encoders: dict[str, "PieceEncoder"] = {}


class PieceEncoder:
    """Piece ids of texts, remembered for each word with the spaces before it.

    No piece holds a space after another character, so no merge crosses the start of such a chunk.
    """

    def __init__(self, model_file: str):
        from sentencepiece import SentencePieceProcessor

        self._model = SentencePieceProcessor(model_file=model_file)
        ids = range(self._model.get_piece_size())
        pieces = [self._model.id_to_piece(i) for i in ids]
        if any(_SPACE in piece.lstrip(_SPACE) for piece in pieces):
            raise ValueError("expected pieces with spaces only at their start")
        #: The bytes each id stands for.
        self.bytes = [bytes([int(piece[3:5], 16)]) if self._model.is_byte(i) else
                      piece.replace(_SPACE, " ").encode() for i, piece in zip(ids, pieces)]
        self._chunks = _Pieces(self)

    def encode(self, text: str) -> bytes | None:
        """Packed ids of a text that starts with a space; None if they don't stand for its very bytes."""
        if len(self._chunks) > REMEMBERED_CHUNKS:
            self._chunks.clear()
        chunks = _BEFORE_SPACES.split(text) if "  " in text or text[-1] == " " else text[1:].split(" ")
        try:
            return b"".join(map(self._chunks.__getitem__, chunks))
        except KeyError:
            return None

    def encode_chunk(self, chunk: str) -> bytes | None:
        """``encode`` for one chunk, a word and the spaces before it."""
        # The model puts the first space back.
        ids = self._model.encode(chunk[1:], num_threads=1) if chunk != " " else [self._model.piece_to_id(_SPACE)]
        return packed(ids) if b"".join(map(self.bytes.__getitem__, ids)) == chunk.encode() else None


class _Pieces(dict):
    """Packed ids of chunks; a KeyError for one whose pieces don't stand for its very bytes."""

    def __init__(self, encoder: PieceEncoder):
        super().__init__()
        self._encoder = encoder

    def __missing__(self, chunk: str) -> bytes:
        ids = self._encoder.encode_chunk(chunk if chunk[:1] == " " else " " + chunk)
        if ids is None:
            raise KeyError(chunk)
        if len(chunk) <= LONGEST_REMEMBERED:
            self[chunk] = ids
        return ids


def piece_encoder_for(model_file: str) -> PieceEncoder:
    """This worker's encoder for a sentencepiece model file, loaded once."""
    if model_file not in _piece_encoders:
        _piece_encoders[model_file] = PieceEncoder(model_file)
    return _piece_encoders[model_file]


def token_table(ids: list[np.ndarray], widths: np.ndarray) -> pd.DataFrame:
    """Tokens of some documents in order: doc (from 0), id, and the bytes [start, end) each covers.
    Bytes count on from one document to the next, so the table is sorted by start."""
    doc = np.repeat(np.arange(len(ids)), [len(x) for x in ids])
    flat = np.concatenate([*ids, np.zeros(0, np.uint32)]).astype(np.int64)
    end = np.cumsum(widths[flat])
    return pd.DataFrame({"doc": doc, "id": flat, "start": end - widths[flat], "end": end})


def overlaps(a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
    """All pairs (row of ``a``, row of ``b``) of tokens that share a byte of their document."""
    a = a.assign(a=np.arange(len(a)))
    b = b.assign(b=np.arange(len(b)))
    starts_a = pd.merge_asof(a[["doc", "start", "a"]], b[["doc", "start", "b"]], on="start", by="doc")
    # Tokens that start together are found from this side already.
    found = starts_a["b"].to_numpy()
    rest = np.ones(len(b), bool)
    rest[found[starts_a["start"].to_numpy() == b["start"].to_numpy()[found]]] = False
    starts_b = pd.merge_asof(b.loc[rest, ["doc", "start", "b"]], a[["doc", "start", "a"]], on="start", by="doc")
    return pd.concat([starts_a[["a", "b"]], starts_b[["a", "b"]]], ignore_index=True).astype(np.int64)


def group_tokens(a: pd.DataFrame, b: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The group, numbered from 0 through all documents, of each token of ``a`` and of ``b``."""
    pairs = overlaps(a, b)
    i, j = pairs["a"].to_numpy(), pairs["b"].to_numpy()
    together = a["end"].to_numpy()[i] == b["end"].to_numpy()[j]

    def groups(rows: int, last: np.ndarray) -> np.ndarray:
        ends = np.zeros(rows + 1, np.int64)
        ends[last + 1] = 1
        return np.cumsum(ends)[:rows]

    return groups(len(a), i[together]), groups(len(b), j[together])


class Aligner:
    """Aligns batches of texts in one worker."""

    def __init__(self, a_file: str, b_file: str):
        self._a, self._b = encoder_for(a_file), piece_encoder_for(b_file)
        self._a_bytes = self._a.token_bytes()
        self._a_widths = np.array([len(x) for x in self._a_bytes])
        self._b_widths = np.array([len(x) for x in self._b.bytes])
        self._b_bits = len(self._b.bytes).bit_length()
        self._id_bits = len(self._a_bytes).bit_length() + self._b_bits
        # Ids as text with what follows them: the next id of a group, the other side, the next group.
        self._a_texts = np.array([[f"{i}{mark}" for i in range(len(self._a_bytes))] for mark in ",|"], object)
        self._b_texts = np.array([[f"{i}{mark}" for i in range(len(self._b.bytes))] for mark in ",;"], object)

    def tokens(self, text: str | None) -> tuple[np.ndarray, np.ndarray]:
        """Both sides' ids; none where either side's tokens don't stand for the text's very bytes."""
        spaced = " " + text if text else ""
        b = self._b.encode(spaced) if spaced else None
        ids = np.frombuffer(self._a.encode(spaced, added_tokens=False) if b else b"", "<u4")
        if b and (self._a.keeps_bytes or b"".join(map(self._a_bytes.__getitem__, ids.tolist())) == spaced.encode()):
            return ids, np.frombuffer(b, "<u4")
        return np.zeros(0, "<u4"), np.zeros(0, "<u4")

    def align(self, texts: list[str | None]) -> pa.RecordBatch:
        """Per text: n_a, n_b, n_groups, n_links, groups_sha256, and its linked id pairs with how often each is linked."""
        sides = [self.tokens(text) for text in texts]
        a = token_table([x[0] for x in sides], self._a_widths)
        b = token_table([x[1] for x in sides], self._b_widths)
        group_a, group_b = group_tokens(a, b)
        n = len(texts)
        group_doc = np.zeros(group_a[-1] + 1 if len(a) else 0, np.int64)
        group_doc[group_a] = a["doc"]
        pairs, times = self._pairs(group_doc, group_a, a["id"].to_numpy(), group_b, b["id"].to_numpy())
        doc = pairs >> self._id_bits

        def per_doc(docs: np.ndarray, weights: np.ndarray | None = None) -> np.ndarray:
            return np.bincount(docs, weights, minlength=n).astype(np.int64)

        offsets = np.concatenate([[0], np.cumsum(per_doc(doc))]).astype(np.int32)
        columns = {
            "n_a": per_doc(a["doc"]), "n_b": per_doc(b["doc"]), "n_groups": per_doc(group_doc),
            "n_links": per_doc(doc, times), "groups_sha256": self._digests(sides, group_a, group_b),
            "pairs": pa.ListArray.from_arrays(offsets, pa.array(pairs & ((1 << self._id_bits) - 1))),
            "times": pa.ListArray.from_arrays(offsets, pa.array(times.astype(np.int32))),
        }
        return pa.RecordBatch.from_pydict({k: pa.array(v) if isinstance(v, (list, np.ndarray)) else v
                                           for k, v in columns.items()})

    def _pairs(self, group_doc, group_a, ids_a, group_b, ids_b) -> tuple[np.ndarray, np.ndarray]:
        """The distinct linked pairs, as (document, id of a, id of b) in one number, and how often each is linked."""
        # Each id once per group, so that a long group of few ids stays small.
        bits_a, bits_b = self._id_bits - self._b_bits, self._b_bits
        key_a, times_a = np.unique((group_a << bits_a) | ids_a, return_counts=True)
        key_b, times_b = np.unique((group_b << bits_b) | ids_b, return_counts=True)
        in_group = np.bincount(key_b >> bits_b, minlength=len(group_doc))
        first = np.cumsum(in_group) - in_group
        partners = in_group[key_a >> bits_a]
        i = np.repeat(np.arange(len(key_a)), partners)
        group = key_a[i] >> bits_a
        j = first[group] + np.arange(len(i)) - np.repeat(np.cumsum(partners) - partners, partners)
        key = (((group_doc[group] << bits_a) | (key_a[i] & ((1 << bits_a) - 1))) << bits_b) | (
            key_b[j] & ((1 << bits_b) - 1))
        distinct, at = np.unique(key, return_inverse=True)
        return distinct, np.bincount(at, times_a[i] * times_b[j], minlength=len(distinct)).astype(np.int64)

    def _digests(self, sides, group_a: np.ndarray, group_b: np.ndarray) -> list[str]:
        """SHA-256 of each text's groups, written like ``a1,a2|b1;a3|b2,b3``."""
        groups = int(group_a[-1]) + 1 if len(group_a) else 0
        in_a, in_b = np.bincount(group_a, minlength=groups), np.bincount(group_b, minlength=groups)
        last_a, last_b = np.append(group_a[1:] != group_a[:-1], True), np.append(group_b[1:] != group_b[:-1], True)
        words = np.empty(len(group_a) + len(group_b), object)
        # A token comes after all tokens of its own side before it, and the other side's of the groups before.
        words[np.arange(len(group_a)) + (np.cumsum(in_b) - in_b)[group_a]] = self._a_texts[
            last_a[:len(group_a)].astype(int), np.concatenate([x[0] for x in sides])]
        words[np.arange(len(group_b)) + np.cumsum(in_a)[group_b]] = self._b_texts[
            last_b[:len(group_b)].astype(int), np.concatenate([x[1] for x in sides])]
        at, out = 0, []
        for ids_a, ids_b in sides:
            stop = at + len(ids_a) + len(ids_b)
            out.append(hashlib.sha256("".join(words[at:stop])[:-1].encode()).hexdigest() if stop > at else "")
            at = stop
        return out


_aligners: dict[tuple[str, str], Aligner] = {}

ALIGNED = ("n_a bigint, n_b bigint, n_groups bigint, n_links bigint, groups_sha256 string, pairs array<bigint>, "
           "times array<int>")


def aligned_tokens(docs: DataFrame, a_file: str, b_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: ``id_col`` and the columns of ALIGNED; a pair is a's id times the power of
    two that holds b's vocabulary, plus b's id."""
    source = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files = a_file, b_file
        aligner = _aligners.get(files) or _aligners.setdefault(files, Aligner(*files))
        for batch in batches:
            texts, start, held = [], 0, 0
            for row, text in enumerate(batch.column(1), 1):
                texts.append(text.as_py())
                held += len(texts[-1] or "")
                if held >= BATCH_CHARACTERS or row == batch.num_rows:
                    part = aligner.align(texts)
                    yield pa.RecordBatch.from_arrays([batch.column(0)[start:row], *part.columns],
                                                     ["id", *part.schema.names])
                    texts, start, held = [], row, 0

    id_type = source.schema["id"].dataType.simpleString()
    return source.mapInArrow(align, f"id {id_type}, {ALIGNED}").withColumnRenamed("id", id_col)


def pair_counts(linked: DataFrame, b_bits: int) -> DataFrame:
    """(pair, documents, best) for every pair of ids linked anywhere: how many documents link it, and
    whether no other partner of its first id is linked in more."""
    counts = stored(linked.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(
        F.count(F.lit(1)).alias("documents")), "pair-counts")
    first = F.shiftright("pair", b_bits).alias("a")
    most = counts.groupBy(first).agg(F.max("documents").alias("most"))
    return stored(counts.select("*", first).join(most, "a").select(
        "pair", "documents", (F.col("documents") == F.col("most")).alias("best")), "pair-ranks")


def with_pair_counts(linked: DataFrame, counts: DataFrame, slice_pairs: int) -> DataFrame:
    """``linked`` with n_best and count_sum.

    Workers look the counts up in sorted arrays. Those hold at most about ``slice_pairs`` pairs at
    a time: a larger table of counts takes several passes over ``linked``, one for each slice.
    """
    spark = linked.sparkSession
    slices = -(-counts.count() // slice_pairs)
    scored = linked.withColumns({"n_best": F.lit(0).cast("bigint"), "count_sum": F.lit(0).cast("bigint")})

    def add(known) -> DataFrame:
        def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            keys, documents, best = known.value
            for batch in batches:
                lists, times = batch.column("pairs"), batch.column("times").flatten().to_numpy()
                pairs = lists.flatten().to_numpy()
                at = np.minimum(np.searchsorted(keys, pairs), len(keys) - 1)
                times = np.where(keys[at] == pairs, times, 0).astype(np.int64)
                edges = np.concatenate([[0], np.cumsum(lists.value_lengths().to_numpy())])
                for name, value in (("n_best", times * best[at]), ("count_sum", times * documents[at])):
                    sums = np.diff(np.concatenate([[0], np.cumsum(value)])[edges])
                    batch = batch.set_column(batch.schema.get_field_index(name), name,
                                             pa.array(batch.column(name).to_numpy() + sums))
                yield batch

        return scored.mapInArrow(look_up, scored.schema)

    for i in range(slices):
        part = counts.filter(F.pmod(F.xxhash64("pair"), F.lit(slices)) == i).toArrow().sort_by("pair")
        known = spark.sparkContext.broadcast(tuple(part.column(c).to_numpy() for c in ("pair", "documents", "best")))
        scored = add(known) if i == slices - 1 else stored(add(known), "counted-links")
    return scored


def align_tokenizers(docs: DataFrame, a_file: str, b_file: str, id_col: str = "doc_id", text_col: str = "text",
                     slice_pairs: int = 2_000_000) -> DataFrame:
    """How the tokens of a byte-level tokenizer (a) and a sentencepiece model (b) line up in every text.

    One row per input row: ``id_col``, n_a and n_b (tokens), n_groups, n_links (pairs of tokens in one
    group), n_best (links to a partner that no other partner of a's id beats), count_sum (over the links,
    how many documents link the same ids) and groups_sha256.

    Texts that are NULL or empty, or that a tokenizer changes, have no tokens: zeros and an empty digest.
    Repeated rows and NULL ids are aligned and counted like others; an empty table gives an empty
    result. Other columns of ``docs`` are not read.
    """
    linked = stored(aligned_tokens(docs, a_file, b_file, id_col, text_col), "linked-tokens")
    counts = pair_counts(linked, len(piece_encoder_for(b_file).bytes).bit_length())
    return with_pair_counts(linked, counts, slice_pairs).select(
        id_col, "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def aligned_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corpus in two vocabularies: how its tokens line up, document by document."""
    return align_tokenizers(table(spark, data_dir, "documents"), tokenizer_path("byte_bpe_50k.json"),
                            tokenizer_path("piece_bpe_32k.model"))
