"""Token ids, packed sequences and token files against the tokenizer itself."""

import os
import tempfile
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lendscope.llm.binpack import best_fit, pack_documents
from lendscope.llm.bitfiles import BitFile, BitFileWriter, pack_bits, read_token_files, unpack_bits, write_token_files
from lendscope.llm.tokens import encoder_for, tokenizer_path

FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]
TEXTS = ["", None, "Hello  there\n\nyou're  12 ", "a " * 3000, " x\ty\x1cz", "Ünï çode 界 <|endoftext|>", "same", "same"]
PARTS = " \n\t\x1c\x85  aBé́界12.,'s!<|>"
SCHEMA = "doc_id bigint, text string, piece string, id int"


def plain_ids(name, text):
    return Tokenizer.from_file(tokenizer_path(name)).encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "x", 0) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows[::-1], SCHEMA)


@pytest.mark.parametrize("name", FILES)
def test_chunked_ids_equal_whole_text_ids(name):
    tokenizer = Tokenizer.from_file(tokenizer_path(name))

    @settings(max_examples=300, deadline=None)
    @given(st.lists(st.sampled_from([*PARTS, "<|endoftext|>", "<|startoftext|>"]), max_size=25).map("".join))
    def check(text):
        expected = tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(encoder_for(tokenizer_path(name)).encode(text), "<u4").tolist() == expected

    check()


@pytest.mark.parametrize("name", FILES)
def test_added_tokens_get_their_one_id(name):
    # A made-up text that holds the end mark.
    text = "One <|endoftext|><|endoftext|> two  <|ENDOFTEXT|> <|endoftext|>"
    ids = np.frombuffer(encoder_for(tokenizer_path(name)).encode(text), "<u4").tolist()
    assert ids == plain_ids(name, text)
    assert ids.count(Tokenizer.from_file(tokenizer_path(name)).token_to_id("<|endoftext|>")) == 3


def test_packing_is_gapless_and_complete(spark, docs):
    rows = pack_documents(docs, tokenizer_path(FILES[0]), 1, 64, items_per_task=3).collect()
    expected = []
    for i, text in enumerate(TEXTS):
        ids = np.array([*plain_ids(FILES[0], text), 1], "<u4")
        expected += [(i, k // 64, k, len(ids[k:k + 64]), zlib.crc32(ids[k:k + 64].tobytes()))
                     for k in range(0, len(ids), 64)]
    assert sorted(tuple(r)[:5] for r in rows) == expected
    filled = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == filled.get(r.sequence_id, 0)
        filled[r.sequence_id] = r.offset + r.length
    assert max(filled.values()) <= 64
    assert pack_documents(docs.limit(0), tokenizer_path(FILES[0])).count() == 0


def test_best_fit_prefers_the_fullest_bin():
    assert best_fit(np.array([6, 5, 4, 3, 2]), 10).tolist() == [0, 1, 0, 1, 1]


@pytest.mark.parametrize("bits", [1, 7, 16, 17])
def test_bit_files_round_trip(bits):
    rng = np.random.default_rng(bits)
    docs = [rng.integers(0, 1 << bits, n).astype("<u4") for n in (0, 5, 100, 1, 64, 0, 333)]
    assert unpack_bits(pack_bits(docs[2], bits), bits, 100).tolist() == docs[2].tolist()
    sink = pa.BufferOutputStream()
    writer = BitFileWriter(sink, bits, block_tokens=16)
    for i, ids in enumerate(docs):
        writer.add(10 * i, ids)
    writer.close()
    file = BitFile(pa.BufferReader(sink.getvalue()), block_tokens=16)
    assert file.ids.tolist() == [10 * i for i in range(len(docs))]
    for i, (ids, streamed) in enumerate(zip(docs, file.documents(read_tokens=70))):
        assert file.document(i).tolist() == ids.tolist() == streamed.tolist()


def test_token_files_hold_all_documents_in_order(spark, docs):
    folder = os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "files")
    rows = sorted(read_token_files(write_token_files(docs, tokenizer_path(FILES[1]), 2, folder), folder).collect())
    at = 0
    for i, text in enumerate(TEXTS):
        ids = np.array([*plain_ids(FILES[1], text), 2], "<u4")
        assert tuple(rows[i]) == (i, at, len(ids), zlib.crc32(ids.tobytes()))
        at += len(ids)
    assert len(rows) == len(TEXTS)
