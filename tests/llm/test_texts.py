"""License scan, quality, mixing, quotes, neighbours and the pipeline on small made-up rows."""

import os

import numpy as np
import pytest

import corpus_pipeline
from lendscope.llm.licenses import NOTICES, license_scan
from lendscope.llm.mixing import mix_sources
from lendscope.llm.quality import scored_documents
from lendscope.llm.quotes import paragraphs, reply_conversations


def test_license_labels_and_places(spark):
    notice = next(t for t, label in NOTICES.items() if label == "mit").split()
    rows = [(1, "Under the MIT License; under the mit-license!"), (2, "CC BY-NC 4.0"), (3, None), (4, "under the mit"),
            (5, " ".join(notice[:9] + ["really"] + notice[9:])), (6, "Apache License, Version 2.0"), (2, "CC BY-NC 4.0"),
            (7, "under the mİt license")]
    got = license_scan(spark.createDataFrame(rows, "doc_id bigint, text string")).orderBy("doc_id").collect()
    found = [(r.doc_id, r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels, r.labels) for r in got]
    assert found == [
        (1, 8, 2, 0, 4, "mit", "mit"), (2, 5, 1, 0, 0, "cc-by-nc", "cc-by-nc"), (2, 5, 1, 0, 0, "cc-by-nc", "cc-by-nc"),
        (3, 0, 0, None, None, "", ""), (4, 3, 0, None, None, "", ""), (5, len(notice) + 1, 0, None, None, "", "mit"),
        (6, 5, 1, 0, 0, "apache-2", "apache-2"), (7, 4, 0, None, None, "", "")]


def test_quality_on_held_out_labels(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    labels = spark.read.parquet(os.path.join(folder, "labels.parquet"))
    held = scored_documents(spark, folder).filter("held_out").join(labels, "doc_id").select("score", "quality").toPandas()
    good, bad = held.score[held.quality == 1], held.score[held.quality == 0]
    assert np.mean([(good > b).mean() for b in bad]) > 0.9
    assert (good >= 0.3).mean() > 0.95


def test_mix_keeps_every_document_and_meets_the_weights(spark):
    rows = [(i, "word " * (1 + i % 7), "big" if i % 10 else ("small" if i % 20 else None)) for i in range(2000)]
    mix = mix_sources(spark.createDataFrame(rows, "doc_id bigint, text string, source string"),
                      max_repetition=3.0, block_tokens=500).toPandas()
    assert set(mix.doc_id) == set(range(2000))
    assert mix.groupby("doc_id").size().max() <= 3
    shares = mix.groupby("source", dropna=False).tokens.sum() / mix.tokens.sum()
    weights = mix.groupby("source", dropna=False).weight.first()
    assert np.allclose(shares, weights, atol=0.01)
    assert mix.groupby("block").tokens.sum().between(350, 650).all()


def test_quotes_become_replies(spark):
    # Made-up messages for the test.
    rows = [(1, 10, "Shall we meet?\nAt noon."), (2, 20, "> Shall we\n>   meet? At noon.\n\nYes."),
            (3, 30, "> > Shall we meet?\n> > At noon.\n> Yes.\nGood."), (4, 40, "> never said\nHm."), (5, 50, "Yes."),
            (6, 60, "> Yes.\nWhat?"), (7, 70, None), (None, 80, "lost")]
    got = reply_conversations(spark.createDataFrame(rows, "message_id bigint, sent bigint, text string")).collect()
    assert [(r.conversation_id, r.depth, r.message_id, r.reply_to, r.text) for r in got] == [
        (1, 0, 1, None, "Shall we meet?\nAt noon."), (1, 1, 2, 1, "Yes."), (1, 2, 3, 2, "Good."),
        (4, 0, 4, None, "Hm."), (5, 0, 5, None, "Yes."), (5, 1, 6, 5, "What?"), (7, 0, 7, None, "")]
    assert paragraphs(">> a\n> b\n>b2\nc") == [(2, "a"), (1, "b\nb2"), (0, "c")]


@pytest.mark.parametrize("part", ["odd"])
def test_pipeline_runs_through(spark, data_root, part):
    folder = os.path.join(data_root, part)
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    for name, stage in corpus_pipeline.STAGES[1:4]:
        assert stage(spark, docs.limit(0), folder).columns == docs.columns, name
    assert corpus_pipeline.run(spark, folder).select("doc_id").distinct().count() > 100


def test_long_reply_chains_reach_their_first_message(spark):
    # Made-up messages, each quoting the one before it; every twentieth begins a conversation.
    texts = [(i, i, f"> note {i - 1}\nnote {i}" if i % 20 else f"note {i}") for i in range(33)]
    rows = reply_conversations(spark.createDataFrame(texts, "message_id bigint, sent bigint, text string")).collect()
    assert {r.message_id: (r.conversation_id, r.depth) for r in rows} == {i: (i // 20 * 20, i % 20) for i in range(33)}
