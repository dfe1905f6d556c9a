"""The manifest against trees built level by level in plain Python."""

from collections import defaultdict
from hashlib import sha256
from zlib import crc32

import pytest
from pyspark.sql import functions as F

from lendscope.llm.manifest import build_log, detect_tampering, digest, height, log_position

SCHEMA = "doc_id bigint, source string, lang string, n_chars bigint, text string, root string, member int"


def levels_of(leaves, levels):
    out = [leaves]
    for _ in range(levels):
        out.append([digest("".join(out[-1][i:i + 3])) for i in range(0, len(out[-1]), 3)])
    return out


@pytest.mark.parametrize("extra", [0, 2])
def test_positions_find_every_node(extra):
    for n in range(1, 90):
        levels = height(n) + extra
        log = build_log([str(i).zfill(64) for i in range(n)], levels)
        tree = levels_of([str(i).zfill(64) for i in range(n)], levels)
        positions = [log_position(k, i, n, levels) for k, nodes in enumerate(tree) for i in range(len(nodes))]
        assert sorted(positions) == list(range(len(log) // 64))
        assert [log[64 * p:64 * p + 64] for p in positions] == [node for nodes in tree for node in nodes]


def proof(levels, index):
    out = []
    for nodes in levels[:-1]:
        first = index - index % 3
        out.append((nodes[first:index], nodes[index + 1:first + 3]))
        index //= 3
    return out


def leaf(row, text):
    parts = [row[0], row[1], row[2], row[3], text]
    return sha256("".join("-" if p is None else f"{len(str(p).encode())}:{p}" for p in parts).encode()).hexdigest()


def expected_rows(rows, changed):
    sources = defaultdict(list)
    for row in rows:
        sources[row[1]].append(row)
    names = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    trees = {}
    for name in names:
        ordered = sorted(sources[name], key=lambda r: (r[0] is not None, r[0] or 0, leaf(r, r[4])))
        trees[name] = ordered, levels_of([leaf(r, r[4]) for r in ordered], height(len(ordered)))
    top = levels_of([trees[name][1][-1][0] for name in names], height(len(names)))
    for k, name in enumerate(names):
        ordered, levels = trees[name]
        for i, row in enumerate(ordered):
            path = proof(levels, i) + proof(top, k)
            node = leaf(row, changed(row))
            for left, right in path:
                node = digest("".join([*left, node, *right]))
            joined = "".join(d for left, right in path for d in left + right)
            yield (row[0], leaf(row, row[4]), levels[-1][0], top[-1][0], digest(joined), node, node == top[-1][0])


@pytest.mark.parametrize("builder_levels", [1, 2, 6])
def test_proofs_equal_plain_trees(spark, builder_levels):
    # Made-up rows: one large source, a lone one, NULLs and repeated rows.
    rows = [(i, "big" if i % 3 else ["é", "z", None, "a"][i % 4], "en", i, f"line {i}\nnext\n", "x", 0) for i in range(70)]
    rows += [(70, "lone", None, None, None, "x", 0), (None, "big", "en", 0, "", "x", 0), rows[5], rows[5],
             (5, "big", "en", 5, "other text", "x", 0)]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    chosen = F.crc32(F.col("doc_id").cast("string")) % 2 == 0
    without_breaks = F.when(chosen, F.replace("text", F.lit("\n"), F.lit(""))).otherwise(F.col("text"))
    found = detect_tampering(docs, without_breaks, builder_levels)

    def changed(row):
        odd = row[0] is None or row[4] is None or crc32(str(row[0]).encode()) % 2
        return row[4] if odd else row[4].replace("\n", "")

    def key(r):
        return (r[0] is None, r[0] or 0, *r[1:])

    assert sorted(map(tuple, found.collect()), key=key) == sorted(expected_rows(rows, changed), key=key)


def test_no_documents_and_one(spark):
    docs = spark.createDataFrame([(1, None, None, None, None, "x", 0)], SCHEMA)
    assert detect_tampering(docs.limit(0), F.col("text")).count() == 0
    row = detect_tampering(docs, F.col("text")).first()
    assert row.leaf == row.subroot == row.root == row.folded_root and row.verified
    assert row.proof_sha256 == sha256(b"").hexdigest()
