"""Exact, near and passage de-duplication against brute force on small made-up texts."""

import re
from hashlib import sha256

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from lendscope.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from lendscope.llm.simhash import allocate, drop_near_duplicates, near_duplicates
from lendscope.llm.substring_dedup import repeated_passages

SCHEMA = "doc_id bigint, text string, digest string, row int"
WORDS = "alpha beta gamma delta eps zeta eta theta iota kappa lam mu nu xi pi rho".split()


def made_up(rng, n):
    return " ".join(rng.choice(WORDS, n))


@pytest.fixture(scope="module")
def rows():
    """Copies, near copies, NULLs, empty texts, a repeated row and columns with clashing names."""
    rng = np.random.default_rng(5)
    texts = [made_up(rng, n) for n in (3, 40, 120, 200, 400)]
    texts += [texts[2] + "  ", texts[3].replace(" ", "\n"), texts[4] + " end", texts[4], None, "", " \t\n", "one"]
    texts += [made_up(rng, 30) + " " + texts[3] + " " + made_up(rng, 20), "Ünï  çode", "ünï çode"]
    found = [(i, t, "x", 1) for i, t in enumerate(texts)]
    return [*found, found[1], (None, "no id", None, None), (None, texts[1], None, None)]


def test_exact_duplicates_match_brute_force(spark, rows):
    got = exact_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == len(rows)
    groups = {}
    for doc_id, text, *_ in rows:
        groups.setdefault(re.sub("[\x20\x09-\x0D]", "", text or ""), []).append((-len(text or ""), doc_id is None, doc_id or 0))
    expected = {sha256(k.encode()).hexdigest(): (min(v), len(v)) for k, v in groups.items()}
    for r in got:
        (_, no_id, keep), size = expected[r.text_sha256]
        assert (r.keep_id, r.group_size) == (None if no_id else keep, size)
    assert sum(r.kept for r in got) == len(groups)
    assert drop_exact_duplicates(spark.createDataFrame(rows, SCHEMA)).count() == len(groups)


def test_near_duplicates_match_brute_force(spark, rows):
    def fingerprint(text):
        words = re.findall("[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m.group().lower(), text or ""))
        if not words:
            return 0
        hashes = [xxh64_intdigest(" ".join(words[i:i + 3]).encode(), 42) for i in range(max(1, len(words) - 2))]
        return sum((2 * sum(h >> b & 1 for h in hashes) > len(hashes)) << b for b in range(64))

    prints = [fingerprint(t) for _, t, *_ in rows]
    root = list(range(len(rows)))
    for _ in rows:
        root = [min(root[j] for j in range(len(rows)) if (prints[i] ^ prints[j]).bit_count() <= 2)
                for i in range(len(rows))]
    least = {g: min((rows[j][0] for j in range(len(rows)) if root[j] == g and rows[j][0] is not None), default=None)
             for g in set(root)}
    expected = sorted((str(r[0]), f"{p:016x}", str(least[g])) for r, p, g in zip(rows, prints, root))
    got = near_duplicates(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted((str(r.doc_id), r.fingerprint, str(r.component_id)) for r in got) == expected
    assert drop_near_duplicates(spark.createDataFrame(rows, SCHEMA)).count() == len(set(root))


def test_each_near_duplicate_group_keeps_one_row(spark):
    # Made-up texts: three groups without any id, and two groups whose smallest id is the same.
    a, b, c, d, e = (made_up(np.random.default_rng(seed), 60) for seed in range(5))
    rows = [(None, a), (None, a), (None, b), (None, c), (1, d), (2, d), (1, e), (3, e)]
    kept = drop_near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert sorted(map(str, kept)) == sorted(f"Row(doc_id={i}, text={t!r})" for i, t in [
        (None, a), (None, b), (None, c), (1, d), (1, e)])


def test_thresholds_add_up_at_least_cost():
    cost, chosen = allocate([[0, 5, 50], [0, 1, 90], [0, 2, 3]], 0)
    assert (cost, chosen) == (4, [-1, 0, 1])


def test_repeated_passages_match_brute_force(spark, rows):
    window, seen, expected = 8, {}, []
    order = sorted(rows, key=lambda r: (r[0] is None, r[0] or 0))
    for doc_id, text, *_ in order:
        words = re.findall("[^\x20\x09-\x0D]+", text or "")
        place, keep = (doc_id is None, doc_id or 0), [True] * len(words)
        for at in range(len(words) - window + 1):
            if seen.setdefault(tuple(words[at:at + window]), place) < place:
                keep[at:at + window] = [False] * window
        kept = " ".join(w for w, k in zip(words, keep) if k)
        expected.append((str(doc_id), len(words), keep.count(False), sha256(kept.encode()).hexdigest()))
    got = repeated_passages(spark.createDataFrame(rows, SCHEMA), window).collect()
    assert sorted((str(r[0]), *r[1:]) for r in got) == sorted(expected)


@pytest.mark.parametrize("job", [exact_duplicates, near_duplicates, repeated_passages])
def test_empty_table(spark, job):
    assert job(spark.createDataFrame([], SCHEMA)).count() == 0
