"""Token counts and the alignment of two tokenizers, against the tokenizers themselves."""

import hashlib
from collections import Counter, defaultdict

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from lendscope.llm.alignment import align_tokenizers
from lendscope.llm.token_counts import token_counts
from lendscope.llm.tokens import tokenizer_path

A, B = "byte_bpe_50k.json", "piece_bpe_32k.model"
# Made-up texts with odd spacing, special strings and characters.
TEXTS = ["", None, " ", "  two  spaces ", "it's 1234 o'clock,\n\nwe'll\tgo", "Ünï çode 界界 é\x00", "a▁b", "same same", "same same",
         "<|endoftext|> </s> <0x41>", "=" * 5000, "unbreakable" * 700, "the same words " * 2000, "\r\n 　x \xa0"]
SCHEMA = "doc_id bigint, text string, n_tokens string, pairs int"


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i if i != 7 else None, t, "x", 0) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def by_id(rows):
    return sorted((tuple(r) for r in rows), key=lambda r: (r[0] is None, r[0] or 0))


@pytest.mark.parametrize("frequent", [1, 50])
def test_counts_equal_the_tokenizer(docs, frequent):
    tokenizer = Tokenizer.from_file(tokenizer_path(A))
    expected = []
    for i, text in enumerate(TEXTS):
        n = len(tokenizer.encode(text or "", add_special_tokens=False).ids)
        expected.append((i if i != 7 else None, len((text or "").encode()), n, n > 1024))
    assert by_id(token_counts(docs, tokenizer_path(A), frequent=frequent).collect()) == by_id(expected)
    assert token_counts(docs.limit(0), tokenizer_path(A)).count() == 0


def tokens_with_bytes(text):
    """Both sides' (id, bytes), by the libraries' own decoding."""
    tokenizer = Tokenizer.from_file(tokenizer_path(A))
    tokenizer.encode_special_tokens = True
    pieces = SentencePieceProcessor(model_file=tokenizer_path(B))
    if not text:
        return [], []
    encoded = tokenizer.encode(" " + text, add_special_tokens=False)
    letters = {chr(b): b for b in range(256) if not (b <= 32 or 127 <= b <= 160 or b == 173)}
    letters |= {chr(256 + i): b for i, b in enumerate(b for b in range(256) if chr(b) not in letters)}
    a = [(i, bytes(letters[c] for c in token)) for i, token in zip(encoded.ids, encoded.tokens)]
    b = []
    for i in pieces.encode(text):
        piece = pieces.id_to_piece(i)
        b.append((i, bytes([int(piece[3:5], 16)]) if pieces.is_byte(i) else piece.replace("▁", " ").encode()))
    whole = (" " + text).encode()
    return (a, b) if b"".join(x[1] for x in a) == b"".join(x[1] for x in b) == whole else ([], [])


def groups_of(a, b):
    ends = []
    for side in (a, b):
        at, found = 0, {}
        for i, (_, part) in enumerate(side):
            at += len(part)
            found[at] = i + 1
        ends.append(found)
    i = j = 0
    for end in sorted(ends[0].keys() & ends[1].keys()):
        yield [x[0] for x in a[i:ends[0][end]]], [x[0] for x in b[j:ends[1][end]]]
        i, j = ends[0][end], ends[1][end]


@pytest.mark.parametrize("slice_pairs", [7, 1000])
def test_alignment_equals_brute_force(docs, slice_pairs):
    links, groups, documents = [], [], Counter()
    for text in TEXTS:
        found = list(groups_of(*tokens_with_bytes(text)))
        pairs = Counter((x, y) for a, b in found for x in a for y in b)
        documents.update(pairs.keys())
        links.append(pairs)
        groups.append(found)
    best = defaultdict(int)
    for (a, _), n in documents.items():
        best[a] = max(best[a], n)
    expected = []
    for i, (pairs, found) in enumerate(zip(links, groups)):
        written = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in found)
        expected.append((
            i if i != 7 else None, sum(len(a) for a, _ in found), sum(len(b) for _, b in found), len(found), pairs.total(),
            sum(n for p, n in pairs.items() if documents[p] == best[p[0]]),
            sum(n * documents[p] for p, n in pairs.items()),
            hashlib.sha256(written.encode()).hexdigest() if found else ""))
    assert by_id(align_tokenizers(docs, tokenizer_path(A), tokenizer_path(B), slice_pairs=slice_pairs).collect()) == by_id(expected)


def test_alignment_of_no_texts(docs):
    assert align_tokenizers(docs.limit(0), tokenizer_path(A), tokenizer_path(B)).count() == 0
    assert [tuple(r)[1:] for r in align_tokenizers(docs.filter("text is null"), tokenizer_path(A),
                                                  tokenizer_path(B)).collect()] == [(0, 0, 0, 0, 0, 0, "")]
