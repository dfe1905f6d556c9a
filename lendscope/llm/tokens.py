"""Fast exact token ids inside Python workers.

A byte-pair tokenizer treats every pre-token (a word, a run of digits or signs)
by itself, so a text's ids are its pre-tokens' ids in a row. Most words repeat,
so the encoder remembers the ids of each space-delimited chunk, and of each
pre-token, and only asks the tokenizer's model about pre-tokens it has not seen.
The result equals encoding the whole text with the tokenizer's default settings: a
string that the tokenizer file lists as an added token gets that token's one id.
"""

from __future__ import annotations

import json
import os
import re
import sys
from array import array
from collections.abc import Callable

#: Chunks and pre-tokens remembered per worker (about 200 bytes each). A full memory is
#: emptied, which only costs time. Chunks differ more often than the pre-tokens they are
#: made of, so they fill up first and come back cheaply from the pre-tokens.
REMEMBERED_CHUNKS = 600_000
REMEMBERED_WORDS = 1_500_000

#: Longer pre-tokens are rare, and large, so they are not remembered.
LONGEST_REMEMBERED = 200

#: How a byte-level pre-tokenizer with its own pattern splits text.
BYTE_LEVEL_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

_SPACE_RUN = re.compile(r"\s\s|^[^\S ]|\s\Z")
_BEFORE_SINGLE_SPACE = re.compile(r"(?<=\S)(?=[ \n]\S)")

_encoders: dict[str, "ChunkEncoder"] = {}


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """The file ``name`` in ``folder``, by default the folder named by TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def encoder_for(path: str) -> "ChunkEncoder":
    """This worker's encoder for a tokenizer file, loaded once."""
    if path not in _encoders:
        _encoders[path] = ChunkEncoder(path)
    return _encoders[path]


class ChunkEncoder:
    """Ids of whole texts as little-endian unsigned 32-bit integers.

    Takes byte-level byte-pair tokenizers that split words by a pattern which
    attaches at most one white-space character to the word after it.
    """

    def __init__(self, path: str):
        import regex
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(path)
        self._normalizer, self._model = tokenizer.normalizer, tokenizer.model
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        self.vocabulary_size = tokenizer.get_vocab_size(with_added_tokens=True)
        self._tokens = tokenizer.get_vocab(with_added_tokens=True)
        self._lowers = "Lowercase" in json.dumps(spec["normalizer"])
        self._split = regex.compile(_pattern(spec["pre_tokenizer"])).findall
        self._letters = _byte_letters()
        #: Whether the ids of any text stand for its very bytes: nothing rewrites it, and every byte has a token.
        self.keeps_bytes = self._normalizer is None and all(
            self._letters.get(byte, chr(byte)) in self._tokens for byte in range(256))
        self._added, self._split_added = _added_tokens(spec)
        self._words: dict[str, bytes] = {}
        self._chunks = _Chunks(self)

    def encode(self, text: str | None, added_tokens: bool = True) -> bytes:
        """Ids of a whole text. Without ``added_tokens``, their strings are plain text."""
        if not text:
            return b""
        if len(self._chunks) > REMEMBERED_CHUNKS:
            self._chunks.clear()
        if len(self._words) > REMEMBERED_WORDS:
            self._words.clear()
        if added_tokens and any(token in text for token in self._added):
            return b"".join(self._added.get(part) or self._encode_plain(part) for part in self._split_added(text))
        return self._encode_plain(text)

    def _encode_plain(self, text: str) -> bytes:
        """Ids of a text without added tokens."""
        if not text:
            return b""
        # A chunk stands for itself with the space before it; one after a line break keeps the break.
        if _SPACE_RUN.search(text):
            first, *rest = _BEFORE_SINGLE_SPACE.split(text)
            rest = [chunk[1:] if chunk[0] == " " else chunk for chunk in rest]
        else:
            first, *rest = text.replace("\n", " \n").split(" ")
        return self.encode_chunk(first) + b"".join(map(self._chunks.__getitem__, rest))

    def encode_chunk(self, chunk: str) -> bytes:
        """Ids of one chunk, pre-token by pre-token."""
        words = self._words
        out = []
        for word in self.pretokens(chunk):
            ids = words.get(word)
            if ids is None:
                ids = packed(self.pretoken_ids(word))
                if len(word) <= LONGEST_REMEMBERED:
                    words[word] = ids
            out.append(ids)
        return b"".join(out)

    def pretokens(self, text: str) -> list[str]:
        """The words, numbers and signs that are encoded by themselves, of a text without added tokens."""
        if self._normalizer is not None:
            text = text.lower() if self._lowers and text.isascii() else self._normalizer.normalize_str(text)
        return self._split(text)

    def pretoken_ids(self, word: str) -> list[int]:
        letters = word.encode("utf-8").decode("latin-1").translate(self._letters)
        return [token.id for token in self._model.tokenize(letters)]

    def token_bytes(self) -> list[bytes]:
        """The bytes that each id stands for, added tokens included."""
        values = {letter: byte for byte, letter in self._letters.items()}
        tokens = {i: token for token, i in self._tokens.items()}
        return [bytes(values.get(c, ord(c)) for c in tokens[i]) for i in range(len(tokens))]

    def around_added_tokens(self, text: str) -> tuple[list[str], int]:
        """The parts of a text between added tokens, and the number of those tokens."""
        if not any(token in text for token in self._added):
            return [text], 0
        parts = self._split_added(text)
        return parts[::2], len(parts) // 2


class _Chunks(dict):
    def __init__(self, encoder: ChunkEncoder):
        super().__init__()
        self._encoder = encoder

    def __missing__(self, chunk: str) -> bytes:
        ids = self._encoder.encode_chunk(chunk if chunk[0] == "\n" else " " + chunk)
        if len(chunk) <= LONGEST_REMEMBERED:
            self[chunk] = ids
        return ids


def _added_tokens(spec: dict) -> tuple[dict[str, bytes], Callable[[str], list[str]]]:
    """The packed id of each added token, and a function that cuts a text around them."""
    tokens = spec["added_tokens"]
    if any(t["single_word"] or t["lstrip"] or t["rstrip"] or t["normalized"] for t in tokens):
        raise ValueError("expected added tokens that stand for exactly their own string")
    longest_first = sorted((t["content"] for t in tokens), key=len, reverse=True)
    return ({t["content"]: packed([t["id"]]) for t in tokens},
            re.compile(f"({'|'.join(map(re.escape, longest_first))})").split)


def _pattern(pre_tokenizer: dict) -> str:
    steps = pre_tokenizer.get("pretokenizers", [pre_tokenizer])
    if steps[-1]["type"] == "ByteLevel" and not steps[-1]["add_prefix_space"]:
        if len(steps) == 1 and steps[0]["use_regex"]:
            return BYTE_LEVEL_PATTERN
        if len(steps) == 2 and steps[0]["type"] == "Split" and steps[0]["invert"] and not steps[1]["use_regex"]:
            return steps[0]["pattern"]["Regex"]
    raise ValueError("expected a byte-level tokenizer that splits words by one pattern")


def _byte_letters() -> dict[int, str]:
    """The letter that stands for each byte in a byte-level vocabulary: printable Latin-1
    characters stand for themselves, the others for the code points from 256 on."""
    hidden = [b for b in range(256) if b <= 32 or 127 <= b <= 160 or b == 173]
    return {b: chr(256 + i) for i, b in enumerate(hidden)}


def packed(ids: list[int]) -> bytes:
    """Ids as little-endian unsigned 32-bit integers."""
    out = array("I", ids)
    if sys.byteorder == "big":
        out.byteswap()
    return out.tobytes()
