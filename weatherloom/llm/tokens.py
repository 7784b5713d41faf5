"""Byte-level BPE token ids, as little-endian unsigned 32-bit integers."""

from __future__ import annotations

import base64
import os
import re
from functools import lru_cache

import tiktoken

# How this vocabulary splits a text before merging bytes; published with the vocabulary.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Cutting before a single blank never cuts a token, unless that blank stands between others.
INNER_BLANK = re.compile(r"\s \s")
# Stands for one token wherever it occurs in a text.
END_OF_TEXT, END_OF_TEXT_ID = "<|endoftext|>", 50256
REMEMBERED_WORDS = 400_000


class WordEncoder(dict):
    """Token ids of blank-separated words, remembered up to a fixed number.

    Texts repeat words, so most are looked up instead of merged again.
    """

    def __init__(self, path: str):
        super().__init__()
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._encoding = tiktoken.Encoding(path, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})

    def __missing__(self, word: str) -> bytes:
        ids = self._encode(word)
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        self[word] = ids
        return ids

    def _encode(self, text: str) -> bytes:
        return b"".join(token.to_bytes(4, "little") for token in self._encoding.encode_ordinary(text))

    def encode(self, text: str) -> bytes:
        return END_OF_TEXT_ID.to_bytes(4, "little").join(map(self._encode_part, text.split(END_OF_TEXT)))

    def _encode_part(self, text: str) -> bytes:
        if not text:
            return b""
        if INNER_BLANK.search(text):
            return self._encode(text)
        first, *rest = text.split(" ")
        return self[first] + b"".join([self[" " + word] for word in rest])


@lru_cache(maxsize=2)
def word_encoder(path: str) -> WordEncoder:
    """One encoder per worker process and vocabulary."""
    return WordEncoder(path)


def vocabulary_path(folder: str | None = None) -> str:
    """The rank file of the 50k byte-level vocabulary in ``folder`` (default: $TOKENIZER_DIR)."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
