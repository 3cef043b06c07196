"""Byte-level BPE token ids of whole texts, with a cache of frequent word chunks."""

from __future__ import annotations

import base64
import os
import re
from array import array
from collections.abc import Callable

import tiktoken

RANKS_FILE = "byte_bpe_50k.tiktoken"
# The vocabulary's published split pattern.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CACHED_CHUNKS = 400_000
LONGEST_CACHED = 24


def read_ranks(tokenizer_dir: str | None = None) -> bytes:
    """The rank file's bytes (under 1 MB), read once by the caller and sent with the tasks."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS_FILE), "rb") as ranks:
        return ranks.read()


class _Chunks(dict):
    """Ids, as little-endian 32-bit bytes, of a chunk with a blank before it."""

    def __init__(self, encode):
        self.encode = encode

    def __missing__(self, chunk: str) -> bytes:
        ids = array("I", self.encode(" " + chunk)).tobytes()
        if len(chunk) <= LONGEST_CACHED:
            if len(self) >= CACHED_CHUNKS:
                self.clear()
            self[chunk] = ids
        return ids


def id_encoder(ranks: bytes) -> Callable[[str], bytes]:
    """A function from a text to its ids as unsigned little-endian 32-bit bytes.

    No token crosses a single blank between two words, so a text without neighbouring white
    space splits at its blanks and repeated chunks come from a cache; other texts are encoded
    as a whole. Strings that look like special tokens are ordinary text.
    """
    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    encode = tiktoken.Encoding(
        "byte_bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=table, special_tokens={}
    ).encode_ordinary
    chunks = _Chunks(encode)
    neighbouring_space = re.compile(r"\s\s").search

    def ids(text: str) -> bytes:
        if neighbouring_space(text):
            return array("I", encode(text)).tobytes()
        first, *rest = text.split(" ")
        return array("I", encode(first)).tobytes() + b"".join(map(chunks.__getitem__, rest))

    return ids
