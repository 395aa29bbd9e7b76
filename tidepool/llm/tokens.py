"""A public byte-level BPE vocabulary, applied to whole texts."""

from __future__ import annotations

import base64
import os

import tiktoken

SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                 r"|\s+(?!\S)|\s+")
END_OF_TEXT = "<|endoftext|>"


class Tokenizer:
    """Gives the ids of the vocabulary ``byte_bpe_50k``, read from its rank file.

    The rank file travels to the executors as bytes (under 1 MB), so they need no copy of it.
    """

    _built: dict[int, Tokenizer] = {}

    def __init__(self, ranks: bytes):
        table = {base64.b64decode(token): int(rank)
                 for token, rank in (line.split() for line in ranks.splitlines() if line)}
        self._encoding = tiktoken.Encoding("byte_bpe_50k", pat_str=SPLIT_PATTERN,
                                           mergeable_ranks=table,
                                           special_tokens={END_OF_TEXT: len(table)})

    @staticmethod
    def read_ranks(folder: str) -> bytes:
        with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as file:
            return file.read()

    @classmethod
    def of(cls, ranks: bytes) -> Tokenizer:
        """One encoder per process and vocabulary; building it takes a moment."""
        key = hash(ranks)
        if key not in cls._built:
            cls._built[key] = cls(ranks)
        return cls._built[key]

    def encode(self, text: str) -> list[int]:
        return self._encoding.encode(text, allowed_special="all")
