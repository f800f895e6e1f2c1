"""Byte-level vocabularies of public tokenizers, read from tiktoken rank files."""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import tiktoken

# How such a vocabulary splits a text before merging bytes.
PIECES = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

END = "<|endoftext|>"


def vocabulary_path(path: str | None = None) -> str:
    """``path``, or the file ``byte_bpe_50k.tiktoken`` in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


@lru_cache(maxsize=2)
def read_vocabulary(path: str) -> tiktoken.Encoding:
    """The vocabulary of a rank file, with the token that ends a text as its last.

    Its name in a text is ordinary text unless the caller allows it.
    """
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("vocabulary", pat_str=PIECES, mergeable_ranks=ranks, special_tokens={END: len(ranks)})
