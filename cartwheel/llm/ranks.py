"""Byte-level vocabularies stored as ranks: one base64 token and its id per line."""

from __future__ import annotations

import base64
from functools import cache

import tiktoken

# Split pattern of the rank files: contractions, words, numbers, other signs, white space.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@cache
def rank_encoding(path: str) -> tiktoken.Encoding:
    """Encoding of a rank file without special tokens, one per Python worker."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(path, pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})


@cache
def token_bytes(path: str) -> list[bytes]:
    """The bytes of every token, by id."""
    encoding = rank_encoding(path)
    known = {encoding.encode_single_token(token): token for token in encoding.token_byte_values()}
    return [known.get(i, b"") for i in range(max(known) + 1)]
