"""Byte-pair token ids of whole texts, with memory bounded by the text in hand.

The vocabulary is a public rank file (base64 token and rank on each line).  Strings that name special
tokens are ordinary text here.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import tiktoken

#: How byte-level vocabularies of this family split a text into words before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def load_encoding(path: str) -> tiktoken.Encoding:
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(path, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def blocks(text: str, size: int) -> Iterator[str]:
    """Cuts a long text where the ids stay the same: before a space that is followed by other than white space.

    The splitting pattern never joins such a space to what stands before it.
    """
    start = 0
    while len(text) - start > size:
        cut = text.find(" ", start + size)
        while 0 <= cut < len(text) - 1 and text[cut + 1].isspace():
            cut = text.find(" ", cut + 1)
        if not 0 <= cut < len(text) - 1:
            break
        yield text[start:cut]
        start = cut
    yield text[start:]


def token_ids(encoding: tiktoken.Encoding, text: str, block: int = 200_000) -> np.ndarray:
    """The ids of a whole text, as little-endian unsigned 32-bit numbers."""
    parts = [np.array(encoding.encode_ordinary(part), dtype="<u4") for part in blocks(text, block)]
    return parts[0] if len(parts) == 1 else np.concatenate(parts)
