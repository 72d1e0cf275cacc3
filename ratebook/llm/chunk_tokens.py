"""Byte-level BPE over a table of distinct space-delimited chunks.

The tokenizer splits text before a space that precedes a visible character, so
everything between two such places can be encoded on its own.  Natural text
repeats these chunks, and each distinct one is encoded once per worker.
"""

from __future__ import annotations

import base64
import re
from functools import lru_cache

import numpy as np
import tiktoken

# The split pattern that belongs to the vocabulary file.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# The vocabulary's one special token, and its id as the tables hold ids.
END_OF_TEXT = "<|endoftext|>"
END_OF_TEXT_ID = np.array([50256], "<u4").tobytes()
TABLE_ENTRIES = 400_000
_WIDE_GAP = re.compile(r" \s| $")
_CUT = re.compile(r"(?= \S)")


class ChunkTokens(dict):
    """Maps a chunk to its token ids as little-endian unsigned 32-bit integers.

    ``ids(text)`` gives the same ids as encoding the whole text at once, with
    END_OF_TEXT as ordinary text; ``ids_with_special(text)`` gives END_OF_TEXT
    the id of its own that the vocabulary has for it.
    The table is emptied when it reaches TABLE_ENTRIES, which bounds a worker's memory.
    """

    def __init__(self, ranks_path: str):
        super().__init__()
        with open(ranks_path, "rb") as lines:
            ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
        self._encode = tiktoken.Encoding(
            "chunks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
        ).encode_ordinary

    def __missing__(self, chunk: str) -> bytes:
        ids = np.array(self._encode(chunk), "<u4").tobytes()
        if len(chunk) <= 64:
            self[chunk] = ids
        return ids

    def ids(self, text: str) -> bytes:
        if len(self) > TABLE_ENTRIES:
            self.clear()
        if _WIDE_GAP.search(text):
            return b"".join([self[c] for c in _CUT.split(text)])
        first, *rest = text.split(" ")
        return b"".join([self[first], *[self[" " + c] for c in rest]])

    def ids_with_special(self, text: str) -> bytes:
        return END_OF_TEXT_ID.join([self.ids(part) for part in text.split(END_OF_TEXT)])


@lru_cache(maxsize=2)
def chunk_tokens(ranks_path: str) -> ChunkTokens:
    """The worker's table for a vocabulary file, kept between tasks."""
    return ChunkTokens(ranks_path)
