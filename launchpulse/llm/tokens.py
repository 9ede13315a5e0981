"""Byte-level BPE token ids of whole texts, as a rank file and a split pattern define them.

Ids travel as bytes, four per id, least significant first: that is compact,
joins by concatenation and hashes as it is.
"""

from __future__ import annotations

import base64
import re
from array import array
from functools import lru_cache

import tiktoken

#: The split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: White space as the pattern has it; Python's \s also takes \x1c to \x1f.
LONG_SPACE = re.compile(r"[^\S\x1c-\x1f]{50000,}")


class Vocabulary:
    """Encodes texts of any length; ``pieces`` holds the bytes of each id."""

    def __init__(self, rank_file: bytes):
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, rank_file.splitlines())}
        self.pieces = [b""] * (max(ranks.values()) + 1)
        for piece, rank in ranks.items():
            self.pieces[rank] = piece
        self._texts = tiktoken.Encoding("texts", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self._whole = tiktoken.Encoding("whole", pat_str=r"(?s:.+)", mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> bytes:
        """Ids without special tokens.

        White space too long for the pattern matcher is cut out and encoded as the
        pattern has it: as one piece, but for its last character if text follows.
        """
        ids, start = array("I"), 0
        for run in LONG_SPACE.finditer(text) if len(text) >= 50000 else ():
            end = run.end() - (run.end() < len(text))
            ids.extend(self._texts.encode_ordinary(text[start:run.start()]))
            ids.extend(self._whole.encode_ordinary(text[run.start():end]))
            start = end
        ids.extend(self._texts.encode_ordinary(text[start:]))
        return ids.tobytes()


@lru_cache(maxsize=2)
def vocabulary(rank_file: bytes) -> Vocabulary:
    """One vocabulary per worker process, kept from task to task."""
    return Vocabulary(rank_file)
