"""Byte-level BPE encoding and decoding as a tree reduction over halves of a text.

A long text is encoded half by half. Where two halves meet, tokens may differ
from those of the whole text, so a window around the seam is encoded anew. It
grows until it starts and ends where a character that is no white space is
followed by white space: the split pattern cuts there whatever stands around, so
the tokens outside the window are those of the whole text. Decoding
concatenates the bytes of both halves in the same way.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column

from launchpulse.llm.text import text_udf
from launchpulse.llm.tokens import Vocabulary, vocabulary

LEAF_CHARS = 4096
#: Python counts \x1c to \x1f as white space, the split pattern does not.
CUT = re.compile(r"(?<=\S)(?=[^\S\x1c-\x1f])")


def encode_tree(text: str, words: Vocabulary, leaf: int = LEAF_CHARS) -> bytes:
    if len(text) <= leaf:
        return words.encode(text)
    middle = len(text) // 2
    left, right = text[:middle], text[middle:]
    return join(left, encode_tree(left, words, leaf), right, encode_tree(right, words, leaf), words)


def join(left: str, left_ids: bytes, right: str, right_ids: bytes, words: Vocabulary) -> bytes:
    """The ids of ``left + right``, of which only those near the seam are made anew."""
    reach, start, stop = 16, None, None
    while start is None or stop is None:
        reach *= 2
        if start is None:
            cuts = [m.start() for m in CUT.finditer(left[-reach:])]
            start = len(left[-reach:]) - cuts[-1] if cuts else len(left) if reach >= len(left) else None
        if stop is None:
            cut = CUT.search(right[:reach])
            stop = cut.start() if cut else len(right) if reach >= len(right) else None
    tail, head = left[len(left) - start:], right[:stop]
    return (left_ids[:len(left_ids) - len(words.encode(tail))] + words.encode(tail + head)
            + right_ids[len(words.encode(head)):])


def decode_tree(ids: memoryview, pieces: list[bytes], leaf: int = LEAF_CHARS) -> bytes:
    if len(ids) <= leaf:
        return b"".join([pieces[i] for i in ids])
    middle = len(ids) // 2
    return decode_tree(ids[:middle], pieces, leaf) + decode_tree(ids[middle:], pieces, leaf)


def bpe_encode(text: Column | str, rank_path: str) -> Column:
    """Token ids of each whole text as bytes, four per id; NULL and empty texts give no ids."""
    rank_file = Path(rank_path).read_bytes()

    @text_udf("binary")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        words = vocabulary(rank_file)
        for texts in batches:
            yield pa.array([encode_tree(x.as_py() or "", words) for x in texts], pa.binary())

    return encode(text)


def bpe_decode(ids: Column | str, rank_path: str) -> Column:
    """The bytes that the ids of :func:`bpe_encode` stand for."""
    rank_file = Path(rank_path).read_bytes()

    @text_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        pieces = vocabulary(rank_file).pieces
        for rows in batches:
            yield pa.array([decode_tree(memoryview(x.as_py() or b"").cast("I"), pieces) for x in rows], pa.binary())

    return decode(ids)
